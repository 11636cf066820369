"""Tests for column expressions."""

import math
from datetime import UTC, date, datetime

from pyspark.sql.functions import col, expr

from chargelake.functions import charging, text, times
from chargelake.functions.ids import register_id_functions
from chargelake.functions.json_text import (
    ANY_OBJECT_SCHEMA,
    integer_id,
    with_parsed_json,
)
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.rows import make_dataframe


def assert_column_mapping(spark, value_type: str, column, cases: dict) -> None:
    df = make_dataframe(spark, f"value {value_type}", [(value,) for value in cases])
    assert_rows_equal(df.select("value", column.alias("result")), cases.items())


def test_power_bands_include_upper_bound_and_map_unknown_power_to_highest_band(spark):
    slow, fast, rapid, highest = charging.POWER_BAND_LABELS
    cases = {
        -1.0: slow,
        7.0: slow,
        7.01: fast,
        22.0: fast,
        50.0: rapid,
        50.01: highest,
        None: highest,
        math.nan: highest,
    }
    assert_column_mapping(
        spark, "double", expr(charging.power_band_sql("value")), cases
    )


def test_charger_type_requires_exact_match(spark):
    cases = {
        "AC (Single-Phase)": "AC",
        "AC (Three-Phase)": "AC",
        "DC": "DC",
        "dc": "Unknown",
        None: "Unknown",
    }
    assert_column_mapping(
        spark, "string", expr(charging.charger_type_sql("value")), cases
    )


def test_parse_date_prefix_accepts_only_valid_dates(spark):
    valid_cases = {
        "2024-02-29T10:00:00Z": date(2024, 2, 29),
        "1970-01-01x": date(1970, 1, 1),
    }
    invalid_cases = dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024", " 2024-01-01", "0000-01-01", "", None]
    )
    assert_column_mapping(
        spark, "string", times.parse_date_prefix("value"), valid_cases | invalid_cases
    )


def test_parse_iso_timestamp_defaults_to_utc_without_offset(strained):
    equivalent_inputs = [
        "2025-03-09T02:30:00Z",
        "2025-03-09 02:30:00",
        "2025-03-09T02:30",
        "2025-03-09T08:00+05:30",
    ]
    cases = dict.fromkeys(equivalent_inputs, datetime(2025, 3, 9, 2, 30, tzinfo=UTC))
    cases |= {"2025-03-09": datetime(2025, 3, 9, tzinfo=UTC)}
    cases |= dict.fromkeys(
        ["2025-03-09T25:00:00Z", "02:30:00", "2025", "now", "", None]
    )
    assert_column_mapping(strained, "string", times.parse_iso_timestamp("value"), cases)


def test_format_path_timestamp_uses_utc_regardless_of_session_time_zone(strained):
    cases = {
        datetime(2025, 1, 31, 2, 5, 9, tzinfo=UTC): "2025-01-31T02_05_09Z",
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC): "1969-12-31T23_59_59Z",
    }
    assert_column_mapping(
        strained, "timestamp", times.format_path_timestamp("value"), cases
    )


def test_sql_string_literal_escapes_quotes_and_backslashes(spark):
    raw_value = "it's \\' a \\n"
    assert (
        spark.sql(f"SELECT {text.sql_string_literal(raw_value)}").first()[0]
        == raw_value
    )


def test_json_parsing_requires_single_complete_value(spark):
    # Synthetic malformed lines.
    cases = {' {"ID":1} ': 1} | dict.fromkeys(
        ['{"ID":1} x', '{"ID":1},{"ID":2}', '{"ID":1', '{"ID":1.0}', "", None]
    )
    parsed_df = with_parsed_json(
        make_dataframe(spark, "line string", [(line,) for line in cases]),
        "object",
        "line",
        ANY_OBJECT_SCHEMA,
    )
    assert_rows_equal(
        parsed_df.select("line", integer_id(col("object"))), cases.items()
    )


def test_id_functions_run_in_sql_without_python_udfs(spark):
    register_id_functions(spark)
    ids_df = spark.sql(
        """SELECT create_source_evse_ids(uuid, points) AS evses, create_source_connector_ids(uuid, 4) AS connectors
        FROM VALUES ('a', 2), ('b', NULL), ('c', 0), (NULL, -1), (NULL, 1) AS sites(uuid, points)"""
    )
    expected = [
        (["a-1", "a-2"], ["a-4"]),
        (["b-1"], ["b-4"]),
        ([], ["c-4"]),
        ([], ["None-4"]),
    ]
    assert_rows_equal(ids_df, [*expected, (["None-1"], ["None-4"])])
    assert "Python" not in get_physical_plan(ids_df)
