"""Tests for the side outputs of quality checks and reports, and for cases the shared datasets do not cover."""

import math
from datetime import date

import pytest

from chargelake import schemas
from chargelake.errors import SchemaMismatchError
from chargelake.network import Network
from chargelake.quality.addresses import standardise_addresses
from chargelake.quality.bronze_checks import validate
from chargelake.quality.integrity import gold_join_comparison
from chargelake.quality.profile import find_heavy_hitters
from chargelake.reports import overview, sketches, versions
from chargelake.settings import HOT_KEY_ROWS
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.rows import (
    BRONZE_SCHEMA,
    make_bronze_row,
    make_delivery,
    make_dataframe,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60


def test_validation_stores_passing_and_failing_rows_and_counts_violations_per_rule(
    spark, lake
):
    valid_fields = {
        "addressinfo_latitude": 1.0,
        "addressinfo_longitude": 0.0,
        "connections_id": 1,
    }
    rows = [
        make_bronze_row(1, **valid_fields, connections_powerkw=99999.994),
        make_bronze_row(2, **valid_fields, connections_powerkw=math.nan),
        make_bronze_row(
            3, uuid="", numberofpoints=0, dateplanned="soon", connections_amps=2**31
        ),
    ]
    bronze_df = make_dataframe(spark, BRONZE_SCHEMA, rows)
    result = validate(lake, bronze_df)
    assert_rows_equal(result.passing.select("id"), [(1,)])
    assert_rows_equal(result.passing.union(result.failing.drop("reasons")), bronze_df)
    assert result.rule_counts == {
        "uuid": 1,
        "coordinates": 1,
        "points": 1,
        "date": 1,
        "connector_id": 1,
        "overflow": 2,
    }


def test_validation_reports_missing_columns_and_type_mismatches(spark, lake):
    bronze_df = make_dataframe(spark, BRONZE_SCHEMA, []).selectExpr(
        "* EXCEPT (uuid, connections_amps)", "'16' AS connections_amps"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="uuid should be string but is missing.*amps should be bigint",
    ):
        validate(lake, bronze_df)


def test_standardises_address_spellings(spark):
    columns = ("county", "city", "name", "postal_code")
    cases = {
        ("Northdell", "Éstow", "1 Elm Street", "01234"): (
            "Northdell",
            "Éstow",
            "1 Elm Street",
            "01234",
        ),
        ("Northdell", "Éstow", "2 McAdam rd.", "01234-5678"): (
            "Northdell",
            "Éstow",
            "2 McAdam Road",
            "01234",
        ),
        (" NORTHDELL", "ÉSTOW ", "3  ST JOHN ST", "k1a0b1"): (
            "Northdell",
            "Éstow",
            "3 St John Street",
            "K1A 0B1",
        ),
        ("Newhall", "kelby", "", None): ("Newhall", "Kelby", None, None),
        ("NLL", "Kelby", None, " "): ("Newhall", "Kelby", None, None),
        ("NLL", None, "St", None): ("Newhall", None, "St", None),
        ("ND", "-", None, None): ("ND", None, None, None),
        ("CO", "Denver", "1 N Main St", None): (
            "CO",
            "Denver",
            "1 North Main Street",
            None,
        ),
        ("California", "Saint Helena", "2 E St NW", None): (
            "California",
            "Saint Helena",
            "2 E Street Northwest",
            None,
        ),
        ("California", "Saint Helena", "3 Oak Dr #5", None): (
            "California",
            "Saint Helena",
            "3 Oak Drive #5",
            None,
        ),
        ("Calif.", "St. Helena", "4 Elm Rd. Apt 2", None): (
            "California",
            "Saint Helena",
            "4 Elm Road Apt 2",
            None,
        ),
    }
    rows = [
        {
            "location_id": location_id,
            "source_location_id": str(location_id),
            "country_code": "us",
            **dict(zip(columns, raw)),
        }
        for location_id, raw in enumerate(cases)
    ]
    standardised_df = standardise_addresses(
        make_dataframe(spark, schemas.LOCATION, rows)
    )
    assert_rows_equal(
        standardised_df.select(
            "location_id", "country_code", "county", "city", "street", "postal_code"
        ),
        [
            (location_id, "US", *expected)
            for location_id, expected in enumerate(cases.values())
        ],
    )


@pytest.mark.parametrize(
    ("hot_key_rows", "hot_look_ups"), [(HOT_KEY_ROWS.default, 0), (2, 1)]
)
def test_join_comparison_does_not_broadcast_based_on_file_size(
    spark, tmp_path, hot_key_rows, hot_look_ups
):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS.key, hot_key_rows)
    columns = ("location_id", "source_location_id", "country_code", "county")
    locations = [
        (1, "a", "US", "CO"),
        (2, "a", "US", "CO"),
        (3, None, "US", None),
        (4, "b", "CA", "ON"),
    ]
    location_by_evse = {1: 2, 2: 3, 3: 3, 5: 3, 6: 99}
    data_dir = write_tables(
        tmp_path,
        charger_location=[dict(zip(columns, row)) for row in locations],
        charger_evse=[
            {"evse_id": evse_id, "location_id": location_id}
            for evse_id, location_id in location_by_evse.items()
        ],
        charger_connector=[
            {"evse_id": evse_id} for evse_id in (1, 1, 2, 3, 4, 5, 6, 7)
        ],
    )
    result_df = gold_join_comparison(session, data_dir)
    assert_rows_equal(
        result_df.collect(),
        [("US", "CO", 3, 2, 2), ("US", None, 1, 3, 0), ("CA", "ON", 1, 0, 0)],
    )
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("BroadcastHashJoin") == hot_look_ups


def test_site_summary_is_partitioned_by_country(spark, lake, sample_dir):
    summary_df = overview.store_site_summary(
        lake, Network.read(spark, sample_dir)
    ).read()
    partitions_df = summary_df.selectExpr(
        "country_code", "regexp_extract(input_file_name(), '/country=([^/]*)/')"
    )
    partitions = (
        partitions_df.filter("country_code RLIKE '^[A-Z]+$'").distinct().collect()
    )
    assert len(partitions) > 1 and all(
        country_code == partition_value for country_code, partition_value in partitions
    )


def test_finds_heavy_hitters_among_many_rare_values(spark):
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "IF(id % 200 = 0, -1, IF(id < 400, -2, id)) AS n"
    )
    assert_rows_equal(find_heavy_hitters(df, ["n"], share=0.005), [("n", "-1", 500)])


def test_large_distinct_estimate_is_within_tolerance_and_ignores_order_and_duplicates(
    spark,
):
    unique_df = spark.range(0, 50_000, 1, 1)
    duplicated_df = spark.range(0, 150_000, 1, 7).selectExpr("49999 - id % 50000 AS id")
    estimates = {
        df.agg(sketches.distinct_estimate("id")).first()[0]
        for df in (unique_df, duplicated_df)
    }
    assert len(estimates) == 1 and estimates.pop() == pytest.approx(50_000, rel=0.03)


def test_daily_sketches_handle_late_and_duplicate_deliveries(spark, lake):
    first_batch = [make_delivery(1, 1, 0), make_delivery(2, 2, 2 * MINUTES_PER_DAY)]
    second_batch = [make_delivery(1, 1, 0), make_delivery(3, 3, 5)]
    for deliveries in (first_batch, second_batch):
        table = sketches.upsert_daily_sketches(
            lake, make_dataframe(spark, schemas.DELIVERY_SCHEMA, deliveries)
        )
    expected = [
        (date(2025, 1, 1), 2, 2, 2),
        (date(2025, 1, 2), 0, 2, 2),
        (date(2025, 1, 3), 1, 3, 3),
    ]
    assert_rows_equal(sketches.rolling_sites(table.read()), expected)


def test_rebuilding_one_month_leaves_other_months_unchanged(spark, lake):
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    deliveries = [make_delivery(1, 1, 0), make_delivery(2, 1, 40 * MINUTES_PER_DAY)]
    versions.rebuild_month_ends(
        lake, make_dataframe(spark, schemas.DELIVERY_SCHEMA, deliveries)
    )
    versions.rebuild_month_ends(
        lake,
        make_dataframe(
            spark, schemas.DELIVERY_SCHEMA, [*deliveries, make_delivery(3, 2, 0)]
        ),
        [february],
    )
    assert_rows_equal(
        versions.read_month_ends(lake).select("month", "sites"),
        [(january, 1), (february, 2)],
    )
