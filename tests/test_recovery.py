"""Tests for replaying the bronze quarantine. All malformed documents are synthetic."""

import json
import random

import pytest

from chargelake.errors import DataError
from chargelake.functions.json_text import parse_json_permissive
from chargelake.plans.bronze import (
    POSITION_COLUMN,
    bronze_table,
    load_bronze,
    parse_lines,
    quarantine_table,
)
from chargelake.plans.recovery import replay_quarantine
from chargelake.schemas import SITE_DOCUMENT_SCHEMA
from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.failures import stopping_before_publishing
from tests.support.rows import NEXT_RUN_TIME, RUN_TIME, make_dataframe, write_json_tree

BAD_POWER_DOCUMENT = {
    "ID": 1,
    "Connections": [{"ID": 3, "PowerKW": "7,2 kW", "Amps": 16}, "plug"],
}
LINES = [
    {"ID": 1, "Connections": [{"ID": 9, "Amps": 32}]},
    BAD_POWER_DOCUMENT,
    BAD_POWER_DOCUMENT,
    {"ID": 2, "NumberOfPoints": "two"},
    {"ID": "3"},
    {"UUID": "no id"},
    '{"ID": 4',
]
COMPARED_COLUMNS = ("id", POSITION_COLUMN, "connections_id", "connections_amps")
EXISTING_ROWS = [(1, 1, 9, 32)]
RECOVERED_ROWS = [
    (1, 2, None, None),
    (1, 3, None, None),
    (1, 4, 3, 16),
    (1, 5, 3, 16),
    (2, 1, None, None),
]
LEFT = [("a/b.json", reason) for reason in ("wrong_type", "no_id", "not_an_object")]


@pytest.fixture
def tree(spark, tmp_path):
    return write_json_tree(spark, tmp_path / "tree", {"a/b.json": LINES})


def test_permissive_parse_nulls_only_values_that_do_not_match_schema(spark):
    scalars = [
        None,
        True,
        7,
        -1,
        2**63,
        2.5,
        3.0,
        "",
        "7",
        "2.5",
        "NaN",
        '{"ID":1}',
        "[1]",
        'a": "b\\',
        "é\n",
    ]
    rng = random.Random(1)

    def generate_value(data_type):
        if rng.random() < 0.25:
            return rng.choice([*scalars, [], {}, scalars, {"b": 1.5, "a": ["x"]}])
        return generate_from_schema(data_type)

    def generate_from_schema(data_type):
        if hasattr(data_type, "names"):
            return {
                field.name: generate_value(field.dataType)
                for field in data_type
                if rng.random() < 0.9
            }
        if hasattr(data_type, "elementType"):
            return [
                generate_value(data_type.elementType) for _ in range(rng.randrange(3))
            ]
        return rng.choice(scalars)

    documents = [generate_from_schema(SITE_DOCUMENT_SCHEMA) for _ in range(500)]
    lines_df = make_dataframe(
        spark, "number int, line string", enumerate(map(json.dumps, documents))
    )
    parsed_df = lines_df.select(
        "number", parse_json_permissive("line", SITE_DOCUMENT_SCHEMA).alias("document")
    )
    assert_rows_equal(parsed_df, enumerate(map(brute_force.fitting_parts, documents)))


def test_permissive_parse_matches_bronze_parser_for_valid_document(spark):
    site = {
        "ID": 1,
        "UUID": "😀",
        "GeneralComments": {"b": ["😀", 1.5], "a": None},
        "Connections": [{"PowerKW": 7}],
    }
    parsed_df = parse_lines(
        make_dataframe(
            spark,
            "line string",
            [(json.dumps(site),), (json.dumps(site, ensure_ascii=False),)],
        )
    )
    assert_rows_equal(
        parsed_df.select(parse_json_permissive("line", SITE_DOCUMENT_SCHEMA)),
        parsed_df.filter("accepted").select("document"),
    )


def test_permissive_parse_preserves_numeric_literals_in_string_fields(spark):
    lines_df = make_dataframe(
        spark,
        "line string",
        [('{"ID": 1.0, "UUID": 12345678.50, "DatePlanned": [1e400]}',)],
    )
    parsed_df = lines_df.select(
        parse_json_permissive("line", SITE_DOCUMENT_SCHEMA).alias("site")
    )
    assert_rows_equal(
        parsed_df.select("site.ID", "site.UUID", "site.DatePlanned"),
        [(None, "12345678.50", "[1e400]")],
    )


@pytest.mark.parametrize("open_schema", [False, True])
def test_replay_is_idempotent_and_does_not_rewrite_existing_files(
    lake, tree, open_schema
):
    original_files = set(
        load_bronze(lake, tree, RUN_TIME, open_schema).read().inputFiles()
    )
    appended_df = replay_quarantine(lake, NEXT_RUN_TIME, tree.path)
    assert_rows_equal(appended_df.select(*COMPARED_COLUMNS), RECOVERED_ROWS)
    assert_rows_equal(
        appended_df.select("ingest_timestamp", "storage_path").distinct(),
        [(NEXT_RUN_TIME, tree.path)],
    )
    assert replay_quarantine(lake, NEXT_RUN_TIME, tree.path).isEmpty()

    assert original_files < set(bronze_table(lake).read().inputFiles())
    assert_rows_equal(
        bronze_table(lake).read().select(*COMPARED_COLUMNS),
        EXISTING_ROWS + RECOVERED_ROWS,
    )
    assert_rows_equal(quarantine_table(lake).read().select("file_path", "reason"), LEFT)


@pytest.mark.parametrize("table", ["recovered_rows", "quarantined_lines"])
def test_interrupted_replay_resumes_without_duplicating_rows(lake, tree, table):
    load_bronze(lake, tree, RUN_TIME)
    with stopping_before_publishing(table):
        replay_quarantine(lake, RUN_TIME, tree.path)
    reopened_lake = lake.reopened()
    assert_rows_equal(
        replay_quarantine(reopened_lake, NEXT_RUN_TIME, tree.path).select(
            *COMPARED_COLUMNS
        ),
        RECOVERED_ROWS,
    )
    assert_rows_equal(
        bronze_table(reopened_lake).read().select(*COMPARED_COLUMNS),
        EXISTING_ROWS + RECOVERED_ROWS,
    )
    assert_rows_equal(
        quarantine_table(reopened_lake).read().select("file_path", "reason"), LEFT
    )


def test_replay_rejects_quarantine_from_incomplete_load(lake, tree):
    load_bronze(lake, tree, RUN_TIME)
    with stopping_before_publishing("bronze_poi"):
        load_bronze(lake, tree, NEXT_RUN_TIME)
    with pytest.raises(DataError, match="one finished load"):
        replay_quarantine(lake.reopened(), NEXT_RUN_TIME, tree.path)
