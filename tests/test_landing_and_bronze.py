"""Tests for landing API responses as files and loading them into bronze. Corrupt inputs are synthetic."""

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from chargelake import schemas
from chargelake.errors import ColumnCollisionError
from chargelake.plans import landing
from chargelake.plans.bronze import (
    POSITION_COLUMN,
    load_bronze,
    parse_lines,
    quarantine_table,
)
from chargelake.plans.documents import export_sites
from chargelake.quality.landed_files import infer_paths
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.odd_tables import EdgeCaseRowGenerator
from tests.support.rows import (
    BRONZE_SCHEMA,
    NEXT_RUN_TIME,
    RUN_TIME,
    START_TIME,
    make_dataframe,
    make_response,
    write_json_tree,
)


def test_rerun_overwrites_only_its_own_batch(spark, lake):
    later_run_at = START_TIME + timedelta(days=7, seconds=7509)
    initial_responses = [
        make_response(1, [{"ID": 1}, {"ID": 1}]),
        make_response(2, '[{"ID": 2}'),
        make_response(3, [], 503, later_run_at),
    ]
    assert (
        landing.land(
            lake, make_dataframe(spark, schemas.API_RESPONSE_SCHEMA, initial_responses)
        )
        == 2
    )
    rejected_df = landing.read_rejected(lake).select("reason", "body")
    assert_rows_equal(rejected_df, [("bad_body", '[{"ID": 2}'), ("bad_status", "[]")])

    for _ in range(2):
        assert (
            landing.land(
                lake,
                make_dataframe(
                    spark,
                    schemas.API_RESPONSE_SCHEMA,
                    [make_response(4, [{"ID": 4}], run_at=later_run_at)],
                ),
            )
            == 1
        )
    expected = [
        ("data_2025-01-01T00_00_00Z", 1),
        ("data_2025-01-01T00_00_00Z", 1),
        ("data_2025-01-08T02_05_09Z", 4),
    ]
    assert_rows_equal(landing.read_landed(lake).select("batch", "id"), expected)
    assert_rows_equal(landing.read_rejected(lake).select("response_id"), [(2,)])
    files = Path(landing.document_tree(lake).absolute_path()).glob(
        "data_2025-01-08*/*.json"
    )
    assert [file.read_text() for file in files] == ['{"ID":4}\n']


def test_bronze_load_quarantines_invalid_lines_and_is_idempotent(spark, lake, tmp_path):
    site = {"ID": 1, "Connections": [{"ID": 9}, {"ID": 8}]}
    files = {
        "a/b/deep.json": [site, "", "{cut", {"UUID": "u"}],
        "top.json": [{"ID": "x"}, {"ID": 1}],
        "no.txt": [site],
    }
    tree = write_json_tree(spark, tmp_path / "tree", files)
    for _ in range(2):
        table = load_bronze(lake, tree, RUN_TIME)
    bronze_df = table.read().select("connections_id", POSITION_COLUMN, "storage_path")
    assert_rows_equal(
        bronze_df, [(None, 1, tree.path), (8, 2, tree.path), (9, 3, tree.path)]
    )
    assert_rows_equal(
        quarantine_table(lake).read(),
        [
            ("a/b/deep.json", "not_an_object", "{cut"),
            ("a/b/deep.json", "no_id", '{"UUID": "u"}'),
            ("top.json", "wrong_type", '{"ID": "x"}'),
        ],
    )


def generate_corrupt_json(generator: EdgeCaseRowGenerator, make_payload) -> list[str]:
    """Fuzz serialised JSON payloads by inserting fragments, deleting characters, truncating and splicing."""
    fragments = [
        "",
        *'",:{}[]0-.\\\t\x00',
        "null",
        "NaN",
        "e5",
        "[]",
        "{}",
        '"ID":1,',
        "9" * 20,
    ]

    def pick_split_offset(text: str) -> int:
        return generator.pick(
            [index for index, char in enumerate(text) if char in "{[,]}"] + [len(text)]
        )

    fuzzed_texts = []
    for _ in range(3000):
        base_json = json.dumps(make_payload())
        other_json = json.dumps(make_payload())
        offset = generator.random.randint(0, len(base_json))
        fuzzed_texts.append(
            base_json[:offset]
            + generator.pick(fragments)
            + base_json[offset + generator.pick([0, 0, 1, 4]) :]
        )
        fuzzed_texts.append(
            generator.pick(
                [
                    base_json[
                        pick_split_offset(base_json) : pick_split_offset(base_json)
                    ],
                    base_json[: pick_split_offset(base_json)]
                    + other_json[pick_split_offset(other_json) :],
                ]
            )
        )
    return fuzzed_texts


def test_fuzzed_line_validation_matches_strict_parser(spark):
    generator = EdgeCaseRowGenerator()
    lines = [
        *generate_corrupt_json(generator, generator.document),
        '{"ID":5},{"ID":6}],"UserComments":[{"ID":7}',
        '{"ID":5},"value":{}',
    ]
    parsed_df = parse_lines(
        make_dataframe(spark, "line string", [(line,) for line in lines])
    ).select("line", "accepted")
    assert_rows_equal(
        parsed_df, [(line, brute_force.is_site_line(line)) for line in lines]
    )


def test_fuzzed_response_body_validation_matches_strict_parser(spark):
    def is_array_of_objects(value) -> bool:
        return isinstance(value, list) and all(
            isinstance(element, dict) for element in value
        )

    generator = EdgeCaseRowGenerator()
    bodies = [
        *generate_corrupt_json(
            generator, lambda: [generator.document(), generator.document()]
        ),
        '[{"ID":8}],[{"ID":9}]],"x":[1',
    ]
    validated_df = landing.split_responses(
        make_dataframe(
            spark,
            schemas.API_RESPONSE_SCHEMA,
            [make_response(1, body) for body in bodies],
        )
    )
    expected = [
        (body, is_array_of_objects(brute_force.parse_strict_json(body)))
        for body in bodies
    ]
    assert_rows_equal(validated_df.selectExpr("body", "reason IS NULL"), expected)


def test_landing_and_bronze_load_preserve_numeric_precision(spark, lake):
    document = """{"ID": 1, "Long": 12345678901234567.89, "Huge": 1e400, "Plain": 0.30000000000000004, "Note": "1.50",
        "AddressInfo": {"Postcode": 12345678.50, "Town": [1.10, {"a": -2E-400}], "Latitude": 1.5e1}}"""
    landing.land(
        lake,
        make_dataframe(
            spark, schemas.API_RESPONSE_SCHEMA, [make_response(1, f"[{document}]")]
        ),
    )
    landed_document = landing.read_landed(lake).first().document
    assert json.loads(landed_document, parse_float=Decimal) == json.loads(
        document, parse_float=Decimal
    )

    address = {
        "postcode": "12345678.50",
        "town": '[1.10,{"a":-2E-400}]',
        "latitude": 15.0,
    }
    declared_fields = {f"addressinfo_{name}": value for name, value in address.items()}
    inferred_fields = {
        "long": "12345678901234567.89",
        "huge": "1e400",
        "plain": 0.30000000000000004,
        "note": "1.50",
    }
    for open_schema, expected in (
        (False, declared_fields),
        (True, declared_fields | inferred_fields),
    ):
        table = load_bronze(lake, landing.document_tree(lake), RUN_TIME, open_schema)
        assert_rows_equal(table.read().select(*expected), [expected])


def test_string_column_allows_any_number_of_nested_keys(spark, lake, tmp_path):
    wide_object = {f"key{i}": i for i in range(5001)}
    sites = [
        {"ID": 1, "Meta": "x"},
        {"ID": 2, "Meta": wide_object, "UUID": wide_object},
    ]
    tree = write_json_tree(spark, tmp_path / "tree", {"1.json": sites})
    bronze_df = load_bronze(lake, tree, RUN_TIME, open_schema=True).read()
    expected_json = json.dumps(wide_object, separators=(",", ":"))
    assert len(bronze_df.columns) == len(BRONZE_SCHEMA) + 1
    assert_rows_equal(
        bronze_df.select("meta", "uuid"), [("x", None), (expected_json, expected_json)]
    )


def test_infers_paths_at_any_depth_without_python_udfs(spark):
    nested_json = '{"a":[' * 150 + "true" + "]}" * 150
    lines = [
        nested_json,
        '{"n": "x", "n": -9223372036854775808, "b.c": "{", "b": {"c": 1}}',
        '{"e": [1e2, 2, null, [], {}]}',
    ]
    paths_df = infer_paths(
        make_dataframe(
            spark, "line string", [(line,) for line in [*lines, lines[2], "[1]"]]
        ),
        "line",
    )
    expected = [("n", "bigint", 1, 1), ("b.c", "string", 2, 1), ("e[]", "double", 4, 2)]
    assert_rows_equal(paths_df, [(".".join(["a[]"] * 150), "boolean", 1, 1), *expected])
    assert not any(
        node in get_physical_plan(paths_df)
        for node in ("Python", "InArrow", "InPandas")
    )


def test_open_schema_adds_columns_without_data_loss(spark, lake, tmp_path):
    load_bronze(
        lake,
        write_json_tree(spark, tmp_path / "tree", {"1.json": [{"ID": 1}]}),
        RUN_TIME,
        open_schema=True,
    )
    new_sites = [
        {"ID": 2, "Cost": 2, "Serial": 2**60, "Note": [1]},
        {"ID": 3, "Cost": 0.5, "Serial": 0.5, "Note": "x"},
    ]
    tree = write_json_tree(spark, tmp_path / "tree", {"2.json": new_sites})
    bronze_df = (
        load_bronze(lake, tree, NEXT_RUN_TIME, open_schema=True)
        .read()
        .select("id", "cost", "serial", "note")
    )
    assert_rows_equal(
        bronze_df,
        [(1, None, None, None), (2, 2.0, str(2**60), "[1]"), (3, 0.5, "0.5", "x")],
    )


@pytest.mark.parametrize("field", ["StatusType_Title", "source_name"])
def test_open_schema_rejects_column_name_collision(spark, lake, tmp_path, field):
    tree = write_json_tree(
        spark, tmp_path / "tree", {"1.json": [{"ID": 1, field: "x"}]}
    )
    with pytest.raises(ColumnCollisionError, match=field.lower()):
        load_bronze(lake, tree, RUN_TIME, open_schema=True)


def test_documents_round_trip_through_flattening_and_repeated_export(
    spark, lake, tmp_path
):
    connections = [
        {"ID": 2, "PowerKW": 7.5},
        {"ID": 1, "ConnectionType": {"Title": 'a "b"\n🔌'}},
    ]
    sites = [
        {
            "ID": 1,
            "UUID": "u",
            "Connections": connections,
            "UserComments": [{"ID": 5, "Tags": ["y", "x"]}],
        }
    ]
    bronze_df = load_bronze(
        lake,
        write_json_tree(spark, tmp_path / "tree", {"1.json": [*sites, {"ID": 2}]}),
        RUN_TIME,
    ).read()
    export_sites(lake, bronze_df)
    expected_site = (
        1,
        "u",
        None,
        [(1, 'a "b"\n🔌', None), (2, None, 7.5)],
        [(5, None, ["x", "y"])],
    )
    assert_rows_equal(
        export_sites(lake.reopened(), bronze_df).read(),
        [expected_site, (2, None, None, [], [])],
    )
