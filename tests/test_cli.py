"""Tests for the CLI, run in the shared test Spark session."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from chargelake.cli import main
from chargelake.plans.gold import GoldViews
from chargelake.plans.runs import run_summary
from chargelake.plans.silver import silver_table
from chargelake.plans.stable_merges import current_connector_table, site_table
from chargelake.reports.overview import site_summary
from chargelake.sources.lakehouse import Lakehouse
from chargelake.streaming.bronze_ingest import BronzeIngest
from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    NEXT_RUN_TIME,
    RUN_TIME,
    make_response,
    write_tables,
    write_json_tree,
)


@pytest.fixture
def command(lake):
    return lambda *args: main(
        [*args, "--root", lake.root.path, "--prefix", lake.prefix]
    )


@pytest.fixture
def inputs(tmp_path) -> tuple[list[str], list[str]]:
    """Return the --responses and --polygons arguments for a site with two connections, one of which has no ID."""
    site = {
        "ID": 1,
        "UUID": "u",
        "AddressInfo": {"Country": {"ISOCode": "CA"}},
        "Connections": [{"ID": 5}, {}],
    }
    data_dir = write_tables(tmp_path, api_responses=[make_response(1, [site])])
    return ["--responses", f"{data_dir}/api_responses.parquet"], [
        "--polygons",
        f"{data_dir}/tz_polygons.parquet",
    ]


def test_pipeline_is_idempotent_for_same_run_time_and_reloads_for_new_run_time(
    lake, command, inputs
):
    response_args, polygon_args = inputs
    for _ in range(2):
        command(
            "run",
            *response_args,
            *polygon_args,
            "--run-time",
            "2025-07-01T00:00:00Z",
            "--country",
            "CA",
        )
    assert_rows_equal(
        run_summary(GoldViews(lake.reopened())), [(2, 2, 2, 1, 2, None, 0)]
    )
    command("refresh", *polygon_args, "--run-time", "2025-07-08")
    assert_rows_equal(
        run_summary(GoldViews(lake.reopened())), [(2, 2, 3, 2, 0, None, 0)]
    )


def test_layer_and_maintenance_commands_run_individually(lake, command, inputs, capsys):
    response_args, polygon_args = inputs
    for step in (
        ["land", *response_args],
        ["bronze"],
        ["validate"],
        ["silver", *polygon_args],
        ["merge-stable"],
    ):
        command(*step)
    command("close-missing")
    command("compact")
    command("gold", "--country", "CA", "--through-evse")
    assert_rows_equal(GoldViews(lake).read("gold_kpis"), [(1, None, 0)])
    assert_rows_equal(
        site_table(lake).read().select("source_location_id", "location_id"), [("u", 1)]
    )
    assert_rows_equal(
        site_summary(lake.spark, lake.root.path).select(
            "evse_count", "connector_count"
        ),
        [(1, 2)],
    )

    capsys.readouterr()
    command("superseded")
    folders = [
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    ]
    assert len(folders) == 2 and all(folder.is_dir() for folder in folders)


def test_initial_stable_merge_preserves_existing_silver_ids_and_created_timestamps(
    lake, command, inputs
):
    command("run", *inputs[0], *inputs[1], "--run-time", "2025-07-01T00:00:00Z")
    locations = silver_table(lake, "location")
    locations.replace(
        locations.read().withColumn("location_id", col("location_id") + 40)
    )
    command("merge-stable", "--run-time", "2025-07-08T00:00:00Z")
    assert_rows_equal(
        site_table(lake).read().select("location_id", "created", "modified"),
        [(41, RUN_TIME, NEXT_RUN_TIME)],
    )
    connectors_df = current_connector_table(lake).read()
    assert_rows_equal(
        connectors_df.select("connector_id", "created"),
        [(5, RUN_TIME), (None, RUN_TIME)],
    )


def test_show_uses_published_country_in_new_catalog(
    spark, lake, command, inputs, tmp_path
):
    command("run", *inputs[0], *inputs[1], "--country", "CA")
    output_path = str(tmp_path / "kpis")
    main(
        [
            "show",
            "gold_kpis",
            "--root",
            lake.root.path,
            "--prefix",
            f"new_{lake.prefix}",
            "--output",
            output_path,
        ]
    )
    assert_rows_equal(spark.read.parquet(output_path), [(2, None, 0)])


def test_report_includes_replayed_site_without_republishing_views(
    spark, lake, command, tmp_path
):
    # Synthetic site with a type mismatch in NumberOfPoints.
    site = {"ID": 1, "UUID": "u", "NumberOfPoints": "two", "Connections": [{"ID": 5}]}
    tree = write_json_tree(
        spark,
        tmp_path / "in",
        {"1.json": [site | {"AddressInfo": {"Country": {"ISOCode": "CA"}}}]},
    )
    for step in (
        ["bronze", "--tree", tree.path],
        ["replay", "--tree", tree.path],
        ["sync"],
    ):
        command(*step)
    command("gold", "--country", "CA", "--through-evse")
    with patch.object(Lakehouse, "publish_view", side_effect=AssertionError):
        command("report", "--output", str(tmp_path / "report"))
    populated_views = (
        "gold_count_by_state",
        "gold_count_by_power_details",
        "gold_count_by_power",
        "gold_kpis",
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_rows_equal(
        report_df.select("view_name", "total"), [(name, 1) for name in populated_views]
    )


def test_layers_and_views_support_catalog_aliases(spark, lake, command):
    command("gold", "--alias", "gold", "curated", "--alias", "gold_kpis", "us_kpis")
    assert_rows_equal(spark.table(f"{lake.prefix}curated.us_kpis"), [(0, None, 0)])


def test_stream_processes_available_files_and_terminates(
    spark, lake, command, tmp_path
):
    command(
        "stream",
        "bronze_ingest",
        "--inbox",
        write_json_tree(spark, tmp_path / "in", {"1.json": [{"ID": 3}]}).path,
    )
    assert_rows_equal(BronzeIngest(lake).read().select("id"), [(3,)])


def test_lists_and_runs_named_queries(spark, empty_dir, tmp_path, capsys):
    main(["list"])
    assert "gold_kpis: " in capsys.readouterr().out
    main(
        ["query", "gold_kpis", "--data", empty_dir, "--output", str(tmp_path / "kpis")]
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "kpis")), [(0, None, 0)])
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "nothing", "--data", empty_dir])
