"""Tests for failure recovery and idempotency of silver loads, and for the downstream gold tables."""

from datetime import date
from decimal import Decimal

import pytest

from chargelake.errors import IntegrityError
from chargelake.operators.zones import ZoneIndex
from chargelake.plans import entities, maintenance, silver, stable_merges, state_counts
from chargelake.plans.bronze import bronze_table
from chargelake.plans.gold import GoldViews, gold_commissioned_over_time
from chargelake.plans.silver import SilverLoad, silver_table, read_network
from chargelake.sources.dataset import Dataset
from chargelake.sources.lakehouse import Lakehouse
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.failures import stopping_before_publishing
from tests.support.rows import (
    BRONZE_SCHEMA,
    NEXT_RUN_TIME,
    RUN_TIME,
    START_TIME,
    make_bronze_row,
    make_dataframe,
    make_single_zone_df,
)

IN_ZONE_COORDINATES = {"addressinfo_latitude": 40.0, "addressinfo_longitude": -100.0}
BRONZE_ROWS = [
    make_bronze_row(
        1,
        1,
        addressinfo_id=7,
        numberofpoints=2,
        connections_id=10,
        connections_powerkw=7.005,
        **IN_ZONE_COORDINATES,
    ),
    make_bronze_row(
        1,
        2,
        addressinfo_id=7,
        numberofpoints=2,
        connections_id=11,
        connections_voltage=2**31,
    ),
    make_bronze_row(
        2, addressinfo_id=None, uuid=None, connections_currenttype_title="DC"
    ),
    make_bronze_row(3, numberofpoints=0, connections_id=12),
]


def populate_lakehouse(lake, bronze_rows=None, **rows_per_entity) -> None:
    if bronze_rows is not None:
        bronze_table(lake).replace(
            make_dataframe(lake.spark, BRONZE_SCHEMA, bronze_rows)
        )
    for entity, rows in rows_per_entity.items():
        silver_table(lake, entity).replace(
            make_dataframe(lake.spark, silver.SCHEMAS[entity], rows)
        )


def test_interrupted_load_resumes_with_original_ids_and_merges_exactly_once(
    spark, lake
):
    populate_lakehouse(lake, BRONZE_ROWS)
    with stopping_before_publishing("charger_evse"):
        SilverLoad(lake, RUN_TIME, make_single_zone_df(spark)).run()
    assert silver_table(lake, "evse").read().isEmpty()
    populate_lakehouse(lake, [make_bronze_row(0), *BRONZE_ROWS])
    for _ in range(2):
        SilverLoad(lake.reopened(), RUN_TIME, make_single_zone_df(spark)).run()

    network = read_network(lake.reopened())
    assert_rows_equal(
        network.locations.select("location_id", "source_location_id", "timezone"),
        [
            (1, None, "None"),
            (2, "site-3", "None"),
            (3, "site-1", "Plains"),
            (4, "site-1", "None"),
        ],
    )
    assert_rows_equal(
        network.evses.select("evse_id", "location_id", "source_evse_id"),
        [
            (1, 3, "site-1-1"),
            (2, 3, "site-1-2"),
            (3, 4, "site-1-1"),
            (4, 4, "site-1-2"),
            (5, 1, "None-1"),
        ],
    )
    assert_rows_equal(
        network.connectors.select(
            "connector_id", "evse_id", "source_connector_id", "voltage", "power_kw"
        ),
        [
            (10, 1, "site-1-1", None, Decimal("7.01")),
            (11, 3, "site-1-2", None, None),
            (None, 5, "None-1", None, None),
        ],
    )
    assert_rows_equal(
        silver.overflowing_ratings_table(lake).read(), [(11, "voltage", float(2**31))]
    )


def test_silver_load_registers_sql_functions(spark):
    session = spark.newSession()
    lake = Lakehouse.temporary(session)
    bronze_table(lake).replace(make_dataframe(session, BRONZE_SCHEMA, []))
    SilverLoad(lake, RUN_TIME, make_single_zone_df(session), targets=("evse",)).run()
    function_calls = "create_source_evse_ids('u', 2), create_source_connector_ids('u', 3), get_timezone(0, 0)"
    assert_rows_equal(
        session.sql(f"SELECT {function_calls}"), [(["u-1", "u-2"], ["u-3"], "None")]
    )


def test_commissioning_months_are_sorted_ascending(spark, sample_dir):
    months = [
        row.month for row in gold_commissioned_over_time(spark, sample_dir).collect()
    ]
    assert len(months) > 10 and months == sorted(set(months))


def test_silver_plans_avoid_python_udfs_single_partitions_and_unused_columns(
    spark, sample_dir
):
    dataset = Dataset(spark, sample_dir)
    numbered_bronze = entities.numbered_bronze(dataset.bronze, silver.ENTITIES)
    locations_df = entities.location_rows(
        numbered_bronze, ZoneIndex.build(dataset.polygons), RUN_TIME
    )
    connectors_df = entities.connector_rows(
        entities.deduplicate_connections(numbered_bronze), RUN_TIME
    )
    for df in (
        locations_df,
        entities.evse_rows(numbered_bronze, RUN_TIME),
        connectors_df,
    ):
        plan = get_physical_plan(df)
        assert not any(
            token in plan
            for token in ("Python", "SinglePartition", "NestedLoop", "generalcomments")
        )


def test_site_with_many_evses_is_exploded_across_multiple_partitions(spark):
    bronze_df = make_dataframe(
        spark,
        BRONZE_SCHEMA,
        [
            make_bronze_row(1),
            make_bronze_row(2, numberofpoints=60_001),
            make_bronze_row(3),
        ],
    )
    evses_df = entities.evse_rows(
        entities.numbered_bronze(bronze_df, ["evse"]), RUN_TIME
    )
    stats_df = evses_df.selectExpr("*", "spark_partition_id() AS task").selectExpr(
        "count(*)",
        "count(DISTINCT evse_id)",
        "count(DISTINCT source_evse_id)",
        "max(evse_id)",
        "count(DISTINCT task)",
    )
    *evse_stats, num_partitions = stats_df.first()
    assert evse_stats == [60_003] * 4 and num_partitions > 2


def test_orphans_are_reported(spark, lake):
    populate_lakehouse(lake, evse=[{"evse_id": 1, "location_id": 5}])
    with pytest.raises(IntegrityError, match="1 value.* of location_id"):
        read_network(lake).require_parents()


def test_gold_views_push_down_country_filter(lake):
    locations = [
        {"location_id": 1, "country_code": "US"},
        {"location_id": 2, "country_code": "C'A", "city": "Dell"},
    ]
    populate_lakehouse(
        lake,
        location=locations,
        connector=[{"evse_id": 1}, {"evse_id": 2, "power_type": "DC"}],
    )
    GoldViews(lake).publish()
    view_df = GoldViews(lake, "C'A").publish().read("gold_count_by_state")
    assert "(country_code#" in get_physical_plan(
        view_df
    ) and "postal_code" not in get_physical_plan(view_df)
    assert_rows_equal(view_df, [(None, "Dell", 1, "DC")])


def test_incremental_counts_apply_connector_changes_exactly_once(lake):
    locations = [
        {
            "location_id": location_id,
            "country_code": "US",
            "city": f"city {location_id}",
        }
        for location_id in (1, 5, 9)
    ]
    populate_lakehouse(
        lake,
        BRONZE_ROWS,
        location=locations,
        connector=[{"connector_id": 10, "evse_id": 9}],
    )
    state_counts.store_counts(lake)
    SilverLoad(lake, RUN_TIME, targets=("connector",), record_changes=True).run()
    for _ in range(2):
        counts_table = state_counts.apply_connector_changes(lake.reopened(), RUN_TIME)
    assert_rows_equal(
        counts_table.read(), [(None, "city 1", 1, "Unknown"), (None, "city 5", 1, "DC")]
    )
    assert_rows_equal(counts_table.read(), GoldViews(lake).read("gold_count_by_state"))
    with pytest.raises(ValueError, match="do not follow"):
        state_counts.apply_connector_changes(lake, NEXT_RUN_TIME)


def test_incremental_counts_reject_changes_after_skipped_load(lake):
    populate_lakehouse(lake, BRONZE_ROWS, connector=[])
    state_counts.store_counts(lake)
    silver_table(lake, "connector").replace(
        silver_table(lake, "connector").read(), "skipped"
    )
    SilverLoad(lake, RUN_TIME, targets=("connector",), record_changes=True).run()
    with pytest.raises(ValueError, match="do not follow"):
        state_counts.apply_connector_changes(lake, RUN_TIME)


def test_merging_new_sites_preserves_existing_ids_and_created_timestamps(spark, lake):
    stable_merges.merge_sites(
        lake, make_dataframe(spark, BRONZE_SCHEMA, BRONZE_ROWS), RUN_TIME, ids_taken=100
    )
    for _ in range(2):
        stable_merges.merge_sites(
            lake,
            make_dataframe(spark, BRONZE_SCHEMA, [make_bronze_row(0), *BRONZE_ROWS]),
            NEXT_RUN_TIME,
        )
        assert_rows_equal(
            stable_merges.site_table(lake)
            .read()
            .select("source_location_id", "location_id", "created"),
            [
                ("site-1", 101, RUN_TIME),
                ("site-3", 102, RUN_TIME),
                ("site-0", 103, NEXT_RUN_TIME),
            ],
        )
    assert_rows_equal(
        stable_merges.rows_without_uuid_table(lake).read().select("id"), [(2,)]
    )


def test_connector_merge_is_idempotent(spark, lake):
    bronze_df = make_dataframe(spark, BRONZE_SCHEMA, BRONZE_ROWS)
    stable_merges.merge_connectors(lake, bronze_df, RUN_TIME)
    original_df = stable_merges.current_connector_table(lake).read()
    assert_rows_equal(
        stable_merges.merge_connectors(lake, bronze_df, NEXT_RUN_TIME).select("action"),
        [("unchanged",)] * 3,
    )
    assert_rows_equal(stable_merges.current_connector_table(lake).read(), original_df)


def test_decommissioning_missing_sites_resumes_after_failure_between_tables(
    spark, lake
):
    earlier_decommission_date = date(2020, 1, 1)
    uuids = {1: "site-1", 2: "gone", 3: None}
    populate_lakehouse(
        lake,
        location=[
            {
                "location_id": location_id,
                "source_location_id": uuid,
                "modified": START_TIME,
            }
            for location_id, uuid in uuids.items()
        ],
        evse=[
            {"evse_id": 1, "location_id": 2},
            {
                "evse_id": 2,
                "location_id": 2,
                "decommissioned": earlier_decommission_date,
            },
        ],
    )
    bronze_df = make_dataframe(spark, BRONZE_SCHEMA, BRONZE_ROWS)
    with stopping_before_publishing("charger_evse"):
        maintenance.mark_missing_sites_decommissioned(lake, bronze_df, RUN_TIME)
    maintenance.mark_missing_sites_decommissioned(lake.reopened(), bronze_df, RUN_TIME)

    network = read_network(lake)
    decommissioned_status = (RUN_TIME.date(), RUN_TIME)
    status_columns = ("decommissioned", "modified")
    assert_rows_equal(
        network.locations.select("location_id", *status_columns),
        [(1, None, START_TIME), (2, *decommissioned_status), (3, None, START_TIME)],
    )
    assert_rows_equal(
        network.evses.select("evse_id", *status_columns),
        [(1, *decommissioned_status), (2, earlier_decommission_date, None)],
    )


def test_interrupted_compaction_leaves_no_orphans_and_resumes(lake):
    populate_lakehouse(
        lake,
        location=[
            {"location_id": location_id, "source_location_id": uuid}
            for location_id, uuid in enumerate(["a", "a", None, None])
        ],
        evse=[
            {
                "evse_id": 10 + location_id,
                "location_id": location_id,
                "source_evse_id": "point",
            }
            for location_id in range(4)
        ],
        connector=[
            {"connector_id": 1, "evse_id": 11},
            {"connector_id": None, "evse_id": 13},
        ],
    )
    with stopping_before_publishing("charger_location"):
        maintenance.compact(lake, RUN_TIME)
    read_network(lake).require_parents()
    maintenance.compact(lake.reopened(), RUN_TIME)

    network = read_network(lake)
    assert_rows_equal(network.locations.select("location_id"), [(0,), (2,), (3,)])
    assert_rows_equal(
        network.evses.select("evse_id", "location_id"), [(10, 0), (12, 2), (13, 3)]
    )
    assert_rows_equal(
        network.connectors.select("connector_id", "evse_id"), [(1, 10), (None, 13)]
    )
    assert_rows_equal(
        maintenance.survivor_table(lake, "evse").read(),
        [(10, 10), (11, 10), (12, 12), (13, 13)],
    )
