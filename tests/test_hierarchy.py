"""Tests for syncing the location, EVSE and connector hierarchy."""

import pytest

from chargelake.errors import IntegrityError
from chargelake.operators.zones import ZoneIndex
from chargelake.plans.hierarchy import require_connector_site_integrity, sync_hierarchy
from chargelake.plans.silver import SCHEMAS, silver_table, read_network
from chargelake.plans.stable_merges import rows_without_uuid_table
from tests.support.compare import assert_rows_equal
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

EXISTING_ROWS = {
    "location": [
        {
            "location_id": 4,
            "source_location_id": "site-1",
            "timezone": "Old",
            "operator_location_id": "by hand",
        },
        {"location_id": 9, "source_location_id": "site-1"},
        {"location_id": 5},
        {"location_id": 6},
    ],
    "evse": [
        {
            "evse_id": 20,
            "location_id": 4,
            "source_evse_id": "site-1-1",
            "model": "by hand",
        },
        {"evse_id": 30, "location_id": 9, "source_evse_id": "site-1-1"},
        {"evse_id": 21, "location_id": 9, "source_evse_id": "site-1-7"},
    ],
    "connector": [
        {"connector_id": 10, "evse_id": 21},
        {"connector_id": 10, "evse_id": 30},
        {"evse_id": 30},
    ],
}
BRONZE_ROWS = [
    make_bronze_row(0, numberofpoints=0, connections_id=11),
    make_bronze_row(
        1,
        numberofpoints=2,
        connections_id=10,
        addressinfo_latitude=40.0,
        addressinfo_longitude=-100.0,
    ),
    make_bronze_row(2, 1, connections_id=10),
    make_bronze_row(2, 2, numberofpoints=0, connections_id=11),
    make_bronze_row(3, uuid=None, connections_id=12),
]


@pytest.fixture
def bronze(spark, lake):
    for entity, rows in EXISTING_ROWS.items():
        silver_table(lake, entity).replace(
            make_dataframe(
                spark, SCHEMAS[entity], [row | {"created": START_TIME} for row in rows]
            )
        )
    return make_dataframe(spark, BRONZE_SCHEMA, BRONZE_ROWS)


def assert_merged(lake) -> None:
    network = read_network(lake.reopened())
    assert_rows_equal(
        network.locations.select(
            "location_id", "source_location_id", "operator_location_id"
        ),
        [
            (4, "site-1", "by hand"),
            (5, None, None),
            (6, None, None),
            (10, "site-0", None),
            (11, "site-2", None),
        ],
    )
    assert_rows_equal(
        network.evses.select(
            "evse_id", "location_id", "source_evse_id", "created", "model"
        ),
        [
            (20, 4, "site-1-1", START_TIME, "by hand"),
            (21, 4, "site-1-7", START_TIME, None),
            (31, 4, "site-1-2", RUN_TIME, None),
            (32, 11, "site-2-1", RUN_TIME, None),
        ],
    )
    assert_rows_equal(
        network.connectors.select("connector_id", "evse_id", "created"),
        [(10, 20, START_TIME), (11, 32, RUN_TIME), (None, 20, START_TIME)],
    )


def test_ids_are_stable_across_loads_and_retired_ids_are_not_reused(
    spark, lake, bronze
):
    actions_df = sync_hierarchy(lake, bronze, RUN_TIME).select("evse_id", "action")
    assert_rows_equal(
        actions_df, [(20, "updated"), (21, "kept"), (31, "inserted"), (32, "inserted")]
    )
    assert_merged(lake)
    assert_rows_equal(rows_without_uuid_table(lake).read().select("id"), [(3,)])
    assert_rows_equal(
        read_network(lake).locations.select("timezone").dropna(), [("Old",)]
    )

    actions_df = sync_hierarchy(
        lake, bronze, NEXT_RUN_TIME, ZoneIndex.build(make_single_zone_df(spark))
    ).select("evse_id", "action")
    assert_rows_equal(
        actions_df, [(20, "updated"), (21, "kept"), (31, "updated"), (32, "updated")]
    )
    assert_merged(lake)
    assert_rows_equal(
        read_network(lake).locations.select("timezone").dropna(),
        [("Plains",), ("None",), ("None",)],
    )


def test_interrupted_sync_leaves_no_orphans_and_restart_assigns_same_ids(lake, bronze):
    sync_hierarchy(lake, bronze.filter("false"), START_TIME)
    with stopping_before_publishing("charger_evse"):
        sync_hierarchy(lake, bronze, RUN_TIME)
    read_network(lake.reopened()).require_parents()
    sync_hierarchy(lake.reopened(), bronze, RUN_TIME)
    assert_merged(lake)


def test_integrity_check_fails_when_connector_is_missing_or_at_wrong_site(lake, bronze):
    require_connector_site_integrity(read_network(lake), bronze.filter("id = 1"))
    for mismatch_filter in ("id = 0", "id = 2 AND connections_id = 10"):
        with pytest.raises(IntegrityError, match="own site"):
            require_connector_site_integrity(
                read_network(lake), bronze.filter(mismatch_filter)
            )
