"""Refresh all three silver tables using the source's natural keys.

Sites are keyed by UUID, charge points by site and point number, and connectors by connection id.
This keeps ids stable across loads and links every loaded connector to its own site through its EVSE.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from chargelake import schemas
from chargelake.errors import IntegrityError
from chargelake.functions.charging import charge_point_count
from chargelake.functions.ids import source_id
from chargelake.functions.times import instant, make_load_id
from chargelake.network import Network
from chargelake.operators.hot_keys import look_up, look_up_with_staging
from chargelake.operators.merge import (
    conform_to_schema,
    assign_ids_to_inserts,
    reconcile,
)
from chargelake.operators.parallel import run_in_parallel
from chargelake.operators.reduce import first_per_key
from chargelake.operators.staging import stage_with_metrics, stage
from chargelake.operators.zones import ZoneIndex
from chargelake.plans import entities, maintenance
from chargelake.plans.bronze import POSITION_COLUMN
from chargelake.plans.entities import CONNECTOR_FIELDS, COORDINATES, ROW_KEY
from chargelake.plans.silver import (
    ENTITIES,
    SCHEMAS,
    create_temp_lakehouse,
    silver_table,
    read_network,
)
from chargelake.plans.stable_merges import rows_without_uuid_table
from chargelake.sources.dataset import AS_OF, Dataset
from chargelake.sources.lakehouse import Lakehouse
from chargelake.sources.tables import StagedVersion

log = logging.getLogger(__name__)

_SYNC_PREFIX = "sync_"

_POINT_SCHEMA = schemas.extend_schema(schemas.EVSE, point_no=schemas.BIGINT)
_POINT_KEY = ["location_id", "source_evse_id"]

# Columns preserved on update: the id, the creation time, and those the source does not populate.
_PRESERVED_LOCATION_COLUMNS = (
    "location_id",
    "created",
    "operator_location_id",
    "location_sub_type",
    "decommissioned",
)
_PRESERVED_EVSE_COLUMNS = (
    "evse_id",
    "created",
    "operator_evse_id",
    "ocpi_evse_id",
    "chargepoint_id",
    "manufacturer",
    "model",
    "commissioned",
    "decommissioned",
)


def sync_hierarchy(
    lake: Lakehouse,
    bronze: DataFrame,
    run_time: datetime,
    zones: ZoneIndex | None = None,
) -> DataFrame:
    """Merge bronze into the silver tables and return the EVSEs, each with the `action` taken.

    Tables that may contain duplicates are compacted first. Bronze rows without a UUID are quarantined. Without
    `zones`, existing sites keep their time zone and new sites get null.

    Parent tables are published before their children, and merging the same rows again changes no ids and adds
    no rows, so an interrupted job is safe to rerun.

    Raises:
        IntegrityError: if a loaded connector would not resolve to its site. No merged table is published in that case.
    """
    load_id = _SYNC_PREFIX + make_load_id(run_time)
    incoming = bronze.filter("uuid IS NOT NULL").withColumn(
        "created", instant(run_time)
    )
    sites, *_ = run_in_parallel(
        lake.spark,
        lambda: stage(_sites(incoming)),
        lambda: rows_without_uuid_table(lake).replace(
            bronze.filter("uuid IS NULL"), load_id
        ),
        lambda: _is_compact(lake) or maintenance.compact(lake, run_time),
    )
    existing = read_network(lake)
    max_location_id, max_evse_id, connections = run_in_parallel(
        lake.spark,
        lambda: _get_id_high_water_mark(lake, "location", [existing.locations]),
        lambda: _get_id_high_water_mark(
            lake, "evse", [existing.evses, existing.connectors]
        ),
        lambda: stage(_get_first_connections(incoming, sites)),
    )
    drafts: dict[str, StagedVersion] = {}

    def write_draft(entity: str, df: DataFrame) -> DataFrame:
        drafts[entity] = silver_table(lake, entity).draft(
            df.select(SCHEMAS[entity].names), load_id
        )
        return drafts[entity].read()

    locations = write_draft(
        "location",
        _merge_locations(existing.locations, sites, zones, run_time, max_location_id),
    )
    sites_with_ids = sites.join(
        locations.selectExpr("source_location_id AS uuid", "location_id"), "uuid"
    )
    merged_evses = _merge_evses(existing.evses, sites_with_ids, run_time, max_evse_id)
    evses = write_draft("evse", merged_evses)
    first_evses = sites_with_ids.select(
        "uuid", "location_id", source_id("uuid", "1").alias("source_evse_id")
    )
    first_evses = first_evses.join(evses, _POINT_KEY).select("uuid", "evse_id")
    connectors = write_draft(
        "connector",
        _merge_connectors(existing.connectors, connections, first_evses, run_time),
    )

    require_connector_site_integrity(Network(locations, evses, connectors), connections)
    for entity, draft in drafts.items():
        silver_table(lake, entity).publish(draft)
    log.info("load %s has merged locations, EVSEs and connectors", load_id)
    return merged_evses.select(*schemas.EVSE.names, "action")


def require_connector_site_integrity(network: Network, connections: DataFrame) -> None:
    """Raise IntegrityError unless each connection's connector resolves via its EVSE to the site with its `uuid`."""
    expected = connections.selectExpr(
        "connections_id AS connector_id", "uuid AS source_location_id"
    )
    with_evse_id = expected.join(
        network.connectors.select("connector_id", "evse_id").distinct(),
        "connector_id",
        "left",
    )
    per_evse = with_evse_id.groupBy("evse_id", "source_location_id").count()
    with_location_id = per_evse.join(
        network.evses.select("evse_id", "location_id"), "evse_id", "left"
    )
    per_site = with_location_id.groupBy("location_id", "source_location_id").agg(
        F.sum("count").alias("connectors")
    )
    unmatched = per_site.join(
        network.locations, ["location_id", "source_location_id"], "left_anti"
    )
    if count := unmatched.agg(F.sum("connectors")).first()[0]:
        raise IntegrityError(
            f"{count} loaded connector(s) would not lead to their own site"
        )


def _is_compact(lake: Lakehouse) -> bool:
    """Return whether every table was last written by a job that leaves no duplicates."""
    histories = (silver_table(lake, entity).loads() for entity in ENTITIES)
    return all(
        loads and loads[-1].startswith((_SYNC_PREFIX, maintenance.COMPACTION_PREFIX))
        for loads in histories
    )


def _get_id_high_water_mark(
    lake: Lakehouse, entity: str, tables: Sequence[DataFrame]
) -> int:
    """Return the entity's highest id in `tables`, including pre-compaction ids so that retired ids are not reused."""
    id_dfs = (
        df.select(f"{entity}_id")
        for df in (*tables, maintenance.survivor_table(lake, entity).read())
    )
    return reduce(DataFrame.union, id_dfs).agg(F.max(f"{entity}_id")).first()[0] or 0


def _sites(incoming: DataFrame) -> DataFrame:
    """Return the site attributes from the first bronze row for each UUID."""
    location_columns = (
        name for name in entities.INPUT_COLUMNS["location"] if name != "location_id"
    )
    return first_per_key(
        incoming.select(*ROW_KEY, "numberofpoints", *location_columns),
        ["uuid"],
        ROW_KEY,
    )


def _get_first_connections(incoming: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the first bronze row for each connection id, considering only sites that have charge points."""
    with_id = incoming.filter("connections_id IS NOT NULL").select(
        *ROW_KEY, "uuid", "created", *CONNECTOR_FIELDS.values()
    )
    per_site = first_per_key(with_id, ["connections_id", "uuid"], ROW_KEY)
    sites_with_points = stage_with_metrics(
        sites.filter(charge_point_count("numberofpoints") > 0).select("uuid")
    )
    return first_per_key(
        look_up_with_staging(per_site, sites_with_points, ["uuid"], "left_semi"),
        ["connections_id"],
        ROW_KEY,
    )


def _merge_locations(
    existing: DataFrame,
    sites: DataFrame,
    zones: ZoneIndex | None,
    run_time: datetime,
    max_id: int,
) -> DataFrame:
    incoming = entities.location_rows(
        sites.withColumn("location_id", lit(None)), zones, run_time
    )
    preserved_columns = (
        _PRESERVED_LOCATION_COLUMNS
        if zones
        else (*_PRESERVED_LOCATION_COLUMNS, "timezone")
    )
    merged = reconcile(
        existing.filter("source_location_id IS NOT NULL"),
        incoming,
        ["source_location_id"],
        keep=preserved_columns,
    )
    with_ids = assign_ids_to_inserts(
        merged, "location_id", ["source_location_id"], after=max_id
    )
    return with_ids.drop("action").unionByName(
        existing.filter("source_location_id IS NULL")
    )


def _merge_evses(
    existing: DataFrame, sites: DataFrame, run_time: datetime, max_id: int
) -> DataFrame:
    """Return all EVSEs with their merge `action`. Only EVSEs in this load have a `point_no`."""
    points = entities.explode_charge_points(
        sites, task_key="xxhash64(location_id, run)"
    )
    passthrough_columns = {
        name: name for name in ("location_id", "source_evse_id", "point_no")
    }
    incoming = conform_to_schema(
        points,
        _POINT_SCHEMA,
        passthrough_columns | COORDINATES | entities.audit_columns(run_time),
    )
    target = existing.withColumn("point_no", lit(None).cast(schemas.BIGINT))
    merged = reconcile(target, incoming, _POINT_KEY, keep=_PRESERVED_EVSE_COLUMNS)
    return assign_ids_to_inserts(
        merged, "evse_id", ["location_id", "point_no"], after=max_id
    )


def _merge_connectors(
    existing: DataFrame,
    connections: DataFrame,
    first_evses: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Upsert connectors by id, attaching each to its site's first EVSE and preserving the earliest stored `created`."""
    first_seen = existing.groupBy(col("connector_id").alias("connections_id")).agg(
        F.min("created").alias("first_seen")
    )
    enriched = look_up(connections, first_evses, ["uuid"]).join(
        first_seen, "connections_id", "left"
    )
    overrides = {
        "evse_id": "evse_id",
        "source_connector_id": source_id("uuid", POSITION_COLUMN),
        "created": coalesce("first_seen", "created"),
    }
    incoming = conform_to_schema(
        enriched,
        schemas.CONNECTOR,
        CONNECTOR_FIELDS | entities.audit_columns(run_time) | overrides,
    )
    incoming_ids = connections.selectExpr("connections_id AS connector_id")
    return look_up(existing, incoming_ids, ["connector_id"], "left_anti").unionByName(
        incoming
    )


def silver_hierarchy_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh locations, EVSEs and connectors together, and return the merge action for each EVSE.

    A matched charge point is 'updated' and keeps its id, a new one is 'inserted', and any other
    is 'kept'. `connector_count` is the number of connector rows that reference it after the merge.
    """
    dataset = Dataset(spark, data_dir)
    lake = create_temp_lakehouse(dataset, *ENTITIES)
    evses = sync_hierarchy(lake, dataset.bronze, AS_OF)
    connector_counts = silver_table(lake, "connector").read().groupBy("evse_id").count()
    return evses.join(connector_counts, "evse_id", "left").selectExpr(
        "evse_id",
        "location_id",
        "source_evse_id",
        "created",
        "action",
        "coalesce(count, 0) AS connector_count",
    )
