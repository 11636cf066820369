"""Silver table maintenance: decommission missing sites and deduplicate rows."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from chargelake.errors import IntegrityError
from chargelake.functions.times import instant, make_load_id, utc_date
from chargelake.operators.hot_keys import look_up
from chargelake.operators.parallel import run_in_parallel
from chargelake.operators.staging import Measured, stage_with_metrics
from chargelake.plans.silver import (
    ENTITIES,
    create_temp_lakehouse,
    silver_table,
    read_network,
)
from chargelake.sources.dataset import AS_OF, Dataset
from chargelake.sources.lakehouse import Lakehouse
from chargelake.sources.tables import StagedVersion, Table

# Load id prefix for compaction runs.
COMPACTION_PREFIX = "compaction_"


def _write_drafts(
    lake: Lakehouse, entity_dfs: Mapping[str, DataFrame], load_id: str
) -> dict[str, StagedVersion]:
    """Write each entity's draft in parallel, skipping any that an interrupted run has already published."""
    pending = [
        entity
        for entity in entity_dfs
        if not silver_table(lake, entity).has_load(load_id)
    ]
    write_tasks = [
        partial(silver_table(lake, entity).draft, entity_dfs[entity], load_id)
        for entity in pending
    ]
    return dict(zip(pending, run_in_parallel(lake.spark, *write_tasks)))


def mark_missing_sites_decommissioned(
    lake: Lakehouse, bronze: DataFrame, run_time: datetime
) -> None:
    """Decommission locations whose UUID is missing from a full pull, along with their EVSEs.

    A location counts as missing even if it is already decommissioned, so the job is safe to rerun
    if it is interrupted between publishing the two tables.
    """
    network = read_network(lake)
    bronze_uuids = bronze.selectExpr("uuid AS source_location_id").distinct()
    locations_with_uuid = network.locations.filter("source_location_id IS NOT NULL")
    unmatched = look_up(
        locations_with_uuid, bronze_uuids, ["source_location_id"], "left_anti"
    )
    missing = stage_with_metrics(unmatched.selectExpr("location_id", "true AS missing"))

    should_decommission = expr("missing AND decommissioned IS NULL")
    now = instant(run_time)
    updates = {
        "decommissioned": when(should_decommission, utc_date(now)).otherwise(
            col("decommissioned")
        ),
        "modified": when(should_decommission, now).otherwise(col("modified")),
    }
    updated_dfs = {
        entity: look_up(df, missing, ["location_id"])
        .withColumns(updates)
        .select(df.columns)
        for entity, df in (("location", network.locations), ("evse", network.evses))
    }
    for entity, draft in _write_drafts(
        lake, updated_dfs, f"closing_{make_load_id(run_time)}"
    ).items():
        silver_table(lake, entity).publish(draft)


def survivor_table(lake: Lakehouse, entity: str) -> Table:
    """Return the table that maps each entity id from before the last compaction to its `survivor_id`."""
    return lake.table("silver", f"{entity}_survivors")


def compact(lake: Lakehouse, run_time: datetime) -> None:
    """Deduplicate to one location per site and one EVSE per charge point, and remap child foreign keys.

    The survivor id mappings are persisted first, and child tables are published before their parents.
    No row is orphaned at any point, and an interrupted job is safe to rerun.

    Raises:
        IntegrityError: if a connector row would be lost. No entity table is changed in that case.
    """
    load_id = COMPACTION_PREFIX + make_load_id(run_time)
    network = read_network(lake)

    def map_duplicate_ids(
        entity: str, df: DataFrame, dedup_keys: list[str]
    ) -> Measured:
        table = survivor_table(lake, entity)
        id_column = f"{entity}_id"
        if not table.has_load(load_id):
            groups = df.groupBy(*dedup_keys).agg(
                F.min(id_column).alias("survivor_id"), count("*").alias("copies")
            )
            mapped = look_up(
                df.select(id_column, *dedup_keys),
                groups.filter("copies > 1"),
                dedup_keys,
            )
            table.replace(
                mapped.selectExpr(
                    id_column, f"coalesce(survivor_id, {id_column}) AS survivor_id"
                ),
                load_id,
            )
        return stage_with_metrics(table.read().filter(f"{id_column} != survivor_id"))

    duplicate_locations = map_duplicate_ids(
        "location", network.locations, ["source_location_id"]
    )
    remapped_evses = _remap_foreign_keys(
        network.evses, "location_id", duplicate_locations
    )
    duplicate_evses = map_duplicate_ids(
        "evse", remapped_evses, ["location_id", "source_evse_id"]
    )
    compacted = {
        "connector": _remap_foreign_keys(
            network.connectors, "evse_id", duplicate_evses
        ),
        "evse": remapped_evses.join(duplicate_evses.for_join(), "evse_id", "left_anti"),
        "location": network.locations.join(
            duplicate_locations.for_join(), "location_id", "left_anti"
        ),
    }
    drafts = _write_drafts(lake, compacted, load_id)
    if "connector" in drafts:
        count_before = network.connectors.count()
        count_after = drafts["connector"].read().count()
        if count_before != count_after:
            raise IntegrityError(
                f"compaction would turn {count_before} connector rows into {count_after}"
            )
    for entity, draft in drafts.items():
        silver_table(lake, entity).publish(draft)


def _remap_foreign_keys(
    children: DataFrame, foreign_key: str, id_map: Measured
) -> DataFrame:
    remapped = look_up(children, id_map, [foreign_key]).withColumn(
        foreign_key, coalesce("survivor_id", foreign_key)
    )
    return remapped.select(children.columns)


def compaction_report(lake: Lakehouse) -> DataFrame:
    """Return each surviving EVSE with its pre-compaction row count and its current connector count."""
    network = read_network(lake)
    survivor_ids = (
        survivor_table(lake, "evse")
        .read()
        .selectExpr("survivor_id AS evse_id", "true AS is_evse")
    )
    counts = survivor_ids.union(
        network.connectors.selectExpr("evse_id", "false")
    ).groupBy("evse_id")
    counts = counts.agg(
        expr("count_if(is_evse) AS merged_rows"),
        expr("count_if(NOT is_evse) AS connector_count"),
    )
    return network.evses.select("evse_id", "location_id", "source_evse_id").join(
        counts, "evse_id"
    )


def decommission_missing_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decommission locations missing from bronze, along with their EVSEs, and return each row's status.

    No rows are deleted or reactivated, and existing decommission dates are preserved.
    """
    dataset = Dataset(spark, data_dir)
    lake = create_temp_lakehouse(dataset, "location", "evse")
    mark_missing_sites_decommissioned(lake, dataset.bronze, AS_OF)

    def get_status(entity: str, original: DataFrame) -> DataFrame:
        key = f"{entity}_id"
        joined = (
            silver_table(lake, entity)
            .read()
            .join(original.selectExpr(key, "decommissioned AS earlier"), key)
        )
        changed = "decommissioned IS DISTINCT FROM earlier AS changed"
        return joined.selectExpr(
            f"'{entity}' AS entity",
            f"{key} AS entity_id",
            "decommissioned",
            "modified",
            changed,
        )

    return get_status("location", dataset.locations).union(
        get_status("evse", dataset.evses)
    )


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the duplicate locations and EVSEs that flattening left in silver, and report the surviving EVSEs.

    The lowest id per site and charge point survives. Child rows are remapped to it, and no connector row is lost.
    """
    lake = create_temp_lakehouse(Dataset(spark, data_dir), *ENTITIES)
    compact(lake, AS_OF)
    return compaction_report(lake)
