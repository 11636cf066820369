"""The silver job's id builders and time zone lookup as SQL functions, for users who query the tables directly."""

from pyspark.sql import DataFrame, SparkSession

from chargelake.functions.ids import register_id_functions
from chargelake.operators.zones import ZoneIndex
from chargelake.plans.bronze import POSITION_COLUMN, bronze_table
from chargelake.plans.silver import (
    ENTITIES,
    SilverLoad,
    create_temp_lakehouse,
    silver_table,
)
from chargelake.sources.dataset import AS_OF, Dataset
from chargelake.sources.lakehouse import Lakehouse


def count_outdated_rows(lake: Lakehouse) -> DataFrame:
    """Per entity and load, count all rows and those whose time zone or source id does not match the current inputs.

    Uses plain SQL with the three functions that a silver load registers in its session. Both sides of each join
    are deduplicated first, so a site with very many rows does not become a hot key.
    """
    bronze_name = bronze_table(lake).name

    def build_count_subquery(entity: str, columns: str) -> str:
        return f"(SELECT processed, {columns}, count(*) AS copies FROM {silver_table(lake, entity).name} GROUP BY ALL)"

    def build_id_check_query(entity: str, id_arrays_sql: str) -> str:
        expected_ids_sql = f"(SELECT DISTINCT listed FROM ({id_arrays_sql}) LATERAL VIEW explode(ids) AS listed)"
        return f"""
            SELECT '{entity}', processed, copies, listed IS NULL
            FROM {build_count_subquery(entity, f"source_{entity}_id")} LEFT JOIN {expected_ids_sql} ON source_{entity}_id = listed"""

    # A UUID's longest EVSE id list is a superset of its shorter ones, so only the maximum point count is needed.
    max_points_sql = f"SELECT uuid, max(coalesce(numberofpoints, 1)) AS points FROM {bronze_name} GROUP BY uuid"
    evse_ids_sql = (
        f"SELECT create_source_evse_ids(uuid, points) AS ids FROM ({max_points_sql})"
    )
    connector_ids_sql = f"SELECT create_source_connector_ids(uuid, {POSITION_COLUMN}) AS ids FROM {bronze_name}"
    return lake.spark.sql(f"""
        WITH checked (entity, processed, copies, fails) AS (
            SELECT 'location', processed, copies, timezone IS DISTINCT FROM get_timezone(latitude, longitude)
            FROM {build_count_subquery("location", "latitude, longitude, timezone")}
            UNION ALL {build_id_check_query("evse", evse_ids_sql)}
            UNION ALL {build_id_check_query("connector", connector_ids_sql)}
        )
        SELECT entity, processed, sum(copies) AS checked_rows, sum(IF(fails, copies, 0)) AS failing_rows
        FROM checked GROUP BY entity, processed
        """)


def silver_sql_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job, then use SQL to count each load's rows with an outdated time zone or source id.

    Rows from the current load are never outdated, so any failing rows come from earlier loads.
    """
    dataset = Dataset(spark, data_dir)
    lake = create_temp_lakehouse(dataset, "bronze", *ENTITIES)
    SilverLoad(lake, AS_OF, dataset.polygons).run()
    return count_outdated_rows(lake)


def sql_id_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze row's EVSE and connector source ids, computed with the registered SQL functions."""
    register_id_functions(spark)
    Dataset(spark, data_dir).bronze.createOrReplaceTempView("bronze_rows")
    return spark.sql(f"""
        SELECT id, {POSITION_COLUMN},
            create_source_evse_ids(uuid, numberofpoints) AS source_evse_ids,
            create_source_connector_ids(uuid, {POSITION_COLUMN}) AS source_connector_ids
        FROM bronze_rows
        """)


def sql_timezone_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each EVSE's time zone, computed with the registered SQL function."""
    dataset = Dataset(spark, data_dir)
    ZoneIndex.build(dataset.polygons).register_function("get_timezone")
    dataset.evses.createOrReplaceTempView("evse_rows")
    return spark.sql(
        "SELECT evse_id, get_timezone(latitude, longitude) AS timezone FROM evse_rows"
    )
