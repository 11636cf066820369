"""Idempotent upserts on natural keys. Existing rows keep their IDs and creation timestamps."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargelake import schemas
from chargelake.functions.charging import derive_location_status
from chargelake.functions.times import instant, make_load_id
from chargelake.operators.merge import (
    conform_to_schema,
    assign_ids_to_inserts,
    reconcile,
)
from chargelake.operators.reduce import first_per_key, last_per_key
from chargelake.operators.staging import stage
from chargelake.plans.entities import (
    CONNECTOR_FIELDS,
    LOCATION_FIELDS,
    ROW_KEY,
    deduplicate_connections,
)
from chargelake.plans.silver import create_temp_lakehouse, silver_table
from chargelake.sources.dataset import AS_OF, Dataset
from chargelake.sources.lakehouse import Lakehouse
from chargelake.sources.tables import Table

_SITE_COLUMNS = (
    "source_location_id",
    "location_id",
    "name",
    "city",
    "operator",
    "status",
    "created",
    "modified",
)
SITE_SCHEMA = StructType([schemas.LOCATION[name] for name in _SITE_COLUMNS])
CURRENT_CONNECTOR_SCHEMA = StructType(
    [schemas.CONNECTOR[name] for name in (*CONNECTOR_FIELDS, "created", "modified")]
)


def site_table(lake: Lakehouse) -> Table:
    """Return the site table, which has one row per UUID."""
    return lake.table("silver", "site").create(SITE_SCHEMA)


def rows_without_uuid_table(lake: Lakehouse) -> Table:
    """Return the table of bronze rows that the latest site merge rejected for having a null UUID."""
    return lake.table("silver", "rows_without_uuid")


def current_connector_table(lake: Lakehouse) -> Table:
    """Return the current connector table, which has one row per connector ID, including null."""
    return lake.table("silver", "current_connector").create(CURRENT_CONNECTOR_SCHEMA)


def _read_stored_sites(lake: Lakehouse) -> DataFrame:
    """Read the site table. Before its first merge, fall back to the first location row for each UUID."""
    if site_table(lake).loads():
        return site_table(lake).read()
    locations = (
        silver_table(lake, "location").read().filter("source_location_id IS NOT NULL")
    )
    return first_per_key(
        locations.select(SITE_SCHEMA.names), ["source_location_id"], ["location_id"]
    )


def merge_sites(
    lake: Lakehouse, bronze: DataFrame, run_time: datetime, ids_taken: int = 0
) -> DataFrame:
    """Upsert bronze into the site table by UUID and return the table's rows with an `action` column.

    New sites get IDs in UUID order, starting above both the highest site or location ID and `ids_taken`.
    """
    table = site_table(lake)
    load_id = make_load_id(run_time)
    rows_without_uuid_table(lake).replace(bronze.filter("uuid IS NULL"), load_id)

    column_mapping = {
        name: LOCATION_FIELDS[name] for name in ("source_location_id", "name", "city")
    }
    column_mapping["operator"] = "operatorinfo_title"
    valid_rows = bronze.filter("uuid IS NOT NULL").select(
        *ROW_KEY, *column_mapping.values(), "statustype_title"
    )
    derived_columns = {
        "status": derive_location_status("statustype_title"),
        **_audit_timestamps(run_time),
    }
    incoming = conform_to_schema(
        first_per_key(valid_rows, ["uuid"], ROW_KEY),
        SITE_SCHEMA,
        column_mapping | derived_columns,
    )

    ids_taken = max(
        ids_taken,
        silver_table(lake, "location").read().agg(F.max("location_id")).first()[0] or 0,
    )
    merged = reconcile(
        _read_stored_sites(lake),
        incoming,
        ["source_location_id"],
        keep=["location_id", "created"],
    )
    result = assign_ids_to_inserts(
        merged, "location_id", ["source_location_id"], after=ids_taken
    )
    table.replace(result.drop("action"), load_id)
    return result


def _read_stored_connectors(lake: Lakehouse) -> DataFrame:
    """Read the current connector table. Before its first merge, fall back to the latest connector row per ID."""
    if current_connector_table(lake).loads():
        return current_connector_table(lake).read()
    connectors = (
        silver_table(lake, "connector")
        .read()
        .select(*CURRENT_CONNECTOR_SCHEMA.names, "processed")
    )
    return last_per_key(connectors, ["connector_id"], ["processed"]).drop("processed")


def merge_connectors(
    lake: Lakehouse, bronze: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert bronze into the current connector table and return the table's rows with an `action` column."""
    table = current_connector_table(lake)
    connections = deduplicate_connections(
        bronze.select(*ROW_KEY, "numberofpoints", *CONNECTOR_FIELDS.values())
    )
    incoming = conform_to_schema(
        connections,
        CURRENT_CONNECTOR_SCHEMA,
        CONNECTOR_FIELDS | _audit_timestamps(run_time),
    )
    compare_columns = [name for name in CONNECTOR_FIELDS if name != "connector_id"]
    result = stage(
        reconcile(
            _read_stored_connectors(lake),
            incoming,
            ["connector_id"],
            keep=["created"],
            compare=compare_columns,
        )
    )
    table.replace(result.drop("action"), make_load_id(run_time))
    return result


def _audit_timestamps(run_time: datetime) -> dict[str, Column]:
    return {"created": instant(run_time), "modified": instant(run_time)}


def location_upsert_by_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze into the stored sites by UUID and report the merge action for each site.

    Unlike row numbers, UUIDs are stable across loads, so each site keeps its ID and creation timestamp.
    """
    dataset = Dataset(spark, data_dir)
    return merge_sites(
        create_temp_lakehouse(dataset, "location"), dataset.bronze, AS_OF
    )


def connector_upsert_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze into the stored connectors, updating only changed rows, and report each merge action.

    IDs are matched with null-safe equality, so a rerun produces no inserts or updates.
    """
    dataset = Dataset(spark, data_dir)
    return merge_connectors(
        create_temp_lakehouse(dataset, "connector"), dataset.bronze, AS_OF
    )
