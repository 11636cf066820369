"""Materialised charger counts per state, refreshed incrementally from the connector change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chargelake.functions.charging import DEFAULT_COUNTRY, charger_type_sql
from chargelake.functions.times import make_load_id
from chargelake.operators.joins import join_null_safe
from chargelake.operators.reduce import adjust_counts
from chargelake.plans.gold import GoldViews
from chargelake.plans.silver import (
    SilverLoad,
    changes_table,
    create_temp_lakehouse,
    silver_table,
)
from chargelake.sources.dataset import AS_OF, Dataset
from chargelake.sources.lakehouse import Lakehouse
from chargelake.sources.tables import Table

_VIEW = "gold_count_by_state"
_GROUP_KEYS = ("county", "city", "charger_type")


def counts_table(lake: Lakehouse) -> Table:
    """Return the counts table. Each version is tagged with the ID of the latest connector load it includes."""
    return lake.table("gold", "stored_count_by_state")


def _list_connector_load_ids(lake: Lakehouse) -> list[str]:
    """Return the connector table's load IDs, preceded by an empty ID for its initial state."""
    return ["", *silver_table(lake, "connector").loads()]


def store_counts(lake: Lakehouse, country: str = DEFAULT_COUNTRY) -> Table:
    """Run a full refresh of the counts. Required for the initial load and whenever locations change."""
    counts = GoldViews(lake, country).define([_VIEW]).read(_VIEW)
    return counts_table(lake).replace(counts, _list_connector_load_ids(lake)[-1])


def apply_connector_changes(
    lake: Lakehouse, run_time: datetime, country: str = DEFAULT_COUNTRY
) -> Table:
    """Apply the changes from a run's connector merge to the stored counts. This is idempotent.

    Raises:
        ValueError: if the merge is not the latest, did not record its changes, or the stored counts are not from
            the immediately preceding load.
    """
    counts = counts_table(lake)
    changes = changes_table(lake, "connector")
    load_id = make_load_id(run_time)
    if counts.has_load(load_id):
        return counts
    if not changes.holds_load(load_id) or _list_connector_load_ids(lake)[-2:] != [
        *counts.loads()[-1:],
        load_id,
    ]:
        raise ValueError(
            f"the changes of load {load_id} do not follow on the stored counts; store these afresh"
        )
    charger_type = expr(charger_type_sql("power_type")).alias("charger_type")
    grouped_changes = changes.read().groupBy(
        col("evse_id").alias("location_id"), charger_type
    )
    net_changes = grouped_changes.agg(F.sum("change").alias("charger_count")).filter(
        "charger_count != 0"
    )
    locations = (
        silver_table(lake, "location").read().filter(col("country_code") == country)
    )
    deltas = net_changes.join(locations, "location_id").select(
        *_GROUP_KEYS, "charger_count"
    )
    return counts.replace(
        adjust_counts(counts.read(), deltas, "charger_count"), load_id
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored counts per state before and after merging bronze into the connector table.

    The counts are refreshed incrementally: each changed connector row decrements its old group and increments
    its new one.
    """
    lake = create_temp_lakehouse(
        Dataset(spark, data_dir), "bronze", "location", "connector"
    )
    before = (
        store_counts(lake).read().withColumnRenamed("charger_count", "count_before")
    )
    SilverLoad(lake, AS_OF, targets=("connector",), record_changes=True).run()
    after = (
        apply_connector_changes(lake, AS_OF)
        .read()
        .withColumnRenamed("charger_count", "count_after")
    )
    return (
        join_null_safe(before, after, _GROUP_KEYS, "full")
        .select(*_GROUP_KEYS, "count_before", "count_after")
        .fillna(0)
    )
