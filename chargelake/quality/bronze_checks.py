"""Pre-load checks that detect bronze data a silver load would drop, corrupt or silently deduplicate."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, expr, when

from chargelake import schemas
from chargelake.errors import SchemaMismatchError
from chargelake.functions.charging import charge_point_count
from chargelake.functions.sphere import has_valid_coordinates_sql
from chargelake.functions.times import parse_date_prefix
from chargelake.operators.parallel import run_in_parallel
from chargelake.plans.bronze import DECLARED_COLUMNS, POSITION_COLUMN
from chargelake.plans.entities import (
    CONNECTOR_FIELDS,
    INPUT_COLUMNS,
    OVERFLOW_CONDITIONS,
    ROW_KEY,
)
from chargelake.sources.dataset import Dataset
from chargelake.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Persisted valid rows, quarantined rows with their `reasons`, and violation counts per rule."""

    passing: DataFrame
    failing: DataFrame
    rule_counts: dict[str, int]


def require_silver_inputs(bronze: DataFrame) -> None:
    """Raise SchemaMismatchError if a bronze column required by the silver load is missing or has the wrong type."""
    required_columns = {"id", "addressinfo_id"}.union(*INPUT_COLUMNS.values())
    expected_types = {
        field.name: field.dataType
        for field in DECLARED_COLUMNS
        if field.name in required_columns
    }
    expected_types |= {
        POSITION_COLUMN: schemas.BIGINT,
        "created_timestamp": schemas.STRING,
    }
    actual_types = {name.lower(): data_type for name, data_type in bronze.dtypes}
    mismatches = [
        f"{name} should be {data_type.simpleString()} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def rule_violation_conditions() -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a bronze row violates it."""
    return {
        "uuid": expr("uuid IS NULL OR uuid = ''"),
        "coordinates": ~expr(
            has_valid_coordinates_sql("addressinfo_latitude", "addressinfo_longitude")
        ),
        "points": expr("numberofpoints < 1"),
        "date": col("dateplanned").isNotNull()
        & parse_date_prefix("dateplanned").isNull(),
        "connector_id": expr("connections_id IS NULL"),
        "overflow": expr(" OR ".join(OVERFLOW_CONDITIONS.values())),
    }


def validate(lake: Lakehouse, bronze: DataFrame) -> ValidationResult:
    """Split bronze into a table of valid rows and a quarantine table of full rows with their failure reasons."""
    require_silver_inputs(bronze)
    rules = rule_violation_conditions()
    observation = Observation()
    flagged = bronze.withColumn(
        "reasons",
        concat_ws(",", *(when(violated, name) for name, violated in rules.items())),
    )
    violation_counts = (
        expr(f"count_if(find_in_set('{name}', reasons) > 0) AS {name}")
        for name in rules
    )
    valid_table = lake.table("bronze", "valid_rows")
    quarantine_table = lake.table("bronze", "invalid_rows")
    run_in_parallel(
        lake.spark,
        lambda: valid_table.replace(flagged.filter("reasons = ''").drop("reasons")),
        lambda: quarantine_table.replace(
            flagged.filter("reasons != ''").observe(observation, *violation_counts)
        ),
    )
    log.info("bronze rows that break each rule: %s", observation.get)
    return ValidationResult(
        valid_table.read(), quarantine_table.read(), observation.get
    )


def conflicting_connections(bronze: DataFrame) -> DataFrame:
    """Return connection IDs whose rows conflict on site, connector type, current type or ratings."""
    variants = (
        bronze.filter("connections_id IS NOT NULL")
        .groupBy("id", *CONNECTOR_FIELDS.values())
        .count()
    )
    per_connection = variants.groupBy("connections_id").agg(
        F.sum("count").alias("flat_rows"),
        count("*").alias("variants"),
        count_distinct("id").alias("sites"),
        F.min("id").alias("lowest_site"),
        F.max("id").alias("highest_site"),
    )
    return per_connection.filter("variants > 1")


def connection_losses(bronze: DataFrame) -> DataFrame:
    """Count, per site, the connections that the connector load keeps and those it drops, by reason."""
    is_eligible = charge_point_count("numberofpoints") > 0
    site_connections = bronze.groupBy("id", "connections_id").agg(
        F.max(is_eligible).alias("eligible"), count("*").alias("rows")
    )
    per_site = site_connections.groupBy("id").agg(
        count("connections_id").alias("listed"),
        expr("count(connections_id) FILTER (WHERE NOT eligible) AS lost_no_points"),
        expr("sum(IF(connections_id IS NULL, rows, 0)) AS rows_without_id"),
    )
    eligible_rows = bronze.filter(is_eligible & col("connections_id").isNotNull())
    loaded_counts = (
        eligible_rows.groupBy("connections_id")
        .agg(F.min("id").alias("id"))
        .groupBy("id")
        .count()
    )
    return per_site.join(loaded_counts, "id", "left").selectExpr(
        "id",
        "listed",
        "coalesce(count, 0) AS loaded",
        "lost_no_points",
        "listed - coalesce(count, 0) - lost_no_points AS lost_to_other_site",
        "rows_without_id",
    )


def bronze_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that a silver load would drop or corrupt, read back from the quarantine table.

    `reasons` lists the violated rules: uuid, coordinates, points, date, connector_id and overflow.
    """
    return validate(
        Lakehouse.temporary(spark), Dataset(spark, data_dir).bronze
    ).failing.select(*ROW_KEY, "reasons")


def connector_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report connection IDs with conflicting bronze rows, which deduplicating by ID would hide.

    A variant is a distinct combination of site, connector type, current type and ratings.
    """
    return conflicting_connections(Dataset(spark, data_dir).bronze)


def connector_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each site's connections reach the connector table and why the rest are dropped.

    A connection is dropped if its site has no charge points, or if a site with a lower ID also lists it.
    """
    return connection_losses(Dataset(spark, data_dir).bronze)
