"""Approximate aggregates using sketches: fixed-size, mergeable summaries that avoid shuffling raw values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from chargelake.functions.times import utc_date
from chargelake.sources.dataset import Dataset
from chargelake.sources.lakehouse import Lakehouse
from chargelake.sources.tables import Table

# 2**14 HyperLogLog registers: 8 KB per sketch and a standard error of 0.8%.
_SKETCH_LG_K = 14
# The relative rank error of a quantile is about 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_kw": 0.5, "p90_kw": 0.9, "p99_kw": 0.99}
_WINDOW_DAYS = (1, 7, 30)


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into an HLL sketch, hashing them first because sketches ignore empty strings."""
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), _SKETCH_LG_K)


def distinct_estimate(column: str) -> Column:
    """Return an aggregate that estimates the distinct non-null count, independent of row order and duplicates."""
    # The self-union makes the estimate depend only on the sketch's registers, not on its update history.
    sketch = distinct_sketch(column)
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_per_state(bronze: DataFrame) -> DataFrame:
    """Count bronze rows exactly and estimate distinct sites, connectors and operators per country and state."""
    distinct_columns = {
        "sites": "id",
        "connectors": "connections_id",
        "operators": "operatorinfo_title",
    }
    by_state = bronze.groupBy(
        col("addressinfo_country_isocode").alias("country_code"),
        col("addressinfo_stateorprovince").alias("county"),
    )
    estimates = (
        distinct_estimate(column).alias(name)
        for name, column in distinct_columns.items()
    )
    return by_state.agg(count("*").alias("flat_rows"), *estimates)


def power_quantiles(connectors: DataFrame) -> DataFrame:
    """Count connectors with non-null power and estimate their power quantiles per connector type and power type."""
    grouped = connectors.filter("power_kw IS NOT NULL").groupBy(
        "connector_type", "power_type"
    )
    quantiles = percentile_approx(
        "power_kw", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = (
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return grouped.agg(count("*").alias("connectors"), *quantile_columns)


def upsert_daily_sketches(lake: Lakehouse, deliveries: DataFrame) -> Table:
    """Merge deliveries into the stored daily site sketches. Safe for duplicate and late-arriving deliveries."""
    table = lake.table("gold", "daily_site_sketches")
    sketches = deliveries.groupBy(utc_date("fetched_at").alias("day")).agg(
        distinct_sketch("id").alias("sites")
    )
    if table.exists():
        sketches = (
            sketches.union(table.read())
            .groupBy("day")
            .agg(hll_union_agg("sites").alias("sites"))
        )
    return table.replace(sketches)


def rolling_sites(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sites over rolling 1-, 7- and 30-day windows for every day in the sketches' date range."""
    with_offsets = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(_WINDOW_DAYS) - 1)))
    )
    shifted_sketches = with_offsets.selectExpr(
        "date_add(day, age) AS day", "age", "sites"
    )
    date_spine = sketches.selectExpr("sequence(min(day), max(day)) AS days").selectExpr(
        "explode(days) AS day"
    )
    estimates = (
        expr(
            f"hll_sketch_estimate(hll_union_agg(IF(age < {days}, sites, NULL), true)) AS sites_{days}d"
        )
        for days in _WINDOW_DAYS
    )
    by_day = shifted_sketches.unionByName(date_spine, allowMissingColumns=True).groupBy(
        "day"
    )
    return (
        by_day.agg(*estimates, expr("any(age IS NULL) AS in_calendar"))
        .filter("in_calendar")
        .drop("in_calendar")
    )


def approx_state_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct counts of sites, connectors and operators per state, directly from bronze.

    The estimates do not require a silver load and have a standard error below 1%.
    """
    return estimate_per_state(Dataset(spark, data_dir).bronze)


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate connector power quantiles, which are more robust to outliers than the mean.

    Returns one row per connector type and power type. The relative rank error is about 1 in 10,000.
    """
    return power_quantiles(Dataset(spark, data_dir).connectors)


def approx_rolling_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling 1-, 7- and 30-day distinct site counts to detect drops in feed coverage.

    All windows are estimated from one small stored sketch per day, with a standard error below 1%.
    """
    return rolling_sites(
        upsert_daily_sketches(
            Lakehouse.temporary(spark), Dataset(spark, data_dir).feed
        ).read()
    )
