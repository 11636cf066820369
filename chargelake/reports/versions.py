"""Reports on changes between site versions.

A site's versions are its deduplicated feed deliveries, ordered by `fetched_at` and then
`delivery_id`. The feed can be skewed: one site may account for a large share of all deliveries.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from chargelake.functions.charging import OPERATIONAL, PLANNED, charge_point_count
from chargelake.functions.times import (
    MICROS_PER_HOUR,
    instant,
    parse_date_prefix,
    month_sequence,
    utc_date,
    utc_midnight,
    utc_month,
)
from chargelake.operators.hot_keys import HotKeys, look_up
from chargelake.operators.reduce import first_per_key, last_per_key
from chargelake.operators.staging import stage_with_metrics
from chargelake.schemas import BIGINT, DATE, STRING, VERSION_ORDER, build_schema
from chargelake.sources.dataset import Dataset
from chargelake.sources.lakehouse import Lakehouse

_CUT_OFF = datetime(2025, 4, 1, tzinfo=UTC)
_COMPARED_FIELDS = (
    "addressinfo",
    "connections",
    "dateplanned",
    "numberofpoints",
    "operatorinfo",
    "statustype",
)
_MONTH_END_SCHEMA = build_schema(
    country_code=STRING, status=STRING, sites=BIGINT, points=BIGINT, month=DATE
)


def diff_at_cut_off(feed: DataFrame, cut_off: datetime) -> DataFrame:
    """Compare each site's latest version before the cutoff with its latest at or after it, field by field."""
    is_old = col("fetched_at") < instant(cut_off)
    version = struct("delivery_id", *_COMPARED_FIELDS)
    sort_key = struct(*VERSION_ORDER)
    version_pairs = feed.groupBy("id").agg(
        max_by(version, when(is_old, sort_key)).alias("old"),
        max_by(version, when(~is_old, sort_key)).alias("new"),
    )
    field_diffs_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in _COMPARED_FIELDS
    )
    changed_fields = expr(
        f"IF(old IS NULL OR new IS NULL, '', concat_ws(',', {field_diffs_sql}))"
    )
    return version_pairs.withColumn("changed_fields", changed_fields).selectExpr(
        "id",
        "old.delivery_id AS old_delivery_id",
        "new.delivery_id AS new_delivery_id",
        """CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'not_seen'
            WHEN changed_fields = '' THEN 'unchanged' ELSE 'changed' END AS change""",
        "changed_fields",
    )


def connection_changes(feed: DataFrame) -> DataFrame:
    """Return the connections 'added', 'removed' or 'changed' in each version relative to the previous one."""
    versions = feed.select("id", *VERSION_ORDER, "connections")
    with_previous = HotKeys.find(versions, ["id"]).in_order(
        versions, VERSION_ORDER, previous={"before": "connections"}
    )
    # A duplicate delivery sorts directly after the original, so it is filtered out as an unchanged version.
    changed = with_previous.filter("connections IS DISTINCT FROM before")
    unpivoted = changed.selectExpr(
        "id",
        *VERSION_ORDER,
        "stack(2, 'old', before, 'new', connections) AS (side, listed)",
    )
    exploded = unpivoted.selectExpr(
        "*", "posexplode(listed) AS (place, element)"
    ).filter("element.id IS NOT NULL")
    attributes_sql = """struct(element.powerkw, element.voltage, element.amps,
        element.connectiontype.title AS plug, element.currenttype.title AS current)"""
    pairs = exploded.groupBy(
        "delivery_id", col("element.id").alias("connection_id"), "id", "fetched_at"
    ).agg(
        *(
            expr(
                f"min_by({attributes_sql}, IF(side = '{side}', place, NULL)) AS {side}"
            )
            for side in ("old", "new")
        )
    )
    return pairs.filter("old IS DISTINCT FROM new").selectExpr(
        "* EXCEPT (old, new)",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old.powerkw AS old_powerkw",
        "new.powerkw AS new_powerkw",
    )


def month_end_states(feed: DataFrame) -> DataFrame:
    """Count sites and charge points per month, country and status, using each site's latest version at month end."""
    versions = feed.select(
        "id",
        *VERSION_ORDER,
        utc_month("fetched_at").alias("since"),
        col("addressinfo.country.isocode").alias("country_code"),
        col("statustype.title").alias("status"),
        charge_point_count("numberofpoints").alias("points"),
    )
    # Keep at most one row per site and month so that every window partition is small.
    latest_per_month = last_per_key(versions, ["id", "since"], VERSION_ORDER)
    next_version_month = lead("since").over(Window.partitionBy("id").orderBy("since"))
    last_month = feed.agg(utc_month(F.max("fetched_at"))).scalar()
    intervals = latest_per_month.withColumns(
        {
            "until": coalesce(add_months(next_version_month, -1), last_month),
            "sites": lit(1),
        }
    )
    # Pre-aggregate identical intervals before exploding them into months.
    sums = [F.sum(name).alias(name) for name in ("sites", "points")]
    totals = intervals.groupBy("since", "until", "country_code", "status").agg(*sums)
    monthly = totals.withColumn("month", explode(month_sequence("since", "until")))
    return monthly.groupBy("month", "country_code", "status").agg(*sums)


def rebuild_month_ends(
    lake: Lakehouse, feed: DataFrame, months: Collection[date] | None = None
) -> None:
    """Overwrite the snapshot partitions for the given months (all by default), leaving other partitions untouched."""
    snapshots = month_end_states(feed)
    staging_dir = lake.work_folder()
    if months is not None:
        snapshots = snapshots.filter(col("month").isin(list(months)))
    snapshots.write.partitionBy("month").parquet(staging_dir.path)
    partition_names = {
        name for name in staging_dir.names() if name.startswith("month=")
    }
    partition_names |= {f"month={month}" for month in months or ()}
    lake.folder("gold", "month_end_network").replace_children(
        {name: staging_dir / name for name in partition_names}
    )


def read_month_ends(lake: Lakehouse) -> DataFrame:
    snapshots = lake.spark.read.schema(_MONTH_END_SCHEMA).parquet(
        lake.folder("gold", "month_end_network").path
    )
    return snapshots.selectExpr("month", "* EXCEPT (month)")


def availability_per_operator(feed: DataFrame) -> DataFrame:
    """Compute observed site hours and the operational share of those hours per operator and month.

    A version is valid until the next one, or until the feed ends if it is the latest. Planned periods are excluded.
    """
    versions = feed.selectExpr(
        "id",
        *VERSION_ORDER,
        "operatorinfo.title AS operator",
        "statustype.title AS status",
    )
    intervals = HotKeys.find(versions, ["id"]).in_order(
        versions, VERSION_ORDER, following={"until": "fetched_at"}
    )
    intervals = intervals.withColumn(
        "until", coalesce("until", feed.agg(F.max("fetched_at")).scalar())
    )
    # Duplicate deliveries produce zero-length intervals, so this filter also deduplicates.
    intervals = intervals.filter(
        (col("until") > col("fetched_at")) & ~col("status").eqNullSafe(PLANNED)
    )
    monthly = intervals.withColumn(
        "month", explode(month_sequence(utc_month("fetched_at"), utc_month("until")))
    )
    start = greatest("fetched_at", utc_midnight("month"))
    end = least("until", utc_midnight(add_months("month", 1)))
    monthly = monthly.withColumn(
        "micros", unix_micros(end) - unix_micros(start)
    ).filter("micros > 0")
    operational_micros = when(col("status") == OPERATIONAL, col("micros")).otherwise(0)
    per_site = monthly.groupBy("operator", "month", "id").agg(
        F.sum("micros").alias("observed"),
        F.sum(operational_micros).alias("operational"),
    )
    hour_sums = (
        (F.sum(col(name).cast("decimal(20,0)")).cast("double") / MICROS_PER_HOUR).alias(
            f"{name}_hours"
        )
        for name in ("observed", "operational")
    )
    totals = per_site.groupBy("operator", "month").agg(
        count("*").alias("sites"), *hour_sums
    )
    return totals.withColumn(
        "availability", col("operational_hours") / col("observed_hours")
    )


def openings_of_planned_sites(feed: DataFrame) -> DataFrame:
    """For each site ever marked planned, return when it was first planned, its planned date, opening time and delay."""
    versions = feed.selectExpr(
        "id", *VERSION_ORDER, "dateplanned", "statustype.title AS status"
    )
    sort_key = struct(*VERSION_ORDER)
    planned = first_per_key(
        versions.filter(col("status") == PLANNED), ["id"], VERSION_ORDER
    )
    planned = stage_with_metrics(
        planned.select(
            "id",
            sort_key.alias("planned"),
            parse_date_prefix("dateplanned").alias("planned_date"),
        )
    )
    operational = look_up(
        versions.filter(col("status") == OPERATIONAL), planned, ["id"], "inner"
    )
    openings = (
        operational.filter(sort_key > col("planned"))
        .groupBy("id")
        .agg(F.min("fetched_at").alias("opened_at"))
    )
    return planned.rows.join(openings, "id", "left").select(
        "id",
        col("planned.fetched_at").alias("first_planned_at"),
        "planned_date",
        "opened_at",
        datediff(utc_date("opened_at"), "planned_date").alias("days_late"),
    )


def site_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the registry snapshot as of 1 April 2025 with its latest state, listing changed fields per site.

    Each site is classified as 'new', 'not_seen' (since the cutoff), 'changed' or 'unchanged'.
    """
    return diff_at_cut_off(Dataset(spark, data_dir).feed, _CUT_OFF)


def connection_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of connections added, removed or updated between consecutive site versions.

    Connections are matched by ID, regardless of array position. All connections in a site's first version are
    reported as added.
    """
    return connection_changes(Dataset(spark, data_dir).feed)


def month_end_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build month-end snapshots of site and charge point counts by country and status.

    Each site's latest version is carried forward, regardless of age. Snapshots are partitioned by month so
    that each month can be rebuilt independently.
    """
    lake = Lakehouse.temporary(spark)
    rebuild_month_ends(lake, Dataset(spark, data_dir).feed)
    return read_month_ends(lake)


def operator_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time-weighted site availability per operator and month.

    Time in planned status is excluded; every other status except 'Operational' counts as downtime.
    """
    return availability_per_operator(Dataset(spark, data_dir).feed)


def planned_site_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when planned sites opened and the delay in days relative to the planned date.

    A site opens at the first operational version after its first planned version. Until then the delay is null.
    """
    return openings_of_planned_sites(Dataset(spark, data_dir).feed)
