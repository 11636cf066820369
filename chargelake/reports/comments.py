"""User comments on charging sites by local hour of day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr

from chargelake.functions.times import SECONDS_PER_DAY, parse_strict_utc_timestamp
from chargelake.operators.reduce import first_per_key
from chargelake.operators.zones import ZoneIndex
from chargelake.plans.bronze import POSITION_COLUMN
from chargelake.plans.entities import COORDINATES
from chargelake.sources.dataset import Dataset


def comments_per_local_hour(bronze: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return the deduplicated comment count and average rating per time zone and local hour."""
    created_at = parse_strict_utc_timestamp("usercomments_datecreated").alias("written")
    comments = bronze.filter("usercomments_id IS NOT NULL")
    comments = comments.select(
        "id",
        "usercomments_id",
        POSITION_COLUMN,
        "usercomments_rating",
        created_at,
        *COORDINATES.values(),
    )
    deduplicated = first_per_key(
        comments, ["id", "usercomments_id"], [POSITION_COLUMN]
    ).filter("written IS NOT NULL")
    with_timezone = zones.with_zone(deduplicated, *COORDINATES.values()).filter(
        "zone IS NOT NULL"
    )
    local_second = f"pmod(unix_seconds(written) + zone.utc_offset_minutes * 60L, {SECONDS_PER_DAY})"
    by_hour = with_timezone.groupBy(
        expr("zone.zone_name AS timezone"),
        expr(f"int({local_second} DIV 3600) AS local_hour"),
    )
    return by_hour.agg(
        count("*").alias("comments"), avg("usercomments_rating").alias("average_rating")
    )


def comments_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report comment counts and average ratings by local hour.

    Comments duplicated by flattening are counted once. Comments without a valid timestamp or a time zone
    are excluded.
    """
    dataset = Dataset(spark, data_dir)
    return comments_per_local_hour(dataset.bronze, ZoneIndex.build(dataset.polygons))
