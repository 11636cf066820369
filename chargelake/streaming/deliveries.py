"""Streaming jobs that deduplicate the at-least-once feed so that each delivery is counted exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_date

from chargelake.functions.charging import PLANNED
from chargelake.functions.times import MICROS_PER_HOUR, SECONDS_PER_DAY, utc_date
from chargelake.operators.staging import Measured, stage_with_metrics
from chargelake.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DELIVERY_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from chargelake.sources.clustering import Clustering
from chargelake.sources.dataset import Dataset
from chargelake.sources.lakehouse import Lakehouse
from chargelake.sources.tables import BATCH_COLUMN, AppendOnlyTable
from chargelake.streaming.jobs import StreamJob
from chargelake.streaming.replay import replay_feed, select_document_fields

LATE_AFTER_HOURS = 48

_ACTIVITY_SCHEMA = build_schema(
    delivery_id=BIGINT,
    id=BIGINT,
    fetched_at=TIMESTAMP,
    received_at=TIMESTAMP,
    country_code=STRING,
    status=STRING,
    is_late=BOOLEAN,
)
_DAILY_COUNTS_SCHEMA = build_schema(
    day=DATE,
    country_code=STRING,
    on_time=BIGINT,
    late=BIGINT,
    sites=BIGINT,
    planned=BIGINT,
)
_CLUSTER_BY_DAY = Clustering(moment="fetched_at")


def _deduplicate_deliveries(batch_df: DataFrame) -> Measured:
    epoch_day = unix_date(utc_date("fetched_at"))
    return stage_with_metrics(
        batch_df.dropDuplicates(["delivery_id"]),
        first_day=F.min(epoch_day),
        last_day=F.max(epoch_day),
    )


def _read_log_in_date_range(
    log: AppendOnlyTable, deliveries: Measured, before: int | None = None
) -> DataFrame:
    """Read the log rows within the deliveries' fetch date range, using data skipping to prune the rest."""
    log_df = log.read(
        before,
        _CLUSTER_BY_DAY.clusters_of(
            deliveries.rows, since="fetched_at", until="fetched_at"
        ),
    )
    if not deliveries.count:
        return log_df
    start = deliveries.metrics["first_day"] * SECONDS_PER_DAY
    end = (deliveries.metrics["last_day"] + 1) * SECONDS_PER_DAY
    return log_df.filter(
        f"fetched_at >= timestamp_seconds({start}L) AND fetched_at < timestamp_seconds({end}L)"
    )


def _append_new_deliveries(
    log: AppendOnlyTable, deliveries: Measured, batch_no: int
) -> None:
    """Append deliveries not yet in the log. Duplicates share a fetch time, so only the batch's date range is checked."""
    existing_ids_df = _read_log_in_date_range(log, deliveries, before=batch_no).select(
        "delivery_id"
    )
    if deliveries.is_small:
        # Semi-join the log against the small batch first to avoid shuffling the log.
        existing_ids_df = existing_ids_df.join(
            deliveries.for_join(), "delivery_id", "left_semi"
        )
    log.append(
        deliveries.rows.join(existing_ids_df, "delivery_id", "left_anti"), batch_no
    )


class DeliveryLog(StreamJob):
    """Maintains a deduplicated log of full delivery records, regardless of how far apart duplicates arrive."""

    name = "delivery_log"

    def __init__(self, lake: Lakehouse):
        super().__init__(lake)
        self._log = lake.journal(
            "live", self.name, DELIVERY_SCHEMA, clustering=_CLUSTER_BY_DAY
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        if not self._log.has_batch(batch_no):
            _append_new_deliveries(
                self._log, _deduplicate_deliveries(batch_df), batch_no
            )

    def read(self) -> DataFrame:
        return self._log.read().drop(BATCH_COLUMN)


class DailyActivity(StreamJob):
    """Counts deliveries by fetch date and country. Late arrivals are counted separately and written to a side table."""

    name = "daily_activity"

    def __init__(self, lake: Lakehouse):
        super().__init__(lake)
        self._log = lake.journal(
            "live", "activity_log", _ACTIVITY_SCHEMA, clustering=_CLUSTER_BY_DAY
        )
        self._late = lake.journal("live", "late_deliveries", _ACTIVITY_SCHEMA)
        self._counts = lake.table("live", self.name).create(_DAILY_COUNTS_SCHEMA)

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "delivery_id",
            "id",
            "fetched_at",
            "received_at",
            "addressinfo.country.isocode AS country_code",
            "statustype.title AS status",
            f"unix_micros(received_at) - unix_micros(fetched_at) > {LATE_AFTER_HOURS * MICROS_PER_HOUR} AS is_late",
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        if self._counts.has_load(f"batch_{batch_no}"):
            return
        deliveries = _deduplicate_deliveries(batch_df)
        _append_new_deliveries(self._log, deliveries, batch_no)
        self._late.append(self._log.added_by(batch_no).filter("is_late"), batch_no)

        # Distinct site counts are not additive across batches, so recompute the batch's date range.
        daily_groups = _read_log_in_date_range(self._log, deliveries).groupBy(
            utc_date("fetched_at").alias("day"), "country_code"
        )
        recomputed_df = daily_groups.agg(
            expr("count_if(NOT is_late) AS on_time"),
            expr("count_if(is_late) AS late"),
            expr("count(DISTINCT IF(is_late, NULL, id)) AS sites"),
            expr(f"count_if(NOT is_late AND status = '{PLANNED}') AS planned"),
        )
        is_recomputed = unix_date("day").between(
            deliveries.metrics["first_day"], deliveries.metrics["last_day"]
        )
        unchanged_df = self._counts.read().filter(~is_recomputed.eqNullSafe(True))
        self._counts.replace(
            unchanged_df.union(recomputed_df).hint("rebalance"), f"batch_{batch_no}"
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    def read_late(self) -> DataFrame:
        """Return the late-arriving deliveries."""
        return self._late.read().drop("is_late", BATCH_COLUMN)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed into a log deduplicated by delivery ID and return its rows.

    Duplicates may arrive arbitrarily late. Distinct deliveries with identical content are all retained.
    """
    log_df = replay_feed(
        Lakehouse.temporary(spark), Dataset(spark, data_dir).feed, DeliveryLog
    )
    return log_df.selectExpr(
        "delivery_id", "id", "fetched_at", "received_at", "statustype.title AS status"
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return daily event-time counts per country.

    A delivery that arrives more than 48 hours after it was fetched is counted as late on its fetch date.
    """
    feed_df = select_document_fields(
        Dataset(spark, data_dir).feed, "addressinfo", "statustype"
    )
    return replay_feed(Lakehouse.temporary(spark), feed_df, DailyActivity)
