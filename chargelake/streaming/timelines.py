"""Tables of per-site time intervals (spans): validity periods, outages and edit sessions.

Intervals depend on the order of a site's versions, and a late version can split, merge or shift them.
Versions are therefore logged, and each batch recomputes an affected site's intervals from its resume point:
the last point before its earliest new version at which earlier history is no longer needed. The log is
clustered by site and day, so a batch scans little more than the versions it needs.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr
from pyspark.sql.types import StructType

from chargelake.functions.charging import OPERATIONAL
from chargelake.functions.times import MICROS_PER_MINUTE
from chargelake.operators.hot_keys import HotKeys, look_up
from chargelake.operators.reduce import last_per_key
from chargelake.operators.staging import Measured, stage_with_metrics, stage
from chargelake.schemas import (
    BIGINT,
    STRING,
    TIMESTAMP,
    VERSION_ORDER,
    extend_schema,
    build_schema,
)
from chargelake.sources.clustering import Clustering
from chargelake.sources.dataset import Dataset
from chargelake.sources.lakehouse import Lakehouse
from chargelake.sources.tables import BATCH_COLUMN
from chargelake.streaming.jobs import StreamJob
from chargelake.streaming.keyed_table import MergeOnReadTable
from chargelake.streaming.replay import (
    NUM_WAVES,
    replay_feed,
    assign_wave,
    select_document_fields,
)

SESSION_GAP_MINUTES = 30

_VERSION_SCHEMA = build_schema(
    id=BIGINT, fetched_at=TIMESTAMP, delivery_id=BIGINT, status=STRING
)
_INTERVAL_SCHEMA = build_schema(
    id=BIGINT, started_at=TIMESTAMP, start_delivery_id=BIGINT
)
_START_COLUMNS = ("started_at", "start_delivery_id")
_CLUSTER_BY_SITE_AND_DAY = Clustering("id", "fetched_at")


def _sort_key_sql(timestamp_column: str, delivery_column: str) -> str:
    return f"struct({timestamp_column} AS moment, {delivery_column} AS delivery)"


class Timeline(StreamJob):
    """Base class for jobs that maintain per-site intervals, keyed by site and starting version."""

    version_schema = _VERSION_SCHEMA
    span_schema: StructType
    # Interval columns that identify a version from which later intervals can be recomputed.
    resume_point = _START_COLUMNS
    # Lower time bound on the versions to read for an affected site. A site's first version starts an interval,
    # so without a resume point no logged version is older than the new ones.
    needed_since = "coalesce(resume.moment, earliest)"

    def __init__(self, lake: Lakehouse):
        super().__init__(lake)
        self._versions = lake.journal(
            "live",
            f"{self.name}_versions",
            self.version_schema,
            clustering=_CLUSTER_BY_SITE_AND_DAY,
        )
        self._spans = MergeOnReadTable(
            lake, self.name, self.span_schema, ["id", "start_delivery_id"]
        )

    def counting(self, deliveries: DataFrame) -> DataFrame:
        """Return the versions to derive intervals from. By default, drop exact duplicate deliveries."""
        return deliveries.distinct()

    @abstractmethod
    def derive(self, versions: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Derive intervals from `versions`, whose `earlier_spans` column counts those before the resume point's interval."""

    def later_resume_points(
        self, version_log: DataFrame, resume_points: Measured
    ) -> Measured:
        """Hook to advance resume points where the version log has a later one than the stored intervals."""
        return resume_points

    def prepare(self, df: DataFrame) -> DataFrame:
        source_fields = {"status": "statustype.title", "operator": "operatorinfo.title"}
        return df.selectExpr(
            *(
                f"{source_fields.get(name, name)} AS {name}"
                for name in self.version_schema.names
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._spans.has_batch(batch_id):
            return
        self._versions.append(batch_df, batch_id)
        new_versions = self._versions.added_by(batch_id)
        if self._spans.is_new():
            deliveries = new_versions.selectExpr("*", "0L AS earlier_spans")
            stale_intervals = None
        else:
            affected_sites = stage_with_metrics(
                new_versions.groupBy("id").agg(F.min("fetched_at").alias("earliest"))
            )
            stored_intervals = stage(
                look_up(self._spans.read(among=affected_sites), affected_sites, ["id"])
            )
            resume_points = self._resume_points(stored_intervals, affected_sites)
            version_log = self._versions.read(
                clusters=_CLUSTER_BY_SITE_AND_DAY.clusters_of(
                    resume_points.rows, self.needed_since
                )
            )
            resume_points = self.later_resume_points(version_log, resume_points)
            deliveries = _filter_from_resume_point(
                version_log, VERSION_ORDER, resume_points
            )
            stale_intervals = _filter_from_resume_point(
                stored_intervals.drop("earliest"), _START_COLUMNS, resume_points
            )
        versions = stage_with_metrics(self.counting(deliveries.drop(BATCH_COLUMN)))
        self._spans.update(
            batch_id,
            self.derive(versions.rows, HotKeys.find(versions, ["id"])),
            removed=stale_intervals,
        )

    def _resume_points(
        self, stored_intervals: DataFrame, affected_sites: Measured
    ) -> Measured:
        """Return each affected site's last resume point before its new versions, or null to recompute its full history."""
        prior_intervals = stored_intervals.filter(f"{self.resume_point[0]} < earliest")
        candidates = prior_intervals.selectExpr(
            "id", f"{_sort_key_sql(*self.resume_point)} AS resume"
        )
        by_site = candidates.unionByName(
            affected_sites.rows, allowMissingColumns=True
        ).groupBy("id")
        earlier_spans = expr("greatest(count(resume) - 1, 0) AS earlier_spans")
        return stage_with_metrics(
            by_site.agg(
                F.max("resume").alias("resume"),
                F.max("earliest").alias("earliest"),
                earlier_spans,
            )
        )


def _filter_from_resume_point(
    df: DataFrame, sort_columns: tuple[str, str], resume_points: Measured
) -> DataFrame:
    joined = look_up(df, resume_points, ["id"], "inner")
    return joined.filter(
        f"resume IS NULL OR {_sort_key_sql(*sort_columns)} >= resume"
    ).drop("resume", "earliest")


class SiteHistory(Timeline):
    """Maintain SCD Type 2 history of each site's status, operator and point count, without gaps or overlaps."""

    name = "site_history"
    version_schema = extend_schema(
        _VERSION_SCHEMA, operator=STRING, numberofpoints=BIGINT
    )
    span_schema = extend_schema(
        _INTERVAL_SCHEMA,
        period_no=BIGINT,
        status=STRING,
        operator=STRING,
        numberofpoints=BIGINT,
        valid_to=TIMESTAMP,
    )

    _TRACKED = ("status", "operator", "numberofpoints")

    def counting(self, deliveries: DataFrame) -> DataFrame:
        """Deduplicate by site and fetch time, keeping the last delivery because the others were never valid."""
        return last_per_key(deliveries, ["id", "fetched_at"], ["delivery_id"])

    def derive(self, versions: DataFrame, hot_keys: HotKeys) -> DataFrame:
        tracked_sql = f"struct({', '.join(self._TRACKED)})"
        with_previous = hot_keys.in_order(
            versions, ["fetched_at"], previous={"before": tracked_sql}
        )
        period_starts = with_previous.filter(
            f"before IS DISTINCT FROM {tracked_sql}"
        ).drop("before")
        periods = hot_keys.in_order(
            period_starts,
            ["fetched_at"],
            following={"valid_to": "fetched_at"},
            totals={"number": "1"},
        )
        numbered = periods.selectExpr("*", "earlier_spans + number AS period_no")
        return numbered.withColumnsRenamed(dict(zip(VERSION_ORDER, _START_COLUMNS)))

    def read(self) -> DataFrame:
        return self._spans.read().selectExpr(
            "id",
            "period_no",
            *self._TRACKED,
            "started_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )


class Outages(Timeline):
    """Track the intervals in which a previously operational site is not operational."""

    name = "outages"
    span_schema = extend_schema(
        _INTERVAL_SCHEMA,
        ended_at=TIMESTAMP,
        end_delivery_id=BIGINT,
        first_status=STRING,
        down_versions=BIGINT,
    )
    resume_point = ("ended_at", "end_delivery_id")
    needed_since = "resume.moment"

    def later_resume_points(
        self, version_log: DataFrame, resume_points: Measured
    ) -> Measured:
        """Advance each resume point to the last operational version before the site's new versions.

        History before an operational version is not needed, whether or not that version ends an outage.
        """
        up_versions = look_up(
            version_log.filter(col("status") == OPERATIONAL),
            resume_points,
            ["id"],
            "inner",
        )
        candidates = up_versions.filter("fetched_at < earliest").withColumn(
            "resume", expr(_sort_key_sql(*VERSION_ORDER))
        )
        by_site = resume_points.rows.unionByName(
            candidates.select(resume_points.rows.columns)
        ).groupBy("id")
        return stage_with_metrics(
            by_site.agg(
                *(F.max(name).alias(name) for name in resume_points.rows.columns[1:])
            )
        )

    def derive(self, versions: DataFrame, hot_keys: HotKeys) -> DataFrame:
        flagged = versions.selectExpr("*", f"IF(status = '{OPERATIONAL}', 1, 0) AS up")
        with_up_count = hot_keys.in_order(
            flagged, VERSION_ORDER, totals={"ups": "up"}
        ).filter("ups > up")
        # Gaps and islands: versions with the same number of preceding up versions form one group,
        # made up of a run of down versions and the up version that ends it.
        runs = with_up_count.groupBy("id", expr("ups - up")).agg(
            expr(
                "min(IF(up = 0, struct(fetched_at, delivery_id, status), NULL)) AS first_down"
            ),
            expr("max(IF(up = 1, fetched_at, NULL)) AS ended_at"),
            expr("max(IF(up = 1, delivery_id, NULL)) AS end_delivery_id"),
            expr("count_if(up = 0) AS down_versions"),
        )
        return runs.filter("down_versions > 0").selectExpr(
            "*",
            "first_down.fetched_at AS started_at",
            "first_down.delivery_id AS start_delivery_id",
            "first_down.status AS first_status",
        )

    def read(self) -> DataFrame:
        outages = self._spans.read()
        return outages.select(
            "start_delivery_id",
            "id",
            "started_at",
            "ended_at",
            "first_status",
            "down_versions",
        )


class EditSessions(Timeline):
    """Sessionize each site's deliveries, starting a new session after a gap of more than 30 minutes."""

    name = "edit_sessions"
    span_schema = extend_schema(
        _INTERVAL_SCHEMA, last_at=TIMESTAMP, deliveries=BIGINT, statuses=BIGINT
    )

    def derive(self, versions: DataFrame, hot_keys: HotKeys) -> DataFrame:
        with_previous = hot_keys.in_order(
            versions, VERSION_ORDER, previous={"before": "fetched_at"}
        )
        same_session_sql = f"unix_micros(fetched_at) - unix_micros(before) <= {SESSION_GAP_MINUTES * MICROS_PER_MINUTE}"
        flagged = with_previous.selectExpr(
            "*", f"IF({same_session_sql}, 0, 1) AS starts"
        )
        sessionized = hot_keys.in_order(
            flagged, VERSION_ORDER, totals={"session_no": "starts"}
        )
        return sessionized.groupBy("id", "session_no").agg(
            F.min("fetched_at").alias("started_at"),
            expr("max(IF(starts = 1, delivery_id, NULL)) AS start_delivery_id"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("deliveries"),
            count_distinct("status").alias("statuses"),
        )

    def read(self) -> DataFrame:
        return self._spans.read().drop("start_delivery_id")


def site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each site's status, operator and point count.

    The table is loaded incrementally in batches, in arrival order. Late versions correct the stored periods.
    """
    feed = Dataset(spark, data_dir).feed
    history = SiteHistory(Lakehouse.temporary(spark))
    wave_column = assign_wave(feed)
    for wave in range(NUM_WAVES):
        history.apply(history.prepare(feed.filter(wave_column == wave)), wave)
    return history.read()


def stream_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed into a table of site outages with their start and recovery times.

    An ongoing outage has a null end time. Late deliveries are applied in event-time order and may split or
    shift outages.
    """
    return replay_feed(
        Lakehouse.temporary(spark),
        select_document_fields(Dataset(spark, data_dir).feed, "statustype"),
        Outages,
    )


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed into a table of edit sessions, which reveal bursts of edits and flapping sources.

    A gap of more than 30 minutes between a site's deliveries starts a new session. A late delivery may merge two.
    """
    feed = select_document_fields(Dataset(spark, data_dir).feed, "statustype")
    return replay_feed(Lakehouse.temporary(spark), feed, EditSessions)
