"""Cluster rows by key in Parquet files to enable data skipping.

Rows are sorted by a cluster number derived from a hash bucket of their key and, for log tables,
their day. Parquet stores min/max statistics for every row group and page, so a scan filtered
on cluster ranges decodes little more than the matching rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chargelake.functions.times import SECONDS_PER_DAY

CLUSTER_COLUMN = "cluster_no"

# Pages are the smallest unit that a scan can skip.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}

_NUM_BUCKETS = 2**16
_NUM_DAYS = 2**17

# Above this limit the closest ranges are merged, which reads extra rows but keeps the predicate cheap.
_MAX_RANGES = 256


@dataclass(frozen=True)
class Clustering:
    """Sort order of a table's files: by hash bucket of `key`, by day of the timestamp column `moment`, or both."""

    key: str | None = None
    moment: str | None = None

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add the cluster column and sort within partitions, which avoids a shuffle."""
        sort_columns = [name for name in (self.key, self.moment) if name]
        cluster_expr = f"{self._bucket()} * {_NUM_DAYS} + {_epoch_day_sql(self.moment)} AS {CLUSTER_COLUMN}"
        return df.selectExpr("*", cluster_expr).sortWithinPartitions(
            CLUSTER_COLUMN, *sort_columns
        )

    def clusters_of(
        self, lookup_df: DataFrame, since: str | None = None, until: str | None = None
    ) -> str:
        """Build a SQL predicate matching at least the stored rows with the keys and time ranges in `lookup_df`.

        An omitted or null time bound is treated as unbounded. Collects at most one row per bucket.
        """
        last_day = (
            f"IF({until} IS NULL, {_NUM_DAYS - 1}, {_epoch_day_sql(until)})"
            if until
            else _NUM_DAYS - 1
        )
        buckets = lookup_df.groupBy(expr(f"{self._bucket()} AS bucket"))
        day_bounds = buckets.agg(
            expr(f"min({_epoch_day_sql(since)})"), expr(f"max({last_day})")
        ).collect()
        ranges = sorted(
            (bucket * _NUM_DAYS + first, bucket * _NUM_DAYS + last)
            for bucket, first, last in day_bounds
        )
        indices_by_gap = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
        )
        splits = (
            [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(ranges)]
            if ranges
            else []
        )
        return _build_range_predicate(
            [
                (ranges[start][0], ranges[end - 1][1])
                for start, end in zip(splits, splits[1:])
            ]
        )

    def _bucket(self) -> str:
        return f"pmod(xxhash64({self.key}), {_NUM_BUCKETS})" if self.key else "0L"


def _epoch_day_sql(timestamp_col: str | None) -> str:
    return (
        f"least(greatest(unix_seconds({timestamp_col}) DIV {SECONDS_PER_DAY}, 0), {_NUM_DAYS - 1})"
        if timestamp_col
        else "0"
    )


def _build_range_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Build a balanced predicate tree over sorted ranges. Parquet would prune a flat list only by its min and max."""
    if len(ranges) > 1:
        lower = ranges[: len(ranges) // 2]
        upper = ranges[len(ranges) // 2 :]
        is_low = f"{CLUSTER_COLUMN} <= {lower[-1][1]}L"
        is_high = f"{CLUSTER_COLUMN} >= {upper[0][0]}L"
        return f"({is_low} AND {_build_range_predicate(lower)} OR {is_high} AND {_build_range_predicate(upper)})"
    return (
        " AND ".join(
            f"{CLUSTER_COLUMN} >= {low}L AND {CLUSTER_COLUMN} <= {high}L"
            for low, high in ranges
        )
        or "false"
    )
