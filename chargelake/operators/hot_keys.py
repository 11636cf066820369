"""Skew-aware window functions and lookup joins.

A standard window or shuffle join sends all rows of a key to one task. These operators first detect
hot keys with a pre-aggregated count. Other keys use the standard, cheapest plan, while hot keys use
a plan that distributes their rows across the cluster. Both plans produce the same rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, xxhash64

from chargelake.operators.staging import Measured, stage_with_metrics
from chargelake.operators.windows import WindowColumns
from chargelake.settings import HOT_KEY_ROWS

# A key outside the N largest holds less than 1/N of the rows, too few to cause a straggler task.
MAX_HOT_KEYS = 4096

# Number of salt values per hot key when the matching lookup rows are too large to broadcast.
_SALT_BUCKETS = 64


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values, stored as hashes. A collision only routes a key through the more expensive plan."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...]

    @classmethod
    def find(
        cls, data: DataFrame | Measured, keys: Sequence[str], weight: str | None = None
    ) -> "HotKeys":
        """Detect hot keys by row count or by summing a SQL `weight`. The result is valid for any subset of `data`."""
        df = data.rows if isinstance(data, Measured) else data
        threshold = HOT_KEY_ROWS.of(df.sparkSession)
        if isinstance(data, Measured) and data.count <= threshold and weight is None:
            return cls(tuple(keys), ())
        key_counts_df = df.groupBy(xxhash64(*keys).alias("key_hash")).agg(
            expr(f"sum({weight or 1}) AS count")
        )
        hot_keys_df = (
            key_counts_df.filter(f"count > {threshold}")
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        return cls(tuple(keys), tuple(row.key_hash for row in hot_keys_df.collect()))

    def look_up(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join to a lookup table that has at most a few rows per key and the same key column types.

        If the lookup rows for hot keys are small enough, they are broadcast to avoid shuffling the hot
        rows. Otherwise the hot rows are salted and the lookup rows are replicated to every salt bucket.
        """
        keys = list(self.keys)
        if not self.hashes:
            return df.join(lookup_df, keys, how)
        hot_lookup = stage_with_metrics(self.hot(lookup_df))
        if hot_lookup.is_small:
            hot_joined_df = self.hot(df).join(hot_lookup.for_join(), keys, how)
        else:
            salted_df = self.hot(df).selectExpr(
                "*", f"int(pmod(xxhash64(string(struct(*))), {_SALT_BUCKETS})) AS _salt"
            )
            replicated_df = hot_lookup.for_join().selectExpr(
                "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS _salt"
            )
            hot_joined_df = salted_df.join(replicated_df, [*keys, "_salt"], how).drop(
                "_salt"
            )
        return self.ordinary(df).join(lookup_df, keys, how).unionByName(hot_joined_df)

    def in_order(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
        totals: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add window columns, partitioned by the keys and ordered by `order_by`.

        Each mapping goes from an output column name to a SQL expression: `previous` computes its
        lag, `following` its lead, and `totals` its running sum (so "1" gives the row number).
        """
        window_cols = WindowColumns(
            self.keys, order_by, previous or {}, following or {}, totals or {}
        )
        if not self.hashes:
            return window_cols.over_whole_groups(df)
        return window_cols.over_whole_groups(self.ordinary(df)).unionByName(
            window_cols.over_ranges(self.hot(df))
        )

    def hot(self, df: DataFrame) -> DataFrame:
        return df.filter(self._is_hot_sql())

    def ordinary(self, df: DataFrame) -> DataFrame:
        return df.filter(f"NOT {self._is_hot_sql()}")

    def _is_hot_sql(self) -> str:
        hashes_sql = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return (
            f"xxhash64({', '.join(self.keys)}) IN ({hashes_sql})"
            if hashes_sql
            else "false"
        )


def look_up(
    df: DataFrame, lookup: DataFrame | Measured, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with at most a few rows per key. Broadcast it if small, else use a skew-aware join."""
    lookup = lookup if isinstance(lookup, Measured) else stage_with_metrics(lookup)
    if lookup.is_small:
        return df.join(lookup.for_join(), list(keys), how)
    return HotKeys.find(df, keys).look_up(df, lookup.for_join(), how)


def look_up_with_staging(
    df: DataFrame, lookup: Measured, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `look_up`, but stage an expensive `df` to avoid recomputing it when hot key detection is needed."""
    if lookup.is_small:
        return look_up(df, lookup, keys, how)
    staged = stage_with_metrics(df)
    return HotKeys.find(staged, keys).look_up(staged.rows, lookup.for_join(), how)
