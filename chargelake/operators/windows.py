"""`lag`, `lead` and running totals per key, including skewed keys that are too large for a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from chargelake.operators.joins import join_null_safe
from chargelake.operators.ranges import RANGE_COLUMN, Ranges
from chargelake.operators.staging import stage_with_metrics


@dataclass(frozen=True)
class WindowColumns:
    """Window column definitions, mapping output names to the SQL inputs of `lag`, `lead` and running totals."""

    keys: Sequence[str]
    order: Sequence[str]
    previous: Mapping[str, str]
    following: Mapping[str, str]
    totals: Mapping[str, str]

    def over_whole_groups(self, df: DataFrame) -> DataFrame:
        """Add the columns using a standard window, which processes all rows for a key in one task."""
        return df.selectExpr("*", *self._window_sql(last_summed="CURRENT ROW"))

    def over_ranges(self, df: DataFrame) -> DataFrame:
        """Add the same columns using a window per range partition, then carry values across range boundaries."""
        # Duplicate rows tie on any sort key. A staged unique id breaks ties so they can be split across ranges.
        staged = stage_with_metrics(
            df.withColumn("_serial", monotonically_increasing_id())
        )
        order_by = [*self.order, "_serial"]
        ranges = Ranges.cut(staged.rows, [*self.keys, *order_by], staged.count)
        per_range = WindowColumns(
            [RANGE_COLUMN, *self.keys],
            order_by,
            _wrap_in_structs(self.previous),
            _wrap_in_structs(self.following),
            self.totals,
        )

        partial_results = per_range.over_whole_groups(ranges.one_per_task(staged.rows))
        carryover = stage_with_metrics(
            self._beyond_ends(per_range._summaries(ranges.assign(staged.rows)))
        )
        joined = join_null_safe(partial_results, carryover.for_join(), per_range.keys)
        lag_lead_exprs = (
            f"coalesce({name}, _beyond.{name}).value AS {name}"
            for name in (*self.previous, *self.following)
        )
        total_exprs = (
            f"coalesce({name} + _beyond.{name}, {name}, _beyond.{name}) AS {name}"
            for name in self.totals
        )
        temp_cols = ", ".join(
            (
                RANGE_COLUMN,
                "_serial",
                "_beyond",
                *self.previous,
                *self.following,
                *self.totals,
            )
        )
        return joined.selectExpr(
            f"* EXCEPT ({temp_cols})", *lag_lead_exprs, *total_exprs
        )

    def _window_sql(self, last_summed: str) -> list[str]:
        window = f"PARTITION BY {', '.join(self.keys)} ORDER BY {', '.join(self.order)}"
        cumulative_window = (
            f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND {last_summed}"
        )
        return [
            *(
                f"lag({expr}) OVER ({window}) AS {name}"
                for name, expr in self.previous.items()
            ),
            *(
                f"lead({expr}) OVER ({window}) AS {name}"
                for name, expr in self.following.items()
            ),
            *(
                f"sum({expr}) OVER ({cumulative_window}) AS {name}"
                for name, expr in self.totals.items()
            ),
        ]

    def _summaries(self, df: DataFrame) -> DataFrame:
        """Aggregate each group to its last values (for `lag`), first values (for `lead`) and sums."""
        sort_key = f"struct({', '.join(self.order)})"
        return df.groupBy(*self.keys).agg(
            *(
                F.expr(f"max_by({expr}, {sort_key}) AS {name}")
                for name, expr in self.previous.items()
            ),
            *(
                F.expr(f"min_by({expr}, {sort_key}) AS {name}")
                for name, expr in self.following.items()
            ),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in self.totals.items()),
        )

    def _beyond_ends(self, summaries: DataFrame) -> DataFrame:
        """Compute the carryover into each range from the key's other ranges. The window has one row per range."""
        across_ranges = replace(
            self,
            order=[RANGE_COLUMN],
            previous={name: name for name in self.previous},
            following={name: name for name in self.following},
            totals={name: name for name in self.totals},
        )
        carryover_sql = ", ".join(across_ranges._window_sql(last_summed="1 PRECEDING"))
        return summaries.selectExpr(
            RANGE_COLUMN, *self.keys, f"struct({carryover_sql}) AS _beyond"
        )


def _wrap_in_structs(exprs: Mapping[str, str]) -> dict[str, str]:
    """Wrap each expression in a struct to distinguish a null value from a missing adjacent row."""
    return {name: f"struct({expr} AS value)" for name, expr in exprs.items()}
