"""Global row numbers and running totals without a single-partition window.

The sort order is split into ranges, and a scan of only the ordering columns computes each range's
total. The rows are then shuffled once: each range computes its own running sum, offset by the total
of all preceding ranges. The input is read more than once, so stage it with `stage_with_metrics`
first unless it is a plain table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, get, lit

from chargelake.operators.ranges import RANGE_COLUMN, Ranges
from chargelake.operators.staging import Measured


@dataclass(frozen=True)
class RunningTotal:
    """The cumulative sum of an integer weight, including the current row. Deterministic if the order has no ties."""

    order: Sequence[str]
    weight: Column
    ranges: Ranges
    total_before_range: Sequence[int]

    @classmethod
    def over(
        cls,
        data: DataFrame | Measured,
        order_by: Sequence[str],
        weight: Column | None = None,
        initial: int = 0,
    ) -> "RunningTotal":
        """Prepare a running total over `data`. Without a weight, it yields row numbers starting at `initial` + 1."""
        data, row_count = (
            (data.rows, data.count)
            if isinstance(data, Measured)
            else (data, data.count())
        )
        return cls.over_counted(data, row_count, order_by, weight, initial)

    @classmethod
    def over_counted(
        cls,
        df: DataFrame,
        row_count: int,
        order_by: Sequence[str],
        weight: Column | None = None,
        initial: int = 0,
    ) -> "RunningTotal":
        """Like `over`, but with a known row count, such as when computing several totals over the same rows."""
        weight = lit(1) if weight is None else weight
        ranges = Ranges.cut(df, order_by, row_count)
        range_totals = dict(
            ranges.assign(df).groupBy(RANGE_COLUMN).agg(F.sum(weight)).collect()
        )
        offsets = accumulate(
            (range_totals.get(range_id) or 0 for range_id in range(ranges.count)),
            initial=initial,
        )
        return cls(order_by, weight, ranges, list(offsets))

    def add_to(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the running total column. `df` must contain the rows it was prepared for, but may have extra columns."""
        window = Window.partitionBy(RANGE_COLUMN).orderBy(*map(expr, self.order))
        running_sum = F.sum(self.weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        offset = get(
            from_json(lit(str(self.total_before_range)), "array<bigint>"), RANGE_COLUMN
        )
        return (
            self.ranges.one_per_task(df)
            .withColumn(output_col, running_sum + offset)
            .drop(RANGE_COLUMN)
        )


def number_rows(
    data: DataFrame | Measured, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers, equivalent to `row_number()` over the whole table."""
    running_total = RunningTotal.over(data, order_by, initial=start - 1)
    return running_total.add_to(
        data.rows if isinstance(data, Measured) else data, output_col
    )
