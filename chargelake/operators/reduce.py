"""Reduce each group to one row. Partial aggregation before the shuffle makes these operators robust to skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by the `order` columns, which must be non-null. Null keys form one group."""
    return _deduplicate_by_key(rows, keys, order, "min_by")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by the `order` columns, which must be non-null. Null keys form one group."""
    return _deduplicate_by_key(rows, keys, order, "max_by")


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    if len(order) == 1:
        # Avoiding structs lets Spark use hash rather than sort aggregation for numeric and datetime columns.
        deduplicated = rows.groupBy(*keys).agg(
            *(expr(f"{agg_func}({name}, {order[0]}) AS {name}") for name in value_cols)
        )
        return deduplicated.select(rows.columns)
    deduplicated = rows.groupBy(*keys).agg(
        expr(
            f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS _row"
        )
    )
    return deduplicated.selectExpr(
        *(name if name in keys else f"_row.{name} AS {name}" for name in rows.columns)
    )


def adjust_counts(counts: DataFrame, deltas: DataFrame, count_col: str) -> DataFrame:
    """Apply signed deltas to existing counts and drop groups whose count becomes zero.

    Both inputs must have the same columns. All except `count_col` are grouping keys, and null is a valid key.
    """
    keys = [name for name in counts.columns if name != count_col]
    totals = (
        counts.unionByName(deltas).groupBy(*keys).agg(F.sum(count_col).alias(count_col))
    )
    return totals.filter(f"{count_col} != 0").select(counts.columns)


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Return each group's total `weight` over all rows and the exact weighted `median` of its non-null values.

    Rows are first aggregated into a histogram, so the work per group is bounded by the number of
    distinct values. This suits fixed-precision values such as power ratings.
    """
    histogram = rows.groupBy(*keys, value_col).agg(expr(f"sum({weight}) AS weight"))
    non_null_weight = f"sum(IF({value_col} IS NULL, NULL, weight))"
    window = f"PARTITION BY {', '.join(keys)}"
    midpoint_offset = f"2 * {non_null_weight} OVER ({window} ORDER BY {value_col}) - {non_null_weight} OVER ({window}) AS _past_middle"
    lower, upper = (
        f"min({value_col}) FILTER (WHERE _past_middle {op} 0)" for op in (">=", ">")
    )
    grouped = histogram.selectExpr("*", midpoint_offset).groupBy(*keys)
    return grouped.agg(
        expr("sum(weight) AS weight"), expr(f"double({lower} + {upper}) / 2 AS median")
    )
