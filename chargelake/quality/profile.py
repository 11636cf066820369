"""Column profiling and heavy hitter detection."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, expr
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from chargelake.functions.text import quoted_name, sql_string_literal
from chargelake.operators.hot_keys import look_up
from chargelake.sources.dataset import Dataset

# Bronze columns used as grouping or join keys in loads and reports.
_SKEW_PRONE_COLUMNS = ("id", "connections_id", "operatorinfo_title", "addressinfo_town")

# Per-value profiling expressions for each type family.
_PROFILE_EXPRESSIONS = {
    "text": ["bigint(length(value)) AS length"],
    "whole": ["double(value) AS number"],
    "real": ["IF(abs(value) < double('inf'), value, NULL) AS number"],
    "instant": [],
    "other": [],
}


def _family_and_value(field: StructField) -> tuple[str, str]:
    """Return a column's type family and a SQL expression for its value in the family's common type."""
    column_sql = quoted_name(field.name)
    match field.dataType:
        case StringType():
            return "text", column_sql
        case IntegralType():
            return "whole", f"bigint({column_sql})"
        case FloatType() | DoubleType():
            return "real", f"double({column_sql})"
        case TimestampType():
            return "instant", column_sql
    return "other", f"string({column_sql})"


def _distinct_values(df: DataFrame) -> DataFrame:
    """Return the `count`, `length` and `number` of each distinct non-null value, by column index (`place`).

    Columns in the same type family are aggregated together, so each column is read once, in its own type.
    """
    columns_by_family: dict[str, dict[int, str]] = defaultdict(dict)
    for index, field in enumerate(df.schema):
        family, value_sql = _family_and_value(field)
        columns_by_family[family][index] = value_sql

    def count_values(family: str, columns: dict[int, str]) -> DataFrame:
        unpivoted = df.selectExpr(
            f"posexplode(array({', '.join(columns.values())})) AS (member, value)"
        )
        value_counts = (
            unpivoted.filter("value IS NOT NULL").groupBy("member", "value").count()
        )
        return value_counts.selectExpr(
            f"array({', '.join(map(str, columns))})[member] AS place",
            "count",
            *_PROFILE_EXPRESSIONS[family],
        )

    empty_df = df.limit(0).selectExpr(
        "bigint(NULL) AS length", "double(NULL) AS number"
    )
    family_counts = (
        count_values(family, columns) for family, columns in columns_by_family.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        family_counts,
        empty_df,
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null, exact distinct and empty string counts, maximum length, and finite min and max."""
    stats = _distinct_values(df).groupBy("place")
    stats = stats.agg(
        expr("sum(count) AS filled"),
        expr("count(*) AS different"),
        expr("sum(count) FILTER (WHERE length = 0) AS empty"),
        expr("max(length) AS max_length"),
        expr("min(number) AS min_value"),
        expr("max(number) AS max_value"),
    )
    values_sql = ", ".join(
        f"({index}, {sql_string_literal(field.name)}, {isinstance(field.dataType, StringType)})"
        for index, field in enumerate(df.schema)
    )
    column_metadata = df.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS columns(place, column_name, is_text)"
    )
    row_count = df.count()
    return column_metadata.join(stats, "place", "left").selectExpr(
        "column_name",
        f"{row_count}L AS row_count",
        f"{row_count} - coalesce(filled, 0) AS null_count",
        "coalesce(different, 0) AS distinct_count",
        "IF(is_text, coalesce(empty, 0), NULL) AS empty_count",
        "max_length",
        "min_value",
        "max_value",
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return the non-null values that occur in at least the fraction `share` of rows, with their row counts.

    The first pass (Misra-Gries) keeps a fixed number of candidates per column and has no false negatives.
    The second pass counts only those candidates, which avoids shuffling every distinct value.
    """
    join_keys = ["column_name", "key_value"]

    def unpivot(wide_df: DataFrame, value_type: str) -> DataFrame:
        pairs = ", ".join(
            f"{sql_string_literal(name)}, CAST({quoted_name(name)} AS {value_type})"
            for name in columns
        )
        return wide_df.selectExpr(f"stack({len(columns)}, {pairs})").toDF(*join_keys)

    frequent_items = unpivot(
        df.stat.freqItems(list(columns), share / 2).toDF(*columns), "ARRAY<STRING>"
    )
    candidates = frequent_items.withColumn("key_value", explode("key_value"))
    occurrences = look_up(unpivot(df, "STRING"), candidates, join_keys, "left_semi")
    counts = occurrences.groupBy(join_keys).agg(count("*").alias("estimated_rows"))
    return counts.filter(f"estimated_rows / {max(df.count(), 1)} >= {share}D")


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, ranges and lengths of every bronze column to detect source changes."""
    return profile_columns(Dataset(spark, data_dir).bronze)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sites, connections, operators and towns that cover at least 0.5% of bronze and would skew a load."""
    return find_heavy_hitters(
        Dataset(spark, data_dir).bronze, _SKEW_PRONE_COLUMNS, share=0.005
    )
