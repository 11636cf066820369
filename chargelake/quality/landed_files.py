"""Corrupt record counts, schema inference and schema drift detection for landed JSON files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    get,
    lit,
    nullif,
    unix_date,
    when,
)

from chargelake.functions.json_text import (
    ANY_OBJECT_SCHEMA,
    integer_id,
    with_parsed_json,
)
from chargelake.functions.times import utc_month
from chargelake.operators.json_paths import Kind, field_tallies
from chargelake.operators.staging import stage_with_metrics
from chargelake.plans.bronze import restore_landing_tree
from chargelake.sources.dataset import Dataset
from chargelake.sources.json_tree import read_lines
from chargelake.sources.lakehouse import Lakehouse

_KIND_NAMES = {"boolean": Kind.BOOLEAN, "number": Kind.NUMBER, "string": Kind.STRING}


def count_lines_per_file(lines: DataFrame) -> DataFrame:
    """Return each file's directory depth and its counts of JSON objects, corrupt lines and distinct sites."""
    by_file = with_parsed_json(lines, "object", "line", ANY_OBJECT_SCHEMA).groupBy(
        "file_path"
    )
    counts = by_file.agg(
        count("object").alias("documents"),
        count_if(col("object").isNull()).alias("corrupt_lines"),
        count_distinct(integer_id(col("object"))).alias("sites"),
    )
    return counts.selectExpr(
        "file_path", "regexp_count(file_path, '/') AS depth", *counts.columns[1:]
    )


def infer_paths(lines: DataFrame, json_col: str) -> DataFrame:
    """Return each scalar JSON path with its narrowest compatible type and its value and document counts."""
    by_path = (
        field_tallies(lines, json_col)
        .filter("value_count + document_count > 0")
        .groupBy("path")
    )
    kind_mask = bit_or("kinds").bitwiseAND(Kind.PLAIN)

    def has_only_kinds(allowed_mask: int) -> Column:
        return kind_mask.bitwiseAND(~allowed_mask) == 0

    numeric_type = when(has_only_kinds(Kind.BIGINT), "bigint").when(
        has_only_kinds(Kind.NUMBER), "double"
    )
    return by_path.agg(
        numeric_type.when(has_only_kinds(Kind.BOOLEAN), "boolean")
        .otherwise("string")
        .alias("inferred_type"),
        F.sum("value_count").alias("value_count"),
        F.sum("document_count").alias("document_count"),
    )


def path_changes(lines: DataFrame, json_col: str, month: Column) -> DataFrame:
    """Return the JSON paths added, removed or retyped each month, relative to the previous month with documents."""
    by_month_and_path = field_tallies(lines, json_col, month).groupBy(
        col("label").cast("date").alias("month"), "path"
    )
    kind_names = (
        when(bit_or("kinds").bitwiseAND(mask) != 0, name)
        for name, mask in _KIND_NAMES.items()
    )
    kinds = nullif(concat_ws(",", *kind_names), lit(""))
    staged = stage_with_metrics(
        by_month_and_path.agg(kinds.alias("kinds")),
        months=collect_set(unix_date("month")),
    )

    # Emit each month's kinds as `new_kinds` for that month and as `old_kinds` for the next.
    months = lit(sorted(staged.metrics["months"])).cast("array<int>")
    month_position = array_position(months, unix_date("month")).cast("int")
    current = staged.rows.filter(month_position > 1).selectExpr(
        "month", "path", "NULL AS old_kinds", "kinds AS new_kinds"
    )
    next_month = date_from_unix_date(get(months, month_position))
    previous = staged.rows.filter(next_month.isNotNull()).select(
        next_month, "path", "kinds", lit(None)
    )
    compared = current.union(previous).groupBy("month", "path")
    compared = compared.agg(
        F.max("old_kinds").alias("old_kinds"), F.max("new_kinds").alias("new_kinds")
    )
    return compared.filter("old_kinds IS DISTINCT FROM new_kinds").selectExpr(
        "month",
        "path",
        "CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'removed' ELSE 'retyped' END AS change",
        "old_kinds",
        "new_kinds",
    )


def json_tree_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and corrupt lines in every JSON file under the archived landing directory.

    A line is valid if it parses as a single JSON object, regardless of its field values. Blank lines are skipped.
    """
    landing_tree = restore_landing_tree(
        Lakehouse.temporary(spark), Dataset(spark, data_dir)
    )
    return count_lines_per_file(read_lines(landing_tree))


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one schema across all landed files: every field path, its type and how often it is populated.

    Documents are not sampled, so even a field that occurs only once is detected.
    """
    return infer_paths(Dataset(spark, data_dir).json_lines, "line_text")


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields in the landed files that are added, removed or change JSON type from month to month.

    This flags upstream schema changes before they corrupt a load. The types are boolean, number and string.
    """
    return path_changes(
        Dataset(spark, data_dir).json_lines, "line_text", utc_month("landed_at")
    )
