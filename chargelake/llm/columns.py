"""Column expressions shared by the corpus operators, and helpers for passing input columns through."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
)

from chargelake.functions.text import quoted_name

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

PASSTHROUGH_COLUMN = "carried"


def null_to_empty(column: str | Column) -> Column:
    return coalesce(column, lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Used directly in a lambda, it would be recomputed per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, value: acc + value)


def carried(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Pack the given columns (default: all) into a struct, avoiding collisions with an operator's working columns."""
    return struct(*(col(quoted_name(name)) for name in columns or df.columns)).alias(
        PASSTHROUGH_COLUMN
    )


def unpack_results(df: DataFrame, *result_columns: str) -> DataFrame:
    """Select the passthrough columns, then the result columns, which replace passthrough columns of the same name."""
    columns = [
        name
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col(PASSTHROUGH_COLUMN)[name].alias(name) for name in columns),
        *result_columns
    )
