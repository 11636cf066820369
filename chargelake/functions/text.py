"""String quoting and normalization helpers."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    initcap,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    rlike,
    trim,
    when,
)
from pyspark.sql.types import StringType


def quoted_name(name: str) -> str:
    """Quote a column, field or table name with backticks so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Return an escaped SQL string literal for statements that cannot bind parameters, such as view definitions."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def has_content(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return text.rlike(r"(?U)\S")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each whitespace run to a single space and trim; return null if the result is empty."""
    return nullif(trim(regexp_replace(text, r"(?U)\s+", " ")), lit(""))


def normalize_case(text: str) -> Column:
    """Title-case all-uppercase or all-lowercase text. Preserve mixed case, which may be intentional (e.g. McAdam)."""
    is_mixed_case = rlike(text, lit(r"\p{Lu}.*\p{Ll}|\p{Ll}.*\p{Lu}"))
    return when(is_mixed_case, col(text)).otherwise(initcap(text))


def normalize_for_matching(text: Column | str) -> Column:
    """Lowercase the text, replace each run of non-alphanumeric characters with a single space, and trim."""
    return trim(regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", " "))


def composed(text: Column | str) -> Column:
    """Normalize text to Unicode NFC. This uses a UDF because Spark has no built-in, so apply it to distinct values."""

    @pandas_udf(StringType())
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return normalize_nfc(text)
