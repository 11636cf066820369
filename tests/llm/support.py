"""Synthetic documents and helpers for testing the corpus operators."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import collect_records
from tests.support.rows import make_dataframe

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "carried",
    "data",
    "host",
    "found",
    "rank",
    "text_key",
    "source_key",
    "start",
    "odd.`name",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random lowercase words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_dataframe(spark, "doc_id bigint, text string", rows)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns and the given output columns."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in dict.fromkeys((*CONFLICTING_COLUMNS, *output_columns))
        )
    )


def collect_checked_records(df: DataFrame, *overwritten_columns: str) -> list[dict]:
    """Collect the rows, asserting that column names are unique and the extra columns passed through unchanged."""
    rows = collect_records(df)
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )
    return rows


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return not any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
