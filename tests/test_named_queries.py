"""Check every named query on the sample, edge-case and empty datasets against its DuckDB SQL or a Python fallback."""

import tomllib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chargelake.catalogue import discover_queries
from chargelake.geo import duckdb_sql as geo_sql
from chargelake.plans import duckdb_sql as plans_sql
from chargelake.quality import duckdb_sql as quality_sql
from chargelake.reports import duckdb_sql as reports_sql
from chargelake.streaming import duckdb_sql as streaming_sql
from tests.support import expectations
from tests.support.compare import assert_matches_sql

QUERIES = discover_queries()
EXPECTED_COLUMNS = tomllib.loads(
    (Path(__file__).parent / "support/result_columns.toml").read_text()
)

# Maps each dataset to the fixture names for its Spark session and data directory.
CASES = {
    "sample": ("spark", "sample_dir"),
    "odd": ("strained", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


def get_result_check(name: str) -> Callable[[DataFrame, str], None]:
    for sql_module in (plans_sql, quality_sql, reports_sql, geo_sql, streaming_sql):
        if hasattr(sql_module, name.upper()):
            return partial(assert_matches_sql, sql=getattr(sql_module, name.upper()))
    return getattr(expectations, name)


def run_and_check(name: str, spark: SparkSession, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(EXPECTED_COLUMNS[name]).simpleString()
    )
    get_result_check(name)(result_df, folder)


@pytest.fixture(scope="module")
def outcomes(request):
    """Yield futures for the selected checks, run concurrently because one query on small tables leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_and_check,
            case["name"],
            *map(request.getfixturevalue, CASES[case["tables"]])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", CASES)
def test_query_returns_expected_rows(outcomes, tables, name):
    outcomes[tables, name].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
