"""Tests for skew-aware row numbering, windows and joins, which must not send a whole table or hot key to one task."""

import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from chargelake.operators.hot_keys import HotKeys, look_up
from chargelake.operators.numbering import RunningTotal, number_rows
from chargelake.operators.ranges import RANGE_COLUMN, Ranges
from chargelake.operators.reduce import exact_median, first_per_key
from chargelake.operators.staging import stage_with_metrics
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.rows import make_dataframe


def make_skewed_df(spark, num_rows: int) -> DataFrame:
    """Build a DataFrame where a third of the rows have a null key and a third have key 1. `value` contains nulls."""
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE id DIV 9 + 2 END AS key"
    return spark.range(0, num_rows, 1, 5).selectExpr(
        key_expr, "xxhash64(id) AS place", "nullif(id % 4, 0) AS value"
    )


def get_max_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("size", [0, 1, 300])
def test_row_numbers_match_unpartitioned_window(strained, size):
    df = make_skewed_df(strained, size)
    expected_df = df.selectExpr(
        "*", "row_number() OVER (ORDER BY key, place) + 9 AS number"
    )
    assert_rows_equal(
        number_rows(df, ["key", "place"], "number", start=10), expected_df
    )


def test_row_numbering_shuffles_once_and_splits_hot_keys(spark):
    numbered_df = number_rows(make_skewed_df(spark, 48_000), ["key", "place"], "number")
    assert get_physical_plan(numbered_df).count("Exchange") == 1
    assert get_max_partition_share(numbered_df) < 0.2


def test_running_totals_follow_sort_order(strained):
    weights = [0, 3, 0, 1, 250, 2, 0, 0, 7]
    df = make_dataframe(strained, "place int, weight bigint", enumerate(weights))
    totals_df = RunningTotal.over(df, ["place"], col("weight")).add_to(df, "total")
    assert_rows_equal(totals_df.drop("weight"), enumerate(accumulate(weights)))


def test_range_ids_are_monotonic_for_edge_case_values(strained):
    texts = [None, "", 'a"\\', "é", "￮", "🔌"]
    numbers = [None, -math.inf, -0.0, 0.0, 1e-300, math.inf, math.nan]
    df = make_dataframe(
        strained,
        "text string, number double",
        [(text, number) for text in texts for number in numbers],
    )
    ranged_df = Ranges.cut(df, ["text", "number"], df.count()).assign(df)
    range_ids = [
        row[RANGE_COLUMN] for row in ranged_df.orderBy("text", "number").collect()
    ]
    assert range_ids == sorted(range_ids) and set(range_ids) == {0, 1, 2, 3}


def test_hot_key_windows_match_native_windows(strained):
    df = make_skewed_df(strained, 300)
    hot_keys = HotKeys.find(df, ["key"])
    result_df = hot_keys.in_order(
        df, ["place"], {"before": "value"}, {"after": "value"}, {"so_far": "value"}
    )
    window_exprs = (
        f"{function}(value) OVER (PARTITION BY key ORDER BY place)"
        for function in ("lag", "lead", "sum")
    )
    assert len(hot_keys.hashes) == 2
    assert_rows_equal(result_df, df.selectExpr("*", *window_exprs))


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    duplicates_df = spark.range(0, 60_000, 1, 4).selectExpr(
        "id * 0 AS key", "'same' AS place"
    )
    numbered_df = HotKeys.find(duplicates_df, ["key"]).in_order(
        duplicates_df, ["place"], totals={"number": "1"}
    )
    assert tuple(
        numbered_df.selectExpr("count(DISTINCT number)", "max(number)").first()
    ) == (60_000, 60_000)
    assert get_max_partition_share(numbered_df) < 0.2


def test_row_numbers_are_stable_after_shuffle_file_loss(strained):
    df = make_skewed_df(strained, 300)
    tied_df = HotKeys.find(df, ["key"]).in_order(
        df.filter("key IS NULL"), ["value"], totals={"in_key": "1"}
    )
    numbered_df = number_rows(stage_with_metrics(tied_df), ["place"], "in_all")
    original_rows = numbered_df.collect()
    spark_env = strained._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(numbered_df.collect(), original_rows)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_hot_key_lookups_match_native_joins(strained, how):
    df = make_skewed_df(strained, 120)
    lookup_df = strained.range(1, 9).selectExpr("id AS key", "id * 10 AS found")
    assert_rows_equal(
        look_up(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_table_is_broadcast_only_when_measured_size_is_small(spark):
    df = spark.range(10)
    small_df, large_df = (
        spark.range(70).selectExpr("id", f"repeat('x', {size} + id) AS text")
        for size in (10, 2**20)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        look_up(df, stage_with_metrics(small_df), ["id"])
    )
    assert "Broadcast" not in get_physical_plan(
        look_up(df, stage_with_metrics(large_df), ["id"])
    )


@pytest.mark.parametrize("order", [["place"], ["place", "key"]])
def test_first_per_key_preserves_nulls(spark, order):
    df = make_dataframe(
        spark,
        "key int, place int, text string",
        [(1, 2, "b"), (1, 1, None), (None, 4, "d"), (None, 3, "c")],
    )
    assert_rows_equal(first_per_key(df, ["key"], order), [(1, 1, None), (None, 3, "c")])


def test_medians_are_exact_and_skip_nulls(spark):
    values_by_key = {1: [1, 2, 4, 9, None], 2: [5, 5, 7], None: [None]}
    df = make_dataframe(
        spark,
        "key int, value int",
        [(key, value) for key in values_by_key for value in values_by_key[key]],
    )
    assert_rows_equal(
        exact_median(df, ["key"], "value"), [(1, 5, 3.0), (2, 3, 5.0), (None, 1, None)]
    )
