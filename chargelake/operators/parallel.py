"""Concurrency and repartitioning helpers that improve cluster utilisation."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from chargelake.settings import RANGE_ROWS, SHUFFLE_PARTITIONS


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results. All finish before any error is raised."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def repartition_by_workload(
    df: DataFrame, key: Column | str, work: int | None = None
) -> DataFrame:
    """Repartition rows that are compute-heavy for their size, which AQE would coalesce into too few partitions.

    If `work` is given, as a row count, a small workload gets no more partitions than there are cores.
    """
    spark = df.sparkSession
    num_partitions = SHUFFLE_PARTITIONS.of(spark)
    if work is not None:
        num_partitions = min(
            num_partitions,
            max(spark.sparkContext.defaultParallelism, work // RANGE_ROWS.of(spark)),
        )
    return df.repartition(num_partitions, key)


def ensure_parallelism(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition a compute-heavy DataFrame if it has too few partitions to use the available cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartitionByRange(num_cores, *order_by)
        if 0 < 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )
