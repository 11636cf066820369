"""Deterministic range partitioning using plain column expressions.

`repartitionByRange` resamples every time a plan runs, so two jobs over the same data can assign a
row to different partitions. Here the boundaries are sampled once and embedded as literals in a
binary search, so assignments are stable across jobs and task retries without materializing the data.
The sample affects only partition balance, never results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, get, lit, to_json, xxhash64
from pyspark.sql.types import ArrayType

from chargelake.functions.json_text import MICROSECOND_TIMESTAMP_OPTIONS
from chargelake.settings import RANGE_ROWS, SHUFFLE_PARTITIONS

RANGE_COLUMN = "_range"

_MAX_RANGES = 2**16
_SAMPLES_PER_RANGE = 200
_MAX_SAMPLES = 1_000_000


@dataclass(frozen=True)
class Ranges:
    """Balanced range partitions. Binary search step n has 2**n boundaries that bisect the previous step's ranges."""

    sort_key: str
    borders_per_step: tuple[Column, ...]

    @classmethod
    def cut(cls, df: DataFrame, order_by: Sequence[str], row_count: int) -> "Ranges":
        """Compute about one range per shuffle partition. `order_by` holds SQL expressions, ascending with nulls first."""
        spark = df.sparkSession
        target_ranges = min(
            SHUFFLE_PARTITIONS.of(spark), row_count // RANGE_ROWS.of(spark), _MAX_RANGES
        )
        num_steps = (max(target_ranges, 2) - 1).bit_length()
        sort_key = _sort_key(order_by)
        keys = df.selectExpr(f"{sort_key} AS key")
        sample = _sorted_sample(
            keys, row_count, min(_SAMPLES_PER_RANGE * 2**num_steps, _MAX_SAMPLES)
        )
        boundaries_type = ArrayType(keys.schema["key"].dataType)

        def get_boundaries(step: int) -> Column:
            midpoints = (
                sample[len(sample) * i // 2 ** (step + 1)]
                for i in range(1, 2 ** (step + 1), 2)
            )
            return from_json(
                lit(f"[{','.join(midpoints)}]"),
                boundaries_type,
                MICROSECOND_TIMESTAMP_OPTIONS,
            )

        return cls(sort_key, tuple(map(get_boundaries, range(num_steps))))

    @property
    def count(self) -> int:
        return 2 ** len(self.borders_per_step)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `RANGE_COLUMN`, a 0-based range id that is non-decreasing in sort order."""
        df = df.selectExpr("*", f"{self.sort_key} AS _sort_key", f"0 AS {RANGE_COLUMN}")
        for boundaries in self.borders_per_step:
            df = df.withColumn("_border", get(boundaries, RANGE_COLUMN))
            df = df.withColumn(
                RANGE_COLUMN,
                F.expr(f"2 * {RANGE_COLUMN} + IF(_sort_key >= _border, 1, 0)"),
            )
        return df.drop("_sort_key", "_border")

    def one_per_task(self, df: DataFrame) -> DataFrame:
        """Assign range ids and shuffle each range into its own partition."""
        return self.assign(df).repartitionById(self.count, RANGE_COLUMN)


def range_partition_id(
    df: DataFrame, order_by: Sequence[str], num_partitions: int
) -> Column:
    """Return each row's 0-based partition id when the sort order is split into a few roughly equal ranges."""
    keys = df.selectExpr(f"{_sort_key(order_by)} AS key")
    sampled_keys = (
        keys.orderBy(xxhash64("key"))
        .limit(_SAMPLES_PER_RANGE * num_partitions)
        .orderBy("key")
    )
    sample = [
        key_json
        for (key_json,) in sampled_keys.select(
            to_json("key", MICROSECOND_TIMESTAMP_OPTIONS)
        ).collect()
    ] or ["{}"]
    boundaries = (
        lit(sample[len(sample) * i // num_partitions]) for i in range(1, num_partitions)
    )
    comparisons = (
        F.expr(_sort_key(order_by))
        >= from_json(
            boundary, keys.schema["key"].dataType, MICROSECOND_TIMESTAMP_OPTIONS
        )
        for boundary in boundaries
    )
    return sum((comparison.cast("int") for comparison in comparisons), lit(0))


def _sort_key(order_by: Sequence[str]) -> str:
    return (
        f"struct({', '.join(f'{expr} AS key_{i}' for i, expr in enumerate(order_by))})"
    )


def _sorted_sample(keys: DataFrame, row_count: int, sample_size: int) -> list[str]:
    """Return a sorted sample of about `sample_size` keys as JSON strings."""
    sampled_keys = (
        keys.sample(min(sample_size / max(row_count, 1), 1.0), seed=0)
        .orderBy("key")
        .limit(2 * sample_size)
    )
    return [
        key_json
        for (key_json,) in sampled_keys.select(
            to_json("key", MICROSECOND_TIMESTAMP_OPTIONS)
        ).collect()
    ] or ["{}"]
