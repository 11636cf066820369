"""Materialize intermediate results to shared storage so that they survive executor loss."""

import sys
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from chargelake.functions.text import quoted_name
from chargelake.settings import BROADCAST_BYTES
from chargelake.sources.files import Folder
from chargelake.sources.shared import configure_checkpoint_dir


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a reliable checkpoint and truncate its lineage."""
    configure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_table(rows: DataFrame) -> DataFrame:
    """Like `stage`, but write Parquet, which suits wide rows thanks to compression and column pruning."""
    spark = rows.sparkSession
    path = (
        Folder(spark, configure_checkpoint_dir(spark)).create_temporary_child() / "rows"
    ).path
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A staged DataFrame with observed statistics rather than optimizer estimates."""

    rows: DataFrame
    count: int
    size_bytes: int
    metrics: dict = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES.of(self.rows.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a join hint: broadcast if it is small enough, sort-merge otherwise."""
        return broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def part(self, condition: str, row_count: int) -> "Measured":
        """Filter to a subset with a known row count, estimating its size from the average row width."""
        return Measured(
            self.rows.filter(condition),
            row_count,
            self.size_bytes * row_count // max(self.count, 1),
        )


def stage_with_metrics(rows: DataFrame, **metrics: Column) -> Measured:
    """Stage a DataFrame, collecting its row count, size and any extra metrics in the same pass."""
    return _stage_and_observe(rows, stage, metrics, _size_sql(rows))


def stage_parquet_with_metrics(rows: DataFrame, **metrics: Column) -> Measured:
    """Like `stage_with_metrics`, but stage as Parquet."""
    return _stage_and_observe(rows, stage_table, metrics, _size_sql(rows))


def stage_with_count(rows: DataFrame, **metrics: Column) -> Measured:
    """Like `stage_with_metrics`, for data that is never joined: skip sizing and treat it as too large to broadcast."""
    return _stage_and_observe(rows, stage, metrics, f"{sys.maxsize}L")


def _size_sql(rows: DataFrame) -> str:
    row_bytes = " + ".join(
        _bytes_sql(quoted_name(column.name), column.dataType) for column in rows.schema
    )
    return f"coalesce(sum(16L + {row_bytes}), 0)"


def _stage_and_observe(
    rows: DataFrame,
    stage_func: Callable[[DataFrame], DataFrame],
    metrics: dict,
    size_expr: str,
) -> Measured:
    observation = Observation()
    staged = stage_func(
        rows.observe(
            observation,
            F.expr("count(*) AS _count"),
            F.expr(f"{size_expr} AS _bytes"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    observed = observation.get
    return Measured(
        staged,
        observed["_count"],
        observed["_bytes"],
        {name: observed[name] for name in metrics},
    )


def _fixed_bytes(data_type: DataType) -> int | None:
    if isinstance(data_type, StructType):
        sizes = [_fixed_bytes(child.dataType) for child in data_type]
        return None if None in sizes else 16 + sum(sizes)
    return (
        None
        if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType))
        else 8
    )


def _bytes_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that estimates a value's in-memory size in bytes."""
    if fixed_size := _fixed_bytes(data_type):
        return str(fixed_size)
    if isinstance(data_type, StructType):
        field_sizes = (
            _bytes_sql(f"{expr}.{quoted_name(child.name)}", child.dataType)
            for child in data_type
        )
        return f"(16 + {' + '.join(field_sizes)})"
    if not isinstance(data_type, ArrayType):
        payload_size = f"octet_length(CAST({expr} AS STRING))"
    elif fixed_size := _fixed_bytes(data_type.elementType):
        payload_size = f"array_size({expr}) * {fixed_size}L"
    else:
        payload_size = f"aggregate({expr}, 0L, (total, item) -> total + {_bytes_sql('item', data_type.elementType)})"
    return f"(16 + coalesce({payload_size}, 0))"
