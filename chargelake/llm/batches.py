"""Helpers for processing Arrow batches within a task using bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_MAX_BATCH_ROWS = 256


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices small enough to convert their text to Python objects."""
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield batch.slice(start, _MAX_BATCH_ROWS)


def apply_arrow_udf(
    function: Callable, result_type: str, *columns: Column | str
) -> Column:
    """Apply `function` to each row as a UDF, transferring values to and from Python in Arrow batches."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(index) for index in range(len(arrays))]
        )
        results = [
            pa.array(
                list(map(function, *(values.to_pylist() for values in chunk.columns))),
                arrow_type,
            )
            for chunk in split_batches(iter([batch]))
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    # Marked nondeterministic only to stop the optimizer from copying the UDF into filters and evaluating it twice.
    return arrow_udf(apply, data_type).asNondeterministic()(*columns)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by an integer key into tables of about `target_rows` rows, never splitting a key."""
    buffer = None
    for batch in batches:
        incoming = pa.Table.from_batches([batch])
        buffer = incoming if buffer is None else pa.concat_tables([buffer, incoming])
        keys, start = buffer[key].to_numpy(), 0
        while start + target_rows < len(keys) and keys[start + target_rows] != keys[-1]:
            end = int(np.searchsorted(keys, keys[start + target_rows], side="right"))
            yield buffer.slice(start, end - start)
            start = end
        buffer = buffer.slice(start)
    if buffer:
        yield buffer
