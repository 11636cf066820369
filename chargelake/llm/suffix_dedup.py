"""Exact substring deduplication for a text corpus.

A window is a substring of `min_bytes` bytes, identified by its start offset. A suffix index over the
whole corpus is too large for one task, so windows are partitioned by their anchor (minimizer): the
minimum hash of their shorter substrings. Identical windows share an anchor and land in the same small
block, where a Burrows-Wheeler transform identifies the duplicates. Adjacent windows usually share an
anchor and are shuffled together as one segment.

Every window is treated as a duplicate until it is confirmed unique. Only the unique runs are joined
back to the documents, and each belongs to exactly one document, so a passage or document with a
million copies is aggregated map-side and does not create a hot key.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from chargelake.llm.batches import split_batches, rebatch_by_key
from chargelake.llm.bwt import compute_substring_ids
from chargelake.llm.columns import carried, let, null_to_empty, unpack_results
from chargelake.operators.hot_keys import look_up
from chargelake.operators.parallel import repartition_by_workload
from chargelake.operators.staging import stage_with_metrics, stage_table

# Each row is keyed by 120 bits of the digest of its id and text.
_OWNER_KEY_COLUMNS = ("owner_high", "owner_low")
_RUN_SCHEMA = "owner_high bigint, owner_low bigint, start int, end int"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WINDOWS_PER_BATCH = 2**18
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = 2**18
) -> DataFrame:
    """Remove every byte of `text` covered by a `min_bytes`-byte substring that occurs more than once in the corpus.

    Replaces `text` with `n_bytes`, `removed` (the maximal removed ranges, as `start` and `end` byte offsets)
    and `kept` (the remaining UTF-8 bytes; a range may end mid-character). All occurrences are removed,
    including the first. They may overlap or share a document, but never span documents. `block_bytes` is
    roughly how much data a task indexes at once, and does not affect the result.

    Null text is treated as empty, and long text is never truncated. Each input row produces one output row,
    regardless of `doc_id`; duplicate rows count as copies of each other. Other columns pass through unless
    they share a name with an output column. Empty input produces empty output.
    """
    digest = sha2(
        concat_ws(
            ":", null_to_empty(col("doc_id").cast("string")), null_to_empty("text")
        ),
        256,
    )
    data = null_to_empty("text").cast("binary")
    texts = docs.select(
        carried(docs.drop("text")), data.alias("data"), digest.alias("digest")
    )
    key_parts = (
        conv(substring("digest", start, 15), 16, 10).cast("bigint") for start in (1, 16)
    )
    texts = texts.withColumns(dict(zip(_OWNER_KEY_COLUMNS, key_parts))).drop("digest")

    choices = max(min_bytes * 3 // 4, 1)
    full_spans = texts.select(
        *_OWNER_KEY_COLUMNS, lit(0).alias("start"), lit(1).alias("copies"), "data"
    )
    anchors = _count(
        _split_by_anchor(full_spans, min_bytes, choices, with_data=False), "anchor"
    )
    unique_run_dfs = [_materialize(_collect_unique_runs(anchors.filter("copies = 1")))]

    spans = _with_candidate_ranges(texts, unique_run_dfs[0], min_bytes).select(
        *_OWNER_KEY_COLUMNS, "data", inline("unproven")
    )
    spans = spans.selectExpr(
        *_OWNER_KEY_COLUMNS,
        "start",
        "1 AS copies",
        "substring(data, start + 1, end - start) AS data",
    )
    while True:
        segments = _materialize(
            _count(
                _split_by_anchor(spans, min_bytes, choices, with_data=True),
                "anchor",
                "data",
            )
        )
        anchor_sizes = segments.groupBy("anchor").agg(
            F.sum(expr(f"end - start + {min_bytes}")).alias("load")
        )
        # When `choices` is 1, the anchor hashes the whole window and has only a few distinct segments.
        hot_anchors = stage_with_metrics(
            anchor_sizes.filter(lit(choices > 1) & (col("load") > block_bytes))
        )
        segments = look_up(segments, hot_anchors, ["anchor"])
        unique_run_dfs.append(
            _materialize(
                _collect_unique_runs(
                    _find_unique_runs(
                        segments.filter("load IS NULL"), min_bytes, block_bytes
                    )
                )
            )
        )
        if not hot_anchors.count:
            break
        # Reducing `choices` lengthens the anchor substrings, which splits hot anchors into smaller groups.
        spans = segments.filter("load IS NOT NULL").select(
            *_OWNER_KEY_COLUMNS, "start", "copies", "data"
        )
        choices = max(choices // 5, 1)

    unique_runs = (
        reduce(DataFrame.union, unique_run_dfs)
        .groupBy(*_OWNER_KEY_COLUMNS)
        .agg(flatten(collect_list("once")).alias("once"))
    )
    annotated = _with_candidate_ranges(texts, unique_runs, min_bytes).withColumn(
        "removed", let(col("unproven"), _merge_ranges)
    )
    results = {
        "n_bytes": F.length("data").cast("bigint"),
        "kept": let(col("data"), _remaining_bytes),
    }
    return unpack_results(annotated.withColumns(results), "n_bytes", "removed", "kept")


def _materialize(df: DataFrame) -> DataFrame:
    """Stage an intermediate result in shared storage and delete its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _count(segments: DataFrame, *keys: str) -> DataFrame:
    """Sum `copies` per key, capped at 2. The retained position is only used when `copies` is 1."""
    position_columns = (
        F.first(name).alias(name) for name in (*_OWNER_KEY_COLUMNS, "start", "end")
    )
    return segments.groupBy(*keys).agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"), *position_columns
    )


def _collect_unique_runs(runs: DataFrame) -> DataFrame:
    """Collect the start and end offsets of each document's runs of unique windows into `once`."""
    by_document = (
        runs.select(*_OWNER_KEY_COLUMNS, "start", "end")
        .repartition(*_OWNER_KEY_COLUMNS)
        .groupBy(*_OWNER_KEY_COLUMNS)
    )
    return by_document.agg(
        concat(collect_list("start"), collect_list("end")).alias("once")
    )


def _with_candidate_ranges(
    texts: DataFrame, unique_runs: DataFrame, min_bytes: int
) -> DataFrame:
    """Add `unproven`: the sorted byte ranges covered by runs of windows not confirmed unique."""
    window_count = greatest(F.length("data") - (min_bytes - 1), lit(0))
    runs = _complement_ranges(sort_array(coalesce("once", array())), window_count)
    ranges = transform(
        runs, lambda run: run.withField("end", run.end + (min_bytes - 1))
    )
    return texts.join(
        unique_runs.hint("shuffle_hash"), list(_OWNER_KEY_COLUMNS), "left"
    ).withColumn("unproven", ranges)


def _complement_ranges(boundaries: Column, size: Column) -> Column:
    """Return the gaps in [0, `size`) left by the ranges whose sorted start and end offsets are `boundaries`."""

    def to_ranges(endpoints: Column) -> Column:
        indices = sequence(lit(0), F.size(endpoints) - 2, lit(2))
        return transform(
            indices,
            lambda i: struct(
                endpoints[i].alias("start"), endpoints[i + 1].alias("end")
            ),
        )

    return F.filter(
        let(concat(array(lit(0)), boundaries, array(size)), to_ranges),
        lambda gap: gap.start < gap.end,
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge adjacent or overlapping ranges. The input must be sorted."""
    first_ranges = F.filter(
        ranges, lambda span, i: coalesce(get(ranges, i - 1).end < span.start, lit(True))
    )
    last_ranges = F.filter(
        ranges, lambda span, i: coalesce(span.end < get(ranges, i + 1).start, lit(True))
    )
    return zip_with(
        first_ranges, last_ranges, lambda first, last: first.withField("end", last.end)
    )


def _remaining_bytes(data: Column) -> Column:
    gaps = _complement_ranges(
        flatten(transform("removed", lambda run: array(run.start, run.end))),
        F.length(data),
    )
    parts = transform(
        gaps,
        lambda gap: substring(data, gap.start + 1, gap.end - gap.start).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def _split_by_anchor(
    spans: DataFrame, min_bytes: int, choices: int, with_data: bool
) -> DataFrame:
    """Split text spans into segments: runs of windows, from `start` to `end`, that share an `anchor`."""
    schema = f"{_RUN_SCHEMA}, anchor bigint, copies int" + (
        ", data binary" if with_data else ""
    )
    offsets = f"explode(sequence(0, length(data) - {min_bytes}, {_WINDOWS_PER_BATCH})) AS offset"
    chunks = spans.filter(F.length("data") >= min_bytes).selectExpr("*", offsets)
    chunk_sql = (
        f"substring(data, offset + 1, {_WINDOWS_PER_BATCH + min_bytes - 1}) AS data"
    )
    chunks = chunks.selectExpr(
        *_OWNER_KEY_COLUMNS, "start + offset AS start", "copies", chunk_sql
    )
    return chunks.mapInArrow(
        partial(_split_batches_by_anchor, min_bytes, choices, with_data), schema
    )


def _split_batches_by_anchor(
    min_bytes: int, choices: int, with_data: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = batch["data"].to_pylist()
        splits = [_pieces(text, min_bytes, choices) for text in texts]
        starts, ends, anchors = map(np.concatenate, zip(*splits))
        row_indices = np.repeat(
            np.arange(len(texts)), [len(split[0]) for split in splits]
        )
        offsets = batch["start"].to_numpy()[row_indices]
        columns = {name: batch[name].take(row_indices) for name in _OWNER_KEY_COLUMNS}
        columns |= {
            "start": (offsets + starts).astype(np.int32),
            "end": (offsets + ends).astype(np.int32),
        }
        columns |= {"anchor": anchors, "copies": batch["copies"].take(row_indices)}
        if with_data:
            byte_ranges = zip(
                row_indices.tolist(), starts.tolist(), (ends + min_bytes - 1).tolist()
            )
            columns["data"] = pa.array(
                [texts[row][start:end] for row, start, end in byte_ranges], pa.binary()
            )
        yield pa.record_batch(columns)


def _pieces(
    text: bytes, min_bytes: int, choices: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return segment starts, ends and anchors. A window's anchor is the minimum of `choices` substring hashes."""
    hashes = _hash_substrings(text, min_bytes - choices + 1)
    min_hashes, width = hashes, 1
    while width < choices:
        step = min(width, choices - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    is_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
    # Periodic text repeats without changing its anchor. Split it too, so that the anchor is counted as a duplicate.
    repeats = np.flatnonzero((hashes[choices - 1 :] == min_hashes) & ~is_start)
    if len(repeats):
        is_start[
            repeats[
                np.append(
                    True,
                    (np.diff(repeats // min_bytes) != 0)
                    | (np.diff(min_hashes[repeats]) != 0),
                )
            ]
        ] = True
    starts = np.flatnonzero(is_start)
    return starts, np.append(starts[1:], len(min_hashes)), min_hashes[starts]


def _hash_substrings(text: bytes, length: int) -> np.ndarray:
    """Hash the `length`-byte substring at each offset. Collisions affect performance but not correctness."""
    width = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(len(text) - width + 1, f"<u{width}", text, strides=1) * _MULTIPLIER
    )
    while width < length:
        step = min(width, length - width)
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-step] * _MULTIPLIER + hashes[step:]
        width = width + step
    return hashes.view(np.int64)


def _find_unique_runs(
    segments: DataFrame, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Find runs of unique windows. Anchors whose segments are all duplicated cannot contain any and are skipped."""
    partitioned = repartition_by_workload(segments, "anchor").withColumn(
        "fewest", F.min("copies").over(Window.partitionBy("anchor"))
    )
    candidates = partitioned.filter("fewest = 1").sortWithinPartitions("anchor")
    return candidates.mapInArrow(
        partial(_find_unique_runs_in_blocks, min_bytes, block_bytes), _RUN_SCHEMA
    )


def _find_unique_runs_in_blocks(
    min_bytes: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "anchor", block_bytes // (2 * min_bytes)):
        first_window = block["start"].to_numpy()
        window_counts = block["end"].to_numpy() - first_window
        sizes = window_counts + (min_bytes - 1)
        segment_ids = np.repeat(np.arange(len(block)), sizes)
        offsets = np.arange(len(segment_ids)) - (np.cumsum(sizes) - sizes)[segment_ids]
        # Substrings that cross a segment boundary are not valid windows, so they get zero weight.
        copies = np.where(
            offsets < window_counts[segment_ids],
            block["copies"].to_numpy()[segment_ids],
            0,
        )

        substring_ids = compute_substring_ids(
            b"".join(block["data"].to_pylist()), min_bytes
        )
        is_unique = (copies == 1) & (
            np.bincount(substring_ids, weights=copies)[substring_ids] == 1
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_unique, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        row_indices = segment_ids[starts]
        start = (first_window[row_indices] + offsets[starts]).astype(np.int32)
        runs = {"start": start, "end": start + (ends - starts).astype(np.int32)}
        yield pa.record_batch(
            {name: block[name].to_numpy()[row_indices] for name in _OWNER_KEY_COLUMNS}
            | runs
        )
