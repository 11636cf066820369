"""Near-duplicate clustering using SimHash fingerprints and the pigeonring filter.

The 64 bits are split into a ring of `max_distance + 1` segments. Any two matching fingerprints then
have a starting segment from which every chain of consecutive segments stays within its proportional
share of the maximum Hamming distance (Qin and Xiao, "Pigeonring: a principle for faster thresholded
similarity search", 2018). The starting segment must match exactly, so it serves as the shuffle key.
Longer chains prune a bucket's candidate pairs before their full distance is computed.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    transform,
    xxhash64,
)

from chargelake.llm.batches import apply_arrow_udf, rebatch_by_key
from chargelake.llm.columns import carried, null_to_empty, unpack_results
from chargelake.operators.graphs import connected_components, contract_local_components
from chargelake.operators.hot_keys import look_up
from chargelake.operators.parallel import repartition_by_workload
from chargelake.operators.staging import stage_with_metrics, stage_table

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_ROWS_PER_BATCH = 2**16


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    carry: Sequence[str] | None = None,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance `max_distance`.

    Returns the columns in `carry` (all by default), the signed 64-bit `fingerprint`, `component_id`
    (the cluster's smallest `doc_id`) and `representative`, which is true for exactly one row per
    cluster, a row with that id. No matching pair is missed. Buckets with more than `bucket_rows`
    fingerprints are split, which does not change the result.

    Text that is null or has no words gets fingerprint 0 and is matched normally. Long texts are not
    truncated. Rows are matched on text only: duplicate rows share a cluster, but a shared id alone does
    not link rows. Null ids sort last, so `component_id` is null only if every id in the cluster is null.
    Results replace input columns of the same name. Empty input gives empty output.
    """
    text = null_to_empty("text").cast("binary")
    rank = struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        monotonically_increasing_id().alias("serial"),
    )
    fingerprint_col = apply_arrow_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint", text
    )
    hashed_docs = stage_table(
        docs.select(
            carried(docs, carry),
            fingerprint_col.alias("fingerprint"),
            rank.alias("rank"),
        )
    )

    fingerprints = stage_table(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("rank").alias("first"), count("*").alias("copies")
        )
    )
    # Stage the edges so that generating and contracting them does not need two Python workers per task.
    components = connected_components(
        stage_table(
            _build_similarity_edges(
                fingerprints.select("fingerprint"), max_distance, bucket_rows
            )
        )
    )
    labelled = fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    duplicates = labelled.filter("copies > 1 OR component IS NOT NULL")
    duplicates = stage_table(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = duplicates.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    representatives = look_up(duplicates, representatives, ["component"]).select(
        "fingerprint", "leader"
    )

    representative = coalesce("leader", "rank")
    results = {
        "component_id": representative.doc_id,
        "representative": representative.serial == col("rank.serial"),
    }
    clustered = look_up(hashed_docs, representatives, ["fingerprint"]).withColumns(
        results
    )
    return unpack_results(clustered, "fingerprint", "component_id", "representative")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the word shingle hashes, after ASCII lowercasing."""
    tokens = text.lower().split()
    width = min(shingle_words, len(tokens))
    shingles = map(
        b" ".join, zip(*(islice(tokens, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Build edges (`a`, `b`) between distinct fingerprints, preserving the similarity graph's connected components."""
    segments = _segment_masks(max_distance + 1)
    masks = array(
        *(lit(mask).cast("bigint") for mask in segments.view(np.int64).tolist())
    )
    members = fingerprints.select(
        "fingerprint", posexplode(masks).alias("start", "mask")
    )
    members = members.selectExpr(
        "fingerprint", "start", "xxhash64(start, fingerprint & mask) AS bucket"
    )

    final_buckets = []
    while True:
        bucket_stats = members.groupBy("bucket").agg(
            count("*").alias("size"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        oversized = bucket_stats.filter(
            (col("size") > bucket_rows) & (bit_count("varying") > max_distance)
        )
        split_masks = stage_with_metrics(
            oversized.select(
                "bucket",
                _split_bits_round_robin(col("varying"), len(segments)).alias("masks"),
            )
        )
        members = look_up(members, split_masks, ["bucket"])
        final_buckets.append(members.filter("masks IS NULL").drop("masks"))
        if not split_masks.count:
            break
        # Matching fingerprints agree on at least one of the masks that partition the bucket's varying bits.
        exploded = members.select(
            "fingerprint", "start", "bucket", explode("masks").alias("mask")
        )
        members = exploded.selectExpr(
            "fingerprint",
            "start",
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket",
        )
        members = stage_table(members)

    buckets = repartition_by_workload(
        reduce(DataFrame.unionByName, final_buckets), "bucket"
    ).sortWithinPartitions("bucket")
    return buckets.mapInArrow(
        partial(_link_buckets, segments, max_distance), "a bigint, b bigint"
    )


def _segment_masks(num_segments: int) -> np.ndarray:
    """Return bitmasks for `num_segments` consecutive segments of nearly equal width."""
    boundaries = [
        1 << _FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
    ]
    return np.array(
        [high - low for low, high in zip(boundaries, boundaries[1:])], np.uint64
    )


def _split_bits_round_robin(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of `bits` round-robin across `num_masks` masks."""
    bit_masks = expr(
        f"transform(sequence(0, {_FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    bit_masks = F.filter(bit_masks, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(bit_masks, lambda _, i: i % num_masks == mask_index)
        return aggregate(
            assigned_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_masks - 1)), build_mask)


def _link_buckets(
    segments: np.ndarray, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges, incrementally contracted into star graphs so a dense bucket yields no more edges than members."""
    for block in rebatch_by_key(batches, "bucket", _ROWS_PER_BATCH):
        buffer, num_edges = [], 0
        for edges in _find_near_duplicate_pairs(block, segments, max_distance):
            buffer.append(edges)
            num_edges += len(edges)
            if num_edges > 4 * _ROWS_PER_BATCH:
                buffer = [contract_local_components(pa.Table.from_batches(buffer))]
                num_edges = 0
        if buffer:
            yield contract_local_components(pa.Table.from_batches(buffer))


def _find_near_duplicate_pairs(
    block: pa.Table, segments: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield matching pairs that pass the pigeonring filter from their bucket's segment, batched by row offset."""
    fingerprints, starts, buckets = (
        block[name].to_numpy() for name in ("fingerprint", "start", "bucket")
    )
    num_segments = len(segments)
    chain_masks = list(
        accumulate(
            (np.roll(segments, -shift) for shift in range(num_segments)), np.bitwise_or
        )
    )
    rows = np.arange(len(block))
    remaining_in_bucket = np.searchsorted(buckets, buckets, side="right") - rows - 1
    for offset in range(1, remaining_in_bucket.max() + 1):
        candidates = rows = rows[remaining_in_bucket[rows] >= offset]
        diff_bits = (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
            np.uint64
        )
        for length in range(2, num_segments):
            passes_filter = (
                np.bitwise_count(
                    diff_bits & chain_masks[length - 1][starts[candidates]]
                )
                <= length * max_distance // num_segments
            )
            candidates = candidates[passes_filter]
            diff_bits = diff_bits[passes_filter]
        candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
        if len(candidates):
            yield pa.record_batch(
                {"a": fingerprints[candidates], "b": fingerprints[candidates + offset]}
            )
