"""Tests for SimHash clustering against a brute-force pairwise comparison. All texts are synthetic."""

import random
import re
import string

import pytest
import xxhash

from chargelake.llm import queries
from chargelake.llm.simhash import near_duplicates
from tests.llm.support import (
    collect_checked_records,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, read_table_rows


def compute_reference_fingerprint(text: str | None) -> int:
    lowercase_text = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def brute_force_dedup(rows: list[tuple], max_distance: int) -> list[tuple]:
    fingerprints, clusters = [
        compute_reference_fingerprint(text) for _, text in rows
    ], []
    for fingerprint in set(fingerprints):
        linked_clusters = [
            cluster
            for cluster in clusters
            if any(
                (fingerprint ^ member).bit_count() <= max_distance for member in cluster
            )
        ]
        clusters = [
            *(cluster for cluster in clusters if cluster not in linked_clusters),
            {fingerprint}.union(*linked_clusters),
        ]
    component_ids = {}
    for cluster in clusters:
        doc_ids = [
            doc_id
            for (doc_id, _), fingerprint in zip(rows, fingerprints)
            if fingerprint in cluster and doc_id is not None
        ]
        component_ids |= dict.fromkeys(cluster, min(doc_ids, default=None))
    return [
        (doc_id, fingerprint, component_ids[fingerprint])
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def assert_matches_brute_force(
    spark, rows: list[tuple], max_distance: int, **options
) -> None:
    docs = add_conflicting_columns(documents(spark, rows), "fingerprint")
    result = collect_checked_records(
        near_duplicates(docs, max_distance=max_distance, **options)
    )
    expected = brute_force_dedup(rows, max_distance)
    assert_rows_equal(
        [
            (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
            for row in result
        ],
        expected,
    )
    assert_rows_equal(
        [(row["doc_id"],) for row in result if row["representative"]],
        {row[2:] for row in expected},
    )


def test_matches_brute_force_on_edge_cases(spark):
    long_text = generate_text(0, 40_000)
    rows = [
        (5, None),
        (4, ""),
        (None, " \n"),
        (None, "alone"),
        *[(6, "One  two")] * 2,
        (7, "one\ttwo"),
    ]
    assert_matches_brute_force(
        spark,
        [*rows, (8, "É"), (9, "é"), (11, long_text), (10, f"{long_text} more")],
        3,
    )


@pytest.mark.parametrize("distance, bucket_rows", [(3, 30), (6, 4096), (0, 4096)])
def test_preserves_connectivity_among_many_near_duplicates(
    strained, distance, bucket_rows
):
    rng = random.Random(0)
    words = generate_text(0, 150).split()
    texts = [
        " ".join(word if rng.random() > 0.012 else str(doc_id) for word in words)
        for doc_id in range(200)
    ]
    assert_matches_brute_force(
        strained, list(enumerate(texts)), distance, bucket_rows=bucket_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_query_clusters_sample_documents(spark, small_dir):
    reference_rows = brute_force_dedup(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(small_dir, "documents")
        ],
        3,
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id, doc_id == component_id)
        for doc_id, fingerprint, component_id in reference_rows
    ]
    assert_rows_equal(queries.simhash_dedup(spark, small_dir), expected)
