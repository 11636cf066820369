"""Tests for substring deduplication against a brute-force sliding-window count. All texts are synthetic."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chargelake.llm import bwt, queries
from chargelake.llm.suffix_dedup import remove_repeats
from tests.llm.support import (
    collect_checked_records,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, read_table_rows


def brute_force_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = b"x" * min_length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], min_length: int, **options
) -> None:
    result_df = remove_repeats(
        add_conflicting_columns(documents(spark, rows), "kept"), min_length, **options
    )
    actual = [
        (row["doc_id"], row["n_bytes"], row["removed"], row["kept"])
        for row in collect_checked_records(result_df)
    ]
    assert_rows_equal(actual, brute_force_dedup(rows, min_length))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes), st.integers(1, 20)
)
def test_suffix_array_and_capped_lcp_array_match_brute_force(data, limit):
    symbols = np.array([*(byte + 1 for byte in data), 0], np.int16)
    suffix_array = bwt.build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: data[start:]
    )
    lcp_lengths = [
        len(os.path.commonprefix([data[i:], data[j:]]))
        for i, j in zip(suffix_array, suffix_array[1:])
    ]
    assert bwt.build_lcp_array(symbols[suffix_array - 1], limit).tolist() == [
        0,
        *(min(length, limit) for length in lcp_lengths),
    ]


def test_handles_edge_cases_periodic_text_and_threshold_length_repeats(spark):
    passage = generate_text(0, 60)
    split_passage = generate_text(1, 40)
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(2, 50)),
        (None, generate_text(3, 50)),
        *[(3, generate_text(4, 50)), (4, "short")] * 2,
        (5, f"<{passage[:200]}>"),
        (5, f"[{passage[:200]}]"),
        (6, f"({passage[201:400]})"),
        (7, f"|{passage[201:400]}|"),
        *((8, split_passage), (9, split_passage[:140]), (10, split_passage[140:])),
        *(
            (11, "a" * 200),
            (12, "b" * 201),
            (13, "é€" * 900),
            (14, generate_text(5, 3) * 12 + "end"),
        ),
        (
            15,
            f"{generate_text(6, 40_000)[: 2**18 - 20]} {generate_text(7, 35)} {generate_text(8, 2_000)} {generate_text(7, 35)}",
        ),
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_skewed_anchor_is_split_to_fit_block_size(strained):
    shared_text = generate_text(0, 4)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 70, 2)[:3]}{shared_text}{generate_text(doc_id, 3)}",
        )
        for doc_id in range(1, 150)
    ]
    assert_matches_brute_force(strained, rows, 16, block_bytes=256)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_query_hashes_deduplicated_text(spark, small_dir):
    reference_rows = brute_force_dedup(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(small_dir, "documents")
        ],
        200,
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(removed_spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, deduplicated in reference_rows
    ]
    assert_rows_equal(queries.suffix_dedup(spark, small_dir), expected)
