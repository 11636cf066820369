"""Find duplicate substrings in a block of bytes using its Burrows-Wheeler transform (BWT).

Longest common prefixes (LCP) of adjacent suffixes are computed in order of increasing length by breadth-first
backward extension (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform", 2013). The search stops at the requested length.
"""

import numpy as np

# Number of 9-bit symbols (a byte or the end sentinel) that fit into one sort key.
_SYMBOLS_PER_KEY = 7


def compute_substring_ids(data: bytes, length: int) -> np.ndarray:
    """Return an id per position. Two positions share an id if and only if the same `length` bytes start at both."""
    symbols = np.append(np.frombuffer(data, np.uint8).astype(np.int16) + 1, np.int16(0))
    suffix_array = build_suffix_array(symbols)
    substring_ids = np.empty(len(symbols), np.int64)
    substring_ids[suffix_array] = np.cumsum(
        build_lcp_array(symbols[suffix_array - 1], length) < length
    )
    return substring_ids[:-1]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only zero."""
    size, depth = len(symbols), _SYMBOLS_PER_KEY
    padded = np.pad(symbols.astype(np.int64), (0, depth))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys << 9 | padded[offset : offset + size]

    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    while len(tied_rows):
        by_key = np.argsort(
            keys, kind="quicksort" if depth == _SYMBOLS_PER_KEY else "stable"
        )
        keys = keys[by_key]
        suffixes = suffix_array[tied_rows[by_key]]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        suffix_array[tied_rows], rank[suffixes] = suffixes, np.maximum.accumulate(
            tied_rows * is_boundary[:-1]
        )
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied_rows = tied_rows[tied]
        suffixes = suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the length of the prefix each sorted suffix shares with its predecessor, capped at `limit`.

    Step n holds the suffix array intervals of some substrings of length n and extends each substring
    to the left. If an extended interval ends at a boundary with no LCP value yet, the suffixes on either
    side share exactly n symbols. Only those intervals are extended further, so each boundary is visited once.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable").astype(np.int32)
    same_symbol = bwt[by_symbol[1:]] == bwt[by_symbol[:-1]]
    lf_mapping, prev_occurrence, next_occurrence = (
        np.empty(size, np.int32) for _ in range(3)
    )
    lf_mapping[by_symbol] = np.arange(size)
    prev_occurrence[by_symbol] = np.append(
        -1, np.where(same_symbol, by_symbol[:-1], -1)
    )
    next_occurrence[by_symbol] = np.append(
        np.where(same_symbol, by_symbol[1:], size), size
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for step in range(limit):
        sizes = ends - starts
        rows = np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, sizes)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, sizes)]
        # The new intervals do not overlap, so sorting pairs each start with its end.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unvisited = np.flatnonzero(lcp[ends] == limit)
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = step
    return lcp[:size]
