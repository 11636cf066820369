"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Items and documents are normalized to templates, in which those three token kinds are typed placeholders.
Sliding windows over the templates are hashed and joined. Matches at the same offset form an alignment,
which counts if its substitutions are consistent: each item value always maps to the same document value,
and distinct names remain distinct.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    sha2,
    size,
    struct,
    unhex,
)

from chargelake.llm.batches import apply_arrow_udf
from chargelake.llm.columns import carried, null_to_empty, unpack_results
from chargelake.llm.tokens import DIGIT, tokenize_and_hash
from chargelake.operators.hot_keys import look_up
from chargelake.operators.staging import Measured, stage_with_metrics, stage_table

WORD, NAME, NUMBER, UNIT = range(4)

# English number words, and common units of measure and currencies.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million""".split()
_UNIT_SYMBOLS = "$ € £ ¥ % ° mm cm km ft mi mg kg lb lbs oz ml mph kph foot feet inch inches percent".split()
_UNIT_NAMES = """cent dollar euro pound millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard
mile gram kilogram ounce ton tonne milliliter millilitre liter litre gallon second minute hour day week month year
degree""".split()
_UNIT_WORDS = [*_UNIT_SYMBOLS, *_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES)]

_LISTED_HASHES, _LISTED_PLACES = np.unique(
    tokenize_and_hash(" ".join(_NUMBER_WORDS + _UNIT_WORDS))[0], return_index=True
)
_LISTED_KINDS = np.where(_LISTED_PLACES < len(_NUMBER_WORDS), NUMBER, UNIT)

_MULTIPLIER = np.int64(0x5851F42D4C957F2D)

# Bit flags recording how a word is capitalized in the benchmark.
_WITH_CAPITAL, _WITHOUT_CAPITAL = 1, 2

_WINDOWS_TYPE = "array<struct<window: bigint, at: int, tokens: int, kinds: array<int>, values: array<bigint>>>"


@dataclass(frozen=True)
class _FlagTable:
    """Hash table with eight bit flags per slot. Built with Spark and capped at 32 MB, so it fits in every task."""

    slots: np.ndarray

    @classmethod
    def of(cls, entries: Measured, key: str, flags_expr: str) -> "_FlagTable":
        slots = np.zeros(2 ** min(entries.count.bit_length() + 8, 25), np.uint8)
        by_slot = entries.rows.groupBy(
            expr(f"shiftright({key}, 32) & {len(slots) - 1}")
        )
        indices, values = by_slot.agg(expr(f"bit_or({flags_expr})")).toArrow().columns
        slots[indices.to_numpy()] = values.to_numpy()
        return cls(slots)

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self.slots[hashes >> 32 & len(self.slots) - 1]


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_tokens: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.6,
    max_conflict_share: float = 0.1,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Add `contaminated`, `n_items`, and the best match's `item_id`, `matched_share` and `changed_slots`.

    A document contains a `benchmark` item (`item_id`, `text`) if consistent alignments cover at least
    `min_tokens` or `min_share` of the item's tokens. Case, punctuation and whitespace are ignored.
    An alignment may have up to `max_conflict_share` conflicts per distinct placeholder value. Items shorter
    than a window must match in full, and items shorter than `min_item_tokens` are skipped as too generic.

    Null or empty texts on either side never match, and long texts are not truncated. Results depend only on
    a row's text, so null ids and duplicate rows need no special handling. Items are deduplicated by text,
    keeping the lowest id, and ties for the best match are broken by lowest id. Other columns pass through
    unless a result column has the same name. Empty `docs` produce no rows, and an empty benchmark flags nothing.
    """
    text = make_valid_utf8(null_to_empty("text"))
    text_key = unhex(sha2(null_to_empty("text"), 256))
    items = benchmark.groupBy(text.alias("text")).agg(F.min("item_id").alias("item_id"))
    casings = items.select(
        apply_arrow_udf(
            _extract_token_casings, "array<struct<word: bigint, flags: int>>", "text"
        ).alias("all")
    )
    lexicon = _FlagTable.of(
        stage_with_metrics(casings.select(inline("all"))), "word", "flags"
    )

    def explode_windows(
        df: DataFrame, extract_windows: partial, *keys: Column
    ) -> DataFrame:
        with_windows = df.select(
            *keys, apply_arrow_udf(extract_windows, _WINDOWS_TYPE, text).alias("all")
        )
        return with_windows.select(*with_windows.columns[:-1], inline("all"))

    extract_item_windows = partial(
        _item_windows, lexicon, window_tokens, min_item_tokens
    )
    item = struct("item_id", text_key.alias("key")).alias("item")
    item_windows = stage_with_metrics(
        explode_windows(items, extract_item_windows, item),
        widths=collect_set(size("kinds")),
    )

    # This Bloom-style filter only prunes windows that cannot match. The join removes false positives.
    may_match = _FlagTable.of(item_windows, "window", "shiftleft(1, int(window & 7))")
    extract_doc_windows = partial(
        _document_windows, lexicon, item_windows.metrics["widths"], may_match
    )
    doc_windows = explode_windows(docs, extract_doc_windows, text_key.alias("text_key"))
    doc_windows = stage_table(
        doc_windows.selectExpr(
            "text_key", "window", "at AS found_at", "values AS found"
        ).distinct()
    )

    matches = _score_consistent_matches(
        look_up(doc_windows, item_windows, ["window"], "inner"), max_conflict_share
    )
    leaks = matches.filter(
        (col("matched") >= min_tokens) | (col("matched_share") >= min_share)
    )
    sort_key = struct(-col("matched_share"), "item", "matched_share", "changed_slots")
    per_text = leaks.groupBy("text_key").agg(
        count("*").alias("leaks"), F.min(sort_key).alias("best")
    )

    result_columns = {
        "contaminated": isnotnull("leaks"),
        "n_items": coalesce("leaks", lit(0)),
        "item_id": col("best.item.item_id"),
        "matched_share": coalesce("best.matched_share", lit(0.0)),
        "changed_slots": coalesce("best.changed_slots", lit(0)),
    }
    scored_docs = look_up(
        docs.select(carried(docs), text_key.alias("text_key")), per_text, ["text_key"]
    )
    return unpack_results(scored_docs.withColumns(result_columns), *result_columns)


def _score_consistent_matches(
    window_matches: DataFrame, max_conflict_share: float
) -> DataFrame:
    """Count the item tokens covered and changed by consistent alignments, per text and item."""

    def count_distinct_where(columns: str, condition: str) -> Column:
        return expr(f"size(collect_set(struct({columns})) FILTER (WHERE {condition}))")

    def count_positions(column: str) -> Column:
        return size(array_distinct(flatten(collect_set(column))))

    explode_expr = "posexplode(arrays_zip(kinds, values, found)) AS (offset, pair)"
    token_pairs = window_matches.selectExpr("*", explode_expr).selectExpr(
        "text_key",
        "item",
        "tokens",
        "found_at - at AS shift",
        "at + offset AS place",
        "pair.kinds AS kind",
        "pair.values AS asked",
        "pair.found AS given",
    )
    is_slot = f"kind != {WORD}"
    is_name = f"kind = {NAME}"
    value_conflicts = count_distinct_where(
        "asked, given", is_slot
    ) - count_distinct_where("asked", is_slot)
    name_collisions = count_distinct_where(
        "asked, given", is_name
    ) - count_distinct_where("given", is_name)
    alignments = token_pairs.groupBy("text_key", "item", "tokens", "shift").agg(
        (
            value_conflicts + name_collisions
            <= max_conflict_share * count_distinct_where("asked", is_slot)
        ).alias("consistent"),
        collect_set("place").alias("covered"),
        expr("collect_set(place) FILTER (WHERE asked != given) AS changed"),
    )
    per_item = alignments.filter("consistent").groupBy("text_key", "item", "tokens")
    matches = per_item.agg(
        count_positions("covered").alias("matched"),
        count_positions("changed").alias("changed_slots"),
    )
    return matches.withColumn("matched_share", col("matched") / col("tokens"))


def _extract_token_casings(text: str) -> list[tuple[int, int]]:
    token_hashes, _, is_capitalized = tokenize_and_hash(text)
    return list(
        set(
            zip(
                token_hashes.tolist(),
                np.where(is_capitalized, _WITH_CAPITAL, _WITHOUT_CAPITAL).tolist(),
            )
        )
    )


def _build_token_template(
    lexicon: _FlagTable, text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash and kind.

    A benchmark word is a name if the benchmark always capitalizes it, regardless of its case in `text`. A copy
    therefore has the same template as its item in any case or context. Other words are names if capitalized.
    """
    token_hashes, classes, is_capitalized = tokenize_and_hash(text)
    casing_flags = lexicon[token_hashes]
    kinds = np.where(
        np.where(casing_flags == 0, is_capitalized, casing_flags == _WITH_CAPITAL),
        NAME,
        WORD,
    )
    kinds[classes == DIGIT] = NUMBER
    indices = _LISTED_HASHES[:-1].searchsorted(token_hashes)
    return token_hashes, np.where(
        _LISTED_HASHES.take(indices) == token_hashes, _LISTED_KINDS.take(indices), kinds
    )


def _hash_windows(
    token_hashes: np.ndarray, kinds: np.ndarray, width: int
) -> np.ndarray:
    """Hash each sliding window of the template.

    A window that is over two-thirds placeholders would match any list or table, so its original tokens are hashed.
    """
    weights = np.cumprod(np.full(width, _MULTIPLIER))
    is_word = kinds == WORD
    window_hashes = np.correlate(np.where(is_word, token_hashes, kinds), weights)
    is_generic = (
        3 * np.correlate(is_word.astype(np.int64), np.ones(width, np.int64)) < width
    )
    return (
        np.where(is_generic, np.correlate(token_hashes, weights), window_hashes)
        if is_generic.any()
        else window_hashes
    )


def _item_windows(
    lexicon: _FlagTable, width: int, least: int, text: str
) -> list[tuple]:
    token_hashes, kinds = _build_token_template(lexicon, text)
    if len(token_hashes) < max(least, 1):
        return []
    width = min(width, len(token_hashes))
    window_hashes = _hash_windows(token_hashes, kinds, width)
    return list(
        _iter_window_rows(
            window_hashes, range(len(window_hashes)), token_hashes, kinds, width
        )
    )


def _document_windows(
    lexicon: _FlagTable, widths: Sequence[int], may_match: _FlagTable, text: str
) -> list[tuple]:
    token_hashes, kinds = _build_token_template(lexicon, text)
    rows = []
    for width in (width for width in widths if width <= len(token_hashes)):
        window_hashes = _hash_windows(token_hashes, kinds, width)
        rows += _iter_window_rows(
            window_hashes,
            np.flatnonzero(may_match[window_hashes] >> (window_hashes & 7) & 1),
            token_hashes,
            kinds,
            width,
        )
    return rows


def _iter_window_rows(
    window_hashes: np.ndarray,
    offsets: Sequence[int],
    token_hashes: np.ndarray,
    kinds: np.ndarray,
    width: int,
) -> Iterator[tuple]:
    for start in map(int, offsets):
        yield int(window_hashes[start]), start, len(token_hashes), kinds[
            start : start + width
        ].tolist(), token_hashes[start : start + width].tolist()
