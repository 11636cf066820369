"""Helpers for ordering, redacting and reporting detected text spans. Offsets are in code points."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    make_valid_utf8,
    sha2,
    size,
    transform,
)

from chargelake.llm.batches import apply_arrow_udf
from chargelake.llm.columns import carried, null_to_empty, unpack_results

# (kind, start, exclusive end)
Span = tuple[str, int, int]

# Returns a text's rule-based spans, grouped by kind, and its model-based spans.
SpanFinder = Callable[[str], tuple[list[Span], list[Span]]]

# Returns the replacement for a span, given its kind and text.
Placeholder = Callable[[str, str], str]

_FINDINGS_TYPE = "spans array<struct<kind: string, start: int, end: int, by_rule: boolean>>, redacted string"


def with_findings(
    docs: DataFrame, finder: SpanFinder, placeholder: Placeholder
) -> DataFrame:
    """Add `spans`, ordered by start offset, and `redacted`, the text with each span replaced by a placeholder."""
    findings = apply_arrow_udf(
        partial(_find_and_redact, finder, placeholder),
        _FINDINGS_TYPE,
        make_valid_utf8(null_to_empty("text")),
    )
    scanned = docs.select(carried(docs), "text", findings.alias("found"))
    results = {
        "spans": col("found.spans"),
        "redacted": coalesce("found.redacted", "text"),
    }
    return unpack_results(scanned.withColumns(results), *results)


def build_span_report(scanned: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Report each document's rule match counts by kind, a hash of its rule-based spans, and all spans as a string."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    digest = sha2(serialize_spans(rule_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_rule_spans, kinds),
        digest,
        serialize_spans(col("spans")).alias("spans"),
    )


def _find_and_redact(
    finder: SpanFinder, placeholder: Placeholder, text: str
) -> tuple[list[tuple], str | None]:
    """Find and redact all rule-based spans, plus any model-based spans that are not already fully covered."""
    rule_spans, model_spans = finder(text)
    if not (rule_spans or model_spans):
        return [], None
    spans, covered = [], bytearray(len(text))
    for is_rule, candidates in ((True, rule_spans), (False, model_spans)):
        for kind, start, end in candidates:
            if is_rule or 0 in covered[start:end]:
                spans.append((kind, start, end, is_rule))
                covered[start:end] = b"\1" * (end - start)
    spans.sort(key=lambda span: span[1])
    return spans, _redact(text, spans, placeholder)


def _redact(text: str, spans: Iterable[tuple], placeholder: Placeholder) -> str:
    """Replace spans with placeholders. Overlapping spans are merged and use the first span's placeholder."""
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], placeholder(kind, text[start:end])
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
