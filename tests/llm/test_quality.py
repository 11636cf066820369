"""Tests for quality rules against a Python reference and likelihood ratios on held-out labels. Short texts are synthetic."""

import math
import re
from collections import Counter

from chargelake.llm import queries
from chargelake.llm.corpus import Corpus
from chargelake.llm.quality import (
    RULE_COLUMNS,
    LikelihoodRatios,
    evaluate_quality,
    filter_trusted_documents,
)
from tests.llm.support import (
    collect_checked_records,
    documents,
    generate_text,
    has_no_python_udfs,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_records, read_table_rows
from tests.support.rows import make_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BASE_COLUMNS = ("doc_id", *RULE_COLUMNS, "base_failed")


def compute_reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_rule_metrics_match_reference_on_edge_cases(spark):
    texts = [
        *(
            None,
            "",
            " \n\t\n ",
            "a a a a",
            "a b",
            "🙂\xa0é\x0bx <|>\r\nsame\nsame\n \n \nsame\r",
        ),
        *(generate_text(0, 49), generate_text(0, 50)),
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}",
        f"{generate_text(1, 25)} {generate_text(2, 49)} {generate_text(1, 25)}",
        f"{generate_text(3, 30_000)} {'again and ' * 10_000}",
    ]
    rows = [*enumerate(texts), *[(None, generate_text(4, 60))] * 2]
    docs = add_conflicting_columns(documents(spark, rows), "score", "kept")
    scored_df = evaluate_quality(docs, LikelihoodRatios.fit(docs, documents(spark, [])))
    result = collect_checked_records(scored_df)
    assert_rows_equal(
        [[row[name] for name in BASE_COLUMNS] for row in result],
        [compute_reference_metrics(*row) for row in rows],
    )
    assert all(
        row["kept"] != row["base_failed"] and row["score"] == 0 for row in result
    )
    assert has_no_python_udfs(scored_df)


def test_score_is_mean_log_ratio_of_smoothed_counts(spark):
    raw_df = documents(spark, [(1, "good good"), (2, "bad")])
    scored_df = evaluate_quality(
        raw_df, LikelihoodRatios.fit(raw_df, raw_df.filter("doc_id = 1"), smoothing=1)
    ).orderBy("doc_id")
    good_score, bigram_score, bad_score = (
        math.log((n_trusted + 1) / (n_raw * 4 / 6 + 1))
        for n_trusted, n_raw in ((2, 2), (1, 1), (0, 1))
    )
    for row, expected in zip(
        collect_records(scored_df), ((good_score + bigram_score) / 2, bad_score)
    ):
        assert math.isclose(row["score"], expected, abs_tol=1e-4)


def test_predictions_match_held_out_labels(spark, sample_dir):
    corpus = Corpus(spark, sample_dir)
    trusted_df = filter_trusted_documents(
        corpus.documents, corpus.labels.filter("doc_id % 3 > 0")
    )
    ratios = LikelihoodRatios.fit(corpus.documents, trusted_df)
    scored_df = evaluate_quality(corpus.documents, ratios).filter("NOT base_failed")
    held_out = collect_records(
        scored_df.join(corpus.labels.filter("doc_id % 3 = 0"), "doc_id").select(
            "quality", "kept"
        )
    )
    for quality, min_recall in ((0, 0.85), (1, 0.95)):
        is_correct = [
            row["kept"] == bool(quality)
            for row in held_out
            if row["quality"] == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_trusts_only_documents_without_negative_labels(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 1, 0),
        (4, 0, 0),
        (5, None, 0),
        (None, 1, 0),
    ]
    docs = documents(spark, [(doc_id, "text") for doc_id in (None, 1, 2, 3, 4, 5, 6)])
    trusted_df = filter_trusted_documents(
        docs, make_dataframe(spark, "doc_id bigint, quality int, toxic int", labels)
    )
    assert_rows_equal(trusted_df, [(1, "text"), (2, "text")])


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert evaluate_quality(docs, LikelihoodRatios.fit(docs, docs)).collect() == []


def test_query_metrics_match_reference_on_sample_documents(spark, sample_dir):
    expected = [
        compute_reference_metrics(row["doc_id"], row["text"])
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        queries.quality_rules(spark, sample_dir).select(*BASE_COLUMNS), expected
    )
