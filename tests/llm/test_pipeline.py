"""Tests for the corpus pipeline stages, using sample documents plus synthetic bad records."""

import re
from collections import Counter

import corpus_pipeline
from tests.llm.support import add_conflicting_columns
from tests.support.compare import collect_records, read_table_rows
from tests.support.rows import make_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, small_dir, tmp_path):
    sample_rows = read_table_rows(small_dir, "documents")
    trusted_ids = {
        row["doc_id"]
        for row in read_table_rows(small_dir, "labels")
        if row["quality"] and not row["toxic"]
    }
    benchmark_texts = [item["text"] for item in read_table_rows(small_dir, "benchmark")]
    clean_texts = [
        row["text"]
        for row in sample_rows
        if row["doc_id"] in trusted_ids and not re.search("[0-9]", row["text"])
    ]
    clean_texts = [
        text
        for text in clean_texts
        if len(text) > 1500 and not any(item in text for item in benchmark_texts)
    ]
    spliced_texts = [
        f"{first[:700]} {second[-700:]}"
        for first, second in zip(clean_texts, clean_texts[1:])
    ]
    injected_rows = [
        *((-1, None), (-2, ""), (-3, "too short")),
        *(
            (1001, spliced_texts[0]),
            (1001, spliced_texts[0]),
            (1002, spliced_texts[0].replace(" ", "  ")),
        ),
        (1003, f"{spliced_texts[1]} {benchmark_texts[0]}"),
        (1004, f"{spliced_texts[2]} password: made-up-0123"),
        (None, " ".join(dict.fromkeys(clean_texts))),
    ]
    docs = make_dataframe(spark, DOCUMENT_SCHEMA, [*sample_rows, *injected_rows])

    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(
            spark, add_conflicting_columns(docs, "kept", "spans", "size"), small_dir
        ).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs.append(collect_records(docs))
    assert all(
        list(rows[0]) == corpus_pipeline.DOCUMENT_COLUMNS for rows in outputs[:-1]
    )

    injected_counts = [
        Counter(row["doc_id"] for row in rows if row["source"] is None)
        for rows in outputs
    ]
    assert injected_counts[0] == {1001: 2, 1002: 1, 1003: 1, 1004: 1, None: 1}
    assert injected_counts[1] == {1001: 1, 1003: 1, 1004: 1, None: 1}
    assert injected_counts[2] == injected_counts[3] == {1001: 1, 1004: 1, None: 1}
    redacted_row = next(row for row in outputs[3] if row["doc_id"] == 1004)
    assert redacted_row[
        "text"
    ] == f"{spliced_texts[2]} password: [SECRET]" and redacted_row["n_chars"] == len(
        redacted_row["text"]
    )
    words_before_mix, words_after_mix = (
        sum(len(row["text"].split()) for row in rows) for rows in outputs[3:]
    )
    assert abs(words_after_mix - 1.5 * words_before_mix) <= len(
        {row["source"] for row in outputs[3]}
    )


def test_empty_corpus_returns_empty_mix(spark, small_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
