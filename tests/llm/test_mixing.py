"""Tests for source mixing and exact per-source word budgets. All texts are synthetic."""

from collections import Counter

from chargelake.llm import duckdb_sql, queries
from chargelake.llm.mixing import assign_cyclic_weights, apply_mix_plan, plan_mix
from tests.llm.support import (
    collect_checked_records,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import (
    assert_rows_equal,
    collect_records,
    fetch_sql_rows,
    read_table_rows,
)
from tests.support.rows import make_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"

ROWS = [
    *(
        (doc_id, generate_text(doc_id, 10).replace(" ", " \n"), "large")
        for doc_id in range(100)
    ),
    *[(None, generate_text(0, 7), None)] * 30,
    (100, generate_text(1, 20), "small"),
    (101, generate_text(2, 20_000), "unweighted"),
    *((102, None, "small"), (103, "", "wordless")),
]
WEIGHTS = [
    ("large", 1.0),
    ("large", 1.0),
    (None, 1.0),
    ("small", 5.0),
    ("wordless", 1.0),
    ("absent", 9.0),
    ("x", None),
]


def test_word_budgets_are_exact_regardless_of_partitioning(spark, strained):
    plans = [
        plan_mix(
            add_conflicting_columns(
                make_dataframe(session, DOCUMENT_SCHEMA, rows), "size"
            ),
            make_dataframe(session, WEIGHT_SCHEMA, WEIGHTS),
            1003 / 21_230,
            2,
        )
        for session, rows in ((spark, ROWS), (strained, ROWS[::-1]))
    ]
    assert_rows_equal(*plans)
    mixed_rows = collect_checked_records(apply_mix_plan(plans[0]))
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row["source"]] += len(row["text"].split())
        assert row["n_words"] == len(row["text"].split()) and row["epoch"] in (0, 1)
        assert any(
            doc_id == row["doc_id"] and (text or "").startswith(row["text"])
            for doc_id, text, _ in ROWS
        )
    assert word_counts == {"large": 642, None: 321, "small": 40}
    assert sorted(row["n_words"] for row in mixed_rows if row["n_words"] < 7) == [2, 6]


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "", source) for source in (None, "é", "a", "Z", "", "a")],
    )
    assert_rows_equal(
        assign_cyclic_weights(docs, (3, 1, 2)),
        [("", 3.0), ("Z", 1.0), ("a", 2.0), ("é", 3.0), (None, 1.0)],
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_dataframe(spark, DOCUMENT_SCHEMA, [])
    assert apply_mix_plan(plan_mix(docs, assign_cyclic_weights(docs, [1]))).count() == 0


def test_query_redistributes_budget_from_capped_sources(spark, sample_dir):
    result = collect_records(queries.source_mix(spark, sample_dir))
    assert_rows_equal(
        [list(row.values())[:4] for row in result],
        fetch_sql_rows(sample_dir, duckdb_sql.MIX_TARGETS),
    )
    source_by_doc_id = {
        row["doc_id"]: row["source"] for row in read_table_rows(sample_dir, "documents")
    }
    word_counts = Counter()
    for row in result:
        word_counts[source_by_doc_id[row["doc_id"]]] += row["taken"]
    assert all(
        abs(word_counts[source_by_doc_id[row["doc_id"]]] - row["target"]) <= 0.5
        for row in result
    )
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in result)
