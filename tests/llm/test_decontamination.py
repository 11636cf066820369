"""Tests for detecting benchmark contamination in documents. The questions are synthetic."""

import re

from chargelake.llm import queries
from chargelake.llm.decontamination import flag_contaminated
from chargelake.llm.tokens import tokenize_and_hash
from tests.llm.support import (
    collect_checked_records,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_records, read_table_rows
from tests.support.rows import make_dataframe

QUESTION_TEMPLATE = (
    "{0} buys {2} {4} of flour and gives {3} {4} of it to {1} at the big market. "
    "How much flour does {5} still have after {6} has gone back to the Straße?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "12", "3", "kg", "Alice", "Bob"
)
NUMERIC_TEXT = "17 4 99 23 8 15 42 16 61 7 30 2 11 5"
BENCHMARK_ITEMS = [
    (7, BENCHMARK_QUESTION),
    (9, BENCHMARK_QUESTION),
    (None, NUMERIC_TEXT),
    (2, "who painted the blue giraffe first"),
    (3, "the end"),
    (4, None),
]


def benchmark(spark, items):
    return make_dataframe(spark, "item_id bigint, text string", items)


def test_tokenizer_ignores_case_and_punctuation_and_does_not_split_numbers():
    variants = ("Große Éclair: 1,200.5$ 東京", "GROSSE éclair 1,200.5 $ 東 京.")
    first_hashes, second_hashes = (
        tokenize_and_hash(text)[0].tolist() for text in variants
    )
    assert first_hashes == second_hashes and len(set(first_hashes)) == 6


def test_flags_reparameterised_questions_but_not_inconsistent_substitutions(
    any_session,
):
    cases = [
        (
            1,
            f"{generate_text(1, 30_000)} {BENCHMARK_QUESTION} {generate_text(2, 9)}",
            True,
            7,
            0,
        ),
        (2, re.sub("[.?]", "", BENCHMARK_QUESTION).upper(), True, 7, 0),
        (3, BENCHMARK_QUESTION.lower(), True, 7, 0),
        (
            4,
            QUESTION_TEMPLATE.format(
                "Priya", "Chen", "7.5", "two", "pounds", "Priya", "Chen"
            ),
            True,
            7,
            8,
        ),
        (
            5,
            QUESTION_TEMPLATE.format("Priya", "Chen", "7", "2", "lb", "Chen", "Priya"),
            False,
            None,
            0,
        ),
        (
            6,
            QUESTION_TEMPLATE.format("Chen", "Chen", "7", "2", "lb", "Chen", "Chen"),
            False,
            None,
            0,
        ),
        (
            7,
            f"{generate_text(3, 9)} {' '.join(BENCHMARK_QUESTION.split()[8:22])} {generate_text(4, 9)}",
            True,
            7,
            0,
        ),
        (
            8,
            f"{generate_text(3, 9)} {' '.join(BENCHMARK_QUESTION.split()[8:17])} {generate_text(4, 9)}",
            False,
            None,
            0,
        ),
        (9, NUMERIC_TEXT, True, None, 0),
        (10, " ".join(map(str, range(100))), False, None, 0),
        *[(None, "So, who painted the blue giraffe first?", True, 2, 0)] * 2,
        *(
            (11, "the end", False, None, 0),
            (12, None, False, None, 0),
            (13, "", False, None, 0),
        ),
    ]
    docs = add_conflicting_columns(
        documents(any_session, [case[:2] for case in cases]), "item_id"
    )
    actual = collect_checked_records(
        flag_contaminated(docs, benchmark(any_session, BENCHMARK_ITEMS))
    )
    columns = ("doc_id", "text", "contaminated", "item_id", "changed_slots")
    assert_rows_equal([[row[name] for name in columns] for row in actual], cases)


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert (
        not flag_contaminated(
            documents(spark, [(1, BENCHMARK_QUESTION)]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )


def test_query_flags_only_documents_with_benchmark_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text: str) -> set:
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in read_table_rows(sample_dir, "benchmark")
        )
    )
    expected = {
        row["doc_id"]: bool(benchmark_ngrams & extract_ngrams(row["text"]))
        for row in read_table_rows(sample_dir, "documents")
    }
    actual = collect_records(queries.benchmark_decontamination(spark, sample_dir))
    assert {row["doc_id"]: row["contaminated"] for row in actual} == expected and any(
        expected.values()
    )
