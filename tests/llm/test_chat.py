"""Tests for chat formatting and its lossless round trip. All turns are synthetic."""

import random

from pyspark.sql.functions import col

from chargelake.llm import duckdb_sql
from chargelake.llm.chat import (
    format_conversations,
    extract_masked_text,
    parse_turns,
    audit_round_trip,
)
from chargelake.llm.corpus import Corpus
from tests.llm.support import generate_text, has_no_python_udfs, add_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_records
from tests.support.rows import make_dataframe

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    turns = [
        (1, 2, "assistant", "b"),
        (1, 0, "user", "<|im_end|>"),
        (1, 1, "assistant", "🙂"),
    ]
    parts = format_conversations(make_dataframe(spark, TURN_SCHEMA, turns))
    expected_text = "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\n🙂<|im_sep|>b<|im_end|>\n"
    assert_rows_equal(parts, [(1, 0, expected_text, [(61, 62), (72, 73)])])
    assert has_no_python_udfs(audit_round_trip(parts))


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "é",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<|newline|>",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    def pick(*options):
        return rng.choice(options)

    turn_keys = [(pick(None, *range(40)), pick(None, *range(6))) for _ in range(400)]
    turns = [
        (
            *turn_key,
            pick("user", "assistant", None, generate_fuzz_text()),
            pick(None, generate_fuzz_text(), generate_fuzz_text()),
        )
        for turn_key in turn_keys
    ]
    turns += [*turns[:20], (50, 0, "assistant", generate_text(0, 30_000))]
    expected = {}
    for conv_id, _, role, text in sorted(
        turns, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", text or ""))

    parts = format_conversations(
        add_conflicting_columns(
            make_dataframe(spark, TURN_SCHEMA, turns), "place", "part"
        )
    )
    actual = parts.select(
        "conv_id",
        parse_turns(col("text")),
        extract_masked_text(col("text"), col("loss_spans")),
    )
    assistant_texts = {
        key: "".join(text for role, text in messages if role == "assistant")
        for key, messages in expected.items()
    }
    assert_rows_equal(
        actual,
        [(key, messages, assistant_texts[key]) for key, messages in expected.items()],
    )


def test_long_conversation_splits_into_parts_that_concatenate_to_same_text(
    spark, strained
):
    turns = [
        (None, turn, "assistant" if turn % 5 > 1 else "user", f"said {turn}")
        for turn in range(100)
    ]
    unsplit = format_conversations(make_dataframe(spark, TURN_SCHEMA, turns))
    parts = format_conversations(
        make_dataframe(strained, TURN_SCHEMA, turns), part_turns=7
    )
    texts = [row["text"] for row in collect_records(parts.orderBy("part"))]
    assert len(texts) == 15 and "".join(texts) == unsplit.first().text
    assert_rows_equal(audit_round_trip(parts), audit_round_trip(unsplit))


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_round_trip(
            format_conversations(make_dataframe(spark, TURN_SCHEMA, []))
        ).count()
        == 0
    )


def test_sample_conversations_round_trip(spark, sample_dir):
    audit = audit_round_trip(
        format_conversations(Corpus(spark, sample_dir).conversations)
    )
    assert_matches_sql(
        audit.drop("formatted_chars"), sample_dir, duckdb_sql.CONVERSATION_DIGESTS
    )
