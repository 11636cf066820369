"""Tests for secret detection with rules and learned formats. All credentials are fake."""

import base64
import hashlib
import json
import math
import random
import re
import string

from chargelake.llm import queries
from chargelake.llm.automata import build_class_markov_chain, infer_automaton
from chargelake.llm.secret_scan import SecretModel, scan_secrets
from tests.llm.support import (
    collect_checked_records,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_records, read_table_rows
from tests.support.rows import make_dataframe

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_token(prefix: str, length: int, seed: int) -> str:
    return prefix + "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def test_state_merging_preserves_prefix_and_generalises_random_suffix():
    automaton = infer_automaton(generate_token("zq_", 30, seed) for seed in range(200))
    assert len(automaton.steps) <= 6
    assert all(
        math.isclose(sum(2**log_prob for log_prob, _ in state.values()), 1)
        for state in automaton.steps
    )
    assert all(
        automaton.log_probability(generate_token("zq_", 30, seed)) > -200
        for seed in range(200, 300)
    )
    assert automaton.log_probability(generate_token("zx_", 30, 0)) == -math.inf


def test_recognises_held_out_tokens_with_variable_length_segments():
    def generate_jwt(seed: int) -> str:
        rng = random.Random(seed)
        claims = {
            "sub": rng.randrange(10 ** rng.randint(3, 10)),
            "name": generate_token("", rng.randint(3, 12), seed),
        }
        parts = (
            b'{"alg":"HS256","typ":"JWT"}',
            json.dumps(claims).encode(),
            rng.randbytes(32),
        )
        return ".".join(
            base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
        )

    automaton = infer_automaton(map(generate_jwt, range(200)))
    background = build_class_markov_chain({})

    def is_recognised(value: str) -> bool:
        return automaton.log_probability(value) - background.log_probability(value) >= 8

    assert sum(is_recognised(generate_jwt(seed)) for seed in range(200, 700)) >= 485
    assert not any(
        is_recognised(generate_token("eyJ", 120, seed)) for seed in range(500)
    )


def test_formats_learned_from_corpus_and_labels_are_detected_in_held_out_text(spark):
    training_rows = [
        (seed, f"{generate_text(seed, 5)} api_key: {generate_token('zq_', 30, seed)}")
        for seed in range(60)
    ]
    labelled_df = make_dataframe(
        spark,
        "format string, value string",
        [("own", generate_token("k9-", 22, seed)) for seed in range(60)],
    )
    formats_by_prefix = {
        "zq_": (30, "assign_like"),
        "k9-": (22, "own"),
        "ghp_": (36, "github_token"),
    }
    held_out = {
        f"see /files/{generate_token(prefix, length, seed)}. Then": (
            [name],
            "see /files/[SECRET]. Then",
        )
        for prefix, (length, name) in formats_by_prefix.items()
        for seed in range(100, 120)
    }
    non_secrets = [
        "internationalisationsbeauftragter",
        "some_long_variable_name_number_01",
        "1234567890123456789012345",
    ]
    docs = documents(
        spark, [*training_rows, *((-1, text) for text in (*held_out, *non_secrets))]
    )
    result = collect_records(
        scan_secrets(docs.filter("doc_id < 0"), SecretModel.fit(docs, labelled_df))
    )
    actual = {
        row["text"]: ([span["kind"] for span in row["spans"]], row["redacted"])
        for row in result
    }
    assert sum(
        actual[text] == expected for text, expected in held_out.items()
    ) >= 0.95 * len(held_out)
    assert all(actual[text] == ([], text) for text in non_secrets)


def test_fully_redacts_long_tokens_even_outside_training_length_range(spark):
    def generate_session_token(length: int) -> str:
        return f"{generate_token('eyJhbGciOiJub25lIn0.', length - 44, length)}.{generate_token('', 43, 5000 + length)}"

    training_rows = [
        (length, f"token={generate_session_token(length)}")
        for length in range(305, 1000, 10)
    ]
    held_out = [
        (-length, f"Bearer {generate_session_token(length)} sent")
        for length in (300, 600, 1000, 1200)
    ]
    docs = documents(spark, [*training_rows, *held_out])
    scanned_df = scan_secrets(docs.filter("doc_id < 0"), SecretModel.fit(docs))
    assert_rows_equal(
        scanned_df.select("doc_id", "redacted"),
        [(doc_id, "Bearer [SECRET] sent") for doc_id, _ in held_out],
    )


def test_detects_token_lengths_missed_by_sampling(spark):
    lengths = [20, 90, *[40] * 3000]
    labelled_rows = [
        ("own", generate_token("zq_key_", length, seed))
        for seed, length in enumerate(lengths)
    ]
    docs = documents(
        spark,
        [
            (length, f"use {generate_token('zq_key_', length, 9000)} now")
            for length in set(lengths)
        ],
    )
    model = SecretModel.fit(
        docs, make_dataframe(spark, "format string, value string", labelled_rows)
    )
    assert {row["redacted"] for row in collect_records(scan_secrets(docs, model))} == {
        "use [SECRET] now"
    }


def test_rules_and_redaction_on_edge_cases(spark):
    digest = hashlib.sha1(b"made up").hexdigest()
    cases = [
        *((1, None, None), (None, "", ""), (2, "token=short", "token=short")),
        (3, "ſecret=abcdefgh", "ſecret=abcdefgh"),
        *[(4, f'🔑 "TOKEN" = "{digest}"', '🔑 "TOKEN" = "[SECRET]"')] * 2,
        (
            5,
            f"xAKIA{'B2' * 6} AKIA{'B2' * 5} {digest[:31]}",
            f"x[SECRET] AKIA{'B2' * 5} {digest[:31]}",
        ),
        (
            6,
            f"{generate_text(0, 30_000)} {'0' * 300_000}",
            f"{generate_text(0, 30_000)} [SECRET]",
        ),
    ]
    docs = add_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "spans"
    )
    result = collect_checked_records(scan_secrets(docs, SecretModel.fit(docs)))
    assert_rows_equal(
        [(row["doc_id"], row["text"], row["redacted"]) for row in result], cases
    )
    assert all(
        [tuple(span.values())[:3] for span in row["spans"]]
        == find_reference_spans(row["text"])
        for row in result
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert scan_secrets(docs, SecretModel.fit(docs)).count() == 0


def test_query_reports_rule_spans_without_false_positives_on_prose(spark, sample_dir):
    def build_expected_row(row: dict) -> tuple:
        spans = find_reference_spans(row["text"])
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in RULES)
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )

    assert_rows_equal(
        queries.secret_spans(spark, sample_dir),
        map(build_expected_row, read_table_rows(sample_dir, "documents")),
    )
