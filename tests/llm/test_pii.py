"""Tests for PII detection with rules and the segment model. All names and numbers are fictitious."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from chargelake.llm import queries
from chargelake.llm.pii import (
    _TOKEN_PATTERN,
    RULE_KINDS,
    _CachingDecoder,
    _build_lattice,
    fit_pii_model,
    scan_pii,
)
from chargelake.llm.semi_markov import SegmentModel
from tests.llm.support import (
    collect_checked_records,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_records, read_table_rows
from tests.support.rows import make_dataframe

HELD_OUT_CASES = {
    "Please call me at 415 555 2671 tomorrow.": "Please call me at [PHONE] tomorrow.",
    "Our desk, (212) 555-0199, opens at 9:30.": "Our desk, [PHONE], opens at 9:30.",
    "send it to kim [at] example [dot] org today": "send it to [EMAIL] today",
    "Dr. Okafor has moved to 18 Orchard Lane, near the river.": "Dr. [PERSON] has moved to [ADDRESS], near the river.",
    "Then Laura Quist was born on 14/07/1985 here.": "Then [PERSON] was born on [BIRTH_DATE] here.",
    "My name is Priya Raman and my SSN is 900-12-3456.": "My name is [PERSON] and my SSN is [NATIONAL_ID].",
    "pay into DE00 1234 5678 9012 3456 78 by Friday": "pay into [BANK_ACCOUNT] by Friday",
}
PII_FREE_TEXTS = [
    "The United Nations met on March 12, 1998 in New York City.",
    "Version 3.10.4 fixes 1,200 bugs; order 1234567890 has shipped.",
    "Licensed under the Apache License, Version 2.0.",
]


def find_reference_spans(text: str | None) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(char) for char in candidate if char.isdigit()]

    def is_card_number(candidate: str) -> bool:
        digits = extract_digits(candidate)[::-1]
        luhn_checksum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_checksum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, rule in rules.items()
        for match in re.finditer(rule[0], text or "")
    )
    valid_spans = [
        (kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model() -> SegmentModel:
    return fit_pii_model()


@pytest.mark.parametrize("seed", range(10))
def test_decode_returns_highest_scoring_segmentation(seed):
    rng = np.random.default_rng(seed)
    n_tokens = 5
    labels = [None, "x", "y"]
    lattice = [
        [(size, [f"{end - size}-{end}"]) for size in (1, 2, 3) if size <= end]
        for end in range(1, n_tokens + 1)
    ]
    features = {
        names[0]: i for i, (_, names) in enumerate(itertools.chain(*lattice), 1)
    }
    model = SegmentModel(
        labels,
        features,
        rng.normal(size=(len(features) + 1, 3)),
        rng.normal(size=(3, 3)),
    )

    def iter_paths(start: int, prev_label: int):
        if start == n_tokens:
            yield model.transitions[prev_label, 0], []
        for label, end in itertools.product(
            range(3), range(start + 1, min(start + 3, n_tokens) + 1)
        ):
            if label or end == start + 1:
                segment_score = model.transitions[prev_label, label] + (
                    label and model.weights[features[f"{start}-{end}"], label]
                )
                entity = [(labels[label], start, end)] if label else []
                yield from (
                    (segment_score + score, entity + rest)
                    for score, rest in iter_paths(end, label)
                )

    assert model.decode(lattice) == max(iter_paths(0, 0))[1]


def test_model_redacts_pii_missed_by_rules_and_preserves_clean_text(spark, model):
    scanned_df = scan_pii(
        documents(spark, list(enumerate([*HELD_OUT_CASES, *PII_FREE_TEXTS]))), model
    )
    assert {
        row["text"]: row["redacted"] for row in collect_records(scanned_df)
    } == HELD_OUT_CASES | dict(zip(PII_FREE_TEXTS, PII_FREE_TEXTS))


def test_detects_names_with_any_whitespace_and_non_ascii_capitals(spark, model):
    cases = {
        f"then Laura{separator}Quist said": "then [PERSON] said"
        for separator in ("\n", "\t", "  ", "\xa0", " " * 200)
    }
    cases |= {
        "Dr.\nOkafor": "Dr.\n[PERSON]",
        "Dr. Şahin": "Dr. [PERSON]",
        "Dr. İnan": "Dr. [PERSON]",
    }
    cases |= {"my name is Łukasz Nowak": "my name is [PERSON]"}
    scanned_df = scan_pii(documents(spark, list(enumerate(cases))), model)
    assert {
        row["text"]: row["redacted"] for row in collect_records(scanned_df)
    } == cases


@pytest.mark.parametrize("noise", [0, 3])
def test_chunked_decoding_matches_full_text_decoding(model, noise):
    # Noisy weights turn a wide range of candidates into entities, which exposes any skipped candidate.
    weights = model.weights + np.random.default_rng(0).normal(
        0, noise, model.weights.shape
    )
    model = SegmentModel(model.labels, model.features, weights, model.transitions)
    parts = (
        "the born on at is kim xx straße".split() * 4
        + "dot DOT Dr Laura Şahin İnan NASA 北京 ½ ٣ 18 0199".split()
    )
    parts += [*".,:!-+@()[]'_#", *HELD_OUT_CASES]
    rng = random.Random(0)
    decoder = _CachingDecoder(model)
    separators = ("", " ", " ", " ", "\n", ". ", "\xa0 ")
    for _ in range(300):
        text = "".join(
            part + rng.choice(separators)
            for part in rng.choices(parts, k=rng.randint(1, 30))
        )
        tokens = list(_TOKEN_PATTERN.finditer(text))
        full_text_entities = model.decode(_build_lattice(tokens))
        expected = [
            (kind, tokens[start].start(), tokens[end - 1].end())
            for kind, start, end in full_text_entities
        ]
        assert list(decoder.spans(text)) == expected, text


def test_learns_new_entity_type_from_labelled_rows(spark):
    rows = [
        (f"{generate_text(seed, 1)[:4]} K-{1000 + 37 * seed}/7 x", [("badge", 5, 13)])
        for seed in range(60)
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = fit_pii_model(make_dataframe(spark, schema, [*rows, (None, None)]))
    assert (
        scan_pii(documents(spark, [(1, "show K-9981/2 there")]), model).first().redacted
        == "show [BADGE] there"
    )


def test_preserves_rule_spans_on_edge_cases(spark, model):
    texts = [
        *(
            None,
            "",
            "a@b.c_d@e.f x@y",
            "🏠 1.2.3.4.5.6.7.8 999.1.1.1.2 0001.2.3.255",
            "4111111111111111@example.com",
        ),
        *(
            "4111 1111 1111 1111 1",
            "4111-1111-1111-1111 +1 (555) 010-9999 +12 345",
            "+4111111111119",
        ),
        f"{generate_text(0, 30_000)} {'7 ' * 300}and 10.0.0.1",
    ]
    rows = [*enumerate(texts), *[(None, texts[2])] * 2]
    result = collect_checked_records(
        scan_pii(add_conflicting_columns(documents(spark, rows), "redacted"), model)
    )
    actual = [
        (
            row["doc_id"],
            [[*span.values()][:3] for span in row["spans"] if span["by_rule"]],
        )
        for row in result
    ]
    assert_rows_equal(
        actual, [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    )


def test_empty_input_returns_no_rows(spark, model):
    assert scan_pii(documents(spark, []), model).collect() == []


def test_query_reports_rule_spans_without_false_positives_on_prose(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    result = collect_records(queries.pii_spans(spark, sample_dir))
    assert len(result) == len(texts)
    for row in result:
        spans = find_reference_spans(texts[row["doc_id"]])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in RULE_KINDS
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
        assert not row["spans"] or re.search(
            "[0-9]{3}|@|[0-9][.][0-9]+[.]", texts[row["doc_id"]]
        )
