"""Secret detection using three fixed rules and automata learnt from labelled credentials.

Rule matches in the corpus serve as training examples, along with examples of well-known formats and
any supplied by the caller. A format learnt from `token = ...` can then be detected without that
context. Every long token is scored by its likelihood under each format, relative to a background
model of the corpus's other long tokens.
"""

import math
import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    xxhash64,
)

from chargelake.llm.automata import (
    END,
    START,
    Automaton,
    build_class_markov_chain,
    infer_automaton,
)
from chargelake.llm.batches import apply_arrow_udf
from chargelake.llm.columns import null_to_empty
from chargelake.llm.spans import Span, with_findings
from chargelake.operators.hot_keys import look_up
from chargelake.operators.staging import stage_table

RULE_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 8
_BARE_KEY_PATTERNS = {
    "access": re.compile(r"(?P<value>AKIA[A-Z0-9]{12,})"),
    "hex": re.compile(r"(?P<value>[0-9a-f]{32,})"),
}

# Candidates are long tokens and their long components, since a token may be a path or a dotted name.
_LONG_TOKEN_PATTERN = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{16,}={0,2}")
_LONG_PART_PATTERN = re.compile(r"[A-Za-z0-9_-]{16,}")

# A labelled credential is used for training only if it could be a candidate.
_VALID_EXAMPLE_PATTERN = r"\A[A-Za-z0-9+/_.=-]{16,}\z"

# Detected credentials are grouped into formats by the first of these alphabets that they match.
_ALPHABETS = ("0-9a-f", "0-9A-F", "0-9a-z", "0-9A-Z", "0-9A-Za-z")

# Publicly documented token formats: the prefix, and the alphabet and length of the random body.
_ALPHANUMERIC = string.ascii_letters + string.digits
KNOWN_FORMATS = {
    "aws_session_key": ("ASIA", string.ascii_uppercase + "234567", 16),
    "github_token": ("ghp_", _ALPHANUMERIC, 36),
    "gitlab_token": ("glpat-", _ALPHANUMERIC + "_-", 20),
    "google_api_key": ("AIza", _ALPHANUMERIC + "_-", 35),
    "npm_token": ("npm_", _ALPHANUMERIC, 36),
    "stripe_key": ("sk_live_", _ALPHANUMERIC, 24),
}


@dataclass(frozen=True)
class CredentialFormat:
    """A format's automaton, with the length range (`lengths`) and count (`labelled`) of all its labelled values."""

    name: str
    lengths: range
    labelled: int
    automaton: Automaton

    def log_likelihood(self, value: str) -> float:
        """Return the log-likelihood of `value` in bits.

        Lengths outside the observed range are penalised rather than rejected, assuming a uniform length
        distribution with unknown bounds.
        """
        length_gap = max(self.lengths[0] - len(value), len(value) - self.lengths[-1], 0)
        return self.automaton.log_probability(value) - self.labelled * math.log2(
            1 + length_gap / len(self.lengths)
        )


@dataclass(frozen=True)
class _FormatSample:
    """Sampled `values` of a format, with the length range (`lengths`) and count (`labelled`) before sampling."""

    values: list[str]
    lengths: range
    labelled: int


@dataclass(frozen=True)
class SecretModel:
    formats: list[CredentialFormat]
    background: Automaton

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        credentials: DataFrame | None = None,
        min_examples: int = 16,
        max_examples: int = 200,
    ) -> "SecretModel":
        """Learn formats from the rule matches in `docs` and from `credentials` (`format`, `value`), if given.

        A format needs `min_examples` distinct values and is inferred from at most `max_examples`, sampled by
        lowest hash regardless of length. Its length range is computed from all its values. Null values and
        formats are ignored. The background model is fitted on all other candidates.
        """
        text = make_valid_utf8(null_to_empty("text"))
        tokens = docs.select(
            apply_arrow_udf(
                _label_tokens, "array<struct<kind: string, value: string>>", text
            ).alias("all")
        )
        tokens = stage_table(tokens.select(inline("all")))

        delimited = concat(lit(START), "value", lit(END))
        bigrams = tokens.filter("kind IS NULL").select(
            explode(regexp_extract_all(delimited, lit("(?=(..))")))
        )
        background = build_class_markov_chain(
            dict(bigrams.groupBy("col").count().collect())
        )

        examples = {
            (name, 0): _generate_examples(name, max_examples) for name in KNOWN_FORMATS
        }
        examples |= _sample_examples(tokens, credentials, max_examples)
        formats = [
            CredentialFormat(
                name, sample.lengths, sample.labelled, infer_automaton(sample.values)
            )
            for (name, _), sample in sorted(examples.items())
            if len(sample.values) >= min_examples
        ]
        return cls(formats, background)

    def best_format(self, value: str) -> tuple[float, str | None]:
        """Return the most likely format's log-likelihood ratio against the background (in bits) and its name."""
        bits, name = max(
            ((fmt.log_likelihood(value), fmt.name) for fmt in self.formats),
            default=(-math.inf, None),
        )
        return (
            (bits - self.background.log_probability(value), name)
            if bits > -math.inf
            else (bits, None)
        )


def scan_secrets(docs: DataFrame, model: SecretModel, min_bits: float = 8) -> DataFrame:
    """Add `spans`, the secrets detected in `text`, and `redacted`, the text with each replaced by `[SECRET]`.

    The rules detect `assign` (a name such as `password` assigned a value of eight or more characters; only
    the value is redacted), `access` (cloud access keys) and `hex` (32 or more hex digits). The model adds
    each candidate whose log-likelihood ratio against the background is at least `min_bits`, labelled with
    the name of its most likely format.

    Null or empty text has no spans and is unchanged. Long texts are not truncated. Rows are scanned
    independently, so null ids and duplicate rows need no special handling. Spans with the same start follow
    the order of the kinds above. Other columns pass through unless a result has the same name. Empty input
    gives empty output.
    """
    return with_findings(
        docs, partial(_find_secret_spans, model, min_bits), _placeholder
    )


def _find_secret_spans(
    model: SecretModel, min_bits: float, text: str
) -> tuple[list[Span], list[Span]]:
    matches, candidates = _find_matches_and_candidates(text)
    scored = (
        (*model.best_format(text[start:end]), start, end) for start, end in candidates
    )
    model_spans = [
        (name, start, end) for bits, name, start, end in scored if bits >= min_bits
    ]
    return [(kind, *match.span()) for kind, match in matches], model_spans


def _placeholder(kind: str, found: str) -> str:
    assignment = _ASSIGNMENT_PATTERN.fullmatch(found) if kind == "assign" else None
    return f"{found[: assignment.start('value') if assignment else 0]}[SECRET]"


def _label_tokens(text: str) -> list[tuple[str | None, str]]:
    matches, candidates = _find_matches_and_candidates(text)
    return [(kind, match["value"]) for kind, match in matches] + [
        (None, text[start:end]) for start, end in candidates
    ]


def _find_matches_and_candidates(
    text: str,
) -> tuple[list[tuple[str, re.Match]], list[tuple[int, int]]]:
    """Return the rule matches and the spans of all other candidates. Bare keys can only occur inside long tokens."""
    tokens = list(_LONG_TOKEN_PATTERN.finditer(text))
    assignments = (
        _ASSIGNMENT_PATTERN.finditer(text) if "=" in text or ":" in text else ()
    )
    matches = [
        ("assign", match)
        for match in assignments
        if len(match["value"]) >= _MIN_ASSIGNED_LENGTH
    ]
    for kind, pattern in _BARE_KEY_PATTERNS.items():
        matches += [
            (kind, match)
            for token in tokens
            for match in pattern.finditer(text, *token.span())
        ]
    matched_spans = {match.span("value") for _, match in matches}
    return matches, [
        span
        for token in tokens
        for span in dict.fromkeys(_iter_candidate_spans(token))
        if span not in matched_spans
    ]


def _iter_candidate_spans(token: re.Match) -> Iterator[tuple[int, int]]:
    yield token.start(), token.start() + len(token[0].rstrip("."))
    yield from (
        part.span() for part in _LONG_PART_PATTERN.finditer(token.string, *token.span())
    )


def _generate_examples(name: str, count: int) -> _FormatSample:
    """Generate random dummy tokens in a known format."""
    (prefix, alphabet, length), rng = KNOWN_FORMATS[name], random.Random(name)
    values = [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]
    return _FormatSample(
        values, range(len(prefix) + length, len(prefix) + length + 1), count
    )


def _sample_examples(
    tokens: DataFrame, credentials: DataFrame | None, max_examples: int
) -> dict[tuple[str, int], _FormatSample]:
    """Sample training examples by format and alphabet.

    Rule matches must contain both letters and digits; otherwise they are too similar to words to train on.
    """
    alphabet_matches = array(
        *(col("value").rlike(f"^[{alphabet}]+$") for alphabet in _ALPHABETS)
    )
    rule_matches = tokens.filter(
        "kind IS NOT NULL AND value RLIKE '[0-9]' AND value RLIKE '[A-Za-z]'"
    )
    alphabet_index = array_position(alphabet_matches, True).alias("alphabet")
    labelled = rule_matches.select(
        expr("kind || '_like' AS format"), alphabet_index, "value"
    )
    if credentials is not None:
        labelled = labelled.union(
            credentials.filter("format IS NOT NULL").select("format", lit(-1), "value")
        )

    valid = labelled.filter(col("value").rlike(_VALID_EXAMPLE_PATTERN)).distinct()
    aggregates = map(
        expr,
        (
            "count(*) AS count",
            "min(length(value)) AS shortest",
            "max(length(value)) AS longest",
        ),
    )
    with_stats = look_up(
        valid,
        valid.groupBy("format", "alphabet").agg(*aggregates),
        ["format", "alphabet"],
    )
    # About 2 * max_examples values pass the hash threshold, so frequent formats are downsampled on the executors.
    sampled = with_stats.withColumn("lot", xxhash64("value") / 2.0**64 + 0.5).filter(
        f"lot * count <= {2 * max_examples}"
    )
    rows = sampled.select(
        "format", "alphabet", "lot", "value", "count", "shortest", "longest"
    ).collect()
    examples = {}
    for name, alphabet, _, value, count, min_length, max_length in sorted(rows):
        sample = examples.setdefault(
            (name, alphabet),
            _FormatSample([], range(min_length, max_length + 1), count),
        )
        if len(sample.values) < max_examples:
            sample.values.append(value)
    return examples
