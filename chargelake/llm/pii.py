"""PII detection using four fixed rules, plus a semi-Markov conditional random field for the remaining entities.

Candidate segments never contain plain lowercase words or non-entity punctuation. Those tokens are always
labelled as outside, so decoding the regions between them independently is equivalent to decoding the full text.
"""

import re
import string
from collections.abc import Container, Iterable, Iterator, Sequence
from functools import partial
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from chargelake.llm.pii_examples import (
    GIVEN_NAMES,
    MONTHS,
    STREET_TYPES,
    TITLES,
    passes_luhn,
    generate_seed_examples,
)
from chargelake.llm.semi_markov import Entity, Lattice, SegmentModel
from chargelake.llm.spans import Span, with_findings

RULE_KINDS = ("email", "ip", "card", "phone")

# The domain is optional only for performance: a long run without one is scanned once, not once per character.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Maximum entity length in tokens.
MAX_ENTITY_TOKENS = 16

_TOKEN_PATTERN = re.compile(r"[^\W\d_]+|[0-9]+|\S")
_GAP_AND_TOKEN_PATTERN = re.compile(rf"(\s*+)({_TOKEN_PATTERN.pattern})")

# Skip standalone lowercase words (with at most one trailing punctuation mark), then capture up to the next such word.
_LOWER_CASE = "".join(
    letter for letter in map(chr, range(2**16)) if letter.islower() and letter.isalpha()
)
_PLAIN_WORD_PATTERN = rf"[{_LOWER_CASE}]++[.,;:!?]?+(?:\s++|\Z)"
_CANDIDATE_RUN_PATTERN = re.compile(
    rf"\s*+(?:{_PLAIN_WORD_PATTERN})*+((?:(?!{_PLAIN_WORD_PATTERN})\S++\s*+)*+)"
)

# Token window around a spelled-out "dot" in which even plain words may be part of an address.
_BEFORE_DOT, _AFTER_DOT = 6, 2
_SPELLED_DOT_PATTERN = re.compile(r"[dD][oO][tT](?![^\W\d_])")

# Context window for segment features, in tokens.
_CONTEXT_BEFORE, _CONTEXT_AFTER = 3, 2

_NEXT_TOKENS_PATTERNS = [
    re.compile(rf"(?:\s*+(?:{_TOKEN_PATTERN.pattern})){{0,{limit}}}")
    for limit in range(_BEFORE_DOT + 1)
]

# Candidate regions at most this many characters apart are merged into one training example.
_PASSAGE_GAP = 128

# The decoder clears its cache once the cached text exceeds this many characters.
_MAX_CACHED_CHARS = 2**20

_SPELLED_SYMBOLS = ("at", "dot")
_ENTITY_PUNCTUATION = ".,/-_+@()[]'"
_ENTITY_CHARS_PATTERN = re.compile(rf"[\w+(][\w\s{re.escape(_ENTITY_PUNCTUATION)}]*+")
_WORD_CLASSES = {
    word: symbol
    for symbol, members in {
        "G": GIVEN_NAMES,
        "M": MONTHS,
        "S": STREET_TYPES,
        "T": TITLES,
    }.items()
    for word in members
} | {symbol: symbol for symbol in _SPELLED_SYMBOLS}


def fit_pii_model(
    labelled: DataFrame | None = None, max_examples: int = 2000
) -> SegmentModel:
    """Fit the model on the seed examples plus up to `max_examples` labelled rows, sampled by hash.

    Labelled rows contain `text` and `spans` (`kind`, `start`, `end`) and may introduce new entity kinds. Rows with
    a null in either column are skipped, as are passages containing an entity that is not a candidate segment.
    """
    examples = generate_seed_examples()
    if labelled is not None:
        sampled = (
            labelled.select("text", "spans")
            .dropna()
            .orderBy(xxhash64("text", "spans"))
            .limit(max_examples)
        )
        examples += [
            (text, [(span.kind, span.start, span.end) for span in spans])
            for text, spans in sampled.collect()
        ]
    return SegmentModel.fit(
        [
            lattice
            for text, spans in examples
            for lattice in _build_labelled_lattices(text, spans)
        ]
    )


def scan_pii(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """Add `spans`, the PII detected in `text`, and `redacted`, the text with that PII replaced by `[KIND]`.

    The rules detect `email`, `ip` (IPv4), `card` (12 to 19 digits with a valid Luhn checksum) and `phone`
    (international format). The default model also detects spelled-out addresses and local numbers of these
    kinds, as well as `person`, `address`, `birth_date`, `national_id` and `bank_account`.

    Null or empty text has no spans and is left unchanged. Texts are never truncated. Rows are scanned
    independently, so null ids and duplicate rows need no special handling. Spans with the same start offset
    are ordered by kind as listed above. Other columns pass through unless an output column has the same name.
    Empty input returns an empty DataFrame.
    """
    return with_findings(
        docs,
        partial(_find_pii_spans, _CachingDecoder(model)),
        lambda kind, _: f"[{kind.upper()}]",
    )


class _CachingDecoder:
    """Decodes text by candidate region. Regions that differ only in out-of-vocabulary words share a cache entry."""

    def __init__(self, model: SegmentModel):
        self.model = model
        self.named = {
            word
            for name in (*model.features, *_SPELLED_SYMBOLS)
            for word in name.split()
        }
        oov_word = next(
            "x" * length for length in count(2) if "x" * length not in self.named
        )
        self.stand_ins = {
            _token_shape(word): word
            for word in (oov_word, oov_word.upper(), oov_word.title())
        }
        self.decoded: dict[tuple[str, int, int], list[Entity]] = {}
        self.remembered = 0

    def spans(self, text: str) -> Iterator[Span]:
        for context_start, start, end, context_end in _iter_candidate_regions(text):
            prefix = self._reduced(text[context_start:start], self.named)
            region = self._reduced(text[start:end], self.named)
            suffix = self._reduced(text[end:context_end], _SPELLED_SYMBOLS)
            gap = " " * text[start - 1 : start].isspace()
            normalized = "".join(
                (*prefix, gap, *region, " " * text[end - 1].isspace(), *suffix)
            )
            if entities := self._entities(
                normalized, len(prefix), len(prefix) + len(region)
            ):
                tokens = list(_TOKEN_PATTERN.finditer(text, start, end))
                yield from (
                    (kind, tokens[first].start(), tokens[stop - 1].end())
                    for kind, first, stop in entities
                )

    def _reduced(self, text: str, vocabulary: Container[str]) -> list[str]:
        """Tokenize text, keeping a leading space where present and masking out-of-vocabulary words by token shape."""
        parts = []
        lowercase_placeholder = self.stand_ins["a"]
        for gap, token in _GAP_AND_TOKEN_PATTERN.findall(text):
            if token.isalpha() and token not in vocabulary:
                if token.islower():
                    token = lowercase_placeholder
                elif _lower(token) not in vocabulary:
                    token = self.stand_ins.get(_token_shape(token), token)
            parts.append(f" {token}" if gap else token)
        return parts

    def _entities(self, text: str, start: int, end: int) -> list[Entity]:
        entities = self.decoded.get((text, start, end))
        if entities is None:
            if self.remembered > _MAX_CACHED_CHARS:
                self.decoded, self.remembered = {}, 0
            lattice = islice(
                _build_lattice(list(_TOKEN_PATTERN.finditer(text))), start, end
            )
            entities = self.decoded[text, start, end] = self.model.decode(lattice)
            self.remembered += len(text)
        return entities


def _find_pii_spans(
    decoder: _CachingDecoder, text: str
) -> tuple[list[Span], list[Span]]:
    return list(_find_rule_spans(text)), list(decoder.spans(text))


def _find_rule_spans(text: str) -> Iterator[Span]:
    rules = (
        ("@", _EMAIL_PATTERN, lambda candidate: "@" in candidate),
        (
            string.digits,
            _IP_PATTERN,
            lambda candidate: all(map(_is_octet, candidate.split("."))),
        ),
        (
            string.digits,
            _CARD_PATTERN,
            lambda candidate: _is_card_number(_extract_digits(candidate)),
        ),
        (
            "+",
            _PHONE_PATTERN,
            lambda candidate: 9 <= len(_extract_digits(candidate)) <= 15,
        ),
    )
    for kind, (trigger_chars, pattern, is_valid) in zip(RULE_KINDS, rules):
        if any(map(text.__contains__, trigger_chars)):
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return (len(significant), significant) <= (3, "255")


def _is_card_number(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _iter_candidate_regions(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Yield (context_start, start, end, context_end) for each region between plain words or non-entity punctuation."""
    reversed_text, text_len = text[::-1], len(text)

    def expand_span(
        start: int, end: int, tokens_before: int, tokens_after: int
    ) -> tuple[int, int]:
        expanded_start = (
            text_len
            - _NEXT_TOKENS_PATTERNS[tokens_before]
            .match(reversed_text, text_len - start)
            .end()
        )
        return (
            expanded_start,
            _NEXT_TOKENS_PATTERNS[tokens_after].match(text, end).end(),
        )

    # Mask the tokens around a spelled-out "dot" so they are not skipped as plain words.
    parts, offset = [], 0
    for dot in _SPELLED_DOT_PATTERN.finditer(text):
        start, end = expand_span(*dot.span(), _BEFORE_DOT, _AFTER_DOT)
        parts += text[offset:start], "X" * (end - max(start, offset))
        offset = end
    masked = "".join(parts) + text[offset:]
    for run in _CANDIDATE_RUN_PATTERN.finditer(masked):
        for region in _ENTITY_CHARS_PATTERN.finditer(masked, *run.span(1)):
            start, end = region.span()
            context_start, context_end = expand_span(
                start, end, _CONTEXT_BEFORE, _CONTEXT_AFTER
            )
            yield context_start, start, end, context_end


def _lower(token: str) -> str:
    """Lowercase a token, special-casing dotted capital I, whose lowercase ends in a non-letter combining mark."""
    return token.replace("İ", "I").lower()


def _token_shape(token: str) -> str:
    if token in _WORD_CLASSES:
        return _WORD_CLASSES[token]
    if token[0] in "0123456789":
        return "9" * min(len(token), 24)
    if token.isalpha():
        return "a" if token.islower() else "A" if token.isupper() else "Aa"
    return token


def _build_lattice(tokens: Sequence[re.Match]) -> Lattice:
    """Yield the candidate segments ending at each token, with their span and context features."""
    words = [_lower(token[0]) for token in tokens] + [""] * 3
    shapes = [_token_shape(token[0]) for token in tokens] + [""] * 3
    gaps = [
        " ",
        *(
            " " * (left.end() < right.start())
            for left, right in zip(tokens, tokens[1:])
        ),
        " ",
    ]

    def is_non_entity(i: int) -> bool:
        if not tokens[i][0].isalnum():
            return words[i] not in _ENTITY_PUNCTUATION
        is_standalone = gaps[i] and (
            gaps[i + 1] or words[i + 1] in ".,;:!?" and gaps[i + 2]
        )
        nearby_words = words[max(i - _AFTER_DOT, 0) : i + _BEFORE_DOT + 1]
        return (
            bool(is_standalone)
            and shapes[i] in ("a", *_SPELLED_SYMBOLS)
            and "dot" not in nearby_words
        )

    def is_boundary(i: int) -> bool:
        return bool(gaps[i]) or not (words[i - 1].isalnum() and words[i].isalnum())

    def extract_features(start: int, end: int) -> list[str]:
        shape = "".join(gaps[i] + shapes[i] for i in range(start, end)).lstrip()
        short_shape = re.sub("9+", "9", shape)
        numbers = [words[i] for i in range(start, end) if shapes[i][0] == "9"]
        digits = "".join(numbers)
        symbols = "".join(
            sorted(
                {
                    part
                    for part in shapes[start:end]
                    if part in _SPELLED_SYMBOLS or not part.isalnum()
                }
            )
        )
        cues = [
            "",
            "",
            *(words[i] for i in range(start - 3, start) if words[i].isalpha()),
        ]
        return [
            f"numeric {bool(digits)}",
            f"shape {shape}",
            f"outline {short_shape}",
            f"signs {symbols}",
            f"digits {min(len(digits), 24)} card {_is_card_number(digits)}",
            f"octets {all(map(_is_octet, numbers))} {short_shape}",
            f"ends {shapes[start]} {shapes[end - 1]}",
            f"last {words[end - 1] if shapes[end - 1] == 'a' else ''}",
            f"opens {shapes[start - 1]}{gaps[start]}|{shapes[start][0]}",
            f"closes {shapes[end - 1][0]}|{gaps[end]}{shapes[end]}{gaps[min(end + 1, len(tokens))]}",
            f"follows {shapes[start - 2]} {shapes[start - 1]} {short_shape}",
            f"cue {cues[-1]} {shapes[start][0]}",
            f"earlier cue {cues[-2]} {shapes[start][0]}",
            f"cues {cues[-2]} {cues[-1]}",
        ]

    for end in range(1, len(tokens) + 1):
        segments = []
        if words[end - 1].isalnum() and is_boundary(end):
            for start in reversed(range(max(end - MAX_ENTITY_TOKENS, 0), end)):
                if is_non_entity(start):
                    break
                if (words[start].isalnum() or words[start] in "+(") and is_boundary(
                    start
                ):
                    segments.append((end - start, extract_features(start, end)))
        yield segments


def _merge_candidate_regions(text: str) -> list[tuple[int, int, int, int]]:
    """Merge nearby candidate regions into passages, extending them to the start or end of the text when close."""
    passages = [(0, 0, 0, 0)]
    for region in (*_iter_candidate_regions(text), (len(text),) * 4):
        should_merge = region[1] - passages[-1][2] <= _PASSAGE_GAP
        passages.append(passages.pop()[:2] + region[2:] if should_merge else region)
    return [
        passage
        for passage in passages
        if _TOKEN_PATTERN.search(text, passage[1], passage[2])
    ]


def _build_labelled_lattices(
    text: str, spans: Iterable[Span]
) -> Iterator[tuple[Lattice, list[Entity]]]:
    for context_start, start, stop, context_end in _merge_candidate_regions(text):
        tokens, prefix_len = list(_TOKEN_PATTERN.finditer(text, start, stop)), len(
            _TOKEN_PATTERN.findall(text, context_start, start)
        )
        lattice = list(
            islice(
                _build_lattice(
                    list(_TOKEN_PATTERN.finditer(text, context_start, context_end))
                ),
                prefix_len,
                prefix_len + len(tokens),
            )
        )
        candidates = {
            (tokens[end - length].start(), tokens[end - 1].end()): (end - length, end)
            for end, segments in enumerate(lattice, 1)
            for length, _ in segments
        }
        overlapping_spans = [
            span
            for span in spans
            if span[1] < tokens[-1].end() and span[2] > tokens[0].start()
        ]
        if all(span[1:] in candidates for span in overlapping_spans):
            yield lattice, [
                (span[0], *candidates[span[1:]]) for span in overlapping_spans
            ]
