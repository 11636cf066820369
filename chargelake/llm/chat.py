r"""Format chat turns as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role form a message: `<|im_start|>role\nfirst<|im_sep|>second<|im_end|>\n`.
Every special token starts with `<|`. In texts and roles, a `<` followed by zero or more backslashes and a `|`
is escaped with an extra backslash. This prevents special token injection and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    inline,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from chargelake.llm.columns import let, null_to_empty
from chargelake.operators.hot_keys import HotKeys

MESSAGE_START = "<|im_start|>"
TURN_BREAK = "<|im_sep|>"
MESSAGE_END = "<|im_end|>\n"

# Replaces a newline inside a role, which would otherwise terminate the message header.
_ROLE_SEPARATOR = "<|newline|>"

# Break ties on a text prefix and hash, to keep the keys small when range-partitioning an oversized conversation.
_TURN_ORDER = ("turn IS NULL", "turn", "role", "left(text, 64)", "xxhash64(text)")


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", part_turns: int = 512
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `text` and `loss_spans`.

    Concatenating the parts, numbered from 0, gives the full conversation. Each part has at most `part_turns`
    turns, so a typical conversation is one row and a very long one cannot overload a task. `loss_spans` are the
    code point ranges (`start`, `end`) of the trained role's content in the part's text, excluding special tokens.

    Null roles and texts are treated as empty, and text is never truncated. Rows with a null `conv_id` form one
    conversation. Turns are ordered by `turn` (nulls last), then by role, text prefix and text hash; duplicate
    rows are kept as separate turns. Other columns are ignored. Empty input produces empty output.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    ordered_turns = HotKeys.find(rows, ["conv_id"]).in_order(
        rows,
        _TURN_ORDER,
        previous={"role_before": "role"},
        following={"role_after": "role"},
        totals={"place": "1"},
    )
    turn = expr(
        "struct(place, role, text, NOT role <=> role_before AS opens, NOT role <=> role_after AS closes)"
    ).withField("text", _escape_text(col("text")))
    parts = ordered_turns.groupBy(
        "conv_id", expr(f"(place - 1) DIV {int(part_turns)} AS part")
    )
    parts = parts.agg(sort_array(collect_list(turn)).alias("turns"))

    segments = flatten(
        transform(
            _merge_adjacent_turns(col("turns")),
            lambda message: _pieces(message, trained_role),
        )
    )
    return parts.select(
        "conv_id", "part", inline(transform(array(segments), _build_text_and_mask))
    )


def parse_turns(text: Column) -> Column:
    """Parse a complete formatted conversation back into its turns (`role`, `text`)."""

    def parse_message(header_and_body: Column) -> Column:
        escaped_role = substr(header_and_body[0], lit(len(MESSAGE_START) + 1))
        role = unescape_text(
            replace(escaped_role, lit(_ROLE_SEPARATOR), lit("\n"))
        ).alias("role")
        texts = split(header_and_body[1], re.escape(TURN_BREAK))
        return transform(
            texts,
            lambda turn_text: struct(role, unescape_text(turn_text).alias("text")),
        )

    messages = array_remove(split(text, re.escape(MESSAGE_END)), "")
    return flatten(
        transform(messages, lambda message: let(split(message, "\n", 2), parse_message))
    )


def extract_masked_text(text: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the loss spans."""
    span_texts = transform(
        loss_spans,
        lambda span: unescape_text(
            substring(text, span.start + 1, span.end - span.start)
        ),
    )
    return array_join(span_texts, "")


def audit_round_trip(parts: DataFrame) -> DataFrame:
    """Return counts and digests of the turns and masked text recovered from each formatted conversation.

    Used to verify the round trip. Computing a digest requires collecting the whole conversation into one row.
    """
    part = struct(
        "part",
        "text",
        extract_masked_text(col("text"), col("loss_spans")).alias("masked"),
    )
    conversations = parts.groupBy("conv_id").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    conversations = conversations.selectExpr(
        "conv_id",
        "array_join(parts.text, '') AS text",
        "array_join(parts.masked, '') AS masked",
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return conversations.withColumn("turns", parse_turns(col("text"))).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("masked").cast("bigint").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
    )


def unescape_text(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _escape_text(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages. A message may start or end in another part."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        extended = last.withField(
            "texts", array_append(last.texts, turn.text)
        ).withField("closes", turn.closes)
        fields = {
            "role": turn.role,
            "texts": array(turn.text),
            "opens": turn.opens,
            "closes": turn.closes,
        }
        new_message = struct(*(value.alias(name) for name, value in fields.items()))
        merged = array_append(F.slice(messages, 1, size(messages) - 1), extended)
        return when(last.role == turn.role, merged).otherwise(
            array_append(messages, new_message)
        )

    initial = array().cast(
        "array<struct<role: string, texts: array<string>, opens: boolean, closes: boolean>>"
    )
    return aggregate(turns, initial, merge_turn)


def _pieces(message: Column, trained_role: str) -> Column:
    """Render a message as ordered text segments, each with a `trained` flag for the loss mask."""

    def build_segment(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        prefix = when(message.opens & (index == 0), header).otherwise(TURN_BREAK)
        return array(
            build_segment(prefix), build_segment(text, message.role == trained_role)
        )

    role = replace(_escape_text(message.role), lit("\n"), lit(_ROLE_SEPARATOR))
    header = concat(lit(MESSAGE_START), role, lit("\n"))
    terminator = build_segment(when(message.closes, MESSAGE_END).otherwise(""))
    return array_append(flatten(transform(message.texts, render_turn)), terminator)


def _build_text_and_mask(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc.end + length(segment.text)
        span = struct(acc.end.alias("start"), end.alias("end"))
        spans = when(
            segment.trained & (segment.text != ""), array_append(acc.spans, span)
        ).otherwise(acc.spans)
        return struct(end.alias("end"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    spans = aggregate(pieces, initial, accumulate_spans).spans
    return struct(array_join(pieces.text, "").alias("text"), spans.alias("loss_spans"))
