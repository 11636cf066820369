"""Quality filtering: fixed rules, then a likelihood ratio between a trusted target and the raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al.,
"Data selection for language models via importance resampling", 2023. Everything here is a Spark
expression; no Python runs on the executors.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    ln,
    pmod,
    regexp_count,
    rint,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from chargelake.llm.columns import (
    WORD_PATTERN,
    carried,
    let,
    null_to_empty,
    total,
    unpack_results,
    words,
)
from chargelake.operators.hot_keys import look_up
from chargelake.operators.staging import stage_with_metrics

RULE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
_POSITION_MASK = 2**31 - 1

# Log ratios are stored as integer multiples of this many nats, so their sums are exact and deterministic.
_UNIT = 1e-4


@dataclass(frozen=True)
class LikelihoodRatios:
    """Target-to-raw log-likelihood ratio for each hash bucket, in multiples of `_UNIT`."""

    per_bucket: Sequence[int]

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        target: DataFrame,
        num_buckets: int = 2**16,
        smoothing: float = 10,
    ) -> "LikelihoodRatios":
        """Fit the ratios from the `text` n-gram counts of both corpora, collecting at most `num_buckets` values.

        The target gets `smoothing` pseudocounts per bucket, and the raw corpus gets the same scaled by its
        relative size, so unseen buckets have a log ratio of 0. If either corpus has no words, all buckets do.
        """
        counts = _count_ngram_buckets(raw, num_buckets).toDF("bucket", "in_raw")
        counts = counts.join(
            _count_ngram_buckets(target, num_buckets).toDF("bucket", "in_target"),
            "bucket",
            "full",
        ).fillna(0)
        counts = stage_with_metrics(
            counts, size_ratio=expr("try_divide(sum(in_target), sum(in_raw))")
        )

        expected = col("in_raw") * counts.metrics["size_ratio"]
        log_ratio = ln((col("in_target") + smoothing) / (expected + smoothing))
        ratios = dict(
            counts.rows.select("bucket", rint(log_ratio / _UNIT).cast("int")).collect()
        )
        return cls([ratios.get(bucket) or 0 for bucket in range(num_buckets)])

    def score(self, tokens: Column) -> Column:
        """Return the mean n-gram log ratio of a word array in nats, or 0 if the array is empty."""
        ratio_lookup = from_json(
            lit(json.dumps(self.per_bucket, separators=(",", ":"))), "array<int>"
        )

        def sum_ngram_ratios(word: Column, next_word: Column) -> Column:
            unigram_bucket, bigram_bucket = _ngram_buckets(
                word, next_word, len(self.per_bucket)
            )
            return get(ratio_lookup, unigram_bucket) + get(ratio_lookup, bigram_bucket)

        ratio_sum = total(zip_with(tokens, _next_words(tokens), sum_ngram_ratios))
        return ratio_sum * _UNIT / greatest(2 * size(tokens), lit(1))


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents labelled high quality and never low quality or toxic. Null labels are ignored."""
    trust_flags = labels.groupBy("doc_id").agg(
        expr("min(quality) = 1 AND coalesce(max(toxic), 0) = 0 AS trusted")
    )
    return look_up(
        docs.select("doc_id", "text"),
        trust_flags.filter("trusted").select("doc_id"),
        ["doc_id"],
        "left_semi",
    )


def evaluate_quality(
    docs: DataFrame,
    ratios: LikelihoodRatios,
    min_score: float = -0.1,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the rule counts, `base_failed`, the length-normalised `score` and the `kept` flag.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols` (markup characters),
    `n_dup_lines` (lines that contain a word and duplicate an earlier line) and `n_repeat_words` (words
    covered by a repeated trigram). A text fails the rules if it is too short or too repetitive. It is
    kept if it passes them and scores at least `min_score`. A score of 0 means the text is equally likely
    under both corpora. The default threshold is lower because each text contributes to the raw counts.

    Null or empty text gets counts and a score of 0, and fails. Long texts are not truncated. Each row is
    evaluated on its text alone, so null ids and duplicate rows need no special handling. The threshold is
    inclusive. Other columns pass through unless a result has the same name. Empty input gives empty output.
    """
    text = null_to_empty("text")

    def compute_metrics(tokens: Column) -> Column:
        counts = (
            size(tokens),
            length(array_join(tokens, "")),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            let(
                F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
                _count_duplicates,
            ),
            _count_repeated_words(tokens),
        )
        count_columns = (
            count.cast("bigint").alias(name)
            for name, count in zip(RULE_COLUMNS, counts)
        )
        return struct(*count_columns, ratios.score(tokens).alias("score"))

    # Emit the metrics from a generator so they are computed only once, even if a downstream filter uses them.
    with_metrics = docs.select(
        carried(docs), inline(transform(array(words(text)), compute_metrics))
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    evaluated = with_metrics.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )
    evaluated = evaluated.withColumn(
        "kept", ~col("base_failed") & (col("score") >= min_score)
    )
    return unpack_results(evaluated, *RULE_COLUMNS, "base_failed", "kept", "score")


def _ngram_buckets(
    word: Column, next_word: Column, num_buckets: int
) -> tuple[Column, Column]:
    """Return the unigram and bigram hash buckets. `next_word` is null at the end of a text."""
    return pmod(F.hash(word), num_buckets), pmod(
        F.hash(lit(2), word, next_word), num_buckets
    )


def _next_words(tokens: Column) -> Column:
    return F.slice(tokens, 2, size(tokens))


def _count_ngram_buckets(docs: DataFrame, num_buckets: int) -> DataFrame:
    """Count n-grams per hash bucket, using generators instead of lambdas so whole-stage codegen applies."""
    tokenized = docs.select(explode(array(words(null_to_empty("text")))).alias("word"))
    pairs = tokenized.select(
        inline(arrays_zip("word", _next_words(col("word")).alias("following")))
    )
    ngrams = pairs.select(
        stack(
            lit(2), *_ngram_buckets(col("word"), col("following"), num_buckets)
        ).alias("bucket")
    )
    return ngrams.groupBy("bucket").count()


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams in O(n log n) time.

    Each n-gram's hash and position are packed into one integer, so a cheap sort makes candidate
    duplicates adjacent. Only those candidates are then compared by their words.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [get(tokens, pos + offset) for offset in range(_REPEAT_WINDOW)]

    def find_duplicates(entries: Column, is_equal) -> Column:
        def keep_adjacent_matches(sorted_entries: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda x, i: is_equal(x, get(sorted_entries, i - 1))
                | is_equal(x, get(sorted_entries, i + 1)),
            )

        return let(sort_array(entries), keep_adjacent_matches)

    def resolve_ngram(packed_key: Column) -> Column:
        pos = packed_key.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda pos, i: least(get(starts, i + 1) - pos, lit(_REPEAT_WINDOW)),
            )
        )

    start_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - (_REPEAT_WINDOW - 1), lit(0))
    )
    packed_keys = transform(
        start_tokens,
        lambda _, pos: xxhash64(*get_ngram(pos))
        .bitwiseAND(~_POSITION_MASK)
        .bitwiseOR(pos),
    )
    candidates = find_duplicates(
        packed_keys,
        lambda left, right: left.bitwiseXOR(right).bitwiseAND(~_POSITION_MASK) == 0,
    )
    repeats = find_duplicates(
        transform(candidates, resolve_ngram),
        lambda left, right: left.words == right.words,
    )
    return let(
        sort_array(transform(repeats, lambda repeat: repeat.at)), count_covered_words
    )
