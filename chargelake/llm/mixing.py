"""Mix data sources according to target weights, with an exact word budget per source.

Each document gets a hash as its random sort key. Documents are range-partitioned and sorted by source
and key, so large sources are spread across tasks, and a running total of word counts is computed in that
order. Each source is repeated for as many full epochs as its budget allows; the last epoch is truncated
to the remaining word budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    when,
    xxhash64,
)

from chargelake.llm.columns import (
    PASSTHROUGH_COLUMN,
    WORD_PATTERN,
    carried,
    null_to_empty,
    unpack_results,
    word_count,
)
from chargelake.operators.hot_keys import look_up
from chargelake.operators.numbering import RunningTotal, number_rows
from chargelake.operators.staging import (
    Measured,
    stage_with_metrics,
    stage_parquet_with_metrics,
)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point with nulls last."""
    sources = number_rows(
        stage_with_metrics(docs.select("source", _source_sort_key()).distinct()),
        ["source_key"],
        "place",
        start=0,
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source", get(weights, (col("place") % len(cycle)).cast("int")).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Compute how many words to sample from each document.

    The total budget, `total_share` times the corpus word count, is split across sources by `weight`. Each
    source is capped at `max_epochs` times its word count, and any excess is redistributed by weight. Returns
    the `carry` columns (all by default), `size` and `source_size` in words, the source's `target`, and `taken`,
    the words sampled across all epochs. Per source, `taken` sums to the target rounded to a whole word.

    Null or empty text has size 0, and long texts are counted in full. A null source is treated as its own
    source. Sources without a positive weight get no budget, and multiple weights for a source are summed.
    Ordering depends only on the seed, `doc_id` (which may be null) and `text`, so results are deterministic.
    Duplicate rows sort together and are counted separately. Output columns overwrite input columns with the
    same name. Empty input returns an empty DataFrame.
    """
    staged_docs = stage_parquet_with_metrics(
        docs.select(
            carried(docs, carry),
            _source_sort_key(),
            xxhash64(lit(seed), "doc_id", "text").alias("random_key"),
            monotonically_increasing_id().alias("serial"),
            word_count(null_to_empty("text")).alias("size"),
        )
    )
    budgets = stage_with_metrics(
        _compute_source_budgets(staged_docs.rows, weights, total_share, max_epochs)
    )
    prefix_sums = RunningTotal.over(
        staged_docs, ["source_key", "random_key", "serial"], col("size")
    )
    with_totals = prefix_sums.add_to(
        look_up(staged_docs.rows, budgets, ["source_key"]), "words_so_far"
    )

    offset_in_source = "words_so_far - size - (source_end - source_size)"
    sampled_words = expr(
        f"epochs * size + least(size, greatest(last_epoch_words - ({offset_in_source}), 0))"
    )
    return unpack_results(
        with_totals.withColumn("taken", sampled_words),
        "size",
        "source_size",
        "target",
        "taken",
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a mix plan, which must include `text`, into one row per sampled document and zero-based `epoch`.

    `n_words` is the number of words the row contributes. The document that exhausts a source's budget is
    truncated to fit. Documents with no sampled words, including empty ones, are dropped.
    """
    passthrough_cols = [
        name
        for name in plan.columns
        if name not in ("size", "source_size", "target", "taken")
    ]
    exploded = plan.filter("taken > 0").select(
        carried(plan, passthrough_cols),
        "size",
        "taken",
        expr("explode(sequence(0, int((taken - 1) DIV size))) AS epoch"),
    )
    exploded = exploded.withColumn("n_words", expr("least(size, taken - epoch * size)"))
    text = col(PASSTHROUGH_COLUMN).text
    words_with_whitespace = regexp_extract_all(
        text, lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    prefix = array_join(
        F.slice(words_with_whitespace, 1, col("n_words").cast("int")), ""
    )
    truncated = col(PASSTHROUGH_COLUMN).withField(
        "text", when(col("n_words") < col("size"), prefix).otherwise(text)
    )
    return unpack_results(
        exploded.withColumn(PASSTHROUGH_COLUMN, truncated), "epoch", "n_words"
    )


def _source_sort_key() -> Column:
    """Return a non-null string key that sorts by `source` with nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
        "source_key"
    )


def _compute_source_budgets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target, full `epochs`, partial-epoch word count and end offset in the global sort order."""
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_sort_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = (
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source_key", "left")
    )
    sources = sources.fillna({"weight": 0.0}).withColumn(
        "most", col("source_size") * float(max_epochs)
    )
    sources = stage_with_metrics(sources, words=F.sum("source_size"))

    words_per_weight = _solve_words_per_weight(
        sources, total_share * (sources.metrics["words"] or 0)
    )
    with_offsets = RunningTotal.over(
        sources, ["source_key"], col("source_size")
    ).add_to(sources.rows, "source_end")
    with_offsets = with_offsets.withColumn(
        "target", least(words_per_weight * col("weight"), "most")
    )
    return with_offsets.withColumn(
        "budget", expr("least(bigint(round(target)), floor(most))")
    ).selectExpr(
        "source_key",
        "source_size",
        "source_end",
        "target",
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS last_epoch_words",
    )


def _solve_words_per_weight(sources: Measured, total_budget: float) -> float:
    """Find words per unit weight by water-filling: raise the level until uncapped sources use the remaining budget."""
    level, prev_count = 0.0, None
    while True:
        below_cap = level * col("weight") < col("most")
        uncapped_count, uncapped_weight, capped_words = (
            sources.rows.filter("weight > 0")
            .agg(
                count_if(below_cap),
                F.sum(when(below_cap, col("weight"))),
                F.sum(when(~below_cap, col("most"))),
            )
            .first()
        )
        if uncapped_count in (0, prev_count):
            return level
        level = max(level, (total_budget - (capped_words or 0)) / uncapped_weight)
        prev_count = uncapped_count
