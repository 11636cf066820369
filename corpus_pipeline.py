"""Build a training mix from raw documents.

The stages are quality filtering, near-duplicate removal, benchmark decontamination, secret redaction
and source mixing.

Each stage takes the session, the previous stage's output and the corpus directory, from which it reads
only auxiliary tables. It returns the document columns and drops any other input columns. Empty input
produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from chargelake.llm.corpus import Corpus
from chargelake.llm.decontamination import flag_contaminated
from chargelake.llm.mixing import assign_cyclic_weights, apply_mix_plan, plan_mix
from chargelake.llm.quality import (
    LikelihoodRatios,
    evaluate_quality,
    filter_trusted_documents,
)
from chargelake.llm.queries import MIX_EPOCHS, MIX_SHARE, MIX_WEIGHTS
from chargelake.llm.secret_scan import SecretModel, scan_secrets
from chargelake.llm.simhash import near_duplicates
from chargelake.operators.staging import stage_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and resemble those labelled good. Drop null and empty texts.

    Only the text is evaluated, so nulls in other columns have no effect and duplicate rows get the same result.
    """
    ratios = LikelihoodRatios.fit(
        docs, filter_trusted_documents(docs, Corpus(spark, sf_dir).labels)
    )
    return (
        evaluate_quality(docs.select(DOCUMENT_COLUMNS), ratios)
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID (nulls last).

    Null texts and texts without words form a single group.
    """
    groups = near_duplicates(
        docs, shingle_words=3, max_distance=3, carry=DOCUMENT_COLUMNS
    )
    return groups.filter("representative").select(DOCUMENT_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Keep all others, including duplicates and null or empty texts."""
    flagged = flag_contaminated(
        docs.select(DOCUMENT_COLUMNS), Corpus(spark, sf_dir).benchmark
    )
    return flagged.filter("NOT contaminated").select(DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars`. All rows are kept; those without secrets are unchanged."""
    scanned = scan_secrets(docs.select(DOCUMENT_COLUMNS), SecretModel.fit(docs))
    n_chars = when(size("spans") > 0, length("redacted")).otherwise(col("n_chars"))
    return scanned.withColumns({"text": col("redacted"), "n_chars": n_chars}).select(
        DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the production mix as one row per document and `epoch`, with its `n_words`.

    Null texts and texts without words are dropped. A null source is treated like any other source, and
    duplicate rows are counted separately.
    """
    weights = assign_cyclic_weights(docs, MIX_WEIGHTS)
    return apply_mix_plan(
        plan_mix(docs, weights, MIX_SHARE, MIX_EPOCHS, carry=DOCUMENT_COLUMNS)
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_redaction", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared directory and reading it back."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir))
    return docs
