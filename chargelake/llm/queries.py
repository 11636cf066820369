"""Queries that run each corpus operator with production parameters on a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lower, lpad, regexp_extract

from chargelake.llm import pii, secret_scan
from chargelake.llm.corpus import Corpus
from chargelake.llm.decontamination import flag_contaminated
from chargelake.llm.html_extraction import extract_main_text
from chargelake.llm.mixing import assign_cyclic_weights, plan_mix
from chargelake.llm.quality import (
    LikelihoodRatios,
    evaluate_quality,
    filter_trusted_documents,
)
from chargelake.llm.simhash import near_duplicates
from chargelake.llm.spans import build_span_report
from chargelake.llm.suffix_dedup import remove_repeats
from chargelake.llm.url_filter import Rule, filter_urls
from chargelake.operators.hot_keys import HotKeys

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Production data mix: source weights (assigned round-robin), size relative to the corpus, and maximum epochs.
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_EPOCHS = 2


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    corpus = Corpus(spark, data_dir)
    return flag_contaminated(
        corpus.documents.select("doc_id", "text"), corpus.benchmark
    ).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document by the rules and the formats learnt from the corpus."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    return build_span_report(
        secret_scan.scan_secrets(docs, secret_scan.SecretModel.fit(docs)),
        secret_scan.RULE_KINDS,
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document by the rules and the default model."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    return build_span_report(pii.scan_pii(docs, pii.fit_pii_model()), pii.RULE_KINDS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the production rules, falling back to host reputation.

    A page maps to the document id at the end of its URL path, and is bad if that document is labelled
    toxic or low quality.
    """
    corpus = Corpus(spark, data_dir)
    pages = corpus.pages.select("page_id", "url")
    url_doc_id = regexp_extract(
        "url", r"\A[^?#]*/([0-9]+)(/|\.html?)?([?#]|\z)", 1
    ).try_cast("bigint")
    is_bad = expr("max(greatest(quality = 0, toxic = 1)) AS bad")
    doc_urls = pages.select("url", url_doc_id.alias("doc_id")).filter(
        "doc_id IS NOT NULL"
    )
    labelled_urls = HotKeys.find(doc_urls, ["doc_id"]).look_up(
        doc_urls, corpus.labels.groupBy("doc_id").agg(is_bad), "inner"
    )
    return filter_urls(pages, labelled_urls, URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing the host's template and other boilerplate."""
    return extract_main_text(
        Corpus(spark, data_dir).pages.select("page_id", "url", "html")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and report per-document removal counts and a hash of the remaining text."""
    return remove_repeats(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (bytes, run) -> bytes + run.end - run.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts, its score against the trusted documents, and its `kept` flag."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents.select("doc_id", "text")
    return evaluate_quality(
        docs, LikelihoodRatios.fit(docs, filter_trusted_documents(docs, corpus.labels))
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the production data mix."""
    docs = Corpus(spark, data_dir).documents
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, MIX_WEIGHTS),
        MIX_SHARE,
        MIX_EPOCHS,
        carry=["doc_id"],
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, its near-duplicate cluster, and whether it is the cluster representative."""
    clusters = near_duplicates(
        Corpus(spark, data_dir).documents,
        shingle_words=3,
        max_distance=3,
        carry=["doc_id"],
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
