"""Map operator name variants to a canonical name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, min_by, regexp_replace, struct

from chargelake.functions.text import composed, normalize_for_matching
from chargelake.operators.hot_keys import look_up
from chargelake.operators.staging import stage
from chargelake.sources.dataset import Dataset

# Legal suffixes, ignored when matching because they do not identify the company.
LEGAL_FORMS = ("inc", "llc", "ltd")


def most_frequent_spelling(spelling_col: str, count_col: str) -> Column:
    """Return an aggregate that picks the most frequent spelling, breaking ties by ascending sort order."""
    return min_by(spelling_col, struct(-col(count_col), spelling_col))


def operator_match_key(operator: Column | str) -> Column:
    """Build a match key by normalizing Unicode, case, punctuation and whitespace and removing the legal suffix."""
    return regexp_replace(
        normalize_for_matching(composed(operator)), rf" ({'|'.join(LEGAL_FORMS)})\z", ""
    )


def canonical_operators(locations: DataFrame) -> DataFrame:
    """Return each spelling with its match key, its site count and the most frequent spelling for that key."""
    by_operator = locations.filter("operator IS NOT NULL").groupBy("operator")
    site_counts = by_operator.agg(count_distinct("source_location_id").alias("sites"))
    spellings = stage(
        site_counts.withColumn("match_key", operator_match_key("operator"))
    )
    by_match_key = spellings.filter("match_key != ''").groupBy("match_key")
    canonical_names = by_match_key.agg(
        most_frequent_spelling("operator", "sites").alias("canonical_name")
    )
    return look_up(spellings, canonical_names, ["match_key"]).select(
        "operator", "match_key", "canonical_name", "sites"
    )


def operator_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each operator spelling to a canonical name so that operator counts are not inflated.

    Spellings match if they differ only in case, whitespace, punctuation, Unicode form or legal suffix. The
    spelling used by the most sites becomes the canonical name.
    """
    return canonical_operators(Dataset(spark, data_dir).locations)
