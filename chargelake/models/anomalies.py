"""Rank connectors by how anomalous their ratings are for their plug type.

For each plug type, a histogram is built per feature: current type, voltage, amperage, power, and the
ratio of power to voltage times amperage. A feature's surprisal is the log ratio of the modal bin's count
to its own bin's count, and a connector's score is the sum over its features (Goldstein and Dengel,
"Histogram-based Outlier Score", 2012). Histograms handle multimodal ratings and are robust to the
outliers being detected. Estimates are unreliable for plug types with few connectors, so their
surprisals are smoothed towards the global surprisals across all plug types.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    log,
    struct,
    substring_index,
)

from chargelake.functions.charging import CHARGER_TYPES
from chargelake.functions.text import sql_string_literal, normalize_for_matching
from chargelake.operators.hot_keys import look_up
from chargelake.operators.numbering import number_rows
from chargelake.operators.staging import stage_with_metrics, stage
from chargelake.sources.dataset import Dataset

# A feature is reported as the reason only if its bin is at least this many times rarer than the modal bin.
_RARITY_THRESHOLD = 50

# Connector count at which a plug type's own histograms and the global ones have equal weight.
_HALF_WEIGHT_COUNT = 10

_RATING_COLUMNS = ("connector_type", "power_type", "voltage", "amperage", "power_kw")


def _log2_bin_sql(value: str) -> str:
    """Build SQL that assigns a value to a log2 bin, with a single bin for all non-positive values."""
    return f"string(CASE WHEN {value} > 0 THEN floor(log2({value})) WHEN {value} <= 0 THEN -999 END)"


_KNOWN_TYPES = ", ".join(
    sql_string_literal(power_type.lower()) for power_type in CHARGER_TYPES
)
_FEATURE_EXPRESSIONS = {
    "power_type": f"IF(lower(trim(power_type)) IN ({_KNOWN_TYPES}), lower(trim(power_type)), NULL)",
    "voltage": _log2_bin_sql("voltage"),
    "amperage": _log2_bin_sql("amperage"),
    "power_kw": _log2_bin_sql("power_kw"),
    # Scale by sqrt(2) so that a ratio of exactly 1 falls in the middle of a bin.
    "power_balance": _log2_bin_sql(
        "try_divide(power_kw * 1000 * sqrt(2), double(voltage) * amperage)"
    ),
}


def rank_by_anomaly_score(connectors: DataFrame) -> DataFrame:
    """Return each connector with its anomaly `score`, the anomalous feature as `reason`, and its 1-based `rank`.

    Missing ratings do not contribute to the score. Ties are broken by connector id and load time.
    """
    ratings = connectors.select(
        "connector_id", "processed", struct(*_RATING_COLUMNS).alias("ratings")
    )
    scored = look_up(
        ratings, _scores(stage(ratings.groupBy("ratings").count())), ["ratings"]
    )
    flattened = scored.select(
        "connector_id", "processed", "ratings.*", "score", "reason"
    )
    return number_rows(
        stage_with_metrics(flattened), ["-score", "connector_id", "processed"], "rank"
    )


def _scores(rating_counts: DataFrame) -> DataFrame:
    """Fit histograms to the distinct `ratings` combinations, weighted by `count`, and score each combination."""
    bins_sql = ", ".join(
        f"concat('{name}:', {value})" for name, value in _FEATURE_EXPRESSIONS.items()
    )
    plug = coalesce(normalize_for_matching("connector_type"), lit("")).alias("plug")
    binned = rating_counts.select("*", "ratings.*")
    binned = binned.select(
        "ratings", "count", plug, expr(f"array_compact(array({bins_sql})) AS bins")
    )
    # Each plug type has at most a few hundred bins, regardless of its connector count.
    histograms = (
        binned.withColumn("bin", explode("bins"))
        .groupBy("plug", "bin")
        .agg(F.sum("count").alias("count"))
    )
    global_surprisals = (
        histograms.groupBy("bin")
        .agg(F.sum("count").alias("count"))
        .select("bin", _surprisal().alias("overall"))
    )
    sample_size = F.sum("count").over(_feature_window("plug"))
    smoothed = (
        sample_size * _surprisal("plug") + _HALF_WEIGHT_COUNT * col("overall")
    ) / (sample_size + _HALF_WEIGHT_COUNT)
    surprisals = look_up(histograms, global_surprisals, ["bin"]).withColumn(
        "surprise", smoothed
    )
    model = surprisals.groupBy("plug").agg(
        expr("map_from_entries(collect_list(struct(bin, surprise))) AS surprises")
    )

    feature_scores_sql = "transform(bins, bin -> struct(surprises[bin] AS surprise, substring_index(bin, ':', 1) AS name))"
    scored = look_up(binned, model, ["plug"]).withColumn(
        "traits", expr(feature_scores_sql)
    )
    # An incorrect rating also skews `power_balance`, so report it only if no individual rating is anomalous.
    anomalous_sql = (
        f"filter(traits, trait -> trait.surprise >= ln({_RARITY_THRESHOLD}))"
    )
    reasons_sql = f"transform({anomalous_sql}, one -> struct(one.name != 'power_balance', one.surprise, one.name AS name))"
    return scored.selectExpr(
        "ratings",
        "aggregate(traits, 0D, (total, trait) -> total + trait.surprise) AS score",
        f"array_max({reasons_sql}).name AS reason",
    )


def _feature_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys, substring_index("bin", ":", 1))


def _surprisal(*keys: str) -> Column:
    return log(F.max("count").over(_feature_window(*keys)) / col("count"))


def connector_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all connectors by how anomalous their ratings are, to prioritize data corrections.

    The baseline for each plug type is fitted on the connectors table itself. `reason` names the anomalous
    feature, if any.
    """
    return rank_by_anomaly_score(Dataset(spark, data_dir).connectors)
