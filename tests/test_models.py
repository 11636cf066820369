"""Tests for data leakage and correctness in the prediction, anomaly detection and clustering models."""

from datetime import date
from decimal import Decimal

import pytest

from chargelake import schemas
from chargelake.functions.charging import CHARGER_TYPES
from chargelake.models.anomalies import rank_by_anomaly_score
from chargelake.models.forecast import forecast_year
from chargelake.models.ratings import CurrentTypeModel, PowerModel
from chargelake.operators.kmeans import fit_kmeans
from tests.support.compare import assert_rows_equal
from tests.support.rows import START_TIME, make_dataframe


def connector(
    connector_id: int,
    connector_type: str,
    power_type: str | None,
    voltage: int,
    amperage: int,
    power_kw: int,
) -> dict:
    ratings = {
        "power_type": power_type,
        "voltage": voltage,
        "amperage": amperage,
        "power_kw": Decimal(power_kw),
    }
    return {
        "connector_id": connector_id,
        "processed": START_TIME,
        "connector_type": connector_type,
        **ratings,
    }


def test_model_excludes_holdout_from_training_and_scores_unseen_connector_types(
    spark, lake
):
    train_rows = [connector(1, "Combo", "DC", 500, 100, 50)]
    holdout_rows = [
        connector(5 * i, "Combo", "AC (Three-Phase)", 500, 100, 50) for i in range(9)
    ]
    connectors_df = make_dataframe(
        spark,
        schemas.CONNECTOR,
        [*train_rows, *holdout_rows, connector(2, "Unseen", None, 0, 0, 0)],
    )
    assert_rows_equal(
        CurrentTypeModel().train_and_score(lake, connectors_df).select("predicted"),
        [("DC",)] * 11,
    )
    assert lake.folder("models", "current_type_model").names()
    assert_rows_equal(
        lake.table("models", "current_type_evaluation").read(), [(9, 1.0)]
    )


@pytest.mark.parametrize(
    "model", [CurrentTypeModel(), PowerModel()], ids=lambda model: model.name
)
def test_model_distinguishes_high_cardinality_connector_types(spark, lake, model):
    def make_labelled_row(connector_id: int, type_index: int) -> dict:
        if model.name == "power":
            return connector(
                connector_id,
                f"plug {type_index}",
                None,
                230,
                32,
                3 + 7 * type_index % 11,
            )
        return connector(
            connector_id,
            f"plug {type_index}",
            list(CHARGER_TYPES)[type_index % 3],
            230,
            32,
            7,
        )

    rows = [
        make_labelled_row(connector_id, connector_id // 10)
        for connector_id in range(2000)
    ]
    model.train_and_score(lake, make_dataframe(spark, schemas.CONNECTOR, rows))
    assert_rows_equal(
        lake.table("models", f"{model.name}_evaluation").read(), [(400, 0.0)]
    )


def test_anomalies_with_misspelt_or_rare_connector_types_rank_first(spark):
    anomalous_ratings = [
        (connector_type, "AC (Three-Phase)", -230, 32, 99_999)
        for connector_type in ("type 2 ", "Unheard of")
    ]
    normal_ratings = [
        (connector_type, "AC (Three-Phase)", 400, 32, 22)
        for connector_type in ["Type 2"] * 200 + ["Rare but right"]
    ]
    rows = [
        connector(connector_id, *ratings)
        for connector_id, ratings in enumerate([*anomalous_ratings, *normal_ratings])
    ]
    flagged_df = rank_by_anomaly_score(
        make_dataframe(spark, schemas.CONNECTOR, rows)
    ).filter("reason IS NOT NULL")
    assert_rows_equal(flagged_df.select("connector_id", "rank"), [(0, 1), (1, 2)])


def test_injected_anomalies_rank_first_with_reasons(spark):
    slow_charger = ("Type 1", "AC (Single-Phase)")
    fast_charger = ("Combo", "DC")
    normal_ratings = [
        (*slow_charger, 240, 30, 7),
        (*fast_charger, 500, 100, 50),
        (*fast_charger, 920, 380, 350),
    ] * 100
    anomalous_ratings = [
        (*slow_charger, 240, 30, 7200),
        (*slow_charger, 30, 240, 7),
        ("Type 1", "DC", 240, 30, 7),
    ]
    rows = [
        connector(connector_id, *ratings)
        for connector_id, ratings in enumerate([*anomalous_ratings, *normal_ratings])
    ]
    flagged_df = rank_by_anomaly_score(
        make_dataframe(spark, schemas.CONNECTOR, rows)
    ).filter("reason IS NOT NULL")
    expected = [(0, "power_kw", True), (1, "voltage", True), (2, "power_type", True)]
    assert_rows_equal(
        flagged_df.selectExpr("connector_id", "reason", "rank <= 3"), expected
    )


def test_forecast_follows_trend_using_only_prior_years(spark):
    def run_forecast(sites_per_year: dict[int, int]):
        commissioned_dates = [
            date(year, i % 12 + 1, 1)
            for year, site_count in sites_per_year.items()
            for i in range(site_count)
        ]
        region = {"country_code": "US", "county": "Dell"}
        rows = [
            {
                "location_id": location_id,
                "source_location_id": str(location_id),
                "commissioned": day,
                **region,
            }
            for location_id, day in enumerate(commissioned_dates)
        ]
        return forecast_year(
            make_dataframe(spark, schemas.LOCATION, rows), 2024
        ).select("month", "forecast_sites")

    history = {2021: 12, 2022: 24, 2023: 36}
    assert_rows_equal(
        run_forecast(history), [(date(2024, month, 1), 4.0) for month in range(1, 13)]
    )
    assert_rows_equal(
        run_forecast(history | {2024: 500, 2099: 3}), run_forecast(history)
    )


def test_kmeans_is_independent_of_partitioning(spark):
    points_df = spark.range(3000).selectExpr(
        "sin(id) * 50 AS x", "cos(id * 7) * id / 60 AS y"
    )
    single_partition_model, multi_partition_model = (
        fit_kmeans(points_df.repartition(num_partitions), ["x", "y"], 5, tolerance=0.05)
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_model.centres.tolist()
        == multi_partition_model.centres.tolist()
    )


def test_kmeans_converges_and_scales_features_by_population_stddev(spark):
    points_df = spark.range(40).selectExpr("IF(id = 0, 1e4D, pow(id, 2) / 1e4) AS x")
    model = fit_kmeans(points_df, ["x"], 3, tolerance=1e-12, standardise=True)
    assert model.spreads.tolist() == pytest.approx(
        points_df.selectExpr("stddev_pop(x)").first(), rel=1e-12
    )
    cluster_means_df = model.assign(points_df, "cluster").groupBy("cluster").avg("x")
    assert_rows_equal(
        cluster_means_df,
        [
            (cluster_id, centre)
            for cluster_id, (centre,) in enumerate(model.centres.tolist())
        ],
    )


@pytest.mark.parametrize("distinct, clusters", [(1, 1), (3, 3), (6, 4)])
def test_kmeans_uses_all_clusters_given_enough_distinct_points(
    spark, distinct, clusters
):
    values = [(100.0,), *((i / 1e6,) for i in range(distinct - 1))] * 3
    points_df = make_dataframe(spark, "x double", values)
    clustered_df = fit_kmeans(points_df, ["x"], 4, tolerance=0.05).assign(
        points_df, "cluster"
    )
    assert {row.cluster for row in clustered_df.collect()} == set(range(clusters))
