"""Top-down forecast of monthly site commissioning per state.

Individual states commission too few sites per month to estimate trend or seasonality. Instead, the
national annual total is forecast with a linear trend, split across months by national seasonality,
and allocated to states by their recency-weighted share.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, lit, posexplode

from chargelake.functions.charging import DEFAULT_COUNTRY
from chargelake.network import sites
from chargelake.operators.staging import stage_with_metrics
from chargelake.sources.dataset import Dataset

_TREND_YEARS = 5
# Exponential decay per year of age, applied when estimating state shares and seasonality.
_YEARLY_DECAY = 0.85
# Pseudocount of sites per month, which keeps seasonality close to uniform when history is sparse.
_SEASON_PRIOR = 10.0
_MONTHS = range(1, 13)


def forecast_year(
    locations: DataFrame, year: int, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return forecast and actual new sites per state and month of `year`, fitting on earlier years only."""
    history = sites(locations, "country_code", "county", "commissioned").filter(
        col("country_code") == country
    )
    history = history.filter("county IS NOT NULL").select(
        "county",
        (year - F.year("commissioned")).alias("years_ago"),
        F.month("commissioned").alias("month_no"),
    )
    weight_sql = f"IF(years_ago > 0, pow({_YEARLY_DECAY}D, least(years_ago, 100)), 0)"
    states = (
        history.groupBy("county")
        .agg(
            expr(f"sum({weight_sql}) AS weight"),
            array(
                *(
                    expr(f"count_if(years_ago = 0 AND month_no = {month})")
                    for month in _MONTHS
                )
            ).alias("actual"),
            *(
                expr(f"sum(IF(month_no = {month}, {weight_sql}, 0)) AS month_{month}")
                for month in _MONTHS
            ),
            *(
                expr(f"count_if(years_ago = {lag}) AS year_{lag}")
                for lag in range(1, _TREND_YEARS + 1)
            ),
        )
        .filter("weight > 0")
    )
    staged = stage_with_metrics(
        states,
        **{
            name: F.sum(name)
            for name in states.columns
            if name not in ("county", "actual")
        },
    )

    national_forecast = _national_forecast(
        {name: total or 0 for name, total in staged.metrics.items()}
    )
    state_months = staged.rows.select(
        "county", "weight", posexplode("actual").alias("place", "actual_sites")
    )
    state_share = col("weight") / lit(staged.metrics["weight"])
    return state_months.select(
        "county",
        expr(f"make_date({year}, place + 1, 1) AS month"),
        "actual_sites",
        (state_share * get(lit(national_forecast), "place")).alias("forecast_sites"),
    )


def _national_forecast(totals: Mapping[str, float]) -> list[float]:
    """Forecast the national number of new sites for each of the twelve months."""
    yearly_counts = np.trim_zeros(
        np.array(
            [totals[f"year_{lag}"] for lag in range(1, _TREND_YEARS + 1)], dtype=float
        ),
        "b",
    )
    total = (
        np.polyfit(np.arange(1, len(yearly_counts) + 1), yearly_counts, 1)[1]
        if len(yearly_counts) > 2
        else yearly_counts[:1].sum()
    )
    seasonal_weights = (
        np.array([totals[f"month_{month}"] for month in _MONTHS]) + _SEASON_PRIOR
    )
    return (max(total, 0.0) * seasonal_weights / seasonal_weights.sum()).tolist()


def forecast_commissioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2024 monthly forecast of new sites in each US state, alongside the actuals.

    The model is fitted only on sites commissioned before 2024, so the comparison is an out-of-sample backtest.
    """
    return forecast_year(Dataset(spark, data_dir).locations, 2024)
