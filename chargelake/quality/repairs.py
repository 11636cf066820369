"""Data quality fixes for coordinates and power ratings."""

from pyspark.sql import DataFrame, SparkSession

from chargelake.functions.charging import THREE_PHASE, VOLTS_TIMES_AMPS_KW
from chargelake.operators.hot_keys import look_up
from chargelake.operators.reduce import exact_median
from chargelake.operators.zones import NO_ZONE, ZoneIndex
from chargelake.sources.dataset import Dataset

# Candidate (latitude, longitude) SQL expressions for the stored coordinates, in priority order.
_COORDINATE_CANDIDATES = {
    "as_is": ("latitude", "longitude"),
    "swapped": ("longitude", "latitude"),
    "sign_flipped": ("latitude", "-longitude"),
}

# SQL expressions for a connector's power, in priority order. Each is null where it does not apply.
_POWER_SOURCES = {
    "stated": "IF(power_kw > 0, double(power_kw), NULL)",
    "electrical": f"{VOLTS_TIMES_AMPS_KW} * IF(power_type = '{THREE_PHASE}', sqrt(3), 1)",
    "median": "median",
}


def repair_coordinates(locations: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Pick each location's first coordinate candidate that falls in a time zone, or mark it 'unresolved'."""
    null_columns = ("string(NULL) AS repair", "string(NULL) AS timezone")
    repaired = locations.selectExpr(
        "location_id", "latitude", "longitude", *null_columns
    )
    for name, (latitude, longitude) in _COORDINATE_CANDIDATES.items():
        candidates = repaired.selectExpr(
            "*",
            f"IF(repair IS NULL, {latitude}, NULL) AS north",
            f"{longitude} AS east",
        )
        repaired = zones.with_zone(candidates, "north", "east").selectExpr(
            "location_id",
            f"IF(zone IS NULL, repair, '{name}') AS repair",
            "IF(zone IS NULL, latitude, north) AS latitude",
            "IF(zone IS NULL, longitude, east) AS longitude",
            "coalesce(zone.zone_name, timezone) AS timezone",
        )
    return repaired.fillna({"repair": "unresolved", "timezone": NO_ZONE})


def impute_power(connectors: DataFrame) -> DataFrame:
    """Return each connector's power and imputation method: 'stated', 'electrical', per-type 'median' or 'none'."""
    medians = exact_median(
        connectors.filter("power_kw > 0"), ["connector_type"], "power_kw"
    ).drop("weight")
    when_clauses = " ".join(
        f"WHEN {expr} IS NOT NULL THEN '{name}'"
        for name, expr in _POWER_SOURCES.items()
    )
    return look_up(connectors, medians, ["connector_type"]).selectExpr(
        "connector_id",
        "processed",
        f"coalesce({', '.join(_POWER_SOURCES.values())}) AS filled_kw",
        f"CASE {when_clauses} ELSE 'none' END AS method",
    )


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct swapped coordinates and missing longitude signs.

    Uses the first candidate that falls in a known time zone: as stored, swapped, or with the longitude negated.
    If none matches, the coordinates are left unchanged.
    """
    dataset = Dataset(spark, data_dir)
    return repair_coordinates(dataset.locations, ZoneIndex.build(dataset.polygons))


def power_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing connector power so that unknown power is not classified as ultra-rapid.

    Null or non-positive power is derived from voltage and current, falling back to the median for the
    connector type.
    """
    return impute_power(Dataset(spark, data_dir).connectors)
