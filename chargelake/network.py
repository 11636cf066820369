"""The charging network hierarchy in the silver tables: site -> location rows -> EVSEs -> connectors.

Silver has one location row per flattened bronze row, so a physical site has many. A site is identified by a
non-null `source_location_id`. Its lowest `location_id` is its `site_id`, and that row is its canonical record.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from chargelake.errors import IntegrityError
from chargelake.functions.charging import DIRECT_CURRENT
from chargelake.functions.sphere import has_valid_coordinates_sql
from chargelake.sources.dataset import Dataset


class ConnectorMetric(NamedTuple):
    """A per-connector SQL expression and an aggregate that can be reapplied to partial results, such as sum or max."""

    combine: Callable[[Column | str], Column]
    value: str


CONNECTOR_COUNT = ConnectorMetric(F.sum, "1")
DC_COUNT = ConnectorMetric(F.sum, f"IF(power_type = '{DIRECT_CURRENT}', 1, 0)")
TOTAL_KW = ConnectorMetric(F.sum, "power_kw")
MAX_KW = ConnectorMetric(F.max, "power_kw")

# Output data type for power totals.
TOTAL_KW_TYPE = "decimal(17,2)"


def sites(
    locations: DataFrame, *columns: str, totals: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per site with `source_location_id`, `site_id` and the given columns of its canonical record."""
    canonical_columns = (min_by(name, "location_id").alias(name) for name in columns)
    by_site = locations.filter("source_location_id IS NOT NULL").groupBy(
        "source_location_id"
    )
    return by_site.agg(
        F.min("location_id").alias("site_id"), *canonical_columns, *totals
    )


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Return the rows with valid coordinates."""
    return df.filter(has_valid_coordinates_sql())


def get_geolocated_sites(locations: DataFrame, *columns: str) -> DataFrame:
    """Return `site_id`, coordinates and the given columns for sites with valid coordinates."""
    return filter_valid_coordinates(
        sites(locations, "latitude", "longitude", *columns)
    ).drop("source_location_id")


@dataclass(frozen=True)
class Network:
    """The three silver tables, with methods to aggregate connectors up to site level."""

    locations: DataFrame
    evses: DataFrame
    connectors: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Network":
        dataset = Dataset(spark, data_dir)
        return cls(dataset.locations, dataset.evses, dataset.connectors)

    def require_parents(self) -> None:
        """Raise IntegrityError if an EVSE references a missing location or a connector references a missing EVSE."""
        foreign_keys = {
            "location_id": (self.evses, self.locations),
            "evse_id": (self.connectors, self.evses),
        }
        for key, (children, parents) in foreign_keys.items():
            if (
                missing_count := children.select(key)
                .distinct()
                .join(parents, key, "left_anti")
                .count()
            ):
                raise IntegrityError(
                    f"rows point at {missing_count} value(s) of {key} that do not exist"
                )

    def with_connectors_where(self, condition: Column | str) -> "Network":
        return replace(self, connectors=self.connectors.filter(condition))

    def totals_per_location(
        self, totals: Mapping[str, ConnectorMetric], by: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate connector metrics by `location_id` and the connector columns in `by`, dropping connectors with no EVSE.

        Child rows are pre-aggregated before each join, so a parent with many children does not become a hot key.
        """
        per_evse = self.connectors.groupBy("evse_id", *by).agg(
            *(
                metric.combine(expr(metric.value)).alias(name)
                for name, metric in totals.items()
            )
        )
        joined = per_evse.join(self.evses.select("evse_id", "location_id"), "evse_id")
        return joined.groupBy("location_id", *by).agg(*_metric_aggregations(totals))

    def sites_with_totals(
        self, columns: Sequence[str], totals: Mapping[str, ConnectorMetric]
    ) -> DataFrame:
        """Return every site with connector metrics aggregated over all its location rows (null if it has no connectors)."""
        locations = self.locations.select("location_id", "source_location_id", *columns)
        joined = locations.join(self.totals_per_location(totals), "location_id", "left")
        return sites(joined, *columns, totals=_metric_aggregations(totals))

    def located_sites_with_dc(self) -> DataFrame:
        """Return `site_id`, coordinates and a `has_dc` charging flag for each geolocated site."""
        dc_network = self.with_connectors_where(col("power_type") == DIRECT_CURRENT)
        dc_counts = dc_network.sites_with_totals(
            ["latitude", "longitude"], {"dc": CONNECTOR_COUNT}
        )
        return filter_valid_coordinates(dc_counts).selectExpr(
            "site_id", "latitude", "longitude", "dc IS NOT NULL AS has_dc"
        )


def _metric_aggregations(totals: Mapping[str, ConnectorMetric]) -> list[Column]:
    return [metric.combine(name).alias(name) for name, metric in totals.items()]
