"""Gold layer: persistent SQL views over the silver tables that automatically reflect later merges."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DecimalType

from chargelake.errors import DataError
from chargelake.functions.charging import (
    CHARGER_TYPE_LABELS,
    DEFAULT_COUNTRY,
    POWER_BAND_LABELS,
    charger_type_sql,
    power_band_sql,
)
from chargelake.functions.text import sql_string_literal
from chargelake.functions.times import SECONDS_PER_DAY
from chargelake.operators.merge import conform_to_schema
from chargelake.operators.staging import stage
from chargelake.plans.silver import (
    ENTITIES,
    SilverLoad,
    create_temp_lakehouse,
    silver_table,
)
from chargelake.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from chargelake.sources.dataset import AS_OF, Dataset
from chargelake.sources.files import Folder
from chargelake.sources.lakehouse import Lakehouse

# Maps each view name to its main count column.
VIEW_COUNT_COLUMNS = {
    "gold_count_by_state": "charger_count",
    "gold_count_by_power_details": "charger_count",
    "gold_count_by_power": "charger_count",
    "gold_commissioned_over_time": "charging_stations_count",
    "gold_kpis": "total_charging_stations",
}

# The union of all view columns, with each view's main count renamed to `total`.
_REPORT_SCHEMA = build_schema(
    view_name=STRING,
    county=STRING,
    city=STRING,
    charger_type=STRING,
    power_category=STRING,
    operator=STRING,
    month=TIMESTAMP,
    total=BIGINT,
    average_connector_power_kw=DecimalType(11, 6),
    unique_operators=BIGINT,
)

_PUBLICATIONS = "publications"


def _list_completed_publications(publications_dir: Folder) -> list[str]:
    return [name for name in publications_dir.names() if name.endswith(".json")]


@dataclass(frozen=True)
class GoldViews:
    """Define, publish and read the gold views for one country.

    By default a connector joins to the location whose `location_id` equals its `evse_id`, to match the
    existing reports. With `through_evse` it joins to the location of its EVSE.
    Connectors are aggregated before any join, so an EVSE with many connectors does not become a hot key.
    """

    lake: Lakehouse
    country: str = DEFAULT_COUNTRY
    through_evse: bool = False

    @classmethod
    def as_published(cls, lake: Lakehouse) -> "GoldViews":
        """Load the last published views, registering any missing from the catalog. Existing views are unchanged."""
        publications_dir = lake.folder("gold", _PUBLICATIONS)
        if not (filenames := _list_completed_publications(publications_dir)):
            raise DataError(f"no gold views were published in {lake.root.path}")
        missing_views = [
            name
            for name in VIEW_COUNT_COLUMNS
            if not lake.spark.catalog.tableExists(lake.name("gold", name))
        ]
        return cls(
            lake, **json.loads(publications_dir.read_text(filenames[-1]))
        ).define(missing_views)

    def publish(self) -> "GoldViews":
        """Create or replace all views and save their configuration in the lakehouse."""
        publications_dir = self.define().lake.folder("gold", _PUBLICATIONS)
        config = {"country": self.country, "through_evse": self.through_evse}
        publications_dir.write_text(
            f"{len(_list_completed_publications(publications_dir)):010d}.json",
            json.dumps(config),
        )
        return self

    def define(self, names: Sequence[str] = tuple(VIEW_COUNT_COLUMNS)) -> "GoldViews":
        """Create or replace the views in the catalog."""
        definitions: Mapping[str, Callable[[], str]] = {
            "gold_count_by_state": self._count_by_state,
            "gold_count_by_power_details": self._count_by_power_details,
            "gold_count_by_power": self._count_by_power,
            "gold_commissioned_over_time": self._commissioned_over_time,
            "gold_kpis": self._kpis,
        }
        for name in names:
            self.lake.publish_view("gold", name, definitions[name]())
        return self

    def read(self, name: str) -> DataFrame:
        return self.lake.view("gold", name)

    def sizes(self) -> DataFrame:
        """Return each view's `row_count` and the sum of its main count column as `total`."""

        def summarize_view(name: str) -> DataFrame:
            total_expr = f"coalesce(sum({VIEW_COUNT_COLUMNS[name]}), 0) AS total"
            return self.read(name).selectExpr(
                f"'{name}' AS view_name", "count(*) AS row_count", total_expr
            )

        return reduce(DataFrame.union, map(summarize_view, VIEW_COUNT_COLUMNS))

    def report(self) -> DataFrame:
        """Union all views, tagging each row with its `view_name`. Columns missing from a view are null."""

        def build_report_rows(name: str) -> DataFrame:
            view_df = self.read(name).withColumnRenamed(
                VIEW_COUNT_COLUMNS[name], "total"
            )
            return conform_to_schema(
                view_df,
                _REPORT_SCHEMA,
                {"view_name": lit(name)}
                | {column: column for column in view_df.columns},
            )

        return reduce(DataFrame.union, map(build_report_rows, VIEW_COUNT_COLUMNS))

    def _count_by_state(self) -> str:
        chargers_sql = self._chargers(
            "charger_type", charger_type_sql("power_type"), CHARGER_TYPE_LABELS
        )
        return f"SELECT county, city, sum(chargers) AS charger_count, charger_type FROM ({chargers_sql}) GROUP BY ALL"

    def _count_by_power_details(self) -> str:
        chargers_sql = self._chargers(
            "power_category",
            power_band_sql("power_kw"),
            POWER_BAND_LABELS,
            needs_evse=True,
        )
        return f"SELECT power_category, sum(chargers) AS charger_count, county, operator FROM ({chargers_sql}) GROUP BY ALL"

    def _count_by_power(self) -> str:
        chargers_sql = self._chargers(
            "power_category", power_band_sql("power_kw"), POWER_BAND_LABELS
        )
        return f"SELECT power_category, sum(chargers) AS charger_count FROM ({chargers_sql}) GROUP BY ALL"

    def _commissioned_over_time(self) -> str:
        return f"""
            SELECT timestamp_seconds(unix_date(trunc(commissioned, 'month')) * {SECONDS_PER_DAY}L) AS month,
                count(*) AS charging_stations_count
            FROM ({self._locations()}) WHERE commissioned IS NOT NULL
            GROUP BY ALL ORDER BY month"""

    def _kpis(self) -> str:
        # Spark computes avg() of a low-precision decimal in doubles, so divide the sums to get exact rounding.
        stations_sql = self._stations(
            {"kilowatts": "sum(power_kw)", "rated": "count(power_kw)"}
        )
        return f"""
            SELECT count(*) AS total_charging_stations,
                CAST(try_divide(sum(kilowatts), sum(rated)) AS DECIMAL(11, 6)) AS average_connector_power_kw,
                count(DISTINCT operator) AS unique_operators
            FROM ({stations_sql})"""

    def _chargers(
        self,
        category_column: str,
        category_expr: str,
        labels: Sequence[str],
        needs_evse: bool = False,
    ) -> str:
        """Build SQL that counts `chargers` per location and category, omitting zero counts.

        The categories are unpivoted only after the join, so the aggregation and the join share one shuffle.
        """
        label_by_column = {
            f"count_{index}": sql_string_literal(label)
            for index, label in enumerate(labels)
        }
        agg_exprs = {
            name: f"count_if({category_expr} = {label})"
            for name, label in label_by_column.items()
        }
        stack_args = ", ".join(
            f"{label}, {name}" for name, label in label_by_column.items()
        )
        return f"""
            SELECT * FROM ({self._stations(agg_exprs, needs_evse)})
            LATERAL VIEW stack({len(labels)}, {stack_args}) categories AS {category_column}, chargers WHERE chargers > 0"""

    def _stations(self, agg_exprs: Mapping[str, str], needs_evse: bool = False) -> str:
        """Build SQL that computes additive connector aggregates per location in the country that has connectors."""
        aggregates_sql = ", ".join(
            f"{expr} AS {name}" for name, expr in agg_exprs.items()
        )
        per_evse_sql = f"(SELECT evse_id, {aggregates_sql} FROM {self._table('connector')} GROUP BY evse_id)"
        if self.through_evse:
            per_location_sql = f"""
                SELECT location_id, {", ".join(f"sum({name}) AS {name}" for name in agg_exprs)}
                FROM {per_evse_sql} JOIN {self._table("evse")} USING (evse_id) GROUP BY location_id"""
        else:
            semi_join_sql = (
                f"SEMI JOIN {self._table('evse')} USING (evse_id)" if needs_evse else ""
            )
            per_location_sql = f"SELECT evse_id AS location_id, {', '.join(agg_exprs)} FROM {per_evse_sql} {semi_join_sql}"
        return f"SELECT * FROM ({self._locations()}) JOIN ({per_location_sql}) USING (location_id)"

    def _locations(self) -> str:
        return f"""
            SELECT location_id, county, city, operator, commissioned
            FROM {self._table("location")} WHERE country_code = {sql_string_literal(self.country)}"""

    def _table(self, entity: str) -> str:
        return silver_table(self.lake, entity).name


def _publish_and_read_view(
    spark: SparkSession, data_dir: str, name: str, through_evse: bool = False
) -> DataFrame:
    lake = create_temp_lakehouse(Dataset(spark, data_dir), *ENTITIES)
    return GoldViews(lake, through_evse=through_evse).define([name]).read(name)


def gold_count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count US chargers by state, city and current type ('AC', 'DC' or 'Unknown').

    As in all gold views, a charger is a connector row, strings are compared exactly, and nulls form their own
    group.
    """
    return _publish_and_read_view(spark, data_dir, "gold_count_by_state")


def gold_count_by_state_through_evse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count US chargers by state, city and current type, attributing each to its EVSE's location."""
    return _publish_and_read_view(
        spark, data_dir, "gold_count_by_state", through_evse=True
    )


def gold_count_by_power_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count US chargers by power band, state and operator. Connectors without a matching EVSE are excluded."""
    return _publish_and_read_view(spark, data_dir, "gold_count_by_power_details")


def gold_count_by_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count US chargers by power band. Connectors with unknown power fall into the highest band."""
    return _publish_and_read_view(spark, data_dir, "gold_count_by_power")


def gold_commissioned_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count US charging stations commissioned per month, ordered by month. Each location row counts as a station."""
    return _publish_and_read_view(spark, data_dir, "gold_commissioned_over_time")


def gold_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station count, average connector power and operator count for US stations with connectors."""
    return _publish_and_read_view(spark, data_dir, "gold_kpis")


def gold_publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five views once and return their row counts and totals before and after a silver load.

    The views reflect the load without being republished.
    """
    dataset = Dataset(spark, data_dir)
    lake = create_temp_lakehouse(dataset, "bronze", *ENTITIES)
    views = GoldViews(lake).publish()

    def summarize_views(stage_name: str) -> DataFrame:
        return views.sizes().selectExpr(
            "view_name", f"'{stage_name}' AS stage", "row_count", "total"
        )

    before_df = stage(summarize_views("before"))
    SilverLoad(lake, AS_OF, dataset.polygons).run()
    return before_df.union(summarize_views("after"))


def gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views for Canada, then reopen the lakehouse and read all their rows using only persisted state."""
    lake = create_temp_lakehouse(Dataset(spark, data_dir), *ENTITIES)
    GoldViews(lake, country="CA").publish()
    return GoldViews.as_published(lake.reopened()).report()
