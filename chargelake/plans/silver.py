"""Silver layer: merge bronze into typed tables of locations, EVSEs and connectors."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from chargelake import schemas
from chargelake.functions.ids import register_id_functions
from chargelake.functions.times import make_load_id
from chargelake.network import Network
from chargelake.operators.merge import upsert
from chargelake.operators.parallel import run_in_parallel
from chargelake.operators.staging import stage
from chargelake.operators.zones import ZoneIndex
from chargelake.plans import entities
from chargelake.plans.bronze import bronze_table
from chargelake.sources.dataset import AS_OF, Dataset
from chargelake.sources.lakehouse import Lakehouse
from chargelake.sources.tables import Table

log = logging.getLogger(__name__)

SCHEMAS = {
    "location": schemas.LOCATION,
    "evse": schemas.EVSE,
    "connector": schemas.CONNECTOR,
}
ENTITIES = tuple(SCHEMAS)


def silver_table(lake: Lakehouse, entity: str) -> Table:
    """Return the entity's silver table, creating it if it does not exist."""
    return lake.table("silver", f"charger_{entity}").create(SCHEMAS[entity])


def changes_table(lake: Lakehouse, entity: str) -> Table:
    """Return the entity's change table: the rows removed (-1) and added (+1) by the last recorded merge."""
    return lake.table("silver", f"charger_{entity}_changes")


def overflowing_ratings_table(lake: Lakehouse) -> Table:
    """Return the table of ratings that overflowed their column types in the last connector load."""
    return lake.table("silver", "unfit_connector_ratings")


def read_network(lake: Lakehouse) -> Network:
    return Network(*(silver_table(lake, entity).read() for entity in ENTITIES))


@dataclass(frozen=True)
class SilverLoad:
    """A single bronze-to-silver load, identified by its run time.

    Bronze row numbers are assigned once and shared by all merges. Each merge is recorded
    with the data it writes, so the load can resume after an interruption at any point: it reuses
    the same row numbers and runs only the pending merges.

    Args:
        polygons: the time zone polygons, required for locations.
        targets: the entities to load.
        record_changes: whether to also store the rows that each merge removes and adds.
    """

    lake: Lakehouse
    run_time: datetime
    polygons: DataFrame | None = None
    targets: tuple[str, ...] = ENTITIES
    record_changes: bool = False

    def __post_init__(self) -> None:
        if self.polygons is None and "location" in self.targets:
            raise ValueError("loading locations needs the time-zone polygons")

    @property
    def load_id(self) -> str:
        return make_load_id(self.run_time)

    def run(self) -> None:
        """Merge all targets, and register the id builders and time zone lookup as SQL functions in the session."""
        self._merge_pending(self.targets, prepare=self._register_functions)

    def merge(self, *targets: str) -> None:
        """Merge the given targets in parallel, skipping any that this load has already merged."""
        self._merge_pending(
            targets, prepare=lambda: "location" in targets and self._zones
        )

    def _merge_pending(
        self, targets: Sequence[str], prepare: Callable[[], object]
    ) -> None:
        """Merge pending targets. `prepare`, which builds the zone index, runs in parallel with numbering bronze."""
        pending = [
            entity
            for entity in targets
            if not silver_table(self.lake, entity).has_load(self.load_id)
        ]
        log.info(
            "load %s has to merge: %s", self.load_id, ", ".join(pending) or "nothing"
        )
        numbered, _ = run_in_parallel(
            self.lake.spark, lambda: pending and self._numbered(), prepare
        )
        run_in_parallel(
            self.lake.spark,
            *(partial(self._merge, entity, numbered) for entity in pending),
        )

    def _register_functions(self) -> None:
        register_id_functions(self.lake.spark)
        if self.polygons is not None:
            self._zones.register_function("get_timezone")

    @cached_property
    def _zones(self) -> ZoneIndex:
        return ZoneIndex.build(self.polygons)

    def _numbered(self) -> DataFrame:
        """Return the numbered bronze rows.

        With multiple targets they are persisted, so all merges share them even if bronze is replaced before a restart.
        """
        bronze = bronze_table(self.lake).read()
        if len(self.targets) == 1:
            return entities.numbered_bronze(bronze, self.targets)
        table = self.lake.table("silver", "numbered_bronze")
        load_id = "_".join((self.load_id, *self.targets))
        if not table.holds_load(load_id):
            table.replace(entities.numbered_bronze(bronze, self.targets), load_id)
        return table.read()

    def _merge(self, entity: str, numbered: DataFrame) -> None:
        report_tasks = []
        if entity == "location":
            source = entities.location_rows(numbered, self._zones, self.run_time)
        elif entity == "evse":
            source = entities.evse_rows(numbered, self.run_time)
        else:
            projected = numbered.select(
                *entities.ROW_KEY, *entities.INPUT_COLUMNS[entity]
            )
            connections = stage(entities.deduplicate_connections(projected))
            overflows = entities.find_overflowing_ratings(connections)
            report_tasks.append(
                partial(
                    overflowing_ratings_table(self.lake).replace,
                    overflows,
                    self.load_id,
                )
            )
            source = entities.connector_rows(connections, self.run_time)
        upsert(
            silver_table(self.lake, entity),
            source,
            f"{entity}_id",
            self.load_id,
            # Connector ids come from the source and may be duplicated in the table; the other ids are row numbers.
            table_is_unique=entity != "connector",
            changes=changes_table(self.lake, entity) if self.record_changes else None,
            meanwhile=report_tasks,
        )
        log.info("load %s has merged: %s", self.load_id, entity)


def create_temp_lakehouse(dataset: Dataset, *table_names: str) -> Lakehouse:
    """Create a temporary lakehouse with clones of the given dataset tables (entity names or 'bronze')."""
    lake = Lakehouse.temporary(dataset.spark)
    for name in table_names:
        if name == "bronze":
            bronze_table(lake).clone_from(
                dataset.path("bronze_poi"), dataset.bronze.schema
            )
        else:
            lake.table("silver", f"charger_{name}").clone_from(
                dataset.path(f"charger_{name}"), SCHEMAS[name]
            )
    return lake


def children_per_location(network: Network) -> DataFrame:
    """Return each location with its EVSE count, lowest EVSE id and connector count."""
    connector_counts = network.connectors.groupBy("evse_id").agg(
        count("*").alias("connectors")
    )
    evses_by_location = network.evses.join(connector_counts, "evse_id", "left").groupBy(
        "location_id"
    )
    child_stats = evses_by_location.agg(
        count("*").alias("evses"),
        F.min("evse_id").alias("first_evse_id"),
        F.sum("connectors").alias("connectors"),
    )
    return network.locations.join(child_stats, "location_id", "left").selectExpr(
        "location_id",
        "source_location_id",
        "timezone",
        "coalesce(evses, 0) AS evse_count",
        "first_evse_id",
        "coalesce(connectors, 0) AS connector_count",
    )


def _run_entity_load(dataset: Dataset, entity: str) -> Lakehouse:
    lake = create_temp_lakehouse(dataset, "bronze", entity)
    SilverLoad(
        lake,
        AS_OF,
        dataset.polygons if entity == "location" else None,
        targets=(entity,),
    ).merge(entity)
    return lake


def silver_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into a copy of the existing locations and return the table as read back.

    Each bronze row is assigned a time zone and a row number, and is upserted on that number.
    """
    return silver_table(
        _run_entity_load(Dataset(spark, data_dir), "location"), "location"
    ).read()


def silver_evse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into a copy of the existing EVSEs and return the table as read back.

    Each bronze row yields one EVSE per charge point: one if the point count is null, none if it is less than one.
    """
    return silver_table(
        _run_entity_load(Dataset(spark, data_dir), "evse"), "evse"
    ).read()


def silver_connector_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into a copy of the existing connectors and return the table as read back.

    Connections with a null id are deduplicated to one connector. It never matches, so each load inserts another.
    """
    return silver_table(
        _run_entity_load(Dataset(spark, data_dir), "connector"), "connector"
    ).read()


def unfit_connector_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voltage, current and power ratings that the connector load stores as null because they overflow."""
    columns = (
        *entities.ROW_KEY,
        "numberofpoints",
        "connections_id",
        *entities.RATINGS.values(),
    )
    return entities.find_overflowing_ratings(
        entities.deduplicate_connections(
            Dataset(spark, data_dir).bronze.select(*columns)
        )
    )


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial silver load, simulating a restart after the first merge, and return child counts per location.

    Fails if any EVSE or connector is orphaned.
    """
    dataset = Dataset(spark, data_dir)
    lake = create_temp_lakehouse(dataset, "bronze")
    SilverLoad(lake, AS_OF, dataset.polygons).merge("location")
    reopened_lake = lake.reopened()
    SilverLoad(reopened_lake, AS_OF, dataset.polygons).run()
    network = read_network(reopened_lake)
    network.require_parents()
    return children_per_location(network)
