"""Input tables for named queries, read from a folder with one `<name>.parquet` per table or a lakehouse root."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chargelake import schemas
from chargelake.sources.files import Folder
from chargelake.sources.tables import get_current_version_path

# Fixed load timestamp for named queries, so that their results are reproducible.
AS_OF = datetime(2025, 7, 1, tzinfo=UTC)

# Maps each lakehouse table to its layer.
_LAYERS = {
    "bronze_poi": "bronze",
    "charger_location": "silver",
    "charger_evse": "silver",
    "charger_connector": "silver",
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        lakehouse_path = name in _LAYERS and get_current_version_path(
            Folder(self.spark, f"{self.folder}/{_LAYERS[name]}/{name}")
        )
        return lakehouse_path or f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. With an explicit schema, columns missing from the files are returned as typed nulls."""
        return self.spark.read.load(self.path(name), format="parquet", schema=schema)

    @property
    def responses(self) -> DataFrame:
        """Captured HTTP responses from the registry API."""
        return self.read("api_responses", schemas.API_RESPONSE_SCHEMA)

    @property
    def landed_lines(self) -> DataFrame:
        """Archived landing zone files, one row per line."""
        return self.read("landed_lines", schemas.LANDED_LINE_SCHEMA)

    @property
    def json_lines(self) -> DataFrame:
        """Archived lines from the `.json` files that the loads ingest."""
        return self.landed_lines.filter("endswith(file_path, '.json')")

    @property
    def feed(self) -> DataFrame:
        """Deliveries of nested site documents, each a full snapshot of its site."""
        return self.read("poi_feed", schemas.DELIVERY_SCHEMA)

    @property
    def bronze(self) -> DataFrame:
        """Flattened site documents with their load metadata."""
        return self.read("bronze_poi")

    @property
    def locations(self) -> DataFrame:
        return self.read("charger_location", schemas.LOCATION)

    @property
    def evses(self) -> DataFrame:
        return self.read("charger_evse", schemas.EVSE)

    @property
    def connectors(self) -> DataFrame:
        return self.read("charger_connector", schemas.CONNECTOR)

    @property
    def polygons(self) -> DataFrame:
        """Time zone boundary polygons."""
        return self.read("tz_polygons", schemas.ZONE_POLYGON_SCHEMA)
