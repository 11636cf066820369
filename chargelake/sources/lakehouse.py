"""Lakehouse layout: one root folder, with a catalog namespace and a subfolder per layer."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chargelake.functions.text import sql_string_literal
from chargelake.sources.files import Folder, generate_unique_name
from chargelake.sources.shared import configure_checkpoint_dir
from chargelake.sources.tables import AppendOnlyTable, Table, list_stale_version_paths

# Layers that contain tables. The root also holds landed files, streaming checkpoints and staging output.
_TABLE_LAYERS = ("bronze", "silver", "gold", "live", "models", "exports")


class Lakehouse:
    """Provides access to the tables, views and folders under a root path.

    Args:
        prefix: prepended to every namespace name, so that several lakehouses can share a catalog.
        aliases: catalog name overrides for layers, tables or views, for compatibility with existing SQL.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        aliases: Mapping[str, str] | None = None,
    ):
        self.aliases = dict(aliases or {})
        for name in (prefix, *self.aliases.values()):
            if not re.fullmatch(r"\w*", name, re.ASCII):
                raise ValueError(
                    f"a catalog name may hold only letters, digits and underscores: {name!r}"
                )
        self.spark = spark
        self.root = Folder(spark, Folder(spark, root).qualified_path())
        self.prefix = prefix
        self._layers: set[str] = set()
        self._tables: dict[str, Table | AppendOnlyTable] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the shared checkpoint directory. It is deleted when the application exits."""
        root = Folder(spark, configure_checkpoint_dir(spark)).create_temporary_child()
        return cls(spark, root.path, prefix=f"run_{generate_unique_name()}_")

    def reopened(self) -> "Lakehouse":
        """Return a new instance of this lakehouse with no in-memory state, as after a job restart."""
        return Lakehouse(self.spark, self.root.path, self.prefix, self.aliases)

    def folder(self, layer: str, name: str) -> Folder:
        return self.root / layer / name

    def work_folder(self) -> Folder:
        """Return a new staging folder for output that is moved into place once complete."""
        return (self.root / "work").create_temporary_child() / "output"

    def name(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view, creating the layer's namespace if needed."""
        namespace = self.prefix + self.aliases.get(layer, layer)
        if layer not in self._layers:
            location = sql_string_literal((self.root / layer).path)
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}"
            )
            self._layers.add(layer)
        return f"{namespace}.{self.aliases.get(name, name)}"

    def table(
        self,
        layer: str,
        name: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> Table:
        full_name = self.name(layer, name)
        if full_name not in self._tables:
            self._tables[full_name] = Table(
                full_name, self.folder(layer, name), file_format, partition_by
            )
        return self._tables[full_name]

    def journal(
        self, layer: str, name: str, schema: StructType, **options
    ) -> AppendOnlyTable:
        full_name = self.name(layer, name)
        if full_name not in self._tables:
            self._tables[full_name] = AppendOnlyTable(
                full_name, self.folder(layer, name), schema, **options
            )
        return self._tables[full_name]

    def publish_view(self, layer: str, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, name)} AS {query}")

    def view(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.name(layer, name))

    def superseded_folders(self) -> list[str]:
        """List the stale version folders of all tables, for a retention policy to expire."""
        table_folders = (
            self.folder(layer, name)
            for layer in _TABLE_LAYERS
            for name in (self.root / layer).names()
        )
        return [
            path
            for table_folder in table_folders
            for path in list_stale_version_paths(table_folder)
        ]
