"""Versioned, file-backed catalog tables that can be overwritten while being read.

Spark writes each new version to a separate folder. The version is published by adding a small
schema file as a commit marker, and only then is the catalog updated, so a failed job exposes no partial
data. The folder name includes the load ID, which tells a restarted job which loads are complete.
Files are never deleted. Each table assumes a single writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from chargelake.functions.text import quoted_name, sql_string_literal
from chargelake.schemas import BIGINT, extend_schema
from chargelake.settings import COMPACTION_BATCHES
from chargelake.sources.clustering import CLUSTER_COLUMN, SMALL_PAGE_OPTIONS, Clustering
from chargelake.sources.files import Folder, generate_unique_name

BATCH_COLUMN = "batch_no"

_VERSION_NAME_PATTERN = re.compile(r"(?P<number>\d+)-[0-9a-f]+-(?P<label>\w*)")
_SCHEMA_FILE = "_schema.json"

# A version of an append-only table holds one batch or, if compacted, all batches since the one in its label.
_ADDITION, _FOLDED = "addition", "folded_since_"


@dataclass(frozen=True)
class _Version:
    number: int
    label: str
    folder: Folder

    @classmethod
    def new(cls, parent: Folder, number: int, label: str) -> "_Version":
        name = f"{number:010d}-{generate_unique_name()}-{label}"
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a load id may hold only letters, digits and underscores: {label!r}"
            )
        return cls(number, label, parent / name)

    @classmethod
    def all_begun(cls, parent: Folder) -> list["_Version"]:
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, parent.names()))
        return [
            cls(int(match["number"]), match["label"], parent / match[0])
            for match in matches
        ]

    @classmethod
    def all_published(cls, parent: Folder) -> list["_Version"]:
        return [version for version in cls.all_begun(parent) if version.is_published()]

    @property
    def first(self) -> int:
        """The lowest version number this version covers. A `Table` version supersedes all earlier ones."""
        if self.label == _ADDITION:
            return self.number
        return (
            int(self.label.removeprefix(_FOLDED))
            if self.label.startswith(_FOLDED)
            else 0
        )

    def is_published(self) -> bool:
        return (self.folder / _SCHEMA_FILE).exists()

    def publish(self, schema: StructType) -> None:
        self.folder.write_text(_SCHEMA_FILE, schema.json())

    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.folder.read_text(_SCHEMA_FILE)))


def _get_active_versions(versions: Iterable[_Version]) -> list[_Version]:
    """Return published, non-superseded versions, oldest first. Superseded versions incur no storage calls."""
    active: list[_Version] = []
    for version in sorted(
        versions, key=lambda version: (-version.number, version.first)
    ):
        if (not active or version.number < active[-1].first) and version.is_published():
            active.append(version)
    return active[::-1]


def _require_external_table(spark: SparkSession, name: str) -> None:
    """Raise unless the table is external, since dropping a managed table would delete its files."""
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and does not belong to this lakehouse")


def get_current_version_path(table_folder: Folder) -> str | None:
    """Return the path of a table's current version, or None if no version is published."""
    versions = _get_active_versions(_Version.all_begun(table_folder))
    return versions[-1].folder.path if versions else None


def list_stale_version_paths(table_folder: Folder) -> list[str]:
    """List the paths of a table's superseded versions and of those orphaned by failed jobs.

    Excludes the previous snapshot, which jobs may still be reading, and any write in progress.
    """
    all_versions = _Version.all_begun(table_folder)
    active = _get_active_versions(all_versions)
    last_rewrite = [version for version in active if version.label != _ADDITION][-1:]
    retained = {
        *active,
        *_get_active_versions(
            version for version in all_versions if version not in last_rewrite
        ),
    }
    return [
        v.folder.path
        for v in all_versions
        if active and v.number <= active[-1].number and v not in retained
    ]


@dataclass(frozen=True)
class StagedVersion:
    """An unpublished table version that can be validated and appended to before `Table.publish` makes it visible."""

    version: _Version
    schema: StructType
    file_format: str
    partition_by: Sequence[str]

    def append(self, df: DataFrame) -> None:
        writer = (
            df.write.format(self.file_format)
            .mode("append")
            .partitionBy(list(self.partition_by))
        )
        writer.save(self.version.folder.path)

    def read(self) -> DataFrame:
        """Read the rows written so far. Later appends do not affect the returned DataFrame."""
        folder = self.version.folder
        return folder.spark.read.load(
            folder.path, format=self.file_format, schema=self.schema
        )


class Table:
    """A versioned table that each load fully overwrites."""

    def __init__(
        self,
        name: str,
        folder: Folder,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.name = name
        self._spark = folder.spark
        self._folder = folder
        self._format = file_format
        self._partition_by = partition_by
        self._versions = _Version.all_published(folder)
        if self._versions:
            # The previous job may have failed before updating the catalog, or the catalog may be new.
            self._point_at(self._versions[-1].folder, self._versions[-1].schema())

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self.name)

    def create(self, schema: StructType) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._register((self._folder / "empty").create(), schema)
        return self

    def clone_from(self, path: str, schema: StructType) -> "Table":
        """Create the table as a copy-on-write clone of existing files, leaving them unmodified."""
        if not self.exists():
            self._register(Folder(self._spark, path), schema)
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot. Later loads do not affect the returned DataFrame."""
        return self._spark.table(self.name)

    @property
    def version(self) -> int:
        """The current version number, incremented on every overwrite; 0 before the first."""
        return self._versions[-1].number if self._versions else 0

    def loads(self) -> list[str]:
        """Return the load IDs of the published versions, oldest first."""
        return [version.label for version in self._versions]

    def has_load(self, load_id: str) -> bool:
        """Return whether the load was ever applied."""
        return load_id in self.loads()

    def holds_load(self, load_id: str) -> bool:
        """Return whether the current version was written by the given load."""
        return self.loads()[-1:] == [load_id]

    def replace(self, df: DataFrame, load_id: str = "") -> "Table":
        """Overwrite the table with `df`, which may be derived from the table itself."""
        return self.publish(self.draft(df, load_id))

    def append(self, df: DataFrame) -> None:
        """Append files to the published version in place. Not atomic: a failed job may leave a partial write."""
        version = self._versions[-1]
        StagedVersion(
            version, version.schema(), self._format, self._partition_by
        ).append(df)
        self._point_at(version.folder, version.schema())

    def draft(self, df: DataFrame, load_id: str = "") -> StagedVersion:
        """Write `df` to a new staged version that is not yet visible to readers."""
        version = _Version.new(self._folder, self.version + 1, load_id)
        staged = StagedVersion(version, df.schema, self._format, self._partition_by)
        staged.append(df)
        return staged

    def publish(self, staged: StagedVersion) -> "Table":
        staged.version.publish(staged.schema)
        self._versions.append(staged.version)
        self._point_at(staged.version.folder, staged.schema)
        return self

    def _point_at(self, folder: Folder, schema: StructType) -> None:
        if self.exists():
            _require_external_table(self._spark, self.name)
            if (
                not self._partition_by
                and self.read().schema.simpleString() == schema.simpleString()
            ):
                self._spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {sql_string_literal(folder.path)}"
                )
                return
            self._spark.sql(f"DROP TABLE {self.name}")
        self._register(folder, schema)

    def _register(self, folder: Folder, schema: StructType) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted_name, self._partition_by))})"
            if self._partition_by
            else ""
        )
        self._spark.sql(
            f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) "
            f"USING {self._format} {partition_clause} LOCATION {sql_string_literal(folder.qualified_path())}"
        )
        if self._partition_by:
            self._spark.catalog.recoverPartitions(self.name)


class AppendOnlyTable:
    """An append-only table written in batches with increasing numbers. Appending a batch is idempotent.

    Uses tiered compaction: once enough folders span a similar number of batches, they are merged into one.
    Both the active folder count and write amplification therefore grow logarithmically with the batch count.

    Args:
        clustering: sort order of rows within the files, used for data skipping.
        reduce: applied during compaction to drop rows superseded by later rows in the same compaction.
    """

    def __init__(
        self,
        name: str,
        folder: Folder,
        schema: StructType,
        clustering: Clustering | None = None,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.name = name
        self._spark = folder.spark
        self._folder = folder.create()
        self._schema = schema
        self._clustering = clustering
        self._reduce = reduce
        self._versions = _get_active_versions(_Version.all_begun(folder))
        self._register_all()

    def is_new(self) -> bool:
        return not self._versions

    def has_batch(self, batch_no: int) -> bool:
        return bool(self._holding(batch_no))

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Append a batch. Only earlier batches are compacted, so the state before this batch remains readable."""
        if self.has_batch(batch_no):
            return
        self._fold()
        self._versions.append(
            self._write(
                df.withColumn(BATCH_COLUMN, lit(batch_no).cast(BIGINT)),
                batch_no,
                _ADDITION,
            )
        )
        self._register(self._versions[-1:])

    def read(self, before: int | None = None, clusters: str = "true") -> DataFrame:
        """Read rows with their batch numbers, optionally as of before the latest batch or filtered by `clusters`."""
        if before is None:
            return self._scan(self._versions, clusters)
        return self._scan(
            [v for v in self._versions if v.first < before],
            f"{BATCH_COLUMN} < {before} AND {clusters}",
        )

    def added_by(self, batch_no: int) -> DataFrame:
        return self._scan(self._holding(batch_no), f"{BATCH_COLUMN} = {batch_no}")

    def _holding(self, batch_no: int) -> list[_Version]:
        return [
            version
            for version in self._versions
            if version.first <= batch_no <= version.number
        ]

    def _scan(self, versions: Sequence[_Version], condition: str) -> DataFrame:
        reader = self._spark.read.schema(
            extend_schema(
                self._schema, **{BATCH_COLUMN: BIGINT, CLUSTER_COLUMN: BIGINT}
            )
        )
        return (
            reader.parquet(*(version.folder.path for version in versions))
            .filter(condition)
            .drop(CLUSTER_COLUMN)
        )

    def _write(self, df: DataFrame, number: int, label: str) -> _Version:
        version = _Version.new(self._folder, number, label)
        df = df.select(*self._schema.names, BATCH_COLUMN)
        writer = (
            self._clustering.arranged(df).write.options(**SMALL_PAGE_OPTIONS)
            if self._clustering
            else df.write
        )
        writer.parquet(version.folder.path)
        version.publish(self._schema)
        return version

    def _fold(self) -> None:
        merge_factor = max(COMPACTION_BATCHES.of(self._spark), 2)
        while len(candidates := self._versions[-merge_factor:]) == merge_factor:
            oldest_span, newest_span = (
                v.number - v.first + 1 for v in (candidates[0], candidates[-1])
            )
            if oldest_span >= merge_factor * newest_span:
                break
            df = self._scan(candidates, "true")
            df = self._reduce(df) if self._reduce else df.hint("rebalance")
            self._versions[-merge_factor:] = [
                self._write(
                    df, candidates[-1].number, f"{_FOLDED}{candidates[0].first}"
                )
            ]
            self._register_all()

    def _register_all(self) -> None:
        """Register each active version as a catalog partition, dropping partitions made stale by compaction."""
        if any(
            version.label != _ADDITION for version in self._versions
        ) and self._spark.catalog.tableExists(self.name):
            _require_external_table(self._spark, self.name)
            self._spark.sql(f"DROP TABLE {self.name}")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._schema.toDDL()}, {BATCH_COLUMN} BIGINT) "
            f"USING parquet PARTITIONED BY ({BATCH_COLUMN}) LOCATION {sql_string_literal(self._folder.path)}"
        )
        self._register(self._versions)

    def _register(self, versions: Sequence[_Version]) -> None:
        partitions = [
            f"PARTITION ({BATCH_COLUMN} = {v.number}) LOCATION {sql_string_literal(v.folder.path)}"
            for v in versions
        ]
        if partitions:
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
