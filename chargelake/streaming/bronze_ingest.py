"""Incrementally ingest landed files into bronze instead of rereading the entire landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_replace
from pyspark.sql.types import StructType

from chargelake.operators.hot_keys import look_up
from chargelake.operators.parallel import run_in_parallel
from chargelake.operators.ranges import range_partition_id
from chargelake.operators.staging import stage
from chargelake.plans.bronze import (
    DECLARED_COLUMNS,
    flatten_sites,
    parse_lines,
    rejected_lines,
    stage_parsed,
)
from chargelake.schemas import STRING, build_schema
from chargelake.sources.archive import restore_tree
from chargelake.sources.dataset import Dataset
from chargelake.sources.files import Folder
from chargelake.sources.json_tree import archived_path, stream_lines
from chargelake.sources.lakehouse import Lakehouse
from chargelake.sources.tables import BATCH_COLUMN
from chargelake.streaming.jobs import StreamJob
from chargelake.streaming.replay import WAVE_PREFIX, NUM_WAVES, replay

_BRONZE_ROW_SCHEMA = StructType([*build_schema(file_path=STRING), *DECLARED_COLUMNS])
_QUARANTINE_SCHEMA = build_schema(file_path=STRING, reason=STRING, line=STRING)


class BronzeIngest(StreamJob):
    """Flattens valid lines from `stream_lines` into bronze and quarantines invalid ones."""

    name = "bronze_ingest"

    def __init__(self, lake: Lakehouse):
        super().__init__(lake)
        self._rows = lake.journal("bronze", "ingested_poi", _BRONZE_ROW_SCHEMA)
        self._quarantine = lake.journal(
            "bronze", "ingest_quarantine", _QUARANTINE_SCHEMA
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return parse_lines(df).withColumn("line", expr("IF(accepted, NULL, line)"))

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        parsed = stage_parsed(batch_df)
        run_in_parallel(
            batch_df.sparkSession,
            lambda: self._rows.append(flatten_sites(parsed, "file_path")[0], batch_no),
            lambda: self._quarantine.append(rejected_lines(parsed.rows), batch_no),
        )

    def read(self) -> DataFrame:
        return self._rows.read().drop(BATCH_COLUMN)

    def read_quarantine(self) -> DataFrame:
        return self._quarantine.read().drop(BATCH_COLUMN)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest landed files into bronze instead of rereading the entire landing zone.

    Archived files are replayed in waves, restarting the job for each. The output matches the batch bronze
    load, with the source file path in place of the position and load metadata.
    """
    lake = Lakehouse.temporary(spark)
    lines_df = Dataset(spark, data_dir).landed_lines
    # Assign each whole file to one wave folder, based on the landing time of its earliest line.
    files_df = stage(
        lines_df.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    )
    waves_df = files_df.select(
        "file_path",
        range_partition_id(files_df, ["landed_at", "file_path"], NUM_WAVES).alias(
            "wave"
        ),
    )
    wave_path = expr(f"concat('{WAVE_PREFIX}', wave, '/', file_path)")
    replay_source = restore_tree(
        look_up(lines_df, waves_df, ["file_path"]).withColumn("file_path", wave_path),
        lake.work_folder(),
    )
    return replay(lake, replay_source, BronzeIngest, _stream_archived_lines)


def _stream_archived_lines(inbox: Folder) -> DataFrame:
    """Stream the replayed lines with their original archive paths, stripping the wave folder."""
    return stream_lines(inbox).withColumn(
        "file_path", archived_path(regexp_replace("file_path", "^[^/]*/", ""))
    )
