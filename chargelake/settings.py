"""Size thresholds for choosing execution strategies. They affect partitioning and storage layout, not results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class NumericSetting:
    """An integer setting whose default can be overridden in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Spark's built-in shuffle partition count, also used by this package's operators.
SHUFFLE_PARTITIONS = NumericSetting("spark.sql.shuffle.partitions", 200)

# Tables with a measured size up to this threshold are broadcast; larger ones use a shuffle join.
BROADCAST_BYTES = NumericSetting("spark.chargelake.broadcastBytes", 64 * 1024 * 1024)

# Keys with more rows than this are treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = NumericSetting("spark.chargelake.hotKeyRows", 50_000)

# Approximate minimum number of rows per range partition, to avoid writing small files.
RANGE_ROWS = NumericSetting("spark.chargelake.rangeRows", 5_000)

# Distributed graph contraction runs until at most this many edges remain for a single task to process.
TASK_GRAPH_EDGES = NumericSetting("spark.chargelake.taskGraphEdges", 500_000)

# Archived files with more lines than this are restored in chunks by multiple tasks.
MAX_LINES_PER_CHUNK = NumericSetting("spark.chargelake.pieceLines", 100_000)

# Streaming tables compact this many batch directories of similar age into one.
COMPACTION_BATCHES = NumericSetting("spark.chargelake.compactionBatches", 32)
