"""Reader for a text corpus stored as a directory with one `<name>.parquet` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Text documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents: `doc_id`, plus `quality` and `toxic`, each 0 or 1."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from training data: `item_id` and `text`."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: `page_id`, `url` and `html`."""
        return self._read("pages")

    @property
    def conversations(self) -> DataFrame:
        """Chat turns: `conv_id`, `turn`, `role` and `text`."""
        return self._read("conversations")
