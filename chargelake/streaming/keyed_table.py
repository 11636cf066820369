"""A merge-on-read table with one row per key, which a stream can upsert into without a full rewrite per batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from chargelake.operators.hot_keys import look_up
from chargelake.operators.reduce import first_per_key, last_per_key
from chargelake.operators.staging import Measured, stage_with_metrics
from chargelake.schemas import BOOLEAN, extend_schema
from chargelake.sources.clustering import Clustering
from chargelake.sources.lakehouse import Lakehouse
from chargelake.sources.tables import BATCH_COLUMN


class MergeOnReadTable:
    """A keyed table backed by an append-only changelog. Reads resolve each key to its latest change.

    The changelog is clustered by the first key column, so a batch scans little more than the keys it affects.
    The current rows are exposed to SQL users as a view with the table's name in the `live` namespace.
    """

    def __init__(
        self, lake: Lakehouse, name: str, schema: StructType, key: Sequence[str]
    ):
        self._columns = schema.names
        self._key = list(key)
        self._clustering = Clustering(key[0])
        options = {"clustering": self._clustering, "reduce": self._last_changes}
        self._changes = lake.journal(
            "live",
            f"{name}_changes",
            extend_schema(schema, is_present=BOOLEAN),
            **options,
        )
        latest_changes_sql = f"""
            SELECT max_by(IF(is_present, struct({", ".join(self._columns)}), NULL), struct({BATCH_COLUMN}, is_present)) AS row
            FROM {self._changes.name} GROUP BY {", ".join(self._key)}"""
        lake.publish_view(
            "live",
            name,
            f"SELECT row.* FROM ({latest_changes_sql}) WHERE row IS NOT NULL",
        )

    def has_batch(self, batch_id: int) -> bool:
        return self._changes.has_batch(batch_id)

    def is_new(self) -> bool:
        return self._changes.is_new()

    def read(
        self, among: Measured | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current snapshot or, with `before`, the snapshot preceding the latest batch.

        If `among` is given, return only rows that match it on the first key column.
        """
        if among is None:
            changes = self._changes.read(before)
        else:
            pruned_changes = self._changes.read(
                before, self._clustering.clusters_of(among.rows)
            )
            changes = look_up(pruned_changes, among, self._key[:1], "left_semi")
        return self._last_changes(changes).filter("is_present").select(self._columns)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the latest batch."""
        return (
            self._changes.added_by(batch_id).filter("is_present").select(self._columns)
        )

    def update(
        self, batch_id: int, upserts: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Atomically delete the keys in `removed`, then apply the upserts. Already committed batches are skipped."""
        changes = upserts.select(self._columns).withColumn("is_present", lit(True))
        if removed is not None:
            tombstones = removed.selectExpr(*self._key, "false AS is_present")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.append(changes, batch_id)

    def merge(
        self,
        batch_id: int,
        candidates: DataFrame,
        order_by: Sequence[str],
        keep_last: bool,
    ) -> None:
        """Upsert candidates, keeping the last (or first) row per key by `order_by` across stored and incoming rows."""
        if self.has_batch(batch_id):
            return
        deduplicate = last_per_key if keep_last else first_per_key
        upserts = deduplicate(candidates.select(self._columns), self._key, order_by)
        if not self.is_new():
            incoming = stage_with_metrics(upserts)
            stored = self.read(among=incoming).select(
                *self._key, struct(*order_by).alias("stored")
            )
            should_replace = (
                struct(*order_by) > col("stored")
                if keep_last
                else struct(*order_by) < col("stored")
            )
            upserts = incoming.rows.join(stored, self._key, "left").filter(
                col("stored").isNull() | should_replace
            )
        self.update(batch_id, upserts)

    def _last_changes(self, changes: DataFrame) -> DataFrame:
        return last_per_key(changes, self._key, [BATCH_COLUMN, "is_present"])
