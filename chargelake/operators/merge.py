"""MERGE operations for tables stored as plain files."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, struct
from pyspark.sql.types import StructField, StructType

from chargelake.errors import DuplicateKeyError
from chargelake.operators.hot_keys import HotKeys
from chargelake.operators.joins import join_null_safe
from chargelake.operators.numbering import number_rows
from chargelake.operators.parallel import run_in_parallel
from chargelake.operators.staging import Measured, stage_with_metrics
from chargelake.settings import HOT_KEY_ROWS
from chargelake.sources.tables import Table

_COPIES_PER_CHUNK = 10_000


class KeyRange(NamedTuple):
    """The count, minimum and maximum of the non-null keys."""

    count: int
    lowest: int | None
    highest: int | None

    @property
    def has_no_gaps(self) -> bool:
        return self.count > 0 and self.highest - self.lowest + 1 == self.count


def conform_to_schema(
    df: DataFrame, schema: StructType, column_mapping: Mapping[str, Column | str]
) -> DataFrame:
    """Project `df` onto a schema. Unmapped columns and values that cannot be cast become null."""
    if unknown_cols := set(column_mapping) - set(schema.names):
        raise ValueError(f"not columns of the target: {sorted(unknown_cols)}")

    def cast_sql(field: StructField) -> str:
        value = field.name if field.name in column_mapping else "NULL"
        return f"try_cast({value} AS {field.dataType.simpleString()}) AS {field.name}"

    return (
        df.select(*column_mapping.values())
        .toDF(*column_mapping)
        .selectExpr(*map(cast_sql, schema))
    )


def upsert(
    table: Table,
    source_df: DataFrame,
    key: str,
    load_id: str = "",
    table_is_unique: bool = False,
    changes: Table | None = None,
    meanwhile: Sequence[Callable[[], object]] = (),
) -> Table:
    """Upsert on an integer key, overwriting every matching target row. Null keys never match.

    All source rows end up in the table, so they are computed once and written directly to its next
    version. Only their keys are read back, to validate them and to find the unmatched target rows.
    Readers see the previous version until the new one is complete.

    Args:
        load_id: the identifier under which the table records this merge.
        table_is_unique: whether the target keys are known to be unique, which skips the duplicate scan.
        changes: a change log table for removed rows (`change` -1) and added rows (+1).
        meanwhile: actions that run concurrently with the merge and must succeed before it is published.

    Raises:
        DuplicateKeyError: if the source contains duplicate keys, which would make the merge ambiguous.
    """
    target_df = table.read()
    observation = Observation()
    spark = source_df.sparkSession
    key_stats = struct(F.count(key), F.min(key), F.max(key)).alias("keys")
    draft, duplicates, *_ = run_in_parallel(
        spark,
        lambda: table.draft(
            source_df.select(target_df.columns).observe(observation, key_stats), load_id
        ),
        lambda: None if table_is_unique else _find_duplicate_keys(target_df, key),
        *meanwhile,
    )
    loaded_df = added_df = draft.read()
    remaining_df = _get_unmatched_rows(
        target_df, loaded_df, key, KeyRange(*observation.get["keys"]), duplicates
    )
    if duplicates and duplicates.metrics["keys"]:
        replicated_df = _replicate_for_duplicate_keys(duplicates.rows, loaded_df, key)
        remaining_df, added_df = remaining_df.unionByName(
            replicated_df
        ), loaded_df.unionByName(replicated_df)
    run_in_parallel(
        spark,
        lambda: require_unique(loaded_df, key),
        lambda: target_df.inputFiles() and draft.append(remaining_df),
    )
    if changes is not None:
        removed_df = target_df.join(loaded_df.select(key), key, "left_semi").selectExpr(
            "*", "-1 AS change"
        )
        changes.replace(
            added_df.selectExpr("*", "1 AS change").unionByName(removed_df), load_id
        )
    return table.publish(draft)


def require_unique(df: DataFrame, key: str) -> None:
    """Raise DuplicateKeyError if a non-null integer key is duplicated. Keys are shuffled as 64-bit bitmaps."""
    buckets = df.filter(f"{key} IS NOT NULL").groupBy(
        expr(f"shiftright(bigint({key}), 6)")
    )
    buckets = buckets.agg(
        expr(
            f"count(*) - bit_count(bit_or(shiftleft(1L, int({key} & 63)))) AS repeats"
        ),
        expr(f"min({key}) AS lowest"),
    )
    duplicate_count, key_lower_bound = (
        buckets.filter("repeats > 0").selectExpr("sum(repeats)", "min(lowest)").first()
    )
    if duplicate_count:
        raise DuplicateKeyError(
            f"{duplicate_count} row(s) repeat a {key}, the first at or just above {key_lower_bound}"
        )


def _find_duplicate_keys(target_df: DataFrame, key: str) -> Measured:
    """Return the duplicate keys, including null, with the number of extra rows per key in `_further`."""
    duplicates_df = (
        target_df.groupBy(key)
        .agg(expr("count(*) - 1 AS _further"))
        .filter("_further > 0")
    )
    return stage_with_metrics(duplicates_df, keys=F.count(key), most=F.max("_further"))


def _get_unmatched_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    key_range: KeyRange,
    duplicates: Measured | None,
) -> DataFrame:
    """Return target rows with no source match. Contiguous source keys, such as row numbers, need only a scan filter."""
    if key_range.has_no_gaps:
        return target_df.filter(
            f"{key} IS NULL OR {key} < {key_range.lowest} OR {key} > {key_range.highest}"
        )
    hot_keys = HotKeys((key,), ())
    if duplicates and (duplicates.metrics["most"] or 0) > HOT_KEY_ROWS.of(
        target_df.sparkSession
    ):
        hot_keys = HotKeys.find(duplicates, [key], weight="_further")
    return hot_keys.look_up(target_df, source_df.select(key), "left_anti").select(
        target_df.columns
    )


def _replicate_for_duplicate_keys(
    duplicates_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Generate n - 1 extra copies of each source row that matches n target rows, in chunks spread across tasks."""
    chunks_df = duplicates_df.selectExpr(
        "*", f"explode(sequence(1L, _further, {_COPIES_PER_CHUNK})) AS _first"
    )
    repartitioned_df = source_df.join(chunks_df, key).repartition(key, "_first")
    explode_sql = (
        f"explode(sequence(_first, least(_further, _first + {_COPIES_PER_CHUNK - 1})))"
    )
    return repartitioned_df.selectExpr("*", explode_sql).select(source_df.columns)


def reconcile(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
    compare: Sequence[str] = (),
) -> DataFrame:
    """Merge the source into the target on null-safe keys and record each row's outcome in `action`.

    Both sides must have one row per key. The action is 'inserted', 'updated', 'kept' (not in the
    source) or 'unchanged' (all `compare` columns are equal, so the target row is retained).
    The `keep` columns are never overwritten.
    """
    value_cols = [col_name for col_name in target_df.columns if col_name not in keys]
    joined_df = join_null_safe(
        target_df.select(*keys, struct(*value_cols).alias("_stored")),
        source_df.select(*keys, struct(*value_cols).alias("_loaded")),
        keys,
        "full",
    )
    unchanged_sql = (
        " AND ".join(
            f"_stored.{col_name} <=> _loaded.{col_name}" for col_name in compare
        )
        or "false"
    )
    action_sql = f"""CASE WHEN _stored IS NULL THEN 'inserted' WHEN _loaded IS NULL THEN 'kept'
        WHEN {unchanged_sql} THEN 'unchanged' ELSE 'updated' END AS action"""

    def merge_column_sql(col_name: str) -> str:
        use_source_sql = (
            "action = 'inserted'"
            if col_name in keep
            else "action IN ('inserted', 'updated')"
        )
        return f"IF({use_source_sql}, _loaded.{col_name}, _stored.{col_name}) AS {col_name}"

    return joined_df.selectExpr("*", action_sql).selectExpr(
        *keys, *map(merge_column_sql, value_cols), "action"
    )


def assign_ids_to_inserts(
    reconciled_df: DataFrame, id_col: str, order_by: Sequence[str], after: int
) -> DataFrame:
    """Assign consecutive ids to inserted rows in `order_by` order, starting above `after` and all existing ids."""
    is_insert_sql = "action = 'inserted'"
    staged = stage_with_metrics(
        reconciled_df,
        highest=greatest(F.max(id_col), lit(after)),
        new=expr(f"count_if({is_insert_sql})"),
    )
    inserts_df = number_rows(
        staged.part(is_insert_sql, staged.metrics["new"]),
        order_by,
        id_col,
        start=staged.metrics["highest"] + 1,
    )
    return staged.rows.filter(f"NOT {is_insert_sql}").unionByName(inserts_df)
