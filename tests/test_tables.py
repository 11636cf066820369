"""Tests for table storage, upserts and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from chargelake.errors import DuplicateKeyError
from chargelake.operators.merge import upsert
from chargelake.operators.staging import stage
from chargelake.schemas import BIGINT, build_schema
from chargelake.sources.lakehouse import Lakehouse
from chargelake.sources.shared import CHECKPOINT_DIR_KEY, configure_checkpoint_dir
from tests.support.compare import assert_rows_equal
from tests.support.failures import stopping_before_publishing
from tests.support.rows import make_dataframe

ROW_SCHEMA = "key bigint, value string"


@pytest.fixture
def table(spark, lake):
    return lake.table("silver", "things").replace(
        make_dataframe(spark, ROW_SCHEMA, [(1, "a"), (2, "b"), (2, "c"), (None, "d")]),
        "one",
    )


def test_overwriting_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("key = 1"), "two")
    assert (snapshot_df.count(), table.read().count()) == (4, 1)
    assert table.has_load("one") and not table.holds_load("one")


def test_interrupted_write_leaves_table_unchanged(spark, lake, table):
    with stopping_before_publishing("things"):
        table.replace(make_dataframe(spark, ROW_SCHEMA, [(9, "z")]), "two")
    reopened_table = lake.reopened().table("silver", "things")
    assert reopened_table.read().count() == 4 and not reopened_table.has_load("two")


def test_new_catalog_discovers_table_from_storage(spark, lake, table):
    other_lake = Lakehouse(spark, lake.root.path, prefix=f"other_{lake.prefix}")
    assert_rows_equal(other_lake.table("silver", "things").read(), table.read())


def test_replace_does_not_overwrite_managed_table_with_same_name(spark, lake):
    spark.range(3).write.saveAsTable(lake.name("gold", "theirs"))
    with pytest.raises(ValueError, match="does not belong"):
        lake.table("gold", "theirs").replace(make_dataframe(spark, ROW_SCHEMA, []))
    assert spark.table(lake.name("gold", "theirs")).count() == 3


@pytest.mark.parametrize("new_key", [3, -70])
def test_upsert_updates_all_matching_rows_and_never_matches_null_keys(
    spark, lake, table, new_key
):
    changelog = lake.table("silver", "changes")
    upsert(
        table,
        make_dataframe(spark, ROW_SCHEMA, [(2, "B"), (new_key, "N"), (None, "E")]),
        "key",
        changes=changelog,
    )
    upserted_rows = [(2, "B"), (2, "B"), (new_key, "N"), (None, "E")]
    assert_rows_equal(table.read(), [(1, "a"), (None, "d"), *upserted_rows])
    assert_rows_equal(
        changelog.read(),
        [(2, "b", -1), (2, "c", -1), *((*row, 1) for row in upserted_rows)],
    )


def test_upsert_updates_all_rows_for_skewed_key(spark, table):
    table.replace(spark.range(60_001).selectExpr("7L AS key", "string(id) AS value"))
    upsert(table, make_dataframe(spark, ROW_SCHEMA, [(7, "new"), (9, "other")]), "key")
    assert_rows_equal(
        table.read().groupBy("key", "value").count(),
        [(7, "new", 60_001), (9, "other", 1)],
    )


def test_upsert_rejects_duplicate_source_keys_and_leaves_table_unchanged(spark, table):
    with pytest.raises(DuplicateKeyError):
        upsert(
            table,
            make_dataframe(spark, ROW_SCHEMA, [(-1, "x"), (63, "y"), (-1, "z")]),
            "key",
            "two",
        )
    assert table.read().count() == 4 and not table.has_load("two")


def test_journal_appends_idempotently_and_compacts_batches_of_similar_age(strained):
    lake = Lakehouse.temporary(strained)
    for batch_id in (0, 0, 1, 2, 3, 1, 4, 5, 6):
        journal = lake.reopened().journal("live", "numbers", build_schema(id=BIGINT))
        journal.append(strained.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(journal.read(before=1), [(0, 0)])
    assert_rows_equal(journal.read(), [(i, i) for i in range(7)])
    assert_rows_equal(strained.table(journal.name).select("id"), strained.range(7))
    labels = {
        Path(file).parent.name.split("-")[-1] for file in journal.read().inputFiles()
    }
    assert labels == {"folded_since_0", "folded_since_4", "addition"}


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(strained):
    lake = Lakehouse.temporary(strained)
    journal = lake.journal("live", "numbers", build_schema(id=BIGINT))
    for batch_id in range(2):
        journal.append(strained.range(1), batch_id)
    with stopping_before_publishing("numbers"):
        journal.append(strained.range(1), 2)
    reopened_journal = lake.reopened().journal(
        "live", "numbers", build_schema(id=BIGINT)
    )
    reopened_journal.append(strained.range(1), 2)
    assert_rows_equal(reopened_journal.read(), [(0, 0), (0, 1), (0, 2)])


def test_only_old_versions_and_abandoned_drafts_are_superseded(strained, lake, table):
    table.replace(table.read(), "previous")
    table.draft(table.read(), "abandoned")
    table.replace(table.read(), "present")
    table.draft(table.read(), "in_progress")
    journal = Lakehouse(strained, lake.root.path, lake.prefix).journal(
        "live", "numbers", build_schema(id=BIGINT)
    )
    for batch_id in range(5):
        journal.append(strained.range(1), batch_id)
    folder_name_parts = [
        Path(folder).name.split("-") for folder in lake.superseded_folders()
    ]
    superseded_appends = [(version, "addition") for version in range(4)]
    assert [(int(version), label) for version, _, label in folder_name_parts] == [
        (1, "one"),
        (3, "abandoned"),
        *superseded_appends,
    ]


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    staged_df = stage(spark.range(5))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and staged_df.count() == 5
    )
    assert checkpoint_dir in Lakehouse.temporary(spark).root.path


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        configure_checkpoint_dir(cluster_session)
