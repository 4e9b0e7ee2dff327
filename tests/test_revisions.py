"""Tests for incremental RevisionTable updates, including recovery from interrupted writes."""

import pytest
from pyspark.sql import functions as F

from signalbox.sources import revisions
from signalbox.sources.batches import Batch
from signalbox.sources.files import Folder
from signalbox.sources.revisions import RevisionTable
from signalbox.sources.tables import create_small_table
from tests.support import assert_rows_equal, stop

SCHEMA = "key string, amount bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_table(spark, values, SCHEMA)


@pytest.fixture
def open_table(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return lambda: RevisionTable(spark, str(tmp_path), SCHEMA, sum_by_key, ["key"])


def test_single_row_revision_does_not_rewrite_existing_files(
    open_table, rows, tmp_path
):
    def get_file_mtimes():
        return {(file, file.stat().st_mtime_ns) for file in tmp_path.rglob("part-*")}

    table = open_table()
    table.add(rows(("a", 1), ("b", 2)))
    mtimes_before = get_file_mtimes()

    table.add(rows(("a", 10)))

    assert (
        mtimes_before < get_file_mtimes()
        and len(get_file_mtimes() - mtimes_before) == 1
    )
    assert_rows_equal(table.read(), [("a", 11), ("b", 2)])


def test_batch_replay_is_idempotent(open_table, rows):
    for batch_id in (0, 0, 3, 0, 3):
        open_table().add(rows(("a", 10)), Batch("stream", batch_id))

    assert_rows_equal(open_table().read(), [("a", 20)])
    with pytest.raises(ValueError, match="another checkpoint"):
        open_table().add(rows(("a", 10)), Batch("other stream", 9))


def test_compaction_merges_parts_and_deletes_only_the_writers_own(
    open_table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(revisions, "FAN_IN", 2)
    open_table().add(rows(("a", 1)))
    table = open_table()

    for _ in range(7):
        table.add(rows(("a", 1)))

    assert_rows_equal(table.read(), [("a", 8)])
    assert len(table.read().inputFiles()) == 1
    remaining_parts = {
        part_dir.name.removeprefix("revisions=") for part_dir in tmp_path.iterdir()
    }
    recently_compacted_parts = {"0-3-2", "4-5-1", "6-6-0", "7-7-0", "6-7-1", "4-7-2"}
    assert remaining_parts == {"0-7-3", "0-0-0", *recently_compacted_parts}


def test_rejects_directory_containing_another_table_type(open_table, rows, tmp_path):
    rows(("a", 1)).write.parquet(str(tmp_path), mode="append")

    with pytest.raises(FileExistsError, match="another kind of table"):
        open_table().add(rows(("a", 10)))


@pytest.mark.parametrize("step", [(Folder, "rename"), (RevisionTable, "_merge")])
def test_interrupted_batch_is_applied_exactly_once(open_table, rows, monkeypatch, step):
    monkeypatch.setattr(revisions, "FAN_IN", 2)
    open_table().add(rows(("a", 1)), Batch("stream", 0))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(*step, stop)
        open_table().add(rows(("a", 10)), Batch("stream", 1))
    for batch_id in (1, 2):
        open_table().add(rows(("a", 10**batch_id)), Batch("stream", batch_id))

    assert_rows_equal(open_table().read(), [("a", 111)])
