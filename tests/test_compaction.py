"""Tests for small-file compaction of append-only tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from signalbox.sources.appended import AppendOnlyTable
from signalbox.sources.batches import BatchTable
from signalbox.sources.files import Folder
from signalbox.sources.tables import create_small_table
from tests.support import assert_rows_equal, stop

SCHEMA = "id bigint, day date"
MONDAY = date(2024, 7, 1)
TUESDAY = date(2024, 7, 2)
FRIDAY = date(2024, 7, 5)
INCREMENTS = [
    [(1, MONDAY), (1, MONDAY), (2, TUESDAY), (3, None)],
    [(4, MONDAY), (None, None)],
    [(5, FRIDAY)],
]
ROWS = [row for increment in INCREMENTS for row in increment]


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that reopens the test table to simulate a new job run."""
    return lambda: AppendOnlyTable(
        spark, str(tmp_path / "my index"), SCHEMA, F.col("day")
    )


def filled(table, increments=INCREMENTS, schema=SCHEMA):
    for rows in increments:
        table.append(create_small_table(table.spark, rows, schema).coalesce(1))
    return table


def list_data_files(directory):
    return set(directory.rglob("part-*.parquet"))


def test_compaction_skips_already_compact_days_and_is_idempotent(opened, tmp_path):
    table = filled(opened())
    original_files = list_data_files(tmp_path)

    report_df = table.compact()

    expected = [(MONDAY, 2, 1), (TUESDAY, 1, 1), (FRIDAY, 1, 1), (None, 2, 1)]
    assert_rows_equal(report_df.drop("bytes_after"), expected)
    compacted_files = list_data_files(tmp_path)
    assert len(compacted_files) == 4 and len(compacted_files & original_files) == 1
    assert sum(row.bytes_after for row in report_df.collect()) == sum(
        file.stat().st_size for file in compacted_files
    )
    assert_rows_equal(
        opened().compact().drop("bytes_after"), [(day, 1, 1) for day, _, _ in expected]
    )
    assert list_data_files(tmp_path) == compacted_files
    assert_rows_equal(opened().read(), ROWS)


def test_replaced_files_from_previous_run_are_listed_but_not_deleted(opened, tmp_path):
    filled(opened())
    original_files = list_data_files(tmp_path)

    opened().compact()

    assert original_files < list_data_files(tmp_path)
    replaced_files = opened().leftovers()
    assert len(replaced_files) == 2 and set(replaced_files) < set(
        map(str, original_files)
    )
    assert_rows_equal(opened().read(), ROWS)


@pytest.mark.parametrize("step", ["rename", "remove"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    opened, monkeypatch, step
):
    table = filled(opened())

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, step, stop)
        table.compact()

    assert_rows_equal(opened().read(), ROWS)
    assert_rows_equal(opened().compact().select("files_after"), [(1,)] * 4)
    assert_rows_equal(opened().read(), ROWS)


def test_concurrent_compaction_fails_on_commit_conflict(opened, monkeypatch):
    filled(opened())
    slow_writer = opened()
    original_rename = slow_writer.folder.rename

    def rename_after_concurrent_compaction(*args):
        opened().compact()
        original_rename(*args)

    monkeypatch.setattr(
        slow_writer.folder, "rename", rename_after_concurrent_compaction
    )
    with pytest.raises(OSError, match="could not rename"):
        slow_writer.compact()
    assert_rows_equal(opened().read(), ROWS)


def test_splits_large_day_by_target_size_and_does_not_rewrite_full_files(
    spark, opened, tmp_path
):
    table, target_bytes = opened(), 40_000
    df = (
        spark.range(0, 20_000, 1, 60)
        .select(F.xxhash64("id"), F.lit(MONDAY))
        .toDF("id", "day")
    )
    table.append(df)

    [stats] = table.compact(target_bytes).collect()

    assert stats.files_before == 60
    assert (
        stats.bytes_after / target_bytes
        <= stats.files_after
        <= 2 * stats.bytes_after / target_bytes
    )
    compacted_files = list_data_files(tmp_path)
    table.append(spark.range(0, 8, 1, 8).withColumn("day", F.lit(MONDAY)))
    assert table.compact(target_bytes).first().files_after == stats.files_after + 1
    assert compacted_files < list_data_files(tmp_path)
    assert table.read().count() == table.read().distinct().count() == 20_008


def test_compaction_merges_file_schemas(spark, opened, tmp_path):
    table = filled(opened(), [[(1, MONDAY)]])
    filled(table, [[(2, MONDAY, 7)]], f"{SCHEMA}, model_id bigint").compact()

    [compacted_file] = list_data_files(tmp_path)
    assert_rows_equal(
        spark.read.parquet(str(compacted_file)), [(1, MONDAY, None), (2, MONDAY, 7)]
    )


def test_latest_batch_can_be_replayed_after_compaction(spark, opened):
    batch_table = BatchTable(spark, opened().folder.path, SCHEMA)
    for batch_id in range(3):
        batch_table.write(
            create_small_table(spark, [(batch_id, MONDAY)], SCHEMA), batch_id
        )

    assert_rows_equal(
        opened().compact().select("files_before", "files_after"), [(3, 2)]
    )
    batch_table.write(create_small_table(spark, [(2, MONDAY)], SCHEMA), 2)

    assert_rows_equal(opened().read(), [(batch_id, MONDAY) for batch_id in range(3)])


def test_compacting_empty_table_returns_empty_report(opened):
    table = filled(opened(), [[]])

    assert table.compact().isEmpty() and table.read().isEmpty()
