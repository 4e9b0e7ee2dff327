"""Tests for updating day-partitioned tables, including recovery from interrupted writes."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalbox.sources.batches import Batch
from signalbox.sources.day_table import DayTable
from signalbox.sources.tables import create_small_table
from tests.support import assert_rows_equal

SCHEMA = "key string, amount bigint, service_day date"
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 7, day) for day in (1, 2, 3))
INITIAL_ROWS = [("a", 1, MONDAY), ("b", 2, TUESDAY), ("c", 3, TUESDAY), ("d", 4, None)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_table(spark, values, SCHEMA)


@pytest.fixture
def table(spark, rows, tmp_path):
    table = DayTable(spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA))
    table.replace(rows(*INITIAL_ROWS))
    return table


def add_up(existing_df, fresh):
    combined_df = existing_df.unionByName(fresh)
    return combined_df.groupBy("key", "service_day").agg(
        F.sum("amount").alias("amount")
    )


def test_upsert_rewrites_only_affected_partitions(table, rows, tmp_path):
    def get_monday_file_mtimes():
        return {(f, f.stat().st_mtime_ns) for f in tmp_path.glob(f"table/*={MONDAY}/*")}

    mtimes_before = get_monday_file_mtimes()

    table.upsert(
        rows(("b", 20, TUESDAY), ("d", 40, None), ("e", 5, WEDNESDAY)), ["key"]
    )

    assert mtimes_before and get_monday_file_mtimes() == mtimes_before
    assert_rows_equal(
        table.read([TUESDAY, None]),
        [("b", 20, TUESDAY), INITIAL_ROWS[2], ("d", 40, None)],
    )
    assert table.read().count() == 5


def test_upsert_appends_new_keys_without_rewrite_and_is_idempotent(
    table, rows, tmp_path
):
    original_files = set(tmp_path.glob("table/*/part-*"))
    new_rows = [("x", 7, MONDAY), ("y", 8, None), ("z", 9, date(24, 1, 1))]

    table.upsert(rows(*new_rows), ["key"])
    assert original_files < set(tmp_path.glob("table/*/part-*"))
    table.upsert(rows(*new_rows), ["key"])

    assert_rows_equal(table.read(), INITIAL_ROWS + new_rows)


def test_upsert_excludes_uncommitted_files_from_interrupted_append(
    table, rows, tmp_path
):
    new_df = rows(("x", 7, MONDAY))
    task_output_dir = tmp_path / "table" / "_temporary" / "0" / "task_1_0001_m_000000"
    new_df.write.parquet(str(task_output_dir), partitionBy="service_day")

    table.upsert(new_df, ["key"])

    assert_rows_equal(table.read(), [*INITIAL_ROWS, ("x", 7, MONDAY)])


def test_merge_clears_partition_when_all_rows_are_deleted(table, rows):
    table.merge(
        rows(INITIAL_ROWS[0]),
        lambda existing_df, fresh: existing_df.join(fresh, "key", "left_anti"),
    )

    assert_rows_equal(table.read(), INITIAL_ROWS[1:])


def test_merge_is_idempotent_for_replayed_batches(table, rows):
    for batch_id in (0, 0, 1, 0, 1):
        table.merge(rows(("a", 10, MONDAY)), add_up, Batch("stream", batch_id))

    assert_rows_equal(table.read([MONDAY]), [("a", 21, MONDAY)])
    with pytest.raises(ValueError, match="another checkpoint"):
        table.merge(rows(("a", 10, MONDAY)), add_up, Batch("other stream", 0))


@pytest.mark.parametrize(
    "left_behind", ["false", "true"], ids=["days wiped", "days written"]
)
def test_interrupted_merge_does_not_lose_or_duplicate_data(
    table, rows, monkeypatch, left_behind
):
    updates_df = rows(("b", 10, TUESDAY), ("e", 5, WEDNESDAY))
    original_rewrite = table._rewrite

    def interrupt_after_rewrite(merged_df, days):
        original_rewrite(merged_df.where(left_behind), days)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "_rewrite", interrupt_after_rewrite)
        table.merge(updates_df, add_up, Batch("stream", 0))
    table.merge(updates_df, add_up, Batch("stream", 0))

    assert_rows_equal(
        table.read(),
        [INITIAL_ROWS[0], ("b", 12, TUESDAY), *INITIAL_ROWS[2:], ("e", 5, WEDNESDAY)],
    )


def test_uninitialized_table_is_empty(spark, rows, tmp_path):
    table = DayTable(spark, str(tmp_path / "new"), StructType.fromDDL(SCHEMA))

    assert table.upsert(rows(), ["key"]) == []
    assert table.read().collect() == []


def test_skewed_partition_is_written_by_multiple_tasks(spark, table, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    service_day = (
        F.when(F.col("id") < 100, MONDAY).otherwise(TUESDAY).alias("service_day")
    )
    skewed_df = spark.range(8000).select(
        F.expr("string(id) AS key"), F.expr("id AS amount"), service_day
    )

    table.replace(skewed_df)

    assert len(list(tmp_path.glob(f"table/*={MONDAY}/part-*"))) == 1
    assert len(list(tmp_path.glob(f"table/*={TUESDAY}/part-*"))) == 8
