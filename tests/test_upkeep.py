"""Tests that table maintenance jobs are idempotent."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from signalbox.definitions import get_sql_definition, get_companion_sql
from signalbox.models.store import ModelStore
from signalbox.operators.feed import FEED_ORDER
from signalbox.operators.regions import build_region_lookup
from signalbox.plans import history_tables, index_upkeep
from signalbox.plans.batch_scoring import store_predictions
from signalbox.plans.stations import store_region_map
from signalbox.schemas import RUN_FIELDS, TABLE_SCHEMAS
from signalbox.sources.tables import read_table, create_small_table
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    evaluate,
    collect_sorted_rows,
    select,
)


def test_history_reload_overwrites_table_and_keeps_undated_rows(
    spark, odd_data, tmp_path
):
    history = read_table(spark, odd_data, "run_history")
    stale_df = history.limit(5).withColumn("dep_time", F.lit("1/1/2020 0:0:0"))

    history_tables.store_history(stale_df, str(tmp_path / "history"))
    table = history_tables.store_history(history, str(tmp_path / "history"))

    typed_history_sql = (
        "SELECT row_id, service_day, strict_train AS train_number FROM history"
    )
    expected = select(typed_history_sql, odd_data)
    assert_tables_equal(table.read().select(*expected.column_names), expected)
    expected_undated = select(
        f"{typed_history_sql} WHERE service_day IS NULL", odd_data
    )
    assert_tables_equal(
        table.read([None]).select(*expected.column_names), expected_undated
    )


def test_history_load_keeps_duplicate_and_blank_rows_and_accepts_empty_input(
    spark, tmp_path
):
    # Both rows, including their unparseable values, are synthetic test data.
    run_row = (
        1,
        "REG",
        "007",
        " A ",
        "3/7/2024 8:0:0",
        "3.7",
        "B",
        "soon",
        "4",
        "",
        "NULL",
    )
    blank_row = (2, *[None] * 5, *[""] * 5)
    history = create_small_table(
        spark, [run_row, run_row, blank_row, blank_row], TABLE_SCHEMAS["run_history"]
    )

    stored_df = history_tables.store_history(history, str(tmp_path)).read()

    typed_row = (
        1,
        date(2024, 7, 3),
        "REG",
        7,
        " A ",
        run_row[4],
        None,
        "B",
        "soon",
        4,
        None,
        "NULL",
    )
    assert_rows_equal(stored_df, [typed_row, (2, *[None] * 11)] * 2)
    assert (
        history_tables.store_history(history.limit(0), str(tmp_path)).read().isEmpty()
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("dep_time", ["3/7/2024 8:0:0", ""])
def test_skewed_partition_is_split_across_write_tasks(
    spark, setting, tmp_path, adaptive, dep_time
):
    setting("spark.sql.adaptive.enabled", adaptive)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    columns = dict.fromkeys(RUN_FIELDS, F.col("row_id").cast("string"))
    row_ids = spark.range(8000, numPartitions=8).toDF("row_id")
    history = row_ids.withColumns(columns | {"dep_time": F.lit(dep_time)})

    table = history_tables.store_history(history, str(tmp_path))

    assert len(table.days()) == 1 and len(list(tmp_path.glob("*/part-*"))) == 8
    assert_rows_equal(table.read().select("row_id"), collect_sorted_rows(row_ids))


def test_upsert_ignores_replayed_and_older_feed_lines(spark, odd_data, tmp_path):
    lines = read_table(spark, odd_data, "feed_lines")
    older_lines = lines.where("polled_at < '2024-11-06'")
    records = history_tables.run_records(spark, str(tmp_path / "records"))
    history_tables.seed_run_records(read_table(spark, odd_data, "run_history"), records)
    september_files = sorted(tmp_path.glob("records/*=2024-09-*/*"))

    for feed in (older_lines, lines, older_lines):
        history_tables.upsert_run_records(feed, records)

    expected = evaluate(
        get_sql_definition(history_tables.merge_feed_into_history), odd_data
    )
    assert set(expected["outcome"].to_pylist()) == {"kept", "inserted", "replaced"}
    assert_tables_equal(records.read().drop(*FEED_ORDER), expected)
    assert records.is_seeded()
    assert (
        september_files
        and sorted(tmp_path.glob("records/*=2024-09-*/*")) == september_files
    )


def test_merge_deduplicates_and_drops_rows_with_missing_keys(spark, tmp_path):
    # All rows and feed lines, including the malformed ones, are synthetic test data.
    day = date(2024, 7, 3)
    timestamp = "3/7/2024 8:0:0"

    def make_row(row_id, train_id, fill_value, dep_time=timestamp):
        return (row_id, fill_value, train_id, fill_value, dep_time, *[fill_value] * 6)

    keyed_rows = [
        make_row(1, "1", "4"),
        make_row(2, "1", None),
        make_row(3, "2", "4"),
        make_row(4, "02", "5"),
    ]
    missing_key_rows = [
        make_row(5, None, "4"),
        make_row(6, "", "4"),
        make_row(7, "3", "4", None),
    ]
    raw_lines = [
        f",{train_id},,{timestamp},,B,{timestamp},2.5,," for train_id in ("2", "4", "")
    ] + [""]
    feed_rows = [
        (line_id, datetime(2024, 7, 3, tzinfo=UTC), line)
        for line_id, line in enumerate(raw_lines)
    ]
    history = create_small_table(
        spark, (keyed_rows + missing_key_rows) * 2, TABLE_SCHEMAS["run_history"]
    )
    lines = create_small_table(spark, feed_rows * 2, TABLE_SCHEMAS["feed_lines"])
    records = history_tables.run_records(spark, str(tmp_path))

    history_tables.seed_run_records(history.limit(0), records)
    assert records.is_seeded() and records.read().isEmpty()
    history_tables.seed_run_records(history, records)
    for updates in (lines.limit(0), lines):
        history_tables.upsert_run_records(updates, records)

    assert_rows_equal(
        records.read().drop(*FEED_ORDER),
        [
            ("1", day, *[None] * 6, "kept"),
            ("02", day, "5", "5", "5", 5, 5, "5", "kept"),
            ("2", day, None, None, "B", None, 2, None, "replaced"),
            ("4", day, None, None, "B", None, 2, None, "inserted"),
        ],
    )


def test_deduplication_accounts_for_every_input_document(spark, odd_data, tmp_path):
    documents = read_table(spark, odd_data, "indexed_runs")

    deduplicated_df = index_upkeep.deduplicate_documents(
        documents, str(tmp_path)
    ).select(*documents.columns)

    removed_df = spark.read.parquet(str(tmp_path / "removed"))
    assert_rows_equal(
        deduplicated_df,
        collect_sorted_rows(documents.join(removed_df, "doc_id", "left_anti")),
    )
    assert deduplicated_df.count() + removed_df.count() == documents.count()


def test_timestamp_correction_is_idempotent(spark, odd_data):
    documents = read_table(spark, odd_data, "indexed_runs")
    partly_corrected_df = index_upkeep.correct_times(
        documents.where("doc_id % 2 = 0")
    ).unionByName(documents.where("doc_id % 2 != 0"), allowMissingColumns=True)

    corrected_df = index_upkeep.correct_times(documents)

    assert_rows_equal(
        index_upkeep.correct_times(partly_corrected_df),
        collect_sorted_rows(corrected_df),
    )


def test_region_repair_is_idempotent_and_preserves_other_columns(
    spark, odd_data, tmp_path
):
    documents = read_table(spark, odd_data, "indexed_runs")
    regions = build_region_lookup(read_table(spark, odd_data, "station_regions"))
    index = index_upkeep.copy_index(documents, str(tmp_path / "index"))

    assert index_upkeep.repair_regions(index, regions).count() > 0
    assert index_upkeep.repair_regions(index, regions).count() == 0

    expected_sql = get_companion_sql(
        index_upkeep.repair_index_regions, "index_with_current_regions"
    )
    assert_tables_equal(index.read(), evaluate(expected_sql, odd_data))


def test_rollup_update_is_idempotent_and_rewrites_only_affected_days(
    spark, odd_data, tmp_path
):
    documents = read_table(spark, odd_data, "indexed_runs")
    is_last_document = F.col("doc_id") == documents.agg(F.max("doc_id")).first()[0]
    rollup = index_upkeep.DailyRollup(spark, str(tmp_path))

    def list_part_files():
        return set(tmp_path.glob("totals/*/part-*"))

    rollup.apply(documents.where(~is_last_document))
    files_before = list_part_files()
    rollup.apply(documents.where(is_last_document))
    files_after = list_part_files()
    rollup.apply(documents)

    assert len({file.parent for file in files_after - files_before}) == 1
    assert list_part_files() == files_after
    expected = evaluate(get_sql_definition(index_upkeep.refresh_daily_rollup), odd_data)
    assert_tables_equal(rollup.totals.read(), expected)


def test_rescoring_overwrites_only_rows_for_the_same_model(spark, odd_data, tmp_path):
    history = read_table(spark, odd_data, "run_history")
    model = ModelStore(spark, odd_data).load(model_id=2)

    for model_id in (2, 3, 2):
        scored_df = store_predictions(
            history, replace(model, model_id=model_id), str(tmp_path)
        )

    counts_by_model = spark.read.parquet(str(tmp_path)).groupBy("model_id").count()
    assert_rows_equal(counts_by_model, [(2, scored_df.count()), (3, scored_df.count())])


def test_stored_region_map_has_one_row_per_mapped_station(spark, odd_data, tmp_path):
    report = store_region_map(
        read_table(spark, odd_data, "station_regions"), str(tmp_path / "map")
    )

    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "map")), select("FROM regions", odd_data)
    )
    assert_rows_equal(
        report.where("entries > 1"),
        [
            ("ZUVARELLA CENTRALE", "Zuvaria", 2, True),
            ("BRENNOVA", None, 2, True),
            ("TORVENTO ALTO", "Nerbasca", 2, True),
            ("NULL", "NULL", 2, False),
        ],
    )
