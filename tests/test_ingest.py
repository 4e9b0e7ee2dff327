"""Tests for ingesting snapshot files, publishing messages and writing to the index."""

import json
import time
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from signalbox.definitions import get_sql_definition
from signalbox.models.dictionaries import LABEL_SCHEMA, Dictionaries
from signalbox.models.linear import DelayModel
from signalbox.operators.regions import build_region_lookup
from signalbox.plans import ingest
from signalbox.plans.batch_scoring import backfill_index
from signalbox.schemas import MESSAGE_KEYS, WIRE_KEYS
from signalbox.sources.indexes import read_index
from signalbox.sources.region_map import read_region_map
from signalbox.sources.snapshots import read_snapshots
from signalbox.sources.tables import read_table, create_small_table
from signalbox.sources.topics import ConsolePublisher, FolderTopic
from signalbox.streaming.audit import run_and_audit
from signalbox.streaming.ingest import FeedConfig, start_ingest, start_live_system
from signalbox.streaming.runner import Schedule
from signalbox.streaming.scoring import start_keyed_scoring
from tests.odd_tables import make_run_message
from tests.sample_feed import SNAPSHOTS, write_landing_files, read_messages
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    evaluate,
    collect_sorted_rows,
    select,
    copy_checkpoint_without_last_commit,
)

FIRST_POLL, SECOND_POLL = SNAPSHOTS
ALL_TRAINS = ["007", "2101", "3300", "3301", "4400", "580", "77A"]


def make_feed(base_dir, **options) -> FeedConfig:
    return FeedConfig(
        *(str(base_dir / name) for name in ("landing", "regions.json", "state")),
        **options,
    )


def read_train_ids(messages_dir) -> list[str]:
    return sorted(message["numTreno"] for message in read_messages(messages_dir))


@pytest.fixture
def model(spark) -> DelayModel:
    """Return a model that predicts 0.5 + departure delay + 10 * category index, in minutes."""
    labels_df = create_small_table(
        spark, [("category", "RL", 0), ("category", "LD", 1)], LABEL_SCHEMA
    )
    return DelayModel(0.5, (0.0, 1.0, 0.0, 0.0, 10.0), Dictionaries.of(labels_df))


def test_each_train_is_published_exactly_once_after_crash_recovery(spark, tmp_path):
    feed = make_feed(tmp_path)
    topic = FolderTopic(str(tmp_path / "topic"))

    write_landing_files(tmp_path, FIRST_POLL)
    start_ingest(spark, feed, topic, Schedule(str(tmp_path / "checkpoint"))).wait()
    write_landing_files(tmp_path, SECOND_POLL)
    checkpoint = copy_checkpoint_without_last_commit(
        tmp_path / "checkpoint", tmp_path / "crashed"
    )
    start_ingest(spark, feed, topic, Schedule(checkpoint)).wait()

    assert read_train_ids(tmp_path / "topic") == ALL_TRAINS
    messages = {
        message["numTreno"]: message for message in read_messages(tmp_path / "topic")
    }
    assert all(
        set(message) == set(MESSAGE_KEYS.values()) for message in messages.values()
    )
    assert (messages["2101"]["stazPart"], messages["2101"]["regione"]) == (
        "ALBORA",
        "Zuvaria",
    )
    assert messages["580"]["oraPart"] == "2024-07-02T23:30:00.000Z"
    assert messages["580"]["variazioni"] == 'via "B", late'
    assert (messages["3301"]["stazPart"], messages["3301"]["ritardoPart"]) == (
        "CALO\\'",
        "",
    )
    assert messages["007"]["regione"] == "unkown"
    rejects_df = feed.quarantine(spark).read().select("line_id", "reason")
    assert_rows_equal(rejects_df, [(7, "bad_dep_time"), (2, "too_few_fields")])


def test_lost_checkpoint_causes_no_duplicates_or_data_loss(spark, tmp_path):
    feed = make_feed(tmp_path)
    topic = FolderTopic(str(tmp_path / "topic"))

    for poll in SNAPSHOTS:
        write_landing_files(tmp_path, poll)
        start_ingest(
            spark, feed, topic, Schedule(str(tmp_path / f"checkpoint-{poll}"))
        ).wait()

    assert read_train_ids(tmp_path / "topic") == ALL_TRAINS


def test_daily_dedup_key_republishes_on_later_days_and_echoes_to_console(
    spark, tmp_path, capsys
):
    write_landing_files(tmp_path)
    feed = make_feed(tmp_path, daily=True)
    topic = FolderTopic(str(tmp_path / "topic"))

    start_ingest(
        spark, feed, topic, Schedule(str(tmp_path / "checkpoint")), ConsolePublisher()
    ).wait()

    assert read_train_ids(tmp_path / "topic") == sorted([*ALL_TRAINS, "2101"])
    console_messages = [
        json.loads(line) for line in capsys.readouterr().out.splitlines()
    ]
    assert sorted(console_messages, key=str) == sorted(
        read_messages(tmp_path / "topic"), key=str
    )


def test_live_system_scores_and_archives_incoming_snapshots(spark, model, tmp_path):
    feed = make_feed(tmp_path, retire_to=str(tmp_path / "retired"))
    schedule = Schedule(str(tmp_path / "checkpoint"), every="100 milliseconds")
    write_landing_files(tmp_path, FIRST_POLL)

    job = start_live_system(
        spark,
        feed,
        FolderTopic(str(tmp_path / "topic")),
        model,
        str(tmp_path / "index"),
        schedule,
    )
    try:
        job.queries[0].processAllAvailable()
        write_landing_files(tmp_path, SECOND_POLL)
        for query in (*job.queries, *job.queries):
            query.processAllAvailable()
        deadline = time.monotonic() + 30
        while (
            tmp_path / "landing" / FIRST_POLL
        ).exists() and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        job.stop()

    assert list((tmp_path / "retired").rglob(FIRST_POLL))
    assert_rows_equal(
        job.read().select(
            "train_id", "train_number", "dep_delay", "arr_delay", "prediction"
        ),
        [
            ("2101", 2101.0, 3.0, 5.0, 3.5),
            ("580", 580.0, -1.0, 0.0, 9.5),
            ("3300", 3300.0, 3.0, None, 3.5),
            ("4400", 4400.0, 1.0, None, 1.5),
            ("007", 7.0, 2.0, 2.5, 22.5),
        ],
    )


def test_backfill_overwrites_day_partitions_without_duplicates(spark, tmp_path):
    landing_dir = write_landing_files(tmp_path)
    regions = build_region_lookup(
        read_region_map(spark, str(tmp_path / "regions.json"))
    )
    target_dir = tmp_path / "messages"
    quarantine_dir = tmp_path / "quarantine"

    for source_path in (landing_dir, f"{landing_dir}/{SECOND_POLL}"):
        ingest.backfill(
            read_snapshots(spark, source_path),
            regions,
            str(target_dir),
            str(quarantine_dir),
        )

    assert read_train_ids(target_dir) == sorted([*ALL_TRAINS, "2101"])
    assert len(list(target_dir.glob("service_day=*"))) == 2
    assert spark.read.parquet(str(quarantine_dir)).count() == 2


@pytest.mark.parametrize("order", [1, -1], ids=["forwards", "backwards"])
def test_incremental_backfills_match_full_backfill(spark, odd_data, tmp_path, order):
    lines_df = read_table(spark, odd_data, "feed_lines")
    regions = build_region_lookup(read_table(spark, odd_data, "station_regions"))
    target_dir = tmp_path / "messages"
    quarantine_dir = str(tmp_path / "quarantine")

    for bucket in (0, 1)[::order]:
        batch_df = lines_df.where(F.pmod(F.xxhash64("polled_at"), 2) == bucket)
        ingest.backfill(batch_df, regions, str(target_dir), quarantine_dir)

    expected = select(
        f"SELECT {', '.join(WIRE_KEYS)} FROM feed_events WHERE first_of_run", odd_data
    )
    published = [
        tuple(map(message.get, WIRE_KEYS.values()))
        for message in read_messages(target_dir)
    ]
    assert sorted(published) == collect_sorted_rows(expected)
    expected_rejects = evaluate(get_sql_definition(ingest.feed_rejects), odd_data)
    assert_tables_equal(
        spark.read.parquet(quarantine_dir).drop("poll_day"), expected_rejects
    )


def test_backfill_clears_corrected_snapshot_from_quarantine_and_rejects_unmanaged_target(
    spark, tmp_path
):
    lines_df = read_snapshots(spark, write_landing_files(tmp_path))
    regions = build_region_lookup(
        read_region_map(spark, str(tmp_path / "regions.json"))
    )
    output_dirs = str(tmp_path / "messages"), str(tmp_path / "quarantine")
    ingest.backfill(lines_df, regions, *output_dirs)

    ingest.backfill(
        lines_df.where("polled_at < '2024-07-04' AND line_id < 7"),
        regions,
        *output_dirs,
    )

    assert_rows_equal(
        spark.read.parquet(output_dirs[1]).select("reason"), [("too_few_fields",)]
    )
    with pytest.raises(FileExistsError):
        ingest.backfill(lines_df, regions, str(tmp_path / "landing"), output_dirs[1])


def test_late_snapshot_updates_counts_without_duplicate_delivery(
    spark, odd_data, tmp_path
):
    lines_df = read_table(spark, odd_data, "feed_lines")
    output_dir = str(tmp_path / "polls")

    ingest.ingest_new_polls(lines_df.where("polled_at >= '2024-11-05'"), output_dir)
    log_df = ingest.ingest_new_polls(lines_df, output_dir)

    assert_tables_equal(
        log_df, evaluate(get_sql_definition(ingest.new_trains_per_poll), odd_data)
    )
    delivered_df = spark.read.parquet(f"{output_dir}/delivered")
    assert delivered_df.count() == log_df.agg(F.max("seen_trains")).first()[0]


def test_error_page_as_final_snapshot_clears_day_partition(spark, tmp_path):
    output_dir = str(tmp_path / "days")
    landing_dir = write_landing_files(tmp_path)
    ingest.write_daily_feeds(read_snapshots(spark, landing_dir), output_dir)
    (tmp_path / "landing" / "20240703T230000Z.csv").write_text(
        "<html>Bad Gateway</html>"
    )

    ingest.write_daily_feeds(
        read_snapshots(spark, landing_dir), output_dir, date(2024, 7, 3)
    )

    daily_counts_df = (
        ingest.read_daily_feeds(spark, output_dir).groupBy("day_key").count()
    )
    assert_rows_equal(daily_counts_df, [("04_07_2024", 3)])


def test_index_backfill_inserts_missing_documents_and_preserves_existing(
    spark, model, tmp_path
):
    lines_df = read_snapshots(spark, write_landing_files(tmp_path))
    index_dir = str(tmp_path / "index")
    regions = build_region_lookup(
        read_region_map(spark, str(tmp_path / "regions.json"))
    )
    dep_time = datetime(2024, 7, 3, 6, tzinfo=UTC)
    payloads = [
        make_run_message(0, dep_time, dep_time, train_id="2101", arr_delay=delay)[2]
        for delay in ("9", "40")
    ]
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic" / "messages").write_bytes(b"\n".join(payloads))
    messages_df = FolderTopic(str(tmp_path / "topic")).stream(spark)
    start_keyed_scoring(
        messages_df, model, index_dir, Schedule(str(tmp_path / "checkpoint"))
    ).wait()

    for _ in range(2):
        backfill_index(lines_df, regions, model, index_dir)

    assert_rows_equal(
        read_index(spark, index_dir).select("train_id", "arr_delay"),
        [
            ("2101", 40.0),
            ("2101", 1.0),
            ("580", 0.0),
            ("3300", None),
            ("4400", None),
            ("007", 2.5),
        ],
    )


def test_audit_reports_message_not_published_by_ingest(spark, model, tmp_path, caplog):
    write_landing_files(tmp_path)
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic" / "stray").write_text("{}")
    topic = FolderTopic(str(tmp_path / "topic"))
    job_dirs = [str(tmp_path / name) for name in "dc"]

    audit_df = run_and_audit(spark, make_feed(tmp_path), topic, model, *job_dirs)

    assert_rows_equal(
        audit_df,
        [
            (None, 0, 0, 0, 1, 1, 0, 0, None),
            (date(2024, 7, 3), 7, 1, 1, 5, 2, 3, 1, 5.5),
            (date(2024, 7, 4), 4, 1, 1, 2, 0, 2, 2, 12.0),
        ],
    )
    assert caplog.text.count("do not add up") == 1


def test_scheduled_ingest_is_idempotent_and_independent_of_batching(
    spark, odd_data, tmp_path
):
    lines_df = read_table(spark, odd_data, "feed_lines")
    output_dir = str(tmp_path / "polls")

    ingest.ingest_new_polls(lines_df.where("polled_at < '2024-11-05'"), output_dir)
    ingest.ingest_new_polls(lines_df, output_dir)
    files_before = sorted(tmp_path.rglob("*"))
    log_df = ingest.ingest_new_polls(lines_df, output_dir)

    assert sorted(tmp_path.rglob("*")) == files_before
    assert_tables_equal(
        log_df, evaluate(get_sql_definition(ingest.new_trains_per_poll), odd_data)
    )
    delivered_df = spark.read.parquet(f"{output_dir}/delivered")
    assert delivered_df.count() == log_df.agg(F.max("seen_trains")).first()[0]


def test_validation_detects_dropped_line(spark, odd_data, tmp_path, monkeypatch):
    original_split = ingest.split_rejects
    monkeypatch.setattr(
        ingest,
        "split_rejects",
        lambda lines_df: original_split(lines_df.where("line != ''")),
    )

    with pytest.raises(RuntimeError, match="lost or stored twice"):
        ingest.validate_feed(read_table(spark, odd_data, "feed_lines"), str(tmp_path))


def test_daily_feed_rebuild_overwrites_only_target_partition(spark, odd_data, tmp_path):
    lines_df = read_table(spark, odd_data, "feed_lines")
    output_dir = str(tmp_path / "days")
    ingest.write_daily_feeds(lines_df, output_dir)
    rows_before = collect_sorted_rows(ingest.read_daily_feeds(spark, output_dir))
    files_before = set(tmp_path.rglob("*.csv"))

    ingest.write_daily_feeds(lines_df, output_dir, date(2024, 11, 2))

    (rewritten_file,) = set(tmp_path.rglob("*.csv")) - files_before
    assert rewritten_file.parent.name == "day_key=02_11_2024"
    assert rewritten_file.read_text().startswith(",".join(WIRE_KEYS.values()) + "\n")
    assert_rows_equal(ingest.read_daily_feeds(spark, output_dir), rows_before)
    partition_df = ingest.read_daily_feeds(spark, output_dir, "02_11_2024")
    assert_rows_equal(
        partition_df, [row for row in rows_before if row[0] == "02_11_2024"]
    )
