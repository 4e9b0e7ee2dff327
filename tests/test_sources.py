"""Tests for file readers, file writers and connector options."""

import os
import time
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from signalbox import workspace
from signalbox.schemas import WIRE_KEYS
from signalbox.sources import tables
from signalbox.sources.files import Folder
from signalbox.sources.history_csv import (
    read_history,
    read_history_inferred,
    write_history,
)
from signalbox.sources.region_map import read_region_map
from signalbox.sources.snapshots import (
    read_snapshots,
    stream_feed_lines,
    stream_snapshots,
)
from signalbox.sources.tables import collect_small, read_table
from signalbox.sources.topics import FolderTopic
from signalbox.streaming.runner import Schedule
from tests.support import assert_rows_equal, collect_sorted_rows

HEADER = ",".join(WIRE_KEYS.values())


def test_history_round_trips_through_csv(spark, odd_data, tmp_path):
    history = read_table(spark, odd_data, "run_history")

    write_history(history.repartition(3), str(tmp_path / "csv"))

    expected = [
        tuple(None if value == "" else value for value in row)
        for row in collect_sorted_rows(history)
    ]
    assert_rows_equal(
        read_history(spark, str(tmp_path / "csv"), multiline=True), expected
    )
    assert_rows_equal(
        read_history_inferred(spark, str(tmp_path / "csv"), multiline=True), expected
    )


def test_history_rows_are_numbered_across_files_and_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "700")
    for name, train_ids in (("b.csv", range(101, 181)), ("a.csv", range(1, 101))):
        (tmp_path / name).write_text(
            "\n".join([HEADER, *(f"RL,{n},A,,1,B,,2,," for n in train_ids)])
        )

    history = read_history(spark, str(tmp_path))

    assert_rows_equal(
        history.select("row_id", "train_id"), [(n, str(n)) for n in range(1, 181)]
    )


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    reversed_header = ",".join(reversed(WIRE_KEYS.values()))
    (tmp_path / "a.csv").write_text(f"{reversed_header}\n,,2,,B,1,,A,7,RL\n")

    with pytest.raises(Exception, match="header does not conform"):
        read_history(spark, str(tmp_path)).collect()


def test_schema_inference_applies_only_lossless_casts(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\nRL,12,007,,1e2,B,,4,,\nRL,13,008,,3.7,B,,-1,,\n"
    )

    history = read_history_inferred(spark, str(tmp_path))

    typed_df = history.select("train_id", "dep_station", "dep_delay", "arr_delay")
    assert_rows_equal(typed_df, [(12, "007", "1e2", 4), (13, "008", "3.7", -1)])


def test_snapshots_preserve_poll_and_line_order_across_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "150")
    (tmp_path / "20240703T080000Z.csv").write_text(
        "".join(f"line {n}\r\n" for n in range(1, 61))
    )
    poll_dir = tmp_path / "poll=20240703T080200.5Z"
    poll_dir.mkdir()
    (poll_dir / "part-1").write_text("third")
    (poll_dir / "part-0").write_text("first\n\n")
    (tmp_path / "_unfinished.csv").write_text("hidden")
    (tmp_path / "unstamped.csv").write_text("alone")
    os.utime(tmp_path / "unstamped.csv", (86_400, 86_400))

    lines = read_snapshots(spark, str(tmp_path))

    second_poll_time = datetime(2024, 7, 3, 8, 2, 0, 500_000)
    assert_rows_equal(
        lines,
        [(n, datetime(2024, 7, 3, 8), f"line {n}") for n in range(1, 61)]
        + [
            (n, second_poll_time, line)
            for n, line in enumerate(["first", "", "third"], 1)
        ]
        + [(1, datetime(1970, 1, 2), "alone")],
    )


@pytest.mark.parametrize(
    "open_stream",
    [
        stream_snapshots,
        stream_feed_lines,
        lambda spark, path: FolderTopic(path).stream(spark),
        lambda spark, path: tables.stream_parquet(spark, path, "value string"),
    ],
    ids=["snapshots", "lines", "topic", "parquet"],
)
def test_new_file_with_old_mtime_is_not_skipped(spark, tmp_path, open_stream, request):
    landing_dir = tmp_path / "landing"
    batch_sizes = []
    landing_dir.mkdir()

    for name, age_seconds in (("fresh", 0), ("restored", 31 * 86_400)):
        if "parquet" in request.node.name:
            pq.write_table(pa.table({"value": [name]}), landing_dir / name)
        else:
            (landing_dir / name).write_text(name)
        os.utime(landing_dir / name, (time.time() - age_seconds,) * 2)
        writer = open_stream(spark, str(landing_dir)).writeStream
        writer = writer.foreachBatch(
            lambda df, _: batch_sizes.append(len(df.collect()))
        )
        Schedule(str(tmp_path / "checkpoint")).start(writer).awaitTermination()

    assert batch_sizes == [1, 1]


def test_folder_topic_orders_by_mtime_then_line_across_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "100")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    for name, start, mtime in (("b", 0, 1_700_000_000), ("a", 200, 1_700_000_001)):
        (tmp_path / name).write_text(
            "".join(f"{n}\n" for n in range(start, start + 200))
        )
        os.utime(tmp_path / name, (mtime, mtime))

    messages = collect_sorted_rows(FolderTopic(str(tmp_path)).read(spark))

    assert [int(payload) for *_, payload in messages] == list(range(400))
    assert len({offset for offset, *_ in messages}) == 400


def test_region_map_preserves_duplicate_keys_in_order(spark, tmp_path):
    (tmp_path / "map.json").write_text(
        '{"A": "North",\n "B\\u00c0": null,\n "A": "South"}'
    )
    (tmp_path / "cut.json").write_text('{"A": "North", "B')

    entries = read_region_map(spark, str(tmp_path / "map.json"))

    assert_rows_equal(entries, [(1, "A", "North"), (2, "BÀ", None), (3, "A", "South")])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_region_map(spark, str(tmp_path / "cut.json")).collect()


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    for part_index in range(6000):
        (tmp_path / f"part-{part_index}").touch()
    (tmp_path / "notes.txt").write_text("keep me")

    with pytest.raises(FileExistsError, match="notes.txt"):
        tables.overwrite_table(spark.range(3), str(tmp_path))

    assert (tmp_path / "notes.txt").exists()


def test_read_note_recovers_from_interrupted_writes(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("kept", "old")
    (tmp_path / "kept.draft").write_text("ne")
    (tmp_path / "first.draft").write_text("ne")
    (tmp_path / "swapped.draft").write_text("new\n")

    assert [folder.read_note(name) for name in ("kept", "first", "swapped")] == [
        "old",
        None,
        "new",
    ]


def test_collecting_too_many_rows_fails_rather_than_truncates(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_COLLECTED_ROWS", 3)

    assert len(collect_small(spark.range(3), "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_small(spark.range(4), "rows")


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (workspace.new_scratch_dir(spark, "job") for _ in range(2))

    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_configured_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
