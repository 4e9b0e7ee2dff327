"""Tests that streaming jobs match their SQL definitions across batching, restarts and replays."""

import os
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from signalbox.definitions import get_sql_definition
from signalbox.models.clustering import Clustering, Scaling, load_centres
from signalbox.models.store import ModelStore
from signalbox.operators.history import get_clustering_rows
from signalbox.sources.tables import BATCH_BYTES_SETTING, read_table, stream_table
from signalbox.streaming import alerts, archive, feed_state, monitors, scoring
from signalbox.streaming.runner import Schedule, StreamJob
from tests.odd_tables import make_run_message, read_rows, write_table
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    evaluate,
    collect_sorted_rows,
    select,
    started_together,
    copy_checkpoint_without_last_commit,
)


def newest_model(spark, data_dir):
    return ModelStore(spark, data_dir).load()


def saved_clustering(spark, data_dir):
    scaling = Scaling.fit(
        get_clustering_rows(read_table(spark, data_dir, "run_history"))
    )
    return Clustering(scaling, load_centres(spark, data_dir))


@dataclass(frozen=True)
class Case:
    query: Callable
    start: Callable
    needs: Callable | None = None
    table: str = "run_messages"


DAILY_FIRST_SEEN_CASE = Case(
    feed_state.stream_daily_first_seen,
    feed_state.start_daily_first_seen,
    table="feed_lines",
)
RUN_STATE_CASE = Case(
    feed_state.stream_run_state_upsert, feed_state.start_run_state, table="feed_lines"
)
SCORE_UPSERT_CASE = Case(
    scoring.stream_score_upsert, scoring.start_keyed_scoring, newest_model
)
STATE_EVICTION_CASES = [
    DAILY_FIRST_SEEN_CASE,
    Case(monitors.stream_delay_timeline, monitors.start_delay_timeline),
    Case(alerts.stream_station_alerts, alerts.start_station_alerts),
    Case(alerts.stream_repeat_late_alerts, alerts.start_repeat_late_alerts),
]
CASES = [
    *STATE_EVICTION_CASES,
    RUN_STATE_CASE,
    SCORE_UPSERT_CASE,
    Case(alerts.stream_disruption_sessions, alerts.start_disruption_episodes),
    Case(archive.archive_messages, archive.start_archive),
    Case(archive.message_dead_letters, archive.start_dead_letters),
    Case(monitors.stream_error_monitor, monitors.start_error_monitor, newest_model),
    Case(scoring.score_message_stream, scoring.start_scoring, newest_model),
    Case(scoring.stream_model_rollover, scoring.start_rollover_scoring, ModelStore),
    Case(
        scoring.stream_cluster_assignment,
        scoring.start_cluster_labelling,
        saved_clustering,
    ),
]


def name_of(case: Case) -> str:
    return case.query.__name__


def split_into_three_batches(data_dir: str, table: str) -> list[list[tuple]]:
    rows = sorted(read_rows(data_dir, table), key=lambda row: (row[1], row[0]))
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def run_batches_with_restarts(
    spark, start_job, batches, work_dir: Path, table="run_messages", job_args=()
) -> StreamJob:
    """Run a job once per batch, simulating a crash before the final commit in all but the last."""
    checkpoint = str(work_dir / "checkpoint")
    for batch_index, rows in enumerate(batches):
        write_table(work_dir, table, rows, part=str(batch_index))
        if batch_index:
            checkpoint = copy_checkpoint_without_last_commit(
                Path(checkpoint), work_dir / f"checkpoint-{batch_index}"
            )
        stream = stream_table(spark, str(work_dir), table)
        job = start_job(
            stream, *job_args, str(work_dir / "output"), Schedule(checkpoint)
        )
        job.wait()
    return job


def assert_matches_definition(job: StreamJob, case: Case, data_dir: str) -> None:
    expected = evaluate(get_sql_definition(case.query), data_dir)
    assert expected.num_rows
    assert_tables_equal(job.read().select(*expected.column_names), expected)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def finished(request, spark, odd_data, root):
    def run_case(case: Case) -> StreamJob:
        job_args = [case.needs(spark, odd_data)] if case.needs else []
        batches = split_into_three_batches(odd_data, case.table)
        return run_batches_with_restarts(
            spark, case.start, batches, root / name_of(case), case.table, job_args
        )

    with started_together(request, "case", run_case) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES, ids=name_of)
def test_output_matches_definition_after_restarts_and_replays(finished, odd_data, case):
    assert_matches_definition(finished[case].result(), case, odd_data)


@pytest.mark.parametrize("case", STATE_EVICTION_CASES, ids=name_of)
def test_expired_state_is_evicted_without_dropping_input_rows(finished, case):
    metrics_by_batch = [
        batch.stateOperators
        for batch in finished[case].result().queries[0].recentProgress
    ]

    metrics_by_operator = list(zip(*metrics_by_batch, strict=True))
    assert metrics_by_operator
    for operator_metrics in metrics_by_operator:
        assert sum(metrics.numRowsRemoved for metrics in operator_metrics) > 0
        assert (
            sum(metrics.numRowsDroppedByWatermark for metrics in operator_metrics) == 0
        )


@pytest.mark.parametrize("case", [DAILY_FIRST_SEEN_CASE], ids=name_of)
def test_lines_with_out_of_range_service_day_are_quarantined(
    spark, finished, odd_data, root, case
):
    finished[case].result()

    quarantine_dir = root / name_of(case) / "output" / "out_of_range"
    out_of_range_filter = "abs(service_day - polled_at::date) > 2"
    expected = select(
        f"SELECT line_id FROM valid_feed WHERE {out_of_range_filter}", odd_data
    )
    assert expected.num_rows
    assert_tables_equal(
        spark.read.parquet(str(quarantine_dir)).select("line_id"), expected
    )


def test_out_of_order_snapshot_does_not_emit_duplicate_run(spark, tmp_path):
    line_template = "RL,1,A,20/11/2024 08:00:00,0,B,20/11/2024 09:00:00,{},,"
    later_row = (2, datetime(2024, 11, 20, 12, tzinfo=UTC), line_template.format(7))
    earlier_row = (1, datetime(2024, 11, 20, 11, tzinfo=UTC), line_template.format(3))

    job = run_batches_with_restarts(
        spark,
        DAILY_FIRST_SEEN_CASE.start,
        [[later_row], [], [earlier_row]],
        tmp_path,
        "feed_lines",
    )

    assert_rows_equal(job.read().select("line_id", "arr_delay"), [(2, "7")])


def test_run_state_is_independent_of_batch_order(spark, odd_data, tmp_path):
    reversed_batches = split_into_three_batches(odd_data, "feed_lines")[::-1]

    job = run_batches_with_restarts(
        spark, RUN_STATE_CASE.start, reversed_batches, tmp_path, "feed_lines"
    )

    assert_matches_definition(job, RUN_STATE_CASE, odd_data)


@pytest.mark.parametrize(
    "backlog", [*STATE_EVICTION_CASES[2:], RUN_STATE_CASE], ids=name_of
)
def test_backlog_is_processed_in_multiple_batches(
    spark, odd_data, tmp_path, setting, backlog
):
    setting(BATCH_BYTES_SETTING, "1")
    for batch_index, rows in enumerate(
        split_into_three_batches(odd_data, backlog.table)
    ):
        write_table(tmp_path, backlog.table, rows, part=str(batch_index))
        os.utime(
            tmp_path / f"{backlog.table}.parquet" / f"{batch_index}.parquet",
            (batch_index + 1,) * 2,
        )
    stream = stream_table(spark, str(tmp_path), backlog.table)

    job = backlog.start(
        stream, str(tmp_path / "output"), Schedule(str(tmp_path / "checkpoint"))
    )
    job.wait()

    progress = job.queries[0].recentProgress
    assert sum(batch.numInputRows > 0 for batch in progress) == 3
    assert all(
        "rocksdbGetCount" in state.customMetrics for state in progress[0].stateOperators
    )
    assert_matches_definition(job, backlog, odd_data)


def test_replay_without_checkpoint_leaves_keyed_index_unchanged(
    spark, odd_data, tmp_path
):
    model = newest_model(spark, odd_data)
    index_dir = str(tmp_path / "index")
    write_table(
        tmp_path, "run_messages", split_into_three_batches(odd_data, "run_messages")[0]
    )

    for attempt, source_dir in enumerate((odd_data, str(tmp_path))):
        messages = stream_table(spark, source_dir, "run_messages")
        job = SCORE_UPSERT_CASE.start(
            messages,
            model,
            index_dir,
            Schedule(str(tmp_path / f"checkpoint-{attempt}")),
        )
        job.wait()

    assert_matches_definition(job, SCORE_UPSERT_CASE, odd_data)


NOON = datetime(2024, 11, 20, 12, tzinfo=UTC)


def make_departure_message(
    offset: int, train_id: str, minutes_after_noon: int, delay: int
) -> tuple:
    dep_time = NOON + timedelta(minutes=minutes_after_noon)
    return make_run_message(
        offset, NOON, dep_time, train_id=train_id, dep_delay=str(delay)
    )


def test_late_arriving_message_merges_episodes_across_midnight(spark, tmp_path):
    initial_batch = [
        make_departure_message(1, "1", 660, 20),
        make_departure_message(2, "2", 780, 30),
        make_departure_message(3, "3", 841, 16),
    ]
    late_batch = [make_departure_message(4, "4", 720, 99)]

    job = run_batches_with_restarts(
        spark, alerts.start_disruption_episodes, [initial_batch, late_batch], tmp_path
    )

    episodes = job.read().select("first_dep", "messages", "max_dep_delay")
    merged_episode = (datetime(2024, 11, 20, 23), 3, 99)
    separate_episode = (datetime(2024, 11, 21, 2, 1), 1, 16)
    assert_rows_equal(episodes, [merged_episode, separate_episode])


def test_alert_is_retracted_after_on_time_departures(spark, tmp_path):
    delayed_batch = [
        make_departure_message(1, "1", 0, 6),
        make_departure_message(2, "2", 0, 5),
    ]
    follow_up_batch = [
        make_departure_message(3, "3", 60, 0),
        make_departure_message(4, "1", 0, 30),
    ]

    job = run_batches_with_restarts(
        spark, alerts.start_station_alerts, [delayed_batch, follow_up_batch], tmp_path
    )

    active_alerts = job.read().select("window_start", "trains", "late_trains")
    assert_rows_equal(active_alerts, [(datetime(2024, 11, 20, 10), 2, 1)])


def test_newly_published_model_is_loaded_without_restart(spark, odd_data, tmp_path):
    constant_model = replace(newest_model(spark, odd_data), weights=(0.0,) * 5)
    store = ModelStore(spark, str(tmp_path / "models"))
    store.publish_missing({NOON: replace(constant_model, model_id=1, intercept=10.0)})
    write_table(
        tmp_path, "run_messages", [make_run_message(1, NOON, NOON)], part="first"
    )
    rollover_time = NOON + timedelta(hours=1)

    job = scoring.start_rollover_scoring(
        stream_table(spark, str(tmp_path), "run_messages"),
        store,
        str(tmp_path / "index"),
        Schedule(str(tmp_path / "checkpoint"), every="100 milliseconds"),
    )
    try:
        job.queries[0].processAllAvailable()
        store.publish_missing(
            {rollover_time: replace(constant_model, model_id=2, intercept=20.0)}
        )
        write_table(
            tmp_path,
            "run_messages",
            [make_run_message(2, rollover_time, NOON)],
            part="second",
        )
        for _ in range(2):
            job.queries[0].processAllAvailable()
    finally:
        job.stop()

    scored_df = job.read().select("msg_offset", "model_id", "prediction")
    assert collect_sorted_rows(scored_df) == [(1, 1, 10.0), (2, 2, 20.0)]
