"""Tests that audits detect injected anomalies without false positives."""

import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta

from signalbox.models.dictionaries import LABEL_SCHEMA, Dictionaries
from signalbox.models.linear import DelayModel
from signalbox.operators.messages import get_scorable_runs
from signalbox.plans import feed_audit, timetable, topic_audit
from signalbox.schemas import TABLE_SCHEMAS
from signalbox.sources.tables import create_small_table
from tests.odd_tables import make_run_message
from tests.support import assert_rows_equal

NOON = datetime(2024, 11, 20, 12, tzinfo=UTC)
HOUR = timedelta(hours=1)


def day(offset: int) -> date:
    return date(2024, 7, 1) + timedelta(offset)


def make_departure_history(spark, departures):
    """Build a run history from ``(train ID, day offset, departure time)`` tuples, oldest first."""
    rows = [
        (
            row_id,
            "RL",
            train,
            "A",
            f"{day(offset):%d/%m/%Y} {dep_time}:00",
            "0",
            "B",
            None,
            "0",
            "",
            "",
        )
        for row_id, (train, offset, dep_time) in enumerate(departures)
    ]
    return create_small_table(spark, rows, TABLE_SCHEMAS["run_history"])


def test_detects_persistent_schedule_changes_and_ignores_reused_ids(spark):
    rescheduled = [("1", n, "08:00" if n < 10 else "08:12") for n in range(20)]
    past_midnight = [("2", n, "23:55" if n < 5 else "00:05") for n in range(20)]
    reused = [("3", n, "09:00") for n in range(20)] + [
        ("3", 7, "17:30"),
        ("3", 8, "05:00"),
    ]
    corrected = [("4", n, "06:00") for n in range(5, 15)] + [
        ("4", n, "10:00") for n in range(20)
    ]

    changes_df = timetable.find_schedule_changes(
        make_departure_history(spark, rescheduled + past_midnight + reused + corrected)
    )

    assert_rows_equal(
        changes_df,
        [("1", day(10), "08:00", "08:12", 12), ("2", day(5), "23:55", "00:05", 10)],
    )


def test_reports_missing_previous_day_and_repeatedly_missing_weekday(spark):
    missing_days, today = (22, 29, 39), 40
    runs = [
        (train, n, "08:00")
        for train in "12"
        for n in range(today + 1)
        if n not in missing_days
    ]
    history_df = make_departure_history(
        spark, [*runs, ("special", 3, "09:00"), ("typo", 90_000, "09:00")]
    )

    gaps_df = timetable.find_weekly_pattern_gaps(history_df)

    expected = {
        n: (2, 2, 1.0) if n in missing_days else (2, 0, 0.0)
        for n in range(14, today + 1)
    }
    assert_rows_equal(gaps_df, [(day(n), *counts) for n, counts in expected.items()])
    stalled_gaps_df = timetable.find_weekly_pattern_gaps(
        history_df, until=day(today + 2)
    )
    assert stalled_gaps_df.where("missing > 0").count() == len(missing_days) + 2


def test_gaps_match_brute_force_across_service_pauses_and_unix_epoch(spark):
    rng = random.Random(7)
    epoch_offset = (date(1970, 1, 1) - day(0)).days
    runs = {
        (str(train), epoch_offset + n)
        for train in range(60)
        for n in range(-90, 90)
        if not -train <= n < train and rng.random() < (0.05, 0.4, 1)[train % 3]
    }
    runs_without_id = [
        (train, epoch_offset + n) for train in (None, "") for n in range(30)
    ]
    rows = [
        (*run, "08:00") for run in sorted(runs) + sorted(runs)[::3] + runs_without_id
    ]

    gaps_df = timetable.find_weekly_pattern_gaps(
        make_departure_history(spark, rows), until=day(0)
    )

    weeks = range(1, timetable.PATTERN_WEEKS + 1)
    prior_run_counts = Counter(
        (train, n + 7 * week) for train, n in runs for week in weeks
    )
    expected_runs = {
        run
        for run, count in prior_run_counts.items()
        if count >= timetable.MIN_PATTERN_RUNS
    }
    expected = Counter(n for _, n in expected_runs)
    missing = Counter(n for _, n in expected_runs - runs)
    assert_rows_equal(
        gaps_df,
        [
            (day(n), count, missing[n], missing[n] / count)
            for n, count in expected.items()
        ],
    )


def test_key_collision_requires_distinct_departure_times_on_same_day(spark):
    rows = [
        ("1", 0, "08:00"),
        ("1", 0, "17:30"),
        ("1", 1, "09:00"),
        *[("2", 0, "08:00")] * 2,
    ]

    collisions_df = timetable.find_run_key_collisions(
        make_departure_history(spark, rows)
    )

    assert_rows_equal(collisions_df, [("1", day(0), 2, "08:00", "17:30")])


def test_delay_converges_at_last_revision(spark):
    line_template = "RL,1,A,20/11/2024 12:00:00,0,B,20/11/2024 13:00:00,{},,"
    lines = [
        (n, NOON + (n - 1) * HOUR, line_template.format(delay))
        for n, delay in enumerate(["", 4, 10, 10])
    ]

    curve_df = feed_audit.delay_convergence_curve(
        create_small_table(spark, lines, TABLE_SCHEMAS["feed_lines"])
    )

    expected = [(-1, 0.0, None), (0, 0.0, 6.0), (1, 1.0, 0.0), (2, 1.0, 0.0)]
    assert_rows_equal(
        curve_df.select("hours_after", "settled_share", "mean_revision"), expected
    )


def test_counts_revised_and_duplicate_messages_after_restart(spark):
    messages = [
        (0, "1", "0"),
        (0, "2", "0"),
        (1, "1", "0"),
        (1, "2", "7"),
        (1, "3", "0"),
    ]
    rows = [
        make_run_message(n, NOON + hours * HOUR, NOON, train_id=train, arr_delay=delay)
        for n, (hours, train, delay) in enumerate(messages)
    ]

    resends_df = topic_audit.hourly_resends(
        create_small_table(spark, rows, TABLE_SCHEMAS["run_messages"])
    )

    assert_rows_equal(resends_df.drop("hour_start"), [(2, 2, 0, 0), (3, 1, 1, 1)])


def test_unseen_station_increases_rmse(spark):
    labels = [("category", "RL", 0), ("dep_station", "A", 0), ("arr_station", "B", 0)]
    dictionaries = Dictionaries.of(create_small_table(spark, labels, LABEL_SCHEMA))
    model = DelayModel(0.0, (0.0, 1.0, 6.0, 0.0, 0.0), dictionaries)
    rows = [
        make_run_message(1, NOON, NOON),
        make_run_message(2, NOON, NOON, dep_station="NEW"),
    ]

    runs_df = get_scorable_runs(
        create_small_table(spark, rows, TABLE_SCHEMAS["run_messages"])
    )

    errors_df = topic_audit.error_by_unseen_label_count(runs_df, model)
    assert_rows_equal(errors_df.select("unseen_count", "rmse"), [(0, 0.0), (1, 6.0)])
