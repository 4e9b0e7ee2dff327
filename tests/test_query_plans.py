"""Tests for the physical plan properties that determine whether a job scales."""

import re
from datetime import date

import pytest

from signalbox.models.store import ModelStore
from signalbox.operators.feed import valid_lines
from signalbox.plans import (
    clusters,
    dashboard,
    history_tables,
    ingest,
    network,
    punctuality,
    search,
    stations,
    timetable,
)
from signalbox.sources import day_table
from signalbox.sources.tables import arrange_for_folders, read_table, overwrite_table
from signalbox.streaming.ingest import filter_unpublished
from signalbox.streaming.scoring import score_messages


@pytest.fixture
def plan_of(capsys, setting):
    """Return a function that captures a physical plan with automatic broadcast joins disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "5000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def merge_plans(spark, small_data, plan_of, monkeypatch):
    """Capture the physical plans for seeding and then upserting the run records."""
    plans = []

    def arrange_and_capture_plan(*args):
        arranged_df = arrange_for_folders(*args)
        plans.append(plan_of(arranged_df))
        return arranged_df

    monkeypatch.setattr(day_table, "arrange_for_folders", arrange_and_capture_plan)
    history_tables.merge_feed_into_history(spark, small_data)
    return plans


def test_scoring_avoids_shuffles_and_python_udfs(spark, small_data, plan_of):
    messages = read_table(spark, small_data, "run_messages")

    plan = plan_of(score_messages(messages, ModelStore(spark, small_data).load()))

    assert plan.count("BroadcastHashJoin") == 3
    assert not re.search("hashpartitioning|Python", plan)
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_feed_parsing_splits_once_and_allows_predicate_pushdown(
    spark, small_data, plan_of
):
    valid_df = valid_lines(read_table(spark, small_data, "feed_lines"))

    plan = plan_of(valid_df.where("line_id > 5 AND train_id != ''"))

    assert plan.count("split(") == 1
    assert re.search(r"PushedFilters: \[.*GreaterThan\(line_id,5\)", plan)


def test_region_broadcast_join_runs_after_deduplication(spark, small_data, plan_of):
    plan = plan_of(ingest.region_delay_first_seen(spark, small_data))

    assert plan.index("BroadcastHashJoin") < plan.index("partial_min_by")


def test_searches_share_one_pruned_scan(spark, small_data, plan_of):
    plan = plan_of(search.search_runs(spark, small_data))

    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert re.search(r"PushedFilters: \[.*EqualTo\(train_id,80003\)", plan)


def test_reports_prune_unused_columns(spark, small_data, plan_of):
    streaks_plan = plan_of(punctuality.late_streaks(spark, small_data))
    histogram_plan = plan_of(dashboard.delay_histogram(spark, small_data))

    assert (
        "struct<row_id:bigint,train_id:string,dep_time:string,arr_delay:string>"
        in streaks_plan
    )
    assert (
        "struct<category:string,arr_delay:double,prediction:double>" in histogram_plan
    )


@pytest.mark.parametrize(
    "query", [search.latest_runs_per_station, search.worst_trains_per_region]
)
def test_top_n_queries_apply_limit_before_shuffle(spark, small_data, plan_of, query):
    assert re.search("WindowGroupLimit.*Partial", plan_of(query(spark, small_data)))


def test_merge_rebalances_without_range_partition_sampling(merge_plans):
    assert len(merge_plans) == 2
    for plan in merge_plans:
        assert "rangepartitioning" not in plan and "REBALANCE_PARTITIONS_BY_COL" in plan


def test_seeding_deduplicates_map_side_and_shuffles_one_id_per_run(merge_plans):
    seed_plan, _ = merge_plans

    assert seed_plan[seed_plan.rindex("Exchange") :].count("partial_max_by") == 1


def test_connections_are_counted_without_joins(spark, small_data, plan_of):
    assert "Join" not in plan_of(network.missed_connections(spark, small_data))


def test_events_are_aggregated_before_shuffle_and_expanded_after(
    spark, small_data, plan_of
):
    plan = plan_of(network.missed_connections(spark, small_data))

    after_stack, before_stack = plan.split("Generate stack")
    assert "Exchange" not in after_stack[after_stack.index("Window") :]
    assert before_stack.index("REPARTITION_BY_NUM") < before_stack.index(
        "partial_count"
    )


def test_events_are_shuffled_with_offsets_instead_of_full_timestamps(
    spark, small_data, plan_of
):
    plan = plan_of(network.missed_connections(spark, small_data))

    after_shuffle, before_shuffle = plan.split("REPARTITION_BY_NUM")
    assert (
        re.search(r"\+ level#\d+\) AS level", after_shuffle)
        and "+ rint(" not in before_shuffle
    )
    assert re.search(r"at#\d+L - \(stretch#", before_shuffle)


def test_connections_deduplicate_whole_runs_and_keep_ids(
    spark, small_data, plan_of, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        network, "scratch_table", lambda df: captured_dfs.append(df) or df
    )

    network.missed_connections(spark, small_data)

    (runs,) = captured_dfs
    assert plan_of(runs).count("partial_max_by") == 2
    assert {"doc_id", "train_id"} <= set(runs.columns)


def test_expected_runs_are_counted_without_grouping_by_train(
    spark, small_data, plan_of, monkeypatch
):
    monkeypatch.setattr(timetable, "materialise", lambda df: df)
    history = read_table(spark, small_data, "run_history")

    plan = plan_of(
        timetable.find_weekly_pattern_gaps(history, until=date(2024, 11, 10))
    )

    after_explode = plan[: plan.rindex("Generate explode")]
    assert not re.search(r"(keys=\[|hashpartitioning\()train_id", after_explode)
    assert "HashAggregate(keys=[service_day" in after_explode


@pytest.mark.parametrize("query", [network.knock_on_delays, stations.unmapped_stations])
def test_matching_uses_only_equi_joins(spark, small_data, plan_of, query):
    assert not re.search("NestedLoop|Cartesian", plan_of(query(spark, small_data)))


def test_tables_are_read_without_a_shuffle(spark, medium_data, plan_of):
    for name in ("feed_lines", "run_history", "run_messages"):
        assert "Exchange" not in plan_of(read_table(spark, medium_data, name))


@pytest.mark.parametrize(
    ("table", "job", "passes"),
    [
        ("indexed_runs", lambda df, _: dashboard.route_scorecards(df), 1),
        ("run_history", lambda df, _: clusters.sweep_cluster_counts(df, [2, 3]), 1),
        ("run_history", clusters.cluster_history, 1),
        (
            "run_history",
            lambda df, path: history_tables.store_history(df, path).read(),
            1,
        ),
        # The second pass reads only the ids, to check that no line was lost.
        ("feed_lines", lambda df, path: ingest.validate_feed(df, path)[1], 2),
    ],
)
def test_expensive_jobs_avoid_redundant_scans(
    spark, small_data, tmp_path, table, job, passes
):
    input_df = read_table(spark, small_data, table)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    job(input_df.mapInArrow(count_rows, input_df.schema), str(tmp_path)).collect()

    assert rows_scanned.value == passes * input_df.count()


def test_poll_does_not_shuffle_published_keys(spark, plan_of, tmp_path):
    keys = spark.range(100).selectExpr(
        "string(id) AS train_id", "DATE '2024-07-03' AS service_day"
    )
    published_keys = overwrite_table(keys, str(tmp_path))

    plan = plan_of(
        filter_unpublished(keys, published_keys, ["train_id", "service_day"])
    )

    between_join_and_scan = plan[
        plan.index("BroadcastHashJoin") : plan.index("FileScan")
    ]
    assert "Exchange" not in between_join_and_scan
    assert re.search(r"PushedFilters: \[.*EqualTo\(service_day", plan)
