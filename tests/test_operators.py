"""Tests for the shared operators, compared with brute-force implementations."""

import itertools
import math
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from signalbox.operators import lookup, quantiles, temporal
from signalbox.operators.dedupe import first_seen, last_seen, new_runs
from signalbox.operators.graph import connected_components, find_roots
from signalbox.operators.lookup import Lookup, salted_join
from signalbox.operators.quantiles import exact_quantiles
from signalbox.operators.ranking import preview
from signalbox.operators.running import max_before, sum_before
from signalbox.operators.spelling import fuzzy_join, build_one_edit_edges
from signalbox.operators.temporal import as_of_join, count_pairs_in_window
from signalbox.sources.tables import create_small_table
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def chance():
    return random.Random(11)


def instant(seconds: float) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(seconds=seconds)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_connected_components(edges) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_first_seen_and_last_seen_preserve_entire_rows(spark, partitions):
    rows = [
        ("a", 2, 1, "late"),
        ("a", 1, 9, None),
        ("a", 2, 5, None),
        ("", 1, 3, "only"),
    ]
    df = create_small_table(spark, rows, "key string, poll int, line int, note string")
    df = df.repartition(partitions)

    assert_rows_equal(first_seen(df, ["key"], ["poll", "line"]), [rows[1], rows[3]])
    assert_rows_equal(last_seen(df, ["key"], ["poll", "line"]), [rows[2], rows[3]])
    counts_df = last_seen(df, ["key"], ["line"], copies=F.count("*"))
    assert_rows_equal(counts_df, [(*rows[1], 3), (*rows[3], 1)])
    assert_rows_equal(new_runs(df, df.where("key = 'a'"), ["key"]), [rows[3]])
    assert_rows_equal(preview(df, 2, ["line"]), [rows[0], rows[3]])


@pytest.mark.parametrize("wide", [False, True])
def test_last_seen_handles_nulls_and_ties_with_or_without_wide_mode(spark, wide):
    rows_with_nulls = [
        ("a", "old", 1, 1),
        ("a", None, 2, None),
        ("a", "no id", None, 3),
    ]
    tied_rows = [(None, "z", 5, 4), (None, "y", 5, None)]
    rows = [*rows_with_nulls, *tied_rows, ("", "no id", None, 6)]
    df = create_small_table(
        spark, rows, "key string, note string, id int, delay int"
    ).coalesce(1)

    latest_df = last_seen(df, ["key"], ["id"], wide, copies=F.count("*"))

    assert latest_df.dtypes == [*df.dtypes, ("copies", "bigint")]
    assert_rows_equal(
        latest_df,
        [(*rows_with_nulls[1], 3), (*tied_rows[1], 2), ("", None, None, None, 1)],
    )
    assert last_seen(df.limit(0), ["key"], ["id"], wide).isEmpty()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_join_matches_broadcast_join(spark, setting, how):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    key_expr = "nullif(if(id % 3 = 0, 0, id % 11), 5) AS key"
    df = spark.range(0, 300, 1, 6).selectExpr("id", key_expr)
    small_lookup = Lookup.measure(
        spark.range(8).selectExpr("id AS key", "repeat('x', id) AS name")
    )
    large_lookup = Lookup(small_lookup.table, lookup.BROADCAST_LIMIT_BYTES + 1)

    assert small_lookup.is_small and not large_lookup.is_small
    assert_rows_equal(
        large_lookup.join(df, ["key"], how),
        collect_sorted_rows(small_lookup.join(df, ["key"], how)),
    )


def test_large_lookup_distributes_skewed_key(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 3200, 1, 32).selectExpr("0L AS key")
    large_lookup = Lookup(spark.range(3).toDF("key"), lookup.BROADCAST_LIMIT_BYTES + 1)

    partition_sizes_df = (
        large_lookup.join(skewed_df, ["key"]).groupBy(F.spark_partition_id()).count()
    )

    assert max(size for _, size in collect_sorted_rows(partition_sizes_df)) < 3200 / 3


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(3200).selectExpr(
        "nullif(if(id < 3000, 0, id), 3001) AS key", "id"
    )
    lookup_df = spark.range(3100).selectExpr("id AS key", "-id AS value")

    joined_df = salted_join(skewed_df, lookup_df, ["key"])

    assert_rows_equal(
        joined_df, collect_sorted_rows(skewed_df.join(lookup_df, "key", "left"))
    )
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(size for _, size in collect_sorted_rows(partition_sizes_df)) < 3200 / 3


def test_running_aggregates_carry_across_blocks(spark, chance):
    positions = [(key, at) for key in "ab" for at in chance.sample(range(900), 150)]
    rows = [(*position, chance.randint(-9, 9)) for position in positions]
    df = create_small_table(spark, rows, "key string, at int, value bigint")
    df = df.selectExpr("*", "at div 100 AS coarse", "at div 10 AS fine")
    levels = ["coarse", "fine", "at"]
    preceding = {
        (key, at): [v for k, a, v in rows if k == key and a < at] for key, at, _ in rows
    }

    sums_df = sum_before(df, ["key"], levels, "value", "found").select(
        "key", "at", "found"
    )
    maxima_df = max_before(df, ["key"], levels, "value", "found").select(
        "key", "at", "found"
    )

    assert_rows_equal(
        sums_df, [(*position, sum(values)) for position, values in preceding.items()]
    )
    assert_rows_equal(
        maxima_df,
        [
            (*position, max(values, default=None))
            for position, values in preceding.items()
        ],
    )


@pytest.mark.parametrize("crowded_band", [5, 1000])
def test_quantiles_are_exact(spark, chance, monkeypatch, crowded_band):
    monkeypatch.setattr(quantiles, "CROWDED_BAND", crowded_band)
    groups = {
        "one": [4.0],
        "ties": [0.0] * 10 + [1.0] * 10,
        "wide": [
            chance.choice([-1, 1]) * 10 ** chance.uniform(-300, 300) for _ in range(200)
        ],
        "narrow": [1000 + chance.random() * 1e-6 for _ in range(200)],
        "extremes": [-1.7e308, -5e-324, 0.0, 5e-324, 1.7e308],
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    df = create_small_table(
        spark, [*rows, ("unmeasured", None)], "key string, value double"
    )
    percentiles = {
        f"p{percentile}": percentile for percentile in (1, 5, 30, 50, 70, 95, 100)
    }

    actual = collect_sorted_rows(exact_quantiles(df, ["key"], "value", percentiles))

    assert actual == [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in sorted(groups.items())
    ]


def test_find_roots_handles_long_chains_and_high_fan_out(spark):
    chain_edges = [(node, node - 1) for node in range(1, 70)]
    star_edges = [(node, 500) for node in range(501, 540)]

    roots_df = find_roots(
        create_small_table(
            spark, chain_edges + star_edges, "node bigint, parent bigint"
        )
    )

    assert_rows_equal(
        roots_df,
        [(*edge, 0, edge[0]) for edge in chain_edges]
        + [(*edge, 500, 1) for edge in star_edges],
    )


def test_connected_components_handles_long_chains(spark, chance):
    path = chance.sample(range(200), 200)
    edges = list(itertools.pairwise(path)) + [(7, 7)]
    edges += [
        (chance.randrange(300, 400), chance.randrange(300, 400)) for _ in range(70)
    ]

    components_df = connected_components(
        create_small_table(spark, edges, "a int, b int")
    )

    assert_rows_equal(components_df, find_connected_components(edges))


def test_one_edit_edges_give_same_components_as_all_pairs(spark, chance):
    words = {"".join(chance.choices("ABC", k=chance.randint(3, 7))) for _ in range(150)}
    pairs = [
        pair for pair in itertools.combinations(words, 2) if edit_distance(*pair) == 1
    ]

    edges = collect_sorted_rows(
        build_one_edit_edges(create_small_table(spark, zip(words), "word string"))
    )

    assert all(edit_distance(*edge) == 1 for edge in edges)
    assert sorted(find_connected_components(edges)) == sorted(
        find_connected_components(pairs)
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_join_finds_all_matches_within_max_edits(spark, chance, max_edits):
    words, known_words = (
        {"".join(chance.choices("ABC", k=chance.randrange(9))) for _ in range(120)}
        for _ in range(2)
    )

    matches_df = fuzzy_join(
        create_small_table(spark, zip(words), "word string"),
        create_small_table(spark, zip(known_words), "known string"),
        max_edits,
    )

    distances = [
        (*pair, edit_distance(*pair)) for pair in itertools.product(words, known_words)
    ]
    assert_rows_equal(
        matches_df.distinct(), [match for match in distances if match[2] <= max_edits]
    )


@pytest.mark.parametrize("crowded_block", [3, 14, 1000])
def test_as_of_join_selects_latest_available_record_within_tolerance(
    spark, chance, monkeypatch, crowded_block
):
    monkeypatch.setattr(temporal, "CROWDED_BLOCK", crowded_block)
    right_rows = []
    for row_id in range(90):
        created_at = chance.randrange(-100, 100)
        right_rows.append(
            (
                chance.choice("ab"),
                created_at,
                created_at + chance.choice([0, 1, 4, 10, 11]),
                row_id,
            )
        )
    left_rows = [(key, ts) for key in "abc" for ts in range(-105, 115)]
    right_df = create_small_table(
        spark,
        [
            (key, instant(created_at), instant(valid_from), row_id)
            for key, created_at, valid_from, row_id in right_rows
        ],
        "key string, made_at timestamp, opens_at timestamp, number int",
    ).selectExpr("key", "opens_at", "struct(made_at, number) AS offer")
    left_df = create_small_table(
        spark,
        [(key, ts, instant(ts)) for key, ts in left_rows],
        "key string, second int, at timestamp",
    )

    joined_df = as_of_join(left_df, right_df, ["key"], "at", timedelta(seconds=10))

    def find_latest_match(key, ts):
        candidates = [row[1:] for row in right_rows if row[0] == key]
        available = [
            (created_at, row_id)
            for created_at, valid_from, row_id in candidates
            if valid_from <= ts <= created_at + 10
        ]
        return max(available, default=(None, None))[1]

    expected = [(*row, find_latest_match(*row)) for row in left_rows]
    assert_rows_equal(joined_df.select("key", "second", "offer.number"), expected)


def test_pair_counts_match_brute_force(spark, chance):
    def generate_events():
        return [
            (
                chance.choice("aab"),
                chance.randrange(-80, 80) / 2,
                float(chance.randrange(6)),
            )
            for _ in range(400)
        ]

    def make_events_df(rows):
        timestamped_rows = [(key, instant(ts), level) for key, ts, level in rows]
        return create_small_table(
            spark, timestamped_rows, "key string, at timestamp, level double"
        )

    windows = [*generate_events(), ("alone", 0, 0.0)]
    points = [*generate_events(), ("alone", -0.5, 0.0)]

    counts_df = count_pairs_in_window(
        make_events_df(windows), make_events_df(points), ["key"], timedelta(seconds=25)
    )

    expected = defaultdict(list)
    for (key, start, level), (point_key, point_ts, point_level) in itertools.product(
        windows, points
    ):
        if key == point_key and start <= point_ts <= start + 25:
            expected[key].append(point_level < level)
    assert_rows_equal(
        counts_df, [(key, len(pairs), sum(pairs)) for key, pairs in expected.items()]
    )


def test_pair_counts_handle_boundaries_nulls_and_duplicates(spark):
    def count_pairs(windows, points):
        schema = "key string, at timestamp, level double"
        dfs = (create_small_table(spark, rows, schema) for rows in (windows, points))
        return count_pairs_in_window(*dfs, ["key"], timedelta(seconds=25))

    boundary_rows = [
        ("borders", instant(25 * block), -1.0 * block) for block in range(-10, 10)
    ]
    windows = [(None, instant(0), 1.0)] * 2 + [
        ("", instant(0), None),
        ("untimed", None, 1.0),
    ]
    points = [
        (key, instant(9), level)
        for key in (None, "", "untimed")
        for level in (None, 1.0)
    ]

    counts_df = count_pairs(boundary_rows + windows, boundary_rows + points * 3)

    assert_rows_equal(counts_df, [("borders", 39, 19), (None, 12, 6), ("", 6, 0)])
    assert (
        count_pairs(boundary_rows, []).isEmpty()
        and count_pairs([], boundary_rows).isEmpty()
    )


def test_pair_counts_match_for_relative_and_absolute_levels(spark):
    seconds = [-51, -50, -25, -1, 0, 24, 25, 49, 50, 10**10, 10**10 + 1]
    offsets = [None, -0.0, 0.0, 1.0, 1e6, -25e6, 1e30, float("inf"), float("nan")]
    timestamps = [None, *map(instant, seconds)]
    rows = [
        (key, ts, offset)
        for key in (None, "", "a")
        for ts in timestamps
        for offset in offsets
    ]
    relative_df = create_small_table(
        spark, rows * 2, "key string, at timestamp, level double"
    )
    absolute_df = relative_df.withColumn("level", F.expr("unix_micros(at) + level"))
    window_size = timedelta(seconds=25)

    counts_df = count_pairs_in_window(
        relative_df, relative_df, ["key"], window_size, relative=True
    )

    expected = collect_sorted_rows(
        count_pairs_in_window(absolute_df, absolute_df, ["key"], window_size)
    )
    assert len(expected) == 3
    assert_rows_equal(counts_df, expected)
    assert count_pairs_in_window(
        relative_df, relative_df.limit(0), ["key"], window_size, relative=True
    ).isEmpty()
