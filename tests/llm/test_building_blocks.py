import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from signalbox.llm import packs, tables
from signalbox.llm.arrays import (
    VectorizedHashTable,
    Ragged,
    argsort_hashes,
    merge_intervals,
    mix64,
)
from signalbox.llm.components import connected_components
from signalbox.llm.tasks import slice_by_text_bytes, iter_key_groups
from signalbox.llm.words import Words
from signalbox.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    find_connected_components,
    split_words,
)

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def test_words_are_split_on_ascii_whitespace_and_hashed_by_bytes():
    texts = [
        *EDGE_CASE_TEXTS,
        *("x" * n + suffix for n in range(70) for suffix in ("", "\x00", "y")),
    ]

    words = Words.split(Ragged.of_binary(pa.array(["unseen", *texts])[1:]))

    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.spelled().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_hash_table_lookups_stay_correct_after_resizing():
    keys = np.unique(np.random.default_rng(0).integers(-(2**63), 2**63, 30_000))
    keys = np.concatenate([keys, [-1, 0]])
    table = VectorizedHashTable()

    for start in range(0, len(keys), 7000):
        assert (table.get(keys[start:]) == -1).all()
        table.add(
            keys[start : start + 7000], np.arange(len(keys))[start : start + 7000]
        )

    assert table.get(keys).tolist() == list(range(len(keys)))


@hypothesis_settings
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_argsort_hashes_matches_stable_argsort(values):
    hashes = np.array(values, np.uint64)

    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6), st.integers(-1, 1))))
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    starts, lengths, keys = np.array(intervals, np.int64).reshape(-1, 3).T

    merged = list(zip(*merge_intervals(starts, starts + lengths, keys), strict=True))

    points = {
        (key, start + offset)
        for start, length, key in intervals
        for offset in range(length)
    }
    assert [
        (key, point) for start, end, key in merged for point in range(start, end)
    ] == sorted(points)
    assert not any((key, end) in points for _, end, key in merged)


def test_batches_are_rechunked_by_size_and_by_key():
    table = pa.table(
        {"key": [1, 1, 1, 2, 3, 3], "text": ["a" * 500, "", None, "b" * 5000, "c", "d"]}
    )
    batches = table.to_batches(max_chunksize=2)

    assert [len(group) for group in iter_key_groups(batches, "key")] == [3, 1, 2]
    assert [len(chunk) for chunk in slice_by_text_bytes(batches, 1000)] == [4, 2]


def test_records_are_grouped_by_key_across_multiple_shuffles(spark, monkeypatch):
    monkeypatch.setattr(packs, "BUCKET_RECORDS", 20)
    monkeypatch.setattr(packs, "FAN_OUT_BITS", 3)
    record_dtype = np.dtype([("key", "<u8"), ("value", "<i8")])

    def emit_records(batches):
        for batch in batches:
            values = batch["id"].to_numpy() % 700
            yield packs.build_sorted_records(
                record_dtype, mix64(values.view(np.uint64)), value=values
            )
            yield [-1], [len(values)]

    def count_values(records):
        yield np.unique(records["value"], return_counts=True)

    counts_df = packs.group_records(
        spark.range(3000, numPartitions=3),
        emit_records,
        count_values,
        record=record_dtype,
        expected=3000,
        schema="value long, n long",
    )

    assert to_multiset(counts_df) == to_multiset(
        [*Counter(n % 700 for n in range(3000)).items(), *[(-1, 1000)] * 3]
    )


def test_components_span_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "4")
    chain = random.Random(2).sample(range(-50, 150), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(200, 500)),
        (7, 7),
        (600, 600),
    ]

    result_df = connected_components(
        create_small_table(spark, edges * 2, "a long, b long")
    )

    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_multiset(result_df) == to_multiset(
        (node, min_id) for node, min_id in expected.items() if node != min_id
    )


def test_annotations_are_broadcast_only_below_size_threshold(
    spark, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(100)
    annotations_df = spark.range(0, 100, 3)

    broadcast_df = tables.join_annotations(df, annotations_df, ["id"], "left_anti")
    monkeypatch.setattr(tables, "_BROADCAST_BYTES", 100)
    shuffled_df = tables.join_annotations(df, annotations_df, ["id"], "left_anti")

    assert (
        to_multiset(broadcast_df)
        == to_multiset(shuffled_df)
        == to_multiset((n,) for n in range(100) if n % 3)
    )
    plans = [
        joined_df._jdf.queryExecution().executedPlan().toString()
        for joined_df in (broadcast_df, shuffled_df)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_partitioned_checkpoint_avoids_reshuffle(spark):
    checkpointed_df = tables.checkpoint_by(
        spark.range(100).selectExpr("id % 7 AS key"), "key"
    )

    plan = (
        checkpointed_df.groupBy("key")
        .count()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )

    assert "Exchange" not in plan
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
