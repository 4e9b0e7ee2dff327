import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from signalbox.definitions import get_sql_definition
from signalbox.llm import jaccard_index, jaccard_join
from signalbox.llm.arrays import Ragged
from signalbox.llm.jaccard_join import (
    drop_near_duplicates,
    group_by_jaccard,
    near_duplicate_documents,
)
from signalbox.llm.segments import Cut, SimilarityRule
from tests.llm.corpus import (
    ascii_lower,
    to_multiset,
    documents,
    apply_random_edits,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_tables_equal, evaluate


def brute_force_jaccard_join(rows, shingle_words, threshold_pct):
    """Return each row's id, distinct shingle count, component id and link count."""

    def get_shingles(text):
        words = split_words(ascii_lower(text))
        return {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text) for _, text in rows]
    candidates = [
        (idx, shingles)
        for idx, shingles in enumerate(shingle_sets)
        if shingles and ids[idx] is not None
    ]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(candidates, 2)
        if 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    component_ids = find_connected_components(
        ids, [(ids[src], ids[dst]) for src, dst in edges]
    )
    n_links = Counter(idx for edge in edges for idx in edge)
    return [
        (doc_id, len(shingle_sets[idx]), component_ids[doc_id], n_links[idx])
        for idx, doc_id in enumerate(ids)
    ]


def generate_near_duplicates(seed):
    """Generate pairs, chains and one large cluster, with many similarities near the thresholds."""
    rng = random.Random(seed)
    boilerplate = generate_text(rng, 40)
    base_text = generate_text(rng, 140)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 6)) for _ in range(250)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(0, 30))}" for _ in range(60)
    ]
    for length in [*range(1, 70), *range(70, 700, 23)]:
        text = generate_text(rng, length)
        for _ in range(rng.randint(1, 5)):
            texts.append(text.upper() if rng.random() < 0.1 else text)
            extended = f"{text} {generate_text(rng, rng.randint(0, length // 4 + 1))}"
            text = rng.choice(
                [
                    extended,
                    apply_random_edits(rng, text, rng.randint(0, length // 25 + 1)),
                ]
            )
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "percent", "block_bytes"),
    [(4, 85, 2**19), (5, 80, 2**14), (1, 50, 2**13)],
)
def test_groups_match_brute_force(spark, monkeypatch, width, percent, block_bytes):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(jaccard_index, "CHUNK_SHINGLES", block_bytes)
    rows = generate_near_duplicates(width)
    rows += [
        *make_edge_case_rows(),
        (9002, rows[0][1]),
        (9002, apply_random_edits(random.Random(0), rows[1][1], 1)),
    ]

    result_df = group_by_jaccard(
        documents(spark, rows), shingle_words=width, threshold=percent / 100
    )

    assert to_multiset(result_df) == to_multiset(
        row[:3] for row in brute_force_jaccard_join(rows, width, percent)
    )


def test_link_counts_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 2**15)
    rows = generate_near_duplicates(7)
    rows += [
        *make_edge_case_rows(5000),
        (9002, rows[0][1]),
        (9002, apply_random_edits(random.Random(0), rows[1][1], 1)),
    ]
    rows += [(doc_id, f"{text} more") for doc_id, text in rows[:20]]

    result_df = group_by_jaccard(documents(spark, rows), count_links=True)

    assert to_multiset(result_df) == to_multiset(brute_force_jaccard_join(rows, 5, 80))


def test_large_near_duplicate_cluster_is_grouped_without_block_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 2**15)
    rng = random.Random(0)
    block_pair_dfs = []
    block_partners = jaccard_join._block_partners
    original = generate_text(rng, 150)
    rows = [(n, apply_random_edits(rng, original, 1)) for n in range(3000)]

    def spy_block_partners(df):
        block_pair_dfs.append(block_partners(df))
        return block_pair_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_block_partners", spy_block_partners)

    result_df = group_by_jaccard(documents(spark, rows))

    assert to_multiset(result_df.select("component_id")) == {(0,): 3000}
    assert block_pair_dfs[0].count() == 0


def test_threshold_is_inclusive_and_lowest_id_is_kept(spark):
    words = [f"w{n}" for n in range(23)]
    rows = [
        (5, " ".join(words)),
        (3, " ".join(words[:20])),
        (4, " ".join(words[4:])),
        (None, "x"),
        (6, None),
    ]
    docs_df = documents(spark, rows).withColumnsRenamed(
        {"doc_id": "key", "text": "body"}
    )

    deduplicated_df = drop_near_duplicates(
        docs_df, shingle_words=4, threshold=0.85, id_col="key", text_col="body"
    )

    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        docs_df.where("key IS DISTINCT FROM 5")
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_groups(spark, count_links):
    assert group_by_jaccard(documents(spark, []), count_links=count_links).count() == 0


def test_allocation_meets_pigeonhole_bound_and_avoids_frequent_segments():
    rule = SimilarityRule(4, Fraction(85, 100))
    hashes = np.sort(np.random.default_rng(0).integers(0, 2**64, 300, np.uint64))
    segments = Cut.of(
        Ragged(hashes, np.array([0, 300])), rule, np.array([True]), np.array([False])
    )
    is_frequent = np.arange(len(segments.signatures.values)) % 2 == 0

    allocation = segments.allocate(1000 * is_frequent, 10 * is_frequent)

    assert allocation.sum() == segments.distance[0] + 1 == 49
    assert allocation.max() == 2
    assert not allocation[is_frequent].any()


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        group_by_jaccard(documents(spark, []), threshold=0)


def test_query_matches_sql_definition(spark, medium_data):
    expected = evaluate(get_sql_definition(near_duplicate_documents), medium_data)

    assert_tables_equal(near_duplicate_documents(spark, medium_data), expected)
