import math

import numpy as np
import pytest

from signalbox.llm import embedding_dedup
from signalbox.llm.embedding_dedup import (
    group_similar_embeddings,
    near_duplicate_embeddings,
)
from tests.llm.corpus import to_multiset, documents, find_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, component_ids[n], n == component_ids[n])
        for n in range(len(vectors))
    ]


@pytest.mark.parametrize(
    ("block_vectors", "max_cliques"), [(1024, 64), (60, 64), (60, 0)]
)
def test_groups_match_brute_force_with_and_without_oversized_buckets(
    spark, monkeypatch, block_vectors, max_cliques
):
    monkeypatch.setattr(embedding_dedup, "MEAN_BUCKET", 16)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", block_vectors)
    monkeypatch.setattr(embedding_dedup, "MAX_CLIQUES", max_cliques)
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(300, 32)))
    chain = [base_vectors[2]]
    for _ in range(30):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.96))
    dense_clusters = [
        rotate_to_cosine(rng, base_vectors[[0] * 100], cosine)
        for cosine in (0.9999, 0.995, 0.975)
    ]
    near_threshold = [
        rotate_to_cosine(rng, base_vectors[10:60], cosine)
        for cosine in (0.9499, 0.9501)
    ]
    vectors = rng.permutation(
        np.concatenate(
            [
                base_vectors,
                3 * base_vectors[[1] * 200],
                chain,
                *dense_clusters,
                *near_threshold,
            ]
        )
    )

    result_df = group_similar_embeddings(
        documents(spark, enumerate(vectors.tolist()), SCHEMA), miss_rate=1e-7
    )

    assert to_multiset(result_df) == to_multiset(brute_force_dedup(vectors))


def test_recall_at_threshold_meets_target_miss_rate(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(3000, 64)))
    vectors = np.concatenate([originals, rotate_to_cosine(rng, originals, 0.95001)])

    result_pdf = group_similar_embeddings(
        documents(spark, enumerate(vectors.tolist()), SCHEMA)
    ).toPandas()

    assert result_pdf["n_links"].max() == 1
    assert result_pdf["n_links"].mean() >= 0.995


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[(20, [1.0, 2.0])] * 2,
        (21, [1e300, 2e300]),
        (22, [1e-310, 2e-310]),
        (23, [1.0, 2.0, 0.0]),
        (24, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
    ]

    result_df = group_similar_embeddings(documents(spark, rows, SCHEMA))

    singletons = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 23, 24, None)]
    assert to_multiset(result_df) == to_multiset(
        [*singletons, *((n, 3, 20, n == 20) for n in (20, 20, 21, 22))]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_similar_embeddings(documents(spark, [], SCHEMA)).count() == 0


def test_query_matches_brute_force(spark, small_data):
    embeddings_pdf = (
        spark.read.parquet(f"{small_data}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
    )
    ids = embeddings_pdf["vec_id"].tolist()

    expected = brute_force_dedup(np.stack(embeddings_pdf["embedding"]).astype(float))

    result_df = near_duplicate_embeddings(spark, small_data)
    assert to_multiset(result_df) == to_multiset(
        (ids[n], n_links, ids[component], is_kept)
        for n, n_links, component, is_kept in expected
    )
