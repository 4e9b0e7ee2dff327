import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from signalbox.llm.arrays import Ragged
from signalbox.llm.boosting import GradientBoosting
from signalbox.llm.quality_features import FEATURES, extract_document_features
from signalbox.llm.quality_model import QualityModel, quality_scores
from signalbox.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def extract_features(texts):
    return extract_document_features(Ragged.of_binary(pa.array(texts, pa.string())))


def test_features_are_computed_independently_per_document():
    batch_features = extract_features(["Go go #1\nGo go #1\n", *EDGE_CASE_TEXTS])

    features_by_name = dict(zip(FEATURES, batch_features[0], strict=True))
    expected = {
        "words": 6,
        "upper_share": 1 / 9,
        "distinct_trigram_share": 0.75,
        "top_line_share": 1,
    }
    assert {name: features_by_name[name] for name in expected} == pytest.approx(
        expected
    )
    assert np.array_equal(
        batch_features[1:],
        np.concatenate([extract_features([text]) for text in EDGE_CASE_TEXTS]),
    )
    assert not batch_features[1:3].any()


def test_boosting_learns_xor_and_vectorized_traversal_matches_naive_traversal():
    samples = np.random.default_rng(0).normal(size=(4000, 4)).astype(np.float32)
    labels = (samples[:, 0] > 0.3) ^ (samples[:, 1] > -0.2)

    forest = GradientBoosting().fit(samples[:3000], labels[:3000].astype(float))

    assert ((forest.probabilities(samples[3000:]) > 0.5) == labels[3000:]).mean() > 0.97
    for sample, probability in zip(
        samples[:20], forest.probabilities(samples[:20]), strict=True
    ):
        log_odds = 0
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves, strict=True
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            log_odds += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_model_fit_on_capped_sample_scores_edge_cases_and_round_trips(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(7)
    training_sizes = []
    original_fit = GradientBoosting.fit
    monkeypatch.setattr(
        GradientBoosting,
        "fit",
        lambda self, x, y: training_sizes.append(len(x)) or original_fit(self, x, y),
    )
    # Every other text is deliberately corrupted.
    rows = [
        (n, generate_text(rng, 50).replace(" ", " " if n % 2 else " | "))
        for n in range(600)
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    labels_df = create_small_table(
        spark,
        [*((n, n % 2) for n in range(-600, 400)), (1, 1), (2, None), (None, 1)],
        LABELS_SCHEMA,
    )

    model = QualityModel.fit(docs_df, labels_df, max_rows=120)
    model.save(spark, str(tmp_path / "model"))

    scores = model.score(docs_df).collect()
    assert training_sizes == [120]
    assert to_multiset((row.doc_id,) for row in scores) == to_multiset(
        docs_df.select("doc_id")
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(
        round(score) == doc_id % 2 for doc_id, score in scores if doc_id in range(600)
    )
    assert to_multiset(
        QualityModel.load(spark, str(tmp_path / "model")).score(docs_df)
    ) == to_multiset(scores)


def test_scores_default_to_one_half_without_labels(spark):
    model = QualityModel.fit(
        documents(spark, []), create_small_table(spark, [], LABELS_SCHEMA)
    )

    assert to_multiset(
        model.score(documents(spark, [(1, "text"), (2, None)]))
    ) == to_multiset([(1, 0.5), (2, 0.5)])
    assert model.score(documents(spark, [])).count() == 0


def test_query_is_accurate_on_holdout_set_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")

    scores_df = quality_scores(spark, medium_data)

    rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            > 0.9
        )
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(scores_df)
