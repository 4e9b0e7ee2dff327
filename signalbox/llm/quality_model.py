"""A document quality classifier that uses only text statistics as features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm.arrays import Ragged
from signalbox.llm.boosting import GradientBoosting, TreeEnsemble
from signalbox.llm.quality_features import FEATURES, extract_document_features
from signalbox.llm.tables import (
    join_annotations,
    checkpoint,
    select_id_and_text,
    read_corpus_table,
)
from signalbox.llm.tasks import Columns, map_slices
from signalbox.sources.tables import collect_small, create_small_table

MAX_TRAINING_ROWS = 50_000

_TREE_SCHEMA = (
    "tree int, features array<long>, thresholds array<double>, leaves array<double>"
)


@dataclass(frozen=True)
class QualityModel:
    """A tree ensemble over ``FEATURES``, small enough (a few KB) to ship in task closures."""

    forest: TreeEnsemble

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_rows: int = MAX_TRAINING_ROWS,
        boosting: GradientBoosting = GradientBoosting(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "QualityModel":
        """Train on a seeded sample of at most ``max_rows`` labelled documents.

        ``labels`` has ``doc_id`` and ``quality`` columns. Labels other than 0 or 1 are ignored, and
        multiple labels for one id are averaged. Documents are deduplicated by id. If there are no
        labelled documents, the model always predicts 0.5.
        """
        texts_df = select_id_and_text(docs, id_col, text_col)
        valid_labels_df = (
            labels.where("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
        )
        matched_labels_df = valid_labels_df.join(
            texts_df.select("doc_id"), "doc_id", "left_semi"
        )
        sample_df = _seeded_sample(
            checkpoint(matched_labels_df), max_rows, boosting.seed
        )

        def extract_features(batch: pa.RecordBatch) -> Columns:
            features = extract_document_features(Ragged.of_binary(batch["text"]))
            return batch["doc_id"], batch["label"], [row.tobytes() for row in features]

        train_df = join_annotations(texts_df, sample_df, ["doc_id"], "inner")
        train_df = map_slices(
            train_df, extract_features, "doc_id long, label double, features binary"
        )
        table = (
            train_df.groupBy("doc_id", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
        )
        table = table.sort_by("doc_id")
        flat_features = Ragged.of_binary(
            table["features"].combine_chunks(), np.float32
        ).values
        return cls(
            boosting.fit(
                flat_features.reshape(-1, len(FEATURES)), table["label"].to_numpy()
            )
        )

    def score(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``(doc_id, score)`` for each row without a shuffle.

        ``score`` is the probability that the document is high quality. Null text is scored as empty
        text, whose features are all 0. Texts are never truncated; null and duplicate ids are
        preserved.
        """

        def score_batch(batch: pa.RecordBatch) -> Columns:
            features = extract_document_features(Ragged.of_binary(batch["text"]))
            return batch["doc_id"], self.forest.probabilities(features)

        return map_slices(
            select_id_and_text(docs, id_col, text_col),
            score_batch,
            "doc_id long, score double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as Parquet, one row per tree. ``path`` must not already exist."""
        arrays = self.forest.features, self.forest.thresholds, self.forest.leaves
        trees = zip(
            range(len(arrays[0])), *(array.tolist() for array in arrays), strict=True
        )
        create_small_table(spark, trees, _TREE_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        trees = sorted(
            collect_small(spark.read.schema(_TREE_SCHEMA).parquet(path), "trees")
        )
        _, *arrays = zip(*trees, strict=True)
        return cls(TreeEnsemble(*map(np.array, arrays)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with one third of the labels held out, then score every document."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scores_df = QualityModel.fit(docs, labels.where(~is_held_out)).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _seeded_sample(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` rows with the lowest seeded hash keys.

    A pre-filter limits the global sort to roughly twice that many rows.
    """
    row_count = max(df.count(), 1)
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), row_count)
    return checkpoint(
        df.where(sample_key < 2 * sample_size + 100)
        .orderBy(sample_key, "doc_id")
        .limit(sample_size)
    )
