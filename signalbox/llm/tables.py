"""Helpers for reading corpus tables and for checkpointing and joining intermediate results."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.operators.lookup import Lookup
from signalbox.sources.tables import table_path
from signalbox.workspace import materialise

_BROADCAST_BYTES = 16 * 1024 * 1024
_PHASE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process slices anyway, so larger batches only use more memory in both JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )


def total(rows: DataFrame, expression: str) -> int:
    """Return the sum of an integer expression over all rows."""
    return rows.agg(F.sum(F.expr(expression))).first()[0] or 0


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared directory and let Spark clean up upstream shuffle files.

    Those files are never read again, so a job only needs disk space for its largest phase.
    """
    with _settings(rows.sparkSession, _PHASE_SETTINGS):
        return materialise(rows.select("*"))


def checkpoint_by(rows: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``rows`` partitioned and sorted by ``key``, so joins on it avoid a reshuffle."""
    # Disable AQE: an adaptive plan does not expose its output partitioning to the checkpoint.
    with _settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(rows.repartition(key).sortWithinPartitions(key))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.set(name, value)


def join_annotations(
    wide: DataFrame, annotations_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join wide rows to a flat annotations table on a nearly unique join key.

    The annotations are sized first and, if small, broadcast to avoid shuffling the wide rows.
    """
    can_broadcast = Lookup.measure(annotations_df).size <= _BROADCAST_BYTES
    return wide.join(
        F.broadcast(annotations_df) if can_broadcast else annotations_df, list(on), how
    )
