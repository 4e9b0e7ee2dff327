"""Convert scored runs to search index documents and deduplicate them."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.times import parse_iso_time
from signalbox.operators.dedupe import last_seen
from signalbox.schemas import DOCUMENT_KEYS

DOCUMENT_KEY = ("train_id", "dep_time")
_TIMES = ("dep_time", "arr_time")


def with_typed_times(scored: DataFrame) -> DataFrame:
    """Convert scored runs to documents with the offset as ``doc_id``. Invalid times become null."""
    times = {name: parse_iso_time(name) for name in _TIMES}
    return scored.withColumns(times).select(
        F.col("msg_offset").alias("doc_id"), *DOCUMENT_KEYS
    )


def to_indexed_runs(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split scored runs into the reporting table and rejected runs.

    Runs with an invalid ISO timestamp are rejected. Ids are unique and increase with the offset.
    """
    has_invalid_time = reduce(or_, (parse_iso_time(name).isNull() for name in _TIMES))
    ordered = with_typed_times(scored.where(~has_invalid_time)).orderBy(
        "doc_id", *DOCUMENT_KEY
    )
    return ordered.withColumn("doc_id", F.monotonically_increasing_id()), scored.where(
        has_invalid_time
    )


def get_latest_documents(
    documents: DataFrame, *columns: str, wide: bool = False
) -> DataFrame:
    """Return the key, ``doc_id`` and ``columns`` of the latest document per train and departure.

    For ``wide``, see ``last_seen``.
    """
    projected = documents.select(*DOCUMENT_KEY, "doc_id", *columns)
    return last_seen(projected, DOCUMENT_KEY, ["doc_id"], wide)
