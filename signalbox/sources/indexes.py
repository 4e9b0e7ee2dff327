"""Access an index of scored runs by address: ``es://host:port/name`` or a table path."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from signalbox.functions.times import parse_iso_time, service_day
from signalbox.functions.wire import document_id
from signalbox.operators.dedupe import last_seen
from signalbox.operators.documents import DOCUMENT_KEY
from signalbox.schemas import DOCUMENT_KEYS, SCORED_SCHEMA, TABLE_SCHEMAS
from signalbox.sources.appended import AppendOnlyTable
from signalbox.sources.revisions import RevisionTable
from signalbox.sources.search_index import INDEX_SCHEME, SearchIndex

_KEYED_SCHEMA = f"{SCORED_SCHEMA}, document_id string, service_day date"
_STORED_KEY = ("service_day", *DOCUMENT_KEY)


def read_index(spark: SparkSession, address: str) -> DataFrame:
    """Read the current scored runs from an index, whether they were appended or upserted."""
    if address.startswith(INDEX_SCHEME):
        return SearchIndex.at(address).read(spark)
    if RevisionTable.lies_at(spark, address):
        scored_df = open_keyed_table(spark, address).read()
    else:
        scored_df = open_append_only_index(spark, address).read()
    return scored_df.select("msg_offset", *DOCUMENT_KEYS)


def open_append_only_index(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the table to which scoring appends one document per message."""
    return AppendOnlyTable(
        spark, path, SCORED_SCHEMA, service_day(parse_iso_time("dep_time"))
    )


def open_document_archive(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open a table to which batch jobs append documents with the ``indexed_runs`` schema."""
    return AppendOnlyTable(
        spark, path, TABLE_SCHEMAS["indexed_runs"], service_day("dep_time")
    )


def open_keyed_table(spark: SparkSession, path: str) -> RevisionTable:
    """Open a table that keeps the document with the highest ``msg_offset`` for each run."""

    def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
        return last_seen(revisions_df, _STORED_KEY, ["msg_offset"])

    return RevisionTable(spark, path, _KEYED_SCHEMA, get_latest_revisions, _STORED_KEY)


def make_upserter(spark: SparkSession, address: str) -> Callable[[DataFrame], None]:
    """Return a function that upserts scored runs by document ID, ignoring stale updates."""
    if address.startswith(INDEX_SCHEME):
        write_documents = SearchIndex.at(address).upsert
    else:
        table = open_keyed_table(spark, address)
        table.folder.make()
        write_documents = table.add

    def upsert(scored_df: DataFrame) -> None:
        key_columns = {
            "document_id": document_id(*DOCUMENT_KEY),
            "service_day": service_day(parse_iso_time("dep_time")),
        }
        write_documents(
            last_seen(scored_df, DOCUMENT_KEY, ["msg_offset"]).withColumns(key_columns)
        )

    return upsert
