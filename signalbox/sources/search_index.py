"""An Elasticsearch index of scored runs. Requires the Elasticsearch connector for Spark."""

from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from signalbox.schemas import DOCUMENT_KEYS, SCORED_SCHEMA

INDEX_FORMAT = "es"
INDEX_SCHEME = "es://"
_DEFAULT_PORT = 9200


@dataclass(frozen=True)
class SearchIndex:
    """An Elasticsearch index, defined by its connection details and extra connector options."""

    host: str
    port: int
    name: str
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, address: str) -> "SearchIndex":
        """Parse an index address of the form ``es://host[:port]/name?option=value``."""
        url = urlsplit(address)
        if not url.hostname or not url.path.strip("/"):
            raise ValueError(f"expected {INDEX_SCHEME}host:port/index, got {address}")
        options = dict(parse_qsl(url.query))
        return cls(
            url.hostname, url.port or _DEFAULT_PORT, url.path.strip("/"), options
        )

    def append_options(self) -> dict[str, str]:
        """Return connector options for appending each row as a new document."""
        connection = {
            "es.nodes": self.host,
            "es.port": str(self.port),
            "es.resource": self.name,
        }
        return {**connection, **self.options}

    def upsert_options(self) -> dict[str, str]:
        """Return connector options for upserting by ``document_id``.

        ``msg_offset`` is the document version, so the index rejects stale updates. The connector
        cannot distinguish version conflicts from other rejections, and logs every rejected
        document instead of failing.
        """
        return {
            "es.write.operation": "index",
            "es.mapping.id": "document_id",
            "es.mapping.exclude": "document_id",
            "es.mapping.version": "msg_offset",
            "es.mapping.version.type": "external_gte",
            "es.write.rest.error.handlers": "log",
            "es.write.rest.error.handler.log.logger.name": "signalbox.refused_documents",
            **self.append_options(),
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the documents as scored runs. ``msg_offset`` is null for appended documents."""
        options = {
            "es.mapping.date.rich": "false",
            "es.field.read.empty.as.null": "false",
        }
        df = (
            spark.read.format(INDEX_FORMAT)
            .options(**options | self.append_options())
            .load()
        )
        field_mapping = {"msg_offset": "msg_offset", **DOCUMENT_KEYS}
        source_cols = {
            name: F.col(key) for name, key in field_mapping.items() if key in df.columns
        }
        columns = [
            source_cols.get(column.name, F.lit(None))
            .cast(column.dataType)
            .alias(column.name)
            for column in StructType.fromDDL(SCORED_SCHEMA)
        ]
        return df.select(*columns)

    def appender(self, scored_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each scored run as a document."""
        writer = to_documents(scored_df).writeStream.format(INDEX_FORMAT)
        return writer.options(**self.append_options())

    def append(self, scored_df: DataFrame, *extra_cols: str) -> None:
        """Append a batch of scored runs as documents, including any ``extra_cols``."""
        writer = to_documents(scored_df, *extra_cols).write.format(INDEX_FORMAT)
        writer.options(**self.append_options()).save(mode="append")

    def upsert(self, scored_df: DataFrame) -> None:
        """Upsert whole documents by ``document_id``, which must be unique within ``scored_df``."""
        versioned_df = scored_df.withColumn(
            "msg_offset", F.greatest("msg_offset", F.lit(0))
        )
        writer = to_documents(versioned_df, "document_id", "msg_offset").write.format(
            INDEX_FORMAT
        )
        writer.options(**self.upsert_options()).save(mode="append")


def to_documents(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Map scored-run columns to the document field names that dashboards expect."""
    return df.select(
        *(F.col(name).alias(key) for name, key in DOCUMENT_KEYS.items()), *extra_cols
    )
