"""Read and write the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

import secrets
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from signalbox.schemas import TABLE_SCHEMAS
from signalbox.sources.files import Folder

MAX_COLLECTED_ROWS = 100_000
BATCH_BYTES_SETTING = "spark.signalbox.stream.maxBatchBytes"

# By default, Spark silently skips files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "365000d"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, dropping the ``batch`` partition column if present."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.drop("batch")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every unprocessed file, regardless of age.

    If ``spark.signalbox.stream.maxBatchBytes`` is set, a backlog is processed in batches of about
    that size, oldest file first. The files must then have been written in row order.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, None)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a Parquet directory or file. The file source accepts a single file only as a glob."""
    if Folder(spark, path).is_file():
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return file_stream(spark).schema(schema).parquet(path, recursiveFileLookup=True)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    Folder(rows.sparkSession, path).require_replaceable()
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def isolated_attempt_options() -> dict[str, int]:
    """Return write options that isolate an append from a killed job's uncommitted files.

    By default, all jobs share one attempt directory, so the next commit would publish them too.
    """
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}


def arrange_for_folders(
    rows: DataFrame, partition_col: str, one_pass: bool = False
) -> DataFrame:
    """Repartition rows for a write partitioned by ``partition_col``.

    Range partitioning balances the tasks, so a small partition becomes one file and a large one is
    written by many tasks. Sampling the ranges computes ``rows`` a second time. With ``one_pass``,
    rows are hash-partitioned instead, and adaptive query execution (AQE) splits partitions that
    exceed the advisory size. If AQE is disabled, range partitioning is always used, as it is then
    the only way to split a skewed partition.
    """
    if (
        one_pass
        and rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    ):
        return rows.hint("rebalance", partition_col)
    return rows.repartitionByRange(partition_col, F.xxhash64(*rows.columns))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model weights, without Python workers."""
    struct = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    columns = list(zip(*rows, strict=True)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), struct.names), struct
    )


def pad_with_default_rows(table: DataFrame, rows: Iterable[Sequence]) -> DataFrame:
    """Append a few neutral rows so that aggregations include groups with no data."""
    return table.union(create_small_table(table.sparkSession, rows, table.schema))


def collect_small(table: DataFrame, description: str) -> list[Row]:
    """Collect a small table to the driver, raising if it exceeds ``MAX_COLLECTED_ROWS``."""
    rows = table.take(MAX_COLLECTED_ROWS + 1)
    if len(rows) > MAX_COLLECTED_ROWS:
        raise ValueError(f"expected at most {MAX_COLLECTED_ROWS} {description}")
    return rows
