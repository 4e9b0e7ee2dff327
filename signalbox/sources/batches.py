"""A table partitioned by batch id, which makes batch writes idempotent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.sources.files import Folder
from signalbox.sources.tables import create_small_table, overwrite_table


@dataclass(frozen=True)
class Batch:
    """A micro-batch of a streaming query. The query id is stable for the checkpoint's lifetime."""

    query_id: str
    number: int

    def __str__(self) -> str:
        return f"{self.number:010d}-{self.query_id}"


class BatchTable:
    """A Parquet table with one partition directory per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any earlier attempt, and return the stored rows."""
        return overwrite_table(df, f"{self.folder.path}/batch={batch_id}")

    def next_number(self) -> int:
        """Return the batch id that follows the last fully written batch."""
        batch_ids = [
            int(path.rpartition("=")[2]) for path in self.folder.paths("batch=*")
        ]
        last_id = max(batch_ids, default=0)
        return last_id + 1 if self.folder.has(f"batch={last_id}/_SUCCESS") else last_id

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an id below ``before``."""
        if before == 0 or not self.folder.exists():
            return create_small_table(self.spark, [], self.schema)
        df = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(
            self.folder.path
        )
        return (df if before is None else df.where(F.col("batch") < before)).drop(
            "batch"
        )
