"""An append-only Parquet table whose small files are periodically compacted by day."""

import json
import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.operators.lookup import Lookup
from signalbox.sources.files import Folder
from signalbox.sources.tables import collect_small, create_small_table
from signalbox.workspace import materialise

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Spark's readers and file sink ignore this directory because of its leading underscore.
_CHANGE_LOG_DIR = "_changes"
_PARTITION_COLUMN = "service_day"


class _FileSnapshot(NamedTuple):
    """Live and replaced file paths, relative to the table root, after ``changes`` commits."""

    changes: int
    live: set[str]
    replaced: set[str]


class AppendOnlyTable:
    """A table written by a streaming file sink or ``append``; ``day`` computes each row's day.

    New files are staged in a hidden directory. A single commit then lists them and the files they
    replace, so ``read`` returns each row exactly once, even if compaction is interrupted. The sink's
    metadata log is not modified, so its stream can keep running. Of two concurrent commits, the
    later one fails.

    A replaced file is deleted only if this instance wrote it; ``leftovers`` lists the others. A read
    that started before a deletion fails instead of missing rows. Only file metadata is collected
    to the driver.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, day: Column):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.day = day
        self._own_files: set[str] = set()

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        if self.folder.has(_CHANGE_LOG_DIR):
            return self._scan(self._files().live)
        return self.spark.read.schema(self.schema).parquet(self.folder.path)

    def append(self, df: DataFrame) -> None:
        """Append rows atomically."""
        self._change(len(self._notes()), df.write.parquet, replaced=set())

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact small files; return ``files_before``, ``files_after``, ``bytes_after`` per day.

        A day is skipped if none of its files contains another day's rows and it has no more files
        than its data would need at half the target size. For other days, small files and multi-day
        files are rewritten. Rows with a null day are treated as a single day.
        """
        if target_bytes < 1:
            raise ValueError("the target size of a file must be positive")
        snapshot = self._files()
        initial_stats = file_stats = self._shares(snapshot.live)
        # Tiny files are mostly Parquet footer, so one pass can leave files that need a second pass.
        while self._merge(
            self._due(file_stats, target_bytes), target_bytes, snapshot.changes
        ):
            snapshot = self._files()
            file_stats = self._shares(snapshot.live)
        combined = initial_stats.selectExpr("*", "false AS now").union(
            file_stats.selectExpr("*", "true")
        )
        return combined.groupBy(_PARTITION_COLUMN).agg(
            F.expr("count_if(NOT now) AS files_before"),
            F.expr("count_if(now) AS files_after"),
            F.expr("sum(file_bytes) FILTER (WHERE now) AS bytes_after"),
        )

    def leftovers(self) -> list[str]:
        """Return the paths of replaced files that still exist. ``read`` no longer uses them."""
        return self._paths(
            [name for name in self._files().replaced if self.folder.has(name)]
        )

    def _notes(self) -> list[str]:
        paths = self.folder.paths(f"{_CHANGE_LOG_DIR}/*.json")
        return [f"{_CHANGE_LOG_DIR}/{path.rpartition('/')[2]}" for path in paths]

    def _files(self) -> _FileSnapshot:
        commits = [json.loads(self.folder.read_note(name)) for name in self._notes()]
        added = self._listed(self.folder.path).union(
            *(commit["added"] for commit in commits)
        )
        replaced = set().union(*(commit["replaced"] for commit in commits))
        return _FileSnapshot(len(commits), added - replaced, replaced)

    def _listed(self, path: str) -> set[str]:
        """List the files that Spark reads at a path, which excludes uncommitted batches."""
        return self.folder.names_of(
            self.spark.read.schema(self.schema).parquet(path).inputFiles()
        )

    def _paths(self, names: Collection[str]) -> list[str]:
        return [f"{self.folder.path}/{name}" for name in sorted(names)]

    def _scan(self, names: Collection[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*self._paths(names))

    def _shares(self, names: set[str]) -> DataFrame:
        """Compute stats per file and day, reading only the path and footer of compacted files."""
        compacted = {
            name
            for name in names
            if name.startswith(_CHANGE_LOG_DIR) and f"/{_PARTITION_COLUMN}=" in name
        }
        day_from_path = F.regexp_extract(
            "_metadata.file_path", f"/{_PARTITION_COLUMN}=([^/]*)/[^/]*$", 1
        )

        def count_rows(file_names: set[str], day: Column) -> DataFrame:
            file = F.col("_metadata.file_path").alias("file")
            size = F.col("_metadata.file_size").alias("file_bytes")
            return (
                self._scan(file_names)
                .groupBy(file, size, day.alias(_PARTITION_COLUMN))
                .count()
            )

        counts = count_rows(names - compacted, self.day).union(
            count_rows(compacted, day_from_path.try_cast("date"))
        )
        file_rows = "sum(count) OVER (PARTITION BY file)"
        return materialise(
            counts.selectExpr(
                "*",
                f"count < {file_rows} AS mixed",
                f"count / {file_rows} * file_bytes AS bytes",
            )
        )

    def _due(self, file_stats: DataFrame, target_bytes: int) -> DataFrame:
        """Return the stats of the files that need compaction."""
        batch_ids = [
            int(path.rpartition("=")[2]) for path in self.folder.paths("batch=*")
        ]
        if batch_ids:
            # Skip the latest numbered batch, because the stream rewrites it after a crash.
            file_stats = file_stats.where(
                ~F.col("file").rlike(f"/batch={max(batch_ids)}/[^/]*$")
            )
        needs_compaction = (
            f"bool_or(mixed) OR count(*) > ceil(2 * sum(file_bytes) / {target_bytes:d})"
        )
        days_to_compact = (
            file_stats.groupBy(_PARTITION_COLUMN)
            .agg(F.expr(needs_compaction).alias("untidy"))
            .where("untidy")
        )
        candidates = file_stats.where(f"mixed OR 2 * file_bytes < {target_bytes:d}")
        return candidates.join(
            days_to_compact.toDF("due", "untidy"),
            F.expr(f"{_PARTITION_COLUMN} <=> due"),
            "left_semi",
        )

    def _merge(self, file_stats: DataFrame, target_bytes: int, version: int) -> bool:
        """Rewrite files with one task per output file, so large days are written in parallel."""
        files_per_day = file_stats.groupBy(_day_key(F.col(_PARTITION_COLUMN))).agg(
            F.ceil(F.sum("bytes") / target_bytes)
        )
        partition_ranges, num_partitions = [], 0
        for day, num_files in collect_small(files_per_day, "days"):
            partition_ranges.append((day, num_partitions, num_files))
            num_partitions += num_files
        if not num_partitions:
            return False
        partition_ranges = create_small_table(
            self.spark, partition_ranges, "day string, first long, files long"
        )
        names = self.folder.names_of(
            file_stats.select("file").distinct().toArrow()["file"].to_pylist()
        )
        # Preserve all columns in the files, including those not declared in ``schema``.
        rows = self.spark.read.parquet(*self._paths(names), mergeSchema=True).select(
            F.struct("*").alias("row"),
            _day_key(self.day).alias("day"),
            F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("draw"),
        )
        repartitioned = (
            Lookup.measure(partition_ranges)
            .join(rows, ["day"])
            .repartitionById(num_partitions, F.expr("int(first + pmod(draw, files))"))
            .selectExpr("row.*", f"day AS {_PARTITION_COLUMN}")
        )
        writer = repartitioned.write.option("maxRecordsPerFile", 0).partitionBy(
            _PARTITION_COLUMN
        )
        self._change(version, writer.parquet, replaced=names)
        return True

    def _change(
        self, version: int, write: Callable[[str], None], replaced: set[str]
    ) -> None:
        output_dir = f"{_CHANGE_LOG_DIR}/{uuid.uuid4().hex}"
        write(f"{self.folder.path}/{output_dir}")
        added = self._listed(f"{self.folder.path}/{output_dir}")
        commit = json.dumps({"added": sorted(added), "replaced": sorted(replaced)})
        self.folder.write_bytes(f"{output_dir}/_note", commit.encode())
        self.folder.rename(
            f"{output_dir}/_note", f"{_CHANGE_LOG_DIR}/{version:010d}.json"
        )
        for name in replaced & self._own_files:
            self.folder.remove(name)
        self._own_files = (self._own_files - replaced) | added


def _day_key(day: Column) -> Column:
    """Convert a day to a non-null string for use as a join key."""
    return F.coalesce(day.cast("string"), F.lit("undated"))
