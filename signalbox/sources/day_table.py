"""A Parquet table partitioned by day, with recoverable merges and upserts."""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalbox.operators.dedupe import last_seen
from signalbox.sources.batches import Batch
from signalbox.sources.files import Folder
from signalbox.sources.tables import (
    arrange_for_folders,
    collect_small,
    isolated_attempt_options,
    create_small_table,
)
from signalbox.workspace import cached

Day = date | None
Combine = Callable[[DataFrame, DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MERGE_METADATA_FILE = "_last_merge.json"
_ROLLBACK_DIR = "_undo"


class DayTable:
    """A table partitioned by the date column ``day``. Supports only one writer at a time.

    Overwriting partitions is not atomic, so ``merge`` first backs up the affected partitions and
    marks the merge as in progress. If it is interrupted, the next merge rolls it back first.

    Set ``one_pass`` if the rows to write are expensive to compute; see ``arrange_for_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: str = "service_day",
        one_pass: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema.toNullable()
        self.day = day
        self.one_pass = one_pass

    def days(self) -> list[Day]:
        """List the days that have a partition; None represents the null partition."""
        return [
            _parse_day(path.rpartition("=")[2])
            for path in self.folder.paths(f"{self.day}=*")
        ]

    def days_of(self, rows: DataFrame) -> list[Day]:
        """Return the distinct days in ``rows``."""
        return [
            day for (day,) in collect_small(rows.select(self.day).distinct(), "days")
        ]

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the whole table, or only ``days`` without listing files in other partitions."""
        if days is None:
            paths = [self.folder.path] if self.folder.exists() else []
        else:
            paths = [self._path(day) for day in self._stored(days)]
        if not paths:
            return self._empty()
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._writer(rows).save(mode="overwrite", partitionOverwriteMode="static")

    def is_seeded(self) -> bool:
        """Return whether the table's initial load has completed."""
        return self.folder.has("_SUCCESS")

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        self._writer(rows).save(mode="overwrite", partitionOverwriteMode="dynamic")

    def upsert(
        self, updates_df: DataFrame, key: Sequence[str], order: Sequence[str] = ()
    ) -> list[Day]:
        """Upsert rows by a non-null key that determines their partition. Return the affected days.

        Keys must be unique in ``updates_df``. With ``order``, the later of the existing and
        incoming rows is kept; otherwise the incoming row is. A partition that receives only new
        keys is appended to rather than rewritten.
        """

        def apply_updates(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            if order:
                return last_seen(existing_df.unionByName(incoming_df), key, order)
            return existing_df.join(incoming_df, list(key), "left_anti").unionByName(
                incoming_df
            )

        self.recover()
        with cached(updates_df):
            days = self.days_of(updates_df)
            existing_days = self._stored(days)
            matched_df = self.read(existing_days).join(
                updates_df, list(key), "left_semi"
            )
            days_to_rewrite = self.days_of(matched_df) if existing_days else []
            if days_to_rewrite:
                self.merge(
                    updates_df.where(self._is_among(days_to_rewrite)), apply_updates
                )
            if len(days_to_rewrite) < len(days):
                self._writer(updates_df.where(~self._is_among(days_to_rewrite))).save(
                    mode="append"
                )
        return days

    def merge(
        self,
        updates_df: DataFrame,
        combine: Combine,
        batch: Batch | None = None,
        reach: Callable[[list[Day]], Iterable[Day]] | None = None,
    ) -> list[Day]:
        """Rewrite the affected days as ``combine(existing_df, updates_df)``. Return those days.

        Pass ``batch`` to skip replayed batches when ``combine`` is not idempotent. ``reach`` maps
        the days in ``updates_df`` to any additional days that the updates may affect.
        """
        last_batch = self.recover()
        if batch and last_batch:
            if batch.query_id != last_batch.query_id:
                raise ValueError(
                    f"{self.folder.path} was built from another checkpoint"
                )
            if batch.number <= last_batch.number:
                return []
        with cached(updates_df):
            days = self.days_of(updates_df)
            if reach:
                days = list({*days, *reach(days)})
            if not days:
                return []
            existing_days = self._stored(days)
            existing_df = self._keep_for_undo(existing_days)
            self._note(last_batch, open_days=days, undo=bool(existing_days))
            self._rewrite(combine(existing_df, updates_df), existing_days)
            self._note(batch or last_batch)
        return days

    def recover(self) -> Batch | None:
        """Roll back any interrupted merge and return the last committed batch."""
        text = self.folder.read_note(_MERGE_METADATA_FILE)
        if text is None:
            return None
        metadata = json.loads(text)
        batch = metadata["batch"] and Batch(*metadata["batch"])
        if metadata["open_days"]:
            days = self._stored(map(_parse_day, metadata["open_days"]))
            self._rewrite(
                self._undo_rows() if metadata["undo"] else self._empty(), days
            )
            self._note(batch)
        return batch

    def _name(self, day: Day) -> str:
        return f"{self.day}={_format_day(day)}"

    def _path(self, day: Day) -> str:
        return f"{self.folder.path}/{self._name(day)}"

    def _stored(self, days: Iterable[Day]) -> list[Day]:
        return list(set(days).intersection(self.days()))

    def _empty(self) -> DataFrame:
        return create_small_table(self.spark, [], self.schema)

    def _is_among(self, days: list[Day]) -> Column:
        partition_value = F.coalesce(
            F.col(self.day).cast("string"), F.lit(_NULL_PARTITION)
        )
        return partition_value.isin([_format_day(day) for day in days])

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        self.folder.require_replaceable()
        shuffled_df = arrange_for_folders(
            rows.select(*self.schema.names), self.day, self.one_pass
        )
        writer = shuffled_df.write.format("parquet").partitionBy(self.day)
        return writer.options(path=self.folder.path, **isolated_attempt_options())

    def _rewrite(self, rows: DataFrame, existing_days: list[Day]) -> None:
        """Overwrite partitions with ``rows``. Clear any with no rows left, as Spark skips them."""
        names = list(map(self._name, existing_days))
        for partition_path in self.folder.left_untouched(
            names, lambda: self.replace_days(rows)
        ):
            self._empty().drop(self.day).write.parquet(partition_path, mode="overwrite")

    def _keep_for_undo(self, existing_days: list[Day]) -> DataFrame:
        if not existing_days:
            return self._empty()
        self.read(existing_days).write.parquet(
            f"{self.folder.path}/{_ROLLBACK_DIR}/rows", mode="overwrite"
        )
        return self._undo_rows()

    def _undo_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder.path}/{_ROLLBACK_DIR}/rows"
        )

    def _note(
        self, batch: Batch | None, open_days: Iterable[Day] = (), undo: bool = False
    ) -> None:
        metadata = {
            "batch": batch and [batch.query_id, batch.number],
            "open_days": [_format_day(day) for day in open_days],
            "undo": undo,
        }
        self.folder.write_note(_MERGE_METADATA_FILE, json.dumps(metadata))


def _format_day(day: Day) -> str:
    return day.isoformat() if day else _NULL_PARTITION


def _parse_day(text: str) -> Day:
    return None if text == _NULL_PARTITION else date.fromisoformat(text)
