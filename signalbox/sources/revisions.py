"""A merge-on-read table whose streaming write cost scales with batch size, not table size."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from signalbox.sources.batches import Batch
from signalbox.sources.files import Folder
from signalbox.sources.tables import create_small_table

# Number of same-generation segments compacted into one segment of the next generation.
FAN_IN = 10

_OWNER_MARKER_FILE = "_stream"


class _Segment(NamedTuple):
    first: int
    last: int
    generation: int

    def __str__(self) -> str:
        return f"revisions={self.first}-{self.last}-{self.generation}"


def _should_compact(segments: list[_Segment]) -> bool:
    return (
        len(segments) >= FAN_IN
        and segments[-FAN_IN].generation <= segments[-1].generation
    )


class RevisionTable:
    """A table that stores one Parquet segment per batch and applies ``resolve`` to them on read.

    ``resolve`` must accept its own output, because it is also used to compact segments. Each row is
    rewritten only a logarithmic number of times. Compacted segments are sorted by ``sort_columns``,
    so filters on those columns skip most files. Segments are committed atomically by renaming.

    Only one writer at a time is supported. It deletes its own superseded segments at the next
    compaction. Superseded segments from earlier runs remain in storage but are never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        resolve: Callable[[DataFrame], DataFrame],
        sort_columns: Sequence[str],
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._resolve = resolve
        self._layout = sort_columns
        self._own_parts: set[_Segment] = set()

    @staticmethod
    def lies_at(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a revision table."""
        return bool(Folder(spark, path).paths("revisions=*"))

    def read(self) -> DataFrame:
        """Read the current rows, with all revisions resolved."""
        return self._read(self._live_parts())

    def add(self, revisions_df: DataFrame, batch: Batch | None = None) -> None:
        """Append revisions. Pass ``batch`` to skip replays that would be double-counted."""
        segments = self._live_parts()
        batch_number = segments[-1].last + 1 if segments else 0
        if batch:
            self._claim(batch.query_id)
            if batch.number < batch_number:
                return
            batch_number = batch.number
        segments.append(
            self._write(revisions_df, _Segment(batch_number, batch_number, 0))
        )
        if _should_compact(segments):
            self._remove_own_parts(keep=segments)
        while _should_compact(segments):
            segments[-FAN_IN:] = [self._merge(segments[-FAN_IN:])]

    def _claim(self, query_id: str) -> None:
        owner = self.folder.read_note(_OWNER_MARKER_FILE)
        if owner is None:
            self.folder.write_note(_OWNER_MARKER_FILE, query_id)
        elif owner != query_id:
            raise ValueError(f"{self.folder.path} was built from another checkpoint")

    def _live_parts(self) -> list[_Segment]:
        entries = [
            path.rpartition("/")[2].partition("=")
            for path in self.folder.paths("[^_.]*")
        ]
        if any(prefix != "revisions" for prefix, _, _ in entries):
            raise FileExistsError(f"{self.folder.path} holds another kind of table")
        segments = [
            _Segment(*map(int, segment_id.split("-"))) for _, _, segment_id in entries
        ]
        live_segments: list[_Segment] = []
        for part in sorted(segments, key=lambda part: (part.first, -part.last)):
            if not live_segments or part.first > live_segments[-1].last:
                live_segments.append(part)
        return live_segments

    def _read(self, segments: list[_Segment]) -> DataFrame:
        if segments:
            paths = [f"{self.folder.path}/{part}" for part in segments]
            revisions_df = self.spark.read.schema(self.schema).parquet(*paths)
        else:
            revisions_df = create_small_table(self.spark, [], self.schema)
        return self._resolve(revisions_df).select(*self.schema.names)

    def _write(self, rows: DataFrame, part: _Segment) -> _Segment:
        temp_dir = f"_draft-{part.first}-{part.last}"
        rows.select(*self.schema.names).write.parquet(
            f"{self.folder.path}/{temp_dir}", "overwrite"
        )
        self.folder.rename(temp_dir, str(part))
        self._own_parts.add(part)
        return part

    def _merge(self, segments: list[_Segment]) -> _Segment:
        compacted = _Segment(
            segments[0].first, segments[-1].last, segments[-1].generation + 1
        )
        return self._write(self._read(segments).orderBy(*self._layout), compacted)

    def _remove_own_parts(self, keep: list[_Segment]) -> None:
        for part in self._own_parts.difference(keep):
            self.folder.remove(str(part))
        self._own_parts.intersection_update(keep)
