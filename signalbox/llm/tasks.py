"""Helpers for running vectorised code on executors over size-bounded Arrow batches."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import signalbox
from signalbox.llm.arrays import lengths_to_offsets, run_offsets
from signalbox.sources.files import Folder
from signalbox.workspace import get_shared_dir

# The columns of one output batch, in output schema order.
Columns = tuple[np.ndarray | pa.Array | list, ...]
Batches = Iterable[pa.RecordBatch]

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 512 * 1024
_ROW_BYTES = 64

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so it does not have to be installed there."""
    context = spark.sparkContext
    root = Path(signalbox.__file__).parent
    if context in _contexts_with_package or not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(root.rglob("*.py")):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, get_shared_dir(spark))
    name = f"signalbox-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    context.addPyFile(*folder.paths(name))
    _contexts_with_package.add(context)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, casting each column to its type in the schema."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, then release unused worker memory."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns[0]):
                yield to_record_batch(columns, output_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches with about ``limit`` bytes in their ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, slice_by_text_bytes(batches, limit)), schema
    )


def slice_by_text_bytes(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so each batch has at most ``limit`` bytes of ``text``, plus one whole text."""

    def get_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES

    return slice_by_weight(batches, get_row_sizes, limit)


def slice_by_weight(
    batches: Batches, weight_func: Callable[[pa.RecordBatch], np.ndarray], limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, splitting where their cumulative weight crosses a multiple of ``limit``."""
    total_weight = 0

    def assign_slice_ids(batch: pa.RecordBatch) -> list[np.ndarray]:
        nonlocal total_weight
        offsets = lengths_to_offsets(weight_func(batch)) + total_weight
        total_weight = offsets[-1]
        return [offsets[:-1] // limit]

    return _regroup(batches, assign_slice_ids)


def iter_key_groups(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of equal integer keys. The caller must bound the group size."""
    return _regroup(batches, lambda batch: [batch[key].to_numpy() for key in keys])


def _regroup(
    batches: Batches, key_func: Callable[[pa.RecordBatch], list[np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    def iter_runs() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            keys = key_func(batch)
            for start, end in pairwise(run_offsets(*keys).tolist()):
                yield [key[start] for key in keys], batch[start:end]

    for _, group in groupby(iter_runs(), itemgetter(0)):
        parts = [part for _, part in group]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any others."""
    ship_package(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        names = ["text", *map(str, range(1, len(columns)))]
        slices = slice_by_text_bytes([pa.record_batch(list(columns), names=names)])
        return pa.concat_arrays([func(*batch.columns) for batch in slices])

    return F.arrow_udf(apply, return_type)
