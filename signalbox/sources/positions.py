"""Compute row positions in source files that are split across multiple tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.operators.lookup import Lookup
from signalbox.workspace import materialise

_SPLIT_COLUMNS = ("file_path", "file_block_start")
_FILE_COLUMNS = (*_SPLIT_COLUMNS, "file_modification_time")


def with_file_split(df: DataFrame) -> DataFrame:
    """Add metadata columns identifying each row's source file and split."""
    return df.select("*", *(f"_metadata.{name}" for name in _FILE_COLUMNS))


def position_in_file() -> Column:
    """Return a position that increases with each line of a text file, even across splits.

    Spark cannot number streaming rows, so a UDF numbers them within each split. This works for
    both batch and streaming reads. Select the column directly from the file source.
    """

    def enumerate_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_split, line_count = None, 0
        for batch in batches:
            split_ids = batch.to_numpy()
            indices = np.arange(len(batch))
            is_start = np.append(
                split_ids[0] != current_split, split_ids[1:] != split_ids[:-1]
            )
            positions = indices - np.maximum.accumulate(
                np.where(is_start, indices, -line_count)
            )
            current_split = split_ids[-1]
            line_count = positions[-1] + 1
            yield pa.array(positions)

    split_id = F.xxhash64(*(f"_metadata.{name}" for name in _SPLIT_COLUMNS))
    # A split of n bytes has at most n + 1 lines, so doubling the offset prevents overlap.
    return F.expr("_metadata.file_block_start * 2") + F.arrow_udf(
        enumerate_lines, "bigint"
    )(split_id)


def number_rows(df: DataFrame, output_col: str, **group_by: Column) -> DataFrame:
    """Number rows from 1 by file path and position in the file, without shuffling them.

    ``df`` must come unshuffled from ``with_file_split``. The first pass counts the rows per split;
    the second adds the row count of all earlier splits to each row's position in its own split.
    ``group_by`` adds columns derived from file metadata, and numbering restarts for each group.
    Without it, Spark warns about an unpartitioned window, but it holds only one row per split.
    """
    sequenced_df = df.withColumn("_sequence", F.monotonically_increasing_id())
    splits_df = (
        sequenced_df.groupBy(*_FILE_COLUMNS)
        .agg(F.max("_sequence").alias("last"), F.count("*").alias("row_count"))
        .select("*", *(expr.alias(column) for column, expr in group_by.items()))
    )
    running_count = F.sum("row_count").over(
        Window.partitionBy(*group_by).orderBy(*_SPLIT_COLUMNS)
    )
    offsets_df = splits_df.select(
        *_SPLIT_COLUMNS, *group_by, (running_count - F.col("last")).alias("_offset")
    )
    joined_df = Lookup.measure(materialise(offsets_df)).join(
        sequenced_df, _SPLIT_COLUMNS
    )
    data_cols = [column for column in df.columns if column not in _FILE_COLUMNS]
    return joined_df.select(
        F.expr("_sequence + _offset").alias(output_col), *group_by, *data_cols
    )
