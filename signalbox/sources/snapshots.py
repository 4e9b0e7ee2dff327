"""Read headerless CSV snapshots from a landing directory.

A snapshot's poll time is the UTC timestamp in its name, such as ``20241110T054318Z.csv``, falling
back to the file modification time. A large snapshot may be a timestamped directory of part files,
ordered by name. Publish snapshots atomically: write to a name that starts with a dot or an
underscore, then rename.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.sources.positions import number_rows, position_in_file, with_file_split
from signalbox.sources.tables import file_stream

_TIMESTAMPED_PATH_PATTERN = (
    r"^.*(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d{1,6})?)Z[^/]*(?:/[^/]*)?$"
)
_POSITION_BITS = 42


def read_snapshots(spark: SparkSession, landing: str) -> DataFrame:
    """Read all snapshots in the landing directory as feed lines."""
    return number_lines(
        with_file_split(spark.read.text(landing, recursiveFileLookup=True))
    )


def stream_snapshots(
    spark: SparkSession, landing: str, retire_to: str | None = None
) -> DataFrame:
    """Stream new snapshots. Apply ``number_lines`` to each micro-batch to get feed lines.

    If ``retire_to`` is set, Spark archives each batch's files there when the next batch starts.
    The archive directory must be outside ``landing``.
    """
    reader = file_stream(spark)
    if retire_to:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=retire_to)
    return with_file_split(reader.text(landing, recursiveFileLookup=True))


def stream_feed_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Stream snapshots as feed lines, for jobs that use ``line_id`` only for ordering.

    A snapshot's part files are ordered by part number, as in ``part-00007``.
    """
    part_id = F.expr(
        r"try_cast(regexp_extract(_metadata.file_name, '^part-([0-9]+)') AS bigint)"
    )
    line_id = (
        F.shiftleft(F.coalesce(part_id, F.lit(0)), _POSITION_BITS) + position_in_file()
    )
    raw_df = file_stream(spark).text(landing, recursiveFileLookup=True)
    polled_at = _poll_time("_metadata.file_path", "_metadata.file_modification_time")
    return raw_df.select(line_id, polled_at, "value").toDF(
        "line_id", "polled_at", "line"
    )


def number_lines(raw_df: DataFrame) -> DataFrame:
    """Return feed lines ``(line_id, polled_at, line)``, numbered from 1 within each snapshot."""
    polled_at = _poll_time("file_path", "file_modification_time")
    return number_rows(raw_df, "line_id", polled_at=polled_at).withColumnRenamed(
        "value", "line"
    )


def _poll_time(path_col: str, modified_at_col: str) -> Column:
    timestamp = F.regexp_replace(
        path_col, _TIMESTAMPED_PATH_PATTERN, "$1-$2-$3 $4:$5:$6Z"
    ).try_cast("timestamp")
    return F.coalesce(timestamp, modified_at_col)
