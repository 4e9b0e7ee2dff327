"""Stateful jobs over a stream of feed lines."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.numbers import lenient_int
from signalbox.functions.times import DAY, to_micros, utc_day
from signalbox.operators.dedupe import first_seen, last_seen
from signalbox.operators.feed import FEED_ORDER, RUN_KEY, VALID_LINE_SCHEMA, valid_lines
from signalbox.sources.batches import BatchTable
from signalbox.sources.revisions import RevisionTable
from signalbox.sources.tables import stream_table
from signalbox.streaming.runner import Schedule, StreamJob, for_each_batch, run_once
from signalbox.workspace import cached

ACCEPTED_DAYS = 2
RUN_STATE_SCHEMA = (
    "train_id string, service_day date, dep_delay int, arr_delay int, measures string, "
    "first_seen timestamp, last_seen timestamp, line_id bigint, line_count bigint"
)


def stream_first_seen(
    stream: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    expiry: tuple[str, timedelta] | None = None,
) -> DataFrame:
    """Emit each key's first row once, in the micro-batch where it arrives. Use update mode.

    ``dropDuplicates`` would keep an arbitrary row of that batch and shuffle every duplicate. This
    uses an aggregation instead, and treats a key's row as new if it has the current batch
    timestamp. ``expiry`` specifies a timestamp column in the key and the watermark delay after
    which the key's state is evicted.
    """
    if expiry:
        column, ttl = expiry
        stream = stream.withWatermark(column, f"{ttl.total_seconds():.0f} seconds")
    now = F.current_timestamp()
    timestamped = stream.withColumn("batch_time", now)
    first_rows = first_seen(
        timestamped, key, [*order, "batch_time"], key_time=F.min("batch_time")
    )
    # Either condition alone would re-emit a key after an out-of-order row or a clock rollback.
    is_new = (F.col("batch_time") == now) & (F.col("key_time") == now)
    return first_rows.where(is_new).drop("batch_time", "key_time")


def stream_distinct(stream: DataFrame) -> DataFrame:
    """Deduplicate like ``dropDuplicates``, but pre-aggregate before shuffling. Use update mode."""
    now = F.current_timestamp()
    grouped = stream.withColumn("batch_time", now).groupBy(*stream.columns)
    seen = grouped.agg(
        F.min("batch_time").alias("since"), F.max("batch_time").alias("until")
    )
    return seen.where((F.col("since") == now) & (F.col("until") == now)).drop(
        "since", "until"
    )


def start_daily_first_seen(
    lines: DataFrame, output: str, schedule: Schedule
) -> StreamJob:
    """Append the first line of each train and service day to ``<output>/runs``.

    Lines whose service day is more than two days from their poll day go to
    ``<output>/out_of_range`` instead. This bounds how late a day's lines can arrive, so its state
    can be evicted.
    """
    poll_day = utc_day("polled_at")
    in_range = F.abs(F.datediff("service_day", poll_day)) <= ACCEPTED_DAYS
    # Out-of-range lines get a unique key under their poll day, so they cannot skew the watermark.
    day = F.when(in_range, F.col("service_day")).otherwise(poll_day)
    key_columns = {
        "day_start": F.timestamp_micros(
            F.unix_date(day).cast("bigint") * to_micros(DAY)
        ),
        "stray": F.when(~in_range, F.struct(*FEED_ORDER)),
    }
    first_lines = stream_first_seen(
        valid_lines(lines).withColumns(key_columns),
        key=["train_id", *key_columns],
        order=FEED_ORDER,
        expiry=("day_start", (2 * ACCEPTED_DAYS + 1) * DAY),
    )
    runs = BatchTable(lines.sparkSession, f"{output}/runs", VALID_LINE_SCHEMA)
    out_of_range = BatchTable(
        lines.sparkSession, f"{output}/out_of_range", VALID_LINE_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            runs.write(batch_df.where("stray IS NULL").drop(*key_columns), batch_id)
            out_of_range.write(
                batch_df.where("stray IS NOT NULL").drop(*key_columns), batch_id
            )

    writer = first_lines.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamJob([schedule.start(writer)], runs.read)


def open_run_state_table(spark: SparkSession, path: str) -> RevisionTable:
    """Open the table maintained by ``start_run_state``."""
    return RevisionTable(
        spark, path, RUN_STATE_SCHEMA, _merge_run_states, RUN_KEY[::-1]
    )


def start_run_state(lines: DataFrame, output: str, schedule: Schedule) -> StreamJob:
    """Upsert each run's latest delays and first/last seen times, regardless of batch order."""
    updates = valid_lines(lines).selectExpr(
        *RUN_KEY,
        "dep_delay",
        "arr_delay",
        "measures",
        "polled_at AS first_seen",
        "polled_at AS last_seen",
        "line_id",
        "1L AS line_count",
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        delays = {name: lenient_int(name) for name in ("dep_delay", "arr_delay")}
        return _merge_run_states(batch_df).withColumns(delays)

    table = open_run_state_table(lines.sparkSession, output)
    writer = for_each_batch(
        updates, lambda df, batch: table.add(aggregate_batch(df), batch)
    )
    return StreamJob([schedule.start(writer)], table.read)


def _merge_run_states(states: DataFrame) -> DataFrame:
    aggregations = {
        "first_seen": F.min("first_seen"),
        "line_count": F.sum("line_count"),
    }
    return last_seen(states, RUN_KEY, ["last_seen", "line_id"], **aggregations)


@query
def stream_daily_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed with bounded state.

    One row per train and service day. State is evicted once a day can receive no more lines.
    """
    runs = run_once(start_daily_first_seen, stream_table(spark, data_dir, "feed_lines"))
    return runs.select(*RUN_KEY, "line_id", "polled_at", "dep_station", "arr_delay")


@query
def stream_run_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each run in the feed.

    One row per train and service day. Unlike ingest, this applies every update to a delay.
    """
    states = run_once(start_run_state, stream_table(spark, data_dir, "feed_lines"))
    audit_columns = ("first_seen", "last_seen", "line_count")
    return states.select(*RUN_KEY, "dep_delay", "arr_delay", "measures", *audit_columns)
