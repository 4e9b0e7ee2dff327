"""Batch ingestion of the polled feed."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.numbers import lenient_double
from signalbox.functions.times import FEED_ZONE, snapshot_day, utc_day
from signalbox.functions.wire import payload_to_text
from signalbox.operators.dedupe import first_seen
from signalbox.operators.feed import (
    FEED_ORDER,
    RUN_KEY,
    TRAIN_KEY,
    VALID_LINE_SCHEMA,
    validate_lines,
    first_lines_and_rejects,
    parse_fields,
    split_rejects,
    to_events,
    to_messages,
    valid_lines,
)
from signalbox.operators.lookup import Lookup
from signalbox.operators.regions import add_region, build_region_lookup
from signalbox.operators.running import sum_before
from signalbox.schemas import RUN_FIELDS, UNKNOWN_REGION, WIRE_KEYS
from signalbox.sources.batches import BatchTable
from signalbox.sources.day_table import DayTable
from signalbox.sources.files import Folder
from signalbox.sources.history_csv import CSV_DIALECT, write_history
from signalbox.sources.tables import collect_small, read_table
from signalbox.workspace import cached, materialise, get_output_dir

POLL_LOG_SCHEMA = (
    "polled_at timestamp, line_count bigint, valid_lines bigint, trains bigint"
)


def backfill(
    lines: DataFrame,
    regions: Lookup,
    target: str,
    quarantine: str,
    zone: str = FEED_ZONE,
    unmapped_region: str = UNKNOWN_REGION,
) -> DataFrame:
    """Publish each train once per service day and return the runs in the affected partitions.

    Messages are written to ``target``, partitioned by service day, and invalid lines to
    ``quarantine``, partitioned by poll day. Runs stay in the feed across polls, so archives overlap
    in service days. Each message's source line is therefore stored, and deduplication keeps the
    earliest: the messages do not depend on how an archive is split or in what order it is loaded.
    """
    spark = lines.sparkSession
    Folder(spark, target).require_replaceable()
    first_lines, rejects = first_lines_and_rejects(lines, RUN_KEY)
    _overwrite_rejects(rejects, lines, quarantine)

    def keep_earliest(existing: DataFrame, batch: DataFrame) -> DataFrame:
        old = existing.withColumn("stale", F.lit(True))
        new = batch.withColumn("stale", F.lit(False))
        return first_seen(old.unionByName(new), RUN_KEY, [*FEED_ORDER, "stale"])

    events = to_events(first_lines, regions, zone, unmapped_region)
    ledger = DayTable(spark, f"{target}/_ledger/runs", events.schema)
    published = ledger.read(ledger.merge(events, keep_earliest))
    writer = (
        to_messages(published).select(payload_to_text("payload"), "service_day").write
    )
    writer.save(
        target, "text", "overwrite", "service_day", partitionOverwriteMode="dynamic"
    )
    return published


def _overwrite_rejects(rejects: DataFrame, lines: DataFrame, path: str) -> None:
    """Overwrite quarantined rows for the snapshots in ``lines``, preserving all other rows."""
    dated_rejects = rejects.withColumn("poll_day", utc_day("polled_at"))
    table = DayTable(lines.sparkSession, path, dated_rejects.schema, "poll_day")
    polls = materialise(lines.select("polled_at").distinct())
    affected_days = table.days_of(polls.withColumn("poll_day", utc_day("polled_at")))

    def replace_snapshots(existing: DataFrame, batch: DataFrame) -> DataFrame:
        return (
            Lookup.measure(polls)
            .join(existing, ["polled_at"], "left_anti")
            .unionByName(batch)
        )

    table.merge(dated_rejects, replace_snapshots, reach=lambda _: affected_days)


def first_seen_delay_by_region(lines: DataFrame, regions: Lookup) -> DataFrame:
    """Count trains and average arrival delay by departure region, using each train's first line."""
    records = valid_lines(lines).select(
        *TRAIN_KEY, *FEED_ORDER, "dep_station", "arr_delay"
    )
    return (
        add_region(first_seen(records, TRAIN_KEY, FEED_ORDER), regions)
        .withColumn("arr_delay", lenient_double("arr_delay"))
        .groupBy("dep_region")
        .agg(
            F.count("*").alias("trains"),
            F.count("arr_delay").alias("measured"),
            F.avg("arr_delay").alias("mean_arr_delay"),
        )
    )


def validate_feed(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid lines and rejects as two tables, and verify that each line is in exactly one.

    The tables are the partitions ``valid=true`` and ``valid=false``. Reconciliation compares row
    counts and sums of hashed IDs to avoid shuffling the lines.
    """
    spark = lines.sparkSession
    Folder(spark, output_dir).require_replaceable()
    flagged = validate_lines(lines).withColumn("valid", F.col("reason").isNull())
    flagged = flagged.withColumn("line", F.when(~F.col("valid"), F.col("line")))
    flagged.write.save(
        output_dir, "parquet", "overwrite", "valid", partitionOverwriteMode="static"
    )
    valid, rejects = split_rejects(
        spark.read.schema(flagged.schema).parquet(output_dir)
    )

    def checksum(df: DataFrame) -> Row:
        return df.agg(
            F.count("*"), F.sum(F.xxhash64(*FEED_ORDER).cast("decimal(28, 0)"))
        ).first()

    if checksum(
        valid.select(*FEED_ORDER).union(rejects.select(*FEED_ORDER))
    ) != checksum(lines):
        raise RuntimeError(f"lines were lost or stored twice in {output_dir}")
    return valid, rejects


def ingest_new_polls(lines: DataFrame, state_dir: str) -> DataFrame:
    """Incrementally ingest snapshots missing from the poll log and return the full log.

    ``state_dir`` stores each train's delivered line, each train's earliest poll, and the log.
    A late-arriving snapshot never redelivers a train, but counts it as new if that snapshot is the
    train's earliest. The log is written last, so the next run retries an interrupted batch.
    """
    spark = lines.sparkSession
    delivered = BatchTable(spark, f"{state_dir}/delivered", VALID_LINE_SCHEMA)
    first_polls = BatchTable(
        spark, f"{state_dir}/debuts", "train_id string, polled_at timestamp"
    )
    poll_log = BatchTable(spark, f"{state_dir}/polls", POLL_LOG_SCHEMA)
    batch_id = poll_log.next_number()

    polls = lines.select("polled_at").distinct()
    pending = materialise(
        polls.join(poll_log.read(before=batch_id), "polled_at", "left_anti")
    )
    min_poll_micros = pending.agg(F.min(F.unix_micros("polled_at"))).first()[0]
    if min_poll_micros is not None:
        recent_lines = lines.where(
            F.col("polled_at") >= F.timestamp_micros(F.lit(min_poll_micros))
        )
        new_lines = Lookup.measure(pending).join(
            recent_lines, ["polled_at"], "left_semi"
        )
        with cached(validate_lines(new_lines)) as validated:
            deduped = first_seen(split_rejects(validated)[0], TRAIN_KEY, FEED_ORDER)
            deduped = deduped.join(
                _earliest_polls(first_polls.read(before=batch_id)), "train_id", "left"
            )
            updates = materialise(deduped.where("debut IS NULL OR polled_at < debut"))
            delivered.write(updates.where("debut IS NULL").drop("debut"), batch_id)
            first_polls.write(updates.select("train_id", "polled_at"), batch_id)
            poll_log.write(_summarise_polls(validated), batch_id)

    counts = (
        _earliest_polls(first_polls.read())
        .groupBy("debut")
        .count()
        .toDF("polled_at", "new_trains")
    )
    poll_stats = (
        poll_log.read().join(counts, "polled_at", "left").fillna({"new_trains": 0})
    )
    poll_stats = materialise(poll_stats.withColumn("poll_day", utc_day("polled_at")))
    totals = sum_before(
        poll_stats, [], ["poll_day", "polled_at"], "new_trains", "seen_trains"
    )
    return totals.withColumn("seen_trains", F.expr("seen_trains + new_trains")).drop(
        "poll_day"
    )


def _earliest_polls(first_polls: DataFrame) -> DataFrame:
    return first_polls.groupBy("train_id").agg(F.min("polled_at").alias("debut"))


def _summarise_polls(validated: DataFrame) -> DataFrame:
    return (
        validated.groupBy(
            "polled_at", F.expr("if(reason IS NULL, train_id, NULL) AS train_id")
        )
        .agg(F.count("*").alias("lines"))
        .groupBy("polled_at")
        .agg(
            F.sum("lines").alias("line_count"),
            F.expr("sum(if(train_id IS NULL, 0, lines)) AS valid_lines"),
            F.count("train_id").alias("trains"),
        )
    )


def write_daily_feeds(lines: DataFrame, path: str, day: date | None = None) -> None:
    """Write the last snapshot of each UTC day, or only of ``day``, as CSV.

    Other partitions are preserved. A day whose last snapshot has no runs gets an empty partition.
    """
    if day:
        start = F.lit(f"{day} 00:00:00Z").cast("timestamp")
        end = F.lit(f"{day} 23:59:59.999999Z").cast("timestamp")
        lines = lines.where(F.col("polled_at").between(start, end))
    last_polls = materialise(
        lines.groupBy(utc_day("polled_at").alias("day"))
        .agg(F.max("polled_at").alias("polled_at"))
        .select("polled_at", snapshot_day("day").alias("day_key"))
    )
    parsed = parse_fields(
        Lookup.measure(last_polls).join(lines, ["polled_at"], "inner")
    )
    runs = parsed.where(
        f"field_count >= {len(RUN_FIELDS)} AND train_id != '{WIRE_KEYS['train_id']}'"
    )
    write_fn = partial(
        write_history, runs.select("day_key", *RUN_FIELDS), path, ["day_key"]
    )
    partitions = [
        f"day_key={row.day_key}"
        for row in collect_small(last_polls.select("day_key"), "days")
    ]
    for stale_path in Folder(lines.sparkSession, path).left_untouched(
        partitions, write_fn
    ):
        write_history(runs.select(*RUN_FIELDS).limit(0), stale_path)


def read_daily_feeds(
    spark: SparkSession, path: str, day_key: str | None = None
) -> DataFrame:
    """Read the output of ``write_daily_feeds``, optionally pruned to one ``day_key`` partition."""
    schema = ", ".join(f"{name} string" for name in (*RUN_FIELDS, "day_key"))
    runs = spark.read.options(**CSV_DIALECT).csv(path, schema, multiLine=True)
    if day_key:
        runs = runs.where(F.col("day_key") == day_key)
    return runs.select("day_key", *RUN_FIELDS).fillna("")


@query
def region_delay_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay by departure region for the lines ingestion would publish.

    One row per region. Needs neither the topic nor the index, so it also checks the raw feed.
    """
    regions = build_region_lookup(read_table(spark, data_dir, "station_regions"))
    return first_seen_delay_by_region(
        read_table(spark, data_dir, "feed_lines"), regions
    )


@query
def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed lines that fail validation, with the rejection reason.

    One row per invalid line. Valid lines and rejects are both stored and reconciled with the input.
    """
    lines = read_table(spark, data_dir, "feed_lines")
    return validate_feed(lines, get_output_dir(spark, "validated-feed"))[1]


@query
def new_trains_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled ingestion log, with line, train and new-train counts per poll.

    One row per snapshot. Consecutive polls without new trains indicate a stale feed.
    """
    lines = read_table(spark, data_dir, "feed_lines")
    return ingest_new_polls(lines, get_output_dir(spark, "polls"))


@query
def combine_daily_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a CSV history from each day's final snapshot.

    One row per complete line, read back from the files. The final snapshot has the most up-to-date
    delays, so it is the best one for training.
    """
    output_dir = get_output_dir(spark, "daily-feeds")
    write_daily_feeds(read_table(spark, data_dir, "feed_lines"), output_dir)
    return read_daily_feeds(spark, output_dir)
