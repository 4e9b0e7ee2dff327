"""Temporal joins and interval aggregations.

Each operator partitions by key and time block, and pre-aggregates or salts rows with the same
timestamp, to avoid skew from hub stations and rush hours. None materialises pairs of rows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.times import HOUR, floor_time, to_micros, shift
from signalbox.operators.lookup import Lookup
from signalbox.operators.running import sum_before
from signalbox.workspace import materialise

CROWDED_BLOCK = 20_000
# Larger groups duplicate fewer events in the shuffle, but spread a hot key over fewer tasks.
HALF_BLOCKS_PER_GROUP = 4


def as_of_join(
    rows: DataFrame, offers: DataFrame, keys: Sequence[str], at: str, max_age: timedelta
) -> DataFrame:
    """Join each row to the latest ``offer`` for its key that is valid at time ``at``, or null.

    ``offers`` contains the join keys, an ``offer`` struct whose first field is the timestamp
    ``made_at``, and ``opens_at``, which must not precede ``made_at``. An offer is valid from
    ``opens_at`` to ``made_at + max_age``, both inclusive. Ties are broken by the struct's
    remaining fields, in descending order.

    Rows and offers are unioned, partitioned by key and time block, and sorted by time. A running
    maximum then forward-fills each offer to subsequent rows.
    """
    expires_at = shift("offer.made_at", max_age)
    blocks = F.array_distinct(
        F.array(floor_time("opens_at", max_age), floor_time(expires_at, max_age))
    )
    offer_events = offers.where(F.col("opens_at") <= expires_at).select(
        *keys, F.col("opens_at").alias(at), F.explode(blocks).alias("block"), "offer"
    )
    requests = rows.withColumns(
        {"block": floor_time(at, max_age), "is_request": F.lit(True)}
    )
    events = _union_and_salt(requests, offer_events, [*keys, "block"], at)
    latest_offer = F.max("offer").over(
        Window.partitionBy(*keys, "block", "share").orderBy(at)
    )
    return (
        events.withColumn("offer", latest_offer)
        .where("is_request")
        .select(
            *rows.columns,
            F.when(F.col(at) <= expires_at, F.col("offer")).alias("offer"),
        )
    )


def _union_and_salt(
    requests: DataFrame, offers: DataFrame, block: list[str], at: str
) -> DataFrame:
    """Union requests and offers, adding a salt column ``share`` to split skewed blocks.

    Requests in a skewed block are hashed into several salt buckets, and the maximum offer at each
    timestamp is replicated to every bucket.
    """
    events = requests.unionByName(offers, allowMissingColumns=True)
    salt_counts = events.groupBy(*block).agg(
        F.ceil(F.count("*") / CROWDED_BLOCK).alias("shares")
    )
    skewed_blocks = Lookup.measure(materialise(salt_counts.where("shares > 1")))
    if not skewed_blocks.size:
        return events.withColumn("share", F.lit(0))
    num_salts = F.coalesce("shares", F.lit(1))
    request_salt = F.pmod(F.xxhash64(*requests.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    latest_offers = offers.groupBy(*block, at).agg(F.max("offer").alias("offer"))
    salted_requests = skewed_blocks.join(requests, block).withColumn(
        "share", request_salt
    )
    replicated_offers = skewed_blocks.join(latest_offers, block).withColumn(
        "share", all_salts
    )
    return salted_requests.unionByName(replicated_offers, allowMissingColumns=True)


def count_pairs_in_window(
    windows: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    width: timedelta,
    relative: bool = False,
) -> DataFrame:
    """Count the (window, point) pairs per key where the point falls within the window.

    Both inputs contain the keys, a timestamp ``at`` and a numeric ``level``. A window covers ``at``
    to ``at + width``, both inclusive. ``pairs`` is the total count, and ``below`` counts the pairs
    where the point's level is strictly less than the window's. With ``relative``, each level is an
    offset in microseconds from its row's ``at``. Offsets repeat far more often than timestamps, so
    they compress better in the shuffle.

    Time is divided into blocks of ``width``, so a window covers the tail of one block and the head
    of the next. Within each half-block, timestamps are ranked and the ranks recursively bisected.
    Each pair is split by exactly one bisection, where a running sum ordered by level counts it.
    """
    events = (
        windows.withColumn("is_window", F.lit(True))
        .unionByName(points.withColumn("is_window", F.lit(False)))
        .groupBy(*keys, "is_window", F.unix_micros("at").alias("at"), "level")
        .agg(F.count("*").alias("weight"))
    )
    half_blocks = _explode_to_half_blocks(events, keys, to_micros(width))
    if relative:
        half_blocks = half_blocks.withColumn("level", F.expr("at + level"))
    half_block_keys = ["half", *keys, "stretch"]
    half_spec = Window.partitionBy(*half_block_keys)
    slot_bounds = {
        "first_point": F.min(F.expr("if(is_window, NULL, slot)")).over(half_spec),
        "last_window": F.max(F.expr("if(is_window, slot, NULL)")).over(half_spec),
    }
    bisections = (
        half_blocks.withColumn(
            "slot", F.dense_rank().over(half_spec.orderBy("reach", "is_window")) - 1
        )
        .withColumns(slot_bounds)
        .where("slot BETWEEN first_point AND last_window")
        .withColumn(
            "depth", F.expr("explode(sequence(0, length(bin(last_window)) - 1))")
        )
        .where("is_window = (getbit(slot, depth) = 1)")
        .selectExpr(
            *half_block_keys,
            "shiftleft(shiftright(slot, depth) | 1, depth) AS middle_slot",
            "level",
            "if(is_window, weight, 0) AS windows",
            "if(is_window, 0, weight) AS points",
        )
    )
    # Window rows have points = 0, so they sort before points of equal level and exclude ties.
    level_spec = Window.partitionBy(*half_block_keys, "middle_slot").orderBy(
        "level", "points"
    )
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    point_counts = bisections.withColumns(
        {
            "inside": F.sum("points").over(level_spec.rowsBetween(start, end)),
            "lower": F.sum("points").over(
                level_spec.rowsBetween(start, Window.currentRow)
            ),
        }
    )
    return (
        point_counts.where("windows > 0 AND inside > 0")
        .groupBy(*keys)
        .agg(
            F.expr("sum(windows * inside) AS pairs"),
            F.expr("sum(windows * lower) AS below"),
        )
    )


def _explode_to_half_blocks(
    events: DataFrame, keys: Sequence[str], width_micros: int
) -> DataFrame:
    """Explode each event into one row per half-block ``half``, with ``reach`` as its sort key.

    The head of block n is half 2n and its tail is 2n + 1, so an event's half-blocks are adjacent.
    Events are repartitioned by key and half-block group (``stretch``) before being duplicated, so
    only those spanning two groups are shuffled twice. Timestamps are encoded as offsets from the
    start of their group during the shuffle.
    """
    offset = f"pmod(at, {width_micros})"
    tail = f"((at - {offset}) div {width_micros} * 2 + 1)"
    head = f"({tail} + if(is_window, 1, -1))"
    group_ids = F.array(
        *(F.expr(f"{half} div {HALF_BLOCKS_PER_GROUP}") for half in (tail, head))
    )
    group_start = F.col("stretch") * (width_micros * HALF_BLOCKS_PER_GROUP // 2)
    # Rows are exploded after this shuffle, so AQE must not coalesce partitions that look small.
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        events.withColumn("stretch", F.explode(F.array_distinct(group_ids)))
        .withColumn("at", F.col("at") - group_start)
        .repartition(num_partitions, *keys, "stretch")
        .withColumn("at", F.col("at") + group_start)
        .selectExpr(
            "*", f"stack(2, {tail}, -{offset}, {head}, {offset}) AS (half, reach)"
        )
        .where(f"half div {HALF_BLOCKS_PER_GROUP} <=> stretch")
    )


def count_open_intervals_at_starts(
    intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the open intervals (``open_spans``) for each key and interval start time ``at``.

    Intervals are half-open, ``[starts_at, ends_at)``, and ``ends_at`` must be after ``starts_at``.
    """
    deltas = materialise(
        intervals.selectExpr(
            *keys, "stack(2, starts_at, 1, ends_at, -1) AS (at, change)"
        )
        .groupBy(*keys, "at")
        .agg(F.sum("change").alias("change"), F.expr("max(change) > 0 AS is_start"))
    ).withColumn("hour", floor_time("at", HOUR))
    totals = sum_before(deltas, keys, ["hour", "at"], "change", "open_before")
    return totals.where("is_start").selectExpr(
        *keys, "at", "open_before + change AS open_spans"
    )


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: timedelta,
    **measures: Column,
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap`` apart and aggregate ``measures``.

    All intervals for a key are processed in one task, so pre-aggregate them to one per period of
    length ``gap``. Their count is then bounded by the time range rather than the data volume.
    """
    window_spec = Window.partitionBy(*keys).orderBy(start, end)
    max_previous_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("after_gap", F.col(start) > shift(max_previous_end, gap))
        .withColumn("gaps_passed", F.count_if("after_gap").over(window_spec))
        .groupBy(*keys, "gaps_passed")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(agg_expr.alias(name) for name, agg_expr in measures.items()),
        )
        .drop("gaps_passed")
    )
