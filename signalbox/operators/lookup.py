"""Many-to-one joins that handle skewed join keys, such as hub stations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
NUM_SALT_BUCKETS = 64
MAX_HOT_KEYS = 2000


def estimate_size_bytes(table: DataFrame) -> Column:
    """Return an aggregate for an upper bound on a table's in-memory size in bytes."""
    string_sizes = [
        f"octet_length(`{name}`)"
        for name, t in table.dtypes
        if t in ("string", "binary")
    ]
    nested_sizes = [
        f"8L * octet_length(string(`{name}`))" for name, t in table.dtypes if "<" in t
    ]
    sizes = [
        f"{16 * len(table.columns) + 8}L",
        *(f"coalesce({size}, 0)" for size in string_sizes + nested_sizes),
    ]
    return F.expr(f"coalesce(sum({' + '.join(sizes)}), 0)")


@dataclass(frozen=True)
class Lookup:
    """A lookup table with an upper bound on its size in bytes."""

    table: DataFrame
    size: int

    @classmethod
    def measure(cls, table: DataFrame) -> "Lookup":
        """Estimate a table's size with one small job. Materialise expensive tables first."""
        return cls(table, table.agg(estimate_size_bytes(table)).first()[0])

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= BROADCAST_LIMIT_BYTES

    def narrow(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply ``transform``, which must not enlarge the table, and reuse the size estimate."""
        return Lookup(transform(self.table), self.size)

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        """Join ``rows`` to the table; ``how`` is inner or one of the left joins.

        A small table is broadcast to avoid shuffling ``rows``. Otherwise hot keys, such as hub
        stations, are salted, and only their lookup entries are replicated across salt buckets.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(on), how)
        num_salts = F.when(_is_hot_key(rows, on), NUM_SALT_BUCKETS).otherwise(1)
        replicated = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
        return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _is_hot_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """Flag the most frequent keys in ``rows``. In a stream any key may be hot, so flag them all."""
    if rows.isStreaming:
        return F.lit(True)
    key_hash = f"xxhash64({', '.join(f'string(`{name}`)' for name in on)})"
    counts = (
        rows.groupBy(F.expr(key_hash)).count().where(F.col("count") > NUM_SALT_BUCKETS)
    )
    hot_keys = [
        f"{value}L" for value, _ in counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
    return (
        F.expr(f"{key_hash} IN ({', '.join(hot_keys)})") if hot_keys else F.lit(False)
    )


def salted_join(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join distinct ``rows`` to a table that may be equally large, salting the join key.

    Entries are replicated only for the salts that occur for their key, so rare keys need few copies
    and hot keys are spread over many tasks. ``rows`` is scanned twice, so materialise it first.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), NUM_SALT_BUCKETS)
    )
    replicated = salted.select(*on, "_salt").distinct().join(table, list(on))
    return salted.join(replicated, [*on, "_salt"], "left").drop("_salt")
