"""Group records by hash key at a scale of one record per word in the corpus.

The overhead of one Spark row per hash would far exceed the hash itself. Instead, each task sorts
its records, buckets them by the leading key bits and emits one compressed block (pack) per bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.llm.arrays import argsort_hashes, run_offsets
from signalbox.llm.tasks import (
    Batches,
    Columns,
    arrow_schema,
    to_record_batch,
    map_batches,
    iter_key_groups,
)

BUCKET_RECORDS = 1 << 18
# Each task splits its records into at most 2 ** FAN_OUT_BITS packs to avoid very small packs.
# Higher bucket counts require an additional shuffle.
FAN_OUT_BITS = 14

_PACK_SCHEMA = "bucket long, pack binary"


def group_records(
    rows: DataFrame,
    map_fn: Callable[[Batches], Iterable[np.ndarray | Columns]],
    reduce_fn: Callable[[np.ndarray], Iterable[Columns]],
    *,
    combine: Callable[[np.ndarray], tuple[Columns, np.ndarray]] | None = None,
    record: np.dtype,
    expected: int,
    schema: str,
) -> DataFrame:
    """Group records by ``key``, an unsigned 64-bit hash.

    ``map_fn`` yields record arrays sorted by key, and may also yield final result rows.
    Before each shuffle, ``combine`` pre-aggregates hot keys into result rows and a few remaining
    records to reduce skew. ``reduce_fn`` receives one bucket at a time, sorted by key.
    ``expected`` is the estimated record count. Each partition of ``rows`` must have a deterministic
    order, so that a retried task produces the same packs.
    """
    total_bits = max((expected // BUCKET_RECORDS).bit_length(), 1)
    stage_bits = [*range(FAN_OUT_BITS, total_bits, FAN_OUT_BITS), total_bits]
    result_schema = arrow_schema(schema)

    def combine_and_pack(
        item: np.ndarray | Columns, bucket_bits: int
    ) -> Iterator[Columns]:
        should_combine = combine and isinstance(item, np.ndarray)
        for part in combine(item) if should_combine else [item]:
            if isinstance(part, np.ndarray):
                yield _pack_records(part, bucket_bits)
            elif len(part[0]):
                yield _pack_result_rows(to_record_batch(part, result_schema))

    def map_partition(batches: Batches) -> Iterator[Columns]:
        for item in map_fn(batches):
            yield from combine_and_pack(item, stage_bits[0])

    def rebucket_partition(batches: Batches, bucket_bits: int) -> Iterator[Columns]:
        for group in iter_key_groups(batches, "bucket", "share"):
            if _is_result_bucket(group):
                yield group["bucket"], group["pack"]
            else:
                yield from combine_and_pack(_unpack_records(group, record), bucket_bits)

    def reduce_partition(batches: Batches) -> Iterator[Columns]:
        for group in iter_key_groups(batches, "bucket"):
            if _is_result_bucket(group):
                for payload in _decompress_packs(group):
                    yield pa.ipc.read_record_batch(
                        pa.py_buffer(payload), result_schema
                    ).columns
            else:
                yield from reduce_fn(_unpack_records(group, record))

    packs_df = map_batches(rows, map_partition, _PACK_SCHEMA)
    for current_bits, next_bits in pairwise(stage_bits):
        salted_df = packs_df.withColumn(
            "share", F.pmod(F.xxhash64("pack"), 1 << total_bits - current_bits)
        )
        shuffled_df = salted_df.repartition("bucket", "share")
        shuffled_df = shuffled_df.sortWithinPartitions("bucket", "share", "pack")
        packs_df = map_batches(
            shuffled_df,
            partial(rebucket_partition, bucket_bits=next_bits),
            _PACK_SCHEMA,
        )
    # Buckets are evenly sized, so round-robin assignment balances partitions better than hashing.
    num_partitions = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 << total_bits
    )
    partitioned_df = packs_df.repartitionById(
        num_partitions, F.pmod("bucket", num_partitions).cast("int")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("bucket"), reduce_partition, schema
    )


def build_sorted_records(
    record: np.dtype, key: np.ndarray, **fields: np.ndarray
) -> np.ndarray:
    """Build a structured array of records, stably sorted by key."""
    order = argsort_hashes(key)
    records = np.empty(len(key), record)
    for name, values in {"key": key, **fields}.items():
        records[name] = values[order]
    return records


def _pack_records(records: np.ndarray, bucket_bits: int) -> Columns:
    """Compress sorted records into one pack per bucket.

    Bytes are transposed (byte 0 of every record, then byte 1, and so on) to improve compression.
    """
    buckets = (records["key"] >> (64 - bucket_bits)).view(np.int64)
    offsets = run_offsets(buckets)
    byte_matrix = records.view(np.uint8).reshape(len(records), records.itemsize)
    compress = zstandard.ZstdCompressor(level=1).compress
    packs = [
        compress(byte_matrix[start:end].T.copy())
        for start, end in pairwise(offsets.tolist())
    ]
    return buckets[offsets[:-1]], packs


def _unpack_records(group: pa.RecordBatch, record: np.dtype) -> np.ndarray:
    byte_planes = [
        np.frombuffer(buf, np.uint8).reshape(record.itemsize, -1)
        for buf in _decompress_packs(group)
    ]
    records = np.concatenate([plane.T.ravel() for plane in byte_planes]).view(record)
    return records.take(argsort_hashes(records["key"].copy()))


def _pack_result_rows(rows: pa.RecordBatch) -> Columns:
    """Pack final result rows under their own negative bucket id to pass through the shuffle."""
    payload = zstandard.compress(rows.serialize(), 1)
    return [~(xxhash.xxh3_64_intdigest(payload) >> 1)], [payload]


def _is_result_bucket(group: pa.RecordBatch) -> bool:
    return group["bucket"][0].as_py() < 0


def _decompress_packs(group: pa.RecordBatch) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, group["pack"].to_pylist())
