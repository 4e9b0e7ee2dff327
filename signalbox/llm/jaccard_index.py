"""Inverted index for the Jaccard join: candidate documents and the posting lists they probe."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.llm.arrays import Ragged, find, argsort_hashes, run_offsets
from signalbox.llm.packs import group_records, build_sorted_records
from signalbox.llm.segments import Cut, SimilarityRule
from signalbox.llm.tables import join_annotations, checkpoint, total
from signalbox.llm.tasks import (
    Batches,
    Columns,
    arrow_schema,
    to_record_batch,
    slice_by_text_bytes,
    iter_key_groups,
)

CHUNK_SHINGLES = 200_000

_SCATTER_BYTES = 4 * 1024 * 1024
_TEXT_BYTES_PER_SEGMENT = 12

_SET_STATS_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, "
    "own_needed long, lower_needed long, own_shared long, lower_shared long"
)
_SEGMENT_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("role", "u1")])
_OWN_BAND, _LOWER_BAND, _ALREADY_COUNTED = range(3)

# Per-chunk signature counts, in order: indexed subsets, indexed deletions, probe-only subsets
# and probe-only deletions.
_SIGNATURE_USAGE_DTYPE = np.dtype(
    [("key", "<u8"), ("chunk", "<i8"), ("least_node", "<i8"), ("counts", "<u4", 4)]
)
_POSTING_SIZES_SCHEMA = (
    "chunk long, key long, subsets long, deletions long, least_node long"
)
_INDEX_ENTRY_SCHEMA = (
    "node long, text binary, family long, crowd long, crowd_size long, "
    "probes array<long>, listed array<long>"
)


def compute_set_stats(texts_df: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Compute each shingle set's size and how many of its segments occur unchanged in another set.

    Each input row yields one row with ``n_shingles``. Additional rows hold partial counts of shared
    segments, to be summed per document.
    """
    return checkpoint(
        group_records(
            texts_df.sortWithinPartitions("doc_id", "text"),
            partial(_scatter_segments, rule=rule),
            lambda records: _count_shared_subsets(records)[:1],
            combine=_count_shared_subsets,
            record=_SEGMENT_DTYPE,
            expected=total(texts_df, "octet_length(text) + 64L")
            // _TEXT_BYTES_PER_SEGMENT,
            schema=_SET_STATS_SCHEMA,
        )
    )


def compute_fingerprints(sets: Ragged) -> pa.Array:
    """Return a 128-bit hash of each shingle set."""
    return pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
    )


def _scatter_segments(
    batches: Batches, rule: SimilarityRule
) -> Iterator[np.ndarray | Columns]:
    for batch in slice_by_text_bytes(batches, _SCATTER_BYTES):
        sets = rule.hashed_sets(batch["text"])
        has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        segments = Cut.of(sets, rule, has_id, has_id)
        roles = np.where(segments.visiting, _LOWER_BAND, _OWN_BAND)
        set_idx = segments.signatures.owners
        doc_ids = batch["doc_id"].fill_null(0).to_numpy()[segments.rows]
        yield build_sorted_records(
            _SEGMENT_DTYPE,
            segments.signatures.values,
            doc_id=doc_ids[set_idx],
            role=roles[set_idx],
        )

        min_shared = np.full((2, len(sets)), np.iinfo(np.int64).max)
        min_shared[roles, segments.rows] = segments.least_equal
        fingerprints = pc.if_else(
            has_id & (sets.lengths > 0), compute_fingerprints(sets), None
        )
        yield batch["doc_id"], sets.lengths, fingerprints, *min_shared, *np.zeros_like(
            min_shared
        )


def _count_shared_subsets(records: np.ndarray) -> tuple[Columns, np.ndarray]:
    """Count shared subsets per document and deduplicate the records by subset key."""
    runs = Ragged(records, run_offsets(records["key"]))
    is_shared = np.repeat(runs.lengths > 1, runs.lengths)
    shared = records.compress(is_shared & (records["role"] != _ALREADY_COUNTED))
    doc_ids, rows = np.unique(shared["doc_id"], return_inverse=True)
    counts = (
        np.bincount(2 * rows + shared["role"], minlength=2 * len(doc_ids))
        .reshape(-1, 2)
        .T
    )
    nulls = pa.nulls(len(doc_ids))
    deduplicated = records.take(runs.offsets[:-1])
    deduplicated["role"][runs.lengths > 1] = _ALREADY_COUNTED
    return (doc_ids, nulls, nulls, nulls, nulls, *counts), deduplicated


def build_index(
    texts_df: DataFrame,
    set_stats_df: DataFrame,
    nodes_df: DataFrame,
    rule: SimilarityRule,
) -> DataFrame:
    """Build an index entry for each node in ``nodes_df`` that may have a match.

    An entry holds the posting lists that contain the document (``listed``) and those it ``probes``.
    In a matching pair, the larger document always probes a list containing the other. ``family`` is
    the most common minimum node across a document's lists, and ``crowd`` is its longest list. Both
    are partitioning hints used to co-locate likely matches.
    """
    candidates_df = checkpoint(
        set_stats_df.groupBy("doc_id")
        .agg(
            F.expr("sum(own_shared) >= min(own_needed) AS own"),
            F.expr("sum(lower_shared) >= min(lower_needed) AS lower"),
            F.max("n_shingles").alias("n_shingles"),
        )
        .where("own OR lower")
        .join(nodes_df.selectExpr("node AS doc_id"), "doc_id", "left_semi")
    )
    num_chunks = total(candidates_df, "n_shingles") // CHUNK_SHINGLES + 1
    chunked_df = checkpoint(
        join_annotations(
            texts_df, candidates_df.drop("n_shingles"), ["doc_id"], "inner"
        )
        .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), num_chunks))
        .repartition("chunk")
        .distinct()
        .sortWithinPartitions("chunk")
    )
    posting_sizes_df = group_records(
        chunked_df,
        partial(_scatter_signature_usage, rule=rule),
        _compute_posting_sizes,
        record=_SIGNATURE_USAGE_DTYPE,
        expected=2 * num_chunks * CHUNK_SHINGLES,
        schema=_POSTING_SIZES_SCHEMA,
    )
    schema = arrow_schema(_INDEX_ENTRY_SCHEMA)

    def index_chunk(chunk: pa.Table, posting_sizes: pa.Table) -> pa.Table:
        return pa.table(to_record_batch(_entries(chunk, posting_sizes, rule), schema))

    by_chunk = chunked_df.groupBy("chunk").cogroup(posting_sizes_df.groupBy("chunk"))
    return checkpoint(
        by_chunk.applyInArrow(index_chunk, _INDEX_ENTRY_SCHEMA).where(
            "size(probes) + size(listed) > 0"
        )
    )


def _segment_chunk(chunk: pa.Table, rule: SimilarityRule) -> Cut:
    sets = rule.hashed_sets(chunk["text"].combine_chunks())
    return Cut.of(sets, rule, chunk["own"].to_numpy(), chunk["lower"].to_numpy())


def _scatter_signature_usage(
    batches: Batches, rule: SimilarityRule
) -> Iterator[np.ndarray]:
    for chunk in map(pa.table, iter_key_groups(batches, "chunk")):
        segments = _segment_chunk(chunk, rule)
        keys = np.concatenate([segments.signatures.values, segments.deletions()])
        order = argsort_hashes(keys)
        runs = Ragged(order, run_offsets(keys[order]))
        run_starts = runs.offsets[:-1]
        set_idx = segments.signatures.owners
        is_deletion = order >= len(set_idx)
        set_idx = np.concatenate([set_idx, set_idx[segments.segment_of_shingle]])[order]
        usage_types = 2 * segments.visiting[set_idx] + is_deletion

        usage = np.empty(len(runs), _SIGNATURE_USAGE_DTYPE)
        usage["key"], usage["chunk"] = (
            keys[order[run_starts]],
            chunk["chunk"][0].as_py(),
        )
        usage["least_node"] = np.minimum.reduceat(
            chunk["doc_id"].to_numpy()[segments.rows[set_idx]], run_starts
        )
        usage["counts"] = np.bincount(
            4 * runs.owners + usage_types, minlength=4 * len(runs)
        ).reshape(-1, 4)
        yield usage


def _compute_posting_sizes(usage: np.ndarray) -> Iterator[Columns]:
    """Yield global posting list sizes for each chunk's signatures that produce a candidate pair."""
    runs = Ragged(usage, run_offsets(usage["key"]))
    counts = np.add.reduceat(usage["counts"].astype(np.int64), runs.offsets[:-1])
    min_node = np.minimum.reduceat(usage["least_node"], runs.offsets[:-1])
    subsets, deletions, probe_subsets, _ = counts.T
    has_match = (subsets > 0) & (counts.sum(axis=1) > 1) | (deletions > 0) & (
        probe_subsets > 0
    )
    mask = has_match[runs.owners]
    run_idx = runs.owners[mask]
    keys = usage["key"][mask].view(np.int64)
    yield usage["chunk"][mask], keys, subsets[run_idx], deletions[run_idx], min_node[
        run_idx
    ]


def _entries(chunk: pa.Table, posting_sizes: pa.Table, rule: SimilarityRule) -> Columns:
    """Build a chunk's index entries, allocating probes by cost.

    Subset posting lists are keyed by signature, and deletion lists by its bitwise complement.
    """
    segments = _segment_chunk(chunk, rule)
    nodes = chunk["doc_id"].to_numpy()
    subset_keys = segments.signatures.values.view(np.int64)
    deletion_keys = segments.deletions().view(np.int64)
    rows = segments.rows[segments.signatures.owners]
    indexed = ~segments.visiting[segments.signatures.owners]
    segment_idx = segments.segment_of_shingle

    posting_sizes = posting_sizes.sort_by("key")
    subset_idx, deletion_idx = (
        find(posting_sizes["key"].to_numpy(), keys)
        for keys in (subset_keys, deletion_keys)
    )
    # Unmatched signatures have index -1, which selects the appended zero.
    subsets, deletions, min_node = (
        np.append(posting_sizes[name].to_numpy(), 0)
        for name in ("subsets", "deletions", "least_node")
    )
    exact_cost = (subsets[subset_idx] - indexed).clip(min=0)
    insert_cost = deletions[subset_idx]
    delete_cost = subsets[deletion_idx]
    allocation = segments.allocate(
        exact_cost,
        insert_cost + np.bincount(segment_idx, delete_cost, len(subset_keys)),
    )

    def collect_keys(
        *selections: tuple[np.ndarray, np.ndarray, np.ndarray]
    ) -> pa.Array:
        keys = np.concatenate([keys[mask] for keys, _, mask in selections])
        row_indices = np.concatenate(
            [row_indices[mask] for _, row_indices, mask in selections]
        )
        return Ragged.of_owners(keys, row_indices, len(nodes)).to_lists()

    probe_keys = collect_keys(
        (subset_keys, rows, (allocation > 0) & (exact_cost > 0)),
        (~subset_keys, rows, (allocation == 2) & (insert_cost > 0)),
        (
            deletion_keys,
            rows[segment_idx],
            (allocation[segment_idx] == 2) & (delete_cost > 0),
        ),
    )
    index_keys = collect_keys(
        (subset_keys, rows, indexed & (subset_idx >= 0)),
        (~deletion_keys, rows[segment_idx], indexed[segment_idx] & (deletion_idx >= 0)),
    )
    eligible = (subset_idx >= 0) & (
        np.bincount(segment_idx, minlength=len(subset_keys)) > 0
    )
    locality_hint = _most_frequent(
        rows[eligible], min_node[subset_idx[eligible]], nodes
    )
    list_sizes, (longest_key, longest_size) = eligible * subsets[subset_idx], np.zeros(
        (2, len(nodes)), np.int64
    )
    np.maximum.at(longest_size, rows, list_sizes)
    is_longest = list_sizes == longest_size[rows]
    longest_key[rows[is_longest]] = subset_keys[is_longest]
    return (
        nodes,
        chunk["text"].combine_chunks(),
        locality_hint,
        longest_key,
        longest_size,
        probe_keys,
        index_keys,
    )


def _most_frequent(
    rows: np.ndarray, values: np.ndarray, defaults: np.ndarray
) -> np.ndarray:
    order = np.lexsort((values, rows))
    offsets = run_offsets(rows[order], values[order])
    ranked = order[offsets[:-1]][np.argsort(-np.diff(offsets), kind="stable")]
    unique_rows, top_idx = np.unique(rows[ranked], return_index=True)
    modes = defaults.copy()
    modes[unique_rows] = values[ranked[top_idx]]
    return modes
