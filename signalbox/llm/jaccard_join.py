"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Count segment subsets to prune most documents, and deduplicate identical sets into one node.
2. Index the remaining subsets and their one-deletion neighbourhoods; select the cheapest probes.
3. Verify candidate pairs on their actual words, starting with the pairs within each block.
4. Verify the candidates that are still in different components, one tile (block pair) at a time.

Candidate pairs are never materialized as rows, and step 4 skips pairs within the same component.
The cost of a near-duplicate cluster is therefore linear in its size, and each task holds at most
two blocks.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm.arrays import Ragged
from signalbox.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from signalbox.llm.jaccard_index import (
    build_index,
    compute_fingerprints,
    compute_set_stats,
)
from signalbox.llm.segments import (
    SimilarityRule,
    build_candidate_matrix,
    compute_intersection_sizes,
)
from signalbox.llm.tables import (
    join_annotations,
    checkpoint,
    select_id_and_text,
    read_corpus_table,
)
from signalbox.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    make_text_udf,
    slice_by_weight,
    iter_key_groups,
)
from signalbox.operators.lookup import salted_join
from signalbox.operators.running import sum_before

BLOCK_BYTES = 512 * 1024
# Minimum document weight in bytes, which also caps the number of rows per block.
_MIN_WEIGHT = 1024
_NUM_REPRESENTATIVES = 16
_EDGE_COUNT_SCHEMA = "fingerprint binary, n_links long"


def group_by_jaccard(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicates and return ``(doc_id, n_shingles, component_id)`` for every row.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. Each text is represented by its
    set of shingles, or by its whole word sequence if it is shorter than one shingle. Two texts
    match if their Jaccard similarity is at least ``threshold``. Matches form the edges of a graph,
    and ``component_id`` is the minimum id in the document's connected component.

    ``count_links`` adds ``n_links``, the number of other rows that a row matches directly. Exact
    duplicates are counted without being compared, but a group of near-duplicates then takes time
    quadratic in its size, in tasks of two blocks each.

    Texts that are null or contain no words never match. Neither do rows with a null id, whose
    component is null. Rows that share an id are treated as one document, which can match through
    any of its texts. Texts are never truncated.
    """
    rule = SimilarityRule(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    texts = select_id_and_text(docs, id_col, text_col)
    set_stats = compute_set_stats(texts, rule)
    rows = set_stats.where("n_shingles IS NOT NULL").select(
        "doc_id", "n_shingles", "fingerprint"
    )
    fingerprints = rows.where("fingerprint IS NOT NULL").drop("n_shingles")
    nodes = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    duplicates = salted_join(fingerprints, nodes, ["fingerprint"]).where(
        "doc_id != node"
    )

    weight = F.greatest(F.octet_length("text"), F.lit(_MIN_WEIGHT)).cast("long")
    entries = build_index(texts, set_stats, nodes, rule).withColumn("weight", weight)
    initial_components = connected_components(_find_edges_within_blocks(entries, rule))
    cross_edges = checkpoint(
        _find_edges_between_blocks(entries, initial_components, rule)
    )
    components = connected_components(
        initial_components.union(cross_edges).union(duplicates.select("doc_id", "node"))
    )
    columns = ["doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"]
    if count_links:
        rows = salted_join(
            rows, _count_edges_per_set(entries, fingerprints, rule), ["fingerprint"]
        )
        columns.append("coalesce(n_links, 0) AS n_links")
    return rows.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", **options
) -> DataFrame:
    """Keep the rows with the minimum id in each ``group_by_jaccard`` group.

    Rows with a null id are also kept. Retained rows are returned unchanged.
    """
    groups = group_by_jaccard(docs, id_col=id_col, **options)
    duplicate_ids = checkpoint(
        groups.where("doc_id != component_id").select(F.col("doc_id").alias(id_col))
    )
    return join_annotations(docs, duplicate_ids, [id_col], "left_anti").select(
        docs["*"]
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_by_jaccard(docs, shingle_words=4, threshold=0.85)


def _find_edges_within_blocks(entries: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Sort entries by ``family``, split them into blocks and find the edges within each block.

    A ``family`` that spans several blocks is emitted twice, in independent orders, so that the
    edges connect across block boundaries. A small sample of each long posting list is emitted a
    third time, in case one cluster is split over several ``family`` values. Any connections missed
    here are found by ``_find_edges_between_blocks``.
    """
    is_large = F.col("crowd_size") * F.col("weight") > BLOCK_BYTES // 8
    is_representative = is_large & (
        F.pmod(F.xxhash64("node"), F.col("crowd_size") + 1) < _NUM_REPRESENTATIVES
    )
    replica_ids = F.sequence(
        F.lit(0), is_large.cast("int") + is_representative.cast("int")
    )
    replicated = entries.withColumn("deal", F.explode(replica_ids)).withColumns(
        {
            "family": F.expr("if(deal < 2, family, crowd)"),
            "draw": F.xxhash64("node", "deal"),
            "component": F.col("node"),
        }
    )

    def verify_blocks(batches: Batches) -> Iterator[Columns]:
        for block in slice_by_weight(
            batches, lambda rows: rows["weight"].to_numpy(), BLOCK_BYTES
        ):
            yield _find_verified_edges(block, rule)

    return map_batches(
        _range_partition_and_sort(replicated, "deal", "family", "draw"),
        verify_blocks,
        EDGE_SCHEMA,
    )


def _find_edges_between_blocks(
    entries: DataFrame, components: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Find edges between ``components`` by verifying every candidate pair that spans two."""
    tiles = _assign_tiles(entries, components, "component")
    return _map_tiles(tiles, partial(_find_verified_edges, rule=rule), EDGE_SCHEMA)


def _count_edges_per_set(
    entries: DataFrame, fingerprints: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return ``(fingerprint, n_links)`` for each distinct shingle set.

    Each set is treated as a singleton component so that no pair is skipped.
    """
    fingerprint_udf = make_text_udf(
        entries.sparkSession,
        lambda texts: compute_fingerprints(rule.hashed_sets(texts)),
        "binary",
    ).asNondeterministic()
    row_counts = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    distinct_entries = checkpoint(
        entries.withColumn("fingerprint", fingerprint_udf("text"))
        .dropDuplicates(["fingerprint"])
        .join(row_counts, "fingerprint")
        .withColumn("node", F.monotonically_increasing_id())
    )
    singleton_components = distinct_entries.selectExpr("node", "node AS component")
    tiles = _assign_tiles(
        distinct_entries, singleton_components, "fingerprint", "copies", "block"
    )
    near_counts = _map_tiles(
        tiles, partial(_count_tile_edges, rule=rule), _EDGE_COUNT_SCHEMA
    )
    exact_counts = row_counts.selectExpr("fingerprint", "copies - 1")
    return checkpoint(
        near_counts.union(exact_counts)
        .groupBy("fingerprint")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _assign_tiles(
    entries: DataFrame, components: DataFrame, *columns: str
) -> DataFrame:
    """Replicate each entry to every block pair ``(low, high)`` in which it may have a match."""
    block_assignments = _assign_blocks(entries, components)
    block_entries = entries.join(block_assignments, "node")
    index_keys = entries.select("node", "probes", "listed").join(
        block_assignments, "node"
    )
    return (
        block_entries.join(_block_partners(index_keys), "block")
        .where("arrays_overlap(lists, concat(probes, listed))")
        .selectExpr(
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            *(*columns, "text", "probes", "listed"),
        )
    )


def _map_tiles(
    tiles: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    def process_partition(batches: Batches) -> Iterator[Columns]:
        return map(func, iter_key_groups(batches, "low", "high"))

    by_tile = tiles.repartition("low", "high").sortWithinPartitions("low", "high")
    return map_batches(by_tile, process_partition, schema)


def _range_partition_and_sort(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def _assign_blocks(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(node, component, block)``, packed so that large components get dedicated blocks."""
    nodes = (
        entries.select("node", "family", "weight")
        .unionByName(components, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min("family").alias("family"),
            F.sum("weight").alias("weight"),
            F.coalesce(F.min("component"), "node").alias("component"),
        )
    )
    order_cols = {
        "part": F.spark_partition_id(),
        "rank": F.monotonically_increasing_id(),
    }
    sorted_nodes = checkpoint(
        _range_partition_and_sort(nodes, "family", "component", "node").withColumns(
            order_cols
        )
    )
    offsets = sum_before(sorted_nodes, [], list(order_cols), "weight", "filled")
    return checkpoint(
        offsets.selectExpr("node", "component", f"filled div {BLOCK_BYTES} AS block")
    )


def _block_partners(index_keys: DataFrame) -> DataFrame:
    """Return ``(block, partner, lists)`` for blocks that share multi-component posting lists.

    Blocks whose postings all belong to a list's main component are paired only with blocks that
    have postings outside it.
    """
    postings = index_keys.selectExpr(
        "block",
        "component",
        "stack(2, true, probes, false, listed) AS (probing, lists)",
    ).selectExpr("block", "component", "probing", "explode(lists) AS list")
    block_stats = postings.groupBy("list", "block").agg(
        F.min("component").alias("least"),
        F.max("component").alias("greatest"),
        F.bool_or("probing").alias("probing"),
        F.bool_or(~F.col("probing")).alias("listed"),
        F.count("*").alias("members"),
    )
    block_stats = checkpoint(block_stats)
    candidate_lists = (
        block_stats.groupBy("list")
        .agg(
            F.expr(
                "min(least) < max(greatest) AND bool_or(probing) AND bool_or(listed) AS open"
            ),
            F.expr("max_by(least, if(least = greatest, members, 0)) AS main"),
        )
        .where("open")
    )
    block_stats = checkpoint(
        join_annotations(block_stats, checkpoint(candidate_lists), ["list"], "inner")
    )
    non_main_blocks = block_stats.where("least != main OR greatest != main")
    block_pairs = (
        non_main_blocks.alias("a")
        .join(block_stats.alias("b"), "list")
        .where("a.probing AND b.listed OR a.listed AND b.probing")
        .where("least(a.least, b.least) < greatest(a.greatest, b.greatest)")
        .selectExpr(
            "list", "stack(2, a.block, b.block, b.block, a.block) AS (block, partner)"
        )
    )
    return block_pairs.groupBy("block", "partner").agg(
        F.collect_set("list").alias("lists")
    )


def _find_verified_edges(rows: pa.RecordBatch, rule: SimilarityRule) -> Columns:
    """Return the verified edges within a batch of entries, at most one per component."""
    components = rows["component"].to_numpy()
    left, right = _find_matching_pairs(rows, components, rule)
    return build_star_edges(components[left], components[right])


def _count_tile_edges(tile: pa.RecordBatch, rule: SimilarityRule) -> Columns:
    """Count the rows that each shingle set matches within a tile.

    Pairs from the same block are counted only in that block's diagonal tile (``low == high``).
    """
    is_diagonal = tile["low"][0] == tile["high"][0]
    group_ids = np.arange(len(tile)) if is_diagonal else tile["block"].to_numpy()
    left, right = _find_matching_pairs(tile, group_ids, rule)
    row_counts = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, left, row_counts[right])
    np.add.at(n_links, right, row_counts[left])
    matched_indices = np.flatnonzero(n_links)
    return tile["fingerprint"].take(matched_indices), n_links[matched_indices]


def _find_matching_pairs(
    rows: pa.RecordBatch, group_ids: np.ndarray, rule: SimilarityRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of candidate pairs that differ in ``group_ids`` and satisfy ``rule``."""
    candidates = build_candidate_matrix(
        Ragged.of_lists(rows["probes"]), Ragged.of_lists(rows["listed"])
    )
    candidates &= group_ids[:, None] != group_ids
    candidate_indices = np.flatnonzero(candidates.any(axis=1))
    left, right = np.nonzero(
        np.triu(candidates[np.ix_(candidate_indices, candidate_indices)])
    )
    sets = rule.exact_sets(rows["text"].take(candidate_indices))
    overlaps = compute_intersection_sizes(sets, left, right)
    is_match = rule.holds(overlaps, sets.lengths[left] + sets.lengths[right] - overlaps)
    return candidate_indices[left[is_match]], candidate_indices[right[is_match]]
