"""Cluster near-duplicate embeddings with random-hyperplane locality-sensitive hashing (LSH).

Identical vectors are deduplicated first. Each hash table then buckets vectors by the signs of a few
projections, and cosine similarity is computed only within buckets. A matching pair is counted in
the first table where it collides, so pairs never need to be materialized. Only the sign bits are
replicated to every table; full vectors are joined in where the bits indicate a candidate match.

Hot buckets are split into blocks that are compared pairwise. Most hot buckets hold a tight
cluster: by the triangle inequality, vectors within half the threshold angle of its centroid all
match each other, so they are counted as a clique without being compared.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbox.llm.components import connected_components
from signalbox.llm.sign_hashing import NO_CLIQUE, SignHashing, iter_unit_vectors
from signalbox.llm.tables import checkpoint, read_corpus_table
from signalbox.llm.tasks import Columns, map_batches, ship_package, iter_key_groups
from signalbox.operators.lookup import Lookup, salted_join

# Target mean bucket size, which determines the number of signature bits.
MEAN_BUCKET = 256
BLOCK_VECTORS = 1024
# Maximum number of hot buckets checked for cliques, largest first. The rest are compared in full.
MAX_CLIQUES = 64

_ANGLE_MARGIN = 1e-6
_MATCH_SCHEMA = "vector_no long, n_links long, node long, partner long"


def group_similar_embeddings(
    df: DataFrame,
    *,
    threshold: float = 0.95,
    miss_rate: float = 0.001,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster embeddings and return ``(vec_id, n_links, component_id, kept)`` for every row.

    Two rows match if their double-precision cosine similarity is at least ``threshold``. There are
    no false positives. A pair exactly at the threshold is missed with probability ``miss_rate``,
    and more similar pairs far less often. ``n_links`` counts a row's matches, ``component_id`` is
    the minimum ID in its connected component, and ``kept`` flags the rows with that ID.

    Null, empty and zero vectors, and those with a null or non-finite element, have no matches.
    Vectors of different dimensions never match. Rows with a null ID have no matches and are kept.
    Every row counts as a separate vector, so duplicate rows match each other.
    """
    if not 0 < threshold < 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    ship_package(df.sparkSession)
    vectors_df = _fingerprint_vectors(df, id_col, vector_col)
    distinct_df = checkpoint(
        vectors_df.where("identity IS NOT NULL")
        .groupBy("identity", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("vector_no", F.monotonically_increasing_id())
    )
    num_bits = max((distinct_df.count() // MEAN_BUCKET).bit_length(), 1)
    lsh = SignHashing.with_bits(num_bits, threshold, miss_rate, seed)
    hashed_df = _add_lsh_signatures(distinct_df.drop("identity"), lsh)
    matches_df = checkpoint(
        _compare_in_buckets(hashed_df, lsh).union(_get_clique_matches(hashed_df))
    )
    components_df = connected_components(
        matches_df.where("node != partner").select("node", "partner")
    )

    counts_df = matches_df.groupBy("vector_no").agg(F.sum("n_links").alias("n_links"))
    clusters_df = distinct_df.join(counts_df, "vector_no", "left").join(
        components_df, "node", "left"
    )
    clusters_df = clusters_df.selectExpr(
        "identity",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(component, node) AS component",
    )
    return salted_join(
        checkpoint(vectors_df.drop("vector")), clusters_df, ["identity"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each embedding's match count and cluster at a cosine similarity threshold of 0.95."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def _fingerprint_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``(vec_id, vector, identity)``, where ``identity`` is a 128-bit hash of the vector.

    The hash is null for rows that cannot match because of a null ID or an invalid vector.
    """
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")
    )
    is_valid = F.expr(
        "vec_id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    fingerprint = F.struct(F.xxhash64("vector"), F.xxhash64(F.size("vector"), "vector"))
    return vectors_df.withColumn("identity", F.when(is_valid, fingerprint))


def _add_lsh_signatures(distinct_df: DataFrame, lsh: SignHashing) -> DataFrame:
    """Add each vector's ``length``, ``signs``, bucket ``keys`` and ``clique``."""

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        return lsh.sign(vectors)

    signature = F.arrow_udf(
        compute_signatures, "signs binary, keys array<long>"
    ).asNondeterministic()("vector")
    hashed_df = distinct_df.withColumn("hashed", signature).selectExpr(
        *distinct_df.columns, "size(vector) AS length", "hashed.*"
    )
    centroids = _find_hot_bucket_centroids(hashed_df)
    min_cosine = math.cos(max(math.acos(lsh.threshold) / 2 - _ANGLE_MARGIN, 0))

    def assign_clique(vectors: pa.Array) -> pa.Array:
        clique_ids = np.full(len(vectors), NO_CLIQUE)
        for row_indices, unit_vectors in iter_unit_vectors(vectors):
            for clique_id, centroid in reversed(list(enumerate(centroids))):
                if len(centroid) == unit_vectors.shape[1]:
                    clique_ids[row_indices[unit_vectors @ centroid > min_cosine]] = (
                        clique_id
                    )
        return pa.array(clique_ids)

    return checkpoint(
        hashed_df.withColumn("clique", F.arrow_udf(assign_clique, "long")("vector"))
    )


def _find_hot_bucket_centroids(hashed_df: DataFrame) -> list[np.ndarray]:
    """Return the normalized centroids of the first hash table's top hot buckets, largest first."""
    members_df = hashed_df.selectExpr("length", "keys[0] AS key", "vector")
    hot_buckets_df = (
        members_df.groupBy("length", "key")
        .count()
        .where(F.col("count") > BLOCK_VECTORS)
    )
    top_buckets_df = hot_buckets_df.orderBy(F.desc("count"), "length", "key").limit(
        MAX_CLIQUES
    )
    means_df = (
        members_df.join(F.broadcast(top_buckets_df), ["length", "key"])
        .withColumn("scale", F.expr("greatest(array_max(vector), -array_min(vector))"))
        .select("count", "length", "key", "scale", F.posexplode("vector"))
        .groupBy("count", "length", "key", "pos")
        .agg(F.expr("avg(double(col) / scale) AS mean"))
        .groupBy("count", "length", "key")
        .agg(F.expr("sort_array(collect_list(struct(pos, mean))).mean AS mean"))
    )
    centroids = [
        np.array(row["mean"]) for row in sorted(means_df.collect(), reverse=True)
    ]
    return [
        vec / np.linalg.norm(vec) for vec in centroids if np.linalg.norm(vec) > 1e-9
    ]


def _compare_in_buckets(hashed_df: DataFrame, lsh: SignHashing) -> DataFrame:
    """Prefilter each tile by sign bits, then join full vectors to the candidates to verify them."""
    tiles_df = _assign_tiles(
        hashed_df.withColumn("key", F.explode("keys")).drop("keys", "vector")
    )
    candidates_df = _map_tiles(
        tiles_df, lsh.screen, tiles_df.schema.toNullable().toDDL()
    )
    with_vectors_df = candidates_df.join(
        hashed_df.select("vector_no", "vector"), "vector_no"
    )
    return _map_tiles(with_vectors_df, lsh.verify, _MATCH_SCHEMA)


def _map_tiles(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    keys = "length", "key", "low", "high"
    tiles_df = rows.repartition(*keys).sortWithinPartitions(*keys, "node", "vector_no")
    return map_batches(
        tiles_df, lambda batches: map(func, iter_key_groups(batches, *keys)), schema
    )


def _assign_tiles(members_df: DataFrame) -> DataFrame:
    """Replicate each member to one tile (block pair) per block in its bucket.

    Blocks belonging to the member's own clique are skipped.
    """
    block_lookup = Lookup.measure(checkpoint(_plan_hot_bucket_blocks(members_df)))
    with_blocks_df = block_lookup.join(members_df, ["length", "key", "clique"]).fillna(
        {"first_block": 0, "blocks": 1, "all_blocks": 1}
    )
    skipped_blocks = f"if(clique = {NO_CLIQUE} OR all_blocks = 1, 0, blocks)"
    return (
        with_blocks_df.where(f"all_blocks > {skipped_blocks}")
        .withColumn(
            "step", F.expr(f"explode(sequence({skipped_blocks}, all_blocks - 1))")
        )
        .withColumn("block", F.expr("first_block + pmod(xxhash64(vector_no), blocks)"))
        .withColumn("other", F.expr("(first_block + step) % all_blocks"))
        .selectExpr(
            *(
                "length",
                "key",
                "least(block, other) AS low",
                "greatest(block, other) AS high",
            ),
            *("block", "clique", "copies", "node", "vector_no", "signs"),
        )
    )


def _plan_hot_bucket_blocks(members_df: DataFrame) -> DataFrame:
    """Split hot buckets into separate block ranges for each clique and for non-clique members."""
    bucket_window = Window.partitionBy("length", "key")
    groups_df = members_df.groupBy("length", "key", "clique").count()
    groups_df = groups_df.withColumn(
        "blocks", F.ceil(F.col("count") / BLOCK_VECTORS)
    ).withColumns(
        {
            "first_block": F.sum("blocks").over(bucket_window.orderBy("clique"))
            - F.col("blocks"),
            "all_blocks": F.sum("blocks").over(bucket_window),
            "count": F.sum("count").over(bucket_window),
        }
    )
    return groups_df.where(F.col("count") > BLOCK_VECTORS).drop("count")


def _get_clique_matches(hashed_df: DataFrame) -> DataFrame:
    members_df = hashed_df.where(F.col("clique") != NO_CLIQUE)
    cliques_df = members_df.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("least")
    )
    return members_df.join(F.broadcast(cliques_df), "clique").selectExpr(
        "vector_no", "size - copies AS n_links", "node", "least AS partner"
    )
