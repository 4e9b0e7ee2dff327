"""Mix sources to target weights, where a document may belong to several sources.

Document sizes are aggregated by pattern: the set of sources a document belongs to. A min-cost flow
determines how many tokens each pattern contributes to each source. Each pattern's documents are
then ordered by a seeded hash and sampled cyclically until its allocation is filled.

The plan is a few cutoffs in that order per pattern, so sampling the mix does not shuffle any text.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from signalbox.llm.arrays import Ragged
from signalbox.llm.quotas import Pattern, Source, solve_min_cost_flow, allocate_budget
from signalbox.llm.tables import checkpoint, read_corpus_table
from signalbox.llm.tasks import make_text_udf
from signalbox.llm.words import Words
from signalbox.operators.lookup import Lookup
from signalbox.operators.running import sum_before
from signalbox.sources.tables import collect_small, create_small_table

# Standard recipe: weights assigned to sources round-robin, followed by the total mix size and the
# repetition limit, both in epochs over the corpus.
RECIPE_WEIGHTS = (3, 1, 2)
RECIPE_EPOCHS = 1.5
RECIPE_MAX_EPOCHS = 2


@dataclass(frozen=True)
class Inventory:
    """Document sizes and source membership for a corpus.

    Only per-pattern totals are collected to the driver. More than 100,000 patterns raises an error.
    """

    # Each input ``row`` with its ``pattern`` and ``draw``, the seeded hash used as its sort key.
    docs: DataFrame
    # Same as ``docs``, with ``doc_id`` and ``size`` in place of ``row``.
    measured: DataFrame
    pattern_sizes: dict[str, int]

    @classmethod
    def take(
        cls,
        docs: DataFrame,
        *,
        source_col: str = "source",
        size_col: str | None = None,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "Inventory":
        """Build an inventory, sizing documents by ``size_col`` if given, otherwise by word count.

        ``source_col`` holds a name or an array of names. A null name is treated as a regular
        source; documents with a null or empty array are never sampled. Null text and null or
        negative sizes count as 0. Rows with the same id and text are sampled together.
        """
        if isinstance(docs.select(source_col).schema[0].dataType, ArrayType):
            sources = F.coalesce(F.col(source_col).cast("array<string>"), F.array())
        else:
            sources = F.array(F.col(source_col).cast("string"))
        sampling_cols = (
            F.to_json(F.array_sort(F.array_distinct(sources))).alias("pattern"),
            F.xxhash64(F.lit(seed), id_col, text_col).alias("draw"),
        )
        size = size_col or make_text_udf(docs.sparkSession, _count_words, "long")(
            text_col
        )
        size = F.greatest(size, F.lit(0)).cast("long").alias("size")
        sizes_df = checkpoint(
            docs.select(
                F.col(id_col).cast("long").alias("doc_id"), size, *sampling_cols
            )
        )
        totals = collect_small(
            sizes_df.groupBy("pattern").sum("size"), "patterns of sources"
        )
        return cls(
            docs.select(F.struct("*").alias("row"), *sampling_cols),
            sizes_df,
            dict(sorted(totals)),
        )

    @property
    def size(self) -> int:
        """Total corpus size, counting each document once."""
        return sum(self.pattern_sizes.values())

    @property
    def source_sizes(self) -> dict[Source, int]:
        """Total document size per source."""
        sizes: Counter[Source] = Counter()
        for pattern, size in self.pattern_sizes.items():
            sizes.update(dict.fromkeys(_parse_sources(pattern), size))
        return dict(sizes)


@dataclass(frozen=True)
class Mix:
    """A sampling plan, deterministic for a given corpus and seed."""

    inventory: Inventory
    targets: dict[Source, float]
    # Falls below the target only when overlapping sources together request more than is available.
    routed: dict[Source, int]
    cutoffs: Lookup

    @classmethod
    def plan(
        cls,
        inventory: Inventory,
        weights: Mapping[Source, float],
        budget: float,
        max_epochs: int,
    ) -> "Mix":
        """Allocate ``budget`` by weight, sampling each document at most ``max_epochs`` times.

        Sources without a weight get no allocation. Documents are never split, so a source's
        allocation from one pattern is off by at most half a document at each boundary.
        """
        if min(budget, max_epochs, *weights.values()) < 0:
            raise ValueError("budget, max_epochs and weights must not be negative")
        limits = {
            source: max_epochs * size for source, size in inventory.source_sizes.items()
        }
        targets = allocate_budget(budget, weights, limits)
        sizes = {
            _parse_sources(pattern): size
            for pattern, size in inventory.pattern_sizes.items()
        }
        flows = solve_min_cost_flow(
            sizes, {source: round(size) for source, size in targets.items()}, max_epochs
        )
        allocated = {
            source: sum(allocations.values()) for source, allocations in flows.items()
        }
        cutoffs = Lookup.measure(checkpoint(_compute_cutoffs(inventory, flows)))
        return cls(inventory, targets, allocated, cutoffs)

    def sources(self) -> DataFrame:
        """Return ``(source, source_size, target, routed)`` for each source."""
        sizes = self.inventory.source_sizes
        rows = [
            (name, sizes[name], self.targets[name], self.routed[name]) for name in sizes
        ]
        schema = "source string, source_size long, target double, routed long"
        return create_small_table(self.inventory.docs.sparkSession, rows, schema)

    def selection(self) -> DataFrame:
        """Return ``(doc_id, sources, size, drawn_for, taken)`` for each document.

        ``drawn_for`` lists one source per sampled copy.
        """
        return self._drawn(self.inventory.measured).select(
            "doc_id",
            F.from_json("pattern", "array<string>").alias("sources"),
            "size",
            "drawn_for",
            (F.col("size") * F.size("drawn_for")).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as it is sampled."""
        return (
            self._drawn(self.inventory.docs)
            .select("row", F.explode("drawn_for"))
            .select("row.*")
        )

    def _drawn(self, df: DataFrame) -> DataFrame:
        def count_copies_before(cutoff: Column) -> Column:
            is_before = F.coalesce(F.col("draw") < cutoff["draw"], F.lit(True))
            return F.coalesce(cutoff["epoch"] + is_before.cast("int"), F.lit(0))

        def repeat_source(cutoff: Column, index: Column) -> Column:
            num_copies = count_copies_before(cutoff) - count_copies_before(
                F.get("cutoffs", index - 1)
            )
            return F.array_repeat(cutoff["source"], num_copies)

        sampled_sources = F.coalesce(
            F.flatten(F.transform("cutoffs", repeat_source)), F.array()
        )
        return self.cutoffs.join(df, ["pattern"]).withColumn(
            "drawn_for", sampled_sources
        )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix 1.5 times the corpus size, sampling each document at most twice."""
    inventory = Inventory.take(docs)
    weights = assign_weights_round_robin(inventory.source_sizes, RECIPE_WEIGHTS)
    return Mix.plan(
        inventory, weights, RECIPE_EPOCHS * inventory.size, RECIPE_MAX_EPOCHS
    )


def assign_weights_round_robin(
    sources: Iterable[Source], weights: Iterable[float]
) -> dict[Source, float]:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    return dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(weights))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target under the standard mix."""
    mix = build_standard_mix(read_corpus_table(spark, data_dir, "documents"))
    targets_df = mix.sources().withColumn("sources", F.to_json(F.array("source")))
    selection_df = mix.selection().withColumn("sources", F.to_json("sources"))
    return (
        Lookup.measure(targets_df)
        .join(selection_df, ["sources"])
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(Words.split(Ragged.of_binary(texts)).counts)


def _parse_sources(pattern: str) -> Pattern:
    return tuple(json.loads(pattern))


def _compute_cutoffs(
    inventory: Inventory, flows: dict[Source, dict[Pattern, int]]
) -> DataFrame:
    """Compute the epoch and exclusive ``draw`` bound ending each source's allocation, per pattern.

    A document is assigned to the allocation that contains its midpoint.
    """
    pattern_keys = {
        _parse_sources(pattern): pattern for pattern in inventory.pattern_sizes
    }
    allocated: dict[str, int] = defaultdict(int)
    boundaries = []
    for source, allocations in flows.items():
        for sources, num_tokens in allocations.items():
            pattern = pattern_keys[sources]
            allocated[pattern] += num_tokens
            boundaries.append(
                (
                    pattern,
                    source,
                    *divmod(allocated[pattern], inventory.pattern_sizes[pattern]),
                )
            )
    schema = "pattern string, source string, epoch int, rest long"
    boundary_lookup = Lookup.measure(
        create_small_table(inventory.docs.sparkSession, boundaries, schema)
    )

    bucket_cols = {"coarse": F.shiftright("draw", 56), "fine": F.shiftright("draw", 48)}
    sizes_df = inventory.measured.groupBy("pattern", "draw").agg(
        F.sum("size").alias("size")
    )
    cumulative_df = sum_before(
        sizes_df.withColumns(bucket_cols),
        ["pattern"],
        [*bucket_cols, "draw"],
        "size",
        "before",
    )
    return (
        boundary_lookup.join(cumulative_df, ["pattern"], "inner")
        .groupBy("pattern", "epoch", "rest", "source")
        .agg(F.expr("min(draw) FILTER (WHERE 2 * before + size >= 2 * rest) AS draw"))
        .groupBy("pattern")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(epoch, rest, draw, source))) AS cutoffs"
            )
        )
    )
