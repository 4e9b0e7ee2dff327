"""Remove passages that already occur in an earlier document, using fixed-block anchors.

Every document is indexed by non-overlapping blocks of half a window, so any duplicate window
contains a complete block of the earlier document.

1. Every n-gram of that length probes the index and is paired with the earlier blocks it matches.
2. Hits on a hot key, such as boilerplate, are not paired with every occurrence. Instead, each
   window containing the hit is paired with one earlier document that has the same window.
3. Hits on the same diagonal are chained, then extended word by word to the longest exact match.

Hashes only generate candidates; words are removed only after an exact comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm.arrays import (
    VectorizedHashTable,
    Ragged,
    merge_intervals,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from signalbox.llm.packs import group_records, build_sorted_records
from signalbox.llm.tables import checkpoint, checkpoint_by, read_corpus_table, total
from signalbox.llm.tasks import (
    Batches,
    Columns,
    map_slices,
    make_text_udf,
    slice_by_text_bytes,
)
from signalbox.llm.words import Words, rolling_hashes

# A block that occurs more often than this is a hot key and is handled by step 2.
HOT_KEY_THRESHOLD = 6

_SCATTER_BYTES = 4 * 1024 * 1024
_TEXT_BYTES_PER_WORD = 6
_GRID_STEPS = 8
# Extra anchor hash bits beyond those needed to distinguish every word position in the corpus.
_SPARE_ANCHOR_BITS = 11

_OCCURRENCE_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("word", "<i4")])
# Sentinel in the ``word`` field for a record that replaces the occurrences of a hot key.
_MANY = -1
# A candidate match between words [start, end) of a document and the span offset by ``shift`` in
# the source. A null source means the span is covered by hot-key blocks.
_HIT_SCHEMA = "doc_id long, start long, end long, source long, shift long"
_EXCERPT_SCHEMA = (
    "doc_id long, digest long, start long, text binary, "
    "source long, source_start long, source_end long, skipped long"
)
_DEDUP_RESULT_TYPE = (
    "struct<n_words: long, n_removed: long, "
    "removed: array<struct<start: long, end: long>>, text: binary>"
)


def find_duplicate_spans(
    docs: DataFrame, *, window: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``(doc_id, n_words, n_removed, removed, kept_text)`` for every row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of
    ``window`` consecutive words that also occur in a document with a smaller id. ``removed`` lists
    the maximal spans of such words, zero-based and end-exclusive. ``kept_text`` omits those spans
    and their trailing whitespace, and is otherwise unchanged.

    Null text has no words and stays null. Duplicates within a document, or among rows sharing an
    id, are kept. Rows with a null id are excluded from matching. Texts may be of any length.
    """
    texts_df = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return _with_dedup_results(texts_df, window, "doc_id", "text").selectExpr(
        "bigint(rest.doc_id) AS doc_id",
        "cut.n_words",
        "cut.n_removed",
        "cut.removed",
        "kept_text",
    )


def remove_duplicate_spans(
    docs: DataFrame, *, window: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` and drop rows that lose every word."""
    deduped_df = _with_dedup_results(docs, window, id_col, text_col).where(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    columns = {name: F.col("rest")[name] for name in docs.drop(text_col).columns}
    return deduped_df.select(
        *(columns.get(name, F.col("kept_text")).alias(name) for name in docs.columns)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word windows and return word counts and a digest of the remaining words."""
    results_df = find_duplicate_spans(read_corpus_table(spark, data_dir, "documents"))
    normalised_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(F.coalesce(normalised_text, F.lit("")), 256)
    return results_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def _with_dedup_results(
    docs: DataFrame, window: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``cut``, ``kept_text`` and the other columns as ``rest``. Texts are shuffled once."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    partitioned_df = checkpoint_by(
        docs.select(
            F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col)).alias(
                "doc_id"
            ),
            F.col(id_col).isNotNull().alias("has_id"),
            F.col(text_col).cast("string").alias("text"),
            F.struct(
                *(docs[f"`{name}`"] for name in docs.drop(text_col).columns)
            ).alias("rest"),
        ),
        "doc_id",
    )
    spans_df = _find_verified_spans(
        partitioned_df.where("has_id").select("doc_id", "text"), window
    )
    row_spans = F.filter("notes", lambda span: span["digest"] == F.col("digest"))
    dedup_udf = make_text_udf(
        docs.sparkSession, partial(_remove_spans, window=window), _DEDUP_RESULT_TYPE
    ).asNondeterministic()
    return (
        _join_annotations(
            partitioned_df.withColumn("digest", F.xxhash64("text")), spans_df, "left"
        )
        .select(
            "rest",
            F.col("text").isNull().alias("null"),
            dedup_udf("text", row_spans).alias("cut"),
        )
        .withColumn(
            "kept_text", F.when(~F.col("null"), F.col("cut.text").cast("string"))
        )
    )


def _find_verified_spans(texts_df: DataFrame, window: int) -> DataFrame:
    """Return verified duplicate spans as ``(doc_id, digest, start, end)``.

    The digest distinguishes texts that share an id.
    """
    estimated_words = total(texts_df, "octet_length(text)") // _TEXT_BYTES_PER_WORD
    matcher = _AnchorMatcher(
        window, min(estimated_words.bit_length() + _SPARE_ANCHOR_BITS, 64)
    )
    hits_df = checkpoint(
        group_records(
            texts_df,
            matcher.scatter_probes,
            matcher.pair,
            combine=matcher.set_crowds_aside,
            record=_OCCURRENCE_DTYPE,
            expected=estimated_words,
            schema=_HIT_SCHEMA,
        )
    )
    hot_spans_df = hits_df.where("source IS NULL").select("doc_id", "start", "end")
    window_hits_df = group_records(
        _join_annotations(texts_df, hot_spans_df),
        matcher.scatter_widened,
        lambda records: matcher.pair_with_earliest(records)[:1],
        combine=matcher.pair_with_earliest,
        record=_OCCURRENCE_DTYPE,
        expected=total(hot_spans_df, "end - start"),
        schema=_HIT_SCHEMA,
    )
    candidates_df = hits_df.where("source IS NOT NULL").union(window_hits_df)
    annotated_df = _join_annotations(
        texts_df.withColumn("digest", F.xxhash64("text")), candidates_df
    )
    excerpts_df = checkpoint(
        map_slices(annotated_df, matcher.excerpt_chains, _EXCERPT_SCHEMA)
    )

    join_keys = ["source", "source_start", "source_end"]
    source_spans_df = (
        excerpts_df.select(*join_keys).distinct().toDF("doc_id", "start", "end")
    )
    source_excerpts_df = map_slices(
        _join_annotations(texts_df, source_spans_df),
        _extract_source_excerpts,
        "source long, source_start long, source_end long, original binary",
    )
    # A broadcast join would fuse two Python steps into one stage, doubling each executor's workers.
    return map_slices(
        excerpts_df.join(source_excerpts_df.hint("merge"), join_keys),
        matcher.extend,
        "doc_id long, digest long, start long, end long",
    )


def _join_annotations(
    texts_df: DataFrame, annotations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Attach each document's annotations as a ``notes`` array, which has at most a few per word."""
    annotation = F.struct(*annotations_df.drop("doc_id").columns)
    grouped_df = (
        annotations_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(annotation).alias("notes"))
    )
    return texts_df.join(grouped_df, "doc_id", how)


@dataclass(frozen=True)
class _AnchorMatcher:
    """Anchor matching steps that run on the executors."""

    window: int
    key_bits: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def scatter_probes(self, batches: Batches) -> Iterator[np.ndarray]:
        """Emit a probe for every ``block``-word n-gram. Block-aligned ones also form the index."""
        key_mask = np.uint64((1 << 64) - (1 << 64 - self.key_bits))
        for part in slice_by_text_bytes(batches, _SCATTER_BYTES):
            words = Words.split(Ragged.of_binary(part["text"]))
            counts = np.where(
                words.counts >= self.window, words.counts - self.block + 1, 0
            )
            hashes = rolling_hashes(words.hashes(), self.block)[
                concat_ranges(words.offsets[:-1], counts)
            ]
            doc_ids = np.repeat(part["doc_id"].to_numpy(), counts)
            yield build_sorted_records(
                _OCCURRENCE_DTYPE,
                hashes & key_mask,
                doc_id=doc_ids,
                word=concat_ranges(0, counts),
            )

    def set_crowds_aside(self, records: np.ndarray) -> tuple[Columns, np.ndarray]:
        """Emit spans for keys that are already hot, and collapse each to one sentinel record."""
        groups = Ragged(records, run_offsets(records["key"]))
        hot_groups = np.flatnonzero(groups.lengths > HOT_KEY_THRESHOLD)
        hot_spans = self._crowded(groups.take(hot_groups).values)
        records["word"][groups.offsets[hot_groups]] = _MANY
        keep_mask = np.ones(len(records), bool)
        keep_mask[
            concat_ranges(
                groups.offsets[hot_groups] + 1, groups.lengths[hot_groups] - 1
            )
        ] = False
        return hot_spans, records.compress(keep_mask)

    def pair(self, records: np.ndarray) -> Iterator[Columns]:
        """Pair each probe with matching blocks in earlier documents, leaving hot keys unpaired."""
        groups = Ragged(records, run_offsets(records["key"]))
        groups = groups.take(np.flatnonzero(groups.lengths > 1))
        records = groups.values
        has_sentinel = Ragged(records["word"] == _MANY, groups.offsets).sums() > 0
        blocks = groups.where(records["word"] % self.block == 0)
        is_hot = (
            has_sentinel | (groups.lengths > HOT_KEY_THRESHOLD) & (blocks.lengths > 0)
        )[groups.owners]
        yield self._crowded(records[is_hot])

        matching_blocks = blocks.take(groups.owners[~is_hot])
        yield _build_hits(
            records[~is_hot].repeat(matching_blocks.lengths),
            matching_blocks.values,
            self.block,
        )

    def _crowded(self, records: np.ndarray) -> Columns:
        records = records.compress(records["word"] != _MANY)
        starts = records["word"].astype(np.int64)
        starts, ends, doc_ids = merge_intervals(
            starts, starts + self.block, records["doc_id"]
        )
        return doc_ids, starts, ends, pa.nulls(len(starts)), pa.nulls(len(starts))

    def scatter_widened(self, batches: Batches) -> Iterator[np.ndarray]:
        """Emit the windows around hot-key blocks, keeping only the first occurrence per text."""
        margin = self.window - self.block
        for part in slice_by_text_bytes(batches, _SCATTER_BYTES):
            words = Words.split(Ragged.of_binary(part["text"]))
            rows, starts, ends = _flatten_annotations(part["notes"], "start", "end")
            starts = (starts - margin).clip(min=0)
            stops = np.minimum(ends + margin, words.counts[rows]) - self.window + 1
            starts, stops, rows = merge_intervals(
                starts, np.maximum(starts, stops), rows
            )
            starts, rows = concat_ranges(starts, stops - starts), np.repeat(
                rows, stops - starts
            )
            hashes = rolling_hashes(words.hashes(), self.window)[
                words.offsets[rows] + starts
            ]
            records = build_sorted_records(
                _OCCURRENCE_DTYPE, hashes, doc_id=rows, word=starts
            )
            records = records.take(run_offsets(records["key"], records["doc_id"])[:-1])
            records["doc_id"] = part["doc_id"].to_numpy()[records["doc_id"]]
            yield records

    def pair_with_earliest(self, records: np.ndarray) -> tuple[Columns, np.ndarray]:
        """Pair windows with their earliest occurrence; return the hits and the earliest records."""
        groups = Ragged(records, run_offsets(records["key"]))
        min_doc_ids = np.minimum.reduceat(records["doc_id"], groups.offsets[:-1])
        min_doc_records = groups.where(
            records["doc_id"] == np.repeat(min_doc_ids, groups.lengths)
        )
        earliest = min_doc_records.values.take(min_doc_records.offsets[:-1])
        return (
            _build_hits(records, earliest.repeat(groups.lengths), self.window),
            min_doc_records.values,
        )

    def excerpt_chains(self, part: pa.RecordBatch) -> Columns:
        """Chain a document's hits into excerpts, padded on both sides by the maximum extension.

        Source spans are rounded outwards to a grid, which limits the number of distinct excerpts
        requested from a frequently duplicated source.
        """
        words = Words.split(Ragged.of_binary(part["text"]))
        margin = self.window - self.block
        rows, starts, ends, sources, shifts = _flatten_annotations(
            part["notes"], "start", "end", "source", "shift"
        )
        starts = np.maximum(starts - margin, (-shifts).clip(min=0))
        starts, ends, rows, sources, shifts = merge_intervals(
            starts, ends + margin, rows, sources, shifts
        )
        doc_keys = part["doc_id"].take(rows), part["digest"].take(rows)
        excerpts = _extract_excerpts(words, rows, starts, ends)
        grid = 1 << np.log2((ends - starts) // _GRID_STEPS + 1).astype(np.int64)
        skipped = (starts + shifts) % grid
        source_bounds = (
            starts + shifts - skipped,
            (ends + shifts + grid - 1) // grid * grid,
        )
        return *doc_keys, starts, excerpts, sources, *source_bounds, skipped

    def extend(self, pairs: pa.RecordBatch) -> Columns:
        """Return the maximal exact matches of at least ``window`` words in aligned excerpts."""
        doc_words, source_words = (
            pc.ascii_split_whitespace(pairs[name].cast(pa.binary()).view(pa.string()))
            for name in ("text", "original")
        )
        skipped = pairs["skipped"].to_numpy()
        lengths = (source_words.value_lengths().to_numpy() - skipped).clip(
            0, doc_words.value_lengths()
        )
        doc_words = doc_words.values.take(
            concat_ranges(doc_words.offsets.to_numpy()[:-1], lengths)
        )
        source_words = source_words.values.take(
            concat_ranges(source_words.offsets.to_numpy()[:-1] + skipped, lengths)
        )
        is_match = pc.and_(
            pc.equal(doc_words, source_words), pc.not_equal(doc_words, "")
        ).to_numpy(zero_copy_only=False)
        comparisons = Ragged(is_match, lengths_to_offsets(lengths))
        rows = comparisons.owners
        run_bounds = run_offsets(is_match, rows)
        run_starts = run_bounds[:-1]
        lengths = np.diff(run_bounds)
        is_duplicate = is_match[run_starts] & (lengths >= self.window)
        run_starts = run_starts[is_duplicate]
        lengths = lengths[is_duplicate]
        rows = rows[run_starts]
        starts = (
            pairs["start"].to_numpy()[rows] + run_starts - comparisons.offsets[rows]
        )
        return (
            pairs["doc_id"].take(rows),
            pairs["digest"].take(rows),
            starts,
            starts + lengths,
        )


def _build_hits(probes: np.ndarray, sources: np.ndarray, width: int) -> Columns:
    is_later = probes["doc_id"] > sources["doc_id"]
    probes = probes.compress(is_later)
    sources = sources.compress(is_later)
    starts = probes["word"].astype(np.int64)
    starts, ends, doc_ids, source_ids, shifts = merge_intervals(
        starts,
        starts + width,
        probes["doc_id"],
        sources["doc_id"],
        sources["word"] - starts,
    )
    return doc_ids, starts, ends, source_ids, shifts


def _flatten_annotations(annotations: pa.Array, *names: str) -> list[np.ndarray]:
    """Return the row index of every annotation, followed by the named fields."""
    rows = np.repeat(
        np.arange(len(annotations)), annotations.value_lengths().fill_null(0)
    )
    flat = annotations.flatten()
    return [rows, *(flat.field(name).to_numpy() for name in names)]


def _extract_excerpts(
    words: Words, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the text of each word span, clipped to the end of its row."""
    ends = np.minimum(ends, words.counts[rows])
    non_empty = starts < ends
    start_byte, end_byte = np.zeros((2, len(rows)), np.int64)
    start_byte[non_empty] = words.starts[(words.offsets[rows] + starts)[non_empty]]
    end_byte[non_empty] = words.ends[(words.offsets[rows] + ends - 1)[non_empty]]
    data = words.data.tobytes()
    spans = zip(start_byte.tolist(), end_byte.tolist(), strict=True)
    return pa.array([data[start:end] for start, end in spans], pa.binary())


def _extract_source_excerpts(part: pa.RecordBatch) -> Columns:
    rows, starts, ends = _flatten_annotations(part["notes"], "start", "end")
    excerpts = _extract_excerpts(
        Words.split(Ragged.of_binary(part["text"])), rows, starts, ends
    )
    return part["doc_id"].take(rows), starts, ends, excerpts


def _find_duplicate_windows(
    words: Words, verified_spans: pa.Array, window: int
) -> tuple[np.ndarray, ...]:
    """Return ``(starts, ends, rows)`` for all spans to remove.

    These are the verified spans and any other occurrences of their windows in the same text.
    """
    rows, starts, ends = _flatten_annotations(verified_spans, "start", "end")
    starts, stops, rows = merge_intervals(starts, ends - window + 1, rows)
    affected_rows, text_indices = np.unique(rows, return_inverse=True)
    words = words.of_texts(affected_rows)
    counts = words.counts - window + 1
    positions = Ragged(
        concat_ranges(words.offsets[:-1], counts), lengths_to_offsets(counts)
    )
    keys = rolling_hashes(words.hashes(), window)[
        positions.values
    ] + positions.owners.view(np.uint64)

    verified_indices = concat_ranges(
        positions.offsets[text_indices] + starts, stops - starts
    )
    unique_keys, first_indices = np.unique(keys[verified_indices], return_index=True)
    position_by_key = VectorizedHashTable()
    position_by_key.add(unique_keys, positions.values[verified_indices[first_indices]])
    source_positions = position_by_key.get(keys)
    source_positions[verified_indices] = -1
    matches = np.flatnonzero(source_positions >= 0)
    for offset in range(window):
        word_pair = (
            words.spelled(side[matches] + offset)
            for side in (positions.values, source_positions)
        )
        matches = matches[pc.equal(*word_pair).to_numpy(zero_copy_only=False)]
    text_indices = positions.owners[matches]
    matches -= positions.offsets[text_indices]
    ends = np.concatenate([stops - 1, matches]) + window
    return (
        np.concatenate([starts, matches]),
        ends,
        np.concatenate([rows, affected_rows[text_indices]]),
    )


def _remove_spans(column: pa.Array, verified_spans: pa.Array, window: int) -> pa.Array:
    texts = Ragged.of_binary(column)
    words = Words.split(texts)
    starts, ends, rows = merge_intervals(
        *_find_duplicate_windows(words, verified_spans, window)
    )
    removed_words = Ragged.of_owners(ends - starts, rows, len(texts))

    word_starts = np.append(words.starts, len(texts.values))
    start_byte = word_starts[words.offsets[rows] + starts]
    end_byte = np.minimum(
        word_starts[words.offsets[rows] + ends], texts.offsets[rows + 1]
    )
    removed_bytes = Ragged(end_byte - start_byte, removed_words.offsets)
    kept_data = np.delete(texts.values, concat_ranges(start_byte, removed_bytes.values))

    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    fields = {
        "n_words": words.counts,
        "n_removed": removed_words.sums(),
        "removed": pa.ListArray.from_arrays(
            pa.array(removed_words.offsets, pa.int32()), spans
        ),
        "text": Ragged(
            kept_data, texts.offsets - lengths_to_offsets(removed_bytes.sums())
        ).to_binary(),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
