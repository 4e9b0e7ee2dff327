"""Pigeonhole filter for the Jaccard similarity join, applied to the documents within one task.

The shingle universe is hash-partitioned into segments. Each segment gets a budget of 0, 1 or 2, and
the budgets sum to d + 1. If two sets differ in at most d shingles, then in some segment they differ
by less than its budget. In that segment their subsets are either equal or one deletion apart. See
Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from signalbox.llm.arrays import Ragged, find, lengths_to_offsets, concat_ranges, mix64
from signalbox.llm.words import Words, lower_ascii, rolling_hashes

_MAX_SET_SIZE = 1 << 31
_COMPARED_WORDS = 1 << 20


@dataclass(frozen=True)
class SimilarityRule:
    """Jaccard match criterion for two texts, with the size bounds and segment counts it implies."""

    shingle_words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold < 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie between 0 and 1"
            )

    def hashed_sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingle hashes of each text in ascending order."""
        words = Words.split(lower_ascii(Ragged.of_binary(texts)))
        padded, starts = self._shingles(words, words.hashes())
        hashes = rolling_hashes(padded, self.shingle_words)[starts.values]
        return _deduplicate_within_rows(Ragged(hashes, starts.offsets))

    def exact_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as collision-free ids, local to this call."""
        words = Words.split(lower_ascii(Ragged.of_binary(texts)))
        padded, starts = self._shingles(words, _dictionary_encode(words.spelled()) + 1)
        widths = np.full(len(starts.values), self.shingle_words)
        shingles = Ragged.of_spans(padded, starts.values, widths).to_binary()
        return _deduplicate_within_rows(
            Ragged(_dictionary_encode(shingles).copy(), starts.offsets)
        )

    def _shingles(self, words: Words, codes: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Return word codes, with short texts zero-padded to one shingle, and shingle starts."""
        word_counts = words.counts
        pad_lengths = np.where(
            word_counts > 0, self.shingle_words - word_counts, 0
        ).clip(min=0)
        padded = np.insert(codes, np.repeat(words.offsets[1:], pad_lengths), 0)
        shingle_counts = (word_counts + pad_lengths - self.shingle_words + 1).clip(
            min=0
        )
        starts = concat_ranges(
            lengths_to_offsets(word_counts + pad_lengths)[:-1], shingle_counts
        )
        return padded, Ragged(starts, lengths_to_offsets(shingle_counts))

    def holds(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Return whether these intersection and union sizes meet the Jaccard threshold."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size of each band. Matching sets are in the same or adjacent bands."""
        max_sizes = [0]
        while max_sizes[-1] < _MAX_SET_SIZE:
            max_sizes.append((max_sizes[-1] + 1) // self.threshold)
        return np.array(max_sizes)

    def distance_to_larger(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference with a matching set of equal or larger size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    def distance_to_smaller(self, size: np.ndarray, max_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference with a matching set of equal or smaller size.

        The matching set has at most ``max_size`` shingles.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + np.minimum(size, max_size))
            * (denominator - numerator)
            // (denominator + numerator)
        )

    def segment_count(self, max_size: np.ndarray) -> np.ndarray:
        """Return a band's segment count, including a few extra to filter out chance matches."""
        distance = self.distance_to_larger(max_size)
        return distance + 1 + (distance + 15) // 8


@dataclass(frozen=True)
class Cut:
    """A batch of sets, each partitioned into the segments of one size band.

    A set is indexed in its own band. It probes that band and, flagged ``visiting``, the one below.
    """

    rows: np.ndarray
    visiting: np.ndarray
    # Maximum symmetric difference between each set and the matches it probes for.
    distance: np.ndarray
    # Minimum number of identical segments that any match in this band must have.
    least_equal: np.ndarray
    # Hash of each segment's band, index and subset; one row per set.
    signatures: Ragged
    shingles: np.ndarray
    segment_of_shingle: np.ndarray

    @classmethod
    def of(
        cls,
        sets: Ragged,
        rule: SimilarityRule,
        own_mask: np.ndarray,
        lower_mask: np.ndarray,
    ) -> "Cut":
        """Partition sets for their own band (``own_mask``) and the one below (``lower_mask``)."""
        bands = np.searchsorted(rule.band_tops, sets.lengths)
        can_match_lower = (bands > 1) & rule.holds(
            rule.band_tops[bands - 1], sets.lengths
        )
        band_shift, rows = np.nonzero(
            [own_mask & (bands > 0), lower_mask & can_match_lower]
        )
        selected = sets.take(rows)
        max_sizes = rule.band_tops[bands[rows] - band_shift]
        sizes = selected.lengths
        counts = rule.segment_count(max_sizes)
        offsets = lengths_to_offsets(counts)

        high_bits = (selected.values >> 34).view(np.int64)
        segments = (high_bits * np.repeat(counts, sizes) >> 30) + np.repeat(
            offsets[:-1], sizes
        )
        subsets = Ragged(
            selected.values,
            lengths_to_offsets(np.bincount(segments, minlength=offsets[-1])),
        )
        segment_salts = mix64(concat_ranges(max_sizes << 32, counts).view(np.uint64))

        distance = rule.distance_to_smaller(sizes, max_sizes)
        min_equal = counts - np.where(
            band_shift, distance, rule.distance_to_larger(sizes)
        )
        signatures = Ragged(segment_salts + subsets.sums(), offsets)
        return cls(
            rows,
            band_shift == 1,
            distance,
            min_equal,
            signatures,
            selected.values,
            segments,
        )

    def deletions(self) -> np.ndarray:
        """For each shingle, return its segment's signature with that shingle removed."""
        return self.signatures.values[self.segment_of_shingle] - self.shingles

    def allocate(self, exact_cost: np.ndarray, near_cost: np.ndarray) -> np.ndarray:
        """Greedily allocate each set's budget of ``distance + 1`` across its segments.

        A segment's first increment costs the number of sets with an equal subset, and its second
        the number that differ by one shingle. If the second is cheaper, both use the mean cost.
        """
        mean_cost = (exact_cost + near_cost) / 2
        costs = np.column_stack(
            [np.minimum(exact_cost, mean_cost), np.maximum(near_cost, mean_cost)]
        )
        cost_order = np.lexsort((costs.ravel(), np.repeat(self.signatures.owners, 2)))
        selected = cost_order[
            concat_ranges(2 * self.signatures.offsets[:-1], self.distance + 1)
        ]
        return np.bincount(selected // 2, minlength=len(costs))


def build_candidate_matrix(probes: Ragged, index_keys: Ragged) -> np.ndarray:
    """Return a mask of the row pairs in which one row probes a key that indexes the other."""
    unique_keys, key_ids = np.unique(index_keys.values, return_inverse=True)
    postings = _build_bit_matrix(
        key_ids, index_keys.owners, len(unique_keys), len(index_keys)
    )
    probe_key_ids = find(unique_keys, probes.values)
    hits = Ragged(probe_key_ids, probes.offsets).where(probe_key_ids >= 0)
    has_hits = hits.lengths > 0
    bitsets = np.zeros((len(probes), postings.shape[1]), np.uint64)
    bitsets[has_hits] = np.bitwise_or.reduceat(
        postings[hits.values], hits.offsets[:-1][has_hits]
    )
    candidates = np.unpackbits(
        bitsets.view(np.uint8), axis=1, count=len(index_keys), bitorder="little"
    )
    return (candidates | candidates.T).view(bool)


def compute_intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each given pair of dictionary-encoded sets."""
    is_shared = np.bincount(sets.values) > 1
    shared = sets.where(is_shared[sets.values])
    columns = lengths_to_offsets(is_shared)
    bits = _build_bit_matrix(
        shared.owners, columns[shared.values], len(sets), columns[-1]
    )
    sizes = np.zeros(len(left), np.int64)
    batch_size = max(_COMPARED_WORDS // bits.shape[1], 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        sizes[batch] = np.bitwise_count(bits[left[batch]] & bits[right[batch]]).sum(
            axis=1
        )
    return sizes


def _build_bit_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    bits = np.zeros((height, width // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (rows, columns // 64), 1 << (columns % 64).astype(np.uint64))
    return bits


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _deduplicate_within_rows(rows: Ragged) -> Ragged:
    """Sort each row in place and return its distinct values."""
    for row in rows:
        row.sort()
    is_first = np.ones(len(rows.values) + 1, bool)
    is_first[1:-1] = rows.values[1:] != rows.values[:-1]
    is_first[rows.offsets] = True
    return rows.where(is_first[:-1])
