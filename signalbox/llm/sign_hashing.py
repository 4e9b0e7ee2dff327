"""Random-hyperplane LSH (Charikar, 2002), applied to the vectors within one task.

A random hyperplane separates two vectors with probability equal to their angle divided by pi. Each
hash table uses its own slice of a vector's sign bits; the full signature estimates the angle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from signalbox.llm.arrays import Ragged
from signalbox.llm.components import find_component_roots
from signalbox.llm.tasks import Columns

NO_CLIQUE = -1

# A bucket key stores the table index from this bit upwards, and the sign bits below it.
_TABLE_SHIFT = 48
_MIN_SIGN_WORDS = 4
# A true match's Hamming distance exceeds its mean by this many standard deviations about once in
# a billion pairs.
_DEVIATIONS = 7


@dataclass(frozen=True)
class SignHashing:
    """A family of LSH tables. A tile holds one or two blocks of a bucket: ``low`` and ``high``."""

    threshold: float
    bits: int
    tables: int
    seed: int

    @classmethod
    def with_bits(
        cls, bits: int, threshold: float, miss_rate: float, seed: int
    ) -> "SignHashing":
        """Use enough tables to cap the false negative rate at ``miss_rate`` at the threshold."""
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            threshold,
            bits,
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)),
            seed,
        )

    @property
    def _planes(self) -> int:
        return 64 * max(math.ceil(self.tables * self.bits / 64), _MIN_SIGN_WORDS)

    def sign(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bit-packed ``signs`` and its bucket ``keys``, one per table."""
        signs = np.empty((len(vectors), self._planes // 8), np.uint8)
        for rows, unit_vectors in iter_unit_vectors(vectors):
            planes = _generate_hyperplanes(
                unit_vectors.shape[1], self._planes, self.seed
            )
            signs[rows] = np.packbits(unit_vectors @ planes > 0, axis=1)
        fields = [
            _matrix_to_ragged(signs).to_binary(),
            _matrix_to_ragged(self._keys(signs)).to_lists(),
        ]
        return pa.StructArray.from_arrays(fields, ["signs", "keys"])

    def _keys(self, signs: np.ndarray) -> np.ndarray:
        key_bits = np.unpackbits(signs, axis=1, count=self.tables * self.bits)
        bucket_ids = key_bits.reshape(-1, self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )
        return bucket_ids | np.arange(self.tables) << _TABLE_SHIFT

    def candidates(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return a mask of pairs that first collide in this tile and have low Hamming distance."""
        signs = Ragged.of_binary(tile["signs"]).values.reshape(len(tile), -1)
        blocks = tile["block"].to_numpy()
        cliques = tile["clique"].to_numpy()
        hamming_dist = np.zeros((len(tile), len(tile)), np.uint32)
        for word in signs.view(np.uint64).T:
            hamming_dist += np.bitwise_count(word[:, None] ^ word)
        flip_prob = math.acos(self.threshold) / math.pi
        mean = self._planes * flip_prob
        is_candidate = np.triu(
            hamming_dist <= mean + _DEVIATIONS * math.sqrt(mean * (1 - flip_prob) + 1),
            1,
        )
        if is_candidate.any():
            is_candidate &= (cliques[:, None] != cliques) | (cliques == NO_CLIQUE)
            is_candidate &= (blocks[:, None] != blocks) | (
                tile["low"][0] == tile["high"][0]
            )
            for earlier_keys in self._keys(signs).T[
                : tile["key"][0].as_py() >> _TABLE_SHIFT
            ]:
                is_candidate &= earlier_keys[:, None] != earlier_keys
        return is_candidate

    def screen(self, tile: pa.RecordBatch) -> Columns:
        """Filter a tile to the rows that belong to at least one candidate pair."""
        is_candidate = self.candidates(tile)
        return tile.filter(is_candidate.any(axis=0) | is_candidate.any(axis=1)).columns

    def verify(self, tile: pa.RecordBatch) -> Columns:
        """Verify candidates by cosine similarity and return match counts and component roots."""
        [(_, unit_vectors)] = iter_unit_vectors(tile["vector"])
        left, right = np.nonzero(
            self.candidates(tile) & (unit_vectors @ unit_vectors.T >= self.threshold)
        )
        copies = tile["copies"].to_numpy()
        nodes = tile["node"].to_numpy()
        match_counts = np.zeros(len(tile), np.int64)
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        matched = np.flatnonzero(match_counts)
        roots = nodes[find_component_roots(len(tile), left, right)[matched]]
        return (
            tile["vector_no"].take(matched),
            match_counts[matched],
            nodes[matched],
            roots,
        )


def iter_unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each distinct vector dimension."""
    vectors = Ragged.of_lists(column)
    for dim in np.unique(vectors.lengths):
        rows = np.flatnonzero(vectors.lengths == dim)
        matrix = vectors.take(rows).values.reshape(-1, dim).astype(np.float64)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _generate_hyperplanes(dim: int, n_planes: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dim]).normal(size=(dim, n_planes))


def _matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
