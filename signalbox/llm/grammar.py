"""Re-Pair compression (Larsson and Moffat, 1999) of token IDs, with random-access decoding."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from signalbox.llm.arrays import (
    VectorizedHashTable,
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
)

# Storing a rule costs as much as four symbols, so less frequent pairs save no space.
MIN_PAIR_COUNT = 5
_FIRST_ROUND_RULES = 2048
# Stop once a round shortens the sequence by less than this fraction.
_MIN_GAIN = 0.04
# Extra passes replace pairs that were blocked only by an overlapping pair that was itself skipped.
_NUM_PASSES = 3
_SHORT_ALPHABET = 48 * 1024


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed token sequence.

    Symbols below ``len(alphabet)`` are terminals (token IDs); the rest expand to pairs in ``rules``.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> "Grammar":
        """Compress token IDs by repeatedly replacing the most frequent pairs with new symbols.

        Each round creates a batch of rules. When pairs overlap, the earlier rule takes precedence.
        """
        is_used = np.bincount(token_ids) > 0
        alphabet = np.flatnonzero(is_used).astype("<u4")
        dtype, pair_dtype = (
            ("<u2", "<u4") if len(alphabet) <= _SHORT_ALPHABET else ("<u4", "<u8")
        )
        sequence = lengths_to_offsets(is_used).astype(dtype)[token_ids]
        lengths = np.ones(len(alphabet), "<u4")
        rules = np.empty(0, pair_dtype)
        pair_table = VectorizedHashTable()
        max_new_rules = _FIRST_ROUND_RULES
        prev_length = np.inf
        while 1 < len(sequence) <= prev_length * (1 - _MIN_GAIN):
            pairs = np.ndarray(
                len(sequence) - 1, pair_dtype, sequence, strides=sequence.strides
            ).copy()
            num_free_symbols = np.iinfo(dtype).max - len(lengths)
            new_rules = _find_frequent_pairs(pairs, pair_table)[
                : min(max_new_rules, num_free_symbols)
            ]
            pair_table.add(
                new_rules.astype(np.uint64), len(lengths) + np.arange(len(new_rules))
            )
            child_lens = lengths[new_rules.view(dtype)]
            lengths = np.append(lengths, child_lens[::2] + child_lens[1::2])
            rules = np.append(rules, new_rules)
            max_new_rules = 4 * max_new_rules
            prev_length = len(sequence)
            sequence = _replace_pairs(
                sequence, pair_table.get(pairs.astype(np.uint64)).astype(dtype)
            )
        return cls(
            alphabet,
            rules.view(dtype).reshape(-1, 2),
            lengths[len(alphabet) :],
            sequence,
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.rule_lengths]
        )

    @cached_property
    def _places(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths[self.sequence])

    def decode(self) -> np.ndarray:
        """Decode all token IDs, expanding each symbol once and copying it to every occurrence."""
        offsets = lengths_to_offsets(self._lengths)
        expansions = self._expand(
            np.arange(len(self._lengths)), offsets[:-1], offsets[-1]
        )
        return Ragged(expansions, offsets).take(self.sequence.astype(np.int64)).values

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token IDs in ``[start, stop)``, expanding only the overlapping symbols."""
        first = np.searchsorted(self._places, start, "right") - 1
        last = np.searchsorted(self._places, stop)
        return self._expand(
            self.sequence[first:last], self._places[first:last] - start, stop - start
        )

    def _expand(
        self, symbols: np.ndarray, offsets: np.ndarray, size: int
    ) -> np.ndarray:
        token_ids = np.empty(size, "<u4")
        while len(symbols):
            in_range = (offsets < size) & (offsets + self._lengths[symbols] > 0)
            symbols = symbols[in_range]
            offsets = offsets[in_range]
            is_terminal = symbols < len(self.alphabet)
            token_ids[offsets[is_terminal]] = self.alphabet[symbols[is_terminal]]
            left, right = self.rules[symbols[~is_terminal] - len(self.alphabet)].T
            symbols = np.concatenate([left, right])
            offsets = offsets[~is_terminal]
            offsets = np.concatenate([offsets, offsets + self._lengths[left]])
        return token_ids


def _find_frequent_pairs(
    pairs: np.ndarray, pair_table: VectorizedHashTable
) -> np.ndarray:
    """Return the pairs that reach ``MIN_PAIR_COUNT`` and have no rule yet, most frequent first.

    Ties are broken by hash: if ranks increased along a repeated passage, only its first pair would
    be replaced.
    """
    sorted_pairs = np.sort(pairs)
    offsets = run_offsets(sorted_pairs)
    counts = np.diff(offsets)
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    candidates = sorted_pairs[offsets[frequent]]
    ranked = candidates[
        np.lexsort((mix64(candidates.astype(np.uint64)), -counts[frequent]))
    ]
    return ranked[pair_table.get(ranked.astype(np.uint64)) < 0]


def _replace_pairs(sequence: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Replace non-overlapping pairs with their rule symbols.

    ``candidates`` holds the symbol for the pair at each position, or the dtype's maximum if none.
    """
    no_rule = np.iinfo(candidates.dtype).max
    # Pairs overlap in a run of identical symbols, so only every other pair can be replaced.
    repeats = (
        np.flatnonzero(
            (candidates[1:] == candidates[:-1]) & (candidates[1:] != no_rule)
        )
        + 1
    )
    index_in_run = concat_ranges(
        0, np.diff(run_offsets(repeats - np.arange(len(repeats))))
    )
    candidates[repeats[index_in_run % 2 == 0]] = no_rule

    padded = np.pad(candidates, 1, constant_values=no_rule)
    left = padded[:-2]
    candidates = padded[1:-1]
    right = padded[2:]
    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    for _ in range(_NUM_PASSES):
        positions = np.flatnonzero((candidates < left) & (candidates < right))
        replaced[positions], keep_mask[positions + 1] = candidates[positions], False
        left[positions] = candidates[positions] = right[positions] = no_rule
    return replaced.compress(keep_mask)
