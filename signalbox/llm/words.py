"""Vectorised word splitting and hashing for UTF-8 texts, without a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from signalbox.llm.arrays import ODD_MULTIPLIER, Ragged, mix64

SPACE = 0x20
# Words longer than this are rare and are hashed individually.
_VECTORISED_BYTES = 32
_LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def is_not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab to carriage return)."""
    return (data != SPACE) & (data - np.uint8(0x09) > 0x0D - 0x09)


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return Ragged(texts.values + is_upper.view(np.uint8) * np.uint8(32), texts.offsets)


@dataclass(frozen=True)
class Words:
    """Words as byte spans in ``data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls,
        texts: Ragged,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_white_space,
    ) -> "Words":
        """Split each text into maximal runs of bytes that satisfy ``is_word_byte``."""
        in_word = is_word_byte(texts.values)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def of_texts(self, indices: np.ndarray) -> "Words":
        """Return the words of the texts at the given indices."""
        starts, ends = (
            Ragged(bounds, self.offsets).take(indices)
            for bounds in (self.starts, self.ends)
        )
        return Words(self.data, starts.values, ends.values, starts.offsets)

    def spelled(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected words (all by default) as an Arrow binary array."""
        starts = self.starts[indices]
        return Ragged.of_spans(
            self.data, starts, self.ends[indices] - starts
        ).to_binary()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LEADING_BYTE_MASKS.take(lengths, mode="clip")
        )
        hashes += lengths.view(np.uint64)
        active = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTORISED_BYTES, 8):
            remaining = lengths[active] - offset
            block = blocks[self.starts[active] + offset] & _LEADING_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[active] = mix64(hashes[active] * ODD_MULTIPLIER ^ block)
            active = active[remaining > 8]
        spans = zip(
            self.starts[active].tolist(), self.ends[active].tolist(), strict=True
        )
        digests = (xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in spans)
        hashes[active] = np.fromiter(digests, np.uint64, len(active))
        return hashes


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` values, ignoring text boundaries."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= ODD_MULTIPLIER
        window_hashes += hashes[offset : offset + n_windows]
    return mix64(window_hashes)
