"""Word-level cache that tokenizes each distinct word once per worker."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from signalbox.llm.arrays import VectorizedHashTable, Ragged
from signalbox.llm.words import Words

# The cache is reset when either limit is exceeded, which caps memory use at about 130 MB.
MAX_WORDS = 1_900_000
MAX_IDS = 12_000_000


class WordCache:
    """Token id cache keyed by 64-bit word hash, for tokenizers that encode words independently."""

    def __init__(self, encode_words: Callable[[list[str]], Ragged]):
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self._spans, self._ids, self._filled = (
            VectorizedHashTable(),
            np.empty(0, np.int32),
            0,
        )

    def encode(self, words: Words) -> Ragged:
        """Return the token ids of each text."""
        if len(self._spans) > MAX_WORDS or self._filled > MAX_IDS:
            self._forget()
        hashes = words.hashes()
        spans = self._spans.get(hashes)
        if len(misses := np.flatnonzero(spans < 0)):
            new_hashes, first_idx, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            spans[misses] = self._learn(new_hashes, words.spelled(misses[first_idx]))[
                inverse
            ]
        ids_by_word = Ragged.of_spans(self._ids, spans >> 32, spans & 0xFFFFFFFF)
        return Ragged(ids_by_word.values, ids_by_word.offsets[words.offsets])

    def _learn(self, hashes: np.ndarray, new_words: pa.Array) -> np.ndarray:
        """Encode and cache new words. Return their id spans packed as ``offset << 32 | length``."""
        encoded = self._encode_words(new_words.cast(pa.string()).to_pylist())
        start = self._filled
        end = self._filled + len(encoded.values)
        if end > len(self._ids):
            self._ids = np.concatenate(
                [self._ids[:start], np.empty(end * 3 // 2 - start, np.int32)]
            )
        self._ids[start:end], self._filled = encoded.values, end
        spans = (encoded.offsets[:-1] + start) << 32 | encoded.lengths
        self._spans.add(hashes, spans)
        return spans
