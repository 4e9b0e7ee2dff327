"""Language-agnostic, document-level features for the quality classifier."""

import string

import numpy as np

from signalbox.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from signalbox.llm.words import Words, rolling_hashes

_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\v\f\r",
    "line_feed": b"\n",
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&|<>",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                n
                for n, members in enumerate(_BYTE_CLASSES.values(), 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)

FEATURES = (
    *(f"{name}_share" for name in ("other", *_BYTE_CLASSES)),
    "words",
    "mean_word_bytes",
    "one_byte_word_share",
    "long_word_share",
    "words_per_line",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
    "distinct_line_share",
    "top_line_share",
)
_LONG_WORD_BYTES = 20
_ROW_SHIFT = 44


def extract_document_features(texts: Ragged) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    words = Words.split(texts)
    lines = Words.split(texts, lambda data: data != ord("\n"))
    word_hashes = words.hashes()
    word_lengths = words.ends - words.starts
    trigram_counts = (words.counts - 2).clip(min=0)
    trigrams = rolling_hashes(word_hashes, 3)[
        concat_ranges(words.offsets[:-1], trigram_counts)
    ]

    num_classes = len(_BYTE_CLASSES) + 1
    bin_indices = (
        np.repeat(np.arange(len(texts)) * num_classes, texts.lengths)
        + _CLASS_OF_BYTE[texts.values]
    )
    class_counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return Ragged(values, words.offsets).sums() / words.counts.clip(min=1)

    columns = [
        *(class_counts.T / texts.lengths.clip(min=1)),
        words.counts,
        average_over_words(word_lengths),
        average_over_words(word_lengths == 1),
        average_over_words(word_lengths > _LONG_WORD_BYTES),
        words.counts / lines.counts.clip(min=1),
        *_distinct_and_mode_ratios(Ragged(word_hashes, words.offsets)),
        *_distinct_and_mode_ratios(
            Ragged(trigrams, lengths_to_offsets(trigram_counts))
        ),
        *_distinct_and_mode_ratios(Ragged(lines.hashes(), lines.offsets)),
    ]
    return np.column_stack(columns).astype(np.float32)


def _distinct_and_mode_ratios(hashes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct count and mode frequency as fractions of its length."""
    keys = np.sort(
        hashes.owners.view(np.uint64) << _ROW_SHIFT | hashes.values >> 64 - _ROW_SHIFT
    )
    run_bounds = run_offsets(keys)
    row_indices = (keys[run_bounds[:-1]] >> _ROW_SHIFT).view(np.int64)
    mode_counts = np.zeros(len(hashes), np.int64)
    np.maximum.at(mode_counts, row_indices, np.diff(run_bounds))
    row_lengths = hashes.lengths.clip(min=1)
    return (
        np.bincount(row_indices, minlength=len(hashes)) / row_lengths,
        mode_counts / row_lengths,
    )
