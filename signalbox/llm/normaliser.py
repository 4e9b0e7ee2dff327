"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from dataclasses import dataclass

import numpy as np

from signalbox.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from signalbox.llm.words import SPACE

# SentencePiece's whitespace marker. Normalised text in this module uses plain spaces instead.
SPACE_MARK = "▁"


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


@dataclass(frozen=True)
class Aligned:
    """Texts aligned to their sources. Byte offsets are relative to the concatenated sources."""

    texts: Ragged
    origins: np.ndarray
    source_ends: np.ndarray

    def where(self, mask: np.ndarray) -> "Aligned":
        """Filter bytes and their source offsets by a boolean mask."""
        return Aligned(self.texts.where(mask), self.origins[mask], self.source_ends)


class CharacterMap:
    """A precompiled map: a double-array trie of source strings, then NUL-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._children = (units >> 10) << ((units & 0x200) >> 6)
        self._ends_key = units & 0x100 > 0
        self._values = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def rewrite(self, sources: Ragged) -> tuple[Aligned, np.ndarray]:
        """Replace leftmost-longest matches, leaving unmatched characters unchanged.

        Also returns a mask of the source bytes that map to a single space.
        """
        starts, ends, values = _drop_overlapping_matches(
            *self._longest_matches(sources)
        )
        size = len(sources.values)
        matched = concat_ranges(starts, ends - starts)
        span_starts = np.arange(size)
        lengths = np.ones(size, np.int64)
        lengths[matched] = 0
        lengths[starts] = (
            self._terminators[np.searchsorted(self._terminators, values)] - values
        )
        span_starts[starts] = size + values
        output = Ragged.of_spans(
            np.concatenate([sources.values, self._replacements]), span_starts, lengths
        )
        texts = Ragged(output.values, output.offsets[sources.offsets])
        is_space = sources.values == SPACE
        maps_to_space = (lengths[starts] == 1) & (self._replacements[values] == SPACE)
        is_space[matched] = np.repeat(maps_to_space, ends - starts)
        return Aligned(texts, output.owners, sources.offsets[1:]), is_space

    def _longest_matches(
        self, sources: Ragged
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the longest match at each character with a vectorised, bytewise trie traversal."""
        data = sources.values
        text_ends = np.repeat(sources.offsets[1:], sources.lengths)
        ends, values = np.zeros((2, len(data)), np.int64)
        starts = np.flatnonzero(~is_continuation_byte(data))
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            nodes, depth = nodes ^ labels, depth + 1
            has_transition = (self._labels[nodes] == labels) & (labels != 0)
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            is_match = self._ends_key[nodes]
            nodes ^= self._children[nodes]
            ends[starts[is_match]] = starts[is_match] + depth
            values[starts[is_match]] = self._values[nodes[is_match]]
            has_more = starts + depth < text_ends[starts]
            starts, nodes = starts[has_more], nodes[has_more]
        starts = np.flatnonzero(ends)
        return starts, ends[starts], values[starts]


def _drop_overlapping_matches(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop matches that start inside an earlier accepted match."""
    accepted = np.ones(len(starts), bool)
    for match in np.flatnonzero(ends[:-1] > starts[1:]):
        if accepted[match]:
            accepted[match + 1 : np.searchsorted(starts, ends[match])] = False
    return starts[accepted], ends[accepted], values[accepted]


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's optional character map and its whitespace rules."""

    character_map: CharacterMap | None
    adds_leading_space: bool
    removes_extra_spaces: bool

    def apply(self, sources: Ragged) -> Aligned:
        """Normalise valid UTF-8 texts."""
        if self.character_map:
            aligned, is_space = self.character_map.rewrite(sources)
        else:
            origins = np.arange(len(sources.values), dtype=np.int32)
            aligned = Aligned(sources, origins, sources.offsets[1:])
            is_space = sources.values == SPACE
        if self.removes_extra_spaces:
            aligned = _strip_trailing(_marks_to_spaces(_collapse_spaces(aligned)))
            is_nonempty = aligned.texts.lengths > 0
            non_space_indices = np.flatnonzero(~is_space)
            first_origins = non_space_indices[
                np.searchsorted(non_space_indices, sources.offsets[:-1][is_nonempty])
            ]
        else:
            aligned = _marks_to_spaces(aligned)
            is_nonempty = sources.lengths > 0
            first_origins = sources.offsets[:-1][is_nonempty]
        if not self.adds_leading_space:
            return aligned
        texts = aligned.texts
        text_starts = aligned.texts.offsets[:-1][is_nonempty]
        texts = Ragged(
            np.insert(texts.values, text_starts, SPACE),
            texts.offsets + lengths_to_offsets(is_nonempty),
        )
        return Aligned(
            texts,
            np.insert(aligned.origins, text_starts, first_origins),
            aligned.source_ends,
        )


def _collapse_spaces(aligned: Aligned) -> Aligned:
    """Strip leading spaces and collapse each run to the spaces from its first source character."""
    texts, origins = aligned.texts, aligned.origins
    space_indices = np.flatnonzero(texts.values == SPACE)
    is_text_start = np.isin(space_indices, texts.offsets)
    is_run_start = is_text_start | (np.diff(space_indices, prepend=-2) > 1)
    run_starts = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
    keep = np.ones(len(origins), bool)
    keep[space_indices] = ~is_text_start[run_starts] & (
        origins[space_indices] == origins[space_indices[run_starts]]
    )
    return aligned.where(keep)


def _marks_to_spaces(aligned: Aligned) -> Aligned:
    """Replace literal whitespace markers with spaces, since both are segmented the same way."""
    data, (lead, second, third) = aligned.texts.values, SPACE_MARK.encode()
    marks = np.flatnonzero(data == lead)
    marks = marks[(data[marks + 1] == second) & (data[marks + 2] == third)]
    if not len(marks):
        return aligned
    data, keep = data.copy(), np.ones(len(data), bool)
    data[marks], keep[marks + 1], keep[marks + 2] = SPACE, False, False
    texts = Ragged(data, aligned.texts.offsets)
    return Aligned(texts, aligned.origins, aligned.source_ends).where(keep)


def _strip_trailing(aligned: Aligned) -> Aligned:
    starts = aligned.texts.offsets[:-1]
    ends = aligned.texts.offsets[1:]
    non_space_ends = np.concatenate(
        [[0], np.flatnonzero(aligned.texts.values != SPACE) + 1]
    )
    trimmed_ends = np.maximum(
        non_space_ends[np.searchsorted(non_space_ends, ends, "right") - 1], starts
    )
    source_ends = aligned.source_ends.copy()
    source_ends[trimmed_ends < ends] = aligned.origins[
        trimmed_ends[trimmed_ends < ends]
    ]
    keep = np.ones(len(aligned.origins), bool)
    keep[concat_ranges(trimmed_ends, ends - trimmed_ends)] = False
    return Aligned(aligned.texts, aligned.origins, source_ends).where(keep)
