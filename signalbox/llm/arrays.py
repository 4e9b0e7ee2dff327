"""Vectorised building blocks for the work inside a task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where consecutive pieces of these lengths begin, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every start and length, one after the other."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs over which none of the equally long ``keys`` changes."""
    changes = np.zeros(len(keys[0]) + 1, bool)
    changes[[0, -1]] = True
    for key in keys:
        changes[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Unite the half-open intervals that touch and have equal keys: ``(starts, ends, *keys)``."""
    order = np.lexsort((starts, *reversed(keys)))
    starts, ends, keys = starts[order], ends[order], [key[order] for key in keys]
    lift = Ragged(starts, run_offsets(*keys)).owners * (int(ends.max(initial=0)) + 1)
    reach = np.maximum.accumulate(ends + lift)
    gap = np.ones(len(starts) + 1, bool)
    gap[1:-1] = (starts + lift)[1:] > reach[:-1]
    return starts[gap[:-1]], (reach - lift)[gap[1:]], *(key[gap[:-1]] for key in keys)


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed bijection of unsigned 64-bit integers: the finaliser of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of 64-bit hashes, at about the cost of a plain sort.

    Positions ride in the low bits; the few hashes that tie on the others are put right afterwards.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & low).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def find(ascending: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted value in a sorted array, or -1."""
    if not len(ascending):
        return np.full(len(wanted), -1)
    places = np.searchsorted(ascending, wanted).clip(max=len(ascending) - 1)
    return np.where(ascending[places] == wanted, places, -1)


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths in one array: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        """The numbers of plain Python rows."""
        offsets = lengths_to_offsets([len(row) for row in rows])
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def of_owners(cls, values: np.ndarray, owners: np.ndarray, rows: int) -> "Ragged":
        """Group values by the row that owns them, keeping their order."""
        order = np.argsort(owners, kind="stable")
        return cls(
            values[order], lengths_to_offsets(np.bincount(owners, minlength=rows))
        )

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: type | str = np.uint8) -> "Ragged":
        """A view of binary or string cells as rows of numbers. Null cells are empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Ragged":
        """The numbers of a list column. Null lists are empty."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_spans(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Copies of stretches of ``values``."""
        return cls(values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """The total of each row of integers or flags. Unsigned 64-bit totals wrap around."""
        running = np.cumulative_sum(self.values, include_initial=True)
        return np.diff(running[self.offsets])

    def take(self, rows: np.ndarray) -> "Ragged":
        """The rows at these positions."""
        starts = self.offsets[rows]
        return Ragged.of_spans(self.values, starts, self.offsets[rows + 1] - starts)

    def where(self, keep: np.ndarray) -> "Ragged":
        """The same rows with only the flagged values."""
        kept = np.flatnonzero(keep)
        return Ragged(self.values[kept], np.searchsorted(kept, self.offsets))

    def prepend(self, value: np.ndarray | int) -> "Ragged":
        """Put one value in front of every row."""
        return self._with_one_more(self.offsets[:-1], value)

    def append(self, value: np.ndarray | int) -> "Ragged":
        """Put one value behind every row."""
        return self._with_one_more(self.offsets[1:], value)

    def _with_one_more(self, places: np.ndarray, value: np.ndarray | int) -> "Ragged":
        offsets = self.offsets + np.arange(len(self.offsets))
        return Ragged(np.insert(self.values, places, value), offsets)

    def to_binary(self) -> pa.Array:
        """One binary cell per row."""
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """One list cell per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


class VectorizedHashTable:
    """A hash table from 64-bit keys to non-negative integers that serves whole arrays at once."""

    def __init__(self) -> None:
        self._allocate(16)

    def __len__(self) -> int:
        return self._entries

    def _allocate(self, bits: int) -> None:
        self._bits, self._entries = bits, 0
        self._slots = np.full((1 << bits, 2), -1, np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * ODD_MULTIPLIER >> (64 - self._bits)).view(
            np.int64
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        keys = keys.view(np.int64)
        slots = self._home(keys)
        held, values = self._slots.take(slots, axis=0).T
        astray = np.flatnonzero(held != keys)
        slots = slots[astray]
        while len(astray):
            occupied = values[astray] >= 0
            astray = astray[occupied]
            slots = slots[occupied] + 1
            held, values[astray] = self._slots.take(slots, axis=0, mode="wrap").T
            other = held != keys[astray]
            astray, slots = astray[other], slots[other]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store distinct keys that the table does not hold yet."""
        keys = keys.view(np.int64)
        if 2 * (self._entries + len(keys)) > len(self._slots):
            earlier = self._slots[self._slots[:, 1] >= 0]
            self._allocate((2 * (self._entries + len(keys))).bit_length())
            self.add(*earlier.T)
        self._entries += len(keys)
        slots = self._home(keys)
        while len(keys):
            free = self._slots[slots, 1] < 0
            self._slots[slots[free], 0] = keys[free]
            won = self._slots[slots, 0] == keys
            self._slots[slots[won], 1] = values[won]
            keys = keys[~won]
            values = values[~won]
            slots = (slots[~won] + 1) % len(self._slots)
