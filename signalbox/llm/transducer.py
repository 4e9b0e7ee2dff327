"""A BPE tokenizer as a deterministic transducer whose transitions count the tokens they emit."""

from os.path import commonprefix

import numpy as np

from signalbox.llm.arrays import (
    VectorizedHashTable,
    Ragged,
    lengths_to_offsets,
    concat_ranges,
)
from signalbox.llm.piece_model import PieceModel

CHUNK_CHARACTERS = 128
# The transition cache is reset above this size, which caps memory use at about 150 MB.
MAX_TRANSITIONS = 1_700_000

# End-of-text sentinel, one above the largest Unicode code point.
_END = 0x110000
# States are multiples of 2 ** _LOW_BITS. The low bits hold the input character in a transition's
# key and the emitted token count in its value.
_LOW_BITS = 21
_LOW_MASK = (1 << _LOW_BITS) - 1
_START_STATE = 0


class Transducer:
    """Token-counting transducer whose state is the pending text after the last finalised token.

    For any continuation, the last token boundary in the input so far is either at its end or where
    the remaining suffix is a prefix of some piece. Merges never cross a final boundary, so the
    tokens before it depend only on the text before it. Leading tokens shared by all these candidate
    prefixes are final and are emitted.

    The full table would have billions of entries, so transitions are compiled lazily on first use.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._piece_lengths = model.piece_lengths.tolist()
        self._unfinished = {
            piece[:n] for piece in model.pieces for n in range(len(piece))
        }
        self._forget()

    def _forget(self) -> None:
        self._pending, self._states, self._transitions = (
            [b""],
            {b"": _START_STATE},
            VectorizedHashTable(),
        )

    def _state(self, pending: bytes) -> int:
        state = self._states.get(pending)
        if state is None:
            state = self._states[pending] = len(self._pending) << _LOW_BITS
            self._pending.append(pending)
        return state

    def _step(
        self, states: np.ndarray, characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one character per state and return the next states and emitted token counts."""
        keys = states | characters
        transitions = self._transitions.get(keys)
        if len(misses := np.flatnonzero(transitions < 0)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            compiled = np.array(self._compile(new_keys.tolist()))
            self._transitions.add(new_keys, compiled)
            transitions[misses] = compiled[inverse]
        return transitions & ~_LOW_MASK, transitions & _LOW_MASK

    def _compile(self, keys: list[int]) -> list[int]:
        inputs = [self._possible_prefixes(key) for key in keys]
        segmented = iter(
            self._model.segment([text for _, prefixes in inputs for text in prefixes])
        )
        transitions = []
        for text, prefixes in inputs:
            emitted_tokens = commonprefix([next(segmented) for _ in prefixes])
            consumed_bytes = sum(self._piece_lengths[token] for token in emitted_tokens)
            transitions.append(self._state(text[consumed_bytes:]) | len(emitted_tokens))
        return transitions

    def _possible_prefixes(self, key: int) -> tuple[bytes, list[bytes]]:
        text, character = self._pending[key >> _LOW_BITS], key & _LOW_MASK
        if character == _END:
            return text, [text]
        text += chr(character).encode()
        return text, [
            text[:n] for n in range(len(text) + 1) if text[n:] in self._unfinished
        ]

    def count(self, texts: Ragged) -> np.ndarray:
        """Count the tokens in each normalised text, given as code points.

        The texts are packed into one buffer and split into chunks that are processed in parallel.
        Each chunk maps its possible entry states to an exit state and a count, and a prefix scan
        composes these maps. One long text therefore parallelises as well as many short ones.
        """
        if len(self._transitions) > MAX_TRANSITIONS:
            self._forget()
        chunk_offsets = lengths_to_offsets(texts.lengths // CHUNK_CHARACTERS + 1)
        buffer = np.full(chunk_offsets[-1] * CHUNK_CHARACTERS, _END, np.int32)
        buffer[concat_ranges(chunk_offsets[:-1] * CHUNK_CHARACTERS, texts.lengths)] = (
            texts.values
        )
        cumulative_counts = compose_prefixes(*self._chunk_maps(buffer, chunk_offsets))
        return np.diff(cumulative_counts[chunk_offsets[1:] - 1], prepend=0)

    def _chunk_maps(
        self, buffer: np.ndarray, chunk_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build each chunk's map, adding entry states until it covers its predecessor's exits."""
        columns = buffer.reshape(-1, CHUNK_CHARACTERS).T.copy()
        size = columns.shape[1]
        trace, remaining = self._run_from_start(columns)
        entries = np.arange(size)
        exits = trace[-1]
        counts = remaining[0]
        attempts = 0
        while len(
            missing := np.setdiff1d(_find_successors(entries, exits, size), entries)
        ):
            if (attempts := attempts + 1) > 2:
                missing = np.setdiff1d(
                    self._guess_ahead(missing, buffer, chunk_offsets), entries
                )
            new_exits, new_counts = self._rerun(missing, columns, trace, remaining)
            entries = np.concatenate([entries, missing])
            exits = np.append(exits, new_exits)
            counts = np.append(counts, new_counts)
        return _build_transition_tables(
            entries, _find_successors(entries, exits, size), counts, size
        )

    def _run_from_start(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and the remaining token count at every position of every chunk."""
        trace = np.full((len(columns) + 1, columns.shape[1]), _START_STATE)
        emitted = np.zeros(trace.shape, np.int32)
        for position, characters in enumerate(columns):
            trace[position + 1], n_tokens = self._step(trace[position], characters)
            emitted[position + 1] = emitted[position] + n_tokens
        return trace, emitted[-1] - emitted

    def _rerun(
        self,
        entries: np.ndarray,
        columns: np.ndarray,
        trace: np.ndarray,
        remaining: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rerun chunks from other entry states until they converge with ``trace``.

        Convergence usually takes about one word.
        """
        states, chunks = np.divmod(entries, columns.shape[1])
        states <<= _LOW_BITS
        exits = trace[-1, chunks]
        counts = np.zeros_like(entries)
        active = np.arange(len(entries))
        for position, characters in enumerate(columns, 1):
            states, n_tokens = self._step(states, characters[chunks])
            converged = states == trace[position, chunks]
            counts[active] += n_tokens + converged * remaining[position, chunks]
            active = active[~converged]
            states = states[~converged]
            chunks = chunks[~converged]
            if not len(active):
                break
        exits[active] = states
        return exits, counts

    def _guess_ahead(
        self, entries: np.ndarray, buffer: np.ndarray, chunk_offsets: np.ndarray
    ) -> np.ndarray:
        """Generate speculative entry states for the later chunks of each text.

        On periodic text, runs never converge, so entry states would be discovered one at a time.
        The pending text's length determines the state, so try the same length in later chunks.
        """
        size, candidates = chunk_offsets[-1], {}
        for state, first_chunk in zip(*np.divmod(entries, size), strict=True):
            length = len(self._pending[state].decode())
            for chunk in range(
                first_chunk,
                chunk_offsets[np.searchsorted(chunk_offsets, first_chunk, "right")],
            ):
                if (chunk, length) in candidates:
                    break
                pending = buffer[
                    chunk * CHUNK_CHARACTERS - length : chunk * CHUNK_CHARACTERS
                ]
                candidate_state = self._state("".join(map(chr, pending)).encode())
                candidates[chunk, length] = (
                    candidate_state >> _LOW_BITS
                ) * size + chunk
        return np.array(list(candidates.values()))


def _find_successors(entries: np.ndarray, exits: np.ndarray, size: int) -> np.ndarray:
    """Return each entry's successor in the next chunk.

    An entry is a (chunk, entry state) pair, encoded as ``state index * size + chunk``.
    """
    return (exits >> _LOW_BITS) * size + (entries + 1) % size


def _build_transition_tables(
    entries: np.ndarray, successors: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build tables with a row per chunk and a slot per entry state. Slot 0 is the start state."""
    chunks = entries % size
    slots = np.empty_like(entries)
    by_chunk = Ragged.of_owners(np.arange(len(entries)), chunks, size)
    slots[by_chunk.values] = concat_ranges(0, by_chunk.lengths)
    order = np.argsort(entries)
    next_slots, emitted = np.zeros((2, size, slots.max() + 1), np.int64)
    next_slots[chunks, slots] = slots[
        order[np.searchsorted(entries, successors, sorter=order)]
    ]
    emitted[chunks, slots] = counts
    return next_slots, emitted


def compose_prefixes(next_slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compose the maps with a Hillis-Steele scan and return cumulative counts from slot 0."""
    next_slots = next_slots.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(counts):
        entry_slots = next_slots[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_slots, axis=1
        )
        next_slots[stride:] = np.take_along_axis(
            next_slots[stride:], entry_slots, axis=1
        )
        stride *= 2
    return counts[:, 0]
