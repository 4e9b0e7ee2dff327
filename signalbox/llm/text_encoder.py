"""Text encoding that minimises calls to the ``tokenizers`` library."""

from collections.abc import Callable
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from signalbox.llm.arrays import Ragged, lengths_to_offsets
from signalbox.llm.word_cache import WordCache
from signalbox.llm.words import Words

_WORDS_PER_CALL = 256
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?)"#$%&*'))
# UTF-8 lead bytes at or above this value may start a combining mark.
_FIRST_COMBINING_LEAD = 0xCC
_PROBE_TEXT = (
    " It's  a\tTest , Then\n12 3\r\n\x0b\x0c\u0301é 世 ' s !! "
    'a. b, c; d: E! f? g) h" i# j$ k% l& m*\n'
)


@lru_cache(maxsize=1)
def load_encoder(tokenizer_bytes: bytes) -> Callable[[pa.Array], Ragged]:
    """Return an encoder from texts to token ids, without special tokens, padding or truncation.

    Word-level caching is enabled only if it matches full-text encoding on a probe input.
    """
    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_uncached(texts: pa.Array) -> Ragged:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return Ragged.of_rows([encoding.ids for encoding in encodings], np.int32)

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = pa.array([_PROBE_TEXT, *added_tokens])
    encode_cached = _WordEncoder(tokenizer).encode
    outputs_match = np.array_equal(
        encode_cached(probe).values, encode_uncached(probe).values
    )
    return encode_cached if outputs_match else encode_uncached


class _WordEncoder:
    """Cached encoder for uncased tokenizers that drop whitespace and split off punctuation."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model_only = Tokenizer(tokenizer.model)
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        words = Words.split(Ragged.of_binary(texts))
        return self._cache.encode(_lowercase_first_letters(_split_punctuation(words)))

    def _encode_words(self, words: list[str]) -> Ragged:
        """Encode words. Those with only a-z skip normalisation and pre-tokenization."""
        is_plain = np.array(
            [word.isascii() and word.isalpha() and word.islower() for word in words]
        )
        ids, starts, lengths = [], *np.zeros((2, len(words)), np.int64)
        for tokenizer, mask in (
            (self._model_only, is_plain),
            (self._tokenizer, ~is_plain),
        ):
            for batch in map(
                list, batched(np.flatnonzero(mask).tolist(), _WORDS_PER_CALL)
            ):
                encoding = tokenizer.encode(
                    [words[i] for i in batch],
                    is_pretokenized=True,
                    add_special_tokens=False,
                )
                lengths[batch] = np.bincount(
                    np.array(encoding.word_ids, int), minlength=len(batch)
                )
                starts[batch] = len(ids) + lengths_to_offsets(lengths[batch])[:-1]
                ids += encoding.ids
        return Ragged.of_spans(np.array(ids, np.int32), starts, lengths)


def _split_punctuation(words: Words) -> Words:
    splits = np.flatnonzero(_IS_PUNCTUATION[words.data[1:]])
    splits = splits[(words.data[splits] | 0x20) - np.uint8(ord("a")) < 26] + 1
    word_idx = np.searchsorted(words.starts, splits, "right") - 1
    is_inside_word = words.starts[word_idx] < splits
    splits = splits[is_inside_word]
    word_idx = word_idx[is_inside_word]
    starts = np.insert(words.starts, word_idx + 1, splits)
    ends = np.insert(words.ends, word_idx, splits)
    return Words(
        words.data,
        starts,
        ends,
        words.offsets + np.searchsorted(word_idx, words.offsets),
    )


def _lowercase_first_letters(words: Words) -> Words:
    data = words.data.copy()
    upper_idx = words.starts[data[words.starts] - np.uint8(ord("A")) < 26]
    data[upper_idx[data.take(upper_idx + 1, mode="clip") < _FIRST_COMBINING_LEAD]] += 32
    return Words(data, words.starts, words.ends, words.offsets)
