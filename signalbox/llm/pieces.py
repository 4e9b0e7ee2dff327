"""SentencePiece encoding and decoding, with source offsets for each encoded token.

Token ids and offsets are binary columns of little-endian uint32 values, the format that training
code memory-maps. ``unpack_integers`` converts either to an array column.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.columns import ColumnOrName
from signalbox.llm.arrays import Ragged, lengths_to_offsets
from signalbox.llm.normaliser import Aligned, is_continuation_byte
from signalbox.llm.piece_model import load_piece_model
from signalbox.llm.tables import select_id_and_text, read_corpus_table
from signalbox.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    make_text_udf,
    slice_by_text_bytes,
)
from signalbox.llm.tokenizer_files import read_tokenizer, get_tokenizer_path
from signalbox.llm.word_cache import WordCache
from signalbox.llm.words import SPACE, Words

PIECE_MODEL = "piece_bpe_32k.model"


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    with_ends: bool = True,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each row as ``(doc_id, n_tokens, ids, offsets)`` without a shuffle.

    Token i spans bytes ``offsets[i]`` up to ``offsets[i + 1]`` of the original text. If a character
    produces several tokens, the last gets its span and the others get empty spans. ``with_ends``
    adds BOS and EOS tokens, also with empty spans. ``with_decoded`` adds a ``decoded`` column with
    the text decoded from the token ids.

    Null or empty text produces no content tokens. Invalid UTF-8 bytes are first replaced with
    U+FFFD. Texts are never truncated; null and duplicate document ids are preserved.
    """
    model_proto = read_tokenizer(model_path)
    processor = load_piece_model(model_proto).processor
    if with_ends and min(processor.bos_id(), processor.eos_id()) < 0:
        raise ValueError(f"{model_path} has no begin or end id")

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        codec = _Codec(model_proto)
        for batch in slice_by_text_bytes(batches):
            ids, offsets = codec.encode(Ragged.of_binary(batch["text"]), with_ends)
            decoded = [codec.decode(ids)] if with_decoded else []
            yield batch[
                "doc_id"
            ], ids.lengths, ids.to_binary(), offsets.to_binary(), *decoded

    texts_df = select_id_and_text(docs, id_col, text_col).withColumn(
        "text", F.make_valid_utf8("text")
    )
    schema = "doc_id long, n_tokens long, ids binary, offsets binary"
    return map_batches(
        texts_df,
        encode_partition,
        f"{schema}, decoded string" if with_decoded else schema,
    )


def decode_pieces(ids: ColumnOrName, model_path: str) -> Column:
    """Decode packed token ids to text, skipping BOS and EOS. Null decodes to an empty string."""
    model_proto = read_tokenizer(model_path)

    def decode(packed: pa.Array) -> pa.Array:
        return _Codec(model_proto).decode(Ragged.of_binary(packed, "<i4"))

    return make_text_udf(SparkSession.active(), decode, "string")(ids)


def unpack_integers(packed: ColumnOrName) -> Column:
    """Unpack binary token ids or offsets into an integer array. Null becomes an empty array."""

    def unpack(values: pa.Array) -> pa.Array:
        return Ragged.of_binary(values, "<i4").to_lists()

    return make_text_udf(SparkSession.active(), unpack, "array<int>")(packed)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_pieces(
        docs, get_tokenizer_path(PIECE_MODEL), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


class _Codec:
    """Encoder and decoder scoped to one task, so its cache doesn't hold worker memory afterwards."""

    def __init__(self, model_proto: bytes):
        self._model = model = load_piece_model(model_proto)
        self._cache = WordCache(
            lambda words: Ragged.of_rows(model.segment(words), np.int32)
        )

    def encode(self, sources: Ragged, with_ends: bool) -> tuple[Ragged, Ragged]:
        aligned = self._model.normaliser.apply(sources)
        ids = self._cache.encode(_split_with_leading_spaces(aligned.texts))
        offsets = self._project(ids, aligned, sources)
        if with_ends:
            ids = ids.prepend(self._model.processor.bos_id()).append(
                self._model.processor.eos_id()
            )
            first, last = offsets.values[
                [offsets.offsets[:-1], offsets.offsets[1:] - 1]
            ]
            offsets = offsets.prepend(first).append(last)
        return ids, offsets

    def _project(self, ids: Ragged, aligned: Aligned, sources: Ragged) -> Ragged:
        """Map each token's first byte to the offset of its source character.

        Relies on tokens covering the normalised text without gaps or overlaps.
        """
        starts = aligned.origins[
            lengths_to_offsets(self._model.piece_lengths[ids.values])[:-1]
        ]
        mid_char_indices = np.flatnonzero(is_continuation_byte(sources.values[starts]))
        while len(mid_char_indices):
            starts[mid_char_indices] -= 1
            mid_char_indices = mid_char_indices[
                is_continuation_byte(sources.values[starts[mid_char_indices]])
            ]
        text_starts = sources.offsets[:-1]
        starts = (starts - np.repeat(text_starts, ids.lengths)).astype("<u4")
        return Ragged(starts, ids.offsets).append(aligned.source_ends - text_starts)

    def decode(self, ids: Ragged) -> pa.Array:
        decode = self._model.processor.decode
        return pa.array([decode(row) if len(row) else "" for row in ids], pa.string())


def _split_with_leading_spaces(texts: Ragged) -> Words:
    """Split texts before each run of spaces, since no token crosses that boundary."""
    is_space = texts.values == SPACE
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        texts.values,
        boundaries[:-1],
        boundaries[1:],
        np.searchsorted(boundaries, texts.offsets),
    )
