"""Per-document token counts, computed without materialising the tokens."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm.arrays import Ragged, lengths_to_offsets
from signalbox.llm.piece_model import load_piece_model
from signalbox.llm.pieces import PIECE_MODEL
from signalbox.llm.tables import select_id_and_text, read_corpus_table
from signalbox.llm.tasks import Columns, map_slices
from signalbox.llm.tokenizer_files import read_tokenizer, get_tokenizer_path
from signalbox.llm.transducer import Transducer

CONTEXT_TOKENS = 4096
_SLICE_BYTES = 1024 * 1024


def count_tokens(
    docs_df: DataFrame,
    model_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` per row using a SentencePiece model, with no shuffle.

    Counts are exact and exclude BOS and EOS tokens. Null or empty text has zero bytes and tokens.
    Invalid UTF-8 is replaced with U+FFFD before counting. Texts are never truncated, and null or
    duplicate document ids are passed through.
    """
    model_bytes = read_tokenizer(model_path)
    load_piece_model(model_bytes)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        raw_texts = Ragged.of_binary(batch["text"])
        normalised = load_piece_model(model_bytes).normaliser.apply(raw_texts).texts
        return (
            batch["doc_id"],
            raw_texts.lengths,
            _load_transducer(model_bytes).count(_to_code_points(normalised)),
        )

    texts_df = select_id_and_text(docs_df, id_col, text_col).withColumn(
        "text", F.make_valid_utf8("text")
    )
    return map_slices(
        texts_df, count_batch, "doc_id long, n_bytes long, n_tokens long", _SLICE_BYTES
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte and token counts per document, flagging those that exceed the context window."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs_df, get_tokenizer_path(PIECE_MODEL))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


@lru_cache(maxsize=1)
def _load_transducer(model_bytes: bytes) -> Transducer:
    return Transducer(load_piece_model(model_bytes))


def _to_code_points(texts: Ragged) -> Ragged:
    lengths = pc.utf8_length(texts.to_binary().view(pa.string())).to_numpy()
    utf32_bytes = texts.values.tobytes().decode().encode("utf-32-le")
    return Ragged(np.frombuffer(utf32_bytes, "<i4"), lengths_to_offsets(lengths))
