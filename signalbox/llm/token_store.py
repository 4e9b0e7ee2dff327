"""Corpus storage as grammar-compressed shards of token ids, ordered by document id.

A store is a directory with two Parquet tables. ``shards`` has one row per shard, holding its
document ids, their token counts, and a grammar as four arrays of little-endian unsigned integers.
``alphabet`` and ``rule_lengths`` use four bytes per entry; ``rules`` and ``sequence`` use
``symbol_bytes``. ``index`` holds each shard's token offset in the corpus and is written last.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm.arrays import Ragged, lengths_to_offsets
from signalbox.llm.grammar import Grammar
from signalbox.llm.tables import join_annotations, select_id_and_text, read_corpus_table
from signalbox.llm.tasks import Batches, Columns, map_batches, slice_by_text_bytes
from signalbox.llm.text_encoder import load_encoder
from signalbox.llm.tokenizer_files import read_tokenizer, get_tokenizer_path
from signalbox.operators.running import sum_before
from signalbox.sources.files import Folder
from signalbox.workspace import new_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
SHARD_TEXT_BYTES = 2 * 1024 * 1024

_SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "symbol_bytes int, alphabet binary, rules binary, rule_lengths binary, sequence binary"
)
_INDEX_SCHEMA = "shard long, start long, n_tokens long"
# Rows are large, so the writer must check its buffer size after every row. Small row groups let
# readers skip shards they do not need.
_SHARD_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored at ``path``, which must be accessible to all executors."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_file: str,
        *,
        end_id: int,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> None:
        """Tokenize each row, append ``end_id`` and write the store, which must not exist yet.

        Null or empty text encodes to just ``end_id``. Invalid UTF-8 is replaced with U+FFFD before
        encoding. Documents are never split, so a very long one produces an oversized shard. Rows
        with the same id are ordered by text hash, and null ids sort last.
        """
        texts_df = select_id_and_text(docs_df, id_col, text_col).withColumn(
            "tie", F.xxhash64("text")
        )
        sort_keys = F.asc_nulls_last("doc_id"), F.asc("tie")
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_df = sorted_df.select("doc_id", F.make_valid_utf8("text").alias("text"))
        compress = partial(
            _compress_shards,
            tokenizer=read_tokenizer(tokenizer_file),
            end_id=end_id,
            limit=shard_text_bytes,
        )
        shards_df = map_batches(sorted_df, compress, _SHARD_SCHEMA)
        shards_df.write.options(**_SHARD_OPTIONS).parquet(f"{self.path}/shards")

        sizes_df = self._shards().select(
            F.shiftright("shard", 32).alias("task"), "shard", "n_tokens"
        )
        index_df = sum_before(sizes_df, [], ["task", "shard"], "n_tokens", "start")
        index_df.select("shard", "start", "n_tokens").write.parquet(
            f"{self.path}/index"
        )

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)``, with ids packed as little-endian uint32."""
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(
            self._placed(self._shards(), self._index()), _decode_documents, schema
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return a token range as ``(start, ids)`` per shard, decoding only overlapping shards."""
        index_df = self._index().where(
            f"greatest(start, {start:d}) < least(start + n_tokens, {stop:d})"
        )
        min_shard, max_shard = index_df.agg(F.min("shard"), F.max("shard")).first()

        def extract(batches: Batches) -> Iterator[Columns]:
            for shard, grammar in _iter_shard_grammars(batches):
                low, high = np.clip(
                    np.array([start, stop]) - shard["start"], 0, shard["n_tokens"]
                )
                yield [shard["start"] + low], [grammar.extract(low, high).tobytes()]

        shards_df = self._shards().where(F.col("shard").between(min_shard, max_shard))
        return map_batches(
            self._placed(shards_df, index_df), extract, "start long, ids binary"
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    @staticmethod
    def _placed(shards_df: DataFrame, index_df: DataFrame) -> DataFrame:
        return join_annotations(
            shards_df, index_df.select("shard", "start"), ["shard"], "inner"
        )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a store and read back each one's token offset, count and checksum."""
    store = TokenStore(spark, new_scratch_dir(spark, "token-store"))
    store.write(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    Folder(spark, store.path).remove_at_exit()
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _compress_shards(
    batches: Batches, tokenizer: bytes, end_id: int, limit: int
) -> Iterator[Columns]:
    encode = load_encoder(tokenizer)
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, docs in enumerate(
        slice_by_text_bytes(batches, limit), first_shard_id
    ):
        encoded = [
            encode(batch["text"]).append(end_id)
            for batch in slice_by_text_bytes([docs])
        ]
        token_counts = np.concatenate([ids.lengths for ids in encoded])
        grammar = Grammar.compress(np.concatenate([ids.values for ids in encoded]))
        sections = (
            grammar.alphabet,
            grammar.rules,
            grammar.rule_lengths,
            grammar.sequence,
        )
        doc_ids = docs["doc_id"].to_pylist()
        row = (
            shard_id,
            token_counts.sum(),
            doc_ids,
            token_counts,
            grammar.rules.itemsize,
        )
        yield tuple(
            [value] for value in (*row, *(section.tobytes() for section in sections))
        )


def _iter_shard_grammars(batches: Batches) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_idx in range(len(batch)):
            [shard] = batch[row_idx : row_idx + 1].to_pylist()
            symbol_dtype = f"<u{shard['symbol_bytes']}"
            grammar = Grammar(
                np.frombuffer(shard["alphabet"], "<u4"),
                np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
                np.frombuffer(shard["rule_lengths"], "<u4"),
                np.frombuffer(shard["sequence"], symbol_dtype),
            )
            yield shard, grammar


def _decode_documents(batches: Batches) -> Iterator[Columns]:
    for shard, grammar in _iter_shard_grammars(batches):
        ids = Ragged(grammar.decode(), lengths_to_offsets(shard["doc_tokens"]))
        yield shard["doc_ids"], shard["start"] + ids.offsets[
            :-1
        ], ids.lengths, ids.to_binary()
