import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from signalbox.llm import word_cache
from signalbox.llm.arrays import Ragged
from signalbox.llm.grammar import Grammar
from signalbox.llm.text_encoder import load_encoder
from signalbox.llm.token_store import WORD_TOKENIZER, TokenStore, stored_token_ids
from signalbox.llm.tokenizer_files import get_tokenizer_path
from signalbox.llm.words import Words
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_text

repeated_token_patterns = st.lists(
    st.tuples(st.lists(st.integers(0, 4), min_size=1, max_size=4), st.integers(1, 40))
)


@settings(deadline=None, database=None, derandomize=True)
@given(repeated_token_patterns, st.data())
def test_grammar_round_trips_and_extracts_any_slice(runs, data):
    ids = [
        token * 20_000 for pattern, n_repeats in runs for token in pattern * n_repeats
    ]
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))

    grammar = Grammar.compress(np.array(ids, np.int32))

    assert grammar.decode().tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_repeated_sequences_compress_into_nested_rules():
    grammar = Grammar.compress(np.tile(np.arange(50), 1000))

    assert len(grammar.sequence) + grammar.rules.size < 1000
    assert grammar.rule_lengths.max() > 50


def test_large_alphabet_uses_32_bit_symbols():
    ids = np.concatenate([np.arange(70_000), np.tile([69_999, 5, 68_000], 9000)])

    grammar = Grammar.compress(ids)

    assert grammar.sequence.itemsize == 4
    assert len(grammar.rules) and np.array_equal(grammar.decode(), ids)


def test_word_cache_encodes_each_word_once_until_full(monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_WORDS", 2)
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words)
        return Ragged.of_rows([word.encode() for word in words], np.int32)

    cache = word_cache.WordCache(encode_words)
    for text in ("a bb a", "bb c", "a"):
        ids = cache.encode(Words.split(Ragged.of_binary(pa.array([text]))))
        assert ids.values.tolist() == list(text.replace(" ", "").encode())

    assert sorted(cache_misses) == ["a", "a", "bb", "c"]


def test_cached_encoder_matches_reference_tokenizer_on_edge_cases():
    rng = random.Random(0)
    path = Path(get_tokenizer_path(WORD_TOKENIZER))
    fragments = [
        *"  aAJZsté.,!'|<1\u030c\u0301\u0338\xa0\nİΣ",
        "re",
        "<|endoftext|>",
        "<|Endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(20_000)
    ]

    ids = load_encoder(path.read_bytes())(pa.array(texts))

    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [row.tolist() for row in ids] == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_store_returns_reference_token_ids_in_order(spark, tmp_path, setting, name):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(4)
    rows = [
        *((n, generate_text(rng, rng.randint(0, 200))) for n in range(300)),
        *make_edge_case_rows(),
    ]
    store = TokenStore(spark, str(tmp_path))
    reference = Tokenizer.from_file(get_tokenizer_path(name))

    store.write(
        documents(spark, rows),
        get_tokenizer_path(name),
        end_id=7,
        shard_text_bytes=9000,
    )

    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    encoded = [
        (doc_id, [*reference.encode(text or "", add_special_tokens=False).ids, 7])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), np.array(ids, "<u4").tobytes()) for doc_id, ids in encoded
    ]
    assert to_multiset(
        (row.doc_id, row.n_tokens, bytes(row.ids)) for row in stored_rows
    ) == to_multiset(expected)
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]
    corpus = b"".join(row.ids for row in stored_rows)
    for start, stop in ((5000, 25_000), (len(corpus) // 4 - 3, 10**12), (9, 9)):
        chunks = sorted(store.tokens(start, stop).collect())
        assert b"".join(ids for _, ids in chunks) == corpus[4 * start : 4 * stop]


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    path = get_tokenizer_path(WORD_TOKENIZER)

    store.write(documents(spark, []), path, end_id=1)

    assert store.documents().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, [(1, "a")]), path, end_id=1)


def test_query_matches_reference_tokenizer(spark, small_data):
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected, start = [], 0
    for doc in (
        spark.read.parquet(f"{small_data}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ):
        ids = np.array(
            [*reference.encode(doc.text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)

    assert to_multiset(stored_token_ids(spark, small_data)) == to_multiset(expected)
