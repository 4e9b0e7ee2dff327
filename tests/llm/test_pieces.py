"""Test encoding, decoding and token counting against the SentencePiece library."""

import hashlib
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from signalbox.llm import transducer
from signalbox.llm.arrays import Ragged
from signalbox.llm.piece_model import PieceModel
from signalbox.llm.pieces import (
    PIECE_MODEL,
    decode_pieces,
    encode_pieces,
    piece_round_trip,
    unpack_integers,
)
from signalbox.llm.token_counts import count_tokens, document_token_counts
from signalbox.llm.tokenizer_files import get_tokenizer_path
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_text

# Characters that normalization expands, composes, deletes or turns into spaces.
EDGE_CASE_FRAGMENTS = [*"  ab eAﬁ½㍿Ⅷ①ｶﾞ¨´̣́̊각　 ​\t\n\x00\x01▁é😀", "the", "ing"]


def override_normalizer(model_bytes, rule_name, **flags):
    """Append a normalizer spec to a serialized model; later protobuf fields take precedence."""
    spec = SentencePieceNormalizer(
        rule_name=rule_name, escape_whitespaces=True, **flags
    )
    spec = spec.serialized_normalizer_spec()
    size_varint = [len(spec) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)] + [
        len(spec) >> 21
    ]
    return model_bytes + bytes([3 << 3 | 2, *size_varint]) + spec


@pytest.fixture(
    scope="module",
    params=[
        None,
        ("nmt_nfkc", True, True),
        ("nmt_nfkc_cf", True, False),
        ("nfkc", False, True),
    ],
)
def model_path(request, tmp_path_factory):
    """Return the path to the default model (no character map) or a variant that adds one."""
    if request.param is None:
        return get_tokenizer_path(PIECE_MODEL)
    rule_name, add_prefix, collapse_whitespace = request.param
    model_bytes = Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()
    path = tmp_path_factory.mktemp("model") / "mapped.model"
    path.write_bytes(
        override_normalizer(
            model_bytes,
            rule_name,
            add_dummy_prefix=add_prefix,
            remove_extra_whitespaces=collapse_whitespace,
        )
    )
    return str(path)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    edge_case_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(1500)
    ]
    periodic_texts = [
        f"{'x' * prefix_length}{pattern * (9000 // len(pattern))}"
        for pattern in ("a", " ", "=", "abc", "é")
        for prefix_length in range(3)
    ]
    return [*enumerate(edge_case_texts + periodic_texts), *make_edge_case_rows()]


def test_ids_spans_and_decoded_text_match_sentencepiece(spark, model_path, rows):
    reference = SentencePieceProcessor(model_file=model_path)

    encoded_df = encode_pieces(
        documents(spark, rows), model_path, with_ends=False, with_decoded=True
    )

    def build_expected_row(doc_id, text):
        pieces = reference.encode_as_offset_mapping((text or "").encode())
        ids = tuple(pieces["ids"])
        decoded = reference.decode(list(ids)) if ids else ""
        return doc_id, len(ids), ids, tuple(pieces["offsets"]), decoded

    def unpack_row(row):
        ids, offsets = (
            np.frombuffer(packed, "<u4").tolist() for packed in (row.ids, row.offsets)
        )
        return (
            row.doc_id,
            row.n_tokens,
            tuple(ids),
            tuple(pairwise(offsets)),
            row.decoded,
        )

    assert to_multiset(map(unpack_row, encoded_df.collect())) == to_multiset(
        build_expected_row(*row) for row in rows
    )


def test_token_counts_match_sentencepiece(spark, model_path, rows):
    reference = SentencePieceProcessor(model_file=model_path)

    counts_df = count_tokens(documents(spark, rows), model_path)

    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len(text.encode()), len(reference.encode(text)))
        for doc_id, text in texts
    )


def test_bos_and_eos_tokens_have_empty_spans_and_decode_to_empty_text(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    encoded_df = encode_pieces(documents(spark, [(1, "Hello wörld"), (2, None)]), path)

    decoded_df = encoded_df.select(
        unpack_integers("ids"), unpack_integers("offsets"), decode_pieces("ids", path)
    )

    null_text_row, (ids, offsets, text) = sorted(map(tuple, decoded_df.collect()))
    assert null_text_row == ([1, 2], [0, 0, 0], "")
    assert (ids[0], ids[-1], text) == (1, 2, "Hello wörld")
    spans = [text.encode()[start:end].decode() for start, end in pairwise(offsets)]
    assert spans == ["", "Hello", " w", "ör", "ld", ""]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    path = get_tokenizer_path(PIECE_MODEL)

    assert (
        encode_pieces(docs_df, path).count() == count_tokens(docs_df, path).count() == 0
    )


def test_rejects_non_bpe_models():
    unigram_override = bytes([2 << 3 | 2, 2, 3 << 3, 1])

    with pytest.raises(ValueError, match="only BPE"):
        PieceModel(
            Path(get_tokenizer_path(PIECE_MODEL)).read_bytes() + unigram_override
        )


def test_transducer_counts_correctly_after_reset_at_transition_limit(monkeypatch):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 10)
    model = PieceModel(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())
    fst = transducer.Transducer(model)

    for seed in range(3):
        text = generate_text(random.Random(seed), 300)
        [count] = fst.count(Ragged.of_rows([list(map(ord, text))], np.int32))
        assert count == len(model.segment([text])[0])


def test_prefix_scan_matches_sequential_composition():
    next_slots, counts = np.random.default_rng(0).integers(0, 4, (2, 37, 4))
    slot, cumulative_counts = 0, [0]
    for step_slots, step_counts in zip(next_slots, counts, strict=True):
        cumulative_counts.append(cumulative_counts[-1] + step_counts[slot])
        slot = step_slots[slot]

    assert (
        transducer.compose_prefixes(next_slots, counts).tolist()
        == cumulative_counts[1:]
    )


def test_queries_match_sentencepiece(spark, medium_data):
    reference = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    expected_digests, expected_counts = [], []
    for doc in spark.read.parquet(f"{medium_data}/documents.parquet").collect():
        ids = reference.encode(doc.text, add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), reference.decode(ids).encode()
        expected_digests.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
        expected_counts.append(
            (doc.doc_id, len(doc.text.encode()), len(ids) - 2, len(ids) - 2 > 4096)
        )

    assert to_multiset(piece_round_trip(spark, medium_data)) == to_multiset(
        expected_digests
    )
    assert to_multiset(document_token_counts(spark, medium_data)) == to_multiset(
        expected_counts
    )
