import random
import re

import pytest

from signalbox.definitions import get_sql_definition
from signalbox.llm import packs, substring_dedup
from signalbox.llm.substring_dedup import (
    remove_duplicate_spans,
    find_duplicate_spans,
    repeated_passages,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_tables_equal, evaluate


def brute_force_dedup(rows, window):
    def extract_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for ngram in extract_ngrams(text):
            min_doc_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        leading_space, *raw_words = re.findall(
            r"^[ \t-\r]*|[^ \t-\r]+[ \t-\r]*", text or ""
        )
        deduped_text = text and leading_space + "".join(
            word for i, word in enumerate(raw_words) if i not in removed_positions
        )
        yield doc_id, len(raw_words), len(removed_positions), frozenset(
            removed_positions
        ), deduped_text


def generate_duplicate_passages(seed):
    """Generate rows with rare and frequent duplicates at varied offsets, plus periodic texts."""
    rng = random.Random(seed)
    frequent_passages = [generate_text(rng, n) for n in (7, 12, 13, 14, 60)]
    base_text = generate_text(rng, 90)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(80)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(60)]
    texts += [
        f"{generate_text(rng, period)} " * (60 // period)
        for period in (1, 1, 1, 2, 3, 5, 20)
    ] * 2
    passages = rng.choices(frequent_passages, k=200)
    passages += [generate_text(rng, length % 20 + 5) for length in range(100)] * 2
    for passage in passages:
        separator = rng.choice([" ", "\n", " \t "])
        contexts = [generate_text(rng, rng.randint(0, 9)) for _ in range(2)]
        texts.append(
            passage.join(f" {context} " for context in contexts).replace(" ", separator)
        )
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("window", "spare_bits"), [(13, 11), (6, -1), (1, 11)])
def test_duplicate_spans_match_brute_force_despite_anchor_collisions(
    spark, monkeypatch, window, spare_bits
):
    monkeypatch.setattr(substring_dedup, "_SPARE_ANCHOR_BITS", spare_bits)
    monkeypatch.setattr(packs, "BUCKET_RECORDS", 2000)
    monkeypatch.setattr(packs, "FAN_OUT_BITS", 4)
    rows = [*generate_duplicate_passages(window), *make_edge_case_rows()]
    rows += [
        (9002, f"{generate_text(random.Random(n), n % 5)} {rows[n][1]}")
        for n in range(40)
    ]
    rows += [(9500, apply_random_edits(random.Random(0), dict(rows)[9000], 50))]

    actual_rows = find_duplicate_spans(documents(spark, rows), window=window).collect()

    def expand_spans(spans):
        assert all(
            previous.end < current.start
            for previous, current in zip(spans, spans[1:], strict=False)
        )
        return frozenset(position for span in spans for position in range(*span))

    assert to_multiset(
        (*row[:3], expand_spans(row.removed), row.kept_text) for row in actual_rows
    ) == to_multiset(brute_force_dedup(rows, window))


def test_span_removal_preserves_other_columns_and_drops_fully_duplicated_documents(
    spark,
):
    rows = [(1, "a b c d"), (2, "x\na  b c\ny"), (3, "b c d"), (4, ""), (5, None)]
    docs_df = documents(spark, rows).withColumnsRenamed(
        {"doc_id": "key", "text": "body"}
    )

    deduped_df = remove_duplicate_spans(
        docs_df, window=3, id_col="key", text_col="body"
    )

    assert deduped_df.dtypes == docs_df.dtypes
    expected_rows = [(1, "a b c d"), (2, "x\ny"), (4, ""), (5, None)]
    assert to_multiset(deduped_df.select("key", "body", "cut", "`a.b`")) == to_multiset(
        (*row, "extra", "extra") for row in expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_spans(documents(spark, [])).collect() == []


def test_query_matches_sql_definition(spark, medium_data):
    expected = evaluate(get_sql_definition(repeated_passages), medium_data)

    assert_tables_equal(repeated_passages(spark, medium_data), expected)
