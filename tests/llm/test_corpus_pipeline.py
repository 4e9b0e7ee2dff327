import random

import pytest

import corpus_pipeline
from signalbox.llm.pieces import PIECE_MODEL, decode_pieces
from signalbox.llm.tokenizer_files import get_tokenizer_path
from signalbox.sources.tables import create_small_table
from signalbox.workspace import scratch_table
from tests.llm.corpus import (
    to_multiset,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts, labels):
    rows = [
        (*row, "en", ["a", "b", "c", None][n % 4], len(row[1] or ""))
        for n, row in enumerate(texts)
    ]
    documents(spark, rows, DOCS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_small_table(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted():
    """Generate clean and corrupted documents, exact and near duplicates, and a repeated passage."""
    rng = random.Random(9)
    texts = {n: generate_text(rng, 150) for n in range(300)}
    texts |= {n: generate_text(rng, 80).replace(" ", " | ") for n in range(300, 340)}
    texts |= {400: texts[0], 401: apply_random_edits(rng, texts[1], 2)}
    return texts | {
        402: f"{generate_text(rng, 70)}\n{' '.join(texts[2].split()[30:90])}"
    }


def test_each_stage_processes_previous_stage_output(spark, tmp_path, planted):
    labels = [(n, int(n < 300)) for n in range(320)]
    data_dir = write_tables(
        spark, tmp_path, [*planted.items(), *make_edge_case_rows(5000)], labels
    )
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]

    for _, stage in corpus_pipeline.STAGES:
        results.append(scratch_table(stage(spark, results[-1], data_dir)))

    *upstream_dfs, mixed_df, encoded_df = results
    assert all(df.dtypes == mixed_df.dtypes for df in upstream_dfs)
    _, filtered, deduplicated, trimmed = (
        {r.doc_id: r.text for r in df.collect() if r.doc_id in planted}
        for df in upstream_dfs
    )
    assert filtered == {
        n: text for n, text in planted.items() if n not in range(300, 340)
    }
    assert deduplicated == {
        n: text for n, text in filtered.items() if n not in (400, 401)
    }
    assert trimmed == deduplicated | {402: planted[402].splitlines(keepends=True)[0]}
    assert mixed_df.where("n_chars != length(text)").isEmpty()
    assert set(to_multiset(mixed_df)) <= set(to_multiset(upstream_dfs[-1])) and set(
        to_multiset(mixed_df.where("doc_id < 300")).values()
    ) == {1, 2}
    decoded_df = encoded_df.select(
        "doc_id", decode_pieces("ids", get_tokenizer_path(PIECE_MODEL))
    )
    assert to_multiset(decoded_df) == to_multiset(mixed_df.select("doc_id", "text"))
    assert to_multiset(corpus_pipeline.run(spark, data_dir)) == to_multiset(encoded_df)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
