import math
import random
import re
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from signalbox.llm.quality_rules import (
    binomial_upper_bound,
    calibrate_cutoffs,
    drop_rejected,
    apply_quality_rules,
    compute_document_stats,
    rule_verdicts,
)
from signalbox.llm.text_statistics import text_statistics
from signalbox.sources.tables import create_small_table
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def generate_text_with_symbols(rng, n_symbols):
    """Generate 40 synthetic words and corrupt the first ``n_symbols`` with a trailing ``#``."""
    return generate_text(rng, 40).replace(" ", "# ", n_symbols)


def test_statistics_match_brute_force(spark):
    rng = random.Random(5)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "$ "], k=length % 70))
        for length in range(400)
    ]
    rows = [
        (*row, None) for row in [*enumerate(repetitive_texts), *make_edge_case_rows()]
    ]

    stats_df = compute_document_stats(documents(spark, rows, DOCS)).drop(
        "stratum", "digest"
    )

    assert to_multiset(stats_df) == to_multiset(
        (doc_id, *brute_force_quality_metrics(text)) for doc_id, text, _ in rows
    )


def test_statistics_are_evaluated_once_in_jvm_when_filtered(spark):
    stats_df = spark.range(3).select(text_statistics(F.col("id").cast("string")))

    plan = (
        stats_df.where("n_words > n_repeat_words")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )

    assert plan.count("regexp_replace") == 1
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_upper_bound_inverts_exact_binomial_cdf(spark):
    cases_df = create_small_table(
        spark,
        [(0, 1), (0, 300), (1, 50), (7, 400), (40, 900), (9, 10)],
        "k long, n long",
    )

    bounds = cases_df.select(
        "k", "n", binomial_upper_bound(F.col("k"), F.col("n"), 0.001)
    ).collect()

    def binomial_cdf(k, n, rate):
        return sum(
            math.comb(n, i) * Fraction(rate) ** i * (1 - Fraction(rate)) ** (n - i)
            for i in range(k + 1)
        )

    assert all(
        binomial_cdf(k, n, bound) <= 0.001 < binomial_cdf(k, n, bound - 1e-6)
        for k, n, bound in bounds
    )


def test_calibration_selects_only_statistically_supported_cutoffs_per_stratum(spark):
    rng = random.Random(6)
    doc_specs = [("plain", 0, 1)] * 400 + [("plain", 3, 0)] * 40
    doc_specs += [("marked", 7, 1)] * 400 + [("marked", 30, 0)] * 40
    doc_specs += (
        [("rare", 0, 1)] * 30 + [("rare", 30, 0)] * 30 + [("copied", 30, 0)] * 30
    )
    samples = [
        (generate_text_with_symbols(rng, n_symbols), lang, quality)
        for lang, n_symbols, quality in doc_specs
    ]
    samples += [(generate_text(rng, 40), "copied", 1)] * 400
    docs_df = documents(
        spark, [(n, text, lang) for n, (text, lang, _) in enumerate(samples)], DOCS
    )
    labels_df = create_small_table(
        spark, [(n, quality) for n, (*_, quality) in enumerate(samples)] * 2, LABELS
    )

    stats_df = compute_document_stats(docs_df)
    cutoffs_df = calibrate_cutoffs(stats_df, labels_df)

    cutoffs_by_key = {(row.stratum, row.rule): row for row in cutoffs_df.collect()}
    assert {stratum for stratum, _ in cutoffs_by_key} == {"plain", "marked"}
    assert (
        cutoffs_by_key["plain", "symbols"].cutoff,
        cutoffs_by_key["marked", "symbols"].cutoff,
    ) == (0.05, 0.2)
    assert math.isclose(
        cutoffs_by_key["plain", "symbols"].bound,
        1 - (0.05 / (4 * 23)) ** (1 / 400),
        abs_tol=1e-6,
    )
    assert (
        cutoffs_df.groupBy("stratum")
        .sum("bound")
        .where("`sum(bound)` > 0.05")
        .isEmpty()
    )
    rejected_ids = {
        row.doc_id
        for row in apply_quality_rules(stats_df, cutoffs_df).where("NOT kept").collect()
    }
    assert rejected_ids == {*range(400, 440), *range(840, 880)}


def test_only_base_rules_apply_without_valid_labels(spark):
    rows = [
        (*row, [None, "en"][n % 2])
        for n, row in enumerate([*make_edge_case_rows(1000), (9002, "too short")])
    ]
    docs_df = documents(spark, rows, DOCS)

    filtered_df = drop_rejected(
        docs_df, create_small_table(spark, [(None, 1), (9001, None), (9002, 7)], LABELS)
    )

    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df) == to_multiset(
        row
        for row in docs_df.collect()
        if not brute_force_quality_metrics(row.text)[-1]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_rejected(
            documents(spark, [], DOCS), create_small_table(spark, [], LABELS)
        ).count()
        == 0
    )


def test_query_matches_brute_force_and_calibrated_rules_reject_only_low_quality_documents(
    spark, medium_data
):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium_data}/{name}.parquet")
        for name in ("documents", "labels")
    )

    result_df = rule_verdicts(spark, medium_data)

    expected = to_multiset(
        (doc.doc_id, *brute_force_quality_metrics(doc.text))
        for doc in docs_df.collect()
    )
    assert to_multiset(result_df.drop("kept", "failed_rules")) == expected
    outcome_counts = to_multiset(
        result_df.join(labels_df, "doc_id").select("base_failed", "kept", "quality")
    )
    assert outcome_counts[False, False, 0] > 0
    assert (
        outcome_counts[False, False, 1]
        == outcome_counts[True, True, 0]
        == outcome_counts[True, True, 1]
        == 0
    )
