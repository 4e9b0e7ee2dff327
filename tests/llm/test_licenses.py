import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalbox.llm.license_rules import RULES, LicenseRule
from signalbox.llm.licenses import document_licenses, scan_licenses
from tests.llm.corpus import (
    ascii_lower,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)

BASE_LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Synthetic license notices mapped to their expected unsuppressed labels.
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Photo: CC BY, text: CC-BY-SA": ["cc-by", "cc-by-sa"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "under the GNU Lesser General Public License version 2.1": ["lgpl-2.1"],
    "the GNU Affero General\nPublic License": ["agpl"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "See https://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Copyright (c) 2031 Example Ltd. ALL RIGHTS RESERVED.": ["copyright", "reserved"],
    "Tous droits réservés.": ["reserved"],
    "This is not licensed under the GNU General Public License.": [],
    "The map is not in the public domain.": [],
    "Er kam mit Lizenz und Hut; send a cc to me, acc by noon.": [],
}


def summarize_base_matches(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (i, BASE_LICENSE_PHRASES[phrase])
        for i in range(len(words))
        for phrase in BASE_LICENSE_PHRASES
        if words[i : i + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def standing(row):
    return [detection.label for detection in row.detections if not detection.suppressed]


def test_keeps_most_specific_detection(spark):
    results = sorted(scan_licenses(documents(spark, enumerate(NOTICES))).collect())

    assert dict(zip(NOTICES, map(standing, results), strict=True)) == NOTICES


def test_detection_offsets_match_original_bytes_in_long_text(spark):
    text = f"{generate_text(random.Random(8), 150_000)} (CC  BY-ND)"

    _, row = sorted(
        scan_licenses(
            documents(spark, [(1, "é first"), (2, text)]).coalesce(1)
        ).collect()
    )

    spans = [
        (d.start_word, text.encode()[d.start_byte : d.end_byte], d.suppressed)
        for d in row.detections
    ]
    assert spans == [(150_000, b"CC  BY", True), (150_000, b"CC  BY-ND", False)]


def test_overlaps_are_resolved_by_priority_then_length_then_rule_order(spark):
    rule_specs = [
        ("low", "a b", 1),
        ("high", "b c", 2),
        ("short", "d e", 1),
        ("long", "e f g", 1),
    ]
    rule_specs += [
        ("first", "i j", 1),
        ("second", "h i", 1),
        ("outer", "k l m", 1),
        ("inner", "l", 9),
    ]
    rules = [
        LicenseRule(label, (pattern[0],), pattern, "test", priority)
        for label, pattern, priority in rule_specs
    ]

    [row] = scan_licenses(
        documents(spark, [(1, "a b c d e f g h i j k l m")]), rules
    ).collect()

    assert standing(row) == ["high", "long", "first", "outer"]


def test_every_pattern_match_contains_a_rule_keyword():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250
    for rule in RULES:

        @settings(max_examples=12, deadline=None, database=None, derandomize=True)
        @given(st.from_regex(rule.pattern, fullmatch=True), st.just(rule))
        def check_match(text, rule):
            assert set(text.split(" ")) & set(rule.keywords)
            assert re.fullmatch(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+( [^\x00-\x2F\x3A-\x60\x7B-\x7F]+)*",
                text,
            )

        check_match()


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


def test_keywords_must_be_single_lowercase_words(spark):
    with pytest.raises(ValueError, match="one lower-case word"):
        scan_licenses(
            documents(spark, []), [LicenseRule("x", ("MIT",), "mit", "test", 1)]
        )


def test_query_reports_every_base_phrase(spark, medium_data, tmp_path):
    sample_df = spark.read.parquet(f"{medium_data}/documents.parquet").select(
        "doc_id", "text"
    )
    edge_cases = [
        *NOTICES,
        "cc by cc by_CC;by",
        "écc by cc byé",
        "all rights",
        "reserved cc",
        "by",
    ]
    rows = [*sample_df.collect(), *enumerate(edge_cases, 5000), *make_edge_case_rows()]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    results = document_licenses(spark, str(tmp_path)).collect()

    assert to_multiset(row[:6] for row in results) == to_multiset(
        (doc_id, *summarize_base_matches(text)) for doc_id, text in rows
    )
    for row in results:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)
