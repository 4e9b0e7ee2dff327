"""Detect license statements in documents using an ordered list of signature rules."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm.arrays import VectorizedHashTable, Ragged
from signalbox.llm.license_rules import BASE_KIND, RULES, LicenseRule
from signalbox.llm.tables import select_id_and_text, read_corpus_table
from signalbox.llm.tasks import Columns, map_slices
from signalbox.llm.words import SPACE, Words, lower_ascii

_SCAN_SCHEMA = (
    "doc_id long, n_words long, detections array<struct<label: string, kind: string, "
    "confidence: double, start_word: long, end_word: long, start_byte: long, end_byte: long, "
    "suppressed: boolean>>"
)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_words, detections)`` for every row, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters. Detections are ordered by
    position, with zero-based, end-exclusive spans. A detection nested in another is marked as
    ``suppressed``. Other overlaps are resolved by highest priority, then longest match, then
    earliest rule.

    Null or empty texts have no words and no detections. Texts are never truncated. Null and
    duplicate ids are passed through.
    """
    rules = tuple(rules)
    _get_scanner(rules)
    texts = select_id_and_text(docs, id_col, text_col)
    return map_slices(
        texts, lambda batch: _get_scanner(rules).scan(batch), _SCAN_SCHEMA
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's detected licenses and the positions of its base phrases."""

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(detections["label"])), ",")

    base_detections = F.filter(
        "detections", lambda detection: detection["kind"] == BASE_KIND
    )
    reported_detections = F.filter(
        "detections",
        lambda detection: (detection["kind"] == BASE_KIND) | ~detection["suppressed"],
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start_word"]).alias("first_word"),
        F.array_max(base_detections["start_word"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(reported_detections).alias("labels"),
        F.coalesce(F.array_max(reported_detections["confidence"]), F.lit(0.0)).alias(
            "score"
        ),
    )


class _Match(NamedTuple):
    start: int
    end: int
    rule: int


class _Scanner:
    def __init__(self, rules: tuple[LicenseRule, ...]):
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        rules_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[keyword].append(rule_id)
        keywords = _split_license_words(pa.array(list(rules_by_keyword), pa.string()))
        if keywords.spelled().to_pylist() != [
            keyword.encode() for keyword in rules_by_keyword
        ]:
            raise ValueError("every keyword must be one lower-case word")
        self._gated_rules = list(rules_by_keyword.values())
        self._gate_of = VectorizedHashTable()
        self._gate_of.add(keywords.hashes(), np.arange(len(rules_by_keyword)))

    def scan(self, batch: pa.RecordBatch) -> Columns:
        words = _split_license_words(batch["text"])
        keyword_ids = Ragged(self._gate_of.get(words.hashes()), words.offsets)
        keyword_ids = keyword_ids.where(keyword_ids.values >= 0)
        text_starts = Ragged.of_binary(batch["text"]).offsets
        detections: list[list[tuple]] = [[] for _ in range(len(batch))]
        for row in np.flatnonzero(keyword_ids.lengths):
            word_slice = slice(words.offsets[row], words.offsets[row + 1])
            starts = words.starts[word_slice]
            ends = words.ends[word_slice]
            padded_words = Ragged.of_spans(words.data, starts, ends - starts).prepend(
                SPACE
            )
            rule_ids = {
                rule_id
                for keyword_id in set(keyword_ids[row].tolist())
                for rule_id in self._gated_rules[keyword_id]
            }
            matches = sorted(self._matches(padded_words, rule_ids))
            detections[row] = self._report(
                matches, starts - text_starts[row], ends - text_starts[row]
            )
        return batch["doc_id"], words.counts, detections

    def _matches(self, padded_words: Ragged, rule_ids: set[int]) -> Iterator[_Match]:
        text = padded_words.values.tobytes() + b" "
        for rule_id in rule_ids:
            for match in self._patterns[rule_id].finditer(text):
                yield _Match(
                    *padded_words.offsets.searchsorted(match.span()).tolist(), rule_id
                )

    def _report(
        self, matches: list[_Match], starts: np.ndarray, ends: np.ndarray
    ) -> list[tuple]:
        unsuppressed = self._standing(matches, len(starts))
        detections = []
        for match in matches:
            if (rule := self._rules[match.rule]).label:
                spans = match.start, match.end, starts[match.start], ends[match.end - 1]
                detections.append(
                    (
                        rule.label,
                        rule.kind,
                        rule.priority / 100,
                        *spans,
                        match not in unsuppressed,
                    )
                )
        return detections

    def _standing(self, matches: list[_Match], n_words: int) -> set[_Match]:
        def precedence_key(match: _Match) -> tuple[int, int, int, int]:
            priority = self._rules[match.rule].priority
            return -priority, match.start - match.end, match.rule, match.start

        outermost, max_end = [], 0
        for match in sorted(
            matches, key=lambda match: (match.start, -match.end, precedence_key(match))
        ):
            if match.end > max_end:
                outermost.append(match)
                max_end = match.end
        unsuppressed = set()
        is_covered = np.zeros(n_words, bool)
        for match in sorted(outermost, key=precedence_key):
            if not is_covered[match.start : match.end].any():
                is_covered[match.start : match.end] = True
                unsuppressed.add(match)
        return unsuppressed


@lru_cache(maxsize=2)
def _get_scanner(rules: tuple[LicenseRule, ...]) -> _Scanner:
    return _Scanner(rules)


def _split_license_words(texts: pa.Array) -> Words:
    def is_word_byte(data: np.ndarray) -> np.ndarray:
        return (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data >= 0x80)
        )

    return Words.split(lower_ascii(Ragged.of_binary(texts)), is_word_byte)
