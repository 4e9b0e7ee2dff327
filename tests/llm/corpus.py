"""Small synthetic corpora and helpers for tests."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.sources.tables import create_small_table

# Names that could collide with the columns operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "rest",
        "digest",
        "node",
        "component",
        "size",
        "draw",
        "pattern",
        "chunk",
        "cut",
    ),
    *(
        "n_words",
        "n_tokens",
        "kept",
        "score",
        "label",
        "ids",
        "start",
        "stratum",
        "_salt",
        "a.b",
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words  ",
    "line\nline\n\nline\n \n \nline ",
    "Crème brûlée ÉÉ straße İstanbul ΟΔΥΣΣΕΥΣ é ́e J̌",
    "世界你好，世界。😀👩‍👩‍👧 𝔘𝔫𝔦",
    "no break em\u0085next\x1cfile​zero﻿mark�",
    "nul\x00byte \x00 \x7f\x01",
    "<s>tags</s> <unk> <0x41> a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "▁marked▁▁ words▁",
    "it's 12,345.6 can't!!! ##",
    "a" * 700 + " " * 333 + "ab" * 400,
    "w " * 40,
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = "ka lo mi ne su tra vé zu ör pin dal ost the ing".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete words in ``text``."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return " ".join(words)


def make_edge_case_rows(
    long_text_words: int = 120_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case and very long texts, duplicates, and null and extreme ids."""
    rng = random.Random(1)
    duplicate_row = (9001, generate_text(rng, 30))
    return [
        *enumerate(EDGE_CASE_TEXTS, 8000),
        (9000, generate_text(rng, long_text_words)),
        duplicate_row,
        duplicate_row,
        (9002, generate_text(rng, 20)),
        (9002, generate_text(rng, 25)),
        (None, duplicate_row[1]),
        (None, None),
        (-(2**63), generate_text(rng, 15)),
        (2**63 - 1, duplicate_row[1]),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        create_small_table(spark, rows, schema)
        .repartition(3)
        .withColumns(extra_columns)
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
