"""Text statistics for quality rules, computed with built-in Spark functions.

Words are split on ASCII whitespace and lines on line feeds. All statistics are exact and computed
per row.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

REPEAT_WINDOW = 5
SYMBOLS = "[#*$%&|<>]"


def text_statistics(text: Column) -> Column:
    """Return an expression that expands to five count columns, all 0 for null text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a 5-gram that occurs more than once in the text).
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")
    lines = F.filter(F.split(text, r"\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    n_dup_lines = let(
        lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )

    def compute_counts(words: Column) -> Column:
        can_repeat = F.size(words) > REPEAT_WINDOW
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": F.when(
                can_repeat, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # Spark evaluates a generator once, no matter how many filters and columns use the counts.
    return F.inline(F.transform(F.array(words), compute_counts))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting by hash finds the few candidate duplicates, and only those are compared as strings.
    """

    def pack_hash_and_start(start: Column) -> Column:
        ngram_hash = F.hash(*(words[start + offset] for offset in range(REPEAT_WINDOW)))
        return F.shiftleft(ngram_hash.cast("long"), 32).bitwiseOR(start)

    def to_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        ngram = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def get_span_length(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, get_span_length), F.lit(0), lambda acc, x: acc + x
        )

    packed = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), pack_hash_and_start
    )
    candidates = _keep_duplicates_by_key(packed, lambda x: F.shiftright(x, 32))
    duplicates = _keep_duplicates_by_key(
        F.transform(candidates, to_ngram), lambda x: x["window"]
    )
    return let(F.sort_array(duplicates["start"]), count_covered_words)


def _keep_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements with a duplicate key. Elements must sort by that key first."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)
