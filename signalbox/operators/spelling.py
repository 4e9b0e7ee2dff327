"""Fuzzy name matching by edit distance, without a cross join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalbox.operators.lookup import Lookup
from signalbox.workspace import materialise


def build_one_edit_edges(words: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` connecting distinct ``word`` values at edit distance 1.

    Each word generates patterns by replacing one character with a wildcard or inserting a
    wildcard. Words sharing a pattern differ only at that position, so a group has at most the
    alphabet size plus one members. Linking each to the minimum word connects the whole group.
    Words must not contain ``?``.
    """
    patterns = words.selectExpr(
        "word", "explode(sequence(0, length(word))) AS cut"
    ).selectExpr(
        "word",
        """explode(array_distinct(array(
               concat(left(word, cut), '?', substring(word, cut + 1)),
               concat(left(word, cut), '?', substring(word, cut + 2))))) AS pattern""",
    )
    min_word = F.min("word").over(Window.partitionBy("pattern"))
    return patterns.select(F.col("word").alias("a"), min_word.alias("b")).where(
        "a != b"
    )


def fuzzy_join(words: DataFrame, vocabulary: DataFrame, max_edits: int) -> DataFrame:
    """Join ``words.word`` to ``vocabulary.known`` within ``max_edits``, adding an ``edits`` column.

    Each vocabulary word is split into ``max_edits + 1`` segments, at least one of which must match
    exactly (Li et al., "Pass-Join", 2011). Only words containing a segment near its expected
    position are compared. A pair is returned once per matching segment, so aggregate the result.
    """
    num_segments = max_edits + 1
    segment_index = F.explode(F.lit(list(range(num_segments))))
    segment_start = f"known_length * piece_no div {num_segments}"
    segment_len = f"known_length * (piece_no + 1) div {num_segments} - {segment_start}"
    offsets = F.explode(F.lit(list(range(-max_edits, max_edits + 1))))

    vocabulary_segments = (
        vocabulary.withColumn("known_length", F.length("known"))
        .withColumn("piece_no", segment_index)
        .withColumn(
            "piece", F.expr(f"substring(known, {segment_start} + 1, {segment_len})")
        )
    )
    probes = (
        words.withColumn("growth", offsets)
        .withColumn("shift", offsets)
        .where(f"abs(shift) + abs(growth - shift) <= {max_edits}")
        .withColumn("known_length", F.length("word") - F.col("growth"))
        .withColumn("piece_no", segment_index)
        .where(f"{segment_start} + shift >= 0")
        .withColumn(
            "piece",
            F.expr(f"substring(word, {segment_start} + shift + 1, {segment_len})"),
        )
    )
    candidates = Lookup.measure(materialise(vocabulary_segments)).join(
        probes, ["known_length", "piece_no", "piece"], "inner"
    )
    edit_distance = F.levenshtein("word", "known").alias("edits")
    return candidates.select(*words.columns, *vocabulary.columns, edit_distance).where(
        F.col("edits") <= max_edits
    )
