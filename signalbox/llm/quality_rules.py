"""Quality filters with statistically calibrated cutoffs, using only DataFrame operations.

Fixed base rules reject very short and highly repetitive text. Each additional rule compares a ratio
with a cutoff calibrated per stratum on labelled documents. For every candidate cutoff, an exact
binomial upper bound limits the false rejection rate. A Bonferroni correction over all strata, rules
and cutoffs makes the bounds hold simultaneously, so they stay valid whichever cutoffs are selected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbox.llm.tables import join_annotations, checkpoint, read_corpus_table
from signalbox.llm.text_statistics import let, text_statistics
from signalbox.operators.lookup import Lookup

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_BISECTION_STEPS = 24


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document if ``score``, a SQL expression over its statistics, exceeds the cutoff."""

    name: str
    score: str
    cutoffs: tuple[float, ...]


RULES = (
    QualityRule("symbols", "n_symbols / n_words", (0.01, 0.02, 0.05, 0.1, 0.2)),
    QualityRule("long_words", "word_chars / n_words", (7, 8, 10, 12, 20)),
    QualityRule("short_words", "n_words / word_chars", (0.25, 0.3, 0.35, 0.4, 0.5)),
    QualityRule(
        "duplicate_lines", "n_dup_lines / n_words", (0.01, 0.02, 0.05, 0.1, 0.2)
    ),
    QualityRule("repeated_words", "n_repeat_words / n_words", (0.05, 0.1, 0.15)),
)


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings that bound the false rejection rate.

    With probability ``confidence``, simultaneously in all strata, the calibrated rules together
    reject at most a ``false_rejection`` fraction of the good documents that pass the base rules.
    Within that limit, a cutoff is used only if it rejects more than ``rejection_cost`` bad
    documents for each good one.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    rejection_cost: float = 20
    rules: Sequence[QualityRule] = RULES

    def __post_init__(self) -> None:
        if not (
            0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1 and self.rules
        ):
            raise ValueError(
                "false_rejection and confidence must be proper shares, with some rule"
            )


def compute_document_stats(
    docs: DataFrame,
    *,
    stratum_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``digest``, ``text_statistics`` and ``base_failed`` per row.

    Null or empty text has no words and fails the base rules. A null stratum is treated as ``''``.
    Texts are never truncated, and null or duplicate ids are passed through.
    """
    stats_df = docs.select(
        *_identity_columns(stratum_col, id_col, text_col),
        text_statistics(F.col(text_col)),
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return checkpoint(stats_df.withColumn("base_failed", F.expr(base_failed)))


def calibrate_cutoffs(
    stats_df: DataFrame, labels_df: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return the selected ``(stratum, rule, cutoff, ...)`` rows with their counts and ``bound``.

    ``labels_df`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad; other values are ignored).
    Duplicate texts count as one sample, which is good if any of its labels is. A stratum with too
    few good documents to meet the bound gets no rules. Ties in gain go to the highest cutoff.
    """
    metrics_df = checkpoint(_evaluate_cutoffs(stats_df, labels_df, control.rules))
    alpha = (1 - control.confidence) / max(metrics_df.count(), 1)
    gain = F.col("bad_rejected") - control.rejection_cost * F.col("good_rejected")
    within_limit = F.col("good_rejected") < control.false_rejection * F.col("good")
    candidates_df = metrics_df.where((gain > 0) & within_limit).withColumn("gain", gain)
    bound = binomial_upper_bound(F.col("good_rejected"), F.col("good"), alpha)
    bounds_df = checkpoint(candidates_df.withColumn("bound", bound))
    rank_window = Window.partitionBy("stratum", "rule").orderBy(
        F.desc("gain"), F.desc("cutoff")
    )
    budget_window = Window.partitionBy("stratum").orderBy(F.desc("gain"), "rule")
    return (
        bounds_df.where(F.col("bound") <= control.false_rejection)
        .withColumn("rank", F.row_number().over(rank_window))
        .where("rank = 1")
        .withColumn("spent", F.sum("bound").over(budget_window))
        .where(F.col("spent") <= control.false_rejection)
        .drop("gain", "rank", "spent")
    )


def apply_quality_rules(
    stats_df: DataFrame, cutoffs_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Only the base rules apply to strata without cutoffs."""
    cutoff_cols = {rule: f"cutoff_{i}" for i, rule in enumerate(rules)}
    pivoted_df = cutoffs_df.groupBy("stratum").agg(
        *(
            F.min(F.when(F.col("rule") == rule.name, F.col("cutoff"))).alias(
                cutoff_cols[rule]
            )
            for rule in rules
        )
    )
    failures = [
        F.when(_compute_rule_score(rule) > F.col(cutoff_cols[rule]), rule.name)
        for rule in rules
    ]
    return (
        Lookup.measure(checkpoint(pivoted_df))
        .join(stats_df, ["stratum"])
        .select(
            *stats_df.columns, F.array_compact(F.array(*failures)).alias("failed_rules")
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def drop_rejected(
    docs: DataFrame,
    labels_df: DataFrame,
    control: RiskControl = RiskControl(),
    *,
    stratum_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Calibrate and apply the quality rules, and return the passing rows unchanged."""
    stats_df = compute_document_stats(
        docs, stratum_col=stratum_col, id_col=id_col, text_col=text_col
    )
    results_df = apply_quality_rules(
        stats_df, calibrate_cutoffs(stats_df, labels_df, control), control.rules
    )

    def select_join_keys(df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.select(
            F.xxhash64("doc_id", "stratum").alias("owner"), "digest", *extra_cols
        )

    rows_df = docs.select(
        *_identity_columns(stratum_col, id_col, text_col), F.struct("*").alias("row")
    )
    rejected_df = select_join_keys(results_df.where("NOT kept"))
    return join_annotations(
        select_join_keys(rows_df, "row"), rejected_df, ["owner", "digest"], "left_anti"
    ).select("row.*")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes its language's calibrated rules."""
    stats_df = compute_document_stats(read_corpus_table(spark, data_dir, "documents"))
    cutoffs_df = calibrate_cutoffs(
        stats_df, read_corpus_table(spark, data_dir, "labels")
    )
    return apply_quality_rules(stats_df, cutoffs_df).select(
        *stats_df.drop("stratum", "digest").columns,
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def binomial_upper_bound(events: Column, trials: Column, alpha: float) -> Column:
    """Return the Clopper-Pearson upper bound: the rate at which ``P(X <= events) = alpha``.

    The bound is found by bisection and rounded up. ``events`` must be less than ``trials``.
    """
    term_indices = F.when(events > 0, F.sequence(F.lit(1), events)).otherwise(F.array())

    def log_cdf(rate: Column, log_binom_coeff: Column) -> Column:
        """Compute the log CDF from the last term and the sum's ratio to it (Horner's rule)."""
        odds = (1 - rate) / rate
        ratio = F.aggregate(
            term_indices,
            F.lit(1.0),
            lambda acc, k: 1 + acc * k * odds / (trials - k + 1),
        )
        return (
            log_binom_coeff
            + events * F.log(rate)
            + (trials - events) * F.log1p(-rate)
            + F.log(ratio)
        )

    def bisect(log_binom_coeff: Column) -> Column:
        def tighten_bound(bound: Column, step: Column) -> Column:
            rate = bound - (1 - events / trials) * F.pow(F.lit(0.5), step)
            return F.when(
                log_cdf(rate, log_binom_coeff) <= F.log(F.lit(alpha)), rate
            ).otherwise(bound)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), F.lit(1.0), tighten_bound
        )

    return let(
        F.aggregate(
            term_indices, F.lit(0.0), lambda acc, k: acc + F.log((trials - k + 1) / k)
        ),
        bisect,
    )


def _identity_columns(stratum_col: str, id_col: str, text_col: str) -> list[Column]:
    return [
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
        F.xxhash64(text_col).alias("digest"),
    ]


def _compute_rule_score(rule: QualityRule) -> Column:
    """Return the rule's score, or null if the base rules failed, to avoid division by zero."""
    return F.when(~F.col("base_failed"), F.expr(rule.score))


def _evaluate_cutoffs(
    stats_df: DataFrame, labels_df: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count the good and bad documents that each cutoff would reject in each stratum."""
    valid_labels_df = (
        labels_df.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    samples_df = (
        stats_df.where("NOT base_failed")
        .join(valid_labels_df, "doc_id")
        .groupBy(*stats_df.drop("doc_id").columns)
        .agg(F.expr("max(quality) = 1 AS is_good"))
    )
    outcomes = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(float(cutoff)).alias("cutoff"),
            (_compute_rule_score(rule) > cutoff).alias("rejected"),
        )
        for rule in rules
        for cutoff in sorted(set(rule.cutoffs))
    ]
    return (
        samples_df.select("stratum", "is_good", F.inline(F.array(*outcomes)))
        .groupBy("stratum", "rule", "cutoff")
        .agg(
            F.expr("count_if(is_good) AS good"),
            F.expr("count_if(is_good AND rejected) AS good_rejected"),
            F.expr("count_if(NOT is_good AND rejected) AS bad_rejected"),
        )
    )
