"""Binary classification metrics and cutoff selection for probability scores.

The metrics take *score counts*: rows of ``score``, ``positives`` and ``negatives``. A score may
appear in multiple rows. ``to_score_counts`` converts labelled rows to this format.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foresift.functions.numbers import finite, threshold_label
from foresift.operators.ranking import kth_largest, running_totals
from foresift.session import materialize

MIN_PROBABILITY = 1e-15
SCORE_COUNTS_SCHEMA = "score double, positives bigint, negatives bigint"


def to_score_counts(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Convert rows with a finite score and a 0/1 label to score counts, dropping the rest."""
    valid_df = df.filter(
        finite(F.col(score_col)).isNotNull() & F.col(label_col).isin(0, 1)
    )
    label = F.col(label_col).cast("long")
    return valid_df.select(
        *by,
        F.col(score_col).alias("score"),
        label.alias("positives"),
        (1 - label).alias("negatives"),
    )


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _class_totals() -> list[Column]:
    return [_sum_or_zero(name).alias(name) for name in ("positives", "negatives")]


def binary_metrics(
    score_counts: DataFrame, by: Sequence[str] = (), with_auc: bool = False
) -> DataFrame:
    """Compute the row count, mean label and score, error rate at 0.5, and three losses per group.

    ``with_auc`` adds ``auc`` from the same scan of the input. It is opt-in because it needs a sort.
    """
    score = F.col("score")
    positives = F.col("positives")
    negatives = F.col("negatives")
    n = _sum_or_zero(positives + negatives)

    def weighted_mean(if_positive: Column | int, if_negative: Column | int) -> Column:
        return F.try_divide(F.sum(positives * if_positive + negatives * if_negative), n)

    def clip(probability: Column) -> Column:
        return F.greatest(F.least(probability, F.lit(1.0)), F.lit(MIN_PROBABILITY))

    predicted = threshold_label(score, 0.5)
    p_pos, p_neg = clip(score), clip(1 - score)
    log_loss = weighted_mean(-F.ln(p_pos), -F.ln(p_neg))
    df, auc_aggs = (
        (_with_cumulative_negatives(score_counts, by), [_auc()])
        if with_auc
        else (score_counts, [])
    )
    return df.groupBy(*by).agg(
        n.alias("n"),
        weighted_mean(1, 0).alias("positive_rate"),
        weighted_mean(score, score).alias("mean_score"),
        weighted_mean(1 - predicted, predicted).alias("error_rate"),
        log_loss.alias("log_loss"),
        (2 * log_loss).alias("deviance"),
        weighted_mean(F.sqrt(p_neg / p_pos), F.sqrt(p_pos / p_neg)).alias(
            "exponential_loss"
        ),
        *auc_aggs,
    )


def confusion_counts(
    score_counts: DataFrame, cutoffs: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows and actual, predicted and true positives per group and ``cutoff``.

    A single pass bins the scores by the number of cutoffs they strictly exceed. The remaining
    steps operate on one row per group.
    """
    sorted_cutoffs = F.lit(sorted(set(map(float, cutoffs))))
    n_exceeded = F.size(
        F.filter(sorted_cutoffs, lambda cutoff: F.col("score") > cutoff)
    ).alias("exceeded")
    bin_counts = score_counts.groupBy(*by, n_exceeded).agg(*_class_totals())
    histogram = F.collect_list(F.struct("exceeded", "positives", "negatives")).alias(
        "steps"
    )
    cutoffs_df = (
        bin_counts.groupBy(*by)
        .agg(histogram)
        .select("*", F.posexplode(sorted_cutoffs).alias("place", "cutoff"))
    )

    def sum_bins(field: str, cutoff_index: Column | int = -1) -> Column:
        bins_above = F.filter("steps", lambda x: x.exceeded > cutoff_index)
        return F.aggregate(
            bins_above, F.lit(0).cast("bigint"), lambda acc, x: acc + x[field]
        )

    true_positives, false_positives = (
        sum_bins(field, F.col("place")) for field in ("positives", "negatives")
    )
    n = sum_bins("positives") + sum_bins("negatives")
    return cutoffs_df.select(
        *by,
        "cutoff",
        n.alias("n"),
        sum_bins("positives").alias("actual_positives"),
        (true_positives + false_positives).alias("positives"),
        true_positives.alias("true_positives"),
        F.try_divide(true_positives + sum_bins("negatives") - false_positives, n).alias(
            "accuracy"
        ),
    )


def _with_cumulative_negatives(score_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    distinct_scores = materialize(
        score_counts.groupBy(*by, "score").agg(*_class_totals())
    )
    return running_totals(
        distinct_scores, ["score"], {"negatives_so_far": F.col("negatives")}, by
    )


def _auc() -> Column:
    """Return the AUC aggregate over distinct scores with ``negatives_so_far``; ties count half."""
    negatives_below = F.col("negatives_so_far") - F.col("negatives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(F.sum(F.col("positives") * negatives_below), n_pairs).alias(
        "auc"
    )


def roc_auc(score_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact area under the ROC curve per group; null if either class is missing."""
    return (
        _with_cumulative_negatives(score_counts, by)
        .groupBy(*by)
        .agg(*_class_totals(), _auc())
    )


def approx_roc_auc(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str], max_error: float
) -> DataFrame:
    """Estimate each group's AUC within ``max_error``, in one pass and without sorting the scores.

    Each class is approximated by m evenly spaced quantiles from a sketch. The error in its CDF
    is at most 1/(2m) plus the sketch error, and the error in the AUC is at most the sum of both
    classes' CDF errors, regardless of the score distribution or ties.
    """
    n_quantiles = math.ceil(2 / max_error)
    # Passing one string literal to Spark is much faster than passing hundreds of literals.
    probabilities = ",".join(str((i + 0.5) / n_quantiles) for i in range(n_quantiles))
    probabilities = F.split(F.lit(probabilities), ",").cast("array<double>")
    quantiles_df = (
        to_score_counts(df, label_col, score_col, by)
        .groupBy(*by, F.col("positives").alias("_label"))
        .agg(
            *_class_totals(),
            F.percentile_approx("score", probabilities, 8 * n_quantiles).alias("score"),
        )
        .withColumn("score", F.explode("score"))
    )
    # Each group now has at most 2m rows, each weighted by the total count of its class.
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy("score")
    )
    distinct_scores = quantiles_df.groupBy(*by, "score").agg(*_class_totals())
    class_counts = (
        F.expr(f"sum({name}) div {n_quantiles}").alias(name)
        for name in ("positives", "negatives")
    )
    return (
        distinct_scores.withColumn("negatives_so_far", cumulative_negatives)
        .groupBy(*by)
        .agg(*class_counts, _auc())
    )


def sweep_cutoffs(
    df: DataFrame,
    score_col: str,
    first: int = 101,
    last: int = 600,
    denominator: int = 1000,
) -> DataFrame:
    """Count the scores strictly above each cutoff from first/denominator to last/denominator.

    A single pass bins the scores by the highest cutoff they exceed. The remaining steps operate
    on one row per cutoff.
    """
    score = F.col(score_col)
    nearest = F.rint(
        F.greatest(F.least(score * denominator, F.lit(last)), F.lit(first))
    )
    highest_exceeded = F.when(score > nearest / denominator, nearest).otherwise(
        nearest - 1
    )
    binned_df = df.filter(finite(score).isNotNull()).select(
        highest_exceeded.cast("long"), F.lit(1)
    )
    cutoffs_df = df.sparkSession.range(first, last + 1, numPartitions=1).withColumn(
        "n", F.lit(0)
    )
    bin_counts = cutoffs_df.union(binned_df).groupBy("id").agg(F.sum("n").alias("n"))
    desc_window = Window.orderBy(F.desc("id"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positives = F.sum("n").over(desc_window)
    return bin_counts.select(
        (F.col("id") - first + 1).cast("int").alias("step"),
        (F.col("id") / denominator).alias("cutoff"),
        positives.alias("positives"),
        F.try_divide(positives, F.sum("n").over(full_window)).alias("positive_rate"),
    ).filter(F.col("step") > 0)


def label_by_target_rate(
    df: DataFrame, score_col: str, negative_rate: float
) -> DataFrame:
    """Add the ``cutoff`` for a target negative rate, and the resulting ``predicted`` label.

    The cutoff is the ``k``-th highest finite score, where k is the expected number of positives.
    """
    scores_df = df.select(finite(F.col(score_col)).alias(score_col)).dropna()
    n = scores_df.count()
    k = n - math.floor(n * Fraction(str(negative_rate)))
    cutoff = F.lit(kth_largest(scores_df, score_col, k)).cast("double")
    predicted = threshold_label(F.col(score_col), cutoff)
    return df.withColumns(
        {"k": F.lit(k).cast("long"), "cutoff": cutoff, "predicted": predicted}
    )
