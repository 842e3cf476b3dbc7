"""Binary classification metrics, computed from rows with a ``margin`` and a 0/1 label.

Precision, recall and F1 refer to class 1 and are 0 when the denominator is zero. MLlib's evaluators default to other
definitions, bin the ROC curve, and need a separate pass over the data for each metric.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.columns import MARGIN
from riskweave.functions.literals import create_local_df
from riskweave.functions.logistic import log_loss, probability, ranking_key_sql
from riskweave.operators.categories import aggregate_by_category
from riskweave.operators.ordered import running_totals
from riskweave.operators.splitting import fold_number
from riskweave.scratch import materialize

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
METRIC_NAMES = ("precision", "recall", "f1")

BOOTSTRAP_BUCKETS = 1_024
BOOTSTRAP_SAMPLES = 1_000


def confusion_counts(
    actual: Column, predicted: Column, weight: Column | int = 1
) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``. Null predictions are ignored."""
    cases = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return [
        F.coalesce(F.sum(F.when(case, weight)), F.lit(0)).alias(name)
        for name, case in zip(CONFUSION_COUNTS, cases, strict=True)
    ]


def _margin_counts(label_col: str) -> list[Column]:
    return confusion_counts(F.col(label_col) == 1, F.col(MARGIN) > 0)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _metric_columns(tp: Column, fp: Column, fn: Column) -> list[Column]:
    return [
        _safe_divide(tp, tp + fp),
        _safe_divide(tp, tp + fn),
        _safe_divide(2 * tp, 2 * tp + fp + fn),
    ]


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` to confusion counts."""
    return counts.withColumns(
        dict(
            zip(
                METRIC_NAMES,
                _metric_columns(F.col("tp"), F.col("fp"), F.col("fn")),
                strict=True,
            )
        )
    )


def confusion_matrix(
    scored: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts per group or overall. Supports streaming DataFrames."""
    return scored.groupBy(*by).agg(*_margin_counts(label_col))


def binary_metrics(
    scored: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per group or overall."""
    return with_metrics(confusion_matrix(scored, label_col, by))


def segment_metrics(
    scored: DataFrame, label_col: str, categoricals: Sequence[str]
) -> DataFrame:
    """Compute ``binary_metrics`` for each category of the given columns."""
    return with_metrics(
        aggregate_by_category(scored, categoricals, *_margin_counts(label_col))
    )


def bootstrap_metric_intervals(
    scored: DataFrame,
    label_col: str,
    cluster_col: str,
    seed: int,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each ``measure`` with its ``estimate`` and bootstrap confidence interval (``lower_bound``, ``upper_bound``).

    Rows that share a ``cluster_col`` value, such as a patient, are not independent and are resampled together.
    Clusters are first hashed into buckets and the per-bucket counts are resampled, so the input is scanned only once.
    """
    bucket = fold_number([cluster_col], BOOTSTRAP_BUCKETS, seed)
    counts = materialize(
        confusion_matrix(
            scored.withColumn("_bucket", bucket), label_col, by=["_bucket"]
        )
    )
    sampled_buckets = scored.sparkSession.range(
        BOOTSTRAP_SAMPLES * BOOTSTRAP_BUCKETS
    ).select(
        (F.col("id") % BOOTSTRAP_SAMPLES).alias("_sample"),
        fold_number(["id"], BOOTSTRAP_BUCKETS, seed).alias("_bucket"),
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in CONFUSION_COUNTS]
    sample_metrics = with_metrics(
        sampled_buckets.join(F.broadcast(counts), "_bucket", "left")
        .groupBy("_sample")
        .agg(*sums)
    )
    all_metrics = sample_metrics.unionByName(
        with_metrics(counts.agg(*sums)), allowMissingColumns=True
    )
    sample_value = F.when(F.col("_sample").isNotNull(), F.col("value"))
    return (
        all_metrics.unpivot("_sample", list(METRIC_NAMES), "measure", "value")
        .groupBy("measure")
        .agg(
            F.max(F.when(F.col("_sample").isNull(), F.col("value"))).alias("estimate"),
            F.percentile(sample_value, (1 - confidence) / 2).alias("lower_bound"),
            F.percentile(sample_value, (1 + confidence) / 2).alias("upper_bound"),
        )
    )


def class_report(scored: DataFrame, label_col: str) -> DataFrame:
    """Build a five-row classification report: per-class metrics and support, accuracy, and macro and weighted averages."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COUNTS)
    negatives = tn + fp
    positives = tp + fn
    total = tp + fp + fn + tn
    per_class = list(
        zip(_metric_columns(tn, fn, fp), _metric_columns(tp, fp, fn), strict=True)
    )
    entries = {
        "0": [*(neg for neg, _ in per_class), negatives],
        "1": [*(pos for _, pos in per_class), positives],
        "accuracy": [*[_safe_divide(tp + tn, total)] * len(METRIC_NAMES), total],
        "macro avg": [*((neg + pos) / 2 for neg, pos in per_class), total],
        "weighted avg": [
            *(
                _safe_divide(neg * negatives + pos * positives, total)
                for neg, pos in per_class
            ),
            total,
        ],
    }
    cells = [
        cell for entry, metrics in entries.items() for cell in (F.lit(entry), *metrics)
    ]
    return confusion_matrix(scored, label_col).select(
        F.stack(F.lit(len(entries)), *cells).alias("entry", *METRIC_NAMES, "support")
    )


def threshold_metrics(scored: DataFrame, label_col: str) -> DataFrame:
    """Compute ``binary_metrics`` at each ``threshold_pct`` from 1 to 99, predicting 1 where the probability exceeds it.

    Rows are pre-aggregated by how many thresholds they exceed, so only 200 counts are replicated per threshold.
    """
    prob = F.col("_probability")
    # Comparing directly with the nearest threshold avoids the rounding error of multiplying by 100.
    nearest_pct = F.rint(prob * 100)
    num_exceeded = (
        F.when(prob > nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .cast("int")
    )
    histogram = (
        scored.select(
            probability(F.col(MARGIN)).alias("_probability"),
            (F.col(label_col) == 1).alias("actual"),
        )
        .groupBy(num_exceeded.alias("exceeded"), "actual")
        .count()
    )
    placeholder = create_local_df(
        scored.sparkSession, [(0, False, 0)], "exceeded int, actual boolean, count long"
    )
    return with_metrics(
        histogram.union(placeholder)
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .groupBy("threshold_pct")
        .agg(
            *confusion_counts(
                F.col("actual"),
                F.col("exceeded") >= F.col("threshold_pct"),
                F.col("count"),
            )
        )
    )


def ranking_metrics(scored: DataFrame, label_col: str) -> DataFrame:
    """Compute class counts, exact ROC AUC, average precision and mean log loss.

    The ROC and precision-recall curves use cumulative class counts over distinct margins, avoiding a pairwise join.
    """
    actual = F.col(label_col) == 1
    positives = F.col("positives")
    negatives = F.col("negatives")
    margin_stats = materialize(
        scored.groupBy(F.expr(ranking_key_sql(MARGIN)).alias("_rank")).agg(
            F.count_if(actual).alias("positives"),
            F.count_if(~actual).alias("negatives"),
            F.sum(log_loss(F.col(MARGIN), F.col(label_col))).alias("loss"),
        )
    )
    cumulative = running_totals(
        margin_stats, ["_rank"], {"hits": positives, "called": positives + negatives}
    )
    concordant_pairs = F.sum(negatives * (F.col("hits") - positives / 2))
    return cumulative.agg(
        F.coalesce(F.sum(positives), F.lit(0)).alias("positives"),
        F.coalesce(F.sum(negatives), F.lit(0)).alias("negatives"),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
        F.try_divide(
            F.sum(positives * (F.col("hits") / F.col("called"))), F.sum(positives)
        ).alias("average_precision"),
        (F.sum("loss") / F.sum(positives + negatives)).alias("log_loss"),
    )


def calibration(scored: DataFrame, label_col: str, num_bins: int = 10) -> DataFrame:
    """Compute mean probability and observed positive rate in ``num_bins`` equal-width bins, omitting empty bins."""
    prob = F.col("_probability")
    return (
        scored.select(probability(F.col(MARGIN)).alias("_probability"), label_col)
        .groupBy(
            F.least(F.floor(prob * num_bins), F.lit(num_bins - 1))
            .cast("int")
            .alias("band")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(label_col) == 1).alias("positives"),
            F.avg(prob).alias("mean_probability"),
        )
        .withColumn("observed_rate", F.col("positives") / F.col("row_count"))
    )


def mean_log_loss(label_col: str) -> Column:
    """Return an aggregate expression for mean log loss, using the natural logarithm."""
    return F.avg(log_loss(F.col(MARGIN), F.col(label_col)))
