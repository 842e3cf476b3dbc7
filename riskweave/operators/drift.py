"""Measure data drift against a baseline, such as inference requests against the training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.literals import sql_text
from riskweave.functions.names import quoted
from riskweave.operators.categories import (
    CELL,
    category_counts,
    join_on_feature_category,
)
from riskweave.operators.encoding import Encoder, slot_column
from riskweave.operators.joins import adaptive_broadcast_join
from riskweave.operators.ordered import running_totals
from riskweave.operators.profiling import unpivot_numerics
from riskweave.scratch import materialize


def find_unseen_categories(
    rows: DataFrame, encoder: Encoder, row_key: str | None = None
) -> DataFrame:
    """Return the categories missing from the encoder's vocabulary, with their row count and share of all rows.

    With a ``row_key``, duplicates count once. Known categories are filtered out first to keep that shuffle small.
    """
    names = encoder.roles.categoricals
    stack_args = ", ".join(
        f"{sql_text(name)}, string({quoted(name)}), {slot_column(name)}"
        for name in names
    )
    row_count = F.count_distinct(row_key) if row_key else F.count("*")
    return (
        encoder.with_slots(rows)
        .select(
            "*",
            F.expr(f"stack({len(names)}, {stack_args}) AS (feature, category, slot)"),
        )
        .filter(F.col("slot").isNull())
        .groupBy(*CELL)
        .agg(row_count.alias("row_count"))
        .withColumn("share", F.col("row_count") / rows.agg(row_count).scalar())
    )


def category_distances(
    rows: DataFrame, baseline: DataFrame, names: Sequence[str], period: str
) -> DataFrame:
    """Compute ``row_count`` and ``distance`` per period and categorical. The ``period`` column must be non-null.

    The metric is total variation distance: half the sum of absolute differences between period and baseline shares.
    This equals the sum of the positive differences, so baseline shares are only needed for the period's categories.
    """
    counts = materialize(
        category_counts(
            _union_with_baseline(rows, baseline, names, period), names, by=[period]
        )
    )
    shares = _with_shares(counts, period)
    expected = shares.filter(F.col(period).isNull()).select(
        *CELL, F.col("share").alias("base_share")
    )
    joined = join_on_feature_category(
        shares.filter(F.col(period).isNotNull()), expected, "left"
    )
    positive_diff = F.greatest(
        F.col("share") - F.coalesce("base_share", F.lit(0.0)), F.lit(0.0)
    )
    return _build_drift_report(counts, shares, joined, F.sum(positive_diff), period)


def number_distances(
    rows: DataFrame, baseline: DataFrame, names: Sequence[str], period: str
) -> DataFrame:
    """Compute ``row_count`` and ``distance`` per period and numeric. The ``period`` column must be non-null.

    The metric is the Kolmogorov-Smirnov statistic: the maximum absolute difference between the period and baseline
    empirical CDFs of finite values. The maximum occurs at, or just below, a value observed in the period, so the
    baseline CDF is computed once rather than once per period.
    """
    unpivoted = unpivot_numerics(
        _union_with_baseline(rows, baseline, names, period), names, keep=[period]
    )
    by_value = unpivoted.groupBy(period, F.col("column_name").alias("feature"), "value")
    counts = materialize(by_value.agg(F.count("*").alias("row_count")))
    shares = _with_shares(counts.filter(F.col("value").isNotNull()), period)

    base_share = F.sum(F.when(F.col(period).isNull(), F.col("share")).otherwise(0.0))
    baseline_shares = materialize(
        shares.groupBy("feature", "value").agg(base_share.alias("base_share"))
    )
    expected = running_totals(
        baseline_shares,
        ["value"],
        {"base_through": F.col("base_share")},
        within=["feature"],
    )
    observed = shares.filter(F.col(period).isNotNull())
    observed = running_totals(
        observed, ["value"], {"through": F.col("share")}, within=[period, "feature"]
    )
    cdf_diff = F.col("through") - F.col("base_through")
    cdf_diff_below = cdf_diff - (F.col("share") - F.col("base_share"))
    ks_statistic = F.max(F.greatest(F.abs(cdf_diff), F.abs(cdf_diff_below)))
    return _build_drift_report(
        counts,
        shares,
        observed.join(expected, ["feature", "value"]),
        ks_statistic,
        period,
    )


def _union_with_baseline(
    rows: DataFrame, baseline: DataFrame, names: Sequence[str], period: str
) -> DataFrame:
    """Union ``rows`` with ``baseline``, giving the baseline rows a null period."""
    return rows.select(period, *names).unionByName(
        baseline.select(*names), allowMissingColumns=True
    )


def _with_shares(counts: DataFrame, period: str) -> DataFrame:
    """Add ``share``: each value's relative frequency within its period and feature."""
    keyed_counts = counts.withColumn("_series", F.struct(period, "feature"))
    totals = keyed_counts.groupBy("_series").agg(F.sum("row_count").alias("_size"))
    return adaptive_broadcast_join(keyed_counts, totals, "_series").select(
        *counts.columns, F.expr("row_count / _size AS share")
    )


def _build_drift_report(
    counts: DataFrame,
    shares: DataFrame,
    joined: DataFrame,
    distance: Column,
    period: str,
) -> DataFrame:
    """Return one row per period and feature, with a null distance if the period or the baseline has no values."""
    # Safe to broadcast: at most one row per feature.
    baseline_features = F.broadcast(
        shares.filter(F.col(period).isNull()).select("feature").distinct()
    )
    distances = joined.groupBy(period, "feature").agg(
        F.least(distance, F.lit(1.0)).alias("distance")
    )
    return (
        counts.filter(F.col(period).isNotNull())
        .groupBy(period, "feature")
        .agg(F.sum("row_count").alias("row_count"))
        .join(
            distances.join(baseline_features, "feature", "semi"),
            [period, "feature"],
            "left",
        )
    )
