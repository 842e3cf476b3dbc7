"""Tests for evaluation metric edge cases, and for confidence intervals against a reference bootstrap."""

import numpy as np
import pytest

from riskweave.functions.literals import create_local_df
from riskweave.operators import metrics
from riskweave.plans import terms_sql
from riskweave.plans.evaluation import metric_intervals
from tests.compare import run_sql, sorted_tuples

SCORED_SCHEMA = "margin double, ill long"


def test_class_report_matches_known_confusion_matrix(spark):
    rows = [(1.0, 1)] * 2 + [(-1.0, 1)] * 2 + [(1.0, 0)] + [(0.0, 0)] * 5 + [(None, 1)]
    report = {
        row[0]: row[1:]
        for row in sorted_tuples(
            metrics.class_report(create_local_df(spark, rows, SCORED_SCHEMA), "ill")
        )
    }
    assert report["1"] == pytest.approx((2 / 3, 1 / 2, 4 / 7, 4))
    assert report["accuracy"] == pytest.approx((0.7, 0.7, 0.7, 10))
    assert (report["macro avg"][2], report["weighted avg"][2]) == pytest.approx(
        (0.670330, 0.690110), abs=1e-6
    )


def test_thresholds_are_exclusive_and_ties_count_half_in_auc(spark):
    scored_df = create_local_df(
        spark, [(0.0, 1), (0.0, 0), (800.0, 1), (-800.0, 0)], SCORED_SCHEMA
    )
    sweep = {
        row[0]: row[1:3]
        for row in sorted_tuples(metrics.threshold_metrics(scored_df, "ill"))
    }
    assert (sweep[1], sweep[49], sweep[50], sweep[99]) == (
        (2, 1),
        (2, 1),
        (1, 0),
        (1, 0),
    )
    assert sorted_tuples(metrics.ranking_metrics(scored_df, "ill")) == [
        pytest.approx((2, 2, 0.875, 5 / 6, 0.34657359))
    ]
    assert [row[0] for row in sorted_tuples(metrics.calibration(scored_df, "ill"))] == [
        0,
        5,
        9,
    ]


def test_intervals_match_patient_level_reference_bootstrap(spark, sample_dir):
    scored_sql = terms_sql.scored(terms_sql.VALID_TEST_ROWS, "basic")
    patient_counts = np.array(
        sorted_tuples(
            run_sql(
                sample_dir,
                f"SELECT {terms_sql.CONFUSION_COUNTS} FROM {scored_sql} GROUP BY id",
            )
        )
    )
    resample_indices = np.random.default_rng(0).integers(
        len(patient_counts), size=(5_000, len(patient_counts))
    )
    tp, fp, fn, _ = np.vstack(
        [patient_counts.sum(axis=0), patient_counts[resample_indices].sum(axis=1)]
    ).T
    reference = {
        "precision": tp / (tp + fp),
        "recall": tp / (tp + fn),
        "f1": 2 * tp / (2 * tp + fp + fn),
    }

    intervals = sorted_tuples(metric_intervals(spark, sample_dir))
    assert [row[0] for row in intervals] == sorted(reference)
    for metric, estimate, *bounds in intervals:
        assert estimate == pytest.approx(reference[metric][0])
        assert bounds == pytest.approx(
            np.quantile(reference[metric][1:], [0.025, 0.975]), abs=0.015
        )


def test_duplicate_patient_rows_do_not_narrow_intervals(spark):
    scored_df = spark.range(300).selectExpr(
        "id", "double(id % 5 - 2) AS margin", "id % 2 AS ill"
    )
    baseline, with_duplicates = (
        sorted_tuples(metrics.bootstrap_metric_intervals(df, "ill", "id", 42))
        for df in (scored_df, scored_df.union(scored_df))
    )
    assert baseline == with_duplicates
    assert all(lower < estimate < upper for _, estimate, lower, upper in baseline)
