"""Tests comparing distributed model fitting with a dense in-memory reference solver on synthetic patient data."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskweave.config import SCREENING, FitSettings, Roles
from riskweave.errors import TrainingDataError
from riskweave.functions.literals import create_local_df
from riskweave.models import fitting, grouped, logistic, newton
from riskweave.models.fitting import Candidate, fit_candidates, fit_logistic
from riskweave.models.logistic import LogisticModel, margins_by_model
from riskweave.operators import categories
from riskweave.operators.cleaning import usable_rows
from tests.brute_force import ReferenceModel, read_valid_splits
from tests.compare import records, sorted_tuples

ROLES = Roles(("ward", "habit"), ("age",), "ill")
SCHEMA = "ward string, habit string, age double, ill long, part int"


@pytest.fixture(scope="module")
def patients():
    rng = random.Random(3)
    rows = []
    for index in range(400):
        ward = rng.choice(["a", "a", "a", "b", None, "it's"])
        habit = rng.choice(["x", "y", "", None])
        age = 999.0 if index == 5 else rng.uniform(40, 90)
        label = int(
            rng.random() < 1 / (1 + math.exp(4 - min(age, 60) / 20 - (habit == "x")))
        )
        habit = "rare" if index == 8 else habit
        rows.append(
            {"ward": ward, "habit": habit, "age": age, "ill": label, "part": index % 3}
        )
    return rows


def make_df(spark, rows):
    return create_local_df(spark, [row.values() for row in rows], SCHEMA)


def named_weights(weights):
    return {(feature, category): weight for feature, category, weight in weights}


@pytest.mark.parametrize(
    "settings",
    [FitSettings(), FitSettings(c=0.01), FitSettings(c=50, fit_intercept=False)],
)
def test_newton_converges_to_reference_optimum(spark, patients, settings):
    fit = fit_logistic(make_df(spark, patients), ROLES, settings)
    reference = ReferenceModel(patients, ROLES, settings.c, settings.fit_intercept)
    assert fit.converged
    assert fit.iterations < 15
    assert fit.objective == pytest.approx(reference.objective, rel=1e-10)
    assert fit.log_loss == pytest.approx(reference.losses(patients).mean(), rel=1e-7)
    expected = {("intercept", None): 0} | reference.named_weights
    assert named_weights(fit.model.weights()) == pytest.approx(expected, abs=1e-5)


def test_fit_with_pooled_categories_matches_reference(spark, patients, monkeypatch):
    monkeypatch.setattr(newton, "UNPOOLED_CATEGORIES", 3)
    monkeypatch.setattr(categories, "INLINE_CATEGORIES", 2)
    fit = fit_logistic(make_df(spark, patients).coalesce(2), ROLES, FitSettings(c=0.5))
    reference = ReferenceModel(patients, ROLES, 0.5)
    assert fit.objective == pytest.approx(reference.objective, rel=1e-9)
    assert named_weights(fit.model.weights()) == pytest.approx(
        reference.named_weights, abs=1e-4
    )


def test_wide_model_with_extreme_outlier_converges_to_zero_gradient(spark, patients):
    rng = random.Random(4)
    rows = [
        rng.choice(patients) | {"ward": f"ward {int(2_300 * rng.random() ** 2)}"}
        for _ in range(16_000)
    ]
    fit = fit_logistic(
        make_df(spark, [*rows, rows[0] | {"age": 1e15, "ill": 1}]), ROLES, FitSettings()
    )
    assert fit.converged
    assert fit.model.width > 2_200
    assert fit.model.slopes["age"] > 0

    # With a positive age coefficient the outlier adds no loss, so the optimum is that of the remaining rows.
    weights = named_weights(fit.model.weights())
    gradient = weights | {("intercept", None): 0}
    for row in rows:
        features = {
            (name, row.get(name)): 1 for name in ("ward", "habit", "intercept")
        } | {("age", None): row["age"]}
        residual = (
            1
            / (
                1
                + math.exp(
                    -sum(weights[name] * value for name, value in features.items())
                )
            )
            - row["ill"]
        )
        for name, value in features.items():
            gradient[name] += residual * value
    assert max(map(abs, gradient.values())) < 0.05


def test_balanced_class_weights_match_reference_in_distributed_and_single_task_fits(
    spark, patients
):
    positives = sum(row["ill"] for row in patients)
    reference = ReferenceModel(
        patients, ROLES, class_weights=(200 / (400 - positives), 200 / positives)
    )
    df = make_df(spark, patients).withColumn("all", F.lit("all"))
    settings = FitSettings(class_weights="balanced")
    assert fit_logistic(df, ROLES, settings).objective == pytest.approx(
        reference.objective, rel=1e-10
    )
    assert grouped.fit_per_group(
        df, "all", ROLES, settings
    ).first().objective == pytest.approx(reference.objective)


def test_batched_tree_aggregation_matches_reference(spark, patients, monkeypatch):
    for name, value in {
        "ROWS_PER_TASK": 100,
        "MERGE_FAN_IN": 2,
        "MAX_SUMS_BYTES": 1,
    }.items():
        monkeypatch.setattr(fitting, name, value)
    fits = fit_candidates(
        make_df(spark, patients),
        {c: Candidate(ROLES, FitSettings(c=c)) for c in (0.1, 1.0)},
    )
    for c, fit in fits.items():
        assert fit.objective == pytest.approx(
            ReferenceModel(patients, ROLES, c).objective, rel=1e-10
        )


def test_cache_eviction_between_passes_does_not_change_fit(
    spark, patients, monkeypatch
):
    original_sum_over_blocks = fitting._sum_over_blocks

    def unpersist_then_sum(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_sum_over_blocks(*args)

    monkeypatch.setattr(fitting, "MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr(fitting, "_sum_over_blocks", unpersist_then_sum)
    fit = fit_logistic(make_df(spark, patients), ROLES, FitSettings())
    assert fit.objective == pytest.approx(
        ReferenceModel(patients, ROLES).objective, rel=1e-10
    )


def test_candidates_train_only_on_assigned_folds_and_features(spark, patients):
    candidates = {
        "two parts": Candidate(ROLES, FitSettings(), [0, 1]),
        "numeric only": Candidate(
            ROLES.without("ward", "habit"), FitSettings(c=2), [2]
        ),
        "categorical only": Candidate(
            ROLES.without("ward", "age"), FitSettings(), [0, 1, 2]
        ),
        "no rows": Candidate(ROLES, FitSettings(), [7]),
    }
    fits = fit_candidates(make_df(spark, patients), candidates, F.col("part"))
    assert list(fits) == ["two parts", "numeric only", "categorical only"]
    assert "rare" not in fits["two parts"].model.categories["habit"]
    for name, fit in fits.items():
        candidate = candidates[name]
        rows = [row for row in patients if row["part"] in candidate.parts]
        reference = ReferenceModel(rows, candidate.roles, candidate.settings.c)
        assert named_weights(fit.model.weights()) == pytest.approx(
            reference.named_weights, abs=1e-6
        )


def test_converges_on_linearly_separable_data(spark):
    rows = [
        {"ward": "a", "habit": None, "age": age, "ill": int(age > 1), "part": 0}
        for age in (-1e4, 0.0, 2.0, 3.0)
    ]
    fit = fit_logistic(make_df(spark, rows), ROLES, FitSettings(c=1e4))
    margins = [
        row["margin"] for row in records(fit.model.with_margin(make_df(spark, rows)))
    ]
    assert fit.converged
    assert [margin > 0 for margin in margins] == [False, False, True, True]


def test_reports_non_convergence_at_max_iter(spark, patients, caplog):
    fit = fit_logistic(make_df(spark, patients), ROLES, FitSettings(max_iter=2))
    assert (fit.iterations, fit.converged) == (2, False)
    assert "converged: False" in caplog.text


def test_rejects_single_class_training_data(spark, patients):
    with pytest.raises(TrainingDataError, match="both values of ill"):
        fit_logistic(make_df(spark, patients).filter("ill = 1"), ROLES, FitSettings())


@pytest.mark.parametrize("age", [None, math.nan, math.inf])
def test_rejects_null_or_non_finite_numeric_and_reports_column(spark, patients, age):
    with pytest.raises(TrainingDataError, match="values in age"):
        fit_logistic(
            make_df(spark, [*patients, patients[0] | {"age": age}]),
            ROLES,
            FitSettings(),
        )


def test_per_group_fits_match_reference_for_small_and_large_groups(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(grouped, "MAX_TASK_ROWS", 30)
    monkeypatch.setattr(fitting, "CANDIDATES_PER_WAVE", 2)
    roles, (train, _) = SCREENING.roles.without("country"), read_valid_splits(
        awkward_dir
    )
    train_df = usable_rows(
        spark.read.parquet(f"{awkward_dir}/train_set.parquet"), roles
    )
    groups = records(grouped.fit_per_group(train_df, "country", roles, FitSettings()))
    assert sorted(repr(group["country"]) for group in groups) == sorted(
        {repr(row["country"]) for row in train}
    )
    assert sum(group["train_rows"] > 30 for group in groups) == 3
    for group in groups:
        group_rows = [row for row in train if row["country"] == group["country"]]
        positives = sum(row["diagnosis"] for row in group_rows)
        assert (group["train_rows"], group["positives"]) == (len(group_rows), positives)
        if positives in (0, len(group_rows)):
            assert group["objective"] is None
        else:
            reference = ReferenceModel(group_rows, roles)
            assert group["objective"] == pytest.approx(reference.objective, rel=1e-9)
            weights = named_weights(weight.values() for weight in group["weights"])
            assert weights == pytest.approx(reference.named_weights, abs=1e-5)


@pytest.mark.parametrize(
    ("inline_categories", "inline_weights"), [(256, 256), (0, 256), (0, 0)]
)
def test_margins_use_exact_category_matching(
    spark, monkeypatch, inline_categories, inline_weights
):
    monkeypatch.setattr(logistic, "INLINE_WEIGHTS", inline_weights)
    monkeypatch.setattr(categories, "INLINE_CATEGORIES", inline_categories)
    model = LogisticModel(
        -2.0,
        {"age": 0.5},
        {"ward": {"a": 1.0, None: 2.0, "it's \\ ${x}": 4.0}, "habit": {}},
    )
    other_model = LogisticModel(1.0, {}, {"ward": {"A": 8.0, None: 16.0}})
    wards = ["a", "A", None, "it's \\ ${x}"]
    valid_df = create_local_df(
        spark, [(ward, "x", 2.0, 0, index) for index, ward in enumerate(wards)], SCHEMA
    )
    invalid_df = create_local_df(spark, [("a", "x", math.nan, 0, 4)], SCHEMA)

    scored_df = model.with_margin(valid_df.union(invalid_df))
    assert scored_df.columns == [*valid_df.columns, "margin"]
    assert sorted_tuples(scored_df.select("part", "margin")) == list(
        enumerate([0.0, -1.0, 1.0, 3.0, None])
    )
    margin_rows = sorted_tuples(
        margins_by_model(valid_df, [model, other_model]).select(
            "model_index", "part", "margin"
        )
    )
    assert [row[2] for row in margin_rows] == [0.0, -1.0, 1.0, 3.0, 1.0, 9.0, 17.0, 1.0]


@pytest.mark.parametrize("unpooled", [0, 3, 100])
@pytest.mark.parametrize("sentinel", [1e5, 2.0**31, 9e18])
def test_large_sentinel_value_does_not_cause_premature_convergence(
    patients, monkeypatch, sentinel, unpooled
):
    """A positive-class age outlier adds no loss at the other rows' optimum, so the solver must still reach it."""
    monkeypatch.setattr(newton, "UNPOOLED_CATEGORIES", unpooled)
    table = pa.Table.from_pylist([*patients, patients[0] | {"age": sentinel, "ill": 1}])
    result_schema = pa.schema(
        {"objective": pa.float64(), "iterations": pa.int32(), "converged": pa.bool_()}
    )
    options = fitting.search_options(FitSettings())
    (fit,) = records(
        newton.fit_small_group(
            table.select(["part", "ill", *ROLES.features]), 2, options, result_schema
        )
    )
    reference = ReferenceModel(patients, ROLES)
    assert reference.named_weights["age", None] > 0
    assert fit["objective"] == pytest.approx(reference.objective, rel=1e-9)
    assert fit["converged"]
    assert fit["iterations"] < 60
