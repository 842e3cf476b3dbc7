"""Tests that compare training jobs with a brute-force reference model and check the resulting registry state."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from riskweave.columns import PROBABILITY, UPDATE_TIMESTAMP
from riskweave.config import SCREENING
from riskweave.errors import NotFoundError, SchemaError
from riskweave.models import registry as registry_module
from riskweave.models.classifier import Classifier
from riskweave.models.logistic import LogisticModel
from riskweave.models.registry import ModelRegistry
from riskweave.operators.splitting import fold_number
from riskweave.plans import (
    evaluation,
    evaluation_sql,
    experiments,
    exploration,
    feature_table_sql,
    scoring,
    steps,
    training,
)
from riskweave.sources.catalog import append_to_table, export_schema
from riskweave.sources.workspace import Workspace
from tests import made_up
from tests.brute_force import ReferenceModel, is_usable, read_rows, read_valid_splits
from tests.compare import assert_same_rows, records, run_sql, sorted_tuples
from tests.stops import stop_at

ROLES = SCREENING.roles


@pytest.fixture(scope="module")
def sets(awkward_dir):
    return read_valid_splits(awkward_dir)


@pytest.fixture(scope="module")
def optimum(sets):
    return ReferenceModel(sets[0])


@pytest.fixture
def registry(spark, awkward_dir, config):
    return ModelRegistry(Workspace(spark, awkward_dir, config))


def grade_score(grade):
    return {"Low": 0, "High": 10}.get(grade, 5)


def assert_metrics(row, expected):
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def assert_predictions(result, reference, test):
    predictions = {(row["id"], row[UPDATE_TIMESTAMP]): row for row in records(result)}
    assert result.count() == len(test)
    for row, probability in zip(test, reference.probabilities(test), strict=True):
        actual = predictions[row["id"], row[UPDATE_TIMESTAMP]]
        assert actual.pop(PROBABILITY) == pytest.approx(probability, abs=1e-6)
        assert actual.pop("prediction") == (probability > 0.5)
        assert actual.items() <= row.items()


def test_logistic_fit_reports_named_coefficients_and_row_counts(
    spark, awkward_dir, config, sets, optimum
):
    result = training.logistic_fit(spark, awkward_dir, config)
    rows = {(row["feature"], row["category"]): row for row in records(result)}
    assert {name: row["coefficient"] for name, row in rows.items()} == pytest.approx(
        optimum.named_weights, abs=1e-6
    )
    for (feature, category), row in rows.items():
        matching_rows = [
            r
            for r in sets[0]
            if feature not in ROLES.categoricals or r[feature] == category
        ]
        assert row["row_count"] == len(matching_rows)
    assert Workspace(spark, awkward_dir, config).read("fit_report").first().converged


def test_dry_run_on_sample_data_matches_reference(spark, sample_dir):
    train, test = read_valid_splits(sample_dir)
    assert_metrics(
        steps.fit_and_measure(spark, sample_dir).first(),
        ReferenceModel(train).measures(test),
    )


def test_basic_model_is_evaluated_registered_and_served(
    spark, awkward_dir, config, registry, sets, optimum
):
    config = replace(config, tags={"branch": "tuning", "git_sha": "0123abc"})
    (report,) = records(training.train_register_basic_model(spark, awkward_dir, config))
    all_train = read_rows(awkward_dir, "train_set")
    all_test = read_rows(awkward_dir, "test_set")
    rejected_count = sum(not is_usable(row) for row in all_train + all_test)
    assert (report["train_rows"], report["test_rows"], report["rejected_rows"]) == (
        *map(len, sets),
        rejected_count,
    )
    assert report["data_cutoff"] == max(row[UPDATE_TIMESTAMP] for row in all_train)
    assert_metrics(report, optimum.measures(sets[1]))

    run = registry.newest_run("basic", branch="tuning")
    assert (run.model_version, run.tags, run.parameters["max_iter"]) == (
        11,
        config.tags,
        "10000",
    )
    assert_metrics(run.measures, optimum.measures(sets[1]))
    assert registry.training_rows(run).count() == len(all_train)
    assert sorted_tuples(
        scoring.score_latest_model(spark, awkward_dir, config)
        .select("model_version")
        .distinct()
    ) == [(11,)]
    rejected_rows = records(registry.workspace.read("unusable_rows"))
    assert len(rejected_rows) == rejected_count
    assert {
        problem["column_name"] for row in rejected_rows for problem in row["problems"]
    } == {"age", "bmi"}


def test_probability_model_scores_every_valid_test_row(
    spark, awkward_dir, sets, optimum
):
    assert_predictions(
        training.train_register_probability_model(spark, awkward_dir), optimum, sets[1]
    )


def test_lookup_model_scores_using_only_saved_artifacts(
    spark, awkward_dir, config, sets
):
    features_by_id = {
        row["id"]: row
        for row in records(
            run_sql(awkward_dir, feature_table_sql.PUBLISH_FEATURE_TABLE)
        )
    }
    train, test = (
        [
            row
            | features_by_id[row["id"]]
            | {config.score.name: grade_score(row[config.score.source])}
            for row in rows
        ]
        for rows in sets
    )
    reference = ReferenceModel(train, ROLES.with_numerics("healthy_lifestyle_score"))
    assert_predictions(
        training.train_register_lookup_model(spark, awkward_dir, config),
        reference,
        test,
    )

    new_session = spark.newSession()
    other_config = replace(
        SCREENING, score=replace(SCREENING.score, grades={"Low": 99})
    )
    classifier = ModelRegistry(
        Workspace(new_session, config.output_dir, other_config)
    ).load("lookup")
    input_df = new_session.read.parquet(f"{awkward_dir}/test_set.parquet").drop(
        *made_up.STORED_FEATURES, "diagnosis"
    )
    assert_predictions(
        classifier.score(input_df, keep=["id", UPDATE_TIMESTAMP]).dropna(
            subset="prediction"
        ),
        reference,
        test,
    )
    with pytest.raises(SchemaError, match="lacks these columns: id, bmi"):
        classifier.score(input_df.drop("id", "bmi"), keep=[])
    with pytest.raises(SchemaError, match="age is string"):
        classifier.score(
            input_df.withColumn("age", input_df.age.cast("string")), keep=[]
        )


def test_release_replaces_stale_catalog_table_and_uses_it_for_scoring(
    spark, awkward_dir, config, registry, sets
):
    schema = export_schema(registry.workspace)
    append_to_table(
        registry.workspace.read("patient_features"), f"{schema}.patient_features"
    )
    predictions = records(
        training.release_lookup_model(
            spark, awkward_dir, replace(config, catalog_schema=schema)
        )
    )

    published = run_sql(awkward_dir, feature_table_sql.PUBLISH_FEATURE_TABLE)
    new_session = spark.newSession()
    assert_same_rows(new_session.table(f"{schema}.patient_features"), published)
    assert new_session.sql(f"SELECT {schema}.lifestyle_score('High')").first()[0] == 10
    spec = registry.load("lookup").spec
    assert spec.lookups[0].table == f"catalog:{schema}.patient_features"
    assert spec.functions[0].name == f"{schema}.lifestyle_score"

    def add_features(row):
        features = next(
            (r for r in records(published) if r["id"] == row["id"]),
            dict.fromkeys(made_up.STORED_FEATURES),
        )
        return (
            row | features | {config.score.name: grade_score(row[config.score.source])}
        )

    reference = ReferenceModel(
        list(map(add_features, sets[0])), ROLES.with_numerics(config.score.name)
    )
    requests = {
        row["request_id"]: add_features(row)
        for row in read_rows(awkward_dir, "score_requests")
    }
    expected = {
        key: reference.probabilities([row])[0] if is_usable(row) else None
        for key, row in requests.items()
    }
    assert len(predictions) == len(expected)
    assert {
        row["request_id"]: row[PROBABILITY] for row in predictions
    } == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("given", ["balanced", (0.5, 3.0)])
def test_class_weights_are_applied_reported_and_recorded(
    spark, awkward_dir, config, registry, sets, given
):
    config = replace(config, tuning=replace(config.tuning, class_weights=given))
    negative, positive = records(
        training.train_class_weighted_model(spark, awkward_dir, config)
    )
    counts = np.bincount([row["diagnosis"] for row in sets[0]])
    weights = (
        tuple((counts.sum() / 2 / counts).tolist()) if given == "balanced" else given
    )
    reference = ReferenceModel(sets[0], class_weights=weights)
    assert_metrics(
        negative,
        {
            "class_weight": weights[0],
            "train_rows": counts[0],
            "objective": reference.objective,
        },
    )
    assert_metrics(
        positive,
        reference.measures(sets[1])
        | {"class_weight": weights[1], "train_rows": counts[1]},
    )
    assert negative["test_rows"] + positive["test_rows"] == len(sets[1])
    assert registry.newest_run("class_weighted").parameters["class_weights"] == str(
        weights
    )


def test_model_versions_are_compared_in_batches(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(registry_module, "PORTION_WEIGHTS", 300)
    comparison_df = evaluation.compare_model_versions(spark, awkward_dir)
    assert_same_rows(
        comparison_df, run_sql(awkward_dir, evaluation_sql.COMPARE_MODEL_VERSIONS)
    )


def test_load_rejects_model_with_schema_mismatch(registry, monkeypatch):
    version = registry.save("custom", Classifier(LogisticModel(0.5, {"age": 1.0}, {})))
    monkeypatch.setattr(
        registry_module, "OUTPUT_SCHEMA", registry_module.OUTPUT_SCHEMA[:1]
    )
    with pytest.raises(SchemaError, match="schemas it was saved with"):
        registry.load("custom", version)


def test_end_to_end_pipeline_resumes_without_retraining(
    spark, awkward_dir, config, registry
):
    with stop_at("model_aliases", write_number=2):
        training.csv_to_evaluated_model(spark, awkward_dir, config)
    (report,) = records(training.csv_to_evaluated_model(spark, awkward_dir, config))
    train, test = map(records, registry.workspace.read_sets())
    assert (
        (report["train_rows"], report["test_rows"])
        == (len(train), len(test))
        == (184, 47)
    )
    assert_metrics(
        report,
        ReferenceModel(list(filter(is_usable, train))).measures(
            list(filter(is_usable, test))
        ),
    )
    assert registry.highest_version("basic") == registry.served_version("basic") == 11


def test_failure_before_promotion_keeps_serving_champion(
    spark, awkward_dir, config, registry
):
    with stop_at("model_runs"):
        training.retrain_and_promote(spark, awkward_dir, config)
    assert (registry.highest_version("basic"), registry.served_version("basic")) == (
        11,
        10,
    )


def test_model_version_in_output_dir_shadows_same_version_in_source(
    spark, config, tmp_path, registry
):
    model = LogisticModel(0.5, {"age": 1.0}, {})
    other_registry = ModelRegistry(
        Workspace(spark, str(tmp_path / "other source"), config)
    )
    assert other_registry.save("custom", Classifier(model)) == 1
    assert registry.load("custom", 1).model == model


def test_alias_can_be_rolled_back_only_to_saved_version(registry):
    registry.promote("basic", 2)
    with pytest.raises(NotFoundError, match="no version 3"):
        registry.promote("basic", 3)
    assert registry.load("basic").version == 2


def test_run_training_data_is_unchanged_by_later_appends_and_overwrites(registry):
    table = registry.workspace.table("train_set")
    original_df = registry.workspace.read("train_set")
    table.append(original_df)
    run = registry.record_run("basic", 2, SCREENING.fit, measures={})
    table.append(original_df)
    table.replace(original_df.limit(1))
    assert_same_rows(registry.training_rows(run), original_df)


def test_challenger_is_promoted_only_if_strictly_better(
    spark, config, tmp_path, sets, optimum
):
    intercept_row = {
        "model_name": "basic",
        "model_version": 4,
        "feature": "intercept",
        "weight": -1.0,
    }
    source = made_up.write_tables(
        tmp_path / "source",
        made_up.make_edge_case_tables() | {"model_weights": [intercept_row]},
    )
    champion, challenger = records(training.retrain_and_promote(spark, source, config))
    assert (
        champion["f1"]
        == records(run_sql(source, evaluation_sql.COMPARE_MODEL_VERSIONS))[0]["f1"]
    )
    assert_metrics(
        challenger,
        optimum.measures(sets[1]) | {"test_rows": len(sets[1]), "model_version": 5},
    )
    assert (champion["holds_alias"], challenger["holds_alias"]) == (False, True)

    rerun_df = training.retrain_and_promote(spark, source, config)
    assert sorted_tuples(rerun_df.select("model_version", "holds_alias")) == [
        (5, True),
        (6, False),
    ]
    registry = ModelRegistry(Workspace(spark, source, config))
    assert registry.load("basic").version == 5
    assert registry.load("basic", 4).model.intercept == -1.0


def test_cross_validation_uses_out_of_fold_predictions(
    spark, awkward_dir, config, registry, sets
):
    train, test = sets
    fold_by_id = dict(
        sorted_tuples(
            registry.workspace.read("train_set").select(
                "id", fold_number(["id"], 3, 42)
            )
        )
    )
    report = records(experiments.cross_validate_penalty(spark, awkward_dir, config))
    assert [row["c"] for row in report] == [0.0001, 0.01, 1]
    for row in report:
        losses = []
        for fold in range(3):
            fold_model = ReferenceModel(
                [r for r in train if fold_by_id[r["id"]] != fold], c=row["c"]
            )
            losses.extend(
                fold_model.losses([r for r in train if fold_by_id[r["id"]] == fold])
            )
        assert row["cv_log_loss"] == pytest.approx(np.mean(losses))
        assert row["test_log_loss"] == pytest.approx(
            ReferenceModel(train, c=row["c"]).losses(test).mean()
        )
    best = min(report, key=lambda row: row["cv_log_loss"])
    assert [row for row in report if row["chosen"]] == [best]
    assert registry.newest_run("basic").parameters["c"] == str(best["c"])
    assert (registry.highest_version("basic"), registry.served_version("basic")) == (
        11,
        10,
    )


def test_runs_are_refitted_on_data_as_of_their_cutoff(spark, awkward_dir, sets):
    train, test = sets
    cutoffs = {
        run["run_id"]: run["data_cutoff"]
        for run in read_rows(awkward_dir, "model_runs")
    }
    run_without_data, *refitted_runs = sorted_tuples(
        experiments.refit_recorded_runs(spark, awkward_dir)
    )
    assert run_without_data == (1, 1, 0, None, None)
    assert [row[:2] for row in refitted_runs] == [(2, 2), (3, 10), (6, 3)]
    for run_id, _, *metrics in refitted_runs:
        run_rows = [row for row in train if row[UPDATE_TIMESTAMP] <= cutoffs[run_id]]
        reference = ReferenceModel(run_rows)
        assert metrics == pytest.approx(
            [
                len(run_rows),
                reference.losses(run_rows).mean(),
                reference.losses(test).mean(),
            ]
        )


def test_feature_set_comparison_matches_reference(spark, awkward_dir, sets):
    graded_cols = SCREENING.features.graded
    encoded_splits = [
        [row | {name: grade_score(row[name]) for name in graded_cols} for row in rows]
        for rows in sets
    ]
    variants = {
        "all": (ROLES, sets),
        "graded": (
            ROLES.without(*graded_cols).with_numerics(*graded_cols),
            encoded_splits,
        ),
        "without_stored": (ROLES.without(*made_up.STORED_FEATURES), sets),
    }
    report = {
        name: metrics
        for name, *metrics in sorted_tuples(
            experiments.compare_feature_sets(spark, awkward_dir)
        )
    }
    assert report.keys() == variants.keys()
    for name, (roles, (train, test)) in variants.items():
        reference = ReferenceModel(train, roles)
        expected = [
            len(reference.names) - 1,
            reference.losses(train).mean(),
            reference.losses(test).mean(),
        ]
        assert report[name] == pytest.approx(expected)


def test_per_country_models_match_reference(spark, sample_dir, config):
    train, _ = read_valid_splits(sample_dir)
    report = sorted_tuples(experiments.models_per_country(spark, sample_dir, config))
    assert sum(row[1] for row in report) == len(train)
    for country, row_count, positive_count, objective in report:
        country_rows = [row for row in train if row["country"] == country]
        is_trainable = 0 < positive_count < row_count
        assert objective == (
            pytest.approx(
                ReferenceModel(country_rows, ROLES.without("country")).objective
            )
            if is_trainable
            else None
        )
    models_df = Workspace(spark, sample_dir, config).read("country_models")
    assert models_df.filter(
        "objective IS NOT NULL AND NOT (converged AND size(weights) > 23)"
    ).isEmpty()


def test_exploration_evaluates_on_one_third_holdout_and_writes_reports(
    spark, sample_dir, config
):
    # Use a larger sample: on fewer rows, overfitting inflates the reference's training accuracy beyond the tolerance.
    sample_dir = str(Path(sample_dir).with_name("sf0.01"))
    cleaned_rows = records(steps.stamped_records(spark, sample_dir))
    valid_rows = list(filter(is_usable, cleaned_rows))
    report = {
        row["entry"]: row
        for row in records(exploration.explore_and_model(spark, sample_dir, config))
    }
    assert list(report) == ["0", "1", "accuracy", "macro avg", "weighted avg"]
    assert report["accuracy"]["support"] == math.ceil(0.33 * len(valid_rows))
    assert (
        report["accuracy"]["support"] == report["0"]["support"] + report["1"]["support"]
    )
    assert report["macro avg"]["recall"] > 0.6
    reference = ReferenceModel(valid_rows)
    accuracy = np.mean(
        (reference.probabilities(valid_rows) > 0.5) == reference.labels(valid_rows)
    )
    assert report["accuracy"]["recall"] == pytest.approx(accuracy, abs=0.06)

    workspace = Workspace(spark, sample_dir, config)
    expected_counts = {
        "numeric_profile": 4,
        "categorical_profile": 22,
        "sample": 10,
        "columns": 26,
        "coefficients": 80,
    }
    assert {
        name: workspace.read(f"exploration_{name}").count() for name in expected_counts
    } == expected_counts
    coefficients = [
        row["coefficient"]
        for row in records(
            workspace.read("exploration_coefficients").orderBy("ordinal")
        )
    ]
    assert coefficients == sorted(coefficients)
