"""Tests for the side effects and physical plans of the feature-table and scoring jobs."""

import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskweave.columns import PREDICTION, PROBABILITY, UPDATE_TIMESTAMP
from riskweave.errors import NotFoundError
from riskweave.models.feature_spec import FeatureSpec
from riskweave.models.registry import ModelRegistry
from riskweave.operators import encoding as encoding_operators
from riskweave.plans import (
    encoding,
    encoding_sql,
    feature_table,
    feature_table_sql,
    lineage,
    lookups,
    monitoring,
    scoring,
    scoring_sql,
    steps,
)
from riskweave.sources.workspace import Workspace
from tests import made_up
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    records,
    run_sql,
    sorted_tuples,
)
from tests.stops import stop_at


def test_merge_is_idempotent_after_failure(spark, awkward_dir, config):
    with stop_at("patient_features", write_number=2, written=True):
        feature_table.merge_feature_updates(spark, awkward_dir, config)
    workspace = Workspace(spark, awkward_dir, config)
    first_result = workspace.read("patient_features").toArrow()
    assert_same_rows(
        feature_table.merge_feature_updates(spark, awkward_dir, config), first_result
    )
    conflicts_df = (
        feature_table.feature_key_violations(spark, awkward_dir)
        .filter("conflicting")
        .select("id", "row_count")
    )
    assert sorted_tuples(
        workspace.read("quarantined_features").groupBy("id").sum("row_count")
    ) == sorted_tuples(conflicts_df)


@pytest.mark.parametrize("table", ["patient_features_changes", "patient_features"])
def test_merge_produces_same_change_feed_after_failure(
    spark, awkward_dir, config, table
):
    with stop_at(table, write_number=2, written=True):
        feature_table.merged_feature_changes(spark, awkward_dir, config)
    expected = run_sql(awkward_dir, feature_table_sql.MERGED_FEATURE_CHANGES)
    assert_same_rows(
        feature_table.merged_feature_changes(spark, awkward_dir, config), expected
    )
    merged_df = spark.read.parquet(f"{config.output_dir}/patient_features")
    assert_same_rows(
        merged_df, run_sql(awkward_dir, feature_table_sql.MERGE_FEATURE_UPDATES)
    )


def test_out_of_order_updates_do_not_restore_deleted_rows(
    spark, awkward_dir, config, tmp_path
):
    tables = made_up.make_edge_case_tables()
    updates = sorted(
        tables["feature_updates"], key=lambda row: (row["changed_at"], row["update_id"])
    )
    for batch in (updates[len(updates) // 2 :], updates[: len(updates) // 2]):
        source_dir = made_up.write_tables(
            tmp_path / "source", tables | {"feature_updates": batch}
        )
        merged_df = feature_table.merge_feature_updates(spark, source_dir, config)
    assert_same_rows(
        merged_df, run_sql(awkward_dir, feature_table_sql.MERGE_FEATURE_UPDATES)
    )


def test_cleaning_overwrites_table_casts_ids_and_quarantines_null_keys(
    spark, config, tmp_path
):
    for ids in ([1, 1], [1, 2, None, 3]):
        arrow_table = pa.table(
            {
                "id": ids,
                **{name: ["Low"] * len(ids) for name in made_up.STORED_FEATURES},
            }
        )
        pq.write_table(arrow_table, tmp_path / "patient_features.parquet")
        cleaned_df = feature_table.clean_feature_table(spark, str(tmp_path), config)
    assert sorted_tuples(cleaned_df.select("id")) == [("1",), ("2",), ("3",)]
    assert sorted_tuples(
        spark.read.parquet(f"{config.output_dir}/quarantined_features").select("id")
    ) == [(None,)]


@pytest.mark.parametrize("job", [lookups.build_training_set, scoring.score_with_lookup])
def test_lookups_materialize_feature_table_once_and_report_conflicting_keys(
    spark, awkward_dir, config, job
):
    assert "patient_features" not in get_physical_plan(job(spark, awkward_dir, config))
    conflicts_df = (
        feature_table.feature_key_violations(spark, awkward_dir)
        .filter("conflicting")
        .select("id")
    )
    assert_same_rows(
        Workspace(spark, awkward_dir, config).read("conflicting_feature_keys"),
        conflicts_df,
    )


def test_backfill_rerun_is_noop(spark, awkward_dir, config):
    first_df = feature_table.backfill_feature_columns(spark, awkward_dir, config)
    second_df = feature_table.backfill_feature_columns(spark, awkward_dir, config)
    assert sorted(second_df.inputFiles()) == sorted(first_df.inputFiles())


def test_published_changes_match_pending_change_feed(spark, awkward_dir, config):
    feature_table.clean_feature_table(spark, awkward_dir, config)
    expected = feature_table.feature_change_feed(spark, awkward_dir, config).toArrow()
    feature_table.publish_feature_table(spark, awkward_dir, config)
    change_log_df = spark.read.parquet(f"{config.output_dir}/patient_features_changes")
    assert_same_rows(
        change_log_df.filter("write_batch LIKE '00000001.publish.%'").drop(
            "write_batch"
        ),
        expected,
    )
    assert feature_table.feature_change_feed(spark, awkward_dir, config).isEmpty()


def test_build_training_set_saves_feature_spec_and_registers_sql_function(
    spark, awkward_dir, config
):
    lookups.build_training_set(spark, awkward_dir, config)
    workspace = Workspace(spark, awkward_dir, config)
    assert FeatureSpec.from_json(
        workspace.read("feature_spec").first()[0]
    ) == FeatureSpec.configured(workspace)
    scores_df = spark.sql(
        "SELECT lifestyle_score(col1) FROM VALUES ('Low'), ('Medium'), ('High'), ('low'), (NULL)"
    )
    assert [row[0] for row in scores_df.collect()] == [0, 5, 10, 5, 5]


def test_json_responses_include_probability_and_prediction(spark, awkward_dir):
    for row in records(scoring.score_probability_responses(spark, awkward_dir)):
        expected = (
            None
            if row[PREDICTION] is None
            else {PROBABILITY: row[PROBABILITY], PREDICTION: row[PREDICTION]}
        )
        assert json.loads(row["response"] or "null") == expected


def test_smoke_test_scores_100_valid_rows(spark, awkward_dir):
    expected = {
        row[:2]: row[2:]
        for row in sorted_tuples(run_sql(awkward_dir, scoring_sql.TEST_ROW_ANSWERS))
    }
    predictions = {
        row[:2]: row[2:]
        for row in sorted_tuples(scoring.smoke_test_model(spark, awkward_dir).dropna())
    }
    assert (
        len(predictions) == steps.preview_test_rows(spark, awkward_dir).count() == 100
    )
    assert all(
        prediction == pytest.approx(expected[key])
        for key, prediction in predictions.items()
    )


def test_rescoring_load_overwrites_only_its_predictions(
    spark, awkward_dir, config, tmp_path
):
    before = records(scoring.score_raw_records(spark, awkward_dir, config))
    tables = made_up.make_edge_case_tables()
    corrected_record = tables["intake_records"][0] | {
        "record_id": 1,
        "load_id": 9,
        "age": "unknown",
    }
    source_dir = made_up.write_tables(
        tmp_path / "source", tables | {"intake_records": [corrected_record]}
    )
    after = records(scoring.score_raw_records(spark, source_dir, config))
    assert [
        (row["record_id"], row[PREDICTION]) for row in after if row["load_id"] == 9
    ] == [(1, None)]
    assert sorted(map(repr, (row for row in after if row["load_id"] != 9))) == sorted(
        map(repr, (row for row in before if row["load_id"] != 9))
    )


def test_every_request_is_valid_or_quarantined_without_data_loss(
    spark, awkward_dir, config
):
    monitoring.validate_scoring_input(spark, awkward_dir, config)
    workspace = Workspace(spark, awkward_dir, config)
    valid_df = workspace.read("valid_requests")
    requests_df = workspace.read("score_requests")
    assert dict(valid_df.dtypes)["age"] == "bigint"
    union_df = valid_df.unionByName(
        workspace.read("quarantined_requests").drop("problems")
    )
    assert_same_rows(union_df.to(requests_df.schema), requests_df.distinct())


def test_single_version_has_no_prediction_flips_and_unknown_model_raises(
    spark, config, tmp_path
):
    tables = made_up.make_edge_case_tables()
    weights = [row for row in tables["model_weights"] if row["model_version"] == 7]
    source_dir = made_up.write_tables(
        tmp_path / "source", tables | {"model_weights": weights}
    )
    assert monitoring.prediction_flips(spark, source_dir).isEmpty()
    with pytest.raises(NotFoundError, match="no model named basic"):
        ModelRegistry(Workspace(spark, source_dir, config)).load("basic")


def test_design_matrix_is_unchanged_when_vocabulary_exceeds_collect_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(encoding_operators, "MAX_COLLECTED_CATEGORIES", 5)
    assert_same_rows(
        encoding.design_matrix(spark, awkward_dir),
        run_sql(awkward_dir, encoding_sql.DESIGN_MATRIX),
    )


def test_scoring_without_lookup_avoids_shuffle_and_prunes_label_column(
    spark, sample_dir
):
    plan = get_physical_plan(scoring.score_latest_model(spark, sample_dir))
    assert "Exchange" not in plan
    assert "diagnosis" not in plan


def test_lookup_scoring_does_not_shuffle_request_features(spark, sample_dir):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*",
        get_physical_plan(scoring.score_with_lookup(spark, sample_dir)),
    )
    assert shuffle_inputs
    assert not [
        columns for columns in shuffle_inputs if "gender" in columns or "bmi" in columns
    ]


def test_run_cutoff_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert f"LessThanOrEqual({UPDATE_TIMESTAMP}" in get_physical_plan(
        lineage.training_data_as_of(spark, sample_dir)
    )
