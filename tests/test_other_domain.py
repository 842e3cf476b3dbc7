"""Check that jobs use the configured columns, labels and table names on a synthetic loan dataset."""

import random

from riskweave.config import load_config
from riskweave.plans import evaluation, experiments, feature_table, scoring, training
from riskweave.sources.workspace import Workspace
from tests.compare import records

SETTINGS = """
[roles]
categoricals = ["order", "2nd_job", "value"]
numerics = ["count"]
target = "outcome"
positive = "late"
negative = "paid"

[features]
stored = ["2nd_job"]
backfilled = ["order"]
graded = ["value"]
region = "order"

[score]
name = "value_score"
function = "score_value"
source = "value"
grades = { small = 1, "owner's" = 3 }
default = 2

[split]
test_share = 0.25

[tables]
train = "loans_to_learn"
test = "loans_to_check"
"""


def test_pipeline_runs_end_to_end_with_custom_schema(spark, tmp_path):
    rng = random.Random(5)
    lines = ["Order,2nd Job,Value,Count,Outcome"]
    for count in (rng.randrange(10) for _ in range(200)):
        categories = [
            rng.choice(options)
            for options in (["north", "south"], ["y", "n"], ["small", "owner's", ""])
        ]
        lines.append(
            ",".join([*categories, str(count), "late" if count > 4 else "paid"])
        )
    (tmp_path / "loans.csv").write_text("\n".join(lines))
    (tmp_path / "loans.toml").write_text(SETTINGS)
    path_overrides = {
        "csv_dir": str(tmp_path / "loans.csv"),
        "output_dir": str(tmp_path / "output"),
    }
    job_args = (
        spark,
        str(tmp_path),
        load_config(tmp_path / "loans.toml", **path_overrides),
    )

    (report,) = records(training.csv_to_evaluated_model(*job_args))
    assert (report["train_rows"], report["test_rows"], report["f1"]) == (150, 50, 1.0)
    assert Workspace(*job_args).read("loans_to_check").count() == 50

    scores = records(training.train_register_lookup_model(*job_args))
    assert all(row["prediction"] == row["outcome"] for row in scores)
    assert {row["value_score"] for row in scores} == {1, 2, 3}
    assert feature_table.backfill_feature_columns(*job_args).columns == [
        "id",
        "2nd_job",
        "order",
        "value_score",
    ]
    assert {
        row["order"] for row in records(experiments.models_per_country(*job_args))
    } == {"north", "south"}
    assert (
        evaluation.feature_importance(*job_args)
        .orderBy("log_loss_gain")
        .tail(1)[0]
        .feature
        == "count"
    )

    training.train_register_probability_model(*job_args)
    top_reasons_df = scoring.explain_predictions(*job_args).filter("reason_rank = 1")
    assert {row["feature"] for row in records(top_reasons_df)} == {"count"}
