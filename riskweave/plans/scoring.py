"""Batch scoring jobs. Each job loads the served version of its model from the registry by name."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.columns import ID, MARGIN, PREDICTION, PROBABILITY, UPDATE_TIMESTAMP
from riskweave.config import SCREENING, Config, Roles
from riskweave.functions.logistic import probability, ranking_key_sql
from riskweave.models.classifier import Classifier
from riskweave.models.explanations import top_reasons
from riskweave.models.registry import ModelRegistry
from riskweave.operators.changes import latest_states
from riskweave.operators.cleaning import coerce_numerics, usable_rows
from riskweave.operators.joins import prefilter_by_keys
from riskweave.operators.keys import latest_per_key
from riskweave.operators.ordered import top_per_group
from riskweave.operators.sketches import approximate_cut_points
from riskweave.plans.feature_table import (
    resolve_and_report_conflicts,
    read_deduplicated_features,
)
from riskweave.scratch import materialize
from riskweave.sources.workspace import Workspace

__all__ = [
    "approx_risk_deciles",
    "explain_predictions",
    "rescore_changed_patients",
    "score_latest_model",
    "score_probability_responses",
    "score_raw_records",
    "score_with_lookup",
    "smoke_test_model",
    "top_risk_by_country",
]

SMOKE_TEST_ROWS = 100
PATIENTS_PER_COUNTRY = 100
REASONS = 3


def score_latest_model(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Predict a class for each test row with the basic model. Invalid rows get a null prediction."""
    workspace = Workspace(spark, source, config)
    classifier = ModelRegistry(workspace).load(config.models.basic)
    scored = classifier.score(
        workspace.read(config.tables.test), keep=[ID, UPDATE_TIMESTAMP]
    )
    return scored.select(ID, UPDATE_TIMESTAMP, classifier.version_column(), PREDICTION)


def score_probability_responses(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Return each test row's probability and class, as columns and as a JSON ``response``. Invalid rows get nulls."""
    workspace = Workspace(spark, source, config)
    classifier = ModelRegistry(workspace).load(config.models.probability)
    response = F.when(
        F.col(PREDICTION).isNotNull(), F.to_json(F.struct(PROBABILITY, PREDICTION))
    )
    scored = classifier.score(
        workspace.read(config.tables.test), keep=[ID, UPDATE_TIMESTAMP]
    )
    return scored.select(
        ID, UPDATE_TIMESTAMP, PROBABILITY, PREDICTION, response.alias("response")
    )


def smoke_test_model(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Check that the probability model loads and returns predictions by scoring 100 arbitrary valid test rows."""
    workspace = Workspace(spark, source, config)
    sample_df = usable_rows(workspace.read(config.tables.test), config.roles).limit(
        SMOKE_TEST_ROWS
    )
    scored = (
        ModelRegistry(workspace)
        .load(config.models.probability)
        .score(sample_df, keep=[ID, UPDATE_TIMESTAMP])
    )
    return scored.select(ID, UPDATE_TIMESTAMP, PROBABILITY, PREDICTION)


def score_with_lookup(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Score distinct requests with the lookup model, which fetches stored features and computes the lifestyle score.

    A request whose lookup fails is still scored, with null for the stored features.
    """
    workspace = Workspace(spark, source, config)
    classifier = ModelRegistry(workspace).load(config.models.lookup)
    classifier = replace(
        classifier, spec=resolve_and_report_conflicts(workspace, classifier.spec)
    )
    return classifier.score(
        workspace.read(config.tables.requests), keep=["request_id", ID], distinct=True
    )


def score_raw_records(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Apply the training preprocessing to raw records, score them, and write the results to ``predictions``.

    The table is partitioned by ``load_id``, so rescoring a load overwrites only that partition.
    """
    workspace = Workspace(spark, source, config)
    classifier = ModelRegistry(workspace).load(config.models.probability)
    records = coerce_numerics(
        workspace.read(config.tables.records), config.roles.numerics
    )
    scored = classifier.score(records, keep=["record_id", "load_id"])
    predictions = scored.select(
        "record_id", "load_id", classifier.version_column(), PROBABILITY, PREDICTION
    )
    table = workspace.table("predictions")
    table.replace_partitions(predictions, by="load_id")
    return table.read().select(predictions.columns)


def rescore_changed_patients(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Return the old and new probability for each patient whose stored features are changed by pending updates."""
    workspace = Workspace(spark, source, config)
    features = config.features.stored
    classifier = ModelRegistry(workspace).load(config.models.lookup)
    feature_struct = F.struct(*features)
    changed_df = materialize(
        latest_states(workspace.read(config.tables.updates), ID, features)
        .select(ID, feature_struct.alias("_new"))
        .join(read_deduplicated_features(workspace), ID, "left")
        .filter(feature_struct != F.col("_new"))
    )
    requests = prefilter_by_keys(workspace.read(config.tables.requests), changed_df, ID)
    latest_df = _get_latest_valid_requests(requests, classifier, config.roles).join(
        changed_df, ID
    )
    scored = classifier.finish(latest_df, "old_margin", onto=MARGIN)
    rescored = classifier.finish(scored.drop(*features).select("*", "_new.*"))
    return rescored.select(
        ID,
        "request_id",
        probability(F.col("old_margin")).alias("old_probability"),
        probability(F.col(MARGIN)).alias("new_probability"),
    )


def top_risk_by_country(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Return the top 100 patients per country by predicted probability, based on their latest valid request."""
    workspace = Workspace(spark, source, config)
    region = config.features.region
    classifier = ModelRegistry(workspace).load(config.models.lookup)
    latest_df = _get_latest_valid_requests(
        workspace.read(config.tables.requests), classifier, config.roles, region
    )
    # With one request per id there is no join key skew, so skip hot key sampling.
    scored = classifier.finish(
        classifier.spec.look_up(latest_df, traffic=latest_df.limit(0))
    )
    candidates_df = scored.select(
        region,
        ID,
        "request_id",
        MARGIN,
        F.expr(ranking_key_sql(MARGIN)).alias("_place"),
    )
    return top_per_group(
        candidates_df,
        ["_place", "request_id"],
        "risk_rank",
        PATIENTS_PER_COUNTRY,
        [region],
    ).select(
        region,
        "risk_rank",
        ID,
        "request_id",
        probability(F.col(MARGIN)).alias(PROBABILITY),
    )


def explain_predictions(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Return the top three feature contributions, relative to the average, for each positive test prediction."""
    workspace = Workspace(spark, source, config)
    classifier = ModelRegistry(workspace).load(config.models.probability)
    features_df = classifier.spec.compute(workspace.read(config.tables.test))
    return top_reasons(
        features_df, classifier.model, keep=[ID, UPDATE_TIMESTAMP], count=REASONS
    )


def approx_risk_deciles(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Compute approximate decile boundaries of the predicted probability across valid requests."""
    workspace = Workspace(spark, source, config)
    requests = usable_rows(workspace.read(config.tables.requests), config.roles)
    scored = (
        ModelRegistry(workspace)
        .load(config.models.lookup)
        .score(requests, keep=["request_id"], distinct=True)
    )
    return approximate_cut_points(scored, F.col(PROBABILITY), groups=10).toDF(
        "decile", "scored", "cut_point"
    )


def _get_latest_valid_requests(
    requests: DataFrame, classifier: Classifier, roles: Roles, *keep: str
) -> DataFrame:
    """Return the latest valid request per id, applying ``Classifier.begin`` first to reduce the shuffle size."""
    order_cols = ["received_at", "request_id"]
    valid_df = usable_rows(requests, roles).filter(F.col(ID).isNotNull())
    return latest_per_key(
        classifier.begin(valid_df, keep=[ID, *order_cols, *keep]), [ID], order_cols
    )
