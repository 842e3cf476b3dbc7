"""Enrich rows with feature table lookups and the on-demand lifestyle score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.columns import ID, UPDATE_TIMESTAMP
from riskweave.config import SCREENING, Config
from riskweave.functions.literals import create_local_df
from riskweave.models.feature_spec import FeatureFunction, FeatureSpec
from riskweave.operators.changes import lookup_as_of
from riskweave.operators.features import prepare_feature_table, look_up
from riskweave.plans.feature_table import (
    resolve_and_report_conflicts,
    read_deduplicated_features,
)
from riskweave.sources.workspace import Workspace

__all__ = [
    "build_training_set",
    "feature_lookup",
    "lifestyle_score_function",
    "point_in_time_lookup",
]


def feature_lookup(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Left join the stored features to each request, with a status that explains any failed lookup."""
    workspace = Workspace(spark, source, config)
    features = prepare_feature_table(
        workspace.read(config.tables.features), ID, config.features.stored
    )
    return look_up(
        workspace.read(config.tables.requests).select("request_id", ID), features, ID
    )


def build_training_set(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Build the training set from the train table, stored features and lifestyle score, without the load timestamp.

    The lookup and function definitions are saved to the ``feature_spec`` table for ``FeatureSpec.from_json``.
    """
    workspace = Workspace(spark, source, config)
    spec = FeatureSpec.configured(workspace)
    workspace.table("feature_spec").replace(
        create_local_df(spark, [(spec.to_json(),)], "feature_spec string")
    )
    train = workspace.read(config.tables.train)
    df = resolve_and_report_conflicts(workspace, spec).training_set(
        train, config.roles.target, exclude=[UPDATE_TIMESTAMP]
    )
    return df.select(ID, *config.roles.features, config.score.name, config.roles.target)


def lifestyle_score_function(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Register the lifestyle score as a named SQL function and apply it to the raw records.

    If ``catalog_schema`` is set, the function is also published to that schema for use in other sessions.
    """
    function = FeatureFunction.for_score(config.score)
    if config.catalog_schema:
        function.publish(spark, config.catalog_schema)
    records = Workspace(spark, source, config).read(config.tables.records)
    return function.apply(records.select("record_id", config.score.source))


def point_in_time_lookup(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Join each request to its stored features as of the request time, preventing leakage from later updates."""
    workspace = Workspace(spark, source, config)
    as_of = F.coalesce("requested_at", "received_at").alias("as_of")
    requests = (
        workspace.read(config.tables.requests)
        .select("request_id", ID, as_of)
        .distinct()
    )
    updates = workspace.read(config.tables.updates)
    return lookup_as_of(
        requests,
        read_deduplicated_features(workspace),
        updates,
        ID,
        config.features.stored,
        at="as_of",
        probe_id="request_id",
    )
