"""Monitor scoring requests for data quality issues, drift and training-serving skew."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.columns import ID, MARGIN, UPDATE_TIMESTAMP
from riskweave.config import SCREENING, Config, Roles
from riskweave.functions.dates import utc_week_start
from riskweave.functions.logistic import predicted_class, probability
from riskweave.functions.values import all_finite
from riskweave.models.classifier import compute_partial_margins, input_schema
from riskweave.models.registry import ModelRegistry
from riskweave.operators import drift, sketches
from riskweave.operators.cleaning import (
    PROBLEMS,
    usable_rows,
    widen_numerics,
    with_validation_problems,
)
from riskweave.operators.encoding import Encoder
from riskweave.operators.schemas import require_schema
from riskweave.sources.workspace import Workspace

__all__ = [
    "approx_distinct_profile",
    "approx_hot_lookup_keys",
    "prediction_flips",
    "request_drift",
    "training_serving_skew",
    "unseen_categories",
    "validate_scoring_input",
]

HOT_KEY_SHARE = 0.005


def validate_scoring_input(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Validate requests against the lookup model's input rules, and return one row per request and invalid column.

    Valid requests go to ``valid_requests`` with 64-bit numerics, and invalid ones to ``quarantined_requests`` in full.
    """
    workspace = Workspace(spark, source, config)
    roles = config.supplied_roles
    requests = workspace.read(config.tables.requests)
    require_schema(requests, input_schema([ID, *roles.categoricals], roles.numerics))
    is_valid = all_finite(roles.numerics) & F.col(ID).isNotNull()
    workspace.table("valid_requests").replace(
        widen_numerics(requests.filter(is_valid).distinct(), roles.numerics)
    )
    invalid_df = with_validation_problems(
        requests.filter(~is_valid).distinct(), roles.numerics, required=[ID]
    )
    return workspace.publish("quarantined_requests", invalid_df).select(
        "request_id", F.inline(PROBLEMS)
    )


def unseen_categories(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Find categories in test rows and requests that are absent from the training data, so the models ignore them."""
    workspace = Workspace(spark, source, config)
    tables = config.tables
    encoder = Encoder.fit(workspace.read(tables.train), config.roles)

    def find_unseen(table: str, roles: Roles, row_key: str | None = None) -> DataFrame:
        unseen_df = drift.find_unseen_categories(
            workspace.read(table), replace(encoder, roles=roles), row_key
        )
        return unseen_df.select(F.lit(table).alias("source_table"), "*")

    return find_unseen(tables.test, config.roles).union(
        find_unseen(tables.requests, config.supplied_roles, "request_id")
    )


def request_drift(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Measure the weekly distribution drift of each request feature relative to the train table."""
    workspace = Workspace(spark, source, config)
    roles = config.supplied_roles
    train = workspace.read(config.tables.train)
    week = utc_week_start(F.col("received_at")).alias("week_start")

    def compute_drift(
        distance_fn: Callable[..., DataFrame], columns: Sequence[str]
    ) -> DataFrame:
        requests = (
            workspace.read(config.tables.requests)
            .select("request_id", week, *columns)
            .distinct()
        )
        return distance_fn(requests, train, columns, "week_start").withColumnRenamed(
            "row_count", "requests"
        )

    categorical_drift = compute_drift(drift.category_distances, roles.categoricals)
    return categorical_drift.union(
        compute_drift(drift.number_distances, roles.numerics)
    )


def training_serving_skew(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Find test rows whose offline features differ from the served features, and report the probability for both."""
    workspace = Workspace(spark, source, config)
    classifier = ModelRegistry(workspace).load(config.models.lookup)
    features = classifier.spec.looked_up
    test = usable_rows(workspace.read(config.tables.test), config.roles)
    offline = classifier.finish(
        classifier.begin(test, keep=[ID, UPDATE_TIMESTAMP, *features]),
        "own_margin",
        onto=MARGIN,
    )
    offline = offline.withColumnsRenamed({name: f"own_{name}" for name in features})
    served = classifier.finish(classifier.spec.look_up(offline, traffic=test))
    mismatch_count = sum(
        (~F.col(name).eqNullSafe(F.col(f"own_{name}"))).cast("int") for name in features
    )
    return served.filter(mismatch_count > 0).select(
        ID,
        UPDATE_TIMESTAMP,
        mismatch_count.alias("differing_features"),
        probability(F.col("own_margin")).alias("own_probability"),
        probability(F.col(MARGIN)).alias("served_probability"),
        (predicted_class(F.col("own_margin")) != predicted_class(F.col(MARGIN))).alias(
            "flipped"
        ),
    )


def prediction_flips(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """List the requests whose predicted class differs between the lookup model's two latest versions."""
    workspace = Workspace(spark, source, config)
    model_name = config.models.lookup
    registry = ModelRegistry(workspace)
    new_model = registry.load(model_name, registry.highest_version(model_name))
    previous_version = registry.highest_version(model_name, below=new_model.version)
    # With no previous version, the model is compared with itself and the result is empty.
    old_model = (
        new_model
        if previous_version is None
        else registry.load(model_name, previous_version)
    )
    requests = usable_rows(workspace.read(config.tables.requests), config.roles)
    partial_margins = compute_partial_margins(
        requests, {"old": old_model, "new": new_model}, keep=["request_id", ID]
    )
    scored = new_model.finish(
        old_model.finish(
            new_model.spec.look_up(partial_margins, traffic=requests), "old"
        ),
        "new",
    )
    return scored.filter(
        predicted_class(F.col("old")) != predicted_class(F.col("new"))
    ).select(
        "request_id",
        ID,
        probability(F.col("old")).alias("old_probability"),
        probability(F.col("new")).alias("new_probability"),
        predicted_class(F.col("new")).alias("new_prediction"),
    )


def approx_distinct_profile(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Estimate each request column's cardinality, to spot duplicate keys and features too wide to one-hot encode."""
    return sketches.approximate_distinct_counts(
        Workspace(spark, source, config).read(config.tables.requests)
    )


def approx_hot_lookup_keys(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Find hot keys (ids that account for at least 0.5% of requests) and their approximate counts."""
    return sketches.frequent_values(
        Workspace(spark, source, config).read(config.tables.requests), ID, HOT_KEY_SHARE
    )
