"""Jobs that evaluate saved models on the valid rows of the test table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.columns import ID
from riskweave.config import SCREENING, Config
from riskweave.functions.literals import create_local_df
from riskweave.functions.values import all_finite
from riskweave.models.explanations import feature_influence, lowest_coefficients
from riskweave.models.feature_spec import FeatureFunction
from riskweave.models.logistic import (
    MODEL_INDEX,
    LogisticModel,
    margins_by_model,
    weights_table,
)
from riskweave.models.registry import ModelRegistry
from riskweave.operators import metrics
from riskweave.operators.categories import category_counts, join_on_feature_category
from riskweave.operators.cleaning import usable_rows
from riskweave.scratch import materialize, stores_result
from riskweave.sources.workspace import Workspace

__all__ = [
    "classification_report",
    "compare_model_versions",
    "feature_importance",
    "metric_intervals",
    "metrics_by_segment",
    "probability_calibration",
    "rank_coefficients",
    "ranking_quality",
    "threshold_sweep",
]


def classification_report(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Report the basic model's per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    scored = score_test_rows(Workspace(spark, source, config), config.models.basic)
    return metrics.class_report(scored, config.roles.target)


def metric_intervals(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Bootstrap 95% confidence intervals for the basic model's precision, recall and F1 to quantify sampling noise."""
    scored = score_test_rows(Workspace(spark, source, config), config.models.basic, ID)
    return metrics.bootstrap_metric_intervals(
        scored, config.roles.target, ID, config.split.seed
    )


def metrics_by_segment(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Compute the basic model's metrics for each categorical feature value to find underperforming segments."""
    categoricals = config.roles.categoricals
    scored = score_test_rows(
        Workspace(spark, source, config), config.models.basic, *categoricals
    )
    return metrics.segment_metrics(scored, config.roles.target, categoricals)


def threshold_sweep(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Compute precision, recall and F1 at thresholds in 1% steps to help select a decision threshold."""
    scored = score_test_rows(
        Workspace(spark, source, config), config.models.probability
    )
    return metrics.threshold_metrics(scored, config.roles.target)


def ranking_quality(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Compute the probability model's threshold-independent metrics: exact ROC AUC, average precision and log loss."""
    scored = score_test_rows(
        Workspace(spark, source, config), config.models.probability
    )
    return metrics.ranking_metrics(scored, config.roles.target)


def probability_calibration(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Compare the served model's predicted probabilities with observed diagnosis rates across ten bins."""
    scored = score_test_rows(
        Workspace(spark, source, config), config.models.probability
    )
    return metrics.calibration(scored, config.roles.target)


@stores_result
def compare_model_versions(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Evaluate all saved model versions without feature lookups, scoring a batch of models per test table scan."""
    workspace = Workspace(spark, source, config)
    test = FeatureFunction.for_score(config.score).apply(
        usable_rows(workspace.read(config.tables.test), config.roles)
    )

    def evaluate_batch(models: Mapping[tuple[str, int], LogisticModel]) -> DataFrame:
        counts = metrics.confusion_matrix(
            margins_by_model(test, list(models.values())),
            config.roles.target,
            by=[MODEL_INDEX],
        )
        version_rows = [(index, *key) for index, key in enumerate(models)]
        versions = create_local_df(
            spark,
            version_rows,
            f"{MODEL_INDEX} int, model_name string, model_version long",
        )
        return materialize(
            versions.join(counts, MODEL_INDEX, "left").drop(MODEL_INDEX).fillna(0)
        )

    return metrics.with_metrics(
        reduce(
            DataFrame.union,
            map(evaluate_batch, ModelRegistry(workspace).all_versions()),
        )
    )


def rank_coefficients(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """List the basic model's 80 lowest coefficients with the number of training rows each applies to."""
    workspace = Workspace(spark, source, config)
    roles = config.roles
    model_name = config.models.basic
    registry = ModelRegistry(workspace)
    weights = registry.weights(model_name, registry.served_version(model_name))
    # A numeric coefficient applies wherever the feature is finite, so count those rows under the category "true".
    category_key = F.when(F.col("feature").isin(*roles.numerics), "true").otherwise(
        F.col("category")
    )
    finite_flags = {numeric: all_finite([numeric]) for numeric in roles.numerics}
    counts = category_counts(
        workspace.read(config.tables.train).withColumns(finite_flags), roles.features
    )
    coefficients = lowest_coefficients(weights_table(spark, weights), roles).withColumn(
        "category", category_key
    )
    return join_on_feature_category(coefficients, counts, "left").select(
        "ordinal",
        "column_name",
        "coefficient",
        F.coalesce("row_count", F.lit(0)).alias("train_rows"),
    )


def feature_importance(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Report each feature's contribution to the basic model's margins and its reduction in test log loss."""
    workspace = Workspace(spark, source, config)
    classifier = ModelRegistry(workspace).load(config.models.basic)
    test_features = classifier.spec.compute(workspace.read(config.tables.test))
    return feature_influence(test_features, classifier.model, config.roles.target)


def score_test_rows(workspace: Workspace, model_name: str, *keep: str) -> DataFrame:
    """Return the label, the ``keep`` columns and the named model's margin for each valid test row."""
    config = workspace.config
    test = usable_rows(workspace.read(config.tables.test), config.roles)
    return (
        ModelRegistry(workspace)
        .load(model_name)
        .with_margin(test, keep=[config.roles.target, *keep])
    )
