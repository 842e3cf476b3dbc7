"""Exploratory data analysis jobs: sampling, profiling and a baseline model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.columns import SPLIT, UPDATE_TIMESTAMP, TEST, TRAIN
from riskweave.config import SCREENING, Config
from riskweave.models.explanations import lowest_coefficients
from riskweave.models.fitting import fit_logistic
from riskweave.models.logistic import weights_table
from riskweave.operators import cleaning, profiling
from riskweave.operators.associations import pairwise_associations
from riskweave.operators.metrics import class_report
from riskweave.operators.sketches import approximate_quartiles
from riskweave.operators.splitting import exact_split, sample_exact
from riskweave.scratch import materialize, stores_result
from riskweave.sources.workspace import Workspace

__all__ = [
    "approx_numeric_profile",
    "coercion_losses",
    "diagnosis_rate_by_category",
    "explore_and_model",
    "feature_associations",
    "profile_categorical",
    "profile_numeric",
    "sample_records",
]

SAMPLE_SIZE = 10


def sample_records(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Return a random sample of ten raw records for inspection."""
    records = Workspace(spark, source, config).read(config.tables.records)
    return sample_exact(records, "record_id", SAMPLE_SIZE, config.split.seed)


def profile_numeric(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Profile each raw numeric column: count, mean, standard deviation, min, max and exact quartiles."""
    numerics = config.roles.numerics
    records = Workspace(spark, source, config).read(config.tables.records)
    return profiling.numeric_profile(
        cleaning.coerce_numerics(records, numerics), numerics
    )


def profile_categorical(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Profile each raw non-numeric string column: count, distinct count, mode and its frequency."""
    records = Workspace(spark, source, config).read(config.tables.records)
    string_cols = [
        name
        for name, dtype in records.dtypes
        if dtype == "string" and name not in config.roles.numerics
    ]
    return profiling.categorical_profile(records, string_cols)


def coercion_losses(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """List the raw strings that cleaning would silently coerce to a null numeric value or a negative label."""
    records = Workspace(spark, source, config).read(config.tables.records)
    return profiling.find_coercion_losses(records, config.roles, "record_id")


def diagnosis_rate_by_category(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Compare row counts and positive label rates per category between the train and test tables."""
    return profiling.label_rates(
        *Workspace(spark, source, config).read_sets(), config.roles
    )


@stores_result
def feature_associations(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Compute pairwise associations among the features and the label to identify redundant features."""
    roles = config.roles
    train = cleaning.usable_rows(
        Workspace(spark, source, config).read(config.tables.train), roles
    )
    return pairwise_associations(
        train, [*roles.categoricals, roles.target], roles.numerics
    )


def approx_numeric_profile(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Profile the train table's numeric columns per load and overall, using approximate quartiles."""
    train = Workspace(spark, source, config).read(config.tables.train)
    return approximate_quartiles(train, config.roles.numerics, by=UPDATE_TIMESTAMP)


@stores_result
def explore_and_model(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Profile the raw records, fit a baseline classifier on two thirds of them, and evaluate it on the rest.

    The profiles, a sample, the column types and roles, and the lowest coefficients are written to tables
    prefixed with ``exploration_``.
    """
    workspace = Workspace(spark, source, config)
    roles = config.roles
    cleaned_df = cleaning.clean(
        workspace.read(config.tables.records), roles, keep=["record_id"]
    )
    valid_df = materialize(cleaning.usable_rows(cleaned_df, roles))
    split_df = exact_split(
        valid_df, ["record_id"], config.split.exploration_share, config.split.seed
    )
    model = fit_logistic(
        split_df.filter(F.col(SPLIT) == TRAIN), roles, config.fit
    ).model

    reports = {
        "numeric_profile": profile_numeric(spark, source, config),
        "categorical_profile": profile_categorical(spark, source, config),
        "sample": sample_records(spark, source, config),
        "columns": profiling.column_roles(cleaned_df, roles),
        "coefficients": lowest_coefficients(
            weights_table(spark, model.weights()), roles
        ),
    }
    for name, report in reports.items():
        workspace.table(f"exploration_{name}").replace(report)
    return class_report(
        model.with_margin(split_df.filter(F.col(SPLIT) == TEST)), roles.target
    )
