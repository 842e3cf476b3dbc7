"""Individual stages of the larger jobs, runnable standalone for data validation and debugging."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.columns import ID, UPDATE_TIMESTAMP
from riskweave.config import SCREENING, Config
from riskweave.models.feature_spec import FeatureFunction, ordinal_encoding_sql
from riskweave.models.fitting import fit_logistic
from riskweave.operators import cleaning, keys, metrics
from riskweave.operators.encoding import FEATURE_VECTOR, Encoder
from riskweave.operators.sides import union_splits
from riskweave.operators.splitting import exact_split
from riskweave.plans.encoding import read_valid_splits
from riskweave.plans.evaluation import score_test_rows
from riskweave.sources.workspace import Workspace

__all__ = [
    "all_loaded_rows",
    "binary_labels",
    "feature_vectors",
    "features_by_type",
    "features_with_label",
    "fit_and_measure",
    "graded_answers",
    "holdout_quality",
    "indicator_slots",
    "lookup_model_input",
    "marked_categoricals",
    "parsed_numerics",
    "preview_test_rows",
    "record_positions",
    "reloaded_ids",
    "role_columns",
    "score_distribution",
    "split_records",
    "stamped_records",
    "table_shapes",
    "text_keys",
    "widened_requests",
]

PREVIEW_ROWS = 100


def parsed_numerics(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Parse the numeric columns of the raw records. Non-numeric values become null."""
    records_df = Workspace(spark, source, config).read(config.tables.records)
    return cleaning.coerce_numerics(
        records_df.select("record_id", *config.roles.numerics), config.roles.numerics
    )


def widened_requests(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Upcast the numeric request columns to 64-bit types to match the train table."""
    requests_df = Workspace(spark, source, config).read(config.tables.requests)
    return cleaning.widen_numerics(requests_df, config.roles.numerics)


def marked_categoricals(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Tag the categorical columns in the raw records' schema without changing their values."""
    records_df = Workspace(spark, source, config).read(config.tables.records)
    categoricals = config.roles.categoricals
    return cleaning.mark_categoricals(
        records_df.select("record_id", *categoricals), categoricals
    )


def binary_labels(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Encode each raw record's label as 1 or 0."""
    records_df = Workspace(spark, source, config).read(config.tables.records)
    return cleaning.binarize_label(
        records_df.select("record_id", config.roles.target), config.roles
    )


def record_positions(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Map each raw record to the id assigned by preprocessing."""
    records_df = Workspace(spark, source, config).read(config.tables.records)
    return cleaning.assign_ids(records_df.select("record_id"), order=["record_id"])


def text_keys(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Map each raw record to the id assigned by streaming ingestion: its ``record_id`` as a string."""
    records_df = Workspace(spark, source, config).read(config.tables.records)
    return cleaning.with_id_from_key(records_df.select("record_id"), "record_id")


def stamped_records(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Clean the raw records and add the same load timestamp to every row."""
    records_df = Workspace(spark, source, config).read(config.tables.records)
    return cleaning.stamp(cleaning.clean(records_df, config.roles, keep=["record_id"]))


def split_records(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Clean the raw records and assign each to train or test using an exact split."""
    records_df = Workspace(spark, source, config).read(config.tables.records)
    cleaned_df = cleaning.clean(records_df, config.roles, keep=["record_id"])
    return exact_split(
        cleaned_df, ["record_id"], config.split.test_share, config.split.seed
    )


def role_columns(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Select the train table's categorical, numeric, label and id columns, in that order."""
    return (
        Workspace(spark, source, config)
        .read(config.tables.train)
        .select(*config.roles.columns, ID)
    )


def features_by_type(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Select the train table's features by data type: numeric columns first, then string columns."""
    train_df = Workspace(spark, source, config).read(config.tables.train)
    roles = cleaning.roles_from_types(train_df, config.roles)
    return train_df.select(*roles.numerics, *roles.categoricals)


def features_with_label(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Return the training input: the features and label of the valid train rows."""
    train_df = Workspace(spark, source, config).read(config.tables.train)
    roles = config.roles
    return cleaning.usable_rows(train_df, roles).select(
        *roles.numerics, *roles.categoricals, roles.target
    )


def lookup_model_input(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Return the test rows as lookup model input, with the stored features and label dropped."""
    return (
        Workspace(spark, source, config)
        .read(config.tables.test)
        .drop(*config.features.stored, config.roles.target)
    )


def preview_test_rows(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Return up to 100 arbitrary test rows."""
    return Workspace(spark, source, config).read(config.tables.test).limit(PREVIEW_ROWS)


def all_loaded_rows(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Union the train and test tables, keeping duplicates and tagging each row with its split."""
    return union_splits(*Workspace(spark, source, config).read_sets())


def table_shapes(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Return the row and column counts of the train and test tables."""
    splits = Workspace(spark, source, config).read_sets()
    shapes = (
        df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")
        for df in splits
    )
    return union_splits(*shapes)


def reloaded_ids(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """List the ids that would violate the feature table's primary key if all loaded rows were inserted."""
    return keys.find_key_violations(
        all_loaded_rows(spark, source, config).select(ID, *config.features.stored), ID
    )


def graded_answers(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Ordinal-encode the train table's Low/Medium/High columns."""
    score = config.score
    encoded_columns = (
        F.expr(ordinal_encoding_sql(name, score.grades, score.default)).alias(name)
        for name in config.features.graded
    )
    return (
        Workspace(spark, source, config)
        .read(config.tables.train)
        .select(ID, UPDATE_TIMESTAMP, *encoded_columns)
    )


def score_distribution(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Register the score function and call it from SQL to count train rows by input value and score."""
    score = config.score
    FeatureFunction.for_score(score).define(spark)
    return spark.sql(
        f"""SELECT {score.source}, {score.function}({score.source}) AS {score.name}, count(*) AS row_count
            FROM {{train}} GROUP BY {score.source}""",
        train=Workspace(spark, source, config).read(config.tables.train),
    )


def indicator_slots(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """One-hot encode each test row's categorical columns as active indices into ``category_vocabulary``."""
    train_df, test_df = Workspace(spark, source, config).read_sets()
    encoder = Encoder.fit(train_df, config.roles.without(*config.roles.numerics))
    return encoder.sparse_rows(test_df, keep=[ID, UPDATE_TIMESTAMP]).drop("slot_values")


def feature_vectors(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Assemble the MLlib feature vector for each valid test row and return it as a dense array."""
    train_df, test_df = read_valid_splits(Workspace(spark, source, config))
    vectors_df = Encoder.fit(train_df, config.roles).vectors(
        test_df, keep=[ID, UPDATE_TIMESTAMP]
    )
    return vectors_df.withColumn(FEATURE_VECTOR, vector_to_array(F.col(FEATURE_VECTOR)))


def holdout_quality(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Compute precision, recall and F1 for the served basic model on the valid test rows."""
    scored_df = score_test_rows(Workspace(spark, source, config), config.models.basic)
    return metrics.binary_metrics(scored_df, config.roles.target)


def fit_and_measure(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Dry-run training: fit on the train table and evaluate on the test table without saving anything."""
    train_df, test_df = read_valid_splits(Workspace(spark, source, config))
    model = fit_logistic(train_df, config.roles, config.fit).model
    return metrics.binary_metrics(model.with_margin(test_df), config.roles.target)
