"""Jobs that encode the train and test tables as model inputs."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.columns import ID, SPLIT, UPDATE_TIMESTAMP
from riskweave.config import SCREENING, Config
from riskweave.operators.cleaning import usable_rows
from riskweave.operators.encoding import Encoder, vocabulary
from riskweave.operators.sides import union_splits
from riskweave.sources.workspace import Workspace

__all__ = ["category_vocabulary", "design_matrix", "encoded_table"]


def category_vocabulary(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """List each category in the train table with its row count and one-hot vector index."""
    return vocabulary(
        Workspace(spark, source, config).read(config.tables.train),
        config.roles.categoricals,
    )


def encoded_table(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """One-hot encode valid test rows using the training vocabulary, in long format with encoded column names."""
    train, test = read_valid_splits(Workspace(spark, source, config))
    return Encoder.fit(train, config.roles).named_cells(
        test, keep=[ID, UPDATE_TIMESTAMP]
    )


def design_matrix(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Encode valid train and test rows as labelled sparse vectors: one-hot features followed by numeric features."""
    train, test = read_valid_splits(Workspace(spark, source, config))
    encoder = Encoder.fit(train, config.roles)
    return encoder.sparse_rows(
        union_splits(train, test),
        keep=[SPLIT, ID, UPDATE_TIMESTAMP, config.roles.target],
    )


def read_valid_splits(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Read the train and test tables, keeping only rows whose numeric features are all finite."""
    train, test = workspace.read_sets()
    return usable_rows(train, workspace.config.roles), usable_rows(
        test, workspace.config.roles
    )
