"""Data lineage: the load history of the train and test tables, and the snapshot used by each training run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.columns import ID, UPDATE_TIMESTAMP
from riskweave.config import SCREENING, Config
from riskweave.models.registry import ModelRegistry
from riskweave.operators import sides
from riskweave.sources.workspace import Workspace

__all__ = [
    "run_data_lineage",
    "split_id_overlap",
    "split_shapes",
    "training_data_as_of",
]


def training_data_as_of(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Return the train table snapshot used by the basic model's latest run, or no rows if there is no such run."""
    workspace = Workspace(spark, source, config)
    registry = ModelRegistry(workspace)
    run = registry.newest_run(config.models.basic)
    snapshot_df = (
        registry.training_rows(run)
        if run
        else workspace.read(config.tables.train).filter(F.lit(False))
    )
    run_id = F.lit(run.run_id if run else None).cast("long")
    return snapshot_df.select(
        run_id.alias("run_id"), *config.roles.columns, ID, UPDATE_TIMESTAMP
    )


def run_data_lineage(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Report each run's row counts and train/test id overlap at its data cutoff, and the train rows added since."""
    workspace = Workspace(spark, source, config)
    runs = ModelRegistry(workspace).runs().select("run_id", "model_name", "data_cutoff")
    sizes = sides.sizes_at_cutoffs(
        *workspace.read_sets(), runs.select("data_cutoff"), config.roles.target
    )
    return runs.join(sizes, "data_cutoff").select(
        *runs.columns, *sizes.drop("data_cutoff").columns
    )


def split_shapes(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Report the shape and class balance of the train and test tables after each load."""
    return sides.shapes_by_load(
        *Workspace(spark, source, config).read_sets(), config.roles.target
    )


def split_id_overlap(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Find ids present in both the train and test tables. This data leakage inflates test metrics."""
    return sides.shared_ids(
        *Workspace(spark, source, config).read_sets(), config.roles.features
    )
