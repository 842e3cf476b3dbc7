"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskweave.errors import ConfigError
from riskweave.folders import get_hadoop_path, literal
from riskweave.session import is_local, session_setting

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="riskweave-")).as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/riskweave/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so that it is computed only once.

    This truncates lineage like a checkpoint while still allowing column pruning and row group skipping. Spark cleans
    up the upstream shuffle files as soon as the table is written.
    """
    return _stored(df, _scoped_tables.get([]), *partition_by)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that ``materialize`` created in this scope. Consume results before exiting."""
    scratch_paths: list[str] = []
    token = _scoped_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = get_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def cleans_up[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to delete its scratch tables on exit.

    The job's first argument must be a SparkSession, and its result must not depend on a scratch table.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def stores_result[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate scratch tables.

    The function's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        first_arg = signature(compute).bind(*args, **kwargs).args[0]
        outer_scope_paths = _scoped_tables.get([])
        with scratch_scope(
            first_arg.sparkSession if isinstance(first_arg, DataFrame) else first_arg
        ):
            return _stored(compute(*args, **kwargs), outer_scope_paths)

    return wrapper


def _stored(df: DataFrame, scratch_paths: list[str], *partition_by: str) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    with session_setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    scratch_paths.append(path)
    return spark.read.schema(df.schema).parquet(literal(path))
