"""Helpers for reading tables as streams and running checkpointed, resumable streaming queries."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from riskweave.columns import WRITE_BATCH
from riskweave.errors import ConfigError
from riskweave.folders import exists, fingerprint, is_file, literal
from riskweave.functions.literals import create_local_df
from riskweave.scratch import scratch_scope
from riskweave.session import is_local, session_setting
from riskweave.sources.tables import Table
from riskweave.sources.workspace import CATALOG_PREFIX, Workspace

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, str], None]


def read_stream(workspace: Workspace, name: str) -> DataFrame:
    """Read the named table as a stream with an explicit schema, splitting the backlog into several micro-batches.

    Directories are read in place, and later runs pick up new files. A single-file table cannot be streamed directly,
    so it is staged as several files. Whenever the source file changes, its new rows are staged the same way.
    """
    spark = workspace.spark
    location = workspace.address(name)
    df = workspace.read(name)
    if location.startswith(CATALOG_PREFIX):
        return _batched_reader(df).table(location.removeprefix(CATALOG_PREFIX))
    if is_file(spark, location):
        staging_table = _stage_new_rows(df, workspace.table(f"{name}_in_batches"))
        location = staging_table.path
        df = staging_table.read()
    elif exists(spark, Table(spark, location).annex):
        _require_table_not_replaced(
            df, location, workspace.table(f"{name}_stream_start")
        )
    return (
        _batched_reader(df)
        .schema(df.schema)
        .parquet(literal(location))
        .drop(WRITE_BATCH)
    )


def _stage_new_rows(df: DataFrame, staging_table: Table) -> Table:
    """Append the rows missing from the staging table, unless this version of the source file is already staged."""
    batch_name = f"file-{fingerprint(df)}"
    if not staging_table.has_batch(batch_name):
        new_df = df.exceptAll(staging_table.read()) if staging_table.exists() else df
        staging_table.append(
            new_df,
            batch_name,
            maxRecordsPerFile=math.ceil(df.count() / BACKLOG_BATCHES),
        )
    return staging_table


def _require_table_not_replaced(
    df: DataFrame, location: str, marker_table: Table
) -> None:
    """Raise if an output table was overwritten since it was first streamed, as its old rows would be reprocessed."""
    if not marker_table.exists():
        marker_table.replace(
            create_local_df(df.sparkSession, [(min(df.inputFiles()),)], "file string")
        )
    elif marker_table.read().first().file not in df.inputFiles():
        raise ConfigError(
            f"{location} has been replaced since it was first streamed; use a new output folder"
        )


def _batched_reader(df: DataFrame) -> DataStreamReader:
    files_per_trigger = min(
        math.ceil(len(df.inputFiles()) / BACKLOG_BATCHES), MAX_FILES_PER_BATCH
    )
    # By default Spark skips files that are a week older than the newest one it has seen.
    return df.sparkSession.readStream.options(
        maxFilesPerTrigger=max(files_per_trigger, 1), maxFileAge="36500d"
    )


def process_available(
    workspace: Workspace,
    job_name: str,
    stream_df: DataFrame,
    write_batch: BatchWriter,
    output_mode: str = "append",
    defaults: Mapping[str, str] | None = None,
) -> None:
    """Call ``write_batch(batch_df, batch_name)`` for each new micro-batch since the job's last run, then stop.

    A micro-batch replayed after a restart has the same name, so writes keyed on it happen exactly once. ``defaults``
    are Spark settings for this query only, applied where the session has not set them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the whole batch once, so its state is committed even if the writer reads it twice or not at all.
        batch_df.persist().count()
        try:
            with scratch_scope(workspace.spark):
                write_batch(batch_df, f"{job_name}_{batch_id}")
        finally:
            batch_df.unpersist()

    spark = workspace.spark
    defaults = dict(defaults or {})
    if is_local(spark):
        # Each partition commits its own state store per micro-batch, so the default 200 only add overhead locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    # A streaming query copies the session's settings at startup, so they can be restored right after.
    with ExitStack() as stack:
        for name, value in defaults.items():
            stack.enter_context(
                session_setting(spark, name, spark.conf.get(name, value))
            )
        query = writer.start(
            checkpointLocation=f"{workspace.output_dir}/checkpoints/{job_name}"
        )
    query.awaitTermination()


def process_deduplicated(
    workspace: Workspace,
    job_name: str,
    stream_df: DataFrame,
    write_batch: BatchWriter,
    ignoring: Sequence[str] = (),
) -> None:
    """Like ``process_available``, but deduplicate the stream, no matter how late duplicates arrive.

    Columns in ``ignoring`` are excluded from the deduplication key. There is no watermark, so the state (the keys seen
    so far) grows without bound and is kept on disk. ``dropDuplicates`` alone would shuffle all duplicates of a row to
    one task, so each task first deduplicates its own Arrow batches to limit skew.
    """
    keys = stream_df.drop(*ignoring).columns

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            yield batch.take(
                indexed.group_by(keys)
                .aggregate([("_row", "min")])["_row_min"]
                .to_numpy()
            )

    deduplicated_df = stream_df.mapInArrow(
        deduplicate_locally, stream_df.schema
    ).dropDuplicates(keys)
    process_available(
        workspace,
        job_name,
        deduplicated_df,
        write_batch,
        defaults=ROCKSDB_STATE_SETTINGS,
    )
