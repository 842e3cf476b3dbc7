"""Crash-safe output tables stored as plain Parquet directories.

Rows are staged next to the table and then renamed into place, so ``spark.read.parquet`` never sees a partial write and
a job can overwrite a table it is reading. Each append is a ``write_batch`` partition. Writing an existing batch name is
a no-op, which makes reruns and replayed micro-batches idempotent. Nothing is deleted: superseded data is archived in
the ``_<table>`` directory. Concurrent writers to one table are not supported.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskweave.columns import WRITE_BATCH
from riskweave.errors import NotFoundError, SchemaError
from riskweave.folders import exists, literal, glob_paths, move


def read_folder(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory, dropping the ``write_batch`` column."""
    return (
        (spark.read.schema(schema) if schema else spark.read)
        .parquet(literal(path))
        .drop(WRITE_BATCH)
    )


def unique_name(prefix: str) -> str:
    """Generate a unique batch or directory name."""
    return f"{prefix}-{uuid.uuid4().hex}"


class Table:
    """A Parquet table at ``path``, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.annex = "{}/_{}".format(*path.rsplit("/", 1))
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed, first completing one that was interrupted between renames."""
        self._finish()
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame is valid until the table is next overwritten."""
        if not self.exists():
            raise NotFoundError(f"there is no table at {self.path}")
        rows = read_folder(self.spark, self.path, self._schema)
        self._schema = rows.schema
        return rows

    def batches(self) -> list[str]:
        """Return the table's batch names in sorted order."""
        return [
            folder.rsplit("=", 1)[1]
            for folder in glob_paths(self.spark, self.path, f"{WRITE_BATCH}=*")
        ]

    def has_batch(self, batch_name: str) -> bool:
        """Return whether the table contains the named batch."""
        return self.exists() and exists(
            self.spark, f"{self.path}/{WRITE_BATCH}={batch_name}"
        )

    def read_batches(self, batch_names: Sequence[str]) -> DataFrame:
        """Read the rows written by the named batches, even if they have since been superseded."""
        batch_glob = f"{WRITE_BATCH}={{{','.join(batch_names)}}}"
        batch_dirs = glob_paths(self.spark, self.path, batch_glob)
        batch_dirs = batch_dirs or glob_paths(
            self.spark, self.annex, f"superseded-*/{batch_glob}"
        )
        if len(batch_dirs) != len(batch_names):
            raise NotFoundError(
                f"the table at {self.path} lacks some of the batches {batch_glob}"
            )
        return self.spark.read.parquet(*map(literal, batch_dirs))

    def fitted(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Align rows to the table schema, null-filling missing columns and rejecting extra ones not in ``keep``."""
        if not self.exists():
            return rows
        empty_df = self.read().limit(0)
        unexpected_cols = [
            f"{name} {dtype}"
            for name, dtype in rows.drop(*keep).dtypes
            if (name, dtype) not in empty_df.dtypes
        ]
        if unexpected_cols:
            raise SchemaError(
                f"the table at {self.path} has no columns {', '.join(unexpected_cols)}"
            )
        if exists(self.spark, f"{self.path}/_SUCCESS"):
            raise SchemaError(
                f"the table at {self.path} was written in one piece, so no batch can be added to it"
            )
        return (
            rows
            if rows.drop(*keep).columns == empty_df.columns
            else empty_df.unionByName(rows, True)
        )

    def append(
        self, rows: DataFrame, batch_name: str | None = None, **options: str | int
    ) -> None:
        """Append rows as a batch, creating the table if needed. ``options`` are passed to the Parquet writer."""
        if not (batch_name and self.has_batch(batch_name)):
            self.take_partitions(
                self.stage(
                    self.fitted(rows), batch_name or unique_name("append"), **options
                )
            )

    def replace(self, rows: DataFrame, batch_name: str | None = None) -> None:
        """Overwrite the table with ``rows``. Later appends are possible only if ``batch_name`` is given."""
        if not (batch_name and self.has_batch(batch_name)):
            self.take_whole(self.stage(rows, batch_name))
            self._schema = rows.schema

    def replace_partitions(self, rows: DataFrame, by: str) -> None:
        """Overwrite the partitions of the integer column ``by`` that appear in ``rows``. Do not mix with appends."""
        staging_dir = self.stage(rows, partitionBy=by)
        if self.exists():
            move(self.spark, staging_dir, f"{self.annex}/next_partitions")
            self._finish()
        else:
            if not glob_paths(self.spark, staging_dir, "*=*"):
                rows.drop(by).limit(0).write.parquet(f"{staging_dir}/{by}=0")
            self.take_whole(staging_dir)
        self._schema = rows.schema

    def stage(
        self, rows: DataFrame, batch_name: str | None = None, **options: str | int
    ) -> str:
        """Write rows to a new staging directory next to the table and return its path."""
        staging_dir = f"{self.annex}/{unique_name('staged')}"
        rows.write.save(
            f"{staging_dir}/{WRITE_BATCH}={batch_name}" if batch_name else staging_dir,
            "parquet",
            **options,
        )
        return staging_dir

    def take_whole(self, folder: str) -> None:
        """Replace the table with a fully written staging directory."""
        self._finish()
        move(self.spark, folder, f"{self.annex}/next")
        self._finish()

    def take_partitions(self, folder: str) -> None:
        """Move the partitions of a fully written staging directory into the table."""
        if self.exists():
            self._put_partitions(folder)
        else:
            self.take_whole(folder)

    def _finish(self) -> None:
        if exists(self.spark, pending_table_dir := f"{self.annex}/next"):
            self._put(pending_table_dir, self.path)
            self._schema = None
        if exists(
            self.spark, pending_partitions_dir := f"{self.annex}/next_partitions"
        ):
            self._put_partitions(pending_partitions_dir)
            move(
                self.spark,
                pending_partitions_dir,
                f"{self.annex}/{unique_name('staged')}",
            )

    def _put_partitions(self, folder: str) -> None:
        for partition in glob_paths(self.spark, folder, "*=*"):
            self._put(partition, f"{self.path}/{partition.rsplit('/', 1)[1]}")

    def _put(self, folder: str, target: str) -> None:
        if exists(self.spark, target):
            move(self.spark, target, f"{self.annex}/{unique_name('superseded')}")
        move(self.spark, folder, target)
