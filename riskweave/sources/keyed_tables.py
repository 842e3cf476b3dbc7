"""Output tables with a unique key: one with a change log, and one that is hash-bucketed for lookups and upserts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.columns import CHANGE_TYPE
from riskweave.folders import exists
from riskweave.operators.changes import diff_snapshots
from riskweave.operators.keys import latest_per_key, require_unique_key
from riskweave.sources.tables import Table, read_folder
from riskweave.sources.workspace import Workspace

BUCKET_ROWS = 2_000_000
MIN_BUCKETS = 4


class ChangeLoggedTable:
    """A table that validates each overwrite and logs its row-level changes to ``<name>_changes`` before applying it.

    The log has one batch per overwrite. The batch name holds a sequence number, the cause of the overwrite and the
    staging directory of the new rows, so a logged overwrite is always completed, even after a failure.
    Each batch has the schema the table had at the time, so use ``mergeSchema`` to read the whole log.
    """

    def __init__(
        self, workspace: Workspace, name: str, key: str, unlogged: Sequence[str] = ()
    ) -> None:
        self.table = workspace.table(name)
        self.log = workspace.table(f"{name}_changes")
        self._key, self._unlogged = key, unlogged
        self._finish()

    def replace(self, df: DataFrame, cause: str) -> None:
        """Validate the unique key and overwrite the table. ``unlogged`` columns are excluded from the change log."""
        staging_dir = self.table.stage(df)
        snapshot_df = read_folder(self.table.spark, staging_dir, df.schema).drop(
            *self._unlogged
        )
        require_unique_key(snapshot_df, self._key)
        if self.table.exists():
            changes_df = diff_snapshots(
                self.table.read().drop(*self._unlogged), snapshot_df, self._key
            )
        else:
            changes_df = snapshot_df.withColumn(CHANGE_TYPE, F.lit("insert"))
        batch_name = (
            f"{len(self.log.batches()):08d}.{cause}.{staging_dir.rsplit('/', 1)[1]}"
        )
        self.log.take_partitions(self.log.stage(changes_df, batch_name))
        self._finish()

    def last_cause(self) -> str | None:
        """Return the cause of the latest overwrite, or None if the log is empty."""
        return next(
            (batch_name.split(".")[1] for batch_name in self.log.batches()[-1:]), None
        )

    def last_changes(self) -> DataFrame:
        """Return the row-level changes of the latest overwrite, with their ``_change_type``."""
        return self.log.read_batches(self.log.batches()[-1:])

    def _finish(self) -> None:
        if self.log.exists():
            staging_dir = f"{self.table.annex}/{self.log.batches()[-1].split('.')[2]}"
            if exists(self.table.spark, staging_dir):
                self.table.take_whole(staging_dir)


class BucketedTable:
    """A table partitioned by a hash of its key, so lookups and upserts touch only the buckets of their keys.

    The bucket count is derived from the size of the initial write and stored in the partition column's name.
    """

    def __init__(self, table: Table, key: str) -> None:
        self.table, self._key = table, key

    def create(self, df: DataFrame, expected_rows: int) -> None:
        """Create the table with a bucket count based on ``expected_rows``."""
        bucket_col = (
            f"bucket_of_{max(MIN_BUCKETS, math.ceil(expected_rows / BUCKET_ROWS))}"
        )
        self.table.replace_partitions(
            df.withColumn(bucket_col, self._bucket(bucket_col)).repartition(bucket_col),
            bucket_col,
        )

    def rows_near(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the keys in ``keys_df`` hash to."""
        df = self.table.read()
        bucket_col = df.columns[-1]
        bucket_ids = keys_df.agg(F.collect_set(self._bucket(bucket_col))).first()[0]
        return df.filter(F.col(bucket_col).isin(bucket_ids)).drop(bucket_col)

    def upsert(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Merge ``df`` into the table, keeping the latest row per key by ``order_by``. Idempotent."""
        bucket_col = self.table.read().columns[-1]
        union_df = (
            self.rows_near(df)
            .unionByName(df)
            .withColumn(bucket_col, self._bucket(bucket_col))
            .repartition(bucket_col)
        )
        self.table.replace_partitions(
            latest_per_key(union_df, [bucket_col, self._key], order_by), bucket_col
        )

    def _bucket(self, bucket_col: str) -> Column:
        num_buckets = int(bucket_col.rsplit("_", 1)[1])
        return F.pmod(
            F.xxhash64(F.col(self._key).cast("string")), F.lit(num_buckets)
        ).cast("int")
