"""Train and test tables that are committed together, and the ledger that tracks their loads."""

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskweave.columns import WRITE_BATCH, ID, SPLIT, UPDATE_TIMESTAMP, TEST, TRAIN
from riskweave.folders import exists, move
from riskweave.operators.cleaning import assign_ids
from riskweave.operators.joined_texts import pack_text_columns, unpack_text_columns
from riskweave.operators.joins import prefilter_by_keys, adaptive_broadcast_join
from riskweave.operators.sides import union_splits
from riskweave.scratch import materialize
from riskweave.session import session_setting
from riskweave.sources.catalog import register_table
from riskweave.sources.tables import read_folder, unique_name
from riskweave.sources.workspace import Workspace

DELIVERY = "delivery"
FINGERPRINT = "fingerprint"
LATE = "_late"
# Ids matching this pattern fit in a 64-bit integer, so new ids can continue their sequence.
NUMERIC_ID_PATTERN = r"\A[0-9]{1,18}\z"


def delivery_name(column: str) -> Column:
    """Build the ledger key for a row's source file or load, for example ``load_id=101``."""
    return F.concat(F.lit(f"{column}="), F.col(column).cast("string")).alias(DELIVERY)


def fingerprint_deliveries(df: DataFrame, delivery_col: str, key: str) -> DataFrame:
    """Return one row per delivery, with a ``fingerprint`` that changes when a record is added."""
    return df.groupBy(delivery_col).agg(F.bit_xor(F.xxhash64(key)).alias(FINGERPRINT))


class SplitTables:
    """Writes the train and test tables so that a failure at any point neither loses nor duplicates rows.

    A load is staged once, partitioned by split, along with its ledger entries. A single rename commits it, and its
    directories are then moved into the tables. Initialization completes any moves left over from an interrupted run.
    The ``completed_loads`` ledger has one row per delivery and batch; ``loaded_records`` is a bitmap of loaded records.
    """

    def __init__(self, workspace: Workspace) -> None:
        table_names = workspace.config.tables
        self.sides = {
            TRAIN: workspace.table(table_names.train),
            TEST: workspace.table(table_names.test),
        }
        self.ledger = workspace.table("completed_loads")
        self._loaded = workspace.table("loaded_records")
        self._spark = workspace.spark
        self._folder = f"{workspace.output_dir}/_loads"
        self._catalog_schema = workspace.config.catalog_schema
        self._finish()

    def exists(self) -> bool:
        """Return whether both tables exist."""
        return all(table.exists() for table in self.sides.values())

    def read(self) -> DataFrame:
        """Return the union of both tables, with a ``split`` column identifying each row's table."""
        return union_splits(self.sides[TRAIN].read(), self.sides[TEST].read())

    def pending(self, deliveries_df: DataFrame, delivery_col: str) -> DataFrame:
        """Return the deliveries that are not in the ledger with their current ``fingerprint``."""
        if not self.ledger.exists():
            return deliveries_df
        named_df = deliveries_df.select("*", delivery_name(delivery_col))
        return materialize(
            named_df.join(self.ledger.read(), [DELIVERY, FINGERPRINT], "anti").drop(
                DELIVERY
            )
        )

    def rows_of(
        self, pending_df: DataFrame, df: DataFrame, delivery_col: str
    ) -> DataFrame:
        """Filter to rows of pending deliveries. They usually have the highest ids, so a lower bound prunes the scan."""
        if not self.ledger.exists():
            return df
        recent_df = df.filter(
            F.col(delivery_col) >= F.lit(pending_df.agg(F.min(delivery_col)).first()[0])
        )
        flagged_df = adaptive_broadcast_join(
            recent_df,
            pending_df.select(delivery_col, F.lit(True).alias("_pending")),
            delivery_col,
        )
        return flagged_df.filter("_pending").drop("_pending")

    def not_yet_loaded(
        self, pending_df: DataFrame, df: DataFrame, delivery_col: str, key: str
    ) -> DataFrame:
        """Return pending rows with a new integer ``key``, flagged ``_late`` if their delivery was loaded before."""
        if not self._loaded.exists():
            return df.withColumn(LATE, F.lit(False))
        names_df = pending_df.select(delivery_col, delivery_name(delivery_col))
        loaded_df = prefilter_by_keys(self._loaded.read(), names_df, DELIVERY).join(
            names_df, DELIVERY
        )
        bitmap_df = materialize(
            loaded_df.groupBy(delivery_col, "word").agg(F.bit_or("bits").alias("_bits"))
        )
        bitmap_df = bitmap_df.withColumnRenamed("word", "_word")
        joined_df = df.withColumn("_word", _word(key)).join(
            bitmap_df, [delivery_col, "_word"], "left"
        )
        new_df = joined_df.filter(
            F.coalesce("_bits", F.lit(0)).bitwiseAND(_bit_mask(key)) == 0
        ).select(*df.columns)
        late_df = bitmap_df.select(delivery_col, F.lit(True).alias(LATE)).distinct()
        return adaptive_broadcast_join(new_df, late_df, delivery_col).fillna(
            False, [LATE]
        )

    def next_id_and_time(self) -> tuple[int, int]:
        """Return the next load's first id (the highest numeric id plus one) and start time in epoch milliseconds.

        The current time is used unless a row has a later timestamp. Timestamps must increase, or new rows would fall
        before earlier cutoffs. The ledger tracks both values, so the tables are scanned only before their first load.
        """
        next_id = next_time = None
        next_time_expr = F.unix_millis(F.max(UPDATE_TIMESTAMP)) + 1
        if self.ledger.exists():
            next_id, next_time = (
                self.ledger.read().agg(F.max("next_id"), next_time_expr).first()
            )
        if next_id is None and self.exists():
            numeric_id = F.when(
                F.col(ID).rlike(NUMERIC_ID_PATTERN), F.col(ID).try_cast("long")
            )
            next_id, next_time = (
                self.read().agg(F.max(numeric_id) + 1, next_time_expr).first()
            )
        return next_id or 0, max(time.time_ns() // 1_000_000, next_time or 0)

    def shapes(self) -> dict[str, tuple[int, int]]:
        """Return each table's row and column counts. Counting reads only the Parquet footers."""
        df = self.read()
        row_counts = dict(df.groupBy(SPLIT).count().collect())
        return {
            split: (row_counts.get(split, 0), len(df.columns) - 1)
            for split in self.sides
        }

    def append(
        self,
        df: DataFrame,
        pending_df: DataFrame,
        delivery_col: str,
        key: str,
        first_id: int,
        columns: Sequence[str],
    ) -> None:
        """Assign ids in delivery and key order and append ``columns``. Rows must already have a split and timestamp."""
        staging_dir = f"{self._folder}/{unique_name('staged')}"
        batch_name = unique_name("load")
        # Pack the string columns: id assignment shuffles and sorts whole rows, but reads only their keys.
        string_fields = [
            field
            for field in df.drop(delivery_col, key).schema
            if field.dataType == StringType()
        ]
        with_ids_df = assign_ids(
            pack_text_columns(df, string_fields), [delivery_col, key], first_id
        )
        with_ids_df = unpack_text_columns(with_ids_df, string_fields).select(
            *columns, SPLIT
        )
        for table in self.sides.values():
            with_ids_df = table.fitted(with_ids_df, keep=[SPLIT])
        self._write_sides(with_ids_df, f"{staging_dir}/appended", batch_name)

        count_cols = [f"{split}_rows" for split in self.sides]
        bitmap_df = df.groupBy(
            delivery_name(delivery_col), UPDATE_TIMESTAMP, _word(key).alias("word")
        ).agg(
            F.bit_or(_bit_mask(key)).alias("bits"),
            *(
                F.count_if(F.col(SPLIT) == split).alias(f"{split}_rows")
                for split in self.sides
            ),
        )
        bitmap_df.write.parquet(f"{staging_dir}/records/{WRITE_BATCH}={batch_name}")
        bitmap_df = read_folder(self._spark, f"{staging_dir}/records", bitmap_df.schema)
        ledger_df = bitmap_df.groupBy(DELIVERY, UPDATE_TIMESTAMP).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        ledger_df = ledger_df.join(
            pending_df.select(delivery_name(delivery_col), FINGERPRINT), DELIVERY
        )
        next_id = first_id + bitmap_df.agg(F.sum(F.bit_count("bits"))).scalar()
        ledger_df.withColumn("next_id", next_id).write.parquet(
            f"{staging_dir}/ledger/{WRITE_BATCH}={batch_name}"
        )
        self._commit(staging_dir)

    def replace(self, df: DataFrame) -> None:
        """Overwrite both tables with ``df``, which must have a ``split`` column."""
        staging_dir = f"{self._folder}/{unique_name('staged')}"
        self._write_sides(df, f"{staging_dir}/replacing", unique_name("rewrite"))
        self._commit(staging_dir)

    def register(self, schema: str) -> dict[str, str]:
        """Register both tables in a catalog schema and return each split's qualified table name."""
        return {
            split: register_table(table, schema) for split, table in self.sides.items()
        }

    def _write_sides(self, df: DataFrame, path: str, batch_name: str) -> None:
        # While it stays below this open-file limit, a task writes its rows without first sorting them by split.
        with session_setting(
            self._spark,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(len(self.sides) + 1),
        ):
            df.withColumn(WRITE_BATCH, F.lit(batch_name)).write.partitionBy(
                SPLIT, WRITE_BATCH
            ).parquet(path)
        for split in self.sides:
            if not exists(self._spark, f"{path}/{SPLIT}={split}"):
                df.drop(SPLIT).limit(0).write.parquet(
                    f"{path}/{SPLIT}={split}/{WRITE_BATCH}={batch_name}"
                )

    def _commit(self, staging_dir: str) -> None:
        move(self._spark, staging_dir, f"{self._folder}/committed")
        self._finish()

    def _finish(self) -> None:
        committed_dir = f"{self._folder}/committed"
        if exists(self._spark, committed_dir):
            publishers = {
                f"appended/{SPLIT}={split}": table.take_partitions
                for split, table in self.sides.items()
            }
            publishers |= {
                f"replacing/{SPLIT}={split}": table.take_whole
                for split, table in self.sides.items()
            }
            publishers |= {
                "records": self._loaded.take_partitions,
                "ledger": self.ledger.take_partitions,
            }
            for subdir, publish in publishers.items():
                if exists(self._spark, f"{committed_dir}/{subdir}"):
                    publish(f"{committed_dir}/{subdir}")
            move(self._spark, committed_dir, f"{self._folder}/{unique_name('staged')}")
        if self._catalog_schema and self.exists():
            self.register(self._catalog_schema)


def _word(key: str) -> Column:
    return F.shiftright(F.col(key).cast("long"), 6)


def _bit_mask(key: str) -> Column:
    return F.expr(f"shiftleft(1L, int({key} & 63))")
