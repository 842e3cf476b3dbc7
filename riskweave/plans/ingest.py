"""Ingest raw deliveries into the train and test tables.

The ingestion jobs are idempotent for a given ``output_dir``. They resume interrupted runs, skip records that are
already loaded, and assign new records ids that continue the existing sequence. Only ``append_new_loads`` starts from
the source's train and test tables; the others create their own. If ``catalog_schema`` is set, the tables are also
registered in that schema.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.columns import ID, SPLIT, UPDATE_TIMESTAMP, TEST, TRAIN
from riskweave.config import SCREENING, Config, Roles
from riskweave.errors import ReconciliationError
from riskweave.functions.dates import utc_month_start
from riskweave.functions.values import all_finite
from riskweave.operators import cleaning
from riskweave.operators.deliveries import LINE_KEY, REJECTION_REASON, parse_deliveries
from riskweave.operators.imputation import (
    FILLED_COLUMNS,
    fill_missing,
    median_fill_values,
)
from riskweave.operators.joins import adaptive_broadcast_join
from riskweave.operators.keys import require_unique_key
from riskweave.operators.ordered import with_position
from riskweave.operators.schemas import require_columns
from riskweave.operators.sides import union_splits, deduplicate_reloads
from riskweave.operators.splitting import exact_split
from riskweave.scratch import cleans_up, materialize
from riskweave.sources.catalog import export_schema
from riskweave.sources.csv_files import list_files, read_lines
from riskweave.sources.splits import (
    DELIVERY,
    FINGERPRINT,
    LATE,
    SplitTables,
    fingerprint_deliveries,
    delivery_name,
)
from riskweave.sources.tables import unique_name
from riskweave.sources.workspace import Workspace

__all__ = [
    "append_new_loads",
    "holdout_split",
    "impute_missing_numerics",
    "ingest_arrivals_to_catalog",
    "ingest_csv_to_splits",
    "ingest_with_inferred_roles",
    "merge_reloaded_splits",
    "preprocess_records",
]

log = logging.getLogger(__name__)


def preprocess_records(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Clean the raw records using the declared column roles and assign sequential ids in ``record_id`` order."""
    records = Workspace(spark, source, config).read(config.tables.records)
    return cleaning.preprocess(records, config.roles, order=["record_id"])


def holdout_split(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Hold out exactly ``exploration_share`` of the raw records with a seeded, reproducible random split."""
    keys = (
        Workspace(spark, source, config).read(config.tables.records).select("record_id")
    )
    return exact_split(
        keys, ["record_id"], config.split.exploration_share, config.split.seed
    )


@cleans_up
def ingest_csv_to_splits(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Clean, index, split and timestamp CSV records, append them to the train and test tables, and return both.

    Rejected files and lines are written to ``quarantined_lines`` with a reason. Lines added to a previously loaded file
    are also ingested. Each run appends one ``write_batch`` per table, recorded in ``completed_loads``.
    """
    tables = load_csv_deliveries(Workspace(spark, source, config))
    for split, (row_count, column_count) in tables.shapes().items():
        log.info(
            "the %s table has %d rows and %d columns", split, row_count, column_count
        )
    return tables.read()


@cleans_up
def ingest_with_inferred_roles(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Ingest raw records with column roles inferred from the data, and return a column profile of the result.

    Missing-value tokens become null. A feature is then numeric if all its values are numbers, and categorical if not.
    Late-arriving records are appended by the next run.
    """
    workspace = Workspace(spark, source, config)
    records = workspace.read(config.tables.records)
    require_columns(records, config.roles.columns)
    features = [name for name in records.columns if name in config.roles.features]
    normalized_df = cleaning.nullify_missing_tokens(records, features)
    typed_df = cleaning.coerce_numerics(
        normalized_df, cleaning.infer_numeric_columns(normalized_df, features)
    )
    roles = cleaning.roles_from_types(typed_df.select(*features), config.roles)

    tables = SplitTables(workspace)
    pending, new_df = _find_new_records(tables, typed_df, "load_id")
    _append_as_one_load(tables, pending, new_df, roles, config, "load_id", "record_id")
    return _describe_tables(tables.read(), roles)


@cleans_up
def append_new_loads(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Append new loads of raw records to working copies of the train and test tables, and return the appended rows.

    Each load is split and timestamped independently, after which it is considered complete. Records that arrive for a
    completed load are written to ``quarantined_records`` with a reason.
    """
    workspace = Workspace(spark, source, config)
    tables = SplitTables(workspace)
    for name in (config.tables.train, config.tables.test):
        _widen_working_copy(workspace, name)

    pending, new_df = _find_new_records(
        tables, workspace.read(config.tables.records), "load_id"
    )
    late_df = (
        new_df.filter(F.col(LATE))
        .drop(LATE)
        .withColumn(REJECTION_REASON, F.lit("load_already_complete"))
    )
    _quarantine_once(workspace, "quarantined_records", late_df)
    columns = [*config.roles.columns, ID, UPDATE_TIMESTAMP, "load_id"]
    _append_as_separate_loads(
        tables, pending, new_df.filter(~F.col(LATE)), config, "load_id", columns
    )
    return tables.read().filter(F.col("load_id").isNotNull()).select(*columns, SPLIT)


@cleans_up
def ingest_arrivals_to_catalog(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Load the raw records into catalog train and test tables, one run per arrival month, and reconcile each run.

    Each run is split and timestamped independently. Records are assigned to their arrival month, so late-arriving
    records are not dropped. The reconciliation report is also written to the ``ingest_runs`` table.
    """
    workspace = Workspace(spark, source, config)
    records = workspace.read(config.tables.records).withColumn(
        "run_month", utc_month_start(F.col("received_at"))
    )
    tables = SplitTables(workspace)
    pending, new = _find_new_records(tables, records, "run_month")
    _append_as_separate_loads(
        tables,
        pending,
        new,
        config,
        "run_month",
        [*config.roles.columns, ID, UPDATE_TIMESTAMP],
    )

    table_names = tables.register(export_schema(workspace))
    stored = union_splits(
        spark.table(table_names[TRAIN]), spark.table(table_names[TEST])
    )
    runs = workspace.publish(
        "ingest_runs",
        _reconcile_runs(records, stored, tables.ledger.read(), config.roles),
    )
    if bad_run := runs.filter("NOT arrived <=> train_rows + test_rows").first():
        raise ReconciliationError(
            f"the tables do not hold the {bad_run.arrived} records of {bad_run.run_month:%Y-%m}"
        )
    return runs.drop("arrived")


@cleans_up
def impute_missing_numerics(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Write copies of the train and test tables with missing numeric values imputed from the training medians.

    The copies are named ``completed_<table>``. The medians are saved to ``fill_values`` so that ``fill_missing`` can
    apply the same imputation to scoring requests.
    """
    workspace = Workspace(spark, source, config)
    numerics = config.roles.numerics
    fill_values = workspace.publish(
        "fill_values", median_fill_values(workspace.read(config.tables.train), numerics)
    )
    train, test = (
        workspace.publish(
            f"completed_{name}", fill_missing(workspace.read(name), fill_values)
        )
        for name in (config.tables.train, config.tables.test)
    )
    return union_splits(train, test).select(
        SPLIT, ID, UPDATE_TIMESTAMP, config.roles.target, *numerics, FILLED_COLUMNS
    )


def merge_reloaded_splits(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Deduplicate the tables after reruns, keeping one row per patient with the latest values and original split."""
    workspace = Workspace(spark, source, config)
    tables = SplitTables(workspace)
    tables.replace(deduplicate_reloads(*workspace.read_sets()))
    deduplicated_df = tables.read()
    require_unique_key(deduplicated_df, ID)
    return deduplicated_df.select(
        *config.roles.columns, ID, UPDATE_TIMESTAMP, SPLIT, "times_loaded"
    )


def load_csv_deliveries(workspace: Workspace) -> SplitTables:
    """Append CSV lines that have not been ingested yet to the train and test tables as a single load."""
    spark, config = workspace.spark, workspace.config
    tables = SplitTables(workspace)
    if config.csv_dir:
        files = list_files(spark, config.csv_dir).withColumn(
            FINGERPRINT, F.xxhash64("length", "modified")
        )
        # Materialize fingerprints before reading any file, so they never cover lines appended after the read.
        pending = materialize(tables.pending(files, "file_id"))
        lines = read_lines(spark, config.csv_dir, pending)
    else:
        lines = workspace.read(config.tables.lines)
        pending = tables.pending(fingerprint_deliveries(lines, *LINE_KEY), "file_id")
    records, rejected_df = parse_deliveries(
        tables.rows_of(pending, lines, "file_id"), config.roles.columns
    )
    _quarantine_once(workspace, "quarantined_lines", rejected_df)
    new_df = tables.not_yet_loaded(pending, records, *LINE_KEY)
    _append_as_one_load(tables, pending, new_df, config.roles, config, *LINE_KEY)
    return tables


def _find_new_records(
    tables: SplitTables, records: DataFrame, delivery_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the new or changed deliveries, and their records that have not been loaded yet."""
    pending = tables.pending(
        fingerprint_deliveries(records, delivery_col, "record_id"), delivery_col
    )
    candidates_df = tables.rows_of(pending, records, delivery_col)
    return pending, tables.not_yet_loaded(
        pending, candidates_df, delivery_col, "record_id"
    )


def _quarantine_once(workspace: Workspace, name: str, rows: DataFrame) -> None:
    """Append only rows that are not already quarantined, since rejected rows recur on every run until corrected."""
    quarantine = workspace.table(name)
    if not quarantine.exists():
        quarantine.append(rows)
    elif not (new_df := materialize(rows.subtract(quarantine.read()))).isEmpty():
        quarantine.append(new_df)


def _append_as_one_load(
    tables: SplitTables,
    pending: DataFrame,
    records: DataFrame,
    roles: Roles,
    config: Config,
    *key_cols: str,
) -> None:
    """Append the records as a single load. ``key_cols`` are the delivery column and the record key within it."""
    if tables.exists() and records.isEmpty():
        return
    next_id, next_millis = tables.next_id_and_time()
    df = exact_split(
        cleaning.clean(records, roles, key_cols),
        key_cols,
        config.split.test_share,
        config.split.seed,
    )
    df = cleaning.stamp(df, F.timestamp_millis(F.lit(next_millis)))
    tables.append(
        df, pending, *key_cols, next_id, [*roles.columns, ID, UPDATE_TIMESTAMP]
    )


def _append_as_separate_loads(
    tables: SplitTables,
    pending: DataFrame,
    records: DataFrame,
    config: Config,
    delivery_col: str,
    columns: list[str],
) -> None:
    """Append each delivery with its own split and timestamp, in delivery order. All are processed in one batch."""
    loads = materialize(records.select(delivery_col).distinct())
    if tables.exists() and loads.isEmpty():
        return
    next_id, next_millis = tables.next_id_and_time()
    timestamps = with_position(loads, [delivery_col], "_turn")
    timestamps = timestamps.select(
        delivery_col,
        F.timestamp_millis(F.col("_turn") + next_millis).alias(UPDATE_TIMESTAMP),
    )
    df = cleaning.clean(records, config.roles, keep=[delivery_col, "record_id"])
    df = exact_split(
        df,
        ["record_id"],
        config.split.test_share,
        config.split.seed,
        within=delivery_col,
    )
    tables.append(
        adaptive_broadcast_join(df, timestamps, delivery_col),
        pending,
        delivery_col,
        "record_id",
        next_id,
        columns,
    )


def _reconcile_runs(
    records: DataFrame, stored: DataFrame, ledger: DataFrame, roles: Roles
) -> DataFrame:
    """Return monthly counts of all and late-arriving source records, alongside metrics for the stored rows.

    A record is late if its load started in an earlier month.
    """
    first_month = F.min("run_month").over(Window.partitionBy("load_id"))
    by_load = (
        records.groupBy("load_id", "run_month")
        .count()
        .withColumn("late", F.col("run_month") > first_month)
    )
    arrivals = by_load.groupBy("run_month").agg(
        F.sum("count").alias("arrived"),
        F.expr("sum(if(late, count, 0))").alias("late_records"),
    )
    metric_exprs = (
        *(
            F.count_if(F.col(SPLIT) == split).alias(f"{split}_rows")
            for split in (TRAIN, TEST)
        ),
        F.count_if(F.col(roles.target) == 1).alias("positives"),
        F.count_if(all_finite(roles.numerics)).alias("usable_rows"),
        F.min(F.col(ID).try_cast("long")).alias("first_id"),
        F.max(F.col(ID).try_cast("long")).alias("last_id"),
    )
    runs = ledger.filter(F.col(DELIVERY).startswith("run_month=")).select(
        UPDATE_TIMESTAMP, DELIVERY
    )
    by_run = (
        adaptive_broadcast_join(stored, runs, UPDATE_TIMESTAMP)
        .groupBy(DELIVERY)
        .agg(*metric_exprs)
    )
    return (
        arrivals.select("*", delivery_name("run_month"))
        .join(by_run, DELIVERY, "left")
        .drop(DELIVERY)
    )


def _widen_working_copy(workspace: Workspace, name: str) -> None:
    """Ensure the table exists in the output directory, with numerics cast to double and a ``load_id`` column."""
    current_df = workspace.read(name)
    column_exprs = {
        column: F.col(column).cast("double")
        for column in workspace.config.roles.numerics
    }
    if "load_id" not in current_df.columns:
        column_exprs["load_id"] = F.lit(None).cast("long")
    widened_df = current_df.withColumns(column_exprs)
    if widened_df.dtypes != current_df.dtypes or not workspace.table(name).exists():
        workspace.table(name).replace(widened_df, unique_name("copy"))


def _describe_tables(rows: DataFrame, roles: Roles) -> DataFrame:
    column_roles = dict.fromkeys(roles.categoricals, "categorical") | dict.fromkeys(
        roles.numerics, "numeric"
    )
    column_roles |= {roles.target: "target", ID: "id", UPDATE_TIMESTAMP: "stamp"}
    columns = (
        F.expr(
            f"struct('{name}' AS column_name, '{role}' AS column_role, {i} AS ordinal, count(`{name}`) AS present)"
        )
        for i, (name, role) in enumerate(column_roles.items(), start=1)
    )
    counts = (
        F.count_if(F.col(SPLIT) == split).alias(f"{split}_rows")
        for split in (TRAIN, TEST)
    )
    return rows.agg(F.array(*columns).alias("columns"), *counts).select(
        F.inline("columns"), "train_rows", "test_rows"
    )
