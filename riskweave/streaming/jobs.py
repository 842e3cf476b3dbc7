"""Streaming jobs. Each processes all available input, stops, and returns its output table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint. Results do not depend on micro-batch
boundaries or ordering.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.columns import ID, MARGIN, SPLIT, UPDATE_TIMESTAMP
from riskweave.config import SCREENING, Config
from riskweave.functions.dates import utc_date
from riskweave.functions.logistic import prediction_columns
from riskweave.functions.values import all_finite
from riskweave.models.feature_spec import FeatureSpec
from riskweave.models.registry import ModelRegistry
from riskweave.operators import changes, cleaning
from riskweave.operators.features import FOUND, LOOKUP_STATUS
from riskweave.operators.metrics import CONFUSION_COUNTS, confusion_matrix, with_metrics
from riskweave.operators.ordered import running_totals
from riskweave.operators.splitting import stable_split
from riskweave.plans.feature_table import read_deduplicated_features
from riskweave.scratch import cleans_up
from riskweave.sources.keyed_tables import BucketedTable
from riskweave.sources.splits import SplitTables
from riskweave.sources.workspace import Workspace
from riskweave.streaming.lookups import BatchLookup
from riskweave.streaming.runner import (
    process_available,
    process_deduplicated,
    read_stream,
)

__all__ = [
    "stream_feature_sync",
    "stream_holdout_metrics",
    "stream_ingest_records",
    "stream_request_monitor",
    "stream_score_requests",
]

LATE_AFTER = "INTERVAL 1 HOUR"


def stream_ingest_records(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Clean incoming raw records and append them to the train and test tables using a deterministic split.

    Ids are derived from ``record_id``, so do not mix this job with the batch loaders, which assign ids by position.
    """
    workspace = Workspace(spark, source, config)
    tables = SplitTables(workspace)
    records_df = cleaning.clean(
        read_stream(workspace, config.tables.records), config.roles, keep=["record_id"]
    )
    records_df = stable_split(
        records_df, ["record_id"], config.split.test_share, config.split.seed
    )
    records_df = cleaning.stamp(
        cleaning.with_id_from_key(records_df, "record_id").drop("record_id")
    )

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        for split, table in tables.sides.items():
            table.append(batch_df.filter(F.col(SPLIT) == split).drop(SPLIT), batch_name)

    process_available(workspace, "ingest_records", records_df, append_batch)
    if config.catalog_schema:
        tables.register(config.catalog_schema)
    return tables.read()


@cleans_up
def stream_score_requests(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Score incoming requests with the lookup model and append one prediction per request to ``answers``."""
    workspace = Workspace(spark, source, config)
    answers_table = workspace.table("answers")
    classifier = ModelRegistry(workspace).load(config.models.lookup)
    lookups = [BatchLookup(workspace, lookup) for lookup in classifier.spec.lookups]
    partial_scores_df = classifier.begin(
        read_stream(workspace, config.tables.requests), keep=["request_id", ID]
    )

    def score_batch(batch_df: DataFrame, batch_name: str) -> None:
        for lookup in lookups:
            batch_df = lookup.apply(batch_df)
        answers_table.append(
            classifier.finish(batch_df).select(
                "request_id", ID, classifier.version_column(), *prediction_columns()
            ),
            batch_name,
        )

    process_deduplicated(
        workspace, "score_requests", partial_scores_df, score_batch, ignoring=[MARGIN]
    )
    return answers_table.read()


def stream_feature_sync(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Upsert status changes into ``synced_features``, handling late and duplicate events.

    The table is partitioned by a hash of the id, and each micro-batch rewrites only the buckets it touches. Deleted ids
    are kept as tombstones, so a late upsert cannot restore them.
    """
    workspace = Workspace(spark, source, config)
    feature_cols = config.features.stored
    replica = BucketedTable(workspace.table("synced_features"), ID)
    if not replica.table.exists():
        initial_states_df = changes.base_to_states(
            read_deduplicated_features(workspace), ID, feature_cols
        )
        replica.create(
            initial_states_df,
            expected_rows=workspace.read(config.tables.features).count(),
        )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        replica.upsert(
            changes.latest_states(batch_df, ID, feature_cols), changes.UPDATE_ORDER
        )

    process_available(
        workspace,
        "feature_sync",
        read_stream(workspace, config.tables.updates),
        upsert_batch,
    )
    return replica.table.read().select(
        ID,
        *feature_cols,
        changes.IS_DELETED,
        F.col("update_id").alias("last_update_id"),
    )


def stream_request_monitor(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Count requests, patients, failed lookups, invalid inputs and late arrivals per day in ``daily_requests``.

    Each row is exploded into a request event and a patient-day event. Deduplicating these events makes every metric
    additive, including the distinct patient count, so late rows simply update the totals for their day.
    """
    workspace = Workspace(spark, source, config)
    daily_table = workspace.table("daily_requests")
    lookup = BatchLookup(workspace, *FeatureSpec.configured(workspace).lookups)
    events_df = read_stream(workspace, config.tables.requests).select(
        utc_date(F.coalesce("requested_at", "received_at")).alias("request_day"),
        ID,
        F.explode(F.array("request_id", F.lit(None))).alias("request_id"),
        (~all_finite(config.roles.numerics)).alias("unusable"),
        (F.col("received_at") > F.col("requested_at") + F.expr(LATE_AFTER)).alias(
            "late"
        ),
    )

    def update_daily_counts(batch_df: DataFrame, batch_name: str) -> None:
        is_request = F.col("request_id").isNotNull()
        conditions = {
            "requests": is_request,
            "patients": ~is_request & F.col(ID).isNotNull(),
            "failed_lookups": is_request & (F.col(LOOKUP_STATUS) != FOUND),
            "unusable": is_request & F.col("unusable"),
            "late": is_request & F.col("late"),
        }
        by_day = lookup.apply(batch_df).groupBy("request_day")
        counts_df = by_day.agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        if daily_table.exists():
            union_df = counts_df.unionByName(daily_table.read())
            counts_df = union_df.groupBy("request_day").agg(
                *(F.sum(name).alias(name) for name in conditions)
            )
        daily_table.replace(counts_df, batch_name)

    process_deduplicated(
        workspace,
        "request_monitor",
        events_df,
        update_daily_counts,
        ignoring=["unusable", "late"],
    )
    return daily_table.read()


@cleans_up
def stream_holdout_metrics(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Track the basic model's cumulative precision, recall and F1 per test table load in ``holdout_metrics_v<n>``.

    Each model version has its own table and checkpoint, so a newly served version is evaluated from the first load.
    """
    workspace = Workspace(spark, source, config)
    target = config.roles.target
    test_df = cleaning.usable_rows(
        read_stream(workspace, config.tables.test), config.roles
    )
    classifier = ModelRegistry(workspace).load(config.models.basic)
    table_name = f"holdout_metrics_v{classifier.version}"
    metrics_table = workspace.table(table_name)
    counts_df = confusion_matrix(
        classifier.with_margin(test_df, keep=[UPDATE_TIMESTAMP, target]),
        target,
        by=[UPDATE_TIMESTAMP],
    )

    def refresh_metrics(batch_df: DataFrame, batch_name: str) -> None:
        totals_df = running_totals(
            batch_df,
            [UPDATE_TIMESTAMP],
            {f"all_{name}": F.col(name) for name in CONFUSION_COUNTS},
        )
        cumulative_df = totals_df.select(
            UPDATE_TIMESTAMP,
            *(F.col(f"all_{name}").alias(name) for name in CONFUSION_COUNTS),
        )
        metrics_table.replace(with_metrics(cumulative_df), batch_name)

    process_available(workspace, table_name, counts_df, refresh_metrics, "complete")
    return metrics_table.read()
