"""Jobs that publish, update and audit the feature table.

Every job that writes the table first validates its primary key, and logs changed rows to ``<table>_changes``.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskweave.columns import ID
from riskweave.config import SCREENING, Config
from riskweave.folders import fingerprint
from riskweave.models.feature_spec import FeatureFunction, FeatureSpec
from riskweave.operators import changes, keys
from riskweave.operators.schemas import conform_to_schema
from riskweave.operators.sides import get_latest_values
from riskweave.scratch import cleans_up, materialize
from riskweave.sources.catalog import register_table
from riskweave.sources.keyed_tables import ChangeLoggedTable
from riskweave.sources.workspace import Workspace

__all__ = [
    "backfill_feature_columns",
    "clean_feature_table",
    "feature_change_feed",
    "feature_key_violations",
    "feature_status_history",
    "merge_feature_updates",
    "merged_feature_changes",
    "publish_feature_table",
    "status_transitions",
]


def publish_feature_table(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Create or replace the feature table from each patient's latest row in the train and test tables.

    If ``catalog_schema`` is set, also replace the feature table in that schema.
    """
    return publish_features(Workspace(spark, source, config))


def feature_change_feed(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Return the row changes that republishing the feature table would produce, without applying them."""
    workspace = Workspace(spark, source, config)
    return changes.diff_snapshots(
        read_deduplicated_features(workspace), get_latest_features(workspace), ID
    )


@cleans_up
def clean_feature_table(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Replace the feature table with a deduplicated copy of the source table, and quarantine primary key violations.

    Exact duplicates are kept once. Rows with a null id or conflicting values for an id go to ``quarantined_features``.
    """
    workspace = Workspace(spark, source, config)
    return _copy_source_table(workspace).table.read()


@cleans_up
def merge_feature_updates(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Merge status updates into a working copy of the feature table, upserting and deleting by key.

    Each id's latest update, including deletes, is kept in ``merged_updates``, so merge order does not matter.
    """
    return _merge_updates(Workspace(spark, source, config)).table.read()


@cleans_up
def merged_feature_changes(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Merge status updates and return the resulting change feed for downstream replicas.

    Changes to ``changed_at`` alone are ignored. Rerunning with the same updates returns the same rows.
    """
    return _merge_updates(Workspace(spark, source, config)).last_changes()


@cleans_up
def backfill_feature_columns(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Backfill the configured features and the score into a working copy of the feature table from each id's latest row.

    Only missing columns are added, so existing values are never modified and a rerun is a no-op.
    """
    workspace = Workspace(spark, source, config)
    features = _get_or_create_working_copy(workspace)
    current_df = features.table.read()
    missing_cols = [
        name
        for name in (*config.features.backfilled, config.score.name)
        if name not in current_df.columns
    ]
    if missing_cols:
        required_cols = list(
            dict.fromkeys([*config.features.backfilled, config.score.source])
        )
        latest_df = FeatureFunction.for_score(config.score).apply(
            get_latest_values(*workspace.read_sets(), required_cols)
        )
        features.replace(
            current_df.join(latest_df.select(ID, *missing_cols), ID, "left"), "backfill"
        )
    return features.table.read()


def feature_key_violations(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """List the duplicate or null ids that violate the feature table's primary key."""
    features_df = Workspace(spark, source, config).read(config.tables.features)
    return keys.find_key_violations(features_df.select(ID, *config.features.stored), ID)


def feature_status_history(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Write each patient's status history to ``feature_status_history`` as validity periods (SCD Type 2)."""
    workspace = Workspace(spark, source, config)
    periods = changes.validity_periods(
        workspace.read(config.tables.updates), ID, config.features.stored
    )
    return workspace.publish("feature_status_history", periods)


def status_transitions(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Count occurrences and distinct patients for each value transition of each stored feature."""
    workspace = Workspace(spark, source, config)
    updates = workspace.read(config.tables.updates)
    return (
        changes.value_transitions(
            read_deduplicated_features(workspace), updates, ID, config.features.stored
        )
        .groupBy("feature", "from_value", "to_value")
        .agg(F.count("*").alias("transitions"), F.count_distinct(ID).alias("patients"))
    )


def read_deduplicated_features(workspace: Workspace) -> DataFrame:
    """Read the stored features with one row per id, dropping ids that have conflicting rows."""
    config = workspace.config
    return keys.drop_conflicts(
        workspace.read(config.tables.features).select(ID, *config.features.stored), ID
    )


def get_latest_features(workspace: Workspace) -> DataFrame:
    """Return the stored features from each id's latest loaded row, cast to the feature table's all-string schema."""
    return _conform_to_feature_schema(
        get_latest_values(*workspace.read_sets(), workspace.config.features.stored),
        workspace.config,
    )


def publish_features(workspace: Workspace) -> DataFrame:
    """Overwrite the feature table with ``get_latest_features``, register it in the catalog if configured, and return it."""
    config = workspace.config
    features = _feature_table(workspace)
    features.replace(get_latest_features(workspace), "publish")
    if config.catalog_schema:
        register_table(features.table, config.catalog_schema, replace=True)
    return features.table.read()


def resolve_and_report_conflicts(
    workspace: Workspace, spec: FeatureSpec
) -> FeatureSpec:
    """Resolve the spec's lookup tables once and write their conflicting ids to ``conflicting_feature_keys``."""
    resolved = spec.resolved(workspace.spark)
    conflicts = [
        lookup.load(workspace.spark).filter(keys.CONFLICTING).select(lookup.key)
        for lookup in resolved.lookups
    ]
    if conflicts:
        workspace.table("conflicting_feature_keys").replace(
            reduce(DataFrame.union, conflicts)
        )
    return resolved


def _feature_table(workspace: Workspace) -> ChangeLoggedTable:
    return ChangeLoggedTable(
        workspace, workspace.config.tables.features, ID, unlogged=["changed_at"]
    )


def _conform_to_feature_schema(rows: DataFrame, config: Config) -> DataFrame:
    return conform_to_schema(
        rows,
        StructType(
            [StructField(name, StringType()) for name in (ID, *config.features.stored)]
        ),
    )


def _merge_updates(workspace: Workspace) -> ChangeLoggedTable:
    stored_cols = workspace.config.features.stored
    features = _get_or_create_working_copy(workspace)
    updates = workspace.read(workspace.config.tables.updates)
    state_table = workspace.table("merged_updates")
    merge_id = f"merge-{fingerprint(updates)}"
    if features.last_cause() != merge_id:
        current_df = features.table.read()
        states = changes.updates_to_states(updates, ID, stored_cols)
        # A freshly published table has no ``changed_at`` column, and state from earlier merges no longer applies.
        if "changed_at" in current_df.columns and state_table.exists():
            states = states.unionByName(state_table.read())
        state_table.replace(keys.latest_per_key(states, [ID], changes.UPDATE_ORDER))
        features.replace(
            changes.merge_states(current_df, state_table.read(), ID, stored_cols),
            merge_id,
        )
    return features


def _get_or_create_working_copy(workspace: Workspace) -> ChangeLoggedTable:
    """Return the feature table in the output folder, initializing it from the cleaned source table if absent."""
    features = _feature_table(workspace)
    return features if features.table.exists() else _copy_source_table(workspace)


def _copy_source_table(workspace: Workspace) -> ChangeLoggedTable:
    source_df = _conform_to_feature_schema(
        workspace.read_original(workspace.config.tables.features), workspace.config
    )
    deduplicated_df = materialize(keys.deduplicate_and_flag_conflicts(source_df, ID))
    workspace.table("quarantined_features").replace(
        keys.unusable_rows(source_df, deduplicated_df, ID)
    )
    features = _feature_table(workspace)
    features.replace(
        deduplicated_df.filter(F.col(ID).isNotNull() & ~F.col(keys.CONFLICTING)).drop(
            keys.CONFLICTING
        ),
        "copy",
    )
    return features
