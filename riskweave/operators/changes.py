"""Change data capture (CDC) for keyed tables: snapshot diffs and applying update feeds.

An update feed has ``update_id``, the key, ``change_type``, the full new row and ``changed_at``. Updates are applied in
(``changed_at``, ``update_id``) order, regardless of arrival order; rows with the same ``update_id`` are duplicates.
Base tables must have one row per key; use ``keys.drop_conflicts`` to ensure this.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.columns import CHANGE_TYPE
from riskweave.operators.keys import latest_per_key
from riskweave.operators.ordered import with_next, with_previous
from riskweave.scratch import materialize

UPDATE_ORDER = ("changed_at", "update_id")
IS_DELETED = "is_deleted"


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the change records from ``old_df`` to ``new_df``, each with its ``_change_type``.

    The change type is ``insert``, ``delete``, or ``update_preimage`` followed by ``update_postimage``. Comparison is
    null-safe, and a column missing from one snapshot is treated as null there.
    """
    empty_df = new_df.limit(0).unionByName(old_df.limit(0), allowMissingColumns=True)
    values = F.struct(*empty_df.drop(key).columns)
    before = empty_df.unionByName(old_df, allowMissingColumns=True).select(
        key, values.alias("_before")
    )
    after = empty_df.unionByName(new_df, allowMissingColumns=True).select(
        key, values.alias("_after")
    )

    def build_change(image_col: str, change_type: str) -> Column:
        return F.struct(
            F.col(image_col).alias("image"), F.lit(change_type).alias("kind")
        )

    changes = (
        F.when(F.col("_before").isNull(), F.array(build_change("_after", "insert")))
        .when(F.col("_after").isNull(), F.array(build_change("_before", "delete")))
        .otherwise(
            F.array(
                build_change("_before", "update_preimage"),
                build_change("_after", "update_postimage"),
            )
        )
    )
    return (
        before.join(after, key, "full")
        .filter(~F.col("_before").eqNullSafe(F.col("_after")))
        .select(key, F.inline(changes))
        .select(key, "image.*", F.col("kind").alias(CHANGE_TYPE))
    )


def updates_to_states(
    updates: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Convert updates to row states. A delete sets ``is_deleted`` and nulls the values; anything else is an upsert."""
    is_delete = F.col("change_type").eqNullSafe("delete")
    value_exprs = (F.when(~is_delete, F.col(name)).alias(name) for name in value_cols)
    return updates.select(key, *value_exprs, is_delete.alias(IS_DELETED), *UPDATE_ORDER)


def base_to_states(base: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Convert base rows to the ``updates_to_states`` schema. Null ordering columns sort them before any update."""
    null_order_cols = (
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("update_id"),
    )
    return base.select(
        key, *value_cols, F.lit(False).alias(IS_DELETED), *null_order_cols
    )


def latest_states(updates: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Return the latest state for each updated key."""
    return latest_per_key(
        updates_to_states(updates, key, value_cols), [key], UPDATE_ORDER
    )


def merge_states(
    base: DataFrame, states: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes from ``latest_states`` to ``base``, recording the effective time in ``changed_at``.

    Other columns of ``base`` are unchanged. If ``base`` came from an earlier merge, a state older than its row is
    ignored. Deletes leave no tombstone, so pass the states of earlier merges along with the new ones.
    """
    if "changed_at" not in base.columns:
        base = base.withColumn("changed_at", F.lit(None).cast("timestamp"))
    update = F.col("_update")
    latest = states.select(
        key, F.struct(*value_cols, "changed_at", IS_DELETED).alias("_update")
    )
    applies = update.isNotNull() & (
        F.col("changed_at").isNull() | (update["changed_at"] >= F.col("changed_at"))
    )
    merged = {
        name: F.when(applies, update[name]).otherwise(F.col(name))
        for name in (*value_cols, "changed_at")
    }
    return (
        base.join(latest, key, "full")
        .filter(~(applies & update[IS_DELETED]))
        .withColumns(merged)
        .drop("_update")
    )


def validity_periods(
    updates: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a key, valid from ``valid_from`` to ``valid_to``.

    Only the last update per key and timestamp is used. No-op updates do not open a new period, and a delete closes
    the current one. An open period has a null ``valid_to``.
    """
    state = F.struct(IS_DELETED, *value_cols)
    deduplicated = materialize(
        latest_per_key(
            updates_to_states(updates, key, value_cols),
            [key, "changed_at"],
            ["update_id"],
        )
    )
    state_changes = materialize(
        with_previous(deduplicated, ["changed_at"], "_previous", state, within=[key])
        .filter(~state.eqNullSafe(F.col("_previous")))
        .select(key, *value_cols, IS_DELETED, F.col("changed_at").alias("valid_from"))
    )
    periods = with_next(
        state_changes, ["valid_from"], "valid_to", F.col("valid_from"), within=[key]
    )
    return periods.filter(~F.col(IS_DELETED)).drop(IS_DELETED)


def value_transitions(
    base: DataFrame, updates: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per value change for each key and column. Transitions never span a delete."""
    states = materialize(
        base_to_states(base, key, value_cols).unionByName(
            updates_to_states(updates, key, value_cols).distinct()
        )
    )
    previous = F.col("_previous")
    transitions = (
        F.struct(
            F.lit(name).alias("feature"),
            previous[name].alias("from_value"),
            F.col(name).alias("to_value"),
        )
        for name in value_cols
    )
    return (
        with_previous(
            states,
            UPDATE_ORDER,
            "_previous",
            F.struct(IS_DELETED, *value_cols),
            within=[key],
        )
        .filter(~previous[IS_DELETED] & ~F.col(IS_DELETED))
        .select(key, F.inline(F.array(*transitions)))
        .filter(~F.col("from_value").eqNullSafe(F.col("to_value")))
    )


def lookup_as_of(
    probes: DataFrame,
    base: DataFrame,
    updates: DataFrame,
    key: str,
    value_cols: Sequence[str],
    at: str,
    probe_id: str,
) -> DataFrame:
    """Join each probe row to its key's ``value_cols`` and their ``update_id`` as of the timestamp in column ``at``.

    Probes, identified by ``probe_id``, are unioned with the states into one timeline, and each takes the latest
    preceding state. Unlike a range join, this never pairs a hot key's probes with all of its updates.
    """
    states = base_to_states(base, key, value_cols).unionByName(
        updates_to_states(updates, key, value_cols).distinct()
    )
    state = F.struct("update_id", *value_cols)
    state_events = states.select(
        key, F.col("changed_at").alias(at), "update_id", state.alias("_state")
    )
    timeline = materialize(probes.unionByName(state_events, allowMissingColumns=True))
    # States have a null probe id, so they sort before probes with the same timestamp.
    filled = with_previous(
        timeline, [at, probe_id, "update_id"], "_found", F.col("_state"), within=[key]
    )
    return filled.filter(F.col(probe_id).isNotNull()).select(
        *probes.columns, "_found.*"
    )
