"""Tests for skewed joins, lookups, key validation and merges, using synthetic data."""

import pytest
from pyspark.sql import functions as F

from riskweave.errors import KeyViolationError, SchemaError
from riskweave.functions.literals import create_local_df
from riskweave.operators import joins, keys
from riskweave.operators.changes import latest_states, merge_states, diff_snapshots
from riskweave.operators.features import prepare_feature_table, look_up
from tests.compare import assert_same_rows, get_physical_plan, sorted_tuples
from tests.made_up import START


def test_salted_join_distributes_hot_and_null_keys_even_for_identical_rows(
    spark, shuffled_joins
):
    df = spark.range(1_500_000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "id + 1 AS value")
    joined_df = joins.salted_join(df, lookup_df, "key")
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("value"))
        .collect()
    )
    assert sum(stats[1] for stats in partition_stats) == 1_500_000
    assert sum(stats[2] for stats in partition_stats) == 500_000 + sum(
        range(2, 1001, 3)
    )
    assert max(stats[1] for stats in partition_stats) < 400_000


@pytest.mark.parametrize("limit", [300, 3_000])
def test_adaptive_join_broadcasts_only_within_size_limit(
    spark, shuffled_joins, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(50).selectExpr("nullif(id % 9, 8) AS key", "id")
    lookup_df = spark.range(6).selectExpr("id AS key", "-id AS value")
    joined_df = joins.adaptive_broadcast_join(df, lookup_df, "key")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (limit == 3_000)
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


def test_prefilter_avoids_shuffle_and_is_skipped_above_broadcast_limit(
    spark, shuffled_joins, monkeypatch
):
    df = spark.range(50)
    keys_df = spark.range(20).selectExpr("id % 4 AS id")
    filtered_df = joins.prefilter_by_keys(df, keys_df, "id")
    assert sorted_tuples(filtered_df) == [(0,), (1,), (2,), (3,)]
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert joins.prefilter_by_keys(df, keys_df, "id") is df


def test_lookup_compares_keys_as_strings_and_reports_failure_reason(spark):
    feature_rows = [
        ("1", "a"),
        ("1", "a"),
        ("2", "a"),
        ("2", None),
        ("03", "b"),
        ("4", None),
    ]
    features = prepare_feature_table(
        create_local_df(spark, feature_rows, "id string, habit string"), "id", ["habit"]
    )
    df = create_local_df(spark, [(1,), (1,), (2,), (3,), (4,), (None,)], "Id long")
    assert sorted_tuples(look_up(df, features, "id")) == [
        (None, None, "no_key"),
        ("1", "a", "found"),
        ("1", "a", "found"),
        ("2", None, "conflict"),
        ("3", None, "absent"),
        ("4", None, "found"),
    ]
    with pytest.raises(SchemaError, match="already has these columns: habit"):
        look_up(df.withColumn("habit", F.lit("own")), features, "id")


def test_null_and_duplicate_keys_are_violations(spark):
    df = create_local_df(
        spark, [(1, "a"), (1, "b"), (2, "a"), (None, "a")], "id long, habit string"
    )
    assert sorted_tuples(keys.find_key_violations(df, "id")) == [
        (None, 1, 1, False),
        (1, 2, 2, True),
    ]
    with pytest.raises(KeyViolationError):
        keys.require_unique_key(df.filter("id IS NULL"), "id")
    keys.require_unique_key(df.filter("id = 2"), "id")


def test_snapshot_diff_is_null_safe(spark):
    old_df = create_local_df(
        spark, [(1, "a"), (2, "b"), (3, None), (5, None)], "id long, habit string"
    )
    new_df = create_local_df(
        spark, [(2, None), (3, None), (4, None)], "id long, habit string"
    )
    assert sorted_tuples(diff_snapshots(old_df, new_df, "id")) == [
        (1, "a", "delete"),
        (2, None, "update_postimage"),
        (2, "b", "update_preimage"),
        (4, None, "insert"),
        (5, None, "delete"),
    ]


def test_merge_preserves_other_columns_and_ignores_stale_updates(spark):
    earlier = START.replace(year=2020)
    later = START.replace(year=2030)
    base_rows = [(key, "old", "extra", START) for key in "abc"]
    base_df = create_local_df(
        spark, base_rows, "id string, habit string, other string, changed_at timestamp"
    )
    changes = [
        (1, "a", "upsert", "new", later),
        (2, "b", "upsert", "new", earlier),
        (3, "c", "delete", None, earlier),
    ]
    schema = "update_id long, id string, change_type string, habit string, changed_at timestamp"
    states_df = latest_states(create_local_df(spark, changes, schema), "id", ["habit"])
    assert sorted_tuples(merge_states(base_df, states_df, "id", ["habit"])) == [
        ("a", "new", "extra", later),
        *base_rows[1:],
    ]
