"""Check that splits and samples are correctly sized, pseudorandom, and independent of the physical data layout."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskweave.operators.splitting import (
    exact_split,
    fold_number,
    sample_exact,
    stable_split,
    uniform_hash,
)
from riskweave.plans.exploration import sample_records
from riskweave.plans.ingest import holdout_split
from tests.brute_force import read_rows
from tests.compare import get_physical_plan, records, sorted_tuples


def held_out(split_df):
    return {
        row[0] for row in sorted_tuples(split_df.filter("split = 'test'").select("id"))
    }


@pytest.mark.parametrize(
    ("size", "share", "expected"),
    [(0, 0.2, 0), (1, 0.2, 1), (11, 0.2, 3), (100, 0.07, 7), (50_001, 0.33, 16_501)],
)
def test_exact_split_holds_out_rows_with_lowest_hashes(spark, size, share, expected):
    df = spark.range(size)
    lowest_hash_ids = {
        row.id for row in df.orderBy(uniform_hash(["id"], 42)).take(expected)
    }
    assert (
        held_out(exact_split(df.repartition(5), ["id"], share, 42)) == lowest_hash_ids
    )


def test_exact_split_does_not_recompute_cutoff_per_action(spark):
    assert "Exchange" not in get_physical_plan(
        exact_split(spark.range(1_000), ["id"], 0.2, 42)
    )


def test_exact_split_applies_test_fraction_per_group(spark, as_if_large):
    df = spark.range(30_000).withColumn(
        "load", F.expr("CASE WHEN id < 9 THEN id WHEN id < 25 THEN 9 ELSE 10 END")
    )
    split_df = exact_split(df, ["id"], 0.2, 42, within="load")
    counts_df = split_df.groupBy("load").agg(
        F.count("*"), F.expr("count_if(split = 'test')")
    )
    assert sorted_tuples(counts_df) == [
        *((load, 1, 1) for load in range(9)),
        (9, 16, 4),
        (10, 29_975, 5_995),
    ]


def test_split_is_independent_of_row_position_and_varies_with_seed(spark):
    test_ids, other_seed_ids = (
        held_out(exact_split(spark.range(20_000), ["id"], 0.33, seed))
        for seed in (42, 43)
    )
    for group in (
        range(10_000),
        range(0, 20_000, 2),
        range(500, 900),
        other_seed_ids,
        {key + 1 for key in test_ids},
    ):
        assert abs(
            len(test_ids.intersection(group)) - 0.33 * len(group)
        ) < 2 * math.sqrt(len(group))


def test_stable_split_preserves_assignments_and_avoids_shuffle(spark):
    small_df, large_df = (
        stable_split(spark.range(size), ["id"], 0.2, 42) for size in (1_000, 40_000)
    )
    assert held_out(small_df) == {key for key in held_out(large_df) if key < 1_000}
    assert abs(len(held_out(large_df)) - 8_000) < 300
    assert "Exchange" not in get_physical_plan(large_df)


def test_fold_sizes_are_balanced(spark):
    fold_sizes = dict(
        spark.range(30_000).groupBy(fold_number(["id"], 3, 42)).count().collect()
    )
    assert fold_sizes == pytest.approx({0: 10_000, 1: 10_000, 2: 10_000}, rel=0.03)


def test_sample_returns_all_rows_when_size_exceeds_row_count(spark):
    assert sorted_tuples(sample_exact(spark.range(3), "id", 10, 42)) == [
        (0,),
        (1,),
        (2,),
    ]
    assert sample_exact(spark.range(0), "id", 10, 42).isEmpty()


def test_sampled_records_are_unmodified_and_distinct(spark, sample_dir):
    source_by_id = {
        row["record_id"]: row for row in read_rows(sample_dir, "intake_records")
    }
    sample_df = sample_records(spark, sample_dir)
    sampled_by_id = {row["record_id"]: row for row in records(sample_df)}
    assert len(sampled_by_id) == sample_df.count() == 10
    assert sampled_by_id == {key: source_by_id[key] for key in sampled_by_id}
    assert sorted(sampled_by_id) != sorted(source_by_id)[:10]
    assert "In(record_id" in get_physical_plan(sample_df)


def test_holdout_split_assigns_every_record(spark, sample_dir):
    keys = sorted(row["record_id"] for row in read_rows(sample_dir, "intake_records"))
    result = sorted_tuples(holdout_split(spark, sample_dir))
    test_size = -(-33 * len(keys) // 100)
    assert [key for key, _ in result] == keys
    assert Counter(split for _, split in result) == {
        "test": test_size,
        "train": len(keys) - test_size,
    }
