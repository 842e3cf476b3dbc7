"""Check that approximate results match exact results within their documented error bounds."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from riskweave.columns import PROBABILITY, UPDATE_TIMESTAMP
from riskweave.operators import sketches
from riskweave.plans import exploration, monitoring, scoring, scoring_sql
from tests.brute_force import read_rows
from tests.compare import get_physical_plan, records, run_sql, sorted_tuples


def assert_near_quantile(values, estimate, quantile):
    values = np.asarray(values)
    assert (values < estimate - 1e-9).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - 0.001) * len(values) - 1


def test_quartiles_per_load_and_overall(spark, awkward_dir):
    train_rows = read_rows(awkward_dir, "train_set")
    profile = sorted_tuples(exploration.approx_numeric_profile(spark, awkward_dir))
    assert len(profile) == 4 * (len({row[UPDATE_TIMESTAMP] for row in train_rows}) + 1)
    for name, timestamp, count, min_value, *quartiles, max_value in profile:
        non_null = [
            row[name]
            for row in train_rows
            if timestamp in (None, row[UPDATE_TIMESTAMP]) and row[name] is not None
        ]
        values = list(filter(math.isfinite, non_null))
        assert (count, min_value, max_value) == (len(values), min(values), max(values))
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_near_quantile(values, estimate, quantile)


def test_two_level_quantile_merge_stays_within_error_bounds(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_GROUPS", 3)
    df = spark.range(600_000, numPartitions=12).selectExpr(
        "int(id % 10 = 0) AS load", "exp(randn(1)) AS bmi"
    )
    df = df.withColumn("age", F.lit(math.nan))
    loads, values, _ = (column.to_numpy() for column in df.toArrow().columns)
    profile_df = sketches.approximate_quartiles(df, ["bmi", "age"], "load")
    assert "SPARK_PARTITION_ID" in get_physical_plan(profile_df)
    assert [row[2:] for row in sorted_tuples(profile_df)[:3]] == [(0, *[None] * 5)] * 3
    for _, load, count, _, *quartiles, _ in sorted_tuples(profile_df)[3:]:
        group_values = values if load is None else values[loads == load]
        assert count == len(group_values)
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_near_quantile(group_values, estimate, quantile)
    for decile, _, cut_point in sorted_tuples(
        sketches.approximate_cut_points(df, F.col("bmi"), 10)
    ):
        assert_near_quantile(values, cut_point, decile / 10)


def test_risk_deciles(spark, awkward_dir):
    probabilities = (
        run_sql(awkward_dir, scoring_sql.SCORE_WITH_LOOKUP)[PROBABILITY]
        .drop_null()
        .to_pylist()
    )
    deciles = sorted_tuples(scoring.approx_risk_deciles(spark, awkward_dir))
    assert [row[:2] for row in deciles] == [
        (decile, len(probabilities)) for decile in range(1, 10)
    ]
    for decile, _, cut_point in deciles:
        assert_near_quantile(probabilities, cut_point, decile / 10)


def test_distinct_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    requests = read_rows(awkward_dir, "score_requests")
    non_null = {
        name: [repr(row[name]) for row in requests if row[name] is not None]
        for name in requests[0]
    }
    expected = sorted(
        (name, len(values), len(set(values))) for name, values in non_null.items()
    )
    assert (
        sorted_tuples(monitoring.approx_distinct_profile(spark, awkward_dir))
        == expected
    )


def test_high_cardinality_estimates_are_independent_of_duplicates_and_partitioning(
    spark,
):
    df = spark.range(200_000, numPartitions=1).select(
        "id", F.lit(None).cast("string").alias("nothing")
    )
    baseline = sorted_tuples(sketches.approximate_distinct_counts(df))
    with_duplicates = sorted_tuples(
        sketches.approximate_distinct_counts(df.union(df).repartition(7))
    )
    assert abs(baseline[0][2] - 200_000) < 6_000
    assert with_duplicates == [("id", 400_000, baseline[0][2]), ("nothing", 0, 0)]


def test_frequent_values_finds_heavy_hitters_in_long_tailed_data(spark):
    key_expr = "if(id % 3 = 0, 'busy', if(id % 150 = 1, 'hot', if(id % 450 = 2, 'warm', string(id))))"
    heavy_hitters = sorted_tuples(
        sketches.frequent_values(
            spark.range(450_000).selectExpr(f"{key_expr} AS key"), "key", 0.005
        )
    )
    assert [(row[0], row[2]) for row in heavy_hitters] == [
        ("busy", 450_000),
        ("hot", 450_000),
    ]
    assert abs(heavy_hitters[0][1] - 150_000) <= 450
    assert abs(heavy_hitters[1][1] - 3_000) <= 450


def test_hot_lookup_keys(spark, awkward_dir):
    counts = Counter(
        row["id"]
        for row in read_rows(awkward_dir, "score_requests")
        if row["id"] is not None
    )
    hot_keys = {
        row[0]: row[1:]
        for row in sorted_tuples(monitoring.approx_hot_lookup_keys(spark, awkward_dir))
    }
    assert hot_keys == {key: (counts[key], counts.total()) for key in hot_keys}
    assert {
        key for key, count in counts.items() if count >= 0.005 * counts.total()
    } <= hot_keys.keys()
    assert min(counts[key] for key in hot_keys) >= 0.0025 * counts.total()


def test_empty_tables(spark, empty_dir):
    assert {
        row[1:]
        for row in sorted_tuples(monitoring.approx_distinct_profile(spark, empty_dir))
    } == {(0, 0)}
    assert [
        row["value_count"]
        for row in records(exploration.approx_numeric_profile(spark, empty_dir))
    ] == [0] * 4
    assert not records(monitoring.approx_hot_lookup_keys(spark, empty_dir))
    assert not records(scoring.approx_risk_deciles(spark, empty_dir))
