"""Check that range-partitioned windows match standard windows and spread skewed groups across partitions."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskweave.functions.literals import create_local_df
from riskweave.operators import ordered
from tests.compare import assert_same_rows, get_physical_plan
from tests.made_up import START

pytestmark = pytest.mark.usefixtures("as_if_large")

SORT_ORDERS = [["at", "serial"], ["number", "serial"], ["text", "serial"]]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    data = [
        (
            rng.choice(
                ["busy", "busy", "busy", None, None, f"quiet {rng.randrange(40)}"]
            ),
            rng.choice([None, START + timedelta(microseconds=rng.randrange(50))]),
            rng.choice([None, math.nan, math.inf, -math.inf, 5e-324, rng.random()]),
            rng.choice([None, "", "é", "😀", "Ａ", '"\\']),
            serial,
            serial if rng.random() < 0.02 else None,
        )
        for serial in rng.sample(range(900), 900)
    ]
    return create_local_df(
        spark,
        data,
        "owner string, at timestamp, number double, text string, serial long, rare long",
    )


@pytest.mark.parametrize("within", [[], ["owner"]])
@pytest.mark.parametrize("order", SORT_ORDERS)
def test_running_totals(rows, order, within):
    expected_df = rows.withColumn(
        "total", F.sum("serial").over(Window.partitionBy(*within).orderBy(*order))
    )
    assert_same_rows(
        ordered.running_totals(rows, order, {"total": F.col("serial")}, within),
        expected_df,
    )


@pytest.mark.parametrize("within", [[], ["owner"], ["owner", "text"]])
def test_previous_and_next_non_null_values_propagate_across_range_partitions(
    rows, within
):
    window = Window.partitionBy(*within).orderBy(*SORT_ORDERS[0])
    previous_value = F.last("rare", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_value = F.first("rare", ignorenulls=True).over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    for operator, expected in (
        (ordered.with_previous, previous_value),
        (ordered.with_next, next_value),
    ):
        assert_same_rows(
            operator(rows, SORT_ORDERS[0], "found", F.col("rare"), within),
            rows.withColumn("found", expected),
        )


def test_positions_are_contiguous_regardless_of_partitioning(rows):
    numbered_df = ordered.with_position(rows.repartition(7), ["serial"], "position")
    assert numbered_df.filter("position <> serial").isEmpty()


def test_skewed_group_is_split_across_range_partitions(rows):
    keyed_df = rows.withColumn(ordered._KEY, F.struct("owner", "serial"))
    partitioned_df = ordered._with_range_partitions(
        keyed_df,
        ordered._choose_range_bounds(keyed_df.select(ordered._KEY), ["owner"]),
        ["owner"],
    )
    max_partition_rows = (
        partitioned_df.groupBy("owner", ordered._SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows < rows.filter("owner = 'busy'").count() / 4


@pytest.mark.parametrize("size", [3, 2000])
def test_top_per_group(rows, size):
    rank = F.row_number().over(Window.partitionBy("owner").orderBy("serial"))
    top_df = ordered.top_per_group(rows, ["serial"], "rank", size, ["owner"])
    assert ("WindowGroupLimit" if size == 3 else ordered._SLICE) in get_physical_plan(
        top_df
    )
    assert_same_rows(
        top_df, rows.withColumn("rank", rank).filter(F.col("rank") <= size)
    )


def test_positions_are_exact_at_max_range_partition_count(spark, monkeypatch):
    monkeypatch.setattr(ordered, "SLICES_PER_PARTITION", ordered.MAX_SLICES)
    large_df = spark.range(ordered.MAX_SLICES * ordered.MIN_SLICE_ROWS).selectExpr(
        "id % 3 AS owner", "id"
    )
    numbered_df = ordered.with_position(large_df, ["id"], "position", within=["owner"])
    assert numbered_df.filter("position <> id DIV 3").count() == 0
