"""Approximate profiles computed in a single scan. Only bounded-size sketches are shuffled, never input rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from riskweave.functions.literals import sql_text
from riskweave.functions.names import quoted
from riskweave.operators.profiling import (
    QUARTILES,
    add_placeholder_rows,
    unpivot_numerics,
)

# A KLL sketch of this size is exact up to that many values. Above that, 99% of rank errors are within 0.0002 * n.
QUANTILE_SKETCH_SIZE = 16_384
# A sketch of 2**14 hashes is exact up to that many values and has a standard error of 0.8% above that.
DISTINCT_LOG_SIZE = 14
# Frequent item counts have an error of at most 3.5 * n / TRACKED_ITEMS.
TRACKED_ITEMS = 10_000
MERGE_GROUPS = 256


def _group_by_partition(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by input partition, so that sketches merge in two stages rather than all in a single task."""
    return rows.groupBy(
        *keys, (F.spark_partition_id() % MERGE_GROUPS).alias("_merge_group")
    )


def _quantile_sketches(values: DataFrame, *keys: str) -> DataFrame:
    """Build a partial ``_sketch`` of ``value``, with its count, min and max, for each key and merge group."""
    sketch = F.when(
        F.count("value") > 0, F.kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE)
    ).alias("_sketch")
    min_max = (F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return _group_by_partition(values, *keys).agg(
        sketch, F.count("value").alias("value_count"), *min_max
    )


def _merged_quantiles(probabilities: Sequence[float]) -> tuple[Column, Column]:
    """Return aggregates that merge partial sketches into ``value_count`` and a quantile array (null if no values)."""
    count = F.coalesce(F.sum("value_count"), F.lit(0))
    sketch = F.kll_merge_agg_double("_sketch", QUANTILE_SKETCH_SIZE)
    return count.alias("value_count"), F.when(
        count > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(list(probabilities)))
    )


def approximate_quartiles(rows: DataFrame, names: Sequence[str], by: str) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles, of each column's finite values.

    Returns a row for each value of the non-null column ``by``, plus a rollup row where ``by`` is null.
    """
    count, quartiles = _merged_quantiles(list(QUARTILES.values()))
    values = unpivot_numerics(rows, names, keep=[by]).withColumn(
        by, F.explode(F.array(by, F.lit(None)))
    )
    return (
        add_placeholder_rows(_quantile_sketches(values, "column_name", by), names)
        .groupBy("column_name", by)
        .agg(
            count,
            F.min("min_value").alias("min_value"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("max_value").alias("max_value"),
        )
    )


def approximate_cut_points(rows: DataFrame, value: Column, groups: int) -> DataFrame:
    """Estimate the ``cut_point``s, numbered from 1 in ``cut``, that split ``value_count`` values into equal-frequency bins."""
    count, cut_points = _merged_quantiles(
        [index / groups for index in range(1, groups)]
    )
    return (
        _quantile_sketches(rows.select(value.alias("value")))
        .agg(count, cut_points.alias("_cuts"))
        .select("value_count", F.posexplode("_cuts").alias("_index", "cut_point"))
        .select((F.col("_index") + 1).alias("cut"), "value_count", "cut_point")
    )


def approximate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count of each column.

    A theta sketch keeps the lowest hashes, so the estimate is unaffected by row order or duplicates.
    """
    partial_aggs, final_aggs = [], []
    for index, name in enumerate(rows.columns):
        hashed = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        partial_aggs.append(f"count({quoted(name)}) AS count_{index}")
        partial_aggs.append(
            f"theta_sketch_agg({hashed}, {DISTINCT_LOG_SIZE}) AS sketch_{index}"
        )
        estimate = f"theta_sketch_estimate(theta_union_agg(sketch_{index}, {DISTINCT_LOG_SIZE}))"
        final_aggs.append(
            f"struct({sql_text(name)}, coalesce(sum(count_{index}), 0), {estimate})"
        )
    return (
        _group_by_partition(rows)
        .agg(*map(F.expr, partial_aggs))
        .selectExpr(
            f"inline(array({', '.join(final_aggs)})) AS (column_name, value_count, distinct_estimate)"
        )
    )


def frequent_values(rows: DataFrame, name: str, min_support: float) -> DataFrame:
    """Find a column's frequent values, with ``estimated_rows`` and ``total_rows``.

    Every value in at least a ``min_support`` fraction of the non-null rows is reported, and none below half of that.
    """
    max_tracked = max(TRACKED_ITEMS, math.ceil(16 / min_support))
    partial_sketch = F.expr(f"approx_top_k_accumulate({quoted(name)}, {max_tracked})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {math.ceil(2 / min_support)})"
    )
    return (
        _group_by_partition(rows.filter(F.col(quoted(name)).isNotNull()))
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("size"))
        # Without a grouping key, an empty partition would emit an empty sketch, which Spark cannot serialize.
        .groupBy(F.lit("all"))
        .agg(top_k.alias("leaders"), F.sum("size").alias("total_rows"))
        .select(F.inline("leaders").alias(name, "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_support * F.col("total_rows"))
    )
