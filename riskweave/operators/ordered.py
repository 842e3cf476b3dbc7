"""Ordered window operations that stay parallel on skewed groups.

A standard window sends each group, or the whole table if ungrouped, to one task. Here large groups are
range-partitioned into slices using sampled bounds. The window runs within each slice, and the contribution of
preceding slices is carried over from one summary row per slice. The sample only affects load balancing: results are
exact for any bounds, and because the bounds are literals, slices are deterministic across task retries.

In all functions ``order`` lists the sort columns, ascending with nulls first; together they must uniquely identify a
row within its group. ``within`` lists the grouping columns, where null is treated as a regular value. ``rows`` is
scanned several times, mostly for its keys only, so ``materialize`` it first if it is expensive to compute.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from riskweave.functions.barriers import pushdown_barrier
from riskweave.functions.literals import LOSSLESS_JSON_OPTIONS, collection_literal
from riskweave.session import shuffle_partitions

MIN_SLICE_ROWS = 10_000
SLICES_PER_PARTITION = 4
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 16

_KEY = "_sort_key"
_SLICE = "_slice"
_CUT_GROUP = "_cut_group"


class _Accumulator(NamedTuple):
    """Specification of a cumulative aggregation over ordered rows."""

    value: Column
    accumulate: Callable[[Column], Column]
    slice_summary: Column
    add_carry: Callable[[Column, Column], Column]
    last_row: int


def running_totals(
    rows: DataFrame,
    order: Sequence[str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry of ``totals``: the cumulative sum of a non-null value, including the current row."""
    accumulators = {
        name: _Accumulator(
            value,
            F.sum,
            F.sum(value),
            lambda subtotal, carry: subtotal + F.coalesce(carry, F.lit(0)),
            Window.currentRow,
        )
        for name, value in totals.items()
    }
    return _accumulate(rows, order, within, accumulators)


def with_position(
    rows: DataFrame, order: Sequence[str], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the row's zero-based position in its group as a 64-bit integer."""
    return running_totals(rows, order, {name: F.lit(1)}, within).withColumn(
        name, F.col(name) - 1
    )


def top_per_group(
    rows: DataFrame, order: Sequence[str], name: str, size: int, within: Sequence[str]
) -> DataFrame:
    """Keep each group's first ``size`` rows and add their one-based rank.

    For small sizes Spark applies a window group limit in each task before the shuffle, which handles large groups
    more cheaply than range partitioning.
    """
    if size <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            name, F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        )
    else:
        ranked = running_totals(rows, order, {name: F.lit(1)}, within)
    return ranked.filter(F.col(name) <= size).withColumn(name, F.col(name).cast("int"))


def with_previous(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    value: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the nearest non-null ``value`` among the group's preceding rows."""
    return _accumulate(rows, order, within, {name: _nearest_non_null(value, F.max_by)})


def with_next(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    value: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the nearest non-null ``value`` among the group's following rows."""
    return _accumulate(
        rows,
        order,
        within,
        {name: _nearest_non_null(value, F.min_by)},
        direction=F.desc,
    )


def _nearest_non_null(
    value: Column, agg_func: Callable[[Column, Column], Column]
) -> _Accumulator:
    summary = agg_func(value, F.when(value.isNotNull(), F.col(_KEY)))
    return _Accumulator(
        value, lambda col: F.last(col, ignorenulls=True), summary, F.coalesce, -1
    )


def _accumulate(
    rows: DataFrame,
    order: Sequence[str],
    within: Sequence[str],
    accumulators: Mapping[str, _Accumulator],
    direction: Callable[[str], Column] = F.asc,
) -> DataFrame:
    keyed = rows.withColumn(_KEY, F.struct(*within, *order))
    bounds = _choose_range_bounds(keyed.select(_KEY), within)
    sliced = _with_range_partitions(keyed, bounds, within)

    slice_window = Window.partitionBy(*within, _SLICE).orderBy(*map(direction, order))
    window_exprs = {
        name: acc.accumulate(acc.value).over(
            slice_window.rowsBetween(Window.unboundedPreceding, acc.last_row)
        )
        for name, acc in accumulators.items()
    }
    accumulated = sliced.withColumns(window_exprs)
    if not bounds:
        return accumulated.select(*rows.columns, *accumulators)

    # Each bound is adjacent to two slices, so there are at most 2 * MAX_SLICES summaries to scan and broadcast.
    carry_window = (
        Window.partitionBy(_CUT_GROUP)
        .orderBy(direction(_SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = (
        sliced.groupBy(_CUT_GROUP, _SLICE)
        .agg(*(acc.slice_summary.alias(name) for name, acc in accumulators.items()))
        .select(
            _CUT_GROUP,
            _SLICE,
            *(
                acc.accumulate(F.col(name)).over(carry_window).alias(f"_carry_{name}")
                for name, acc in accumulators.items()
            ),
        )
        .filter(F.col(_CUT_GROUP).isNotNull())
    )
    return accumulated.join(F.broadcast(carries), [_CUT_GROUP, _SLICE], "left").select(
        *rows.columns,
        *(
            acc.add_carry(F.col(name), F.col(f"_carry_{name}")).alias(name)
            for name, acc in accumulators.items()
        ),
    )


def _choose_range_bounds(
    keys: DataFrame, within: Sequence[str]
) -> list[dict[str, Any]]:
    """Sample evenly spaced sort keys as range bounds for groups that span more than one slice."""
    row_count = keys.count()
    num_slices = min(
        row_count // MIN_SLICE_ROWS,
        shuffle_partitions(keys.sparkSession) * SLICES_PER_PARTITION,
        MAX_SLICES,
    )
    if num_slices < 2:
        return []
    sample = keys.sample(
        fraction=min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0
    )
    spaced_keys = F.filter(
        F.sort_array(F.collect_list(_KEY)),
        lambda _, index: index % SAMPLES_PER_SLICE == 0,
    )
    candidates = json.loads(
        sample.agg(F.to_json(spaced_keys, LOSSLESS_JSON_OPTIONS)).first()[0]
    )
    return [
        key
        for prev_key, key in pairwise(candidates)
        if all(key.get(name) == prev_key.get(name) for name in within)
    ]


def _with_range_partitions(
    keyed: DataFrame, bounds: list[dict[str, Any]], within: Sequence[str]
) -> DataFrame:
    """Add each row's slice index (the number of bounds below its key), and its group if that group contains a bound."""
    key_type = keyed.schema[_KEY].dataType
    slice_index = F.col(_SLICE)
    # Binary search, unrolled so that it stays in generated code: each step determines one bit of the slice index.
    indexed = keyed.withColumn(_SLICE, F.lit(0))
    for stride in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        midpoints = collection_literal(
            bounds[stride - 1 :: 2 * stride], ArrayType(key_type)
        )
        indexed = indexed.withColumn(
            _SLICE,
            2 * slice_index
            + F.when(F.get(midpoints, slice_index) < F.col(_KEY), 1).otherwise(0),
        )
    sliced = indexed.withColumn(_SLICE, pushdown_barrier(slice_index))
    if not within:
        # The whole table is one group. A literal here would trigger Spark's unpartitioned window warning.
        return sliced.withColumn(_CUT_GROUP, slice_index >= 0)

    group = F.struct(*within)
    groups = collection_literal(
        bounds, ArrayType(StructType([key_type[name] for name in within]))
    )
    return sliced.withColumn(
        _CUT_GROUP,
        F.when(
            (F.get(groups, slice_index - 1) == group)
            | (F.get(groups, slice_index) == group),
            group,
        ),
    )
