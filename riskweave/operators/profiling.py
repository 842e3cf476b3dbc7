"""Exact column profiles, each derived from value counts computed in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.columns import SPLIT, TEST, TRAIN
from riskweave.config import Roles
from riskweave.functions.literals import create_local_df
from riskweave.functions.names import quoted
from riskweave.functions.values import finite_or_null, is_number_text
from riskweave.operators.categories import category_counts, aggregate_by_category
from riskweave.operators.ordered import running_totals
from riskweave.operators.sides import union_splits
from riskweave.scratch import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def unpivot_numerics(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value``, replacing non-finite values with null."""
    cast_exprs = (
        f"CAST({quoted(name)} AS DOUBLE) AS {quoted(name)}" for name in columns
    )
    values = df.selectExpr(*map(quoted, keep), *cast_exprs)
    values = values.unpivot(
        list(keep), list(map(quoted, columns)), "column_name", "value"
    )
    return values.withColumn("value", finite_or_null("value"))


def add_placeholder_rows(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an otherwise null row for each ``column_name``, so that an empty table's profile still lists every column."""
    placeholders = create_local_df(
        stats.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return stats.unionByName(placeholders, allowMissingColumns=True)


def _sum_or_zero(counts: Column) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and interpolated quartiles of each column's finite values.

    Quartiles are located with a cumulative count over the sorted values, because ``percentile`` would hold all of a
    column's distinct values in one task.
    """
    value = F.col("value")
    weight = F.col("count")
    value_count = F.col("value_count")
    counts = materialize(
        unpivot_numerics(df, columns).groupBy("column_name", "value").count()
    )
    totals = (
        add_placeholder_rows(counts, columns)
        .groupBy("column_name")
        .agg(
            _sum_or_zero(F.when(value.isNotNull(), weight)).alias("value_count"),
            _sum_or_zero(F.when(value.isNull(), weight)).alias("missing_count"),
            F.try_divide(
                F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight))
            ).alias("mean"),
        )
    )
    cumulative = running_totals(
        counts.filter(value.isNotNull()),
        ["value"],
        {"_through": weight},
        within=["column_name"],
    )

    def quantile(q: float) -> Column:
        position = (value_count - 1) * q
        lower = F.min(F.when(F.col("_through") > F.floor(position), value))
        upper = F.min(F.when(F.col("_through") > F.ceil(position), value))
        return lower + (upper - lower) * (position - F.floor(position))

    # The totals have one row per profiled column, so they are safe to broadcast.
    return (
        add_placeholder_rows(cumulative, columns)
        .join(F.broadcast(totals), "column_name")
        .groupBy(*totals.columns)
        .agg(
            F.sqrt(
                F.try_divide(
                    F.sum(weight * (value - F.col("mean")) ** 2), value_count - 1
                )
            ).alias("std_dev"),
            F.min(value).alias("min_value"),
            *(quantile(q).alias(name) for name, q in QUARTILES.items()),
            F.max(value).alias("max_value"),
        )
    )


def categorical_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, distinct count and mode of each column's non-null values. Ties resolve to the smallest value."""
    counts = category_counts(df, columns).filter(F.col("category").isNotNull())
    return (
        add_placeholder_rows(
            counts.withColumnRenamed("feature", "column_name"), columns
        )
        .groupBy("column_name")
        .agg(
            _sum_or_zero(F.col("row_count")).alias("value_count"),
            F.count("category").alias("distinct_count"),
            F.min_by(
                "category", F.struct(-F.coalesce("row_count", F.lit(0)), "category")
            ).alias("top_value"),
            F.coalesce(F.max("row_count"), F.lit(0)).alias("top_count"),
        )
    )


def column_roles(df: DataFrame, roles: Roles) -> DataFrame:
    """Return the data type and role of each column."""
    role_by_column = dict.fromkeys(roles.categoricals, "categorical") | dict.fromkeys(
        roles.numerics, "numeric"
    )
    role_by_column[roles.target] = "target"
    column_info = [
        (name, dtype, role_by_column.get(name, "other")) for name, dtype in df.dtypes
    ]
    return create_local_df(
        df.sparkSession,
        column_info,
        "column_name string, data_type string, column_role string",
    )


def find_coercion_losses(df: DataFrame, roles: Roles, key: str) -> DataFrame:
    """Find raw strings that cleaning coerces to a null number, and unrecognized labels that it coerces to negative.

    Each is reported with its ``row_count`` and the minimum ``key`` among its rows, as an example to inspect.
    """
    raw_text = F.col("category")
    is_invalid_label = raw_text.isNull() | ~raw_text.isin(
        roles.positive, roles.negative
    )
    agg_exprs = (F.count("*").alias("row_count"), F.min(key).alias(f"first_{key}"))
    return (
        aggregate_by_category(df, [*roles.numerics, roles.target], *agg_exprs)
        .filter(
            F.when(F.col("feature") == roles.target, is_invalid_label).otherwise(
                ~is_number_text(raw_text)
            )
        )
        .withColumnsRenamed({"feature": "column_name", "category": "raw_text"})
    )


def label_rates(train: DataFrame, test: DataFrame, roles: Roles) -> DataFrame:
    """Compute each category's row count and positive rate per split, and its lift over the overall train rate."""
    columns = (*roles.categoricals, roles.target)
    positive = (F.col(roles.target) == 1).cast("double")
    label_by_split = {
        split: F.when(F.col(SPLIT) == split, positive) for split in (TRAIN, TEST)
    }
    combined = union_splits(train.select(*columns), test.select(*columns))
    counts = (
        F.count(label).alias(f"{split}_rows") for split, label in label_by_split.items()
    )
    rates = (
        F.avg(label).alias(f"{split}_rate") for split, label in label_by_split.items()
    )
    lift = F.try_divide("train_rate", train.agg(F.avg(positive)).scalar())
    return aggregate_by_category(
        combined, roles.categoricals, *counts, *rates
    ).withColumn("lift", lift)
