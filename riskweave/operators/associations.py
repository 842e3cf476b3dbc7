"""Pairwise column associations: Cramér's V, correlation ratio or Pearson correlation, depending on column types."""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskweave.functions.literals import collection_literal, create_local_df
from riskweave.functions.names import quoted
from riskweave.operators.categories import CELL, aggregate_by_category
from riskweave.operators.joins import adaptive_broadcast_join
from riskweave.scratch import materialize

# Indexed by the number of numeric columns in the pair.
MEASURE_NAMES = ("cramers_v", "correlation_ratio", "pearson")

_PAIR = ["column_a", "column_b"]


def pairwise_associations(
    df: DataFrame, nominals: Sequence[str], numerics: Sequence[str]
) -> DataFrame:
    """Return the ``measure``, ``strength`` and ``row_count`` for each alphabetically ordered pair of columns.

    Numeric values must be finite, and null counts as a category in nominal columns. The strength is null if either
    column has fewer than two distinct values. Three scans cover all pairs, and only counts and means per category or
    category pair are shuffled.
    """
    spark, nominals, numerics = df.sparkSession, sorted(nominals), sorted(numerics)
    summary = _numeric_summary(df, numerics)
    mean_exprs = (F.avg(name).alias(f"_mean_{name}") for name in numerics)
    category_stats_df = materialize(
        aggregate_by_category(df, nominals, F.count("*").alias("_size"), *mean_exprs)
    )

    correlations = [
        (*pair, summary["/".join(pair)]) for pair in combinations(numerics, 2)
    ]
    strengths_df = create_local_df(
        spark, correlations, "column_a string, column_b string, strength double"
    )
    if nominals and numerics:
        strengths_df = strengths_df.union(
            _correlation_ratios(category_stats_df, numerics, summary)
        )
    if len(nominals) > 1:
        strengths_df = strengths_df.union(
            _cramers_v(df, nominals, category_stats_df, summary["_size"])
        )

    pairs = combinations(sorted([*nominals, *numerics]), 2)
    pair_measures = [
        (a, b, MEASURE_NAMES[(a in numerics) + (b in numerics)]) for a, b in pairs
    ]
    pairs_df = create_local_df(
        spark, pair_measures, "column_a string, column_b string, measure string"
    )
    return pairs_df.join(strengths_df, _PAIR, "left").withColumn(
        "row_count", F.lit(summary["_size"]).cast("long")
    )


def _numeric_summary(df: DataFrame, numerics: Sequence[str]) -> Row:
    """Compute the row count, each numeric column's mean and variance (null if constant), and pairwise correlations."""
    variance = {
        name: F.when(F.min(name) < F.max(name), F.var_pop(name)) for name in numerics
    }
    return df.agg(
        F.count("*").alias("_size"),
        *(F.avg(name).alias(f"_mean_{name}") for name in numerics),
        *(variance[name].alias(f"_variance_{name}") for name in numerics),
        *(
            F.try_divide(
                F.covar_pop(a, b), F.sqrt(variance[a]) * F.sqrt(variance[b])
            ).alias(f"{a}/{b}")
            for a, b in combinations(numerics, 2)
        ),
    ).first()


def _correlation_ratios(
    category_stats_df: DataFrame, numerics: Sequence[str], summary: Row
) -> DataFrame:
    def build_ratio_expr(name: str) -> Column:
        ss_between = F.sum(
            F.col("_size") * (F.col(f"_mean_{name}") - summary[f"_mean_{name}"]) ** 2
        )
        eta_squared = F.try_divide(
            ss_between,
            F.sum("_size") * F.lit(summary[f"_variance_{name}"]).cast("double"),
        )
        return F.struct(
            F.lit(name).alias("numeric"),
            F.when(F.count("*") > 1, F.sqrt(eta_squared)).alias("strength"),
        )

    ratios_df = category_stats_df.groupBy("feature").agg(
        F.array(*map(build_ratio_expr, numerics)).alias("ratios")
    )
    pairs_df = ratios_df.select("feature", F.inline("ratios"))
    return pairs_df.select(
        F.least("feature", "numeric"), F.greatest("feature", "numeric"), "strength"
    )


def _cramers_v(
    df: DataFrame, nominals: Sequence[str], category_stats_df: DataFrame, row_count: int
) -> DataFrame:
    """Compute Cramér's V for each pair of nominal columns.

    Only non-empty contingency table cells are counted. Empty cells contribute their expected counts to chi-squared,
    and those sum to the row count minus the expected counts of the non-empty cells.
    """
    key_fn = _category_key(category_stats_df)
    keys = (
        key_fn(
            F.lit(name).alias("feature"), F.expr(f"string({quoted(name)}) AS category")
        )
        for name in nominals
    )
    cells_df = (
        df.select(F.array(*keys).alias("keys"))
        .select("keys", F.posexplode("keys").alias("place_a", "a"))
        .select("place_a", "a", F.posexplode("keys").alias("place_b", "b"))
        .filter("place_a < place_b")
        .groupBy("a", "b")
        .count()
    )
    marginals_df = category_stats_df.select(key_fn(*CELL), "feature", "_size")
    for side in "ab":
        cells_df = adaptive_broadcast_join(
            cells_df, marginals_df.toDF(side, f"column_{side}", f"size_{side}"), side
        )

    n = F.lit(row_count).cast("decimal(18)")
    marginal_product = F.col("size_a").cast("decimal(18)") * F.col("size_b").cast(
        "decimal(18)"
    )
    expected = marginal_product.cast("double") / row_count
    expected_in_empty_cells = (n * n - F.sum(marginal_product)).cast(
        "double"
    ) / row_count
    chi_squared = (
        F.sum((F.col("count") - expected) ** 2 / expected) + expected_in_empty_cells
    )
    cardinality = collection_literal(
        dict(category_stats_df.groupBy("feature").count().collect()),
        "map<string, long>",
    )
    min_dof = (
        F.least(cardinality[F.col("column_a")], cardinality[F.col("column_b")]) - 1
    )
    cells_by_pair = cells_df.groupBy(*_PAIR)
    return cells_by_pair.agg(chi_squared.alias("chi")).select(
        *_PAIR, F.sqrt(F.try_divide("chi", row_count * min_dof))
    )


def _category_key(category_stats_df: DataFrame) -> Callable[..., Column]:
    """Return a function that builds the (feature, category) join key: a hash, or a struct if any hashes collide.

    Hashing reads each string once per row instead of copying and comparing it for every column pair.
    """
    collisions_df = (
        category_stats_df.groupBy(F.xxhash64(*CELL)).count().filter("count > 1")
    )
    return F.xxhash64 if collisions_df.isEmpty() else F.struct
