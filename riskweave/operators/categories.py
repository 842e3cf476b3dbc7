"""Aggregations and lookups on categorical columns. Null counts as a category, and strings must match exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.barriers import force_codegen_split
from riskweave.functions.literals import (
    collection_literal,
    create_local_df,
    sql_number,
    sql_text,
)
from riskweave.functions.names import quoted
from riskweave.operators.joins import adaptive_broadcast_join

CELL = ("feature", "category")
# Spark scans a map literal linearly, so a hash join is faster beyond this size.
INLINE_CATEGORIES = 256
INLINE_CHARACTERS = 64 << 10
MAX_FUSED_LOOKUPS = 8

Category = str | None


def aggregate_by_category(
    rows: DataFrame, names: Sequence[str], *aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``aggs`` for each ``category`` of each named ``feature``, within each group of ``by``.

    One scan covers all columns, and only each task's partial aggregates are shuffled.
    """
    values = F.expr(
        f"array({', '.join(f'string({quoted(name)})' for name in names)})"
    ).cast("array<string>")
    return (
        rows.select("*", F.posexplode(values).alias("_feature", "_category"))
        .groupBy(*by, "_feature", "_category")
        .agg(*aggs)
        .withColumn(
            "_feature",
            collection_literal(list(names), "array<string>")[F.col("_feature")],
        )
        .withColumnsRenamed({"_feature": "feature", "_category": "category"})
    )


def category_counts(
    rows: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` for each category of the named columns, within each group of ``by``."""
    return aggregate_by_category(rows, names, F.count("*").alias("row_count"), by=by)


def join_on_feature_category(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe join on feature and category."""
    key = F.struct(*CELL)
    return (
        left.withColumn("_cell", key)
        .join(right.withColumn("_cell", key).drop(*CELL), "_cell", how)
        .drop("_cell")
    )


def map_categories(
    rows: DataFrame, tables: Mapping[str, Mapping[Category, float]], value_type: str
) -> tuple[DataFrame, dict[str, str]]:
    """Build a SQL lookup expression for each column in ``tables``. Unmatched categories map to null.

    The expressions must be evaluated on the returned DataFrame, which may have extra helper columns. Small lookup
    tables are inlined as literals, and larger ones are joined.
    """
    lookup_exprs = {}
    for name, table in tables.items():
        if (
            len(table) <= INLINE_CATEGORIES
            and sum(len(category or "") for category in table) <= INLINE_CHARACTERS
        ):
            lookup_exprs[name] = _inline_lookup(
                f"string({quoted(name)})", table, value_type
            )
        else:
            lookup_exprs[name] = f"_entry_{len(rows.columns)}"
            rows = join_categories(
                rows, name, table, f"{lookup_exprs[name]} {value_type}"
            )
    if len(lookup_exprs) > MAX_FUSED_LOOKUPS:
        first_col = next(iter(lookup_exprs))
        lookup_exprs[first_col] = force_codegen_split(lookup_exprs[first_col])
    return rows, lookup_exprs


def join_categories(
    rows: DataFrame, name: str, table: Mapping[Category, object], value_ddl: str
) -> DataFrame:
    """Join a lookup table on the named categorical column, adding its value as the column ``value_ddl`` declares."""
    # Wrap the join key in a struct so that null categories can match.
    records = (({"category": category}, value) for category, value in table.items())
    lookup_df = create_local_df(
        rows.sparkSession, records, f"_category struct<category: string>, {value_ddl}"
    )
    keyed_df = rows.selectExpr(
        "*", f"struct(string({quoted(name)}) AS category) AS _category"
    )
    return adaptive_broadcast_join(keyed_df, lookup_df, "_category").drop("_category")


def _inline_lookup(
    category: str, table: Mapping[Category, float], value_type: str
) -> str:
    map_args = ", ".join(
        f"{sql_text(key)}, {sql_number(value)}"
        for key, value in table.items()
        if key is not None
    )
    lookup_sql = f"map({map_args})[{category}]" if map_args else f"{value_type}(NULL)"
    return (
        f"if({category} IS NULL, {sql_number(table[None])}, {lookup_sql})"
        if None in table
        else lookup_sql
    )
