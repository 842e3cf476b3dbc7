"""A fitted logistic regression model, scored with native column expressions.

Scoring looks up each category's weight directly. It builds no feature vector and calls no UDF, so it adds no shuffle,
stays within whole-stage codegen and supports streaming DataFrames.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.columns import INTERCEPT, MARGIN
from riskweave.functions.literals import collection_literal, create_local_df, sql_number
from riskweave.functions.names import quoted
from riskweave.functions.values import all_finite
from riskweave.operators.categories import Category, join_categories, map_categories
from riskweave.operators.encoding import slot_column

MODEL_INDEX = "model_index"
# Maximum number of weights per categorical feature, across all models, to inline in the query plan.
INLINE_WEIGHTS = 16_384

Weight = tuple[str, Category, float]


@dataclass(frozen=True)
class LogisticModel:
    """The coefficients of a logistic regression over numeric and categorical features.

    A row's margin is the intercept, plus slope times value for each numeric feature, plus the weight of each category.
    Unseen categories contribute zero.
    """

    intercept: float
    slopes: Mapping[str, float]
    categories: Mapping[str, Mapping[Category, float]]

    @classmethod
    def from_weights(
        cls,
        weights: Iterable[Weight],
        categoricals: Sequence[str],
        numerics: Sequence[str],
    ) -> Self:
        """Build a model over the given features from (feature, category, weight) rows, ignoring other features."""
        intercept = 0.0
        slopes = dict.fromkeys(numerics, 0.0)
        categories = {name: {} for name in categoricals}
        for feature, category, weight in weights:
            if feature in categories:
                categories[feature][category] = weight
            elif feature in slopes:
                slopes[feature] += weight
            elif feature == INTERCEPT:
                intercept += weight
        return cls(intercept, slopes, categories)

    @property
    def width(self) -> int:
        """The number of weights, excluding the intercept."""
        return len(self.cells()) + len(self.slopes)

    def cells(self) -> list[tuple[str, Category]]:
        """Return the (feature, category) pairs that have a weight in the model."""
        return [
            (name, category)
            for name, weights in self.categories.items()
            for category in weights
        ]

    def weights(self) -> list[Weight]:
        """Return the model as (feature, category, weight) rows."""
        return [
            *(
                (name, category, self.categories[name][category])
                for name, category in self.cells()
            ),
            *((name, None, slope) for name, slope in self.slopes.items()),
            (INTERCEPT, None, self.intercept),
        ]

    def without(self, names: Collection[str]) -> Self:
        """Return a model that excludes the named features and keeps the intercept."""
        remaining = self.only({*self.slopes, *self.categories}.difference(names))
        return type(self)(self.intercept, remaining.slopes, remaining.categories)

    def only(self, names: Collection[str]) -> Self:
        """Return a model with only the named features and a zero intercept."""
        return type(self)(
            0.0,
            {name: slope for name, slope in self.slopes.items() if name in names},
            {
                name: weights
                for name, weights in self.categories.items()
                if name in names
            },
        )

    def terms(self, rows: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return ``rows`` with any required helper columns, and a SQL expression for each feature's margin term."""
        rows, weight_exprs = map_categories(rows, self.categories, "double")
        terms = {name: f"coalesce({expr}, 0D)" for name, expr in weight_exprs.items()}
        return rows, terms | {
            name: f"{quoted(name)} * {sql_number(slope)}"
            for name, slope in self.slopes.items()
        }

    def with_margin(
        self, rows: DataFrame, name: str = MARGIN, onto: str | None = None
    ) -> DataFrame:
        """Add the margin column, offset by column ``onto`` if given. It is null unless all numerics are finite."""
        enriched_df, terms = self.terms(rows)
        margin_sql = " + ".join(
            [
                *([quoted(onto)] if onto else []),
                sql_number(self.intercept),
                *terms.values(),
            ]
        )
        helper_cols = enriched_df.columns[len(rows.columns) :]
        return enriched_df.withColumn(
            name, F.when(all_finite(self.slopes), F.expr(margin_sql))
        ).drop(*helper_cols)


def weights_table(spark: SparkSession, weights: Iterable[Weight]) -> DataFrame:
    """Create a DataFrame from a model's weights."""
    return create_local_df(
        spark, weights, "feature string, category string, weight double"
    )


def margins_by_model(
    rows: DataFrame, models: Sequence[LogisticModel], indexes_col: Column | None = None
) -> DataFrame:
    """Explode each row into one row per model, adding ``model_index`` and ``margin``. All numerics must be finite.

    ``indexes_col`` optionally gives each row its own array of model indexes. A category's weights for all models are
    stored contiguously, so each category is looked up once per row and the generated code is the same for any number
    of models. Features with few weights are inlined as an array literal, with leading zeros for unseen categories;
    larger ones use a join.
    """

    def model_value_sql(values: Iterable[float]) -> str:
        return f"double(array({', '.join(map(sql_number, values))})[{MODEL_INDEX}])"

    terms = [model_value_sql(model.intercept for model in models)]
    weight_tables: dict[str, dict[Category, list[float]]] = defaultdict(dict)
    for name, category in dict.fromkeys(
        cell for model in models for cell in model.cells()
    ):
        weight_tables[name][category] = [
            model.categories.get(name, {}).get(category, 0.0) for model in models
        ]

    df, offsets, literals = rows, {}, {}
    for name, table in weight_tables.items():
        column = f"_weights_{name}"
        if len(table) * len(models) <= INLINE_WEIGHTS:
            offsets[name] = {
                category: position * len(models)
                for position, category in enumerate(table, start=1)
            }
            literals[column] = collection_literal(
                [*[0.0] * len(models), *chain(*table.values())], "array<double>"
            )
            terms.append(f"{column}[{slot_column(name)} + {MODEL_INDEX}]")
        else:
            df = join_categories(df, name, table, f"{column} array<double>")
            terms.append(f"coalesce({column}[{MODEL_INDEX}], 0D)")
    for name in dict.fromkeys(name for model in models for name in model.slopes):
        terms.append(
            f"{quoted(name)} * {model_value_sql(model.slopes.get(name, 0.0) for model in models)}"
        )

    df, offset_exprs = map_categories(df, offsets, "int")
    indexes = (
        collection_literal(list(range(len(models))), "array<int>")
        if indexes_col is None
        else indexes_col
    )
    return (
        df.selectExpr(
            "*",
            *(
                f"coalesce({expr}, 0) AS {slot_column(name)}"
                for name, expr in offset_exprs.items()
            ),
        )
        .withColumn(MODEL_INDEX, F.explode(indexes))
        .withColumns(literals)
        .selectExpr(
            *map(quoted, rows.columns), MODEL_INDEX, f"{' + '.join(terms)} AS {MARGIN}"
        )
    )
