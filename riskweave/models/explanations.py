"""Model explanations: coefficients, feature importance and per-row reason codes.

A feature's *effect* on a row is its contribution to the row's margin minus its mean contribution over all valid rows
(those whose numerics are all finite). For a linear model, this is its Shapley value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.columns import MARGIN
from riskweave.config import Roles
from riskweave.functions.literals import collection_literal
from riskweave.functions.logistic import log_loss, ranking_key_sql
from riskweave.functions.values import all_finite
from riskweave.models.logistic import LogisticModel
from riskweave.operators.categories import CELL
from riskweave.operators.encoding import encoded_name


def lowest_coefficients(
    weights_df: DataFrame, roles: Roles, count: int = 80
) -> DataFrame:
    """Return the ``count`` lowest feature weights by signed value, with ``ordinal`` and encoded ``column_name``."""
    column_name = encoded_name(F.col("feature"), F.col("category"), roles.categoricals)
    return (
        weights_df.filter(F.col("feature").isin(*roles.features))
        .select(
            F.struct(
                F.col("weight").alias("coefficient"),
                column_name.alias("column_name"),
                *CELL,
            ).alias("_entry")
        )
        .orderBy("_entry")
        .limit(count)
        .agg(F.sort_array(F.collect_list("_entry")).alias("_entries"))
        .select(F.posexplode("_entries").alias("_index", "_entry"))
        .select((F.col("_index") + 1).alias("ordinal"), "_entry.*")
    )


def top_reasons(
    df: DataFrame, model: LogisticModel, keep: Sequence[str], count: int
) -> DataFrame:
    """Return the top ``count`` features by signed effect for each valid row that is predicted positive.

    Features are ranked within each row to avoid a shuffle.
    """
    reasons_sql = f"zip_with(_features, _effects, (feature, effect) -> struct({ranking_key_sql('effect')}, feature, effect))"
    ranked_reasons = F.when(
        F.col(MARGIN) > 0, F.slice(F.sort_array(F.expr(reasons_sql)), 1, count)
    )
    return (
        _with_contributions(df, model, keep)
        .select(*keep, F.posexplode(ranked_reasons).alias("_index", "_reason"))
        .select(
            *keep,
            (F.col("_index") + 1).alias("reason_rank"),
            "_reason.feature",
            "_reason.effect",
        )
    )


def feature_influence(
    df: DataFrame, model: LogisticModel, label_column: str
) -> DataFrame:
    """Compute each feature's ``mean_absolute_effect`` and ``log_loss_gain`` over the valid rows.

    The gain is the increase in mean loss when the feature's contribution to every margin is replaced by its mean.
    Unlike raw weights, both metrics account for numeric scale and category frequency.
    """
    margin, label = F.col(MARGIN), F.col(label_column)
    gain = log_loss(margin - F.col("effect"), label) - F.col("_loss")
    return (
        _with_contributions(df, model, keep=[label_column])
        .withColumn("_loss", log_loss(margin, label))
        .select(
            "*",
            F.inline(F.arrays_zip("_features", "_effects")).alias("feature", "effect"),
        )
        .groupBy("feature")
        .agg(
            F.avg(F.abs("effect")).alias("mean_absolute_effect"),
            F.avg(gain).alias("log_loss_gain"),
        )
    )


def _with_contributions(
    df: DataFrame, model: LogisticModel, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, the margin and the parallel arrays ``_features`` and ``_effects`` for valid rows."""
    terms_df, terms = model.terms(df.filter(all_finite(model.slopes)))
    means = terms_df.selectExpr(*(f"avg({term})" for term in terms.values())).first()
    return terms_df.select(
        *keep, F.expr(f"array({', '.join(terms.values())})").alias("_terms")
    ).select(
        *keep,
        F.aggregate(
            "_terms", F.lit(model.intercept), lambda acc, term: acc + term
        ).alias(MARGIN),
        collection_literal(list(terms), "array<string>").alias("_features"),
        F.zip_with(
            "_terms",
            collection_literal(list(means), "array<double>"),
            lambda term, mean: term - mean,
        ).alias("_effects"),
    )
