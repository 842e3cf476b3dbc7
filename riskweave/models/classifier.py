"""A model packaged for serving: its weights plus the feature lookups and functions that enrich its input."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from riskweave.columns import MARGIN, PREDICTION, PROBABILITY
from riskweave.functions.logistic import prediction_columns
from riskweave.models.feature_spec import FeatureSpec
from riskweave.models.logistic import MODEL_INDEX, LogisticModel, margins_by_model
from riskweave.operators.schemas import require_schema

OUTPUT_SCHEMA = StructType(
    [StructField(PROBABILITY, DoubleType()), StructField(PREDICTION, LongType())]
)


def input_schema(
    string_columns: Iterable[str], numeric_columns: Iterable[str]
) -> StructType:
    """Build a model's input schema: keys and categoricals as strings, followed by numerics as doubles."""
    types = dict.fromkeys(string_columns, StringType()) | dict.fromkeys(
        numeric_columns, DoubleType()
    )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Classifier:
    """Scores rows with a model and its feature spec. ``version`` is set once the classifier is registered.

    The margin is additive, so scoring runs in two phases. ``begin`` reduces the caller-supplied features to a partial
    margin. Subsequent shuffles for lookups or deduplication then move a few columns instead of whole rows, and
    ``finish`` adds the contributions of the remaining features.
    """

    model: LogisticModel
    spec: FeatureSpec = field(default_factory=FeatureSpec)
    version: int | None = None

    @property
    def supplied_part(self) -> LogisticModel:
        """The submodel for the caller-supplied features."""
        return self.model.without(self.spec.added)

    @property
    def input_schema(self) -> StructType:
        """The columns that a caller must supply: the lookup keys and the features that the spec does not add."""
        submodel = self.supplied_part
        return input_schema(
            [*(lookup.key for lookup in self.spec.lookups), *submodel.categories],
            submodel.slopes,
        )

    def version_column(self) -> Column:
        """Return the version as a literal column named ``model_version``."""
        return F.lit(self.version).cast("long").alias("model_version")

    def begin(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Project to the ``keep`` columns, the spec's inputs and the partial ``margin``. Supports streaming input."""
        require_schema(df, self.input_schema)
        return self.supplied_part.with_margin(df).select(
            *dict.fromkeys([*keep, *self.spec.inputs]), MARGIN
        )

    def finish(
        self, df: DataFrame, margin_column: str = MARGIN, onto: str | None = None
    ) -> DataFrame:
        """Add the spec features' contributions to a partial margin and store the result in ``margin_column``.

        The partial margin is read from ``onto``, defaulting to ``margin_column``. Lookups must already be applied.
        """
        submodel = self.model.only(self.spec.added)
        return submodel.with_margin(
            self.spec.compute(df), margin_column, onto=onto or margin_column
        )

    def with_margin(
        self, df: DataFrame, keep: Sequence[str], distinct: bool = False
    ) -> DataFrame:
        """Return the ``keep`` columns, the spec's columns and ``margin``, which is null unless all numerics are finite.

        With ``distinct``, rows are deduplicated, so ``keep`` must uniquely identify each distinct row.
        """
        partial_df = (
            self.begin(df, keep).distinct() if distinct else self.begin(df, keep)
        )
        if not self.spec.added:
            return partial_df
        return self.finish(self.spec.look_up(partial_df, traffic=df)).select(
            *keep, *self.spec.added, MARGIN
        )

    def score(
        self, df: DataFrame, keep: Sequence[str], distinct: bool = False
    ) -> DataFrame:
        """Score rows as in ``with_margin``, returning the probability and prediction instead of the margin."""
        return self.with_margin(df, keep, distinct).select(
            *keep, *self.spec.added, *prediction_columns()
        )


def compute_partial_margins(
    df: DataFrame, classifiers: Mapping[str, Classifier], keep: Sequence[str]
) -> DataFrame:
    """Compute partial margins as in ``Classifier.begin``, with one column named after each classifier.

    All numerics must be finite. Rows are deduplicated, so ``keep`` must uniquely identify each distinct row.
    """
    for classifier in classifiers.values():
        require_schema(df, classifier.input_schema)
    group_columns = dict.fromkeys(
        [*keep, *(name for clf in classifiers.values() for name in clf.spec.inputs)]
    )
    margin_aggs = (
        F.max(F.when(F.col(MODEL_INDEX) == index, F.col(MARGIN))).alias(name)
        for index, name in enumerate(classifiers)
    )
    margins_df = margins_by_model(
        df, [classifier.supplied_part for classifier in classifiers.values()]
    )
    return margins_df.groupBy(*group_columns).agg(*margin_aggs)
