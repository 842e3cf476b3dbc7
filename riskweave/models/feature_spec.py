"""Features added to input rows, either looked up by key or computed on demand by a named function.

A ``FeatureSpec`` is plain data that is saved with a model. The same spec builds both the training set and the scoring
input, which prevents training-serving skew.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.columns import ID
from riskweave.config import ScoreSettings
from riskweave.functions.literals import sql_text
from riskweave.functions.names import quoted
from riskweave.operators.features import LOOKUP_STATUS, prepare_feature_table, look_up
from riskweave.operators.schemas import require_columns
from riskweave.scratch import materialize
from riskweave.sources.workspace import Workspace, read_location


def ordinal_encoding_sql(column: str, ordinals: Mapping[str, int], default: int) -> str:
    """Build a SQL expression that maps categories to ordinals. Unknown values and nulls map to ``default``."""
    branches = " ".join(
        f"WHEN {sql_text(category)} THEN {ordinal:d}"
        for category, ordinal in ordinals.items()
    )
    return f"CASE {quoted(column)} {branches} ELSE {default:d} END"


@dataclass(frozen=True)
class FeatureLookup:
    """A lookup of ``features`` by the join key ``key`` in the feature table located at ``table``."""

    table: str
    key: str
    features: Sequence[str]

    def load(self, spark: SparkSession) -> DataFrame:
        """Read the current feature table and prepare it for ``look_up``."""
        return prepare_feature_table(
            read_location(spark, self.table), self.key, self.features
        )

    def apply(self, rows: DataFrame, traffic: DataFrame | None = None) -> DataFrame:
        """Join the features onto the rows, with nulls where the lookup fails."""
        return look_up(rows, self.load(rows.sparkSession), self.key, traffic).drop(
            LOOKUP_STATUS
        )


@dataclass(frozen=True)
class _ResolvedLookup(FeatureLookup):
    rows: DataFrame

    def load(self, spark: SparkSession) -> DataFrame:
        """Return the table snapshot taken when the lookup was resolved."""
        return self.rows


@dataclass(frozen=True)
class FeatureFunction:
    """A SQL function that computes the column ``output``, binding each parameter ``p`` to the column ``bindings[p]``.

    Spark inlines the ``body``, so a call costs no more than the expression itself.
    """

    name: str
    parameters: Mapping[str, str]
    returns: str
    body: str
    bindings: Mapping[str, str]
    output: str

    @classmethod
    def for_score(cls, score: ScoreSettings) -> Self:
        """Build the function that computes an ordinal score from its source column."""
        body = ordinal_encoding_sql(score.source, score.grades, score.default)
        return cls(
            score.function,
            {score.source: "STRING"},
            "INT",
            body,
            {score.source: score.source},
            score.name,
        )

    @property
    def is_published(self) -> bool:
        """Whether the function belongs to a catalog schema."""
        return "." in self.name

    def define(self, spark: SparkSession) -> None:
        """Create or replace the function in its schema if published, otherwise as a temporary function."""
        function_type = "FUNCTION" if self.is_published else "TEMPORARY FUNCTION"
        signature = ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in self.parameters.items()
        )
        spark.sql(
            f"CREATE OR REPLACE {function_type} {self.name}({signature}) RETURNS {self.returns} RETURN {self.body}"
        )

    def publish(self, spark: SparkSession, schema: str) -> Self:
        """Create or replace the function in a shared catalog schema and return a copy with the qualified name."""
        published = replace(self, name=f"{schema}.{self.name}")
        published.define(spark)
        return published

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add the function's output column. An unpublished function is first registered for this session."""
        require_columns(rows, self.bindings.values())
        if not self.is_published:
            self.define(rows.sparkSession)
        arguments = ", ".join(
            f"{quoted(name)} => {quoted(column)}"
            for name, column in self.bindings.items()
        )
        return rows.withColumn(self.output, F.expr(f"{self.name}({arguments})"))


@dataclass(frozen=True)
class FeatureSpec:
    """The feature lookups and functions that enrich input rows. Lookups are applied first."""

    lookups: Sequence[FeatureLookup] = ()
    functions: Sequence[FeatureFunction] = ()

    @classmethod
    def configured(cls, workspace: Workspace) -> Self:
        """Build a spec for the stored features in the workspace's feature table and the configured score."""
        config = workspace.config
        lookup = FeatureLookup(
            workspace.address(config.tables.features), ID, config.features.stored
        )
        return cls((lookup,), (FeatureFunction.for_score(config.score),))

    @property
    def looked_up(self) -> list[str]:
        """The columns added by the lookups."""
        return [name for lookup in self.lookups for name in lookup.features]

    @property
    def added(self) -> list[str]:
        """All columns added by the spec."""
        return [*self.looked_up, *(function.output for function in self.functions)]

    @property
    def inputs(self) -> list[str]:
        """The required input columns: the lookup keys and any function arguments that the spec does not add."""
        arguments = [
            column
            for function in self.functions
            for column in function.bindings.values()
        ]
        return [
            *(lookup.key for lookup in self.lookups),
            *(name for name in arguments if name not in self.added),
        ]

    def resolved(self, spark: SparkSession) -> Self:
        """Return a copy with the lookup tables materialized for reuse within a job. The copy cannot be serialized."""
        lookups = (
            _ResolvedLookup(**asdict(lookup), rows=materialize(lookup.load(spark)))
            for lookup in self.lookups
        )
        return replace(self, lookups=tuple(lookups))

    def look_up(self, rows: DataFrame, traffic: DataFrame | None = None) -> DataFrame:
        """Apply the feature lookups. See ``salted_join`` for ``traffic``."""
        for lookup in self.lookups:
            rows = lookup.apply(rows, traffic)
        return rows

    def compute(self, rows: DataFrame) -> DataFrame:
        """Apply the feature functions."""
        for function in self.functions:
            rows = function.apply(rows)
        return rows

    def training_set(
        self, rows: DataFrame, label_column: str, exclude: Sequence[str] = ()
    ) -> DataFrame:
        """Build a training set that matches the serving input. Looked-up features replace same-named input columns."""
        require_columns(rows, [label_column])
        return self.compute(self.look_up(rows.drop(*self.looked_up))).drop(*exclude)

    def to_json(self) -> str:
        """Serialize the spec to JSON for saving with a model."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> Self:
        """Deserialize a spec written by ``to_json``."""
        payload = json.loads(json_str)
        return cls(
            tuple(
                FeatureLookup(entry["table"], entry["key"], tuple(entry["features"]))
                for entry in payload["lookups"]
            ),
            tuple(FeatureFunction(**entry) for entry in payload["functions"]),
        )
