"""A model registry that stores weights, signatures, aliases and training runs in four small append-only tables.

Reads union the source and output tables, so new versions continue the source's numbering and old versions remain
loadable. A version is written before anything references it, so an interrupted job never leaves an alias pointing to
an incomplete model.
"""

import operator
import time
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.columns import UPDATE_TIMESTAMP
from riskweave.config import FitSettings
from riskweave.errors import NotFoundError, SchemaError
from riskweave.functions.literals import create_local_df
from riskweave.models.classifier import OUTPUT_SCHEMA, Classifier
from riskweave.models.feature_spec import FeatureFunction, FeatureSpec
from riskweave.models.logistic import LogisticModel, Weight
from riskweave.sources.tables import Table
from riskweave.sources.workspace import Workspace, read_location

SIGNATURES = "model_signatures"
ALIASES = "model_aliases"
# Chunk limits for loading all versions: the approximate number of weights and the maximum number of versions.
PORTION_WEIGHTS = 500_000
PORTION_VERSIONS = 64

WEIGHTS_SCHEMA = "model_name string, model_version long, feature string, category string, weight double"
SIGNATURES_SCHEMA = """model_name string, model_version long, saved_at timestamp, categoricals array<string>,
    numerics array<string>, feature_spec string, input_schema string, output_schema string"""
ALIASES_SCHEMA = (
    "model_name string, alias string, model_version long, moved_at timestamp"
)
RUNS_SCHEMA = """run_id long, model_name string, model_version long, started_at timestamp, data_cutoff timestamp,
    branch string, git_sha string, training_table string, training_batches array<string>,
    parameters map<string, string>, measures map<string, double>, tags map<string, string>"""


@dataclass(frozen=True)
class Run:
    """Metadata for a training run, which used the rows of ``training_table`` updated at or before ``data_cutoff``.

    If that is an output table, ``training_batches`` lists the batches it contained at the time.
    """

    run_id: int
    model_name: str
    model_version: int | None
    started_at: datetime
    data_cutoff: datetime
    branch: str | None
    git_sha: str | None
    training_table: str | None
    training_batches: Sequence[str] | None
    parameters: Mapping[str, str] | None
    measures: Mapping[str, float] | None
    tags: Mapping[str, str] | None


def _first_row(rows: DataFrame) -> dict | None:
    """Return the first row, or None. Arrow keeps timestamps in UTC, whereas ``first`` converts them to local time."""
    return next(iter(rows.limit(1).toArrow().to_pylist(maps_as_pydicts="strict")), None)


def _matches_version(name: str, version: int) -> Column:
    return (F.col("model_name") == name) & (F.col("model_version") == version)


def _serialize_schemas(classifier: Classifier) -> tuple[str, str]:
    return classifier.input_schema.json(), OUTPUT_SCHEMA.json()


class ModelRegistry:
    """Loads and saves the models of one workspace."""

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.config = workspace.config
        self._opened_at = datetime.now(UTC)

    def weights(self, name: str, version: int) -> list[Weight]:
        """Return the (feature, category, weight) rows of a model version."""
        weights = self._collect_weights(_matches_version(name, version))
        if not weights:
            raise NotFoundError(f"model {name} has no version {version}")
        return weights[name, version]

    def highest_version(self, name: str, below: int | None = None) -> int | None:
        """Return the model's highest version (less than ``below``, if given), or None if there is none."""
        condition = F.col("model_name") == name
        condition = (
            condition if below is None else condition & (F.col("model_version") < below)
        )
        latest_row = self._newest(
            self.config.tables.weights, WEIGHTS_SCHEMA, condition, "model_version"
        )
        return latest_row["model_version"] if latest_row else None

    def served_version(self, name: str) -> int:
        """Return the version that the configured alias points to, falling back to the highest version."""
        if (aliased_version := self._aliased_version(name)) is not None:
            return aliased_version
        if (latest_version := self.highest_version(name)) is None:
            raise NotFoundError(f"there is no model named {name}")
        return latest_version

    def load(self, name: str, version: int | None = None) -> Classifier:
        """Load a version of the named model, defaulting to the served version.

        If the version was saved as weights only, with no signature, its features are taken from the configuration.
        """
        version = self.served_version(name) if version is None else version
        weights = self.weights(name, version)
        if signature := self._newest(
            SIGNATURES, SIGNATURES_SCHEMA, _matches_version(name, version), "saved_at"
        ):
            model = LogisticModel.from_weights(
                weights, signature["categoricals"], signature["numerics"]
            )
            classifier = Classifier(
                model, FeatureSpec.from_json(signature["feature_spec"]), version
            )
            if _serialize_schemas(classifier) != (
                signature["input_schema"],
                signature["output_schema"],
            ):
                raise SchemaError(
                    f"version {version} of model {name} does not have the schemas it was saved with"
                )
            return classifier
        model = self._configured_model(weights)
        if name == self.config.models.lookup:
            return Classifier(model, FeatureSpec.configured(self.workspace), version)
        functions = (
            (FeatureFunction.for_score(self.config.score),)
            if self.config.score.name in model.slopes
            else ()
        )
        return Classifier(model, FeatureSpec(functions=functions), version)

    def all_versions(self) -> Iterator[dict[tuple[str, int], LogisticModel]]:
        """Yield all versions of all models in one or more chunks, using the configured features and score."""
        layer_dfs = self._layers(self.config.tables.weights, WEIGHTS_SCHEMA)
        weights_df = reduce(
            DataFrame.union,
            layer_dfs,
            create_local_df(self.workspace.spark, [], WEIGHTS_SCHEMA),
        )

        def load_chunk(
            conditions: list[Column],
        ) -> dict[tuple[str, int], LogisticModel]:
            weights_by_version = self._collect_weights(
                reduce(operator.or_, conditions, F.lit(False))
            )
            return {
                key: self._configured_model(weights)
                for key, weights in weights_by_version.items()
            }

        chunk, num_weights = [], 0
        for name, version, count in (
            weights_df.groupBy("model_name", "model_version").count().toLocalIterator()
        ):
            if num_weights >= PORTION_WEIGHTS or len(chunk) == PORTION_VERSIONS:
                yield load_chunk(chunk)
                chunk, num_weights = [], 0
            chunk = [*chunk, _matches_version(name, version)]
            num_weights = num_weights + count
        yield load_chunk(chunk)

    def save(self, name: str, classifier: Classifier) -> int:
        """Save the classifier, with its schemas and feature spec, as the model's next version and return its number.

        Saving never changes the served version. A model without an alias is served at its highest version, so the
        alias is pinned to that version first.
        """
        latest_version = self.highest_version(name)
        if latest_version is not None and self._aliased_version(name) is None:
            self.promote(name, latest_version)
        version = 1 + (latest_version or 0)
        model = classifier.model
        features = (
            list(model.categories),
            list(model.slopes),
            classifier.spec.to_json(),
        )
        signature = (
            name,
            version,
            datetime.now(UTC),
            *features,
            *_serialize_schemas(classifier),
        )
        self._append(SIGNATURES, SIGNATURES_SCHEMA, [signature])
        self._append(
            self.config.tables.weights,
            WEIGHTS_SCHEMA,
            [(name, version, *row) for row in model.weights()],
        )
        return version

    def promote(self, name: str, version: int, label: str | None = None) -> None:
        """Point the configured alias at any saved version. Repeating a ``label`` is a no-op."""
        if self.highest_version(name, below=version + 1) != version:
            raise NotFoundError(f"model {name} has no version {version}")
        self._append(
            ALIASES,
            ALIASES_SCHEMA,
            [(name, self.config.models.alias, version, datetime.now(UTC))],
            label,
        )

    def record_run(
        self,
        name: str,
        version: int,
        settings: FitSettings,
        measures: Mapping[str, float],
        label: str | None = None,
    ) -> Run:
        """Record how a version was trained from the workspace's training table, and return the stored run."""
        table = self.config.tables.train
        tags = dict(self.config.tags)
        train_df = self.workspace.read(table)
        run = Run(
            run_id=time.time_ns() // 1_000,
            model_name=name,
            model_version=version,
            started_at=self._opened_at,
            data_cutoff=_first_row(
                train_df.agg(F.max(UPDATE_TIMESTAMP).alias(UPDATE_TIMESTAMP))
            )[UPDATE_TIMESTAMP],
            branch=tags.get("branch"),
            git_sha=tags.get("git_sha"),
            training_table=self.workspace.address(table),
            training_batches=(
                self.workspace.table(table).batches()
                if self.workspace.has_written(table)
                else None
            ),
            parameters={key: str(value) for key, value in asdict(settings).items()},
            measures=dict(measures),
            tags=tags,
        )
        label = label or f"run_{run.run_id}"
        self._append(
            self.config.tables.runs, RUNS_SCHEMA, [asdict(run).values()], label
        )
        return self.labelled_run(label)

    def labelled_run(self, label: str) -> Run | None:
        """Return the run recorded under ``label``, if any."""
        table = self.workspace.table(self.config.tables.runs)
        return (
            Run(**_first_row(table.read_batches([label])))
            if table.has_batch(label)
            else None
        )

    def runs(self) -> DataFrame:
        """Return all recorded runs."""
        run_dfs = self._layers(self.config.tables.runs, RUNS_SCHEMA)
        return (
            reduce(DataFrame.union, run_dfs)
            if run_dfs
            else create_local_df(self.workspace.spark, [], RUNS_SCHEMA)
        )

    def newest_run(self, name: str, branch: str | None = None) -> Run | None:
        """Return the model's most recently started run, optionally filtered by branch."""
        condition = F.col("model_name") == name
        condition = (
            condition if branch is None else condition & (F.col("branch") == branch)
        )
        latest_row = self._newest(
            self.config.tables.runs, RUNS_SCHEMA, condition, "started_at", "run_id"
        )
        return Run(**latest_row) if latest_row else None

    def training_rows(self, run: Run) -> DataFrame:
        """Return the training table as of the given run. The cutoff is a literal, which allows predicate pushdown."""
        spark = self.workspace.spark
        location = run.training_table or self.workspace.address(
            self.config.tables.train
        )
        batches = run.training_batches
        train_df = (
            Table(spark, location).read_batches(batches)
            if batches
            else read_location(spark, location)
        )
        return train_df.filter(F.col(UPDATE_TIMESTAMP) <= run.data_cutoff)

    def _aliased_version(self, name: str) -> int | None:
        condition = (F.col("model_name") == name) & (
            F.col("alias") == self.config.models.alias
        )
        alias_row = self._newest(ALIASES, ALIASES_SCHEMA, condition, "moved_at")
        return alias_row["model_version"] if alias_row else None

    def _configured_model(self, weights: list[Weight]) -> LogisticModel:
        roles = self.config.roles
        score_col = self.config.score.name
        numerics = (
            (*roles.numerics, score_col)
            if any(row[0] == score_col for row in weights)
            else roles.numerics
        )
        return LogisticModel.from_weights(weights, roles.categoricals, numerics)

    def _collect_weights(self, wanted: Column) -> dict[tuple[str, int], list[Weight]]:
        """Collect weights by model and version. A version in the output folder overrides the same one in the source."""
        weights_by_version = {}
        for layer_df in reversed(
            self._layers(self.config.tables.weights, WEIGHTS_SCHEMA)
        ):
            layer_weights = defaultdict(list)
            for row in layer_df.filter(wanted).collect():
                layer_weights[row.model_name, row.model_version].append(
                    (row.feature, row.category, row.weight)
                )
            weights_by_version |= layer_weights
        return weights_by_version

    def _layers(self, name: str, schema: str) -> list[DataFrame]:
        struct = StructType.fromDDL(schema)
        return [
            read_location(self.workspace.spark, location, struct)
            for location in self.workspace.addresses(name)
        ]

    def _newest(
        self, name: str, schema: str, wanted: Column, *order: str
    ) -> dict | None:
        """Return the latest row by the ``order`` columns that matches ``wanted``, or None."""
        dfs = self._layers(name, schema)
        return (
            _first_row(
                reduce(DataFrame.union, dfs).filter(wanted).orderBy(*map(F.desc, order))
            )
            if dfs
            else None
        )

    def _append(
        self, name: str, schema: str, rows: list, label: str | None = None
    ) -> None:
        """Append in-memory rows as a single file. The data is small: at most one model's weights."""
        self.workspace.table(name).append(
            create_local_df(self.workspace.spark, rows, schema).coalesce(1), label
        )
