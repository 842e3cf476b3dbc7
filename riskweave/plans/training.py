"""Training, evaluating and registering classifiers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskweave.columns import ID, UPDATE_TIMESTAMP, TEST, TRAIN
from riskweave.config import SCREENING, Config, FitSettings
from riskweave.errors import TrainingDataError
from riskweave.folders import fingerprint
from riskweave.functions.literals import create_local_df
from riskweave.functions.values import all_finite
from riskweave.models.classifier import Classifier
from riskweave.models.feature_spec import FeatureSpec
from riskweave.models.fitting import FitResult, fit_logistic
from riskweave.models.registry import ModelRegistry, Run
from riskweave.operators.cleaning import usable_rows, with_validation_problems
from riskweave.operators.metrics import (
    CONFUSION_COUNTS,
    METRIC_NAMES,
    binary_metrics,
    class_report,
)
from riskweave.operators.sides import union_splits
from riskweave.plans.feature_table import publish_features
from riskweave.plans.ingest import load_csv_deliveries
from riskweave.scratch import cleans_up, materialize, scratch_scope
from riskweave.sources.catalog import export_schema
from riskweave.sources.workspace import CATALOG_PREFIX, Workspace

__all__ = [
    "csv_to_evaluated_model",
    "logistic_fit",
    "release_lookup_model",
    "retrain_and_promote",
    "train_class_weighted_model",
    "train_register_basic_model",
    "train_register_lookup_model",
    "train_register_probability_model",
]

UNUSABLE_ROWS = "unusable_rows"

_MEASURE_COLUMNS = "precision double, recall double, f1 double"


@cleans_up
def logistic_fit(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Fit the classifier on the valid train rows and return its named coefficients with their row counts.

    The objective value, iteration count and convergence status are written to the ``fit_report`` table.
    """
    workspace = Workspace(spark, source, config)
    fit = fit_logistic(
        usable_rows(workspace.read(config.tables.train), config.roles),
        config.roles,
        config.fit,
    )
    report_rows = [(fit.objective, fit.iterations, fit.converged)]
    report_df = create_local_df(
        spark, report_rows, "objective double, iterations int, converged boolean"
    )
    workspace.table("fit_report").replace(report_df)
    coefficients = [
        (
            feature,
            category,
            fit.category_rows.get((feature, category), fit.row_count),
            weight,
        )
        for feature, category, weight in fit.model.weights()
    ]
    return create_local_df(
        spark,
        coefficients,
        "feature string, category string, row_count long, coefficient double",
    )


@cleans_up
def train_register_basic_model(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Train and register the classifier, then load it by alias and report its test metrics.

    Invalid rows from both tables are quarantined in ``unusable_rows``, along with the columns that failed validation.
    """
    workspace = Workspace(spark, source, config)
    name = config.models.basic
    registry = ModelRegistry(workspace)
    fit = _fit(workspace, FeatureSpec())
    registry.promote(name, registry.save(name, Classifier(fit.model)))
    served_model = registry.load(name)
    run = registry.record_run(
        name,
        served_model.version,
        fit.settings,
        _compute_test_metrics(workspace, served_model),
    )
    _validate_lineage(registry, run, fit)

    row_counts = (
        fit.row_count,
        int(run.measures["test_rows"]),
        workspace.table(UNUSABLE_ROWS).read().count(),
    )
    report_row = (
        *row_counts,
        run.data_cutoff,
        *(run.measures[metric] for metric in METRIC_NAMES),
    )
    schema = f"train_rows long, test_rows long, rejected_rows long, data_cutoff timestamp, {_MEASURE_COLUMNS}"
    return create_local_df(spark, [report_row], schema)


def train_register_probability_model(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Train and register the classifier that outputs probabilities, then reload it and score the valid test rows."""
    workspace = Workspace(spark, source, config)
    registry = ModelRegistry(workspace)
    _train_and_promote(registry, config.models.probability, FeatureSpec())
    test_df = usable_rows(workspace.read(config.tables.test), config.roles)
    return registry.load(config.models.probability).score(
        test_df, keep=[ID, UPDATE_TIMESTAMP, config.roles.target]
    )


def train_register_lookup_model(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Publish the feature table, then train and register a classifier with automatic feature lookup.

    The reloaded model scores the valid test rows without their stored features or label. The label is passed through
    under a temporary name for comparison. If ``catalog_schema`` is set, the table and the score function are
    published to that schema, and the model references both by name.
    """
    workspace = Workspace(spark, source, config)
    registry = ModelRegistry(workspace)
    _train_and_promote(registry, config.models.lookup, _publish_lookups(workspace))
    test_df = usable_rows(workspace.read(config.tables.test), config.roles).drop(
        *config.features.stored
    )
    unlabelled_df = test_df.withColumnRenamed(config.roles.target, "_observed")
    scored_df = registry.load(config.models.lookup).score(
        unlabelled_df, keep=[ID, UPDATE_TIMESTAMP, "_observed"]
    )
    return scored_df.withColumnRenamed("_observed", config.roles.target)


def release_lookup_model(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Replace the catalog's feature table, publish the score function, retrain with both and score all requests.

    Any session sharing the catalog can then reference the table and the function by name, as the registered model does.
    """
    base_workspace = Workspace(spark, source, config)
    config = replace(
        config,
        output_dir=base_workspace.output_dir,
        catalog_schema=export_schema(base_workspace),
    )
    workspace = Workspace(spark, source, config)
    registry = ModelRegistry(workspace)
    _train_and_promote(registry, config.models.lookup, _publish_lookups(workspace))
    requests_df = workspace.read(config.tables.requests)
    return registry.load(config.models.lookup).score(
        requests_df, keep=["request_id", ID], distinct=True
    )


@cleans_up
def train_class_weighted_model(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Train and register a classifier with the configured ``class_weights``, and report per-class metrics.

    Balanced weights give both classes the same total weight, trading precision for recall on the minority class.
    """
    workspace = Workspace(spark, source, config)
    name = config.models.weighted
    target = config.roles.target
    registry = ModelRegistry(workspace)
    train_df, test_df = (usable_rows(df, config.roles) for df in workspace.read_sets())
    fit = fit_logistic(
        train_df,
        config.roles,
        replace(config.fit, class_weights=config.tuning.class_weights),
    )
    version = registry.save(name, Classifier(fit.model))
    scored_df = registry.load(name, version).with_margin(test_df, keep=[target])
    class_metrics = {
        row.entry: row for row in class_report(scored_df, target).collect()
    }
    registry.record_run(
        name,
        version,
        fit.settings,
        {metric: class_metrics["1"][metric] for metric in METRIC_NAMES},
    )
    registry.promote(name, version)

    class_stats = zip(
        fit.settings.class_weights,
        (fit.row_count - fit.positives, fit.positives),
        strict=True,
    )
    report_rows = [
        (
            label,
            weight,
            row_count,
            *(
                class_metrics[str(label)][metric]
                for metric in ("support", *METRIC_NAMES)
            ),
            fit.objective,
        )
        for label, (weight, row_count) in enumerate(class_stats)
    ]
    stats_ddl = "class_weight double, train_rows long, test_rows long"
    return create_local_df(
        spark,
        report_rows,
        f"{target} long, {stats_ddl}, {_MEASURE_COLUMNS}, objective double",
    )


@cleans_up
def csv_to_evaluated_model(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Ingest CSV files, then train, evaluate and register a model. Return the table row counts and test metrics.

    Each stage is labelled with a fingerprint of its input tables, so a rerun with the same ``output_dir``
    resumes after the last completed stage and retrains only if new files have been loaded.
    """
    workspace = Workspace(spark, source, config)
    name = config.models.basic
    registry = ModelRegistry(workspace)
    tables = load_csv_deliveries(workspace)
    label = f"tables-{fingerprint(tables.read())}"
    run = registry.labelled_run(label)
    if run is None:
        run = register(
            registry,
            name,
            Classifier(_fit(workspace, FeatureSpec()).model),
            config.fit,
            label,
        )
    registry.promote(name, run.model_version, label)

    shapes = tables.shapes()
    report_row = (
        shapes[TRAIN][0],
        shapes[TEST][0],
        *(run.measures[metric] for metric in METRIC_NAMES),
    )
    return create_local_df(
        spark, [report_row], f"train_rows long, test_rows long, {_MEASURE_COLUMNS}"
    )


@cleans_up
def retrain_and_promote(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Train a challenger on the current train table, and promote it only if its F1 exceeds the champion's."""
    workspace = Workspace(spark, source, config)
    name = config.models.basic
    registry = ModelRegistry(workspace)
    champion = registry.load(name)
    champion_metrics = _compute_test_metrics(workspace, champion)
    challenger_run = register(
        registry, name, Classifier(_fit(workspace, FeatureSpec()).model), config.fit
    )
    should_promote = challenger_run.measures["f1"] > champion_metrics["f1"]
    registry.promote(
        name, challenger_run.model_version if should_promote else champion.version
    )

    candidates = (
        ("champion", champion.version, champion_metrics, not should_promote),
        (
            "challenger",
            challenger_run.model_version,
            challenger_run.measures,
            should_promote,
        ),
    )
    report_rows = [
        (
            candidate,
            version,
            int(metrics["test_rows"]),
            *(metrics[metric] for metric in METRIC_NAMES),
            has_alias,
        )
        for candidate, version, metrics, has_alias in candidates
    ]
    schema = f"contender string, model_version long, test_rows long, {_MEASURE_COLUMNS}, holds_alias boolean"
    return create_local_df(spark, report_rows, schema)


def register(
    registry: ModelRegistry,
    name: str,
    classifier: Classifier,
    settings: FitSettings,
    label: str | None = None,
) -> Run:
    """Save a new version, evaluate the reloaded model on the test table, and record the run. Aliases are unchanged."""
    version = registry.save(name, classifier)
    metrics = _compute_test_metrics(registry.workspace, registry.load(name, version))
    return registry.record_run(name, version, settings, metrics, label)


def _publish_lookups(workspace: Workspace) -> FeatureSpec:
    """Publish the feature table and the score function, and return a ``FeatureSpec`` that references them."""
    config = workspace.config
    schema = workspace.config.catalog_schema
    publish_features(workspace)
    spec = FeatureSpec.configured(workspace)
    if not schema:
        return spec
    lookups = (
        replace(lookup, table=f"{CATALOG_PREFIX}{schema}.{config.tables.features}")
        for lookup in spec.lookups
    )
    return FeatureSpec(
        tuple(lookups),
        tuple(function.publish(workspace.spark, schema) for function in spec.functions),
    )


def _train_and_promote(registry: ModelRegistry, name: str, spec: FeatureSpec) -> None:
    with scratch_scope(registry.workspace.spark):
        fit = _fit(registry.workspace, spec)
        run = register(registry, name, Classifier(fit.model, spec), fit.settings)
    _validate_lineage(registry, run, fit)
    registry.promote(name, run.model_version)


def _validate_lineage(registry: ModelRegistry, run: Run, fit: FitResult) -> None:
    """Raise ``TrainingDataError`` if the run's recorded lineage does not reproduce its training row count."""
    reloaded_count = usable_rows(
        registry.training_rows(run), registry.config.roles
    ).count()
    if reloaded_count != fit.row_count:
        raise TrainingDataError(
            f"run {run.run_id} learned from {fit.row_count} rows, but its record gives {reloaded_count}"
        )


def _fit(workspace: Workspace, spec: FeatureSpec) -> FitResult:
    """Quarantine invalid rows from both tables, then fit on the valid train rows enriched with ``spec``'s features."""
    roles = workspace.config.roles
    train_df, test_df = workspace.read_sets()
    invalid_df = union_splits(train_df, test_df).filter(~all_finite(roles.numerics))
    workspace.table(UNUSABLE_ROWS).replace(
        with_validation_problems(invalid_df, roles.numerics)
    )

    enriched_df = spec.training_set(
        usable_rows(train_df, roles), roles.target, exclude=[UPDATE_TIMESTAMP]
    )
    model_roles = roles.with_numerics(*(function.output for function in spec.functions))
    if spec.lookups:
        # Fitting scans its input twice, so materialize it to avoid recomputing the join.
        enriched_df = materialize(enriched_df.select(*model_roles.columns))
    return fit_logistic(enriched_df, model_roles, workspace.config.fit)


def _compute_test_metrics(
    workspace: Workspace, classifier: Classifier
) -> dict[str, float]:
    """Return precision, recall, F1 and the row count for the valid test rows."""
    config = workspace.config
    scored_df = classifier.with_margin(
        workspace.read(config.tables.test), keep=[config.roles.target]
    )
    metrics = binary_metrics(scored_df, config.roles.target).first()
    return {
        **{name: metrics[name] for name in METRIC_NAMES},
        "test_rows": float(sum(metrics[name] for name in CONFUSION_COUNTS)),
    }
