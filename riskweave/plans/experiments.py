"""Multi-model experiments. Each job fits all of its models in shared passes over the data."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.columns import ID, UPDATE_TIMESTAMP
from riskweave.config import SCREENING, Config
from riskweave.errors import TrainingDataError
from riskweave.functions.literals import collection_literal, create_local_df
from riskweave.models.classifier import Classifier
from riskweave.models.feature_spec import ordinal_encoding_sql
from riskweave.models.fitting import Candidate, fit_candidates, iter_waves
from riskweave.models.grouped import fit_per_group
from riskweave.models.logistic import MODEL_INDEX, LogisticModel, margins_by_model
from riskweave.models.registry import ModelRegistry
from riskweave.operators.cleaning import usable_rows
from riskweave.operators.metrics import mean_log_loss
from riskweave.operators.splitting import fold_number
from riskweave.plans.encoding import read_valid_splits
from riskweave.plans.training import register
from riskweave.sources.workspace import Workspace

__all__ = [
    "compare_feature_sets",
    "cross_validate_penalty",
    "models_per_country",
    "refit_recorded_runs",
]

log = logging.getLogger(__name__)


def cross_validate_penalty(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Tune the penalty by cross-validation, register the best model as a new version, and report each test loss.

    Folds are assigned by id, so a reloaded patient cannot leak across folds. The test table is not used for selection.
    """
    workspace = Workspace(spark, source, config)
    roles = config.roles
    train, test = read_valid_splits(workspace)
    penalties = sorted(set(config.tuning.penalties))
    folds = range(config.tuning.folds)
    fold_col = fold_number([ID], len(folds), config.split.seed)
    candidates = {
        (c, held_out): Candidate(
            roles,
            replace(config.fit, c=c),
            [fold_id for fold_id in folds if fold_id != held_out],
        )
        for c in penalties
        for held_out in (*folds, None)
    }
    fits = fit_candidates(train, candidates, fold_col)
    if len(fits) < len(candidates):
        raise TrainingDataError(
            f"the training rows of every fold must have both values of {roles.target}"
        )

    fold_models = [fits[c, held_out].model for c in penalties for held_out in folds]
    out_of_fold_indices = F.array(
        *(fold_col + index * len(folds) for index in range(len(penalties)))
    )
    scored = margins_by_model(train, fold_models, out_of_fold_indices)
    penalty_index = F.floor(F.col(MODEL_INDEX) / len(folds))
    cv_losses = dict(
        scored.groupBy(penalty_index).agg(mean_log_loss(roles.target)).collect()
    )
    best_c = penalties[min(range(len(penalties)), key=cv_losses.get)]
    best_classifier = Classifier(fits[best_c, None].model)
    register(
        ModelRegistry(workspace),
        config.models.basic,
        best_classifier,
        candidates[best_c, None].settings,
    )

    test_losses = _mean_log_losses(
        test, [fits[c, None].model for c in penalties], roles.target
    )
    report = [
        (c, cv_losses[index], c == best_c, test_losses[index])
        for index, c in enumerate(penalties)
    ]
    return create_local_df(
        spark,
        report,
        "c double, cv_log_loss double, chosen boolean, test_log_loss double",
    )


def refit_recorded_runs(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Refit each registered run of the basic model on data up to its cutoff to track performance across loads."""
    workspace = Workspace(spark, source, config)
    roles = config.roles
    train, test = read_valid_splits(workspace)
    is_registered = (F.col("model_name") == config.models.basic) & F.col(
        "model_version"
    ).isNotNull()
    runs = ModelRegistry(workspace).runs().filter(is_registered)
    runs = runs.select(
        "run_id", "model_version", F.unix_micros("data_cutoff").alias("cutoff")
    )

    report = []
    for batch in iter_waves(runs):
        cutoffs = sorted({run.cutoff for run in batch})
        time_bucket = _count_missed_cutoffs(cutoffs)
        candidates = {
            cutoff: Candidate(roles, config.fit, range(index + 1))
            for index, cutoff in enumerate(cutoffs)
        }
        fits = fit_candidates(train, candidates, time_bucket)
        test_losses = _mean_log_losses(
            test, [fit.model for fit in fits.values()], roles.target
        )
        losses_by_cutoff = {
            cutoff: (fit.log_loss, loss)
            for (cutoff, fit), loss in zip(fits.items(), test_losses, strict=True)
        }
        bucket_counts = dict(train.groupBy(time_bucket).count().collect())
        for run in batch:
            train_count = sum(
                bucket_counts.get(bucket, 0) for bucket in candidates[run.cutoff].parts
            )
            report.append(
                (
                    run.run_id,
                    run.model_version,
                    train_count,
                    *losses_by_cutoff.get(run.cutoff, (None, None)),
                )
            )
    schema = "run_id long, model_version long, train_rows long, train_log_loss double, test_log_loss double"
    return create_local_df(spark, report, schema)


def models_per_country(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Fit a separate classifier for every country, and save their coefficients in the table ``country_models``."""
    workspace = Workspace(spark, source, config)
    region = config.features.region
    train = usable_rows(workspace.read(config.tables.train), config.roles)
    models = workspace.publish(
        "country_models",
        fit_per_group(train, region, config.roles.without(region), config.fit),
    )
    if unconverged_count := models.filter(~F.col("converged")).count():
        log.warning(
            "%d fits did not converge; see the column converged of country_models",
            unconverged_count,
        )
    return models.select(region, "train_rows", "positives", "objective")


def compare_feature_sets(
    spark: SparkSession, source: str, config: Config = SCREENING
) -> DataFrame:
    """Compare log loss with all features, without stored features, and with graded features ordinal-encoded."""
    roles, score = config.roles, config.score
    ordinal_cols = {
        f"{name}_grade": F.expr(ordinal_encoding_sql(name, score.grades, score.default))
        for name in config.features.graded
    }
    variants = {
        "all": roles,
        "without_stored": roles.without(*config.features.stored),
        "graded": roles.without(*config.features.graded).with_numerics(*ordinal_cols),
    }
    train, test = (
        df.withColumns(ordinal_cols)
        for df in read_valid_splits(Workspace(spark, source, config))
    )
    fits = fit_candidates(
        train,
        {name: Candidate(variant, config.fit) for name, variant in variants.items()},
    )
    if not fits:
        raise TrainingDataError(
            f"the training rows must have both values of {roles.target}"
        )

    test_losses = _mean_log_losses(
        test, [fit.model for fit in fits.values()], roles.target
    )
    report = [
        (name, fit.model.width, fit.log_loss, test_loss)
        for (name, fit), test_loss in zip(fits.items(), test_losses, strict=True)
    ]
    return create_local_df(
        spark,
        report,
        "variant string, width int, train_log_loss double, test_log_loss double",
    )


def _mean_log_losses(
    rows: DataFrame, models: Sequence[LogisticModel], label: str
) -> list[float | None]:
    """Compute each model's mean log loss in a single pass over the rows."""
    losses = dict(
        margins_by_model(rows, models)
        .groupBy(MODEL_INDEX)
        .agg(mean_log_loss(label))
        .collect()
    )
    return [losses.get(index) for index in range(len(models))]


def _count_missed_cutoffs(cutoffs: Sequence[int]) -> Column:
    """Count the cutoffs (in epoch microseconds) that precede each row's load timestamp."""
    return F.size(
        F.filter(
            collection_literal(cutoffs, "array<long>"),
            lambda cutoff: cutoff < F.unix_micros(UPDATE_TIMESTAMP),
        )
    )
