"""Distributed training of multiple regularized logistic regression models at once.

Each solver iteration is a pass over the data. On one-hot blocks with unscaled numerics, L-BFGS needs about a hundred
passes and Newton's method fewer than ten; MLlib's own Newton solver cannot express this penalty and fits one model
per pass. Here all candidates share each pass, and ``newton`` solves models of any dimension. Only the models and
their categories are ever collected to the driver.
"""

import logging
import math
from collections import Counter
from collections.abc import Collection, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskweave.config import FitSettings, Roles
from riskweave.errors import TrainingDataError
from riskweave.functions.values import all_finite
from riskweave.models import newton
from riskweave.models.logistic import LogisticModel
from riskweave.operators.categories import Category, category_counts
from riskweave.operators.encoding import Encoder, slot_column
from riskweave.operators.schemas import require_columns
from riskweave.session import session_setting

log = logging.getLogger(__name__)

CANDIDATES_PER_WAVE = 64
ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_TASK = 5_000
MERGE_FAN_IN = 32
# Maximum size of the partial sums that one task accumulates in a pass, or that the driver collects afterwards.
MAX_SUMS_BYTES = 128 << 20
# Arrow batch size for Python workers. Spark's row limit does not bound it, since each row holds an entire block.
BATCH_BYTES = 2 << 20

_PART = "_part"
_LABEL = "_label"
_USABLE = "_usable"

Key = TypeVar("Key", bound=Hashable)


@dataclass(frozen=True)
class Candidate:
    """A model to fit: its features, its settings, and the ids of the data splits to train on (None for all)."""

    roles: Roles
    settings: FitSettings
    parts: Collection[int] | None = None


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its total and per-category row counts, mean training loss and convergence status.

    ``settings`` holds the resolved numeric class weights, which are also applied to the loss.
    """

    model: LogisticModel
    settings: FitSettings
    row_count: int
    positives: int
    category_rows: Mapping[tuple[str, Category], int]
    log_loss: float
    objective: float
    iterations: int
    converged: bool


class _Design(NamedTuple):
    """A candidate with its encoder and training data statistics."""

    settings: FitSettings
    parts: frozenset[int]
    encoder: Encoder
    row_count: int
    positives: int
    category_rows: Mapping[tuple[str, Category], int]

    @property
    def class_rows(self) -> tuple[int, int]:
        """The negative and positive row counts."""
        return self.row_count - self.positives, self.positives

    def fit(
        self,
        weights: Sequence[float],
        objective: float,
        iterations: int,
        converged: bool,
    ) -> FitResult:
        """Build a ``FitResult`` from the solver's weights, which are in encoder slot order with any intercept last."""
        encoder = self.encoder
        model = LogisticModel(
            weights[-1] if self.settings.fit_intercept else 0.0,
            dict(
                zip(
                    encoder.roles.numerics,
                    weights[encoder.indicator_count : encoder.width],
                    strict=True,
                )
            ),
            {
                name: {category: weights[slot] for category, slot in slots.items()}
                for name, slots in encoder.slots.items()
            },
        )
        penalty = math.fsum(weight**2 for weight in weights[: encoder.width]) / 2
        loss = (objective - penalty) / (self.settings.c * self.row_count)
        counts = (self.row_count, self.positives, self.category_rows)
        return FitResult(
            model, self.settings, *counts, loss, objective, iterations, converged
        )


def fit_logistic(rows: DataFrame, roles: Roles, settings: FitSettings) -> FitResult:
    """Fit one model. Raises ``TrainingDataError`` if a numeric is non-finite or either class is missing."""
    results = fit_candidates(rows, {roles.target: Candidate(roles, settings)})
    if not results:
        raise TrainingDataError(
            f"the training rows must have both values of {roles.target}"
        )
    return results[roles.target]


def fit_candidates(
    rows: DataFrame, candidates: Mapping[Key, Candidate], part: Column | None = None
) -> dict[Key, FitResult]:
    """Fit models for the same target in shared passes, skipping candidates whose training data is missing a class.

    ``part`` assigns each row the integer split id by which candidates select it. Each candidate learns its categories
    from its own training rows only.
    """
    if not candidates:
        return {}
    roles = _merge_roles([candidate.roles for candidate in candidates.values()])
    require_columns(rows, roles.columns)
    labelled_df = rows.select(
        (F.lit(0) if part is None else part).cast("int").alias(_PART),
        F.col(roles.target).eqNullSafe(1).cast("int").alias(_LABEL),
        *roles.features,
    )
    designs = _build_designs(labelled_df, roles, candidates)
    results = (
        dict(
            zip(
                designs,
                _fit_designs(labelled_df, roles, list(designs.values())),
                strict=True,
            )
        )
        if designs
        else {}
    )
    for key, result in results.items():
        level = logging.INFO if result.converged else logging.WARNING
        log.log(
            level,
            "fitted %s in %d iterations, converged: %s",
            key,
            result.iterations,
            result.converged,
        )
    return results


def iter_waves(pending_df: DataFrame) -> Iterator[list[Row]]:
    """Stream a DataFrame with one row per model to the driver in waves (batches) of at most ``CANDIDATES_PER_WAVE``."""
    rows = pending_df.toLocalIterator()
    while wave := list(islice(rows, CANDIDATES_PER_WAVE)):
        yield wave


def search_options(settings: FitSettings) -> dict:
    """Convert the settings to keyword arguments for ``newton.Search``."""
    return {
        name: getattr(settings, name)
        for name in ("c", "max_iter", "tol", "fit_intercept")
    }


def _merge_roles(all_roles: Sequence[Roles]) -> Roles:
    return replace(
        all_roles[0],
        categoricals=tuple(
            dict.fromkeys(name for roles in all_roles for name in roles.categoricals)
        ),
        numerics=tuple(
            dict.fromkeys(name for roles in all_roles for name in roles.numerics)
        ),
    )


def _build_designs(
    labelled_df: DataFrame, roles: Roles, candidates: Mapping[Key, Candidate]
) -> dict[Key, _Design]:
    """Build a design for each candidate whose training data contains both classes."""
    splits_by_key = {
        key: None if candidate.parts is None else frozenset(candidate.parts)
        for key, candidate in candidates.items()
    }
    counts_by_splits, all_splits = _count_categories(
        labelled_df, roles, set(splits_by_key.values())
    )
    designs = {}
    for key, candidate in candidates.items():
        counts = counts_by_splits[splits_by_key[key]]
        negatives = counts[_LABEL, "0"]
        positives = counts[_LABEL, "1"]
        if negatives and positives:
            category_rows = {
                cell: count
                for cell, count in counts.items()
                if cell[0] in candidate.roles.categoricals
            }
            settings = candidate.settings.for_classes(negatives, positives)
            splits = splits_by_key[key] or all_splits
            encoder = Encoder.of(category_rows, candidate.roles)
            designs[key] = _Design(
                settings,
                splits,
                encoder,
                negatives + positives,
                positives,
                category_rows,
            )
    return designs


def _count_categories(
    labelled_df: DataFrame, roles: Roles, split_sets: Collection[frozenset[int] | None]
) -> tuple[dict[frozenset[int] | None, Counter], frozenset[int]]:
    """Return the row counts per category for each set of splits, and the split ids present in the data.

    The label and the row validity flag are counted as two extra features. The per-split counts stay in a DataFrame,
    which is streamed into the totals on the driver one partition at a time.
    """
    flagged_df = labelled_df.withColumn(_USABLE, all_finite(roles.numerics))
    counts_df = category_counts(
        flagged_df, [*roles.categoricals, _LABEL, _USABLE], by=[_PART]
    )
    totals = {splits: Counter() for splits in split_sets}
    counters_by_split = {}
    for split_id, feature, category, count in counts_df.toLocalIterator(
        prefetchPartitions=True
    ):
        if (feature, category) == (_USABLE, "false"):
            is_finite = labelled_df.agg(
                *(F.bool_and(all_finite([name])).alias(name) for name in roles.numerics)
            ).first()
            invalid_columns = [name for name in roles.numerics if not is_finite[name]]
            raise TrainingDataError(
                f"nothing is imputed, but there are non-finite values in {', '.join(invalid_columns)}"
            )
        if split_id not in counters_by_split:
            counters_by_split[split_id] = [
                counts
                for splits, counts in totals.items()
                if splits is None or split_id in splits
            ]
        for counts in counters_by_split[split_id]:
            counts[feature, category] += count
    return totals, frozenset(counters_by_split)


def _fit_designs(
    labelled_df: DataFrame, roles: Roles, designs: Sequence[_Design]
) -> list[FitResult]:
    shared_encoder = Encoder.of(
        (cell for design in designs for cell in design.category_rows), roles
    )
    problems = {
        index: _build_problem(design, shared_encoder)
        for index, design in enumerate(designs)
    }
    searches = [
        newton.Search(
            problem.loss, design.class_rows, **search_options(design.settings)
        )
        for design, problem in zip(designs, problems.values(), strict=True)
    ]
    train_df = labelled_df.filter(
        F.col(_PART).isin(*frozenset().union(*(design.parts for design in designs)))
    )
    row_counts = {design.parts: design.row_count for design in designs}
    blocks, tasks = _pack_blocks(train_df, shared_encoder, sum(row_counts.values()))
    # Persisting preserves lineage, so blocks on a lost executor are recomputed.
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while active_searches := _next_searches(searches):
            for index, sums in _sum_over_blocks(
                blocks, tasks, problems, active_searches
            ).items():
                searches[index].advance(sums)
    finally:
        blocks.unpersist()
    return [
        design.fit(
            search.weights.tolist(),
            search.objective,
            search.iterations,
            search.converged,
        )
        for design, search in zip(designs, searches, strict=True)
    ]


def _next_searches(searches: Sequence[newton.Search]) -> dict[int, newton.Search]:
    """Select as many unfinished searches as fit within ``MAX_SUMS_BYTES``, and at least one if any remain."""
    active_searches = {
        index: search for index, search in enumerate(searches) if search.trial
    }
    while len(active_searches) > 1 and _sums_bytes(active_searches) > MAX_SUMS_BYTES:
        active_searches.popitem()
    return active_searches


def _sums_bytes(searches: Mapping[int, newton.Search]) -> int:
    return sum(search.sums_bytes for search in searches.values())


def _build_problem(design: _Design, shared_encoder: Encoder) -> newton.Problem:
    slot_mapping = np.zeros(shared_encoder.indicator_count, np.int64)
    for name, slots in design.encoder.slots.items():
        slot_mapping[[shared_encoder.slots[name][category] for category in slots]] = (
            list(slots.values())
        )
    roles = design.encoder.roles
    categorical_indices = [
        shared_encoder.roles.categoricals.index(name) for name in roles.categoricals
    ]
    numeric_indices = [
        shared_encoder.roles.numerics.index(name) for name in roles.numerics
    ]
    intercept_indices = (
        [len(shared_encoder.roles.numerics)] if design.settings.fit_intercept else []
    )
    category_rows = [
        np.array([design.category_rows[name, category] for category in slots])
        for name, slots in design.encoder.slots.items()
    ]
    pools = newton.assign_pools(category_rows, len(numeric_indices + intercept_indices))
    loss = newton.Loss(np.array(design.settings.class_weights), pools)
    return newton.Problem(
        design.parts,
        categorical_indices,
        numeric_indices + intercept_indices,
        slot_mapping,
        loss,
    )


def _pack_blocks(
    labelled_df: DataFrame, encoder: Encoder, row_count: int
) -> tuple[DataFrame, int]:
    """Encode the rows as NumPy blocks and return them with an upper bound on their partition count."""
    roles = encoder.roles
    # Two array columns convert to Arrow several times faster than one column per feature.
    slots = F.array(*map(slot_column, roles.categoricals))
    numerics = F.array(*roles.numerics)
    array_columns = (
        slots.cast("array<int>").alias("slots"),
        numerics.cast("array<double>").alias("numerics"),
    )
    encoded_df = encoder.with_slots(labelled_df).select(_PART, _LABEL, *array_columns)
    cores = labelled_df.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        math.ceil(row_count / ROWS_PER_TASK),
        min(cores, math.ceil(row_count / MIN_ROWS_PER_TASK)),
    )
    # A small input may be a single file and is cheap to repartition. A large one already has enough partitions.
    partitioned_df = (
        encoded_df.repartition(tasks) if tasks <= cores else encoded_df.coalesce(tasks)
    )
    return partitioned_df.mapInArrow(newton.pack_blocks, newton.BLOCK_SCHEMA), tasks


def _sum_over_blocks(
    blocks: DataFrame,
    tasks: int,
    problems: Mapping[int, newton.Problem],
    searches: Mapping[int, newton.Search],
) -> dict[int, np.ndarray]:
    """Run one pass over the data, tree-aggregating the partial sums until they are small enough to collect."""
    trials = {index: search.trial for index, search in searches.items()}
    sums_df = blocks.mapInArrow(
        partial(newton.sum_blocks, problems=problems, trials=trials), newton.SUMS_SCHEMA
    )
    while tasks > 1 and tasks * _sums_bytes(searches) > MAX_SUMS_BYTES:
        tasks = math.ceil(tasks / MERGE_FAN_IN)
        sums_df = (
            sums_df.withColumn("_branch", F.spark_partition_id() % tasks)
            .repartition(tasks * len(trials), "problem", "_branch")
            .mapInArrow(newton.merge_sums, newton.SUMS_SCHEMA)
        )
    with session_setting(
        blocks.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(BATCH_BYTES),
    ):
        return newton.aggregate_sums(sums_df.toArrow().to_batches())
