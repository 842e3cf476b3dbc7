"""A Newton-CG solver for L2-regularised logistic regression.

Rows are packed into NumPy blocks. The loss, gradient and Hessian are additive across blocks, so Spark can distribute
them over any number of tasks. Each Newton step is solved by conjugate gradients, with one pass over the data per
Hessian-vector product. The preconditioner is the exact Hessian of a smaller model in which each feature's rarest
categories are pooled. If no pooling is needed it solves the step directly, so a model with few weights takes one pass
per step.

This module is pickled by value so that executors do not need the package installed. It must therefore not import
anything from the package.
"""

import math
import sys
from collections.abc import Generator, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "part int, slots binary, numerics binary, labels binary"
SUMS_SCHEMA = "problem int, sums binary"

# Keeps the scaled Hessian invertible when the penalty is lost to rounding error in a very large sum.
DAMPING = 1e-13
SHORTEST_STEP = 2.0**-30
ROUNDING_SLACK = 1e-12
# Number of most frequent categories that the preconditioner leaves unpooled.
UNPOOLED_CATEGORIES = 1_024
# Conjugate gradients stop when the squared residual falls to this fraction of its initial value.
RESIDUAL_SHARE = 1e-3


class Block(NamedTuple):
    """A columnar block of rows: the weight index of each categorical feature, the numeric values and the 0/1 labels.

    Numeric features map to the last weights. The intercept, if any, is a final numeric feature that is always 1.
    """

    slots: np.ndarray
    numerics: np.ndarray
    labels: np.ndarray


class Loss(NamedTuple):
    """Loss settings: the class weights and the preconditioner pool index of each model weight."""

    class_weights: np.ndarray
    pools: np.ndarray


class Problem(NamedTuple):
    """The rows and columns of the shared blocks that one model trains on, and its category index mapping."""

    parts: frozenset[int]
    categoricals: list[int]
    numerics: list[int]
    own_slots: np.ndarray
    loss: Loss


class Trial(NamedTuple):
    """An evaluation request for one pass: the loss sums at ``weights``, or the Hessian's product with ``direction``."""

    weights: np.ndarray
    direction: np.ndarray | None = None


def assign_pools(category_counts: Sequence[np.ndarray], numerics: int) -> np.ndarray:
    """Return the pool index of each weight, given each feature's row counts per category."""
    counts = np.concatenate([*category_counts, np.full(numerics, np.inf)])
    feature_ids = np.repeat(
        np.arange(len(category_counts) + 1), [*map(len, category_counts), numerics]
    )
    unpooled_ids = np.zeros(len(counts), np.int64)
    most_frequent = np.argsort(-counts, kind="stable")[: UNPOOLED_CATEGORIES + numerics]
    unpooled_ids[most_frequent] = most_frequent + 1
    return np.unique(
        feature_ids * (len(counts) + 1) + unpooled_ids, return_inverse=True
    )[1]


def loss_sums(block: Block, loss: Loss, trial: Trial) -> np.ndarray:
    """Evaluate a trial on one block and return the sums as a flat array.

    If the trial has a direction, the result is the Hessian-vector product. Otherwise it is the summed log loss, its
    gradient, the Hessian's diagonal, and the upper triangle of the pooled Hessian.
    """
    num_weights = len(trial.weights)
    dense = slice(num_weights - len(block.numerics), num_weights)

    def matvec(weights: np.ndarray) -> np.ndarray:
        return weights[block.slots].sum(axis=0) + weights[dense] @ block.numerics

    def rmatvec(values: np.ndarray, numerics: np.ndarray) -> np.ndarray:
        category_sums = np.bincount(
            block.slots.ravel(), np.tile(values, len(block.slots)), dense.start
        )
        return np.concatenate((category_sums, numerics @ values))

    signs = 1.0 - 2 * block.labels
    sample_weight = loss.class_weights[block.labels]
    error_logits = signs * matvec(trial.weights)
    losses = np.logaddexp(0.0, error_logits)
    curvature = sample_weight * np.exp(error_logits - 2 * losses)
    if trial.direction is not None:
        return rmatvec(curvature * matvec(trial.direction), block.numerics)
    gradient = rmatvec(
        sample_weight * signs * np.exp(error_logits - losses), block.numerics
    )
    hessian = _upper_hessian(
        loss.pools[block.slots], block.numerics, curvature, loss.pools.max() + 1
    )
    return np.concatenate(
        (
            [sample_weight @ losses],
            gradient,
            rmatvec(curvature, block.numerics**2),
            hessian.ravel(),
        )
    )


def _upper_hessian(
    all_slots: np.ndarray, numerics: np.ndarray, curvature: np.ndarray, dim: int
) -> np.ndarray:
    """Compute the Hessian's upper triangle, using weighted co-occurrence counts to avoid one-hot encoding."""
    dense = slice(dim - len(numerics), dim)
    hessian = np.zeros((dim, dim))
    weighted_numerics = numerics * curvature
    tiled_curvature = np.tile(curvature, len(all_slots))
    hessian[dense, dense] = weighted_numerics @ numerics.T
    for column, slots in enumerate(all_slots):
        slot_range = slice(slots.min(), slots.max() + 1)
        codes = slots - slot_range.start
        size = slot_range.stop - slot_range.start
        flat_idx = (codes * dim + all_slots[column:]).ravel()
        hessian[slot_range] += np.bincount(
            flat_idx, tiled_curvature[: flat_idx.size], size * dim
        ).reshape(size, dim)
        for slot, values in enumerate(weighted_numerics, start=dense.start):
            hessian[slot_range, slot] += np.bincount(codes, values)
    return hessian


class _Preconditioner:
    """An approximate inverse Hessian: exact between pools and diagonal within each pool."""

    def __init__(
        self,
        pools: np.ndarray,
        upper: np.ndarray,
        diagonal: np.ndarray,
        penalised: np.ndarray,
    ) -> None:
        hessian = (
            np.triu(upper)
            + np.triu(upper, 1).T
            + np.diag(np.bincount(pools, penalised))
        )
        # Scale to a unit diagonal to keep the system well-conditioned despite unscaled numerics and rare categories.
        self._scale = 1 / np.sqrt(hessian.diagonal())
        self._scaled = hessian * np.outer(self._scale, self._scale) + DAMPING * np.eye(
            len(hessian)
        )
        self._pools = pools
        self._within = (np.bincount(pools)[pools] > 1) / diagonal
        self.is_exact = len(hessian) == len(pools)

    def solve(self, residual: np.ndarray) -> np.ndarray:
        """Approximately solve ``hessian @ step = residual`` for the step."""
        pooled_step = self._scale * np.linalg.solve(
            self._scaled, self._scale * np.bincount(self._pools, residual)
        )
        return pooled_step[self._pools] + self._within * residual


class Search:
    """Newton's method with backtracking line search. Call ``advance`` with the sums for ``trial`` until it is None."""

    def __init__(
        self,
        loss: Loss,
        class_sizes: Sequence[int],
        c: float,
        max_iter: int,
        tol: float,
        fit_intercept: bool,
    ):
        self.loss = loss
        self.c = c
        self.max_iter = max_iter
        self.tol = tol
        self.penalised = np.arange(len(loss.pools)) < len(loss.pools) - fit_intercept
        negative_weight, positive_weight = loss.class_weights * class_sizes
        self.weights = np.where(
            self.penalised, 0.0, math.log(positive_weight / negative_weight)
        )
        self.objective = math.inf
        self.iterations = 0
        self.converged = False
        self._trials = self._minimise()
        self.trial: Trial | None = next(self._trials)

    @property
    def sums_bytes(self) -> int:
        """The size in bytes of the sums for the current trial."""
        num_weights = len(self.weights)
        num_pools = self.loss.pools.max() + 1
        return 8 * (
            num_weights
            if self.trial.direction is not None
            else 1 + 2 * num_weights + num_pools**2
        )

    def advance(self, sums: np.ndarray) -> None:
        """Consume the sums for the current trial and advance to the next one."""
        try:
            self.trial = self._trials.send(sums)
        except StopIteration:
            self.trial = None

    def _minimise(self) -> Generator[Trial, np.ndarray, None]:
        num_weights = len(self.weights)
        step = np.zeros(num_weights)
        step_size = 1.0
        prev_diagonal = np.zeros(num_weights)
        while self.iterations < self.max_iter and step_size >= SHORTEST_STEP:
            weights = self.weights + step_size * step
            sums = self.c * (yield Trial(weights))
            self.iterations += 1
            objective = float(sums[0] + self.penalised @ weights**2 / 2)
            if not (
                objective <= self.objective * (1 + ROUNDING_SLACK)
                and np.isfinite(sums).all()
            ):
                step_size /= 2
                continue

            self.weights, self.objective, step_size = weights, objective, 1.0
            gradient, diagonal, upper = np.split(
                sums[1:], [num_weights, 2 * num_weights]
            )
            gradient = gradient + self.penalised * weights
            diagonal = diagonal + self.penalised
            upper = upper.reshape(math.isqrt(len(upper)), -1)
            step = yield from self._solve(
                -gradient,
                _Preconditioner(self.loss.pools, upper, diagonal, self.penalised),
            )

            # An extreme outlier makes the predicted decrease look negligible until its curvature decays, so
            # convergence also requires a stable Hessian diagonal.
            decrease = float(-gradient @ step / 2)
            is_stable = (diagonal > prev_diagonal / 2).all()
            if is_stable and decrease <= self.tol * objective:
                self.weights, self.objective, self.converged = (
                    weights + step,
                    objective - decrease,
                    True,
                )
                return
            prev_diagonal = diagonal

    def _solve(
        self, residual: np.ndarray, preconditioner: _Preconditioner
    ) -> Generator[Trial, np.ndarray, np.ndarray]:
        """Solve for the Newton step using preconditioned conjugate gradients."""
        direction = preconditioner.solve(residual)
        if preconditioner.is_exact:
            return direction
        step = np.zeros(len(residual))
        norm_sq = residual @ direction
        threshold = RESIDUAL_SHARE * norm_sq
        for _ in residual:
            if norm_sq <= threshold:
                break
            hessian_product = (
                self.c * (yield Trial(self.weights, direction))
                + self.penalised * direction
            )
            step_size = norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            precond_res = preconditioner.solve(residual)
            direction = precond_res + residual @ precond_res / norm_sq * direction
            norm_sq = residual @ precond_res
        return step


def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows of (part, label, array of slots, array of numerics) into one BLOCK_SCHEMA row per batch and part."""
    for batch in batches:
        parts, labels = (column.to_numpy() for column in batch.columns[:2])
        slots, numerics = (
            column.flatten().to_numpy().reshape(len(batch), -1).T
            for column in batch.columns[2:]
        )
        for part in np.unique(parts):
            mask = parts == part
            packed = {
                "slots": slots[:, mask],
                "numerics": numerics[:, mask],
                "labels": labels[mask].astype(np.int8),
            }
            yield pa.record_batch(
                {
                    "part": [part],
                    **{name: [values.tobytes()] for name, values in packed.items()},
                }
            )


def sum_blocks(
    batches: Iterable[pa.RecordBatch],
    problems: Mapping[int, Problem],
    trials: Mapping[int, Trial],
) -> Iterator[pa.RecordBatch]:
    """Sum ``loss_sums`` for each trial over this task's blocks, returning one SUMS_SCHEMA row per problem."""
    totals = {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        labels = np.frombuffer(row["labels"], np.int8)
        slots = np.frombuffer(row["slots"], np.int32).reshape(-1, len(labels))
        numerics = np.vstack(
            [
                np.frombuffer(row["numerics"]).reshape(-1, len(labels)),
                np.ones(len(labels)),
            ]
        )
        for problem_id, trial in trials.items():
            problem = problems[problem_id]
            if row["part"] in problem.parts:
                block = Block(
                    problem.own_slots[slots[problem.categoricals]],
                    numerics[problem.numerics],
                    labels,
                )
                totals[problem_id] = totals.get(problem_id, 0) + loss_sums(
                    block, problem.loss, trial
                )
    return _sums_as_batches(totals)


def aggregate_sums(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """Sum SUMS_SCHEMA rows by problem."""
    totals = {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        totals[row["problem"]] = totals.get(row["problem"], 0) + np.frombuffer(
            row["sums"]
        )
    return totals


def merge_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce this task's SUMS_SCHEMA rows to one per problem."""
    return _sums_as_batches(aggregate_sums(batches))


def _sums_as_batches(totals: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for problem_id, sums in totals.items():
        yield pa.record_batch(
            {"problem": pa.array([problem_id], pa.int32()), "sums": [sums.tobytes()]}
        )


def fit_small_group(
    rows: pa.Table,
    categoricals: int,
    options: Mapping,
    schema: pa.Schema,
    class_weights: Sequence | None = (1, 1),
) -> pa.Table:
    """Fit one group of bounded size, with columns (group, label, categoricals..., numerics...), in a single task.

    If ``class_weights`` is None, balanced class weights are computed from the group.
    """
    labels = rows.column(1).to_numpy()
    result = {
        "_group": rows.column(0)[0].as_py(),
        "train_rows": len(rows),
        "positives": int(labels.sum()),
    }
    if 0 < result["positives"] < len(rows):
        weight_keys, slots = [], np.empty((categoricals, len(rows)), np.int64)
        for column, name in enumerate(rows.column_names[2 : 2 + categoricals]):
            encoded = (
                rows[name].combine_chunks().dictionary_encode(null_encoding="encode")
            )
            slots[column] = encoded.indices.to_numpy() + len(weight_keys)
            weight_keys += [
                (name, category) for category in encoded.dictionary.to_pylist()
            ]
        numerics = {
            name: rows[name].to_numpy()
            for name in rows.column_names[2 + categoricals :]
        }
        if options["fit_intercept"]:
            numerics["intercept"] = np.ones(len(rows))
        weight_keys += [(name, None) for name in numerics]
        block = Block(
            slots,
            np.array(list(numerics.values()), np.float64).reshape(-1, len(rows)),
            labels,
        )
        class_sizes = np.bincount(labels)
        pools = assign_pools(
            [np.bincount(indexes - indexes.min()) for indexes in slots], len(numerics)
        )
        loss = Loss(
            (
                len(rows) / 2 / class_sizes
                if class_weights is None
                else np.array(class_weights)
            ),
            pools,
        )
        search = Search(loss, class_sizes, **options)
        while search.trial:
            search.advance(loss_sums(block, loss, search.trial))
        result |= {
            "objective": search.objective,
            "iterations": search.iterations,
            "converged": search.converged,
        }
        result["weights"] = [
            (*key, weight)
            for key, weight in zip(weight_keys, search.weights, strict=True)
        ]
    return pa.Table.from_pylist([result], schema)
