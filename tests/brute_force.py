"""Dense in-memory L2-regularized logistic regression, used as a reference for the distributed fits."""

import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from riskweave.config import SCREENING


def is_usable(row):
    return all(
        row[name] is not None and math.isfinite(row[name])
        for name in SCREENING.roles.numerics
    )


def read_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def read_valid_splits(data_dir):
    return tuple(
        list(filter(is_usable, read_rows(data_dir, table)))
        for table in ("train_set", "test_set")
    )


class ReferenceModel:
    """Logistic regression fitted by minimizing ``c * sum(log loss) + sum(weights ** 2) / 2`` on the given rows."""

    def __init__(
        self, rows, roles=SCREENING.roles, c=1.0, intercept=True, class_weights=(1, 1)
    ):
        self.roles, self.c, self.rows = roles, c, rows
        self.names = list(
            dict.fromkeys(
                (name, row[name]) for name in roles.categoricals for row in rows
            )
        )
        self.names += [
            (name, None) for name in (*roles.numerics, *["intercept"] * intercept)
        ]
        self.penalised = np.array(
            [name != "intercept" for name, _ in self.names], dtype=float
        )
        matrix = self.matrix(rows)
        labels = self.labels(rows)
        self.weights = np.zeros(len(self.names))
        self.importance = np.array(class_weights)[labels]
        for iteration in range(40):
            probs = 1 / (1 + np.exp(-matrix @ self.weights))
            gradient = (
                c * matrix.T @ (self.importance * (probs - labels))
                + self.penalised * self.weights
            )
            hessian = c * (
                matrix.T * (self.importance * probs * (1 - probs))
            ) @ matrix + np.diag(self.penalised)
            self.weights -= np.linalg.solve(hessian, gradient) * (
                0.5 if iteration < 20 else 1
            )
        assert np.abs(gradient).max() < 1e-6

    def matrix(self, rows):
        def encode_feature(row, name, category):
            return (
                row[name] == category
                if name in self.roles.categoricals
                else row.get(name, 1)
            )

        return np.array(
            [[encode_feature(row, *feature) for feature in self.names] for row in rows],
            dtype=float,
        )

    def labels(self, rows):
        return np.array([row[self.roles.target] for row in rows])

    def probabilities(self, rows):
        return 1 / (1 + np.exp(-self.matrix(rows) @ self.weights))

    def losses(self, rows):
        return np.logaddexp(
            0, (1 - 2 * self.labels(rows)) * (self.matrix(rows) @ self.weights)
        )

    @property
    def objective(self):
        return (
            self.c * self.importance @ self.losses(self.rows)
            + self.penalised @ self.weights**2 / 2
        )

    @property
    def named_weights(self):
        return dict(zip(self.names, self.weights, strict=True))

    def measures(self, rows):
        predicted = self.probabilities(rows) > 0.5
        actual = self.labels(rows) == 1
        true_positives = (predicted & actual).sum()
        return {
            "precision": true_positives / predicted.sum(),
            "recall": true_positives / actual.sum(),
            "f1": 2 * true_positives / (predicted.sum() + actual.sum()),
        }
