"""Logistic regression on a table of any size, in about ten passes over it.

Each pass sums the gradient and the curvature of the loss over all rows, task by
task; the driver solves one small system of equations for the next weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.operators.task_models import sigmoid


@dataclass(frozen=True)
class LogisticFit:
    """Coefficients by feature, the intercept, and the passes it took to find them."""

    coefficients: np.ndarray
    intercept: float
    iterations: int


@dataclass(frozen=True)
class NewtonLogistic:
    """Weighted L2 logistic regression with inverse strength ``c`` and a free intercept."""

    c: float = 1.0
    steps: int = 100
    tolerance: float = 1e-4

    def fit(self, train: DataFrame) -> LogisticFit:
        """Fit on columns features (vector), open (0 or 1) and weight."""
        rows = train.select(vector_to_array("features").alias("x"), "open", "weight")
        first = rows.select(F.size("x")).first()
        if first is None:
            raise ValueError("the training table is empty")
        width = first[0] + 1
        ridge = np.append(np.full(width - 1, 1 / self.c), 1e-9)
        beta, size = np.zeros(width), 1.0
        loss, slope, bend = _sums(rows, beta)
        loss += (ridge * beta**2).sum() / 2
        for passes in range(1, self.steps + 1):
            step = size * np.linalg.solve(bend + np.diag(ridge), slope + ridge * beta)
            ahead = beta - step
            next_loss, next_slope, next_bend = _sums(rows, ahead)
            next_loss += (ridge * ahead**2).sum() / 2
            if next_loss > loss + 1e-9 * abs(loss) and size > 1e-6:
                size /= 2
                continue
            beta, loss, slope, bend, size = ahead, next_loss, next_slope, next_bend, 1.0
            if np.abs(step).max() < self.tolerance:
                break
        return LogisticFit(beta[:-1], float(beta[-1]), passes)


def _sums(rows: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and curvature over all rows; each task sends one value per entry."""
    width = len(beta)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + width + width**2)
        for batch in batches:
            if len(batch):
                x = np.column_stack([np.stack(batch["x"].to_numpy()), np.ones(len(batch))])
                y, weight = batch["open"].to_numpy(), batch["weight"].to_numpy()
                margin = x @ beta
                p = sigmoid(margin)
                total[0] += (weight * (np.logaddexp(0, margin) - y * margin)).sum()
                total[1 : 1 + width] += x.T @ (weight * (p - y))
                total[1 + width :] += ((x * (weight * p * (1 - p))[:, None]).T @ x).ravel()
        yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    sums = rows.mapInPandas(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = sums.toPandas().sort_values("place")["value"].to_numpy()
    return float(found[0]), found[1 : 1 + width], found[1 + width :].reshape(width, width)
