"""Binary logistic regression with an L2 penalty on all weights, intercept included.

Minimises ``(|w|^2 + b^2) / 2 + sum_i log(1 + exp(-y_i (w.x_i + b)))`` with
y in {-1, +1}, the objective of an L2 solver with C = 1 that penalises the
intercept like a weight. Each Newton step is one pass: tasks add up the
gradient and the (p+1) x (p+1) Hessian of their rows with NumPy and only
those sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.models.reduction import sum_vectors
from farebox.session import checkpoint_root


class LogisticFitError(RuntimeError):
    pass


@dataclass
class LogisticModel:
    features: list[str]
    weights: np.ndarray
    intercept: float
    iterations: int

    def rows(self) -> list[tuple[str, float]]:
        return [(f, float(w)) for f, w in zip(self.features, self.weights)] + [("intercept", float(self.intercept))]

    def margin(self, fill_null: float | None = None) -> Column:
        z = F.lit(float(self.intercept))
        for f, w in zip(self.features, self.weights):
            x = F.col(f).cast("double")
            if fill_null is not None:
                x = F.coalesce(x, F.lit(float(fill_null)))
            z = z + x * F.lit(float(w))
        return z

    def probability(self, fill_null: float | None = None) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(fill_null)))


def fit_logistic(
    df: DataFrame,
    features: list[str],
    label: str,
    c: float = 1.0,
    max_iter: int = 100,
    tol: float = 1e-10,
    checkpoint: bool = True,
    examples: Callable[[pd.DataFrame], Iterator[tuple[np.ndarray, np.ndarray]]] | None = None,
):
    """Newton iterations with step halving; ``c`` is the inverse penalty strength.

    The training rows are checkpointed before the iterations;
    ``checkpoint=False`` only caches them, for input the caller has
    already checkpointed.

    ``examples`` serves training rows that are many times larger than what
    they are made from: it turns a batch of ``df`` into feature matrices and
    labels inside the tasks, anew in every pass, and ``label`` is not used.
    """
    checkpoint_root(df.sparkSession)
    names = [f"x{i}" for i in range(len(features))]
    cols = [F.col(f).cast("double").alias(n) for n, f in zip(names, features)]
    projected = df if examples else df.select(F.col(label).cast("double").alias("y"), *cols)
    examples = examples or (lambda pdf: iter([(pdf[names].to_numpy(dtype=float), pdf["y"].to_numpy(dtype=float))]))
    if checkpoint:
        staged = projected.persist(StorageLevel.MEMORY_AND_DISK)
        data = staged.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
        staged.unpersist()
    else:
        data = projected.persist(StorageLevel.MEMORY_AND_DISK)
    partitions = data.rdd.getNumPartitions()
    p = len(features) + 1

    def sums(w):
        def part(batches):
            g = np.zeros(p)
            h = np.zeros((p, p))
            loss = 0.0
            for x, y in (found for pdf in batches if len(pdf) for found in examples(pdf)):
                x = np.column_stack([x, np.ones(len(x))])
                z = x @ w
                s = 1.0 / (1.0 + np.exp(-z))
                ys = 2 * y - 1
                loss += float(np.sum(np.logaddexp(0.0, -ys * z)))
                g += x.T @ (s - y)
                h += (x * (s * (1 - s))[:, None]).T @ x
            yield pd.DataFrame({"v": [np.concatenate([[loss], g, h.ravel()]).tolist()]})

        tot = sum_vectors(data.mapInPandas(part, "v array<double>"), partitions)
        loss, g, h = tot[0], tot[1 : 1 + p], tot[1 + p :].reshape(p, p)
        return c * loss + 0.5 * float(w @ w), c * g + w, c * h + np.eye(p)

    try:
        w = np.zeros(p)
        obj, g, h = sums(w)
        for it in range(1, max_iter + 1):
            step = np.linalg.solve(h, g)
            scale = 1.0
            while True:
                cand = w - scale * step
                obj_c, g_c, h_c = sums(cand)
                if obj_c <= obj + 1e-12 * abs(obj) or scale < 1e-10:
                    break
                scale *= 0.5
            change = float(np.max(np.abs(cand - w)))
            w, obj, g, h = cand, obj_c, g_c, h_c
            if change < tol * max(1.0, float(np.max(np.abs(w)))):
                return LogisticModel(list(features), w[:-1].copy(), float(w[-1]), it)
        raise LogisticFitError(f"no convergence after {max_iter} Newton steps")
    finally:
        data.unpersist()
