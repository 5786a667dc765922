"""Principal components of very wide vectors of zeros and ones.

A covariance matrix of tens of thousands of positions doesn't fit the driver. Instead a few random
directions are turned towards the components: each pass over the rows multiplies them by the
covariance matrix, which needs the rows and the directions only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _times_gram(rows: DataFrame, positions: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """X'X times ``directions``, for the matrix X whose rows have ones at their ``ones``."""
    names = [f"c{i}" for i in range(directions.shape[1])]

    def run(batches):
        total = np.zeros_like(directions)
        for batch in batches:
            for ones in batch.column("ones"):
                at = np.searchsorted(positions, ones.values.to_numpy())
                total[at] += directions[at].sum(0)
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], ["at", *names])

    sums = rows.select("ones").mapInArrow(run, "at long, " + ", ".join(f"{n} double" for n in names)) \
        .groupBy("at").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    product = np.zeros_like(directions)
    product[sums.column("at").to_numpy()] = np.column_stack([sums.column(n).to_numpy() for n in names])
    return product


def principal_components(rows: DataFrame, n_rows: int, k: int = 10, passes: int = 30,
                         seed: int = 42) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(positions, components, variances) of the top ``k`` components, fewer if the rows vary in
    fewer directions. ``components`` has one row per component, of length 1.

    ``rows`` has an array ``ones`` of different positions (long) per row; of ``n_rows`` rows those
    without any may be left out. It is read once for each of at most ``passes`` passes, which end
    when the variances settle. The driver holds ``k + 10`` numbers per position."""
    counts = rows.select(F.explode("ones").alias("position")).groupBy("position").count().toArrow()
    order = np.argsort(counts.column("position").to_numpy())
    positions = counts.column("position").to_numpy()[order]
    if n_rows < 2 or not len(positions):
        return positions, np.zeros((0, len(positions))), np.zeros(0)
    mean = counts.column("count").to_numpy()[order] / n_rows
    width = min(k + 10, len(positions), n_rows)
    directions = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(positions), width)))[0]
    explained = 0.0
    for _ in range(passes):
        turned = (_times_gram(rows, positions, directions) - n_rows * np.outer(mean, mean @ directions)) / (n_rows - 1)
        small = directions.T @ turned
        values, vectors = np.linalg.eigh((small + small.T) / 2)
        values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
        components = (directions @ vectors).T
        if abs(values.sum() - explained) <= 1e-4 * abs(values.sum()):
            break
        explained = values.sum()
        directions = np.linalg.qr(turned)[0]
    real = values > 1e-9 * max(values[0], 1e-9)
    components, values = components[real], values[real]
    signs = np.sign(components[np.arange(len(components)), np.abs(components).argmax(1)])
    return positions, components * signs[:, None], values
