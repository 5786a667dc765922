"""Standardisation, principal components, a repeatable split, a linear SVM and ROC area.

Patient vectors stay distributed. What reaches the driver is bounded by the vector width d
(at most the number of features the study rules can produce): d means and deviations, a
d x d covariance matrix, k x d loadings and k weights. Each is applied back to the rows as
literal arrays inside built-in expressions, so scoring and projection stay in the JVM.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import split_bucket
from cohortlens.storage import scratch_path


def _num(x: float) -> str:
    """A double as an exact SQL literal."""
    if math.isnan(x) or math.isinf(x):
        raise ValueError("non-finite model parameter")
    return f"CAST({float(x)!r} AS DOUBLE)"


def _array_sql(values) -> str:
    return "array(" + ", ".join(_num(v) for v in values) + ")" if len(values) else \
        "CAST(array() AS ARRAY<DOUBLE>)"


def _dot_sql(array_col: str, weights) -> str:
    return (f"aggregate(zip_with({array_col}, {_array_sql(weights)}, (a, b) -> a * b), "
            f"CAST(0 AS DOUBLE), (acc, v) -> acc + v)")


# Standardisation ------------------------------------------------------------------------

def column_stats(vectors: DataFrame, column: str = "features") -> tuple[np.ndarray, np.ndarray, int]:
    """Mean and sample standard deviation of every position (NaN where undefined), and the
    row count, from one grouped aggregate over (position, value) pairs, partially
    aggregated on each task before the shuffle."""
    pairs = vectors.select(F.posexplode(column).alias("i", "x"))
    stats = (pairs.groupBy("i").agg(F.avg("x").alias("m"), F.stddev_samp("x").alias("s"),
                                    F.count(F.lit(1)).alias("n"))
             .collect())
    width = (max(r["i"] for r in stats) + 1) if stats else 0
    mean = np.zeros(width)
    sd = np.full(width, np.nan)
    n = 0
    for r in stats:
        mean[r["i"]] = r["m"]
        sd[r["i"]] = np.nan if r["s"] is None else r["s"]
        n = max(n, r["n"])
    return mean, sd, n


def scale_columns(vectors: DataFrame, mean: np.ndarray, sd: np.ndarray,
                  column: str = "features") -> DataFrame:
    """(x_i - mean_i) / sd_i at every position; 0 where sd_i is 0 or undefined."""
    inv = [0.0 if (np.isnan(s) or s == 0.0) else 1.0 / s for s in sd]
    centre = [0.0 if (np.isnan(s) or s == 0.0) else m for m, s in zip(mean, sd)]
    expr = (f"zip_with(zip_with({column}, {_array_sql(centre)}, (x, m) -> x - m), "
            f"{_array_sql(inv)}, (d, r) -> d * r)")
    return vectors.withColumn(column, F.expr(expr))


# Principal components -------------------------------------------------------------------

def covariance(vectors: DataFrame, column: str = "features") -> tuple[np.ndarray, np.ndarray, int]:
    """Sample covariance matrix of the rows, with their mean and count: Spark's distributed
    correlation matrix (one tree aggregate over the vectors), scaled by the deviations. A
    position that doesn't vary has covariance 0 with every other."""
    mean, sd, n = column_stats(vectors, column)
    d = len(mean)
    if n < 2 or not d:
        return np.zeros((d, d)), mean, n
    found = Correlation.corr(vectors.select(array_to_vector(column).alias("v")), "v").first()[0].toArray()
    sd = np.nan_to_num(sd)
    return np.where(np.outer(sd, sd) > 0, found, 0.0) * np.outer(sd, sd), mean, n


def principal_components(cov: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top ``k`` unit eigenvectors (rows) of a covariance matrix by decreasing eigenvalue,
    each signed so its loading of largest magnitude is positive, with their eigenvalues."""
    d = cov.shape[0]
    if not 1 <= k <= d:
        raise ValueError(f"k must be between 1 and the vector width {d}, got {k}")
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = vectors[:, order].T.copy()
    for row in comps:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1.0
    return comps, values[order]


def pca_fit(vectors: DataFrame, k: int, column: str = "features") -> tuple[np.ndarray, np.ndarray]:
    cov, _, _ = covariance(vectors, column)
    return principal_components(cov, k)


def components_frame(spark, comps: np.ndarray, variances: np.ndarray) -> DataFrame:
    """(component, feature_id, loading, variance) rows of a fitted model (k x d values)."""
    rows = [(int(c), int(i), float(comps[c, i]), float(variances[c]))
            for c in range(comps.shape[0]) for i in range(comps.shape[1])]
    return spark.createDataFrame(
        rows, "component int, feature_id int, loading double, variance double")


def project(vectors: DataFrame, comps: np.ndarray, column: str = "features",
            out: str = "projected") -> DataFrame:
    """projected[j] = sum_i x_i * loading(j, i); no mean is subtracted."""
    parts = ", ".join(_dot_sql(column, row) for row in comps)
    return vectors.withColumn(out, F.expr(f"array({parts})"))


# Split ----------------------------------------------------------------------------------

def split_flag(key: str = "subject_id", seed: str = "42", fraction: float = 0.6) -> Column:
    """True for training rows: the first 32 bits of MD5(seed ':' key) below fraction * 2^32.
    Depends only on the key, never on order or partitioning."""
    return split_bucket(seed, key) < F.lit(fraction * 2.0 ** 32)


# Linear SVM -----------------------------------------------------------------------------

ROWS_PER_TASK = 200_000

def svm_sgd(train: DataFrame, iterations: int = 100, step: float = 2.0, reg: float = 0.1,
            column: str = "projected", label: str = "label") -> np.ndarray:
    """Full-batch subgradient descent on hinge loss with an L2 penalty, no intercept:
    from w = 0, for t = 1..T with eta = step / sqrt(t),
    w <- (1 - reg * eta) * w + eta * mean(y * x * [y * (w . x) < 1]), with y in {-1, +1}.

    Runs Spark's SVMWithSGD, which performs exactly this recurrence with one distributed tree
    aggregate per step; the convergence test is switched off so every step runs. It takes labelled
    points, which Spark itself makes from the rows in LIBSVM form, so no row passes through
    Python."""
    spark = train.sparkSession
    rows = train.select(F.col(label).cast("double").alias("label"), F.col(column).alias("x"))
    n, width = rows.agg(F.count("*"), F.max(F.size("x"))).first()
    if n == 0:
        return np.zeros(0)
    path = scratch_path(spark, "training-rows")
    # Each step is one job over all partitions; keep about ROWS_PER_TASK rows per task so
    # small training sets do not pay for idle tasks and large ones keep full parallelism.
    rows.coalesce(math.ceil(n / ROWS_PER_TASK)).select("label", array_to_vector("x").alias("features")) \
        .write.format("libsvm").save(path)
    mllib = spark._jvm.org.apache.spark.mllib
    points = mllib.util.MLUtils.loadLibSVMFile(spark._jsc.sc(), path, width).cache()
    try:
        svm = mllib.classification.SVMWithSGD()
        svm.optimizer().setNumIterations(iterations).setStepSize(step).setRegParam(reg) \
            .setMiniBatchFraction(1.0).setConvergenceTol(0.0)
        return np.array(list(svm.run(points).weights().toArray()))
    finally:
        points.unpersist(False)


def svm_objective(rows: DataFrame, w: np.ndarray, reg: float, column: str = "projected",
                  label: str = "label") -> float:
    """Mean hinge loss plus reg / 2 * |w|^2 over ``rows``."""
    y = "CASE WHEN label = 1 THEN 1D ELSE -1D END"
    hinge = rows.select(F.expr(
        f"greatest(CAST(0 AS DOUBLE), 1 - ({y}) * {_dot_sql(column, w)})").alias("h")) \
        .agg(F.avg("h")).collect()[0][0]
    return float(hinge or 0.0) + reg / 2.0 * float(w @ w)


def svm_lbfgs(train: DataFrame, reg: float = 0.1, iterations: int = 100,
              column: str = "projected", label: str = "label") -> np.ndarray:
    """Minimise the same objective with Spark ML's LinearSVC (quasi-Newton, no intercept,
    no internal standardisation)."""
    from pyspark.ml.classification import LinearSVC
    data = train.select(array_to_vector(column).alias("v"), F.col(label).cast("double").alias("l"))
    model = LinearSVC(featuresCol="v", labelCol="l", maxIter=iterations, regParam=reg,
                      fitIntercept=False, standardization=False, tol=1e-9).fit(data)
    return np.array(model.coefficients.toArray())


def score(rows: DataFrame, w: np.ndarray, column: str = "projected") -> Column:
    """Raw margin w . x; adding 0.0 turns -0.0 into 0.0 so equal scores tie."""
    return F.expr(f"{_dot_sql(column, w)} + CAST(0 AS DOUBLE)")


def contributions(scaled: DataFrame, dictionary: DataFrame, effects: np.ndarray,
                  column: str = "features") -> DataFrame:
    """(subject_id, feature, contribution): how much each position of a standardised vector adds to
    the row's score, given the score's change per unit of each. They sum to the score."""
    parts = scaled.select("subject_id", F.posexplode(F.expr(
        f"zip_with({column}, {_array_sql(effects)}, (x, e) -> x * e)")).alias("feature_id", "contribution"))
    return parts.join(F.broadcast(dictionary), "feature_id").select("subject_id", "feature", "contribution")


# ROC area -------------------------------------------------------------------------------

def roc_area(scored: DataFrame, score_col: str = "score", label: str = "label",
             bins: int = 0) -> tuple[float | None, int, int]:
    """Area under the ROC curve with tied scores counting one half, and the class counts.
    ``bins=0`` is exact; otherwise the curve is built from at most ``bins`` thresholds.
    None when either class is absent."""
    counts = scored.agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("p"),
                        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("n")).collect()[0]
    n_pos, n_neg = int(counts["p"] or 0), int(counts["n"] or 0)
    if n_pos == 0 or n_neg == 0:
        return None, n_pos, n_neg
    data = scored.select((F.col(score_col) + F.lit(0.0)).alias("s"),
                         F.col(label).cast("double").alias("l"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="l",
                                        metricName="areaUnderROC", numBins=bins).evaluate(data)
    return float(auc), n_pos, n_neg
