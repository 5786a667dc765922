"""From labelled features to patient vectors, and from vectors to a held-out ROC area."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import StudyPreset
from cohortlens.functions import split_bucket
from cohortlens.operators import features, model
from cohortlens.storage import materialize


@dataclass
class PatientVectors:
    """Fixed-width vectors with labels, and the dictionary that numbers their positions."""

    vectors: DataFrame      # subject_id, label, features
    dictionary: DataFrame   # feature, feature_id
    width: int


def patient_vectors(labeled: DataFrame, keep_featureless: bool) -> PatientVectors:
    """Number the observed features in byte order and pivot each patient's features into
    one array, 0 where absent. ``keep_featureless`` keeps patients without any feature as
    zero vectors; otherwise only patients with a feature get a vector."""
    labeled = materialize(labeled, "labeled-features")
    dictionary = materialize(features.feature_dictionary(labeled), "dictionary")
    width = dictionary.count()
    encoded = features.encode_features(labeled, dictionary)
    vectors = features.assemble_vectors(encoded, width)
    labels = labeled.select("subject_id", "label").distinct()
    return PatientVectors(features.zero_filled(labels, vectors, width, keep_featureless),
                          dictionary, width)


def with_split(vectors: DataFrame, preset: StudyPreset) -> DataFrame:
    return vectors.withColumn("is_train", model.split_flag("subject_id", preset.split_seed,
                                                           preset.train_fraction))


class ModelRun:
    """Standardise, project on the top principal components (not centred), split, train the
    linear SVM on training rows and score rows, for one table of labelled vectors.

    Each step is built on first use; tables used by several steps are materialized. The
    preset decides whether the scaler and PCA see all rows or training rows only. Vectors that
    carry ``is_train`` are split by it, others by the preset's hash."""

    def __init__(self, vectors: DataFrame, preset: StudyPreset, solver: str = "sgd",
                 width: int | None = None):
        if solver not in ("sgd", "lbfgs"):
            raise ValueError(f"unknown solver {solver!r}")
        self.vectors = vectors
        self.preset = preset
        self.solver = solver
        if width is not None:
            self.width = width

    @cached_property
    def split(self) -> DataFrame:
        if "is_train" in self.vectors.columns:
            return self.vectors
        return materialize(with_split(self.vectors, self.preset), "split-vectors")

    def _fit_rows(self, df: DataFrame) -> DataFrame:
        return df.where("is_train") if self.preset.fit_on_train else df

    @cached_property
    def width(self) -> int:
        return int(self.split.select(F.max(F.size("features"))).collect()[0][0] or 0)

    @cached_property
    def stats(self) -> tuple[np.ndarray, np.ndarray]:
        mean, sd, _ = model.column_stats(self._fit_rows(self.split))
        mean = np.pad(mean, (0, self.width - len(mean)))
        sd = np.pad(sd, (0, self.width - len(sd)), constant_values=np.nan)
        return mean, sd

    @cached_property
    def scaled(self) -> DataFrame:
        mean, sd = self.stats
        return materialize(model.scale_columns(self.split, mean, sd), "scaled-vectors")

    @cached_property
    def pca(self) -> tuple[np.ndarray, np.ndarray]:
        return model.pca_fit(self._fit_rows(self.scaled), self.preset.n_components)

    @cached_property
    def projected(self) -> DataFrame:
        return materialize(model.project(self.scaled, self.pca[0]), "projected")

    @cached_property
    def weights(self) -> np.ndarray:
        p = self.preset
        train = self.projected.where("is_train")
        if self.solver == "sgd":
            return model.svm_sgd(train, p.svm_iterations, p.svm_step, p.svm_reg)
        return model.svm_lbfgs(train, p.svm_reg, p.svm_iterations)

    @cached_property
    def scored(self) -> DataFrame:
        """subject_id, label, is_train, score for every row."""
        return self.projected.select("subject_id", "label", "is_train",
                                     model.score(self.projected, self.weights).alias("score"))

    def test_scores(self) -> DataFrame:
        return self.scored.where(~F.col("is_train")).select("subject_id", "label", "score")

    def auc(self, bins: int = 0) -> tuple[float | None, int, int]:
        return model.roc_area(self.test_scores(), bins=bins)


def cross_validate(pv: PatientVectors, preset: StudyPreset, folds: int = 5) -> list[tuple]:
    """(fold, patients, cases, area under the ROC curve) of each fold, scored by a model that was
    fitted on the other folds. A patient's fold depends on its id only. The area is None for a
    fold that lacks cases or controls."""
    if pv.width < preset.n_components:
        raise ValueError(f"{preset.n_components} components need as many features, found {pv.width}")
    fold = F.pmod(split_bucket(preset.split_seed, "subject_id"), F.lit(folds))
    rows = materialize(pv.vectors.withColumn("fold", fold), "folds")
    found = []
    for i in range(folds):
        run = ModelRun(rows.withColumn("is_train", F.col("fold") != i), preset.with_(fit_on_train=True), width=pv.width)
        area, cases, controls = run.auc()
        found.append((i, cases + controls, cases, area))
    return found
