"""cohortlens: cohort analytics and sepsis risk modelling on intensive-care records, on Spark.

The library reads bedside chart readings, lab results and coded diagnoses, maps raw codes
to study concepts, finds sustained low blood pressure, labels cases and controls, turns the
hours before each patient's index time into features, and fits and evaluates a linear SVM
on standardised, PCA-projected patient vectors.

Every step is a function from DataFrames to a DataFrame so that Catalyst plans the whole
study as one job; only small, bounded results (code tables, the feature dictionary, model
parameters and metrics) ever reach the driver.
"""

from cohortlens.config import CORRECTED, LITERAL, StudyPreset

__all__ = ["CORRECTED", "LITERAL", "StudyPreset"]
