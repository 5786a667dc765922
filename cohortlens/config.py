"""Study parameters and the two presets.

``LITERAL`` applies the study rules exactly as first specified, slips included: the
sustained-low-pressure detector never fires, urine output is lost, labs are averaged over
all time, and the diagnosis codes that define the label are also features. ``CORRECTED``
repairs those slips. Both share every threshold below.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class StudyPreset:
    name: str
    # Chart readings: apply the chart allow-list (literal) or map every item that has a
    # chart concept (corrected, which restores the list's missing urine items).
    use_chart_allow_list: bool
    # Concepts never produced under this preset (urine output is lost in the literal study).
    dropped_chart_concepts: tuple[str, ...]
    # Severe sepsis plus a sustained low-pressure episode also makes a case.
    episode_cases: bool
    # Average labs only inside the observation window (else over all time).
    window_labs: bool
    # Diagnosis groups that define the label and are kept out of the features.
    label_groups_excluded: tuple[str, ...]
    # Fit scaler and PCA on training rows only (else on all rows, before the split).
    fit_on_train: bool
    # Keep a zero vector for labelled patients without features (left join from labels).
    keep_featureless: bool

    septic_shock_code: str = "78552"
    severe_sepsis_code: str = "99592"
    sbp_concept: str = "sbp"
    low_sbp: float = 90.0
    sustain_minutes: int = 30
    case_shift_hours: int = 22
    control_shift_hours: int = 0
    window_hours: int = 30
    n_components: int = 10
    split_seed: str = "42"
    train_fraction: float = 0.6
    svm_iterations: int = 100
    svm_step: float = 2.0
    svm_reg: float = 0.1

    def with_(self, **changes) -> "StudyPreset":
        return replace(self, **changes)


LITERAL = StudyPreset(
    name="literal",
    use_chart_allow_list=True,
    dropped_chart_concepts=("urine_output",),
    episode_cases=False,
    window_labs=False,
    label_groups_excluded=(),
    fit_on_train=False,
    keep_featureless=False,
)

CORRECTED = StudyPreset(
    name="corrected",
    use_chart_allow_list=False,
    dropped_chart_concepts=(),
    episode_cases=True,
    window_labs=True,
    label_groups_excluded=("78552", "99592"),
    fit_on_train=True,
    keep_featureless=True,
)

PRESETS = {"literal": LITERAL, "corrected": CORRECTED}
