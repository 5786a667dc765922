"""End-to-end study plans built from the operators."""

from cohortlens.plans.study import Study

__all__ = ["Study"]
