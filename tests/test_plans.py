"""Guards on physical plans: the main queries stay in the JVM, use no cartesian or
nested-loop joins, aggregate by hashing, and push the item filter into the scan."""

import contextlib
import io
import os

import pytest

from cohortlens.plans import queries as q

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "SortAggregate")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["labeled_features", "labeled_features_corrected",
                                  "sustained_low_episodes", "last_value_before_index",
                                  "reading_quality_report", "hourly_vital_means", "chart_concepts"])
def test_plan_shape(spark, data_dir, name):
    plan = _plan(getattr(q, name)(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_item_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(q.chart_concepts(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(charttime), IsNotNull(valuenum), In(itemid" in plan
