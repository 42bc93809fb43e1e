"""Physical plans keep to the rules that make the jobs scale.

No Cartesian products, no row-at-a-time Python UDFs, nested-loop joins only against
a fixed-size lookup, and filters and column pruning reaching the Parquet scans.
"""

from __future__ import annotations

import pytest

from reelmart import jobs
from tests.conftest import data_dir

# Jobs that run streams or write tables when called are planned elsewhere.
SIDE_EFFECTS = {"full_refresh", "full_refresh_corrected", "refresh_restart", "movie_recommendations",
                "rating_prediction"}
NESTED_LOOP_ALLOWED = {"age_band_lookup"}  # a range join against the seven-row age-band lookup


def _job_names():
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))]
    return sorted(n for n in names if getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
                  and not n.startswith("stream_") and n not in SIDE_EFFECTS)


def _nodes(plan):
    stack = [plan]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
            continue
        yield node
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))


@pytest.mark.parametrize("name", _job_names())
def test_plan_rules(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    names = [n.nodeName() for n in _nodes(df._jdf.queryExecution().executedPlan())]
    assert "CartesianProduct" not in names
    assert "BatchEvalPython" not in names
    if name not in NESTED_LOOP_ALLOWED:
        assert "BroadcastNestedLoopJoin" not in names
    else:
        assert "BroadcastNestedLoopJoin" in names  # the walk does see joins


def test_scans_prune_columns_and_push_filters(spark):
    df = jobs.ratings_by_hour_corrected(spark, data_dir("sf0.001"))
    scans = [n for n in _nodes(df._jdf.queryExecution().executedPlan()) if n.nodeName().startswith("Scan")]
    ratings_scan = [s for s in scans if "rated_at" in s.toString()][0].toString()
    assert "IsNotNull(rated_at)" in ratings_scan
    users_scan = [s for s in scans if "occupation_id" in s.toString()][0].toString()
    assert "zip_code" not in users_scan and "gender" not in users_scan
