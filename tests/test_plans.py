"""Plan shape: batch jobs stay on built-in operators and never pair rows blindly."""

import pytest

from test_sql_agreement import JOBS

#: Jobs that return what they have written; their plan is a scan.
WRITING = {"seed_partitioned_export"}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow")


@pytest.mark.parametrize("name", sorted(set(JOBS) - WRITING))
def test_plan_has_no_pairing_or_python(spark, data_root, name):
    job, _ = JOBS[name]
    df = job(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"
