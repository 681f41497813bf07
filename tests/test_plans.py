"""Plan checks over every job: no row-at-a-time Python, no pairwise joins, pruned topic scans."""

from __future__ import annotations

import re

import pytest

from feedlane.__main__ import jobs

FORBIDDEN = ["BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]
SCAN = re.compile(r"FileScan parquet \[([^\]]*)\][^\n]*?Location: InMemoryFileIndex[^\n]*?\[file:([^\],]*)")


@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_plan(spark, data_root, name):
    df = jobs()[name](spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Uses of a parsed value must not each repeat the parse.
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") <= 6, name
    for op in FORBIDDEN:
        assert op not in plan, (name, op)
    for cols, location in SCAN.findall(plan):
        if location.endswith("change_messages.parquet"):
            # No job needs the message key, so no scan of the topic reads it.
            assert not cols.startswith("key#"), (name, cols)
