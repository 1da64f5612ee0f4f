"""Plan checks for every batch job: no pair-producing joins, no Python, pruned scans."""

import os
import re

import pytest

from postflow.plans.catalog import JOBS
from tests.conftest import data_dir

BATCH_JOBS = sorted(n for n in JOBS if not n.startswith("stream") and not n.startswith("topic_archive"))

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_pairs_no_python_and_pruned_topic_scans(spark, name):
    df = JOBS[name](spark, os.path.join(data_dir(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, (name, node)
    scans = re.findall(r"Location: [^\[\n]*\[([^\]]*)\][^\n]*ReadSchema: (struct<[^\n]*)", plan)
    topic_scans = [schema for location, schema in scans if "topic_messages" in location]
    if "topic_messages.parquet" in plan:
        assert topic_scans, (name, "topic scan not found in plan")
    for schema in topic_scans:
        assert "key:binary" not in schema, (name, schema)
