"""Physical plans: no Python evaluation, filters at the scan, bounded broadcasts."""

import os

from tracelake.operators.cells import drop_keys, lift_keys, trace_cells
from tracelake.plans.ingest import write_flows
from tracelake.plans import trace_jobs
from tracelake.plans.ingest import flows_of_cells, framed_items


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trace_pipeline_stays_in_the_jvm(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    plan = _plan(flows_of_cells(trace_cells(framed_items(trace_jobs.records(spark, base)))))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_search_filters_reach_the_scan(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    write_flows(trace_jobs.flow_assembly(spark, base), f"{scratch}/flows")
    df = trace_jobs.trace_search(spark, base, f"{scratch}/flows")
    assert df.collect() == trace_jobs.trace_search(spark, base).collect()
    df.collect()
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "request_day" in plan
    assert "EqualTo(connector,loanApply)" in plan


def test_batch_search_has_no_nested_loop_join(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    plan = _plan(trace_jobs.trace_search_batch(spark, base))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_profile_objects_are_parsed_once(spark, data_dir):
    framed = framed_items(trace_jobs.records(spark, os.path.join(data_dir, "sf0.001")))
    for job in (lift_keys, drop_keys):
        text = job(framed)._jdf.queryExecution().optimizedPlan().toString()
        parses = sum(line.count("from_json") for line in text.splitlines())
        assert 0 < parses < 20  # hundreds when a filter on the built entries repeats them
