"""Physical plans: no Python UDFs or cartesian products on event-sized data,
filters and column pruning reach the Parquet scan."""

from offerlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labeling_plan(spark, sf001):
    plan = _plan(jobs._build(spark, sf001, save=False).examples)
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [In(event" in plan or "PushedFilters: [IsNotNull(event), In(event" in plan


def test_pruned_scan_for_spend_summary(spark, sf001):
    plan = _plan(jobs.customer_spend_summary_job(spark, sf001))
    assert "ReadSchema: struct<person:string,event:string,value:map<string,string>>" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_feature_chain_has_no_python_or_cartesian(spark, sf001):
    build = jobs._build(spark, sf001, save=False)
    for df in (build.split, build.amounts, build.customer_features):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "EvalPython" not in plan
