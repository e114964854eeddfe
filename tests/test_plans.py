import os

from dimforge import jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_is_jvm_only_and_pruned(spark, data_dir):
    df = jobs.fact_rental(spark, os.path.join(data_dir, "sf0.001"))
    plan = physical(df)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    # The rentals scan reads only the five columns the fact needs.
    scans = [line for line in plan.splitlines() if "rentals.parquet" in line]
    assert scans and all("return_date" not in s and "last_update" not in s for s in scans)
    assert any("PushedFilters: [IsNotNull(customer_id)" in s or "IsNotNull(customer_id)" in s
               for s in scans)


def test_no_report_uses_python_or_cartesian(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    for fn in (jobs.top_films_per_store, jobs.top_customers, jobs.validate_star_schema,
               jobs.fact_rental_rejects, jobs.fact_rental_null_safe, jobs.profile_source_keys):
        plan = physical(fn(spark, src))
        assert "EvalPython" not in plan and "CartesianProduct" not in plan, fn.__name__
        assert "BroadcastNestedLoopJoin" not in plan, fn.__name__
