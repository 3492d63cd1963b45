import re

import pytest
from siteworks.plans import booking_reports as br
from siteworks.plans import form_jobs as fj
from siteworks.plans import maintenance_jobs as mj

FACT_QUERIES = [br.booking_facts_job, br.performance_report_job, br.performance_series_job,
                br.period_comparison_job, fj.view_totals_job, fj.form_funnel_job, mj.sort_customers_job,
                mj.orphan_bookings_job]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", FACT_QUERIES, ids=[j.__name__ for j in FACT_QUERIES])
def test_fact_plans_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line) and "sum(_n#" not in line:
            # Every window over fact rows must be partitioned.  The one exception is the
            # running total over the per-partition row counts inside global_rank: one row
            # per partition.
            assert re.search(r"\], \[[^\]]+\], \[", line), line


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(br.performance_report_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(datetime_start), In(book_status, [approved,pending])" in plan
    assert "ReadSchema: struct<appointment_id:bigint,book_status:string,datetime_start:timestamp_ntz>" in plan
