import pytest

from siteworks.plans import booking_reports as br
from tests.oracle import assert_matches_sql

CASES = [
    (br.primary_agent_job, br.PRIMARY_AGENT_SQL),
    (br.booking_facts_job, br.BOOKING_FACTS_SQL),
    (br.performance_report_job, br.PERFORMANCE_REPORT_SQL),
    (br.performance_series_job, br.PERFORMANCE_SERIES_SQL),
    (br.performance_by_hour_job, br.PERFORMANCE_BY_HOUR_SQL),
    (br.period_comparison_job, br.PERIOD_COMPARISON_SQL),
    (br.agent_leaderboard_job, br.AGENT_LEADERBOARD_SQL),
    (br.service_leaderboard_job, br.SERVICE_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_report_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)
