import pytest

from siteworks.plans import mail_jobs as mj
from tests.oracle import assert_matches_sql

CASES = [
    (mj.recent_errors_job, mj.RECENT_ERRORS_SQL),
    (mj.query_event_log_job, mj.QUERY_EVENT_LOG_SQL),
    (mj.purge_mail_log_job, mj.PURGE_MAIL_LOG_SQL),
    (mj.stale_mail_events_job, mj.STALE_MAIL_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)
