"""The analytics dashboard: report, daily series and both leaderboards for a current and a
previous range, over one shared fact table.

The facts are written once and every section reads its columns from there. The sections
are small (one row, one row per day, one row per agent or service), so
they are nested into a single result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.operators import analytics
from siteworks.plans.booking_reports import CURRENT, PREVIOUS_MONTH
from siteworks.session import job_folder
from siteworks.sources.sinks import read_written, write_table
from siteworks.sources.tables import Tables


def analytics_overview(facts: DataFrame, customers: DataFrame, assignments: DataFrame, agents: DataFrame,
                       services: DataFrame, current: tuple, previous: tuple) -> DataFrame:
    report = analytics.period_comparison(facts, customers, current, previous)
    series = analytics.performance_series(facts, *current)
    agent_board = analytics.agent_leaderboard(facts, assignments, agents, current, previous)
    service_board = analytics.service_leaderboard(facts, services, current, previous)

    def nest(df: DataFrame, name: str, order: str) -> DataFrame:
        return df.agg(F.array_sort(F.collect_list(F.struct(order, *[c for c in df.columns if c != order])))
                      .alias(name))

    return (nest(report, "report", "period").crossJoin(nest(series, "series", "day"))
            .crossJoin(nest(agent_board, "agents", "rank")).crossJoin(nest(service_board, "services", "rank")))


def analytics_overview_job(spark: SparkSession, location: str, current=CURRENT, previous=PREVIOUS_MONTH) -> DataFrame:
    t = Tables(spark, location)
    facts = analytics.booking_facts(t["appointments"], t["bookings"], t["assignments"])
    facts = read_written(spark, write_table(facts, f"{job_folder(spark, 'analytics_overview')}/facts"))
    return analytics_overview(facts, t["customers"], t["assignments"], t["agents"], t["services"], current, previous)
