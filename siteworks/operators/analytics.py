"""Booking revenue reports and leaderboards.

All reports read one shared fact table (:func:`booking_facts`): one row per
booking of a live (pending or approved) appointment, with the appointment's
start and its primary agent.  Building it once lets the overview job run the
report, the series and both leaderboards off a single join.

Distinct counts are exact.  Spark rewrites several ``count_distinct`` in one
aggregate into an ``Expand`` and a two-level aggregation whose first level
shuffles on (group, value), so a hot service or customer does not land in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.functions.common import ntz, rank_small
from siteworks.sources.schemas import LIVE_BOOK_STATUSES

REVENUE = "decimal(23,2)"


def primary_agent(assignments: DataFrame) -> DataFrame:
    """One agent per appointment for crediting revenue: the lowest agent_id.

    ``min`` is the cheap form of ``row_number() = 1``: it aggregates
    map-side, so an appointment's rows never need to meet in one task.
    """
    return (assignments.groupBy("appointment_id")
            .agg(F.min("agent_id").alias("agent_id"),
                 F.count_distinct("agent_id").alias("n_agents")))


def booking_facts(appointments: DataFrame, bookings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Bookings of pending or approved appointments, with start and primary agent.

    Bookings whose appointment is missing or canceled drop out (inner join);
    ``customer_id`` stays as stored even if the customer is gone.  All three
    inputs meet on ``appointment_id``, so the two joins share one
    hash partitioning of that key.
    """
    live = (appointments.filter(F.col("book_status").isin(LIVE_BOOK_STATUSES))
            .select("appointment_id", "service_id", "book_status", "datetime_start"))
    primary = (assignments.groupBy("appointment_id")
               .agg(F.min("agent_id").alias("primary_agent_id")))
    return (bookings.select("booking_id", "appointment_id", "customer_id", "total_amount")
            .join(live, "appointment_id", "inner")
            .join(primary, "appointment_id", "left")
            .select("booking_id", "appointment_id", "customer_id", "service_id",
                    "primary_agent_id", "book_status", "datetime_start",
                    F.to_date("datetime_start").alias("start_date"), "total_amount"))


def _in_range(start, end) -> Column:
    return F.col("datetime_start").between(ntz(start), ntz(end))


def _live(facts: DataFrame, start, end, agent_id=None) -> DataFrame:
    live = facts.filter(_in_range(start, end))
    if agent_id is not None:
        live = live.filter(F.col("primary_agent_id") == F.lit(agent_id))
    return live


def _measures(prefix: str = "") -> list[Column]:
    return [F.count_distinct("appointment_id").alias(prefix + "appointments"),
            F.count_distinct("booking_id").alias(prefix + "bookings"),
            F.count_distinct("customer_id").alias(prefix + "customers"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast(REVENUE).alias(prefix + "revenue")]


def new_customers(customers: DataFrame, start, end) -> DataFrame:
    """Distinct customers created in the closed range (the agent filter does not apply)."""
    return (customers.filter(F.col("created_at").between(ntz(start), ntz(end)))
            .agg(F.count_distinct("customer_id").alias("new_customers")))


def performance_report(facts: DataFrame, customers: DataFrame, start, end, agent_id=None) -> DataFrame:
    """Appointments, bookings, customers, revenue and new customers: always one row."""
    measures = _live(facts, start, end, agent_id).agg(*_measures())
    return measures.crossJoin(new_customers(customers, start, end))


def performance_series(facts: DataFrame, start, end, agent_id=None) -> DataFrame:
    """The first four measures per calendar date of the range, empty days as zeros.

    The date spine has one row per day the range touches, so its size is set
    by the parameters, not the data.
    """
    spark = facts.sparkSession
    per_day = (_live(facts, start, end, agent_id).groupBy(F.col("start_date").alias("day"))
               .agg(*_measures()))
    spine = spark.range(1).select(
        F.explode(F.sequence(F.to_date(ntz(start)), F.to_date(ntz(end)),
                             F.expr("INTERVAL 1 DAY"))).alias("day"))
    spine = spine.filter(F.col("day") <= F.to_date(ntz(end)))  # a reversed range gives no days
    return _zero_fill(F.broadcast(spine).join(per_day, "day", "left"), ["day"])


def performance_by_hour(facts: DataFrame, start, end, agent_id=None) -> DataFrame:
    """The four measures per hour of day 0-23, pooled over every day of the range."""
    spark = facts.sparkSession
    per_hour = (_live(facts, start, end, agent_id)
                .groupBy(F.hour("datetime_start").alias("hour")).agg(*_measures()))
    spine = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return _zero_fill(F.broadcast(spine).join(per_hour, "hour", "left"), ["hour"])


def _zero_fill(df: DataFrame, keys: list[str], prefix: str = "") -> DataFrame:
    return df.select(*keys,
                     *[F.coalesce(F.col(prefix + m), F.lit(0)).cast("bigint").alias(prefix + m)
                       for m in ("appointments", "bookings", "customers")],
                     F.coalesce(F.col(prefix + "revenue"), F.lit(0)).cast(REVENUE).alias(prefix + "revenue"))


def period_comparison(facts: DataFrame, customers: DataFrame, current: tuple, previous: tuple,
                      agent_id=None) -> DataFrame:
    """The performance report for two ranges side by side, in one pass over the facts.

    Facts are joined to a two-row period table on the range condition (a
    broadcast nested-loop join against two rows), so a booking in the
    overlap lands in both periods.
    """
    spark = facts.sparkSession
    periods = spark.createDataFrame(
        [("current", str(current[0]), str(current[1])), ("previous", str(previous[0]), str(previous[1]))],
        "period string, p_start string, p_end string",
    ).select("period", F.col("p_start").cast("timestamp_ntz").alias("p_start"),
             F.col("p_end").cast("timestamp_ntz").alias("p_end"))
    live = facts if agent_id is None else facts.filter(F.col("primary_agent_id") == F.lit(agent_id))
    lo, hi = min(str(current[0]), str(previous[0])), max(str(current[1]), str(previous[1]))
    live = live.filter(_in_range(lo, hi))
    m = (live.join(F.broadcast(periods),
                   F.col("datetime_start").between(F.col("p_start"), F.col("p_end")))
         .groupBy("period").agg(*_measures()))
    nc = (customers.filter(F.col("created_at").between(ntz(lo), ntz(hi)))
          .join(F.broadcast(periods), F.col("created_at").between(F.col("p_start"), F.col("p_end")))
          .groupBy("period").agg(F.count_distinct("customer_id").alias("new_customers")))
    out = _zero_fill(F.broadcast(periods.select("period")).join(m, "period", "left"), ["period"])
    return (out.join(nc, "period", "left")
            .withColumn("new_customers", F.coalesce("new_customers", F.lit(0)).cast("bigint")))


def agent_leaderboard(facts: DataFrame, assignments: DataFrame, agents: DataFrame,
                      current: tuple, previous: tuple) -> DataFrame:
    """Per primary agent: current measures, previous measures credited to every assigned agent.

    The asymmetry (current credits one agent, previous credits all) is the
    site's own definition and is kept.
    """
    cur = (_live(facts, *current).groupBy(F.col("primary_agent_id").alias("agent_id"))
           .agg(*_measures()))
    pairs = assignments.select("appointment_id", "agent_id").distinct()
    prev = (_live(facts, *previous).select("appointment_id", "booking_id", "customer_id", "total_amount")
            .join(pairs, "appointment_id").groupBy("agent_id").agg(*_measures("prev_")))
    named = agents.select("agent_id", F.concat_ws(" ", "first_name", "last_name").alias("name"))
    board = cur.join(named, "agent_id", "inner").join(prev, "agent_id", "left")
    board = _zero_fill(board, ["agent_id", "name", "appointments", "bookings", "customers", "revenue"], "prev_")
    board = rank_small(board, [F.col("revenue").desc(), F.col("agent_id").asc()])
    return board.select("agent_id", "name", "appointments", "bookings", "customers", "revenue",
                        "prev_appointments", "prev_bookings", "prev_customers", "prev_revenue",
                        F.col("rank").cast("int").alias("rank"))


def service_leaderboard(facts: DataFrame, services: DataFrame, current: tuple, previous: tuple) -> DataFrame:
    """Per service, current and previous measures in one pass with conditional aggregates."""
    lo, hi = min(str(current[0]), str(previous[0])), max(str(current[1]), str(previous[1]))
    in_cur, in_prev = _in_range(*current), _in_range(*previous)

    def cond(c: Column, name: str, prefix: str) -> list[Column]:
        return [F.count_distinct(F.when(c, F.col("appointment_id"))).alias(prefix + "appointments"),
                F.count_distinct(F.when(c, F.col("booking_id"))).alias(prefix + "bookings"),
                F.count_distinct(F.when(c, F.col("customer_id"))).alias(prefix + "customers"),
                F.coalesce(F.sum(F.when(c, F.col("total_amount"))), F.lit(0)).cast(REVENUE)
                .alias(prefix + "revenue"),
                F.max(c.cast("int")).alias(f"_{name}")]

    per = (facts.filter(_in_range(lo, hi)).groupBy("service_id")
           .agg(*cond(in_cur, "cur", ""), *cond(in_prev, "prev", "prev_"))
           .filter(F.col("_cur") == 1))
    board = per.join(services.select("service_id", "name"), "service_id", "inner")
    board = rank_small(board, [F.col("revenue").desc(), F.col("service_id").asc()])
    return board.select("service_id", "name", "appointments", "bookings", "customers", "revenue",
                        "prev_appointments", "prev_bookings", "prev_customers", "prev_revenue",
                        F.col("rank").cast("int").alias("rank"))
