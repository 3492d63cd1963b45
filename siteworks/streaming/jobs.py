"""Stream jobs over the site's append-only tables, each with a batch form that gives the
same answer.

Every stream job reads its table as a file stream, keeps its state in a checkpoint and its results in
a sink, both in the folder that it is given. A run takes what has arrived and stops; the next run in
the same folder goes on from there, also after a failure, and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from siteworks.functions.common import blank, email_key
from siteworks.functions.fields import EMAIL_PATTERN, first_value
from siteworks.sources.schemas import SCHEMAS
from siteworks.streaming.machines import DailyQuota, RateLimit, SeatAdmission, VoteCooldown
from siteworks.streaming.ordered import Machine, sorted_scan, stream_machine, waiting_outcomes
from siteworks.streaming.replay import EVENT_TIME, ROCKSDB, instant_day, run_available, table_stream, with_event_time

SEAT_SCHEMA = ("request_id bigint, session_id bigint, action string, outcome string, email_key string, "
               "requested_at timestamp_ntz")
RATE_SCHEMA = "view_id bigint, form_id bigint, outcome string"
VOTE_SCHEMA = "entry_id bigint, form_id bigint, accepted boolean"
QUOTA_SCHEMA = "event_id bigint, user_id bigint, day date, used bigint, exceeded boolean, reported bigint"


class StreamRun:
    """One stream job's input and its folders for checkpoint and results."""

    def __init__(self, spark: SparkSession, path: str, table: str, work: str, files_per_batch: int = 1000):
        self.spark = spark
        self.source = table_stream(spark, path, SCHEMAS[table], files_per_batch)
        self.sink = f"{work}/sink"
        self.checkpoint = f"{work}/checkpoint"

    def events(self, time_column: str, lateness: str) -> DataFrame:
        """The input rows with their event time and a watermark that waits ``lateness`` for stragglers."""
        return with_event_time(self.source, time_column, lateness)

    def outcomes(self, rows: DataFrame, keys: list[str], order: list[str], machine: Machine, schema: str,
                 direct: DataFrame | None = None) -> DataFrame:
        """What ``machine`` says of every row so far; ``direct`` are outcomes that need no state.

        Outcomes in the sink are final. Those of rows that the watermark hasn't passed follow from what is
        known now, and become final in a later run.
        """
        final = stream_machine(rows, keys, order, machine, schema)
        if direct is not None:
            final = final.unionByName(direct)
        writer = final.writeStream.format("parquet").option("path", self.sink).outputMode("append")
        run_available(self.spark, writer, self.checkpoint, ROCKSDB)
        waiting = waiting_outcomes(self.spark, self.checkpoint, rows, keys, order, machine, schema)
        return self.spark.read.schema(final.schema).parquet(self.sink).unionByName(waiting)

    def totals(self, counts: DataFrame, keys: list[str]) -> DataFrame:
        """The latest row of every group of ``counts``, a streaming aggregate over ``keys``.

        Each micro-batch writes the groups that it changed into a folder with its number. A batch that is
        repeated after a failure writes the same rows again, which changes nothing.
        """
        def write(changed: DataFrame, batch: int) -> None:
            changed.write.mode("append").parquet(f"{self.sink}/batch={batch}")

        run_available(self.spark, counts.writeStream.foreachBatch(write).outputMode("update"), self.checkpoint)
        values = [c for c in counts.columns if c not in keys]
        written = self.spark.read.schema(StructType([*counts.schema.fields, StructField("batch", LongType())])).parquet(self.sink)
        return (written.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
                .select(*[F.col(f"latest.{c}").alias(c) if c in values else c for c in counts.columns]))


# Seat admission -----------------------------------------------------------------

def _seat_rows(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    cap = sessions.select("session_id", F.coalesce("max_capacity", F.lit(1)).alias("capacity"),
                          F.lit(True).alias("_exists"))
    key = email_key(F.col("customer_email"))
    pre = (F.when(F.col("action") != "book", F.lit(None))
           .when(blank(F.col("customer_name")) | blank(F.col("customer_email")), F.lit("missing"))
           .when(~key.rlike(EMAIL_PATTERN), F.lit("bad_email"))
           .when(F.col("_exists").isNull(), F.lit("no_session")))
    cols = ["request_id", "session_id", "action", "requested_at"]
    extra = [EVENT_TIME] if EVENT_TIME in requests.columns else []
    return (requests.join(cap, "session_id", "left")
            .select(*cols, *extra, key.alias("email_key"), F.coalesce("capacity", F.lit(1)).alias("capacity"),
                    pre.alias("pre")))


def seat_admission_batch(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    rows = _seat_rows(requests.dropDuplicates(["request_id"]), sessions)
    return sorted_scan(rows, ["session_id"], ["requested_at", "request_id"], SeatAdmission(), SEAT_SCHEMA)


def seat_admission_stream(run: StreamRun, sessions: DataFrame, lateness: str = "2 days") -> DataFrame:
    """The outcome of every seat request so far."""
    rows = _seat_rows(run.events("requested_at", lateness), sessions)
    return run.outcomes(rows, ["session_id"], ["requested_at", "request_id"], SeatAdmission(), SEAT_SCHEMA)


# Form views -----------------------------------------------------------------------

def form_view_counters_stream(run: StreamRun, lateness: str = "4 days") -> DataFrame:
    """Daily view counters per form and page, open days included."""
    v = run.events("date_created", lateness).dropDuplicates(["view_id", EVENT_TIME])
    counts = (v.groupBy("form_id", "page_id", F.window(EVENT_TIME, "1 day").alias("w"))
              .agg(F.sum("count").cast("bigint").alias("views"))
              .select("form_id", "page_id", instant_day(F.col("w.start")).alias("day"), "views"))
    return run.totals(counts, ["form_id", "page_id", "day"])


def daily_views_batch(views: DataFrame) -> DataFrame:
    return (views.dropDuplicates(["view_id"])
            .groupBy("form_id", "page_id", F.to_date("date_created").alias("day"))
            .agg(F.sum("count").cast("bigint").alias("views")))


def rate_limit_batch(views: DataFrame, limit: int, window_seconds: int = 86400) -> DataFrame:
    v = views.dropDuplicates(["view_id"]).select("view_id", "form_id", "date_created")
    return sorted_scan(v, ["form_id"], ["date_created", "view_id"],
                       RateLimit(limit, window_seconds, "view_id", "form_id", "date_created"), RATE_SCHEMA)


def rate_limit_stream(run: StreamRun, limit: int, window_seconds: int = 86400,
                      lateness: str = "4 days") -> DataFrame:
    v = run.events("date_created", lateness).select("view_id", "form_id", "date_created", EVENT_TIME)
    return run.outcomes(v, ["form_id"], ["date_created", "view_id"],
                        RateLimit(limit, window_seconds, "view_id", "form_id", "date_created"), RATE_SCHEMA)


# Poll votes -------------------------------------------------------------------------

def _votes(entries: DataFrame, polls: tuple[int, int]) -> DataFrame:
    ip = first_value("_user_ip")
    voter = F.when(ip.isNotNull() & (ip != "unknown"), ip)
    extra = [EVENT_TIME] if EVENT_TIME in entries.columns else []
    return (entries.filter(F.col("form_id").between(*polls) & F.col("date_created").isNotNull())
            .select("entry_id", "form_id", "date_created", voter.alias("voter"), *extra))


def admit_votes_batch(entries: DataFrame, cooldown_seconds: int, polls: tuple[int, int] = (81, 100)) -> DataFrame:
    """Votes without a voter are accepted directly; the rest run per (poll, voter)."""
    v = _votes(entries, polls)
    free = v.filter(F.col("voter").isNull()).select("entry_id", "form_id", F.lit(True).alias("accepted"))
    keyed = sorted_scan(v.filter(F.col("voter").isNotNull()), ["form_id", "voter"], ["date_created", "entry_id"],
                        VoteCooldown(cooldown_seconds), VOTE_SCHEMA)
    return free.unionByName(keyed)


def admit_votes_stream(run: StreamRun, cooldown_seconds: int, polls: tuple[int, int] = (81, 100),
                       lateness: str = "1 day") -> DataFrame:
    """Votes without a voter are accepted at once; a voter's state goes when the cooldown ends, so closed polls leave none."""
    v = _votes(run.events("date_created", lateness), polls)
    free = v.filter(F.col("voter").isNull()).select("entry_id", "form_id", F.lit(True).alias("accepted"))
    return run.outcomes(v.filter(F.col("voter").isNotNull()), ["form_id", "voter"], ["date_created", "entry_id"],
                        VoteCooldown(cooldown_seconds), VOTE_SCHEMA, direct=free)


# Translation quota -------------------------------------------------------------------

def quota_batch(requests: DataFrame, limit: int) -> DataFrame:
    r = requests.withColumn("day", F.to_date("ts"))
    return sorted_scan(r, ["user_id", "day"], ["ts", "event_id"], DailyQuota(limit), QUOTA_SCHEMA)


def quota_stream(run: StreamRun, events: DataFrame, limit: int) -> DataFrame:
    """Per (user, day) running quota over a stream of (event_id, user_id, ts, bytes) with its event time."""
    r = events.withColumn("day", F.to_date("ts"))
    return run.outcomes(r, ["user_id", "day"], ["ts", "event_id"], DailyQuota(limit), QUOTA_SCHEMA)


# Mail log weekly counters ------------------------------------------------------------

def weekly_counts_stream(run: StreamRun, lateness: str = "7 hours") -> DataFrame:
    """Monday-start weekly event counts, the current week included."""
    weeks = (run.events("created_at", lateness).groupBy(F.window(EVENT_TIME, "7 days", "7 days", "4 days").alias("w"))
             .agg(F.count(F.lit(1)).alias("events"))
             .select(instant_day(F.col("w.start")).alias("week_start"), "events"))
    return run.totals(weeks, ["week_start"])


def latest_weeks(weeks: DataFrame, keep: int = 12) -> DataFrame:
    """The ``keep`` latest weeks with events, each with the lifetime total of all weeks."""
    total = weeks.agg(F.sum("events").cast("bigint").alias("lifetime_total"))
    latest = weeks.filter(F.col("events") > 0).orderBy(F.col("week_start").desc()).limit(keep)
    return latest.crossJoin(total).select("week_start", F.col("events").cast("bigint"), "lifetime_total")


def weekly_counts_batch(events: DataFrame, keep: int = 12) -> DataFrame:
    monday = F.date_sub(F.to_date("created_at"), (F.dayofweek(F.to_date("created_at")) + 5) % 7)
    weeks = events.groupBy(monday.alias("week_start")).agg(F.count(F.lit(1)).alias("events"))
    return latest_weeks(weeks, keep)
