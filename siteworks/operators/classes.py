"""Class sessions and seats: upcoming classes, title matching, calendar sync,
seat admission, availability and rosters.

Seat admission is a state machine per session (a decision depends on the
seats confirmed so far); it is defined once in
:mod:`siteworks.streaming.machines` and runs as a sorted scan in batch and
with keyed state in a stream.  Rows whose outcome needs no state (missing
fields, bad email, unknown session) are decided by plain Column logic first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.functions.common import ntz, rank_small
from siteworks.functions.ordering import global_rank

CALENDAR_BLANKS = " \t\r\n\x00\x0b"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NGRAM = 3


def upcoming_classes(sessions: DataFrame, as_of) -> DataFrame:
    """Classes with their number of sessions starting strictly after ``as_of`` (capacity ignored)."""
    per = (sessions.filter(F.col("start_time") > ntz(as_of)).groupBy("class_id")
           .agg(F.min("class_name").alias("class_name"),
                F.count_distinct("session_id").alias("upcoming_sessions")))
    ranked = rank_small(per, [F.col("class_name").asc(), F.col("class_id").asc()])
    return ranked.select("class_id", "class_name", "upcoming_sessions", F.col("rank").cast("int"))


def title_key(c: Column) -> Column:
    """Calendar title key: edge blanks (space, tab, CR, LF, NUL, VT) trimmed, ASCII letters
    lower-cased; other characters compare as bytes."""
    return F.translate(F.btrim(c, F.lit(CALENDAR_BLANKS)), UPPER, LOWER)


def match_titles(items: DataFrame, classes: DataFrame, item_id: str = "session_id",
                 title: str = "summary") -> DataFrame:
    """Match each item's title to the classes whose key it contains; the lowest class_id wins.

    A theta join on ``contains``.  Candidates come from an equi-join on the
    class key's first three characters against every 3-gram of the title,
    then ``contains`` verifies; class keys shorter than three characters
    are broadcast and tested directly.  Classes that share a key are first
    reduced to the lowest id, so what is broadcast grows with the distinct
    one- and two-character keys and not with the classes.
    """
    ck = (classes.select("class_id", title_key(F.col("class_name")).alias("ckey"))
          .filter(F.length("ckey") > 0).groupBy("ckey").agg(F.min("class_id").alias("class_id")))
    tk = items.select(item_id, title_key(F.col(title)).alias("tkey"))
    long_keys = ck.filter(F.length("ckey") >= NGRAM).withColumn("g", F.substring("ckey", 1, NGRAM))
    grams = tk.select(item_id, "tkey", F.explode(F.sequence(F.lit(1), F.greatest(F.length("tkey") - NGRAM + 1,
                                                                                  F.lit(1)))).alias("i")) \
        .select(item_id, "tkey", F.substring("tkey", F.col("i"), NGRAM).alias("g")).distinct()
    by_gram = grams.join(long_keys, "g").filter(F.col("tkey").contains(F.col("ckey"))).select(item_id, "class_id")
    short_keys = ck.filter(F.length("ckey") < NGRAM)
    by_short = (tk.join(F.broadcast(short_keys), F.col("tkey").contains(F.col("ckey")))
                .select(item_id, "class_id"))
    return (by_gram.unionByName(by_short).groupBy(item_id).agg(F.min("class_id").alias("class_id")))


def classes_of(sessions: DataFrame) -> DataFrame:
    return sessions.select("class_id", "class_name").distinct()


def seat_time_between(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Whole hours, days, 30-day months and 365-day years between request and session start,
    rounding up; computed in integer microseconds."""
    r = requests.select("request_id", "session_id", "requested_at").distinct()
    from siteworks.functions.timeunits import time_between

    j = r.join(sessions.select("session_id", "start_time"), "session_id", "inner")
    a, b = F.col("requested_at"), F.col("start_time")
    return j.select("request_id", *[time_between(a, b, u).alias(u) for u in ("hours", "days", "months", "years")])


# Seat admission --------------------------------------------------------------

def admit_seats(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Outcome per distinct request: confirmed, duplicate, full, missing, bad_email,
    no_session, cancelled or ignored (the batch form of the seat-admission machine)."""
    from siteworks.streaming.jobs import seat_admission_batch

    return seat_admission_batch(requests, sessions)


def confirmed_seats(outcomes: DataFrame) -> DataFrame:
    """Seats held at the end: confirmations not followed by a cancellation of the same key
    in the same session."""
    cols = ["request_id", "session_id", "email_key", "requested_at"]
    conf = outcomes.filter(F.col("outcome") == "confirmed").select(*cols)
    canc = outcomes.filter(F.col("outcome") == "cancelled").select(*cols)
    # A key holds at most one confirmed seat per session at a time, so a confirmation is
    # held at the end exactly when nothing follows it in its (session, key) history.
    both = conf.withColumn("_kind", F.lit(1)).unionByName(canc.withColumn("_kind", F.lit(-1)))
    from pyspark.sql import Window

    w = Window.partitionBy("session_id", "email_key").orderBy("requested_at", "request_id")
    nxt = both.withColumn("_next", F.lead("_kind").over(w))
    return nxt.filter((F.col("_kind") == 1) & F.col("_next").isNull()).select("request_id", "session_id", "email_key")


def session_availability(sessions: DataFrame, seats: DataFrame, as_of) -> DataFrame:
    """Future sessions with free seats and ``spots_left``, ranked by start time."""
    held = seats.groupBy("session_id").agg(F.count(F.lit(1)).alias("confirmed"))
    s = (sessions.filter(F.col("start_time") > ntz(as_of))
         .select("session_id", "class_id", "start_time", F.coalesce("max_capacity", F.lit(1)).alias("capacity"))
         .join(held, "session_id", "left")
         .withColumn("confirmed", F.coalesce("confirmed", F.lit(0)).cast("bigint"))
         .filter(F.col("confirmed") < F.col("capacity"))
         .withColumn("spots_left", (F.col("capacity") - F.col("confirmed")).cast("bigint")))
    ranked = global_rank(s, [F.col("start_time").asc(), F.col("session_id").asc()])
    return ranked.select("session_id", "class_id", "start_time", F.col("capacity").cast("int"),
                         "confirmed", "spots_left", F.col("rank").cast("int"))


def seat_roster(seats: DataFrame, requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each held seat with its session and class data and the customer name as stored."""
    names = requests.dropDuplicates(["request_id"]).select("request_id", "customer_name")
    return (seats.join(names, "request_id", "left")
            .join(sessions.select("session_id", "class_id", "class_name", "start_time"), "session_id", "inner")
            .select("request_id", "session_id", "class_id", "class_name", "start_time", "email_key",
                    "customer_name"))


def sync_sessions(existing: DataFrame, items: DataFrame, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert calendar items into sessions by external event id; never delete.

    Items whose title matches no class are skipped.  An update keeps the
    stored capacity; an insert gets capacity 1 and a new id above the
    current maximum.  Returns (report of created/updated/skipped counts,
    upserted sessions).
    """
    spark = items.sparkSession
    ids = items.select(F.monotonically_increasing_id().alias("_item"), "*")
    matched = match_titles(ids, classes, item_id="_item", title="summary")
    known = existing.select("external_event_id").distinct().withColumn("_known", F.lit(True))
    tagged = (ids.join(matched, "_item", "left").join(known, "external_event_id", "left")
              .withColumn("action", F.when(F.col("class_id").isNull(), F.lit("skipped"))
                          .when(F.col("_known"), F.lit("updated")).otherwise(F.lit("created"))))
    actions = spark.createDataFrame([("created",), ("updated",), ("skipped",)], "action string")
    counts = tagged.groupBy("action").agg(F.count(F.lit(1)).alias("n"))
    report = (F.broadcast(actions).join(counts, "action", "left")
              .select("action", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))

    names = classes.groupBy("class_id").agg(F.min("class_name").alias("class_name"))
    latest = (tagged.filter(F.col("action") != "skipped")
              .groupBy("external_event_id")
              .agg(F.max_by(F.struct("class_id", "summary", "start_time", "end_time", "location"),
                            F.col("_item")).alias("_i"))
              .select("external_event_id", "_i.*")
              .join(names, "class_id", "left"))
    upd_cols = ["class_id", "class_name", "summary", "start_time", "end_time", "location"]
    new_vals = latest.select("external_event_id", *[F.col(c).alias(f"_n_{c}") for c in upd_cols])
    updated = (existing.join(new_vals, "external_event_id", "left")
               .select(*[F.coalesce(F.col(f"_n_{c}"), F.col(c)).alias(c) if c in upd_cols else F.col(c)
                         for c in existing.columns]))
    inserts = latest.join(known, "external_event_id", "left_anti")
    top = existing.agg(F.coalesce(F.max("session_id"), F.lit(0)).alias("_max"))
    numbered = global_rank(inserts, [F.col("external_event_id")], "_k").crossJoin(top)
    created = numbered.select((F.col("_max") + F.col("_k")).alias("session_id"), *upd_cols[:3],
                              "external_event_id", "start_time", "end_time",
                              F.lit(1).cast("int").alias("max_capacity"), "location")
    return report, updated.unionByName(created.select(*existing.columns))
