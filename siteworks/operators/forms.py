"""Form views, entries, polls and quizzes.

Views are delivered at least once, so every view aggregate first collapses
copies by ``view_id``.  It does so as ``distinct`` on (form, view, count):
the copies are identical, the partial aggregation removes most of them
map-side, and the shuffle spreads over view ids even when one form holds a
tenth of all views.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.functions.common import blank, day
from siteworks.functions.fields import EMAIL_PATTERN, backfilled_status, first_value, has_key, parse_number
from siteworks.functions import ip as ipf


def unique_views(views: DataFrame, *cols: str) -> DataFrame:
    """One row per ``view_id`` (copies are identical), keeping ``cols``."""
    return views.select("view_id", *cols).distinct()


def _form_spine(spark, forms: tuple[int, int]) -> DataFrame:
    return spark.range(forms[0], forms[1] + 1).select(F.col("id").alias("form_id"))


def view_totals(views: DataFrame, start_date, end_date, forms: tuple[int, int] = (1, 120)) -> DataFrame:
    """Total views per listed form over whole days [start_date, end_date]; 0 when none.

    The day range becomes a half-open timestamp range so the filter reaches
    the Parquet scan.
    """
    lo = day(start_date).cast("timestamp_ntz")
    hi = F.date_add(day(end_date), 1).cast("timestamp_ntz")
    per_form = (unique_views(views.filter((F.col("date_created") >= lo) & (F.col("date_created") < hi)),
                             "form_id", "count")
                .groupBy("form_id").agg(F.sum("count").alias("views")))
    return (F.broadcast(_form_spine(views.sparkSession, forms)).join(per_form, "form_id", "left")
            .select("form_id", F.coalesce("views", F.lit(0)).cast("bigint").alias("views")))


def entry_status_backfill(entries: DataFrame) -> DataFrame:
    """Entries with their normalized status and whether it changed (a null stored value counts)."""
    new = backfilled_status()
    return entries.withColumn("changed", ~F.col("status").eqNullSafe(new)).withColumn("status", new)


def _percent_1dp(num: Column, den: Column) -> Column:
    """100 x num / den to one decimal, half away from zero, in exact integer arithmetic;
    0.0 when den is 0."""
    tenths = F.floor((F.lit(2000) * num + den) / (F.lit(2) * den))
    return F.when(den == 0, F.lit(0)).otherwise(tenths / 10).cast("decimal(12,1)")


def form_funnel(views: DataFrame, entries: DataFrame, forms: tuple[int, int] = (1, 120)) -> DataFrame:
    """Views, submissions (active), abandoned, conversion and drop-off per form."""
    v = unique_views(views, "form_id", "count").groupBy("form_id").agg(F.sum("count").alias("views"))
    status = backfilled_status()
    e = (entries.groupBy("form_id")
         .agg(F.count_if(status == "active").alias("submissions"),
              F.count_if(status == "abandoned").alias("abandoned")))
    out = (F.broadcast(_form_spine(views.sparkSession, forms)).join(v, "form_id", "left")
           .join(e, "form_id", "left")
           .select("form_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                for c in ("views", "submissions", "abandoned")]))
    return out.select("*", _percent_1dp(F.col("submissions"), F.col("views")).alias("conversion"),
                      _percent_1dp(F.col("abandoned"), F.col("submissions") + F.col("abandoned"))
                      .alias("drop_off"))


def entry_status_counts(entries: DataFrame, statuses: list[str]) -> DataFrame:
    """Entries per stored status for a fixed list (no backfill), zero for unused ones."""
    from siteworks.operators.query import status_counts

    return status_counts(entries, "status", statuses)


def poll_results(options: DataFrame, entries: DataFrame) -> DataFrame:
    """Votes per listed poll option (zeros included) and write-ins under the option that
    allows them.

    ``options`` holds (form_id, option, allows_write_in).  A vote is a
    non-spam entry's first ``answer``; votes for unlisted options are ignored.
    """
    votes = (entries.join(options.select("form_id").distinct(), "form_id", "left_semi")
             .filter(~F.coalesce(F.col("is_spam"), F.lit(False)))
             .select("form_id", first_value("answer").alias("option"),
                     (~blank(first_value("answer-extra"))).alias("_extra"))
             .groupBy("form_id", "option")
             .agg(F.count(F.lit(1)).alias("votes"), F.count_if("_extra").alias("_extras")))
    return (options.join(votes, ["form_id", "option"], "left")
            .select("form_id", "option", F.coalesce("votes", F.lit(0)).cast("bigint").alias("votes"),
                    F.when(F.col("allows_write_in"), F.coalesce("_extras", F.lit(0)))
                    .otherwise(F.lit(0)).cast("bigint").alias("write_ins")))


def _answers(entries: DataFrame, questions: list[str]) -> DataFrame:
    """(entry_id, form_id, question, value) for each question's first non-blank answer."""
    arr = F.array(*[F.struct(F.lit(q).alias("question"), first_value(q).alias("value")) for q in questions])
    return (entries.select("entry_id", "form_id", F.explode(arr).alias("a"))
            .select("entry_id", "form_id", "a.question", "a.value")
            .filter(~blank(F.col("value"))))


def quiz_scores(entries: DataFrame, answer_key: DataFrame, questions: list[str]) -> DataFrame:
    """Right, answered and total per quiz entry; a question may have several right options.

    ``answer_key`` holds (form_id, question, option) rows, one per right
    option; it is small (forms x questions x options) and is pre-collapsed
    to one array per question before the join.
    """
    key = answer_key.groupBy("form_id", "question").agg(F.collect_set("option").alias("_right"))
    quiz = entries.join(answer_key.select("form_id").distinct(), "form_id", "left_semi")
    scored = (_answers(quiz, questions).join(key, ["form_id", "question"], "left")
              .groupBy("entry_id")
              .agg(F.count(F.lit(1)).alias("answered"),
                   F.count_if(F.coalesce(F.array_contains("_right", F.col("value")), F.lit(False))).alias("right")))
    return (quiz.select("entry_id").join(scored, "entry_id", "left")
            .select("entry_id", F.coalesce("right", F.lit(0)).cast("int").alias("right"),
                    F.coalesce("answered", F.lit(0)).cast("int").alias("answered"),
                    F.lit(len(questions)).cast("int").alias("total")))


def quiz_outcomes(entries: DataFrame, outcomes: DataFrame, questions: list[str]) -> DataFrame:
    """The most-picked outcome per entry; ties go to the lowest display order.

    ``outcomes`` maps (form_id, option) to (outcome, order).
    """
    quiz = entries.join(outcomes.select("form_id").distinct(), "form_id", "left_semi")
    picks = (_answers(quiz, questions)
             .join(outcomes.withColumnRenamed("option", "value"), ["form_id", "value"], "inner")
             .groupBy("entry_id", "outcome", "order").agg(F.count(F.lit(1)).alias("picks")))
    best = picks.groupBy("entry_id").agg(
        F.min_by(F.struct("outcome", "picks"), F.struct((-F.col("picks")).alias("n"), F.col("order"))).alias("b"))
    return best.select("entry_id", F.col("b.outcome").alias("outcome"), F.col("b.picks").cast("int").alias("picks"))


def validate_entries(entries: DataFrame, rules: list[dict]) -> DataFrame:
    """One row per (entry, field, error) for each failed rule; the first error per field.

    ``rules`` is a list of ``{"field", "checks"}`` where checks are tried in
    order and each is one of ``("required",)``, ``("email", max_bytes)``,
    ``("number", lo, hi)`` (',' removed first), ``("equals", value, error)``,
    ``("max_chars", n)``, ``("max_words", n)``, ``("url",)``,
    ``("phone", pattern)``, ``("one_of", options)``, ``("rating", max)`` and
    ``("confirm", other_field)``.  Checks other than ``required`` apply only
    to present, non-blank values.
    """
    errs = []
    for rule in rules:
        v = first_value(rule["field"])
        err = F.lit(None).cast("string")
        for check in reversed(rule["checks"]):
            kind = check[0]
            if kind == "required":
                cond, label = blank(v), "required"
            elif kind == "email":
                t = F.trim(v)
                cond = ~blank(v) & (~t.rlike(EMAIL_PATTERN) | (F.octet_length(t) > check[1]))
                label = "invalid_email"
            elif kind == "number":
                n = F.replace(F.trim(v), F.lit(","), F.lit(""))
                num = F.when(n.rlike(r"^-?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), n.try_cast("double"))
                present = v.isNotNull()
                errs_num = (F.when(present & num.isNull(), F.lit("not_number"))
                            .when(present & ((num < check[1]) | (num > check[2])), F.lit("out_of_range")))
                err = F.coalesce(errs_num, err)
                continue
            elif kind == "equals":
                cond, label = ~F.coalesce(v == F.lit(check[1]), F.lit(False)), check[2]
            elif kind == "max_chars":
                cond, label = ~blank(v) & (F.length(v) > check[1]), "too_long"
            elif kind == "max_words":
                cond = ~blank(v) & (F.size(F.split(F.trim(v), r"\s+")) > check[1])
                label = "too_many_words"
            elif kind == "url":
                cond, label = ~blank(v) & ~F.trim(v).rlike(r"^(?i)https?://[^\s/$.?#][^\s]*$"), "invalid_url"
            elif kind == "phone":
                cond, label = ~blank(v) & ~F.trim(v).rlike(check[1]), "invalid_phone"
            elif kind == "one_of":
                cond, label = ~blank(v) & ~F.trim(v).isin(list(check[1])), "invalid_option"
            elif kind == "rating":
                r = F.trim(v).try_cast("int")
                cond = ~blank(v) & ~F.coalesce(F.trim(v).rlike("^[0-9]+$") & r.between(1, check[1]), F.lit(False))
                label = "invalid_rating"
            elif kind == "confirm":
                cond, label = ~blank(v) & ~F.coalesce(v == first_value(check[1]), F.lit(False)), "mismatch"
            else:
                raise ValueError(f"unknown check {kind}")
            err = F.when(cond, F.lit(label)).otherwise(err)
        errs.append(F.struct(F.lit(rule["field"]).alias("field"), err.alias("error")))
    return (entries.select("entry_id", F.explode(F.array(*errs)).alias("e"))
            .select("entry_id", "e.field", "e.error").filter(F.col("error").isNotNull()))


def email_pattern_regex(patterns: list[str]) -> str | None:
    """One regex for a list of '*' patterns, each anchored only at the end."""
    import re

    if not patterns:
        return None
    parts = [".*".join(re.escape(piece) for piece in p.split("*")) for p in patterns]
    return "(?s)(" + "|".join(parts) + r")\z"


def filter_emails(entries: DataFrame, patterns: list[str], mode: str) -> DataFrame:
    """Allow or deny list of email patterns with '*' wildcards, case-sensitive, anchored at the end.

    An empty list blocks nothing; an unknown mode blocks nothing.
    """
    email = first_value("email-1")
    regex = email_pattern_regex(patterns)
    if regex is None or mode not in ("allow", "deny"):
        blocked = F.lit(False)
    else:
        hit = F.coalesce(email.rlike(regex), F.lit(False))
        blocked = hit if mode == "deny" else ~hit
    return (entries.filter(has_key("email-1"))
            .select("entry_id", email.alias("email"), blocked.alias("blocked")))


def field_values(entries: DataFrame, key: str = "number-1", thousands: str = ",", decimal: str = ".") -> DataFrame:
    """Numeric value of each entry's typed number answer; null when not a number."""
    raw = first_value(key)
    return (entries.filter(has_key(key))
            .select("entry_id", raw.alias("raw"), parse_number(raw, thousands, decimal).alias("number")))


def option_values(entries: DataFrame, key: str, weights: DataFrame) -> DataFrame:
    """Numeric value of a choice answer: the sum of the chosen options' weights.

    ``weights`` holds (form_id, option, weight); a multiple-choice answer
    lists options separated by commas.  Options without a weight count 0.
    """
    chosen = (entries.filter(has_key(key))
              .select("entry_id", "form_id", F.explode(F.split(first_value(key), ",")).alias("option"))
              .withColumn("option", F.trim("option")))
    return (chosen.join(weights, ["form_id", "option"], "left").groupBy("entry_id")
            .agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("value")))


def repeated_sum(entries: DataFrame, base_key: str, thousands: str = ",", decimal: str = ".") -> DataFrame:
    """Sum of a number field over a repeated group: keys ``base_key`` and ``base_key-N``."""
    import re

    pattern = "^" + re.escape(base_key) + "(-[0-9]+)?$"
    vals = (entries.select("entry_id", F.explode("fields").alias("f"))
            .filter(F.col("f.meta_key").rlike(pattern))
            .select("entry_id", parse_number(F.col("f.meta_value"), thousands, decimal).alias("n")))
    return vals.groupBy("entry_id").agg(F.sum(F.coalesce("n", F.lit(0.0))).alias("value"))


def latest_entries_per_form(entries: DataFrame, k: int) -> DataFrame:
    """The newest k entries of every form (0 keeps all), by date descending then id descending."""
    from siteworks.operators.query import latest_per_group

    ranked = latest_per_group(entries.select("form_id", "entry_id", "date_created"), "form_id",
                              [F.col("date_created").desc_nulls_last(), F.col("entry_id").desc()], k)
    return ranked.select("form_id", "entry_id", "date_created", "rank")


def pivot_entry_fields(entries: DataFrame) -> DataFrame:
    """Each entry's answers as one map; for a repeated key the last position wins.

    Done per row with higher-order functions (no shuffle): the array is
    reversed, keys de-duplicated keeping the first occurrence, and the map
    built from what is left.
    """
    rev = F.reverse(F.coalesce(F.col("fields"), F.array()))
    keys = F.array_distinct(F.transform(rev, lambda f: f["meta_key"]))
    entries_ = F.transform(keys, lambda k: F.struct(
        k.alias("key"), F.try_element_at(F.filter(rev, lambda f: f["meta_key"] == k), F.lit(1))["meta_value"]
        .alias("value")))
    return entries.select("entry_id", F.map_from_entries(entries_).cast("map<string,string>").alias("answers"))


def export_entries(entries: DataFrame, form_id: int, start_date, end_date, status: str | None,
                   search: str = "") -> DataFrame:
    """One form's entries in whole days [start, end], filtered by backfilled status and a
    case-insensitive substring of any answer, newest first with a position."""
    lo = day(start_date).cast("timestamp_ntz")
    hi = F.date_add(day(end_date), 1).cast("timestamp_ntz")
    e = entries.filter((F.col("form_id") == form_id) & (F.col("date_created") >= lo) & (F.col("date_created") < hi))
    if status:
        e = e.filter(backfilled_status() == status)
    if search:
        needle = F.lower(F.lit(search))
        e = e.filter(F.exists("fields", lambda f: F.coalesce(F.lower(f["meta_value"]).contains(needle), F.lit(False))))
    from siteworks.functions.ordering import global_rank

    out = e.select("entry_id", "date_created", first_value("name-1").alias("name"),
                   first_value("email-1").alias("email"))
    ranked = global_rank(out, [F.col("date_created").desc(), F.col("entry_id").desc()], "position")
    return ranked.withColumn("position", F.col("position").cast("int"))


def patch_fields(entries: DataFrame, patch: DataFrame) -> DataFrame:
    """Apply (entry_id, meta_key, value) patches to answers in long form.

    Existing keys keep their first value unless patched; a null patch value
    deletes the key; other values are JSON-encoded and replace or insert.
    """
    current = (entries.select("entry_id", F.posexplode("fields").alias("pos", "f"))
               .groupBy("entry_id", F.col("f.meta_key").alias("meta_key"))
               .agg(F.min_by(F.col("f.meta_value"), F.col("pos")).alias("meta_value")))
    # Conflicting patches of one key resolve deterministically: a delete wins,
    # else the smallest value.
    p = (patch.groupBy("entry_id", "meta_key")
         .agg(F.min(F.struct(F.col("value").isNotNull().alias("_keep"), F.col("value"))).alias("_p"))
         .select("entry_id", "meta_key", F.col("_p.value").alias("value"), F.lit(True).alias("_patched")))
    j = current.join(p, ["entry_id", "meta_key"], "full_outer")
    value = F.when(F.col("_patched").isNull(), F.col("meta_value")).otherwise(F.to_json(F.array(F.col("value"))))
    value = F.when(F.col("_patched").isNotNull(), F.regexp_extract(value, r"^\[(.*)\]$", 1)).otherwise(value)
    return (j.filter(F.col("_patched").isNull() | F.col("value").isNotNull())
            .select("entry_id", "meta_key", value.alias("meta_value")))


# Retention -----------------------------------------------------------------

UNIT_STEPS = {"days": "DAY", "weeks": "WEEK", "months": "MONTH", "years": "YEAR"}


def retention_cutoff(as_of, n: Column, unit: Column) -> Column:
    """as_of minus n units (months and years clamp to the month's end); null keeps forever."""
    from siteworks.functions.common import ntz

    base = ntz(as_of)
    by_days = F.timestamp_add("DAY", -n, base)
    by_weeks = F.timestamp_add("DAY", -n * 7, base)
    months = F.when(unit == "months", n).when(unit == "years", n * 12)
    by_months = F.add_months(F.to_date(base), -months).cast("timestamp_ntz") + (base - F.date_trunc("day", base).cast("timestamp_ntz"))
    cut = (F.when(unit == "days", by_days).when(unit == "weeks", by_weeks)
           .when(unit.isin("months", "years"), by_months))
    return F.when(n > 0, cut)


def with_cutoff(entries: DataFrame, policies: DataFrame, default: tuple[int, str], as_of) -> DataFrame:
    """Attach each entry's cutoff: its form's policy (form_id, keep, unit), else the default."""
    pol = F.broadcast(policies.select("form_id", F.col("keep").alias("_keep"), F.col("unit").alias("_unit")))
    e = entries.join(pol, "form_id", "left")
    n = F.coalesce(F.col("_keep"), F.lit(default[0]))
    unit = F.when(F.col("_keep").isNotNull(), F.col("_unit")).otherwise(F.lit(default[1]))
    return e.withColumn("_cutoff", retention_cutoff(as_of, n, unit)).drop("_keep", "_unit")


def past_cutoff() -> Column:
    return F.coalesce(F.col("date_created") < F.col("_cutoff"), F.lit(False))


def apply_retention(entries: DataFrame, policies: DataFrame, default: tuple[int, str], as_of) -> DataFrame:
    """Entries with ``_gone`` = past their form's retention cutoff (null dates never are)."""
    return with_cutoff(entries, policies, default, as_of).withColumn("_gone", past_cutoff())


def anonymize_ips(entries: DataFrame, policies: DataFrame, default: tuple[int, str], as_of) -> DataFrame:
    """Mask the stored ``_user_ip`` of entries past their cutoff.

    Returns the entries with masked ``fields`` plus ``ip_before`` /
    ``ip_after`` for the masked ones.  Parsing runs once per distinct address.
    """
    e = with_cutoff(entries, policies, default, as_of)
    due = F.coalesce(past_cutoff() & has_key("_user_ip"), F.lit(False))
    e = e.withColumn("_due", due).withColumn("ip_before", F.when(F.col("_due"), first_value("_user_ip"))).drop("_cutoff")
    known = e.filter("ip_before is not null")
    masked = known.select(F.col("ip_before").alias("_ip")).distinct() \
        .select("_ip", ipf.anonymized(ipf.parse_ip(F.col("_ip"))).alias("_m"))
    masked = masked.select(F.col("_ip").alias("ip_before"),
                           ipf.format_ip(F.col("_m.version"), F.col("_m.hi"), F.col("_m.lo")).alias("ip_after"))
    # Most entries keep their address; they stay out of the join, where they would share the null key.
    kept = e.filter("ip_before is null").withColumn("ip_after", F.lit(None).cast("string"))
    e = known.join(masked, "ip_before").select(kept.columns).unionByName(kept)
    new_fields = F.transform("fields", lambda f: F.when(F.col("_due") & (f["meta_key"] == "_user_ip"),
                                                       F.struct(f["meta_key"].alias("meta_key"),
                                                                F.col("ip_after").alias("meta_value")))
                             .otherwise(f))
    return e.withColumn("fields", new_fields)


# Networks and addresses ----------------------------------------------------

def ip_numbers(values: DataFrame, column: str = "ip") -> DataFrame:
    """Distinct parseable addresses with version, 128-bit hex value and canonical text."""
    d = values.select(F.col(column).alias("ip")).filter(F.col("ip").isNotNull()).distinct()
    p = d.select("ip", ipf.parse_ip(F.col("ip")).alias("p")).filter(F.col("p").isNotNull())
    return p.select("ip", F.col("p.version").alias("version"), ipf.hex128(F.col("p")).alias("value"),
                    ipf.format_ip(F.col("p.version"), F.col("p.hi"), F.col("p.lo")).alias("canonical"))


def match_networks(views: DataFrame, networks: list[str]) -> DataFrame:
    """Views whose address lies in a listed CIDR block or equals a listed address.

    Addresses are parsed once per distinct value.  For each distinct prefix
    length in the list the address is masked and equi-joined to the blocks
    of that length, so a long block list costs one join, not a scan per
    block.  A /0 block never matches; the first matching entry in list
    order wins.
    """
    spark = views.sparkSession
    blocks = []
    for i, text in enumerate(networks):
        version, plen, hi, lo = ipf.network_of(text)
        if plen == 0:
            continue
        blocks.append((i, text, version, plen, hi, lo))
    schema = "idx int, network string, version int, plen int, hi bigint, lo bigint"
    block_df = spark.createDataFrame(blocks, schema)
    uv = views.select("view_id", "ip").distinct()
    addrs = uv.select("ip").filter(F.col("ip").isNotNull()).distinct() \
        .select("ip", ipf.parse_ip(F.col("ip")).alias("p")).filter(F.col("p").isNotNull())
    lengths = sorted({(b[2], b[3]) for b in blocks})
    if not lengths:
        return uv.limit(0).withColumn("network", F.lit(None).cast("string"))
    cands = F.array(*[F.struct(F.lit(v).alias("version"), F.lit(n).alias("plen"), ipf.masked(F.col("p"), n).alias("m"))
                      for v, n in lengths])
    keyed = (addrs.select("ip", "p", F.explode(cands).alias("c"))
             .filter(F.col("c.version") == F.col("p.version"))
             .select("ip", F.col("c.version").alias("version"), F.col("c.plen").alias("plen"),
                     F.col("c.m.hi").alias("hi"), F.col("c.m.lo").alias("lo")))
    # The block list is a parameter; its size is what the caller passed.
    hits = (keyed.join(F.broadcast(block_df), ["version", "plen", "hi", "lo"])
            .groupBy("ip").agg(F.min_by("network", "idx").alias("network")))
    return uv.join(hits, "ip", "inner").select("view_id", "ip", "network")


def poll_status(polls: DataFrame, as_of) -> DataFrame:
    """Open, pause, close or before_open_from per poll at ``as_of``.

    ``polls`` holds (form_id, status, open_from, open_until).  A paused or
    closed setting wins; otherwise the time bounds decide (both bounds count
    as open); an unknown status is open.
    """
    from siteworks.functions.common import ntz

    t = ntz(as_of)
    state = (F.when(F.col("status") == "pause", F.lit("pause"))
             .when(F.col("status") == "close", F.lit("close"))
             .when(F.col("open_from").isNotNull() & (t < F.col("open_from")), F.lit("before_open_from"))
             .when(F.col("open_until").isNotNull() & (t > F.col("open_until")), F.lit("close"))
             .otherwise(F.lit("open")))
    return polls.select("form_id", state.alias("state"))


def client_ips(requests: DataFrame, trusted_proxies: list[str], proxy_header: str = "x_cluster_client_ip") -> DataFrame:
    """The client address of each request and its 128-bit value.

    ``requests`` has request_id, remote_addr, client_ip, x_real_ip,
    x_forwarded_for and ``proxy_header``.  The first valid address of: the
    proxy header (only when the remote address is a trusted proxy),
    Client-IP, X-Real-IP, the first X-Forwarded-For entry; else the remote
    address.  Candidate strings are parsed once per distinct value.
    """
    trusted = F.col("remote_addr").isin(trusted_proxies) if trusted_proxies else F.lit(False)
    cands = F.array(
        F.struct(F.lit(1).alias("i"), F.when(trusted, F.trim(F.col(proxy_header))).alias("v")),
        F.struct(F.lit(2).alias("i"), F.trim("client_ip").alias("v")),
        F.struct(F.lit(3).alias("i"), F.trim("x_real_ip").alias("v")),
        F.struct(F.lit(4).alias("i"), F.trim(F.split("x_forwarded_for", ",")[0]).alias("v")),
        F.struct(F.lit(5).alias("i"), F.trim("remote_addr").alias("v")))
    long = requests.select("request_id", F.explode(cands).alias("c")).select("request_id", "c.i", "c.v") \
        .filter(F.col("v").isNotNull() & (F.col("v") != ""))
    parsed = long.select("v").distinct().select("v", ipf.parse_ip(F.col("v")).alias("p")).filter(F.col("p").isNotNull())
    best = (long.join(parsed, "v").groupBy("request_id")
            .agg(F.min_by(F.struct("v", "p"), F.col("i")).alias("b")))
    return (requests.select("request_id").join(best, "request_id", "left")
            .select("request_id", F.col("b.v").alias("client_ip"), F.col("b.p.version").alias("version"),
                    F.when(F.col("b").isNotNull(), ipf.hex128(F.col("b.p"))).alias("value")))


def visitor_addresses(requests: DataFrame, proxy_networks: list[str]) -> DataFrame:
    """Where each request came from: request_id, client_address and the column it was read from (``source``).

    Visitors can send any header themselves, so ``cf_connecting_ip`` counts only where all ``cf_`` headers
    are there and the request reached the site from ``proxy_networks``.  After it come ``client_ip``,
    ``x_real_ip`` and the first entry of ``x_forwarded_for``; the first valid address wins.  The
    remote address is the last resort, valid or not.
    """
    r = requests.select("request_id", *[F.trim(c).alias(c) for c in (
        "remote_addr", "client_ip", "x_real_ip", "x_forwarded_for", "cf_connecting_ip", "cf_ipcountry", "cf_ray", "cf_visitor")])
    sent = [F.col(c).isNotNull() for c in ("cf_connecting_ip", "cf_ipcountry", "cf_ray", "cf_visitor")]
    peer = F.coalesce("client_ip", "x_forwarded_for", "remote_addr")
    trusted = reduce(Column.__and__, sent) & ipf.in_ipv4_networks(peer, proxy_networks)
    candidates = {"cf_connecting_ip": F.when(trusted, F.col("cf_connecting_ip")), "client_ip": F.col("client_ip"),
                  "x_real_ip": F.col("x_real_ip"), "x_forwarded_for": F.trim(F.split("x_forwarded_for", ",")[0])}
    found = F.coalesce(*[F.when(ipf.is_address(c), F.struct(c.alias("address"), F.lit(name).alias("source")))
                         for name, c in candidates.items()],
                       F.struct(F.col("remote_addr").alias("address"), F.lit("remote_addr").alias("source")))
    return r.select("request_id", found.alias("f")).select("request_id", F.col("f.address").alias("client_address"), "f.source")
