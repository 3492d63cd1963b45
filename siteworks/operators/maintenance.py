"""Table maintenance as snapshot-to-snapshot jobs.

Storage has no foreign keys and no in-place update, so each operator takes
the current tables (and a batch of changes) and returns new snapshots; the
jobs write those as new versions and never overwrite what they read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteworks.functions.common import email_key, ntz


def orphans(child: DataFrame, child_table: str, child_id: str,
            parents: list[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Child rows whose parents are missing, with the first missing parent's name.

    ``parents`` lists (fk column, parent table, parent key, label) in
    priority order.  Each parent key set is de-duplicated before the left
    join, so a repeated parent row cannot multiply children.
    """
    out = child.select(child_id, *[fk for fk, _, _, _ in parents])
    flags: list[tuple[str, str]] = []
    for i, (fk, parent, pk, label) in enumerate(parents):
        flag = f"_p{i}"
        keys = parent.select(F.col(pk).alias(fk)).distinct().withColumn(flag, F.lit(True))
        out = out.join(keys, fk, "left")
        flags.append((flag, label))
    missing = reduce(lambda acc, fl: acc.when(F.col(fl[0]).isNull(), F.lit(fl[1])),
                     flags[1:], F.when(F.col(flags[0][0]).isNull(), F.lit(flags[0][1])))
    return (out.select(F.lit(child_table).alias("child_table"), F.col(child_id).alias("child_id"),
                       missing.alias("missing"))
            .filter(F.col("missing").isNotNull()))


def cascade_delete_customers(customers: DataFrame, appointments: DataFrame, bookings: DataFrame,
                             assignments: DataFrame, doomed_customers: DataFrame) -> dict[str, DataFrame]:
    """Delete customers and every appointment they booked, with all its children.

    Other customers' bookings of a doomed appointment go too (the site's own
    rule); those customers themselves stay.  Returns the four new snapshots.
    """
    ids = doomed_customers.select("customer_id").distinct()
    doomed_appts = bookings.join(ids, "customer_id", "left_semi").select("appointment_id").distinct()
    new_customers = customers.join(ids, "customer_id", "left_anti")
    new_appointments = appointments.join(doomed_appts, "appointment_id", "left_anti")
    new_bookings = (bookings.join(doomed_appts, "appointment_id", "left_anti")
                    .join(ids, "customer_id", "left_anti"))
    new_assignments = assignments.join(doomed_appts, "appointment_id", "left_anti")
    return {"customers": new_customers, "appointments": new_appointments,
            "bookings": new_bookings, "assignments": new_assignments}


def update_where(df: DataFrame, values: dict[str, Column], predicate: Column,
                 flag: str | None = "changed") -> DataFrame:
    """Bulk assignment: set ``values`` on rows matching ``predicate`` (nulls do not match).

    With ``flag``, a boolean column says whether the row's values changed.
    """
    hit = F.coalesce(predicate, F.lit(False))
    out = df
    if flag:
        differs = reduce(lambda a, b: a | b,
                         [~F.col(c).eqNullSafe(v) for c, v in values.items()])
        out = out.withColumn(flag, hit & differs)
    return out.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in values.items()})


def purge(df: DataFrame, rule: Column) -> DataFrame:
    """Rows the rule does not select; a null rule result keeps the row."""
    return df.filter(~F.coalesce(rule, F.lit(False)))


def cancel_stale_pending(appointments: DataFrame, as_of) -> DataFrame:
    """Cancel pending appointments that ended before ``as_of``; idempotent."""
    return update_where(appointments, {"book_status": F.lit("canceled")},
                        (F.col("book_status") == "pending") & (F.col("datetime_end") < ntz(as_of)))


def reposition(items: DataFrame, moves: DataFrame, item: str = "service_id",
               group: str = "service_category_id", position: str = "position",
               new_items: DataFrame | None = None) -> DataFrame:
    """Move items within their group and renumber positions 1..n per group.

    ``moves`` holds (item, target) with at most one move per group.  Items
    order by position then id; a moved item is reinserted at its target
    clamped to 1..n.  ``new_items`` (item, group) are inserted first in their
    group, before every existing item.  Windows are partitioned by group.
    """
    if new_items is not None:
        items = items.select(item, group, position).unionByName(
            new_items.select(item, group, F.lit(-(2 ** 31)).cast("int").alias(position)))
    w = Window.partitionBy(group).orderBy(F.col(position).asc_nulls_last(), F.col(item))
    ranked = (items.select(item, group, position)
              .withColumn("_r", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(group))))
    mv = (ranked.join(moves.select(item, F.col("target").cast("int").alias("_t")), item, "inner")
          .select(group, F.col("_r").alias("_mr"),
                  F.least(F.greatest(F.col("_t"), F.lit(1)), F.col("_n")).alias("_mt")))
    joined = ranked.join(F.broadcast(mv), group, "left")
    others = F.when(F.col("_r") > F.col("_mr"), F.col("_r") - 1).otherwise(F.col("_r"))
    shifted = F.when(others >= F.col("_mt"), others + 1).otherwise(others)
    new_pos = (F.when(F.col("_mr").isNull(), F.col("_r"))
               .when(F.col("_r") == F.col("_mr"), F.col("_mt"))
               .otherwise(shifted))
    return joined.select(item, group, new_pos.cast("int").alias(position))


def sync_members(current: DataFrame, desired: DataFrame, parent: str, member: str, member_id: str,
                 parents: DataFrame | None = None) -> DataFrame:
    """Replace each listed parent's member set with the desired one.

    Members not wanted go, common ones keep their ids (``kept``; the lowest where a pair is stored twice), new ones
    come without an id (``added``); parents not listed keep every row
    (``unchanged``).  ``parents`` lists parents explicitly (so a parent can
    be listed with an empty desired set); by default the desired parents.
    """
    listed = (parents if parents is not None else desired).select(parent).distinct()
    cur_listed = current.join(listed, parent, "left_semi")
    cur_other = current.join(listed, parent, "left_anti")
    want = desired.select(parent, member).distinct()
    had = cur_listed.groupBy(parent, member).agg(F.min(member_id).alias(member_id))
    kept_or_added = (want.join(had, [parent, member], "left")
                     .withColumn("status", F.when(F.col(member_id).isNull(), F.lit("added"))
                                 .otherwise(F.lit("kept"))))
    unchanged = cur_other.select(parent, member, member_id).withColumn("status", F.lit("unchanged"))
    return kept_or_added.unionByName(unchanged)


def upsert(target: DataFrame, changes: DataFrame, key: list[str], columns: list[str],
           order: str | None = None) -> DataFrame:
    """Insert new keys and overwrite only ``columns`` of existing ones (M1).

    Several changes for one key collapse to the last by ``order`` (or the
    smallest value when no order is given, which is deterministic).  No
    columns means insert-if-absent.  Applying the same changes twice gives
    the same table.
    """
    value_cols = [c for c in changes.columns if c not in key and c != order]
    packed = F.struct(*value_cols)
    last = (changes.groupBy(*key).agg((F.max_by(packed, F.col(order)) if order else F.min(packed)).alias("_c"))
            .withColumn("_changed", F.lit(True)))
    t = target.withColumn("_present", F.lit(True))
    joined = t.join(last, key, "full_outer")
    out_cols = []
    for c in target.columns:
        if c in key:
            continue
        from_change = F.col(f"_c.{c}") if c in value_cols else F.lit(None)
        if c in columns:
            out_cols.append(F.when(F.col("_changed").isNotNull(), from_change).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.when(F.col("_present").isNotNull(), F.col(c)).otherwise(from_change).alias(c))
    return joined.select(*key, *out_cols)


def resolve_customers(contacts: DataFrame, customers: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Match contacts to customers by folded email; decide insert, update, keep or none.

    ``contacts`` has (email, name, phone, seen_at, seq).  A key's contact is
    its latest row; inserted customers are created at ``as_of``.  Returns (decisions, upserted customers); inserted
    customers get new ids above the current maximum, numbered in email-key
    order with a distributed ranking.
    """
    from siteworks.functions.ordering import global_rank

    c = (contacts.filter(F.col("email").isNotNull() & F.col("email").contains("@"))
         .withColumn("email_key", email_key(F.col("email")))
         .groupBy("email_key")
         .agg(F.max_by(F.struct(F.trim("name").alias("name"), F.col("phone").alias("phone")),
                       F.struct("seen_at", "seq")).alias("_c")))
    stored = (customers.withColumn("email_key", email_key(F.col("email")))
              .groupBy("email_key")
              .agg(F.min_by(F.struct("customer_id", "first_name", "last_name", "phone"),
                            F.col("customer_id")).alias("_s")))
    j = c.join(stored, "email_key", "full_outer")
    name_new = F.col("_c.name")
    # A name of one word is stored with an empty last name, and must compare equal afterwards.
    stored_name = F.concat(F.col("_s.first_name"), F.when(F.col("_s.last_name") != "", F.concat(F.lit(" "), F.col("_s.last_name"))).otherwise(F.col("_s.last_name")))
    name_differs = (name_new.isNotNull() & (name_new != "")
                    & ~F.coalesce(name_new == stored_name, F.lit(False)))
    phone_differs = F.col("_c.phone").isNotNull() & ~F.coalesce(F.col("_c.phone") == F.col("_s.phone"), F.lit(False))
    action = (F.when(F.col("_s").isNull(), F.lit("insert"))
              .when(F.col("_c").isNull(), F.lit("none"))
              .when(name_differs | phone_differs, F.lit("update"))
              .otherwise(F.lit("keep")))
    decisions = j.select("email_key", F.col("_s.customer_id").alias("customer_id"), action.alias("action"),
                         F.when(F.col("_s").isNull() | name_differs, F.col("_c.name")).alias("_name"),
                         F.col("_c.phone").alias("_phone"))

    inserts = decisions.filter(F.col("action") == "insert")
    top = customers.agg(F.coalesce(F.max("customer_id"), F.lit(0)).alias("_max"))
    numbered = global_rank(inserts, [F.col("email_key")], "_k").crossJoin(top)
    first = F.split(F.col("_name"), " ", 2)
    new_rows = numbered.select(
        (F.col("_max") + F.col("_k")).alias("customer_id"), F.lit(None).cast("bigint").alias("user_id"),
        F.try_element_at(first, F.lit(1)).alias("first_name"), F.when(F.col("_name").isNotNull(), F.coalesce(F.try_element_at(first, F.lit(2)), F.lit(""))).alias("last_name"),
        F.col("email_key").alias("email"), F.col("_phone").alias("phone"),
        F.lit(None).cast("string").alias("admin_note"), ntz(as_of).alias("created_at"))
    updates = decisions.filter(F.col("action") == "update").select("customer_id", "_name", "_phone")
    first_u = F.split(F.col("_name"), " ", 2)
    updated = (customers.join(updates, "customer_id", "left")
               .withColumn("first_name", F.when(F.col("_name").isNotNull() & (F.col("_name") != ""),
                                                F.try_element_at(first_u, F.lit(1))).otherwise(F.col("first_name")))
               .withColumn("last_name", F.when(F.col("_name").isNotNull() & (F.col("_name") != ""),
                                               F.coalesce(F.try_element_at(first_u, F.lit(2)), F.lit("")))
                           .otherwise(F.col("last_name")))
               .withColumn("phone", F.coalesce(F.col("_phone"), F.col("phone")))
               .drop("_name", "_phone"))
    upserted = updated.unionByName(new_rows.select(*customers.columns))
    return decisions.select("email_key", "customer_id", "action"), upserted
