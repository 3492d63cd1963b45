"""The scheduled upkeep run.

Tasks run in order, each on the previous task's output: entry status
backfill, entry retention, IP masking of what retention kept, mail-log
purge and stale-appointment cancelling.  Each changed table is written as a
new version in this run's folder and read back, so the next task starts
from what was written; the inputs are never modified, and a run stopped
midway is simply rerun from the original inputs with the same result.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.operators import forms, mail_log, maintenance
from siteworks.session import job_folder
from siteworks.sources.sinks import read_written, write_table

TASKS = ["entry_status_backfill", "entry_retention", "anonymize_entry_ips", "purge_mail_log", "cancel_stale_pending"]


def nightly_maintenance(spark: SparkSession, tables: Mapping[str, DataFrame], policies: DataFrame,
                        default: tuple[int, str], as_of, mail_days: int = 90) -> tuple[DataFrame, dict[str, str]]:
    """Run the five tasks; return (report of rows changed per task, paths of the final
    form_entries, mail_events and appointments tables)."""
    folder = job_folder(spark, "nightly_maintenance")
    report: list[DataFrame] = []

    def task(name: str, changed: DataFrame) -> None:
        report.append(changed.agg(F.count(F.lit(1)).alias("rows_changed"))
                      .select(F.lit(name).alias("task"), "rows_changed"))

    entry_cols = tables["form_entries"].columns
    backfilled = read_written(spark, write_table(forms.entry_status_backfill(tables["form_entries"]),
                                                 f"{folder}/1-backfill"))
    task("entry_status_backfill", backfilled.filter("changed"))

    tagged = forms.apply_retention(backfilled.drop("changed"), policies, default, as_of).drop("_cutoff")
    tagged = read_written(spark, write_table(tagged, f"{folder}/2-retention"))
    task("entry_retention", tagged.filter("_gone"))

    masked = forms.anonymize_ips(tagged.filter(~F.col("_gone")).drop("_gone"), policies, default, as_of)
    masked = read_written(spark, write_table(masked, f"{folder}/3-masking"))
    task("anonymize_entry_ips", masked.filter(F.col("_due") & ~F.col("ip_before").eqNullSafe(F.col("ip_after"))))
    entries_path = write_table(masked.select(*entry_cols), f"{folder}/final/form_entries")

    purged = read_written(spark, write_table(mail_log.purge_old(tables["mail_events"], as_of, mail_days),
                                             f"{folder}/4-purge"))
    task("purge_mail_log", purged.filter("_gone"))
    mail_path = write_table(purged.filter(~F.col("_gone")).drop("_gone"), f"{folder}/final/mail_events")

    cancelled = read_written(spark, write_table(maintenance.cancel_stale_pending(tables["appointments"], as_of),
                                                f"{folder}/5-cancel"))
    task("cancel_stale_pending", cancelled.filter("changed"))
    appts_path = write_table(cancelled.drop("changed"), f"{folder}/final/appointments")
    outputs = {"form_entries": entries_path, "mail_events": mail_path, "appointments": appts_path}
    return reduce(DataFrame.unionByName, report), outputs
