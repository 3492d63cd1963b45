import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from siteworks.operators.ingest import append_new
from siteworks.plans import form_jobs


def test_append_new_is_idempotent(spark):
    rows = [(1, 7, dt.datetime(2025, 1, 1)), (2, 7, dt.datetime(2025, 1, 2)), (2, 7, dt.datetime(2025, 1, 2))]
    incoming = spark.createDataFrame(rows, "view_id bigint, form_id bigint, date_created timestamp_ntz")
    target = tempfile.mkdtemp() + "/views"
    first = append_new(spark, incoming, target, ["view_id"])
    assert sorted(r.view_id for r in first.collect()) == [1, 2]
    again = append_new(spark, incoming, target, ["view_id"])
    assert again.count() == 0
    more = spark.createDataFrame([(3, 8, dt.datetime(2025, 1, 3))], incoming.schema)
    assert [r.view_id for r in append_new(spark, incoming.unionByName(more), target, ["view_id"]).collect()] == [3]
    assert spark.read.parquet(target).select("view_id").distinct().count() == 3


def test_export_entries_writes_one_ordered_csv(spark, sf001):
    out = form_jobs.export_entries_job(spark, sf001)
    root = spark.conf.get("spark.checkpoint.dir")
    folders = [os.path.join(dp, d) for dp, dn, _ in os.walk(os.path.join(root, "siteworks", "export_entries"))
               for d in dn if d == "csv"]
    newest = max(folders, key=os.path.getmtime)
    parts = [f for f in os.listdir(newest) if f.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(newest, parts[0])).read().splitlines()
    assert lines[0] == "entry_id,date_created,name,email,position"
    positions = [int(line.rsplit(",", 1)[1]) for line in lines[1:]]
    assert positions == sorted(positions) and len(positions) == out.count()
    assert out.filter(F.col("position") < 1).count() == 0
