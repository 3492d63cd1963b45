from pyspark.sql import functions as F
from pyspark.sql import types as T

from siteworks.functions.json_values import decode_json
from siteworks.operators import maintenance, query


def test_decode_json_overlays_defaults(spark):
    schema = T.StructType([T.StructField("a", T.LongType()),
                           T.StructField("b", T.StructType([T.StructField("x", T.StringType()),
                                                            T.StructField("y", T.LongType())]))])
    df = spark.createDataFrame([('{"a": 5, "b": {"x": "s"}}',), ("not json",), (None,)], "t string")
    got = [r.v.asDict(recursive=True) for r in
           df.select(decode_json(F.col("t"), schema, {"a": 1, "b": {"x": "d", "y": 2}}).alias("v")).collect()]
    assert got[0] == {"a": 5, "b": {"x": "s", "y": 2}}
    assert got[1] == got[2] == {"a": 1, "b": {"x": "d", "y": 2}}


def test_purge_and_pivot(spark):
    df = spark.createDataFrame([(1, "spam"), (2, None), (3, "ok")], "id int, s string")
    assert sorted(r.id for r in maintenance.purge(df, F.col("s") == "spam").collect()) == [2, 3]
    attrs = spark.createDataFrame([(1, "a", "x", 1), (1, "a", "y", 2), (1, "b", "z", 1), (2, "b", "w", 1)],
                                  "e int, k string, v string, seq int")
    wide = {r.e: (r.a, r.b) for r in query.pivot_attributes(attrs, "e", "k", "v", "seq", keys=["a", "b"]).collect()}
    assert wide == {1: ("y", "z"), 2: (None, "w")}
    maps = {r.e: r.answers for r in query.pivot_attributes(attrs, "e", "k", "v", "seq").collect()}
    assert maps == {1: {"a": "y", "b": "z"}, 2: {"b": "w"}}


def test_global_rank_matches_row_number(spark):
    from siteworks.functions.ordering import global_rank

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id"))
    got = {r.id: r.rank for r in global_rank(df, [F.col("k").desc(), F.col("id")], partitions=7).collect()}
    want = {i: 5000 - ((i * 7919) % 5000) for i in range(5000)}
    assert got == want


def test_global_rank_is_gapless_over_many_ranges(spark):
    """Range boundaries come from a sample; with an extra column and many ranges two plans would differ."""
    from siteworks.functions.ordering import global_rank

    df = spark.range(0, 300000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 20).alias("text"))
    r = global_rank(df, [F.col("k")], partitions=200)
    assert tuple(r.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()) == (1, 300000, 300000)


def test_paginate_and_latest(spark):
    df = spark.range(1, 26).withColumnRenamed("id", "n")
    page = query.paginate(df, [F.col("n").desc()], page=2, size=10).orderBy("position").collect()
    assert [r.n for r in page] == list(range(15, 5, -1)) and page[0].total == 25 and page[0].position == 1
    g = spark.createDataFrame([(1, i) for i in range(5)] + [(2, 9)], "g int, v int")
    top = sorted((r.g, r.v) for r in query.latest_per_group(g, "g", [F.col("v").desc()], 2).collect())
    assert top == [(1, 3), (1, 4), (2, 9)]


def test_running_sum_splits_a_hot_key(spark):
    from siteworks.functions.ordering import running_sum

    rows = [(1 if i % 10 else 2, i, i % 7) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = {(r.k, r.t): r.s for r in running_sum(df, ["k"], ["t"], "v", "s", partitions=9).collect()}
    acc, want = {}, {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        acc[k] = acc.get(k, 0) + v
        want[(k, t)] = acc[k]
    assert got == want
