"""Settings laid over defaults. All documents are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from siteworks.functions.json_values import merge_json
from siteworks.operators.settings import effective_settings


@pytest.mark.parametrize("default, stored, want", [
    ({"a": 1, "b": {"c": [1, 2, 3], "d": {"e": 1}}}, {"b": {"c": [9], "d": {"f": None}}}, {"a": 1, "b": {"c": [9, 2, 3], "d": {"e": 1, "f": None}}}),
    ({"a": {"b": 1}}, {"a": None}, {"a": None}), ({"a": {"b": 1}}, {"a": {}}, {"a": {"b": 1}}), ({"a": {"b": 1}}, {"a": [1]}, {"a": [1]}),
    ({"a": [{"x": 1, "y": 2}]}, {"a": [{"x": 5}, {"z": 1}]}, {"a": [{"x": 5, "y": 2}, {"z": 1}]}), ({"a": 1}, "broken", {"a": 1}), ({"a": 1}, [2], {"a": 1}),
    (None, {"a": "é"}, {"a": "é"}), (None, None, None)])
def test_stored_values_win_at_every_level(spark, default, stored, want):
    text = lambda v: v if v is None or v == "broken" else json.dumps(v)
    row = spark.createDataFrame([(text(default), text(stored))], "a string, b string").select(merge_json(F.col("a"), F.col("b")).alias("m")).first()
    assert (row.m and json.loads(row.m)) == want


def test_newest_document_of_each_section_counts(spark):
    saved = spark.createDataFrame([(1, "mail", '{"on": false}', 2), (1, "mail", '{"to": "x"}', 1), (1, "own", '{"z": 1}', 1), (None, "mail", "{}", 9)],
                                  "site long, section string, document string, saved_at long")
    defaults = spark.createDataFrame([("mail", '{"on": true, "to": "y"}'), ("days", '{"week": [1, 2]}')], "section string, document string")
    got = effective_settings(saved, defaults, spark.createDataFrame([(1,), (2,), (2,)], "site long"), "site").collect()
    found = {(r.site, r.section): (json.loads(r.settings), r.customized) for r in got}
    assert len(got) == 5 and found == {
        (1, "mail"): ({"on": False, "to": "y"}, True), (1, "days"): ({"week": [1, 2]}, False), (1, "own"): ({"z": 1}, True),
        (2, "mail"): ({"on": True, "to": "y"}, False), (2, "days"): ({"week": [1, 2]}, False)}
