import struct
import tempfile

from pyspark.sql import functions as F
from siteworks.sources.catalogs import parse_mo, parse_po, read_catalogs, write_catalogs

SCHEMA = ("lang string, domain string, context string, singular string, plural string, "
          "translations array<string>, flags array<string>, references array<string>")


def test_po_write_read_round_trip(spark):
    rows = [("de_DE", "d", None, 'Say "hi"\n', None, ["Sag hallo"], [], []),
            ("de_DE", "d", "menu", "Tab\there", None, ["Tab\thier"], ["fuzzy"], ["a.php:3"]),
            ("de_DE", "d", None, "", None, ["skipped"], [], []),
            ("fr_FR", "e", None, "file", "files", ["fichier", "fichiers"], [], [])]
    df = spark.createDataFrame(rows, SCHEMA)
    folder = tempfile.mkdtemp() + "/po"
    write_catalogs(df, folder)
    back = {(r.lang, r.domain, r.context, r.singular): r for r in
            read_catalogs(spark, folder).filter(F.col("singular") != "").collect()}
    assert set(back) == {("de_DE", "d", None, 'Say "hi"\n'), ("de_DE", "d", "menu", "Tab\there"),
                         ("fr_FR", "e", None, "file")}
    assert back[("de_DE", "d", None, 'Say "hi"\n')].translations == ["Sag hallo\n"]
    assert back[("de_DE", "d", "menu", "Tab\there")].flags == ["fuzzy"]
    assert back[("fr_FR", "e", None, "file")].translations == ["fichier", "fichiers"]


def test_large_catalogs_are_written_in_parts_with_a_header_each(spark):
    df = spark.range(25).select(
        F.when(F.col("id") < 22, "de").otherwise("fr").alias("lang"), F.lit("d").alias("domain"), F.lit(None).cast("string").alias("context"),
        F.format_string("m%02d", "id").alias("singular"), F.lit(None).cast("string").alias("plural"),
        F.array(F.format_string("t%02d", "id")).alias("translations"), F.array().cast("array<string>").alias("flags"),
        F.array().cast("array<string>").alias("references"))
    folder = tempfile.mkdtemp() + "/po"
    write_catalogs(df, folder, size=10)
    files = spark.read.text(folder, wholetext=True).collect()
    entries = {(f.lang, f.part): [e["singular"] for e in parse_po(f.value)] for f in files}
    assert entries == {("de", 0): ["", *[f"m{i:02}" for i in range(10)]], ("de", 1): ["", *[f"m{i:02}" for i in range(10, 20)]],
                       ("de", 2): ["", "m20", "m21"], ("fr", 2): ["", "m22", "m23", "m24"]}
    assert read_catalogs(spark, folder).filter("singular <> ''").select("singular", "translations").exceptAll(
        df.select("singular", "translations")).count() == 0


def _mo(entries):
    keys = [(k.encode(), v.encode()) for k, v in entries]
    n = len(keys)
    orig_at, trans_at = 28, 28 + 8 * n
    data_at = trans_at + 8 * n
    blob, otab, ttab = b"", b"", b""
    for k, _ in keys:
        otab += struct.pack("<2I", len(k), data_at + len(blob))
        blob += k + b"\x00"
    for _, v in keys:
        ttab += struct.pack("<2I", len(v), data_at + len(blob))
        blob += v + b"\x00"
    return struct.pack("<7I", 0x950412DE, 0, n, orig_at, trans_at, 0, 0) + otab + ttab + blob


def test_parse_mo_and_po():
    mo = _mo([("ctx\x04One", "Eins"), ("file\x00files", "Datei\x00Dateien")])
    got = parse_mo(mo)
    assert got[0]["context"] == "ctx" and got[0]["translations"] == ["Eins"]
    assert got[1]["plural"] == "files" and got[1]["translations"] == ["Datei", "Dateien"]
    po = 'msgid ""\nmsgstr "x"\n\n#, fuzzy\nmsgid ""\n"a"\n"b"\nmsgstr "c"\n'
    assert [e["singular"] for e in parse_po(po)] == ["", "ab"]
