"""Gettext catalogs: PO documents written from entry rows, and PO or MO files read back.

Writing renders each entry as a PO block with Column expressions and cuts every
(lang, domain) into numbered documents of bounded size.  Reading scans files with the ``binaryFile``
source and parses each in Arrow batches with a small PO/MO reader.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.functions.ordering import global_rank

ENTRY_SCHEMA = ("lang string, domain string, context string, singular string, plural string, "
                "translations array<string>, flags array<string>, references array<string>")


def _po_quote(c: Column) -> Column:
    """A PO string literal: backslash, quote, tab and CR escaped; newlines as \\n with a
    continuation line after each."""
    esc = F.regexp_replace(c, r"\\", r"\\\\")
    esc = F.regexp_replace(esc, '"', '\\\\"')
    esc = F.regexp_replace(esc, "\t", "\\\\t")
    esc = F.regexp_replace(esc, "\r", "\\\\r")
    multi = F.concat(F.lit('""\n"'), F.regexp_replace(esc, "\n", '\\\\n"\n"'), F.lit('"'))
    return F.when(c.contains("\n"), F.regexp_replace(multi, '\n""$', "")).otherwise(F.concat(F.lit('"'), esc, F.lit('"')))


def copy_edge_newlines(original: Column, translated: Column) -> Column:
    """Give a translation the original's leading and trailing newlines."""
    lead = F.regexp_extract(original, "^(\n*)", 1)
    trail = F.regexp_extract(original, "(\n*)$", 1)
    core = F.regexp_replace(F.regexp_replace(translated, "^\n+", ""), "\n+$", "")
    return F.concat(lead, core, trail)


def po_block(e: Column | None = None) -> Column:
    """The PO text of one entry row (context, singular, plural, translations, flags, references)."""
    parts = [
        F.when(F.size("references") > 0, F.concat(F.lit("#: "), F.array_join("references", " "), F.lit("\n"))),
        F.when(F.size("flags") > 0, F.concat(F.lit("#, "), F.array_join("flags", ", "), F.lit("\n"))),
        F.when(F.col("context").isNotNull(), F.concat(F.lit("msgctxt "), _po_quote(F.col("context")), F.lit("\n"))),
        F.concat(F.lit("msgid "), _po_quote(F.col("singular")), F.lit("\n")),
    ]
    translations = F.transform("translations", lambda t: copy_edge_newlines(F.col("singular"), F.coalesce(t, F.lit(""))))
    single = F.concat(F.lit("msgstr "), _po_quote(F.coalesce(translations[0], F.lit(""))), F.lit("\n"))
    plural = F.concat(F.lit("msgid_plural "), _po_quote(F.col("plural")), F.lit("\n"),
                      F.array_join(F.transform(translations, lambda t, i: F.concat(
                          F.lit("msgstr["), i.cast("string"), F.lit("] "), _po_quote(t))), "\n"), F.lit("\n"))
    body = F.when(F.col("plural").isNotNull(), plural).otherwise(single)
    return F.concat(*[F.coalesce(p, F.lit("")) for p in parts], body)


def write_catalogs(entries: DataFrame, folder: str, size: int = 5000) -> None:
    """PO documents of at most ``size`` entries, each with its own header, as
    ``lang=*/domain=*/part=*``; entries with an empty singular are skipped.

    The parts of a catalog follow one another in order of context and singular.
    """
    rows = entries.filter(F.col("singular").isNotNull() & (F.col("singular") != ""))
    order = [F.col(c) for c in ("lang", "domain", "context", "singular")]
    blocks = global_rank(rows, order, "_n").select(
        "lang", "domain", F.floor((F.col("_n") - 1) / size).alias("part"), F.struct("_n", po_block().alias("text")).alias("_b"))
    header = F.concat(F.lit('msgid ""\nmsgstr ""\n"Content-Type: text/plain; charset=UTF-8\\n"\n"Language: '),
                      F.col("lang"), F.lit('\\n"\n'))
    parts = (blocks.groupBy("lang", "domain", "part").agg(F.sort_array(F.collect_list("_b")).alias("_b"))
             .select("lang", "domain", "part", F.concat_ws("\n", header, F.col("_b.text")).alias("value")))
    parts.write.mode("errorifexists").partitionBy("lang", "domain", "part").text(folder)


# Reading -------------------------------------------------------------------------

_UNESC = {"n": "\n", "t": "\t", "r": "\r", '"': '"', "\\": "\\"}


def _unquote(s: str) -> str:
    s = s.strip()
    if s.startswith('"') and s.endswith('"'):
        s = s[1:-1]
    return re.sub(r'\\(.)', lambda m: _UNESC.get(m.group(1), m.group(1)), s)


def parse_po(text: str) -> list[dict]:
    """Entries of a PO document; the header (empty msgid) is returned with singular ''."""
    entries, cur, field = [], None, None

    def flush():
        if cur is not None and "singular" in cur:
            n = max(cur["msgstr"]) + 1 if cur["msgstr"] else 0
            cur["translations"] = [cur["msgstr"].get(i, "") for i in range(n)]
            entries.append(cur)

    def new():
        return {"context": None, "plural": None, "msgstr": {}, "flags": [], "references": []}

    # Only LF ends a line: other separators (VT, FF, U+2028 ...) can sit inside strings.
    for raw in text.split("\n"):
        line = raw.strip(" \t\r")
        if not line:
            continue
        if line.startswith("#"):
            if cur is not None and "singular" in cur:
                flush()
                cur = None
            cur = cur or new()
            if line.startswith("#,"):
                cur["flags"] += [f.strip() for f in line[2:].split(",") if f.strip()]
            elif line.startswith("#:"):
                cur["references"] += line[2:].split()
            continue
        if line.startswith('"'):
            if cur is not None and field is not None:
                key, idx = field
                if key == "msgstr":
                    cur["msgstr"][idx] = cur["msgstr"].get(idx, "") + _unquote(line)
                else:
                    cur[key] = (cur.get(key) or "") + _unquote(line)
            continue
        word, _, rest = line.partition(" ")
        if word == "msgctxt":
            if cur is not None and "singular" in cur:
                flush()
                cur = None
            cur = cur or new()
            cur["context"], field = _unquote(rest), ("context", None)
        elif word == "msgid":
            if cur is not None and "singular" in cur:
                flush()
                cur = None
            cur = cur or new()
            cur["singular"], field = _unquote(rest), ("singular", None)
        elif word == "msgid_plural" and cur is not None:
            cur["plural"], field = _unquote(rest), ("plural", None)
        elif word.startswith("msgstr") and cur is not None:
            idx = int(word[7:-1]) if word.startswith("msgstr[") else 0
            cur["msgstr"][idx], field = _unquote(rest), ("msgstr", idx)
    flush()
    return entries


def parse_mo(data: bytes) -> list[dict]:
    """Entries of a compiled MO file (either byte order)."""
    magic = struct.unpack("<I", data[:4])[0]
    order = "<" if magic == 0x950412DE else ">"
    _, n, orig_at, trans_at = struct.unpack(order + "4I", data[4:20])
    out = []
    for i in range(n):
        ol, oo = struct.unpack(order + "2I", data[orig_at + 8 * i: orig_at + 8 * i + 8])
        tl, to = struct.unpack(order + "2I", data[trans_at + 8 * i: trans_at + 8 * i + 8])
        orig = data[oo:oo + ol].decode("utf-8")
        trans = data[to:to + tl].decode("utf-8")
        context = None
        if "\x04" in orig:
            context, orig = orig.split("\x04", 1)
        singular, _, plural = orig.partition("\x00")
        out.append({"context": context, "singular": singular, "plural": plural or None,
                    "translations": trans.split("\x00"), "flags": [], "references": []})
    return out


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["lang", "domain", "context", "singular", "plural", "translations", "flags", "references"]
    for b in batches:
        rows = []
        for lang, domain, content in zip(b["lang"], b["domain"], b["content"]):
            data = bytes(content)
            is_mo = len(data) >= 4 and struct.unpack("<I", data[:4])[0] in (0x950412DE, 0xDE120495)
            for e in (parse_mo(data) if is_mo else parse_po(data.decode("utf-8"))):
                rows.append((lang, domain, e["context"], e["singular"], e["plural"], e["translations"],
                             e["flags"], e["references"]))
        yield pd.DataFrame(rows, columns=cols)


def read_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Entry rows of every PO or MO file under ``folder`` laid out as ``lang=*/domain=*/`` or deeper.

    The header entry (empty singular) is kept; callers drop it when they want
    only messages.
    """
    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.col("lang").cast("string"), F.col("domain").cast("string"), "content") \
        .mapInPandas(_read_batches, ENTRY_SCHEMA)
