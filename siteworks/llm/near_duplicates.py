"""Near-duplicate documents by SuperMinHash signatures.

SuperMinHash (Ertl, 2017) gives every shingle a random permutation of the signature's
registers and a rank that grows along it, so the registers of one signature don't repeat the
same luck and estimate the similarity with less variance than independent MinHash functions.
Bands of the signatures propose links, the full shingle sets confirm them, and parallel
union-find groups the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.llm.graphs import components
from siteworks.llm.texts import blocks, jaccard, mix, shingles, stored

REGISTERS = 256
BAND_ROWS = 4  # 4 registers of 16 bits make a 64-bit key
BANDS = 32  # at a similarity of 0.75 one pair in 190,000 meets in no band
FINE_REGISTERS = 1024  # of 8 bits, for the few documents that a hub leaves undecided
_BLOCK_CHARS = 1 << 20
_U = np.uint64


def superminhash(sets: list[np.ndarray], m: int = REGISTERS) -> np.ndarray:
    """The signatures of sets of 64-bit hashes, one row of ``m`` 16-bit registers for each.

    Step j gives each element a rank in [j, j+1) for the j-th register of its own permutation.
    A set is finished as soon as no register holds a rank above the step, since later ranks
    are larger; large sets need only a few steps.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    x = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    best = np.full((len(sets), m), np.iinfo(np.uint64).max, np.uint64)
    order = None
    for step in range(m):
        if not len(x):
            break
        draw = mix(x + _U((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        chosen = step + ((draw & _U(0xFFFFFFFF)) * _U(m - step) >> _U(32)).astype(np.int64)
        place = chosen
        if order is not None:
            row = np.arange(len(x))
            place = order[row, chosen].astype(np.int64)
            order[row, chosen] = order[:, step]
        np.minimum.at(best.reshape(-1), owner * m + place, (_U(step) << _U(32)) | (draw >> _U(32)))
        going = (best.max(axis=1) >> _U(32) > step)[owner]
        x, owner = x[going], owner[going]
        if order is None:
            order = np.tile(np.arange(m, dtype=np.uint16), (len(x), 1))
            order[np.arange(len(x)), chosen[going]] = 0
        else:
            order = order[going]
    return (mix(best) >> _U(48)).astype(np.uint16)


def fine_superminhash(sets: list[np.ndarray]) -> np.ndarray:
    """Longer signatures, whose agreement tells similarities apart that differ by a few per cent."""
    return superminhash(sets, FINE_REGISTERS).astype(np.uint8)


def sketches(docs: DataFrame, signatures: Callable[[list[np.ndarray]], np.ndarray] = superminhash,
             block_chars: int = _BLOCK_CHARS) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``text_key``, ``n_shingles``, ``node`` and ``bands``.

    ``text_key`` is a hash of the text and finds it again, also where the ``doc_id`` is null or repeated.
    ``node`` is a 128-bit digest of the shingle set, the same for equal sets; ``bands`` holds the
    signature, eight bytes of registers in each number, told apart by their position.
    """
    def sketch(frames):
        for frame in frames:
            for start, end in blocks((len(t or "") for t in frame["text"]), block_chars):
                part = frame.iloc[start:end]
                if not len(part):
                    continue
                sets = [shingles(t) for t in part["text"]]
                keys = signatures(sets).view(np.uint64)
                keys = keys ^ mix(np.arange(keys.shape[1], dtype=np.uint64))
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "text_key": part["text_key"], "n_shingles": [len(s) for s in sets],
                    "node": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "bands": list(keys.view(np.int64))})

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInPandas(
        sketch, "doc_id long, text_key long, n_shingles long, node binary, bands array<long>")


def overlap(a: Column, b: Column) -> Column:
    """A struct of ``shared`` and ``total``: the distinct shingles that two texts share and have in all."""
    @F.pandas_udf("shared long, total long")
    def compare(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        out, seen, kept = [], None, None
        for x, y in zip(left, right):
            if y != seen:  # pairs with one text often follow each other
                seen, kept = y, shingles(y)
            out.append(jaccard(shingles(x), kept))
        return pd.DataFrame(out, columns=["shared", "total"])

    return compare(a, b)


def _agreement(a: Column, b: Column) -> Column:
    """The share of 8-bit registers that two signatures have in common, hardly ever below the share of equal minima."""
    differ = F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))
    for shift in (4, 2, 1):  # gathers the bits of each byte in its lowest one
        differ = F.transform(differ, lambda x: x.bitwiseOR(F.shiftrightunsigned(x, shift)))
    unlike = F.aggregate(differ, F.lit(0), lambda n, x: n + F.bit_count(x.bitwiseAND(0x0101010101010101)))
    return 1 - unlike / (F.size(a) * 8)


def _texts(nodes: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """One ``text`` of each of the ``nodes``."""
    wanted = classes.select("node", F.col("doc_id").alias("id"), F.col("text_key").alias("key")).join(nodes, "node")
    found = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key")))
    return found.groupBy("node").agg(F.first("text").alias("text"))  # copies without an id are all found


def _fine_signatures(nodes: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The longer signature (``fine``) of each of the ``nodes``."""
    texts = _texts(nodes, classes, docs).select(F.lit(None).cast("long").alias("doc_id"), "text")
    found = sketches(texts, fine_superminhash, _BLOCK_CHARS * REGISTERS // FINE_REGISTERS)
    return stored(found.groupBy("node").agg(F.first("bands").alias("fine")), "fine_signatures")


def _compared(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of classes with the overlap of their full shingle sets."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = stored(_texts(ends, classes, docs), "candidate_texts")
    left, right = (texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", overlap(F.col("text_a"), F.col("text_b")).alias("o"))
    return stored(both.select("a", "b", "o.shared", "o.total"), "compared")


def group_classes(classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Link similar classes (``node``, ``doc_id``, ``text_key``, ``n_shingles``, ``bands``) and give each linked ``node`` its ``root``.

    In each bucket of a band all classes are first compared with one hub, so a large group of
    copies costs as many comparisons as it has members. Classes that this leaves apart from
    their hub are then compared with all members of their buckets that they aren't yet grouped
    with, but for those that can't be similar enough: by the sizes of the sets, by their
    distances from the hub, since Jaccard distance is a metric, or by longer signatures that
    agree on four standard deviations less than the limit. Only these members get such signatures.
    SuperMinHash has half the variance of independent functions where sets are smaller than signatures.
    """
    limit = percent / 100
    linked = F.col("shared") * 100 >= F.col("total") * percent
    banded = classes.select("node", F.explode(F.slice("bands", 1, BANDS)).alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(banded.join(shared, "key"), "buckets")
    # The text that others were copied from shares more buckets with them than they do with each other.
    central = met.groupBy("node").agg(F.sum("n").alias("met"))
    hubs = (met.select("key", "node").join(central, "node").groupBy("key")
            .agg(F.max(F.struct("met", "node")).alias("hub")).select("key", F.col("hub.node").alias("hub")))
    buckets = stored(met.select("key", "node").join(hubs, "key"), "hubs")
    pairs = buckets.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    first = _compared(pairs, classes, docs)
    roots = components(first.where(linked))

    away = first.select(F.col("a").alias("node"), F.col("b").alias("hub"), (1 - F.col("shared") / F.col("total")).alias("away"))
    members = buckets.where("node <> hub").join(away, ["node", "hub"]).join(roots, "node", "left")
    hub_roots = roots.select(F.col("node").alias("hub"), F.col("root").alias("hub_root"))
    members = stored(members.join(hub_roots, "hub", "left").select(
        "key", "node", "away", F.coalesce("root", "node").alias("root"), F.coalesce("hub_root", "hub").alias("hub_root")),
        "members")
    apart = members.where("root <> hub_root")
    others = members.join(apart.select("key").distinct(), "key", "left_semi")
    fine = _fine_signatures(others.select("node").distinct(), classes, docs)
    facts = classes.select("node", "n_shingles", F.slice("bands", 1, BANDS).alias("bands")).join(fine, "node")
    x, y = apart.join(facts, "node").alias("x"), others.join(facts, "node").alias("y")
    sizes = F.least("x.n_shingles", "y.n_shingles") >= limit * F.greatest("x.n_shingles", "y.n_shingles")
    near = F.abs(F.col("x.away") - F.col("y.away")) <= 1 - limit + 1e-9
    largest = F.greatest("x.n_shingles", "y.n_shingles")
    variance = limit * (1 - limit) / FINE_REGISTERS * F.least(F.lit(1.0), 0.5 + largest / (8 * FINE_REGISTERS))
    agree = _agreement(F.col("x.fine"), F.col("y.fine")) >= limit - 4 * F.sqrt(variance)
    # Two texts may share many buckets, and each may be apart in them; once is enough.
    once = ((F.array_intersect("x.bands", "y.bands")[0] == F.col("x.key"))
            & ((F.col("y.root") == F.col("y.hub_root")) | (F.col("x.node") < F.col("y.node"))))
    rest = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.root") != F.col("y.root")) & sizes & near & once & agree)
            .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct())
    second = _compared(stored(rest, "rest"), classes, docs).where(linked)
    return components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(second.select("a", "b")))


def near_duplicates(docs: DataFrame, percent: int = 75,
                    signatures: Callable[[list[np.ndarray]], np.ndarray] = superminhash) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked where they share at least ``percent`` per cent of their distinct
    five-word shingles; ``component_id`` is the smallest ``doc_id`` that links reach, and only that
    document is ``kept``. Texts without words, null ones too, are linked with nothing. Rows that
    repeat a ``doc_id`` each get a row in the result. Equal shingle sets form one class, and only
    classes are compared, so exact copies cost nothing beyond their own signature.
    """
    rows = stored(sketches(docs, signatures), "sketches")
    classes = (rows.where("n_shingles > 0").groupBy("node")
               .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("source"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
               .select("node", "source.doc_id", "source.text_key", "n_shingles", "bands"))
    roots = group_classes(stored(classes, "classes"), docs, percent)
    grouped = (rows.select("doc_id", "n_shingles", "node").join(roots, "node", "left")
               .withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node"))))
    first = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first_id"))
    return (grouped.join(first, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
