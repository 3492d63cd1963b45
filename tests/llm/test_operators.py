"""Training-data operators against brute force, round trips and held-out rows. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siteworks.llm import fingerprints, languages, licences, mixing, near_duplicates, neighbours, packing, quality, texts, toxicity, url_rules

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (4, "one two"), (None, "one two three four five six"), (6, "a  b \n c")]


def shingle_set(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def near_copies(seed=1):
    """Sixty unrelated texts, chains of edited copies and exact copies."""
    r = random.Random(seed)
    rows = [" ".join(f"w{r.randrange(5000)}" for _ in range(r.randrange(3, 300))) for _ in range(60)]
    for i in range(150):
        words = rows[r.randrange(len(rows))].split()
        for _ in range(r.randrange(0, 4)):
            words[r.randrange(len(words))] = f"new{i}"
        rows.append(" ".join(words))
    return [(i, t) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xy"[i % 3 == 0]) for i, t in near_copies()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.parametrize("group", [near_duplicates.near_duplicates, fingerprints.matching_documents])
def test_near_duplicates_match_brute_force(docs, group):
    rows = {r.doc_id: shingle_set(r.text) for r in docs.collect()}
    smallest = {i: i for i in rows}
    changed = True
    while changed:
        changed = False
        for i, a in rows.items():
            for j, b in rows.items():
                if a and 100 * len(a & b) >= 75 * len(a | b) and smallest[i] > smallest[j]:
                    smallest[i], changed = smallest[j], True
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group(docs).collect()}
    assert got == {i: (len(s), smallest[i], smallest[i] == i) for i, s in rows.items()}


def test_near_duplicates_of_odd_rows(spark):
    odd = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("node", F.lit(1))
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(odd).collect()))
    assert got == [(0, 2, None), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4), (6, 1, 6)]
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0


def test_near_copies_of_a_text_without_id_are_linked(spark):
    """Each copy differs from the original in one place, and from other copies in two, which is too much for a link."""
    words = [f"w{i}" for i in range(64)]
    copies = [(i, " ".join(words[:8 * i] + [f"new{i}"] + words[8 * i + 1:])) for i in range(1, 8)]
    rows = spark.createDataFrame([(None, " ".join(words))] * 2 + copies, "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(rows).collect()} == {(i, 1) for i in (None, *range(1, 8))}


def test_superminhash_estimates_similarity():
    r = np.random.default_rng(0)
    x = r.integers(0, 1 << 62, 1000).astype(np.uint64)
    a, b = near_duplicates.superminhash([x[:800], x[200:]])
    assert abs((a == b).mean() - 0.6) < 0.12


def test_packing_is_an_exact_round_trip(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    marked = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>\n", "one two<|endoftext|>three <|endoftext| four"]
    odd = spark.createDataFrame([(1000 + i, t, None) for i, t in enumerate([t for _, t in ODD] + marked)], docs.schema)
    rows = docs.union(odd)
    pieces = packing.pack(rows, window=256).toPandas()
    for doc_id, text in rows.select("doc_id", "text").collect():
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.tokens), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    pieces = pieces.sort_values(["sequence_id", "offset"])
    place = pieces.sequence_id * 256 + pieces.offset
    assert place.tolist() == [0, *pieces.length.cumsum().tolist()[:-1]]
    assert packing.pack(rows.limit(0)).count() == 0


def test_tokenizer_encodes_a_word_once_wherever_lines_break():
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ours = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    marks = ["word", "Zü", "'s", "12.", " ", " ", "\n", "\n\n", "\t", "\u3000", "\x1c", "<|endoftext|>"]
    rng = np.random.default_rng(1)
    odd = [None, "", " ", "\n", "\n\n", "a\n", "\na"] + ["".join(rng.choice(marks, rng.integers(1, 9))) for _ in range(5000)]
    expected = [x.ids for x in plain.encode_batch([t or "" for t in odd], add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in ours.encode_all(pa.array(odd, pa.string()))] == expected

    class Counting:
        read, encoding = 0, ours.encoding

        def encode_ordinary(self, text):
            self.read += len(text)
            return self.encoding.encode_ordinary(text)

    names = [f"name{i}" for i in range(40)]
    ours.encoding = Counting()
    ours.encode_all(pa.array([f"{a}\n{b} {a}" for a in names for b in names]))
    assert ours.encoding.read <= 2 * sum(len(n) + 1 for n in names)


@pytest.mark.parametrize("blank", [" ", "\n", "\t", " \n\u3000", "\x1c"])
def test_texts_with_a_million_blanks_have_the_same_ids(blank):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ours = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    run = blank * 3000
    for text in (f"a b{blank * 1_000_000}c", run, f"a{run}b c", f"a b{run}", f"one two {run}three{run[:2500]}4 <|endoftext|>{run[:1000]}<|endoftext|> end"):
        assert ours.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_windows_follow_the_shares():
    lengths = [np.full(30, 700), np.full(23, 300), np.full(138, 50)]
    totals = np.array([n.sum() for n in lengths])
    pieces = packing.fill_windows(lengths, np.zeros(3, np.int64), totals, totals / totals.sum(), 1000)
    for upto in range(1000, totals.sum(), 1000):
        for total, (_, _, length, position) in zip(totals, pieces):
            assert abs(length[position < upto].sum() - total / totals.sum() * upto) <= 2


def test_each_window_holds_every_source_by_its_share(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 20).alias("source"),
                                    F.repeat(F.lit("one two "), (20 + F.col("id") % 170).cast("int")).alias("text"))
    pieces = packing.pack(rows).toPandas()
    tokens = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    share = tokens.sum() / tokens.sum().sum()
    assert tokens.shape[1] == 20 and len(tokens) > 100 and (tokens.iloc[:-1].sum(axis=1) == 2048).all()
    assert (tokens.iloc[:-1] - 2048 * share).abs().max().max() <= 2


def test_weighted_sources_keep_their_shares_until_they_run_out():
    totals, weights = np.array([5000, 5000, 10]), np.array([0.75, 0.25, 0.001])
    had = packing.apportion(np.arange(10011), totals, weights)
    assert (had.sum(axis=1) == np.arange(10011)).all() and (np.diff(had, axis=0) >= 0).all()
    assert abs(had[6000, 0] - 4500) < 10 and had[8000, 0] == 5000 and (had[-1] == totals).all()


def test_mixing_reaches_the_weights(spark):
    rows = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"),
                                     F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    got = {r.source: r.n for r in mixing.mix_sources(rows, {"small": 1, "large": 1}, copy="copy").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert abs(got["small"] - 10000) < 600 and abs(got["large"] - 10000) < 600
    assert mixing.mix_sources(rows).columns == rows.columns and mixing.mix_sources(rows.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, None, None), (1, "x", None), (1, "x", None)], "doc_id long, text string, source string")
    assert mixing.mix_sources(odd, {None: 1}, epochs=50.0).count() > 20


def test_nearest_vectors_match_brute_force(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(3000, 16)) * r.uniform(0.5, 2, size=(3000, 1))
    x[100:200] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10, block_rows=1000, least=300).toPandas()
    hits = 0
    for q, own in got.groupby("query_id"):
        if q == 5080:
            continue
        score = x @ x[q]
        score[q] = -np.inf
        want = np.lexsort((np.arange(len(x)), -score.round(9)))[:10]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and own.score.is_monotonic_decreasing
        hits += len(set(want) & set(own.vec_id))
    assert got.query_id.nunique() == 150 and hits >= 0.9 * 1500
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_tied_vectors_come_in_order_of_their_ids(spark):
    rows = [(0, [1.0, 0.0, 0.0])] + [(i, [0.5, i / 1000, -i / 500]) for i in range(1, 501)]
    table = spark.createDataFrame(rows[::-1], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 0.5) for i in range(1, 21)]


def test_url_rules(spark):
    rules = spark.sql("select * from values ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('a.org', '/x', 'block') as r(host, path, verdict)")
    urls = ["http://EXAMPLE.net/en/1?q", "http://sub.example.net/de/", "https://a.org/xy#z", "http://b.org/x", "http://x.net", None, "no url", "http://badexample.net/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules, ["page_id"]).collect()}
    assert got == {0: ("example.net", "/en/1", "example.net/en/", "allow"), 1: ("sub.example.net", "/de/", "net/", "block"),
                   2: ("a.org", "/xy", "a.org/x", "block"), 3: ("b.org", "/x", None, "allow"), 4: ("x.net", "", None, "allow"),
                   5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("badexample.net", "/en/", "net/", "block")}


def test_languages_on_held_out_documents(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    held = texts.fold(F.col("doc_id"), 5) == 0
    profiles = languages.learn_profiles(table.where(~held))
    right = table.where(held).select((profiles.predict(F.col("text"))["lang_pred"] == F.col("lang")).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.97
    assert [profiles.predict_text(t) for t in (None, "", "12 !?")] == [("und", 0.0)] * 3
    assert languages.learn_profiles(table.limit(0)).predict_text("abc") == ("und", 0.0)


def test_ngrams_of_long_texts_don_t_depend_on_blocks(monkeypatch):
    text = "Some words, é and 12 others. " * 30
    whole = languages.ngrams(text)
    monkeypatch.setattr(languages, "_BLOCK", 64)
    assert all((a == b).all() for a, b in zip(whole, languages.ngrams(text)))


def test_toxicity_finds_inflected_forms(spark):
    r = random.Random(4)
    plain = lambda: " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(40))
    rows = [(i, plain() + (f" nastyx{r.choice('abcdef')}" if i % 5 == 0 else "")) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 600, 2)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(table, labels)
    new = spark.createDataFrame([(1, plain() + " nastyxzz"), (2, plain()), (3, None)], "doc_id long, text string")
    scores = {x.doc_id: x.s for x in new.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    assert scores[1] >= 0.7 > max(scores[2], scores[3])
    assert toxicity.learn_toxicity(table, labels.limit(0)).bias < -20


def test_licences(spark, sf001):
    model = licences.learn_licences(spark.read.parquet(f"{sf001}/documents.parquet"))
    rows = [(1, "Some story.\nReleased under the MIT License."), (2, None), (3, "A plain line about a walk."), (4, "All rights reserved.")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), model)
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found.collect()) == [(1, 1, "MIT"), (4, 0, "all-rights-reserved")]
    story = " ".join(r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id in (3, 5)").collect()).replace("\n", " ")
    story = " ".join(story.split()[:300])
    long = [f"{story} Released under the MIT License. All rights reserved. {story}", f"SPDX-License-Identifier: MIT\n{story}"]
    assert [(i, family) for i, _, _, family, *_ in sorted(licences.notices(long, model))] == [(0, "MIT"), (0, "all-rights-reserved"), (1, "unknown")]
    notice = "Released under the MIT License."
    repeated = f"{notice} {notice} {story} {notice}"
    found = sorted(licences.notices([repeated], model))
    places = (0, 5, 10 + len(licences.lines_of_words(story)[0]))
    assert [x[3] for x in found] == ["MIT"] * 3 and all(abs(x[2] - place) <= 1 and x[6].endswith("under the mit license") for x, place in zip(found, places))


def test_weak_labels_recover_accuracies():
    """Three ways of being bad; the heuristic for each sees nothing wrong with the other two."""
    r = np.random.default_rng(5)
    kind = r.choice(4, 20000, p=[0.7, 0.1, 0.1, 0.1])
    says_good = np.stack([r.random(20000) < np.where(kind == j + 1, 0.1, 0.98) for j in range(3)], axis=1)
    patterns, place, counts = np.unique(says_good * 2 - 1, axis=0, return_inverse=True, return_counts=True)
    rates, good = quality.estimate_accuracies(patterns, counts.astype(float))
    assert np.allclose(rates[0], 0.98, atol=0.05) and np.allclose(np.diag(rates[1:]), 0.1, atol=0.1)
    assert ((good[place.ravel()] > 0.5) == (kind == 0)).mean() > 0.9


def test_weak_labels_of_one_kind_beat_the_heuristics():
    r = np.random.default_rng(5)
    good = r.random(20000) < 0.6
    votes = np.stack([np.where(r.random(20000) < a, good, ~good) * 2 - 1 for a in (0.8, 0.8, 0.8)], axis=1)
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    _, label = quality.estimate_accuracies(patterns, counts.astype(float))
    assert ((label[place.ravel()] > 0.5) == good).mean() > 0.85


def test_quality_agrees_with_held_back_marks(spark, sf001):
    """The marks only measure; learning sees texts alone."""
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    marks = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    scored = table.select("doc_id", quality.learn_quality(table).score(F.col("text")).alias("q")).join(marks, "doc_id").toPandas()
    is_good = scored["quality"] == 1
    for name in ("score", "weak_label"):
        value = scored["q"].map(lambda q: q[name])
        ranks = value.rank()
        auc = (ranks[is_good].sum() - is_good.sum() * (is_good.sum() + 1) / 2) / (is_good.sum() * (~is_good).sum())
        assert auc > 0.95, name
    assert quality.votes(None) == quality.votes("") == [-1] * 8


def test_fingerprints(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(1, text, text), (2, text, text[:len(text) // 2]), (3, None, ""), (4, text, "other words only here today")]
    pair = spark.createDataFrame(rows, "i int, a string, b string").select("i", fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    near = {r.i: r.n for r in pair.select("i", fingerprints.likeness(F.col("a"), F.col("b")).alias("n")).collect()}
    assert near[1] == near[3] == 1 and abs(near[2] - 0.5) < 0.2 and near[4] < 0.1


def test_fold_is_the_checksum_of_the_id(spark):
    rows = spark.createDataFrame([(17,), (None,)], "i long").select(texts.fold(F.col("i"), 5)).collect()
    assert [r[0] for r in rows] == [zlib.crc32(b"17") % 5, 0]
