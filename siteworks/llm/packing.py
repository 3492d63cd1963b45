"""Packing documents into sequences with a controlled mixture of sources.

Sources wait in queues. In every window of one sequence's length each source has a turn as long
as its target share of the window, and only what rounding leaves carries over to later windows.
Documents are dealt to shards by a hash. How far each queue has come at the start of a window
follows from the sources' sizes and shares alone, so a shard places its documents knowing only
how many tokens of each source the shards before it hold.
"""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteworks.llm.texts import blocks, stored

# The split pattern that belongs to the rank files of the public byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space in the sense of that pattern. Its search has to remember every place in a run of blanks, so long runs are cut out first.
_BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_BLANK = re.compile("[%s]{1000,}" % _BLANKS)
_MOST_TEXT = 32 << 20
_LEAST_SHARD = 1 << 18
_STEPS = 1 << 50


def added_tokens(ranks_path: str) -> dict[str, int]:
    """The tokens that a vocabulary has besides its ranks, from the .json file beside the rank file, if there is one."""
    path = os.path.splitext(ranks_path)[0] + ".json"
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file)["added_tokens"]
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in tokens):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    return {t["content"]: t["id"] for t in tokens}


class WordTokenizer:
    """Byte-level BPE that encodes each distinct word of many texts once.

    White space behind another character always starts a new piece of the split pattern, so a text
    can be cut there and its words looked up. That holds for single blanks and for one empty line;
    texts with longer runs of blanks or with added tokens such as ``<|endoftext|>`` are encoded whole.
    """

    def __init__(self, ranks_path: str, dtype: str = "<u4"):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = lambda pattern: tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.encoding, self.one_piece = encoding(SPLIT_PATTERN), encoding("(?s:.+)")
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.dtype = np.dtype(dtype)
        self.added = added_tokens(ranks_path)
        added = list(map(re.escape, sorted(self.added, key=len, reverse=True)))
        self.cut = re.compile("|".join(added) or r"(?!)")
        other = f"[{_BLANKS}]".replace("\t-\r", "\t\v-\r")  # all blanks but the line feed
        self.whole = "|".join([f"{other}[{_BLANKS}]", f"(?:\n|^){other}", f"{other}$", "\n\n\n", "^\n\n", "\n\n$", "^\n$", *added])

    def encode(self, text: str) -> np.ndarray:
        parts, start = [], 0
        for found in self.cut.finditer(text):
            parts += [self._encode_whole(text[start:found.start()]), np.array([self.added[found[0]]], self.dtype)]
            start = found.end()
        rest = self._encode_whole(text[start:])
        return np.concatenate([*parts, rest]) if parts else rest

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as bytes; null counts as empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self.whole)
        # A line feed stays with the word behind it. One in front of the text keeps its first word apart from those behind a space.
        lines = pc.binary_join_element_wise("\n", pc.replace_substring(texts.filter(pc.invert(whole)), "\n", " \n"), "")
        words = pc.split_pattern(lines, " ")
        found = words.flatten().dictionary_encode()
        ids = self._encode_words(found.dictionary).take(found.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1) if len(ids) else np.zeros(1, np.int64)
        data, ends = memoryview(ids.buffers()[2] or b""), ends[words.offsets.to_numpy()].tolist()
        # Without the line feed in front, which is one token.
        cut = (data[start + self.dtype.itemsize:end].tobytes() for start, end in zip(ends, ends[1:]))
        return [self.encode(text.as_py()).tobytes() if odd else next(cut) for text, odd in zip(texts, whole.to_pylist())]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in one go and cut the ids where the words end. A space belongs in front of those without a line feed."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py()
        joined = f" {joined}".replace(" \n", "\n")
        ids = np.array(self.encoding.encode_ordinary(joined), self.dtype)
        spaces = pc.invert(pc.starts_with(words, "\n")).to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.binary_length(words).to_numpy() + spaces)
        cuts = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1
        offsets = np.concatenate([[0], cuts]).astype(np.int64) * self.dtype.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])

    def _encode_whole(self, text: str) -> np.ndarray:
        """Encode a text with any spaces. A run of blanks is one piece, but for its last one if a word follows."""
        ids, start = [], 0
        for run in _LONG_BLANK.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += [self.encoding.encode_ordinary(text[start:run.start()]), self.one_piece.encode_ordinary(text[run.start():end])]
            start = end
        return np.array([i for part in [*ids, self.encoding.encode_ordinary(text[start:])] for i in part], self.dtype)


@lru_cache(maxsize=1)
def _tokenizer(ranks_path: str, dtype: str) -> WordTokenizer:
    return WordTokenizer(ranks_path, dtype)


def tokenized(docs: DataFrame, ranks_path: str, end_id: int, width: int) -> DataFrame:
    """The place of each ``row``, ``doc_id``, ``source``, the token ids (``width`` bytes each, closed by ``end_id``) and their number."""
    def encode(batches):
        tokenizer = _tokenizer(ranks_path, f"<u{width}")
        end = np.array([end_id], tokenizer.dtype).tobytes()
        for batch in batches:
            for start, stop in blocks(pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist(), _MOST_TEXT):
                part = batch.slice(start, stop - start)
                ids = [x + end for x in tokenizer.encode_all(part["text"])]
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["doc_id"], part["source"], pa.array(ids, pa.binary()), pa.array([len(x) // width for x in ids], pa.int64())],
                    ["row", "doc_id", "source", "ids", "doc_tokens"])

    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.col("text").cast("string").alias("text"))
            .mapInArrow(encode, "row long, doc_id long, source string, ids binary, doc_tokens long"))


def _had(steps: np.ndarray, longest: float, totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The tokens that each source has had after so many of ``_STEPS`` equal steps, a row for each number of steps."""
    return np.minimum(np.floor(steps[:, None] * (longest / _STEPS) * weights + 0.5).astype(np.int64), totals)


def apportion(places: np.ndarray, totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How many of the first tokens of the result each source has, a row for each number of tokens in ``places``.

    Webster's method: token q of a source is due at (q + 1/2) / weight. Each source has its share but for
    rounding until it runs out, and never has less of a longer result.
    """
    longest = float((totals / weights).max()) * (1 + 1e-9)
    low, high = np.zeros(len(places), np.int64), np.full(len(places), _STEPS)
    while (high - low > 1).any():
        middle = (low + high) // 2
        fits = _had(middle, longest, totals, weights).sum(axis=1) <= places
        low, high = np.where(fits, middle, low), np.where(fits, high, middle)
    had = _had(low, longest, totals, weights)
    due = _had(high, longest, totals, weights) - had  # at the same time, so the first sources go first
    left = (places - had.sum(axis=1))[:, None]
    return had + np.clip(left - (due.cumsum(axis=1) - due), 0, due)


def fill_windows(lengths: list[np.ndarray], served: np.ndarray, totals: np.ndarray, weights: np.ndarray,
                 window: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Deal documents to windows; for each source the arrays: document's index, first token, tokens, position.

    ``lengths`` are those of some documents of each source, one after the other in its queue, and ``served``
    the tokens before them. ``totals`` and ``weights`` are those of whole sources. In each window every
    source has one turn, as long as its share of the window.
    """
    size = np.array([n.sum() for n in lengths], np.int64)
    here = size > 0
    # The steps at which the first and last of these tokens are due, two more for rounding.
    longest = float((totals / weights).max()) * (1 + 1e-9)
    due = lambda token: (token[here] + 0.5) / weights[here] / longest * _STEPS
    ends = np.array([due(served).min() - 2, due(served + size - 1).max() + 2]).clip(0, _STEPS).astype(np.int64)
    first, last = _had(ends, longest, totals, weights).sum(axis=1) // window
    windows = np.arange(first, last + 2)
    had = apportion(np.minimum(windows * window, totals.sum()), totals, weights)
    turns = np.diff(had, axis=0)
    offsets = turns.cumsum(axis=1) - turns
    pieces = []
    for s, n in enumerate(lengths):
        starts = served[s] + np.cumsum(n) - n
        inside = had[(had[:, s] > served[s]) & (had[:, s] < served[s] + size[s]), s]
        cuts = np.unique(np.concatenate([starts, inside]))
        doc = np.searchsorted(starts, cuts, "right") - 1
        w = np.searchsorted(had[:, s], cuts, "right") - 1
        pieces.append((doc, cuts - starts[doc], np.diff(cuts, append=served[s] + size[s]),
                       windows[w] * window + offsets[w, s] + cuts - had[w, s]))
    return pieces


def pack(docs: DataFrame, ranks_path: str | None = None, window: int = 2048, end_id: int = 1,
         weights: dict[str, float] | None = None, shard_tokens: int = 1 << 22, id_bytes: int = 2) -> DataFrame:
    """Pack every document into sequences of ``window`` tokens; only the very last one may be shorter.

    Returns one row for each piece of a document: ``doc_id``, ``source``, ``start`` (its tokens before
    the piece), ``length``, ``tokens`` (binary, little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset``. Each document is closed by ``end_id``; null text counts as empty
    and rows that repeat a ``doc_id`` are packed one by one.

    ``weights`` are the sources' target shares, by default their shares of all tokens. As every
    token is packed once, a source that gets more than it holds runs out early; sources without
    a weight count as one thousandth. By default, sources with less than a token a window wait in
    one common queue. ``ranks_path`` is a vocabulary's rank file, by default
    ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR. A shard holds ``shard_tokens`` tokens at most,
    on average, and fewer where that spreads the work; ids take ``id_bytes`` on the way, 4 for
    vocabularies of more than 65,536.
    """
    spark = docs.sparkSession
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = stored(tokenized(docs, ranks_path, end_id, id_bytes), "tokens")
    total = rows.agg(F.sum("doc_tokens")).first()[0] or 0
    spread = min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // _LEAST_SHARD)
    shards = max(1, spread, -(-total // shard_tokens))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))

    # One row for each source; by default at most one for each token of a window, and the common queue.
    sizes = rows.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    if weights is None:
        queue = F.when(F.col("tokens") * window >= total, F.col("source"))
        sources = sizes.groupBy(queue.alias("queue")).agg(F.sum("tokens").alias("tokens")).toPandas()
        share = sources["tokens"]
    else:
        sources = sizes.withColumnRenamed("source", "queue").toPandas()
        given = {k or "": float(v) for k, v in weights.items() if v > 0}
        share = sources["queue"].map(lambda s: given.get(s, 0.001))
    order = {s: i for i, s in enumerate(sources["queue"]) if isinstance(s, str)}
    common = next((i for i, s in enumerate(sources["queue"]) if not isinstance(s, str)), None)
    totals, shares = sources["tokens"].to_numpy(np.int64), share.to_numpy(np.float64)

    # One row for each shard and source: small beside the documents.
    rows = rows.withColumn("queue", F.col("source") if common is None else F.when(F.col("source").isin(list(order)), F.col("source")))
    parts = stored(rows.groupBy("shard", "queue").agg(F.sum("doc_tokens").alias("tokens")), "shard_sources")
    earlier = Window.partitionBy("queue").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    credits = parts.select("shard", "queue", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("served"))

    def deal(key, docs: pd.DataFrame, credit: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values("row").reset_index(drop=True)
        queue = np.array([order.get(s, common) for s in docs["queue"]])
        places = [np.flatnonzero(queue == i) for i in range(len(totals))]
        served = np.zeros(len(totals), np.int64)
        served[[order.get(s, common) for s in credit["queue"]]] = credit["served"]
        size = docs["doc_tokens"].to_numpy()
        pieces = fill_windows([size[p] for p in places], served, totals, shares, window)
        row = np.concatenate([p[doc] for p, (doc, *_) in zip(places, pieces)])
        start, length, position = (np.concatenate([p[k] for p in pieces]) for k in (1, 2, 3))
        by_place = np.argsort(position)
        row, start, length, position = row[by_place], start[by_place], length[by_place], position[by_place]
        ids = docs["ids"].to_list()
        tokens = [np.frombuffer(ids[r], f"<u{id_bytes}", n, a * id_bytes).astype("<u4").tobytes()
                  for r, a, n in zip(row.tolist(), start.tolist(), length.tolist())]
        return pd.DataFrame({
            "doc_id": docs["doc_id"].iloc[row].to_numpy(), "source": docs["source"].iloc[row].to_numpy(), "start": start,
            "length": length, "tokens": tokens, "doc_tokens": size[row],
            "sequence_id": position // window, "offset": position % window})

    return rows.groupBy("shard").cogroup(credits.groupBy("shard")).applyInPandas(
        deal, "doc_id long, source string, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")
