"""Licence notices in documents, by paragraph.

A logistic regression over hashed one- and two-word n-grams names the licence family of windows of
each paragraph, short ones and long ones, so a notice is found in the midst of a long paragraph too.
It learns from the notices below with words left out or put around them, and from ordinary
paragraphs of the corpus. A window is a notice if the model is surer of that than of any
held-out ordinary text. Its family stands if it is confident enough, by a limit set on held-out
examples, and if the window holds enough word pairs of a notice of that family; otherwise it is ``unknown``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain, groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteworks.llm.texts import blocks, mix, sampled

NONE, UNKNOWN = "none", "unknown"
BUCKETS = 1 << 16
WINDOWS = (6, 12, 24, 48)  # words; each starts half its length after the one before
# Punctuation parts words, so "SPDX-License-Identifier" holds the word "license".
_SPACED = bytes(b if b > 127 or b == 10 or chr(b).isalnum() else 32 for b in range(256))
# Usual wordings of notices, by family.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "You may not use this file except in compliance with the Apache License",
                   "This project is released under the Apache 2.0 license"],
    "MIT": ["Released under the MIT License.", "This software is distributed under the terms of the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "Licensed under the GPL version 2 or later"],
    "BSD": ["Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the terms of the BSD license"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.",
                 "Text is available under the Creative Commons Attribution-ShareAlike License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public-domain": ["This work is dedicated to the public domain under CC0 1.0 Universal.", "This text is in the public domain."],
    "all-rights-reserved": ["All rights reserved.", "Copyright by the author. All rights reserved.",
                            "No part of this publication may be reproduced without permission"],
    # What notices of any licence say.
    UNKNOWN: ["SPDX-License-Identifier:", "See the LICENSE file for the license terms.", "Distributed under its own license",
              "Use of this source code is governed by a license", "Licensed under the following license"],
}


def lines_of_words(text: str) -> list[list[bytes]]:
    """The words of each line, A-Z lower-cased and without punctuation; a word right after itself counts once."""
    return [[w for w, _ in groupby(line.split())] for line in text.encode().lower().translate(_SPACED).split(b"\n")]


def hashed(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def grams(found: list[bytes]) -> np.ndarray:
    """The hashes of words and of their pairs of adjacent words."""
    h = hashed(found)
    return np.concatenate([h, pairs(h)])


def pairs(h: np.ndarray) -> np.ndarray:
    return mix(h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:])


@dataclass
class LicenceModel:
    families: list[str]
    weights: np.ndarray  # bucket x family, the last family is NONE
    bias: np.ndarray
    least: float = 0.5  # confidence in a family
    least_notice: float = 0.5  # confidence that there is a notice at all
    telling: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))  # words of notices that ordinary text lacks

    def probabilities(self, h: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Row by row for the windows from ``starts`` to ``ends`` of the words hashed in ``h``; none may be empty."""
        bucket = lambda x: (x & np.uint64(BUCKETS - 1)).astype(np.int64)
        paired = np.zeros((len(h), len(self.bias)), np.float32)
        paired[1:] = self.weights[bucket(pairs(h))]
        total = np.zeros((len(h) + 1, len(self.bias)))
        np.cumsum(self.weights[bucket(h)] + paired, axis=0, dtype=np.float64, out=total[1:])
        # The first word's pair begins before the window.
        z = (total[ends] - total[starts] - paired[starts]) / np.sqrt(2 * (ends - starts) - 1)[:, None] + self.bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the windows of lines of so many words that lie one after the other."""
    line_ends = np.cumsum(sizes)
    starts, ends = [], []
    for length in WINDOWS:
        step = length // 2
        n = np.where(sizes > 0, np.maximum(1, -(-sizes // step) - 1), 0)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        first = np.repeat(line_ends - sizes, n) + place * step
        starts.append(first)
        ends.append(np.minimum(first + length, np.repeat(line_ends, n)))
    return np.concatenate(starts), np.concatenate(ends)


def _examples(ordinary: list[list[bytes]], seed: int) -> tuple[list[list[bytes]], np.ndarray]:
    """Altered notices, 40 of each and half of them within ordinary text, and ordinary windows."""
    random = np.random.default_rng(seed)

    def plain(most: int) -> list[bytes]:
        line = ordinary[random.integers(len(ordinary))]
        start = random.integers(max(1, len(line) - most + 1))
        return line[start:start + most]

    found, labels = [], []
    for i, notices in enumerate(NOTICES.values()):
        for notice in notices:
            for k in range(40):
                w = lines_of_words(notice)[0]
                w = [x for x in w if random.random() > 0.1 * (k % 3)] or w
                if ordinary and k % 2:
                    around = random.integers(2 * len(w) + 1)
                    before = random.integers(around + 1)
                    w = plain(before) + w + plain(around - before)
                found.append(w)
                labels.append(i)
    some = [w for w in (plain(random.choice(WINDOWS)) for _ in ordinary) if w]
    return found + some, np.array(labels + [len(NOTICES)] * len(some))


def learn_licences(docs: DataFrame, most_documents: int = 400, most_paragraphs: int = 4000, steps: int = 150) -> LicenceModel:
    """Fit on altered notices and on at most ``most_paragraphs`` paragraphs of about ``most_documents`` documents.

    Paragraphs that hold most word pairs of a notice aren't taken for ordinary text, and every fifth
    ordinary one is held out. The limit of confidence in a family lets 99 of 100 held-out examples of
    notices through, that in a notice no held-out ordinary window. An unknown notice must also hold a
    word that notices have and ordinary text lacks.
    """
    n = docs.count()
    texts = docs.where(sampled(F.col("doc_id"), min(1.0, most_documents / max(1, n)), 9) & F.col("text").isNotNull())
    lines = [r[0] for r in texts.select(F.explode(F.split("text", "\n"))).limit(most_paragraphs).collect()]
    found = [w for line in lines for w in lines_of_words(line) if w]
    ordinary = [w for w in found if overlaps(pairs(hashed(w))).max() < 0.5]
    held_out, ordinary = ordinary[::5], [w for i, w in enumerate(ordinary) if i % 5]
    families = [*NOTICES, NONE]
    examples, labels = _examples(ordinary, 1)
    sparse = [grams(w) for w in examples]
    sizes = np.array([len(g) for g in sparse])
    starts, example = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sparse)), sizes)
    bucket = (np.concatenate(sparse) & np.uint64(BUCKETS - 1)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    example, scale = example[order], 1 / np.sqrt(sizes, dtype=np.float32)[:, None]
    w, bias = np.zeros((BUCKETS, len(families)), np.float32), np.zeros(len(families), np.float32)
    truth = np.eye(len(families), dtype=np.float32)[labels]
    for _ in range(steps):
        z = np.add.reduceat(w[bucket], starts) * scale + bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        error = truth - p / p.sum(axis=1, keepdims=True)
        w *= 1 - 8e-5
        w[used] += 8 / len(sparse) * np.add.reduceat((error * scale)[example], first)
        bias += error.mean(axis=0)
    model = LicenceModel(families, w, bias)
    known = hashed(list(chain.from_iterable(lines_of_words(n)[0] for n in chain.from_iterable(NOTICES.values()))))
    model.telling = np.setdiff1d(known, hashed(list(chain.from_iterable([*ordinary, *held_out]))))
    held, labels = _examples(held_out, 2)
    ends = np.cumsum([len(w) for w in held])
    p = model.probabilities(hashed(list(chain.from_iterable(held))), np.concatenate([[0], ends[:-1]]), ends)
    right = p[np.arange(len(p)), labels][labels < len(NOTICES)]
    model.least = float(np.quantile(right, 0.01))
    if held_out:
        p = model.probabilities(hashed(list(chain.from_iterable(held_out))), *windows(np.array([len(w) for w in held_out])))
        model.least_notice = max(0.5, float((1 - p[:, -1]).max()))
    return model


_NOTICE_PAIRS = [[np.unique(pairs(hashed(lines_of_words(n)[0]))) for n in notices] for notices in NOTICES.values()]
_PAIRS = np.unique(np.concatenate(list(chain.from_iterable(_NOTICE_PAIRS))))


def overlaps(h: np.ndarray) -> np.ndarray:
    """For each family the largest share of a notice's word pairs that are among ``h``."""
    h = h[_PAIRS[np.searchsorted(_PAIRS[:-1], h)] == h]
    return np.array([max(np.isin(p, h).mean() for p in notices) for notices in _NOTICE_PAIRS]) if len(h) else np.zeros(len(NOTICES))


def _matched(h: np.ndarray, family: int) -> tuple[float, int, int]:
    """The share of word pairs of the family's closest notice that are among ``h``, and the words from the first to the last."""
    share, notice = max(((np.isin(p, h).mean(), i) for i, p in enumerate(_NOTICE_PAIRS[family])))
    at = np.flatnonzero(np.isin(h, _NOTICE_PAIRS[family][notice]))
    return (float(share), int(at[0]), int(at[-1]) + 2) if len(at) else (0.0, 0, len(h) + 1)


def _joined(found: list[tuple[int, int, float, float]]) -> list[tuple[int, int, float, float]]:
    """Windows that touch or overlap, as one each with the highest confidence and overlap."""
    joined: list[tuple[int, int, float, float]] = []
    for start, end, *marks in sorted(found):
        if joined and start <= joined[-1][1]:
            a, b, *before = joined.pop()
            start, end, marks = a, max(b, end), map(max, marks, before)
        joined.append((start, end, *marks))
    return joined


def notices(texts: list[str], model: LicenceModel) -> list[tuple[int, int, int, str, float, float, str]]:
    """The notices in texts: text, line, first word, family, confidence, overlap and the notice's words.

    Of notices that lie over each other the one stands that is closest to a known wording, and of those
    equally close the shortest. Neighbouring windows of an unknown wording are one notice.
    """
    lines = [(i, k, w) for i, text in enumerate(texts) for k, w in enumerate(lines_of_words(text)) if w]
    if not lines:
        return []
    sizes = np.array([len(w) for *_, w in lines])
    line_starts = (np.cumsum(sizes) - sizes).tolist()
    h = hashed(list(chain.from_iterable(w for *_, w in lines)))
    starts, ends = windows(sizes)
    p = model.probabilities(h, starts, ends)
    hits = np.flatnonzero(1 - p[:, -1] >= model.least_notice)
    by_line: dict[int, list[tuple]] = {}
    for i, line in zip(hits, np.searchsorted(np.cumsum(sizes), starts[hits], "right").tolist()):
        family, start, end = int(p[i, :-1].argmax()), int(starts[i]), int(ends[i])
        overlap, first, last = _matched(pairs(h[start:end]), family)
        sure = model.families[family] != UNKNOWN and p[i, family] >= model.least and overlap >= 0.5
        if sure:
            start, end = start + first, start + last
        if not sure and not np.isin(h[start:end], model.telling).any():
            continue
        by_line.setdefault(line, []).append((sure, overlap, float(p[i, family]), model.families[family] if sure else UNKNOWN, start, end))
    found = []
    for line, candidates in sorted(by_line.items()):
        i, k, words = lines[line]
        before = line_starts[line]
        taken = np.zeros(len(words) + 1, bool)
        unknown = []
        for sure, overlap, confidence, family, start, end in sorted(candidates, key=lambda c: (not c[0], -c[1], c[5] - c[4], -c[2], c[4])):
            start, end = start - before, end - before
            if taken[start:end].any():
                continue
            if sure:
                taken[start:end] = True
                found.append((i, k, start, family, confidence, overlap, b" ".join(words[start:end]).decode()))
            else:
                unknown.append((start, end, confidence, overlap))
        for start, end, confidence, overlap in _joined(unknown):
            found.append((i, k, start, UNKNOWN, confidence, overlap, b" ".join(words[start:end]).decode()))
    return found


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """The licence notices of every document: ``doc_id``, ``paragraph``, ``word``, ``family``, ``confidence``, ``overlap``, ``text``.

    Paragraphs are lines, counted from 0 like the words in them; one with several notices gives a row for
    each. Those without a notice, and documents without text, give no row. ``text`` has the notice's words in
    lower case, not the whole paragraph.
    """
    def scan(frames):
        for frame in frames:
            frame = frame[frame["text"].notna()]
            for start, end in blocks(map(len, frame["text"]), 1 << 20):
                part = frame.iloc[start:end]
                found = [(part["doc_id"].iat[i], *notice) for i, *notice in notices(part["text"].to_list(), model)]
                yield pd.DataFrame(found, columns=["doc_id", "paragraph", "word", "family", "confidence", "overlap", "text"])

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, paragraph int, word int, family string, confidence double, overlap double, text string")
