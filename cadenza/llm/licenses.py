"""Licence notices in texts, found by MinHash bands over windows.

Texts and known notices are compared by shingles of five words.  Each text is
cut into overlapping windows at several scales, so that a notice lies whole in
some window of about its own length.  A window and a notice become a candidate
when they agree in a band of their MinHash signatures; with so many bands of
one value each, a notice that is there is missed about once in a thousand
cases.  A candidate counts if the text around the window holds enough of the
notice's shingles, word for word.  Licences borrow each other's wording, so
where notices of several match at one place, the one with most of its words
there counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from cadenza.llm.tables import read

SHINGLE_WORDS = 5
CONTAINED = 0.8
BANDS = 32
#: Shingles in a block; a window is two blocks.
SCALES = (4, 16, 64)
#: Words looked at in one go, to bound the memory for a very long text.
SLICE = 1 << 14
WORD = re.compile(r"[^\W_]+")

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the "
    "Free Software Foundation, either version {1} of the License, or (at your option) any later version"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met"
)
_BSD_CLAUSES = (
    _BSD + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution. "
)


def _gnu(name: str, version: str) -> tuple[str, ...]:
    """The usual notice of a GNU licence, and short lines that name it."""
    return (_GNU.format(name, version), f"This work is licensed under the GNU {name}, version {version}",
            f"GNU {name}, version {version}", f"GNU {name} v{version}")


def _bsd(behind: str) -> tuple[str, ...]:
    """The clauses with what follows the second, numbered and not."""
    text = _BSD_CLAUSES + behind
    return text, re.sub(r"\b[123]\. ", "", text)


def _creative_commons(kind: str, short: str) -> tuple[str, ...]:
    return (f"This work is licensed under a Creative Commons {kind} 4.0 International License", f"Licensed under CC {short} 4.0")


#: Wording of common licence notices.  "BSD" is the wording that the BSD licences share, where nothing tells which it is.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at",
    ),
    "MIT": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, '
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "Licensed under the MIT License",
        "Distributed under the MIT License",
        "Available under the MIT License",
        "Under the terms of the MIT License",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies",
        "Licensed under the ISC License",
    ),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "BSD": (_BSD,),
    "BSD-2-Clause": _bsd("THIS SOFTWARE IS PROVIDED BY"),
    "BSD-3-Clause": _bsd(
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission"
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "CC-BY-4.0": _creative_commons("Attribution", "BY"),
    "CC-BY-NC-4.0": _creative_commons("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-SA-4.0": _creative_commons("Attribution-ShareAlike", "BY-SA"),
}


def words_of(text: str) -> list[str]:
    return WORD.findall(text)


def shingles_of(words: list[str], size: int) -> set[tuple[str, ...]]:
    words = [w.lower() for w in words]
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


class NoticeFinder:
    """The known notices' signatures, and the search for them in a text."""

    def __init__(self, notices: dict[str, tuple[str, ...]], shingle_words: int = SHINGLE_WORDS, contained: float = CONTAINED) -> None:
        self.size, self.contained = shingle_words, contained
        rng = np.random.default_rng(3)
        self.steps = rng.integers(1 << 62, size=shingle_words, dtype=np.uint64) | np.uint64(1)
        self.factors = rng.integers(1 << 62, size=BANDS, dtype=np.uint64) | np.uint64(1)
        self.added = rng.integers(1 << 62, size=BANDS, dtype=np.uint64)
        self.known: dict[str, int] = {}
        self.notices = [(name, shingles_of(words, shingle_words), len(words))
                        for name, texts in notices.items() for text in texts if len(words := words_of(text)) >= shingle_words]
        self.bands: dict[tuple[int, int], list[int]] = {}
        self.scale_of = []
        self.whole: dict[int, list[int]] = {}  # first shingle of notices so short that none of their shingles may be missing
        for n, text in enumerate(t for texts in notices.values() for t in texts if len(words_of(t)) >= shingle_words):
            hashed = self.shingle_hashes(words_of(text))
            if (len(hashed) - 1) / len(hashed) < contained:
                self.whole.setdefault(int(hashed[0]), []).append(n)
                self.scale_of.append(0)
                continue
            for band in range(BANDS):
                self.bands.setdefault((band, int((hashed * self.factors[band] + self.added[band]).min())), []).append(n)
            self.scale_of.append(next((s for s in SCALES if len(hashed) <= s + 1), SCALES[-1]))
        self.maybe = np.zeros((BANDS, 1 << 16), dtype=bool)
        for band, value in self.bands:
            self.maybe[band, value & 0xFFFF] = True
        self.maybe_whole = np.zeros(1 << 16, dtype=bool)
        self.maybe_whole[[value & 0xFFFF for value in self.whole]] = True

    def shingle_hashes(self, words: list[str]) -> np.ndarray:
        """One 64-bit value per shingle, from one per word."""
        known, digest = self.known, xxhash.xxh64_intdigest
        if len(known) > 300_000:
            known.clear()
        for w in words:
            if w not in known:
                known[w] = digest(w.lower().encode("utf-8", "surrogatepass"))
        values = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
        n = len(words) - self.size + 1
        hashed = np.zeros(n, dtype=np.uint64)
        for i, step in enumerate(self.steps):
            hashed += (values[i:i + n] ^ (values[i:i + n] >> np.uint64(29))) * step
        return hashed ^ (hashed >> np.uint64(32))

    def candidates(self, words: list[str]) -> set[tuple[int, int, int]]:
        """(notice, first and last word to look at) wherever a window and a notice share a band, or a short notice begins."""
        found, hashed = set(), self.shingle_hashes(words)
        for at in np.flatnonzero(self.maybe_whole[(hashed & np.uint64(0xFFFF)).astype(np.int64)]).tolist():
            found.update((notice, at, at + self.notices[notice][2]) for notice in self.whole.get(int(hashed[at]), ()))
        lowest = hashed * self.factors[:, None] + self.added[:, None]
        width = 1
        for scale in SCALES:
            lowest, width = np.minimum.reduceat(lowest, np.arange(0, lowest.shape[1], scale // width), axis=1), scale
            window = np.minimum(lowest, np.concatenate([lowest[:, 1:], lowest[:, -1:]], axis=1))
            low = (window & np.uint64(0xFFFF)).astype(np.int64)
            for band, at in zip(*np.nonzero(self.maybe[np.arange(BANDS)[:, None], low])):
                for notice in self.bands.get((int(band), int(window[band, at])), ()):
                    if self.scale_of[notice] == scale:
                        spare = self.notices[notice][2]
                        found.add((notice, max(0, int(at) * scale - spare), (int(at) + 2) * scale + spare + self.size))
        return found

    @staticmethod
    def foremost(hits: list[tuple[int, int, int, str, float]]) -> list[tuple[int, int, int, str, float]]:
        """``hits``, sorted by place, without those that overlap one of another licence with more shingles there."""
        beaten, open_hits = set(), []
        for hit in hits:
            open_hits = [h for h in open_hits if h[1] > hit[0]]
            for other in open_hits:
                if other[3] != hit[3] and other[2] != hit[2]:
                    beaten.add(min(hit, other, key=lambda h: h[2]))
            open_hits.append(hit)
        return [h for h in hits if h not in beaten]

    def find(self, text: str | None) -> list[tuple[str, int, float]]:
        """Each licence in ``text`` with the place of its first notice and the share of the notice's shingles found."""
        words = words_of(text or "")
        hits: set[tuple[int, int, int, str, float]] = set()  # first word, word behind the last, shingles there, licence, share
        for begin in range(0, max(1, len(words) - self.size + 1), SLICE):
            part = words[begin:begin + SLICE + 4 * SCALES[-1]]
            if len(part) < self.size:
                continue
            for notice, first, last in self.candidates(part):
                name, shingles, length = self.notices[notice]
                here = part[first:last]
                share = len(shingles & shingles_of(here, self.size)) / len(shingles)
                if share >= self.contained:
                    low = [w.lower() for w in here]
                    known = np.array([tuple(low[i:i + self.size]) in shingles for i in range(len(low) - self.size + 1)])
                    # The notice stands where a stretch of its length holds most of its shingles.
                    so_far = np.concatenate(([0], np.cumsum(known), np.full(length, known.sum())))
                    within = (so_far[length - self.size + 1:][:len(known)] - so_far[:len(known)]) * known
                    at = int(within.argmax())
                    hits.add((begin + first + at, begin + first + at + length, int(within[at]), name, share))
        best: dict[str, tuple[float, int]] = {}
        for at, _, _, name, share in self.foremost(sorted(hits)):
            best[name] = max(best.get(name, (0.0, 0)), (share, -at))
        start = lambda word: next(islice(WORD.finditer(text), word, None)).start()
        return [(name, start(-word), share) for name, (share, word) in sorted(best.items())]


def find_licenses(documents: DataFrame, notices: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """``doc_id``, ``license``, ``start`` (code points) and ``contained`` for every licence that a text names.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Where a licence's notice occurs more than once, the fullest counts, the
    first of equal ones.  Where notices of several licences match at one place,
    only the one with most words there is reported, or all that are equal.  A null text holds none; a repeated row is reported
    again.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices or NOTICES)
        for batch in batches:
            rows = [(i, *hit) for i, text in enumerate(batch.column(1)) for hit in finder.find(text.as_py())]
            if rows:
                at, names, starts, shares = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *map(pa.array, (names, starts, shares))],
                                                 ["doc_id", "license", "start", "contained"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, license string, start long, contained double")


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents of the corpus."""
    return find_licenses(read(spark, root, "documents"))
