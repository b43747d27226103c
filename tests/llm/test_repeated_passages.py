import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from cadenza.llm.repeated_passages import COVER, PERIOD, remove_repeated, repeated_windows, string_ranks
from tests.llm.corpus import SCHEMA, documents


def brute_force(rows, length):
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for r, t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        found.append((r[0], len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(found, key=str)


def passages(seed):
    """Made-up documents that share passages of many lengths, at other places each time."""
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice("abcdefé ") for _ in range(n))
    shared = [prose(n) for n in (30, 60, 63, 64, 65, 150, 198, 199, 200, 201, 230, 231, 232, 260, 500, 3000)]
    texts = [prose(rng.randint(0, 90)) + p + prose(rng.randint(0, 90)) + rng.choice(shared) for p in shared * 6]
    texts += ["ab" * 300, "a" * 199, "b" * 200, "c" * 201, prose(400) + "\0" * 250 + prose(100)]
    edited = prose(900)
    texts += [edited[:i] + "#" + edited[i + 1:] for i in range(0, 900, 45)]
    return [(i, t, "en", "a", len(t), "x", "y") for i, t in enumerate(texts)]


@pytest.mark.parametrize("length, shared, piece", [(200, 4096, 1 << 19), (200, 1, 1 << 12), (64, 20, 1 << 19)])
def test_equals_brute_force(spark, monkeypatch, length, shared, piece):
    monkeypatch.setattr("cadenza.llm.repeated_passages.SHARED", shared)
    monkeypatch.setattr("cadenza.llm.repeated_passages.PIECE", piece)
    rows = passages(4) + documents(5, 60)
    rows += [rows[0], (None, rows[3][1], None, None, None, "x", "y")]
    found = remove_repeated(spark.createDataFrame(rows, SCHEMA), length)
    assert sorted((tuple(r[:4]) + (bytes(r[4]),) for r in found.collect()), key=str) == brute_force(rows, length)


def test_empty_table_and_texts(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, "")], "doc_id long, text string")
    assert remove_repeated(docs.limit(0)).count() == 0
    assert sorted(tuple(r[:4]) for r in remove_repeated(docs).collect()) == [(1, 0, 0, 0), (1, 0, 0, 0), (2, 0, 0, 0)]


def test_the_cover_settles_every_pair():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))
    rng = np.random.default_rng(3)
    block = rng.integers(0, 2, 120, dtype=np.uint8)
    text = np.concatenate([block, rng.integers(0, 3, 5, dtype=np.uint8), block] * 6)
    for length in (40, 64, 130):
        starts = np.arange(len(text) - length + 1)
        places = defaultdict(list)
        for i in starts:
            places[text[i:i + length].tobytes()].append(i)
        expected = [len(places[text[i:i + length].tobytes()]) > 1 for i in starts]
        assert repeated_windows(text, starts, length).tolist() == expected


@pytest.mark.parametrize("size", [3, 8, 13, 33])
def test_string_ranks_follow_byte_order(size):
    text = bytes(random.Random(size).choices([0, 97, 255], k=300)) * 2
    at = np.arange(0, len(text) - size + 1, 2)
    strings = [text[i:i + size] for i in at]
    ranks = string_ranks(np.frombuffer(text, dtype=np.uint8), at, size)
    assert ranks.tolist() == [sum(other < s for other in strings) for s in strings]


def test_memory_of_a_task_does_not_follow_the_length_of_strings():
    text = np.random.default_rng(3).integers(97, 101, 1 << 20, dtype=np.uint8)
    tracemalloc.start()
    repeated_windows(text, np.arange(0, len(text) - 199, 50))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 45 * len(text)
