import math
from collections import Counter

import numpy as np

from cadenza.llm.hard_negatives import PackedTree, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, row string, score string"


def brute_force(rows, every):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (anchor, a, label) in enumerate(usable):
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, n) for n, (i, b, _) in enumerate(usable) if n != at and len(a) == len(b))
        for p, positive, _ in [s for s in scored if usable[s[2]][2] == label][:5]:
            hard = [s for s in scored if usable[s[2]][2] != label and -80 * p <= -100 * s[0] <= -100 * p][:5]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(hard, 1)]
    return found


def vectors(seed, size, dims=6):
    """Made-up vectors in a few directions, with ties, repeated rows and unusable ones."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((5, dims))
    rows = [(n, (centres[n % 5] + rng.standard_normal(dims) * 0.4).round(1).tolist(), int(rng.integers(0, 4)), "x", "y") for n in range(size)]
    rows += [rows[10], rows[10], rows[33], (7000, rows[3][1], None, "x", "y"), (7010, None, 1, "x", "y"), (7020, [], 1, "x", "y"),
             (7030, [None] + [1.0] * (dims - 1), 1, "x", "y"), (7040, [math.nan] * dims, 1, "x", "y"), (7050, [math.inf] * dims, 1, "x", "y"),
             (7060, [0.0] * dims, 1, "x", "y"), (7070, [1.0, 2.0], 1, "x", "y"), (7071, [1.0, 2.0], 1, "x", "y"), (7072, [1.0, 1.9], 2, "x", "y"),
             (None, rows[5][1], 1, "x", "y")]
    return rows


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr("cadenza.llm.hard_negatives.PART", 150)
    monkeypatch.setattr("cadenza.llm.hard_negatives.PAGE", 8)
    monkeypatch.setattr("cadenza.llm.hard_negatives.ANCHORS_AT_ONCE", 20)
    rows = vectors(1, 700)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), anchor_every=10)
    assert Counter(map(tuple, found.collect())) == Counter(brute_force(rows, 10))


def test_the_tree_passes_over_most_pages(monkeypatch):
    monkeypatch.setattr("cadenza.llm.hard_negatives.PAGE", 32)
    rng = np.random.default_rng(2)
    x = np.floor(rng.standard_normal((4000, 3)) * 256)
    tree = PackedTree(x, np.arange(4000), np.zeros(4000), np.arange(4000))
    opened = {}
    found = tree.best(x[7], np.ones(4000, dtype=bool), 5, -math.inf, math.inf, opened)
    scores = x @ x[7]
    assert [(-s, i) for s, i, _ in found] == [(scores[i], i) for i in np.lexsort((np.arange(4000), -scores))[:5]]
    assert len(opened) < 4000 / 32 / 4


def test_numbers_beyond_floating_point(spark):
    big = [(0, [2.0**22, 1.0], 1), (1, [2.0**22, 1 / 256], 1), (2, [2.0**22, 0.0], 2)]
    rows = spark.createDataFrame(big, "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in hard_negatives(rows).collect()] == [(0, 1, 1, 2, 2**60 + 256, 2**60)]


def test_empty_tables(spark):
    rows = spark.createDataFrame(vectors(3, 40), SCHEMA)
    assert hard_negatives(rows.limit(0)).count() == 0
    assert hard_negatives(rows.where("vec_id % 100 > 0")).count() == 0
