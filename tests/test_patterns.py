"""Bundles and sequences of genres against a search through all candidates."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from cadenza.operators.patterns import genre_bundles, purchase_sequences
from tests.fixture import d, small_store


def store(spark, baskets):
    """``baskets``: buyer, day and genres of each invoice; genre n is that of track n, track 9 has none."""
    invoices = [{"invoice_id": i, "customer_id": c, "invoice_date": d(f"2020-01-{day:02} 0{i % 10}:00:00")} for i, (c, day, _) in enumerate(baskets)]
    lines = [(100 * i + n, i, g, "1.00", 1) for i, (_, _, genres) in enumerate(baskets) for n, g in enumerate([*genres, *genres[:1], 9, 55])]
    tracks = [{"track_id": g, "genre_id": g} for g in range(1, 7)] + [{"track_id": 9}]
    t = small_store(spark, invoice=invoices, track=tracks)
    empty = t.invoice_line.limit(0)
    rows = spark.createDataFrame([(a, b, c, None, q) for a, b, c, _, q in lines], t.invoice_line.schema)
    return t.with_tables(invoice_line=empty.unionByName(rows))


def made_up(seed, buyers, most):
    rng = random.Random(seed)
    return [(c, day, sorted(rng.sample(range(1, 7), rng.randint(1, most)))) for c in range(buyers) for day in rng.sample(range(1, 20), 3)]


@pytest.mark.parametrize("support", [0.07, 0.2])
def test_bundles(spark, support):
    baskets = [set(g) for _, _, g in made_up(1, 100 // 3 + 1, 5)][:100]
    found = {r.bundle: (r.genres, r.invoices, round(r.support, 9), round(r.lift, 9))
             for r in genre_bundles(store(spark, [(1, 1, sorted(b)) for b in baskets]), support).collect()}
    share = lambda s: sum(set(s) <= b for b in baskets) / len(baskets)
    expected = {}
    for size in range(3, 7):
        for s in combinations(range(1, 7), size):
            if round(share(s) * 100) >= round(support * 100):
                chance = 1.0
                for g in s:
                    chance *= share([g])
                expected[",".join(map(str, s))] = (size, round(share(s) * 100), round(share(s), 9), round(share(s) / chance, 9))
    assert found == expected and expected


def test_sequences(spark):
    baskets = made_up(2, 20, 3) + [(3, 5, [1]), (3, 5, [2])]  # two invoices of one day are one step
    histories = defaultdict(lambda: defaultdict(set))
    for c, day, genres in baskets:
        histories[c][day] |= set(genres)

    def followers(steps):
        def follows(days, at=0):
            for day in sorted(days):
                if at < len(steps) and steps[at] <= days[day]:
                    at += 1
            return at == len(steps)
        return sum(follows(days) for days in histories.values())

    step = [frozenset(s) for n in (1, 2, 3) for s in combinations(range(1, 7), n)]
    level, expected = [(s,) for s in step if followers((s,)) >= 8], {}
    frequent = [s for (s,) in level]
    while level:
        level = [(*p, s) for p in level for s in frequent if followers((*p, s)) >= 8]
        for p in level:
            name = ">".join("+".join(map(str, sorted(s))) for s in p)
            expected[name] = (len(p), followers(p), followers(p) / 20, followers(p) / followers(p[:-1]))
    found = {r.sequence: (r.steps, r.buyers, r.support, r.confidence) for r in purchase_sequences(store(spark, baskets), 0.4).collect()}
    assert found == expected and len(expected) > 4


def test_nothing_bought(spark):
    t = store(spark, [(1, 1, [1])]).with_tables(track=small_store(spark).track.limit(0))
    assert genre_bundles(t).count() == 0 and purchase_sequences(t).count() == 0
