import re
from collections import Counter, defaultdict

from cadenza.llm.mixing import mix, schedule
from tests.llm.corpus import SCHEMA, documents


def targets(sizes):
    """Shares by weight, each stopped at twice its source, the excess shared again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    budget, full = 1.5 * sum(sizes.values()), {}
    while True:
        left = budget - sum(full.values())
        open_ = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s: 2 * sizes[s] for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            return full | share
        full |= over


def test_targets_and_taken_words(spark):
    rows = documents(4, 400)
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    sizes, longest = Counter(), defaultdict(int)
    for r in rows:
        sizes[r[3]] += words[r[0]]
        longest[r[3]] = max(longest[r[3]], words[r[0]])
    wanted = targets(sizes)
    docs = spark.createDataFrame(rows, SCHEMA)
    result = schedule(docs.repartition(7)).collect()
    taken = Counter()
    for r in result:
        assert (r.size, r.source_size) == (words[r.doc_id], sizes[r.source])
        assert abs(r.target - wanted[r.source]) < 1e-6 * (1 + r.target)
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
    for s in sizes:
        assert abs(taken[s] - wanted[s]) <= longest[s] / 2 + 1
    again = schedule(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, result))
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in result if r.copies})


def test_empty_tables_and_sources(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a"), (None, " ", "a")], "doc_id long, text string, source string")
    assert {(r.size, r.taken, r.target) for r in schedule(docs).collect()} == {(0, 0, 0.0)}
    assert schedule(docs.limit(0)).count() == 0
    assert mix(docs.limit(0)).count() == 0
