from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadenza.llm.manifest import folded_root, leaf_digest, manifest, path_digest, with_paths
from tests.llm.corpus import SCHEMA, documents


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars, *_):
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return digest(*map(written, (doc_id, source, lang, n_chars, text)))


def tree(leaves, fanout):
    """The last node, and for each leaf the digests beside it, level by level."""
    nodes, above, beside = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, at in enumerate(above):
            first = at - at % fanout
            beside[i] += nodes[first:at] + nodes[at + 1:first + fanout]
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        above = [at // fanout for at in above]
    return nodes[0], beside


def expected(rows, fanout):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r[0] is not None, r[0] or 0, leaf(*r)) for r in rows if r[3] == s) for s in sources}
    trees = {s: tree([m[2] for m in ms], fanout) for s, ms in members.items()}
    root, tops = tree([trees[s][0] for s in sources], fanout)
    return sorted((str(m[1] if m[0] else None), m[2], trees[s][0], root, digest(*trees[s][1][i], *top))
                  for s, top in zip(sources, tops) for i, m in enumerate(members[s]))


def described(df):
    found = df.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof"),
                      (folded_root(F.col("leaf"), F.col("path")) == F.col("root")).alias("same")).collect()
    assert all(r.same for r in found)
    return sorted((str(r[0]), *r[1:5]) for r in found)


@pytest.mark.parametrize("fanout", [16, 3])
def test_equals_a_tree_built_in_memory(spark, fanout):
    rows = documents(8)
    rows += [rows[0], rows[0], (None, "no id", None, None, None, "x", "y"), (rows[1][0], "same id", "en", rows[1][3], 7, "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.select("doc_id", "source", leaf_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"), F.lit(1).alias("place"))
    assert described(with_paths(leaves, fanout)) == expected(rows, fanout)
    if fanout == 16:
        assert described(manifest(docs)) == expected(rows, 16)


def test_a_change_leads_to_another_root(spark):
    docs = spark.createDataFrame(documents(9), SCHEMA)
    before = manifest(docs)
    changed = docs.where("text <> upper(text)").select("doc_id", leaf_digest("doc_id", "source", "lang", "n_chars", F.upper("text")).alias("now"))
    folded = before.join(changed, "doc_id").select((folded_root(F.col("now"), F.col("path")) == F.col("root")).alias("same"))
    assert folded.where("not same").count() == folded.count() > 0


def test_small_tables(spark):
    docs = spark.createDataFrame(documents(9)[:1], SCHEMA)
    one = manifest(docs).first()
    assert one.leaf == one.subroot == one.root and one.path == []
    assert manifest(docs.limit(0)).count() == 0
