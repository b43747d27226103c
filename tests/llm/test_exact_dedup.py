import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from cadenza.llm.exact_dedup import drop_copies, group_copies
from tests.llm.corpus import SCHEMA, documents


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    out = []
    for r in rows:
        ids = groups[r[1] or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((r[0], keep, len(ids), hashlib.sha256((r[1] or "").encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in df.collect()), key=str)


def test_groups_match_brute_force(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    result = group_copies(docs, block_chars=64)
    assert found(result) == expected(rows)
    assert sum(r.kept for r in result.collect()) == len({r[1] or "" for r in rows})
    assert found(group_copies(docs)) == expected(rows)


def test_blocks_with_one_fingerprint_are_told_apart(spark):
    rows = documents(2, 40)
    weak = lambda block: (F.length(block).cast("long") % 3, F.lit(0).cast("long"))
    assert found(group_copies(spark.createDataFrame(rows, SCHEMA), 32, weak)) == expected(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(group_copies(docs)) == expected(rows)
    assert sorted(map(tuple, drop_copies(docs).collect()), key=str) == sorted([(1, "a"), (1, "b"), (None, "c"), (None, None)], key=str)
    assert group_copies(docs.limit(0)).count() == 0
    assert drop_copies(docs.limit(0)).count() == 0


def test_kept_rows_hold_every_column(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    last = {}
    for r in rows:
        last[r[1] or ""] = max(r, last.get(r[1] or "", r), key=lambda x: x[0])
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(last.values(), key=str)
