"""Restart-safety of the streaming jobs and of the batch line merge, on small rows built here."""

from decimal import Decimal

from pyspark.sql import functions as F

from cadenza.sources.tables import SCHEMAS
from cadenza.sources.upsert import finished_batches, upsert_invoice_lines
from tests.fixture import LINES

LINE_ROWS = [(a, b, c, Decimal(p), q) for a, b, c, p, q in LINES]


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["invoice_line"])


def _drop(spark, rows, folder):
    _lines(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _batches(spark, table):
    return spark.read.parquet(table).select("batch_id").distinct().count()


def _invoices(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS["invoice"].fields) for r in rows], SCHEMAS["invoice"])


def test_upsert_replaces_known_ids_and_skips_finished_batches(spark, scratch):
    b1 = _lines(spark, LINE_ROWS[:5] + [LINE_ROWS[0]])
    b2 = _lines(spark, [(5, 2, 2, Decimal("9.99"), 3)] + LINE_ROWS[5:])
    upsert_invoice_lines(spark, [("1", b1)], scratch, ids_per_block=4)
    out = upsert_invoice_lines(spark, [("1", b1), ("2", b2), ("2", b2)], scratch, ids_per_block=4)
    rows = {r["invoice_line_id"]: r for r in out.collect()}
    assert len(rows) == 9 and out.count() == 9
    assert rows[5]["unit_price"] == Decimal("9.99") and rows[5]["quantity"] == 3
    assert finished_batches(spark, scratch) == {"1", "2"}


def test_upsert_equals_distinct_input(spark, scratch):
    rows = [(i, i // 3, i % 5, Decimal("1.00"), 1) for i in range(60)]
    batches = [(str(k), _lines(spark, [r for r in rows if r[0] // 10 == k] + [rows[k * 10]])) for k in range(6)]
    out = upsert_invoice_lines(spark, batches[:4], scratch, ids_per_block=8)
    out = upsert_invoice_lines(spark, batches[3:], scratch, ids_per_block=8)
    assert sorted(out.collect()) == sorted(_lines(spark, rows).collect())
    assert out.select(F.count_distinct("invoice_line_id")).first()[0] == 60


def test_merge_rewrites_only_touched_blocks(spark, scratch):
    import os
    first = _lines(spark, [(i, i, 1, Decimal("1.00"), 1) for i in range(0, 40)])
    upsert_invoice_lines(spark, [("a", first)], scratch, ids_per_block=10)
    table = f"{scratch}/table"
    stamp = {b: os.path.getmtime(f"{table}/id_block={b}") for b in range(4)}
    newer = _lines(spark, [(i, i, 2, Decimal("2.00"), 1) for i in range(35, 45)])
    out = upsert_invoice_lines(spark, [("b", newer)], scratch, ids_per_block=10)
    assert {b: os.path.getmtime(f"{table}/id_block={b}") for b in range(3)} == {b: stamp[b] for b in range(3)}
    assert out.count() == 45 and out.where("track_id = 2").count() == 10


def _newest_by_brute_force(batches):
    newest = {}
    for batch_id in sorted(batches):
        for k, units, tag in batches[batch_id]:
            newest[k] = (units, tag)
    return newest
