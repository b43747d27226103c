"""Jobs that write: reruns after a stop, and with other inputs."""

import datetime
import shutil
import tempfile

import pytest
from cadenza.plans.report_run import sales_report_run
from cadenza.sources.tables import SCHEMAS, read_store, write_table
from cadenza.sources.upsert import merge_batch, read_target


def test_reports_follow_market_and_input(spark, data_dir, scratch):
    raw, few = f"{scratch}/raw", ["top_tracks", "revenue_by_country"]
    store = read_store(spark, f"{data_dir}/sf0.001")
    for name, table in store.tables().items():
        write_table(table, raw, name)
    top = lambda: spark.read.parquet(f"{scratch}/out/reports/top_tracks").first().total_revenue
    sales_report_run(spark, raw, f"{scratch}/out", "USA", few)
    usa = top()
    sales_report_run(spark, raw, f"{scratch}/out", "Canada", few)
    assert top() != usa
    before = dict(sales_report_run(spark, raw, f"{scratch}/out", "USA", few).collect())
    assert top() == usa
    write_table(store.invoice.where("billing_country = 'USA'"), raw, "invoice")
    after = dict(sales_report_run(spark, raw, f"{scratch}/out", "USA", few).collect())
    assert after["revenue_by_country"] == 1 < before["revenue_by_country"]


def test_a_renamed_column_stops_the_run(spark, data_dir, scratch):
    store = read_store(spark, f"{data_dir}/sf0.001")
    for name, table in store.tables().items():
        write_table(table.withColumnRenamed("total", "amount"), scratch, name)
    with pytest.raises(ValueError, match="invoice.total"):
        sales_report_run(spark, scratch, f"{scratch}/out")


def test_a_merge_stopped_while_replacing_blocks_loses_nothing(spark, scratch):
    lines = lambda ids, price: spark.createDataFrame([(i, 1, 1, None, price) for i in ids], SCHEMAS["invoice_line"])
    merge_batch(spark, lines(range(40), 1), "a", scratch, ids_per_block=10)
    assert merge_batch(spark, lines(range(35, 45), 2), "b", scratch, ids_per_block=10)
    # As if the run had stopped with a block removed and the batch not yet listed.
    gone = tempfile.mkdtemp(prefix="cadenza-gone-")
    shutil.move(f"{scratch}/table/id_block=3", gone)
    for name in ("ledger",):
        shutil.move(f"{scratch}/{name}", gone)
    assert merge_batch(spark, lines(range(35, 45), 2), "b", scratch, ids_per_block=10)
    found = {r.invoice_line_id: r.quantity for r in read_target(spark, scratch).collect()}
    assert found == {i: 1 if i < 35 else 2 for i in range(45)}
