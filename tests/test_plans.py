"""Physical plans: no cartesian products or Python evaluation, filters at the scan, shared partitioning."""

import re

import pytest

from cadenza import jobs
from cadenza.operators import reference_sql_names
from tests.compare import rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", reference_sql_names() + ["sales_pivot", "approx_distinct_buyers",
                                                          "approx_top_tracks", "approx_order_value_quantiles"])
def test_no_cartesian_product_or_python(spark, data_dir, name):
    if name == "employee_hierarchy":
        pytest.skip("iterative; its rounds are checkpointed joins")
    p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p, f"{name} plans a {bad}"


def test_market_filter_reaches_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(jobs.top_tracks(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PushedFilters: [IsNotNull(billing_country), EqualTo(billing_country,USA)" in p
    assert "TakeOrderedAndProject" in p


def _ancestors(plan_text: str, marker: str) -> list[str]:
    """Operators above the first line containing ``marker``, nearest first."""
    lines = plan_text.splitlines()
    at = next(i for i, line in enumerate(lines) if marker in line)

    def indent(line):
        return len(line) - len(line.lstrip(" :+-"))

    found, level = [], indent(lines[at])
    for line in reversed(lines[:at]):
        if indent(line) < level:
            found.append(re.sub(r"^\*\(\d+\) ", "", line.strip(" :+-")))
            level = indent(line)
    return found


@pytest.mark.parametrize("name", ["revenue_by_country", "track_pairs", "customer_basket_metrics"])
def test_repeated_lines_collapse_before_the_first_shuffle(spark, data_dir, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    above_scan = _ancestors(p, "FileScan parquet [invoice_line_id")
    first_exchange = next(i for i, op in enumerate(above_scan) if op.startswith("Exchange"))
    below = above_scan[:first_exchange]
    # Copies of a line are dropped by a partial aggregate inside the scan task, so a
    # line repeated many times never sends its copies to one task.
    assert any(op.startswith("HashAggregate") and "invoice_line_id" in op for op in below), above_scan


@pytest.mark.parametrize("name", ["top_customers_per_country", "top_track_per_customer", "favourite_track",
                                  "best_artists_per_genre", "country_preferred_genres"])
def test_top_k_per_group_uses_a_window_group_limit(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize("name", ["track_pairs", "country_yearly_churn", "top_customers_per_country",
                                  "country_preferred_genres", "cohort_retention"])
def test_shuffle_partition_count_changes_no_result(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(getattr(jobs, name)(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows(getattr(jobs, name)(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@pytest.mark.parametrize("name", ["top_tracks", "genre_sales_share", "album_sales_by_genre"])
def test_market_reports_shuffle_the_lines_once(spark, data_dir, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    above_scan = _ancestors(p, "FileScan parquet [invoice_line_id")
    per_track = next(i for i, op in enumerate(above_scan) if op.startswith("HashAggregate(keys=[track_id"))
    shuffles = [op for op in above_scan[:per_track] if op.startswith("Exchange")]
    assert len(shuffles) == 1 and shuffles[0].startswith("Exchange hashpartitioning(invoice_id")


def test_market_lines_are_spread_by_their_number(spark, monkeypatch):
    from cadenza.plans import facts
    from tests.fixture import small_store

    store = small_store(spark)
    want = sorted(facts.market_lines(store, "USA", "total").collect())
    monkeypatch.setattr(facts, "LINES_PER_TASK", 1)
    spread = facts.market_lines(store, "USA", "total")
    assert want and sorted(spread.collect()) == want
    assert spread.rdd.getNumPartitions() > store.invoice_line.count()


@pytest.mark.parametrize("distinct", [False, True])
def test_spread_market_lines_are_never_sorted(spark, monkeypatch, distinct):
    from cadenza.plans import facts
    from tests.fixture import small_store

    store = small_store(spark)
    if distinct:
        store = store.with_tables(invoice_line=store.invoice_line.distinct(), lines_distinct=True)
    want = sorted(facts.market_lines(store, "USA", "total").collect())
    monkeypatch.setattr(facts, "LINES_PER_TASK", 1)
    spread = facts.market_lines(store, "USA", "total")
    assert want and sorted(spread.collect()) == want
    assert "SortMergeJoin" not in plan(spread)
