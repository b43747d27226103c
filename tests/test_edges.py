"""Edge semantics of the analyses on a hand-sized store (see tests/fixture.py)."""

from decimal import Decimal

from pyspark.sql import functions as F

from cadenza.operators import  customers
from tests.fixture import BUYERS, d, m, small_store


def as_list(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_top_customers_per_country_uses_header_measure(spark):
    t = small_store(spark)
    got = sorted(as_list(customers.top_customers_per_country(t), "billing_country", "customer_name", "revenue"))
    assert got == [("Canada", "Cy Roy", m("5.00")), ("USA", "Ann Lee", m("39.00")), ("USA", "Bo Kim", m("2.00"))]


def test_top_track_per_customer_collapses_ties(spark):
    t = small_store(spark)
    got = sorted(as_list(customers.top_track_per_customer(t), "full_name", "revenue", "total_quantity"))
    assert got == [("Ann Lee", m("13.00"), 2), ("Bo Kim", m("2.00"), 2), ("Cy Roy", m("3.00"), 1)]


def test_purchase_frequency_divides_by_n_minus_one(spark):
    t = small_store(spark)
    got = dict(as_list(customers.purchase_frequency(t), "customer_name", "avg_days_bet_purchases"))
    assert got == {"Bo Kim": None, "Cy Roy": 1100, "Ann Lee": 1246}


def test_average_order_value_keeps_non_buyers(spark):
    t = small_store(spark)
    got = {r["full_name"]: (r["total_order_value"], r["total_purchases"], r["avg_order_value"])
           for r in customers.average_order_value(t).collect()}
    assert got["Di Fox"] == (None, 0, None)
    assert got["Ann Lee"] == (m("13.00"), 2, m("6.50"))


def test_multi_genre_threshold_is_inclusive(spark):
    t = small_store(spark)
    got = as_list(customers.multi_genre_customers(t), "customer_id", "full_name", "total_tracks", "total_genre")
    assert got == [(1, "Ann Lee", 4, 3)]


def test_recent_purchases_cutoff_clamps_and_is_exclusive(spark):
    t = small_store(spark)
    got = as_list(customers.recent_purchases(t), "customer_id", "full_name", "invoice_date")
    assert got == [(1, "Ann Lee", d("2020-05-31"))]


def test_recent_and_inactive_partition_the_buyers(spark):
    t = small_store(spark)
    recent = {r[0] for r in customers.recent_purchases(t).select("customer_id").collect()}
    inactive = {r[0] for r in customers.inactive_customers(t).select("customer_id").collect()}
    assert recent.isdisjoint(inactive)
    assert recent | inactive == {b["customer_id"] for b in BUYERS}


def test_tenure_segments_boundary_is_short_term(spark):
    t = small_store(spark)
    got = {r["customer_classification"]: (r["total_customers"], r["avg_orders"], r["avg_basket_size"],
                                          r["avg_spending_per_purchase"], r["total_amount_spent"])
           for r in customers.tenure_segments(t).collect()}
    assert got["Long-Term Customers"] == (1, 2.0, 3.0, 6.5, 13.0)
    assert got["Short-Term_Customers"] == (2, 1.5, 1.0, 2.25, 3.5)


def test_customer_lifetime_value_divides_by_n(spark):
    t = small_store(spark)
    got = dict(as_list(customers.customer_lifetime_value(t), "customer", "avg_days_bet_orders"))
    assert got == {"Ann Lee": m("623.00"), "Cy Roy": m("550.00"), "Bo Kim": m("0.00")}


def test_round_half_away_from_zero(spark):
    from cadenza.functions.columns import round_ratio
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("10.00"), 3), (Decimal("1"), 0)],
                               "n decimal(10,2), d bigint")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    assert got == [m("0.03"), m("-0.03"), m("3.33"), None]


def _buyers_and_invoices(n_buyers, amounts, country="USA"):
    buyers = [{"customer_id": i, "first_name": f"F{i}", "last_name": f"L{i}", "country": country}
              for i in range(1, n_buyers + 1)]
    invoices = [{"invoice_id": i, "customer_id": i, "invoice_date": d("2020-01-01"), "billing_country": country,
                 "total": m(a)} for i, a in enumerate(amounts, start=1)]
    lines = [_line(i, i, 1, a) for i, a in enumerate(amounts, start=1)]
    return buyers, invoices, lines


def _line(line_id, invoice_id, track_id, price, quantity=1):
    return {"invoice_line_id": line_id, "invoice_id": invoice_id, "track_id": track_id,
            "unit_price": m(price), "quantity": quantity}


def test_ties_at_rank_five_keep_every_buyer(spark):
    buyers, invoices, lines = _buyers_and_invoices(7, ["9.00", "8.00", "7.00", "6.00", "5.00", "5.00", "1.00"])
    t = small_store(spark, buyer=buyers, invoice=invoices, invoice_line=lines)
    got = sorted(as_list(customers.top_customers_per_country(t), "customer_id", "rnk"))
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5)]


def test_minutes_across_midnight_are_one_day_apart(spark):
    buyers = [{"customer_id": 1, "first_name": "Ann", "last_name": "Lee", "country": "USA"}]
    invoices = [
        {"invoice_id": 1, "customer_id": 1, "invoice_date": d("2020-01-01 23:59:00"), "billing_country": "USA", "total": m("1.00")},
        {"invoice_id": 2, "customer_id": 1, "invoice_date": d("2020-01-02 00:01:00"), "billing_country": "USA", "total": m("1.00")},
    ]
    t = small_store(spark, buyer=buyers, invoice=invoices)
    assert as_list(customers.purchase_frequency(t), "avg_days_bet_purchases") == [(1,)]
    assert as_list(customers.customer_lifetime_value(t), "tenure_days", "avg_days_bet_orders") == [(1, m("0.50"))]


def test_genre_yearly_trend_shares_ties_and_gap_years(spark):
    # A copy of line 1 counts once; a line of a track missing from the catalogue drops out.
    t = small_store(spark, extra_lines=[(1, 1, 1, "1.00", 1), (10, 2, 99, "5.00", 1)])
    from cadenza.operators import trends

    got = {(r["genre_name"], r["year"]): r for r in trends.genre_yearly_trend(t).collect()}
    assert sorted(got) == [("Folk", 2020), ("Jazz", 2017), ("Jazz", 2020), ("Rock", 2017), ("Rock", 2020)]
    rock17, rock20, folk20, jazz20 = got[("Rock", 2017)], got[("Rock", 2020)], got[("Folk", 2020)], got[("Jazz", 2020)]
    assert (rock17["revenue"], rock17["units"], rock17["year_rank"]) == (Decimal("6.00"), 4, 1)
    assert abs(rock17["revenue_share_pct"] - 60.0) < 1e-9 and rock17["previous_revenue"] is None
    # Rock and Folk tie in 2020; Jazz ranks third, not second.
    assert (rock20["year_rank"], folk20["year_rank"], jazz20["year_rank"]) == (1, 1, 3)
    # The change compares with the genre's previous year with sales, across the empty years between.
    assert rock20["previous_revenue"] == Decimal("6.00")
    assert abs(rock20["revenue_change_pct"] - (4 - 6) / 6 * 100) < 1e-9
    assert abs(jazz20["revenue_change_pct"] + 50.0) < 1e-9
    assert folk20["previous_revenue"] is None and folk20["revenue_change_pct"] is None
