"""Customer behaviour: best customers, favourite tracks, frequency, order value, baskets, tenure.

Invoices are summed per buyer before they meet the buyer table, so every
join to ``buyer`` is one row per buyer, and a buyer with a very large share
of invoices is collapsed by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import (
    calendar_days,
    full_name,
    line_amount,
    money,
    months_before,
    round_ratio,
)
from cadenza.plans.facts import basket_totals, distinct_lines, revenue_measure
from cadenza.sources.tables import Store

LONG_TERM = "Long-Term Customers"
SHORT_TERM = "Short-Term_Customers"


def _names(t: Store, alias: str = "full_name") -> DataFrame:
    return t.buyer.select("customer_id", full_name().alias(alias))


def top_customers_per_country(t: Store, n: int = 5, revenue: str = "header") -> DataFrame:
    """Buyers ranked ``<= n`` by header revenue within each billing country, ties kept.

    The rank filter lets Spark keep only each task's top candidates per
    country before the shuffle (a window group limit), so a country with
    most of the buyers does not sort all of them in one task.
    Columns: billing_country, customer_id, customer_name, revenue, rnk.
    """
    lines = distinct_lines(t).join(
        t.invoice.select("invoice_id", "customer_id", "billing_country", "total"), "invoice_id"
    )
    per_buyer = (
        lines.groupBy("billing_country", "customer_id")
        .agg(money(F.sum(revenue_measure(revenue))).alias("revenue"))
        .join(_names(t, "customer_name"), "customer_id")
    )
    w = Window.partitionBy("billing_country").orderBy(F.desc_nulls_last("revenue"))
    return (
        per_buyer.withColumn("rnk", F.rank().over(w))
        .where(F.col("rnk") <= n)
        .select("billing_country", "customer_id", "customer_name", "revenue", F.col("rnk").cast("int"))
    )


def top_track_per_customer(t: Store, revenue: str = "header") -> DataFrame:
    """Header revenue and quantity of each buyer's top track(s), as the standard report defines it.

    All tracks tied for a buyer's largest revenue are kept, then the rows
    are made distinct on (full_name, revenue, total_quantity), so tied
    tracks with equal quantities collapse; the track itself is not shown.
    """
    lines = distinct_lines(t).join(t.invoice.select("invoice_id", "customer_id", "total"), "invoice_id")
    per_pair = (
        lines.groupBy("customer_id", "track_id")
        .agg(money(F.sum(revenue_measure(revenue))).alias("revenue"), F.sum("quantity").alias("total_quantity"))
        .join(t.track.select("track_id"), "track_id", "left_semi")
        .join(_names(t), "customer_id")
    )
    w = Window.partitionBy("customer_id").orderBy(F.desc_nulls_last("revenue"))
    return (
        per_pair.withColumn("rnk", F.rank().over(w))
        .where(F.col("rnk") == 1)
        .select("full_name", "revenue", F.col("total_quantity").cast("bigint"))
        .distinct()
    )


def _invoice_summary(t: Store) -> DataFrame:
    """Per invoice.customer_id: count, first and last invoice time, header spend."""
    return t.invoice.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("invoice_date").alias("first_ts"),
        F.max("invoice_date").alias("last_ts"),
        F.sum("total").alias("spend"),
        F.count("total").alias("n_totals"),
    )


def purchase_frequency(t: Store) -> DataFrame:
    """Per buyer: purchases, first and latest purchase dates, mean days between purchases.

    The mean gap divides the day span by (purchases - 1) and is rounded to a
    whole day, halves away from zero; NULL for a single purchase.
    """
    s = _invoice_summary(t).join(_names(t, "customer_name"), "customer_id")
    span = calendar_days("last_ts", "first_ts")
    return s.select(
        "customer_id",
        "customer_name",
        F.col("n").alias("total_purchases"),
        F.to_date("first_ts").alias("first_purchase_date"),
        F.to_date("last_ts").alias("latest_purchase_date"),
        round_ratio(span, F.col("n") - 1, 0).cast("bigint").alias("avg_days_bet_purchases"),
    )


def average_order_value(t: Store) -> DataFrame:
    """Per buyer, including those who never bought: sum, count and mean of invoice totals.

    A buyer without invoices gets (NULL, 0, NULL).  The mean is rounded to 2
    places, halves away from zero.
    """
    s = t.buyer.select("customer_id", full_name().alias("full_name")).join(
        _invoice_summary(t), "customer_id", "left"
    )
    return s.select(
        "customer_id",
        "full_name",
        money("spend").alias("total_order_value"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_purchases"),
        round_ratio("spend", "n_totals").alias("avg_order_value"),
    )


def multi_genre_customers(t: Store, min_genres: int = 3) -> DataFrame:
    """Buyers of tracks from at least ``min_genres`` genres, with distinct track and genre counts.

    Lines are reduced to distinct (buyer, track) pairs before the catalogue
    join; tracks without a known genre do not count.
    """
    pairs = (
        distinct_lines(t)
        .join(t.invoice.select("invoice_id", "customer_id"), "invoice_id")
        .select("customer_id", "track_id")
        .distinct()
    )
    genres = t.track.select("track_id", "genre_id").join(t.genre.select("genre_id"), "genre_id")
    per_buyer = (
        pairs.join(genres, "track_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_tracks"), F.count_distinct("genre_id").alias("total_genre"))
        .where(F.col("total_genre") >= min_genres)
    )
    return per_buyer.join(_names(t), "customer_id").select(
        "customer_id", "full_name", "total_tracks", "total_genre"
    )


def purchase_cutoff(t: Store, months: int) -> Column:
    """Latest invoice time in the data minus ``months`` months (a scalar subquery)."""
    latest = t.invoice.agg(F.max("invoice_date")).scalar()
    return months_before(latest, months)


def recent_purchases(t: Store, months: int = 3) -> DataFrame:
    """Purchases strictly after the data's latest invoice time minus ``months`` months.

    One row per distinct (customer_id, full_name, invoice_date).
    """
    recent = t.invoice.where(F.col("invoice_date") > purchase_cutoff(t, months)).select(
        "customer_id", "invoice_date"
    )
    return recent.join(_names(t), "customer_id").select("customer_id", "full_name", "invoice_date").distinct()


def inactive_customers(t: Store, months: int = 3) -> DataFrame:
    """Buyers without a purchase after the cutoff of :func:`recent_purchases`, never-buyers included.

    Columns: customer_id, full_name, last_purchase (NULL if never bought).
    """
    last = t.invoice.groupBy("customer_id").agg(F.max("invoice_date").alias("last_purchase"))
    return (
        _names(t)
        .join(last, "customer_id", "left")
        .where(F.col("last_purchase").isNull() | (F.col("last_purchase") <= purchase_cutoff(t, months)))
        .select("customer_id", "full_name", "last_purchase")
    )


def invoice_baskets(t: Store) -> DataFrame:
    """Per invoice found in the lines: number of lines and line revenue."""
    b = basket_totals(distinct_lines(t))
    return b.select("invoice_id", "items_per_invoice", money("invoice_total").alias("invoice_total"))


def customer_basket_metrics(t: Store) -> DataFrame:
    """Per invoice.customer_id: first and last purchase, orders, mean basket size and spend.

    Only invoices with lines count.  Columns: customer_id, first_purchase,
    last_purchase, total_orders, avg_basket_size, avg_spending_per_purchase,
    total_amount_spent.
    """
    baskets = basket_totals(distinct_lines(t))
    joined = baskets.join(t.invoice.select("invoice_id", "customer_id", "invoice_date"), "invoice_id")
    agg = joined.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("items_per_invoice").alias("items"),
        F.sum("invoice_total").alias("spent"),
        F.count("invoice_total").alias("n_spent"),
    )
    return agg.select(
        "customer_id",
        "first_purchase",
        "last_purchase",
        "total_orders",
        (F.col("items").cast("double") / F.col("total_orders")).alias("avg_basket_size"),
        F.try_divide(F.col("spent").cast("double"), F.col("n_spent").cast("double")).alias(
            "avg_spending_per_purchase"
        ),
        money("spent").alias("total_amount_spent"),
    )


def tenure_label(threshold_days: int) -> Column:
    """'Long-Term Customers' when first-to-last purchase spans more than ``threshold_days`` days."""
    span = calendar_days("last_purchase", "first_purchase")
    return F.when(span > threshold_days, F.lit(LONG_TERM)).otherwise(F.lit(SHORT_TERM))


def tenure_segments(t: Store, threshold_days: int = 1100) -> DataFrame:
    """Long-term against short-term buyers: unweighted means of their basket metrics.

    ``total_amount_spent`` is the mean per buyer, as the standard report defines it.
    """
    m = customer_basket_metrics(t).withColumn("customer_classification", tenure_label(threshold_days))
    return m.groupBy("customer_classification").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.avg(F.col("total_orders").cast("double")).alias("avg_orders"),
        F.avg("avg_basket_size").alias("avg_basket_size"),
        F.avg("avg_spending_per_purchase").alias("avg_spending_per_purchase"),
        F.avg(F.col("total_amount_spent").cast("double")).alias("total_amount_spent"),
    )


def customer_lifetime_value(t: Store) -> DataFrame:
    """Per buyer: tenure in days, purchases, header spend, mean order value, days per order.

    Both ratios divide by the number of purchases and are rounded to 2
    places, halves away from zero.
    """
    s = _invoice_summary(t).join(_names(t, "customer"), "customer_id")
    tenure = calendar_days("last_ts", "first_ts")
    return s.select(
        "customer_id",
        "customer",
        tenure.cast("int").alias("tenure_days"),
        F.col("n").alias("purchase_frequency"),
        money("spend").alias("total_spent"),
        round_ratio("spend", "n").alias("avg_order_value"),
        round_ratio(tenure, "n").alias("avg_days_bet_orders"),
    )


def favourite_track(t: Store) -> DataFrame:
    """Each buyer's single top track by line revenue, named.

    Ties go to the larger quantity, then the lower track_id; NULL revenue
    ranks as 0.  Columns: customer_id, track_id, track_name, revenue, quantity.
    """
    lines = distinct_lines(t).join(t.invoice.select("invoice_id", "customer_id"), "invoice_id")
    per_pair = (
        lines.groupBy("customer_id", "track_id")
        .agg(money(F.sum(line_amount())).alias("revenue"), F.sum("quantity").alias("quantity"))
        .join(t.track.select("track_id", F.col("name").alias("track_name")), "track_id")
    )
    w = Window.partitionBy("customer_id").orderBy(
        F.desc(F.coalesce("revenue", F.lit(0))), F.desc("quantity"), F.asc("track_id")
    )
    return (
        per_pair.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") == 1)
        .select("customer_id", "track_id", "track_name", "revenue", F.col("quantity").cast("bigint"))
    )


def lapsed_customer_profile(t: Store, months: int = 3) -> DataFrame:
    """Basket metrics of lapsed buyers (see :func:`inactive_customers`) against active ones."""
    lapsed = inactive_customers(t, months).select("customer_id", F.lit(True).alias("lapsed"))
    m = customer_basket_metrics(t).join(lapsed, "customer_id", "left")
    status = F.when(F.col("lapsed"), F.lit("lapsed")).otherwise(F.lit("active"))
    return m.withColumn("status", status).groupBy("status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("total_orders").cast("double")).alias("avg_orders"),
        F.avg("avg_basket_size").alias("avg_basket_size"),
        F.avg("avg_spending_per_purchase").alias("avg_spending_per_purchase"),
        F.avg(F.col("total_amount_spent").cast("double")).alias("avg_total_spent"),
        F.avg(calendar_days("last_purchase", "first_purchase").cast("double")).alias("avg_tenure_days"),
    )


def projected_lifetime_value(t: Store, horizon_days: int = 365, threshold_days: int = 1100) -> DataFrame:
    """Per tenure segment: spend per buyer-day since first purchase, projected over a horizon.

    ``daily_value`` = total spend / total active days of the segment's
    buyers, where a buyer's active days run from the first purchase to the
    latest purchase date of all these buyers, inclusive.
    """
    m = customer_basket_metrics(t)
    latest = m.agg(F.max("last_purchase")).scalar()
    per_buyer = m.select(
        tenure_label(threshold_days).alias("customer_classification"),
        "total_amount_spent",
        (F.datediff(F.to_date(latest), F.to_date("first_purchase")) + 1).alias("active_days"),
    )
    seg = per_buyer.groupBy("customer_classification").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_amount_spent").alias("spent"),
        F.sum("active_days").alias("days"),
    )
    daily = F.try_divide(F.col("spent").cast("double"), F.col("days").cast("double"))
    return seg.select(
        "customer_classification",
        "customers",
        daily.alias("daily_value"),
        (daily * F.lit(float(horizon_days))).alias("projected_value"),
    )
