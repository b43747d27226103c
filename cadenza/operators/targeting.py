"""Tables for marketing: buyers' histories to learn from, and offers to win lapsed buyers back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import calendar_days, line_amount, money
from cadenza.operators.customers import inactive_customers
from cadenza.plans.facts import distinct_lines
from cadenza.plans.ranking import spread_row_number
from cadenza.plans.workspace import cut_lineage
from cadenza.sources.tables import Store

#: Calendar months after a snapshot in which a purchase counts as buying again.
MONTHS_AHEAD = 3


def buyer_snapshots(t: Store) -> DataFrame:
    """Every buyer's state at the end of each month, from that of the first invoice to the last complete one.

    Only what was known by then goes into a row, but for ``buys_next``: whether
    the buyer has an invoice in the next three calendar months (NULL while those
    are not over).  A buyer's state changes only in months with a purchase, so
    running totals are taken over those and repeated up to the next one.
    Columns: customer_id, month (its first day), orders, total_spent,
    days_since_purchase, genres, buys_next.
    """
    last_month = F.add_months(F.trunc(t.invoice.agg(F.max("invoice_date")).scalar(), "month"), -1)
    header = t.invoice.select("invoice_id", "customer_id", F.trunc("invoice_date", "month").alias("bought"), "invoice_date", "total")
    active = header.groupBy("customer_id", "bought").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total"), F.lit(0)).alias("spent"), F.max("invoice_date").alias("latest"))
    # A genre counts from the month in which the buyer first bought it; repeated lines change nothing.
    first_bought = (
        t.invoice_line.select("invoice_id", "track_id")
        .join(t.track.where("genre_id is not null").select("track_id", "genre_id"), "track_id")
        .join(header.select("invoice_id", "customer_id", "bought"), "invoice_id")
        .groupBy("customer_id", "genre_id").agg(F.min("bought").alias("bought")))
    new_genres = first_bought.groupBy("customer_id", "bought").agg(F.count(F.lit(1)).alias("new_genres"))

    in_order = Window.partitionBy("customer_id").orderBy("bought")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = active.join(new_genres, ["customer_id", "bought"], "left").select(
        "customer_id", "bought", "latest", F.lead("bought").over(in_order).alias("next_bought"), last_month.alias("last_month"),
        F.sum("orders").over(so_far).alias("orders"), money(F.sum("spent").over(so_far)).alias("total_spent"),
        F.coalesce(F.sum("new_genres").over(so_far), F.lit(0)).alias("genres")).where("bought <= last_month")
    until = F.least(F.add_months("next_bought", -1), F.col("last_month"))
    ahead = F.add_months("month", MONTHS_AHEAD)
    return states.withColumn("month", F.explode(F.sequence("bought", until, F.expr("interval 1 month")))).select(
        "customer_id", "month", "orders", "total_spent",
        calendar_days(F.last_day("month"), "latest").alias("days_since_purchase"), "genres",
        F.when(ahead <= F.col("last_month"), F.coalesce(F.col("next_bought") <= ahead, F.lit(False))).alias("buys_next"))


def win_back_offers(t: Store, months: int = 3) -> DataFrame:
    """For each lapsed buyer: the best-selling album of their favourite genre that they have nothing from.

    Lapsed buyers are those of :func:`cadenza.operators.customers.inactive_customers`
    who ever bought a track with a genre.  Each genre's albums are ranked by line
    revenue once.  A buyer's offer is the first place of that chart they do not
    hold, found from the places they hold, so buyers are never paired with albums
    they have not bought.  Ties go to the smaller id; ``album_id`` is NULL for
    buyers who have something from every album of the genre.
    Columns: customer_id, email, genre_id, album_id, title.
    """
    revenue = F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")
    catalogue = t.track.select("track_id", "album_id", "genre_id").join(t.album.select("album_id"), "album_id")
    bought = cut_lineage(
        distinct_lines(t).join(t.invoice.select("invoice_id", "customer_id"), "invoice_id")
        .groupBy("customer_id", "track_id").agg(F.sum(line_amount()).alias("revenue"))
        .join(catalogue, "track_id").groupBy("customer_id", "album_id", "genre_id").agg(revenue))
    with_genre = F.col("genre_id").isNotNull()
    chart = spread_row_number(bought.where(with_genre).groupBy("genre_id", "album_id").agg(revenue),
                              ["genre_id"], [F.col("revenue").desc(), F.col("album_id")], "place").drop("revenue")
    held = bought.join(inactive_customers(t, months).select("customer_id"), "customer_id")
    favourite = held.where(with_genre).groupBy("customer_id", "genre_id").agg(revenue).groupBy("customer_id").agg(
        F.max_by("genre_id", F.struct("revenue", -F.col("genre_id"))).alias("genre_id"))
    places = held.select("customer_id", "album_id").distinct().join(favourite, "customer_id").join(chart, ["genre_id", "album_id"])
    # The n-th place held is place n for as long as no place is left out.
    nth = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    free = places.withColumn("without_gap", F.col("place") == nth).groupBy("customer_id", "genre_id").agg(
        (F.count_if("without_gap") + 1).alias("place"))
    return (free.join(chart, ["genre_id", "place"], "left")
            .join(t.album.select("album_id", "title"), "album_id", "left")
            .join(t.buyer.select("customer_id", "email"), "customer_id")
            .select("customer_id", "email", "genre_id", "album_id", "title"))
