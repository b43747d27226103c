"""Sales over time: monthly revenue, orders and buyers with the change from the month before,
the yearly revenue of each media type (format), and each genre's yearly revenue, share and rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import line_amount, money, ratio
from cadenza.plans.facts import basket_totals, dealt, distinct_lines, invoice_tasks
from cadenza.sources.tables import Store


def monthly_sales_trend(t: Store) -> DataFrame:
    """Per calendar month with sales: line revenue, orders, distinct buyers and month-on-month change.

    Lines are summed per invoice (partially, before the shuffle), then
    per (month, buyer), so the distinct-buyer count is a plain count of
    pre-aggregated rows.  ``revenue_change_pct`` compares with the previous
    month that had sales (NULL for the first, or when that month's revenue
    is 0 or NULL).
    Columns: month (first day, DATE), revenue, orders, buyers,
    previous_revenue, revenue_change_pct.
    """
    per_invoice = basket_totals(distinct_lines(t)).join(
        t.invoice.select("invoice_id", "customer_id", F.trunc("invoice_date", "month").alias("month")),
        "invoice_id",
    )
    per_buyer = per_invoice.groupBy("month", "customer_id").agg(
        F.sum("invoice_total").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    per_month = per_buyer.groupBy("month").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.count("customer_id").alias("buyers"),
    )
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return per_month.select(
        "month",
        money("revenue").alias("revenue"),
        F.col("orders").cast("bigint"),
        F.col("buyers").cast("bigint"),
        money(prev).alias("previous_revenue"),
        (ratio(F.col("revenue") - prev, prev) * 100).alias("revenue_change_pct"),
    )


def media_type_sales(t: Store) -> DataFrame:
    """Per media type and calendar year: line revenue, units, lines and share of the year's revenue.

    Follows the move between formats (compressed files, protected files,
    video, ...).  Lines need a known invoice and track; the media type is
    the track's ``media_type_id``.  Lines are aggregated to (track, year)
    before the catalogue join, so a best-selling track collapses inside
    each task, and the share is a window over the small per-type result.
    ``revenue_share_pct`` is 100 * revenue / all media types' revenue that
    year (NULL when that is 0 or NULL).
    Columns: media_type_id, year, revenue, units, lines, revenue_share_pct.
    """
    lines = distinct_lines(t).join(
        t.invoice.select("invoice_id", F.year("invoice_date").alias("year")), "invoice_id"
    )
    per_track = lines.groupBy("year", "track_id").agg(
        F.sum(line_amount()).alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    per_type = (
        per_track.join(t.track.select("track_id", "media_type_id"), "track_id")
        .groupBy("media_type_id", "year")
        .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.sum("lines").alias("lines"))
    )
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return per_type.select(
        "media_type_id",
        F.col("year").cast("int"),
        money("revenue").alias("revenue"),
        F.col("units").cast("bigint"),
        F.col("lines").cast("bigint"),
        (ratio("revenue", year_total) * 100).alias("revenue_share_pct"),
    )


def genre_yearly_trend(t: Store) -> DataFrame:
    """Per genre and calendar year: line revenue, units, share and rank in that year, and change.

    Shows how genre preferences move over time.  Lines need a known invoice
    and a track with a known genre.  Lines are aggregated to (year, track)
    first, so a best-selling track collapses inside each task before the
    catalogue join; the shares, ranks and year-on-year changes are windows
    over the small per-(genre, year) result.  ``year_rank`` ranks genres by
    revenue within the year (1 = best, ties share a rank, NULL revenue
    last).  ``previous_revenue`` is the genre's revenue in its previous
    year with sales; ``revenue_change_pct`` is NULL when that is missing, 0
    or NULL.
    Columns: genre_id, genre_name, year, revenue, units, revenue_share_pct,
    year_rank, previous_revenue, revenue_change_pct.
    """
    lines = distinct_lines(t).join(
        t.invoice.select("invoice_id", F.year("invoice_date").alias("year")), "invoice_id"
    )
    per_track = lines.groupBy("year", "track_id").agg(
        F.sum(line_amount()).alias("revenue"),
        F.sum("quantity").alias("units"),
    )
    genres = t.track.select("track_id", "genre_id").join(
        t.genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id"
    )
    per_genre = (
        per_track.join(genres, "track_id")
        .groupBy("genre_id", "genre_name", "year")
        .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    )
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    year_rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc_nulls_last("revenue")))
    prev = F.lag("revenue").over(Window.partitionBy("genre_id", "genre_name").orderBy("year"))
    return per_genre.select(
        "genre_id",
        "genre_name",
        F.col("year").cast("int"),
        money("revenue").alias("revenue"),
        F.col("units").cast("bigint"),
        (ratio("revenue", year_total) * 100).alias("revenue_share_pct"),
        year_rank.cast("int").alias("year_rank"),
        money(prev).alias("previous_revenue"),
        (ratio(F.col("revenue") - prev, prev) * 100).alias("revenue_change_pct"),
    )


def sales_cube(t: Store) -> DataFrame:
    """Revenue, units, orders and buyers by year, billing country and genre, with subtotals at every level.

    ``by_year``, ``by_country`` and ``by_genre`` tell which attributes a row is
    split by, and so a total from a missing value.  An invoice has one year,
    country and buyer but many genres, so levels with and without genre are
    built from two tables of one row per buyer each.  Orders then add up.
    Many lines are dealt by invoice and then by buyer: each buyer is in one
    task, so counting them as distinct needs no further shuffle.
    Columns: by_year, by_country, by_genre, sale_year, billing_country,
    genre_id, revenue, units, orders, buyers.
    """
    tasks = invoice_tasks(t.invoice_line)
    header = t.invoice.select("invoice_id", "customer_id", F.year("invoice_date").alias("sale_year"), "billing_country")
    # A track listed twice counts twice.
    genres = t.track.groupBy("track_id", "genre_id").agg(F.count(F.lit(1)).alias("listed"))
    if tasks is not None:  # hash tables: the many sales of a best seller stream past them and are never sorted
        header, genres = header.hint("shuffle_hash"), genres.hint("shuffle_hash")
    sold = dealt(t.invoice_line.join(genres, "track_id", "left"), tasks, "invoice_id")
    listed = F.coalesce("listed", F.lit(1))
    of_invoice = dealt(
        distinct_lines(t.with_tables(invoice_line=sold)).groupBy("invoice_id", "genre_id")
        .agg(F.sum(line_amount() * listed).alias("revenue"), F.sum(F.col("quantity") * listed).alias("units"))
        .join(header, "invoice_id"), tasks, "customer_id")
    sums = [F.sum("revenue").alias("revenue"), F.sum("units").alias("units")]
    buyer = ["sale_year", "billing_country", "customer_id"]
    orders = F.count(F.lit(1)).alias("orders")
    with_genre = of_invoice.groupBy(*buyer, "genre_id").agg(*sums, orders)
    without = of_invoice.groupBy(*buyer, "invoice_id").agg(*sums).groupBy(*buyer).agg(*sums, orders)
    levels = F.array(*[F.struct(F.lit(y).alias("by_year"), F.lit(c).alias("by_country")) for y in (True, False) for c in (True, False)])

    def subtotals(per_buyer: DataFrame, by_genre: bool, genre: Column) -> DataFrame:
        rows = per_buyer.withColumn("level", F.explode(levels)).select(
            "level.by_year", "level.by_country", F.lit(by_genre).alias("by_genre"),
            F.when(F.col("level.by_year"), F.col("sale_year")).alias("sale_year"),
            F.when(F.col("level.by_country"), F.col("billing_country")).alias("billing_country"),
            genre.alias("genre_id"), "customer_id", "revenue", "units", "orders")
        keys = ["by_year", "by_country", "by_genre", "sale_year", "billing_country", "genre_id"]
        totals = [*sums, F.sum("orders").alias("orders")]
        return rows.groupBy(*keys, "customer_id").agg(*totals).groupBy(*keys).agg(*totals, F.count("customer_id").alias("buyers"))

    return subtotals(with_genre, True, F.col("genre_id")).unionByName(subtotals(without, False, F.lit(None).cast("bigint"))).select(
        "by_year", "by_country", "by_genre", "sale_year", "billing_country", "genre_id",
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"), F.coalesce("units", F.lit(0)).alias("units"), "orders", "buyers")
