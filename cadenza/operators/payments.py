"""Payments: do they and the lines add up to the invoices, and how do buyers pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import money, normalised, ratio
from cadenza.plans.facts import basket_totals, distinct_lines
from cadenza.sources.tables import Store


def payment_method(method: str | Column = "method") -> Column:
    """The method of a payment as one spelling; NULL if missing or blank."""
    return normalised(method)


def invoice_reconciliation(t: Store, payment: DataFrame) -> DataFrame:
    """Invoices whose total, lines and payments disagree, or that have no header.

    Considers every invoice_id that a header, a line or a payment names.  The
    three tables are stacked and summed per invoice_id, which combines rows
    before one shuffle and needs no outer joins.  NULL prices and amounts add
    nothing.  Columns: invoice_id, has_header, total, line_total, paid.
    """
    nothing = F.lit(None)
    header = t.invoice.select("invoice_id", F.lit(True).alias("header"), "total", nothing.alias("line"), nothing.alias("payment"))
    lines = basket_totals(distinct_lines(t)).select(
        "invoice_id", F.lit(False).alias("header"), nothing.alias("total"), F.col("invoice_total").alias("line"), nothing.alias("payment"))
    paid = payment.select(
        "invoice_id", F.lit(False).alias("header"), nothing.alias("total"), nothing.alias("line"), F.col("amount").alias("payment"))
    sums = header.unionByName(lines).unionByName(paid).where("invoice_id is not null").groupBy("invoice_id").agg(
        F.max("header").alias("has_header"),
        F.max("total").alias("total"),
        money(F.coalesce(F.sum("line"), F.lit(0))).alias("line_total"),
        money(F.coalesce(F.sum("payment"), F.lit(0))).alias("paid"))
    return sums.where("total is null or total <> line_total or total <> paid")


def payment_method_trends(t: Store, payment: DataFrame) -> DataFrame:
    """Per calendar year and payment method: payments, buyers, amount, share, and buyers who prefer the method.

    A buyer prefers the known method they paid with most often that year; tied
    methods each count the buyer.  An unknown method is a group of its own,
    preferred by nobody.  Everything is counted from one row per year, buyer
    and method.
    Columns: year, method, payments, buyers, amount, payment_share, preferred_by.
    """
    header = t.invoice.select("invoice_id", "customer_id", F.year("invoice_date").alias("year"))
    used = payment.join(header, "invoice_id").groupBy("year", "customer_id", payment_method().alias("method")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    known = F.when(F.col("method").isNotNull(), F.col("payments"))
    most = F.max(known).over(Window.partitionBy("year", "customer_id"))
    per_method = used.withColumn("preferred", (known == most) & F.col("customer_id").isNotNull()).groupBy("year", "method").agg(
        F.sum("payments").alias("payments"), F.count("customer_id").alias("buyers"), F.sum("amount").alias("amount"),
        F.count_if("preferred").alias("preferred_by"))
    return per_method.select(
        "year", "method", "payments", "buyers", money(F.coalesce("amount", F.lit(0))).alias("amount"),
        ratio("payments", F.sum("payments").over(Window.partitionBy("year"))).alias("payment_share"), "preferred_by")
