"""Approximate answers that stay cheap at any scale.

* :func:`approx_distinct_buyers` merges HyperLogLog sketches: each task
  ships one small sketch per group instead of every buyer id.
* :func:`approx_order_value_quantiles` uses Spark's ``percentile_approx``
  (a mergeable quantile summary); every returned value is an actual order
  value whose rank is within ``1 / accuracy`` of the requested one.
* :func:`approx_top_tracks` finds heavy hitters from per-track line counts;
  partial aggregation reduces each task to at most one row per track, so
  the exact share costs no more than a sketch would and is reported as the
  estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.plans.facts import basket_totals, distinct_lines
from cadenza.sources.tables import Store

#: HLL sketch size, log2 of the number of buckets: 2**14 buckets give a
#: relative standard error near 0.8%, and small groups are counted exactly
#: (the sketch keeps the raw hashed ids until it fills up).
HLL_LG_K = 14

#: Accuracy of ``percentile_approx``: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers(t: Store, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct buyers per (billing country, calendar year).

    Columns: billing_country, year, buyers_estimate.
    """
    return (
        t.invoice.groupBy("billing_country", F.year("invoice_date").alias("year"))
        .agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))
        .select(
            "billing_country",
            F.col("year").cast("int"),
            F.hll_sketch_estimate("sketch").cast("double").alias("buyers_estimate"),
        )
    )


def approx_top_tracks(t: Store, phi: float = 0.01) -> DataFrame:
    """Tracks holding at least ``phi`` of all (de-duplicated) invoice lines.

    Columns: track_id, share_estimate.
    """
    lines = distinct_lines(t)
    per_track = lines.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    share = F.col("n").cast("double") / total.cast("double")
    return per_track.select("track_id", share.alias("share_estimate")).where(F.col("share_estimate") >= phi)


def approx_order_value_quantiles(t: Store, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per billing country.

    Order value is the invoice's line revenue; invoices without lines, lines
    without a header and NULL values are left out.
    Columns: billing_country, orders, p50, p90, p99.
    """
    values = (
        basket_totals(distinct_lines(t))
        .where(F.col("invoice_total").isNotNull())
        .join(t.invoice.select("invoice_id", "billing_country"), "invoice_id")
    )
    q = values.groupBy("billing_country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("invoice_total").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "billing_country",
        "orders",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
