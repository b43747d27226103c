"""The batch report run: clean the store once, then write every sales report.

Layout under the output root::

    clean/<table>.parquet              cleaned tables (see cadenza.sources.ingest)
    clean/market/<table>.parquet       the market's invoices and their lines
    reports/<report>/                  one Parquet folder per report
    manifest/report_name=<report>/     one row per finished report: row_count

A report's manifest entry is written only after its folder is written, so
a run that stops part-way is resumed by calling it again: finished reports
are skipped and the rest are computed.  The cleaned tables are rewritten
only while the manifest is still empty.

Reports are independent Spark jobs, so several are submitted at once from a
small pool of driver threads; every report and manifest entry has its own
folder, so concurrent writes never share an output path.

Reports run on the cleaned tables (whose lines are already de-duplicated,
so no report repeats that shuffle), except the two profiles of the raw
data -- missing values and repeated keys -- which by definition describe
the raw tables.  Reports on the market alone share its invoices and lines,
which are picked once.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import affinity, churn, customers, geography, products, quality, staff
from cadenza.sources.ingest import store_ingest
from cadenza.sources.tables import Store, check_tables, read_store, read_table, tables_fingerprint, write_table

#: Reports of the run: name -> function of (store, market).
REPORTS: dict[str, Callable[[Store, str], DataFrame]] = {
    "clean_employees": lambda t, m: quality.clean_employees(t.employee),
    "clean_customers": lambda t, m: quality.clean_customers(t.buyer),
    "clean_tracks": lambda t, m: quality.clean_tracks(t.track),
    "missing_value_profile": lambda t, m: quality.missing_value_profile(t),
    "duplicate_report": lambda t, m: quality.duplicate_report(t),
    "customer_duplicate_candidates": lambda t, m: quality.customer_duplicate_candidates(t),
    "billing_state_mismatches": lambda t, m: quality.billing_state_mismatches(t),
    "top_tracks": lambda t, m: products.top_tracks(t, m),
    "top_artist_genres": lambda t, m: products.top_artist_genres(t, m),
    "artist_sales": lambda t, m: products.artist_sales(t, m),
    "genre_sales_share": lambda t, m: products.genre_sales_share(t, m),
    "top_genre_artists": lambda t, m: products.top_genre_artists(t, m),
    "genre_sales_rank": lambda t, m: products.genre_sales_rank(t, m),
    "album_sales_by_genre": lambda t, m: products.album_sales_by_genre(t, m),
    "country_genre_rank": lambda t, m: products.country_genre_rank(t, m),
    "genre_sales_outside_market": lambda t, m: products.genre_sales_outside_market(t, m),
    "best_artists_per_genre": lambda t, m: products.best_artists_per_genre(t, m),
    "albums_to_promote": lambda t, m: products.albums_to_promote(t, m),
    "genre_market_comparison": lambda t, m: products.genre_market_comparison(t, m),
    "customer_locations": lambda t, m: geography.customer_locations(t),
    "customers_by_country": lambda t, m: geography.customers_by_country(t),
    "revenue_by_country": lambda t, m: geography.revenue_by_country(t),
    "revenue_by_state": lambda t, m: geography.revenue_by_state(t),
    "revenue_by_city": lambda t, m: geography.revenue_by_city(t),
    "country_risk_profile": lambda t, m: geography.country_risk_profile(t),
    "country_customer_averages": lambda t, m: geography.country_customer_averages(t),
    "top_customers_per_country": lambda t, m: customers.top_customers_per_country(t),
    "top_track_per_customer": lambda t, m: customers.top_track_per_customer(t),
    "purchase_frequency": lambda t, m: customers.purchase_frequency(t),
    "average_order_value": lambda t, m: customers.average_order_value(t),
    "multi_genre_customers": lambda t, m: customers.multi_genre_customers(t),
    "recent_purchases": lambda t, m: customers.recent_purchases(t),
    "invoice_baskets": lambda t, m: customers.invoice_baskets(t),
    "customer_basket_metrics": lambda t, m: customers.customer_basket_metrics(t),
    "tenure_segments": lambda t, m: customers.tenure_segments(t),
    "customer_lifetime_value": lambda t, m: customers.customer_lifetime_value(t),
    "inactive_customers": lambda t, m: customers.inactive_customers(t),
    "favourite_track": lambda t, m: customers.favourite_track(t),
    "lapsed_customer_profile": lambda t, m: customers.lapsed_customer_profile(t),
    "projected_lifetime_value": lambda t, m: customers.projected_lifetime_value(t),
    "yearly_churn": lambda t, m: churn.yearly_churn(t),
    "country_yearly_churn": lambda t, m: churn.country_yearly_churn(t),
    "city_yearly_churn": lambda t, m: churn.city_yearly_churn(t),
    "customer_retention": lambda t, m: churn.customer_retention(t),
    "segment_churn_risk": lambda t, m: churn.segment_churn_risk(t),
    "track_pairs": lambda t, m: affinity.track_pairs(t),
    "genre_affinity": lambda t, m: affinity.genre_affinity(t),
    "artist_affinity": lambda t, m: affinity.artist_affinity(t),
    "album_affinity": lambda t, m: affinity.album_affinity(t),
    "basket_affinity": lambda t, m: affinity.basket_affinity(t),
    "employee_hierarchy": lambda t, m: staff.employee_hierarchy(t),
    "support_rep_revenue": lambda t, m: staff.support_rep_revenue(t),
    "support_rep_retention": lambda t, m: staff.support_rep_retention(t),
}

#: Version of the folder layout above; part of the default output location, so a
#: run never resumes from folders written in an older layout.
LAYOUT = "v3"

#: Reports that describe the raw tables rather than the cleaned ones.
RAW_REPORTS = frozenset({"missing_value_profile", "duplicate_report"})

#: Reports that read no invoices or lines of other markets.
MARKET_REPORTS = frozenset({
    "top_tracks", "top_artist_genres", "artist_sales", "genre_sales_share", "top_genre_artists", "genre_sales_rank",
    "album_sales_by_genre", "best_artists_per_genre", "albums_to_promote",
})


def _market_store(spark: SparkSession, cleaned: Store, market: str, root: str) -> Store:
    """The cleaned store with only the market's invoices and their lines, written under ``root``."""
    write_table(cleaned.invoice.where(F.col("billing_country") == F.lit(market)), root, "invoice")
    invoice = read_table(spark, root, "invoice")
    write_table(cleaned.invoice_line.join(invoice.select("invoice_id"), "invoice_id", "left_semi"), root, "invoice_line")
    return cleaned.with_tables(invoice=invoice, invoice_line=read_table(spark, root, "invoice_line"))


def _finished(spark: SparkSession, out_root: str, run: str) -> DataFrame | None:
    """Manifest rows of reports written for this market and input."""
    try:
        rows = spark.read.schema("row_count bigint, run string, report_name string").parquet(f"{out_root}/manifest")
    except AnalysisException:
        return None
    return rows.where(F.col("run") == F.lit(run))


def _run_one(spark: SparkSession, name: str, store: Store, market: str, out_root: str, run: str) -> None:
    path = f"{out_root}/reports/{name}"
    REPORTS[name](store, market).write.mode("overwrite").parquet(path)
    count = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).withColumn("run", F.lit(run))
    count.write.mode("overwrite").parquet(f"{out_root}/manifest/report_name={name}")


def sales_report_run(spark: SparkSession, raw_root: str, out_root: str, market: str = "USA",
                     reports: list[str] | None = None, parallelism: int = 4) -> DataFrame:
    """Clean the store and write every report; returns the manifest (report_name, row_count).

    ``parallelism`` reports are computed at a time.  A rerun skips reports
    that are finished for the same market and the same input files; with
    another market or changed files every report is written anew.
    """
    check_tables(spark, raw_root)
    run = f"{market}|{tables_fingerprint(spark, raw_root)}"
    out_root = out_root.rstrip("/")
    names = list(reports or REPORTS)
    manifest = _finished(spark, out_root, run)
    done = set() if manifest is None else {r.report_name for r in manifest.select("report_name").collect()}
    clean_root = f"{out_root}/clean"
    if not done:
        store_ingest(spark, raw_root, clean_root).collect()
    cleaned = read_store(spark, clean_root, lines_distinct=True)
    raw = read_store(spark, raw_root)
    todo = [n for n in names if n not in done]
    stores = dict.fromkeys(todo, cleaned) | dict.fromkeys(RAW_REPORTS, raw)
    if MARKET_REPORTS.intersection(todo):
        stores |= dict.fromkeys(MARKET_REPORTS, _market_store(spark, cleaned, market, f"{clean_root}/market"))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(_run_one, spark, n, stores[n], market, out_root, run) for n in todo]
        for f in futures:
            f.result()
    return _finished(spark, out_root, run).where(F.col("report_name").isin(names)).select(
        F.col("report_name").cast("string"), F.col("row_count").cast("bigint")
    )
