"""One entry point per analysis: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the store's tables as ``<name>.parquet``.
Each job reads the raw tables lazily and applies its analysis with the
default parameters; call the functions in :mod:`cadenza.operators` directly
to change a parameter or to run on tables you already hold.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import affinity, approx, churn, customers, demographics, geography, payments, products, quality, staff
from cadenza.plans.workspace import work_dir
from cadenza.sources.tables import read_store, read_table, table_path, write_table


def _store(spark: SparkSession, root: str):
    return read_store(spark, root)


def _written(spark: SparkSession, root: str, table: str, clean) -> DataFrame:
    target = work_dir(spark, "cleaned", _run_key(root))
    write_table(clean(read_table(spark, root, table)), target, table)
    return read_table(spark, target, table)


# Cleaning and data quality
def clean_employees(spark: SparkSession, root: str) -> DataFrame:
    """The employee table with missing values filled, written to the work folder and read from there."""
    return _written(spark, root, "employee", quality.clean_employees)


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """The buyer table with missing values filled, written to the work folder and read from there."""
    return _written(spark, root, "buyer", quality.clean_customers)


def clean_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The track table with missing values filled, written to the work folder and read from there."""
    return _written(spark, root, "track", quality.clean_tracks)


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_value_profile(_store(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_report(_store(spark, root))


def customer_duplicate_candidates(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_duplicate_candidates(_store(spark, root))


def billing_state_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return quality.billing_state_mismatches(_store(spark, root))


# Products and genres
def top_tracks(spark: SparkSession, root: str) -> DataFrame:
    return products.top_tracks(_store(spark, root))


def top_artist_genres(spark: SparkSession, root: str) -> DataFrame:
    return products.top_artist_genres(_store(spark, root))


def artist_sales(spark: SparkSession, root: str) -> DataFrame:
    return products.artist_sales(_store(spark, root))


def genre_sales_share(spark: SparkSession, root: str) -> DataFrame:
    return products.genre_sales_share(_store(spark, root))


def top_genre_artists(spark: SparkSession, root: str) -> DataFrame:
    return products.top_genre_artists(_store(spark, root))


def genre_sales_rank(spark: SparkSession, root: str) -> DataFrame:
    return products.genre_sales_rank(_store(spark, root))


def album_sales_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return products.album_sales_by_genre(_store(spark, root))


def country_genre_rank(spark: SparkSession, root: str) -> DataFrame:
    return products.country_genre_rank(_store(spark, root))


def genre_sales_outside_market(spark: SparkSession, root: str) -> DataFrame:
    return products.genre_sales_outside_market(_store(spark, root))


def sales_pivot(spark: SparkSession, root: str) -> DataFrame:
    return products.sales_pivot(_store(spark, root))


def best_artists_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return products.best_artists_per_genre(_store(spark, root))


def albums_to_promote(spark: SparkSession, root: str) -> DataFrame:
    return products.albums_to_promote(_store(spark, root))


def genre_market_comparison(spark: SparkSession, root: str) -> DataFrame:
    return products.genre_market_comparison(_store(spark, root))


# Geography
def customer_locations(spark: SparkSession, root: str) -> DataFrame:
    return geography.customer_locations(_store(spark, root))


def customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return geography.customers_by_country(_store(spark, root))


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    return geography.revenue_by_country(_store(spark, root))


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    return geography.revenue_by_state(_store(spark, root))


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    return geography.revenue_by_city(_store(spark, root))


def country_preferred_genres(spark: SparkSession, root: str) -> DataFrame:
    return geography.country_preferred_genres(_store(spark, root))


def country_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    return geography.country_risk_profile(_store(spark, root))


def country_customer_averages(spark: SparkSession, root: str) -> DataFrame:
    return geography.country_customer_averages(_store(spark, root))


# Customers
def top_customers_per_country(spark: SparkSession, root: str) -> DataFrame:
    return customers.top_customers_per_country(_store(spark, root))


def top_track_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return customers.top_track_per_customer(_store(spark, root))


def purchase_frequency(spark: SparkSession, root: str) -> DataFrame:
    return customers.purchase_frequency(_store(spark, root))


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.average_order_value(_store(spark, root))


def multi_genre_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.multi_genre_customers(_store(spark, root))


def recent_purchases(spark: SparkSession, root: str) -> DataFrame:
    return customers.recent_purchases(_store(spark, root))


def invoice_baskets(spark: SparkSession, root: str) -> DataFrame:
    return customers.invoice_baskets(_store(spark, root))


def customer_basket_metrics(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_basket_metrics(_store(spark, root))


def tenure_segments(spark: SparkSession, root: str) -> DataFrame:
    return customers.tenure_segments(_store(spark, root))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_lifetime_value(_store(spark, root))


def inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.inactive_customers(_store(spark, root))


def favourite_track(spark: SparkSession, root: str) -> DataFrame:
    return customers.favourite_track(_store(spark, root))


def lapsed_customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return customers.lapsed_customer_profile(_store(spark, root))


def projected_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.projected_lifetime_value(_store(spark, root))


# Churn and retention
def yearly_churn(spark: SparkSession, root: str) -> DataFrame:
    return churn.yearly_churn(_store(spark, root))


def country_yearly_churn(spark: SparkSession, root: str) -> DataFrame:
    return churn.country_yearly_churn(_store(spark, root))


def city_yearly_churn(spark: SparkSession, root: str) -> DataFrame:
    return churn.city_yearly_churn(_store(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return churn.customer_retention(_store(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return churn.cohort_retention(_store(spark, root))


def segment_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    return churn.segment_churn_risk(_store(spark, root))


# Affinity
def track_pairs(spark: SparkSession, root: str) -> DataFrame:
    return affinity.track_pairs(_store(spark, root))


def genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    return affinity.genre_affinity(_store(spark, root))


def artist_affinity(spark: SparkSession, root: str) -> DataFrame:
    return affinity.artist_affinity(_store(spark, root))


def album_affinity(spark: SparkSession, root: str) -> DataFrame:
    return affinity.album_affinity(_store(spark, root))


def basket_affinity(spark: SparkSession, root: str) -> DataFrame:
    return affinity.basket_affinity(_store(spark, root))


# Staff
def employee_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return staff.employee_hierarchy(_store(spark, root))


def support_rep_revenue(spark: SparkSession, root: str) -> DataFrame:
    return staff.support_rep_revenue(_store(spark, root))


# Approximate
def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_buyers(_store(spark, root))


def approx_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_tracks(_store(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_store(spark, root))


def support_rep_retention(spark: SparkSession, root: str) -> DataFrame:
    return staff.support_rep_retention(_store(spark, root))


# Jobs that write: outputs go to the shared work folder (see cadenza.plans.workspace),
# in a sub-folder keyed by the input location so that a rerun replaces them.
def _run_key(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]


def store_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw tables under ``root`` into the work folder; one row of counts per table."""
    from cadenza.sources.ingest import store_ingest as ingest

    return ingest(spark, root, work_dir(spark, "store_ingest", _run_key(root)))


def sales_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Write every report for the tables under ``root``; one manifest row per report."""
    from cadenza.plans.report_run import LAYOUT, sales_report_run as run

    return run(spark, root, work_dir(spark, "sales_report_run", LAYOUT, _run_key(root)))


# Models and segments
def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability per buyer; the model and held-out AUC go to the work folder."""
    from cadenza.operators import models

    return models.churn_prediction(_store(spark, root), work_dir(spark, "churn_prediction", _run_key(root)))


def lifetime_value_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predicted 12-month spend per buyer; the model and held-out errors go to the work folder."""
    from cadenza.operators import models

    return models.lifetime_value_prediction(
        _store(spark, root), work_dir(spark, "lifetime_value_prediction", _run_key(root))
    )


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    from cadenza.operators import models

    return models.customer_segments(_store(spark, root))


def track_recommendations(spark: SparkSession, root: str) -> DataFrame:
    from cadenza.operators import models

    return models.track_recommendations(_store(spark, root))


# Trends and credits
def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    from cadenza.operators import trends

    return trends.monthly_sales_trend(_store(spark, root))


def composer_sales(spark: SparkSession, root: str) -> DataFrame:
    return products.composer_sales(_store(spark, root))


def media_type_sales(spark: SparkSession, root: str) -> DataFrame:
    from cadenza.operators import trends

    return trends.media_type_sales(_store(spark, root))


def genre_yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    from cadenza.operators import trends

    return trends.genre_yearly_trend(_store(spark, root))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    from cadenza.operators import trends

    return trends.sales_cube(_store(spark, root))


def buyer_survival(spark: SparkSession, root: str) -> DataFrame:
    return churn.buyer_survival(_store(spark, root))


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Revenue forecasts, written to the work folder beside their errors on the past year."""
    from cadenza.operators import forecast

    target, store = work_dir(spark, "sales_forecast", _run_key(root)), _store(spark, root)
    forecasts = spark.read.parquet(write_table(forecast.sales_forecast(store), target, "forecasts"))
    write_table(forecast.forecast_errors(store, forecasts), target, "errors")
    return forecasts


# Payments and buyer profiles
def invoice_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return payments.invoice_reconciliation(_store(spark, root), read_table(spark, root, "payment"))


def payment_method_trends(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_method_trends(_store(spark, root), read_table(spark, root, "payment"))


def customer_demographics(spark: SparkSession, root: str) -> DataFrame:
    return demographics.customer_demographics(_store(spark, root), read_table(spark, root, "buyer_profile"))


def churn_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    return demographics.churn_risk_factors(
        _store(spark, root), read_table(spark, root, "buyer_profile"), read_table(spark, root, "payment"))


def regional_churn_factors(spark: SparkSession, root: str) -> DataFrame:
    return demographics.regional_churn_factors(_store(spark, root), read_table(spark, root, "buyer_profile"))


# Patterns
def genre_bundles(spark: SparkSession, root: str) -> DataFrame:
    from cadenza.operators import patterns

    return patterns.genre_bundles(_store(spark, root))


def purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    from cadenza.operators import patterns

    return patterns.purchase_sequences(_store(spark, root))


# Tables for others to use
def merge_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Merge repeated buyers and artists into the work folder; one row per removed record."""
    from cadenza.sources.merge_duplicates import merge_duplicate_records as merge

    return merge(spark, root, work_dir(spark, "merge_duplicate_records", _run_key(root)))


def sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Publish the wide table of sold lines in the work folder."""
    from cadenza.sources.sales_mart import publish_sales_mart

    return publish_sales_mart(spark, root, work_dir(spark, "sales_mart", _run_key(root)))


def buyer_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Buyers' states at each month's end, written to the work folder by month; a rerun replaces them."""
    from cadenza.operators import targeting

    snapshots = targeting.buyer_snapshots(_store(spark, root))
    target = table_path(work_dir(spark, "buyer_snapshots", _run_key(root)), "buyer_snapshots")
    # Every month holds all earlier buyers, so a month is dealt to several tasks.
    dealt = snapshots.repartition("month", F.pmod("customer_id", F.lit(16)))
    dealt.write.mode("overwrite").partitionBy("month").parquet(target)
    return spark.read.schema(snapshots.schema).parquet(target).select(snapshots.columns)


def win_back_offers(spark: SparkSession, root: str) -> DataFrame:
    """The mailing list for lapsed buyers, written to the work folder; a rerun replaces it."""
    from cadenza.operators import targeting

    offers = targeting.win_back_offers(_store(spark, root))
    return spark.read.schema(offers.schema).parquet(
        write_table(offers, work_dir(spark, "win_back_offers", _run_key(root)), "offers"))
