"""Reports over the hand-sized store against rows worked out by hand from its lines.

The store and the invoice added to it are made up for the tests.
"""

import datetime as dt

import pytest

from cadenza.operators import  customers, trends
from tests.compare import rows
from tests.fixture import  TRACKS, small_store


def test_media_types_share_each_year(spark):
    tracks = [{**t, "media_type_id": 1 if t["track_id"] < 3 else 2} for t in TRACKS]
    got = trends.media_type_sales(small_store(spark, track=tracks))
    assert rows(got.select("media_type_id", "year", "revenue", "units", "lines", "revenue_share_pct").collect()) == [
        (1, 2017, 7.0, 5, 4, 70.0), (1, 2020, 3.0, 2, 2, 30.0), (2, 2017, 3.0, 1, 1, 30.0), (2, 2020, 7.0, 2, 2, 70.0)]


def test_first_and_last_purchase(spark):
    got = customers.customer_basket_metrics(small_store(spark)).where("customer_id = 1").first()
    assert (got["first_purchase"], got["last_purchase"]) == (dt.datetime(2017, 1, 1), dt.datetime(2020, 5, 31))
