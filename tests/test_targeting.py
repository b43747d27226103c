"""Buyer snapshots, win-back offers and regional factors on rows worked out by hand.  All names and amounts are made up."""

import datetime as dt
import math

from cadenza import jobs
from cadenza.operators.demographics import regional_churn_factors
from cadenza.operators.targeting import buyer_snapshots, win_back_offers
from cadenza.sources.tables import OPTIONAL_SCHEMAS
from tests.compare import rows
from tests.fixture import d, m, small_store


def invoice(invoice_id, customer_id, day, total="1.00"):
    return {"invoice_id": invoice_id, "customer_id": customer_id, "invoice_date": d(day), "total": total and m(total)}


def test_snapshots_know_only_what_was_known(spark):
    # The latest invoice is of June, so May is the last complete month.  Buyer 3 starts in June and has no row.
    bought = [invoice(1, 1, "2020-01-31T23:59:59"), invoice(2, 1, "2020-03-01", None), invoice(3, 1, "2020-06-02"),
              invoice(4, 2, "2020-05-10", None), invoice(5, 3, "2020-06-30")]
    t = small_store(spark, invoice=bought, extra_lines=[(60, 4, 999, "1.00", 1)])
    # Invoice 1 has tracks of genres 1, 2 and 1; invoice 2 adds genre 3; invoice 4 has genre 2 and an unknown track.
    found = {(r.customer_id, r.month.month): tuple(r)[2:] for r in buyer_snapshots(t).collect()}
    assert found == {
        (1, 1): (1, m("1.00"), 0, 2, True), (1, 2): (1, m("1.00"), 29, 2, True), (1, 3): (2, m("1.00"), 30, 3, None),
        (1, 4): (2, m("1.00"), 60, 3, None), (1, 5): (2, m("1.00"), 91, 3, None), (2, 5): (1, m("0.00"), 21, 1, None)}


def test_written_tables_are_replaced(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (jobs.buyer_snapshots, jobs.win_back_offers):
        first = rows(job(spark, root).collect())
        assert first and rows(job(spark, root).collect()) == first


def test_offers_skip_albums_the_buyer_has_something_from(spark):
    # Genre 1 sells albums 1 (9.00), 2 (8.00), 3 (7.00).  Buyer 4 bought lately and keeps the others lapsed.
    tracks = [{"track_id": 10 * a + g, "album_id": a, "genre_id": g or None} for a in (1, 2, 3) for g in (0, 1, 2)]
    tracks.append({"track_id": 99, "album_id": 77, "genre_id": 1})  # of an album that is missing
    bought = [invoice(i, i, "2020-01-01") for i in (1, 2, 3, 5)] + [invoice(4, 4, "2020-12-31")]
    lines = [(4, 11, "9.00"), (4, 21, "5.00"), (4, 31, "6.00"), (4, 99, "50.00"),
             (1, 21, "1.00"), (1, 10, None),               # holds 2, and 1 by a track without genre: offered 3
             (2, 21, "2.00"), (2, 22, "2.00"),             # two genres tie: the smaller; offered 1
             (3, 11, None), (3, 21, None), (3, 31, "1.00"),  # holds all three: no album left
             (5, 20, "4.00")]                              # nothing with a genre: no row
    t = small_store(spark, invoice=bought, track=tracks, invoice_line=[
        {"invoice_line_id": n, "invoice_id": i, "track_id": track, "unit_price": price and m(price), "quantity": 1}
        for n, (i, track, price) in enumerate(lines)])
    found = {r.customer_id: (r.genre_id, r.album_id, r.title) for r in win_back_offers(t).collect()}
    assert found == {1: (1, 3, "Third"), 2: (1, 1, "First"), 3: (1, None, None)}


def test_regional_factors(spark):
    # Cities A, B and C have 1 of 2, 0 of 1 and 1 of 1 buyers at risk.  Everybody ordered once by then.
    cities = {1: "A", 2: "A", 3: "B", 4: "C"}
    buyers = [{"customer_id": c, "country": "USA", "city": city} for c, city in cities.items()]
    old = [invoice(c, c, "2019-01-01", f"{c}.00") for c in cities]
    t = small_store(spark, buyer=buyers, invoice=old + [invoice(11, 1, "2020-06-01", "9.00"), invoice(13, 3, "2020-06-01", "9.00")])
    people = [(1, dt.date(1980, 6, 1), " Female"), (2, dt.date(1980, 6, 2), None), (3, dt.date(2000, 1, 1), "male"), (4, dt.date(1900, 1, 1), "")]
    found = {r.factor: (r.regions, r.correlation) for r in regional_churn_factors(t, spark.createDataFrame(people, OPTIONAL_SCHEMAS["buyer_profile"])).collect()}
    assert {f: n for f, (n, _) in found.items()} == {"age": 2, "female": 2, "spend": 3, "orders": 3}
    assert found["orders"][1] is None and math.isclose(found["age"][1], 1) and math.isclose(found["female"][1], 1)
    # Churn 0.5, 0, 1 against mean spend 1.5, 3, 4.
    assert math.isclose(found["spend"][1], 0.5 / math.sqrt(0.5 * (19 / 6)))
    nobody = regional_churn_factors(small_store(spark, invoice=[]), spark.createDataFrame([], OPTIONAL_SCHEMAS["buyer_profile"]))
    assert {tuple(r) for r in nobody.collect()} == {(f, 0, None) for f in ("age", "female", "spend", "orders")}
