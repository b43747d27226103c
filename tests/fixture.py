"""A hand-sized store whose rows sit on the edges of the analyses.

All names, places and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from cadenza.sources.tables import SCHEMAS, Store


def _rows(name: str, rows: list[dict]) -> list[tuple]:
    cols = [f.name for f in SCHEMAS[name].fields]
    return [tuple(r.get(c) for c in cols) for r in rows]


def d(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def m(s: str) -> Decimal:
    return Decimal(s)


EMPLOYEES = [
    {"employee_id": 1, "reports_to": None, "first_name": "Eve", "last_name": "Top"},
    {"employee_id": 2, "reports_to": 1, "first_name": "Max", "last_name": "Mid"},
    {"employee_id": None, "reports_to": None},
]

BUYERS = [
    {"customer_id": 1, "first_name": "Ann", "last_name": "Lee", "company": "Acme", "city": "Fresno", "state": "CA",
     "country": "USA", "phone": "555-0100", "support_rep_id": 2},
    {"customer_id": 2, "first_name": "Bo", "last_name": "Kim", "city": "London", "country": "USA", "support_rep_id": 2},
    {"customer_id": 3, "first_name": "Cy", "last_name": "Roy", "city": "London", "state": "ON", "country": "Canada",
     "phone": "555-0101", "fax": "555-0102"},
    {"customer_id": 4, "first_name": "Di", "last_name": "Fox", "city": "Ottawa", "state": "ON", "country": "Canada"},
]

INVOICES = [
    {"invoice_id": 1, "customer_id": 1, "invoice_date": d("2017-01-01"), "billing_city": "Fresno", "billing_state": "CA",
     "billing_country": "USA", "total": m("6.00")},
    {"invoice_id": 2, "customer_id": 1, "invoice_date": d("2020-05-31"), "billing_city": "Fresno", "billing_state": "CA",
     "billing_country": "USA", "total": m("7.00")},
    {"invoice_id": 3, "customer_id": 2, "invoice_date": d("2017-06-01"), "billing_city": "London", "billing_state": "OH",
     "billing_country": "USA", "total": m("2.00")},
    {"invoice_id": 4, "customer_id": 3, "invoice_date": d("2017-02-24"), "billing_city": "London", "billing_state": "ON",
     "billing_country": "Canada", "total": m("2.00")},
    {"invoice_id": 5, "customer_id": 3, "invoice_date": d("2020-02-29"), "billing_city": "London", "billing_state": "ON",
     "billing_country": "Canada", "total": m("3.00")},
]

LINES = [
    (1, 1, 1, "1.00", 1), (2, 1, 2, "2.00", 1), (3, 1, 3, "3.00", 1),
    (4, 2, 1, "1.00", 1), (5, 2, 2, "2.00", 1), (6, 2, 4, "4.00", 1),
    (7, 3, 1, "1.00", 2), (8, 4, 2, "2.00", 1), (9, 5, 3, "3.00", 1),
]

TRACKS = [
    {"track_id": 1, "name": "T1", "album_id": 1, "genre_id": 1, "composer": "Elm"},
    {"track_id": 2, "name": "T2", "album_id": 2, "genre_id": 2},
    {"track_id": 3, "name": "T3", "album_id": 1, "genre_id": 1, "composer": "Elm"},
    {"track_id": 4, "name": "T4", "album_id": 2, "genre_id": 3},
    {"track_id": 5, "name": "T5", "album_id": 3, "genre_id": 1, "composer": "Fir"},
]

ALBUMS = [{"album_id": 1, "title": "First", "artist_id": 1}, {"album_id": 2, "title": "Second", "artist_id": 2},
          {"album_id": 3, "title": "Third", "artist_id": 3}]
ARTISTS = [{"artist_id": 1, "name": "Ash"}, {"artist_id": 2, "name": "Birch"}, {"artist_id": 3, "name": "Cedar"}]
GENRES = [{"genre_id": 1, "name": "Rock"}, {"genre_id": 2, "name": "Jazz"}, {"genre_id": 3, "name": "Folk"}]


def small_store(spark: SparkSession, extra_lines: list[tuple] = (), **overrides) -> Store:
    lines = [
        {"invoice_line_id": a, "invoice_id": b, "track_id": c, "unit_price": m(p) if p is not None else None, "quantity": q}
        for a, b, c, p, q in [*LINES, *extra_lines]
    ]
    data = {
        "employee": EMPLOYEES, "buyer": BUYERS, "invoice": INVOICES, "invoice_line": lines,
        "track": TRACKS, "album": ALBUMS, "artist": ARTISTS, "genre": GENRES,
    }
    data.update(overrides)
    frames = {n: spark.createDataFrame(_rows(n, rows), SCHEMAS[n]) for n, rows in data.items()}
    return Store(**frames)
