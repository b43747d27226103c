"""Shared sub-plans over the sales fact (``invoice_line``) and its header.

Every line-based analysis starts from :func:`distinct_lines`, which removes
rows loaded twice.  It de-duplicates with a partial aggregation before any
shuffle: copies of one line collapse inside each scan task, so even a line
repeated a very large number of times sends at most one copy per task over
the network.  Grouping or joining on ``invoice_id`` afterwards shuffles the
distinct lines once more; sums per invoice aggregate partially first, and a
very large invoice in a join is split by adaptive execution's skew handling.
``track_id`` is heavily skewed too (one best seller can hold a large share
of all lines), so reports aggregate to track grain before joining the
catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import line_amount
from cadenza.sources.tables import Store


def distinct_lines(store: Store) -> DataFrame:
    """Invoice lines with identical rows kept once.

    Planned as a hash aggregate on all columns, partial before the shuffle,
    so repeated rows are dropped where they are read.
    """
    lines = store.invoice_line
    if store.lines_distinct:
        return lines
    return lines.dropDuplicates()


#: Lines that a task gets at most where many lines meet their invoices.
LINES_PER_TASK = 1_000_000


def invoice_tasks(lines: DataFrame) -> int | None:
    """Into how many tasks to shuffle ``lines`` by invoice; None for few lines, which Spark may deal as it likes.

    Lines compress so well that Spark, which sizes tasks by compressed bytes,
    would give one task many millions of them.  The count reads no columns.
    """
    spark = lines.sparkSession
    tasks = lines.count() // LINES_PER_TASK + 1
    if tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` into ``tasks`` tasks, as :func:`invoice_tasks` gives them; unchanged for None."""
    return rows if tasks is None else rows.repartition(tasks, *keys)


def dealt_lines(store: Store, *keys: str) -> DataFrame:
    """Distinct lines, where there are many dealt by ``keys`` first.

    Comparing lines where they are read would keep nearly all lines of a large
    file in the memory of one task.  Grouping by ``keys`` needs no further shuffle.
    """
    lines = dealt(store.invoice_line, invoice_tasks(store.invoice_line), *keys)
    return distinct_lines(store.with_tables(invoice_line=lines))


def basket_totals(lines: DataFrame) -> DataFrame:
    """Per invoice found in ``lines``: number of lines and line revenue.

    ``invoice_total`` sums ``unit_price * quantity``; NULL prices add
    nothing, and it is NULL when every price of the invoice is NULL.
    """
    return lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("items_per_invoice"),
        F.sum(line_amount()).alias("invoice_total"),
    )


def lines_with_header(store: Store, *header_cols: str) -> DataFrame:
    """De-duplicated lines joined (inner) to their invoice header.

    Lines without a header and headers without lines drop out.  Only
    ``header_cols`` of the header are carried, so the scan of ``invoice``
    reads just those columns.
    """
    header = store.invoice.select("invoice_id", *header_cols)
    return distinct_lines(store).join(header, "invoice_id")


def market_lines(store: Store, market: str, *header_cols: str) -> DataFrame:
    """Lines of invoices billed to ``market`` (byte-for-byte; NULL never matches).

    The market's lines are picked before repeated lines are dropped, so only
    they are compared, and where the lines are shuffled it is by invoice, once
    for both joins and the comparison.  There the joins keep the market's
    headers in a hash table; merging would sort all the lines in memory.
    """
    cols = list(dict.fromkeys(("billing_country", *header_cols)))
    header = (
        store.invoice.where(F.col("billing_country") == F.lit(market))
        .select("invoice_id", *cols)
    )
    lines, ids = store.invoice_line, header.select("invoice_id")
    tasks = invoice_tasks(lines)
    if tasks is not None:
        lines = lines.repartition(tasks, "invoice_id")
        header, ids = header.hint("shuffle_hash"), ids.hint("shuffle_hash")
    if not store.lines_distinct:
        if tasks is None:
            picked = lines.join(ids, "invoice_id", "left_semi")
        else:  # Spark would move a semi-join to before the shuffle; lines that a repeated id repeats are dropped below
            picked = lines.join(ids, "invoice_id").select(lines.columns)
        lines = distinct_lines(store.with_tables(invoice_line=picked))
    return lines.join(header, "invoice_id")


def line_revenue_by_track(lines: DataFrame, *keys: str) -> DataFrame:
    """Line revenue (``unit_price * quantity``) per track and optional keys."""
    return lines.groupBy(*keys, "track_id").agg(F.sum(line_amount()).alias("revenue"))


def track_catalogue(store: Store, with_album: bool = False, with_artist: bool = False,
                    with_genre: bool = False) -> DataFrame:
    """Tracks with their album, artist and genre attributes attached.

    Each requested attribute is an inner join, so tracks whose album,
    artist or genre is missing drop out, as the analyses require.
    """
    t = store.track.select("track_id", "album_id", "genre_id", F.col("name").alias("track_name"))
    if with_album or with_artist:
        t = t.join(store.album.select("album_id", "title", "artist_id"), "album_id")
    if with_artist:
        t = t.join(store.artist.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
    if with_genre:
        t = t.join(store.genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id")
    return t


def with_catalogue(store: Store, per_track: DataFrame, catalogue: DataFrame, how: str = "inner") -> DataFrame:
    """Per-track sums joined to the entries of their tracks in ``catalogue``.

    Sums compress as well as lines do, so where there are many lines the number
    of tasks is stated.  Spark keeps a stated number, for both sides of the join.
    """
    if invoice_tasks(store.invoice_line) is not None:
        tasks = int(store.invoice_line.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        catalogue = catalogue.repartition(tasks, "track_id")
    return per_track.join(catalogue, "track_id", how)


#: Revenue measures: "header" adds the invoice total once per joined line (the
#: measure of the store's standard reports); "line" is true revenue, unit_price * quantity.
REVENUE_MEASURES = ("header", "line")


def revenue_measure(revenue: str):
    """Per-line revenue column for a measure name (see :data:`REVENUE_MEASURES`)."""
    if revenue == "header":
        return F.col("total")
    if revenue == "line":
        return line_amount()
    raise ValueError(f"revenue must be one of {REVENUE_MEASURES}, not {revenue!r}")


def revenue_by_track(lines: DataFrame, revenue: str = "header", *keys: str) -> DataFrame:
    """Per track (and optional keys): revenue under the chosen measure, as column ``revenue``.

    Aggregating to track grain before any catalogue join keeps the skewed
    ``track_id`` out of the join's shuffle: partial aggregation collapses a
    best-selling track inside each task first.
    """
    return lines.groupBy(*keys, "track_id").agg(F.sum(revenue_measure(revenue)).alias("revenue"))
