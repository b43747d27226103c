"""What is bought together in sets of any size, and in which order over time.

Both use Spark's pattern miners, which deal the search out by item or prefix.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import ratio
from cadenza.plans.workspace import cut_lineage
from cadenza.sources.tables import Store

#: No limit on the length of a sequence.
LONGEST = 2**31 - 1


def _share(min_support: float, total: int) -> float:
    """A share that exactly the counts of at least ``min_support`` of ``total`` reach, whatever the rounding."""
    return (max(1, math.ceil(Fraction(str(min_support)) * total)) - 0.5) / max(1, total)


def genre_bundles(t: Store, min_support: float = 0.01) -> DataFrame:
    """Sets of three or more genres that at least ``min_support`` of all baskets contain.

    A basket is the set of genres on an invoice's lines.  ``lift`` compares a
    set's support with that of genres bought independently of each other.
    Columns: bundle (genre_ids joined by commas), genres, invoices, support, lift.
    """
    genres = t.track.where("genre_id is not null").select("track_id", "genre_id")
    baskets = cut_lineage(t.invoice_line.where("invoice_id is not null").join(genres, "track_id")
                          .groupBy("invoice_id").agg(F.collect_set("genre_id").alias("items")))
    total = baskets.count()
    found = cut_lineage(FPGrowth(minSupport=_share(min_support, total)).fit(baskets.select("items")).freqItemsets)
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), ratio("freq", F.lit(total)).alias("own"))
    sets = found.where(F.size("items") > 2).select(F.array_join(F.array_sort("items"), ",").alias("bundle"), "items", F.col("freq").alias("invoices"))
    # Each genre of a frequent set is frequent itself, so every one is found.
    by_chance = sets.select("bundle", F.explode("items").alias("item")).join(single, "item").groupBy("bundle").agg(F.product("own").alias("chance"))
    support = ratio("invoices", F.lit(total))
    return sets.join(by_chance, "bundle").select(
        "bundle", F.size("items").alias("genres"), "invoices", support.alias("support"), (support / F.col("chance")).alias("lift"))


def purchase_sequences(t: Store, min_support: float = 0.4) -> DataFrame:
    """Orders of genres that at least ``min_support`` of all buyers follow over time.

    A step is a set of genres bought on one day, and each step lies on a later
    day than the one before; what else was bought does not matter.
    ``confidence`` is the share of those who follow all but the last step.
    Columns: sequence (such as 1>2+5>1), steps, buyers, support, confidence.
    """
    genres = t.track.where("genre_id is not null").select("track_id", "genre_id")
    header = t.invoice.where("customer_id is not null and invoice_date is not null").select(
        "invoice_id", "customer_id", F.to_date("invoice_date").alias("day"))
    days = (t.invoice_line.join(header, "invoice_id").join(genres, "track_id")
            .groupBy("customer_id", "day").agg(F.array_sort(F.collect_set("genre_id")).alias("items")))
    histories = cut_lineage(days.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("day", "items"))).alias("days"))
                            .select(F.col("days.items").alias("sequence")))
    total = histories.count()
    miner = PrefixSpan(minSupport=_share(min_support, total), maxPatternLength=LONGEST, sequenceCol="sequence")
    written = lambda steps: F.array_join(F.transform(steps, lambda s: F.array_join(F.array_sort(s), "+")), ">")
    found = cut_lineage(miner.findFrequentSequentialPatterns(histories)).select(
        written("sequence").alias("sequence"), F.size("sequence").alias("steps"), F.col("freq").alias("buyers"),
        written(F.slice("sequence", F.lit(1), F.size("sequence") - 1)).alias("before"))
    before = found.select(F.col("sequence").alias("before"), F.col("buyers").alias("followers"))
    return found.where("steps > 1").join(before, "before").select(
        "sequence", "steps", "buyers", ratio("buyers", F.lit(total)).alias("support"), ratio("buyers", "followers").alias("confidence"))
