"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node hands its smallest
neighbour to its larger neighbours, then to its smaller ones.  Links end up as
stars around the smallest node of each component.  Smallest neighbours are
found by aggregation, which combines before the shuffle, and handed out by a
join that spreads frequent nodes, so a node with very many links does not
gather them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import with_facts, written


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that is not its own smallest.

    ``links`` has two columns of one orderable type; order, repeats and
    links of a node with itself do not matter.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = written(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
                    "links")
    before = None
    while (state := _state(stars)) != before and state[0]:
        before = state
        both = stars.select(F.col("high").alias("u"), F.col("low").alias("v")).union(stars.select("low", "high"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("times"))
        outer = written(with_facts(both, least, ["u"]).where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low"))
                        .distinct(), "links")
        least = outer.groupBy("high").agg(F.min("low").alias("m"), F.count(F.lit(1)).alias("times"))
        inner = with_facts(outer, least, ["high"]).where("low <> m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        stars = written(inner.union(least.select("high", "m")).distinct(), "links")
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
