"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents, in shuffled order, through one fair queue.
A document's virtual finish time is the number of its source's words sent up
to its end, divided by the source's weight.  Sorted by that time, any stretch
of the queue holds the sources in proportion to their weights, and cutting the
queue at the word budget gives the mix.  A source may be sent more than once;
when it has been sent as often as allowed, the others share what is left.

The running word counts are not taken over a whole source in one task: a
source is dealt into buckets of its shuffled order, each bucket counts on its
own, and a small table of bucket totals joins them up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import read, written

WEIGHTS = (5, 2, 1)
#: Words in the mix, as a multiple of the words in the input.
BUDGET = 1.5
#: How often a source may be sent at most.
PASSES = 2
BUCKETS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   passes: int = PASSES) -> DataFrame:
    """``source``, ``source_size``, ``weight`` and ``target`` words per source.

    ``weights`` go to the sources in code point order, null last, and repeat.
    Each target is the source's weight times one common level, or ``passes``
    times its size if that is less; the level is where the targets add up to
    the budget.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    nth = (F.row_number().over(in_order) - 1) % len(weights)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth + 1).cast("int")))
               .withColumn("most", F.col("source_size") * passes)
               .withColumn("full_at", F.col("most") / F.col("weight")))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum(
        "weight").over(onwards)
    found = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)
    return (sources.withColumn("level", level)
            .withColumn("level", F.coalesce(found["level"], F.max("full_at").over(everything)))
            .select("source", "source_size", "weight",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def schedule(documents: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
             passes: int = PASSES) -> DataFrame:
    """What the mix takes of every document.

    ``documents`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``source``, ``size``
    (words, 0 for a null text), ``source_size``, ``weight``, ``target`` (words
    wanted of its source), ``copies`` (how often the mix holds the document),
    ``taken`` (its words in the mix) and ``finish`` (virtual finish time of
    its first copy).

    Documents are taken whole.  The one on which a source's cut falls is taken
    if at least half of it lies before the cut, so a source misses its target
    by half a document at most.  The order depends on doc_id only, so reruns
    agree; rows without one keep together.  A null source is a source.
    """
    sizes = written(
        documents.select("doc_id", "source", F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD))
                         .cast("long").alias("size"))
        .withColumn("place", F.xxhash64(F.lit("mix"), "doc_id"))
        .withColumn("bucket", F.pmod(F.shiftright("place", 32), F.lit(BUCKETS))),
        "sizes",
    )
    up_to_bucket = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
               .withColumn("before", F.coalesce(F.sum("words").over(up_to_bucket), F.lit(0))))
    targets = source_targets(sizes, weights, budget, passes)
    same_source = F.col("b.source").eqNullSafe(F.col("t.source"))
    starts = written(
        buckets.alias("b").join(targets.alias("t"), same_source)
        .select(F.col("b.source").alias("_source"), F.col("b.bucket").alias("_bucket"), "before", "source_size", "weight", "target"),
        "starts",
    )
    in_bucket = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    end = F.col("before") + F.col("running")
    copies = sum((F.when(end + F.col("source_size") * k - F.col("size") / 2 <= F.col("target"), 1).otherwise(0)
                  for k in range(passes)), F.lit(0))
    return (sizes.withColumn("running", F.sum("size").over(in_bucket))
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
            .withColumns({"copies": copies, "finish": end / F.col("weight")})
            .select("doc_id", "source", "size", "source_size", "weight", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken"), "finish"))


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
        passes: int = PASSES) -> DataFrame:
    """The mix itself: ``documents`` in queue order, each as often as the mix holds it; all columns stay.

    Rows that share doc_id, source and size are taken equally often.
    """
    plan = written(
        schedule(documents, weights, budget, passes).groupBy("doc_id", "source", "size")
        .agg(F.round(F.avg("copies")).cast("int").alias("copies"), F.min("finish").alias("finish"),
             F.first("source_size").alias("of"), F.first("weight").alias("weight"))
        .where("copies > 0")
        .select("doc_id", "source", "size", "copies", "finish", (F.col("of") / F.col("weight")).alias("lap")),
        "mix",
    )
    whole = documents.select(F.struct("*").alias("whole"))  # so that no column's name can clash
    size = F.regexp_count(F.coalesce(F.col("whole.text"), F.lit("")), F.lit(WORD))
    on = (F.col("whole.doc_id").eqNullSafe(F.col("doc_id")) & F.col("whole.source").eqNullSafe(F.col("source"))
          & (size == F.col("size")))
    return (whole.join(plan, on)
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
            .orderBy(F.col("finish") + F.col("copy") * F.col("lap"), "doc_id")
            .select("whole.*"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus with what the mix takes of it."""
    return schedule(read(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")
