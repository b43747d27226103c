"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size.  Distinct blocks are sorted and
numbered, so equal blocks share one integer name.  Adjacent names are then
paired and the distinct pairs sorted and numbered in turn, until one name is
left per document: two documents have the same number of blocks and the same
last name exactly when their texts are equal.

Only integers travel after the first step.  Blocks meet their names by a
128-bit fingerprint; whether one fingerprint ever stands for two different
blocks is checked over all distinct blocks, and such blocks are told apart by
their content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import read, with_facts, written

BLOCK_CHARS = 16_384


def block_fingerprint(block: Column) -> tuple[Column, Column]:
    """128 bits of a block in two integers."""
    low = F.shiftleft(F.hash(block).cast("long"), 32).bitwiseXOR(F.crc32(block))
    return F.xxhash64(block), low


def _named(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with ``keys`` replaced by ``name``: the number of their place among the sorted distinct keys.

    ``df`` comes from a written table, so the order and the numbers are the same on a retry.
    """
    distinct = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("times"))
    names = written(distinct.orderBy(*keys).withColumn("name", F.monotonically_increasing_id()), "named")
    return written(with_facts(df, names, keys).drop(*keys), "names")


def _ties(blocks: DataFrame) -> DataFrame:
    """Distinct blocks whose fingerprint stands for several, numbered within it."""
    distinct = blocks.select("high", "low", "block").distinct()
    shared = distinct.groupBy("high", "low").count().where("count > 1").drop("count")
    return written(shared, "shared-fingerprints")


def group_copies(
    documents: DataFrame,
    block_chars: int = BLOCK_CHARS,
    fingerprint: Callable[[Column], tuple[Column, Column]] = block_fingerprint,
) -> DataFrame:
    """Groups of documents with equal texts.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest doc_id
    of the group), ``group_size``, ``kept`` (true for one row of each group,
    the one with doc_id = keep_id) and ``text_sha256``.

    A null text equals the empty text.  A row that occurs twice counts twice
    and one of the two is kept.  A null doc_id is kept only if its whole group
    has none.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    high, low = fingerprint(F.col("block"))
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = (
        documents.select("doc_id", text.alias("text"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("text", 256).alias("text_sha256"),
                pieces.alias("blocks"))
        .select("row", "doc_id", "text_sha256", F.greatest(F.size("blocks"), F.lit(1)).alias("n"),
                F.posexplode_outer("blocks").alias("at", "block"))
        .withColumns({"at": F.coalesce("at", F.lit(0)), "block": F.coalesce("block", F.lit(""))})
        .withColumns({"high": high, "low": low})
    )
    first = F.col("at") == 0
    shared = _ties(blocks)
    if shared.isEmpty():
        told = blocks.withColumn("tie", F.lit(0))
    else:
        of_block = Window.partitionBy("high", "low").orderBy("block")
        ties = (blocks.join(shared, ["high", "low"]).select("high", "low", "block").distinct()
                .withColumn("tie", F.row_number().over(of_block)))
        told = blocks.join(ties, ["high", "low", "block"], "left").fillna({"tie": 0})
    keyed = written(
        told.select("row", "n", "at", "high", "low", "tie",
                    F.when(first, F.col("doc_id")).alias("doc_id"), F.when(first, F.col("text_sha256")).alias("text_sha256")),
        "blocks",
    )
    rows = keyed.where(first).select("row", "doc_id", "text_sha256")
    names = _named(keyed.select("row", "n", "at", "high", "low", "tie"), ["high", "low", "tie"])
    most = keyed.agg(F.max("n")).first()[0] or 1

    whole = names.where("n = 1").select("row", "n", "name")
    width = 1
    while width < most:
        left, right = (F.max(F.when(F.col("at") % 2 == side, F.col("name"))) for side in (0, 1))
        pairs = (names.where(F.col("n") > width)
                 .groupBy("row", "n", F.floor(F.col("at") / 2).alias("half"))
                 .agg(left.alias("left"), F.coalesce(right, F.lit(-1)).alias("right"))
                 .withColumnRenamed("half", "at"))
        width *= 2
        names = _named(pairs, ["left", "right"])
        whole = whole.unionByName(names.where(F.col("n") <= width).select("row", "n", "name"))

    members = written(whole.join(rows, "row"), "identities")
    last = F.max(F.struct("doc_id", "row"))
    size = F.count(F.lit(1))
    groups = written(members.groupBy("n", "name").agg(last.alias("last"), size.alias("group_size"), size.alias("times")), "groups")
    return with_facts(members, groups, ["n", "name"]).select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256",
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts, the one with the largest doc_id; all columns stay."""
    rows = group_copies(documents).groupBy("doc_id", "text_sha256").agg(
        F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("times"))
    stay = written(rows.where("kept").select("doc_id", "text_sha256", "times"), "kept")
    whole = documents.select(F.struct("*").alias("whole"))  # so that no column's name can clash
    sha = F.sha2(F.coalesce(F.col("whole.text"), F.lit("")), 256)
    found = whole.join(stay, F.col("whole.doc_id").eqNullSafe(F.col("doc_id")) & (sha == F.col("text_sha256")))
    repeated = found.where("times > 1").dropDuplicates(["doc_id", "text_sha256"])
    return found.where("times = 1").select("whole.*").unionByName(repeated.select("whole.*"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Copies among all documents of the corpus."""
    return group_copies(read(spark, root, "documents"))
