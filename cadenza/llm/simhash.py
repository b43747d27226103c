"""Near-duplicate documents by SimHash fingerprints, searched by meeting in the middle.

Two fingerprints that differ in at most d bits have a value between them that
differs from one in at most d // 2 bits and from the other in at most
d - d // 2.  Every distinct fingerprint therefore emits all its variants
within half the distance; fingerprints that share a variant are candidates.
All fingerprints near a variant are linked to the smallest of those within
d // 2 of it, which keeps every link's distance at d or less, joins the same
groups as linking all pairs and grows only with the number of variants.  A
variant has few fingerprints around it however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cadenza.llm.components import connected_components
from cadenza.llm.tables import read, with_facts, written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Shingles whose bits are counted at once, to bound the memory for a very long text.
SLICE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: a bit is set if over half of the shingles' hashes have it.

    Words are separated by ASCII white space and A-Z is lower-cased.  Fewer
    words than a shingle needs form one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), SLICE):
        part = hashes[i:i + SLICE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``fingerprint`` (signed 64 bits) of every row's ``text``, behind the other columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py(), shingle_words) for t in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints, pa.int64())], [*others, "fingerprint"])

    others = [c for c in documents.columns if c != "text"]
    rows = documents.select(*others, "text")
    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], StructField("fingerprint", LongType())]))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct ``fingerprint`` values that connect all pairs differing in ``max_bits`` bits or fewer."""
    near, far = max_bits // 2, max_bits - max_bits // 2
    masks = [(sum(1 << b for b in bits), n <= near) for n in range(far + 1) for bits in combinations(range(64), n)]
    flips = F.array(*[F.struct(F.lit(m - (1 << 64) if m >> 63 else m).cast("long").alias("mask"), F.lit(n).alias("near"))
                      for m, n in masks])
    value = F.col("fingerprint")
    variants = (prints.select(value, F.explode(flips).alias("flip"))
                .select(value, value.bitwiseXOR(F.col("flip.mask")).alias("variant"), F.col("flip.near").alias("near")))
    around = Window.partitionBy("variant")
    return (variants.withColumn("other", F.min(F.when(F.col("near"), value)).over(around))
            .where((F.col("other") != value) & (F.bit_count(value.bitwiseXOR(F.col("other"))) <= max_bits))
            .select("fingerprint", "other").distinct())


def rooted_fingerprints(prints: DataFrame, first: Column, max_bits: int = MAX_BITS) -> DataFrame:
    """Every distinct ``fingerprint`` with its number of rows (``times``), their smallest ``first`` and its ``component``, the smallest fingerprint it reaches."""
    distinct = written(prints.groupBy("fingerprint").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("times")),
                       "distinct-fingerprints")
    reached = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    return written(distinct.join(reached, distinct["fingerprint"] == reached["node"], "left").select(
        "fingerprint", "times", "first", F.coalesce("component", "fingerprint").alias("component")), "rooted")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents connected by fingerprints that differ in ``max_bits`` bits or fewer.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lower-case
    hex digits) and ``component_id``, the smallest doc_id that links reach,
    its own included.  A null text counts as empty; texts without words have
    fingerprint 0 and are linked like any other.  Null doc_ids are passed
    over in ``component_id`` unless a group has no other.
    """
    prints = written(fingerprints(documents.select("doc_id", "text"), shingle_words), "fingerprints")
    rooted = rooted_fingerprints(prints, F.col("doc_id"), max_bits)
    smallest = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = written(rooted.join(smallest, "component").select("fingerprint", "times", "component_id"), "components")
    return with_facts(prints, groups, ["fingerprint"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one document of each near-duplicate group, the one with the smallest doc_id; all columns stay.

    A null doc_id comes last.  Of different texts that share the doc_id, the
    one with the smallest checksum stays; groups are told apart by their
    fingerprints, so a doc_id that is null or shared loses no other group.
    """
    checksum = lambda text: F.sha2(F.coalesce(text, F.lit("")), 256)
    told = documents.select("doc_id", checksum(F.col("text")).alias("text_sha256"), "text")
    prints = written(fingerprints(told, shingle_words).groupBy("doc_id", "text_sha256", "fingerprint")
                     .agg(F.count(F.lit(1)).alias("times")), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_sha256", "times")
    stay = written(rooted_fingerprints(prints, first, max_bits).groupBy("component").agg(F.min("first").alias("first"))
                   .select("first.*"), "kept")
    whole = documents.select(F.struct("*").alias("whole"))  # so that no column's name can clash
    rows = whole.join(stay, F.col("whole.doc_id").eqNullSafe(F.col("doc_id"))
                      & (checksum(F.col("whole.text")) == F.col("text_sha256")))
    repeated = rows.where("times > 1").dropDuplicates(["doc_id", "text_sha256"])
    return rows.where("times = 1").select("whole.*").unionByName(repeated.select("whole.*"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all documents of the corpus."""
    return near_duplicates(read(spark, root, "documents"))
