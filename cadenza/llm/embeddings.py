"""Near-duplicate vectors by sorted projection passes.

A vector's sides of many random planes, written one after another, form a sort
key: near vectors often share its beginning.  Each pass sorts all vectors of a
label by its own key, cuts the order into blocks and compares every vector with
its block and the next.  Pairs that are as similar as asked are kept, and the
passes' pairs are united.  The number of passes follows from the number of
vectors, so that a pair is as likely to be found in a large table as in a small
one.  Equal vectors are compared once.

Real vectors often share a direction, which would put most of them on the same
side of a plane.  The mean direction of a label is therefore taken off before
vectors are sorted.  What is left of near vectors is less alike, so the more they
share, the more passes there are.  Cosines are those of the vectors as given.

A block sees only a part of a large group, so the passes' pairs tell which
vectors belong together, and links are counted afterwards: within each group
every vector is compared with every other, a large group in many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.components import connected_components
from cadenza.llm.tables import read, written
from cadenza.plans.ranking import spread_row_number

SIMILARITY = 0.93
BLOCK = 512
#: Wanted share of pairs at exactly the similarity asked for; nearer pairs are found more often.
RECALL = 0.97
PLANES = 62
#: Most passes however much vectors share.
MOST_PASSES = 256
SEED = 11
#: Groups of up to this many vectors are compared whole, several in one task.
SMALL_GROUP = 64
#: Vectors compared with a block at once, to bound the memory for the similarities.
SLICE = 512


def passes_needed(vectors: int, similarity: float = SIMILARITY, block: int = BLOCK, recall: float = RECALL) -> int:
    """Passes that find a pair with probability ``recall`` among so many vectors of one label."""
    if vectors <= 2 * block:
        return 1
    same_side = 1 - math.acos(similarity) / math.pi
    found = 0.5 * same_side ** math.log2(vectors / block)
    return min(MOST_PASSES, math.ceil(math.log(1 - recall) / math.log(1 - found)))


def similarity_left(similarity: float, shared: float) -> float:
    """Cosine of near vectors without their label's mean direction; ``shared`` is the squared length of the mean unit vector."""
    return max(0.0, 1 - (1 - similarity) / max(1 - shared, 1e-9))


def _centres(vectors: DataFrame) -> DataFrame:
    """The mean unit vector of each ``label`` and ``dims``, ``centre``, and its squared length, ``shared``."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
    each = vectors.withColumn("length", length).select(
        "label", F.size("vector").alias("dims"), F.posexplode(F.transform("vector", lambda v: v / F.col("length"))).alias("at", "x"))
    means = each.groupBy("label", "dims", "at").agg(F.avg("x").alias("x"))
    in_order = F.array_sort(F.collect_list(F.struct("at", "x")))
    return written(means.groupBy("label", "dims").agg(F.transform(in_order, lambda s: s["x"]).alias("centre"),
                                                      F.sum(F.col("x") * F.col("x")).alias("shared")), "centres")


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    x = np.zeros((len(column), dims))
    row = np.repeat(np.arange(len(column)), sizes)
    x[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy(zero_copy_only=False)
    return x


def _keys(vectors: DataFrame, centres: DataFrame, dims: int, passes: int, seed: int) -> DataFrame:
    """``class``, ``pass`` and ``key`` of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(seed).standard_normal((passes, dims, PLANES))
        weights = 1 << np.arange(PLANES - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            label, ids, size = batch.column(0), batch.column(1), batch.column(2).value_lengths()
            x = _matrix(batch.column(2), dims)
            x = x / np.linalg.norm(x, axis=1, keepdims=True) - _matrix(batch.column(3), dims)
            for n in range(passes):
                key = ((x @ planes[n]) > 0) @ weights
                yield pa.RecordBatch.from_arrays([label, size.cast(pa.int32()), ids, pa.array([n] * len(x), pa.int32()), pa.array(key)],
                                                 ["label", "dims", "class", "pass", "key"])

    kind, ids = (vectors.schema[c].dataType.simpleString() for c in ("label", "class"))
    centred = vectors.select("label", "class", "vector", F.size("vector").alias("dims")).join(centres, ["label", "dims"], "left").select(
        "label", "class", "vector", F.coalesce("centre", F.array().cast("array<double>")))
    return centred.mapInArrow(run, f"label {kind}, dims int, class {ids}, pass int, key long")


def _joining(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs that a square matrix marks, just enough to connect all that they connect."""
    near = near | near.T
    np.fill_diagonal(near, False)
    unseen, pairs = near.any(axis=1), []
    for root in np.flatnonzero(unseen):
        todo = [root] if unseen[root] else []
        unseen[root] = False
        while todo:
            at = todo.pop()
            new = np.flatnonzero(near[at] & unseen)
            unseen[new] = False
            pairs += [(at, n) for n in new]
            todo += new.tolist()
    i, j = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    return i, j


def similar_pairs(vectors: DataFrame, similarity: float = SIMILARITY, block: int = BLOCK, seed: int = SEED,
                  joining: bool = False) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``class`` in ``vectors`` (``label``, ``class``, ``vector``) with the same label and length.

    With ``joining``, a block gives only as many of its pairs as connect the
    same vectors, which is less than one per vector however many are near.
    """
    number, dims = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not number:
        return vectors.select(F.col("class").alias("a"), F.col("class").alias("b")).limit(0)
    centres = _centres(vectors)
    sizes = vectors.groupBy("label", F.size("vector").alias("dims")).count().join(centres, ["label", "dims"], "left")
    # One row per hundredth of shared length at most.
    kinds = sizes.groupBy(F.round(F.coalesce("shared", F.lit(0.0)), 2).alias("shared")).agg(F.max("count").alias("most")).collect()
    passes = max(passes_needed(k["most"], similarity_left(similarity, k["shared"]), block) for k in kinds)
    keys = _keys(vectors, centres.select("label", "dims", "centre"), dims, passes, seed)
    ranked = spread_row_number(written(keys, "keys"), ["label", "dims", "pass"], [F.col("key"), F.col("class")], "place")
    home = F.floor((F.col("place") - 1) / block)
    blocks = ranked.select("class", "label", "dims", "pass", F.explode(F.array(
        F.struct(home.alias("block"), F.lit(True).alias("own")),
        F.struct((home - 1).alias("block"), F.lit(False).alias("own")))).alias("at")).where("at.block >= 0")
    members = blocks.select("class", "label", "dims", "pass", "at.block", "at.own").join(vectors.select("class", "vector"), "class")
    kind = vectors.schema["class"].dataType.simpleString()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.array(rows["vector"].tolist(), dtype=np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        ids, own = rows["class"].to_numpy(), rows["own"].to_numpy()
        near = np.zeros((len(x), len(x)), dtype=bool)
        near[own] = x[own] @ x.T >= similarity
        i, j = _joining(near) if joining else np.nonzero(near)
        a, b = ids[i], ids[j]
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})[a != b].drop_duplicates()

    found = members.groupBy("label", "dims", "pass", "block").applyInPandas(compare, f"a {kind}, b {kind}")
    return found.distinct()


def group_links(vectors: DataFrame, groups: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``class`` and ``linked``: the sizes of all other vectors of its group that are near it, added up.

    ``vectors`` has ``class``, ``vector`` and ``size``, ``groups`` has
    ``class`` and ``component``.  A group of n vectors is dealt into about
    sqrt(n) / 8 blocks, and each task compares two of them, so that both the
    copies of a vector and the rows of a task grow with the root of n only.
    """
    large = groups.groupBy("component").count().where(F.col("count") > SMALL_GROUP)
    blocks = F.coalesce(F.ceil(F.sqrt("count") / 8), F.lit(1)).cast("int")
    together = max(1, groups.count() // BLOCK)
    dealt = (vectors.join(groups, "class").join(large, "component", "left")
             .withColumn("blocks", blocks)
             .withColumn("home", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
             .withColumn("bundle", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(together)))
                         .otherwise(F.xxhash64("component")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("class", "component", "size", "vector", "home", "bundle", F.size("vector").alias("dims"),
                     F.least("home", "other").alias("low"), F.greatest("home", "other").alias("high")))
    kind = vectors.schema["class"].dataType.simpleString()

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.array(rows["vector"].tolist(), dtype=np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        size, group, home = rows["size"].to_numpy(dtype=np.float64), rows["component"].to_numpy(), rows["home"].to_numpy()
        low, high = np.flatnonzero(home == rows["low"].iloc[0]), np.flatnonzero(home == rows["high"].iloc[0])
        within = rows["low"].iloc[0] == rows["high"].iloc[0]
        linked = np.zeros(len(x))
        for at in range(0, len(low), SLICE):
            part = low[at:at + SLICE]
            near = (x[part] @ x[high].T >= similarity) & (group[part][:, None] == group[high])
            if within:
                near[np.arange(len(part)), at + np.arange(len(part))] = False
            near = near.astype(np.float64)
            linked[part] += near @ size[high]
            if not within:
                linked[high] += size[part] @ near
        return pd.DataFrame({"class": rows["class"], "linked": linked.astype(np.int64)})

    counted = dealt.groupBy("dims", "bundle", "low", "high").applyInPandas(count, f"class {kind}, linked long")
    return counted.groupBy("class").agg(F.sum("linked").alias("linked"))


def near_duplicate_vectors(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``similarity``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns
    are ignored.  Returns one row per input row: ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (the smallest vec_id
    that links reach, its own included) and ``kept`` (whether that is its
    own).  Vectors without a label, null, zero or with a component that is
    null or not finite are linked with nothing, nor are vectors of different
    length.  Rows that repeat a vec_id are vectors of their own.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = written(embeddings.select("vec_id", "label", F.when(usable, F.col("embedding").cast("array<double>")).alias("vector")), "vectors")
    classes = written(rows.where("vector is not null").groupBy("label", "vector")
                      .agg(F.min("vec_id").alias("class"), F.count(F.lit(1)).alias("size")), "classes")
    pairs = written(similar_pairs(classes, similarity, joining=True), "pairs")
    reached = connected_components(pairs).select(F.col("node").alias("class"), "component")
    roots = reached.select(F.col("component").alias("class"), "component").distinct()
    links = group_links(classes, written(reached.union(roots), "groups"), similarity)
    described = written(
        classes.join(links, "class", "left").join(reached, "class", "left")
        .select("label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("size") - 1).alias("n_links"),
                F.coalesce("component", "class").alias("component_id")), "described")
    return (rows.join(described, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all vectors of the corpus."""
    return near_duplicate_vectors(read(spark, root, "embeddings"))
