"""A Merkle manifest of a corpus: proof that every document is unchanged.

Each document is a leaf, the digest of its columns.  The leaves of a source, in
the order of their ids, form a tree: every run of ``FANOUT`` consecutive nodes
is digested into their parent until one node, the source's subroot, is left.
The subroots form a tree of their own in the same way, whose last node is the
root.  A document's path holds the digests beside it on each level, so its leaf
and path alone give the root again, and any change of the document another one.

Siblings come from windows: on each level, columns at fixed distances before
and behind a node, masked by its place in the run and by the run's length.  A
window holds one run only, so a source of any size spreads over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import read, written
from cadenza.plans.ranking import spread_row_number

FANOUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of the parts written one after another."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column | str) -> Column:
    """Digest of a row: every value behind its length in bytes, so that no two rows are written alike; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def path_digest(path: Column) -> Column:
    """Digest of all digests on a path, from the leaf's siblings up, left to right."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with their ``run`` and the digests of its other nodes, ``before`` and ``after`` each."""
    slot = F.col("place") % fanout
    length = F.least(F.lit(fanout), F.col("size") - F.col("run") * fanout)
    run = Window.partitionBy("tree", "run").orderBy("place")
    before = [F.when(slot >= k, F.lag("digest", k).over(run)) for k in range(fanout - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("digest", k).over(run)) for k in range(1, fanout)]
    return (nodes.withColumn("run", F.floor(F.col("place") / fanout))
            .withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)}))


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes of all trees, level by level from the leaves (``tree``, ``place``, ``size``, ``digest``) up."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        first = _with_siblings(levels[-1].where("size > 1"), fanout).where(F.col("place") % fanout == 0)
        levels.append(written(first.select(
            "tree", F.col("run").alias("place"), F.ceil(F.col("size") / fanout).alias("size"),
            digest("digest", "after").alias("digest")), "nodes"))
        most = -(-most // fanout)
    return levels


def _paths(levels: list[DataFrame], ends: DataFrame, fanout: int) -> DataFrame:
    """The leaves with their ``path``, ``subroot`` and ``root``; ``ends`` has those of each tree's last node."""
    paths = None
    for level in reversed(levels):
        found = level.where("size = 1").join(ends, "tree")
        if paths is not None:
            above = paths.select("tree", F.col("place").alias("run"), F.col("path").alias("above"), "subroot", "root")
            step = F.array(F.struct("before", "after")).cast(PATH)
            below = _with_siblings(level.where("size > 1"), fanout).join(above, ["tree", "run"])
            found = found.unionByName(below.withColumn("path", F.concat(step, "above")).select(found.columns))
        paths = found if level is levels[0] else written(found, "paths")
    return paths


def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, from 0, and the tree's ``size``."""
    sizes = rows.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    placed = spread_row_number(rows, ["tree"], order, "place")
    return written(placed.withColumn("place", F.col("place") - 1).join(sizes, "tree"), "leaves")


def with_paths(leaves: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the siblings on each level from the leaf up to the root.

    ``leaves`` needs ``source``, ``doc_id`` and ``leaf``; its other columns are
    passed on.  Documents without a source form a source of their own, which
    comes first, as does a document without an id within its source.  Rows
    that share an id are ordered by their leaves, and a repeated row is a leaf
    each time.  An empty table gives an empty result.
    """
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # sorts as the sources do, null first
    rows = written(leaves.select(source.alias("tree"), F.col("leaf").alias("digest"), F.struct("*").alias("row")), "rows")
    levels = _levels(_placed(rows, [F.col("row.doc_id"), F.col("digest")]), fanout)
    last = [level.where("size = 1").select("tree", "digest") for level in levels]
    subroots = written(reduce(DataFrame.union, last), "subroots")
    tops = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), [F.col("of")])
    top_levels = _levels(tops, fanout)
    root = top_levels[-1].select("tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    ends = _paths(top_levels, root.withColumn("subroot", F.lit("")), fanout).select(
        F.col("of").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return _paths(levels, written(ends, "subroot-paths"), fanout).select("row.*", "subroot", "root", "path")


def manifest(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``path`` of every document.

    Covers the columns in ``COLUMNS``; others are ignored.  See
    :func:`with_paths` for nulls, ties and repeated rows.
    """
    return with_paths(documents.select("doc_id", "source", leaf_digest(*COLUMNS).alias("leaf")))


def corpus_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents of the corpus."""
    return manifest(read(spark, root, "documents"))
