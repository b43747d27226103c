"""Hard negatives for contrastive training, searched in packed R-trees.

For an anchor and each of its nearest vectors of the same label (positives), the
hard negatives are the vectors of other labels that come close to the positive
without being nearer than it.

The vectors are sorted by a coordinate and cut into parts of bounded size.  A
part is packed into an R-tree by sorting and tiling: sort by the widest
coordinate, cut into slabs, sort each slab by its widest coordinate, and so on,
until pages are left.  A node's smallest and largest coordinates bound the inner
product of an anchor with everything below it.  A queue opens the most promising
node first, passes over nodes whose bounds lie outside the wanted scores, and
stops at one that is strictly below the last place.  Every part answers for
itself, and the best answers of all parts are taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import written
from cadenza.plans.ranking import spread_row_number

SCALE = 256
ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 5
#: Least and greatest score of a negative, in percent of its positive's.
WINDOW = (80, 100)

PART = 8192
ANCHORS_AT_ONCE = 4096
#: Vectors in a page.  Where bounds exclude little, as among vectors of many even dimensions, large pages are scored fastest.
PAGE = 512
CHILDREN = 8
#: Coordinates by which a part is tiled.
TILED = 3


def _tiled(x: np.ndarray, rows: np.ndarray, left: int = TILED) -> np.ndarray:
    """``rows`` of ``x`` in an order in which every ``PAGE`` of them lie close together."""
    if len(rows) <= PAGE or not left:
        return rows
    widest = np.argmax(np.ptp(x[rows], axis=0))
    rows = rows[np.argsort(x[rows, widest], kind="stable")]
    slabs = math.ceil((len(rows) / PAGE) ** (1 / left))
    size = math.ceil(len(rows) / slabs / PAGE) * PAGE
    return np.concatenate([_tiled(x, rows[at:at + size], left - 1) for at in range(0, len(rows), size)])


class PackedTree:
    """An R-tree over vectors of whole numbers, with the ids and labels beside them."""

    def __init__(self, x: np.ndarray, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        order = _tiled(x, np.arange(len(x)))
        self.x, self.ids, self.labels, self.rows = x[order], ids[order], labels[order], rows[order]
        self.levels, low, high, width = [], self.x, self.x, PAGE
        while not self.levels or len(low) > CHILDREN:
            starts = np.arange(0, len(low), width)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append(np.hstack([low, high]))
            width = CHILDREN

    def best(self, query: np.ndarray, wanted: np.ndarray, number: int, least: float, most: float,
             scores: dict[int, np.ndarray]) -> list[tuple[int, int, int]]:
        """The first ``number`` of the ``wanted`` rows whose score is ``least`` to ``most``: score negated, id and row.

        ``scores`` keeps the scores of opened pages for the query's next search.
        """
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        bounds = np.stack([np.concatenate([down, up]), np.concatenate([up, down])], axis=1)
        found: list[tuple[int, int, int]] = []

        def reachable(level: int, start: int, stop: int) -> Iterator[tuple[float, int, int]]:
            upper, lower = (self.levels[level][start:stop] @ bounds).T
            for i in np.flatnonzero((upper >= least) & (lower <= most)).tolist():
                yield -upper[i], level, start + i

        queue = list(reachable(len(self.levels) - 1, 0, len(self.levels[-1])))
        heapify(queue)
        while queue:
            upper, level, node = heappop(queue)
            if len(found) == number and upper > found[-1][0]:
                break
            if level:
                for child in reachable(level - 1, node * CHILDREN, (node + 1) * CHILDREN):
                    heappush(queue, child)
                continue
            page = slice(node * PAGE, (node + 1) * PAGE)
            if node not in scores:
                scores[node] = self.x[page] @ query
            score = scores[node]
            hits = np.flatnonzero(wanted[page] & (score >= least) & (score <= most)) + page.start
            if len(hits):
                found += zip((-score[hits - page.start]).tolist(), self.ids[hits].tolist(), self.rows[hits].tolist())
                found = sorted(found)[:number]
        return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows; as floating-point numbers if those hold every inner product exactly."""
    x = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    largest = float(np.abs(x.astype(np.float64)).max(initial=0))
    return x.astype(np.float64) if largest * largest * x.shape[1] < 2**53 else x


def _search(vectors: DataFrame, anchors: DataFrame, number: int, positives: bool) -> DataFrame:
    """The first ``number`` answers of every part to every anchor: ``anchor``, ``positive``, ``row``, ``vec_id`` and ``score``.

    Without ``positives`` the answers are of other labels and inside the
    window of each of the anchor's ``scores``, and ``positive`` is that score's place.
    """
    parts = {r.dims: r.parts for r in vectors.groupBy("dims").agg((F.max("part") + 1).alias("parts")).collect()}
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    if not blocks:
        return vectors.limit(0).select(F.col("row").alias("anchor"), F.lit(0).alias("positive"), "row", "vec_id", F.lit(0).cast("long").alias("score"))
    of_dims = F.create_map(*[F.lit(n) for pair in parts.items() for n in pair])
    asked = (anchors.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), of_dims[F.col("dims")] - 1))))
    copies = vectors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    schema = pa.schema([("anchor", pa.int64()), ("positive", pa.int32()), ("row", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def answer(part: pa.Table, queries: pa.Table) -> pa.Table:
        answers = []
        if part.num_rows and queries.num_rows:
            tree = PackedTree(_matrix(part["vector"]), *(part[c].to_numpy() for c in ("vec_id", "label", "row")))
            kind = np.result_type(tree.x, x := _matrix(queries["vector"]))
            tree.x, x = tree.x.astype(kind), x.astype(kind)
            rows, labels = (queries[c].to_pylist() for c in ("row", "label"))
            windows = [[(-math.inf, math.inf)]] * len(rows) if positives else [
                [(-(-WINDOW[0] * s // 100), WINDOW[1] * s // 100) for s in scores] for scores in queries["scores"].to_pylist()]
            for query, row, label, spans in zip(x, rows, labels, windows):
                wanted = (tree.labels == label) & (tree.rows != row) if positives else tree.labels != label
                opened: dict[int, np.ndarray] = {}
                for place, span in enumerate(spans):
                    answers += [(row, place, r, i, int(-s)) for s, i, r in tree.best(query, wanted, number, *span, opened)]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*answers) if answers else [()] * 5, schema.types)], schema=schema)

    keys = ["dims", "part", "block"]
    return copies.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        answer, "anchor long, positive int, row long, vec_id long, score long")


def _first(answers: DataFrame, number: int) -> DataFrame:
    """The best ``number`` of all parts' answers, with their ``rank``."""
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "vec_id", "row")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number)


def hard_negatives(embeddings: DataFrame, anchor_every: int = ANCHOR_EVERY, positives: int = POSITIVES,
                   negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives of every anchor, a row whose ``vec_id`` is divisible by ``anchor_every``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns
    are ignored.  Components count in whole steps of 1 / ``SCALE``, and a score
    is the inner product of these, which has to fit into 64 bits.  Higher scores
    come first, then smaller ids.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; an anchor or positive without negatives has no row.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part.  Vectors are compared with those of their own length.
    Rows that repeat an id are vectors of their own.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE))
    rows = written(embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
                   .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "label", whole.alias("vector"),
                           F.size("embedding").alias("dims")), "vectors")
    placed = spread_row_number(rows, ["dims"], [F.col("vector")[0], F.col("row")], "place")
    vectors = written(placed.withColumn("part", F.floor((F.col("place") - 1) / PART)).drop("place"), "parts")
    anchors = vectors.where(F.col("vec_id") % anchor_every == 0).drop("part")

    near = written(_first(_search(vectors, anchors, positives, True), positives), "positives")
    of_anchor = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    asked = written(anchors.join(of_anchor, anchors["row"] == of_anchor["anchor"]).drop("anchor")
                    .withColumn("scores", F.col("near.score")), "anchors")
    found = _first(_search(vectors, asked.drop("near"), negatives, False), negatives)
    positive = F.col("near")[F.col("positive")]
    named = asked.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"), "near")
    return found.join(named, "anchor").select(
        "anchor_id", positive["vec_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
