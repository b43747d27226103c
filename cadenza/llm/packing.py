"""Packing documents into few sequences of fixed length by linear grouping.

Long documents are counted by length, longest first, and cut into groups of
equal size; every length is rounded up to its group's longest, which leaves few
sizes.  Fillings of a sequence are chosen for those sizes, the fullest first,
and used as often as the groups last.  Then the documents' own lengths take the
place of the rounded ones, and short documents go where they fit best.  Which
documents count as long is tried out, and the plan with the fewest sequences taken.

Documents of one length are alike to the plan, so it is made from the number of
documents of each length, which has at most one entry per possible length.  It
comes out as runs: "of length n, numbers a to b go to sequences from s on".
Tokens, numbering and placement are spread over the cluster.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cadenza.llm.tables import read, written
from cadenza.llm.tokens import encoder, tokenizer_file

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUPS = 1024
#: Documents longer than one of these shares of a sequence are placed by fillings, the others where they fit best.
#: At one half a filling is a single document, so no plan needs more sequences than best fit alone.
LONG = (1 / 4, 1 / 2)

PLAN_COLUMNS = ("length", "first", "count", "sequence", "offset", "per_sequence")


def best_filling(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill ``capacity`` best: at least one of the largest size left, none more than is left."""
    start = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[start]
    # came[f]: the last size added to reach fill f, and the fill before it.
    came: dict[int, tuple[int, int]] = {0: (-1, 0)}
    for i in range(start, len(sizes)):
        spare = left[i] - (i == start)
        front = list(came)
        for _ in range(min(spare, room // sizes[i])):
            front = [f + sizes[i] for f in front if f + sizes[i] <= room and f + sizes[i] not in came]
            if not front:
                break
            came.update((f, (i, f - sizes[i])) for f in front)
    used = [0] * len(sizes)
    used[start] = 1
    fill = max(came)
    while fill:
        i, fill = came[fill]
        used[i] += 1
    return used


def plan_sequences(lengths: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> list[tuple]:
    """The runs of :func:`grouped_plan` with the fewest sequences among the shares in ``LONG``."""
    plans = [grouped_plan(lengths, capacity, groups, share) for share in LONG]
    return min(plans, key=lambda runs: max((r[3] + -(-r[2] // r[5]) for r in runs), default=0))


def grouped_plan(lengths: dict[int, int], capacity: int, groups: int, share: float) -> list[tuple]:
    """Runs that place every document; ``lengths`` has the number of documents of each length, 1 to ``capacity``.

    A run ``(length, first, count, sequence, offset, per_sequence)`` puts the
    documents of ``length`` numbered ``first`` to ``first + count - 1`` into
    sequences from ``sequence`` on, ``per_sequence`` in each, the first at
    ``offset`` and the others right behind it.
    """
    runs: list[tuple] = []
    rooms: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, number of sequences)
    free: list[int] = []
    used = 0

    def open_room(size: int, sequence: int, count: int) -> None:
        if size and count:
            if size not in rooms:
                rooms[size] = []
                insort(free, size)
            rooms[size].append((sequence, count))

    long = sorted((n for n in lengths if n > capacity * share), reverse=True)
    ends = np.cumsum([lengths[n] for n in long]) if long else np.array([0])
    total = int(ends[-1])
    cuts = sorted({total * g // groups for g in range(groups + 1)})
    length_at = lambda i: long[int(np.searchsorted(ends, i, side="right"))]
    sizes, left, nexts = [length_at(a) for a in cuts[:-1]], [b - a for a, b in zip(cuts, cuts[1:])], cuts[:-1]
    while any(left):
        filling = best_filling(sizes, left, capacity)
        times = min(n // k for n, k in zip(left, filling) if k)
        slots = []
        for g, k in enumerate(filling):
            for _ in range(k):
                slots.append(nexts[g])
                nexts[g] += times
                left[g] -= times
        at = 0
        while at < times:  # a stretch of sequences in which every slot keeps its length
            here = [length_at(s + at) for s in slots]
            stop = min([times, *(int(ends[np.searchsorted(ends, s + at, side="right")]) - s for s in slots)])
            offset = 0
            for s, n in zip(slots, here):
                before = int(ends[long.index(n)]) - lengths[n]
                runs.append((n, s + at - before, stop - at, used + at, offset, 1))
                offset += n
            open_room(capacity - offset, used + at, stop - at)
            at = stop
        used += times

    for n in sorted((n for n in lengths if n <= capacity * share), reverse=True):
        first, count = 0, lengths[n]
        while count:
            i = bisect_left(free, n)
            if i == len(free):
                new = -(-count // (capacity // n))
                open_room(capacity, used, new)
                used += new
                continue
            size = free[i]
            sequence, there = rooms[size].pop()
            if not rooms[size]:
                del rooms[size]
                free.pop(i)
            each = min(size // n, count)
            full = min(there, count // each)
            runs.append((n, first, full * each, sequence, capacity - size, each))
            open_room(size - each * n, sequence, full)
            open_room(size, sequence + full, there - full)
            first, count = first + full * each, count - full * each
    return runs


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """The token ids of every document, with ``end_id`` behind them, in pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start`` (ids of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), and ``part``
    and ``nth``: the piece is the ``nth`` of its length in that part of the
    table.  A null text has only the end id.
    """
    kind = documents.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, seen = encoder(tokenizer).encode, np.array([end_id], dtype="<u4").tobytes(), Counter()
        part = TaskContext.get().partitionId()
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows: list[tuple] = []
                for row, ids in enumerate(encode([t or "" for t in batch.column(1).to_pylist()])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        cut = ids[start * 4:(start + capacity) * 4]
                        rows.append((row, piece, start, len(cut) // 4, cut, part, seen[len(cut)]))
                        seen[len(cut)] += 1
                if rows:
                    row, *rest = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), *map(pa.array, rest)],
                        ["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    schema = f"doc_id {kind.simpleString()}, piece long, start long, length long, ids binary, part long, nth long"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with their place in the packed sequences, ``sequence_id`` and ``offset``.

    ``pieces`` needs ``part``, ``length`` and ``nth`` as :func:`token_pieces`
    gives them, from a written table; other columns are passed on.
    """
    counts = written(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "lengths")
    lengths = dict(counts.groupBy("length").agg(F.sum("n")).collect())  # at most one row per possible length
    runs = np.array(sorted(plan_sequences(lengths, capacity)), dtype=np.int64).reshape(-1, len(PLAN_COLUMNS))
    keys = (runs[:, 0] << 48) + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            length, number = (batch.column(names.index(c)).to_numpy() for c in ("length", "number"))
            found = runs[np.searchsorted(keys, (length << 48) + number, side="right") - 1]
            row, place = np.divmod(number - found[:, 1], found[:, 5])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found[:, 3] + row), pa.array(found[:, 4] + place * length)],
                [*names[:-1], "sequence_id", "offset"])

    up_to_part = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("before", F.coalesce(F.sum("n").over(up_to_part), F.lit(0))).drop("n")
    numbered = pieces.join(starts, ["part", "length"]).withColumn("number", F.col("before") + F.col("nth"))
    numbered = numbered.select(*[c for c in pieces.columns if c not in ("part", "nth")], "number")
    placed = StructType([*numbered.schema.fields[:-1], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.mapInArrow(place, placed)


def pack(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every piece of every document with its ids and its place in a sequence.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Only documents of more than ``capacity`` ids, end id included, are cut.
    Repeated rows are packed as often as they occur.  Returns ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.
    """
    return place_pieces(written(token_pieces(documents, tokenizer, capacity, end_id), "pieces"), capacity)


def piece_places(documents: DataFrame, tokenizer: str) -> DataFrame:
    """As :func:`pack`, with a checksum in place of the ids, which stay in the written table of pieces."""
    pieces = written(token_pieces(documents, tokenizer), "pieces")
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the corpus packed into training sequences."""
    return piece_places(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
