"""Token ids as fixed-width binary rows, packed by best-fit decreasing.

Every task tokenizes its documents in batches and packs each batch on its own:
longest pieces first, each into the fullest row that still has room.  The row
is found in a segment tree over free capacity.  Nothing is shuffled, and a task
holds one batch of tokens at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cadenza.llm.tables import read, written
from cadenza.llm.tokens import encoder, tokenizer_file

ROW_TOKENS = 4096
END_ID = 1
#: Tokens that a task packs at once.
BATCH_TOKENS = 4_000_000


class CapacityTree:
    """Open rows by free capacity, with the tightest fit found in logarithmic time.

    A segment tree whose leaves are the capacities 0 to ``most``; every node
    knows how many open rows lie below it.
    """

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, capacity: int, row: int) -> None:
        self.rows[capacity].append(row)
        self._add(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (capacity, row) with the least capacity of at least ``size``."""
        node = size + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):  # climb until a right neighbour holds a row
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return capacity, self.rows[capacity].pop()


def pack_rows(lengths: list[int], width: int) -> list[list[int]]:
    """Positions in ``lengths`` that share a row of ``width``, by best-fit decreasing."""
    tree, rows = CapacityTree(width), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        capacity, row = tree.take(lengths[i]) or (width, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        tree.put(capacity - lengths[i], row)
    return rows


def token_rows(documents: DataFrame, tokenizer: str, width: int = ROW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """All documents as packed rows of ``width`` token ids.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Every document ends with ``end_id``; longer ones are cut into pieces of
    ``width`` and lose nothing.  Returns ``row_id``; ``ids``, ``width``
    little-endian unsigned 16-bit ids (32-bit if the vocabulary needs them),
    0 behind the last document, so the rows one after another form a matrix;
    ``cumulative_lengths``, 0 and the end of every piece; ``position_resets``,
    the places where positions begin anew at 0; ``position_starts``, the piece's
    place in its document; and ``doc_ids``.  A null text has only its end id.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["row_id", "ids", "cumulative_lengths", "position_resets", "position_starts", "doc_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(tokenizer)
        cell = "<u2" if max(codec.tokenizer.get_vocab_size(), end_id) < 1 << 16 else "<u4"
        next_row, pieces, held = TaskContext.get().partitionId() << 40, [], 0

        def flush(ids: pa.DataType) -> pa.RecordBatch:
            nonlocal next_row
            out = []
            for members in pack_rows([len(p[2]) for p in pieces], width):
                row = np.zeros(width, dtype=cell)
                ends = [0]
                for i in members:
                    ends.append(ends[-1] + len(pieces[i][2]))
                    row[ends[-2]:ends[-1]] = pieces[i][2]
                out.append((next_row, row.tobytes(), ends, ends[:-1], [pieces[i][1] for i in members], [pieces[i][0] for i in members]))
                next_row += 1
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(ids))
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                part = whole.slice(at, 500)
                for doc, ids in zip(part.column(0).to_pylist(), codec.encode([t or "" for t in part.column(1).to_pylist()])):
                    tokens = np.append(np.frombuffer(ids, dtype="<u4"), end_id).astype(cell)
                    pieces += [(doc, start, tokens[start:start + width]) for start in range(0, len(tokens), width)]
                    held += len(tokens)
                if held >= BATCH_TOKENS:
                    yield flush(whole.schema.field(0).type)
                    pieces, held = [], 0
        if pieces:
            yield flush(whole.schema.field(0).type)

    return documents.select("doc_id", "text").mapInArrow(
        run, "row_id long, ids binary, cumulative_lengths array<int>, position_resets array<int>, position_starts array<long>, "
             f"doc_ids array<{kind}>")


def document_token_rows(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the corpus as packed rows of token ids."""
    return written(token_rows(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json")), "token-rows")
