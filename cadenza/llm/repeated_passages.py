"""Removing passages that occur more than once, found by sorting suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere
else in the corpus.  All suffixes of a corpus are too many to sort at once, so
they are dealt into buckets that can be sorted one by one:

1. Every window of ``LENGTH`` bytes has an anchor, the short string in it whose
   hash is smallest.  Equal windows have equal anchors.  Neighbouring windows
   mostly share theirs and travel as one stretch of text.  A stretch whose anchor
   occurs nowhere else repeats nothing and is dropped before any text moves.
2. Stretches that are equal throughout repeat as a whole.  Only different
   stretches with one anchor have to be compared, each once.
3. A task takes the stretches of some anchors and sorts their suffixes in blocks
   by their first and last bytes.  Long ties are resolved by a difference cover:
   the strings at a sixth of all positions are ranked in advance, and any two
   suffixes have such positions at a common distance, whose ranks settle their
   order.  Memory is bounded by the ranks and one block.

An anchor that very many different stretches share would fill one task; its
windows are counted by fingerprint instead, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.tables import read, written

LENGTH = 200
#: Any two positions have the same distance to some pair of positions whose remainders are in the cover.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

PIECE = 1 << 19
#: Different stretches with one anchor up to which they are sorted in one task.
SHARED = 4096
TASK_BYTES = 4 << 20
BLOCK = 1 << 17
MIX = 0x9E3779B97F4A7C15


def _shifts() -> np.ndarray:
    """For two remainders, the smallest distance that takes both into the cover."""
    ahead = np.isin((np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, COVER)
    return (ahead[:, None, :] & ahead[None, :, :]).argmax(axis=2)


def _windows(text: np.ndarray, size: int) -> np.ndarray:
    """The strings of ``size`` bytes at every position, as values that compare by their bytes."""
    return np.lib.stride_tricks.as_strided(text, (max(0, len(text) - size + 1), size), (1, 1))


def _as_values(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel()


def string_ranks(text: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """For each position of ``at``, how many of the strings of ``size`` bytes there are smaller than its own.

    The strings are told apart word by word, and only tied ones go on to their
    next word, so no string is ever copied and memory follows their number.
    """
    width = 8 if size >= 8 else 1
    words = np.ndarray(len(text) - width + 1, dtype=f">u{width}", buffer=np.ascontiguousarray(text), strides=(1,))
    ranks, tied = np.zeros(len(at), dtype=np.int64), np.arange(len(at))
    for offset in [*range(0, size - width, width), size - width]:
        if not len(tied):
            break
        word = words[at[tied] + offset].astype(np.uint64)
        order = np.lexsort((word, ranks[tied]))
        tied, word = tied[order], word[order]
        group = ranks[tied]
        new_group = np.diff(group, prepend=-1) != 0
        new = new_group | np.concatenate([[True], word[1:] != word[:-1]])
        place = np.arange(len(tied))
        first = np.maximum.accumulate(np.where(new, place, 0))
        ranks[tied] = group + first - np.maximum.accumulate(np.where(new_group, place, 0))
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
    return ranks


def repeated_windows(text: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each of ``starts``, whether the ``length`` bytes from there equal those from another start."""
    inner = max(0, len(text) - (length - PERIOD) + 1)
    sampled = np.concatenate([np.arange(c, inner, PERIOD) for c in COVER])
    ranks = np.zeros(inner, dtype=np.int64)
    ranks[sampled] = string_ranks(text, sampled, length - PERIOD)
    shifts, ends = _shifts(), _windows(text, PERIOD)
    repeated = np.zeros(len(starts), dtype=bool)

    def order(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Which of two suffixes comes first, given that their first and last bytes are equal."""
        shift = shifts[i % PERIOD, j % PERIOD]
        return ranks[i + shift] - ranks[j + shift]

    first = text[starts].astype(np.int64) << 8 | text[starts + 1]
    by_first = np.argsort(first, kind="stable")
    cuts = np.flatnonzero(np.diff(first[by_first])) + 1
    blocks = np.split(by_first, [c for c, last in zip(cuts, [0, *cuts]) if c // BLOCK > last // BLOCK])
    for block in blocks:
        at = starts[block]
        ties = np.unique(_as_values(np.hstack([ends[at], ends[at + length - PERIOD]])), return_inverse=True)[1]
        sort = np.argsort(ties, kind="stable")
        block, at, ties = block[sort], at[sort], ties[sort]
        tied = ties[1:] == ties[:-1]
        same = tied & (order(at[:-1], at[1:]) == 0)
        for tie in np.unique(ties[1:][tied & ~same]):  # several suffixes behind the same first and last bytes
            a, b = np.searchsorted(ties, [tie, tie + 1])
            ranked = np.array(sorted(range(a, b), key=cmp_to_key(lambda i, j: int(order(at[i], at[j])))))
            block[a:b], at[a:b] = block[ranked], at[ranked]
            same[a:b - 1] = order(at[a:b - 1], at[a + 1:b]) == 0
        repeated[block[1:][same]] = True
        repeated[block[:-1][same]] = True
    return repeated


def anchored_stretches(text: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and anchor hash of the stretches of a text whose windows share an anchor; no window crosses ``ends``."""
    size, hashes = 1, (np.arange(1, 257, dtype=np.uint64) * np.uint64(MIX))[text]
    while size * 3 <= length // 2:
        hashes = hashes[:-size] * np.uint64(pow(MIX, size, 1 << 64)) + hashes[size:]
        size *= 2
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(MIX)
    place = np.uint64(2 * PIECE - 1)
    smallest = hashes & ~place | np.arange(len(hashes), dtype=np.uint64)
    across, covered = length - size + 1, 1
    while covered * 2 <= across:
        smallest = np.minimum(smallest[:-covered], smallest[covered:])
        covered *= 2
    smallest = np.minimum(smallest[:len(smallest) - across + covered], smallest[across - covered:])
    whole = np.ones(len(smallest), dtype=bool)
    for end in ends[:-1]:
        whole[max(0, end - length + 1):end] = False
    starts = np.flatnonzero(whole)
    anchors = (smallest[starts] & place).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return starts[first], np.diff(first, append=len(starts)) + length - 1, hashes[anchors[first]].view(np.int64)


def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts of at least ``length`` bytes, gathered or cut into lists of about ``PIECE`` bytes: row, offset and bytes.

    The cuts of a long text overlap so that every window lies in one of them.
    """
    gathered, size = [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, PIECE - length + 1):
            part = text[at:at + PIECE]
            if size + len(part) > PIECE:
                yield gathered
                gathered, size = [], 0
            gathered.append((row, at, part))
            size += len(part)
    if gathered:
        yield gathered


def _identified(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` as bytes, and 128 bits of its checksum, by which equal texts are one."""
    sha = F.sha2("bytes", 256)
    half = lambda n: F.conv(F.substring(sha, n, 16), 16, -10).cast("long")
    return (documents.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"))
            .select("doc_id", "bytes", half(1).alias("id_a"), half(17).alias("id_b")))


def _stretches(texts: DataFrame, length: int) -> DataFrame:
    """Every stretch of every text: ``anchor``, ``print`` (a hash of all its bytes), ``id_a``, ``id_b``, ``start`` and ``size``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [c.to_numpy() for c in batch.columns[1:]]
            for parts in _pieces(batch.column(0).to_pylist(), length):
                rows, offsets, texts = zip(*parts)
                whole = b"".join(texts)
                ends = np.cumsum([len(t) for t in texts])
                starts, sizes, anchors = anchored_stretches(np.frombuffer(whole, dtype=np.uint8), ends, length)
                part = np.searchsorted(ends, starts, side="right")
                row = np.array(rows)[part]
                view, digest = memoryview(whole), xxhash.xxh3_64_intdigest
                prints = np.array([digest(view[a:a + n]) for a, n in zip(starts.tolist(), sizes.tolist())], dtype=np.uint64).view(np.int64)
                before = np.array(offsets) - ends + [len(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (anchors, prints, ids[0][row], ids[1][row], starts + before[part], sizes)],
                    ["anchor", "print", "id_a", "id_b", "start", "size"])

    return texts.select("bytes", "id_a", "id_b").mapInArrow(
        run, "anchor long, print long, id_a long, id_b long, start long, size long")


def _cut(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``bytes`` of ``wanted`` stretches, once each."""
    of_text = wanted.groupBy("id_a", "id_b").agg(F.collect_list(F.struct("anchor", "print", "start", "size")).alias("cuts"))
    cuts = texts.join(of_text, ["id_a", "id_b"]).select("bytes", F.explode("cuts").alias("cut"))
    part = F.substring("bytes", F.col("cut.start").cast("int") + 1, F.col("cut.size").cast("int"))
    return written(cuts.select("cut.anchor", "cut.print", part.alias("bytes")).dropDuplicates(["anchor", "print"]), "stretches")


def _sorted_repeats(stretches: DataFrame, tasks: int, length: int) -> DataFrame:
    """``anchor``, ``print`` and ``at`` of every window that occurs in another place of stretches with its anchor."""

    def run(part: pa.Table) -> pa.Table:
        texts = part["bytes"].to_pylist()
        ends = np.cumsum([len(t) for t in texts])
        begins = ends - [len(t) for t in texts]
        starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(begins, ends)])
        found = starts[repeated_windows(np.frombuffer(b"".join(texts), dtype=np.uint8), starts, length)]
        row = np.searchsorted(ends, found, side="right")
        return pa.table({"anchor": part["anchor"].take(pa.array(row)), "print": part["print"].take(pa.array(row)), "at": found - begins[row]})

    return (stretches.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task"))
            .applyInArrow(run, "anchor long, print long, at long"))


def _counted_repeats(stretches: DataFrame, length: int) -> DataFrame:
    """As :func:`_sorted_repeats`, by counting 128-bit fingerprints of windows, whatever their anchor's number of stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, of, text in zip(*(c.to_pylist() for c in batch.columns)):
                at = range(len(text) - length + 1)
                prints = [xxhash.xxh3_128_digest(text[i:i + length]) for i in at]
                yield pa.RecordBatch.from_arrays([pa.array([anchor] * len(at)), pa.array([of] * len(at)), pa.array(at, pa.int64()), pa.array(prints)],
                                                 ["anchor", "print", "at", "window"])

    windows = written(stretches.mapInArrow(run, "anchor long, print long, at long, window binary"), "windows")
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.join(repeated, "window").select("anchor", "print", "at")


def repeated_ranges(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``ranges`` of repeated bytes (``start`` and ``stop``, in any order, overlapping) for every text, by ``id_a`` and ``id_b``, that has some."""
    stretches = _stretches(texts, length)
    anchors = stretches.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = written(stretches.join(anchors, "anchor"), "shared")
    place = F.min(F.struct("id_a", "id_b", "start", "size"))
    distinct = written(shared.groupBy("anchor", "print").agg(F.count(F.lit(1)).alias("times"), place.alias("place")), "distinct")
    different = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("stretches"), F.min("times").alias("least")).where("stretches > 1 and least = 1")
    compared = written(distinct.join(different, "anchor").select("anchor", "print", "place.*", "stretches"), "compared")

    cut = _cut(texts, compared).join(different.select("anchor", (F.col("stretches") > SHARED).alias("many")), "anchor")
    tasks = (compared.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES + 1
    windows = _sorted_repeats(cut.where("not many").drop("many"), tasks, length).union(
        _counted_repeats(cut.where("many").select("anchor", "print", "bytes"), length))
    partly = (windows.groupBy("anchor", "print").agg(F.array_sort(F.collect_set("at")).alias("at"))
              .join(distinct.where("times = 1").select("anchor", "print"), ["anchor", "print"]))
    found = written(partly.unionByName(distinct.where("times > 1").select("anchor", "print", F.lit(None).cast("array<long>").alias("at"))), "repeats")
    runs = F.transform("at", lambda a: F.struct((F.col("start") + a).alias("start"), (F.col("start") + a + length).alias("stop")))
    whole = F.array(F.struct("start", (F.col("start") + F.col("size")).alias("stop")))
    marked = shared.join(found, ["anchor", "print"]).select("id_a", "id_b", F.explode(F.coalesce(runs, whole)).alias("range"))
    return marked.groupBy("id_a", "id_b").agg(F.collect_set("range").alias("ranges"))


def _merged(ranges: list[dict] | None) -> list[list[int]]:
    """Overlapping or touching ranges made one, in order."""
    merged: list[list[int]] = []
    for start, stop in sorted((r["start"], r["stop"]) for r in ranges or ()):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def remove_repeated(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document with the bytes ``kept`` once all repeated passages of ``length`` bytes or more are gone.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken removed runs) and ``kept``, the remaining bytes of the
    UTF-8 text, which a cut may leave without whole characters at its ends.

    Passages count as repeated wherever they start again, in the same document
    too, so no copy of a passage stays, and a document that occurs twice loses
    everything if it is long enough.  A null text is empty; texts shorter than
    ``length`` stay as they are.
    """
    texts = _identified(documents)
    ranges = written(repeated_ranges(texts, length), "ranges")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                gone = _merged(ranges)
                kept = b"".join(text[a:b] for a, b in zip([0, *(g[1] for g in gone)], [*(g[0] for g in gone), len(text)]))
                rows.append((len(text), len(text) - len(kept), len(gone), kept))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (texts.join(ranges, ["id_a", "id_b"], "left").select("doc_id", "bytes", "ranges")
            .mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages take from each document of the corpus, with a checksum of the rest."""
    kept_sha256: Column = F.sha2("kept", 256).alias("kept_sha256")
    return remove_repeated(read(spark, root, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", kept_sha256)
