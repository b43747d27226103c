"""Toxic documents by a weighted grammar of clauses.

A learned lexicon and short word lists turn the words of a clause into symbols:
insult, threat, target, negation, reported speech, or any other word.  Small
transducers read them, each with its states and weights: behind a negation the
next few words weigh less, so does all that follows a report, and words near the
people addressed weigh more.  Composed, they are one machine whose weights are
the products of theirs, so "you idiot" counts most, "he said: you are no idiot"
hardly, and a threat only where it has a target.  A document's score comes from
what its matched clauses add up to.

The lexicon is learned from labelled documents and holds whole words and word
beginnings, which also catch inflected forms.  How steeply the score rises with
the clauses' weight is fitted on the same labels.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from cadenza.llm.tables import read, written

#: Most labelled documents that the lexicon and the weights are learned from.
SAMPLE = 20_000
#: Most entries in the learned lexicon.
LEXICON = 2_000
THRESHOLD = 0.3
BEGINNINGS = (4, 5, 6)
#: Different words in toxic documents that a beginning must stand for, so that one insult doesn't mark its innocent relatives.
FORMS = 3

#: Insults known before any label is seen, as a start for small samples.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "worthless", "pathetic", "disgusting", "clown")
THREATS = ("kill", "hurt", "beat", "destroy", "burn", "stab", "shoot", "töten", "umbringen", "tuer", "frapper", "matar", "golpear")
TARGETS = ("you", "your", "he", "she", "they", "them", "those", "du", "ihr", "tu", "vous", "usted", "ustedes")
NEGATIONS = ("not", "never", "isn", "aren", "nicht", "kein", "keine", "pas", "jamais", "nunca", "jamás")
REPORTS = ("said", "says", "called", "quoted", "wrote", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió")

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;\n]")
SYMBOLS = ("word", "insult", "threat", "target", "negation", "report")
#: Words over which a target or negation reaches.
REACH = 4
#: What a threat adds where it has a target, and the share of it where it has none.
THREAT, AIMLESS = 6.0, 0.1

State = tuple[int, ...]
Machine = dict[tuple[State, str], tuple[State, float]]


def transducer(mark: str, weight: float, fades: bool = True) -> Machine:
    """Gives ``weight`` for each symbol behind ``mark``, for ``REACH`` of them or, if it doesn't fade, to the end; 1 elsewhere."""
    return {((left,), symbol): ((REACH if symbol == mark else left - fades if left else 0,), weight if left else 1.0)
            for left in range(REACH + 1) for symbol in SYMBOLS}


def compose(first: Machine, second: Machine) -> Machine:
    """Both machines reading the same symbols, with the product of their weights."""
    return {(a + b, symbol): (first[a, symbol][0] + second[b, symbol][0], first[a, symbol][1] * second[b, symbol][1])
            for a, symbol in first for b, other in second if other == symbol}


AIM = transducer("target", 1.5)
DOUBT = compose(transducer("negation", 0.25), transducer("report", 0.5, fades=False))


def weigh(machine: Machine, symbols: list[str]) -> list[float]:
    """The machine's weight for every symbol."""
    state, weights = (0,) * len(next(iter(machine))[0]), []
    for symbol in symbols:
        state, weight = machine[state, symbol]
        weights.append(weight)
    return weights


@dataclass
class Grammar:
    """The learned lexicon, ``word`` or ``begin*`` to weight, and how the weight of the matched clauses makes a score."""

    lexicon: dict[str, float]
    weights: np.ndarray = field(default_factory=lambda: np.array([1.5]))
    bias: float = -3.0

    def __post_init__(self) -> None:
        lists = {"target": TARGETS, "negation": NEGATIONS, "report": REPORTS, "threat": THREATS}
        self.symbols = {word: symbol for symbol, words in lists.items() for word in words}
        self.finder = ahocorasick.Automaton()
        for entry in {*self.lexicon, *THREATS}:
            self.finder.add_word(entry.rstrip("*"), len(entry.rstrip("*")))
        self.finder.make_automaton()

    def insult(self, word: str) -> float:
        """Weight of the best lexicon entry for a word, 0 if none fits."""
        return max([self.lexicon.get(word, 0.0), *(self.lexicon.get(word[:n] + "*", 0.0) for n in BEGINNINGS)])

    def read_clause(self, clause: str) -> float:
        """What the insults and threats of a clause weigh."""
        words = WORD.findall(clause)
        known = [self.symbols.get(w) for w in words]
        own = [0.0 if s else self.insult(w) for w, s in zip(words, known)]
        symbols = [s or ("insult" if w else "word") for s, w in zip(known, own)]
        total = 0.0
        # A target counts before and behind a word, so its machine reads the clause both ways.
        aims = map(max, weigh(AIM, symbols), reversed(weigh(AIM, symbols[::-1])))
        for symbol, weight, aim, doubt in zip(symbols, own, aims, weigh(DOUBT, symbols)):
            if symbol == "insult":
                total += weight * aim * doubt
            elif symbol == "threat":
                total += THREAT * doubt * (1 if aim > 1 else AIMLESS)
        return total

    def evidence(self, text: str | None) -> np.ndarray:
        """What the matched clauses of a whole text add up to, on a log scale."""
        found, text, done = np.zeros(1), (text or "").lower(), 0
        for end, length in self.finder.iter(text):
            start = end - length + 1
            if start < done or (start and text[start - 1].isalpha()):
                continue
            begin = max(done, *(text.rfind(c, done, start) + 1 for c in ".!?;\n"))
            stop = CLAUSE_END.search(text, end)
            done = stop.start() if stop else len(text)
            found += self.read_clause(text[begin:done])
        return np.log1p(found)

    def score(self, evidence: np.ndarray) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + float(self.weights @ evidence)))))


def learn_lexicon(labelled: DataFrame, size: int = LEXICON) -> dict[str, float]:
    """Words and word beginnings that mark toxic documents in ``labelled`` (``text``, ``toxic``).

    The weight is how much likelier an entry is in a toxic document, as a
    logarithm and less two standard errors.
    """
    toxic, clean = (F.count(F.when(F.col("toxic") == v, 1)).alias(n) for v, n in ((1, "toxic"), (0, "clean")))
    total = labelled.agg(toxic, clean).first()
    words = (labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
             .where(F.length("word") >= 3).groupBy("word").agg(toxic, clean))
    forms = F.array(F.col("word"), *[F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
                                     for n in BEGINNINGS])
    odds = F.log((F.col("toxic") + 0.5) / (total["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (total["clean"] + 1))
    doubt = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    entries = (words.select("toxic", "clean", F.explode(forms).alias("entry")).where("entry is not null").groupBy("entry")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count_if(F.col("toxic") > 0).alias("forms"))
               .where((F.col("toxic") >= 3) & (~F.endswith("entry", F.lit("*")) | (F.col("forms") >= FORMS)))
               .select("entry", (odds - 2 * doubt).alias("weight"), "toxic").where("weight > 1")
               .orderBy(F.desc("weight"), "entry").limit(size))
    learned = {r["entry"]: r["weight"] for r in entries.collect()}
    return {w: 2.0 for w in INSULTS} | learned


def fit_weights(evidence: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression with weights of at least 0 by gradient steps, pulled towards 1."""
    x = np.column_stack([evidence, np.ones(len(evidence))])
    w = np.array([1.0] * evidence.shape[1] + [-3.0])
    pull = np.array([1.0] * evidence.shape[1] + [0.0])
    for _ in range(3000):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= 0.5 * (x.T @ (p - toxic) + 0.1 * pull * (w - 1)) / (len(x) * 0.25 * max(1.0, (x * x).sum(1).mean()))
        w[:-1] = np.maximum(w[:-1], 0)
    return w[:-1], float(w[-1])


def learn_grammar(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Grammar:
    """A grammar from at most ``sample`` labelled documents, drawn by a hash of doc_id.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; others are passed over).
    Copies of one text count once.  Without labels of both kinds the grammar
    knows only its starting lexicon.
    """
    drawn = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # At most ``sample`` ids: small enough to send to every task.
    texts = written(documents.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id"), "labelled")
    first = texts.groupBy(F.xxhash64("text")).agg(F.min("doc_id").alias("doc_id"))
    labelled = texts.join(F.broadcast(first.select("doc_id")), "doc_id")
    grammar = Grammar(learn_lexicon(labelled))
    rows = labelled.select("toxic", "text").mapInArrow(_evidence_of(grammar), "toxic int, evidence array<double>").collect()
    toxic = np.array([r["toxic"] for r in rows], dtype=float)
    if len(rows) and 0 < toxic.mean() < 1:
        weights, bias = fit_weights(np.array([r["evidence"] for r in rows]), toxic)
        grammar = Grammar(grammar.lexicon, weights, bias)
    return grammar


def _evidence_of(grammar: Grammar):
    parts = (grammar.lexicon, grammar.weights, grammar.bias)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Grammar(*parts)
        for batch in batches:
            found = [own.evidence(t.as_py()).tolist() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int32()), pa.array(found, pa.list_(pa.float64()))], ["toxic", "evidence"])

    return run


def _scored(documents: DataFrame, grammar: Grammar, threshold: float) -> DataFrame:
    """``whole`` (all columns of a row, so that no name can clash), ``score`` and ``predicted``."""
    parts = (grammar.lexicon, grammar.weights, grammar.bias)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Grammar(*parts)
        for batch in batches:
            scores = [own.score(own.evidence(t.as_py())) for t in batch.column(1)]
            marks = pa.array([int(s >= threshold) for s in scores], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), marks], ["whole", "score", "predicted"])

    rows = documents.select(F.struct("*").alias("whole"), F.col("text"))
    return rows.mapInArrow(run, StructType([rows.schema["whole"], StructField("score", DoubleType()), StructField("predicted", IntegerType())]))


def score_documents(documents: DataFrame, grammar: Grammar, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on); other columns stay.

    Only ``text`` decides the score; a null text counts as empty.  Columns that
    are already named ``score`` or ``predicted`` are replaced.
    """
    others = [f"whole.`{c}`" for c in documents.columns if c.lower() not in ("score", "predicted")]
    return _scored(documents, grammar, threshold).select(*others, "score", "predicted")


def drop_toxic(documents: DataFrame, grammar: Grammar, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those whose score is ``threshold`` or more; all columns stay as they are."""
    return _scored(documents, grammar, threshold).where(F.col("predicted") == 0).select("whole.*")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a quarter of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document of the corpus, learned from the labels that are not held out."""
    documents = read(spark, root, "documents")
    grammar = learn_grammar(documents, read(spark, root, "labels").where(~held_out()))
    scored = score_documents(documents.select("doc_id", "text"), grammar)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
