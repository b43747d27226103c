"""Personal data in texts: strict patterns, and boosted trees for what they miss.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers.
Loose generators propose further spans, which may overlap: anything that holds
an at sign, written out or not, and any run of digits with separators.  Trees
boosted on the form of a span and the text around it tell personal data from
dates, amounts and codes.  They learn from made-up examples of both, so a text
gets the same spans in any corpus, and the score from which on a proposal counts
is the one that keeps nearly all errors out among examples held back.

Texts never leave the executors' JVMs: matches are marked in the text by one
replacement and read back with their positions.
"""

from __future__ import annotations

import random
import re
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import read, written

#: Leftmost matches, in Java's syntax.  Where nothing could be given back, quantifiers are possessive (++), and a match
#: that cannot start inside a run of its own characters is not tried there, so a long run costs linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "address": r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[\w-]{1,64}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,64}+){1,8}+",
    "number": r"[0-9](?:[ ().\-/]{0,2}+[0-9]){5,40}+",
}
KINDS = (*STRICT, *PROPOSED)
CONTEXT = 24
HINTS = ("(?i)mail", "(?i)phone|call|tel|mobil", "(?i)card|visa|kredit|carte|tarjeta", r"(?i)\bip\b|host|server", r"[A-Za-z]$", r"\+$")
#: Made-up examples of each form, and the share of personal data wanted among held-back examples above the threshold.
EXAMPLES = 60
PRECISION = 0.98
#: Text before a span, its form (w: a word, 9: a digit) and text after it.
PERSONAL = (
    ("please mail ", "w99(at)w.w(dot)com", " today"), ("e-mail: ", "w.w [at] w [dot] org", ""), ("write to ", "w@ w.w", " or"), ("contact ", "w (at) w-w.net", "."),
    ("mail ", "w.w99(at)w.w", ","), ("call ", "(999) 999-9999", " now"), ("Tel. ", "0999/9999999", ""), ("phone ", "999-999-9999", " or"),
    ("mobil: ", "0999 999 9999", "."), ("telefono ", "99 99 99 99 99", ","), ("my card is ", "9999.9999.9999.9999", " and"), ("visa ", "9999/9999/9999/9999", ""),
)
OTHER = (
    ("the part x", "999999", "y is"), ("code y", "9999999", "z is new"), ("on ", "2099-99-99", ", the"), ("from ", "99.99.2099", " to"), ("ISBN ", "978-9-99-999999-9", ""),
    ("about ", "9 999 999", " people"), ("worth ", "9.999.999", " euros"), ("order ", "9999999999", " of"), ("version ", "99.9.99.9.9", " of"),
    ("in ", "1999-2099 2099", ""), ("between ", "1999 2099", " and"), ("number ", "99999999", ";"), ("at ", "99.9999 99.9999", " north"), ("", "9999999999999999", "e"),
    ("def f ", "w @ w.w", " = w"), ("see ", "w@w.w", "(x)"),
)


def marked_spans(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` as an array of ``skip`` (code points since the last match), ``match``, ``before`` and ``after``."""
    marked = F.split(F.regexp_replace(text, f"({pattern})", "\u0001$1\u0002"), "\u0001")

    def read_back(parts: Column) -> Column:
        def one(part: Column, i: Column) -> Column:
            earlier = F.element_at(parts, i + 1)
            gap = F.when(i == 0, earlier).otherwise(F.substring_index(earlier, "\u0002", -1))
            return F.struct(F.length(gap).cast("long").alias("skip"), F.substring_index(part, "\u0002", 1).alias("match"),
                            F.right(gap, F.lit(CONTEXT)).alias("before"),
                            F.left(F.substring_index(part, "\u0002", -1), F.lit(CONTEXT)).alias("after"))
        return F.transform(F.slice(parts, F.lit(2), F.size(parts)), one)

    return F.transform(F.array(marked), read_back)[0]  # the inner function sees the parts without splitting again


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return (F.when(kind == "ip", match.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15))
            .otherwise(True))


def _found(texts: DataFrame) -> DataFrame:
    """One row per match of any pattern: ``row``, ``kind``, ``start``, ``end``, ``match``, ``before``, ``after``."""
    each = reduce(DataFrame.unionByName, [
        texts.select("row", F.lit(kind).alias("kind"), F.posexplode(kind).alias("nth", "span")) for kind in KINDS])
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("span.match")
    end = F.sum(F.col("span.skip") + length).over(so_far)
    return each.select("row", "kind", (end - length).alias("start"), end.alias("end"), "span.match", "span.before", "span.after")


def _features(match: Column, before: Column, after: Column) -> dict[str, Column]:
    count = lambda pattern: F.regexp_count(match, F.lit(pattern)).cast("double")
    form = {"length": F.length(match).cast("double"), "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "dots": count(r"\."),
            "dashes": count("-"), "spaces": count(" "), "brackets": count(r"[()\[\]]"), "groups": count("[0-9]+")}
    hints = {f"hint_{i}": before.rlike(h).cast("double") for i, h in enumerate(HINTS)}
    return form | hints | {"letter_after": after.rlike("^[A-Za-z]").cast("double")}


def made_up_examples(each: int = EXAMPLES, seed: int = 7) -> list[tuple]:
    """``match``, ``before``, ``after``, ``label`` (1.0: personal) and ``held`` (kept from fitting), by the forms above."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randint(2, 9)))
    rows = []
    for label, forms in ((1.0, PERSONAL), (0.0, OTHER)):
        for before, form, after in forms:
            for n in range(each):
                match = re.sub(r"\bw|9", lambda m: str(draw.randint(0, 9)) if m[0] == "9" else word(), form)
                rows.append((match, draw.choice([before, before, f"{word()} {before}"]), after, label, n % 3 == 0))
    return rows


def _with_features(spans: DataFrame) -> DataFrame:
    features = _features(F.col("match"), F.col("before"), F.col("after"))
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(spans.withColumns(features))


def boosted_spans(proposals: DataFrame, precision: float = PRECISION) -> DataFrame:
    """The ``proposals`` (``row``, ``start``, ``end``, ``match``, ``before``, ``after``) that are personal data: ``row``, ``kind``, ``start``, ``end``."""
    examples = _with_features(proposals.sparkSession.createDataFrame(made_up_examples(), "match string, before string, after string, label double, held boolean"))
    score = vector_to_array("probability")[1].alias("score")
    trees = GBTClassifier(maxIter=10, maxDepth=4, minInstancesPerNode=5, seed=7).fit(examples.where("not held").select("features", "label"))
    held = sorted(map(tuple, trees.transform(examples.where("held")).select(score, "label").collect()), reverse=True)  # a fixed number of rows
    right = [sum(label for _, label in held[:n]) / n for n in range(1, len(held) + 1)]
    least = max(0.5, min((s for (s, _), share in zip(held, right) if share >= precision), default=1.0))
    digits = F.length(F.regexp_replace("match", "[^0-9]", ""))
    kind = (F.when(F.col("match").rlike(r"@|\(at\)|\[at\]"), "email").when(F.col("match").rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip")
            .when(digits >= 13, "card").otherwise("phone"))
    return trees.transform(_with_features(proposals)).where(score >= least).select("row", kind.alias("kind"), "start", "end")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``strict`` and ``spans``, arrays
    of ``kind``, ``start`` and ``end`` in code points, end exclusive, sorted by
    kind (email, ip, card, phone) and start.  ``strict`` holds the finds of the
    strict patterns, ``spans`` those and the added ones.  A null or empty text
    has none.
    """
    # Characters that serve as marks are swapped for one that no pattern takes, which leaves all positions as they are.
    text = F.translate(F.coalesce(F.col("text"), F.lit("")), "\u0001\u0002", "\u0003\u0003")
    some = F.col("text").rlike(r"[0-9@]|\(at\)|\[at\]")
    none = F.array().cast("array<struct<skip:bigint,match:string,before:string,after:string>>")
    texts = written(
        documents.select("doc_id", text.alias("text")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id",
            *[F.when(some, marked_spans(F.col("text"), p)).otherwise(none).alias(k) for k, p in (STRICT | PROPOSED).items()]),
        "marked",
    )
    found = written(_found(texts).where(_valid(F.col("kind"), F.col("match"))), "found")
    is_strict = F.col("kind").isin(*STRICT)
    strict = found.where(is_strict).select("row", "kind", "start", "end")
    # A proposal overlaps a strict find that starts before it and ends behind its start, or starts inside it.
    by_start = Window.partitionBy("row").orderBy("start")
    reached = F.max(F.when(is_strict, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.min(F.when(is_strict, F.col("start"))).over(by_start.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    apart = F.coalesce(reached <= F.col("start"), F.lit(True)) & F.coalesce(following >= F.col("end"), F.lit(True))
    proposals = found.withColumn("apart", apart).where(~is_strict & F.col("apart"))
    spans = strict.withColumn("strict", F.lit(True)).unionByName(boosted_spans(proposals).withColumn("strict", F.lit(False)))
    order = F.array_position(F.array(*map(F.lit, STRICT)), F.col("kind"))
    each = F.sort_array(F.collect_list(F.struct(order.alias("at"), "start", "end", "kind", "strict")))
    grouped = spans.groupBy("row").agg(each.alias("each"))
    as_span = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    all_spans = F.coalesce(F.transform("each", as_span), F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>"))
    base = F.coalesce(F.transform(F.filter("each", lambda s: s["strict"]), as_span),
                      F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>"))
    return texts.select("row", "doc_id").join(grouped, "row", "left").select("doc_id", base.alias("strict"), all_spans.alias("spans"))


def _is(kind: str):
    return lambda found: found == kind


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents of the corpus: counts and a checksum of the strict finds, and all spans as text."""
    found = find_personal_data(read(spark, root, "documents"))
    written_out = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.array_size(F.filter(F.transform("strict", lambda s: s["kind"]), _is(k))).cast("long").alias(f"n_{k}") for k in STRICT]
    return found.select("doc_id", *counts, F.sha2(written_out("strict"), 256).alias("base_sha256"), written_out("spans").alias("spans"))
