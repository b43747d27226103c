import random
import re

from pyspark.sql import functions as F

from cadenza.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        twice = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def strict_spans(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m.group())]


def test_strict_finds_match_python(spark):
    rng = random.Random(3)
    # Made-up personal data and near misses.
    bits = ["a.b@c.de", "x@y", "@", "p@q.r_s@t.u", "+1 (456) 555-2186", "+49", "4111 1111 1111 1111", "4111-1111-1111-1112", "255.1.2.03",
            "256.1.1.1", "1.2.3.4.5", "0000000000000000", "12", " ", "word", "é", "𝔘", "\x01", "\x02", "+", ".", "-", "\n", "(0)", "00012.0.0.1"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 25))) for _ in range(500)]
    texts += [None, "", "1" * 50_000, "a" * 50_000, "a." * 20_000 + "@", "+1" + " " * 50_000, "a@" * 20_000, "1 " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit("clash"))
    result = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(result) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in result[i].strict] == strict_spans(text), text
        assert {tuple(s) for s in result[i].strict} <= {tuple(s) for s in result[i].spans}


def test_likely_finds_are_added(spark):
    rng = random.Random(4)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    # Made-up contacts in the strict form, codes that are none, and contacts that the strict form misses.
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    address = lambda: f"{word()}{number(2)}{rng.choice(['', '.' + word()])}@{'.'.join(word() for _ in range(rng.randint(2, 4)))}"
    texts = [f"please mail {address()} today" for _ in range(200)]
    texts += [f"the part x{number(6)}y{number(7)}z is new" for _ in range(200)]
    texts += ["please mail jo12.x(at)mail.example(dot)com today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    result = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [tuple(s) for s in result[400].spans] == [("email", 12, 42)]
    assert not any(result[i].spans for i in range(200, 400))


def test_a_text_gets_the_same_spans_in_any_table(spark):
    # Made-up contacts that the strict patterns miss, and numbers that are none.
    texts = ["please mail jo12.x(at)mail.example(dot)com today", "call (555) 218-6543 now", "on 2021-04-05, about 1 200 000 people came"]
    small = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    large = small.unionByName(spark.range(3, 500).select("id", F.concat(F.lit("mail a"), "id", F.lit("@b.example 10.0.0.1"))).toDF("doc_id", "text"))
    first, second = ({r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(t).where("doc_id < 3").collect()} for t in (small, large))
    assert first == second == {0: [("email", 12, 42)], 1: [("phone", 6, 19)], 2: []}


def test_a_text_with_very_many_finds(spark):
    # A made-up list of 5,000 addresses.
    docs = spark.createDataFrame([(1, "a@b.example " * 5_000)], "doc_id long, text string")
    assert len(find_personal_data(docs).first().strict) == 5_000


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
