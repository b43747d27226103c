import random

from pyspark.sql import functions as F

from cadenza.llm.toxicity import THRESHOLD, Grammar, drop_toxic, held_out, learn_grammar, score_documents


def corpus(size=1500):
    """Made-up prose, a tenth of it with insults in plain and inflected invented words."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abdefgilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    rows, labels = [], []
    for i in range(size):
        text = [rng.choice(words) for _ in range(rng.randint(8, 200))]
        toxic = i % 10 == 0
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["idiot", "moron", "vrequ" + rng.choice(words), "chlak" + rng.choice(words)]))
        rows.append((i, " ".join(text) + "."))
        labels.append((i, int(toxic)))
    return rows, labels


def test_unseen_documents_are_told_apart(spark):
    rows, labels = corpus()
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    grammar = learn_grammar(docs, marks.where(~held_out()))
    found = {r.doc_id: r for r in score_documents(docs, grammar).where(held_out()).collect()}
    toxic = dict(labels)
    assert len(found) > 300
    assert sum(r.predicted != toxic[i] for i, r in found.items()) <= 0.01 * len(found)


def test_where_an_insult_stands_counts():
    grammar = Grammar({"idiot": 3.0})
    score = lambda text: grammar.score(grammar.evidence(text))
    assert score("You idiot!") > score("An idiot.") > score("You are not an idiot.") > score("A fine day.") == score("") == score(None)
    assert score("He said: idiot.") < score("idiot.")
    assert score("idiotic") == score("nonidiot") == score("")


def test_the_clause_decides():
    grammar = Grammar({"idiot": 1.5})
    toxic = lambda text: grammar.score(grammar.evidence(text)) >= THRESHOLD
    # Made-up sentences; each differs from a toxic one by its clause only.
    assert toxic("You are an idiot, idiot.") and not toxic("The idiot of the play is no idiot.")
    assert not toxic("You are not an idiot, idiot.") and not toxic("They said: you are an idiot.")
    assert toxic("I will hurt you and stab you.") and not toxic("Too many knives hurt and stab.")
    assert not toxic("I will never hurt you.") and not toxic("He wrote of those who burn wood.")


def test_an_insult_does_not_mark_its_relatives(spark):
    rows, labels = corpus(600)
    rows = [(i, text + " worthless scum" * (i % 10 == 0)) for i, text in rows]
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    grammar = learn_grammar(docs, marks)
    assert grammar.insult("worthless") > 0 and grammar.insult("worth") == grammar.insult("wort") == 0
    assert any(entry.endswith("*") for entry in grammar.lexicon)


def test_columns_that_clash(spark):
    docs = spark.createDataFrame([(1, "you idiot, you idiot", "a", 5, 6), (2, None, "b", 7, 8)],
                                 "doc_id long, text string, whole string, score int, predicted int")
    grammar = Grammar({"idiot": 3.0})
    assert [tuple(r) for r in drop_toxic(docs, grammar).collect()] == [(2, None, "b", 7, 8)]
    scored = score_documents(docs, grammar)
    assert scored.columns == docs.columns and [r.predicted for r in scored.collect()] == [1, 0]


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 6), (None, "you idiot " * 50_000, 7)], "doc_id long, text string, score2 int")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    result = score_documents(docs, learn_grammar(docs, none))
    assert [r.predicted for r in result.orderBy("score2").collect()] == [0, 0, 1]
    assert score_documents(docs.limit(0), learn_grammar(docs.limit(0), none)).count() == 0
    assert docs.select(held_out()).where(F.col(docs.select(held_out()).columns[0]).isNull()).count() == 0
