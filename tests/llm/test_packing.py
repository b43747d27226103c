import os
import random
from array import array
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cadenza.llm.packing import pack, plan_sequences
from cadenza.llm.tokens import Encoder
from tests.llm.corpus import SCHEMA, documents


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def placed(lengths, capacity):
    """Sequences that a plan gives, after checking that every document lies in one and nothing overlaps."""
    sequences, seen = defaultdict(list), Counter()
    for length, first, count, sequence, offset, each in plan_sequences(lengths, capacity):
        seen[length] += count
        for r in range(count):
            sequences[sequence + r // each].append((offset + r % each * length, length))
    assert seen == lengths
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_plan_places_everything_in_few_sequences():
    rng = random.Random(1)
    for _ in range(100):
        capacity = rng.choice([1, 10, 64, 4096])
        placed(Counter(rng.randint(1, capacity) for _ in range(rng.choice([1, 5, 50, 500]))), capacity)
    lengths = Counter(min(4096, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(50_000))
    assert placed(lengths, 4096) <= 1.005 * sum(n * c for n, c in lengths.items()) / 4096 + 1
    assert placed(Counter({2049: 10, 2047: 10}), 4096) == 10
    assert plan_sequences({}, 4096) == []


def best_fit_decreasing(lengths, capacity):
    free, used = [], 0
    for length in sorted(lengths.elements(), reverse=True):
        at = bisect_left(free, length)
        room = free.pop(at) if at < len(free) else capacity
        used += room == capacity
        if room > length:
            insort(free, room - length)
    return used


def test_no_more_sequences_than_best_fit_decreasing():
    rng = random.Random(2)
    draws = [lambda: min(4096, int(rng.lognormvariate(7.5, 0.8)) + 1), lambda: rng.randint(1, 4096), lambda: rng.randint(820, 3000),
             lambda: rng.choice([1000, 1500, 1596, 2500])]
    for draw in draws:
        lengths = Counter(draw() for _ in range(10_000))
        assert placed(lengths, 4096) <= best_fit_decreasing(lengths, 4096)


def test_packed_ids_are_those_of_the_tokenizer(spark, tokenizer):
    rows = documents(6, 60)
    reference = Tokenizer.from_file(tokenizer)
    want = {r[0]: reference.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(spark.createDataFrame(rows, SCHEMA).repartition(4), tokenizer, capacity=512).collect():
        pieces[r.doc_id].append((r.piece, r.start, array("I", bytes(r.ids)).tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, ids in want.items():
        got = sorted(pieces[doc])
        assert [x for _, _, part in got for x in part] == ids
        assert [len(p) for _, _, p in got[:-1]] == [512] * (len(got) - 1)
        assert [s for _, s, _ in got] == [512 * i for i in range(len(got))]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= sum(map(len, want.values())) / 512 * 1.02 + 1


def test_words_are_encoded_as_in_the_whole_text(tokenizer):
    texts = ["Ünï ΑΣ. ΣΑΣ's a.b,c <|endoftext|> x<|endoftext|>,. don't 12,3.   é. ́a É, '. ..' a'.",
             "<|ENDOFTEXT|> I'm. 're'd \x1c a\x85b   c", "ﬁ Å K ﷺ!? ½. ①, x².", "", "İstanbul ŉ ª ǅ ß ẞ", "BELEDİYESİ. GİTTİ, geldi"]
    rng = random.Random(3)
    letters = [c for c in map(chr, range(33, 0x2100)) if c.isprintable()] + list("İıŞşĞğ.,!?'") * 40
    texts += [" ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 6))) + rng.choice(["", ".", ",", "!", "?"]) for _ in range(40))
              for _ in range(200)]
    plain = Tokenizer.from_file(tokenizer)
    assert Encoder(tokenizer).encode(texts) == [array("I", plain.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]


def test_empty_and_repeated_rows(spark, tokenizer):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "a")], "doc_id long, text string")
    assert sorted((r.length, r.offset) for r in pack(docs, tokenizer).collect()) == [(1, 2), (1, 3), (2, 0)]
    assert pack(docs.limit(0), tokenizer).count() == 0


def test_pipeline_returns_the_ids_with_their_places(spark, tokenizer):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    found = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    ids = {r.doc_id: array("I", bytes(r.ids)).tolist() for r in found}
    plain = Tokenizer.from_file(tokenizer)
    assert ids == {i: plain.encode(t, add_special_tokens=False).ids + [1] for i, t in ((1, "a b"), (2, "c"))}
    assert sorted((r.sequence_id, r.offset, r.length) for r in found) == [(0, 0, len(ids[1])), (0, len(ids[1]), len(ids[2]))]
