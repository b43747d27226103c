import os
import random
from collections import defaultdict

import numpy as np
import pytest

from cadenza.llm.token_matrices import pack_rows, token_rows
from cadenza.llm.tokens import Encoder
from tests.llm.corpus import SCHEMA, documents


def test_rows_are_those_of_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(60):
        width = rng.choice([1, 7, 64, 100])
        lengths = [rng.randint(1, width) for _ in range(rng.randint(0, 200))]
        room = []
        for n in sorted(lengths, reverse=True):
            fits = [r for r in range(len(room)) if room[r] >= n]
            if not fits:
                room.append(width)
                fits = [len(room) - 1]
            room[min(fits, key=lambda r: room[r])] -= n
        rows = pack_rows(lengths, width)
        assert sorted(i for r in rows for i in r) == list(range(len(lengths)))
        assert sorted(width - sum(lengths[i] for i in r) for r in rows) == sorted(room)


def test_documents_read_back_from_the_rows(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    rows = documents(7, 60)
    docs = spark.createDataFrame(rows, SCHEMA)
    pieces = defaultdict(dict)
    for r in token_rows(docs, path, width=256).collect():
        ids = np.frombuffer(bytes(r.ids), dtype="<u2")
        assert len(ids) == 256 and not ids[r.cumulative_lengths[-1]:].any() and r.position_resets == r.cumulative_lengths[:-1]
        for doc, at, start, end in zip(r.doc_ids, r.position_starts, r.cumulative_lengths, r.cumulative_lengths[1:]):
            pieces[doc][at] = ids[start:end].tolist()
    want = Encoder(path).encode([r[1] or "" for r in rows])
    for row, ids in zip(rows, want):
        assert [t for _, part in sorted(pieces[row[0]].items()) for t in part] == np.frombuffer(ids, dtype="<u4").tolist() + [1]
    assert token_rows(docs.limit(0), path).count() == 0
