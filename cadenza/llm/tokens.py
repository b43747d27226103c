"""Token ids of many texts with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000
_PROBE = ("A first\n\n second,  third's", ("A", "first", "second,", "third's"))


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    Where the tokenizer drops white space, a text's ids are those of its words
    one after another.  Words are then encoded once and looked up afterwards,
    which is several times faster on large text.  Other tokenizers encode each
    text as a whole.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()
        text, words = _PROBE
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level tokenizers write each byte as a printable character: itself, or else the next one from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.printed = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        self.letters = all(self._letters(w) == self._whole([w])[0] for w in ("third", "größer", "ça"))
        self.by_word = self._whole([text])[0] == b"".join(self._whole(words)) == self._whole([text.lower()])[0]

    def _whole(self, texts) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _letters(self, word: str) -> bytes:
        """Ids of one word of lower-case letters, straight from the model."""
        printed = word if word.isascii() else word.encode().decode("latin-1").translate(self.printed)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(printed)]).tobytes()

    def _forget(self) -> None:
        """Start with no words: ``known`` has a word's number, ``ends`` where its ids end in ``ids``."""
        self.known: dict[str, int] = {"": 0}
        self.ids, self.ends = bytearray(), array("q", [0, 0])

    def _learn(self, words: list[str]) -> None:
        """Ids of new words.  A word's final comma or full stop is a token of its own after a letter or digit.

        The word as the tokenizer sees it decides: composed and in lower case, some
        letters, such as the Turkish capital with a dot, end in a mark of their own.
        """
        found: dict[str, bytes] = {}
        stems = [w[:-1] if w[-1] in ".,!?" and normalize("NFC", w[:-1]).lower()[-1:].isalnum() else w for w in words]
        other = {w[-1] for w, stem in zip(words, stems) if w is not stem}
        for stem in stems:
            if stem not in found:
                word = stem.lower() if self.letters else ""
                if word.isalpha() and (word.isascii() or max(word) < "\u0250"):
                    found[stem] = self._letters(word)
                else:
                    other.add(stem)
        found.update(zip(other, self._whole(other)))
        for word, stem in zip(words, stems):
            self.known[word] = len(self.ends) - 1
            self.ids += found[stem] if word is stem else found[stem] + found[word[-1]]
            self.ends.append(len(self.ids) // 4)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word or not texts:
            return self._whole(texts)
        raw = pa.array(texts, pa.large_string())
        lower = pc.ascii_lower(raw)
        for token in self.special:  # special tokens are found in the text as written, before case is dropped
            lower = pc.if_else(pc.match_substring(lower, token), raw, lower)
        split = pc.ascii_split_whitespace(lower)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self._forget()
        numbers = list(map(self.known.get, distinct))
        if None in numbers:
            self._learn([w for w, n in zip(distinct, numbers) if n is None])
            numbers = list(map(self.known.get, distinct))
        number = np.array(numbers, np.int64)[words.indices.to_numpy()]
        ends, ids = np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids, "<u4")
        start, until = ends[number], ends[number + 1]
        placed = np.concatenate(([0], np.cumsum(until - start)))
        cuts = split.offsets.to_numpy()
        out = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            shift = np.repeat(start[a:b] - placed[a:b], until[a:b] - start[a:b])
            out.append(ids[shift + np.arange(placed[a], placed[b])].tobytes())
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and tokenizer file."""
    return Encoder(path)


def tokenizer_file(name: str) -> str:
    """``name`` in the folder of tokenizer files that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
