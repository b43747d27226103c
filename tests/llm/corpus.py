"""Small made-up documents with the oddities that real corpora have."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, name string"


def documents(seed: int = 1, size: int = 120) -> list[tuple]:
    """Made-up prose with copies, near copies, nulls, empty and long texts; ``_id`` and ``name`` only clash with inner names."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghijklmnopé") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [prose(rng.randint(1, 300)) for _ in range(size)]
    texts += [texts[3]] * 30 + [texts[4] + " end", texts[4] + "\n", texts[4].upper()]
    texts += [None, "", "", " \t\n", "one", "One", "two words", "  ", "𝔘𝔫𝔦 \x00\x01\x02 code", prose(12_000), prose(12_000) + "x"]
    texts += [texts[-1], texts[-2][:-1] + "y"]
    rng.shuffle(texts)
    return [(i * 3 - 5, t, "en", rng.choice(["b", "a", None, "ä", "Z", "c"]), len(t or ""), "x", "y") for i, t in enumerate(texts)]
