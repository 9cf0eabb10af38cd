"""Small made-up tables for the tests of the corpus operators."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, fp string, key string, doc string"


def documents(spark, rows):
    """Documents of (doc_id, text), with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, None, f"s{n % 3}" if n % 5 else None, len(t or ""), "fp", "key", "doc")
                                  for n, (i, t) in enumerate(rows)], DOCUMENTS)


def prose(seed: int, words: int, vocabulary: int = 4000) -> list[str]:
    rnd = random.Random(seed)
    return [f"w{rnd.randrange(vocabulary)}" for _ in range(words)]


ODD = [(None, None), (None, None), (901, ""), (902, " \n\t "), (903, "x"), (904, "Ünïcode 😀 text"), (904, "Ünïcode 😀 text"), (905, "a" * 50_000)]
