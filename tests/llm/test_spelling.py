from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerline.llm import spelling
from tests.llm.helpers import ODD, documents


def apart_by_one(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [v for v in counts if v != w and apart_by_one(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def made_up_words(seed, size):
    """Random words with one-letter changes of each other, from few letters so that many lie near."""
    rnd, words = random.Random(seed), {}
    while len(words) < size:
        word = "".join(rnd.choice("abcdeéÿz") for _ in range(rnd.randrange(1, 10)))
        words[word] = rnd.choice([1, 2, 30, 400, 5000])
        at = rnd.randrange(len(word))
        for other in (word[:at] + word[at + 1:], word[:at] + "q" + word[at:], word[:at] + "x" + word[at + 1:]):
            words[other] = rnd.choice([1, 2, 30, 400, 5000])
    return words


@pytest.mark.parametrize("leaf, small", [(10_000, 1 << 17), (40, 64)])
def test_variants_equal_all_pairs(spark, monkeypatch, leaf, small):
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    monkeypatch.setattr(spelling, "SMALL", small)
    words = made_up_words(leaf, 1200) | {"": 3, "a" * 3000: 2, "a" * 3001: 50, "😀b": 1, "😀c": 20}
    rows = [(w, n, "extra") for w, n in words.items()] + [(None, 5, "extra")]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, form string")).collect()
    assert sorted(map(tuple, found)) == plain_variants(words)


def test_trees_from_a_sample_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", 100)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 50)
    words = made_up_words(3, 900)
    found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert sorted(map(tuple, found)) == plain_variants(words)


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 3)
    rows = ODD + [(1, "Straße STRASSE straße Éclairs Éclairs éclairs"), (2, "straßen ocean-going ocean_going naïvely,naïvely"), (3, "x" * 9 + " 漢字漢字漢字漢 " + "x" * 9)]
    lowered = lambda w: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
    expected = Counter(lowered(w) for _, t in rows for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    found = {r["word"]: r["n"] for r in spelling.word_counts(documents(spark, rows), 6).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 6 and n >= 2} and len(found) == 5


def test_empty_table(spark):
    assert spelling.spelling_variants(spelling.word_counts(documents(spark, ODD).limit(0))).count() == 0
