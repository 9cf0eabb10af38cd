"""Words grouped with the common word that they are most likely a spelling of."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import group_bounds, settle, ship_package, whole_groups

LEAST_LETTERS, LEAST_COUNT = 7, 2
# A word's form is at least so many times as common.
MORE_COMMON = 10
# Different words that a task counts before it passes them on.
COUNTED = 500_000
# Words that give the trees their shape, and about how many words one of their leaves holds.
SAMPLE_WORDS, LEAF_WORDS = 200_000, 10_000
# Letters share a dimension if they agree in their last five bits, as A and a do.
DIMENSIONS = 32
# Cells of a comparison that are cheaper to look at than to divide further.
SMALL = 1 << 17
# À to ÿ are the only letters beyond ASCII, so a text fits into one byte per character.
_LATIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def word_counts(docs: DataFrame, letters: int = LEAST_LETTERS, count: int = LEAST_COUNT) -> DataFrame:
    """word and n for each run of Latin letters with at least `letters` letters
    that occurs `count` times or more in all texts, A-Z in lower case."""
    ship_package()

    def counted(seen: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in seen], "n": list(seen.values())}).astype({"word": "object", "n": "int64"})

    def count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(w for w in (text or "").encode("latin-1", "replace").translate(_LATIN).split() if len(w) >= letters)
                if len(seen) > COUNTED:
                    yield counted(seen)
                    seen.clear()
        yield counted(seen)

    return docs.select("text").mapInPandas(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= count)


def code_points(words: np.ndarray, length: int) -> np.ndarray:
    """The characters of equally long words, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)


def letter_counts(points: np.ndarray) -> np.ndarray:
    """How often each row holds the letters of each dimension."""
    cells = np.arange(len(points))[:, None] * DIMENSIONS + (points & (DIMENSIONS - 1))
    return np.bincount(cells.ravel(), minlength=len(points) * DIMENSIONS).reshape(-1, DIMENSIONS)


def dividing_letter(counts: np.ndarray, free: np.ndarray) -> int | None:
    """The free dimension whose letters are in nearest to half of the words."""
    share = np.abs((counts > 0).mean(axis=0) - 0.5) + ~free
    best = int(share.argmin())
    return best if share[best] < 0.49 else None


def grow(counts: np.ndarray, words_each: float, free: np.ndarray, leaves: Iterator[int]) -> tuple | int:
    """A k-d tree: (dimension, words without, words with) down to leaves, which
    are numbers. Each word of the sample stands for `words_each` words."""
    letter = dividing_letter(counts, free) if len(counts) * words_each > LEAF_WORDS else None
    if letter is None:
        return next(leaves)
    free = free & (np.arange(DIMENSIONS) != letter)
    has = counts[:, letter] > 0
    return letter, grow(counts[~has], words_each, free, leaves), grow(counts[has], words_each, free, leaves)


def crossing(counts: np.ndarray, letter: int) -> tuple[np.ndarray, np.ndarray]:
    """What it adds to the distance of each word to go to the side without the letter, and to that with it.
    A path divides each dimension once, so these costs add up to the distance from the box."""
    return counts[:, letter], (counts[:, letter] == 0).astype(np.int64)


def leaves_near(tree: tuple | int, counts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words (by row) to compare in which leaf: the leaves whose box lies within the radius."""
    found, open_nodes = [], [(tree, np.arange(len(counts)), np.full(len(counts), radius))]
    while open_nodes:
        node, rows, left = open_nodes.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            found.append((rows, np.full(len(rows), node)))
            continue
        for side, cost in zip(node[1:], crossing(counts[rows], node[0])):
            near = cost <= left
            open_nodes.append((side, rows[near], (left - cost)[near]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 2


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of `a` becomes that of `b` by one replaced letter, or by one put in if `b` is longer."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(a == b[:, :length], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= length


def near_pairs(guests: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows (guest, home) of all words one edit apart; words of `home` are as long as the guests or one longer.

    The words of `home` are divided further by letters, like the tree that led
    here, and guests follow to every part in reach. Words that still share
    enough letters are compared letter by letter.
    """
    radius = 2 if home.shape[1] == guests.shape[1] else 1
    counts, own = letter_counts(home), letter_counts(guests)
    # Two bits per dimension, for one letter and for more: differing bits are never more than the distance.
    packed, own_packed = (np.packbits(np.hstack([c > 0, c > 1]), axis=1).view(np.uint64).ravel() for c in (counts, own))
    step = max(1, (1 << 24) // home.shape[1])
    parts = [(np.arange(len(home)), np.arange(len(guests)), np.full(len(guests), radius), np.ones(DIMENSIONS, bool))]
    while parts:
        here, rows, left, free = parts.pop()
        if not len(here) or not len(rows):
            continue
        letter = dividing_letter(counts[here], free) if len(here) * len(rows) > SMALL else None
        if letter is not None:
            has, free = counts[here, letter] > 0, free & (np.arange(DIMENSIONS) != letter)
            for side, cost in zip((here[~has], here[has]), crossing(own[rows], letter)):
                near = cost <= left
                parts.append((side, rows[near], (left - cost)[near], free))
            continue
        for at in range(0, len(rows), max(1, SMALL * 8 // len(here))):
            some = rows[at:at + max(1, SMALL * 8 // len(here))]
            a, b = np.nonzero(np.bitwise_count(own_packed[some, None] ^ packed[None, here]) <= radius)
            a, b = some[a], here[b]
            for k in range(0, len(a), step):
                fits = one_edit(guests[a[k:k + step]], home[b[k:k + step]])
                yield a[k:k + step][fits], b[k:k + step][fits]


def _summary(words: np.ndarray, n: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """For each word a: how many words b are near, and the most common of them, the first of equals."""
    pairs = pd.DataFrame({"a": np.concatenate([a, b]), "b": np.concatenate([b, a])})
    pairs["form"], pairs["form_n"] = words[pairs["b"]], n[pairs["b"]]
    pairs = pairs.sort_values(["a", "form_n", "form"], ascending=[True, False, True])
    best = pairs.drop_duplicates("a")
    return pd.DataFrame({"word": words[best["a"]], "n_near": pairs.groupby("a").size().to_numpy(), "form": best["form"], "form_n": best["form_n"]})


def near_words(words: DataFrame) -> DataFrame:
    """For each word with words one edit away: word, n_near, and form and form_n of the most common one.

    `words` has distinct values of word, not null, and n. One tree per word length
    divides the words by the letters they hold. Two words one edit apart differ by
    at most two in their letter counts, so a word meets all its near ones in the
    leaves within that distance, of its own length and the next. Each pair meets
    in one leaf. A sample gives the trees their shape; every word is searched.
    """
    ship_package()
    rows = words.select("word", "n")
    total = rows.count()
    every = max(1, -(-total // SAMPLE_WORDS))
    sample = rows.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").toPandas()["word"]
    trees = {int(length): grow(letter_counts(code_points(some.to_numpy(), int(length))), every, np.ones(DIMENSIONS, bool), iter(range(len(some) + 1)))
             for length, some in sample.groupby(sample.str.len()) if length}
    shared = rows.sparkSession.sparkContext.broadcast(trees)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, some in frame.groupby(frame["word"].str.len()):
                counts = letter_counts(code_points(some["word"].to_numpy(), length)) if length else np.zeros((len(some), DIMENSIONS), np.int64)
                own = np.zeros(len(some), np.int64)
                for longer in (0, 1):
                    tree = shared.value.get(length + longer, 0)
                    if not longer:
                        at, leaf = leaves_near(tree, counts, 0)
                        own[at] = leaf
                    at, leaf = leaves_near(tree, counts, 1 if longer else 2)
                    kept = (leaf >= own[at]) | bool(longer)
                    at, leaf = at[kept], leaf[kept]
                    part = some.iloc[at]
                    yield pd.DataFrame({"tile": (length + longer << 32) + leaf, "word": part["word"], "n": part["n"],
                                        "home": (leaf == own[at]) & (not longer)})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "tile"):
            tile, word, n, at_home = (frame[c].to_numpy() for c in ("tile", "word", "n", "home"))
            size = frame["word"].str.len().to_numpy()
            for start, end in group_bounds(tile):
                length = int(tile[start]) >> 32
                home = start + np.flatnonzero(at_home[start:end])
                if not len(home) or not length:
                    continue
                points, found = code_points(word[home], length), []
                for of_length, visiting in ((length, False), (length, True), (length - 1, True)):
                    guests = start + np.flatnonzero((size[start:end] == of_length) & (at_home[start:end] != visiting))
                    if len(guests) and of_length:
                        own = code_points(word[guests], of_length)
                        found += [(guests[a], home[b]) for a, b in near_pairs(own, points)]
                        if not visiting:
                            found = [(a[a < b], b[a < b]) for a, b in found]
                    elif len(guests):  # the empty word becomes any single letter
                        found.append((np.repeat(guests, len(home)), np.tile(home, len(guests))))
                if found:
                    yield _summary(word, n, *map(np.concatenate, zip(*found)))

    best = F.min(F.struct((-F.col("form_n")).alias("down"), "form"))
    return (rows.mapInPandas(place, "tile long, word string, n long, home boolean")
            .repartition("tile").sortWithinPartitions("tile").mapInPandas(compare, "word string, n_near long, form string, form_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.down")).alias("form_n")))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): the last of the forms that lead on from the word.

    Each round doubles the steps taken. Forms are ever more common words, so there are few.
    """
    roots = settle(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = settle(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """One row for each row of `words` (word, n): word, form, root, n, n_near, form_n.

    n_near words differ from it by one letter put in, left out or replaced. The
    most common of them is the word's form if it is MORE_COMMON times as common; of
    equally common ones, the first in order. root is where the forms lead in the
    end, else the word itself. Null words are left out; the counts of
    repeated words are added up. Other columns are ignored.
    """
    words = settle(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    known = F.col("form_n") >= MORE_COMMON * F.col("n")
    found = settle(words.join(near_words(words), "word", "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(known, F.col("form")).alias("form"), F.when(known, F.col("form_n")).alias("form_n")), "variants")
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
