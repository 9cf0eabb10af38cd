"""Restoring disguised words: a noisy channel decoded by Viterbi search."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters that a digit or sign can stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "#": "h", "*": "aeiou",
}
# Log costs of the channel: a letter written as a sign, a letter written again, a sign or a digit put between letters.
SIGN_COST, REPEAT_COST, FILLER_COST, DIGIT_COST = -1.0, -0.5, -1.0, -6.0

SYMBOLS = 28  # 0: between words, 1 to 26: a to z, 27: any other letter
_CODES = np.array([ord(c) - 96 if "a" <= c <= "z" else 27 * c.isalpha() for c in map(chr, range(0x250))], np.int32)
# Letters that stand alone, three or more in a row: a word written with spaces. Signs can stand for some of them.
SPACED = re.compile(r"(?<!\S)(?:[^\W_]\s){2,}[^\W_](?!\S)")
_SPACED_SIGNS = re.compile(r"(?<!\S)(?:{0}\s+){{2,}}{0}(?!\S)".format(rf"(?:[^\W_]|[{re.escape(''.join(STANDS_FOR))}])"))
_WIDE_GAP = re.compile(r"\s{2,}")
DOUBLED = re.compile(r"([^\W\d_])\1")
EDGES = ".,;:!?\"'()[]{}<>|*&%#$~-_=+/\\"


def symbol_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < len(_CODES), _CODES[np.minimum(points, len(_CODES) - 1)], 27)


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each three neighbouring symbols occur in all texts of `docs`.

    Every text is counted whole. What reaches the driver is one number for each
    of 28 x 28 x 28 triples, however large the corpus. Null texts count nothing.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for frame in frames:
            for text in frame["text"]:
                if text:
                    c = np.concatenate([[0, 0], symbol_codes(text.lower()), [0]])
                    total += np.bincount((c[:-2] * SYMBOLS + c[1:-1]) * SYMBOLS + c[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"triple": seen, "n": total[seen]})

    counts = np.zeros(SYMBOLS ** 3)
    for row in (docs.select("text").mapInPandas(count, "triple long, n long")
                .groupBy("triple").agg(F.sum("n").alias("n")).collect()):
        counts[row["triple"]] = row["n"]
    return counts


class LetterModel:
    """Log probability of a letter after the two before it, smoothed by shorter contexts."""

    def __init__(self, counts: np.ndarray):
        c = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
        one = (c.sum((0, 1)) + 1) / (c.sum() + SYMBOLS)
        pair = c.sum(0)
        two = (pair + 5 * one) / (pair.sum(1, keepdims=True) + 5)
        three = (c + 5 * two[None]) / (c.sum(2, keepdims=True) + 5)
        self.log = np.log(three).tolist()
        self.known: dict[str, str] = {}

    def restore(self, unit: str) -> str:
        """The likeliest word behind a lower-case unit without white space.

        Each character of the unit is a letter, a letter written once more, a
        sign for a letter, or filler; the best path through these choices under
        the letter model is the word. Units without a letter stay as they are.
        """
        if unit not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            self.known[unit] = self._decode(unit) if any(map(str.isalpha, unit)) else unit
        return self.known[unit]

    def _decode(self, unit: str) -> str:
        log = self.log
        code = lambda ch: ord(ch) - 96 if "a" <= ch <= "z" else 27
        # Best path to each pair of last letters: score and a chain of letters.
        paths: dict[tuple[str, str], tuple[float, tuple | None]] = {("", ""): (0.0, None)}
        for ch in unit:
            letters = [(ch, 0.0)] if ch.isalpha() else [(o, SIGN_COST) for o in STANDS_FOR.get(ch, "")]
            then: dict = {}
            for (a, b), (score, chain) in paths.items():
                row = log[code(a) if a else 0][code(b) if b else 0]
                steps = [((b, o), score + cost + row[code(o)], (o, chain)) for o, cost in letters]
                if ch.isalpha() and ch == b:
                    steps.append(((a, b), score + REPEAT_COST, chain))
                elif not ch.isalpha():
                    steps.append(((a, b), score + (DIGIT_COST if ch.isdigit() else FILLER_COST), chain))
                for state, value, path in steps:
                    if state not in then or value > then[state][0]:
                        then[state] = (value, path)
            paths = then
        end = lambda s: s[1][0] + log[code(s[0][0]) if s[0][0] else 0][code(s[0][1]) if s[0][1] else 0][0]
        chain, out = max(paths.items(), key=end)[1][1], []
        while chain:
            letter, chain = chain
            out.append(letter)
        return "".join(reversed(out))

    def unit_words(self, unit: str) -> set[str]:
        """What a lower-case unit without white space can stand for: the word
        without signs at its edges, and if it is disguised, the restored one."""
        word = unit if unit.isalpha() else unit.strip(EDGES)
        if word.isalpha():
            return {word, self.restore(word)} if DOUBLED.search(word) else {word}
        # A sign at the edge may be part of the disguise.
        return {self.restore(unit), self.restore(word)} if word else set()


def units(text: str | None) -> set[str]:
    """The distinct units of a text in lower case, letters set apart joined to one.

    A wide gap can part two letters or two words, and a sign can be a letter or
    stand beside the word, so a run is joined in each of these ways.
    """
    low = (text or "").lower()
    found = set(low.split())
    for run in _SPACED_SIGNS.findall(low):
        found.update("".join(part.split()) for part in (run, *_WIDE_GAP.split(run), *SPACED.findall(run)))
    return found
