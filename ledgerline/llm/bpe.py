"""Byte-pair encoding of whole texts, many words at once, and decoding."""

from __future__ import annotations

import gc
import hashlib
import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import ship_package

# How byte-level vocabularies cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same cut for texts in Latin letters only, by the much faster standard module.
_LETTER, _DIGIT = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
LATIN_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_DIGIT}]+| ?[^\s{_LETTER}{_DIGIT}]+|\s+(?!\S)|\s+")
NOT_LATIN = re.compile("[^\t\n\r -~¡-ɏ]")
# Words after which a Python worker starts a new memory of ids; it keeps the one before, so frequent words stay known.
KEPT_WORDS = 200_000
# Texts whose new words are merged together.
TEXTS_AT_ONCE = 200


def cut_words(text: str) -> list[str]:
    return (WORDS if NOT_LATIN.search(text) else LATIN_WORDS).findall(text)


def _byte_letters() -> dict[str, int]:
    """The printable character by which a vocabulary file writes each byte:
    visible Latin-1 characters stand for themselves, the rest follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Ids, merges and special tokens of a byte-level BPE vocabulary file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        ids, letters = parsed["model"]["vocab"], _byte_letters()
        self.pieces = {i: bytes(letters[c] for c in piece) for piece, i in ids.items()
                       if all(c in letters for c in piece)}
        self.byte_ids = [0] * 256
        for letter, value in letters.items():
            self.byte_ids[value] = ids[letter]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"])
        self.merged = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(self.merged)}
        # Ranks of all pairs of bytes; 0xFF, which no text holds, stands between words.
        self.letter_ids = np.array([*self.byte_ids[:255], -1])
        self.letter_ranks = np.full((256, 256), -1)
        of_byte = {i: b for b, i in enumerate(self.byte_ids[:255])}
        for rank, (a, b, _) in enumerate(self.merged):
            if a in of_byte and b in of_byte:
                self.letter_ranks[of_byte[a], of_byte[b]] = rank
        self.names = {i: str(i) for i in self.pieces}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.pieces |= {i: text.encode() for text, i in self.special.items()}
        self.names |= {i: str(i) for i in self.special.values()}
        found = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, found)) + ")") if found else None

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word, merging the same pair in all words at once.

        All words lie in one sequence. An index holds the positions of every
        adjacent pair; the active pairs are taken in ascending rank, merged at
        all their positions, and the pairs on either side enter the index anew.
        """
        letters = np.frombuffer(b"".join(w.encode() + b"\xff" for w in words), np.uint8)
        symbols = self.letter_ids[letters].tolist()
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols)))
        ranks = self.letter_ranks[letters[:-1], letters[1:]]
        order = np.argsort(ranks, kind="stable")
        found, first = np.unique(ranks[order], return_index=True)
        rank_of, positions = self.ranks.get, defaultdict(list)
        for rank, places in zip(found.tolist(), np.split(order, first[1:])):
            if rank >= 0:
                positions[rank] = places.tolist()
        active = list(positions)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merged[rank]
            places = positions.pop(rank)
            # Only a pair of equal symbols can overlap itself; then the first one counts.
            for at in sorted(places) if left == right else places:
                then = after[at]
                if symbols[at] != left or symbols[then] != right:
                    continue  # a merge before this one took part of the pair
                symbols[at], symbols[then] = merged, -2
                far = after[at] = after[then]
                before[far] = at
                near = before[at]
                if (new := rank_of((symbols[near], merged))) is not None:
                    if new not in positions:
                        heapq.heappush(active, new)
                    positions[new].append(near)
                if (new := rank_of((merged, symbols[far]))) is not None:
                    if new not in positions:
                        heapq.heappush(active, new)
                    positions[new].append(at)
        left_over = np.array(symbols)
        left_over = left_over[left_over != -2]
        ends, ids = np.flatnonzero(left_over == -1).tolist(), left_over.tolist()
        return [ids[a:b] for a, b in zip([0, *[e + 1 for e in ends]], ends)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


@lru_cache(maxsize=2)
def _loaded(definition: str) -> tuple[Vocabulary, list[dict]]:
    return Vocabulary(definition), [{}, {}]


def encode_batch(texts: list[str], definition: str) -> Iterator[tuple[int, str, bytes]]:
    """For each text: number of ids, the ids joined by commas, the decoded bytes."""
    vocabulary, memory = _loaded(definition)
    cut = vocabulary.cut
    split = []
    for text in texts:
        if cut and any(s in text for s in vocabulary.special):
            words = []
            for k, part in enumerate(cut.split(text)):
                words += [(part,)] if k % 2 else cut_words(part)  # a tuple marks a special token
            split.append(words)
        else:
            split.append(cut_words(text))
    if len(memory[0]) > KEPT_WORDS:
        memory[:] = {}, memory[0]
    known, older = memory
    new = []
    for word in set().union(*split).difference(known):
        if word in older:
            known[word] = older[word]
        else:
            new.append(word)
    plain = [w for w in new if isinstance(w, str)]
    found = dict(zip(plain, vocabulary.encode_words(plain))) | {w: [vocabulary.special[w[0]]] for w in new if isinstance(w, tuple)}
    name = vocabulary.names.__getitem__
    known |= {w: (len(ids), ",".join(map(name, ids)), vocabulary.decode(ids)) for w, ids in found.items()}
    for words in split:
        sizes, names, pieces = zip(*map(known.__getitem__, words)) if words else ((), (), ())
        yield sum(sizes), ",".join(names), b"".join(pieces)


def vocabulary_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a vocabulary file in `folder`, by default that which the
    environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, definition: str | None = None, keep_ids: bool = False) -> DataFrame:
    """`docs` with n_tokens, ids_sha256 and decoded_sha256; `keep_ids` adds
    token_ids, the ids themselves as an array.

    Each text is encoded whole and then decoded again from its ids. A null text
    counts as empty and has no tokens. A special token written out in a text is
    that token. Rows are handled one by one, so repeated rows, ties and null ids
    need no care; columns of `docs` with the names of the results are replaced.
    The vocabulary travels with the tasks, so executors need no such file.
    """
    ship_package()
    shared = docs.sparkSession.sparkContext.broadcast(definition or vocabulary_file())
    ids = ", token_ids array<int>" if keep_ids else ""

    @F.pandas_udf(f"n_tokens long, ids_sha256 string, decoded_sha256 string{ids}")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # Nothing here refers to itself; searching the remembered words for such cycles takes a sixth of the time.
        gc.disable()
        # Results go back in small parts, so that the ids of a whole batch are never held.
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                rows = []
                for n, joined, back in encode_batch(texts.iloc[at:at + TEXTS_AT_ONCE].fillna("").tolist(), shared.value):
                    text = back.decode("utf-8", "replace").encode()
                    rows.append((n, hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(text).hexdigest())
                                + ((np.fromstring(joined, np.int32, sep=",") if n else np.empty(0, np.int32),) if keep_ids else ()))
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * keep_ids)
        gc.enable()

    names = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * keep_ids
    kept = [c for c in docs.columns if c not in names]
    return (docs.select(*kept, coded("text").alias("__coded"))
            .select(*kept, *[F.col(f"__coded.{n}").alias(n) for n in names]))
