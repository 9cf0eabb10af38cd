"""Documents drawn so that their words resemble those of a target collection."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.ordering import exclusive_prefix_sum
from ledgerline.llm.shared import settle, ship_package

BUCKETS = 10_000
# Words, and pairs of words, whose checksums travel to all tasks; the others are computed where they occur.
HEAD = 50_000
# Different words or pairs that a task counts before it lets go of the rarer half.
COUNTED = 1_000_000
# Documents with fewer words aren't drawn.
LEAST_WORDS = 20
# Letters of words as they are, A-Z in lower case, all other bytes as blanks.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class Checksums(dict):
    """CRC-32 of frequent words; that of any other word is computed when asked for."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


@dataclass
class Head:
    """The frequent part of the vocabulary: the state of the checksum after each word, the bucket of each pair."""

    states: Checksums = field(default_factory=Checksums)
    pairs: dict[tuple[bytes, bytes], int] = field(default_factory=dict)

    def buckets(self, text: str | None, longest: int) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of each run of 1 to `longest` words.

        The checksum of a run goes on from the state after its first words, so
        no run is ever joined to a string.
        """
        words = words_of(text)
        states = list(map(self.states.__getitem__, words))
        found = [np.array(states, np.int64) % BUCKETS]
        for size in range(2, longest + 1):
            ends = words[size - 1:]
            if size == 2 and longest == 2 and self.pairs:
                known = self.pairs.get
                found.append(np.array([crc32(b" " + b, s) % BUCKETS if (n := known((a, b))) is None else n
                                       for a, b, s in zip(words, ends, states)], np.int64))
            else:
                states = [crc32(b" " + w, s) for w, s in zip(ends, states)]
                found.append(np.array(states, np.int64) % BUCKETS)
        return len(words), np.concatenate(found)


def frequent(docs: DataFrame, size: int, head: int = HEAD) -> list[tuple[bytes, ...]]:
    """About the `head` most frequent runs of `size` words in all texts.

    Each task passes on its own most frequent runs only. A run that this misses
    costs time later, not precision.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                words = words_of(text)
                seen.update(words if size == 1 else zip(*(words[i:] for i in range(size))))
                if len(seen) > COUNTED:
                    seen = Counter(dict(seen.most_common(COUNTED // 2)))
        most = seen.most_common(head)
        yield pd.DataFrame({"run": [r if size == 1 else b" ".join(r) for r, _ in most], "n": [n for _, n in most]}).astype({"run": "object", "n": "int64"})

    most = (docs.select("text").mapInPandas(count, "run binary, n long").groupBy("run").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "run").limit(head))
    return [tuple(bytes(r["run"]).split(b" ")) for r in most.collect()]


def vocabulary_head(docs: DataFrame, longest: int) -> Head:
    """The checksums of frequent words, and of frequent pairs where pairs are the longest runs."""
    head = Head(Checksums({w: crc32(w) for w, in frequent(docs, 1)}))
    if longest == 2:
        head.pairs = {(a, b): crc32(a + b" " + b) % BUCKETS for a, b in frequent(docs, 2)}
    return head


def bucket_totals(docs: DataFrame, head, longest: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket; every task adds up its own first."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for frame in frames:
            for text in frame["text"]:
                total += np.bincount(head.value.buckets(text, longest)[1], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    totals = np.zeros(BUCKETS, np.int64)
    for r in docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r["bucket"]] = r["n"]
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket a thousand times the log of how much likelier the target is to use it."""
    s, t = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist())], np.int64)


def importance(docs: DataFrame, target: DataFrame, longest: int = 1, seed: int = 2024) -> DataFrame:
    """One row per document: doc_id, n_words, n_features, weight and score.

    Features are all runs of 1 to `longest` words, hashed into buckets. The weight
    is the mean gain of a document's features, 0 without any. The score adds
    Gumbel noise that depends on `seed` and doc_id only, so the highest scores are
    a sample without replacement in proportion to the weights. Null texts have
    no words; a null doc_id has no score. An empty `target` makes every gain
    follow from the documents alone. Other columns are ignored.
    """
    ship_package()
    context = docs.sparkSession.sparkContext
    head = context.broadcast(vocabulary_head(docs, longest))
    gain = context.broadcast(gains(bucket_totals(docs, head, longest), bucket_totals(target, head, longest)))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words, buckets = head.value.buckets(text, longest)
            rows.append((words, len(buckets), int(gain.value[buckets].sum()) // max(len(buckets), 1)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    return (docs.select("doc_id", weighed("text").alias("found")).select("doc_id", "found.*")
            .withColumn("score", F.col("weight") + noise))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, seed: int = 2024) -> DataFrame:
    """`importance` of every document, with rank: 1, 2, 3... for the drawn ones, else null.

    Of the documents with a doc_id and at least LEAST_WORDS words, `percent` of a
    hundred are drawn, those with the highest scores; of equal scores, the
    smaller doc_id. Repeated rows are drawn one by one.
    """
    rows = settle(importance(docs, target, longest, seed), "importance")
    fit = (F.col("n_words") >= LEAST_WORDS) & F.col("doc_id").isNotNull()
    wanted = rows.where(fit).count() * percent // 100
    ordered = rows.where(fit).withColumns({"down": -F.col("score"), "one": F.lit(1)})
    ranked = exclusive_prefix_sum(ordered, ["down", "doc_id"], "one", "before").drop("down", "one")
    rest = rows.where(~fit).withColumn("before", F.lit(None).cast("long"))
    return (ranked.unionByName(rest).withColumn("rank", F.when(F.col("before") < wanted, F.col("before") + 1)).drop("before"))
