"""Benchmark texts that leaked into a corpus, found by SimHash of item-sized windows.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import settle

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
# Fingerprints up to this many bits apart are compared: four 16-bit blocks, so
# at least one block differs by no more than a quarter of the radius.
RADIUS = 15
BLOCKS, BLOCK_BITS = 4, 16
# Benchmark text, in bytes, that is sent to every task at once; a larger
# benchmark is searched in several slices.
SLICE_BYTES = 4 << 20


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case: case, punctuation and line breaks don't matter."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingle(tokens: Column, at: Column) -> Column:
    """Hash of the shingle that begins at position `at`, from 0."""
    return F.xxhash64(*[F.get(tokens, at + i) for i in range(SHINGLE_WORDS)])


def shingles(tokens: Column) -> Column:
    """Hashes of all shingles of an array of at least five words, in order."""
    return F.transform(F.sequence(F.lit(0), F.size(tokens) - SHINGLE_WORDS), lambda i: shingle(tokens, i))


def simhash(hashes: Column) -> Column:
    """64 bits, each set if over half of the hashes set it."""
    votes = lambda bit: F.size(F.filter(hashes, lambda h: F.getbit(h, bit) == 1))
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    set_bit = lambda bit: F.when(votes(bit) * 2 > F.size(hashes), F.call_function("shiftleft", one, bit)).otherwise(none)
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), none, lambda bits, bit: bits.bitwiseOR(set_bit(bit)))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared weight over total weight, where a shingle weighs as often as it occurs."""
    count = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(count(a, h), count(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def block(fingerprint: Column, number: int) -> Column:
    return F.shiftrightunsigned(fingerprint, number * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def near_masks() -> list[int]:
    """All ways to flip at most radius / blocks bits of a block."""
    return [sum(1 << bit for bit in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)]


def with_fingerprint(rows: DataFrame, hashes: str) -> DataFrame:
    """`rows` with fp, written down so that each fingerprint is computed once."""
    return settle(rows.withColumn("fp", simhash(F.col(hashes))), "fingerprints")


def contaminated(docs: DataFrame, benchmark: DataFrame, key: Column | None = None) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, with slight changes or none.

    Returns doc_id, item_id, start (the passage's first word, from 0) and
    similarity, the best window of each pair. `key` stands in for doc_id where
    that isn't unique.

    A window holds as many words as the item. One that shares no shingle with
    an item can't be similar to it, so windows are laid only where a run of
    shared shingles begins, in line with the item. Their fingerprints are then
    looked up among the items': each item is listed under every value that one
    of its four blocks can take within the radius, which finds all fingerprints
    within it. The exact similarity of the shingles decides.

    Null and short texts (under five words) contain nothing, and items that
    short are never found. Repeated rows and ids give one row per pair.
    """
    items = (benchmark.where("text is not null").select("item_id", words(F.col("text")).alias("w"))
             .where(F.size("w") >= SHINGLE_WORDS).select("item_id", F.size("w").alias("n"), shingles(F.col("w")).alias("h")))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, -(-size // SLICE_BYTES))
    texts = docs.select((docs["doc_id"] if key is None else key).alias("doc_id"), words(docs["text"]).alias("w"))
    # Up to the windows all runs as one compiled stage, in which the array stays where it is and
    # each row only points at one of its words. An outer explode keeps the split from running twice.
    spots = texts.select("doc_id", "w", F.posexplode_outer("w").alias("at", "word")).where(F.col("at") <= F.size("w") - SHINGLE_WORDS)
    spots = spots.select("doc_id", "w", "at", shingle(F.col("w"), F.col("at")).alias("h"))
    found = []
    for part in range(slices):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == part)
        # What an item says of a shared shingle: where it stands, what comes before, how long the item is.
        seeds = (own.select("n", "h", F.posexplode("h").alias("offset", "seed"))
                 .select("seed", "offset", "n", F.when(F.col("offset") > 0, F.get("h", F.col("offset") - 1)).alias("previous"))
                 .distinct())
        begins = F.col("previous").isNull() | (F.col("at") == 0) | (shingle(F.col("w"), F.col("at") - 1) != F.col("previous"))
        start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
        found.append(spots.join(F.broadcast(seeds), (F.col("h") == F.col("seed")) & begins)
                     .select("doc_id", start.alias("start"), F.slice("w", start + 1, F.col("n")).alias("window")))
    windows = settle(reduce(DataFrame.unionByName, found).distinct(), "windows")
    windows = with_fingerprint(windows.select("doc_id", "start", shingles(F.col("window")).alias("window")), "window")
    prints = with_fingerprint(items.select("item_id", F.col("h").alias("item")), "item")
    numbered = lambda fp: F.explode(F.array(*[F.struct(F.lit(i).alias("block"), block(fp, i).alias("value")) for i in range(BLOCKS)]))
    masks = F.explode(F.array(*map(F.lit, near_masks())))
    listed = (prints.select("item_id", F.col("fp").alias("item_fp"), numbered(F.col("fp")).alias("b"))
              .select("item_id", "item_fp", "b.*", masks.alias("mask"))
              .select("item_id", "item_fp", "block", F.col("value").bitwiseXOR(F.col("mask")).alias("value")))
    near = (windows.select("doc_id", "start", "window", "fp", numbered(F.col("fp")).alias("b"))
            .select("doc_id", "start", "window", "fp", "b.*").join(listed.hint("merge"), ["block", "value"])
            .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS)
            .select("doc_id", "start", "window", "item_id").distinct().join(prints.drop("fp"), "item_id"))
    return (near.select("doc_id", "item_id", "start", weighted_similarity(F.col("window"), F.col("item")).alias("similarity"))
            .where(F.col("similarity") >= LEAST_SIMILARITY)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without those that contain a benchmark item, columns as they are.

    Documents are told apart by their text, so missing or repeated ids do no harm.
    """
    text = F.md5(docs["text"])
    marked = docs.select(F.struct("*").alias("doc"), text.alias("key"))
    return marked.join(contaminated(docs, benchmark, text).select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("doc.*")
