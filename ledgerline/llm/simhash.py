"""Near-duplicate documents by SimHash and tiled exact comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.shared import group_bounds, settle, ship_package, whole_groups

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints of one tile; a larger cell is cut into several tiles.
TILE_ROWS = 20_000
# Cells of the comparison matrix held at once.
BLOCK_CELLS = 1 << 21


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is set if over half of its shingles set it.

    Words are split at ASCII white space after lower-casing A-Z. A text with
    fewer words than a shingle has one shingle, the whole sequence; a null
    text or one without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """`text_fingerprint` as a column: the 64 bits as a signed long."""
    ship_package()

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after linking each a with each b; every root is its group's least index."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if np.array_equal(low, high):
            return root
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]


def tile_links(home: np.ndarray, guests: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs (home, guest) within
    `max_bits`, at most one for each fingerprint: thousands of near copies give
    thousands of links, not millions."""
    values = np.concatenate([home, guests])
    root = np.arange(len(values))
    step = max(1, BLOCK_CELLS // max(1, len(guests)))
    for at in range(0, len(home), step):
        near = np.bitwise_count(home[at:at + step, None] ^ guests[None, :]) <= max_bits
        a, b = np.nonzero(near)
        root = _merge(root, a + at, b + len(home))
    moved = root != np.arange(len(values))
    return values[moved], values[root[moved]]


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct values of `fp` within `max_bits`.

    Fingerprints lie in cells by the number of set bits in each 16-bit quarter.
    Two fingerprints within the radius differ by at most the radius in these
    counts, all quarters added up, so each cell is compared only with cells
    that near; all other tile pairs are skipped without loss.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("fp", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    cells = fingerprints.select("fp", F.array(*quarters).alias("q"))
    largest = cells.groupBy("q").count().agg(F.max("count")).first()[0] or 0
    tiles = -(-largest // TILE_ROWS) or 1
    moves = [m for m in product(range(-max_bits, max_bits + 1), repeat=4)
             if sum(map(abs, m)) <= max_bits and m >= (0, 0, 0, 0)]
    code = lambda q: sum((q[i].cast("long") * 32 ** i for i in range(4)), F.lit(0).cast("long"))
    own = F.pmod(F.xxhash64("fp"), F.lit(tiles))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long")))
    home = cells.select("fp", code(F.col("q")).alias("cell"), own.alias("h"), others.alias("g"), F.lit(True).alias("home"))
    guests = (cells.select("fp", "q", own.alias("g"), F.explode(F.array(*[F.array(*map(F.lit, m)) for m in moves])).alias("m"))
              .select("fp", F.array(*[F.col("q")[i] + F.col("m")[i] for i in range(4)]).alias("q"), "g")
              .where(F.forall("q", lambda x: x.between(0, 16)))
              .select("fp", code(F.col("q")).alias("cell"), others.alias("h"), "g", F.lit(False).alias("home")))
    tile = (F.col("cell") * tiles + F.col("h")) * tiles + F.col("g")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "tile"):
            fp, at_home = frame["fp"].to_numpy().view(np.uint64), frame["home"].to_numpy()
            for start, end in group_bounds(frame["tile"].to_numpy()):
                mine = at_home[start:end]
                if mine.any() and not mine.all():
                    a, b = tile_links(fp[start:end][mine], fp[start:end][~mine], max_bits)
                    differ = a != b
                    yield pd.DataFrame({"a": a[differ].view(np.int64), "b": b[differ].view(np.int64)})

    return (home.unionByName(guests).select(tile.alias("tile"), "fp", "home")
            .repartition("tile").sortWithinPartitions("tile").mapInPandas(compare, "a long, b long"))


def group_fingerprints(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """For each distinct `fp` of `rows` (doc_id, fp): root, its group's smallest
    fingerprint, and component_id, the smallest doc_id in that group."""
    distinct = settle(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = connected_components(near_links(distinct, max_bits))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(least, "root").select("fp", "root", "component_id")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fp and the component of its near copies.

    Texts without words (null, empty or blank) share fingerprint 0 and link like
    any other. Repeated rows each give a row. A null doc_id is kept and never
    names a component unless all its members have none. Other columns of `docs`
    are ignored.
    """
    rows = settle(docs.select("doc_id", fingerprint(docs["text"], words).alias("fp")), "simhash")
    return rows.join(group_fingerprints(rows, max_bits), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with one document of each group of near copies: that with the
    smallest doc_id. All columns stay as they are.

    Documents without doc_id stay only where no other of their group has one. Of
    rows that share the doc_id, that with the least hash of its text stays, once.
    An empty table stays empty.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    rows = settle(docs.select(key.alias("key"), fingerprint(docs["text"], words).alias("fp")), "simhash")
    named = rows.select("key.doc_id", "key", "fp")
    kept = (named.join(group_fingerprints(named, max_bits), "fp").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min("key").alias("key")).select("key"))
    # Only keys and fingerprints were grouped; the texts move once, to meet the keys that stay.
    found = docs.select(F.struct("*").alias("doc"), key.alias("key")).join(kept, "key", "left_semi")
    order = Window.partitionBy("key").orderBy(F.xxhash64("doc"))
    return found.withColumn("copy", F.row_number().over(order)).where("copy = 1").select("doc.*")
