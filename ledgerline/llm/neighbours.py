"""Approximate nearest neighbours by a forest of random-projection trees."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import group_bounds, settle, ship_package, whole_groups

NEAREST = 20
TREES = 8
# At most so many vectors shape the trees: the first by a hash of the vector. Every vector is indexed.
SAMPLE_ROWS = 20_000
LEAF_SAMPLE = 40
# Share of all leaves that a query looks into, over all trees together, and the fewest. Recall
# follows the share: a fixed number finds less and less as the table grows.
SEARCHED_SHARE, LEAST_SEARCHED = 3 / 16, 120
# The leaves of a tree lie on so many shelves. A query goes once to each shelf, not to each leaf.
SHELVES = 8
# Vectors of a shelf that one task compares at once; a larger shelf is cut into parts.
PART_ROWS = 20_000


@dataclass
class Tree:
    """Splits by a plane each; children below 0 are leaves, -1 being leaf 0."""

    planes: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    leaves: int

    @classmethod
    def grow(cls, vectors: np.ndarray, rng: np.random.Generator) -> Tree:
        planes, cuts, children, leaves = [], [], [], 0
        waiting = [(np.arange(len(vectors)), None)]
        while waiting:
            rows, slot = waiting.pop()
            plane = rng.standard_normal(vectors.shape[1])
            heights = vectors[rows] @ plane
            cut = np.median(heights) if len(rows) else 0.0
            low = heights < cut
            if len(rows) <= LEAF_SAMPLE or not low.any():  # small, or all alike
                leaves += 1
                number = -leaves
            else:
                number = len(planes)
                planes.append(plane)
                cuts.append(cut)
                children.append([0, 0])
                waiting += [(rows[low], (number, 0)), (rows[~low], (number, 1))]
            if slot:
                children[slot[0]][slot[1]] = number
        width = vectors.shape[1]
        return cls(np.array(planes).reshape(-1, width), np.array(cuts), np.array(children, int).reshape(-1, 2), leaves)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), int) if len(self.planes) else np.full(len(vectors), -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            high = np.einsum("ij,ij->i", vectors[inner], self.planes[node]) >= self.cuts[node]
            at[inner] = self.children[node, high.astype(int)]
        return -at - 1


def search(trees: list[Tree], vector: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs nearest to a vector. All trees share one queue, in
    which a branch waits by how far the vector lies on the wrong side of its cuts."""
    sides = [t.planes @ vector - t.cuts for t in trees]
    queue = [(0.0, i, 0 if len(t.planes) else -1) for i, t in enumerate(trees)]
    found = []
    while queue and len(found) < leaves:
        far, i, node = heapq.heappop(queue)
        while node >= 0:
            side = sides[i][node]
            near = int(side >= 0)
            heapq.heappush(queue, (max(far, abs(side)), i, trees[i].children[node, 1 - near]))
            node = trees[i].children[node, near]
        found.append((i, -node - 1))
    return found


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null, infinite or undefined components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = NEAREST, share: float = SEARCHED_SHARE) -> DataFrame:
    """query_id, rank, vec_id and score: for each vector that `queries` picks,
    the `k` others with the largest inner product among those found.

    `vectors` has vec_id and embedding. Nearest come first, ties go to the
    smaller vec_id; scores are exact, in double precision. Unusable vectors take
    no part, nor do rows without vec_id or with another length than most.
    Repeated rows count once. Of equal vectors only the k + 1 with the smallest
    ids can be among the answers, so no more are compared, however many there are.
    """
    ship_package()
    rows = settle(vectors.where("vec_id is not null").where(usable(F.col("embedding")))
                  .select("vec_id", F.col("embedding").cast("array<double>").alias("v")).distinct(), "vectors")
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("v") == (common["n"] if common else 0))
    same = Window.partitionBy("v").orderBy("vec_id")
    compared = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    sample = np.array([r["v"] for r in rows.select("v").distinct().orderBy(F.xxhash64("v")).limit(SAMPLE_ROWS).collect()])
    rng = np.random.default_rng(0)
    trees = [Tree.grow(sample, rng) for _ in range(TREES)] if len(sample) else []
    shared = rows.sparkSession.sparkContext.broadcast(trees)
    leaves = max(LEAST_SEARCHED, math.ceil(share * sum(t.leaves for t in trees)))
    parts = -(-rows.count() // (SHELVES * PART_ROWS)) or 1

    def place(is_query: bool):
        def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if frame.empty:
                    continue
                matrix = np.stack(frame["v"].to_numpy())
                if is_query:
                    spots = []
                    for n, v in enumerate(matrix):
                        sought = defaultdict(list)
                        for tree, leaf in search(shared.value, v, leaves):
                            sought[tree * SHELVES + leaf % SHELVES].append(leaf)
                        spots += [(n, shelf * parts + part, found) for shelf, found in sought.items() for part in range(parts)]
                    n, shelf, found = map(list, zip(*spots))
                else:
                    n = np.tile(np.arange(len(matrix)), len(shared.value))
                    tree = np.repeat(np.arange(len(shared.value)), len(matrix))
                    leaf = np.concatenate([t.leaf_of(matrix) for t in shared.value])
                    shelf = (tree * SHELVES + leaf % SHELVES) * parts + frame["vec_id"].to_numpy()[n] % parts
                    found = list(leaf[:, None])
                yield pd.DataFrame({"shelf": shelf, "query": is_query, "leaves": found,
                                    "vec_id": frame["vec_id"].to_numpy()[n], "v": frame["v"].to_numpy()[n]})
        return placed

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "shelf"):
            asks, ids, v, leaves_of = (frame[c].to_numpy() for c in ("query", "vec_id", "v", "leaves"))
            for start, end in group_bounds(frame["shelf"].to_numpy()):
                q = np.flatnonzero(asks[start:end]) + start
                c = np.flatnonzero(~asks[start:end]) + start
                if not len(q) or not len(c):
                    continue
                leaf = np.concatenate(leaves_of[c])
                order = np.lexsort((ids[c], leaf))
                c, leaf = c[order], leaf[order]
                members = {leaf[a]: np.arange(a, b) for a, b in group_bounds(leaf)}
                found, matrix = [], np.stack(v[c])
                for one in q:
                    near = [members[x] for x in leaves_of[one] if x in members]
                    if not near:
                        continue
                    near = np.concatenate(near)
                    near = near[ids[c[near]] != ids[one]]
                    score = matrix[near] @ v[one]
                    if len(near) > k:  # all that tie with the last one stay until they are sorted
                        top = score >= np.partition(score, -k)[-k]
                        near, score = near[top], score[top]
                    best = np.lexsort((ids[c[near]], -score))[:k]
                    found.append((np.full(len(best), ids[one]), ids[c[near[best]]], score[best]))
                if found:
                    yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    schema = "shelf long, query boolean, leaves array<int>, vec_id long, v array<double>"
    spots = rows.where(queries).mapInPandas(place(True), schema).unionByName(compared.mapInPandas(place(False), schema))
    near = (spots.repartition("shelf").sortWithinPartitions("shelf").mapInPandas(compare, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
