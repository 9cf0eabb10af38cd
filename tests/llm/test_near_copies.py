from __future__ import annotations

import random

import numpy as np
import xxhash

from ledgerline.llm import simhash
from ledgerline.llm.components import connected_components
from tests.llm.helpers import ODD, documents, prose


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_fingerprints_and_groups_match_all_pairs(spark):
    base = prose(1, 400)
    rows = [(i, " ".join(prose(i, 30 + i))) for i in range(10, 40)]
    rows += [(100 + i, " ".join(base[:200] + [f"new{i}"] + base[200:])) for i in range(30)] + ODD
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    prints = {t: slow_fingerprint(t) for _, t in rows}
    assert sorted(r["fp"] % 2**64 for r in found) == sorted(prints[t] for _, t in rows)
    groups = groups_of(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 2)
    least = {}
    for i, t in rows:
        if i is not None:
            least[groups[prints[t]]] = min(i, least.get(groups[prints[t]], i))
    assert all(r["component_id"] == least[groups[r["fp"] % 2**64]] for r in found)


def test_links_of_close_fingerprints_are_complete(spark):
    rnd = random.Random(5)
    values = [rnd.getrandbits(64) for _ in range(150)]
    for _ in range(250):
        values.append(rnd.choice(values) ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)))
    values = sorted(set(values))
    table = spark.createDataFrame([(int(v),) for v in np.array(values, np.uint64).view(np.int64)], "fp long")
    links = [(r["a"] % 2**64, r["b"] % 2**64) for r in simhash.near_links(table).collect()]
    linked = set(links) | {(b, a) for a, b in links}
    assert groups_of(values, lambda a, b: (a, b) in linked) == groups_of(values, lambda a, b: (a ^ b).bit_count() <= 2)


def test_one_of_each_group_stays(spark):
    text = " ".join(prose(3, 50))
    docs = documents(spark, [(7, text), (3, text), (3, text), (9, "another text of some words"), *ODD])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.select("doc_id").collect())
    assert [i for _, i in ids] == [3, 9, 901, 903, 904, 905]  # null ids share the fingerprint of 901, the empty text
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(500, 100 + i) for i in range(60)] + [(900, 900), (7, 6)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in [*range(101, 160), 500]}
