from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import neighbours, sharding, web_archive
from tests.llm.helpers import ODD, documents


def test_every_shard_has_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 40)
    docs = documents(spark, [(i, "x" * (i % 90)) for i in range(403)] + ODD)
    found = sharding.shard(docs).toPandas()
    assert len(found) == 411
    sizes = found.groupby("shard").size()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    for _, rows in found.groupby("shard"):
        assert sorted(rows["slot"]) == list(range(len(rows)))
    parts = found.fillna({"source": "none"}).groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (parts.max(axis=1) - parts.min(axis=1)).max() <= 2
    row = found[found["doc_id"] == 33].iloc[0]
    assert (row["size"], row["text_crc32"]) == (34, zlib.crc32(b"x" * 33))
    assert sharding.shard(docs.limit(0)).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 16))
    vectors[1000:2000] = vectors[0]  # one vector holds a third of all rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0] * 3), (None, [1.0] * 16), (9005, [None] * 16), rows[5]]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, near in found.sort_values("rank").groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(len(score)), -np.round(score, 9)))[:20]
        hits += len(set(best) & set(near["vec_id"]))
        assert list(near["rank"]) == list(range(1, 21)) and np.allclose(near["score"], score[near["vec_id"]])
    assert found["query_id"].nunique() == 150 and hits >= 0.9 * 150 * 20


def test_recall_holds_in_a_larger_table(spark):
    vectors = np.random.default_rng(4).standard_normal((20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 200 == 0).toPandas()
    score = vectors[::200] @ vectors.T
    score[np.arange(100), np.arange(0, 20_000, 200)] = -np.inf
    best = {(200 * q, v) for q, row in enumerate(np.argsort(-score)[:, :20]) for v in row}
    assert len(found) == 2000 and len(best & set(zip(found["query_id"], found["vec_id"]))) >= 0.9 * 2000


def test_pages_come_back_from_the_archive(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 7)
    long = "é" * 800
    pages = [(i, f"https://www.site{i % 9}.example.com/{i % 4}?q={i}", f"<p>{i}</p>\r\n\r\n" * (i % 50)) for i in range(120)]
    pages += [(i, "http://same.example.org/", long) for i in (301, 305, 303)] + [(400, None, long), (401, "http://[bad", None), (None, "u", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in web_archive.archive(table).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        r, data = found[page_id], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = html == long and page_id != 400
        assert (r["record_type"], r["refers_to"]) == (("revisit", 400) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else html or "")
    assert web_archive.archive(table.limit(0)).count() == 0


@pytest.mark.parametrize("url, key", [("http://WWW.a.org:80/x?b=1", "org,a,www)/x?b=1"), ("https://a.org", "org,a)/"), (None, "")])
def test_url_keys(url, key):
    assert web_archive.url_key(url) == key
