from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from ledgerline.llm import resampling
from tests.llm.helpers import ODD, documents, prose


def plain_runs(text, longest):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(rows, target, longest, percent):
    bucket = lambda run: crc32(run.encode()) % 10_000
    runs = [(i, *plain_runs(t, longest)) for i, t in rows]
    source = Counter(bucket(r) for _, _, found in runs for r in found)
    wanted = Counter(bucket(r) for t in target for r in plain_runs(t, longest)[1])
    s, t = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t)))
    result = []
    for i, n, found in runs:
        weight = math.floor(sum(gain(bucket(r)) for r in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        result.append([i, n, len(found), weight, score, None])
    fit = sorted((r for r in result if r[1] >= 20 and r[0] is not None), key=lambda r: (-r[4], r[0]))
    for rank, r in enumerate(fit[:len(fit) * percent // 100], 1):
        r[5] = rank
    return result


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_weights_and_draws_equal_a_plain_version(spark, longest):
    rows = ODD + [(i, " ".join(prose(i, 10 + i, 300)).upper() + " Über½ x-y") for i in range(60)]
    rows += [(100 + i, " ".join(prose(7, 40, 300))) for i in range(20)]  # copies of one text
    target = [" ".join(prose(500 + i, 30, 60)) for i in range(10)] + [None, ""]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    found = resampling.resample(documents(spark, rows), benchmark, 30, longest).collect()
    order = lambda r: [(v is not None, v) for v in r]
    assert sorted(map(list, found), key=order) == sorted(plain_resample(rows, target, longest, 30), key=order)


def test_words_outside_the_head_change_nothing(spark):
    text = " ".join(prose(1, 200, 50)) + " é 12"
    head = resampling.Head(resampling.Checksums({b"w1": crc32(b"w1")}), {(b"w1", b"w2"): crc32(b"w1 w2") % resampling.BUCKETS})
    for longest in (1, 2, 3):
        assert head.buckets(text, longest)[1].tolist() == resampling.Head().buckets(text, longest)[1].tolist()


def test_empty_tables(spark):
    docs, target = documents(spark, ODD), spark.createDataFrame([], "item_id long, text string")
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target).count() == len(ODD)
