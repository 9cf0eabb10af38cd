from __future__ import annotations

import os
import re

import pytest

from ledgerline.llm import licenses
from ledgerline.llm.queries import licensed_documents
from tests.conftest import data_dir
from tests.llm.helpers import ODD, documents, prose


def plain_scan(text):
    """Word count, then start and label of each license name."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    names = [(p.split(), label) for p, label in licenses.PHRASES.items()]
    return len(words), sorted((i, label) for p, label in names for i in range(len(words)) if words[i:i + len(p)] == p)


def test_names_equal_a_plain_search(spark):
    rows = ODD + [(1, "The MIT License"), (2, "mit license MIT-license, general public license"), (3, "Apache\nLicense é apache license" * 50),
                  (4, "GNU general public"), (5, "permit license"), (1, "no license"), (None, "mit license"), (6, "mit"), (7, "mit licenseé")]
    found = licenses.license_scan(documents(spark, rows)).collect()
    written = lambda i, n, spans: (i is not None, i, n, spans)
    assert sorted(written(r["doc_id"], r["n_words"], [(s["start"], s["label"]) for s in r["phrases"]]) for r in found) == \
        sorted(written(i, *plain_scan(t)) for i, t in rows)


def test_notices_are_found_with_changes(spark):
    notice = next(text for text in licenses.NOTICES if text.startswith("Permission")).split()
    changed = notice[:12] + ["kindly"] + notice[12:30] + notice[31:44] + ["sell"] + notice[45:]
    rows = [(1, prose(1, 50) + notice), (2, prose(2, 10) + changed + prose(3, 20)), (3, notice[:25] + prose(4, 40)),
            (4, sorted(notice)), (5, "work under CC BY-NC 4.0 only".split())]
    found = {r["doc_id"]: r["notices"] for r in licenses.license_scan(documents(spark, [(i, " ".join(w)) for i, w in rows])).collect()}
    assert [[s["label"] for s in found[i]] for i in range(1, 6)] == [["mit"], ["mit"], [], [], ["cc-by-nc"]]
    assert found[1][0]["start"] == 50 and found[1][0]["share"] == 1 and 0.8 < found[2][0]["share"] < 1


def test_empty_table_and_large_template_sets(spark, monkeypatch):
    docs = documents(spark, [(1, "the mit license"), *ODD])
    assert licenses.license_scan(docs.limit(0)).count() == 0
    monkeypatch.setattr(licenses, "BROADCAST_GRAMS", 0)
    assert [len(r["phrases"]) for r in licenses.license_scan(docs).where("doc_id = 1").collect()] == [1]


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_digest_columns_on_whole_documents(spark, folder):
    root = os.path.join(data_dir(), folder)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = licensed_documents(spark, root).collect()
    assert len(rows) == len(texts) and any("cc-by-nc" in r["labels"] for r in rows)
    for r in rows:
        n, names = plain_scan(texts[r["doc_id"]])
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (n, len(names), ",".join(sorted({label for _, label in names})))
        assert (r["first_word"], r["last_word"]) == ((names[0][0], names[-1][0]) if names else (None, None))
        assert set(r["base_labels"].split(",")) <= {*r["labels"].split(","), ""} and 0 <= r["score"] <= 1
