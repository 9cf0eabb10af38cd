"""The gzip export reader: line numbers, kinds, and failures on bad input."""

from __future__ import annotations

import gzip
import os

import pytest

from ledgerline.sources.files import read_export_files, read_export_lines, salvaged_files
from ledgerline.sources.lines import quarantine_bad_lines


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write(text)


def test_reads_folder_tree_with_line_numbers(spark, scratch_dir):
    # Made-up export lines for the test, with junk, a blank line and a
    # carriage return at the end of a line.
    write(f"{scratch_dir}/exports/receipts/2021-01-04/receipts-p000-00.json.gz",
          '{"_id":{"$oid":"a"}}\njunk\n\n>>{"_id":{"$oid":"b"}}<<\n{"x":1}\r')
    write(f"{scratch_dir}/exports/users/2021-01-04/users-p000-00.json.gz", '{"_id":{"$oid":"u"}}')
    got = sorted((r.export, r.file_name, r.line_no, r.json) for r in read_export_files(spark, scratch_dir).collect())
    assert got == [
        ("receipts", "exports/receipts/2021-01-04/receipts-p000-00.json.gz", 1, '{"_id":{"$oid":"a"}}'),
        ("receipts", "exports/receipts/2021-01-04/receipts-p000-00.json.gz", 4, '{"_id":{"$oid":"b"}}'),
        ("receipts", "exports/receipts/2021-01-04/receipts-p000-00.json.gz", 5, '{"x":1}'),
        ("users", "exports/users/2021-01-04/users-p000-00.json.gz", 1, '{"_id":{"$oid":"u"}}'),
    ]
    lines = read_export_lines(spark, scratch_dir)
    assert lines.count() == 6


def test_missing_root_is_an_error(spark, scratch_dir):
    with pytest.raises(Exception):
        read_export_files(spark, f"{scratch_dir}/does-not-exist").collect()


def test_corrupt_gzip_is_an_error(spark, scratch_dir):
    path = f"{scratch_dir}/exports/brands/2021-01-04/brands-p000-00.json.gz"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    # Made-up lines that do not compress to almost nothing, then cut short.
    text = "\n".join(f'{{"a":{i},"b":"{i * 7919 % 10007}"}}' for i in range(3000)).encode()
    whole = gzip.compress(text)
    with open(path, "wb") as f:
        f.write(whole[: len(whole) // 2])
    with pytest.raises(Exception):
        read_export_files(spark, scratch_dir).collect()


def test_gzip_file_of_several_members_is_whole(spark, scratch_dir):
    path = f"{scratch_dir}/in/exports/users/2021-01-04/users-p000-00.json.gz"
    os.makedirs(os.path.dirname(path))
    # Made-up lines, packed in two parts that were joined afterwards.
    with open(path, "wb") as f:
        f.write(gzip.compress(b'{"a":1}\n') + gzip.compress(b'{"a":2}\n'))
    want = [("exports/users/2021-01-04/users-p000-00.json.gz", 1, '{"a":1}'),
            ("exports/users/2021-01-04/users-p000-00.json.gz", 2, '{"a":2}')]
    found = lambda root: sorted((r.file_name, r.line_no, r.json) for r in read_export_files(spark, root).collect())
    assert found(f"{scratch_dir}/in") == want
    assert found(os.path.relpath(f"{scratch_dir}/in")) == want


def test_lenient_read_returns_what_is_whole(spark, scratch_dir):
    assert read_export_files(spark, f"{scratch_dir}/does-not-exist", lenient=True).count() == 0
    # Made-up lines: one whole file, and one of which only the first gzip member and the next one's header are there.
    write(f"{scratch_dir}/exports/users/2021-01-04/users-p000-00.json.gz", '{"a":1}\n{"a":2}')
    cut = f"{scratch_dir}/exports/users/2021-01-11/users-p000-00.json.gz"
    os.makedirs(os.path.dirname(cut))
    with open(cut, "wb") as f:
        f.write(gzip.compress(b'{"a":3}\nno object\n{"a":4}\n') + gzip.compress(b"x")[:10])
    with pytest.raises(Exception):
        read_export_files(spark, scratch_dir).collect()
    found = read_export_files(spark, scratch_dir, lenient=True)
    assert sorted((r.line_no, r.json) for r in found.collect()) == [(1, '{"a":1}'), (1, '{"a":3}'), (2, '{"a":2}'), (3, '{"a":4}')]
    names = [f"exports/users/2021-01-{day}/users-p000-00.json.gz" for day in ("04", "11", "18")]
    expected = spark.createDataFrame([("users", name) for name in names], "export string, file_name string")
    got = sorted(tuple(r)[1:] for r in salvaged_files(spark, expected, scratch_dir, found).collect())
    assert got == list(zip(names, ["complete", "damaged", "missing"], [2, 2, 0]))


def test_line_that_is_not_utf8_is_quarantined(spark, scratch_dir):
    path = f"{scratch_dir}/exports/users/2021-01-04/users-p000-00.json.gz"
    os.makedirs(os.path.dirname(path))
    # Made-up lines, the first with a byte that can't stand in UTF-8.
    with gzip.open(path, "wb") as f:
        f.write(b'{"a":"\xff"}\n{"a":"\xc3\xbc"}')
    assert [r.line_no for r in read_export_files(spark, scratch_dir).collect()] == [2]
    bad = quarantine_bad_lines(read_export_lines(spark, scratch_dir))
    assert [(r.line_no, r.reason) for r in bad.drop("line").collect()] == [(1, "bad_json")]
