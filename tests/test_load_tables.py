"""The typed tables against the single-process model of the load."""

from __future__ import annotations

import pytest

from ledgerline.operators import normalize as N
from ledgerline.sources import lines as L

from . import model
from .helpers import dict_rows, rows_of


@pytest.mark.parametrize("which", ["odd", "small"])
def test_receipts_table(spark, which, request):
    root = request.getfixturevalue(which)
    got = rows_of(N.receipts_table(L.read_lines(spark, root, "receipts")))
    want = dict_rows(model.receipts(root), N.RECEIPT_COLUMNS)
    assert got == want


@pytest.mark.parametrize("which", ["odd", "small"])
def test_users_table(spark, which, request):
    root = request.getfixturevalue(which)
    got = rows_of(N.users_table(L.read_lines(spark, root, "users")))
    assert got == dict_rows(model.users(root), N.USER_COLUMNS)


@pytest.mark.parametrize("which", ["odd", "small"])
def test_brands_table(spark, which, request):
    root = request.getfixturevalue(which)
    got = rows_of(N.brands_table(L.read_lines(spark, root, "brands")))
    assert got == dict_rows(model.brands(root), N.BRAND_COLUMNS)


def test_receipt_points_filled(spark, odd):
    got = rows_of(N.receipts_table(L.read_lines(spark, odd, "receipts"), fill_points=True))
    assert got == dict_rows(model.receipts(odd, fill_points=True), N.RECEIPT_COLUMNS)
