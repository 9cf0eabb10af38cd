"""Lazily built tables of one folder of landed exports.

Jobs ask for what they need (receipts, users, kept receipt versions, item
rows, ...) and each table is defined once, as a DataFrame over the landed
lines. Nothing runs until a job asks for a result.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import items as I
from ledgerline.operators import normalize as N
from ledgerline.sources import lines as L


class ExportTables:
    """The tables of the landed exports under `root`.

    `landed_by`, when given, keeps only lines that had landed at or before
    that moment (UTC), which rebuilds the tables as they stood then.
    """

    def __init__(self, spark: SparkSession, root: str, landed_by: str | dt.datetime | None = None):
        self.spark = spark
        self.root = root
        self.landed_by = landed_by

    def lines(self, export: str) -> DataFrame:
        df = L.read_lines(self.spark, self.root, export)
        if self.landed_by is not None:
            ts = self.landed_by
            if isinstance(ts, str):
                ts = dt.datetime.fromisoformat(ts)
            if ts.tzinfo is None:
                ts = ts.replace(tzinfo=dt.timezone.utc)
            df = df.where(F.col("landed_at") <= F.lit(ts))
        return df

    def all_lines(self) -> DataFrame:
        out = self.lines(L.EXPORTS[0])
        for e in L.EXPORTS[1:]:
            out = out.unionByName(self.lines(e))
        return out

    def docs(self, export: str) -> DataFrame:
        """Kept documents of an export, one per landed row.

        Copies of a row that landed twice are not removed here: the operators
        drop them after projecting the few fields they need, so the shuffle
        that removes copies moves narrow rows instead of whole lines.
        """
        return L.parsed_documents(self.lines(export))

    def all_docs(self) -> DataFrame:
        return L.parsed_documents(self.all_lines())

    @cached_property
    def receipts(self) -> DataFrame:
        return N.receipts_table(self.lines("receipts"))

    @cached_property
    def receipts_with_points(self) -> DataFrame:
        return N.receipts_table(self.lines("receipts"), fill_points=True)

    @cached_property
    def users(self) -> DataFrame:
        return N.users_table(self.lines("users"))

    @cached_property
    def brands(self) -> DataFrame:
        return N.brands_table(self.lines("brands"))

    @cached_property
    def kept(self) -> DataFrame:
        """The kept version of each receipt: typed columns plus its `doc`."""
        return self.kept_with(doc=F.col("doc"))

    def kept_with(self, **fields: Column) -> DataFrame:
        """The kept version of each receipt: typed columns plus `fields`,
        expressions over its document evaluated before the keep-last shuffle,
        so only those (small) values cross the network, not whole documents."""
        docs = L.parsed_documents(self.lines("receipts"))
        derived = [c.alias(name) for name, c in fields.items()]
        return N.keep_last(docs.select(*L.EXPORT_ORDER, *N.receipt_columns(F.col("doc")), *derived))

    @cached_property
    def items(self) -> DataFrame:
        """Item rows of every receipt version with dense item ids."""
        return I.assign_item_ids(self.docs("receipts"))

