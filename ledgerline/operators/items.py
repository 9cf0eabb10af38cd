"""Receipt items: one row per object element of `rewardsReceiptItemList`.

Items of every exported receipt version are kept, as the items table of the
load keeps them. Items are numbered densely in export order, then by array
position, and their open set of keys is inferred into typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.functions.ordering import exclusive_prefix_sum
from ledgerline.operators.normalize import keep_last
from ledgerline.sources.lines import EXPORT_ORDER, export_date

ITEM_LIST = "$.rewardsReceiptItemList"

# More than a document can hold, so that a line and the place in its item list make one number.
ITEMS_PER_LINE = 1 << 24

# Lines per numbering block; bounds the rows one window task holds.
BLOCK_LINES = 4096


def is_object(v: Column) -> Column:
    """True for an object. Only objects can be read as a struct, whatever their
    keys; naming the type would go through all their values."""
    return F.try_variant_get(v, "$", "struct<_:boolean>").isNotNull()


def object_elements(doc: Column) -> Column:
    """Array of (item_index, item) for the object elements of the item list;
    null when the list is absent or not an array."""
    arr = F.try_variant_get(doc, ITEM_LIST, "array<variant>")
    indexed = F.transform(arr, lambda x, i: F.struct(i.alias("item_index"), x.alias("item")))
    return F.filter(indexed, lambda e: is_object(e["item"]))


def item_count(doc: Column) -> Column:
    """Number of object elements in the item list (0 when there is none)."""
    return F.coalesce(F.size(F.array_compact(F.try_variant_get(doc, ITEM_LIST, "array<struct<_:boolean>>"))), F.lit(0))


def _last_versions(docs: DataFrame) -> DataFrame:
    return keep_last(docs.select(*EXPORT_ORDER, "doc", J.get_oid(F.col("doc"), "_id").alias("_id")))


def item_rows(docs: DataFrame, survivors_only: bool = False) -> DataFrame:
    """One row per item object: export-order columns, receipt_id,
    item_index (0-based array position) and the item VARIANT.

    Every exported version of a receipt counts, or only the last one with
    `survivors_only`."""
    exploded = (_last_versions(docs) if survivors_only else docs).select(
        *EXPORT_ORDER,
        J.get_oid(F.col("doc"), "_id").alias("receipt_id"),
        F.explode(object_elements(F.col("doc"))).alias("e"),
    )
    return exploded.select(*EXPORT_ORDER, "receipt_id",
                           F.col("e.item_index").alias("item_index"), F.col("e.item").alias("item"))


def assign_item_ids(docs: DataFrame, survivors_only: bool = False) -> DataFrame:
    """Item rows with `item_id` numbering them 1..n without gaps, documents in
    export order, then by array position. `survivors_only` as in `item_rows`.

    Items are grouped into blocks of at most BLOCK_LINES lines of one file;
    each block numbers its own items, and block start offsets come from a
    distributed running total over the much smaller block table, whose sizes
    come from the lengths of the item lists. Copies of a row that landed twice
    fall into the same block and are dropped there, so the block shuffle is the
    only shuffle of item rows.
    """
    if survivors_only:
        docs = _last_versions(docs)
    keys = ["landed_at", "file_name", "_blk"]
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("_blk")
    items = item_rows(docs).select("*", block).repartition(*keys)
    copy_w = Window.partitionBy(*keys, "line_no", "item_index").orderBy("line_no")
    unique = items.withColumn("_c", F.row_number().over(copy_w)).where(F.col("_c") == 1).drop("_c")
    w = Window.partitionBy(*keys).orderBy("line_no", "item_index")
    ranked = unique.withColumn("_r", F.row_number().over(w))
    sizes = (docs.select("landed_at", "file_name", "line_no", block, item_count(F.col("doc")).alias("_n"))
             .groupBy(*keys, "line_no").agg(F.max("_n").alias("_n")).groupBy(*keys).agg(F.sum("_n").alias("_n")))
    starts = exclusive_prefix_sum(sizes, keys, "_n", "_start").drop("_n")
    return (ranked.join(starts, keys)
            .withColumn("item_id", (F.col("_start") + F.col("_r")).cast("bigint"))
            .drop("_blk", "_r", "_start"))


def item_key_values(items: DataFrame) -> DataFrame:
    """One row per item and key: the key as `field`, its VARIANT `value`
    and the value's storage class `value_class`."""
    kv = items.select("*", F.explode(F.try_variant_get(F.col("item"), "$", "map<string,variant>"))
                      .alias("field", "value"))
    return kv.withColumn("value_class", J.value_class(F.schema_of_variant(F.col("value"))))


def _class_bit(value_class: Column) -> Column:
    return F.when(value_class == J.INTEGER, 1).when(value_class == J.REAL, 2).otherwise(4)


def _merged_class(classes: Column) -> Column:
    """The class of a key from the bits of those that its values have; mixed keys are TEXT."""
    return F.when(classes == 1, J.INTEGER).when(classes == 2, J.REAL).otherwise(J.TEXT)


def _key_orders(texts: DataFrame, firsts: list[Row]) -> DataFrame:
    """(file_name, line_no, item_index, keys) of the items that `firsts` name, with their keys as written.

    Variants sort object keys, so the order is read from the text. The few files
    and lines are filter values, so that the scan skips all other row groups.
    """
    text = F.col("json") if "json" in texts.columns else J.json_slice(F.col("line"))
    picked = (texts.where(F.col("file_name").isin({r["file_name"] for r in firsts}) & F.col("line_no").isin({r["line_no"] for r in firsts}))
              .select("file_name", "line_no", text.alias("text")).dropDuplicates(["file_name", "line_no"]))
    items = F.from_json("text", "struct<rewardsReceiptItemList: array<string>>").getField("rewardsReceiptItemList")
    return (picked.select("file_name", "line_no", F.posexplode(items).alias("item_index", "item"))
            .select("file_name", "line_no", "item_index", F.json_object_keys("item").alias("keys")))


def infer_item_schema(docs: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """Every item key with its storage type and first-seen position.

    A key whose values all share one class gets it; mixed keys are TEXT.
    Positions follow first appearance: documents in export order, items by
    array position, keys in their order within the item.

    One pass keeps two numbers per key and file: a set of bits for the classes
    seen, and the earliest line and item. Only for the few items that introduced
    a key is the text read again, from `texts` (raw landed lines, or documents
    with `json`; by default `docs`), to get the order of their keys.
    """
    kv = item_key_values(item_rows(docs))
    place = F.col("line_no") * ITEMS_PER_LINE + F.col("item_index")
    per_key = (kv.groupBy("field", "landed_at", "file_name").agg(F.min(place).alias("place"), F.bit_or(_class_bit(F.col("value_class"))).alias("classes"))
               .groupBy("field").agg(F.min(F.struct("landed_at", "file_name", "place")).alias("first"), F.bit_or("classes").alias("classes"))
               .select("field", "first.*", "classes"))
    found = per_key.select("*", F.floor(F.col("place") / ITEMS_PER_LINE).alias("line_no"),
                           (F.col("place") % ITEMS_PER_LINE).cast("int").alias("item_index"))
    # One row per distinct key: this is the schema, not the data.
    firsts = found.collect()
    keys = docs.sparkSession.createDataFrame(firsts, found.schema)
    w = Window.orderBy("landed_at", "file_name", "place", F.array_position("keys", F.col("field")), "field")
    return (keys.join(_key_orders(docs if texts is None else texts, firsts), ["file_name", "line_no", "item_index"], "left")
            .select(F.row_number().over(w).cast("int").alias("position"), "field", _merged_class(F.col("classes")).alias("type")))


def item_schema_drift(docs: DataFrame) -> DataFrame:
    """Per item key and export date: items carrying the key and the class
    the inference rules give on that date's items alone.

    Copies of a line are dropped while it is one row, before its items and their
    keys become many; those are summed up where they arise.
    """
    once = docs.select(*EXPORT_ORDER, "doc").dropDuplicates(["file_name", "line_no"])
    kv = item_key_values(item_rows(once)).withColumn("export_date", export_date(F.col("file_name")))
    return (kv.groupBy("field", "export_date")
            .agg(F.count(F.lit(1)).alias("items_with_field"), F.bit_or(_class_bit(F.col("value_class"))).alias("classes"))
            .select("field", "export_date", "items_with_field", _merged_class(F.col("classes")).alias("type")))


def item_fields_long(items_with_ids: DataFrame) -> DataFrame:
    """Every item attribute in long form: item_id, receipt_id, field, value
    (as text) and value_class."""
    kv = item_key_values(items_with_ids)
    return kv.select("item_id", "receipt_id", "field", J.value_text(F.col("value")).alias("value"),
                     "value_class")


def column_names(fields: list[str], taken: tuple[str, ...] = ("item_id", "receipt_id")) -> list[str]:
    """Column names for item keys: keys that collide, ignoring case, with an
    earlier column get a numeric suffix."""
    used = {t.lower() for t in taken}
    names = []
    for f in fields:
        name, n = f, 2
        while name.lower() in used:
            name, n = f"{f}_{n}", n + 1
        used.add(name.lower())
        names.append(name)
    return names


def typed_item_value(value: Column, storage: str) -> Column:
    """An item value stored in a column of the given class."""
    t = F.schema_of_variant(value)
    if storage == J.INTEGER:
        return (F.when(t == "BOOLEAN", F.try_variant_get(value, "$", "boolean").cast("bigint"))
                .otherwise(F.try_variant_get(value, "$", "bigint")))
    if storage == J.REAL:
        return J.double_at(value)
    return J.value_text(value)


def receipt_items_table(items_with_ids: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """The wide items table: item_id, receipt_id, then one typed column per
    inferred key, in position order. `schema` is [(field, type), ...]."""
    names = column_names([f for f, _ in schema])
    m = F.try_variant_get(F.col("item"), "$", "map<string,variant>")
    cols = [typed_item_value(m.getItem(f), t).alias(n)
            for (f, t), n in zip(schema, names)]
    return items_with_ids.select("item_id", "receipt_id", *cols)


def collect_schema(schema_df: DataFrame) -> list[tuple[str, str]]:
    """The inferred item schema as a list, in position order. One row per
    distinct key: this is the table's column list."""
    return [(r["field"], r["type"]) for r in schema_df.orderBy("position").collect()]
