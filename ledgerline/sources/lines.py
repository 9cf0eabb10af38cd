"""Landed export lines: reading, de-duplication, parsing and quarantine.

Each export (receipts, users, brands) lands as gzipped JSON-lines files; a
landed-lines table holds one row per line with `file_name`, `line_no`,
`landed_at` and the raw `line`. A row may land twice, and both copies agree in
every column, so (file_name, line_no) identifies a line.

A line is kept when, after trimming, it holds a '{' and a '}' and the text
from the first '{' to the last '}' is exactly one JSON object (bare NaN and
Infinity allowed, a repeated key keeps its last value). Every other line is
quarantined with reason `no_json` (a brace is missing) or `bad_json`; so is a
line that isn't valid UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.json import DUPLICATE_KEYS_CONF, METHOD_SIZE, METHOD_SIZE_CONF, has_braces, json_slice, parse_wrapped

EXPORTS = ("receipts", "users", "brands")

# Landed-lines table of each export.
LINE_TABLES = {"receipts": "receipt_lines", "users": "user_lines", "brands": "brand_lines"}

# Export order of lines: landing time, then file, then line.
EXPORT_ORDER = ("landed_at", "file_name", "line_no")

LINE_KEY = ("file_name", "line_no")


def read_lines(spark: SparkSession, root: str, export: str) -> DataFrame:
    """The landed lines of one export, with an `export` column."""
    df = spark.read.parquet(f"{root}/{LINE_TABLES[export]}.parquet")
    return df.select(F.lit(export).alias("export"), "file_name", "line_no", "landed_at", "line")


def read_all_lines(spark: SparkSession, root: str, exports: Iterable[str] = EXPORTS) -> DataFrame:
    """The landed lines of several exports, stacked."""
    frames = [read_lines(spark, root, e) for e in exports]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): rows that landed twice count once.

    Copies agree in every column, so keeping either is exact. The shuffle is
    keyed by the line itself, which spreads evenly whatever the data.
    """
    return lines.dropDuplicates(list(LINE_KEY))


def enable_duplicate_keys(spark: SparkSession) -> None:
    """Let a repeated JSON key keep its last value instead of failing the parse."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def compile_large_reads(spark: SparkSession) -> None:
    """Keep the code for reads of many fields in methods that the JVM compiles."""
    spark.conf.set(METHOD_SIZE_CONF, METHOD_SIZE)


def _with_parsed(lines: DataFrame) -> DataFrame:
    """`lines` plus `_q` = struct(json, doc, reason) of each line.

    The parse runs in staged projections: the braced slice, then one parse
    of the slice wrapped with its own hash (see parse_wrapped), then the
    check and the document. Each stage uses the previous one's expensive
    column twice, so Catalyst keeps the stages apart and every line is
    parsed exactly once. The result then passes through a one-element
    explode: Catalyst does not push filters on a generator's output below
    it, so a filter on anything read from the document (an id, a date)
    stays above the parse instead of being copied, parse and all, into the
    scan.

    Lines are first dealt out by their key: a file can hold very many of them in
    a part that only one task can read, and the parse costs far more than the move.
    """
    enable_duplicate_keys(lines.sparkSession)
    compile_large_reads(lines.sparkSession)
    line = F.col("line")
    s1 = lines.repartition(*LINE_KEY).select("*", F.when(has_braces(line), json_slice(line)).alias("_json"))
    s2 = s1.select("*", parse_wrapped(F.col("_json")).alias("_w"), F.xxhash64("_json").alias("_tag"))
    ok = (F.try_variant_get(F.col("_w"), "$[1]", "bigint") == F.col("_tag")) & F.is_valid_utf8("_json")
    doc = F.when(ok, F.try_variant_get(F.col("_w"), "$[0]", "variant"))
    s3 = s2.select(*lines.columns, F.col("_json"), doc.alias("_doc"))
    reason = (F.when(F.col("_json").isNull(), F.lit("no_json"))
              .when(F.col("_doc").isNull(), F.lit("bad_json")))
    parsed = F.struct(F.col("_json").alias("json"), F.col("_doc").alias("doc"), reason.alias("reason"))
    return s3.select(*lines.columns, F.explode(F.array(parsed)).alias("_q"))


def with_parse(lines: DataFrame) -> DataFrame:
    """Add `json` (the braced slice), `doc` (its VARIANT, null when rejected)
    and `reason` (null when kept, else no_json / bad_json)."""
    return _with_parsed(lines).select(*lines.columns, "_q.json", "_q.doc", "_q.reason")


def parsed_documents(lines: DataFrame) -> DataFrame:
    """Kept lines with their document: export, file_name, line_no, landed_at,
    json, doc. Lines are not de-duplicated here."""
    return (_with_parsed(lines).where(F.col("_q.reason").isNull())
            .select("export", "file_name", "line_no", "landed_at", "_q.json", "_q.doc"))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct kept line: export, file_name, line_no, json."""
    return parsed_documents(unique_lines(lines)).select("export", "file_name", "line_no", "json")


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct rejected line: export, file_name, line_no, the raw
    line and the reason.

    Lines are parsed where they are read; only the (rare) rejected ones are
    then de-duplicated, so landed-twice copies cost a shuffle of rejected
    lines, not of the whole export.
    """
    return (with_parse(lines).where(F.col("reason").isNotNull())
            .select("export", "file_name", "line_no", "line", "reason")
            .dropDuplicates(list(LINE_KEY)))


def export_date(file_name: Column) -> Column:
    """The YYYY-MM-DD folder of an export file path, as a date."""
    return F.to_date(F.regexp_extract(file_name, r"/(\d{4}-\d{2}-\d{2})/", 1))
