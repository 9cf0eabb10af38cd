"""Reading export files as they land: gzipped JSON-lines files in a folder
tree `<root>/exports/<kind>/<YYYY-MM-DD>/<file>.json.gz`.

Gzip cannot be split, so one task reads each file, unpacks it once, piece by
piece, and numbers its lines; many files give the parallelism. Unpacking checks
the length and checksum of every gzip member. A missing root and a damaged file
fail the read, unless it is asked to be lenient.
"""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.lines import LINE_KEY, parsed_documents


def _full_path(spark: SparkSession, root: str) -> str:
    """`root` as Spark writes it; a relative path starts at the working folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path).toString()


def _gzip_lines_source() -> type:
    """The data source class; it is made in a function, so that it travels to executors that lack this package."""
    import gzip
    import zlib
    from dataclasses import dataclass
    from datetime import datetime, timezone

    import pyarrow as pa
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    fields = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("landed_at", pa.timestamp("us", "UTC")),
                        ("line", pa.binary()), ("state", pa.string())])

    @dataclass
    class File(InputPartition):
        path: str
        name: str
        landed_at: datetime

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.uri, self.lenient = re.sub("^s3[an]:", "s3:", options["path"]), options.get("lenient", "false") == "true"

        def partitions(self):
            filesystem, root = fs.FileSystem.from_uri(self.uri)
            found = filesystem.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=self.lenient))
            prefix = root.strip("/") + "/"
            return [File(f.path, f.path.strip("/").removeprefix(prefix), f.mtime or datetime.fromtimestamp(0, timezone.utc))
                    for f in found if f.is_file and f.path.endswith(".json.gz")]

        def read(self, file):
            """The lines of a file in batches, then one row without a line that tells the file's state."""
            if file is None:  # Spark runs one task even without any file
                return
            batch = lambda first, lines, state=None: pa.RecordBatch.from_arrays([
                pa.array([file.name] * len(lines)), pa.array(range(first, first + len(lines)), pa.int64()),
                pa.array([file.landed_at] * len(lines), fields.field("landed_at").type), pa.array(lines, pa.binary()),
                pa.array([state] * len(lines), pa.string())], schema=fields)
            filesystem, _ = fs.FileSystem.from_uri(self.uri)
            number, rest, state = 1, [], "complete"
            with filesystem.open_input_stream(file.path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as unpacked:
                try:
                    empty = True
                    # read1 hands over what is unpacked before it meets any damage.
                    while piece := unpacked.read1(1 << 20):
                        # Lines end at '\n' only: a stray carriage return stays inside its line.
                        *lines, last = piece.split(b"\n")
                        empty = False
                        if lines:
                            lines[0], rest = b"".join([*rest, lines[0]]), []
                            yield batch(number, lines)
                            number += len(lines)
                        rest.append(last)
                    if empty and not packed.tell():
                        raise EOFError("an empty file")
                except (EOFError, gzip.BadGzipFile, zlib.error) as problem:
                    if not self.lenient:
                        raise OSError(f"damaged gzip export file {file.path}: {problem}") from problem
                    state = "damaged"
            if last := b"".join(rest):
                yield batch(number, [last])
            yield batch(0, [None], state)

    class GzipLines(DataSource):
        @classmethod
        def name(cls):
            return "gzip_export_lines"

        def schema(self):
            return "file_name string, line_no long, landed_at timestamp, line binary, state string"

        def reader(self, schema):
            return Reader(self.options)

    return GzipLines


def _landed_files(spark: SparkSession, root: str, lenient: bool) -> DataFrame:
    """Lines of the files under `root`, and after those of each file one row with its state and no line."""
    spark.dataSource.register(_gzip_lines_source())
    rows = spark.read.format("gzip_export_lines").option("lenient", str(lenient).lower()).load(_full_path(spark, root))
    kind = F.regexp_extract("file_name", r"(?:^|/)exports/([^/]+)/", 1)
    return rows.select(kind.alias("export"), "file_name", "line_no", "landed_at", F.col("line").cast("string").alias("line"), "state")


def read_export_lines(spark: SparkSession, root: str, lenient: bool = False) -> DataFrame:
    """Landed lines from gzipped export files: export, file_name (relative to
    `root`), line_no (1-based within the unpacked file), landed_at (the
    file's modification time) and line.

    With `lenient`, a damaged file gives the lines before the damage and a
    missing root gives none; otherwise both are errors.
    """
    return _landed_files(spark, root, lenient).where(F.col("line").isNotNull()).drop("state")


def read_export_files(spark: SparkSession, root: str, lenient: bool = False) -> DataFrame:
    """Kept documents of the export files under `root`: export, file_name,
    line_no, json — the same rows parse_export_lines gives on landed lines."""
    return parsed_documents(read_export_lines(spark, root, lenient)).select("export", *LINE_KEY, "json")


def salvaged_files(spark: SparkSession, expected: DataFrame, root: str, documents: DataFrame) -> DataFrame:
    """One row per file of `expected` (export, file_name): state (complete,
    damaged or missing) and documents, how many of `documents` it holds.

    `documents` has a row per recovered document, as read_export_files gives them.
    """
    states = _landed_files(spark, root, lenient=True).where(F.col("line").isNull()).select("file_name", "state")
    counts = documents.groupBy("file_name").agg(F.count(F.lit(1)).alias("documents"))
    return (expected.join(states, "file_name", "left").join(counts, "file_name", "left")
            .select("export", "file_name", F.coalesce("state", F.lit("missing")).alias("state"),
                    F.coalesce("documents", F.lit(0)).cast("long").alias("documents")))
