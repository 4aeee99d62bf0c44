"""CSV exports: quote-aware readers and text-exact writers.

Export files are RFC-4180 style: fields that hold a comma, quote or line break
are quoted, and a quote inside a quoted field is doubled.  Records may span
lines, so every reader here uses ``multiLine``; Spark then reads each file in one
task (a quoted line break cannot be found from the middle of a file).  Numeric files
have no quoted fields and are read in blocks, whatever their size.

Text survives a write/read round trip exactly — leading and trailing white
space, CR-LF inside quotes, the empty string and null all stay as they were:

* writing keeps white space (Spark trims it by default) and writes null as an
  empty unquoted field and the empty string as ``""``;
* reading uses a null marker that never occurs in text (U+FFFF, a Unicode
  non-character), so only the unquoted empty field reads as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lumenstat.operators.numbering import store_numbered, with_positions

#: Records of a written file.
FILE_RECORDS = 20_000

NEVER_TEXT = "￿"

_QUOTING = {"quote": '"', "escape": '"'}


def read_positional(spark: SparkSession, path: str, columns: int) -> DataFrame:
    """Headerless, quote-aware read of the first ``columns`` fields as text: ``_c0, _c1, ...``.

    A header line is an ordinary record.  Short records are padded with nulls, so
    a record without field 9 has a null there, also when it is the first one.
    """
    return (spark.read.options(header=False, multiLine=True, nullValue=NEVER_TEXT,
                               mode="PERMISSIVE", **_QUOTING)
            .schema(", ".join(f"_c{i} string" for i in range(columns))).csv(path))


def read_with_header(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Quote-aware read of files whose first line names the fields.

    Without a schema every column is text; with one, fields are parsed to it.  See
    :mod:`lumenstat.operators.column_types` for a schema that fits every value.
    """
    reader = spark.read.options(header=True, multiLine=True, nullValue=NEVER_TEXT,
                                mode="PERMISSIVE", **_QUOTING)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_headerless(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headerless numeric files with a declared schema; splittable, no multiLine."""
    return (spark.read.options(header=False, mode="FAILFAST", **_QUOTING)
            .schema(schema).csv(path))


def read_numbered(spark: SparkSession, path: str, columns: Sequence[str], store: str,
                  separator: str = ",") -> DataFrame:
    """Headerless numeric files without a key: ``position`` (from 0 on) and ``columns`` as doubles.

    Records are numbered through all files of ``path``, in text order of the file names.
    Large files are read in blocks by many tasks.  An empty field is null, and an empty
    line is a record of its own.  A record with another number of fields, or with a field
    that is no number, ends the job with an error.  ``store`` is a new folder for the
    parsed records.
    """
    fields = F.split("value", f"\\Q{separator}\\E", -1)
    width = F.size(fields) == len(columns)
    checked = F.when(width, fields).otherwise(F.raise_error(F.concat(
        F.lit(f"expected {len(columns)} fields in "), "file", F.lit(": "), F.substring("value", 1, 200))))
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("block"))
    parsed = lines.select("file", "block", checked.alias("fields")).select(
        "file", "block", *[F.expr(f"nullif(trim(fields[{i}]), '')").cast("double").alias(c) for i, c in enumerate(columns)])
    return with_positions(store_numbered(parsed, store), parts=["file", "block"]).select("position", *columns)


def write_text(df: DataFrame, path: str, header: bool = True,
               partition_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV so that text reads back exactly (see module doc).

    Files hold at most ``FILE_RECORDS`` records, because one task reads a whole file.
    """
    w = (df.write.option("maxRecordsPerFile", FILE_RECORDS)
         .options(header=header, ignoreLeadingWhiteSpace=False,
                  ignoreTrailingWhiteSpace=False, **_QUOTING))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
