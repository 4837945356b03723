"""Delimited text logs: space-separated records in, ``key<sep>value`` lines out.

The logs have no header and generated lines end with a separator, which the
CSV reader would turn into a malformed row; records are therefore read as text
lines, trailing separators trimmed, split and cast by an explicit schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_delimited(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str,
                   sep: str = " ", keep_malformed: bool = False,
                   trim_trailing: bool = True) -> DataFrame:
    """Read delimited text records from files or folders into typed columns.

    Each line is split on ``sep`` after trailing separators are trimmed (unless
    ``trim_trailing`` is off, for formats whose last field may be empty); field
    ``k`` is cast (``try_cast``) to the ``k``-th schema type.  A line with the
    wrong number of fields or a field that does not cast is malformed: it is
    dropped, or kept with ``_malformed = true`` and its raw ``_line`` when
    ``keep_malformed`` is set.
    """
    if isinstance(paths, str):
        paths = [paths]
    return parse_delimited(spark.read.text(list(paths)), schema, sep, keep_malformed, trim_trailing)


def parse_delimited(lines: DataFrame, schema: StructType | str, sep: str = " ",
                    keep_malformed: bool = False, trim_trailing: bool = True) -> DataFrame:
    """Split and cast the ``value`` text column of ``lines`` (a batch or a stream).

    The rules are those of ``scan_delimited``; the result is a pure projection
    and filter, so it streams and runs inside the scan stage.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    quoted = "".join(ch if ch.isalnum() else "\\" + ch for ch in sep)
    text = F.regexp_replace("value", f"({quoted})+$", "") if trim_trailing else F.col("value")
    fields = F.split(text, quoted, -1)
    cols = []
    bad = F.size(fields) != F.lit(len(schema.fields))
    for k, field in enumerate(schema.fields):
        raw = F.get(fields, k)
        typed = raw.try_cast(field.dataType)
        bad = bad | (raw.isNotNull() & typed.isNull())
        cols.append(typed.alias(field.name))
    parsed = lines.select(*cols, bad.alias("_malformed"), F.col("value").alias("_line"))
    if keep_malformed:
        return parsed
    return parsed.where(~F.col("_malformed")).drop("_malformed", "_line")


def write_lines(df: DataFrame, line: Sequence[Column], path: str) -> None:
    """Write one text line per row, the given columns joined without separator.

    The folder must be new; a job writes each run to its own folder.
    """
    df.select(F.concat(*line).alias("value")).write.mode("errorifexists").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write all columns of ``df`` as ``sep``-separated text lines (nulls as empty fields)."""
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    df.select(F.concat_ws(sep, *cells).alias("value")).write.mode("errorifexists").text(path)


def read_delimited_lines(spark: SparkSession, path: str, schema: StructType | str,
                         sep: str = "\t") -> DataFrame:
    """Read back lines written by ``write_delimited`` with the given schema."""
    return scan_delimited(spark, path, schema, sep=sep, trim_trailing=False)
