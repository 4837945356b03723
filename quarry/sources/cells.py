"""Wide-column cell tables: ``(row_key, family, qualifier, value BINARY)``.

A typed table is stored as one cell per non-null value, the way wide-column
stores keep rows; reading picks qualifiers by name and decodes the bytes by
the target type.  The cell table itself is an ordinary DataFrame (Parquet at
rest), so scans push family and qualifier filters into the file reader.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

# Byte encodings of a value, by name.
TEXT = "text"          # UTF-8 bytes of the value's text form (dates as yyyy-MM-dd)
LONG_BE = "long_be"    # 8-byte big-endian two's-complement integer
DOUBLE_BE = "double_be"  # 8-byte big-endian IEEE 754 double


@F.arrow_udf(BinaryType())
def _double_bytes(values: pa.Array) -> pa.Array:
    """Eight bytes for each double of a column, turned in one step; null stays null."""
    big_endian = np.asarray(values.fill_null(0.0)).astype(">f8")
    fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8), len(values), [None, pa.py_buffer(big_endian)])
    return pc.if_else(values.is_valid(), fixed.cast(pa.binary()), None)


@F.arrow_udf(DoubleType())
def _bytes_double(values: pa.Array) -> pa.Array:
    """The double in each value of eight bytes, turned in one step; any other value gives null."""
    whole = pc.fill_null(pc.equal(pc.binary_length(values), 8), False)
    fixed = pc.if_else(whole, values, pa.scalar(bytes(8), values.type)).cast(pa.binary(8))
    numbers = np.frombuffer(fixed.buffers()[1], ">f8", len(fixed), 8 * fixed.offset).astype(float)
    return pc.if_else(whole, pa.array(numbers), None)


def _long_bytes(c: Column) -> Column:
    return F.unhex(F.lpad(F.hex(c.cast("bigint")), 16, "0"))


def _bytes_long(b: Column) -> Column:
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint"))


def encode(c: Column, encoding: str) -> Column:
    """Bytes of ``c`` in the named encoding; null stays null."""
    if encoding == TEXT:
        return F.encode(c.cast("string"), "UTF-8")
    if encoding == LONG_BE:
        return _long_bytes(c)
    if encoding == DOUBLE_BE:
        return _double_bytes(c.cast("double"))
    raise ValueError(f"unknown encoding {encoding}")


def decode(b: Column, encoding: str, type_name: str) -> Column:
    """The value stored in bytes ``b`` with the named encoding, as ``type_name``."""
    if encoding == TEXT:
        return F.decode(b, "UTF-8").cast(type_name)
    if encoding == LONG_BE:
        return _bytes_long(b).cast(type_name)
    if encoding == DOUBLE_BE:
        return _bytes_double(b).cast(type_name)
    raise ValueError(f"unknown encoding {encoding}")


def to_cells(df: DataFrame, key: str, family: str, encodings: Mapping[str, str]) -> DataFrame:
    """One cell per non-null value of the named columns; the row key is the key's text."""
    cells = F.array(*[F.struct(F.lit(col).alias("qualifier"), encode(F.col(col), enc).alias("value"))
                      for col, enc in encodings.items()])
    return (df.select(F.col(key).cast("string").alias("row_key"), F.explode(cells).alias("c"))
            .select("row_key", F.lit(family).alias("family"), "c.qualifier", "c.value")
            .where(F.col("value").isNotNull()))


def scan_cells(cells: DataFrame, family: str | None = None,
               qualifiers: Sequence[str] | None = None) -> DataFrame:
    """Cells of one family, optionally only the named qualifiers."""
    out = cells
    if family is not None:
        out = out.where(F.col("family") == family)
    if qualifiers is not None:
        out = out.where(F.col("qualifier").isin(*qualifiers))
    return out


def cells_to_table(cells: DataFrame, family: str, key: str, key_type: str,
                   columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Typed rows from cells: one row per row key, each column taken by qualifier name.

    ``columns`` maps a qualifier to ``(encoding, type)``.  Absent cells give
    nulls.  Cells are grouped by row key, so a row's cells meet in one task no
    matter where they were stored.
    """
    picked = scan_cells(cells, family, list(columns))
    wide = picked.groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in columns])
    return wide.select(F.col("row_key").cast(key_type).alias(key),
                       *[decode(F.col(q), enc, t).alias(q) for q, (enc, t) in columns.items()])
