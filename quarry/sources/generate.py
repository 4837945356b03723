"""Seeded synthetic records and star schemas, generated in parallel from ``spark.range``.

Every value is a pure function of ``(seed, field, row key)``: a 64-bit
``xxhash64`` reduced with ``pmod`` to the field's range.  No random generator
carries state from row to row, so the data is the same whatever the number of
partitions or executors, a lost task regenerates exactly its own rows, and the
driver never holds data.

Field kinds (each may depend on an earlier field):

* ``IntegerField``: an integer in ``[low, high)``.
* ``LabelField``: ``prefix + k`` with ``k`` in ``[0, count)``; the prefix
  defaults to the field name.
* ``MinuteField``: a minute within ``years`` years before ``end``, formatted
  with a date pattern (default ``dd_MM_yyyy_HH_mm``).
* ``ListField``: between ``min_size`` and ``max_size`` values of an item
  field joined by ``sep``.

A field with ``depends_on`` takes its draw key from the value of that earlier
field instead of the row id, so equal parent values always get the same
value: a functional dependency, as when a city always maps to one region.

Star schemas (``TableSpec``) have sequential ids ``1..size``, a size drawn in
``[min_size, max_size)`` from the seed, and foreign keys drawn uniformly among
the referenced table's ids.  Because the referenced ids are exactly
``1..parent_size``, a key is ``pmod(hash, parent_size) + 1``: no scan of the
parent and no join, and every key is valid.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Union

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class IntegerField:
    name: str
    low: int = 1
    high: int = 30
    depends_on: str | None = None


@dataclass(frozen=True)
class LabelField:
    name: str
    count: int = 30
    prefix: str | None = None
    depends_on: str | None = None


@dataclass(frozen=True)
class MinuteField:
    name: str
    years: int = 4
    end: str = "2020-01-01 00:00:00"
    pattern: str = "dd_MM_yyyy_HH_mm"
    depends_on: str | None = None


@dataclass(frozen=True)
class ListField:
    name: str
    item: "Field"
    sep: str = "."
    min_size: int = 1
    max_size: int = 10
    depends_on: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    name: str
    table: str


Field = Union[IntegerField, LabelField, MinuteField, ListField]


@dataclass(frozen=True)
class TableSpec:
    name: str
    id_column: str
    columns: Sequence[Field | ForeignKey]
    max_size: int
    min_size: int = 1


def draw(seed: int, field: str, bound: int, key: Sequence[Column]) -> Column:
    """A uniform-looking integer in ``[0, bound)`` determined by ``(seed, field, key)``."""
    if bound <= 0:
        raise ValueError(f"field {field!r}: the range of values is empty")
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), *key), F.lit(bound).cast("bigint"))


def field_value(field: Field, seed: int, key: Sequence[Column]) -> Column:
    """The column expression of one field for the row identified by ``key``."""
    if isinstance(field, IntegerField):
        return (draw(seed, field.name, field.high - field.low, key) + field.low).cast("int")
    if isinstance(field, LabelField):
        prefix = field.name if field.prefix is None else field.prefix
        return F.concat(F.lit(prefix), draw(seed, field.name, field.count, key).cast("string"))
    if isinstance(field, MinuteField):
        end = _dt.datetime.fromisoformat(field.end).replace(tzinfo=_dt.timezone.utc)
        span = field.years * 365 * 24 * 60
        start = int(end.timestamp()) // 60 - span
        minute = draw(seed, field.name, span, key) + start
        return F.date_format(F.timestamp_seconds(minute * 60), field.pattern)
    if isinstance(field, ListField):
        sizes = max(field.max_size - field.min_size, 1)
        size = (draw(seed, f"{field.name}#size", sizes, key) + field.min_size
                if field.min_size < field.max_size else F.lit(field.max_size).cast("bigint"))
        items = F.transform(F.sequence(F.lit(1).cast("bigint"), size),
                            lambda i: field_value(field.item, seed, [*key, i]).cast("string"))
        return F.when(size >= 1, F.array_join(items, field.sep)).otherwise(F.lit(""))
    raise TypeError(f"unknown field kind: {field!r}")


def _field_columns(fields: Sequence[Field], seed: int, row_key: Column) -> dict[str, Column]:
    exprs: dict[str, Column] = {}
    for field in fields:
        if field.depends_on is None:
            key = [row_key]
        elif field.depends_on in exprs:
            key = [exprs[field.depends_on].cast("string")]
        else:
            raise ValueError(f"field {field.name!r} depends on {field.depends_on!r}, "
                             "which is not declared before it")
        exprs[field.name] = field_value(field, seed, key)
    return exprs


def generate_records(spark: SparkSession, fields: Sequence[Field], rows: int, seed: int = 0,
                     partitions: int | None = None, id_column: str | None = None) -> DataFrame:
    """``rows`` records with one column per field, in field order, after ``id_column`` = 1..rows if named.

    ``partitions`` sets the parallelism of the range (default: Spark's default
    parallelism); it does not change the data.
    """
    base = spark.range(0, rows, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    exprs = _field_columns(fields, seed, F.col("id"))
    ids = [(F.col("id") + 1).alias(id_column)] if id_column else []
    return base.select(*ids, *[expr.alias(name) for name, expr in exprs.items()])


def as_lines(records: DataFrame, sep: str = " ") -> DataFrame:
    """Records as text lines: fields joined by ``sep``, each followed by it (trailing ``sep``).

    This is the line format that ``quarry.sources.delimited.scan_delimited``
    reads back (it trims trailing separators).
    """
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in records.columns]
    return records.select(F.concat(F.concat_ws(sep, *cells), F.lit(sep)).alias("value"))


def table_sizes(specs: Sequence[TableSpec], seed: int = 0) -> dict[str, int]:
    """Each table's row count, in ``[min_size, max_size)`` (``min_size`` if the range is empty)."""
    sizes = {}
    for spec in specs:
        digest = hashlib.md5(f"{seed}:{spec.name}".encode()).digest()
        span = spec.max_size - spec.min_size
        offset = int.from_bytes(digest[:8], "big") % span if span > 0 else 0
        sizes[spec.name] = spec.min_size + offset
    return sizes


def generate_star_schema(spark: SparkSession, specs: Sequence[TableSpec], seed: int = 0,
                         partitions: int | None = None) -> dict[str, DataFrame]:
    """One DataFrame per table spec: ``id_column`` = 1..size, then the declared columns.

    Foreign keys may reference any declared table (also a later one or the
    table itself); only the referenced table's size is needed.
    """
    sizes = table_sizes(specs, seed)
    parallelism = partitions or spark.sparkContext.defaultParallelism
    tables: dict[str, DataFrame] = {}
    for spec in specs:
        row_key = F.col(spec.id_column)
        cols: list[Column] = [row_key]
        plain = [c for c in spec.columns if not isinstance(c, ForeignKey)]
        exprs = _field_columns(plain, seed, F.concat_ws(":", F.lit(spec.name), row_key))
        for column in spec.columns:
            if isinstance(column, ForeignKey):
                if column.table not in sizes:
                    raise ValueError(f"{spec.name}.{column.name} references unknown table "
                                     f"{column.table!r}")
                fk = draw(seed, f"{spec.name}.{column.name}", sizes[column.table],
                          [row_key]) + 1
                cols.append(fk.alias(column.name))
            else:
                cols.append(exprs[column.name].alias(column.name))
        base = spark.range(1, sizes[spec.name] + 1, numPartitions=parallelism)
        tables[spec.name] = base.withColumnRenamed("id", spec.id_column).select(*cols)
    return tables


def write_star_schema(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write each table as ``<folder>/<name>.parquet``; the folder must be new."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}.parquet")
