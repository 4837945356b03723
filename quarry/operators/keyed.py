"""Keyed-table maintenance as set operations: ``(base, changes) -> new snapshot``.

Nothing here mutates storage.  Each operator returns the next version of a
table keyed by one or more columns; the caller writes it to a new location.
Changes are ordered by an explicit position (for the catalogue feed,
``(changed_at, change_id)``), never by arrival or partition order, so a rerun
on the same input gives the same snapshot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a change's text value is read for each column type; an unreadable value
# makes the change invalid.
_DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"
_INTEGER_TEXT = r"\A-?[0-9]+\z"


def read_value(value: Column, type_name: str) -> Column:
    """The text ``value`` read as ``type_name``; null when it is not readable.

    Doubles must be plain decimals (``12.5``, ``-3``; not ``12,5``, ``NaN`` or
    ``1e3``), integers plain digit strings that fit in 64 bits; strings are
    taken as they are.
    """
    if type_name == "string":
        return value
    if type_name == "double":
        return F.when(value.rlike(_DECIMAL_TEXT), value.try_cast("double"))
    if type_name == "bigint":
        return F.when(value.rlike(_INTEGER_TEXT), value.try_cast("bigint"))
    raise ValueError(f"no reading rule for {type_name}")


def lookup_by_keys(keys: DataFrame, table: DataFrame, key: str, value: str,
                   default: object) -> DataFrame:
    """For each requested key, the table's ``value``, or ``default`` when the key is absent.

    A key present with a null value keeps the null; only a missing key gets the
    default.
    """
    found = table.select(key, value, F.lit(True).alias("_found"))
    return (keys.select(key).distinct().join(found, key, "left")
            .select(key, F.when(F.col("_found"), F.col(value))
                    .otherwise(F.lit(default).cast(table.schema[value].dataType)).alias(value)))


def delete_by_keys(base: DataFrame, keys: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Every row of ``base`` whose key is not among ``keys`` (an anti join)."""
    on = [key] if isinstance(key, str) else list(key)
    return base.join(keys.select(*on).distinct(), on, "left_anti")


def insert_if_absent(base: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """``base`` plus the rows whose key ``base`` lacks; existing rows are never touched."""
    on = [key] if isinstance(key, str) else list(key)
    fresh = rows.join(base.select(*on), on, "left_anti")
    return base.unionByName(fresh.select(*base.columns))


def latest_values(changes: DataFrame, key: str, field_col: str, value_col: str,
                  fields: Mapping[str, str], order: Column) -> DataFrame:
    """Per key, the newest value of every field, as one wide row.

    ``changes`` hold one field assignment per row; ``order`` ranks them.
    The output has ``key``, for each field ``f`` the newest value read as
    ``fields[f]`` and a flag ``_has_f`` that tells an assignment of null from
    no assignment.  One aggregation with ``max_by`` per field: it combines
    map-side, so a key with very many changes does not overload one task.
    """
    aggs = []
    for name, type_name in fields.items():
        hit = F.col(field_col) == F.lit(name)
        aggs.append(F.max_by(F.when(hit, F.col(value_col)), F.when(hit, order)).alias(f"_raw_{name}"))
        aggs.append(F.max(hit).alias(f"_has_{name}"))
    wide = changes.groupBy(key).agg(*aggs)
    return wide.select(
        key,
        *[read_value(F.col(f"_raw_{n}"), t).alias(n) for n, t in fields.items()],
        *[F.coalesce(F.col(f"_has_{n}"), F.lit(False)).alias(f"_has_{n}") for n in fields],
    )


def upsert(base: DataFrame, latest: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Overwrite the named columns of ``base`` with ``latest``'s assigned values.

    Columns with no assignment keep their old value; keys absent from ``base``
    become new rows with unassigned columns null.  A full outer join on the key.
    """
    old = base.select(key, *[F.col(f).alias(f"_old_{f}") for f in fields], F.lit(True).alias("_old"))
    merged = old.join(latest, key, "full_outer")
    return merged.select(
        key,
        *[F.when(F.col(f"_has_{f}"), F.col(f)).otherwise(F.col(f"_old_{f}")).alias(f) for f in fields])
