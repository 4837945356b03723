"""Shared fixtures: one local Spark session and a DuckDB comparer over the raw tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import pytest

from quarry.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the raw tables (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    if scale == "odd":
        return str(Path(DATA_ROOT) / "odd")
    return str(Path(DATA_ROOT) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=4, app_name="quarry-tests",
                            extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("ckpt")),
                                   "spark.driver.memory": "6g"})
    yield session
    session.stop()


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every table of ``folder`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return round(float(value), digits)
    return value


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, folder: str, digits: int = 6) -> None:
    """The Spark result and the SQL statement give the same multiset of rows."""
    got = normalise(spark_rows(df), digits)
    want = normalise(duckdb_rows(sql, folder), digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
