"""Catalogue jobs against SQL statements and a row-by-row replay of the change feed."""

from __future__ import annotations

import re
import pyarrow.parquet as pq
import pytest

from quarry.plans import catalogue
from tests.conftest import assert_same_rows, data_dir, normalise

SCALES = ["sf0.001", "odd"]

CASES = [
    (catalogue.lookup_by_keys, catalogue.LOOKUP_BY_KEYS_SQL),
    (catalogue.filter_price_range, catalogue.FILTER_PRICE_RANGE_SQL),
    (catalogue.apply_discount, catalogue.APPLY_DISCOUNT_SQL),
    (catalogue.table_summary, catalogue.TABLE_SUMMARY_SQL),
    (catalogue.delete_by_keys, catalogue.DELETE_BY_KEYS_SQL),
    (catalogue.upsert_rows, catalogue.UPSERT_ROWS_SQL),
    (catalogue.insert_if_absent, catalogue.INSERT_IF_ABSENT_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def _read(value: str | None, kind: str):
    if value is None:
        return None
    if kind == "string":
        return value
    if kind == "double":
        return float(value) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) else None
    if re.fullmatch(r"-?[0-9]+", value) and -2**63 <= int(value) < 2**63:
        return int(value)
    return None


def replay_one_by_one(folder: str) -> list[tuple]:
    """The change feed applied change by change to an in-memory catalogue."""
    products = pq.read_table(f"{folder}/products.parquet").to_pylist()
    updates = pq.read_table(f"{folder}/product_updates.parquet").to_pylist()
    names = {}
    for p in products:
        if p["category_id"] is not None and p["category_name"] is not None:
            names[p["category_id"]] = max(names.get(p["category_id"], ""), p["category_name"])
    rows = {p["product_id"]: dict(p) for p in products}
    unique = {(u["product_id"], u["change_id"]): u for u in updates}
    for u in sorted(unique.values(), key=lambda u: (u["changed_at"], u["change_id"])):
        op, field, pid = u["op"], u["field"], u["product_id"]
        if op == "delete":
            rows.pop(pid, None)
            continue
        if op == "put" and field in catalogue.FIELD_TYPES:
            value = _read(u["value"], catalogue.FIELD_TYPES[field])
            if value is None:
                continue
            rows.setdefault(pid, {"product_id": pid})[field] = value
        elif op == "append" and field == "tags" and u["value"] is not None:
            row = rows.setdefault(pid, {"product_id": pid})
            row["tags"] = (row.get("tags") or "") + u["value"]
        elif op == "increment" and field == "stock" and _read(u["value"], "bigint") is not None:
            row = rows.setdefault(pid, {"product_id": pid})
            row["stock"] = (row.get("stock") or 0) + _read(u["value"], "bigint")
    out = []
    for pid, r in rows.items():
        cat = r.get("category_id")
        out.append((pid, r.get("designation"), r.get("list_price"), cat, names.get(cat),
                    r.get("stock"), r.get("tags")))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_apply_mutations_matches_replay(spark, scale):
    folder = data_dir(scale)
    got = normalise([tuple(r) for r in catalogue.apply_mutations(spark, folder).collect()])
    assert got == normalise(replay_one_by_one(folder))


def test_apply_mutations_is_repeatable(spark):
    folder = data_dir("odd")
    first = sorted(catalogue.apply_mutations(spark, folder).collect())
    second = sorted(catalogue.apply_mutations(spark, folder).collect())
    assert first == second


def test_quarantine_reasons(spark):
    rows = [
        (1, "put", "list_price", "12,5"), (2, "put", "list_price", "12.5"),
        (3, "Put ", "stock", "3"), (4, "increment", "stock", "abc"), (5, "append", "stock", "x"),
        (6, "delete", None, None), (7, "put", "colour", "red"), (8, "put", "stock", "99999999999999999999"),
    ]
    df = spark.createDataFrame(rows, "change_id long, op string, field string, value string")
    got = {r.change_id: r.p for r in df.select("change_id", catalogue.change_problem().alias("p")).collect()}
    assert got[2] is None and got[6] is None
    assert all(got[k] is not None for k in (1, 3, 4, 5, 7, 8))


def test_discount_halves_prices(spark):
    folder = data_dir("odd")
    before = {r.product_id: r.list_price for r in spark.read.parquet(f"{folder}/products.parquet").collect()}
    after = {r.product_id: r.list_price for r in catalogue.apply_discount(spark, folder).collect()}
    assert after.keys() == before.keys()
    for key, price in before.items():
        assert (after[key] is None) if price is None else after[key] == pytest.approx(price / 2)
