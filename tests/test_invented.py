"""Invented shop data: sizes, ranges, even spread and repeatability."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarry.plans import invented
from quarry.sources.tables import read_table
from tests.conftest import data_dir


def even(df, *columns: str, values: int) -> bool:
    """Whether each of ``values`` combinations comes up about equally often."""
    counts = [r["count"] for r in df.groupBy(*columns).count().collect()]
    expected = sum(counts) / values
    counts += [0] * (values - len(counts))
    return len(counts) == values and all(abs(n - expected) <= 6 * (math.sqrt(expected) + 1) for n in counts)


def test_till_records(spark, tmp_path):
    folder = data_dir("sf0.01")
    records = invented.till_records(spark, folder, out_dir=str(tmp_path / "log"))
    rows = read_table(spark, folder, "receipts").count()
    assert records.select("record_id").distinct().count() == records.count() == rows
    assert (records.agg(F.min("record_id"), F.max("record_id")).first()) == (1, rows)
    assert records.columns == ["record_id", "sold_at", "store", "price", "product", "category"]
    assert even(records, "store", values=30) and even(records, "price", values=499)
    assert even(records, "product", values=100) and even(records, "store", "product", values=3000)
    assert records.select("product", "category").distinct().count() == 100
    day = records.select(F.to_date("sold_at", "dd_MM_yyyy_HH_mm").alias("day"))
    assert even(day, "day", values=1460)
    assert tuple(map(str, day.agg(F.min("day"), F.max("day")).first())) == ("2021-01-02", "2024-12-31")
    assert records.exceptAll(invented.till_records(spark, folder)).isEmpty()
    assert not records.exceptAll(invented.till_records(spark, folder, seed=6)).isEmpty()
    with pytest.raises(AnalysisException):
        invented.till_records(spark, folder, out_dir=str(tmp_path / "log"))


def test_shop_sales(spark, tmp_path):
    folder = data_dir("sf0.01")
    sales = invented.shop_sales(spark, folder, out_dir=str(tmp_path))
    given = read_table(spark, folder, "receipts").agg(
        *[F.count_distinct(c) for c in ("receipt_id", "client_id", "store")]).first()
    assert sales.count() == given[0]
    assert even(sales, "client_id", values=given[1]) and even(sales, "store_id", values=given[2])
    assert sales.dropna().count() == given[0]
    assert sales.select("product_id", "category_id", "price").distinct().count() == \
        sales.select("product_id").distinct().count()
    assert {p.name for p in next(tmp_path.iterdir()).iterdir()} == {
        f"{t}.parquet" for t in ("client", "category", "store", "product", "sale")}
    assert sales.exceptAll(invented.shop_sales(spark, folder)).isEmpty()
