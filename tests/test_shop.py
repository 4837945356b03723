"""Shop jobs against their SQL statements, at two scales and on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import shop
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

SCALES = ["sf0.001", "odd"]

CASES = [
    (shop.client_retention, shop.CLIENT_RETENTION_SQL),
    (shop.revenue_for_year, shop.REVENUE_FOR_YEAR_SQL),
    (shop.revenue_by_category, shop.REVENUE_BY_CATEGORY_SQL),
    (shop.top_product_by_category, shop.TOP_PRODUCT_BY_CATEGORY_SQL),
    (shop.sales_count_by_category, shop.SALES_COUNT_BY_CATEGORY_SQL),
    (shop.sales_count_all_categories, shop.SALES_COUNT_ALL_CATEGORIES_SQL),
    (shop.denormalize_sale_category, shop.DENORMALIZE_SALE_CATEGORY_SQL),
    (shop.denormalize_product_sales, shop.DENORMALIZE_PRODUCT_SALES_SQL),
    (shop.denormalize_category_sales, shop.DENORMALIZE_CATEGORY_SALES_SQL),
    (shop.sale_category_bridge, shop.SALE_CATEGORY_BRIDGE_SQL),
    (shop.products_by_category, shop.PRODUCTS_BY_CATEGORY_SQL),
    (shop.receipts_ingest, shop.RECEIPTS_INGEST_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def test_ingest_accounts_for_every_line(spark, tmp_path):
    folder = data_dir("odd")
    sales = shop.receipts_ingest(spark, folder, out_dir=str(tmp_path))
    runs = list(tmp_path.iterdir())
    assert len(runs) == 1
    quarantine = spark.read.parquet(str(runs[0] / "quarantine"))
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    given = {r[0] for r in duckdb_rows("SELECT DISTINCT receipt_id FROM receipts", folder)}
    sold = [r.receipt_id for r in sales.select("receipt_id").collect()]
    refused = {r.receipt_id for r in quarantine.select("receipt_id").collect()}
    assert len(sold) == len(set(sold)) and refused
    assert set(sold) | refused == given and not set(sold) & refused


def test_category_fill_is_idempotent(spark):
    folder = data_dir("sf0.001")
    first = shop.denormalize_category_sales(spark, folder)
    second = shop.denormalize_category_sales(spark, folder, category_table=first)
    assert sorted(first.collect()) == sorted(second.collect())


def test_bridge_rerun_adds_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    first = shop.sale_category_bridge(spark, folder, str(tmp_path)).count()
    assert first == shop.sale_category_bridge(spark, folder, str(tmp_path)).count() > 0


def test_bridge_keeps_the_rows_it_has(spark, tmp_path):
    # A made-up category for a receipt that the log also has.
    folder = data_dir("sf0.001")
    receipt = duckdb_rows(f"SELECT min(receipt_id) FROM ({shop.SALE_CATEGORY_BRIDGE_SQL})", folder)[0][0]
    spark.createDataFrame([(receipt, 1, -7)], shop.BRIDGE).write.parquet(str(tmp_path / "bridge"))
    bridge = shop.sale_category_bridge(spark, folder, str(tmp_path))
    assert [r.category_id for r in bridge.where(F.col("receipt_id") == receipt).collect()] == [-7]
    assert bridge.count() == len(duckdb_rows(shop.SALE_CATEGORY_BRIDGE_SQL, folder))


def test_star_join_laws(spark):
    folder = data_dir("odd")
    by_cat = {r.category_id: r.sales for r in shop.sales_count_by_category(spark, folder).collect()}
    all_cats = {r.category_id: r.sales for r in shop.sales_count_all_categories(spark, folder).collect()}
    assert {k: v for k, v in all_cats.items() if v > 0} == by_cat
    enriched = shop.denormalize_sale_category(spark, folder)
    stored = (enriched.where(F.col("category_id").isNotNull()).groupBy("category_id").count())
    assert {r.category_id: r["count"] for r in stored.collect()} == by_cat


def test_revenue_text_lines(spark, tmp_path):
    folder = data_dir("sf0.001")
    table = shop.revenue_by_category(spark, folder, out_dir=str(tmp_path))
    run = next(tmp_path.iterdir())
    lines = sorted(r.value for r in spark.read.text(str(run / "text")).collect())
    assert lines == sorted(f"{r.category_name}:{r.revenue}" for r in table.collect())
