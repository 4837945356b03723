"""Shop jobs: till-log ingest, revenue reports and the sale/product/category star.

Each job reads the raw ``receipts`` and ``products`` tables of a data folder,
runs the operators of ``quarry.operators.retail`` and, where the job stores
something, writes it into a fresh run folder and returns the stored table read
back.  The ``*_SQL`` constants state each result in plain SQL over the same
tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import MINUTE_STAMP_SHAPE, parse_minute_stamp
from quarry.operators import retail
from quarry.session import new_run_dir
from quarry.sources.catalog import point_to
from quarry.sources.delimited import write_lines
from quarry.sources.tables import read_or_empty, read_table, write_parquet

SALES_COLUMNS = ("receipt_id", "sold_at", "store", "client_id", "product_id", "price")
BRIDGE = "receipt_id bigint, product_id bigint, category_id bigint"


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "receipts"), read_table(spark, data_dir, "products")


def receipt_problem() -> F.Column:
    """Why a till line cannot become a sale, or null for a good line."""
    stamp = F.col("sold_at")
    return (F.when(stamp.isNull(), F.lit("missing sold_at"))
            .when(~stamp.rlike(MINUTE_STAMP_SHAPE), F.lit("sold_at not dd_MM_yyyy_HH_mm"))
            .when(parse_minute_stamp(stamp).isNull(), F.lit("sold_at is not a real minute"))
            .when(F.col("price").isNull(), F.lit("missing price"))
            .when((F.col("price") < 1) | (F.col("price") > 499), F.lit("price outside 1..499"))
            .when(F.col("store").isNull(), F.lit("missing store"))
            .when(F.col("product_id").isNull(), F.lit("missing product_id")))


def receipts_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw till log into typed sales, setting bad lines aside with a reason.

    Writes ``sales`` (one row per valid receipt id, re-sent copies collapsed)
    and ``quarantine`` (every bad line with its raw values and reason) into a
    fresh run folder, points the tables ``till_sales`` and ``till_quarantine`` to them,
    and returns the sales read back.  Good lines, copies included, plus quarantined lines
    account for every input line.
    """
    run = new_run_dir(spark, "receipts_ingest", out_dir)
    checked = read_table(spark, data_dir, "receipts").withColumn("reason", receipt_problem())
    good = (checked.where(F.col("reason").isNull())
            .select("receipt_id", parse_minute_stamp(F.col("sold_at")).alias("sold_at"),
                    "store", "client_id", "product_id", "price")
            .dropDuplicates(["receipt_id"]))
    write_parquet(checked.where(F.col("reason").isNotNull()), f"{run}/quarantine")
    sales = write_parquet(good, f"{run}/sales")
    point_to(spark, "till_sales", f"{run}/sales")
    point_to(spark, "till_quarantine", f"{run}/quarantine")
    return sales


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the clients who first bought in one month buy again in each later month.

    Sales are the valid lines of the till log; those without a client do not count.  A client is reduced to
    the months in which they bought, so only these are shuffled.
    """
    sales = (read_table(spark, data_dir, "receipts").where(receipt_problem().isNull() & F.col("client_id").isNotNull())
             .select("client_id", F.trunc(parse_minute_stamp(F.col("sold_at")), "month").alias("month")))
    months = sales.groupBy("client_id").agg(F.collect_set("month").alias("months"))
    after = F.months_between("month", "cohort").cast("int")
    active = (months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", after.alias("months_after")).agg(F.count(F.lit(1)).alias("active")))
    # All clients of a cohort are active in its first month.
    clients = F.max(F.when(F.col("months_after") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "months_after", clients.alias("clients"), "active",
                         (F.lit(100.0) * F.col("active") / clients).alias("active_pct"))


def revenue_for_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Total revenue and number of sales of one calendar year."""
    receipts, _ = _tables(spark, data_dir)
    return retail.revenue_for_year(receipts, year)


def revenue_by_category(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Revenue per category; also exported as ``category_name:revenue`` text lines.

    The table ``revenue_by_category_lines`` shows the lines of the newest run.
    """
    receipts, products = _tables(spark, data_dir)
    result = retail.revenue_by_category(receipts, products)
    run = new_run_dir(spark, "revenue_by_category", out_dir)
    stored = write_parquet(result, f"{run}/table")
    write_lines(stored, [F.concat_ws(":", "category_name", F.col("revenue").cast("string"))],
                f"{run}/text")
    point_to(spark, "revenue_by_category_lines", f"{run}/text", "text")
    return stored


def top_product_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most often sold product of each category."""
    return retail.top_product_by_category(*_tables(spark, data_dir))


def sales_count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per category through the star join."""
    return retail.sales_count_by_category(*_tables(spark, data_dir))


def sales_count_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per category with zero rows for unsold categories."""
    return retail.sales_count_all_categories(*_tables(spark, data_dir))


def denormalize_sale_category(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Store every sale with its category so later category counts need no join.

    Writes the enriched sales table and, read from it alone, the per-category
    counts; returns the enriched table.
    """
    receipts, products = _tables(spark, data_dir)
    run = new_run_dir(spark, "denormalize_sale_category", out_dir)
    enriched = write_parquet(retail.sale_categories(receipts, products), f"{run}/sales")
    write_parquet(retail.count_by_stored_category(enriched), f"{run}/category_counts")
    return enriched


def denormalize_product_sales(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Store on every product its number of sales (0 when unsold)."""
    receipts, products = _tables(spark, data_dir)
    run = new_run_dir(spark, "denormalize_product_sales", out_dir)
    return write_parquet(retail.product_sales_counts(receipts, products), f"{run}/products")


def denormalize_category_sales(spark: SparkSession, data_dir: str,
                               category_table: DataFrame | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Fill the stored sales count of each category where none is stored yet.

    ``category_table`` is the output of an earlier run; without one the job
    starts from the catalogue's categories with no stored counts.  Returns the
    written table read back, which is what a report reads.
    """
    receipts, products = _tables(spark, data_dir)
    base = category_table if category_table is not None else retail.empty_category_counts(products)
    run = new_run_dir(spark, "denormalize_category_sales", out_dir)
    return write_parquet(retail.fill_category_sales(base, receipts, products), f"{run}/categories")


def sale_category_bridge(spark: SparkSession, data_dir: str, bridge_dir: str | None = None) -> DataFrame:
    """Extend the sale/product/category bridge with the sales it lacks.

    ``bridge_dir`` is the folder of earlier runs; only missing sales are appended to its bridge.  Also
    writes the per-category counts read from the bridge; returns the bridge.
    """
    bridge_dir = bridge_dir or new_run_dir(spark, "sale_category_bridge")
    bridge = read_or_empty(spark, f"{bridge_dir}/bridge", BRIDGE)
    missing = retail.sales_not_in_bridge(bridge, *_tables(spark, data_dir))
    missing.write.mode("append").parquet(f"{bridge_dir}/bridge")
    bridge = read_or_empty(spark, f"{bridge_dir}/bridge", BRIDGE)
    write_parquet(retail.count_bridge_by_category(bridge),
                  new_run_dir(spark, "category_counts", f"{bridge_dir}/category_counts"))
    return bridge


def products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted product list of every category."""
    return retail.products_by_category(read_table(spark, data_dir, "products"))


# -- Results stated in SQL (DuckDB dialect) over the raw tables. --------------

_SALES_SQL = "(SELECT DISTINCT receipt_id, product_id, price FROM receipts)"
_STAMP_OK_SQL = ("regexp_full_match(sold_at, '[0-9]{2}_[0-9]{2}_[0-9]{4}_[0-9]{2}_[0-9]{2}') "
                 "AND try_strptime(sold_at, '%d_%m_%Y_%H_%M') IS NOT NULL")

RECEIPTS_INGEST_SQL = f"""
SELECT DISTINCT receipt_id, CAST(strptime(sold_at, '%d_%m_%Y_%H_%M') AS TIMESTAMP) AS sold_at,
       store, client_id, product_id, price
FROM receipts
WHERE sold_at IS NOT NULL AND {_STAMP_OK_SQL}
  AND price BETWEEN 1 AND 499 AND store IS NOT NULL AND product_id IS NOT NULL
"""

CLIENT_RETENTION_SQL = f"""
WITH sales AS (SELECT DISTINCT client_id, CAST(date_trunc('month', sold_at) AS DATE) AS month
               FROM ({RECEIPTS_INGEST_SQL}) WHERE client_id IS NOT NULL),
cohorts AS (SELECT client_id, min(month) AS cohort FROM sales GROUP BY client_id),
sizes AS (SELECT cohort, count(*) AS clients FROM cohorts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, any_value(clients) AS clients,
       count(*) AS active, 100.0 * count(*) / any_value(clients) AS active_pct
FROM sales JOIN cohorts USING (client_id) JOIN sizes USING (cohort) GROUP BY cohort, month
"""

REVENUE_FOR_YEAR_SQL = f"""
SELECT 2024 AS year, CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue, count(*) AS sales
FROM (SELECT DISTINCT receipt_id, sold_at, price FROM receipts)
WHERE {_STAMP_OK_SQL} AND year(strptime(sold_at, '%d_%m_%Y_%H_%M')) = 2024
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT p.category_id, max(p.category_name) AS category_name,
       CAST(coalesce(sum(s.price), 0) AS BIGINT) AS revenue, count(*) AS sales
FROM {_SALES_SQL} s JOIN products p ON s.product_id = p.product_id
WHERE p.category_id IS NOT NULL
GROUP BY p.category_id
"""

TOP_PRODUCT_BY_CATEGORY_SQL = f"""
SELECT category_id, product_id, sales FROM (
  SELECT category_id, product_id, sales,
         row_number() OVER (PARTITION BY category_id ORDER BY sales DESC, product_id) AS rn
  FROM (SELECT p.category_id, s.product_id, count(*) AS sales
        FROM {_SALES_SQL} s JOIN products p ON s.product_id = p.product_id
        WHERE p.category_id IS NOT NULL GROUP BY ALL))
WHERE rn = 1
"""

SALES_COUNT_BY_CATEGORY_SQL = f"""
SELECT c.category_id, c.category_name, count(*) AS sales
FROM {_SALES_SQL} s JOIN products p ON s.product_id = p.product_id
JOIN (SELECT category_id, max(category_name) AS category_name FROM products
      WHERE category_id IS NOT NULL GROUP BY category_id) c
  ON p.category_id = c.category_id
GROUP BY ALL
"""

SALES_COUNT_ALL_CATEGORIES_SQL = f"""
SELECT c.category_id, c.category_name, count(s.receipt_id) AS sales
FROM (SELECT category_id, max(category_name) AS category_name FROM products
      WHERE category_id IS NOT NULL GROUP BY category_id) c
LEFT JOIN products p ON p.category_id = c.category_id
LEFT JOIN {_SALES_SQL} s ON s.product_id = p.product_id
GROUP BY ALL
"""

DENORMALIZE_SALE_CATEGORY_SQL = f"""
SELECT s.receipt_id, s.product_id, p.category_id, p.category_name
FROM {_SALES_SQL} s LEFT JOIN (SELECT product_id, category_id, category_name FROM products
                               WHERE category_id IS NOT NULL) p
  ON s.product_id = p.product_id
"""

DENORMALIZE_PRODUCT_SALES_SQL = f"""
SELECT p.*, (SELECT count(*) FROM {_SALES_SQL} s WHERE s.product_id = p.product_id) AS sales_count
FROM products p
"""

DENORMALIZE_CATEGORY_SALES_SQL = SALES_COUNT_ALL_CATEGORIES_SQL.replace(
    "count(s.receipt_id) AS sales", "count(s.receipt_id) AS sales_count")

SALE_CATEGORY_BRIDGE_SQL = f"""
SELECT s.receipt_id, s.product_id, p.category_id
FROM {_SALES_SQL} s JOIN products p ON s.product_id = p.product_id
WHERE p.category_id IS NOT NULL
"""

PRODUCTS_BY_CATEGORY_SQL = """
SELECT category_id, max(category_name) AS category_name,
       list_sort(list(DISTINCT product_id)) AS product_ids, count(DISTINCT product_id) AS product_count
FROM products WHERE category_id IS NOT NULL GROUP BY category_id
"""
