"""List prices over time, and what each sale brought in compared with the price in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import parse_minute_stamp
from quarry.operators.history import held_until, in_force
from quarry.operators.keyed import read_value
from quarry.plans.catalogue import change_problem
from quarry.plans.shop import RECEIPTS_INGEST_SQL, receipt_problem
from quarry.session import new_run_dir
from quarry.sources.tables import read_table, write_parquet

# Catalogue prices count as set before any change.
BEGINNING = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def price_changes(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Every time a product's list price was set, or ended by deleting the product (null).

    The catalogue's own price comes first.
    """
    deletes, puts = F.col("op") == "delete", (F.col("op") == "put") & (F.col("field") == "list_price")
    changes = (updates.where((deletes | puts) & change_problem().isNull())
               .dropDuplicates(["product_id", "change_id"])
               .select("product_id", "changed_at", "change_id",
                       F.when(puts, read_value(F.col("value"), "double")).alias("list_price")))
    start = products.select("product_id", F.expr(BEGINNING).alias("changed_at"),
                            F.lit(None).cast("bigint").alias("change_id"), "list_price")
    return start.unionByName(changes)


def price_history(changes: DataFrame) -> DataFrame:
    """Each list price with the time ``since`` which and ``until`` which it held.

    ``since`` is null for the price that the catalogue started with, ``until`` for the one that still holds.
    """
    held = held_until(changes, "changed_at", "product_id", "change_id")
    lasted = F.col("until").isNull() | (F.col("changed_at") < F.col("until"))
    return held.where(F.col("list_price").isNotNull() & lasted).select(
        "product_id", "list_price", F.nullif("changed_at", F.expr(BEGINNING)).alias("since"), "until")


def sale_discounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every valid sale with the list price in force at its minute and the discount given on it.

    Also writes the history of list prices, to the folder ``price_history`` of the run.
    """
    changes = price_changes(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "product_updates"))
    run = new_run_dir(spark, "sale_discounts", out_dir)
    write_parquet(price_history(changes), f"{run}/price_history")
    sales = (read_table(spark, data_dir, "receipts").where(receipt_problem().isNull())
             .select("receipt_id", parse_minute_stamp(F.col("sold_at")).alias("sold_at"), "product_id", "price")
             .dropDuplicates(["receipt_id"]))
    priced = in_force(sales, "sold_at", changes, "changed_at", "product_id", "list_price", "change_id")
    return priced.withColumn("discount", F.col("list_price") - F.col("price"))


SALE_DISCOUNTS_SQL = f"""
WITH changes AS (
  SELECT product_id, TIMESTAMP '0001-01-01' AS changed_at, list_price FROM products
  UNION ALL
  SELECT product_id, changed_at, CASE WHEN op = 'put' THEN CAST(value AS DOUBLE) END
  FROM product_updates
  WHERE op = 'delete' OR (op = 'put' AND field = 'list_price' AND regexp_full_match(value, '-?[0-9]+(\\.[0-9]+)?'))
  QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1)
SELECT s.receipt_id, s.sold_at, s.product_id, s.price, c.list_price, c.list_price - s.price AS discount
FROM ({RECEIPTS_INGEST_SQL}) s
ASOF LEFT JOIN changes c ON s.product_id = c.product_id AND s.sold_at >= c.changed_at
"""
