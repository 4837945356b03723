"""Sales per store and day, kept up to date as receipts arrive, late ones included.

The table folder holds every counted receipt, one partition per month, and the daily figures.  A load
appends its receipts and works out anew only the days that they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import parse_minute_stamp
from quarry.session import new_run_dir
from quarry.sources.tables import read_or_empty, read_table
from quarry.streaming.harness import add_batch, newest_batch

RECEIPTS = "receipt_id bigint, store string, client_id bigint, price bigint, sold_on date, month string"
DAILY = "sold_on date, store string, sales bigint, revenue bigint, clients bigint"


def store_sales_daily(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the till log into the table of daily store sales and return the table.

    With the ``table_dir`` of an earlier load, its other days stay as they are.
    """
    table_dir = table_dir or new_run_dir(spark, "store_sales_daily")
    load_receipts(read_table(spark, data_dir, "receipts"), table_dir)
    return daily_sales(spark, table_dir)


def load_receipts(receipts: DataFrame, table_dir: str) -> None:
    """Take in a batch of receipts and correct the days it touches.

    A receipt counts once however often it arrives.  One without a real ``dd_MM_yyyy_HH_mm`` minute is
    left out.  A load that failed can be repeated as it is.
    """
    spark = receipts.sparkSession
    counted = (receipts.select("receipt_id", "store", "client_id", "price",
                               parse_minute_stamp(F.col("sold_at")).cast("date").alias("sold_on"))
               .where(F.col("sold_on").isNotNull()).withColumn("month", F.date_format("sold_on", "yyyy-MM")))
    counted.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(f"{table_dir}/receipts")
    days = counted.select("sold_on").distinct()  # no more than the calendar has
    months = [r.month for r in counted.select("month").distinct().collect()]
    touched = (read_or_empty(spark, f"{table_dir}/receipts", RECEIPTS).where(F.col("month").isin(months))
               .join(F.broadcast(days), "sold_on", "left_semi").dropDuplicates(["receipt_id"]))
    per_client = (touched.groupBy("sold_on", "store", "client_id")
                  .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue")))
    daily = per_client.groupBy("sold_on", "store").agg(
        F.sum("sales").alias("sales"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count("client_id").alias("clients"))
    last = _daily_figures(spark, table_dir).agg(F.max("batch_id")).first()[0]
    add_batch(daily, f"{table_dir}/daily", 0 if last is None else last + 1)


def daily_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: one row per store and day with sales."""
    return newest_batch(_daily_figures(spark, table_dir), ["sold_on", "store"])


def _daily_figures(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each load said about the days that it touched."""
    return read_or_empty(spark, f"{table_dir}/daily", f"{DAILY}, batch_id bigint")


STORE_SALES_DAILY_SQL = """
SELECT CAST(strptime(sold_at, '%d_%m_%Y_%H_%M') AS DATE) AS sold_on, store, count(*) AS sales,
       CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue, count(DISTINCT client_id) AS clients
FROM (SELECT DISTINCT receipt_id, sold_at, store, client_id, price FROM receipts)
WHERE regexp_full_match(sold_at, '[0-9]{2}_[0-9]{2}_[0-9]{4}_[0-9]{2}_[0-9]{2}')
  AND try_strptime(sold_at, '%d_%m_%Y_%H_%M') IS NOT NULL
GROUP BY ALL
"""
