"""Sales analytics over the till log and the product catalogue.

A sale is one receipt line.  A re-sent line repeats the whole row, so every
operator first keeps one line per ``receipt_id``.  The catalogue gives each
product its category; the category dimension is the distinct non-null
``(category_id, category_name)`` pairs of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.time import parse_minute_stamp


def unique_sales(receipts: DataFrame, *columns: str) -> DataFrame:
    """One line per ``receipt_id`` with the named columns.

    Copies of a receipt are identical rows, so keeping any one is exact.  The
    projection comes first so the de-duplicating shuffle carries only what the
    caller needs.
    """
    cols = ["receipt_id", *[c for c in columns if c != "receipt_id"]]
    return receipts.select(*cols).dropDuplicates(["receipt_id"])


def categories(products: DataFrame) -> DataFrame:
    """The category dimension: distinct non-null ``(category_id, category_name)``."""
    return (products.where(F.col("category_id").isNotNull())
            .groupBy("category_id").agg(F.max("category_name").alias("category_name")))


def product_categories(products: DataFrame) -> DataFrame:
    """``product_id -> category_id, category_name`` for products that have a category."""
    return (products.where(F.col("category_id").isNotNull())
            .select("product_id", "category_id", "category_name"))


def revenue_for_year(receipts: DataFrame, year: int) -> DataFrame:
    """Revenue and sale count of one calendar year (one row, never empty).

    A cheap text test on the year digits runs before the de-duplicating
    shuffle, so only that year's lines are shuffled; the strict minute-stamp
    parse then decides.
    """
    lines = receipts.where(F.substring("sold_at", 7, 4) == F.lit(f"{year:04d}"))
    sales = unique_sales(lines, "sold_at", "price")
    sales = sales.where(F.year(parse_minute_stamp(F.col("sold_at"))) == F.lit(year))
    return sales.agg(
        F.lit(year).cast("int").alias("year"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("sales"),
    )


def revenue_by_category(receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and sale count per category; sales are summed per product before the join."""
    per_product = (unique_sales(receipts, "product_id", "price").groupBy("product_id")
                   .agg(F.sum("price").alias("price"), F.count(F.lit(1)).alias("n")))
    return (per_product.join(product_categories(products), "product_id").groupBy("category_id")
            .agg(F.max("category_name").alias("category_name"),
                 F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("revenue"),
                 F.sum("n").cast("bigint").alias("sales")))


def top_product_by_category(receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Per category, the product with the most sale lines; a tie goes to the lowest id.

    Both steps are plain aggregations, so they combine map-side: the pick of
    the winner is a ``max`` over ``(sales, -product_id)``, not a window.
    """
    counts = (unique_sales(receipts, "product_id").groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("sales")).join(product_categories(products), "product_id"))
    best = F.max(F.struct(F.col("sales"), (-F.col("product_id")).alias("neg_id")))
    return (counts.groupBy("category_id").agg(best.alias("best"))
            .select("category_id",
                    (-F.col("best.neg_id")).alias("product_id"),
                    F.col("best.sales").cast("bigint").alias("sales")))


def sales_count_by_category(receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per category through the sale -> product -> category star join."""
    sales = unique_sales(receipts, "product_id")
    per_product = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    dims = categories(products)
    joined = (per_product.join(products.select("product_id", "category_id"), "product_id")
              .join(dims, "category_id"))
    return (joined.groupBy("category_id", "category_name")
            .agg(F.sum("n").cast("bigint").alias("sales")))


def sales_count_all_categories(receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per category, with 0 for every category whose products never sold."""
    sold = sales_count_by_category(receipts, products).select("category_id", "sales")
    return (categories(products).join(sold, "category_id", "left")
            .select("category_id", "category_name",
                    F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales")))


def sale_categories(receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Every unique sale with its product's category attached (null when unknown)."""
    sales = unique_sales(receipts, "product_id")
    return (sales.join(product_categories(products), "product_id", "left")
            .select("receipt_id", "product_id", "category_id", "category_name"))


def count_by_stored_category(enriched: DataFrame) -> DataFrame:
    """Sales per category read straight off a table that already carries the category."""
    return (enriched.where(F.col("category_id").isNotNull())
            .groupBy("category_id")
            .agg(F.max("category_name").alias("category_name"),
                 F.count(F.lit(1)).cast("bigint").alias("sales")))


def product_sales_counts(receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Every product with ``sales_count``, its number of unique sales (0 when unsold).

    Sales are counted per product before the join, so the join sees one row
    per product on each side.
    """
    counts = (unique_sales(receipts, "product_id")
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("sales_count")))
    return (products.join(counts, "product_id", "left")
            .select(*products.columns,
                    F.coalesce("sales_count", F.lit(0)).cast("bigint").alias("sales_count")))


def empty_category_counts(products: DataFrame) -> DataFrame:
    """A fresh category table whose stored sales counts are all still unknown."""
    return categories(products).withColumn("sales_count", F.lit(None).cast("bigint"))


def fill_category_sales(category_table: DataFrame, receipts: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Fill ``sales_count`` where the category table has none; stored counts stay."""
    sold = sales_count_by_category(receipts, products).select(
        "category_id", F.col("sales").alias("counted"))
    return (category_table.join(sold, "category_id", "left")
            .select("category_id", "category_name",
                    F.coalesce("sales_count", "counted", F.lit(0)).cast("bigint").alias("sales_count")))


def sales_not_in_bridge(bridge: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """The categorised sales that a sale -> product -> category bridge lacks, by ``receipt_id``."""
    sales = unique_sales(receipts, "product_id")
    return (sales.join(bridge.select("receipt_id"), "receipt_id", "left_anti")
            .join(product_categories(products).select("product_id", "category_id"), "product_id")
            .select("receipt_id", "product_id", "category_id"))


def count_bridge_by_category(bridge: DataFrame) -> DataFrame:
    """Sales per category counted from the bridge alone."""
    return bridge.groupBy("category_id").agg(F.count(F.lit(1)).cast("bigint").alias("sales"))


def products_by_category(products: DataFrame) -> DataFrame:
    """Per category, the ascending list of its distinct product ids and their number.

    The list is the requested shape of this report and grows with the number
    of products in a category; ``product_category_pairs`` gives the same
    content as flat rows when a category is too large for one row.
    """
    return (products.where(F.col("category_id").isNotNull())
            .groupBy("category_id")
            .agg(F.max("category_name").alias("category_name"),
                 F.array_sort(F.collect_set("product_id")).alias("product_ids"))
            .withColumn("product_count", F.size("product_ids").cast("bigint")))


def product_category_pairs(products: DataFrame) -> DataFrame:
    """Flat ``(category_id, product_id)`` pairs of categorised products."""
    return (products.where(F.col("category_id").isNotNull())
            .select("category_id", "product_id").distinct())
