"""Invented shop data, as large as the given tables, for load tests and demonstrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_run_dir
from quarry.sources import generate
from quarry.sources.catalog import point_to
from quarry.sources.delimited import scan_delimited
from quarry.sources.generate import ForeignKey, IntegerField, LabelField, MinuteField, TableSpec
from quarry.sources.tables import read_table

TILL_FIELDS = (MinuteField("sold_at", years=4, end="2025-01-01 00:00:00"), LabelField("store", 30),
               IntegerField("price", 1, 500), LabelField("product", 100),
               LabelField("category", 8, depends_on="product"))
TILL_RECORD = "record_id bigint, sold_at string, store string, price bigint, product string, category string"


def till_records(spark: SparkSession, data_dir: str, seed: int = 5, out_dir: str | None = None) -> DataFrame:
    """An invented till log with as many records as the given one, written as text lines and read back.

    ``out_dir`` must not exist yet.  The same seed and size always give the same records.
    """
    rows = read_table(spark, data_dir, "receipts").count()
    records = generate.generate_records(spark, TILL_FIELDS, rows, seed, id_column="record_id")
    path = out_dir or new_run_dir(spark, "till_records")
    generate.as_lines(records).write.mode("errorifexists").text(path)
    return scan_delimited(spark, path, TILL_RECORD)


def shop_tables(clients: int, categories: int, stores: int, products: int, sales: int) -> list[TableSpec]:
    """Clients, categories, stores, products and sales of the given sizes, at least one row each."""
    def table(name: str, size: int, *columns) -> TableSpec:
        return TableSpec(name, f"{name}_id", columns, max(1, size), max(1, size))

    return [
        table("client", clients, LabelField("first_name", 500), LabelField("last_name", 5000)),
        table("category", categories, LabelField("designation", 10**6)),
        table("store", stores, LabelField("address", 10**6)),
        table("product", products, LabelField("designation", 10**6), IntegerField("price", 1, 31),
              ForeignKey("category_id", "category")),
        table("sale", sales, ForeignKey("client_id", "client"), ForeignKey("store_id", "store"),
              ForeignKey("product_id", "product"),
              MinuteField("sold_at", years=3, end="2025-01-01 00:00:00", pattern="dd_MM_yy_HH_mm")),
    ]


def shop_sales(spark: SparkSession, data_dir: str, seed: int = 10, out_dir: str | None = None) -> DataFrame:
    """The sales of an invented shop database as large as the given one, each with its product's data.

    All five tables are written to a new folder first, and ``invented_client``, ``invented_sale`` and so on
    show those of the newest run.  The same seed and sizes always give the same rows.
    """
    clients, stores, sales = read_table(spark, data_dir, "receipts").agg(
        *[F.count_distinct(c) for c in ("client_id", "store", "receipt_id")]).first()
    products, categories = read_table(spark, data_dir, "products").agg(
        F.count(F.lit(1)), F.count_distinct("category_id")).first()
    specs = shop_tables(clients, categories, stores, products, sales)
    folder = new_run_dir(spark, "shop_sales", out_dir)
    generate.write_star_schema(generate.generate_star_schema(spark, specs, seed), folder)
    for spec in specs:
        point_to(spark, f"invented_{spec.name}", f"{folder}/{spec.name}.parquet")
    product = read_table(spark, folder, "product").select("product_id", "category_id",
                                                          F.col("price").cast("bigint"))
    return read_table(spark, folder, "sale").join(product, "product_id").select(
        "sale_id", "client_id", "store_id", "product_id", "sold_at", "category_id", "price")
