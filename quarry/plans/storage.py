"""Storage jobs: wide-column cells, table copies, format migration and sequence files.

Each job writes what it stores into a fresh run folder and returns the stored
data read back, so the result shows what a later reader would see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.retail import categories
from quarry.session import new_run_dir
from quarry.sources import cells
from quarry.sources.catalog import copy_table as save_table
from quarry.sources.catalog import write_format
from quarry.sources.sequence import read_sequence_file, write_sequence_file
from quarry.sources.tables import read_table, write_parquet

FAMILY = "cf"

# How each account column is stored as a cell, and the type it decodes to.
ACCOUNT_CELLS = {
    "opened_on": (cells.TEXT, "date"),
    "kind": (cells.TEXT, "string"),
    "client_id": (cells.LONG_BE, "bigint"),
    "balance": (cells.DOUBLE_BE, "double"),
}


def _account_text_cells(accounts: DataFrame) -> DataFrame:
    """Accounts stored with every value as UTF-8 text (dates as yyyy-MM-dd)."""
    texts = accounts.select("account_id", F.date_format("opened_on", "yyyy-MM-dd").alias("opened_on"),
                            "kind", "client_id", "balance")
    return cells.to_cells(texts, "account_id", FAMILY, {c: cells.TEXT for c in ACCOUNT_CELLS})


def scan_cells(spark: SparkSession, data_dir: str, qualifiers: tuple[str, ...] = ("kind", "client_id"),
               out_dir: str | None = None) -> DataFrame:
    """Store the accounts as text cells, then scan one family and the named qualifiers."""
    run = new_run_dir(spark, "scan_cells", out_dir)
    stored = write_parquet(_account_text_cells(read_table(spark, data_dir, "bank_accounts")),
                           f"{run}/cells")
    return cells.scan_cells(stored, FAMILY, list(qualifiers)).select("row_key", "qualifier", "value")


def cells_to_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the accounts as typed binary cells and decode them back into rows."""
    accounts = read_table(spark, data_dir, "bank_accounts")
    encoded = cells.to_cells(accounts.select("account_id", *ACCOUNT_CELLS), "account_id", FAMILY,
                             {c: enc for c, (enc, _) in ACCOUNT_CELLS.items()})
    run = new_run_dir(spark, "cells_to_table", out_dir)
    stored = write_parquet(encoded, f"{run}/cells")
    return cells.cells_to_table(stored, FAMILY, "account_id", "bigint", ACCOUNT_CELLS)


def copy_table(spark: SparkSession, data_dir: str, name: str | None = None, replace: bool = False,
               out_dir: str | None = None) -> DataFrame:
    """Copy the catalogue to a table named ``name`` (created if absent, replaced on request)."""
    table = name or f"products_copy_{uuid.uuid4().hex[:8]}"
    run = new_run_dir(spark, "copy_table", out_dir)
    return save_table(read_table(spark, data_dir, "products"), table, f"{run}/{table}", replace=replace)


def migrate_table(spark: SparkSession, data_dir: str, fmt: str = "orc",
                  out_dir: str | None = None) -> DataFrame:
    """Move the product categories into a typed ``(category_id, name)`` table in ``fmt``."""
    typed = categories(read_table(spark, data_dir, "products")).select(
        F.col("category_id").cast("bigint").alias("category_id"),
        F.col("category_name").cast("string").alias("name"))
    run = new_run_dir(spark, "migrate_table", out_dir)
    return write_format(typed, f"{run}/categories", fmt)


def export_sequence_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export ``product_id -> designation`` pairs as uncompressed sequence files; read them back."""
    products = read_table(spark, data_dir, "products")
    run = new_run_dir(spark, "export_sequence_file", out_dir)
    write_sequence_file(products, "product_id", "designation", f"{run}/pairs")
    return read_sequence_file(spark, f"{run}/pairs")


# -- Results stated in SQL (DuckDB dialect) over the raw tables. --------------

SCAN_CELLS_SQL = """
SELECT CAST(account_id AS VARCHAR) AS row_key, 'kind' AS qualifier, encode(kind) AS value
FROM bank_accounts WHERE kind IS NOT NULL
UNION ALL
SELECT CAST(account_id AS VARCHAR), 'client_id', encode(CAST(client_id AS VARCHAR))
FROM bank_accounts WHERE client_id IS NOT NULL
"""

CELLS_TO_TABLE_SQL = "SELECT account_id, opened_on, kind, client_id, balance FROM bank_accounts"

COPY_TABLE_SQL = "SELECT * FROM products"

MIGRATE_TABLE_SQL = """
SELECT category_id, max(category_name) AS name FROM products
WHERE category_id IS NOT NULL GROUP BY category_id
"""

EXPORT_SEQUENCE_FILE_SQL = "SELECT product_id AS key, designation AS value FROM products"
