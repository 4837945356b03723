"""Catalogue jobs: lookups, price rules and replaying the change feed onto the catalogue.

The catalogue is ``products`` (one row per ``product_id``).  Its change feed
``product_updates`` holds puts, deletes, appends and increments; a re-sent
change repeats the whole row, so changes are de-duplicated by ``change_id``
where counting matters.  Changes apply in ``(changed_at, change_id)`` order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import keyed
from quarry.operators.retail import categories
from quarry.session import new_run_dir
from quarry.sources.tables import read_table, write_parquet

# Catalogue columns a change may name, with the type its value is read as.
FIELD_TYPES = {
    "designation": "string",
    "list_price": "double",
    "category_id": "bigint",
    "stock": "bigint",
    "tags": "string",
}
PRODUCT_COLUMNS = ("product_id", "designation", "list_price", "category_id", "category_name",
                   "stock", "tags")
CHANGE_OPS = ("put", "delete", "append", "increment")


def _change_order() -> Column:
    return F.struct(F.col("changed_at"), F.col("change_id"))


def _typed_value() -> Column:
    """The change's value read as the type of the field it names (null if unreadable)."""
    out = F.lit(None).cast("string")
    for name, type_name in FIELD_TYPES.items():
        out = F.when(F.col("field") == name, keyed.read_value(F.col("value"), type_name).cast("string")) \
            .otherwise(out)
    return out


def change_problem() -> Column:
    """Why a change cannot be applied, or null for a valid change."""
    op, field, value = F.col("op"), F.col("field"), F.col("value")
    readable = value.isNotNull() & _typed_value().isNotNull()
    return (F.when(op.isNull() | ~op.isin(*CHANGE_OPS), F.lit("unknown op"))
            .when((op == "put") & ~field.isin(*FIELD_TYPES), F.lit("put names no catalogue field"))
            .when((op == "put") & ~readable, F.lit("put value unreadable for its field"))
            .when((op == "append") & ((field != "tags") | field.isNull()), F.lit("append names no text list"))
            .when((op == "append") & value.isNull(), F.lit("append without value"))
            .when((op == "increment") & ((field != "stock") | field.isNull()),
                  F.lit("increment names no counter"))
            .when((op == "increment") & keyed.read_value(value, "bigint").isNull(),
                  F.lit("increment value not an integer")))


def valid_puts(updates: DataFrame) -> DataFrame:
    """Put changes that name a catalogue field with a value readable as its type."""
    return updates.where((F.col("op") == "put") & change_problem().isNull())


def _with_category_names(df: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the catalogue's name for each row's ``category_id`` (null if it has none)."""
    names = categories(products)
    return (df.drop("category_name").join(names, "category_id", "left")
            .select(*PRODUCT_COLUMNS))


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "products"), read_table(spark, data_dir, "product_updates")


def lookup_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price of every product named in the change feed; -1 for unknown keys."""
    products, updates = _tables(spark, data_dir)
    return keyed.lookup_by_keys(updates, products, "product_id", "list_price", -1.0)


def filter_price_range(spark: SparkSession, data_dir: str, lo: float = 5.0,
                       hi: float = 100.0) -> DataFrame:
    """Products priced strictly between ``lo`` and ``hi`` (both bounds exclusive)."""
    products = read_table(spark, data_dir, "products")
    return (products.where((F.col("list_price") > lo) & (F.col("list_price") < hi))
            .select("product_id", "designation", "list_price"))


def apply_discount(spark: SparkSession, data_dir: str, percent: float = 50) -> DataFrame:
    """Every price reduced by ``percent`` percent (50 halves it); null prices stay null."""
    products = read_table(spark, data_dir, "products")
    return products.select(
        "product_id", (F.col("list_price") * (100 - F.lit(percent)) / 100).alias("list_price"))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, the lowest key with its designation, and the price total."""
    products = read_table(spark, data_dir, "products")
    first = F.min(F.struct("product_id", "designation"))
    return products.agg(F.count(F.lit(1)).alias("rows"), first.alias("first"),
                        F.sum("list_price").alias("price_sum")).select(
        "rows", F.col("first.product_id").alias("first_product_id"),
        F.col("first.designation").alias("first_designation"), "price_sum")


def upsert_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the feed's valid puts: newest value per (product, field) overwrites that column.

    Unknown products become new rows; columns no put names keep their values.
    Writes the new snapshot to a fresh folder and returns it read back.
    """
    products, updates = _tables(spark, data_dir)
    latest = keyed.latest_values(valid_puts(updates), "product_id", "field", "value", FIELD_TYPES,
                                 _change_order())
    merged = keyed.upsert(products, latest, "product_id", list(FIELD_TYPES))
    run = new_run_dir(spark, "upsert_rows", out_dir)
    return write_parquet(_with_category_names(merged, products), f"{run}/products")


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the products that valid puts name but the catalogue lacks; keep the rest as is."""
    products, updates = _tables(spark, data_dir)
    fresh_puts = valid_puts(updates).join(products.select("product_id"), "product_id", "left_anti")
    latest = keyed.latest_values(fresh_puts, "product_id", "field", "value", FIELD_TYPES,
                                 _change_order())
    new_rows = _with_category_names(latest.select("product_id", *FIELD_TYPES), products)
    return keyed.insert_if_absent(products.select(*PRODUCT_COLUMNS), new_rows, "product_id")


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue without every product that a delete change names."""
    products, updates = _tables(spark, data_dir)
    return keyed.delete_by_keys(products, updates.where(F.col("op") == "delete"), "product_id")


def replay_changes(products: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay the whole change feed onto the catalogue; returns ``(snapshot, quarantine)``.

    Set-based replay, in two aggregations and one join:

    1. Per product, the position of the last delete and of the last "reset"
       of the two accumulating columns (last delete or put of ``stock``; last
       delete or put of ``tags``) with the value that reset set.
    2. Joined back to the changes: the newest put after the last delete per
       plain column, the sum of increments after the stock reset and the
       ordered appends after the tags reset.

    A product with a delete restarts from an empty row (kept only when a
    later change creates it); one without starts from its catalogue row.
    Both aggregations combine partially before shuffling, so a product with a
    third of all changes is spread over many tasks; copies of a change are
    dropped first on ``(product_id, change_id)``, which also spreads evenly.
    """
    checked = (updates.dropDuplicates(["product_id", "change_id"])
               .withColumn("problem", change_problem()))
    quarantine = checked.where(F.col("problem").isNotNull())
    ch = (checked.where(F.col("problem").isNull())
          .select("product_id", "op", "field", "value", _change_order().alias("pos")))

    is_delete = F.col("op") == "delete"
    is_put = F.col("op") == "put"

    def reset(field: str) -> Column:
        hit = is_delete | (is_put & (F.col("field") == field))
        return F.max(F.when(hit, F.struct(F.col("pos").alias("pos"), is_put.alias("is_put"),
                                          F.col("value").alias("value"))))

    marks = ch.groupBy("product_id").agg(
        F.max(F.when(is_delete, F.col("pos"))).alias("last_delete"),
        reset("stock").alias("stock_reset"),
        reset("tags").alias("tags_reset"))

    after_delete = F.col("last_delete").isNull() | (F.col("pos") > F.col("last_delete"))
    live = ch.join(marks, "product_id")
    plain = [f for f in FIELD_TYPES if f not in ("stock", "tags")]
    aggs = [F.max(F.when(after_delete & ~is_delete, F.lit(True))).alias("created")]
    for f in plain:
        hit = is_put & (F.col("field") == f) & after_delete
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("pos"))).alias(f"_new_{f}"))
        aggs.append(F.max(hit).alias(f"_has_{f}"))
    inc = (F.col("op") == "increment") & (F.col("stock_reset").isNull()
                                          | (F.col("pos") > F.col("stock_reset.pos")))
    app = (F.col("op") == "append") & (F.col("tags_reset").isNull()
                                       | (F.col("pos") > F.col("tags_reset.pos")))
    aggs += [
        F.sum(F.when(inc, keyed.read_value(F.col("value"), "bigint"))).alias("_inc_sum"),
        F.max(inc).alias("_has_inc"),
        F.sort_array(F.collect_list(F.when(app, F.struct("pos", "value")))).alias("_appends"),
        F.max("last_delete").alias("last_delete"),
        F.max("stock_reset").alias("stock_reset"),
        F.max("tags_reset").alias("tags_reset"),
    ]
    folded = live.groupBy("product_id").agg(*aggs)

    start = products.select("product_id", *[F.col(f).alias(f"_start_{f}") for f in FIELD_TYPES],
                            F.lit(True).alias("_in_catalogue"))
    both = start.join(folded, "product_id", "full_outer")
    deleted = F.col("last_delete").isNotNull()
    exists = F.when(deleted, F.coalesce(F.col("created"), F.lit(False))).otherwise(
        F.coalesce(F.col("_in_catalogue"), F.lit(False)) | F.coalesce(F.col("created"), F.lit(False)))

    def base(f: str) -> Column:
        return F.when(deleted, F.lit(None)).otherwise(F.col(f"_start_{f}"))

    cols = {}
    for f in plain:
        new = keyed.read_value(F.col(f"_new_{f}"), FIELD_TYPES[f])
        cols[f] = F.when(F.col(f"_has_{f}"), new).otherwise(base(f)).cast(FIELD_TYPES[f])

    def reset_start(name: str, type_name: str) -> Column:
        r = F.col(f"{name}_reset")
        return (F.when(r.isNull(), base(name))
                .when(r["is_put"], keyed.read_value(r["value"], type_name))
                .otherwise(F.lit(None)).cast(type_name))

    stock0 = reset_start("stock", "bigint")
    cols["stock"] = F.when(F.col("_has_inc"), F.coalesce(stock0, F.lit(0)) + F.col("_inc_sum")) \
        .otherwise(stock0)
    tags0 = reset_start("tags", "string")
    appended = F.array_join(F.transform(F.col("_appends"), lambda a: a["value"]), "")
    cols["tags"] = F.when(F.size(F.coalesce(F.col("_appends"), F.array())) > 0,
                          F.concat(F.coalesce(tags0, F.lit("")), appended)).otherwise(tags0)

    snapshot = both.where(exists).select("product_id", *[cols[f].alias(f) for f in FIELD_TYPES])
    return _with_category_names(snapshot, products), quarantine


def apply_mutations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the whole change feed onto the catalogue in order.

    Invalid changes (unknown op, unreadable value, wrong field) go to a
    quarantine table with the reason; the snapshot goes to a fresh folder.
    Returns the snapshot read back; the same feed always gives the same one.
    """
    products, updates = _tables(spark, data_dir)
    snapshot, quarantine = replay_changes(products, updates)
    run = new_run_dir(spark, "apply_mutations", out_dir)
    write_parquet(quarantine, f"{run}/quarantine")
    return write_parquet(snapshot, f"{run}/products")


# -- Results stated in SQL (DuckDB dialect) over the raw tables. --------------

_CATEGORY_NAMES_SQL = """(SELECT category_id, max(category_name) AS category_name FROM products
   WHERE category_id IS NOT NULL GROUP BY category_id)"""

_VALID_PUTS_SQL = r"""(SELECT * FROM product_updates WHERE op = 'put' AND value IS NOT NULL AND (
   field IN ('designation', 'tags')
   OR (field = 'list_price' AND regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?'))
   OR (field IN ('category_id', 'stock') AND regexp_full_match(value, '-?[0-9]+')
       AND try_cast(value AS BIGINT) IS NOT NULL)))"""


def _wide_puts_sql(puts: str) -> str:
    cols = ",\n       ".join(
        f"max(value) FILTER (WHERE field = '{f}') AS {f}, bool_or(field = '{f}') AS has_{f}"
        for f in FIELD_TYPES)
    return f"""(SELECT product_id,
       {cols}
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, field
                                                  ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM {puts}) WHERE rn = 1)
GROUP BY product_id)"""


LOOKUP_BY_KEYS_SQL = """
SELECT k.product_id, CASE WHEN p.product_id IS NULL THEN -1.0 ELSE p.list_price END AS list_price
FROM (SELECT DISTINCT product_id FROM product_updates) k LEFT JOIN products p USING (product_id)
"""

FILTER_PRICE_RANGE_SQL = """
SELECT product_id, designation, list_price FROM products WHERE list_price > 5.0 AND list_price < 100.0
"""

APPLY_DISCOUNT_SQL = "SELECT product_id, list_price * (100 - 50) / 100 AS list_price FROM products"

TABLE_SUMMARY_SQL = """
SELECT count(*) AS rows, min(product_id) AS first_product_id,
       arg_min(designation, product_id) AS first_designation, sum(list_price) AS price_sum
FROM products
"""

DELETE_BY_KEYS_SQL = """
SELECT * FROM products
WHERE product_id NOT IN (SELECT product_id FROM product_updates WHERE op = 'delete')
"""

UPSERT_ROWS_SQL = f"""
WITH w AS {_wide_puts_sql(_VALID_PUTS_SQL)},
merged AS (
  SELECT coalesce(p.product_id, w.product_id) AS product_id,
         CASE WHEN w.has_designation THEN w.designation ELSE p.designation END AS designation,
         CASE WHEN w.has_list_price THEN CAST(w.list_price AS DOUBLE) ELSE p.list_price END AS list_price,
         CASE WHEN w.has_category_id THEN CAST(w.category_id AS BIGINT) ELSE p.category_id END AS category_id,
         CASE WHEN w.has_stock THEN CAST(w.stock AS BIGINT) ELSE p.stock END AS stock,
         CASE WHEN w.has_tags THEN w.tags ELSE p.tags END AS tags
  FROM products p FULL JOIN w ON p.product_id = w.product_id)
SELECT m.product_id, m.designation, m.list_price, m.category_id, c.category_name, m.stock, m.tags
FROM merged m LEFT JOIN {_CATEGORY_NAMES_SQL} c ON m.category_id = c.category_id
"""

INSERT_IF_ABSENT_SQL = f"""
WITH w AS {_wide_puts_sql(_VALID_PUTS_SQL.replace("WHERE op = 'put'",
                                                  "WHERE product_id NOT IN (SELECT product_id FROM products) AND op = 'put'"))}
SELECT product_id, designation, list_price, category_id, category_name, stock, tags FROM products
UNION ALL
SELECT w.product_id, w.designation, CAST(w.list_price AS DOUBLE), CAST(w.category_id AS BIGINT),
       c.category_name, CAST(w.stock AS BIGINT), w.tags
FROM w LEFT JOIN {_CATEGORY_NAMES_SQL} c ON CAST(w.category_id AS BIGINT) = c.category_id
"""
