"""Matrix jobs over the ``embeddings`` table.

Matrix ``A`` has one row per ``vec_id`` (the row index ``i``) and the vector's
elements scaled to integers: ``floor(x * 100)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import matrix
from quarry.operators.ranking import global_position
from quarry.sources.tables import read_table


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix ``A`` in row form ``(i, row)``."""
    return matrix.from_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


def matrix_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """``A`` with each row's length; the shape is (row count, largest length)."""
    return load(spark, data_dir).withColumn("size", F.size("row"))


def matrix_from_text(spark: SparkSession, path: str) -> DataFrame:
    """A matrix from text files, one row of integers per line, numbered in file and line order.

    A line's place is its file, the block of the file that was read, and the
    order within the block; rows are numbered over ranges of that order.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"))
    numbered = global_position(lines, [F.col("file"), F.col("block"), F.col("at")], "i", start=0)
    return numbered.select("i", F.split("value", " ").cast("array<bigint>").alias("row")).withColumn("size", F.size("row"))


def matrix_get(spark: SparkSession, data_dir: str, j: int = 5) -> DataFrame:
    """Cell ``(i0, j)`` where ``i0`` is the smallest ``vec_id`` of the table."""
    first = read_table(spark, data_dir, "embeddings").agg(F.min("vec_id")).scalar()
    return matrix.get(load(spark, data_dir), first, j)


def matrix_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether ``A`` equals the transpose of its transpose, and whether it equals ``A + A``."""
    a = load(spark, data_dir)
    twice = matrix.from_coordinates(matrix.transpose(matrix.transpose(matrix.to_coordinates(a))))
    return (matrix.equals(a, twice).withColumnRenamed("equal", "same_as_double_transpose")
            .crossJoin(matrix.equals(a, matrix.add(a, a)).withColumnRenamed("equal", "same_as_sum")))


def matrix_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """``A + A``."""
    a = load(spark, data_dir)
    return matrix.add(a, a)


def matrix_scale(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``k * A``."""
    return matrix.scale(load(spark, data_dir), k)


def outer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, the outer product of its first and last vector (by ``vec_id``)."""
    labelled = read_table(spark, data_dir, "embeddings").where(F.col("label").isNotNull())
    rows = matrix.from_vectors(labelled, "vec_id", "embedding", keep=["label"])
    return matrix.outer_products(rows, "label")


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transpose of ``A`` in coordinate form."""
    return matrix.transpose(matrix.to_coordinates(load(spark, data_dir)))


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gram matrix ``A^T A`` in coordinate form ``(p, q, v)``."""
    return matrix.gram(load(spark, data_dir))


def matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector scored against every label: ``A`` times the sums of the labels' vectors.

    The second matrix has a row for each column of ``A`` and a column for each label.
    """
    rows = matrix.from_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", keep=["label"])
    columns = rows.agg(F.max(F.size("row"))).first()[0] or 0
    sums = (rows.where(F.col("label").isNotNull()).select(F.col("label").cast("bigint").alias("j"), F.posexplode("row"))
            .groupBy(F.col("pos").cast("bigint").alias("i"), "j").agg(F.sum("col").alias("v")))
    product = matrix.multiply(rows.select("i", "row"), sums, columns, columns)
    return product.select("i", F.col("j").cast("int").alias("label"), "v")


# -- Results stated in SQL (DuckDB dialect) over the raw tables. --------------

_CELLS_SQL = """(SELECT vec_id AS i, CAST(g.j - 1 AS BIGINT) AS j,
        CAST(floor(CAST(embedding[g.j] AS DOUBLE) * 100) AS BIGINT) AS v
   FROM embeddings, generate_series(1, len(embedding)) AS g(j) WHERE embedding IS NOT NULL)"""

_ROWS_SQL = """(SELECT vec_id AS i,
        list_transform(embedding, lambda x: CAST(floor(CAST(x AS DOUBLE) * 100) AS BIGINT)) AS row
   FROM embeddings WHERE embedding IS NOT NULL)"""

MATRIX_LOAD_SQL = f"SELECT i, row, CAST(len(row) AS INTEGER) AS size FROM {_ROWS_SQL}"

MATRIX_GET_SQL = f"""
SELECT i, 5 AS j, row[6] AS v FROM {_ROWS_SQL}
WHERE i = (SELECT min(vec_id) FROM embeddings) AND len(row) > 5
"""

MATRIX_ADD_SQL = f"SELECT i, list_transform(row, lambda x: x + x) AS row FROM {_ROWS_SQL}"

MATRIX_SCALE_SQL = f"SELECT i, list_transform(row, lambda x: 3 * x) AS row FROM {_ROWS_SQL}"

MATRIX_TRANSPOSE_SQL = f"SELECT j AS i, i AS j, v FROM {_CELLS_SQL}"

MATRIX_MULTIPLY_SQL = f"""
SELECT CAST(a.j AS INTEGER) AS p, CAST(b.j AS INTEGER) AS q, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM {_CELLS_SQL} a JOIN {_CELLS_SQL} b ON a.i = b.i
WHERE a.v IS NOT NULL AND b.v IS NOT NULL
GROUP BY a.j, b.j
"""

MATRIX_PRODUCT_SQL = f"""
WITH sums AS (SELECT c.j, e.label, sum(c.v) AS v FROM {_CELLS_SQL} c JOIN embeddings e ON e.vec_id = c.i
              WHERE e.label IS NOT NULL AND c.v IS NOT NULL GROUP BY ALL)
SELECT a.i, s.label, CAST(sum(a.v * s.v) AS BIGINT) AS v
FROM {_CELLS_SQL} a JOIN sums s ON s.j = a.j WHERE a.v IS NOT NULL GROUP BY a.i, s.label
"""

MATRIX_EQUALS_SQL = f"""
SELECT (SELECT count(*) FROM {_ROWS_SQL} WHERE len(row) = 0) = 0 AS same_as_double_transpose,
       coalesce((SELECT bool_and(list_bool_and(list_transform(row, lambda x: x IS NULL OR x = 0)))
                 FROM {_ROWS_SQL}), true) AS same_as_sum
"""

OUTER_PRODUCT_SQL = f"""
WITH r AS (SELECT e.label, m.i, m.row FROM {_ROWS_SQL} m JOIN embeddings e ON e.vec_id = m.i
           WHERE e.label IS NOT NULL),
ends AS (SELECT label, min(i) AS ia, max(i) AS ib FROM r GROUP BY label),
a AS (SELECT r.label, CAST(g.p - 1 AS INTEGER) AS p, r.row[g.p] AS x
      FROM r JOIN ends ON r.label = ends.label AND r.i = ends.ia, generate_series(1, len(r.row)) AS g(p)),
b AS (SELECT r.label, CAST(g.q - 1 AS INTEGER) AS q, r.row[g.q] AS y
      FROM r JOIN ends ON r.label = ends.label AND r.i = ends.ib, generate_series(1, len(r.row)) AS g(q))
SELECT a.label, a.p, b.q, CAST(a.x * b.y AS BIGINT) AS v FROM a JOIN b ON a.label = b.label
"""
