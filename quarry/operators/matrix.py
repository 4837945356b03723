"""Integer matrices as DataFrames.

Two layouts, both with explicit indices (no positional zip of partitions):

* rows: ``(i bigint, row array<bigint>)``, one row per matrix row;
* coordinates: ``(i, j, v)``, one row per cell (0-based ``j``).

Row-wise operators (add, scale, compare) join on ``i`` and work on whole
arrays.  Operators that move cells across rows (transpose, products) use the
coordinate layout, whose rows never grow with the matrix size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def from_vectors(df: DataFrame, index: str, vector: str, scale: int = 100, keep: Sequence[str] = ()) -> DataFrame:
    """Rows ``(i, row)`` and the columns to ``keep``: each element ``x`` becomes ``floor(x * scale)`` as a 64-bit integer.

    Elements are widened to double before scaling; a null element gives a
    null cell and a null vector no row.
    """
    cells = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return df.where(F.col(vector).isNotNull()).select(F.col(index).alias("i"), cells.alias("row"), *keep)


def get(rows: DataFrame, i: int | F.Column, j: int) -> DataFrame:
    """Cell ``(i, j)`` (0-based) as ``(i, j, v)``; no row when row ``i`` is shorter."""
    target = i if isinstance(i, F.Column) else F.lit(i)
    return (rows.where((F.col("i") == target) & (F.size("row") > j))
            .select("i", F.lit(j).cast("int").alias("j"), F.get(F.col("row"), j).alias("v")))


def to_coordinates(rows: DataFrame) -> DataFrame:
    """Every cell as ``(i, j, v)``, null cells included."""
    return rows.select("i", F.posexplode("row").alias("j", "v")).select(
        "i", F.col("j").cast("bigint").alias("j"), "v")


def transpose(coords: DataFrame) -> DataFrame:
    """The transpose in coordinate form: ``(i, j, v)`` becomes ``(j, i, v)``."""
    return coords.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def from_coordinates(coords: DataFrame) -> DataFrame:
    """Rows from cells: row ``i`` lists its cells in ``j`` order.

    A rebuilt row holds one row's cells, so its size is the row width, not
    the matrix height.
    """
    return (coords.groupBy("i")
            .agg(F.array_sort(F.collect_list(F.struct("j", "v"))).alias("_cells"))
            .select("i", F.transform("_cells", lambda c: c["v"]).alias("row")))


def _checked_pairs(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.select("i", F.col("row").alias("a")).join(b.select("i", F.col("row").alias("b")), "i")


def add(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cell-wise sum; rows of different lengths are an error, a null cell stays null."""
    pairs = _checked_pairs(a, b)
    same = F.size("a") == F.size("b")
    summed = F.zip_with("a", "b", lambda x, y: x + y)
    return pairs.select("i", F.when(same, summed)
                        .otherwise(F.raise_error(F.lit("matrix rows differ in length"))).alias("row"))


def scale(rows: DataFrame, k: int) -> DataFrame:
    """Every cell multiplied by ``k`` (64-bit); null stays null."""
    return rows.select("i", F.transform("row", lambda x: x * F.lit(k).cast("bigint")).alias("row"))


def equals(a: DataFrame, b: DataFrame) -> DataFrame:
    """One boolean row ``equal``: same row indices, same row lengths, same cells (null = null)."""
    pairs = a.select("i", F.col("row").alias("a")).join(
        b.select("i", F.col("row").alias("b")), "i", "full_outer")
    cells_equal = F.forall(F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y)), lambda t: t)
    row_equal = (F.col("a").isNotNull() & F.col("b").isNotNull()
                 & (F.size("a") == F.size("b")) & cells_equal)
    return pairs.agg(F.coalesce(F.bool_and(row_equal), F.lit(True)).alias("equal"))


# Rows and columns of a tile.
TILE = 256


def multiply(a: DataFrame, b: DataFrame, a_columns: int, b_rows: int, tile: int = TILE) -> DataFrame:
    """``A x B`` in coordinate form, for ``a`` in row form and ``b`` in coordinate form.

    A cell ``(i, j)`` is there if some ``k`` has both ``A[i][k]`` and ``B[k][j]``.  ``a_columns`` and ``b_rows``
    are the inner sizes; the product is refused if they differ.

    Both matrices are cut into tiles, and tiles of the same ``k`` meet and are multiplied as dense blocks, so
    no more than one row for each cell of a tile's product is shuffled.  If one matrix is small, Spark sends it
    to every task; if few tile columns hold most of ``A``, it splits them over tasks.
    """
    if a_columns != b_rows:
        raise ValueError(f"a matrix of {a_columns} columns cannot be multiplied by one of {b_rows} rows")
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size("row") - 1) / tile).cast("int")), lambda at: F.struct(
        at.cast("bigint").alias("k_tile"), F.slice("row", at * tile + 1, F.lit(tile)).alias("part")))
    left = (a.where(F.size("row") > 0).select("i", F.inline(parts))
            .groupBy(F.floor(F.col("i") / tile).alias("i_tile"), "k_tile")
            .agg(F.collect_list(F.struct("i", "part")).alias("a")))
    right = (b.where(F.col("v").isNotNull())
             .groupBy(F.floor(F.col("i") / tile).alias("k_tile"), F.floor(F.col("j") / tile).alias("j_tile"))
             .agg(F.collect_list(F.struct(F.pmod("i", F.lit(tile)).alias("k"), "j", "v")).alias("b")))
    return (left.join(right, "k_tile").select("a", "b").mapInArrow(_tile_products(tile), "i bigint, j bigint, v bigint")
            .groupBy("i", "j").agg(F.sum("v").cast("bigint").alias("v")))


def _tile_products(tile: int):
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column("a"), batch.column("b")):
                block, known = _dense(a.values.field("part"), tile)
                k, j, v = (b.values.field(c).to_numpy() for c in ("k", "j", "v"))
                columns, at = np.unique(j, return_inverse=True)
                other, other_known = np.zeros((2, tile, len(columns)), np.int64)
                np.add.at(other, (k, at), v)
                other_known[k, at] = 1
                # Counts of at most a tile's width are exact as floats, whose products are fast.
                p, q = np.nonzero(known.astype(np.float32) @ other_known.astype(np.float32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.values.field("i").to_numpy()[p]), pa.array(columns[q]), pa.array((block @ other)[p, q])],
                    names=["i", "j", "v"])

    return products


def _dense(rows: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Lists of integers as a dense block, and where it has a value that is not null."""
    lengths = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = rows.flatten()
    row_of = np.repeat(np.arange(len(lengths)), lengths)
    col_of = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    dense, known = np.zeros((2, len(lengths), width), np.int64)
    dense[row_of, col_of] = values.fill_null(0).to_numpy(zero_copy_only=False)
    known[row_of, col_of] = values.is_valid().to_numpy(zero_copy_only=False)
    return dense, known


def gram(rows: DataFrame) -> DataFrame:
    """``C = A^T A`` in coordinate form ``(p, q, v)``, summing over the rows of ``A``.

    A pair ``(p, q)`` is present when some row has both cells non-null.  Each
    task turns its Arrow batches into a dense block and multiplies it with
    numpy, emitting at most ``width^2`` partial cells; Spark then sums the
    partials per cell.  Nothing per row crosses the shuffle.  The block
    function is local, so it travels to the executors by value.
    """

    def _gram_partials(batches):
        """Per Arrow batch of rows, the partial ``A^T A`` and the pair-presence counts."""
        for batch in batches:
            rows = batch.column("row")
            if len(rows) == 0:
                continue
            lengths = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            width = int(lengths.max()) if len(lengths) else 0
            if width == 0:
                continue
            dense, mask = _dense(rows, width)
            sums = dense.T @ dense
            counts = mask.T @ mask
            p, q = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(p.astype(np.int32)), pa.array(q.astype(np.int32)),
                 pa.array(sums[p, q]), pa.array(counts[p, q])],
                names=["p", "q", "v", "n"])

    partials = rows.select("row").mapInArrow(_gram_partials, "p int, q int, v bigint, n bigint")
    return (partials.groupBy("p", "q")
            .agg(F.sum("v").cast("bigint").alias("v"), F.sum("n").alias("n"))
            .where(F.col("n") > 0).select("p", "q", "v"))


def outer_products(rows: DataFrame, key: str) -> DataFrame:
    """Per key, the outer product of its lowest-index row ``a`` and highest-index row ``b``.

    ``min``/``max`` over ``(i, row)`` structs pick the two rows with an
    aggregate that combines map-side; the cells ``a[p] * b[q]`` are then
    generated for each key.
    """
    ends = rows.groupBy(key).agg(F.min(F.struct("i", "row")).alias("a"),
                                 F.max(F.struct("i", "row")).alias("b"))
    left = ends.select(key, "b", F.posexplode("a.row").alias("p", "x"))
    cells = left.select(key, "p", "x", F.posexplode("b.row").alias("q", "y"))
    return cells.select(key, F.col("p").cast("int").alias("p"), F.col("q").cast("int").alias("q"),
                        (F.col("x") * F.col("y")).cast("bigint").alias("v"))
