"""Matrix jobs against SQL statements, the known small cases and the algebra laws."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import matrix
from quarry.plans import matrix as jobs
from tests.conftest import assert_same_rows, data_dir

SCALES = ["sf0.001", "odd"]

CASES = [
    (jobs.matrix_load, jobs.MATRIX_LOAD_SQL),
    (jobs.matrix_get, jobs.MATRIX_GET_SQL),
    (jobs.matrix_equals, jobs.MATRIX_EQUALS_SQL),
    (jobs.matrix_add, jobs.MATRIX_ADD_SQL),
    (jobs.matrix_scale, jobs.MATRIX_SCALE_SQL),
    (jobs.outer_product, jobs.OUTER_PRODUCT_SQL),
    (jobs.matrix_transpose, jobs.MATRIX_TRANSPOSE_SQL),
    (jobs.matrix_multiply, jobs.MATRIX_MULTIPLY_SQL),
    (jobs.matrix_product, jobs.MATRIX_PRODUCT_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def _rows(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "i long, row array<bigint>")


A = [[1, 1, -1], [4, 0, 2], [1, 0, 0], [5, 7, -1]]
B = [[2, -1, 3, 5], [3, -2, 6, 2], [0, 1, -3, 7]]
A_TIMES_B = [[5, -4, 12, 0], [8, -2, 6, 34], [2, -1, 3, 5], [31, -20, 60, 32]]


def _dense(coords, n_rows, n_cols):
    out = [[0] * n_cols for _ in range(n_rows)]
    for r in coords.collect():
        out[r.i][r.j] = r.v
    return out


def _product(a, b, **options):
    """The product of two matrices in row form, the first ``len(row)`` wide and the second as high as it has rows."""
    return matrix.multiply(a, matrix.to_coordinates(b), len(a.first().row), b.count(), **options)


def test_product_of_known_matrices(spark):
    assert _dense(_product(_rows(spark, A), _rows(spark, B)), 4, 4) == A_TIMES_B


@pytest.mark.parametrize("m,k,n", [(1, 1, 1), (7, 3, 12), (30, 25, 9), (5, 40, 1)])
def test_product_of_any_sizes_in_tiles(spark, m, k, n):
    draw = np.random.default_rng(m)
    a, b = draw.integers(-2**20, 2**20, (m, k)), draw.integers(-2**20, 2**20, (k, n))
    for tile in (4, 256):
        product = _product(_rows(spark, a.tolist()), _rows(spark, b.tolist()), tile=tile)
        assert _dense(product, m, n) == (a @ b).tolist()


def test_product_refuses_other_inner_sizes_and_skips_nulls(spark):
    with pytest.raises(ValueError, match="3 columns"):
        _product(_rows(spark, A), _rows(spark, B[:2]))
    product = _product(_rows(spark, [[None, 2], [3, None]]), _rows(spark, [[None, 5], [None, None]]))
    assert [tuple(r) for r in product.collect()] == [(1, 1, 15)]


def test_gram_equals_transpose_times_matrix(spark):
    a = _rows(spark, A)
    transposed = _rows(spark, [list(c) for c in zip(*A)])
    via_tiles = {(r.i, r.j): r.v for r in _product(transposed, a).collect()}
    assert {(r.p, r.q): r.v for r in matrix.gram(a).collect()} == via_tiles


def test_add_and_equality(spark):
    a = _rows(spark, A)
    doubled = matrix.add(a, a)
    assert sorted(tuple(r.row) for r in doubled.collect()) == sorted(
        tuple(2 * x for x in row) for row in A)
    assert matrix.equals(doubled, matrix.scale(a, 2)).first().equal
    assert not matrix.equals(a, doubled).first().equal


def test_add_rejects_ragged_rows(spark):
    with pytest.raises(Exception):
        matrix.add(_rows(spark, [[1, 2]]), _rows(spark, [[1, 2, 3]])).collect()


def test_outer_product_case(spark):
    rows = spark.createDataFrame([(1, [2, -1, 4], 7), (2, [1, 4, 1], 7)], "i long, row array<bigint>, label int")
    got = {(r.p, r.q): r.v for r in matrix.outer_products(rows, "label").collect()}
    want = [[2, 8, 2], [-1, -4, -1], [4, 16, 4]]
    assert got == {(p, q): want[p][q] for p in range(3) for q in range(3)}


def test_nulls_are_kept_and_equal(spark):
    a = spark.createDataFrame([(0, [1, None]), (1, [None, 3])], "i long, row array<bigint>")
    assert matrix.equals(a, a).first().equal
    assert sorted((r.p, r.q) for r in matrix.gram(a).collect()) == [(0, 0), (1, 1)]
