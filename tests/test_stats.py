"""Statistics jobs against SQL statements and the known small cases."""

from __future__ import annotations

import pytest

from quarry.operators.sequences import order_checks
from quarry.plans import stats
from tests.conftest import assert_same_rows, data_dir

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    (stats.unit_circle_ratio, stats.UNIT_CIRCLE_RATIO_SQL),
    (stats.weighted_average, stats.WEIGHTED_AVERAGE_SQL),
    (stats.is_sorted, stats.IS_SORTED_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def test_small_buckets_give_the_same_answer(spark):
    folder = data_dir("sf0.01")
    wide = sorted(stats.is_sorted(spark, folder).collect())
    narrow = sorted(stats.is_sorted(spark, folder, bucket_width=7).collect())
    assert wide == narrow


@pytest.mark.parametrize("width", [1, 2, 100])
def test_order_check_cases(spark, width):
    rows = ([("up", i, v) for i, v in enumerate([3, 4, 5, 6, 10])]
            + [("mixed", i, v) for i, v in enumerate([13, 4, 6, 7, 49])]
            + [("down", i, v) for i, v in enumerate([9, 9, 2])]
            + [("one", 0, 5)])
    df = spark.createDataFrame([(g, i, float(v)) for g, i, v in rows], "g string, i long, v double")
    got = {r.g: (r.ascending, r.descending) for r in order_checks(df, "g", "i", "v", "v", width).collect()}
    assert got == {"up": (True, False), "mixed": (False, False), "down": (False, True), "one": (True, True)}


def test_weighted_mean_case(spark):
    df = spark.createDataFrame([(10.0, 1.0), (10.0, 1.0), (20.0, 2.0), (0.0, 2.0), (8.0, 3.0), (12.0, 3.0),
                                (None, 5.0)], "v double, w double")
    assert stats.weighted_mean(df, "v", "w").first().weighted_avg == pytest.approx(10.0)
    skewed = spark.createDataFrame([(1.0, 3.0), (5.0, 1.0)], "v double, w double")
    assert stats.weighted_mean(skewed, "v", "w").first().weighted_avg == pytest.approx(2.0)
    zero = spark.createDataFrame([(1.0, 0.0)], "v double, w double")
    assert stats.weighted_mean(zero, "v", "w").first().weighted_avg is None
