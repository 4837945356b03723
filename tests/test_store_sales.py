"""The table of daily store sales: the whole log at once, in batches, and with late receipts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import store_sales
from quarry.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_sales_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(store_sales.store_sales_daily(spark, folder), store_sales.STORE_SALES_DAILY_SQL, folder)


def test_batches_in_any_order_give_the_same_table(spark, tmp_path):
    folder = data_dir("odd")
    receipts = read_table(spark, folder, "receipts")
    part = F.pmod(F.xxhash64("receipt_id"), F.lit(3))
    for some in (part == 2, part == 0, part <= 1):  # one part arrives twice
        store_sales.load_receipts(receipts.where(some), str(tmp_path))
    assert_same_rows(store_sales.daily_sales(spark, str(tmp_path)), store_sales.STORE_SALES_DAILY_SQL, folder)


def test_a_late_receipt_corrects_its_day_only(spark, tmp_path):
    # Made-up receipts.
    schema = "receipt_id bigint, sold_at string, store string, client_id bigint, price bigint"
    first = [(1, "01_02_2023_10_00", "a", 7, 5), (2, "02_02_2023_10_00", "a", None, None)]
    store_sales.load_receipts(spark.createDataFrame(first, schema), str(tmp_path))
    late = [(3, "01_02_2023_09_00", "a", 7, 6), (4, "31_02_2023_09_00", "a", 7, 6)]
    store_sales.load_receipts(spark.createDataFrame(late, schema), str(tmp_path))
    got = {(str(r.sold_on), *r[1:]) for r in store_sales.daily_sales(spark, str(tmp_path)).collect()}
    assert got == {("2023-02-01", "a", 2, 11, 1), ("2023-02-02", "a", 1, 0, 0)}
