"""Overdraft alerts: any order of arrival, restarts, and alerts that late operations withdraw."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.streaming import overdrafts
from tests.conftest import assert_same_rows, data_dir


def test_any_order_and_a_restart_give_the_same_alerts(spark, tmp_path):
    folder, source, state = data_dir("odd"), f"{tmp_path}/source", f"{tmp_path}/state"
    operations = read_table(spark, folder, "bank_operations")
    part = F.pmod(F.xxhash64("op_id"), F.lit(3))
    for some in (part == 2, part == 0, part <= 1):  # one part arrives twice; the job restarts for each
        operations.where(some).coalesce(1).write.mode("append").parquet(source)
        alerts = overdrafts.overdraft_alerts(spark, folder, source, state)
    assert_same_rows(alerts, overdrafts.OVERDRAFT_ALERTS_SQL, folder)


def test_late_operations_correct_and_withdraw_alerts(spark, tmp_path):
    day = dt.datetime(2024, 2, 28, 12)
    accounts = spark.createDataFrame([(1, 10), (2, None)], "account_id long, client_id long")
    source, state = f"{tmp_path}/source", f"{tmp_path}/state"

    def arrive(*rows):
        made_up = [(op, day + dt.timedelta(days=days), amount, account, "made up") for op, days, amount, account in rows]
        spark.createDataFrame(made_up, overdrafts.OPERATIONS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        overdrafts.start_overdraft_alerts(spark, source, accounts, state, trigger=None)
        return {(r.op_id, r.client_id, float(r.balance)) for r in overdrafts.alerts_so_far(spark, state).collect()}

    assert arrive((1, 0, 5.0, 1), (2, 9, -6.005, 1), (3, 1, -1.0, 2), (4, 1, -9.0, 3)) == {(2, 10, -1.01), (3, None, -1.0)}
    # A late debit moves the alert back by a week; a credit on the other account comes too late for it.
    assert arrive((5, 2, -5.5, 1), (6, 2, 4.0, 2)) == {(5, 10, -0.5), (3, None, -1.0)}
    # Late credits: one alert returns to its old place, the other goes.
    assert arrive((7, 1, 1.0, 1), (8, 0, 1.0, 2)) == {(2, 10, -5.51), }
    stored = spark.read.parquet(f"{state}/alerts")
    assert arrive((2, 9, -6.005, 1)) == {(2, 10, -5.51)}
    assert spark.read.parquet(f"{state}/alerts").count() == stored.count()  # sent again, nothing is published
