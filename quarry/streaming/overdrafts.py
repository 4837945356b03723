"""Overdraft alerts: the operations that take an account below zero, reported as they arrive.

Operations are kept by calendar week beside the sum of each account and week.  A trigger works out anew, for
the accounts that it touches, the balances since the earliest new operation: sums give the balance before
that week, so earlier operations are not read again.  It then publishes what changed, a withdrawn alert as
one without a balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.rules import cents_to_money
from quarry.plans.bank import counted_operations
from quarry.session import new_run_dir
from quarry.sources.tables import read_or_empty, read_table
from quarry.streaming.harness import add_batch, file_stream, monday, newest_batch, read_batches, run, sum_batches

OPERATIONS_SCHEMA = "op_id bigint, op_time timestamp_ntz, amount double, account_id bigint, comment string"
COUNTED = "account_id bigint, op_id bigint, op_time timestamp_ntz, cents bigint, client_id bigint"
WEEK_SUMS = "account_id bigint, in_week date, cents bigint, batch_id bigint"
ALERTS = "op_id bigint, account_id bigint, client_id bigint, overdrawn_at timestamp_ntz, balance decimal(20,2)"
ALERT_KEY = ["op_id", "account_id", "client_id", "overdrawn_at"]


def start_overdraft_alerts(spark: SparkSession, source: str, accounts: DataFrame, state_dir: str,
                           trigger: str | None = "30 seconds",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow the operations of ``accounts`` and publish the alerts that each trigger adds, corrects or withdraws."""
    owners = accounts.select("account_id", "client_id")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        came = counted_operations(batch).join(owners, "account_id")
        weeks = {monday(r.day) for r in came.select(F.col("op_time").cast("date").alias("day")).distinct().collect()}
        if not weeks:
            return
        # An operation sent again has the same time, so it is found in the same week.
        operations = read_batches(spark, f"{state_dir}/operations", COUNTED)
        seen = operations.where(F.col("week").isin(weeks) & (F.col("batch_id") < batch_id))
        add_batch(came.join(seen, ["account_id", "op_id"], "left_anti"), f"{state_dir}/operations", batch_id, "op_time")
        operations = (read_batches(spark, f"{state_dir}/operations", COUNTED)
                      .where(F.col("week") >= min(weeks)).dropDuplicates(["account_id", "op_id"]))
        added = operations.where(F.col("batch_id") == batch_id)
        add_batch(added.groupBy("account_id", F.col("week").alias("in_week")).agg(F.sum("cents").alias("cents")),
                  f"{state_dir}/week_sums", batch_id)
        since = added.groupBy("account_id").agg(F.min("op_time").alias("since"))
        now = _overdrafts(operations, _week_sums(spark, state_dir), since)
        before = (_published(spark, state_dir).where((F.col("week") >= min(weeks)) & (F.col("batch_id") < batch_id)))
        before = (newest_batch(before, ALERT_KEY).where(F.col("balance").isNotNull())
                  .join(since, "account_id").where(F.col("overdrawn_at") >= F.col("since")).drop("since"))
        both = now.unionByName(before.withColumnRenamed("balance", "published"), allowMissingColumns=True)
        changed = (both.groupBy(*ALERT_KEY).agg(F.max("balance").alias("balance"), F.max("published").alias("published"))
                   .where(~F.col("balance").eqNullSafe(F.col("published"))).drop("published"))
        add_batch(changed, f"{state_dir}/alerts", batch_id, "overdrawn_at")

    operations = file_stream(spark, source, OPERATIONS_SCHEMA, max_files_per_trigger)
    return run(operations, f"{state_dir}/_checkpoints/alerts", output_mode="append", batch=publish, trigger=trigger)


def _overdrafts(operations: DataFrame, week_sums: DataFrame, since: DataFrame) -> DataFrame:
    """The alerts from ``since`` on, for each account that has one."""
    earlier = Window.partitionBy("account_id").orderBy("in_week").rowsBetween(Window.unboundedPreceding, -1)
    opening = week_sums.join(since, "account_id", "left_semi").select(
        "account_id", F.col("in_week").alias("week"), F.coalesce(F.sum("cents").over(earlier), F.lit(0)).alias("opening"))
    so_far = (Window.partitionBy("account_id", "week").orderBy("op_time", "op_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.col("opening") + F.sum("cents").over(so_far)
    balances = operations.join(opening, ["account_id", "week"]).withColumn("after", after)
    crossed = (F.col("after") < 0) & (F.col("after") - F.col("cents") >= 0) & (F.col("op_time") >= F.col("since"))
    return balances.join(since, "account_id").where(crossed).select(
        "op_id", "account_id", "client_id", F.col("op_time").alias("overdrawn_at"),
        cents_to_money(F.col("after")).alias("balance"))


def _week_sums(spark: SparkSession, state_dir: str) -> DataFrame:
    return sum_batches(read_or_empty(spark, f"{state_dir}/week_sums", WEEK_SUMS), ["account_id", "in_week"])


def _published(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_batches(spark, f"{state_dir}/alerts", ALERTS)


def alerts_so_far(spark: SparkSession, state_dir: str) -> DataFrame:
    """The alerts that hold by now, one row per operation that took its account below zero."""
    return newest_batch(_published(spark, state_dir), ALERT_KEY).where(F.col("balance").isNotNull())


def overdraft_alerts(spark: SparkSession, data_dir: str, source: str | None = None, state_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the account operations; returns the alerts that hold at the end."""
    state = state_dir or new_run_dir(spark, "overdraft_alerts")
    # The file stream lists folders and globs, not single files.
    start_overdraft_alerts(spark, source or f"{data_dir.rstrip('/')}/bank_operations.[p]arquet",
                           read_table(spark, data_dir, "bank_accounts"), state, None, max_files_per_trigger)
    return alerts_so_far(spark, state)


OVERDRAFT_ALERTS_SQL = """
WITH counted AS (SELECT DISTINCT account_id, op_id, op_time, CAST(round(amount * 100) AS BIGINT) AS cents
                 FROM bank_operations WHERE isfinite(amount)),
balances AS (SELECT *, sum(cents) OVER (PARTITION BY account_id ORDER BY op_time, op_id
                                        ROWS UNBOUNDED PRECEDING) AS after FROM counted)
SELECT b.op_id, b.account_id, a.client_id, b.op_time AS overdrawn_at, b.after / 100 AS balance
FROM balances b JOIN bank_accounts a ON a.account_id = b.account_id WHERE after < 0 AND after - cents >= 0
"""
