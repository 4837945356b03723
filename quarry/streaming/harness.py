"""Shared plumbing for the streaming jobs.

* Sources: Parquet files read as a stream with an explicit schema, and
  delimited text lines split and cast as they arrive.
* Tables: ``add_batch`` appends what a micro-batch adds to a plain Parquet folder;
  ``sum_batches`` and ``newest_batch`` read it.  Each row carries the number of its batch,
  so a batch that is stored again after a failure still counts once, and nothing is
  ever deleted or rewritten.
* Runs: ``run`` starts a query with a checkpoint folder and either waits for
  an ``availableNow`` replay to finish or returns the running query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.sources.delimited import parse_delimited
from quarry.sources.tables import read_or_empty


def file_stream(spark: SparkSession, path: str, schema: StructType | str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (a folder, a file or a glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def delimited_stream(spark: SparkSession, path: str, schema: StructType | str, sep: str = " ",
                     keep_malformed: bool = False, max_files_per_trigger: int | None = None,
                     trim_trailing: bool = True) -> DataFrame:
    """Delimited text lines arriving under ``path`` as a stream of typed records.

    New files in the folder are picked up per trigger (a file source replays
    from its checkpoint after a failure, unlike a socket); each line is parsed
    by the rules of ``quarry.sources.delimited.scan_delimited``.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return parse_delimited(reader.text(path), schema, sep, keep_malformed, trim_trailing)


def add_batch(rows: DataFrame, path: str, batch_id: int, week_of: str | None = None) -> None:
    """Append the rows of one micro-batch to the table folder ``path``, with the number of the batch.

    With ``week_of``, a time column, files are kept apart by its calendar week, so a reader of few days
    opens few files however long the stream has run.
    """
    marked = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if week_of is None:
        marked.write.mode("append").parquet(path)
    else:
        day = F.col(week_of).cast("date")
        (marked.withColumn("week", F.date_sub(day, F.weekday(day))).hint("rebalance", "week")
         .write.mode("append").partitionBy("week").parquet(path))


def monday(day: date) -> date:
    """The first day of a day's week, by which ``add_batch`` keeps files apart."""
    return day - timedelta(days=day.weekday())


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that ``add_batch`` stored with a ``week_of``; an empty table before the first batch."""
    return read_or_empty(spark, path, f"{schema}, batch_id bigint, week date")


def sum_batches(rows: DataFrame, key: Sequence[str], part: Sequence[str] = ()) -> DataFrame:
    """Add up what the batches hold for each key; a batch stored twice counts once.

    ``part`` names the columns that tell apart several rows of one key in one batch.
    """
    values = [c for c in rows.columns if c not in (*key, *part, "batch_id", "week")]
    once = rows.groupBy(*key, *part, "batch_id").agg(*[F.any_value(c).alias(c) for c in values])
    return once.groupBy(*key).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in values])


def newest_batch(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """For each key, what the latest batch with this key says."""
    values = [c for c in rows.columns if c not in (*key, "batch_id", "week")]
    return (rows.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_newest"))
            .select(*key, *[F.col(f"_newest.{c}").alias(c) for c in values]))


def run(df: DataFrame, checkpoint: str, *, output_mode: str = "update",
        batch: Callable[[DataFrame, int], None] | None = None, sink_path: str | None = None,
        fmt: str = "parquet", trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a checkpoint; ``trigger=None`` replays what is there and waits.

    Give either ``batch`` (a ``foreachBatch`` callback) or ``sink_path`` (a
    file sink, exactly-once through its own commit log).  With a processing
    time ``trigger`` such as ``"10 seconds"`` the query keeps running and is
    returned to the caller.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if batch is not None:
        writer = writer.foreachBatch(batch)
    else:
        writer = writer.format(fmt).option("path", sink_path)
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=trigger).start()
