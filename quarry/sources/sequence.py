"""Hadoop sequence files of key/value records.

Sequence files are an RDD-level format in PySpark: records cross into Python
once on the way out and once on the way back.  A sequence file fixes one key
class and one value class for the whole file, so rows whose value is null
(written as ``NullWritable``) go to their own part folder.  Keys are written as
text: integers would get a class by their size, and a file takes one class only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_sequence_file(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key, value)`` pairs as uncompressed sequence files under ``path``.

    The record classes are taken from the data, so a part is written only when
    it has rows.
    """
    pairs = df.select(F.col(key).cast("string").alias(key), value)
    for part, rows in (("values", pairs.where(F.col(value).isNotNull())),
                       ("nulls", pairs.where(F.col(value).isNull()))):
        if not rows.isEmpty():
            rows.rdd.map(tuple).saveAsSequenceFile(f"{path}/{part}")


def read_sequence_file(spark: SparkSession, path: str, schema: str = "key bigint, value string") -> DataFrame:
    """Read the pairs of ``write_sequence_file`` back as a DataFrame."""
    records = spark.sparkContext.sequenceFile(f"{path}/*")
    typed = StructType.fromDDL(schema)
    texts = StructType([StructField(typed[0].name, StringType()), typed[1]])
    return spark.createDataFrame(records, texts).withColumn(
        typed[0].name, F.col(typed[0].name).cast(typed[0].dataType))
