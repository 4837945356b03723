"""quarry: analytics jobs for shop, music, bank, search, transit and text data on Spark.

Every job is a plain function over DataFrames.  The layers are:

* ``functions`` - column expressions shared by the jobs (parsing, tokenising,
  validation rules).
* ``sources`` - readers and writers: Parquet tables, delimited text, wide-column
  cell tables, sequence files, JDBC and table copies.
* ``operators`` - reusable DataFrame operators (keyed-table maintenance, ranking,
  matrices, graphs, text statistics).
* ``plans`` - the named jobs, each ``(spark, data_dir, ...) -> DataFrame``.
* ``streaming`` - Structured Streaming versions of the running jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
