"""Named tables: copies and migrations between storage formats.

Tables are registered in the session catalog as external tables over a
folder.  Replacing a table points its name at a newly written folder; the
earlier folder is left as it is, so no job ever deletes data it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def copy_table(df: DataFrame, name: str, location: str, replace: bool = False,
               fmt: str = "parquet") -> DataFrame:
    """Save ``df`` as table ``name`` (in ``fmt`` at ``location``) and return the table.

    When ``name`` exists and ``replace`` is false the existing table is kept
    (create-if-absent); with ``replace`` the name is re-pointed at the new copy.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and not replace:
        return spark.table(name)
    df.write.mode("errorifexists").format(fmt).save(location)
    if exists:
        # An external table: dropping the name leaves its files untouched.
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=location, source=fmt)
    return spark.table(name)


def point_to(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Let the table ``name`` show the output in ``path``, in place of what it showed before.

    Jobs write every run to a new folder; whoever reads the name sees one run, the newest, and no file is
    deleted.  Only an external table is pointed elsewhere, since a managed one owns its files.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source=fmt)
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is not an external table")
    spark.sql(f"ALTER TABLE {name} SET LOCATION :path", {"path": path})
    spark.catalog.refreshTable(name)


def write_format(df: DataFrame, location: str, fmt: str, **options: str) -> DataFrame:
    """Write ``df`` in another storage format to a new folder and return it read back."""
    df.write.mode("errorifexists").format(fmt).options(**options).save(location)
    return df.sparkSession.read.format(fmt).options(**options).load(location).select(*df.columns)
