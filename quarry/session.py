"""Session helpers: a tuned local session and the shared folder jobs write into.

Jobs never invent their own scratch locations.  Everything a job materialises
(checkpoints, output tables, stream state) goes under the folder the cluster
names in ``spark.checkpoint.dir``, which on a cluster is shared storage
(HDFS, object store).  Only a local-mode session without that setting gets a
private folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE is on so shuffle partition counts, skewed joins and join strategies are
    re-planned from runtime statistics; the session time zone is UTC so
    timestamp arithmetic never depends on the machine.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "12g")
        .config("spark.sql.streaming.forceDeleteTempCheckpointLocation", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local-mode session gets a fresh private folder; a
    cluster session without a shared folder is a configuration error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "jobs write checkpoints and output tables there")
    root = tempfile.mkdtemp(prefix="quarry-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str, parent: str | None = None) -> str:
    """A fresh, never used folder for one run of a job.

    ``parent`` is the caller's output folder; without one the folder goes under
    the shared root.  Runs never write over earlier runs: a rerun publishes a
    new folder, and the job returns the folder it wrote.
    """
    base = parent.rstrip("/") if parent else f"{shared_root(spark)}/quarry/{name}"
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    shared_root(spark)
