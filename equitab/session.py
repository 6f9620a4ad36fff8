"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings the jobs are written for.  AQE coalesces the small shuffles of
# report queries and splits skewed join partitions; ANSI makes bad casts
# fail loudly instead of producing silent NULLs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "equitab", driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``driver_memory`` only takes effect when this call starts the JVM; in
    local mode the driver's heap is also the executors' heap.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor
    can reach.  Only a local-mode session without the setting gets a
    fresh temporary folder, which is then registered as its checkpoint
    folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="equitab-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), "equitab", purpose, uuid.uuid4().hex)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to a new shared folder and read from there, which cuts the plan and survives lost executors."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(rows: DataFrame, report_dir: str | None, purpose: str) -> str:
    """Write a few rows about a job, beside its result, as JSON lines into ``report_dir`` or a new shared folder; gives the folder."""
    path = report_dir or new_work_dir(rows.sparkSession, purpose)
    log.info("%s are written to %s", purpose, path)
    rows.coalesce(1).write.json(path)
    return path
