"""Tables in shared storage and joins whose smaller side is measured first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.session import new_work_dir

#: A side of at most this many narrow rows is sent to every executor (about 10 MB).
BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a new shared folder and read them from there, which cuts the plan and survives lost executors."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame) -> tuple[DataFrame, bool]:
    """The narrow, stored rows, marked for broadcast if they are few enough, and whether they are."""
    small = df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return (F.broadcast(df) if small else df), small
