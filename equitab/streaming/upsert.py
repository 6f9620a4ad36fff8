"""Keeps the latest row of each key while rows stream in, in any order.

A streaming aggregation holds each key's latest row in the state store. There is
no watermark, so late rows always count. After each micro-batch the latest rows
of the keys that it touched are written to a folder named by the batch, which a
batch that runs again after a restart overwrites; no row is lost or applied twice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from equitab.operators.dedupe import latest_by_key
from equitab.plans.ingest import split_valid

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store (off-heap, spills to disk) unless set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@dataclass
class UpsertPaths:
    """The folder of the kept and the rejected rows, and the one of the stream's progress."""

    target: str
    checkpoint: str

    @property
    def rows(self) -> str:
        return os.path.join(self.target, "rows")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.target, "quarantine")


def start_upsert(stream: DataFrame, keys: Sequence[str], order: Sequence[str],
                 paths: UpsertPaths, checks: list[tuple[str, Column]] | None = None,
                 interval: str | None = None) -> list[StreamingQuery]:
    """Start the upsert and, with ``checks``, the query that sets invalid rows aside.

    Without an ``interval`` (like "1 minute") the queries end when all present rows are read.
    """
    prefer_rocksdb_state(stream.sparkSession)

    def start(writer: DataStreamWriter, name: str) -> StreamingQuery:
        writer = writer.option("checkpointLocation", os.path.join(paths.checkpoint, name))
        return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()

    queries, valid, rows = [], stream, paths.rows
    if checks:
        valid, invalid = split_valid(stream, checks)
        queries.append(start(invalid.writeStream.format("parquet").option("path", paths.quarantine), "quarantine"))

    def write_rows(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(rows, f"batch={batch_id}"))

    latest = latest_by_key(valid, keys, order).select(*stream.columns)
    queries.append(start(latest.writeStream.outputMode("update").foreachBatch(write_rows), "upsert"))
    return queries


def await_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def kept_rows(spark: SparkSession, paths: UpsertPaths, schema: T.StructType) -> DataFrame:
    """The rows written so far; a key that several batches touched has one from each."""
    return spark.read.schema(schema).parquet(os.path.join(paths.rows, "batch=*"))
