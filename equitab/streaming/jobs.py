"""Streaming jobs over the screening and prediction tables.

Each ``start_*`` function takes a source folder of Parquet files and the folders to
write to, and returns the started queries; restarting with the same checkpoint
resumes where the last run stopped. The ``(spark, data_dir)`` functions run a job over
the table files of ``data_dir`` until all available rows are processed and return the
resulting table or report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from equitab.operators.cohort import current_screenings
from equitab.plans.ingest import screening_checks
from equitab.plans.predictions import PREDICTION_KEY, current_predictions, disparate_impact_of
from equitab.plans.recidivism import race_rates
from equitab.session import new_work_dir
from equitab.sources.tables import MODEL_PREDICTIONS, SCREENINGS
from equitab.streaming.upsert import UpsertPaths, await_all, file_stream, kept_rows, start_upsert


def table_files(data_dir: str, table: str) -> str:
    """A stream source for a stored table, be it one file or a folder of part files.

    Spark takes a single file as a source only by a pattern; this one fits no other name.
    """
    return os.path.join(data_dir, f"{table}.parque[t]")


def _work_paths(spark: SparkSession, purpose: str) -> UpsertPaths:
    work = new_work_dir(spark, purpose)
    return UpsertPaths(os.path.join(work, "table"), os.path.join(work, "checkpoint"))


def start_screening_upsert(spark: SparkSession, source: str, paths: UpsertPaths, validate: bool = True,
                           max_files_per_trigger: int | None = None, interval: str | None = None) -> list[StreamingQuery]:
    """Keep each screening's latest version; with ``validate``, invalid rows are set aside."""
    stream = file_stream(spark, source, SCREENINGS, max_files_per_trigger)
    return start_upsert(stream, ["screening_id"], ["ingested_at"], paths, screening_checks() if validate else None, interval)


def current_screenings_table(spark: SparkSession, paths: UpsertPaths) -> DataFrame:
    return current_screenings(kept_rows(spark, paths, SCREENINGS))


def group_rates_report(spark: SparkSession, paths: UpsertPaths) -> DataFrame:
    """Race shares and reoffence rates as of the last micro-batch."""
    return race_rates(kept_rows(spark, paths, SCREENINGS))


def start_prediction_upsert(spark: SparkSession, source: str, paths: UpsertPaths,
                            max_files_per_trigger: int | None = None, interval: str | None = None) -> list[StreamingQuery]:
    """Keep each model's latest prediction per subject."""
    stream = file_stream(spark, source, MODEL_PREDICTIONS, max_files_per_trigger)
    return start_upsert(stream, PREDICTION_KEY, ["scored_at", "prediction_id"], paths, interval=interval)


def current_predictions_table(spark: SparkSession, paths: UpsertPaths) -> DataFrame:
    return current_predictions(kept_rows(spark, paths, MODEL_PREDICTIONS))


def prediction_di_report(spark: SparkSession, paths: UpsertPaths, data_dir: str) -> DataFrame:
    """Each model's disparate impact as of the last micro-batch, with the subjects in ``data_dir``."""
    return disparate_impact_of(kept_rows(spark, paths, MODEL_PREDICTIONS), spark, data_dir)


def screening_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the screenings table into the current-screenings table."""
    paths = _work_paths(spark, "screening_stream_ingest")
    await_all(start_screening_upsert(spark, table_files(data_dir, "screenings"), paths))
    return current_screenings_table(spark, paths)


def prediction_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stored predictions into the current-predictions table."""
    paths = _work_paths(spark, "prediction_stream_ingest")
    await_all(start_prediction_upsert(spark, table_files(data_dir, "model_predictions"), paths))
    return current_predictions_table(spark, paths)


def screening_stream_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race shares and reoffence rates over a stream of screenings."""
    paths = _work_paths(spark, "screening_stream_group_rates")
    await_all(start_screening_upsert(spark, table_files(data_dir, "screenings"), paths, validate=False))
    return group_rates_report(spark, paths)


def prediction_stream_di(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's disparate impact over a stream of stored predictions."""
    paths = _work_paths(spark, "prediction_stream_di")
    await_all(start_prediction_upsert(spark, table_files(data_dir, "model_predictions"), paths))
    return prediction_di_report(spark, paths, data_dir)
