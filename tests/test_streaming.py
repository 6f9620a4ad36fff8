"""Streaming jobs: shuffled arrival, a stop part-way and a restart from the
checkpoint must give exactly the batch result."""

import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from equitab.plans import ingest, predictions, recidivism
from equitab.streaming import jobs
from equitab.streaming.upsert import UpsertPaths, await_all
from tests.conftest import data_dir, rows_of_spark


def chunked_copy(table: str, scale: str, out: str, chunks: int = 6, seed: int = 11):
    """Write the rows of a table in random order as several Parquet files."""
    data = pq.read_table(os.path.join(data_dir(scale), f"{table}.parquet"))
    order = np.random.default_rng(seed).permutation(data.num_rows)
    staged = os.path.join(out, "staged")
    os.makedirs(staged)
    for i, part in enumerate(np.array_split(order, chunks)):
        pq.write_table(data.take(part), os.path.join(staged, f"chunk_{i:02d}.parquet"))
    return staged


def arrive(staged: str, source: str, names):
    os.makedirs(source, exist_ok=True)
    for name in names:
        shutil.copy(os.path.join(staged, name), os.path.join(source, name))


@pytest.mark.parametrize("table", ["screenings", "model_predictions"])
def test_upsert_survives_restart(spark, tmp_path, table):
    staged = chunked_copy(table, "sf0.01", str(tmp_path))
    names = sorted(os.listdir(staged))
    source = str(tmp_path / "source")
    paths = UpsertPaths(str(tmp_path / "target"), str(tmp_path / "checkpoint"))
    start = jobs.start_screening_upsert if table == "screenings" else jobs.start_prediction_upsert
    read = jobs.current_screenings_table if table == "screenings" \
        else jobs.current_predictions_table
    arrive(staged, source, names[:2])
    await_all(start(spark, source, paths, max_files_per_trigger=1))
    arrive(staged, source, names[2:])
    await_all(start(spark, source, paths, max_files_per_trigger=1))
    # A third run with nothing new must not change anything.
    await_all(start(spark, source, paths, max_files_per_trigger=1))
    got = rows_of_spark(read(spark, paths))
    if table == "screenings":
        want = rows_of_spark(ingest.screening_ingest(spark, data_dir("sf0.01")))
    else:
        want = rows_of_spark(ingest.prediction_ingest(spark, data_dir("sf0.01")))
    assert got == want


def test_group_rates_survive_restart(spark, tmp_path):
    staged = chunked_copy("screenings", "sf0.01", str(tmp_path))
    names = sorted(os.listdir(staged))
    source = str(tmp_path / "source")
    paths = UpsertPaths(str(tmp_path / "target"), str(tmp_path / "checkpoint"))
    for part, files in ((names[:3], 1), (names[3:], 2)):
        arrive(staged, source, part)
        await_all(jobs.start_screening_upsert(spark, source, paths, validate=False, max_files_per_trigger=files))
        want = recidivism.race_rates(spark.read.parquet(source))
        assert rows_of_spark(jobs.group_rates_report(spark, paths)) == rows_of_spark(want)
    want = rows_of_spark(recidivism.recidivism_by_race(spark, data_dir("sf0.01")))
    assert rows_of_spark(jobs.group_rates_report(spark, paths)) == want


def test_prediction_di_survives_restart(spark, tmp_path):
    staged = chunked_copy("model_predictions", "sf0.01", str(tmp_path))
    names = sorted(os.listdir(staged))
    source = str(tmp_path / "source")
    paths = UpsertPaths(str(tmp_path / "target"), str(tmp_path / "checkpoint"))
    folder = data_dir("sf0.01")
    for part in (names[:4], names[4:]):
        arrive(staged, source, part)
        await_all(jobs.start_prediction_upsert(spark, source, paths, max_files_per_trigger=1))
    got = rows_of_spark(jobs.prediction_di_report(spark, paths, folder))
    want = rows_of_spark(predictions.prediction_disparate_impact(spark, folder))
    assert got == want


def test_a_table_is_not_taken_for_its_neighbour(spark, sf0001, tmp_path):
    """A copy kept beside the table, with other values, made up for the test."""
    rows = spark.read.parquet(os.path.join(sf0001, "screenings.parquet"))
    rows.write.parquet(str(tmp_path / "screenings.parquet"))
    rows.selectExpr("* EXCEPT (screening_id)", "-screening_id AS screening_id").select(rows.columns).write.parquet(str(tmp_path / "screenings.parquet_old"))
    assert jobs.screening_stream_ingest(spark, str(tmp_path)).where("screening_id < 0").isEmpty()


def test_quarantine_receives_invalid_rows(spark, tmp_path):
    staged = chunked_copy("screenings", "odd", str(tmp_path), chunks=2)
    source = str(tmp_path / "source")
    arrive(staged, source, sorted(os.listdir(staged)))
    paths = UpsertPaths(str(tmp_path / "target"), str(tmp_path / "checkpoint"))
    await_all(jobs.start_screening_upsert(spark, source, paths))
    _, invalid = ingest.current_screening_rows(
        spark.read.parquet(os.path.join(data_dir("odd"), "screenings.parquet")))
    quarantined = spark.read.parquet(paths.quarantine)
    assert quarantined.count() == invalid.count()
