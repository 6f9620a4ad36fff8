"""Scores screenings that deployed models haven't scored yet, with models fitted once and saved."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.operators.models.base import per_vector
from equitab.operators.models.saved import load_model, save_model
from equitab.plans.audits import fit_suite, model_suite
from equitab.plans.screening_model import FEATURES, LABEL, dated_matrix
from equitab.session import new_work_dir, written
from equitab.sources.tables import read_table


def save_screening_models(spark: SparkSession, data_dir: str, model_dir: str, trees: int = 100, rounds: int = 100) -> None:
    """Fit the seven models to the earlier screenings and write each to its folder in ``model_dir``."""
    train = written(dated_matrix(spark, data_dir).where("NOT is_test").select(
        "screening_id", F.col(LABEL).cast("int").alias("label"), *FEATURES), "training-rows")
    suite = model_suite("screening_id", trees, rounds)
    for (_, name, _), model in zip(suite, fit_suite(train, FEATURES, suite)):
        save_model(spark, model, f"{model_dir}/{name}")


def score_missing(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Predictions of the saved models for screenings without one by that model: model_name, subject_id, predicted_label, score."""
    rows = written(dated_matrix(spark, data_dir).select("screening_id", *FEATURES), "screenings-to-score")
    scored = read_table(spark, data_dir, "model_predictions").where("dataset = 'screenings'")
    parts = []
    for _, name, _ in model_suite("screening_id"):
        done = scored.where(F.col("model_name") == name).select(F.col("subject_id").alias("screening_id"))
        left = rows.join(done, "screening_id", "left_anti")
        parts.append(per_vector(left, FEATURES, load_model(spark, f"{model_dir}/{name}").decide).select(
            F.lit(name).alias("model_name"), F.col("screening_id").alias("subject_id"), F.col("prediction").alias("predicted_label"), "score"))
    return reduce(DataFrame.unionByName, parts)


def prediction_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the screening models, then write and return the predictions that are missing."""
    model_dir = new_work_dir(spark, "screening-models")
    save_screening_models(spark, data_dir, model_dir)
    out_dir = out_dir or new_work_dir(spark, "prediction-backfill")
    score_missing(spark, data_dir, model_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)
