"""Ingest jobs: validate raw rows, quarantine bad ones, keep the current
version of each key and write the result as a table.

Every write goes to a caller-given folder in overwrite mode, and the
kept rows are a pure function of the input, so a rerun (or a rerun after
a stop part-way) yields the same table.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.operators.dedupe import distinct_by_key, latest_by_key
from equitab.operators.profile import approx_distinct_counts, row_counts
from equitab.session import new_work_dir
from equitab.sources.tables import SCHEMAS, load_named_dataset, read_table


@dataclass
class IngestResult:
    """Where an ingest job wrote its current table and its quarantine."""

    name: str
    table_path: str
    quarantine_path: str

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SCHEMAS[self.name]).parquet(self.table_path)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantine_path)


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The reason of the first failing check, or NULL when all pass."""
    expr = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def split_valid(raw: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with a ``reason`` column)."""
    tagged = raw.withColumn("_reason", first_failure(checks))
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    invalid = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, invalid


def screening_checks() -> list[tuple[str, Column]]:
    return [
        ("missing_screening_id", F.col("screening_id").isNull()),
        ("missing_screening_date", F.col("screening_date").isNull()),
        ("missing_ingested_at", F.col("ingested_at").isNull()),
        ("ingested_before_screening", F.col("ingested_at") < F.col("screening_date")),
    ]


def current_screening_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current screenings, quarantined rows) of raw screening rows."""
    valid, invalid = split_valid(raw, screening_checks())
    return latest_by_key(valid, ["screening_id"], ["ingested_at"]), invalid


def credit_checks() -> list[tuple[str, Column]]:
    return [
        ("missing_application_id", F.col("application_id").isNull()),
        ("missing_applied_at", F.col("applied_at").isNull()),
    ]


def current_credit_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid, invalid = split_valid(raw, credit_checks())
    return distinct_by_key(valid, ["application_id"]).select(*raw.columns), invalid


def current_prediction_rows(raw: DataFrame) -> DataFrame:
    """Latest prediction per (model, dataset, subject); copies count once."""
    return latest_by_key(raw, ["model_name", "dataset", "subject_id"],
                         ["scored_at", "prediction_id"])


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _ingest(spark: SparkSession, name: str, current: DataFrame,
            invalid: DataFrame | None, out_dir: str) -> IngestResult:
    table_path = os.path.join(out_dir, name)
    quarantine_path = os.path.join(out_dir, f"{name}_quarantine")
    if invalid is not None:
        write_table(invalid, quarantine_path)
    write_table(current, table_path)
    return IngestResult(name, table_path, quarantine_path)


def ingest_screenings(spark: SparkSession, data_dir: str, out_dir: str) -> IngestResult:
    current, invalid = current_screening_rows(read_table(spark, data_dir, "screenings"))
    return _ingest(spark, "screenings", current, invalid, out_dir)


def ingest_credit(spark: SparkSession, data_dir: str, out_dir: str) -> IngestResult:
    current, invalid = current_credit_rows(read_table(spark, data_dir, "credit_applications"))
    return _ingest(spark, "credit_applications", current, invalid, out_dir)


def ingest_predictions(spark: SparkSession, data_dir: str, out_dir: str) -> IngestResult:
    current = current_prediction_rows(read_table(spark, data_dir, "model_predictions"))
    return _ingest(spark, "model_predictions", current, None, out_dir)


def screening_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current screenings table (one row per screening, its latest version)."""
    return ingest_screenings(spark, data_dir, new_work_dir(spark, "screening_ingest")).table(spark)


def credit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit applications table, one row per application."""
    return ingest_credit(spark, data_dir, new_work_dir(spark, "credit_ingest")).table(spark)


def prediction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current predictions table, one row per model, dataset and subject."""
    return ingest_predictions(spark, data_dir, new_work_dir(spark, "prediction_ingest")).table(spark)


# Input tables profiled by the row-count report, in report order.
COUNTED_TABLES = ["screenings", "screening_features", "credit_applications",
                  "model_predictions", "audit_requests"]


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and non-NULL first-column values of each input table."""
    parts = [row_counts(read_table(spark, data_dir, t), t) for t in COUNTED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every screenings column (one pass)."""
    return approx_distinct_counts(read_table(spark, data_dir, "screenings"))


def named_dataset_load(spark: SparkSession, data_dir: str,
                       name: str = "credit_applications") -> DataFrame:
    """Load an auditable table by name, refusing unknown or path-like names."""
    return load_named_dataset(spark, data_dir, name)


# Reference SQL (DuckDB dialect) for the ingest jobs, used by the tests.
SCREENING_INGEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) AS rn
  FROM screenings
  WHERE screening_id IS NOT NULL AND screening_date IS NOT NULL AND ingested_at IS NOT NULL
    AND ingested_at >= screening_date) WHERE rn = 1
"""

CREDIT_INGEST_SQL = """
SELECT DISTINCT * FROM credit_applications
WHERE application_id IS NOT NULL AND applied_at IS NOT NULL
"""

PREDICTION_INGEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, dataset, subject_id
                               ORDER BY scored_at DESC, prediction_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM model_predictions)) WHERE rn = 1
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count({first}) AS BIGINT) AS n_first_non_null FROM {t}"
    for t, first in [("screenings", "screening_id"), ("screening_features", "screening_id"),
                     ("credit_applications", "application_id"),
                     ("model_predictions", "prediction_id"), ("audit_requests", "request_id")])

NAMED_DATASET_LOAD_SQL = "SELECT * FROM credit_applications"
