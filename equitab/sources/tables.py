"""Declared schemas of the audit's input tables and validated loading.

Reading with a declared schema (instead of inferring one) keeps the
output schema stable, lets the Parquet reader prune columns, and makes
a drifted file fail at read time rather than deep inside a model fit.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCREENINGS = T.StructType([
    T.StructField("screening_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("agency_id", T.LongType()),
    T.StructField("screening_date", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("sex", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("juv_fel_count", T.IntegerType()),
    T.StructField("juv_misd_count", T.IntegerType()),
    T.StructField("juv_other_count", T.IntegerType()),
    T.StructField("priors_count", T.IntegerType()),
    T.StructField("days_b_screening_arrest", T.DoubleType()),
    T.StructField("c_jail_in", T.TimestampType()),
    T.StructField("c_jail_out", T.TimestampType()),
    T.StructField("c_charge_degree", T.StringType()),
    T.StructField("c_charge_desc", T.StringType()),
    T.StructField("decile_score", T.IntegerType()),
    T.StructField("score_text", T.StringType()),
    T.StructField("is_recid", T.IntegerType()),
    T.StructField("is_violent_recid", T.IntegerType()),
    T.StructField("two_year_recid", T.IntegerType()),
])

# The eleven model features of the pre-encoded screening table, in order.
SCREENING_FEATURE_COLUMNS = [
    "number_of_priors", "score_factor", "age_above_forty_five",
    "age_below_twenty_five", "african_american", "asian", "hispanic",
    "native_american", "other", "female", "misdemeanor",
]

SCREENING_FEATURES = T.StructType(
    [T.StructField("screening_id", T.LongType()),
     T.StructField("two_yr_recidivism", T.IntegerType())]
    + [T.StructField(c, T.IntegerType()) for c in SCREENING_FEATURE_COLUMNS])

CREDIT_APPLICATIONS = T.StructType([
    T.StructField("application_id", T.LongType()),
    T.StructField("applied_at", T.TimestampType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("job", T.IntegerType()),
    T.StructField("housing", T.StringType()),
    T.StructField("saving_accounts", T.StringType()),
    T.StructField("checking_account", T.StringType()),
    T.StructField("credit_amount", T.IntegerType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("risk", T.StringType()),
])

MODEL_PREDICTIONS = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("predicted_label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

AUDIT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("query_string", T.StringType()),
])

# Tables that a caller may name when asking for an audit.
AUDITABLE_TABLES = {
    "screenings": SCREENINGS,
    "screening_features": SCREENING_FEATURES,
    "credit_applications": CREDIT_APPLICATIONS,
    "model_predictions": MODEL_PREDICTIONS,
}

SCHEMAS = dict(AUDITABLE_TABLES, audit_requests=AUDIT_REQUESTS)

# Key columns: rows that agree on these are copies of one another.
COPY_KEYS = {
    "screenings": ["screening_id", "ingested_at"],
    "screening_features": ["screening_id"],
    "credit_applications": ["application_id"],
    "model_predictions": ["prediction_id"],
    "audit_requests": ["request_id"],
}

_PLAIN_NAME = re.compile(r"[a-z][a-z0-9_]*")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base`` with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def load_named_dataset(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load an auditable table by the name a caller gave.

    The name must equal one of the auditable table names exactly.
    Anything else (a path separator, ``..``, an extension, other case)
    is refused before any file is touched.
    """
    if not isinstance(name, str) or not _PLAIN_NAME.fullmatch(name) \
            or name not in AUDITABLE_TABLES:
        raise ValueError(f"refusing to load dataset {name!r}: not a known table name")
    return read_table(spark, base, name)
