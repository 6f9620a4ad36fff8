"""The screening model's input: pairing pre-encoded features with the
screened cohort, key checks, encodings and the preset train/test split."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.functions.timefmt import utc_instant
from equitab.operators.cohort import screened_cohort
from equitab.operators.dedupe import distinct_by_key
from equitab.operators.encode import encode_all_sparse
from equitab.operators.profile import privilege_counts as privilege_counts_op
from equitab.sources.tables import SCREENING_FEATURE_COLUMNS, read_table

LABEL = "two_yr_recidivism"
FEATURES = list(SCREENING_FEATURE_COLUMNS)
MATRIX_COLUMNS = ["screening_id", "race", "sex", LABEL, *FEATURES]


class KeyPairingError(ValueError):
    """Feature rows and screenings do not pair one to one."""


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-encoded feature rows, exact repeats once."""
    return distinct_by_key(read_table(spark, data_dir, "screening_features"), ["screening_id"])


def key_problems(features: DataFrame, screenings: DataFrame) -> DataFrame:
    """Keys that break one-to-one pairing: duplicate, orphan and missing.

    One full outer join of the per-key feature counts with the distinct
    screening keys; each side is reduced by a map-side combined
    aggregation first.
    """
    counts = features.groupBy("screening_id").agg(F.count(F.lit(1)).alias("n_rows"))
    keys = (screenings.groupBy("screening_id").agg(F.lit(True).alias("_screened")))
    j = counts.join(keys, "screening_id", "full_outer")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    items = F.filter(F.array(
        F.when(F.col("n_rows") > 1, F.lit("duplicate")),
        F.when(F.col("n_rows").isNotNull() & F.col("_screened").isNull(), F.lit("orphan")),
        F.when(F.col("n_rows").isNull(), F.lit("missing"))), lambda x: x.isNotNull())
    return j.select("screening_id", F.explode(items).alias("problem"), n_rows.alias("n_rows"))


def feature_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate, orphan and missing keys between features and screenings."""
    return key_problems(read_table(spark, data_dir, "screening_features").select("screening_id"),
                        read_table(spark, data_dir, "screenings").select("screening_id"))


def require_paired_keys(spark: SparkSession, data_dir: str) -> None:
    """Fail, naming some of them, if any key is duplicate, orphan or missing."""
    found = feature_key_check(spark, data_dir).limit(5).collect()
    if found:
        raise KeyPairingError("feature rows and screenings do not pair: " + ", ".join(f"{r['screening_id']} ({r['problem']})" for r in found))


def conflicting_feature_keys(features: DataFrame) -> DataFrame:
    """Keys whose feature rows disagree (copies of one row are fine)."""
    return (features.dropDuplicates().groupBy("screening_id")
                    .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


@dataclass
class ScreeningMatrix:
    """Cohort screenings paired with their feature rows.

    ``rows`` has one row per cohort screening with a feature row;
    ``excluded`` holds the cohort screenings without one.
    """

    rows: DataFrame
    excluded: DataFrame


def pair_features(spark: SparkSession, data_dir: str, extra: list[str] = (),
                  strict: bool = False) -> ScreeningMatrix:
    """Join the screened cohort with deduplicated feature rows on the key.

    With ``strict`` the pairing first checks that no key carries two
    different feature rows and raises ``KeyPairingError`` otherwise.
    """
    raw = read_table(spark, data_dir, "screening_features")
    if strict:
        bad = conflicting_feature_keys(raw).limit(5).collect()
        if bad:
            raise KeyPairingError(
                f"feature rows conflict for screening ids {[r['screening_id'] for r in bad]}")
    feats = distinct_by_key(raw, ["screening_id"])
    cohort = screened_cohort(read_table(spark, data_dir, "screenings"),
                             ["race", "sex", *extra])
    rows = cohort.join(feats, "screening_id", "inner").select(*MATRIX_COLUMNS, *extra)
    excluded = cohort.join(feats.select("screening_id"), "screening_id", "left_anti")
    return ScreeningMatrix(rows, excluded)


def screening_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort screenings with their pre-encoded features and attributes."""
    return pair_features(spark, data_dir).rows


def split_by_date(rows: DataFrame) -> DataFrame:
    """Preset split: screenings before 2014-07-01 UTC train, the rest test."""
    return rows.withColumn("is_test", ~(F.col("screening_date") < utc_instant(2014, 7, 1)))


def dated_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature matrix with ``is_test`` from the screening date."""
    return split_by_date(pair_features(spark, data_dir, ["screening_date"]).rows) \
        .drop("screening_date")


def encode_all_columns(spark: SparkSession, data_dir: str, max_levels: int = 64) -> DataFrame:
    """Indicators for every feature column, lowest level dropped, sparse."""
    feats = feature_rows(spark, data_dir)
    return encode_all_sparse(feats, "screening_id", FEATURES, max_levels)


def privilege_counts(spark: SparkSession, data_dir: str, protected: str = "african_american",
                     privileged: str = "0", unprivileged: str = "1", target: str = LABEL,
                     positive: str = "1") -> DataFrame:
    """Rows and positive-target rows of the two groups of a protected column."""
    return privilege_counts_op(feature_rows(spark, data_dir), protected, privileged,
                               unprivileged, target, positive)


# Reference SQL (DuckDB dialect), used by the tests.
_COHORT_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) AS rn
    FROM screenings) WHERE rn = 1
), cohort AS (
  SELECT * FROM cur
  WHERE days_b_screening_arrest BETWEEN -30 AND 30 AND is_recid IS DISTINCT FROM -1
    AND c_charge_degree IS DISTINCT FROM 'O' AND score_text IS DISTINCT FROM 'N/A'
), feats AS (SELECT DISTINCT * FROM screening_features)
"""

SCREENING_FEATURE_MATRIX_SQL = _COHORT_SQL + """
SELECT c.screening_id, c.race, c.sex, f.* EXCLUDE (screening_id)
FROM cohort AS c JOIN feats AS f USING (screening_id)
"""

FEATURE_KEY_CHECK_SQL = """
WITH counts AS (SELECT screening_id, count(*) AS n_rows FROM screening_features GROUP BY 1),
keys AS (SELECT DISTINCT screening_id FROM screenings)
SELECT screening_id, 'duplicate' AS problem, CAST(n_rows AS BIGINT) AS n_rows
FROM counts WHERE n_rows > 1
UNION ALL
SELECT screening_id, 'orphan', CAST(n_rows AS BIGINT) FROM counts
WHERE screening_id NOT IN (SELECT screening_id FROM keys)
UNION ALL
SELECT screening_id, 'missing', CAST(0 AS BIGINT) FROM keys
WHERE screening_id NOT IN (SELECT screening_id FROM counts)
"""

PRIVILEGE_COUNTS_SQL = """
WITH f AS (SELECT DISTINCT * FROM screening_features)
SELECT 'privileged' AS role, '0' AS value, CAST(count_if(african_american = 0) AS BIGINT),
       CAST(count_if(african_american = 0 AND two_yr_recidivism = 1) AS BIGINT) FROM f
UNION ALL
SELECT 'unprivileged', '1', CAST(count_if(african_american = 1) AS BIGINT),
       CAST(count_if(african_american = 1 AND two_yr_recidivism = 1) AS BIGINT) FROM f
"""

ENCODE_ALL_COLUMNS_SQL = """
WITH f AS (SELECT DISTINCT * FROM screening_features),
long AS (UNPIVOT (SELECT * EXCLUDE (two_yr_recidivism) FROM f)
         ON COLUMNS(* EXCLUDE (screening_id)) INTO NAME c VALUE v),
lo AS (SELECT c, min(v) AS lowest FROM long GROUP BY c)
SELECT screening_id, long.c || '_new_' || CAST(v AS VARCHAR) AS feature
FROM long JOIN lo USING (c) WHERE v <> lowest
"""
