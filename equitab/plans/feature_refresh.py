"""Derives the pre-encoded screening features anew from raw screenings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.operators.cohort import current_screenings
from equitab.plans.ingest import write_table
from equitab.plans.screening_model import FEATURES, LABEL, feature_rows
from equitab.session import new_work_dir
from equitab.sources.tables import read_table

SOURCE_COLUMNS = ["screening_id", "two_year_recid", "priors_count", "score_text", "age", "race", "sex",
                  "c_charge_degree"]


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def encoded_features(screenings: DataFrame) -> DataFrame:
    """Model features of current screenings whose outcome and prior offences are known.

    An unknown score text counts as not low; other unknown values give 0.
    """
    race = {"african_american": "African-American", "asian": "Asian", "hispanic": "Hispanic",
            "native_american": "Native American", "other": "Other"}
    columns = {
        LABEL: F.col("two_year_recid"), "number_of_priors": F.col("priors_count"),
        "score_factor": F.when(F.col("score_text") == "Low", 0).otherwise(1),
        "age_above_forty_five": _flag(F.col("age") > 45), "age_below_twenty_five": _flag(F.col("age") < 25),
        **{name: _flag(F.col("race") == value) for name, value in race.items()},
        "female": _flag(F.col("sex") == "Female"), "misdemeanor": _flag(F.col("c_charge_degree") == "M"),
    }
    known = current_screenings(screenings, SOURCE_COLUMNS).where(
        "two_year_recid IS NOT NULL AND priors_count IS NOT NULL")
    return known.select("screening_id", *[columns[c].cast("int").alias(c) for c in [LABEL, *FEATURES]])


def screening_feature_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the refreshed feature table, each row marked new, same or changed against the stored one."""
    out_dir = out_dir or new_work_dir(spark, "screening_feature_refresh")
    values = F.struct(LABEL, *FEATURES)
    stored = feature_rows(spark, data_dir).select("screening_id", values.alias("_stored"))
    change = F.when(F.col("_stored").isNull(), "new").when(F.col("_stored") == values, "same").otherwise("changed")
    fresh = encoded_features(read_table(spark, data_dir, "screenings"))
    write_table(fresh.join(stored, "screening_id", "left").withColumn("change", change).drop("_stored"), out_dir)
    return spark.read.parquet(out_dir)


# Reference SQL (DuckDB dialect), used by the tests.
SCREENING_FEATURE_REFRESH_SQL = """
WITH cur AS (
  SELECT * FROM screenings
  QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) = 1
), fresh AS (
  SELECT screening_id, two_year_recid AS two_yr_recidivism, priors_count AS number_of_priors,
         CASE WHEN score_text = 'Low' THEN 0 ELSE 1 END AS score_factor,
         CAST(coalesce(age > 45, false) AS INTEGER) AS age_above_forty_five,
         CAST(coalesce(age < 25, false) AS INTEGER) AS age_below_twenty_five,
         CAST(coalesce(race = 'African-American', false) AS INTEGER) AS african_american,
         CAST(coalesce(race = 'Asian', false) AS INTEGER) AS asian,
         CAST(coalesce(race = 'Hispanic', false) AS INTEGER) AS hispanic,
         CAST(coalesce(race = 'Native American', false) AS INTEGER) AS native_american,
         CAST(coalesce(race = 'Other', false) AS INTEGER) AS other,
         CAST(coalesce(sex = 'Female', false) AS INTEGER) AS female,
         CAST(coalesce(c_charge_degree = 'M', false) AS INTEGER) AS misdemeanor
  FROM cur WHERE two_year_recid IS NOT NULL AND priors_count IS NOT NULL
), old AS (SELECT screening_id, two_yr_recidivism, number_of_priors, score_factor, age_above_forty_five,
                 age_below_twenty_five, african_american, asian, hispanic, native_american, other, female,
                 misdemeanor FROM screening_features
), same AS (SELECT screening_id FROM (SELECT * FROM fresh INTERSECT SELECT * FROM old))
SELECT *, CASE WHEN screening_id NOT IN (SELECT screening_id FROM old) THEN 'new'
               WHEN screening_id IN (SELECT screening_id FROM same) THEN 'same'
               ELSE 'changed' END AS change
FROM fresh
"""
