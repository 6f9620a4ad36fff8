"""Distribution reports over the screened recidivism cohort.

Plan shape of every report: one Parquet scan of the needed columns ->
partial aggregation picking each screening's latest version -> shuffle
on screening_id -> cohort filter -> partial aggregation by group ->
small shuffle -> window over the group rows for the denominators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from equitab.functions.numeric import percent
from equitab.functions.timefmt import utc_month
from equitab.operators.cohort import screened_cohort
from equitab.operators.profile import GROUP_RATE_COLUMNS, group_share_rate
from equitab.sources.tables import read_table


def reoffended():
    """Two-year reoffence recorded (NULL is not positive)."""
    return F.col("two_year_recid") == 1


# Score texts that count as a raised risk score.
RAISED_SCORE_TEXTS = ["Medium", "High"]


def cohort_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screened cohort: one row per current screening that passes."""
    return screened_cohort(read_table(spark, data_dir, "screenings"),
                           ["race", "sex", "two_year_recid"])


def _by(cohort: DataFrame, column: str, positive) -> DataFrame:
    return (group_share_rate(cohort, [column], positive)
            .withColumnRenamed(column, "grp").select(*GROUP_RATE_COLUMNS))


def race_rates(screenings: DataFrame) -> DataFrame:
    """Each race group's share of the cohort and its two-year reoffence rate, from all versions of the screenings."""
    return _by(screened_cohort(screenings, ["race", "two_year_recid"]), "race", reoffended())


def recidivism_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each race group's share of the cohort and its two-year reoffence rate."""
    return race_rates(read_table(spark, data_dir, "screenings"))


def recidivism_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sex group's share of the cohort and its two-year reoffence rate."""
    cohort = screened_cohort(read_table(spark, data_dir, "screenings"),
                             ["sex", "two_year_recid"])
    return _by(cohort, "sex", reoffended())


def recidivism_by_race_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and reoffence rate of each (race, sex) cell of the cohort."""
    cohort = screened_cohort(read_table(spark, data_dir, "screenings"),
                             ["race", "sex", "two_year_recid"])
    return group_share_rate(cohort, ["race", "sex"], reoffended()).select(
        "race", "sex", "n", "positives", "share_pct", "outcome_rate_pct")


def recidivism_by_agency_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency, each race group's share of the agency's cohort and its rate.

    Agencies are skewed (one holds about a tenth of the rows); the
    aggregation combines on the map side, so the hot agency never lands
    in one task as raw rows.
    """
    cohort = screened_cohort(read_table(spark, data_dir, "screenings"),
                             ["agency_id", "race", "two_year_recid"])
    return (group_share_rate(cohort, ["race"], reoffended(), within=["agency_id"])
            .withColumnRenamed("race", "grp")
            .select("agency_id", *GROUP_RATE_COLUMNS))


def recidivism_monthly_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month of screening, each race group's share and rate."""
    cohort = screened_cohort(read_table(spark, data_dir, "screenings"),
                             ["screening_date", "race", "two_year_recid"])
    cohort = cohort.withColumn("month", utc_month("screening_date"))
    return (group_share_rate(cohort, ["race"], reoffended(), within=["month"])
            .withColumnRenamed("race", "grp")
            .select("month", *GROUP_RATE_COLUMNS))


def high_score_rate_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate at which each race group gets a score text other than Low."""
    cohort = screened_cohort(read_table(spark, data_dir, "screenings"),
                             ["race", "score_text"])
    return _by(cohort, "race", F.col("score_text").isin(*RAISED_SCORE_TEXTS))


def decile_distribution_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each race group's cohort rows spread over decile scores."""
    cohort = screened_cohort(read_table(spark, data_dir, "screenings"),
                             ["race", "decile_score"])
    counts = (cohort.where(F.col("race").isNotNull())
                    .groupBy("race", "decile_score").agg(F.count(F.lit(1)).alias("n")))
    group_total = F.sum("n").over(Window.partitionBy("race"))
    return counts.select(F.col("race").alias("grp"), "decile_score", "n",
                         percent(F.col("n"), group_total).alias("pct_of_group"))


# Reference SQL (DuckDB dialect) for the cohort reports, used by the tests
# to check the DataFrame plans on the same tables.
CURRENT_COHORT_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) AS rn
    FROM screenings) WHERE rn = 1
), cohort AS (
  SELECT * FROM cur
  WHERE days_b_screening_arrest BETWEEN -30 AND 30
    AND is_recid IS DISTINCT FROM -1
    AND c_charge_degree IS DISTINCT FROM 'O'
    AND score_text IS DISTINCT FROM 'N/A'
)
"""

COHORT_SCREEN_SQL = CURRENT_COHORT_SQL + """
SELECT screening_id, race, sex, two_year_recid FROM cohort
"""

RECIDIVISM_BY_RACE_SQL = CURRENT_COHORT_SQL + """
, g AS (SELECT race AS grp, count(*) AS n, count_if(two_year_recid = 1) AS positives
        FROM cohort GROUP BY race)
SELECT grp, CAST(n AS BIGINT) AS n, CAST(positives AS BIGINT) AS positives,
       round_even(10000.0 * n / (SELECT count(*) FROM cohort), 0) / 100 AS share_pct,
       round_even(10000.0 * positives / n, 0) / 100 AS outcome_rate_pct
FROM g WHERE grp IS NOT NULL
"""

RECIDIVISM_BY_SEX_SQL = RECIDIVISM_BY_RACE_SQL.replace("race", "sex")

RECIDIVISM_BY_RACE_SEX_SQL = CURRENT_COHORT_SQL + """
, g AS (SELECT race, sex, count(*) AS n, count_if(two_year_recid = 1) AS positives
        FROM cohort GROUP BY race, sex)
SELECT race, sex, CAST(n AS BIGINT) AS n, CAST(positives AS BIGINT) AS positives,
       round_even(10000.0 * n / (SELECT count(*) FROM cohort), 0) / 100 AS share_pct,
       round_even(10000.0 * positives / n, 0) / 100 AS outcome_rate_pct
FROM g WHERE race IS NOT NULL AND sex IS NOT NULL
"""

RECIDIVISM_BY_AGENCY_RACE_SQL = CURRENT_COHORT_SQL + """
, g AS (SELECT agency_id, race AS grp, count(*) AS n,
               count_if(two_year_recid = 1) AS positives
        FROM cohort GROUP BY agency_id, race)
SELECT agency_id, grp, CAST(n AS BIGINT) AS n, CAST(positives AS BIGINT) AS positives,
       round_even(10000.0 * n / sum(n) OVER (PARTITION BY agency_id), 0) / 100 AS share_pct,
       round_even(10000.0 * positives / n, 0) / 100 AS outcome_rate_pct
FROM g QUALIFY grp IS NOT NULL
"""

RECIDIVISM_MONTHLY_BY_RACE_SQL = CURRENT_COHORT_SQL + """
, g AS (SELECT CAST(date_trunc('month', screening_date AT TIME ZONE 'UTC') AS DATE) AS month,
               race AS grp, count(*) AS n, count_if(two_year_recid = 1) AS positives
        FROM cohort GROUP BY 1, 2)
SELECT month, grp, CAST(n AS BIGINT) AS n, CAST(positives AS BIGINT) AS positives,
       round_even(10000.0 * n / sum(n) OVER (PARTITION BY month), 0) / 100 AS share_pct,
       round_even(10000.0 * positives / n, 0) / 100 AS outcome_rate_pct
FROM g QUALIFY grp IS NOT NULL
"""

HIGH_SCORE_RATE_BY_RACE_SQL = CURRENT_COHORT_SQL + """
, g AS (SELECT race AS grp, count(*) AS n,
               count_if(score_text IN ('Medium', 'High')) AS positives
        FROM cohort GROUP BY race)
SELECT grp, CAST(n AS BIGINT) AS n, CAST(positives AS BIGINT) AS positives,
       round_even(10000.0 * n / (SELECT count(*) FROM cohort), 0) / 100 AS share_pct,
       round_even(10000.0 * positives / n, 0) / 100 AS outcome_rate_pct
FROM g WHERE grp IS NOT NULL
"""

DECILE_DISTRIBUTION_BY_RACE_SQL = CURRENT_COHORT_SQL + """
, g AS (SELECT race AS grp, decile_score, count(*) AS n FROM cohort
        WHERE race IS NOT NULL GROUP BY race, decile_score)
SELECT grp, decile_score, CAST(n AS BIGINT) AS n,
       round_even(10000.0 * n / sum(n) OVER (PARTITION BY grp), 0) / 100 AS pct_of_group
FROM g
"""
