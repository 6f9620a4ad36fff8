"""Credit-application reports and the credit model's feature preparation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.operators.cohort import group_filter
from equitab.operators.dedupe import distinct_by_key
from equitab.operators.encode import (
    bin_right_closed, binarize, fill_missing, indicator_specs, label_codes, learn_levels,
    one_hot_long)
from equitab.operators.profile import GROUP_RATE_COLUMNS, band_shares, group_share_rate, \
    level_shares, top_values
from equitab.operators.split import assign_test
from equitab.session import write_report
from equitab.sources.tables import read_table


def good_risk():
    """Risk assessed exactly as good (NULL is not positive)."""
    return F.col("risk") == F.lit("good")


# Age bands of the credit age report: label and inclusive bounds (no upper
# bound on the last band).
AGE_BANDS = [("18-25", 18, 25), ("26-35", 26, 35), ("36-120", 36, None)]

# Age bins of the credit model: right-closed edges and their labels.
AGE_BIN_EDGES = [18, 35, 120]
AGE_BIN_LABELS = ["Young", "Old"]

# Columns profiled in the credit level report.
PROFILED_COLUMNS = ["sex", "job", "housing", "saving_accounts", "checking_account",
                    "purpose", "risk"]

# Columns filled with the missing-value token before encoding.
FILLED_COLUMNS = ["saving_accounts", "checking_account"]

# Encoded credit columns and the prefixes of their indicator names.
ONE_HOT_PREFIXES = {
    "purpose": "Purpose",
    "sex": "Sex",
    "housing": "Housing",
    "saving_accounts": "Savings",
    "risk": "Risk",
    "checking_account": "Check",
}

# Numeric columns that enter the credit model as they are.
NUMERIC_FEATURES = ["job", "credit_amount", "duration"]


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per application_id (repeated rows are exact copies)."""
    return distinct_by_key(read_table(spark, data_dir, "credit_applications"),
                           ["application_id"])


def credit_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sex group's share of applications and its good-risk rate."""
    apps = applications(spark, data_dir).select("sex", "risk")
    return (group_share_rate(apps, ["sex"], good_risk()).withColumnRenamed("sex", "grp")
            .select(*GROUP_RATE_COLUMNS))


def age_band_predicates(column: str = "age", bands=AGE_BANDS):
    out = []
    for label, lo, hi in bands:
        pred = F.col(column) >= F.lit(lo)
        if hi is not None:
            pred = pred & (F.col(column) <= F.lit(hi))
        out.append((label, pred))
    return out


def credit_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of applications per age band and each band's joint good-risk share."""
    apps = applications(spark, data_dir).select("age", "risk")
    return band_shares(apps, "age", age_band_predicates(), good_risk())


def column_level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every level of every categorical column, with count and share."""
    return level_shares(applications(spark, data_dir).select(*PROFILED_COLUMNS),
                        PROFILED_COLUMNS)


def top_purposes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent purposes, ranked by count then name."""
    return top_values(applications(spark, data_dir).select("purpose"), "purpose", k)


# Group values of the typed filter report, as a caller would send them.
TYPED_FILTER_VALUES = [("sex", "female"), ("job", "2")]


def typed_group_filter(spark: SparkSession, data_dir: str,
                       values=tuple(TYPED_FILTER_VALUES)) -> DataFrame:
    """Applications matching text group values read in their column's type."""
    return group_filter(applications(spark, data_dir), list(values)).select(
        "application_id", "sex", "job")


def credit_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Savings and checking with NULL turned into the missing token."""
    return fill_missing(applications(spark, data_dir), FILLED_COLUMNS).select(
        "application_id", *FILLED_COLUMNS)


def age_group(column: str = "age"):
    return bin_right_closed(column, AGE_BIN_EDGES, AGE_BIN_LABELS)


def age_group_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Young/Old right-closed age bins and their codes (Old 0, Young 1)."""
    apps = applications(spark, data_dir)
    return apps.select("application_id", "age", age_group().alias("age_cat")).withColumn(
        "age_code", label_codes("age_cat", AGE_BIN_LABELS))


def binarize_target(spark: SparkSession, data_dir: str, target: str = "risk",
                    positive: str | None = None) -> DataFrame:
    """0/1 label from the risk column; positive defaults to the highest level."""
    labelled, _ = binarize(applications(spark, data_dir), target, positive)
    return labelled.select("application_id", "positive", "label")


def credit_indicator_specs(filled: DataFrame):
    levels = learn_levels(filled, list(ONE_HOT_PREFIXES))
    return indicator_specs(levels, ONE_HOT_PREFIXES, keep_first=["risk"])


def credit_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of the six categorical credit columns, long form."""
    filled = fill_missing(applications(spark, data_dir), FILLED_COLUMNS)
    return one_hot_long(filled, "application_id", credit_indicator_specs(filled))


def prepared() -> Column:
    """Whether an application enters the model: age group and risk are known."""
    return F.coalesce(age_group().isNotNull() & F.col("risk").isin("good", "bad"), F.lit(False))


@dataclass
class PreparedCredit:
    """Model input for the credit audit.

    ``rows`` holds one row per kept application with its features as
    columns (``age_code`` among them), ``label`` (1 = bad risk) and the
    protected ``sex``; ``features`` names the feature columns in order.
    ``n_excluded`` counts applications left out for an unknown age group
    or risk.
    """

    rows: DataFrame
    features: list[str]
    excluded: DataFrame

    @property
    def n_excluded(self) -> int:
        return self.excluded.count()


def prepare_credit(apps: DataFrame) -> PreparedCredit:
    """Fill, encode and bin the credit columns; label bad risk.

    Category levels are learned over all applications, kept or not.
    Indicator names can hold spaces or slashes; refer to them with
    backticks.
    """
    filled = fill_missing(apps, FILLED_COLUMNS)
    specs = [s for s in credit_indicator_specs(filled) if s[0] != "risk"]
    coded = filled.withColumn("age_code", label_codes(age_group(), AGE_BIN_LABELS))
    keep = prepared()
    label = F.when(F.col("risk") == "bad", 1).otherwise(0).cast("int")
    feature_cols = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
    feature_cols.append(F.col("age_code").cast("double").alias("age_code"))
    feature_cols += [F.coalesce((F.col(c).cast("string") == F.lit(level)).cast("double"),
                                F.lit(0.0)).alias(name) for c, level, name in specs]
    names = NUMERIC_FEATURES + ["age_code"] + [name for _, _, name in specs]
    rows = coded.where(keep).select(
        "application_id", "applied_at", "age", "sex", label.alias("label"), *feature_cols)
    return PreparedCredit(rows=rows, features=names, excluded=coded.where(~keep))


def credit_feature_matrix(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Credit model input in long form: (application, feature, value, label).

    The number of applications left out (``n_excluded``) goes to ``report_dir``, by default a new shared folder.
    """
    prep = prepare_credit(applications(spark, data_dir))
    write_report(prep.excluded.agg(F.count(F.lit(1)).alias("n_excluded")), report_dir, "excluded-applications")
    items = F.array(*[F.struct(F.lit(name).alias("feature"),
                               F.col(f"`{name}`").cast("double").alias("value"))
                      for name in prep.features])
    return prep.rows.select("application_id", F.inline(items), "label").select(
        "application_id", "feature", "value", "label")


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 75/25 split of the kept applications, seed 42."""
    kept = applications(spark, data_dir).where(prepared()).select("application_id")
    return assign_test(kept, "application_id", 0.25, 42).select("application_id", "is_test")


# Reference SQL (DuckDB dialect) for the credit reports, used by the tests.
APPLICATIONS_SQL = """
WITH apps AS (SELECT DISTINCT * FROM credit_applications)
"""

CREDIT_BY_SEX_SQL = APPLICATIONS_SQL + """
, g AS (SELECT sex AS grp, count(*) AS n, count_if(risk = 'good') AS positives
        FROM apps GROUP BY sex)
SELECT grp, CAST(n AS BIGINT) AS n, CAST(positives AS BIGINT) AS positives,
       round_even(10000.0 * n / (SELECT count(*) FROM apps), 0) / 100 AS share_pct,
       round_even(10000.0 * positives / n, 0) / 100 AS outcome_rate_pct
FROM g WHERE grp IS NOT NULL
"""

CREDIT_BY_AGE_SQL = APPLICATIONS_SQL + """
, b AS (
  SELECT '18-25' AS band, count_if(age BETWEEN 18 AND 25) AS n,
         count_if(age BETWEEN 18 AND 25 AND risk = 'good') AS positives, count(*) AS total FROM apps
  UNION ALL
  SELECT '26-35', count_if(age > 25 AND age <= 35),
         count_if(age > 25 AND age <= 35 AND risk = 'good'), count(*) FROM apps
  UNION ALL
  SELECT '36-120', count_if(age > 35), count_if(age > 35 AND risk = 'good'), count(*) FROM apps)
SELECT band, CAST(n AS BIGINT) AS n, CAST(positives AS BIGINT) AS positives,
       coalesce(round_even(10000.0 * n / nullif(total, 0), 0) / 100, 0) AS share_pct,
       coalesce(round_even(10000.0 * positives / nullif(total, 0), 0) / 100, 0) AS joint_share_pct
FROM b
"""

COLUMN_LEVEL_SHARES_SQL = APPLICATIONS_SQL + """
, long AS (
  SELECT 'sex' AS column_name, sex AS level FROM apps
  UNION ALL SELECT 'job', CAST(job AS VARCHAR) FROM apps
  UNION ALL SELECT 'housing', housing FROM apps
  UNION ALL SELECT 'saving_accounts', saving_accounts FROM apps
  UNION ALL SELECT 'checking_account', checking_account FROM apps
  UNION ALL SELECT 'purpose', purpose FROM apps
  UNION ALL SELECT 'risk', risk FROM apps)
SELECT column_name, level, CAST(count(*) AS BIGINT) AS n,
       round_even(10000.0 * count(*) / (SELECT count(*) FROM apps), 0) / 100 AS share_pct
FROM long WHERE level IS NOT NULL GROUP BY column_name, level
"""

TOP_PURPOSES_SQL = APPLICATIONS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, purpose) AS INTEGER) AS rank,
       purpose, CAST(count(*) AS BIGINT) AS n
FROM apps WHERE purpose IS NOT NULL GROUP BY purpose
ORDER BY rank LIMIT 3
"""

TYPED_GROUP_FILTER_SQL = APPLICATIONS_SQL + """
SELECT application_id, sex, job FROM apps
WHERE sex = 'female' AND job = TRY_CAST('2' AS INTEGER)
"""

CREDIT_FILL_MISSING_SQL = APPLICATIONS_SQL + """
SELECT application_id, coalesce(saving_accounts, 'no_inf') AS saving_accounts,
       coalesce(checking_account, 'no_inf') AS checking_account
FROM apps
"""

AGE_GROUP_CODES_SQL = APPLICATIONS_SQL + """
, c AS (SELECT application_id, age,
          CASE WHEN age > 18 AND age <= 35 THEN 'Young'
               WHEN age > 35 AND age <= 120 THEN 'Old' END AS age_cat FROM apps)
SELECT application_id, age, age_cat,
       CAST(CASE age_cat WHEN 'Old' THEN 0 WHEN 'Young' THEN 1 END AS INTEGER) AS age_code
FROM c
"""

BINARIZE_TARGET_SQL = APPLICATIONS_SQL + """
SELECT application_id, (SELECT max(risk) FROM apps) AS positive,
       CAST(CASE WHEN risk IS NULL THEN NULL
                 WHEN risk = (SELECT max(risk) FROM apps) THEN 1 ELSE 0 END AS INTEGER) AS label
FROM apps
"""

CREDIT_ONE_HOT_SQL = APPLICATIONS_SQL + """
, filled AS (SELECT application_id, purpose, sex, housing, risk,
                    coalesce(saving_accounts, 'no_inf') AS saving_accounts,
                    coalesce(checking_account, 'no_inf') AS checking_account FROM apps)
, long AS (
  SELECT application_id, 'purpose' AS c, 'Purpose' AS prefix, purpose AS v FROM filled
  UNION ALL SELECT application_id, 'sex', 'Sex', sex FROM filled
  UNION ALL SELECT application_id, 'housing', 'Housing', housing FROM filled
  UNION ALL SELECT application_id, 'saving_accounts', 'Savings', saving_accounts FROM filled
  UNION ALL SELECT application_id, 'risk', 'Risk', risk FROM filled
  UNION ALL SELECT application_id, 'checking_account', 'Check', checking_account FROM filled)
, levels AS (
  SELECT c, prefix, v AS level,
         row_number() OVER (PARTITION BY c ORDER BY v COLLATE "binary") AS pos
  FROM (SELECT DISTINCT c, prefix, v FROM long WHERE v IS NOT NULL))
SELECT l.application_id, lv.prefix || '_' || lv.level AS feature,
       CAST(coalesce(l.v = lv.level, false) AS INTEGER) AS value
FROM long AS l JOIN levels AS lv ON l.c = lv.c
WHERE lv.pos > 1 OR lv.c = 'risk'
"""

CREDIT_FEATURE_MATRIX_SQL = APPLICATIONS_SQL + """
, filled AS (
  SELECT application_id, job, credit_amount, duration, risk, purpose, sex, housing,
         coalesce(saving_accounts, 'no_inf') AS saving_accounts,
         coalesce(checking_account, 'no_inf') AS checking_account,
         CASE WHEN age > 18 AND age <= 35 THEN 1 WHEN age > 35 AND age <= 120 THEN 0 END
           AS age_code
  FROM apps)
, long AS (
  SELECT application_id, 'purpose' AS c, 'Purpose' AS prefix, purpose AS v FROM filled
  UNION ALL SELECT application_id, 'sex', 'Sex', sex FROM filled
  UNION ALL SELECT application_id, 'housing', 'Housing', housing FROM filled
  UNION ALL SELECT application_id, 'saving_accounts', 'Savings', saving_accounts FROM filled
  UNION ALL SELECT application_id, 'checking_account', 'Check', checking_account FROM filled)
, levels AS (
  SELECT c, prefix, v AS level,
         row_number() OVER (PARTITION BY c ORDER BY v COLLATE "binary") AS pos
  FROM (SELECT DISTINCT c, prefix, v FROM long WHERE v IS NOT NULL))
, kept AS (
  SELECT *, CAST(CASE risk WHEN 'bad' THEN 1 ELSE 0 END AS INTEGER) AS label FROM filled
  WHERE age_code IS NOT NULL AND risk IN ('good', 'bad'))
SELECT application_id, 'job' AS feature, CAST(job AS DOUBLE) AS value, label FROM kept
UNION ALL SELECT application_id, 'credit_amount', CAST(credit_amount AS DOUBLE), label FROM kept
UNION ALL SELECT application_id, 'duration', CAST(duration AS DOUBLE), label FROM kept
UNION ALL SELECT application_id, 'age_code', CAST(age_code AS DOUBLE), label FROM kept
UNION ALL
SELECT k.application_id, lv.prefix || '_' || lv.level,
       CAST(coalesce(l.v = lv.level, false) AS DOUBLE), k.label
FROM kept AS k JOIN long AS l USING (application_id) JOIN levels AS lv ON l.c = lv.c
WHERE lv.pos > 1
"""
