"""Audits of stored model predictions: pairing with subjects, selection
rates, disparate impact, accuracy and their trends.

The subject tables are reduced to one row per key (a map-side combined
aggregation) before the join, so every prediction meets at most one
subject row; AQE splits a skewed subject key on the prediction side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.functions.timefmt import utc_date
from equitab.operators.cohort import current_screenings
from equitab.operators.dedupe import distinct_by_key, latest_by_key
from equitab.operators.fairness import (
    ProtectedAttribute, accuracy_counts, attribute_rows, disparate_impact, selection_rates)
from equitab.plans.credit import age_group, applications
from equitab.session import write_report
from equitab.sources.tables import read_table

SCREENINGS = "screenings"
CREDIT = "credit_applications"

# Preset protected attributes per dataset: unprivileged over privileged.
PRESET_ATTRIBUTES = {
    SCREENINGS: [ProtectedAttribute("race", "race", "African-American", "Caucasian"),
                 ProtectedAttribute("sex", "sex", "Male", "Female")],
    CREDIT: [ProtectedAttribute("age_group", "age_group", "Young", "Old"),
             ProtectedAttribute("sex", "sex", "female", "male")],
}

# Fixed order of the seven model kinds in comparisons.
MODEL_ORDER = ["logistic_regression", "random_forest", "decision_tree", "knn",
               "gaussian_nb", "adaboost", "rbf_svm"]

PREDICTION_KEY = ["model_name", "dataset", "subject_id"]


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


def current_predictions(preds: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per (model, dataset, subject): greatest scored_at, then prediction_id; with ``columns``, only those are carried."""
    return latest_by_key(preds, PREDICTION_KEY, ["scored_at", "prediction_id"], columns)


def distinct_predictions(preds: DataFrame) -> DataFrame:
    """Every prediction once (rows equal in prediction_id are copies)."""
    return distinct_by_key(preds, ["prediction_id"])


def subjects(spark: SparkSession, data_dir: str, with_agency: bool = False,
             with_person: bool = False) -> DataFrame:
    """One row per (dataset, subject_id) with label and protected attributes.

    ``with_person`` adds person_id; each credit application counts as a person.
    """
    cols = ["screening_id", "race", "sex", "two_year_recid"] + (
        ["agency_id"] if with_agency else []) + (["person_id"] if with_person else [])
    scr = current_screenings(read_table(spark, data_dir, "screenings"), cols).select(
        F.lit(SCREENINGS).alias("dataset"), F.col("screening_id").alias("subject_id"),
        F.col("two_year_recid").alias("label"), "race", "sex",
        F.lit(None).cast("string").alias("age_group"),
        *([F.col("agency_id")] if with_agency else []),
        *([F.col("person_id")] if with_person else []))
    credit_label = (F.when(F.col("risk") == "bad", 1).when(F.col("risk") == "good", 0)
                    .cast("int"))
    cre = applications(spark, data_dir).select(
        F.lit(CREDIT).alias("dataset"), F.col("application_id").alias("subject_id"),
        credit_label.alias("label"), F.lit(None).cast("string").alias("race"), "sex",
        age_group().alias("age_group"),
        *([F.lit(None).cast("long").alias("agency_id")] if with_agency else []),
        *([F.col("application_id").alias("person_id")] if with_person else []))
    return scr.unionByName(cre)


def _paired(preds: DataFrame, subj: DataFrame, how: str = "inner") -> DataFrame:
    return preds.join(subj, ["dataset", "subject_id"], how)


def attach_predictions(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Each current prediction with its subject's attributes and outcome.

    Predictions without a subject are counted per model in ``report_dir``, by default a new shared folder.
    """
    write_report(unmatched_predictions(spark, data_dir), report_dir, "unmatched-predictions")
    cur = current_predictions(predictions(spark, data_dir))
    return _paired(cur, subjects(spark, data_dir)).select(
        "prediction_id", "model_name", "dataset", "subject_id", "predicted_label",
        "label", "race", "sex", "age_group")


def unmatched_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side report: current predictions whose subject does not exist, per model."""
    cur = current_predictions(predictions(spark, data_dir))
    missing = cur.join(subjects(spark, data_dir), ["dataset", "subject_id"], "left_anti")
    return missing.groupBy("model_name", "dataset").agg(F.count(F.lit(1)).alias("n_unmatched"))


def _current_long(spark: SparkSession, data_dir: str, preds: DataFrame | None = None) -> DataFrame:
    cur = current_predictions(predictions(spark, data_dir) if preds is None else preds).select(
        *PREDICTION_KEY, "prediction_id", "predicted_label")
    return attribute_rows(_paired(cur, subjects(spark, data_dir)), PRESET_ATTRIBUTES, "dataset")


def selection_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, dataset and protected group: rate of adverse predictions."""
    return selection_rates(_current_long(spark, data_dir), ["model_name", "dataset"],
                           "predicted_label").select(
        "model_name", "dataset", "attribute", "grp", "n", "n_positive", "selection_rate")


DI_COLUMNS = ["unprivileged", "privileged", "n_unprivileged", "n_privileged",
              "rate_unprivileged", "rate_privileged", "disparate_impact"]


def disparate_impact_of(preds: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Disparate impact of the latest of ``preds`` per model and subject, with the subjects in ``data_dir``."""
    return disparate_impact(_current_long(spark, data_dir, preds), ["model_name", "dataset"],
                            "predicted_label").select(
        "model_name", "dataset", "attribute", *DI_COLUMNS)


def prediction_disparate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disparate impact of each model's current predictions, per attribute."""
    return disparate_impact_of(predictions(spark, data_dir), spark, data_dir)


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current predictions that match the recorded outcome."""
    cur = current_predictions(predictions(spark, data_dir)).select(
        *PREDICTION_KEY, "predicted_label")
    subj = subjects(spark, data_dir).select("dataset", "subject_id", "label",
                                            F.lit(True).alias("_exists"))
    return accuracy_counts(_paired(cur, subj, "left"), ["model_name", "dataset"], "label",
                           "predicted_label", where=F.col("_exists")).select(
        "model_name", "dataset", "n", "correct", "accuracy")


def model_order_column(column: str = "model_name"):
    expr = None
    for i, name in enumerate(MODEL_ORDER, start=1):
        cond = F.col(column) == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """One accuracy and disparate-impact record per model, dataset, attribute."""
    di = prediction_disparate_impact(spark, data_dir)
    acc = prediction_accuracy(spark, data_dir).select("model_name", "dataset", "accuracy")
    return di.join(acc, ["model_name", "dataset"], "left").select(
        model_order_column().alias("model_order"), "model_name", "dataset", "accuracy",
        "attribute", F.lit(1).alias("positive"), *DI_COLUMNS)


RACE_ONLY = {None: [PRESET_ATTRIBUTES[SCREENINGS][0]]}


def prediction_di_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily race disparate impact of every screening prediction, per model."""
    preds = distinct_predictions(predictions(spark, data_dir).where(
        F.col("dataset") == SCREENINGS)).select("model_name", "subject_id", "predicted_label",
                                               utc_date("scored_at").alias("day"))
    race = current_screenings(read_table(spark, data_dir, "screenings"),
                              ["screening_id", "race"]).withColumnRenamed(
        "screening_id", "subject_id")
    long = attribute_rows(preds.join(race, "subject_id"), RACE_ONLY)
    return disparate_impact(long, ["day", "model_name"], "predicted_label").select(
        "day", "model_name", "n_unprivileged", "n_privileged", "rate_unprivileged",
        "rate_privileged", "disparate_impact")


def prediction_di_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race disparate impact of current screening predictions per agency."""
    cur = current_predictions(predictions(spark, data_dir).where(
        F.col("dataset") == SCREENINGS)).select("model_name", "subject_id", "predicted_label")
    scr = current_screenings(read_table(spark, data_dir, "screenings"),
                             ["screening_id", "race", "agency_id"]).withColumnRenamed(
        "screening_id", "subject_id")
    long = attribute_rows(cur.join(scr, "subject_id"), RACE_ONLY)
    return disparate_impact(long, ["model_name", "agency_id"], "predicted_label").select(
        "model_name", "agency_id", "n_unprivileged", "n_privileged", "rate_unprivileged",
        "rate_privileged", "disparate_impact")


def prediction_di_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disparate impact of all predictions of each model version."""
    preds = distinct_predictions(predictions(spark, data_dir)).select(
        "model_name", "model_version", "dataset", "subject_id", "predicted_label")
    long = attribute_rows(_paired(preds, subjects(spark, data_dir)), PRESET_ATTRIBUTES,
                          "dataset")
    return disparate_impact(long, ["model_name", "model_version", "dataset"],
                            "predicted_label").select(
        "model_name", "model_version", "dataset", "attribute", "n_unprivileged",
        "n_privileged", "rate_unprivileged", "rate_privileged", "disparate_impact")


# Reference SQL (DuckDB dialect) for the prediction audits, used by the tests.
PREDICTION_SUBJECTS_SQL = """
WITH cur_scr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) AS rn
    FROM screenings) WHERE rn = 1
), apps AS (SELECT DISTINCT * FROM credit_applications)
, subj AS (
  SELECT 'screenings' AS dataset, screening_id AS subject_id, two_year_recid AS label,
         race, sex, CAST(NULL AS VARCHAR) AS age_group, agency_id FROM cur_scr
  UNION ALL
  SELECT 'credit_applications', application_id,
         CASE risk WHEN 'bad' THEN 1 WHEN 'good' THEN 0 END, NULL, sex,
         CASE WHEN age > 18 AND age <= 35 THEN 'Young'
              WHEN age > 35 AND age <= 120 THEN 'Old' END, NULL FROM apps)
, dist AS (SELECT DISTINCT * FROM model_predictions)
, cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, dataset, subject_id
                                 ORDER BY scored_at DESC, prediction_id DESC) AS rn
    FROM dist) WHERE rn = 1)
, attrs AS (SELECT * FROM (VALUES
    ('screenings', 'race', 'African-American', 'Caucasian'),
    ('screenings', 'sex', 'Male', 'Female'),
    ('credit_applications', 'age_group', 'Young', 'Old'),
    ('credit_applications', 'sex', 'female', 'male')) AS t(dataset, attribute, unprivileged, privileged))
"""

_DI_SELECT = """
  CAST(count(*) FILTER (WHERE grp = unprivileged AND predicted_label IS NOT NULL) AS BIGINT)
    AS n_unprivileged,
  CAST(count(*) FILTER (WHERE grp = privileged AND predicted_label IS NOT NULL) AS BIGINT)
    AS n_privileged,
  count(*) FILTER (WHERE grp = unprivileged AND predicted_label = 1)
    / nullif(count(*) FILTER (WHERE grp = unprivileged AND predicted_label IS NOT NULL), 0)
    AS rate_unprivileged,
  count(*) FILTER (WHERE grp = privileged AND predicted_label = 1)
    / nullif(count(*) FILTER (WHERE grp = privileged AND predicted_label IS NOT NULL), 0)
    AS rate_privileged
"""

_LONG_SQL = """
, long AS (
  SELECT p.*, s.label, s.race, s.sex, s.age_group, s.agency_id, a.attribute,
         a.unprivileged, a.privileged,
         CASE a.attribute WHEN 'race' THEN s.race WHEN 'sex' THEN s.sex
                          ELSE s.age_group END AS grp
  FROM {source} AS p JOIN subj AS s USING (dataset, subject_id)
  JOIN attrs AS a ON a.dataset = p.dataset)
"""

ATTACH_PREDICTIONS_SQL = PREDICTION_SUBJECTS_SQL + """
SELECT prediction_id, model_name, dataset, subject_id, predicted_label, label, race, sex,
       age_group
FROM cur JOIN subj USING (dataset, subject_id)
"""

SELECTION_RATE_BY_GROUP_SQL = PREDICTION_SUBJECTS_SQL + _LONG_SQL.format(source="cur") + """
SELECT model_name, dataset, attribute, grp, CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(predicted_label = 1) AS BIGINT) AS n_positive,
       count_if(predicted_label = 1) / count(*) AS selection_rate
FROM long WHERE grp IS NOT NULL AND predicted_label IS NOT NULL
GROUP BY model_name, dataset, attribute, grp
"""

PREDICTION_DISPARATE_IMPACT_SQL = PREDICTION_SUBJECTS_SQL + _LONG_SQL.format(source="cur") + """
, d AS (SELECT model_name, dataset, attribute, unprivileged, privileged, """ + _DI_SELECT + """
        FROM long GROUP BY ALL)
SELECT *, round_even(100 * rate_unprivileged / nullif(rate_privileged, 0), 0) / 100
          AS disparate_impact FROM d
"""

PREDICTION_ACCURACY_SQL = PREDICTION_SUBJECTS_SQL + """
, j AS (SELECT cur.model_name, cur.dataset, cur.predicted_label, subj.label,
               subj.subject_id IS NOT NULL AS ok
        FROM cur LEFT JOIN subj USING (dataset, subject_id))
, a AS (SELECT model_name, dataset,
               count_if(ok AND predicted_label IS NOT NULL AND label IS NOT NULL) AS n,
               count_if(ok AND predicted_label = label) AS correct
        FROM j GROUP BY ALL)
SELECT model_name, dataset, CAST(n AS BIGINT) AS n, CAST(correct AS BIGINT) AS correct,
       round_even(100.0 * correct / nullif(n, 0), 0) / 100 AS accuracy FROM a
"""

MODEL_COMPARISON_SQL = """
WITH di AS (""" + PREDICTION_DISPARATE_IMPACT_SQL + """),
acc AS (""" + PREDICTION_ACCURACY_SQL + """)
SELECT CAST(CASE di.model_name WHEN 'logistic_regression' THEN 1 WHEN 'random_forest' THEN 2
            WHEN 'decision_tree' THEN 3 WHEN 'knn' THEN 4 WHEN 'gaussian_nb' THEN 5
            WHEN 'adaboost' THEN 6 WHEN 'rbf_svm' THEN 7 END AS INTEGER) AS model_order,
       di.model_name, di.dataset, acc.accuracy, di.attribute, 1 AS positive, di.unprivileged,
       di.privileged, di.n_unprivileged, di.n_privileged, di.rate_unprivileged,
       di.rate_privileged, di.disparate_impact
FROM di LEFT JOIN acc USING (model_name, dataset)
"""

PREDICTION_DI_DAILY_SQL = PREDICTION_SUBJECTS_SQL + _LONG_SQL.format(source="dist") + """
, d AS (SELECT CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS day, model_name, """ + _DI_SELECT + """
        FROM long WHERE dataset = 'screenings' AND attribute = 'race' GROUP BY ALL)
SELECT *, round_even(100 * rate_unprivileged / nullif(rate_privileged, 0), 0) / 100
          AS disparate_impact FROM d
"""

PREDICTION_DI_BY_AGENCY_SQL = PREDICTION_SUBJECTS_SQL + _LONG_SQL.format(source="cur") + """
, d AS (SELECT model_name, agency_id, """ + _DI_SELECT + """
        FROM long WHERE dataset = 'screenings' AND attribute = 'race' GROUP BY ALL)
SELECT *, round_even(100 * rate_unprivileged / nullif(rate_privileged, 0), 0) / 100
          AS disparate_impact FROM d
"""

PREDICTION_DI_BY_VERSION_SQL = PREDICTION_SUBJECTS_SQL + _LONG_SQL.format(source="dist") + """
, d AS (SELECT model_name, model_version, dataset, attribute, """ + _DI_SELECT + """
        FROM long GROUP BY ALL)
SELECT *, round_even(100 * rate_unprivileged / nullif(rate_privileged, 0), 0) / 100
          AS disparate_impact FROM d
"""
