"""Screening classifiers on the preset date split, and their model facts.

Input rows are the screening feature matrix; training rows are those
screened before 2014-07-01 UTC.  Each classify job fits on the training
rows and scores every row, returning ``row_id, is_test, label,
prediction``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.operators.models import (
    DecisionTreeClassifier, GaussianNaiveBayes, LogisticRegressionClassifier, NearestNeighbours,
    RandomFourierSVM, RandomForestClassifier, RealAdaBoost)
from equitab.operators.models.kernel import scaling_stats
from equitab.plans.screening_model import FEATURES, LABEL, dated_matrix
from equitab.session import write_report, written

CLASSIFY_COLUMNS = ["row_id", "is_test", "label", "prediction"]


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return dated_matrix(spark, data_dir).select(
        "screening_id", "is_test", F.col(LABEL).cast("int").alias("label"), *FEATURES)


def classify(spark: SparkSession, data_dir: str, estimator, report_dir: str | None = None) -> DataFrame:
    """Fit ``estimator`` on the training rows and score every row.

    Facts about the model, such as whether and how a kernel was approximated, go to
    ``report_dir``, by default a new shared folder.
    """
    rows = written(_prepared(spark, data_dir), "classified-rows")
    model = estimator.fit(rows.where(~F.col("is_test")), FEATURES, "label")
    facts = [(estimator.name, bool(model.approximate), json.dumps(model.describe()))]
    write_report(spark.createDataFrame(facts, "model string, approximate boolean, facts string"), report_dir, "model-facts")
    return model.predict(rows).select(F.col("screening_id").alias("row_id"), "is_test",
                                      "label", "prediction")



def logistic_regression_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1), every screening scored."""
    return classify(spark, data_dir, LogisticRegressionClassifier(C=1.0))


def random_forest_classify(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """100-tree Gini random forest, sqrt feature sampling, fixed seed."""
    return classify(spark, data_dir, RandomForestClassifier(trees=trees, seed=42))


def decision_tree_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fully grown Gini decision tree."""
    return classify(spark, data_dir, DecisionTreeClassifier(seed=42))


def gaussian_nb_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes with variance smoothing 1e-9."""
    return classify(spark, data_dir, GaussianNaiveBayes())


def adaboost_classify(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """Real AdaBoost over decision stumps, 100 rounds."""
    return classify(spark, data_dir, RealAdaBoost(rounds=rounds, seed=0))


def rbf_svm_classify(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """RBF-kernel SVM (gamma = 1/11, C = 1) via random Fourier features."""
    return classify(spark, data_dir, RandomFourierSVM(C=1.0, components=256, seed=42), report_dir)


def screening_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three nearest neighbours on the screening features (exact)."""
    return classify(spark, data_dir, NearestNeighbours(key="screening_id", k=3))


def logistic_regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and intercept of the L2 logistic regression on training rows."""
    rows = _prepared(spark, data_dir)
    model = LogisticRegressionClassifier(C=1.0).fit(rows.where(~F.col("is_test")), FEATURES,
                                                    "label")
    return spark.createDataFrame(model.coefficients(), "feature string, coefficient double")


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature mean, population deviation and divisor over training rows."""
    rows = _prepared(spark, data_dir).where(~F.col("is_test"))
    return spark.createDataFrame(scaling_stats(rows, FEATURES),
                                 "feature string, mean double, std_pop double, scale double")


# Reference SQL (DuckDB dialect) for the standardization statistics.
FEATURE_SCALING_STATS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY screening_id ORDER BY ingested_at DESC) AS rn
    FROM screenings) WHERE rn = 1
), cohort AS (
  SELECT * FROM cur
  WHERE days_b_screening_arrest BETWEEN -30 AND 30 AND is_recid IS DISTINCT FROM -1
    AND c_charge_degree IS DISTINCT FROM 'O' AND score_text IS DISTINCT FROM 'N/A'
), train AS (
  SELECT f.* EXCLUDE (screening_id, two_yr_recidivism)
  FROM cohort AS c JOIN (SELECT DISTINCT * FROM screening_features) AS f USING (screening_id)
  WHERE c.screening_date < TIMESTAMPTZ '2014-07-01 00:00:00+00'
), long AS (UNPIVOT train ON COLUMNS(*) INTO NAME feature VALUE x)
SELECT feature, avg(x) AS mean, stddev_pop(x) AS std_pop,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM long GROUP BY feature
"""
