"""Hand-checkable cases on a twelve-row table built by the test."""

import pytest
from pyspark.sql import functions as F

from equitab.operators.cohort import exclusion_predicate, group_filter
from equitab.operators.encode import (
    bin_right_closed, fill_missing, indicator_specs, learn_levels, one_hot_long)
from equitab.operators.fairness import (
    ProtectedAttribute, accuracy_counts, attribute_rows, disparate_impact)
from equitab.operators.profile import band_shares, group_share_rate, privilege_counts
from equitab.plans.credit import AGE_BIN_EDGES, AGE_BIN_LABELS, age_band_predicates

ROWS = [
    (1, "male", 18, "little", 1, 1, False),
    (2, "male", 25, None, 1, 0, True),
    (3, "male", 26, "rich", 0, 0, False),
    (4, "male", 35, "little", 0, 0, True),
    (5, "male", 36, None, 1, 1, False),
    (6, "male", 120, "rich", 0, 0, False),
    (7, "female", 17, "little", 1, 1, False),
    (8, "female", 25, "little", 0, 1, False),
    (9, "female", 40, None, 1, 1, True),
    (10, "female", 121, "rich", 0, 0, False),
    (11, None, 30, "little", 1, 0, False),
    (12, "other", None, "rich", 0, 0, False),
]
SCHEMA = ("row_id long, sex string, age int, savings string, label int, prediction int, "
          "is_test boolean")


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_exclusion_keeps_nulls(edge):
    kept = edge.where(exclusion_predicate({"savings": "rich"}))
    assert kept.count() == 8
    assert kept.where(F.col("savings").isNull()).count() == 3


def test_group_shares(edge):
    rows = {r["sex"]: r["share_pct"] for r in
            group_share_rate(edge, ["sex"], F.col("label") == 1).collect()}
    assert rows == {"male": 50.0, "female": 33.33, "other": 8.33}


def test_bands(edge):
    got = {r["band"]: (r["share_pct"], r["joint_share_pct"]) for r in
           band_shares(edge, "age", age_band_predicates(), F.col("label") == 1).collect()}
    assert got == {"18-25": (25.0, 16.67), "26-35": (25.0, 8.33), "36-120": (33.33, 16.67)}


def test_privilege_counts(edge):
    got = {r["role"]: r["n_positive"] for r in
           privilege_counts(edge, "sex", "male", "female", "label", "1").collect()}
    assert got == {"privileged": 3, "unprivileged": 2}


def test_disparate_impact_and_empty_privileged(edge):
    attrs = {None: [ProtectedAttribute("sex", "sex", "female", "male"),
                    ProtectedAttribute("sex_other", "sex", "male", "other")]}
    got = {r["attribute"]: r for r in
           disparate_impact(attribute_rows(edge, attrs), [], "prediction").collect()}
    assert got["sex"]["disparate_impact"] == 2.25
    assert got["sex_other"]["disparate_impact"] is None
    assert got["sex_other"]["rate_privileged"] == 0.0


def test_accuracy_on_test_rows(edge):
    row = accuracy_counts(edge, [], "label", "prediction", where=F.col("is_test")).first()
    assert (row["n"], row["correct"], row["accuracy"]) == (3, 2, 0.67)


def test_fill_then_one_hot(edge):
    filled = fill_missing(edge, ["savings"])
    levels = learn_levels(filled, ["savings"], 64)
    assert levels["savings"] == ["little", "no_inf", "rich"]
    long = one_hot_long(filled, "row_id", indicator_specs(levels, {"savings": "Savings"}))
    sums = {r["feature"]: r["s"] for r in
            long.groupBy("feature").agg(F.sum("value").alias("s")).collect()}
    assert sums == {"Savings_no_inf": 3, "Savings_rich": 4}


def test_right_closed_bins(edge):
    got = {r["b"]: r["n"] for r in edge.select(
        bin_right_closed("age", AGE_BIN_EDGES, AGE_BIN_LABELS).alias("b"))
        .groupBy("b").count().withColumnRenamed("count", "n").collect()}
    assert got == {"Young": 5, "Old": 3, None: 4}


def test_typed_filter_converts_text(edge):
    assert group_filter(edge, [("age", "25")]).count() == 2
    assert group_filter(edge, [("age", "25.5")]).count() == 0
    assert group_filter(edge, [("sex", "male "), ("age", "25")]).count() == 0


def test_learn_levels_refuses_wide_columns(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 3)
    with pytest.raises(ValueError, match="'x'"):
        learn_levels(df, ["x"], 64)
    levels = learn_levels(df, ["id"], 200)["id"]
    assert levels[:3] == ["0", "1", "2"] and levels[-1] == "99"  # numeric, not text, order
