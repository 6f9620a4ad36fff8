"""Hashed split, key checks and named loading."""

import math

import pytest
from pyspark.sql import functions as F
from equitab.plans.credit import train_test_assignment
from equitab.plans.screening_model import KeyPairingError, key_problems, pair_features
from equitab.sources.tables import load_named_dataset
from tests.conftest import data_dir


def test_split_of_prepared_credit(spark):
    rows = train_test_assignment(spark, data_dir("sf0.01"))
    n = rows.count()
    assert rows.where("is_test").count() == math.ceil(0.25 * n)
    assert rows.select("application_id").distinct().count() == n


def test_key_problems(spark):
    features = spark.createDataFrame([(1,), (2,), (2,), (5,)], "screening_id long")
    screenings = spark.createDataFrame([(1,), (2,), (3,), (3,)], "screening_id long")
    got = sorted(tuple(r) for r in key_problems(features, screenings).collect())
    assert got == [(2, "duplicate", 2), (3, "missing", 0), (5, "orphan", 1)]


def test_pairing_is_one_to_one(spark):
    m = pair_features(spark, data_dir("sf0.01"), strict=True)
    n = m.rows.count()
    assert m.rows.select("screening_id").distinct().count() == n


def test_conflicting_feature_rows_fail(spark, tmp_path):
    folder = data_dir("sf0.001")
    base = tmp_path / "tables"
    base.mkdir()
    screenings = spark.read.parquet(f"{folder}/screenings.parquet")
    screenings.write.parquet(str(base / "screenings.parquet"))
    feats = spark.read.parquet(f"{folder}/screening_features.parquet")
    one = feats.limit(1).withColumn("number_of_priors", F.col("number_of_priors") + 1)
    feats.unionByName(one).write.parquet(str(base / "screening_features.parquet"))
    with pytest.raises(KeyPairingError):
        pair_features(spark, str(base), strict=True)


@pytest.mark.parametrize("name", ["../credit_applications", "credit_applications.parquet",
                                  "Credit_Applications", "", "audit_requests", "a/b"])
def test_named_load_refuses(spark, name):
    with pytest.raises(ValueError, match="refusing"):
        load_named_dataset(spark, data_dir("sf0.001"), name)


def test_named_load_reads_whole_table(spark):
    df = load_named_dataset(spark, data_dir("sf0.001"), "credit_applications")
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/credit_applications.parquet")
    assert df.count() == raw.count()
