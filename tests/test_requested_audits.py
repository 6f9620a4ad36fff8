"""Audits on request, untyped text files, saved models and side reports."""

import json
import os
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from equitab.plans import backfill
from equitab.sources.inference import load_untyped, read_untyped


def made_up_table(spark, n=1500):
    """Text with hundreds of levels decides the label together with the group; made up for the test."""
    r = np.random.default_rng(2)
    words, group = r.integers(0, 300, n), r.choice(["a", "b", None], n, p=[0.5, 0.4, 0.1])
    label = (words % 3 == 0) | (group == "b") & (r.random(n) < 0.3)
    rows = pd.DataFrame({"id": np.arange(n) // 2 * 5, "word": [f"w {w}" for w in words], "grp": group, "size": r.normal(0, 3, n),
                         "seen": pd.Timestamp("2020-01-01") + pd.to_timedelta(r.integers(0, 900, n), "D"), "outcome": np.where(label, "yes", "no")})
    rows.loc[::50, "size"] = np.nan
    rows.loc[::70, "outcome"] = None
    table = spark.createDataFrame(rows, "id long, word string, grp string, size double, seen timestamp, outcome string")
    return table.withColumn("size", F.nanvl("size", F.lit(None)))


def test_untyped_text(spark, tmp_path):
    """Line breaks and quotes within cells, tokens in quotes, and columns that narrowly miss a type."""
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text('n,big,x,when,"te,xt",none,mixed\n1,9223372036854775808,1,2020-01-02T03:04:05Z,"a\n""b"",",NA,1\n'
                                  '-7,1,2.5,2020-01-02T03:04:05.123456+02:00," N/A ","",2020-01-02T03:04:05Z\n', encoding="utf-8")
    (folder / "b.csv").write_text('n,big,x,when,"te,xt",none,mixed\n"null",2,1e3,N/A,NaN,null,\n', encoding="utf-8")
    table = read_untyped(spark, str(folder))
    assert [c[2] for c in table.columns] == ["bigint", "double", "double", "timestamp", "string", "string", "string"]
    assert [(c[1], c[3], c[4]) for c in table.columns] == [(1, 3, 1), (2, 3, 0), (3, 3, 0), (4, 3, 1), (5, 3, 1), (6, 3, 3), (7, 3, 1)]
    assert {r["te,xt"] for r in table.rows.collect()} == {'a\n"b",', " N/A ", None}
    found = load_untyped(spark, {"t": str(folder)}, str(tmp_path / "out"))
    assert found.count() == 7 and spark.read.parquet(str(tmp_path / "out" / "t.parquet")).exceptAll(table.rows).count() == 0


def test_backfill_leaves_nothing(spark, sf0001, tmp_path):
    models = str(tmp_path / "models")
    backfill.save_screening_models(spark, sf0001, models, trees=3, rounds=3)
    first = backfill.score_missing(spark, sf0001, models).collect()
    assert len({(r.model_name, r.subject_id) for r in first}) == len(first) > 0
    assert all(r.score is None if r.model_name == "rbf_svm" else 0 <= r.score <= 1 and (r.score == 0.5 or (r.score > 0.5) == (r.predicted_label == 1)) for r in first)
    after = tmp_path / "after"
    for name in ("screenings", "screening_features"):
        shutil.copytree(f"{sf0001}/{name}.parquet", after / f"{name}.parquet") if os.path.isdir(f"{sf0001}/{name}.parquet") else (
            after.mkdir(exist_ok=True), shutil.copy(f"{sf0001}/{name}.parquet", after / f"{name}.parquet"))
    old = spark.read.parquet(f"{sf0001}/model_predictions.parquet")
    new = spark.createDataFrame([(r.model_name, r.subject_id, "screenings") for r in first], "model_name string, subject_id long, dataset string")
    old.unionByName(new, allowMissingColumns=True).write.parquet(str(after / "model_predictions.parquet"))
    assert not backfill.score_missing(spark, str(after), models).count()
