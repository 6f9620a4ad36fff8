"""Error, calibration and cut-off audits against pandas."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from equitab.plans import error_audits
from equitab.plans.predictions import attach_predictions
from equitab.plans.recidivism import cohort_screen
from equitab.sources.tables import SCHEMAS, read_table

COLUMNS = {"screenings": ["race", "sex"], "credit_applications": ["age_group", "sex"]}


@pytest.fixture(scope="module")
def judged(spark, sf001):
    rows = attach_predictions(spark, sf001).toPandas()
    scores = read_table(spark, sf001, "model_predictions").select("prediction_id", "score").toPandas().drop_duplicates("prediction_id")
    rows = rows.merge(scores, on="prediction_id").dropna(subset=["label"])
    parts = [rows[rows.dataset == d].assign(attribute=a, grp=rows[a]) for d, names in COLUMNS.items() for a in names]
    rows["decile"] = np.ceil(10 * rows.groupby(["model_name", "dataset"]).score.rank(method="max") / rows.groupby(["model_name", "dataset"]).score.transform("count"))
    return pd.concat(parts).dropna(subset=["grp"]).merge(rows[["prediction_id", "decile"]], on="prediction_id")


def test_error_rates(spark, sf001, judged):
    got = error_audits.prediction_error_rates_by_group(spark, sf001).toPandas().set_index(["model_name", "dataset", "attribute", "grp"])
    groups = judged.dropna(subset=["predicted_label"]).groupby(["model_name", "dataset", "attribute", "grp"])
    assert len(got) == groups.ngroups
    for key, g in groups:
        row, p, y = got.loc[key], g.predicted_label == 1, g.label == 1
        assert (row.tp, row.fp, row.tn, row.fn) == ((p & y).sum(), (p & ~y).sum(), (~p & ~y).sum(), (~p & y).sum())
        high, low = g.score[y].dropna().to_numpy()[:, None], g.score[~y].dropna().to_numpy()
        want = ((high > low) + (high == low) / 2).mean() if high.size and low.size else np.nan
        assert row.auc == pytest.approx(want, nan_ok=True)


def test_calibration(spark, sf001, judged):
    by = ["model_name", "dataset", "attribute", "grp", "decile"]
    got = error_audits.prediction_calibration_by_group(spark, sf001).toPandas().set_index(by).sort_index()
    want = judged.dropna(subset=["score"]).groupby(by).agg(n=("label", "size"), mean_score=("score", "mean"), outcome_rate=("label", "mean"))
    assert len(got) == len(want) and np.allclose(got.to_numpy(float), want.sort_index().to_numpy(float))


def test_cutoffs(spark, sf001):
    got = error_audits.risk_score_cutoff_audit(spark, sf001).toPandas().set_index(["attribute", "cutoff"])
    kept = cohort_screen(spark, sf001).select("screening_id").toPandas()
    rows = read_table(spark, sf001, "screenings").toPandas().sort_values("ingested_at").drop_duplicates("screening_id", keep="last").merge(kept)
    rows = rows[rows.decile_score.between(1, 10)].dropna(subset=["two_year_recid"])
    assert len(got) == 20
    for (attribute, cutoff), row in got.iterrows():
        flagged, again = rows.decile_score >= cutoff, rows.two_year_recid == 1
        assert row.accuracy == pytest.approx((flagged == again).mean(), abs=0.00501)
        for side in ("unprivileged", "privileged"):
            own = rows[attribute] == row[side]
            assert row[f"n_{side}"] == own.sum() and row[f"rate_{side}"] == pytest.approx(flagged[own].mean())
            assert row[f"fpr_{side}"] == pytest.approx(flagged[own & ~again].mean())
            assert row[f"fnr_{side}"] == pytest.approx((~flagged[own & again]).mean())


def save(spark, folder, name, columns, rows):
    """Write a table with its whole schema; columns that aren't given are NULL."""
    rows = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    table = spark.createDataFrame([tuple(row.get(f.name) for f in SCHEMAS[name].fields) for row in rows], SCHEMAS[name])
    table.write.parquet(str(folder / f"{name}.parquet"))


@pytest.fixture(scope="module")
def odd_rows(spark, tmp_path_factory):
    """Made-up rows: later versions, missing groups, labels, scores and model names, and an unknown subject."""
    folder, old, new = tmp_path_factory.mktemp("odd"), datetime(2020, 1, 1), datetime(2020, 1, 2)
    save(spark, folder, "credit_applications", "application_id", [])
    save(spark, folder, "screenings", "screening_id ingested_at race sex two_year_recid", [
        (1, old, "B", "F", 0), (1, new, "A", "F", 1), (1, new, "A", "F", 1), (2, new, "A", "F", 0), (3, new, "A", None, 1),
        (4, new, "A", None, 0), (5, new, None, "F", 1), (6, new, "A", "F", None)])
    save(spark, folder, "model_predictions", "prediction_id model_name dataset subject_id predicted_label score scored_at", [
        (i, model, "screenings", subject, label, score, at) for i, (model, subject, label, score, at) in enumerate([
            ("m", 1, 1, 0.9, new), ("m", 2, 0, 0.99, old), ("m", 2, 1, 0.4, new), ("m", 3, 0, 0.4, new), ("m", 4, 0, None, new),
            ("m", 5, None, 0.1, new), ("m", 6, 1, 0.5, new), ("m", 99, 1, 0.2, new), (None, 1, 1, 0.3, new), (None, 2, 0, 0.2, new)])])
    return str(folder)


def shuffles_by_score(result):
    """How often the plan that ran dealt rows out by their score."""
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sum(line.lstrip(" :+-").startswith("Exchange hashpartitioning(") and "score" in line for line in plan.splitlines())


def test_error_rates_of_odd_rows(spark, odd_rows):
    result = error_audits.prediction_error_rates_by_group(spark, odd_rows)
    got = {(r.model_name, r.attribute, r.grp): (r.tp, r.fp, r.tn, r.fn, r.auc) for r in result.collect()}
    assert got == {("m", "race", "A"): (1, 1, 1, 1, 0.75), ("m", "sex", "F"): (1, 1, 0, 0, 1.0),
                   (None, "race", "A"): (1, 0, 1, 0, None), (None, "sex", "F"): (1, 0, 1, 0, None)}
    assert shuffles_by_score(result) == 1


def test_calibration_of_odd_rows(spark, odd_rows):
    result = error_audits.prediction_calibration_by_group(spark, odd_rows)
    got = {(r.model_name, r.attribute, r.grp, r.decile): (r.n, r.mean_score, r.outcome_rate) for r in result.collect()}
    assert got == {("m", "race", "A", 8): (2, 0.4, 0.5), ("m", "race", "A", 10): (1, 0.9, 1.0), ("m", "sex", "F", 3): (1, 0.1, 1.0),
                   ("m", "sex", "F", 8): (1, 0.4, 0.0), ("m", "sex", "F", 10): (1, 0.9, 1.0)}
    assert shuffles_by_score(result) == 2  # for the ranks and for the groups
