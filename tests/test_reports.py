"""Reports and ingest jobs against reference SQL over the same tables."""

import pytest

from equitab.plans import (
    credit, ingest, predictions, recidivism)
from tests.conftest import data_dir, duck_for


def test_expected_columns(spark):
    folder = data_dir("sf0.001")
    assert recidivism.recidivism_by_race(spark, folder).columns == [
        "grp", "n", "positives", "share_pct", "outcome_rate_pct"]
    assert credit.credit_by_age(spark, folder).columns == [
        "band", "n", "positives", "share_pct", "joint_share_pct"]
    assert dict(predictions.model_comparison(spark, folder).dtypes)["model_order"] == "int"


def test_approx_level_counts_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r["column_name"]: r["approx_distinct"]
           for r in ingest.approx_level_counts(spark, folder).collect()}
    con = duck_for(folder)
    cols = [r[0] for r in con.execute("DESCRIBE screenings").fetchall()]
    assert sorted(got) == sorted(cols)
    for c in cols:
        exact = con.execute(f'SELECT count(DISTINCT "{c}") FROM screenings').fetchall()[0][0]
        if exact == 0:
            assert got[c] == 0
        else:
            assert abs(got[c] - exact) / exact <= 0.05, c
