"""Refreshed features, bootstrap intervals, and audits by scope or with a caller's classifier."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from equitab.operators.fairness import ProtectedAttribute
from equitab.plans.classify import gaussian_nb_classify
from equitab.plans.feature_refresh import SCREENING_FEATURE_REFRESH_SQL, screening_feature_refresh
from equitab.plans.intervals import disparate_impact_interval
from equitab.plans.predictions import attach_predictions, prediction_disparate_impact
from equitab.plans.screening_model import FEATURES, LABEL, dated_matrix
from equitab.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_for

RACE = ProtectedAttribute("race", "race", "African-American", "Caucasian")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feature_refresh(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(screening_feature_refresh(spark, path), duck_for(path), SCREENING_FEATURE_REFRESH_SQL)


def test_intervals(spark, sf001):
    """Limits equal those of a direct bootstrap that draws single persons."""
    got = disparate_impact_interval(spark, sf001).toPandas().set_index(["model_name", "dataset", "attribute"])
    known = prediction_disparate_impact(spark, sf001).toPandas().set_index(["model_name", "dataset", "attribute"])
    assert len(got) == len(known) and (got.n_unprivileged == known.n_unprivileged.reindex(got.index)).all()
    assert np.allclose(got.disparate_impact, known.disparate_impact.reindex(got.index), atol=0.00501, equal_nan=True)
    key = got[(got.n_unprivileged >= 200) & (got.n_privileged >= 200)].index[0]
    rows = attach_predictions(spark, sf001).where(
        (F.col("model_name") == key[0]) & (F.col("dataset") == key[1])).toPandas()
    if key[1] == "screenings":
        people = read_table(spark, sf001, "screenings").select("screening_id", "person_id").distinct().toPandas()
        rows = rows.merge(people, left_on="subject_id", right_on="screening_id")
    else:
        rows["person_id"] = rows.subject_id
    row, known = got.loc[key], rows.predicted_label.notna()
    cells = [(known & (rows[key[2]] == group) & (rows.predicted_label >= least)).groupby(rows.person_id).sum().to_numpy()
             for group in (row.unprivileged, row.privileged) for least in (0, 1)]
    r, ratios = np.random.default_rng(1), []
    for _ in range(2000):
        drawn = np.bincount(r.integers(0, len(cells[0]), len(cells[0])), minlength=len(cells[0]))
        n_u, adverse_u, n_p, adverse_p = (drawn @ c for c in cells)
        ratios.append(adverse_u / n_u / (adverse_p / n_p))
    want = np.quantile(ratios, [0.025, 0.975])
    assert np.abs(np.array([row.lower, row.upper]) - want).max() < 0.15 * (want[1] - want[0])


@pytest.fixture(scope="module")
def dated(spark, sf0001):
    return dated_matrix(spark, sf0001).select("screening_id", "race", "is_test", F.col(LABEL).cast("int").alias("label"), *FEATURES)
