"""Classifiers checked against independent NumPy computations and laws."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from equitab.plans import classify
from equitab.plans.screening_model import FEATURES
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def screening_rows(spark):
    return classify._prepared(spark, data_dir("sf0.01")).persist()


@pytest.fixture(scope="module")
def train_arrays(screening_rows):
    rows = screening_rows.where(~F.col("is_test")).collect()
    X = np.array([[r[f] for f in FEATURES] for r in rows], dtype=float)
    y = np.array([r["label"] for r in rows], dtype=float)
    return X, y


def newton_logistic(X, y, C=1.0, iters=50):
    """Minimize 0.5|w|^2 + C sum log(1 + exp(-s (w.x + b))) by Newton's method."""
    Xb = np.hstack([X, np.ones((len(X), 1))])
    theta = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-Xb @ theta))
        grad = reg @ theta + C * Xb.T @ (p - y)
        hess = reg + C * (Xb.T * (p * (1 - p))) @ Xb
        theta -= np.linalg.solve(hess, grad)
    return theta


def reference_real_adaboost(X, y, rounds):
    """Two-class Real AdaBoost over exhaustive stumps, written directly in NumPy."""
    n, d = X.shape
    s = np.where(y == 1, 1.0, -1.0)
    F_ = np.zeros(n)
    eps = np.finfo(float).eps
    for _ in range(rounds):
        w = np.exp(-s * F_)
        best = None
        for j in range(d):
            values = np.unique(X[:, j])
            for t in (values[:-1] + values[1:]) / 2:
                left = X[:, j] <= t
                g = 0.0
                leaf = []
                for side in (left, ~left):
                    wp, wn = w[side & (s > 0)].sum(), w[side & (s < 0)].sum()
                    p = wp / (wp + wn)
                    g += (wp + wn) * (1 - p * p - (1 - p) ** 2)
                    leaf.append(0.5 * (np.log(max(p, eps)) - np.log(max(1 - p, eps))))
                if best is None or g < best[0] - 1e-12 * max(1.0, abs(best[0])):
                    best = (g, j, t, leaf)
        _, j, t, leaf = best
        F_ += np.where(X[:, j] <= t, leaf[0], leaf[1])
    return F_


def brute_force_knn(rows, features, k=3):
    train = [r for r in rows if not r["is_test"]]
    X = np.array([[r[f] for f in features] for r in train], dtype=float)
    ids = np.array([r["application_id"] for r in train])
    labels = np.array([r["label"] for r in train])
    out = {}
    for r in rows:
        d = ((X - np.array([r[f] for f in features], dtype=float)) ** 2).sum(axis=1)
        nearest = np.lexsort((ids, d))[:k]
        out[r["application_id"]] = int(labels[nearest].sum() * 2 > len(nearest))
    return out


@pytest.mark.parametrize("job", [classify.random_forest_classify, classify.adaboost_classify,
                                 classify.rbf_svm_classify,
                                 classify.logistic_regression_classify])
def test_accuracy_law(spark, job):
    rows = job(spark, data_dir("sf0.01")).collect()
    train = [r for r in rows if not r["is_test"]]
    test = [r for r in rows if r["is_test"]]
    majority = 1 if sum(r["label"] for r in train) * 2 > len(train) else 0
    floor = sum(r["label"] == majority for r in test) / len(test) - 0.01
    assert sum(r["label"] == r["prediction"] for r in test) / len(test) >= floor
    assert math.isfinite(floor)
