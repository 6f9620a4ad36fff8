"""How far a disparate impact could be chance: intervals from resampling persons."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.operators.fairness import attribute_rows
from equitab.plans.predictions import (
    PREDICTION_KEY, PRESET_ATTRIBUTES, current_predictions, predictions, subjects)

RATIO_KEY = ["model_name", "dataset", "attribute", "unprivileged", "privileged"]

# What one person adds to a ratio: predictions and adverse ones, in either group.
CELLS = ["n_unprivileged", "adverse_unprivileged", "n_privileged", "adverse_privileged"]


def impact(counts: np.ndarray) -> np.ndarray:
    """The ratio of adverse rates for rows of ``CELLS``; NaN where it is undefined."""
    n_u, adverse_u, n_p, adverse_p = counts.astype(float).T
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where((n_u > 0) & (adverse_p > 0), (adverse_u / n_u) / (adverse_p / n_p), np.nan)


def disparate_impact_interval(spark: SparkSession, data_dir: str, resamples: int = 1000,
                              seed: int = 42) -> DataFrame:
    """Each model's disparate impact with the 95% interval of its bootstrap over persons.

    Persons who add the same counts are alike, so they are counted first. A
    resample then draws how often each kind of person occurs, which equals drawing
    the persons themselves. There are few kinds, however many persons there are.
    """
    current = current_predictions(predictions(spark, data_dir)).select(*PREDICTION_KEY, "predicted_label")
    paired = current.join(subjects(spark, data_dir, with_person=True), ["dataset", "subject_id"])
    rows = attribute_rows(paired, PRESET_ATTRIBUTES, "dataset")
    counts = []
    for side in ("unprivileged", "privileged"):
        own = (F.col("grp") == F.col(side)) & F.col("predicted_label").isNotNull()
        counts += [F.count_if(own).alias(f"n_{side}"),
                   F.count_if(own & (F.col("predicted_label") == 1)).alias(f"adverse_{side}")]
    kinds = rows.groupBy(*RATIO_KEY, "person_id").agg(*counts).groupBy(*RATIO_KEY, *CELLS).agg(
        F.count(F.lit(1)).alias("persons"))

    def resample(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(CELLS)
        cells, persons = group[CELLS].to_numpy(), group["persons"].to_numpy()
        total = persons @ cells
        ratio = impact(total[None])[0]
        draws = np.random.default_rng(seed).multinomial(persons.sum(), persons / persons.sum(), resamples)
        drawn = impact(draws @ cells)
        drawn = drawn[~np.isnan(drawn)]
        known = len(drawn) and not np.isnan(ratio)
        lower, upper = np.quantile(drawn, [0.025, 0.975]) if known else (None, None)
        return pd.DataFrame([[*group[RATIO_KEY].iloc[0], total[0], total[2],
                              None if np.isnan(ratio) else ratio, lower, upper]])

    return kinds.groupBy(*RATIO_KEY).applyInPandas(resample, (
        "model_name string, dataset string, attribute string, unprivileged string, privileged string, "
        "n_unprivileged long, n_privileged long, disparate_impact double, lower double, upper double"))
