"""Fitted models as files: their facts as JSON text, and what they hold in tables as Parquet."""

from __future__ import annotations

import inspect
import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from equitab.operators.models.base import FittedClassifier
from equitab.operators.models.boosting import FittedAdaBoost
from equitab.operators.models.kernel import FittedRFFSVM
from equitab.operators.models.linear import FittedLogistic
from equitab.operators.models.naive_bayes import FittedGaussianNB
from equitab.operators.models.neighbours import FittedNeighbours
from equitab.operators.models.trees import FittedTrees

KINDS = {kind.__name__: kind for kind in (FittedLogistic, FittedTrees, FittedNeighbours, FittedGaussianNB, FittedAdaBoost, FittedRFFSVM)}


def _pairs(value: Any) -> Any:
    """Mappings as lists of pairs, since keys in JSON are always text."""
    if isinstance(value, dict):
        return {"pairs": [[k, _pairs(v)] for k, v in value.items()]}
    return [_pairs(v) for v in value] if isinstance(value, (list, tuple)) else value


def save_model(spark: SparkSession, model: FittedClassifier, path: str) -> None:
    """Write a fitted model to a new folder."""
    facts, tables = {}, []
    for name in inspect.signature(type(model)).parameters:
        value = getattr(model, name)
        if isinstance(value, DataFrame):
            value.write.parquet(f"{path}/{name}")
            tables.append(name)
        else:
            facts[name] = _pairs(value)
    text = json.dumps({"kind": type(model).__name__, "facts": facts, "tables": tables})
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{path}/model")


def load_model(spark: SparkSession, path: str) -> FittedClassifier:
    text = spark.read.text(f"{path}/model", wholetext=True).first()[0]
    saved = json.loads(text, object_hook=lambda d: dict(d["pairs"]) if d.keys() == {"pairs"} else d)
    return KINDS[saved["kind"]](**saved["facts"], **{name: spark.read.parquet(f"{path}/{name}") for name in saved["tables"]})
