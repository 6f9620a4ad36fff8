"""The classifier protocol shared by the audits."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitab.session import written

VECTOR_COL = "_features"


class FittedClassifier:
    """A trained model: ``score`` adds the probability of label 1, ``predict`` an int ``prediction`` column."""

    approximate = False

    def score(self, df: DataFrame) -> DataFrame:  # pragma: no cover - interface
        raise NotImplementedError

    def decide(self, df: DataFrame) -> DataFrame:
        """Add both: the prediction is 1 where the score exceeds one half."""
        return self.score(df).withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))

    def predict(self, df: DataFrame) -> DataFrame:
        return self.decide(df).drop("score")

    def describe(self) -> dict:
        """Model facts worth reporting (sizes, seeds, approximations)."""
        return {}

    def release(self) -> None:
        """Drop any data the model cached for scoring."""


class Classifier:
    """An estimator: ``fit`` trains on rows with feature and label columns."""

    name = "classifier"

    def fit(self, train: DataFrame, features: Sequence[str], label: str) -> FittedClassifier:
        raise NotImplementedError  # pragma: no cover - interface


def quoted(name: str) -> str:
    return f"`{name}`"


def vector_of(features: Sequence[str]) -> Column:
    """The feature columns as one array of doubles."""
    return F.array(*[F.col(quoted(f)).cast("double") for f in features])


def assemble(df: DataFrame, features: Sequence[str], output: str = VECTOR_COL) -> DataFrame:
    """Feature columns as one dense vector column (for Spark ML estimators)."""
    safe = {f: f"_f{i}" for i, f in enumerate(features)}
    renamed = df.withColumns({safe[f]: F.col(quoted(f)).cast("double") for f in features})
    return VectorAssembler(inputCols=list(safe.values()), outputCol=output,
                           handleInvalid="error").transform(renamed).drop(*safe.values())


def collapsed(train: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Equal rows as one: their vector ``x``, and how many of them have label 0 (``zeros``) and 1 (``ones``)."""
    return train.select(vector_of(features).alias("x"), F.col(quoted(label)).alias("_y")).groupBy("x").agg(
        F.count_if(F.col("_y") != 1).alias("zeros"), F.count_if(F.col("_y") == 1).alias("ones"))


def per_vector(rows: DataFrame, features: Sequence[str], decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows`` with the columns that ``decide`` adds to their features, computed once for each distinct vector.

    ``decide`` may give several rows a vector; each row then comes as often.
    """
    vectors = rows.select(*[F.col(quoted(f)) for f in features]).withColumn("_vector", vector_of(features)).dropDuplicates(["_vector"])
    decided = decide(written(vectors, "feature-vectors")).drop(*features)
    return rows.withColumn("_vector", vector_of(features)).join(written(decided, "decided-vectors"), "_vector").drop("_vector")


def by_label(vectors: DataFrame) -> DataFrame:
    """Collapsed rows (x, zeros, ones) with one row per label that occurs: x, label and weight."""
    labels = F.array(*[F.struct(F.lit(y).alias("label"), F.col(of).cast("double").alias("weight")) for y, of in ((0.0, "zeros"), (1.0, "ones"))])
    return vectors.select("x", F.inline(labels)).where("weight > 0")


def sparse_vectors(df: DataFrame, features: Sequence[str], levels: Mapping[str, int], output: str) -> DataFrame:
    """Add the array ``x`` as a vector, with an indicator for each level of a coded column."""
    if not levels:
        return df.withColumn(output, array_to_vector("x"))
    names = [f"_x{i}" for i in range(len(features))]
    wide = df.withColumns({name: F.get("x", F.lit(i)) for i, name in enumerate(names)})
    coded = [name for name, f in zip(names, features) if f in levels]
    largest = df.sparkSession.createDataFrame([tuple(float(levels[f] - 1) for f in features if f in levels)], coded)
    hot = OneHotEncoder(inputCols=coded, outputCols=[f"{c}_hot" for c in coded], dropLast=False).fit(largest)
    inputs = [f"{name}_hot" if name in coded else name for name in names]
    assembled = VectorAssembler(inputCols=inputs, outputCol=output).transform(hot.transform(wide))
    return assembled.select(*df.columns, output)
