"""Group fairness metrics over scored rows: selection rate, disparate
impact and accuracy.

``selection_rate(g) = count(group = g AND prediction = positive) / count(group = g)``
``disparate_impact = selection_rate(unprivileged) / selection_rate(privileged)``

Attributes are unpivoted into ``(attribute, grp)`` rows before one
grouped aggregation, so any number of attributes costs a single scan
and a single (map-side combined) shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitab.functions.numeric import ratio, round2, share2


@dataclass(frozen=True)
class ProtectedAttribute:
    """A protected column with one unprivileged and one privileged value."""

    name: str
    column: str
    unprivileged: str
    privileged: str


ATTRIBUTE_ITEMS_TYPE = ("array<struct<attribute:string,grp:string,"
                        "unprivileged:string,privileged:string>>")


def _attribute_items(attrs: Sequence[ProtectedAttribute]) -> Column:
    return F.array(*[F.struct(F.lit(a.name).alias("attribute"),
                              F.col(a.column).cast("string").alias("grp"),
                              F.lit(a.unprivileged).alias("unprivileged"),
                              F.lit(a.privileged).alias("privileged"))
                     for a in attrs])


def attribute_rows(df: DataFrame, attributes: Mapping[str | None, Sequence[ProtectedAttribute]],
                   dataset_col: str | None = None) -> DataFrame:
    """One row per input row and applicable attribute.

    ``attributes`` maps a dataset name to its attributes; with
    ``dataset_col`` None the single entry (key None) applies to all rows.
    Adds ``attribute``, ``grp`` (the value as text), ``unprivileged``
    and ``privileged``.
    """
    if dataset_col is None:
        items = _attribute_items(attributes[None])
    else:
        items = None
        for dataset, attrs in attributes.items():
            cond = F.col(dataset_col) == F.lit(dataset)
            items = (F.when(cond, _attribute_items(attrs)) if items is None
                     else items.when(cond, _attribute_items(attrs)))
        items = F.coalesce(items, F.array().cast(ATTRIBUTE_ITEMS_TYPE))
    return df.select("*", F.inline(items))


def count_where(condition: Column | str, rows: str | None = None) -> Column:
    """How many rows meet ``condition``; with ``rows``, that column says how many equal rows each one stands for."""
    if rows is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(F.expr(condition) if isinstance(condition, str) else condition, F.col(rows))), F.lit(0))


def selection_rates(long: DataFrame, by: Sequence[str], prediction: str,
                    positive=1) -> DataFrame:
    """Per ``by`` + attribute + non-NULL group: n, n_positive, selection_rate.

    Rows with a NULL prediction are left out.
    """
    scored = long.where(F.col("grp").isNotNull() & F.col(prediction).isNotNull())
    return (scored.groupBy(*by, "attribute", "grp")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col(prediction) == F.lit(positive)).alias("n_positive"))
                  .withColumn("selection_rate", ratio("n_positive", "n")))


def disparate_impact(long: DataFrame, by: Sequence[str], prediction: str,
                     positive=1, extra: Sequence[Column] = (), rows: str | None = None) -> DataFrame:
    """Per ``by`` + attribute: group sizes, selection rates and their ratio.

    A group's rate counts rows with a non-NULL prediction.  The ratio is
    rounded half to even to 2 decimals and is NULL when a group is empty
    or the privileged rate is 0.  ``extra`` aggregates are computed in the
    same pass.  ``rows`` names a column that says how many equal rows each
    one stands for.
    """
    has_pred = F.col(prediction).isNotNull()
    is_pos = F.col(prediction) == F.lit(positive)
    unpriv = F.col("grp") == F.col("unprivileged")
    priv = F.col("grp") == F.col("privileged")
    agg = (long.groupBy(*by, "attribute", "unprivileged", "privileged")
               .agg(count_where(unpriv & has_pred, rows).alias("n_unprivileged"),
                    count_where(priv & has_pred, rows).alias("n_privileged"),
                    count_where(unpriv & is_pos, rows).alias("_pos_u"),
                    count_where(priv & is_pos, rows).alias("_pos_p"), *extra))
    return (agg.withColumn("rate_unprivileged", ratio("_pos_u", "n_unprivileged"))
               .withColumn("rate_privileged", ratio("_pos_p", "n_privileged"))
               .withColumn("disparate_impact",
                           round2(F.try_divide(F.col("rate_unprivileged"),
                                               F.col("rate_privileged"))))
               .drop("_pos_u", "_pos_p"))


def accuracy_counts(df: DataFrame, by: Sequence[str], label: str, prediction: str,
                    where: Column | None = None) -> DataFrame:
    """Per ``by``: rows with both values known, correct rows and accuracy."""
    known = F.col(label).isNotNull() & F.col(prediction).isNotNull()
    if where is not None:
        known = known & F.coalesce(where, F.lit(False))
    return (df.groupBy(*by)
              .agg(F.count_if(known).alias("n"),
                   F.count_if(known & (F.col(label) == F.col(prediction))).alias("correct"))
              .withColumn("accuracy", share2("correct", "n")))
