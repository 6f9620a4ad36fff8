"""Distribution profiles: group shares, outcome rates, bands, levels, top-k.

Every profile is one scan with a partial (map-side) aggregation; the
denominators are window sums over the already-aggregated group rows,
so no second pass over the input is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equitab.functions.numeric import percent
from equitab.functions.values import typed_literal

GROUP_RATE_COLUMNS = ["grp", "n", "positives", "share_pct", "outcome_rate_pct"]


def group_share_rate(df: DataFrame, group_cols: Sequence[str], positive: Column,
                     within: Sequence[str] = ()) -> DataFrame:
    """Per group: rows, positive rows, share of all rows, outcome rate.

    ``share_pct`` = 100 x n / rows (of the ``within`` partition, or of
    the whole input), counting rows whose group value is NULL in the
    denominator; such rows get no output row.  ``outcome_rate_pct`` =
    100 x positives / n.  Both are rounded half to even to 2 decimals.
    """
    group_cols = list(group_cols)
    within = list(within)
    counts = (df.groupBy(*within, *[c for c in group_cols if c not in within])
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.coalesce(positive, F.lit(False))).alias("positives")))
    total = F.sum("n").over(Window.partitionBy(*within) if within else Window.partitionBy())
    keep = F.lit(True)
    for c in group_cols:
        if c not in within:
            keep = keep & F.col(c).isNotNull()
    return (counts.withColumn("_total", total)
                  .where(keep)
                  .withColumn("share_pct", percent("n", "_total"))
                  .withColumn("outcome_rate_pct", percent("positives", "n"))
                  .drop("_total"))


def band_shares(df: DataFrame, column: str, bands: Sequence[tuple[str, Column]],
                positive: Column) -> DataFrame:
    """Rows per band and positive rows per band, over all rows.

    ``bands`` are ``(label, predicate)`` pairs; predicates are
    independent, so overlapping bands are possible if asked for.  A row
    in no band still counts in the total; an empty band reports 0.
    """
    pos = F.coalesce(positive, F.lit(False))
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, (_, pred) in enumerate(bands):
        in_band = F.coalesce(pred, F.lit(False))
        aggs.append(F.count_if(in_band).alias(f"_n{i}"))
        aggs.append(F.count_if(in_band & pos).alias(f"_p{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(label).alias("band"),
                              F.col(f"_n{i}").alias("n"),
                              F.col(f"_p{i}").alias("positives"))
                     for i, (label, _) in enumerate(bands)])
    return (wide.select(F.col("_total"), F.inline(rows))
                .select("band", "n", "positives",
                        F.coalesce(percent("n", "_total"), F.lit(0.0)).alias("share_pct"),
                        F.coalesce(percent("positives", "_total"), F.lit(0.0))
                        .alias("joint_share_pct")))


def level_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each non-NULL level of each column: its rows and share of all rows.

    Levels are the stored values as text, exact.  One unpivot, one
    aggregation; the per-column total is a window over the level rows.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
        for c in columns])))
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return (counts.withColumn("_total", total)
                  .where(F.col("level").isNotNull())
                  .select("column_name", "level", "n",
                          percent("n", "_total").alias("share_pct")))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The k most frequent non-NULL values, ranked 1..k without gaps.

    Ties rank by value ascending.  The ranking runs as a distributed
    top-k (``TakeOrderedAndProject``) over the per-value counts.
    """
    counts = value_counts(df, column)
    top = counts.orderBy(F.col("n").desc(), F.col(column).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(column).asc()))
    return top.select(rank.cast("int").alias("rank"), F.col(column), F.col("n"))


def row_counts(df: DataFrame, name: str, first_column: str | None = None) -> DataFrame:
    """Rows, and non-NULL values in the first (or a named) column."""
    first = first_column or df.columns[0]
    return df.agg(F.lit(name).alias("table_name"),
                  F.count(F.lit(1)).alias("n_rows"),
                  F.count(F.col(first)).alias("n_first_non_null"))


def privilege_counts(df: DataFrame, protected: str, privileged: str,
                     unprivileged: str, target: str, positive: str) -> DataFrame:
    """Rows and positive-target rows of the privileged and unprivileged groups.

    Group values and the positive value arrive as text and are compared
    after conversion to their column's type.
    """
    ptype = df.schema[protected].dataType
    ttype = df.schema[target].dataType
    is_pos = F.coalesce(F.col(target) == typed_literal(positive, ttype), F.lit(False))
    aggs = []
    for role, value in (("privileged", privileged), ("unprivileged", unprivileged)):
        member = F.coalesce(F.col(protected) == typed_literal(value, ptype), F.lit(False))
        aggs.append(F.struct(F.lit(role).alias("role"), F.lit(value).alias("value"),
                             F.count_if(member).alias("n_rows"),
                             F.count_if(member & is_pos).alias("n_positive")))
    return df.agg(F.array(*aggs).alias("_r")).select(F.inline("_r"))


def _distinct_token(c: str, dt: T.DataType) -> Column:
    """A text token that is equal exactly when the stored values are equal."""
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(c).cast("timestamp")).cast("string")
    return F.col(c).cast("string")


def approx_distinct_counts(df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values of every column, in one pass.

    One aggregation holds a sketch of up to 2 ** ``precision`` registers per column (a standard
    error of 0.8% at 14); partial sketches keep the shuffle at one row per task.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_distinct_token(f.name, f.dataType), precision))
                      .cast(T.DoubleType()).alias(f"c{i}") for i, f in enumerate(fields)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.coalesce(F.col(f"c{i}"), F.lit(0.0)).alias("approx_distinct"))
        for i, f in enumerate(fields)])))
