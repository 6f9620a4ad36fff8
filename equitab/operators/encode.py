"""Feature preparation: missing-as-category, one-hot encodings, bins, labels.

Category levels are learned in one aggregation and brought to the driver
only after their number has been checked, so an accidentally continuous
column fails fast instead of producing one indicator per row.  The
encodings themselves are projections with literal levels (no join, no
UDF), in long form ``(key, feature, value)`` so that the width of the
output never depends on the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equitab.session import written

# Token that stands for "value not informed" once missing becomes a category.
MISSING_TOKEN = "no_inf"


def fill_missing(df: DataFrame, columns: Sequence[str], token: str = MISSING_TOKEN) -> DataFrame:
    """Replace NULL by ``token`` in the given columns (cast to text first)."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(token))
                           for c in columns})


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def learn_levels(df: DataFrame, columns: Sequence[str], max_levels: int | None = None) -> dict[str, list]:
    """Sorted distinct non-NULL values of each column.

    Numbers sort by value, text by code point.  A column with more than
    ``max_levels`` values, if given, raises an error naming it.  The distinct
    values stay distributed until their number per column has been
    checked, so a very wide column is refused before anything is
    gathered on the driver.
    """
    columns = list(columns)
    if not columns:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"),
                 (F.col(c).cast("double") if _is_numeric(types[c])
                  else F.lit(None).cast("double")).alias("x"))
        for c in columns]))).where(F.col("v").isNotNull()).distinct()
    long = long.persist()
    try:
        sizes = {r["c"]: r["n"] for r in long.groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
        for c in columns:
            if max_levels is not None and sizes.get(c, 0) > max_levels:
                raise ValueError(f"column {c!r} has {sizes[c]} levels, more than the limit of "
                                 f"{max_levels}; bin it or pass it through as a number")
        rows = long.collect()
    finally:
        long.unpersist()
    found: dict[str, list] = {c: [] for c in columns}
    for row in rows:
        found[row["c"]].append((row["x"], row["v"]))
    levels = {}
    for c in columns:
        if max_levels is not None and len(found[c]) > max_levels:
            raise ValueError(f"column {c!r} has {len(found[c])} levels, "
                             f"more than the limit of {max_levels}")
        if _is_numeric(types[c]):
            levels[c] = [v for _, v in sorted(found[c], key=lambda t: t[0])]
        else:
            levels[c] = sorted(v for _, v in found[c])
    return levels


def indicator_specs(levels: Mapping[str, list], prefixes: Mapping[str, str],
                    keep_first: Sequence[str] = (), sep: str = "_") -> list[tuple[str, str, str]]:
    """``(column, level, feature_name)`` for each indicator to emit.

    The lowest level of each column is dropped (it is implied by all
    others being 0) unless the column is listed in ``keep_first``.
    """
    specs = []
    for column, prefix in prefixes.items():
        lv = list(levels[column])
        if column not in keep_first:
            lv = lv[1:]
        specs.extend((column, level, f"{prefix}{sep}{level}") for level in lv)
    return specs


def indicator_columns(specs: Sequence[tuple[str, str, str]]) -> list[Column]:
    """One 0/1 column per indicator; a NULL value gives 0."""
    return [F.coalesce((F.col(c).cast("string") == F.lit(level)).cast("int"), F.lit(0))
            .alias(name) for c, level, name in specs]


def one_hot_long(df: DataFrame, key: str, specs: Sequence[tuple[str, str, str]],
                 value_type: str = "int") -> DataFrame:
    """Long form ``(key, feature, value)``: every indicator of every row."""
    if not specs:
        return df.select(key, F.lit(None).cast("string").alias("feature"),
                         F.lit(None).cast(value_type).alias("value")).where(F.lit(False))
    items = F.array(*[F.struct(F.lit(name).alias("feature"),
                               F.coalesce((F.col(c).cast("string") == F.lit(level)),
                                          F.lit(False)).cast(value_type).alias("value"))
                      for c, level, name in specs])
    return df.select(F.col(key), F.inline(items))


def encode_all_sparse(df: DataFrame, key: str, columns: Sequence[str],
                      max_levels: int = 64) -> DataFrame:
    """Indicators ``column_new_level`` for every column, lowest level dropped.

    Sparse long form: one ``(key, feature)`` row per indicator equal to
    1.  A column with a single level yields nothing.
    """
    levels = learn_levels(df, columns, max_levels)
    items = []
    for c in columns:
        lv = levels[c]
        if len(lv) < 2:
            continue
        text = F.col(c).cast("string")
        items.append(F.when(F.col(c).isNotNull() & (text != F.lit(lv[0])),
                            F.concat(F.lit(f"{c}_new_"), text)))
    if not items:
        return df.select(key, F.lit(None).cast("string").alias("feature")).where(F.lit(False))
    return (df.select(F.col(key), F.explode(F.filter(F.array(*items), lambda x: x.isNotNull()))
                      .alias("feature")))


def bin_right_closed(column: str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed bin ``(edges[i], edges[i+1]]``; NULL outside."""
    c = F.col(column)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def label_codes(column: Column | str, labels: Sequence[str]) -> Column:
    """Code 0..k-1 of each label in sorted label order; NULL otherwise."""
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for code, label in enumerate(sorted(labels)):
        cond = c == F.lit(label)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def binarize(df: DataFrame, target: str, positive: str | None = None) -> tuple[DataFrame, Column]:
    """Add ``positive`` and ``label`` columns for a categorical target.

    By default the positive value is the highest non-NULL level in
    code-point order, found by a scalar subquery so the plan stays lazy.
    label is 1 for the positive value, 0 for any other non-NULL value
    and NULL for a NULL target.
    """
    if positive is None:
        pos = df.select(F.max(F.col(target).cast("string"))).scalar()
    else:
        pos = F.lit(positive)
    text = F.col(target).cast("string")
    label = F.when(text.isNull(), F.lit(None)).when(text == pos, F.lit(1)).otherwise(F.lit(0))
    return df.withColumns({"positive": pos, "label": label.cast("int")}), pos


def code_levels(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, dict[str, int]]:
    """Replace text columns by whole codes of their sorted levels, NULL being the first one; also gives each column's number of levels.

    The levels stay on the cluster: each column is joined with its own, which Spark sends out only if they are few.
    """
    if not columns:
        return df, {}
    text = lambda c: F.coalesce(F.concat(F.lit("="), F.col(f"`{c}`").cast("string")), F.lit(""))
    found = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), text(c).alias("level")) for c in columns]))).distinct()
    code = F.row_number().over(Window.partitionBy("name").orderBy("level")) - 1
    codes = written(found.withColumn("code", code), "levels")
    sizes = dict(codes.groupBy("name").count().collect())
    for c in columns:
        one = codes.where(F.col("name") == c).select(F.col("level").alias("_level"), F.col("code").alias("_code"))
        df = df.withColumn("_level", text(c)).join(one, "_level").withColumn(c, F.col("_code")).drop("_level", "_code")
    return df, sizes


@dataclass
class FeatureTable:
    """``rows`` holds the kept columns, ``label`` and the features as numbers.

    ``text`` names the given features that aren't numeric, ``levels`` those that hold codes.
    """

    rows: DataFrame
    features: list[str]
    levels: dict[str, int]
    text: list[str]


def feature_table(df: DataFrame, features: Sequence[str], target: str, encode: bool, keep: Sequence[str]) -> FeatureTable:
    """Any table as input of a classifier: a 0/1 label, and the features under names of their own.

    The label is 1 where a numeric target is 1, or any other target has its highest value; rows
    without a target go. With ``encode`` text becomes codes of levels, a timestamp counts its
    days, and a number that can be missing is 0 there and gets a feature that says so.
    Without it, text is left out.
    """
    kind = {f.name: f.dataType for f in df.schema.fields}
    wanted = F.col(f"`{target}`")
    positive = F.lit(1) if _is_numeric(kind[target]) else df.select(F.max(wanted)).scalar()
    rows = df.where(wanted.isNotNull()).withColumn("label", F.when(wanted == positive, 1).otherwise(0))
    plain = [f for f in features if isinstance(kind[f], (T.NumericType, T.BooleanType))]
    numbers = [(f, F.col(f"`{f}`").cast("double")) for f in plain]
    names = {f: f"f{i}" for i, f in enumerate(features)}
    text = [f for f in features if f not in plain]
    if not encode:
        return FeatureTable(rows.select(*keep, "label", *[x.alias(names[f]) for f, x in numbers]), [names[f] for f in plain], {}, text)
    numbers += [(f, F.unix_micros(f"`{f}`") / 86_400e6) for f in text if isinstance(kind[f], T.TimestampType)]
    missing = rows.agg(*[F.count_if(x.isNull()).alias(names[f]) for f, x in numbers]).first().asDict() if numbers else {}
    columns = [F.coalesce(x, F.lit(0.0)).alias(names[f]) for f, x in numbers]
    columns += [x.isNull().cast("double").alias(f"{names[f]}_missing") for f, x in numbers if missing[names[f]]]
    coded = [f for f in text if not isinstance(kind[f], T.TimestampType)]
    rows = rows.select(*keep, "label", *columns, *[F.col(f"`{f}`").alias(names[f]) for f in coded])
    rows, levels = code_levels(rows, [names[f] for f in coded])
    return FeatureTable(rows, [c for c in rows.columns if c not in (*keep, "label")], levels, text)
