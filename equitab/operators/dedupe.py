"""Keeping one row per key.

Both helpers are hash aggregations, so Spark combines rows on the map
side before the shuffle: a key that holds a large share of all rows
never reaches one task as a whole group, unlike a ``row_number()``
window, which would sort the entire group in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple.

    ``columns`` limits the carried columns (the Parquet scan then reads
    only those); by default all columns are kept in their original order.
    Rows that tie on ``order`` must be copies of one another.
    """
    keys = list(keys)
    wanted = list(columns) if columns is not None else list(df.columns)
    carried = [c for c in wanted if c not in keys]
    order_key = F.struct(*[F.col(c) for c in order])
    picked = (df.groupBy(*keys)
                .agg(F.max_by(F.struct(*[F.col(c) for c in carried]), order_key)
                     .alias("_latest")))
    ordered = wanted if all(k in wanted for k in keys) else keys + carried
    return picked.select(*[F.col(c) if c in keys else F.col("_latest")[c].alias(c)
                           for c in ordered])


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse rows that share ``keys``; they must be exact copies."""
    return df.dropDuplicates(list(keys))
