"""Reads delimited text without a declared schema and finds each column's type.

One pass counts, for each column, the cells that are missing and those that fit each
type. Such counts add up over any parts of the file, so the type is known
after one aggregation: the first one, from narrow to wide, that all cells fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.sources.delimited import NULL_TOKENS

WHOLE = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def _as(cell: Column, pattern: str, kind: str) -> Column:
    return F.when(cell.rlike(pattern), cell.try_cast(kind))


#: Types from narrow to wide, each with how a cell reads as one (NULL if it doesn't).
READERS = {
    "bigint": lambda cell: _as(cell, WHOLE, "bigint"),
    "double": lambda cell: _as(cell, NUMBER, "double"),
    "timestamp": lambda cell: _as(cell, ISO_TIME, "timestamp"),
    "string": lambda cell: cell,
}


@dataclass
class InferredTable:
    """``rows`` has every row with its typed columns; ``columns`` holds (name, position from 1, type, rows, missing cells)."""

    rows: DataFrame
    columns: list[tuple[str, int, str, int, int]]


def read_untyped(spark: SparkSession, path: str, null_tokens: Sequence[str] = tuple(NULL_TOKENS), sep: str = ",") -> InferredTable:
    """CSV files with a header line, of which nothing else is known.

    A cell that equals a token, quoted or not, is missing; all other cells keep their text exactly and
    decide the column's type. A column without any is text. Cells may hold line breaks, for
    which Spark reads each file in one task: write large exports as several files.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"').option("multiLine", True)
           .option("mode", "FAILFAST").option("inferSchema", False).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    names = raw.columns
    plain = raw.toDF(*[f"c{i}" for i in range(len(names))])
    cells = plain.select(*[F.when(~F.col(c).isin(*null_tokens), F.col(c)).alias(c) for c in plain.columns])
    counts = cells.agg(F.count(F.lit(1)).alias("n"), *[
        F.count(read(F.col(c))).alias(f"{c}_{kind}") for c in cells.columns for kind, read in READERS.items()]).first()
    kinds = [next(kind for kind in READERS if kind == "string" or 0 < counts[f"{c}_string"] == counts[f"{c}_{kind}"]) for c in cells.columns]
    columns = [(name, i + 1, kind, counts["n"], counts["n"] - counts[f"c{i}_string"]) for i, (name, kind) in enumerate(zip(names, kinds))]
    return InferredTable(cells.select(*[READERS[kind](F.col(f"c{i}")).alias(name) for i, (name, kind) in enumerate(zip(names, kinds))]), columns)


def load_untyped(spark: SparkSession, folders: dict[str, str], out_dir: str) -> DataFrame:
    """Write each folder of CSV files, by table name, as a typed Parquet table; gives what was found, one row per column."""
    found = []
    for name, path in folders.items():
        table = read_untyped(spark, path)
        table.rows.write.parquet(f"{out_dir}/{name}.parquet")
        found += [(name, *column) for column in table.columns]
    return spark.createDataFrame(found, "table_name string, column_name string, position int, inferred_type string, n_rows long, n_missing long")
