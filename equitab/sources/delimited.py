"""Delimited text (CSV) with a header, several NULL tokens and quoting.

Spark's CSV reader accepts a single NULL token, so every column is read
as text first; a cell that equals one of the tokens exactly becomes
NULL, every other cell keeps its text (spaces included), and then each
column is cast to its declared type.  A cell that does not convert
raises an error (ANSI cast) rather than turning silently into NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts that stand for a missing value.
NULL_TOKENS = ["", "NA", "N/A", "NaN", "null"]


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   null_tokens: Sequence[str] = tuple(NULL_TOKENS), sep: str = ",",
                   multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header into ``schema``'s names and types.

    Columns are taken by position; the header line of each file is skipped.
    Quoted values can hold line breaks; with ``multi_line`` False they can't, and
    Spark can read a large file in several splits.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.schema(text_schema)
           .option("header", True).option("sep", sep).option("quote", '"')
           .option("escape", '"').option("multiLine", multi_line).option("mode", "FAILFAST")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("enforceSchema", True).csv(path))
    tokens = list(null_tokens)
    cleaned = []
    for f in schema.fields:
        c = F.col(f.name)
        kept = F.when(c.isNull() | c.isin(*tokens), F.lit(None)).otherwise(c)
        cleaned.append(kept.cast(f.dataType).alias(f.name))
    return raw.select(*cleaned)


def iso_text(column: str, data_type: T.DataType):
    """A column as text suitable for a CSV export (ISO 8601 for timestamps)."""
    c = F.col(column)
    if isinstance(data_type, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return c.cast("string")
