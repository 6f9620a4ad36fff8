"""Comparing stored values with values that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def typed_literal(text, data_type: T.DataType) -> Column:
    """``text`` converted to ``data_type``; NULL when it does not convert.

    '2' becomes the integer 2, while '1.5' or 'x' for an integer column
    become NULL and so match nothing.  Strings are kept exactly.
    """
    if text is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, T.StringType):
        return F.lit(text)
    return F.lit(str(text)).try_cast(data_type)


def as_text(c) -> Column:
    """A stored value as text, e.g. a group label or an encoded level."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")
