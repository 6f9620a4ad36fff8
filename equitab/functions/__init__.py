"""Column expressions shared by the operators (all JVM-side built-ins)."""

from equitab.functions.numeric import percent, round2, ratio
from equitab.functions.timefmt import utc_date, utc_month, utc_instant
from equitab.functions.values import typed_literal, as_text

__all__ = ["percent", "round2", "ratio", "utc_date", "utc_month",
           "utc_instant", "typed_literal", "as_text"]
