"""Ratios and half-to-even rounding.

Reports round to two decimals, half to even.  Rounding ``x * 100`` with
``rint`` and dividing by 100 rounds an exact tie of the underlying
ratio to the even neighbour; ``round``/``bround`` work on the decimal
expansion of the binary double and can disagree at ties such as 1.015.
Percentages are formed as ``10000 * num / den`` before ``rint`` so that
a ratio which is exactly a tie stays exactly a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def percent(num, den) -> Column:
    """``100 * num / den`` rounded half to even to 2 decimals; NULL on 0."""
    return F.rint(F.try_divide(_col(num).cast("double") * F.lit(10000.0),
                               _col(den).cast("double"))) / F.lit(100.0)


def share2(num, den) -> Column:
    """``num / den`` rounded half to even to 2 decimals; NULL on 0.

    The exact ratio decides: 23 of 40 is a tie and gives 0.58.
    """
    return F.rint(F.try_divide(_col(num).cast("double") * F.lit(100.0),
                               _col(den).cast("double"))) / F.lit(100.0)


def round2(x) -> Column:
    """A double rounded half to even to 2 decimals."""
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0)
