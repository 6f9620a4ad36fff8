"""Row selection: range filters, sentinel exclusions and the screened cohort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equitab.functions.values import typed_literal
from equitab.operators.dedupe import latest_by_key


def range_predicate(column: str, lo=None, hi=None, closed: str = "both") -> Column:
    """``lo <= c <= hi`` (or half-open / one-sided); a NULL value fails."""
    c = F.col(column)
    parts = []
    if lo is not None:
        parts.append(c >= lo if closed in ("both", "left") else c > lo)
    if hi is not None:
        parts.append(c <= hi if closed in ("both", "right") else c < hi)
    pred = F.lit(True) if not parts else parts[0]
    for p in parts[1:]:
        pred = pred & p
    return pred & c.isNotNull()


def exclusion_predicate(exclusions: Mapping[str, object]) -> Column:
    """True unless a column equals its sentinel; a NULL value passes."""
    pred = F.lit(True)
    for column, value in exclusions.items():
        pred = pred & ~F.col(column).eqNullSafe(F.lit(value))
    return pred


def screen(df: DataFrame, ranges: Sequence[tuple] = (),
           exclusions: Mapping[str, object] | None = None) -> DataFrame:
    """AND of range filters ``(column, lo, hi)`` and sentinel exclusions."""
    pred = exclusion_predicate(exclusions or {})
    for column, lo, hi in ranges:
        pred = pred & range_predicate(column, lo, hi)
    return df.where(pred)


# The screened-cohort preset: arrest-to-screening gap within 30 days
# either way, and none of the sentinels for an unknown outcome, an
# "other" charge degree or a missing score.
COHORT_RANGES = [("days_b_screening_arrest", -30, 30)]
COHORT_EXCLUSIONS = {"is_recid": -1, "c_charge_degree": "O", "score_text": "N/A"}
COHORT_INPUT_COLUMNS = ["days_b_screening_arrest", "is_recid",
                        "c_charge_degree", "score_text"]


def current_screenings(screenings: DataFrame,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """Per screening_id, the version with the greatest ingested_at."""
    return latest_by_key(screenings, ["screening_id"], ["ingested_at"], columns)


def screened_cohort(screenings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Current screenings that pass the cohort screen, with ``columns``.

    The screen is applied to the latest version only: a screening whose
    latest version fails is out even if an earlier version passed.
    """
    needed = list(dict.fromkeys(["screening_id", *columns, *COHORT_INPUT_COLUMNS]))
    current = current_screenings(screenings, needed)
    return screen(current, COHORT_RANGES, COHORT_EXCLUSIONS).select(
        *dict.fromkeys(["screening_id", *columns]))


def group_filter(df: DataFrame, values: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows matching every ``(column, value_text)`` pair.

    Each value is converted to its column's type first; a value that
    does not convert matches nothing, and a NULL cell never matches.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    pred = F.lit(True)
    for column, text in values:
        if column not in types:
            raise ValueError(f"unknown column {column!r}")
        pred = pred & F.coalesce(F.col(column) == typed_literal(text, types[column]),
                                 F.lit(False))
    return df.where(pred)


def drop_columns(df: DataFrame, names: Sequence[str] = (), first: bool = False) -> DataFrame:
    """Remove columns by name, or the leading column by position."""
    out = df.drop(*names) if names else df
    if first:
        out = out.drop(out.columns[0])
    return out


def column_type(df: DataFrame, column: str) -> T.DataType:
    return df.schema[column].dataType
