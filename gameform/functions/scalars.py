"""Scalar column expressions.

Each function takes and returns a :class:`~pyspark.sql.Column`, so it stays
inside whole-stage code generation. They carry the semantic rules the tables
depend on: how a win is labelled, how dates are parsed, how NaN is treated
and how report values are rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Right-closed bins (lo, hi] of the recent win-share differential and their labels.
FORM_BIN_EDGES = (-1.01, -0.5, -0.1, 0.1, 0.5, 1.01)
FORM_BIN_LABELS = ("Very Negative", "Negative", "Near Zero", "Positive", "Very Positive")

# Exact decimal type used by the SQL reports before averaging and rounding.
REPORT_DECIMAL = "decimal(30,15)"

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def win_label(points_for: ColumnLike, points_against: ColumnLike) -> Column:
    """1 when strictly more points, 0 otherwise (a tie is 0), null if a score is null."""
    return (_col(points_for) > _col(points_against)).cast("int")


def strict_date(text: ColumnLike) -> Column:
    """Parse ``yyyy-MM-dd`` strictly; other shapes, impossible dates and null give null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))


def nan_to_null(c: ColumnLike) -> Column:
    """Turn NaN into null so that counts, means and comparisons skip it."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def point_diff(points_for: ColumnLike, points_against: ColumnLike) -> Column:
    """Score margin as a double."""
    return (_col(points_for) - _col(points_against)).cast("double")


def pass_rate(pass_plays: ColumnLike, offensive_plays: ColumnLike) -> Column:
    """Share of pass plays; null when there are no plays."""
    return F.try_divide(_col(pass_plays).cast("double"), _col(offensive_plays).cast("double"))


def turnovers(interceptions: ColumnLike, fumbles: ColumnLike) -> Column:
    """Interceptions thrown plus fumbles lost."""
    return _col(interceptions) + _col(fumbles)


def decimal_round(c: ColumnLike, places: int = 4) -> Column:
    """Round half-up in exact decimal arithmetic, returned as double."""
    return F.round(_col(c).cast(REPORT_DECIMAL), places).cast("double")


def decimal_mean(c: ColumnLike, places: int = 4) -> Column:
    """Mean in exact decimal arithmetic, rounded half-up, returned as double."""
    return F.round(F.avg(_col(c).cast(REPORT_DECIMAL)), places).cast("double")


def bin_order(c: ColumnLike, edges=FORM_BIN_EDGES) -> Column:
    """1-based index of the right-closed bin (lo, hi] holding ``c``; null outside or for null."""
    x = _col(c)
    expr = None
    for i in range(len(edges) - 1):
        cond = (x > F.lit(edges[i])) & (x <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    return expr


def bin_label(c: ColumnLike, edges=FORM_BIN_EDGES, labels=FORM_BIN_LABELS) -> Column:
    """Label of the right-closed bin holding ``c``; null outside or for null."""
    x = _col(c)
    expr = None
    for i, label in enumerate(labels):
        cond = (x > F.lit(edges[i])) & (x <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
