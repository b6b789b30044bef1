"""Team history: previous-game values and rolling means from earlier games only.

Each team's rows form one series over all seasons, ordered by ``gameday``
(null first) and then ``game_id``. For a measure, the lag is the value on the
team's previous row and the rolling mean of size k is the mean over the k
previous rows, null unless all k values are present. The current row never
enters its own features.

Scale: a plain ``Window.partitionBy("team")`` would put a whole series into
one task, and one touring side can own a large share of all rows. The series
is therefore cut into buckets (by default one per ``gameday``), the lags are
computed inside each (team, bucket) window, and the first rows of a bucket
take their missing predecessors from a carry table: the last k rows of every
bucket, ordered per team. That table holds at most k rows per (team, bucket),
so its per-team window is bounded by the number of game days, not by the
number of games. Every window and the carry join share the (team, bucket)
hash partitioning, so the main rows are shuffled once.

The operator reads its input twice (rows and bucket tails). Unless the input
is already a stored table, it is materialised once in the shared folder, so
the upstream plan (the play aggregate) runs once and a lost executor
recomputes only from that table.

A bucket holds one team's games of one day, so its size does not grow with the length of the series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gameform.functions import point_diff
from gameform.schemas import HISTORY_MEASURES, TEAM_GAMES_WITH_ROLLING, conform
from gameform.session import checkpoint

# Sentinel bucket for rows without a game day; below every real date's day number.
NULL_BUCKET = -(2**31)


def day_bucket(c: str = "gameday") -> Column:
    """Bucket of a row: its day number, with null days first."""
    return F.coalesce(F.unix_date(F.col(c)), F.lit(NULL_BUCKET))


def prev_name(measure: str, i: int) -> str:
    return f"_{measure}__prev{i}"


def previous_values(
    df: DataFrame,
    measures: Sequence[str],
    depth: int,
    by: str = "team",
    order: Sequence[str] = ("gameday", "game_id"),
    bucket: Column | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Add ``_<measure>__prev<i>`` for i in 1..depth: the value i rows earlier in the series.

    The series of ``by`` is ordered by ``order`` (ascending, nulls first).
    ``bucket`` must be non-null and non-decreasing along that order; it
    defaults to the day number of the first order column. With
    ``materialize`` the input is checkpointed first (see the module notes);
    pass False when ``df`` is a stored table.
    """
    measures = list(measures)
    bucket = day_bucket(order[0]) if bucket is None else bucket
    order_cols = [F.col(c).asc_nulls_first() for c in order]

    rows = df.withColumn("_bucket", bucket)
    if materialize:
        rows = checkpoint(rows)
    in_bucket = Window.partitionBy(by, "_bucket").orderBy(*order_cols)
    whole_bucket = Window.partitionBy(by, "_bucket")
    rows = rows.withColumns(
        {"_pos": F.row_number().over(in_bucket), "_n": F.count(F.lit(1)).over(whole_bucket)}
    )
    rows = rows.withColumns(
        {f"_{m}__lag{i}": F.lag(m, i).over(in_bucket) for m in measures for i in range(1, depth + 1)}
    )

    # Last `depth` rows of each bucket, in series order; lags over them give the carry-in
    # of the bucket that follows, read at the first tail row of each bucket.
    tail = rows.filter(F.col("_pos") > F.col("_n") - depth).select(by, "_bucket", "_pos", "_n", *measures)
    across = Window.partitionBy(by).orderBy("_bucket", "_pos")
    carry = (
        tail.withColumns({f"_{m}__carry{j}": F.lag(m, j).over(across) for m in measures for j in range(1, depth + 1)})
        .filter(F.col("_pos") == F.greatest(F.col("_n") - depth + 1, F.lit(1)))
        .select(by, "_bucket", *[f"_{m}__carry{j}" for m in measures for j in range(1, depth + 1)])
    )

    # A merge: compressed, the carry table looks small to Spark, which would then send all of it through the driver.
    joined = rows.join(carry.hint("merge"), [by, "_bucket"], "left")
    pos = F.col("_pos")
    values = {}
    for m in measures:
        for i in range(1, depth + 1):
            expr = F.when(pos > i, F.col(f"_{m}__lag{i}"))
            for p in range(1, i + 1):
                expr = expr.when(pos == p, F.col(f"_{m}__carry{i - p + 1}"))
            values[prev_name(m, i)] = expr
    out = joined.withColumns(values)
    helper = ["_bucket", "_pos", "_n"]
    helper += [f"_{m}__lag{i}" for m in measures for i in range(1, depth + 1)]
    helper += [f"_{m}__carry{j}" for m in measures for j in range(1, depth + 1)]
    return out.drop(*helper)


def rolling_mean(measure: str, size: int) -> Column:
    """Mean of the ``size`` previous values, null unless all are present.

    Needs ``previous_values`` with depth >= ``size``.
    """
    prevs = [F.col(prev_name(measure, i)).cast("double") for i in range(size, 0, -1)]
    total = prevs[0]
    for p in prevs[1:]:
        total = total + p
    present = F.lit(True)
    for p in prevs:
        present = present & p.isNotNull()
    return F.when(present, total / F.lit(float(size)))


def drop_previous(df: DataFrame) -> DataFrame:
    """Remove the helper columns added by :func:`previous_values`."""
    return df.drop(*[c for c in df.columns if "__prev" in c and c.startswith("_")])


def history_columns(df: DataFrame, size: int = 3, measures=HISTORY_MEASURES) -> DataFrame:
    """``team_games_with_rolling`` from rows that hold the ``size`` previous values of every measure."""
    df = df.withColumns({lag_col: F.col(prev_name(m, 1)).cast("double") for m, lag_col, _ in measures})
    df = df.withColumns({roll_col: rolling_mean(m, size) for m, _, roll_col in measures})
    return conform(drop_previous(df), TEAM_GAMES_WITH_ROLLING)


def add_history(
    team_games: DataFrame, size: int = 3, measures=HISTORY_MEASURES, materialize: bool = True
) -> DataFrame:
    """``team_games_with_rolling``: point_diff, six lags and six rolling means of ``size``."""
    df = team_games.withColumn("point_diff", point_diff("points_for", "points_against"))
    names = [m for m, _, _ in measures]
    return history_columns(previous_values(df, names, depth=size, materialize=materialize), size, measures)


def lag_features(
    df: DataFrame, cols: dict[str, str], by: str = "team", order: Sequence[str] = ("gameday", "game_id"), offset: int = 1
) -> DataFrame:
    """Add, for each ``{measure: output}``, the measure's value ``offset`` rows earlier in the series."""
    out = previous_values(df, list(cols), depth=offset, by=by, order=order)
    out = out.withColumns({name: F.col(prev_name(m, offset)) for m, name in cols.items()})
    return drop_previous(out)


def rolling_features(
    df: DataFrame, cols: dict[str, str], by: str = "team", order: Sequence[str] = ("gameday", "game_id"), size: int = 3
) -> DataFrame:
    """Add, for each ``{measure: output}``, the mean of the ``size`` previous values (null unless all exist)."""
    out = previous_values(df, list(cols), depth=size, by=by, order=order)
    out = out.withColumns({name: rolling_mean(m, size) for m, name in cols.items()})
    return drop_previous(out)
