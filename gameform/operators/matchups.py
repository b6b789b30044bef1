"""Matchup stage: bring in the opponent's rolling form and take differentials.

For every row, the opponent columns are the rolling values of the row with
the same ``game_id`` whose ``team`` is this row's ``opponent``; null when there
is none. Differentials are own minus opponent value, so the two rows of a
game carry opposite differentials.

Scale: instead of a self-join, which would compute the history stage twice
and shuffle both copies, the two sides of a game meet in one window keyed by
the game and its pair of teams, and each reads the other's values with
conditional aggregates. The work is linear in the rows of a game and no row
is duplicated (should one game keep several records for a side, the largest
value is taken).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gameform.schemas import DIFFERENTIALS, MODEL_FEATURES, ROLLING_COLUMNS, conform


def attach_opponent(
    df: DataFrame,
    cols: Sequence[str] = ROLLING_COLUMNS,
    prefix: str = "opp_",
    game: str = "game_id",
    team: str = "team",
    opponent: str = "opponent",
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the opponent row's value in the same game.

    Rows meet in a window keyed by the game and the (sorted) pair of sides;
    each side reads the other side's value with a conditional maximum, so
    nothing is collected and every input row gives exactly one output row.
    """
    t, o = F.col(team), F.col(opponent)
    low, high = F.least(t, o), F.greatest(t, o)
    pair = Window.partitionBy(F.col(game), low, high)
    paired = t.isNotNull() & o.isNotNull()
    values = {}
    for c in cols:
        from_high = F.max(F.when(t == high, F.col(c))).over(pair)
        from_low = F.max(F.when(t == low, F.col(c))).over(pair)
        values[prefix + c] = F.when(paired, F.when(t == low, from_high).otherwise(from_low))
    return df.withColumns(values)


def matchup_differentials(df: DataFrame, pairs=DIFFERENTIALS, prefix: str = "opp_") -> DataFrame:
    """Own minus opponent rolling value for each (output, column) pair; null if either is null."""
    return df.withColumns({out: F.col(c) - F.col(prefix + c) for out, c in pairs})


def model_feature_rows(rolling: DataFrame) -> DataFrame:
    """``model_features``: the history rows with opponent form and the four differentials."""
    return conform(matchup_differentials(attach_opponent(rolling)), MODEL_FEATURES)
