"""gameform: head-to-head game analytics on Spark.

Raw schedules and play-by-play rows become per-team game tables, rolling
pre-game form, matchup differentials, exploratory statistics, logistic
outcome models evaluated on a held-out season, SQL-style reports and
dashboard tables. Every step is a DataFrame operator; the composed jobs live
in :mod:`gameform.plans` and the incremental, stream-fed variants in
:mod:`gameform.streaming`.
"""

__version__ = "0.1.0"
