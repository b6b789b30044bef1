"""Team ratings from single plays, corrected for the strength of the sides faced.

The value of a play is taken as the season's base, plus the offence's rating, minus the defence's. All ratings of a season are
fitted together by least squares with a penalty on their squares. Plays only enter as a count and a sum per pair of teams, so
the equations have one entry per pair that met, however many plays there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.operators.play_stats import filter_plays
from gameform.operators.sparse_systems import solve
from gameform.session import checkpoint


def adjusted_epa_ratings(plays: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Per season and team: counted plays and rating in offence and defence (higher is better), and their sum.

    Regular-season runs and passes with both sides and a finite ``epa`` count, repeats of a play once. A team without plays in
    a role has the rating 0 there. Both ratings sum to 0 over a season's teams.
    """
    # NaN sorts above infinity, so this keeps finite values only.
    kept = filter_plays(plays).where(F.col("defteam").isNotNull() & (F.abs("epa") < float("inf")))
    # Partitioned by game, repeats go and a game's plays shrink to two rows before the next shuffle.
    kept = kept.select("game_id", "play_id", "season", "posteam", "defteam", "epa").repartition("game_id").distinct()
    pairs = checkpoint(kept.groupBy("season", "posteam", "defteam").agg(F.count("*").alias("n"), F.sum("epa").alias("total")))

    # Each play touches three unknowns, the defence with a minus.
    touched = [(F.lit("base"), 1, 0.0), (F.concat(F.lit("off:"), "posteam"), 1, penalty), (F.concat(F.lit("def:"), "defteam"), -1, penalty)]
    cells = [
        F.struct(a.alias("node"), b.alias("other"), (F.col("n") * float(s * t)).alias("value"))
        for i, (a, s, _) in enumerate(touched) for j, (b, t, _) in enumerate(touched) if i != j
    ]
    entries = pairs.select(F.col("season").alias("system"), F.inline(F.array(*cells))).groupBy("system", "node", "other").agg(F.sum("value").alias("value"))
    shares = [F.struct(a.alias("node"), F.lit(fixed).alias("fixed"), F.col("n").alias("plays"), (F.col("total") * s).alias("value")) for a, s, fixed in touched]
    nodes = pairs.select(F.col("season").alias("system"), F.inline(F.array(*shares))).groupBy("system", "node").agg(
        (F.sum("plays") + F.max("fixed")).alias("diagonal"), F.sum("value").alias("value"), F.sum("plays").alias("plays")
    )
    nodes = checkpoint(nodes)

    rated = solve(entries, nodes).join(nodes.select("system", "node", "plays"), ["system", "node"]).where("node <> 'base'")
    rated = rated.select(F.col("system").alias("season"), F.substring("node", 1, 3).alias("role"), F.expr("substring(node, 5)").alias("team"), "plays", "x")
    # The exact solution sums to 0 in each role; this takes out what rounding and the last step left.
    centre = rated.groupBy("season", "role").agg(F.avg("x").alias("centre"))
    rated = rated.join(centre, ["season", "role"]).withColumn("x", F.col("x") - F.col("centre"))
    of = lambda role, name, none: F.coalesce(F.max(F.when(F.col("role") == role, F.col(name))), F.lit(none))
    teams = rated.groupBy("season", "team").agg(
        of("off", "plays", 0).cast("bigint").alias("off_plays"), of("def", "plays", 0).cast("bigint").alias("def_plays"),
        of("off", "x", 0.0).alias("off_rating"), of("def", "x", 0.0).alias("def_rating"),
    )
    return teams.withColumn("net_rating", F.col("off_rating") + F.col("def_rating"))
