"""Large sparse systems of linear equations, with matrix and unknowns as tables.

Conjugate gradients need the matrix only to multiply it with a vector, which is one join and one aggregate. So neither the
matrix nor the unknowns ever lie in one place; each step hands the session a few sums per system.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameform.session import checkpoint

MAX_STEPS = 1000


def solve(entries: DataFrame, nodes: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Solve independent symmetric positive definite systems; returns ``system``, ``node`` and ``x``.

    ``entries`` holds the matrix beside its diagonal, both halves: ``system``, ``node``, ``other``, ``value``. ``nodes`` has one
    row per unknown: ``system``, ``node``, its ``diagonal`` entry and its right-hand side ``value``. Systems should be few.
    A system is solved when its residual, weighted by the diagonal, has shrunk by ``tolerance``. Raises if that takes more than
    ``MAX_STEPS`` steps.
    """
    entries = checkpoint(entries.select("system", "node", "other", "value"))
    start = [F.lit(0.0).alias("x"), F.col("value").alias("r"), (F.col("value") / F.col("diagonal")).alias("p")]
    state = checkpoint(nodes.select("system", "node", "diagonal", *start))
    weighted = lambda a, b: F.sum(F.col(a) * F.col(b) / F.col("diagonal"))
    wanted: dict = {}
    for _ in range(MAX_STEPS):
        sent = entries.join(state.select("system", F.col("node").alias("other"), "p"), ["system", "other"])
        sent = sent.groupBy("system", "node").agg(F.sum(F.col("value") * F.col("p")).alias("sent"))
        q = F.col("diagonal") * F.col("p") + F.coalesce("sent", F.lit(0.0))
        state = checkpoint(state.join(sent, ["system", "node"], "left").select("system", "node", "diagonal", "x", "r", "p", q.alias("q")))
        sums = state.groupBy("system").agg(
            weighted("r", "r").alias("rr"), weighted("r", "q").alias("rq"), weighted("q", "q").alias("qq"), F.sum(F.col("p") * F.col("q")).alias("pq")
        )
        length, turn = {}, {}
        for s in sums.collect():
            if s.rr > wanted.setdefault(s.system, s.rr * tolerance**2):
                length[s.system] = s.rr / s.pq
                turn[s.system] = max(0.0, 1 - 2 * length[s.system] * s.rq / s.rr + length[s.system] ** 2 * s.qq / s.rr)
        if not length:
            return state.select("system", "node", "x")
        a, b = _per_system(length), _per_system(turn)
        r = F.col("r") - a * F.col("q")
        state = state.select("system", "node", "diagonal", (F.col("x") + a * F.col("p")).alias("x"), r.alias("r"), (r / F.col("diagonal") + b * F.col("p")).alias("p"))
    raise ArithmeticError(f"no solution within {MAX_STEPS} steps")


def _per_system(values: dict) -> Column:
    """The number of a row's system; 0 for a solved one, which then stays as it is."""
    pairs = [F.lit(v) for pair in values.items() for v in pair]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col("system")), F.lit(0.0))
