"""Logistic models refitted before every week, all weeks and feature sets together.

A week's fit uses the rows of earlier seasons and weeks only, for the medians, the scaling and the weights. Refitting
week by week would read the rows once per week, model and solver step. Here one pass per Newton step adds up the gradient
and the Hessian of every (model, week), so the number of passes does not grow with the number of weeks. A task sends one
row per number it has added up, whatever the number of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.operators.modeling import FeatureSet
from gameform.operators.quantiles import exact_quantiles
from gameform.session import checkpoint

MAX_STEPS, TOLERANCE = 50, 1e-9
#: A probability this close to one half names no likelier outcome.
UNDECIDED = 1e-4


def _summed(rows: DataFrame, add: Callable[[np.ndarray, np.ndarray, np.ndarray], dict[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Sums over all rows of the arrays that ``add`` returns per slot for a batch's (stage, label, inputs)."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            stage, label = (b.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            x = np.column_stack([b.column(i).to_numpy(zero_copy_only=False).astype(float) for i in range(2, b.num_columns)])
            for slot, values in add(stage, label, x).items():
                sums[slot] = sums[slot] + values if slot in sums else values
        for slot, values in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(values.size, slot)), pa.array(np.arange(values.size)), pa.array(values.ravel())], ["slot", "cell", "value"])

    cells = rows.mapInArrow(part, "slot long, cell long, value double").groupBy("slot", "cell").agg(F.sum("value").alias("value"))
    out: dict[int, dict[int, float]] = {}
    for r in cells.collect():
        out.setdefault(r.slot, {})[r.cell] = r.value
    return {slot: np.array([values[i] for i in range(len(values))]) for slot, values in out.items()}


def walk_forward(rows: DataFrame, feature_sets: Sequence[FeatureSet], season: int) -> DataFrame:
    """Accuracy and log-loss of every feature set in every week of ``season``, fitted on what was played before.

    ``rows`` are model rows with ``season``, ``week``, ``win`` and the features. Rows without ``win`` and later seasons take no
    part. Returns ``model_name``, ``week``, ``train_rows``, ``test_rows``, ``accuracy`` and ``log_loss`` for the weeks with test
    rows; both measures are null where the training rows lack wins or losses.
    """
    used = list(dict.fromkeys(f for fs in feature_sets for f in fs.features))
    # Stage 0 trains every week; the rows of a week are its test, and train all later ones.
    rows = rows.where(F.col("win").isNotNull() & (F.col("season") <= season) & ((F.col("season") < season) | F.col("week").isNotNull()))
    first = rows.where(F.col("season") == season).agg(F.min("week")).first()[0]
    schema = "model_name string, week int, train_rows bigint, test_rows bigint, accuracy double, log_loss double"
    if first is None:
        return rows.sparkSession.createDataFrame([], schema)
    stage = F.when(F.col("season") < season, 0).otherwise(F.col("week") - first + 1).cast("int")
    rows = checkpoint(rows.select(stage.alias("stage"), F.col("win").cast("int").alias("win"), *[F.col(f).cast("double").alias(f) for f in used]))

    by_stage = {r.stage: r for r in rows.groupBy("stage").agg(F.count("*").alias("n"), F.sum("win").alias("wins"), *[F.count_if(F.col(f).isNull()).alias(f) for f in used]).collect()}
    weeks = sorted(s for s in by_stage if s)
    before = lambda w, name: sum(r[name] for s, r in by_stage.items() if s < w)
    fitted = [w for w in weeks if 0 < before(w, "wins") < before(w, "n")]
    holes = [f for f in used if any(r[f] for r in by_stage.values())]
    fill = _medians(rows, holes, fitted)

    def imputed(x: np.ndarray, w: int) -> np.ndarray:
        missing = np.array([fill.get((w, f), 0.0) for f in used])
        return np.where(np.isnan(x), missing, x)

    n = {w: before(w, "n") for w in weeks}
    sums = _summed(rows, lambda stage, _, x: {w: imputed(x[stage < w], w).sum(0) for w in fitted})
    means = {w: sums[w] / n[w] for w in fitted}
    squares = _summed(rows, lambda stage, _, x: {w: ((imputed(x[stage < w], w) - means[w]) ** 2).sum(0) for w in fitted})
    scales = {w: np.sqrt(squares[w] / n[w]) for w in fitted}
    # Rounding leaves a constant column a tiny deviation.
    scales = {w: np.where(s > 1e-12 * np.maximum(1, np.abs(means[w])), s, 1.0) for w, s in scales.items()}
    columns = [[used.index(f) for f in fs.features] for fs in feature_sets]

    def design(x: np.ndarray, w: int) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), (imputed(x, w) - means[w]) / scales[w]])

    def probability(z: np.ndarray, m: int, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        z = z[:, [0, *[c + 1 for c in columns[m]]]]
        return z, 1 / (1 + np.exp(-np.clip(z @ weights, -500, 500)))

    slots = {i: (m, w) for i, (m, w) in enumerate((m, w) for m in range(len(feature_sets)) for w in fitted)}
    weights = {i: np.zeros(len(columns[m]) + 1) for i, (m, _) in slots.items()}
    moving = set(slots)
    for _ in range(MAX_STEPS):
        if not moving:
            break
        now, asked = {i: weights[i] for i in moving}, sorted({slots[i][1] for i in moving})

        def slopes(stage: np.ndarray, win: np.ndarray, x: np.ndarray) -> dict[int, np.ndarray]:
            out = {}
            for w in asked:
                earlier = stage < w
                z_all, y = design(x[earlier], w), win[earlier]
                for i, beta in now.items():
                    if slots[i][1] == w:
                        z, p = probability(z_all, slots[i][0], beta)
                        out[i] = np.concatenate([z.T @ (p - y), ((z * (p * (1 - p))[:, None]).T @ z).ravel(), [np.logaddexp(0, np.where(y == 1, -1, 1) * (z @ beta)).sum()]])
            return out

        for i, s in _summed(rows, slopes).items():
            size = len(weights[i])
            penalty = np.append(0.0, np.ones(size - 1))
            step = np.linalg.solve(s[size : size + size**2].reshape(size, size) + np.diag(penalty) + 1e-12 * np.eye(size), s[:size] + penalty * weights[i])
            weights[i] = weights[i] - step / max(1.0, np.abs(step).max() / 4)
            if np.abs(step).max() < TOLERANCE:
                moving.discard(i)

    def scores(stage: np.ndarray, win: np.ndarray, x: np.ndarray) -> dict[int, np.ndarray]:
        out = {}
        for i, (m, w) in slots.items():
            y = win[stage == w]
            _, p = probability(design(x[stage == w], w), m, weights[i])
            right = np.where(np.abs(p - 0.5) <= UNDECIDED, 0.5, (p > 0.5) == (y == 1))
            out[i] = np.array([right.sum(), -np.log(np.where(y == 1, p, 1 - p)).sum()])
        return out

    found = {slots[i]: s for i, s in _summed(rows, scores).items()} if slots else {}
    out = []
    for m, fs in enumerate(feature_sets):
        for w in weeks:
            tested = by_stage[w].n
            right, loss = (float(v) / tested for v in found[m, w]) if (m, w) in found else (None, None)
            out.append((fs.name, int(w + first - 1), int(n[w]), int(tested), right, loss))
    return rows.sparkSession.createDataFrame(out, schema)


def _medians(rows: DataFrame, features: Sequence[str], weeks: Sequence[int]) -> dict[tuple[int, str], float]:
    """Median of each feature over the rows before each week."""
    if not features or not weeks:
        return {}
    later = F.explode(F.filter(F.array(*[F.lit(int(w)) for w in weeks]), lambda w: w > F.col("stage"))).alias("week")
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features]))
    found = exact_quantiles(rows.select(later, *features).select("week", values), "value", ["week", "feature"], [0.5])
    return {(r.week, r.feature): r.q[0] for r in found.collect()}
