"""Evaluation of binary predictions: accuracy, confusion cells, per-class scores.

Every metric is one aggregate with conditional counts, so fixed cells (the
four confusion cells, ten calibration bands) exist even when empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label: str = "win", pred: str = "pred_win") -> DataFrame:
    """Share of rows with a label whose prediction equals it."""
    rows = df.filter(F.col(label).isNotNull())
    return rows.agg(F.avg((F.col(pred) == F.col(label)).cast("double")).alias("accuracy"))


def confusion_matrix(df: DataFrame, label: str = "win", pred: str = "pred_win") -> DataFrame:
    """Four rows (actual, predicted, n) over rows with a label, zero cells included."""
    rows = df.filter(F.col(label).isNotNull())
    aggs, cells = [], []
    for a in (0, 1):
        for p in (0, 1):
            name = f"c{a}{p}"
            aggs.append(F.count_if((F.col(label) == a) & (F.col(pred) == p)).alias(name))
            cells.append(F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("n")))
    return rows.agg(*aggs).select(F.inline(F.array(*cells)))


def classification_report(cells: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages.

    Built from the four confusion cells; a zero denominator gives 0.
    """
    wide = cells.agg(
        *[
            F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))).alias(f"c{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    ).select(*[F.coalesce(F.col(f"c{a}{p}"), F.lit(0)).cast("double").alias(f"c{a}{p}") for a in (0, 1) for p in (0, 1)])

    def ratio(num, den):
        return F.coalesce(F.try_divide(num, den), F.lit(0.0))

    total = F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")
    per_class = {}
    for k in (0, 1):
        tp = F.col(f"c{k}{k}")
        predicted = F.col(f"c0{k}") + F.col(f"c1{k}")
        actual = F.col(f"c{k}0") + F.col(f"c{k}1")
        precision = ratio(tp, predicted)
        recall = ratio(tp, actual)
        f1 = ratio(2 * precision * recall, precision + recall)
        per_class[k] = (precision, recall, f1, actual)
    acc = ratio(F.col("c00") + F.col("c11"), total)

    def row(label, p, r, f, s):
        return F.struct(
            F.lit(label).alias("label"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1"),
            s.cast("bigint").alias("support"),
        )

    s0, s1 = per_class[0][3], per_class[1][3]
    macro = [(per_class[0][i] + per_class[1][i]) / 2 for i in range(3)]
    weighted = [ratio(per_class[0][i] * s0 + per_class[1][i] * s1, total) for i in range(3)]
    rows = [
        row("0", *per_class[0]),
        row("1", *per_class[1]),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", *macro, total),
        row("weighted avg", *weighted, total),
    ]
    return wide.select(F.inline(F.array(*rows)))


def rule_baselines(test: DataFrame, form_column: str = "win_pct_diff_3") -> DataFrame:
    """Accuracy of 'the home side wins' and 'the side in better form wins' on labelled rows."""
    rows = test.filter(F.col("win").isNotNull())
    home = (F.col("is_home") == F.col("win")).cast("double")
    form = ((F.col(form_column) > 0).cast("int") == F.col("win")).cast("double")
    wide = rows.agg(F.avg(home).alias("home"), F.avg(form).alias("form"), F.count(F.lit(1)).alias("rows"))
    return wide.select(
        F.inline(
            F.array(
                F.struct(F.lit("home").alias("rule"), F.col("home").alias("accuracy"), F.col("rows").alias("rows")),
                F.struct(F.lit("form").alias("rule"), F.col("form").alias("accuracy"), F.col("rows").alias("rows")),
            )
        )
    )


def calibration_table(preds: DataFrame, bands: int = 10, label: str = "win", prob: str = "pred_prob") -> DataFrame:
    """Observed win rate per band of predicted probability; every band present."""
    rows = preds.filter(F.col(label).isNotNull())
    band = F.least(F.floor(F.col(prob) * bands).cast("int") + 1, F.lit(bands))
    aggs, out = [], []
    for b in range(1, bands + 1):
        inside = band == b
        aggs += [
            F.count_if(inside).alias(f"b{b}__n"),
            F.avg(F.when(inside, F.col(prob))).alias(f"b{b}__p"),
            F.avg(F.when(inside, F.col(label).cast("double"))).alias(f"b{b}__w"),
        ]
        out.append(
            F.struct(
                F.lit(b).alias("band"),
                F.col(f"b{b}__n").alias("rows"),
                F.col(f"b{b}__p").alias("mean_prob"),
                F.col(f"b{b}__w").alias("win_rate"),
            )
        )
    return rows.agg(*aggs).select(F.inline(F.array(*out)))


def prediction_correctness(preds: DataFrame, label: str = "win", pred: str = "pred_win") -> DataFrame:
    """Mark each prediction Correct (flag 1) or Incorrect (0); a null label is Incorrect."""
    correct = F.coalesce(F.col(label) == F.col(pred), F.lit(False))
    return preds.select(
        "game_id",
        "team",
        label,
        pred,
        "pred_prob",
        F.when(correct, F.lit("Correct")).otherwise(F.lit("Incorrect")).alias("correctness"),
        correct.cast("int").alias("is_correct"),
    )
