"""Exploratory statistics of the feature table, and the numbers behind its charts.

Most statistics are one aggregate pass (partial per partition, merged once)
whose single wide result row is reshaped into a long table with
``inline(array(struct, ...))``. Fixed label sets (outcomes, bins, histogram
bins) come from conditional aggregates or from a small label grid joined on
its keys, so empty groups still appear.

Quantiles interpolate linearly between order statistics at p*(n-1). Exact
quantiles use rank selection with bounded memory
(:mod:`gameform.operators.quantiles`); the ``approx`` variants use
``percentile_approx`` alone (one pass, rank error at most n / accuracy).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameform.functions import FORM_BIN_EDGES, FORM_BIN_LABELS, bin_label, bin_order, decimal_round
from gameform.operators.quantiles import exact_quantiles
from gameform.schemas import DIFFERENTIALS, EXPLORATION_COLUMNS, EXPLORATION_REQUIRED
from gameform.session import checkpoint

QUARTILES = (0.25, 0.5, 0.75)
OUTCOMES = (("Loss", 0), ("Win", 1))
BOX_COLUMNS = ("win_pct_diff_3", "epa_diff_3", "point_diff_gap_3")
HISTOGRAM_COLUMNS = ("win_pct_diff_3", "epa_diff_3")
APPROX_ACCURACY = 10000


def _key(name: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in name)


def approx_quantiles(c: Column, probs: Sequence[float]) -> Column:
    """Array of approximate quantiles of ``c`` (nulls skipped; rank error at most n / accuracy)."""
    return F.percentile_approx(c, F.array(*[F.lit(float(p)) for p in probs]), APPROX_ACCURACY)


def exploration_rows(features: DataFrame, required: Sequence[str] = EXPLORATION_REQUIRED) -> DataFrame:
    """Feature rows on which every ``required`` column is present."""
    return features.dropna(subset=list(required))


def _long_values(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., column, value) rows: one per input row and column."""
    parts = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(*keys, F.inline(parts))


def summary_stats(df: DataFrame, cols: Sequence[str] = EXPLORATION_COLUMNS, approx: bool = False) -> DataFrame:
    """Per column: n, mean, sample sd, min, quartiles and max, nulls skipped.

    Moments come from one wide aggregate. Exact quartiles come from
    :func:`~gameform.operators.quantiles.exact_quantiles` over the values in
    long form (bounded memory); ``approx`` uses ``percentile_approx`` instead.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        k = _key(c)
        aggs += [
            F.count(x).alias(f"{k}__n"),
            F.avg(x).alias(f"{k}__mean"),
            F.stddev_samp(x).alias(f"{k}__sd"),
            F.min(x).alias(f"{k}__min"),
            F.max(x).alias(f"{k}__max"),
        ]
        if approx:
            aggs.append(approx_quantiles(x, QUARTILES).alias(f"{k}__q"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{_key(c)}__n").alias("n"),
            F.col(f"{_key(c)}__mean").alias("mean"),
            F.col(f"{_key(c)}__sd").alias("sd"),
            F.col(f"{_key(c)}__min").alias("min"),
            (F.col(f"{_key(c)}__q") if approx else F.lit(None).cast("array<double>")).alias("_q"),
            F.col(f"{_key(c)}__max").alias("max"),
        )
        for c in cols
    ]
    moments = wide.select(F.inline(F.array(*rows)))
    if not approx:
        exact = exact_quantiles(_long_values(df, cols), "value", ["column"], QUARTILES).select("column", F.col("q").alias("_eq"))
        moments = moments.join(exact, "column", "left").withColumn("_q", F.col("_eq"))
    out = moments.select(
        "column",
        "n",
        "mean",
        "sd",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    return out.orderBy(order[F.col("column")])


def missingness(df: DataFrame) -> DataFrame:
    """Per column: null count and share of all rows, most missing first."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"{_key(c)}__miss") for c in df.columns]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column"), F.col(f"{_key(c)}__miss").alias("missing_count"))
        for c in df.columns
    ]
    long = wide.select(F.col("__rows"), F.inline(F.array(*rows)))
    return long.select(
        "column",
        "missing_count",
        F.try_divide(F.col("missing_count").cast("double"), F.col("__rows").cast("double")).alias("missing_pct"),
    ).orderBy(F.col("missing_count").desc(), F.col("column").asc())


def home_away_win_rate(df: DataFrame) -> DataFrame:
    """Per ``is_home``: unrounded mean win and a Home or Away label."""
    return (
        df.groupBy("is_home")
        .agg(F.avg(F.col("win").cast("double")).alias("win"))
        .withColumn(
            "location",
            F.when(F.col("is_home") == 1, F.lit("Home")).when(F.col("is_home") == 0, F.lit("Away")),
        )
        .orderBy("is_home")
    )


def value_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column, in one aggregate (a single row reaches the driver)."""
    row = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"{_key(c)}__lo") for c in cols],
        *[F.max(F.col(c).cast("double")).alias(f"{_key(c)}__hi") for c in cols],
    ).first()
    return {c: (row[f"{_key(c)}__lo"], row[f"{_key(c)}__hi"]) for c in cols}


def histogram_bin(x: Column, lo: float, width: float, bins: int) -> Column:
    """Bin 1..bins of ``x`` on edges lo + k*width: [start, end), the last bin closed."""
    raw = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1
    guess = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    start = F.lit(lo) + (guess - 1).cast("double") * F.lit(width)
    end = F.lit(lo) + guess.cast("double") * F.lit(width)
    fixed = (
        F.when((x < start) & (guess > 1), guess - 1)
        .when((x >= end) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    return fixed


def histogram(df: DataFrame, cols: Sequence[str] = HISTOGRAM_COLUMNS, bins: int = 20) -> DataFrame:
    """Equal-width bin counts from min to max for each column; empty bins count 0.

    A constant column spans value - 0.5 to value + 0.5. One pass finds the
    ranges; a second counts every bin with conditional sums.
    """
    ranges = value_ranges(df, cols)
    aggs, rows = [], []
    for c in cols:
        lo, hi = ranges[c]
        if lo is None:
            lo, hi = 0.0, 1.0
        elif lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / bins
        x = F.col(c).cast("double")
        b = histogram_bin(x, lo, width, bins)
        for k in range(1, bins + 1):
            name = f"{_key(c)}__b{k}"
            aggs.append(F.count_if(x.isNotNull() & (b == k)).alias(name))
            start = lo + (k - 1) * width
            end = lo + k * width
            rows.append(
                F.struct(
                    F.lit(c).alias("column"),
                    F.lit(k).alias("bin"),
                    F.lit(float(start)).alias("bin_start"),
                    F.lit(float(end)).alias("bin_end"),
                    F.col(name).alias("n"),
                )
            )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def _long_by_outcome(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("game_id", "team")) -> DataFrame:
    """(keys..., outcome, column, value) rows for win 0 or 1 and non-null values."""
    outcome = F.when(F.col("win") == 0, F.lit("Loss")).when(F.col("win") == 1, F.lit("Win"))
    parts = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
            for c in cols
        ]
    )
    return (
        df.filter(F.col("win").isin(0, 1))
        .select(*keys, outcome.alias("outcome"), F.inline(parts))
        .filter(F.col("value").isNotNull())
    )


def _box_grid(df: DataFrame, cols: Sequence[str], approx: bool) -> DataFrame:
    """Quartiles and rows per (column, outcome), every pair present."""
    if not approx:
        grid = _outcome_grid(df.sparkSession, cols)
        values = _long_by_outcome(df, cols, keys=())
        exact = exact_quantiles(values, "value", ["column", "outcome"], QUARTILES)
        return grid.join(exact, ["column", "outcome"], "left").select(
            "column",
            "outcome",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
        )
    aggs, rows = [], []
    for c in cols:
        for label, code in OUTCOMES:
            x = F.when(F.col("win") == code, F.col(c).cast("double"))
            name = f"{_key(c)}__{label}"
            aggs += [F.count(x).alias(f"{name}__n"), approx_quantiles(x, QUARTILES).alias(f"{name}__q")]
            rows.append(
                F.struct(
                    F.lit(c).alias("column"),
                    F.lit(label).alias("outcome"),
                    F.col(f"{name}__n").alias("n"),
                    F.col(f"{name}__q")[0].alias("q1"),
                    F.col(f"{name}__q")[1].alias("median"),
                    F.col(f"{name}__q")[2].alias("q3"),
                )
            )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def _outcome_grid(spark, cols: Sequence[str]) -> DataFrame:
    """The (column, outcome) label grid: one row per column and outcome (a fixed, tiny table)."""
    return spark.createDataFrame([(c, label) for c in cols for label, _ in OUTCOMES], "column string, outcome string")


def box_stats(df: DataFrame, cols: Sequence[str] = BOX_COLUMNS, approx: bool = False) -> DataFrame:
    """Per column and outcome: n, quartiles, whiskers and the number of outliers.

    Whiskers are the furthest values within 1.5 IQR of the box. The quartile
    grid (one row per column and outcome) is broadcast back to the value rows.
    """
    grid = _box_grid(df, cols, approx)
    fenced = grid.withColumns(
        {
            "_lo_fence": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_hi_fence": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    values = _long_by_outcome(df, cols)
    joined = values.join(F.broadcast(fenced.select("column", "outcome", "_lo_fence", "_hi_fence")), ["column", "outcome"])
    whiskers = joined.groupBy("column", "outcome").agg(
        F.min(F.when(F.col("value") >= F.col("_lo_fence"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_hi_fence"), F.col("value"))).alias("whisker_high"),
    )
    with_whiskers = fenced.join(whiskers, ["column", "outcome"], "left")
    outliers = (
        values.join(F.broadcast(with_whiskers.select("column", "outcome", "whisker_low", "whisker_high")), ["column", "outcome"])
        .groupBy("column", "outcome")
        .agg(
            F.count_if((F.col("value") < F.col("whisker_low")) | (F.col("value") > F.col("whisker_high"))).alias(
                "outliers"
            )
        )
    )
    out = with_whiskers.join(outliers, ["column", "outcome"], "left").withColumn(
        "outliers", F.when(F.col("n") > 0, F.coalesce(F.col("outliers"), F.lit(0)))
    )
    return out.select(
        "column", "outcome", "n", "q1", "median", "q3", "whisker_low", "whisker_high", F.col("outliers").cast("bigint")
    ).orderBy("column", "outcome")


def box_outliers(df: DataFrame, cols: Sequence[str] = BOX_COLUMNS, stats: DataFrame | None = None) -> DataFrame:
    """The rows outside the whiskers of their column and outcome."""
    stats = box_stats(df, cols) if stats is None else stats
    values = _long_by_outcome(df, cols)
    edges = F.broadcast(stats.select("column", "outcome", "whisker_low", "whisker_high"))
    out = values.join(edges, ["column", "outcome"]).filter(
        (F.col("value") < F.col("whisker_low")) | (F.col("value") > F.col("whisker_high"))
    )
    return out.select("column", "outcome", "game_id", "team", "value")


def outcome_summary(df: DataFrame, cols: Sequence[str] = BOX_COLUMNS, approx: bool = False) -> DataFrame:
    """Mean and median of each column for losing and winning sides; always both outcomes."""
    aggs, rows = [], []
    for c in cols:
        for label, code in OUTCOMES:
            x = F.when(F.col("win") == code, F.col(c).cast("double"))
            name = f"{_key(c)}__{label}"
            aggs.append(F.avg(x).alias(f"{name}__mean"))
            if approx:
                aggs.append(F.percentile_approx(x, 0.5, APPROX_ACCURACY).alias(f"{name}__median"))
            rows.append(
                F.struct(
                    F.lit(c).alias("column"),
                    F.lit(label).alias("outcome"),
                    F.col(f"{name}__mean").alias("mean"),
                    (F.col(f"{name}__median").cast("double") if approx else F.lit(None).cast("double")).alias("median"),
                )
            )
    means = df.agg(*aggs).select(F.inline(F.array(*rows)))
    if approx:
        return means
    medians = exact_quantiles(_long_by_outcome(df, cols, keys=()), "value", ["column", "outcome"], [0.5]).select(
        "column", "outcome", F.col("q")[0].alias("_median")
    )
    return means.join(medians, ["column", "outcome"], "left").select(
        "column", "outcome", "mean", F.col("_median").alias("median")
    )


def form_bin_labels(df: DataFrame, column: str = "win_pct_diff_3") -> DataFrame:
    """Each row's recent-form bin label and order."""
    return df.select(
        "game_id",
        "team",
        column,
        bin_label(column).alias("win_pct_bin"),
        bin_order(column).alias("bin_order"),
    )


def binned_win_rate(
    df: DataFrame, column: str = "win_pct_diff_3", edges=FORM_BIN_EDGES, labels=FORM_BIN_LABELS
) -> DataFrame:
    """Win rate and non-null win count per right-closed bin of ``column``; empty bins kept."""
    order = bin_order(column, edges)
    aggs, rows = [], []
    for i, label in enumerate(labels, start=1):
        w = F.when(order == i, F.col("win").cast("double"))
        aggs += [F.avg(w).alias(f"b{i}__rate"), F.count(w).alias(f"b{i}__n")]
        rows.append(
            F.struct(
                F.lit(label).alias("win_pct_bin"),
                F.lit(i).alias("bin_order"),
                F.col(f"b{i}__rate").alias("win_rate"),
                F.col(f"b{i}__n").alias("n_games"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def team_form_quartiles(features: DataFrame) -> DataFrame:
    """Per season, team and form differential: ``n`` values and their exact quartiles.

    Every season and team of ``features`` has a row for each differential; without values ``n`` is 0 and the quartiles are
    null. Rows without a key are left out.
    """
    names = [name for name, _ in DIFFERENTIALS]
    keys = ["season", "team", "column"]
    rows = checkpoint(features.dropna(subset=["season", "team"]).unpivot(["season", "team"], names, "column", "value"))
    found = exact_quantiles(rows, "value", keys, [0.25, 0.5, 0.75])
    quartiles = [F.col("q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75"])]
    return rows.select(keys).distinct().join(found, keys, "left").na.fill({"n": 0}).select("team", "season", "column", "n", *quartiles)


def correlation_matrix(df: DataFrame, cols: Sequence[str] = EXPLORATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    Null with fewer than two such rows or a constant column, without error.
    Each row is expanded to one (pair, x, y) entry per unordered pair, and
    one small grouped aggregate of ``regr_*`` moments (numerically stable,
    combined map-side) serves every pair; the result is mirrored.
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    entries = F.array(
        *[
            F.struct(
                F.lit(a).alias("row_column"),
                F.lit(b).alias("col_column"),
                F.col(a).cast("double").alias("x"),
                F.col(b).cast("double").alias("y"),
            )
            for a, b in pairs
        ]
    )
    long = df.select(F.inline(entries)).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    moments = long.groupBy("row_column", "col_column").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    raw = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when(F.col("row_column") == F.col("col_column"), F.lit(1.0)).otherwise(
        F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0))
    )
    upper = moments.select("row_column", "col_column", F.when(defined, r).alias("corr"))
    mirrored = upper.filter(F.col("row_column") != F.col("col_column")).select(
        F.col("col_column").alias("row_column"), F.col("row_column").alias("col_column"), "corr"
    )
    grid = df.sparkSession.createDataFrame([(a, b) for a in cols for b in cols], "row_column string, col_column string")
    return grid.join(upper.unionByName(mirrored), ["row_column", "col_column"], "left")


def scatter_density(df: DataFrame, x: str = "win_pct_diff_3", y: str = "win", places: int = 6) -> DataFrame:
    """Rows at each point (``x`` rounded half-up to ``places``, ``y``)."""
    return (
        df.filter(F.col(y).isNotNull())
        .groupBy(decimal_round(x, places).alias(x), F.col(y))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name and Spark type, with the table's row and column counts."""
    n_cols = len(df.columns)
    rows = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.inline(F.array(*rows)), "n_rows", F.lit(n_cols).alias("n_columns"))
