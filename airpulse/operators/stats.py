"""Table-wide statistics: quantile clipping, correlation, least squares and sampling.

Each statistic is one aggregation with partial (map-side) aggregation; the one-row
result is applied to the rows through a scalar subquery, never a collect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse import config
from airpulse.functions.exprs import clip, nan_to_null, pearson, present_columns
from airpulse.functions.ordering import with_running_total

# Accuracy of the approximate quantile sketch: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000


def _clip_to_bounds(df: DataFrame, cols: list[str], bounds: DataFrame, keep: Sequence[str]) -> DataFrame:
    b = bounds.select(F.struct(*bounds.columns)).scalar()
    out = [F.col(k) for k in keep]
    for c in cols:
        v = nan_to_null(c)
        out.append(clip(v, b[f"{c}_lo"], b[f"{c}_hi"]).cast("double").alias(f"{c}_viz"))
    return df.select(*out)


def exact_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """(col, q, value): exact quantiles, linearly interpolated between order statistics.

    Position q(n-1) in each column's sorted non-NULL values.  Values are first
    reduced to a histogram (value, count) by a partial aggregation, so repeated
    values collapse before the shuffle; ranks come from a distributed running total
    over the histogram, and only the few rows holding a wanted rank are kept.
    No task ever holds a whole column.
    """
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("col"), nan_to_null(c).cast("double").alias("v")) for c in cols]))
    ).where(F.col("v").isNotNull())
    hist = long.groupBy("col", "v").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = with_running_total(hist, [F.col("col").asc(), F.col("v").asc()], "cnt", "before")
    per_col = ranked.groupBy("col").agg(F.min("before").alias("_start"), F.sum("cnt").alias("_n"))
    # One row per column and wanted quantile: bounded by len(cols) x len(qs).
    targets = per_col.select("col", "_start", "_n", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    pos = F.col("q") * (F.col("_n") - 1)
    targets = targets.select(
        "col",
        "q",
        (F.col("_start") + F.floor(pos)).cast("bigint").alias("_r_lo"),
        (F.col("_start") + F.ceil(pos)).cast("bigint").alias("_r_hi"),
        (pos - F.floor(pos)).alias("_frac"),
    )
    ends = targets.select("col", "q", "_frac", F.explode(F.array(F.col("_r_lo"), F.col("_r_hi"))).alias("_rank"))
    hit = ranked.join(F.broadcast(ends), "col").where(
        (F.col("before") <= F.col("_rank")) & (F.col("_rank") < F.col("before") + F.col("cnt"))
    )
    picked = hit.groupBy("col", "q").agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"), F.first("_frac").alias("_frac"))
    value = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac"))
    return picked.select("col", "q", value.alias("value"))


def quantile_bounds(
    df: DataFrame, cols: Sequence[str], lo: float = 0.01, hi: float = 0.99, approx: bool = False
) -> DataFrame:
    """One row with ``<c>_lo`` and ``<c>_hi`` for each column.

    Exact bounds interpolate linearly between order statistics (position q(n-1))
    and are computed without holding a column in one task (``exact_quantiles``).
    ``approx=True`` uses a fixed-size sketch per column in one aggregation.
    """
    if approx:
        aggs = [F.percentile_approx(nan_to_null(c).cast("double"), [lo, hi], APPROX_ACCURACY).alias(c) for c in cols]
        row = df.agg(*aggs)
        return row.select(
            *[e for c in cols for e in (F.col(c)[0].alias(f"{c}_lo"), F.col(c)[1].alias(f"{c}_hi"))]
        )
    q = exact_quantiles(df, cols, [lo, hi])
    pivot = q.groupBy().agg(
        *[
            e
            for c in cols
            for e in (
                F.max(F.when((F.col("col") == c) & (F.col("q") == lo), F.col("value"))).alias(f"{c}_lo"),
                F.max(F.when((F.col("col") == c) & (F.col("q") == hi), F.col("value"))).alias(f"{c}_hi"),
            )
        ]
    )
    return pivot


def winsorize(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    lo: float = 0.01,
    hi: float = 0.99,
    approx: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Adds ``<c>_viz``: each column clipped to its table-wide quantiles; NULL stays NULL."""
    cols = present_columns(df, cols if cols is not None else config.POLLUTANTS)
    keep = list(df.columns) if keep is None else list(keep)
    if not cols:
        return df.select(*keep)
    return _clip_to_bounds(df, cols, quantile_bounds(df, cols, lo, hi, approx), keep)


def correlation_matrix(df: DataFrame, variables: Sequence[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of the variables present, each over its own complete rows.

    Each row is unfolded into one (pair, x, y) row per unordered pair and the pair
    statistics are one grouped aggregation with as many groups as pairs, so the
    map-side partial aggregation keeps a handful of rows per task.  Both orders of a
    pair share one value, so the matrix is exactly symmetric.
    """
    variables = list(variables) if variables else list(config.POLLUTANTS + config.WEATHER)
    cols = present_columns(df, variables)
    if not cols:
        return df.sparkSession.createDataFrame([], "var_x string, var_y string, r double, pairs bigint")
    clean = df.select(*[nan_to_null(c).cast("double").alias(c) for c in cols])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    unfolded = clean.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(cols[i]).alias("a"), F.lit(cols[j]).alias("b"), F.col(cols[i]).alias("x"), F.col(cols[j]).alias("y")
                    )
                    for i, j in pairs
                ]
            )
        )
    )
    stats = unfolded.groupBy("a", "b").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    r = pearson(F.col("sxy"), F.col("sxx"), F.col("syy"), F.col("n"))
    forward = F.struct(F.col("a").alias("var_x"), F.col("b").alias("var_y"))
    backward = F.struct(F.col("b").alias("var_x"), F.col("a").alias("var_y"))
    orders = F.when(F.col("a") == F.col("b"), F.array(forward)).otherwise(F.array(forward, backward))
    out = stats.select(F.explode(orders).alias("_o"), r.alias("r"), F.col("n").cast("bigint").alias("pairs"))
    return out.select("_o.var_x", "_o.var_y", "r", "pairs")


def _fit_aggs(x: Column, y: Column) -> list[Column]:
    both = x.isNotNull() & y.isNotNull()
    return [
        F.regr_count(y, x).cast("bigint").alias("pairs"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.regr_avgx(y, x).alias("_ax"),
        F.regr_avgy(y, x).alias("_ay"),
        F.min(F.when(both, x)).alias("x_min"),
        F.max(F.when(both, x)).alias("x_max"),
    ]


def _fit_row(stats: DataFrame) -> DataFrame:
    ok = (F.col("pairs") >= 2) & (F.col("_sxx") > 0)
    slope = F.when(ok, F.try_divide(F.col("_sxy"), F.col("_sxx")))
    return stats.select(
        "pairs",
        slope.alias("slope"),
        F.when(ok, F.col("_ay") - slope * F.col("_ax")).alias("intercept"),
        "x_min",
        "x_max",
    )


def linear_fit(df: DataFrame, x: str = "temp", y: str = "pm25") -> DataFrame:
    """One row: pairs, OLS slope and intercept of y on x, and the x range of the pairs.

    Slope and intercept are NULL below two pairs or for constant x.
    """
    if x not in df.columns or y not in df.columns:
        return df.sparkSession.createDataFrame(
            [(0, None, None, None, None)], "pairs bigint, slope double, intercept double, x_min double, x_max double"
        )
    xv, yv = nan_to_null(x).cast("double"), nan_to_null(y).cast("double")
    return _fit_row(df.agg(*_fit_aggs(xv, yv)))


def fit_line(df: DataFrame, x: str = "temp", y: str = "pm25", points: int = 100) -> DataFrame:
    """Evenly spaced points of the fitted line from the smallest to the largest fitted x."""
    fit = linear_fit(df, x, y).where(F.col("slope").isNotNull())
    step = (F.col("x_max") - F.col("x_min")) / F.lit(float(max(points - 1, 1)))
    pts = fit.select("slope", "intercept", "x_min", "x_max", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_no"))
    xs = F.col("x_min") + F.col("point_no") * step
    return pts.select(
        F.col("point_no").cast("int"),
        xs.alias("x"),
        (F.col("intercept") + F.col("slope") * xs).alias("y_fit"),
    )


def sample_pairs(
    df: DataFrame, x: str = "temp", y: str = "pm25", n: int = 8000, seed: int = 42, key: Sequence[str] = ("timestamp", "station_id")
) -> DataFrame:
    """A repeatable sample of exactly min(n, candidates) complete (x, y) rows.

    Rows are ranked by a seeded hash of their key, so the same rows come back for
    the same input whatever the partitioning; the top-n is a bounded per-task heap.
    """
    xv, yv = nan_to_null(x).cast("double"), nan_to_null(y).cast("double")
    cand = df.select(*[F.col(k) for k in key], xv.alias("x"), yv.alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    rank = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return cand.orderBy(rank, *[F.col(k) for k in key]).limit(n)


def with_fitted(sample: DataFrame) -> DataFrame:
    """Adds ``y_fit`` from the OLS line fitted to exactly these rows."""
    fit = _fit_row(sample.agg(*_fit_aggs(F.col("x"), F.col("y"))))
    f = fit.select(F.struct("slope", "intercept")).scalar()
    return sample.withColumn("y_fit", f["intercept"] + f["slope"] * F.col("x"))
