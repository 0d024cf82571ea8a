"""Per-series linear forecasts: fits from grouped moments, and error scores.

A fit over a group of rows needs only the count, the means and the population
covariances of features and target. Spark computes those with mergeable
aggregates in one pass per series; the small solve then runs per row of the
result (see :mod:`trendline.operators.linalg`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.operators import linalg

KEY = "game_name"
TARGET = "avg_players"


@dataclass(frozen=True)
class ModelSpec:
    """A linear model: features in order, ridge penalty and standardisation."""
    model_name: str
    features: tuple[str, ...]
    alpha: float = 0.0
    standardize: bool = False


FULL_OLS = ModelSpec("full_ols", ("lag1", "lag2", "ma3", "month_num"))
LAG1_OLS = ModelSpec("lag1_ols", ("lag1",))
SEASONAL_OLS = ModelSpec("seasonal_ols", ("lag1", "month_sin", "month_cos"))
SEASONAL_RIDGE = ModelSpec("seasonal_ridge", ("lag1", "month_sin", "month_cos"), alpha=10.0, standardize=True)


def moment_aggregates(features: list[str], target: str = TARGET, mask: Column | None = None,
                      over=None, prefix: str = "m_") -> list[Column]:
    """Count, means and covariances of complete rows, as aggregate columns.

    A row counts only when the target and every feature are non-NULL (and
    ``mask`` holds); each input is masked so that all moments see the same rows.
    ``over`` turns them into window aggregates over a frame.
    """
    complete = F.col(target).isNotNull()
    for f in features:
        complete = complete & F.col(f).isNotNull()
    if mask is not None:
        complete = complete & mask

    def m(c):
        return F.when(complete, F.col(c).cast("double"))

    def agg(expr: Column) -> Column:
        return expr.over(over) if over is not None else expr

    p = len(features)
    cols = [agg(F.count(m(target))).alias(f"{prefix}n"), agg(F.avg(m(target))).alias(f"{prefix}my")]
    cols += [agg(F.avg(m(f))).alias(f"{prefix}mx{i}") for i, f in enumerate(features)]
    cols += [agg(F.covar_pop(m(features[i]), m(features[j]))).alias(f"{prefix}c{i}_{j}")
             for i, j in linalg.pair_index(p)]
    cols += [agg(F.covar_pop(m(f), m(target))).alias(f"{prefix}cy{i}") for i, f in enumerate(features)]
    return cols


def moment_names(p: int, prefix: str = "m_") -> list[str]:
    """Names of the moment columns for p features, in :func:`moment_aggregates` order."""
    return ([f"{prefix}n", f"{prefix}my"] + [f"{prefix}mx{i}" for i in range(p)]
            + [f"{prefix}c{i}_{j}" for i, j in linalg.pair_index(p)] + [f"{prefix}cy{i}" for i in range(p)])


def solve_from_moments(df: DataFrame, p: int, alpha: Column, standardize: Column) -> DataFrame:
    """Add ``intercept`` and ``coef`` from the ``m_*`` moment columns; drop them."""
    weights = linalg.solve_weights(
        p, F.col("m_n"), {ij: F.col(f"m_c{ij[0]}_{ij[1]}") for ij in linalg.pair_index(p)},
        [F.col(f"m_cy{i}") for i in range(p)], alpha, standardize)
    solved = df.withColumn("w", weights)
    coef = F.array(*[F.col(f"w.b{i}") for i in range(p)])
    intercept = F.col("m_my") - sum((F.col(f"w.b{i}") * F.col(f"m_mx{i}") for i in range(p)), F.lit(0.0))
    moment_cols = [c for c in df.columns if c.startswith("m_")]
    return (solved.withColumn("intercept", intercept).withColumn("coef", coef)
            .withColumnRenamed("m_n", "n_rows").drop("w", *[c for c in moment_cols if c != "m_n"]))


def fit(rows: DataFrame, spec: ModelSpec, key: str = KEY, target: str = TARGET) -> DataFrame:
    """One fit per series over ``rows``: model_name, n_rows, intercept, coef.

    Moments merged from several partitions carry rounding errors, so a constant
    feature is told by its smallest and largest value and not by its variance.
    """
    complete = F.lit(True)
    for column in (target, *spec.features):
        complete = complete & F.col(column).isNotNull()
    same = [(F.min(F.when(complete, F.col(f))) == F.max(F.when(complete, F.col(f)))).alias(f"same{i}")
            for i, f in enumerate(spec.features)]
    moments = rows.groupBy(key).agg(*moment_aggregates(list(spec.features), target), *same).where(F.col("m_n") > 0)
    pairs = {f"m_c{i}_{j}": F.col(f"same{i}") | F.col(f"same{j}") for i, j in linalg.pair_index(len(spec.features))}
    pairs |= {f"m_cy{i}": F.col(f"same{i}") for i in range(len(spec.features))}
    moments = moments.withColumns({c: F.when(constant, 0.0).otherwise(F.col(c)) for c, constant in pairs.items()})
    solved = solve_from_moments(moments, len(spec.features), F.lit(spec.alpha), F.lit(spec.standardize))
    return solved.select(key, F.lit(spec.model_name).alias("model_name"), "n_rows", "intercept", "coef")


def predict(rows: DataFrame, fits: DataFrame, spec: ModelSpec, key: str = KEY) -> DataFrame:
    """Join fits to rows by series and add ``pred = intercept + coef . x``."""
    joined = rows.join(fits.where(F.col("model_name") == spec.model_name)
                       .select(key, "model_name", "intercept", "coef"), key, "inner")
    pred = F.col("intercept") + sum(
        (F.col("coef")[i] * F.col(f) for i, f in enumerate(spec.features)), F.lit(0.0))
    return joined.withColumn("pred", pred)


def error_aggregates(y: Column, pred: Column, prefix: str = "") -> list[Column]:
    """MAE, RMSE and MAPE in percent; a zero actual adds 0 to MAPE but still counts."""
    e = y - pred
    ape = F.when(y != 0, F.abs(e) / F.abs(y)).otherwise(F.lit(0.0))
    return [F.avg(F.abs(e)).alias(f"{prefix}mae"),
            F.sqrt(F.avg(e * e)).alias(f"{prefix}rmse"),
            (F.lit(100.0) * F.avg(ape)).alias(f"{prefix}mape")]


def scores(predictions: DataFrame, group: list[str], target: str = TARGET) -> DataFrame:
    """n_rows, mae, rmse, mape of ``pred`` against the target per group."""
    return predictions.groupBy(*group).agg(F.count(F.lit(1)).alias("n_rows"),
                                           *error_aggregates(F.col(target), F.col("pred")))
