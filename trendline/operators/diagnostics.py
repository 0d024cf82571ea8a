"""Autocorrelation, partial autocorrelation, feature correlation, collinearity.

All run on each series' training rows. Autocorrelation sums come from
``lead`` columns in one window pass and one grouped sum; the partial
autocorrelations follow from them by the Durbin-Levinson recursion, run
natively with Spark's ``aggregate`` higher-order function over the lag array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.operators import linalg

KEY = "game_name"
TARGET = "avg_players"
MAX_LAG = 24
CORR_VARS = ["avg_players", "lag1", "lag2", "ma3", "month_num"]
COND_VARS = ["lag1", "lag2", "ma3", "month_num"]


def acf_arrays(train: DataFrame, max_lag: int = MAX_LAG, key: str = KEY, target: str = TARGET) -> DataFrame:
    """Per series: ``n`` and ``r``, the autocorrelations at lags 0..max_lag.

    ``r_k = sum_t d_t d_(t+k) / sum_t d_t^2`` with ``d = y - mean(y)``; one mean
    and one denominator for every lag. ``r`` is NULL for a constant series.
    """
    order = Window.partitionBy(key).orderBy("row_no")
    centred = train.select(key, "row_no", target,
                           (F.col(target) - F.avg(target).over(Window.partitionBy(key))).alias("d"))
    products = centred.select(key, target, *[(F.col("d") * F.lead("d", k).over(order)).alias(f"p{k}")
                                     for k in range(max_lag + 1)])
    sums = products.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                     (F.min(target) < F.max(target)).alias("varies"),
                                     *[F.coalesce(F.sum(f"p{k}"), F.lit(0.0)).alias(f"s{k}")
                                       for k in range(max_lag + 1)])
    # The mean of equal values can be off by a rounding error, so s0 alone doesn't tell.
    r = F.when(F.col("varies") & (F.col("s0") > 0), F.array(*[F.col(f"s{k}") / F.col("s0") for k in range(max_lag + 1)]))
    return sums.select(key, "n", r.alias("r"))


# Durbin-Levinson over r[0..K]: phi holds phi_(k-1, 1..k-1); pacf collects phi_kk.
_DURBIN_LEVINSON = """
aggregate(
  sequence(1, {K}),
  named_struct('phi', cast(array() as array<double>), 'pacf', cast(array() as array<double>)),
  (acc, k) -> named_struct(
    'phi', concat(
      transform(acc.phi, (p, i) -> p - try_divide(
          r[k] - aggregate(transform(acc.phi, (q, j) -> q * r[k - 1 - j]), cast(0 as double), (s, x) -> s + x),
          1 - aggregate(transform(acc.phi, (q, j) -> q * r[j + 1]), cast(0 as double), (s, x) -> s + x))
        * acc.phi[k - 2 - i]),
      array(try_divide(
          r[k] - aggregate(transform(acc.phi, (q, j) -> q * r[k - 1 - j]), cast(0 as double), (s, x) -> s + x),
          1 - aggregate(transform(acc.phi, (q, j) -> q * r[j + 1]), cast(0 as double), (s, x) -> s + x)))),
    'pacf', concat(acc.pacf, array(try_divide(
          r[k] - aggregate(transform(acc.phi, (q, j) -> q * r[k - 1 - j]), cast(0 as double), (s, x) -> s + x),
          1 - aggregate(transform(acc.phi, (q, j) -> q * r[j + 1]), cast(0 as double), (s, x) -> s + x))))),
  acc -> acc.pacf)
"""


def correlogram_arrays(train: DataFrame, max_lag: int = MAX_LAG, key: str = KEY,
                       target: str = TARGET) -> DataFrame:
    """Per series: ``n``, ``r`` (lags 0..K) and ``pacf`` (lags 1..K)."""
    acf = acf_arrays(train, max_lag, key, target)
    return acf.withColumn("pacf", F.when(F.col("r").isNotNull(), F.expr(_DURBIN_LEVINSON.format(K=max_lag))))


def autocorrelation(arrays: DataFrame, max_lag: int = MAX_LAG, key: str = KEY) -> DataFrame:
    """Rows (lag, acf, n) for lags 0..max_lag below n."""
    return (arrays.select(key, "n", F.posexplode(F.array_repeat(F.lit(0), max_lag + 1)).alias("lag", "z"), "r")
            .where(F.col("lag") < F.col("n"))
            .select(key, F.col("lag").cast("int").alias("lag"), F.col("r")[F.col("lag")].alias("acf"), "n"))


def partial_autocorrelation(arrays: DataFrame, max_lag: int = MAX_LAG, key: str = KEY) -> DataFrame:
    """Rows (lag, pacf, n) for lags 0..max_lag below floor(n / 2); lag 0 is 1."""
    value = F.when(F.col("lag") == 0, F.when(F.col("r").isNotNull(), F.lit(1.0))) \
        .otherwise(F.col("pacf")[F.col("lag") - 1])
    return (arrays.select(key, "n", "r", "pacf",
                          F.posexplode(F.array_repeat(F.lit(0), max_lag + 1)).alias("lag", "z"))
            .where(F.col("lag") < F.floor(F.col("n") / 2))
            .select(key, F.col("lag").cast("int").alias("lag"), value.alias("pacf"), "n"))


def chart_correlogram(arrays: DataFrame, max_lag: int = MAX_LAG, key: str = KEY) -> DataFrame:
    """ACF and PACF by lag (from 1) with 95% bands."""
    k = F.col("lag")
    prior_sq = F.aggregate(F.slice(F.col("r"), 2, k - 1), F.lit(0.0), lambda s, x: s + x * x)
    acf = F.col("r")[k]
    acf_band = F.when(acf.isNotNull(),
                      F.lit(1.96) * F.sqrt((F.lit(1.0) + F.lit(2.0) * prior_sq) / F.col("n")))
    pacf = F.when(k < F.floor(F.col("n") / 2), F.col("pacf")[k - 1])
    pacf_band = F.when(acf.isNotNull(), F.lit(1.96) / F.sqrt(F.col("n")))
    return (arrays.select(key, "n", "r", "pacf",
                          F.posexplode(F.array_repeat(F.lit(0), max_lag + 1)).alias("lag", "z"))
            .where((F.col("lag") >= 1) & (F.col("lag") < F.col("n")))
            .select(key, k.cast("int").alias("lag"), acf.alias("acf"), pacf.alias("pacf"),
                    acf_band.alias("acf_band"), pacf_band.alias("pacf_band")))


def feature_correlation(train: DataFrame, variables=CORR_VARS, key: str = KEY) -> DataFrame:
    """Pearson correlation of every ordered pair of variables per series (>= 2 rows).

    Built from ``covar_pop`` and ``stddev_pop`` so that a constant variable
    gives NULL rather than a division error.
    """
    v = list(variables)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.stddev_pop(F.col(a).cast("double")).alias(f"sd{i}") for i, a in enumerate(v)]
    aggs += [F.covar_pop(F.col(v[i]).cast("double"), F.col(v[j]).cast("double")).alias(f"cv{i}_{j}")
             for i, j in linalg.pair_index(len(v))]
    stats = train.groupBy(key).agg(*aggs).where(F.col("n") >= 2)

    def corr(i, j):
        a, b = min(i, j), max(i, j)
        den = F.col(f"sd{i}") * F.col(f"sd{j}")
        return F.when((F.col(f"sd{i}") > 0) & (F.col(f"sd{j}") > 0), F.col(f"cv{a}_{b}") / den)

    pairs = F.array(*[F.struct(F.lit(v[i]).alias("var_a"), F.lit(v[j]).alias("var_b"), corr(i, j).alias("corr"))
                      for i in range(len(v)) for j in range(len(v))])
    return stats.select(key, F.explode(pairs).alias("c")).select(key, "c.var_a", "c.var_b", "c.corr")


def condition_number(train: DataFrame, variables=COND_VARS, key: str = KEY) -> DataFrame:
    """Ratio of largest to smallest singular value of the raw train features.

    The 4x4 Gram matrix comes from native grouped sums of products; only its
    eigenvalues are computed in a batched pandas UDF.
    """
    v = list(variables)
    if len(v) != 4:
        raise ValueError("condition_number expects four features")
    sums = [F.sum(F.col(v[i]).cast("double") * F.col(v[j]).cast("double")).alias(f"g{i}_{j}")
            for i, j in linalg.pair_index(4)]
    gram = train.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"), *sums)
    cond = linalg.make_condition_number()
    return gram.select(key, "row_count",
                       cond(F.col("row_count").cast("double"),
                            *[F.col(f"g{i}_{j}") for i, j in linalg.pair_index(4)]).alias("cond"))
