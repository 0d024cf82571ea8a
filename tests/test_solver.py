"""Weights from moments against NumPy's least squares, at every magnitude."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendline.operators import linalg, models


def fit(spark, x, y):
    """Weights of a fit with intercept over the columns of ``x``."""
    p = x.shape[1]
    rows = spark.createDataFrame([tuple(map(float, (*a, b))) for a, b in zip(x, y)], [*[f"x{i}" for i in range(p)], "y"])
    moments = rows.agg(*models.moment_aggregates([f"x{i}" for i in range(p)], "y"))
    return np.array(models.solve_from_moments(moments, p, F.lit(0.0), F.lit(False)).first().coef)


@pytest.mark.parametrize("deviation", [1.0, 3e6, 1e9])
def test_seasonal_terms_stay_beside_a_large_feature(spark, deviation):
    rng = np.random.default_rng(1)
    month = np.arange(48) * np.pi / 6
    x = np.column_stack([rng.normal(5 * deviation, deviation, 48), np.sin(month), np.cos(month)])
    y = x @ [0.4, 2 * deviation, -deviation] + rng.normal(0, deviation / 10, 48)
    centred = x - x.mean(axis=0)
    want = np.linalg.lstsq(centred / centred.std(axis=0), y - y.mean(), rcond=None)[0] / centred.std(axis=0)
    assert np.allclose(fit(spark, x, y), want, rtol=1e-6)


def test_only_constant_features_get_weight_zero(spark):
    x = np.column_stack([np.full(12, 0.1), np.arange(12.0) * 1e-6])
    weights = fit(spark, x, np.arange(12.0))
    assert weights[0] == 0 and np.isclose(weights[1], 1e6)
    assert linalg.pair_index(2) == [(0, 0), (0, 1), (1, 1)]
