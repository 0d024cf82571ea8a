"""One forecasting model for all games together.

The model learns next month's growth from the growth of the months before and
the calendar month, not from levels, so games of every size share it. Its Huber
loss keeps single jumps from bending the fit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROWTH = """
SELECT *, ln(greatest(lag1, 1) / greatest(lag2, 1)) AS last_growth, ln(greatest(lag1, 1) / greatest(ma3, 1)) AS above_mean
FROM __THIS__"""
#: The growth is bounded, so that a forecast is always a finite number above 0.
LEVEL = "SELECT *, greatest(lag1, 1) * exp(greatest(least(growth, 20), -20)) AS pred FROM __THIS__"


def fit(rows: DataFrame, target: str = "avg_players") -> PipelineModel:
    """Train on feature rows of all series; the result adds ``pred`` to rows with the same features.

    Months without players are left out. If no row remains, the forecast is
    last month's value.
    """
    rows = rows.where(f"{target} > 0 AND lag1 > 0").withColumn("label", F.ln(F.col(target) / F.col("lag1")))
    learned = [
        SQLTransformer(statement=GROWTH), OneHotEncoder(inputCol="month_num", outputCol="month", handleInvalid="keep"),
        VectorAssembler(inputCols=["last_growth", "above_mean", "month"], outputCol="features"),
        LinearRegression(loss="huber", predictionCol="growth")]
    if rows.isEmpty():
        learned = [SQLTransformer(statement="SELECT *, 0D AS growth FROM __THIS__")]
    return Pipeline(stages=[*learned, SQLTransformer(statement=LEVEL)]).fit(rows)
