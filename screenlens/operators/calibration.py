"""Turn risk scores into observed rates: a score of 0.3 then means three in ten."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_curve(rows: DataFrame) -> IsotonicRegressionModel:
    """The non-decreasing curve of ``p`` closest to ``label`` in squared error over all rows.

    Rows with equal scores are one weighted point before they are sorted, so the fit grows with the number
    of different scores. Between two points the curve is linear; outside them it keeps its end values.
    """
    points = rows.groupBy("p").agg(F.avg(F.col("label").cast("double")).alias("rate"), F.count("*").cast("double").alias("n"))
    fit = IsotonicRegression(featuresCol="p", labelCol="rate", weightCol="n", predictionCol="calibrated_p1")
    return fit.fit(points)


def squared_errors(rows: DataFrame) -> DataFrame:
    """One row: the mean squared error of the raw and of the calibrated scores."""
    return rows.agg(
        F.count("*").alias("n_rows"),
        F.avg(F.pow(F.col("label") - F.col("p"), 2)).alias("raw"),
        F.avg(F.pow(F.col("label") - F.col("calibrated_p1"), 2)).alias("calibrated"),
    )
