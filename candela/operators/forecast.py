"""Forecast of each instrument's volatility over its next candles, learned from past ones."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators import daily

HORIZON = 20
FEATURES = ["past_vol", "short_vol", "long_vol", "usual_vol"]


def volatility_features(candles: DataFrame) -> DataFrame:
    """Past volatility over several spans, and ``actual_vol``, that of the next ``HORIZON`` candles, once known.

    Where a span isn't complete yet, the past ``HORIZON`` candles stand in for it.
    """
    series = Window.partitionBy("instrument_key").orderBy("timestamp")
    known = daily.log_returns(candles).withColumn("past_vol", daily.return_volatility(HORIZON))
    so_far = lambda rows: F.avg("past_vol").over(series.rowsBetween(rows, 0))
    return known.select(
        "instrument_key",
        "timestamp",
        "past_vol",
        F.coalesce(F.stddev_samp("log_return").over(series.rowsBetween(-4, 0)), "past_vol").alias("short_vol"),
        so_far(-120).alias("long_vol"),
        so_far(Window.unboundedPreceding).alias("usual_vol"),
        F.lead("past_vol", HORIZON).over(series).alias("actual_vol"),
        F.lead("timestamp", HORIZON).over(series).alias("known_at"),
    )


@dataclass
class VolatilityModel:
    """A linear model of future volatility, and the mean it has to beat; without a model the past is carried on."""

    model: PipelineModel | None
    mean_vol: float | None

    def forecast(self, features: DataFrame) -> DataFrame:
        rows = features.where("past_vol IS NOT NULL")
        if self.model is None:
            return rows.withColumn("forecast_vol", F.col("past_vol"))
        return self.model.transform(rows).withColumn("forecast_vol", F.greatest("prediction", F.lit(0.0)))


def fit_volatility_model(features: DataFrame, until: dt.date) -> VolatilityModel:
    """Learn from the rows whose future was complete before ``until``."""
    learning = features.where((F.col("known_at") < F.lit(until)) & F.col("past_vol").isNotNull() & F.col("actual_vol").isNotNull())
    mean_vol = learning.agg(F.avg("actual_vol")).first()[0]
    if mean_vol is None:
        return VolatilityModel(None, None)
    line = LinearRegression(featuresCol="features", labelCol="actual_vol", solver="normal", regParam=1e-6)
    return VolatilityModel(Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), line]).fit(learning), mean_vol)


def forecast_errors(forecasts: DataFrame, mean_vol: float | None) -> DataFrame:
    """Mean squared errors of the forecast and of always forecasting ``mean_vol``, over days whose future is known."""
    error = lambda guess: F.avg(F.pow(guess - F.col("actual_vol"), 2))
    return forecasts.where("actual_vol IS NOT NULL").agg(
        F.count("*").alias("days"),
        F.count_distinct("instrument_key").alias("instruments"),
        error(F.col("forecast_vol")).alias("forecast_error"),
        error(F.lit(mean_vol).cast("double")).alias("constant_error"),
    )
