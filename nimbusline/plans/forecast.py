"""Predict each station's temperature from its past readings.

One linear model for all stations says how the temperature moves with the sun:
over the day by local solar time, and over the year by latitude.  Each station
then adds its own level, the mean of what the model leaves unexplained before
the split.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import pi

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusline.functions.convert import round2
from nimbusline.operators.ordering import join_on_keys
from nimbusline.plans.reports import keyed_rows
from nimbusline.schema import STATION
from nimbusline.session import prepare
from nimbusline.sources.tables import READINGS, read_table

DEFAULT_SPLIT = "2026-08-01 00:00:00"

DAY_SECONDS = 86_400
YEAR_SECONDS = 365.25 * DAY_SECONDS


def sun_features() -> dict[str, Column]:
    """Where the sun stands for a row's time and coordinates; a missing
    or impossible coordinate counts as 0."""
    seconds = F.unix_seconds("event_time")
    lat, lon = (F.when(F.abs(F.col(c)) <= 360, F.col(c).cast("double")).otherwise(0.0) for c in ("coord_lat", "coord_lon"))
    day = 2 * pi * (seconds / DAY_SECONDS + lon / 360)
    year = 2 * pi * seconds / YEAR_SECONDS
    return {
        "day_cos": F.cos(day),
        "day_sin": F.sin(day),
        "year_cos": F.cos(year),
        "year_sin": F.sin(year),
        "lat_year_cos": lat / 90 * F.cos(year),
        "lat_year_sin": lat / 90 * F.sin(year),
    }


def learn_moves(points: DataFrame, features: Sequence[str], by: Sequence[str] = STATION) -> dict[str, float]:
    """How much the temperature moves with each feature.

    Learned from the differences to each station's own means, so that the levels
    of the stations do not blur the rest.  Without points nothing moves.
    """
    columns = ["temp_celsius", *features]
    stations = points.groupBy(*by).agg(*[F.avg(c).alias(f"mean_{c}") for c in columns])
    moves = join_on_keys(points, stations, by).select(*[(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in columns])
    if moves.isEmpty():
        return dict.fromkeys(features, 0.0)
    moves = VectorAssembler(inputCols=list(features), outputCol="features").transform(moves)
    learner = LinearRegression(labelCol="temp_celsius", fitIntercept=False, regParam=1e-3, solver="normal")
    return dict(zip(features, learner.fit(moves).coefficients.tolist()))


def temperature_forecast(log: DataFrame, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Predictions for the points at or after ``split``, a UTC time, next to
    what was measured: id, event_time, temp_celsius, predicted_celsius.

    Only readings before the split are learned from.  A station without any
    takes the level of all.  Without readings before the split there is nothing
    to predict from, and no row.
    """
    features = sun_features()
    rows = keyed_rows(log, cols=["id", "dt", "seq", "pos", "temp_celsius", "coord_lat", "coord_lon"])
    points = rows.select("id", "event_time", round2("temp_celsius").alias("temp_celsius"), *[x.alias(n) for n, x in features.items()])
    points = points.where(F.col("temp_celsius").isNotNull())
    past = points.where(F.col("event_time") < F.lit(split).cast("timestamp"))
    later = points.where(F.col("event_time") >= F.lit(split).cast("timestamp"))

    means = [F.avg(c).alias(f"mean_{c}") for c in ("temp_celsius", *features)]
    overall = past.agg(*means).first()
    if overall["mean_temp_celsius"] is None:
        return later.select("id", "event_time", "temp_celsius", F.lit(0.0).alias("predicted_celsius")).limit(0)
    stations = past.groupBy("id").agg(*means)
    weights = learn_moves(past, list(features))

    def explained(prefix: str = "") -> Column:
        return sum((F.col(prefix + c) * w for c, w in weights.items()), F.lit(0.0))

    level_of_all = overall["mean_temp_celsius"] - sum(overall[f"mean_{c}"] * w for c, w in weights.items())
    levels = stations.select("id", (F.col("mean_temp_celsius") - explained("mean_")).alias("level"))
    predicted = F.coalesce("level", F.lit(level_of_all)) + explained()
    return join_on_keys(later, levels, ["id"], "left").select("id", "event_time", "temp_celsius", predicted.alias("predicted_celsius"))


def temperature_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's predicted and measured temperatures since the split."""
    prepare(spark)
    return temperature_forecast(read_table(spark, tables_dir, READINGS))
