"""Find sensor readings that lie far from what a station's history expects.

What is expected follows the sun, as in the forecast: one model for all stations,
which each follows more or less strongly and at a level of its own.  Broken
sensors are among the readings that it is learned from, so levels are medians, and
readings far from their station's median count for nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusline.functions.convert import hundredths
from nimbusline.operators.ordering import join_on_keys
from nimbusline.plans.forecast import learn_moves, sun_features
from nimbusline.plans.reports import keyed_rows
from nimbusline.schema import STATION
from nimbusline.session import prepare, write_once
from nimbusline.sources.tables import SENSORS, read_table

#: A reading is listed if it is off by more than this many degrees, and by more
#: than this many times what is usual at its station.
LEAST_DEGREES = 10.0
LEAST_TIMES = 5.0

#: Readings this far from the station's median, in degrees and in median distances
#: from it, are always listed; the expectation keeps near enough to the median for that.
FAR_DEGREES, FAR_TIMES = 20.0, 6.0

#: A station's temperature follows the common model this many times at most.
MOST_STRENGTH = 5.0


def _with_medians(points: DataFrame, by: Sequence[str], **values: Column) -> DataFrame:
    """Add the median of each value within the point's station.

    Temperatures are whole hundredths, of which a station has few different ones
    however many readings it has, so exact medians stay small.
    """
    medians = points.groupBy(*by).agg(*[F.median(value).alias(name) for name, value in values.items()])
    return join_on_keys(points, medians, by)


def station_anomalies(log: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    """Readings far from what the station, its coordinates and the time let
    expect: id, event_time, temp_celsius, expected_celsius and typical_deviation,
    the station's median distance between the two.

    A station whose temperatures all lie within 10 degrees has none.  Readings
    without a valid time or temperature take no part.
    """
    features = sun_features()
    rows = keyed_rows(log, cols=[*by, "dt", "seq", "pos", "temp_celsius", "coord_lat", "coord_lon"])
    cents = hundredths("temp_celsius")
    points = rows.select(*by, "event_time", (cents / 100.0).alias("temp_celsius"), *[x.alias(n) for n, x in features.items()])
    points = write_once(points.where(F.col("temp_celsius").isNotNull()), "points")
    t = F.col("temp_celsius")
    points = _with_medians(points, by, middle=t)
    points = write_once(_with_medians(points, by, spread=F.round(F.abs(t - F.col("middle")), 3)), "spread")

    usual = points.where(F.abs(t - F.col("middle")) <= LEAST_DEGREES / 2 + LEAST_TIMES * F.col("spread"))
    weights = learn_moves(usual, list(features), by)
    curve = sum((F.col(c) * w for c, w in weights.items()), F.lit(0.0))
    strengths = usual.groupBy(*by).agg(F.regr_slope(t, curve).alias("slope"))
    strength = F.when(F.isnan("slope"), 0.0).otherwise(F.least(F.greatest(F.col("slope"), F.lit(0.0)), F.lit(MOST_STRENGTH)))
    points = join_on_keys(points, strengths, by, "left")
    explained = F.coalesce(strength, F.lit(0.0)) * curve
    points = _with_medians(points, by, level=F.round(t - explained, 2))
    room = F.least(FAR_DEGREES - LEAST_DEGREES + FAR_TIMES * F.col("spread"), FAR_DEGREES + (FAR_TIMES - LEAST_TIMES) * F.col("spread"))
    ends = points.groupBy(*by).agg(F.min(t).alias("lowest"), F.max(t).alias("highest"))
    low, high = F.greatest(F.col("middle") - room, "lowest"), F.least(F.col("middle") + room, "highest")
    points = join_on_keys(points, ends, by).withColumn("expected", F.round(F.greatest(low, F.least(high, F.col("level") + explained)), 2))

    points = _with_medians(points, by, typical=F.round(F.abs(t - F.col("expected")), 3))
    better = F.col("typical") <= F.col("spread")
    expected, typical = (F.when(better, F.col(a)).otherwise(F.col(b)) for a, b in (("expected", "middle"), ("typical", "spread")))
    judged = points.select(*by, "event_time", "temp_celsius", expected.alias("expected_celsius"), typical.alias("typical_deviation"))
    off = F.round(F.abs(t - F.col("expected_celsius")), 3)
    return judged.where((off > LEAST_DEGREES) & (off > LEAST_TIMES * F.col("typical_deviation")))


def station_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the sensor network that point to a broken sensor."""
    prepare(spark)
    return station_anomalies(read_table(spark, tables_dir, SENSORS))
