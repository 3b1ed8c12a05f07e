"""Current weather for every location, from the nearest station if it has none.

Places are points on a sphere, sorted into cubes.  A location looks for stations
in its own cube and the 26 around it, which hold all that are nearer than a cube
is wide.  If the nearest one found is farther away, or there is none, larger cubes are
tried.  So no location is ever compared with all stations of the world, unless
there are hardly any.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusline.functions.convert import round2
from nimbusline.plans.reports import newest_first, timed_rows
from nimbusline.session import prepare, write_once
from nimbusline.sources.tables import LOCATIONS, READINGS, read_table

EARTH_KM = 6371.0

#: Widths of the cubes, for a sphere of radius 1; the last ones hold it whole.
WIDTHS = (1 / 64, 1 / 16, 1 / 4, 2.0)

DEFAULT_NOW = datetime(2026, 8, 28)
DEFAULT_HOURS = 24

POINT = ("x", "y", "z")
TAKEN = ("station_id", "event_time", "temp_celsius", "weather_main")


def _with_point(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Add the place on the sphere; rows without finite coordinates go."""
    finite = [F.abs(F.col(c).cast("double")) < float("inf") for c in (lat, lon)]  # NaN is greater
    a, b = F.radians(F.col(lat).cast("double")), F.radians(F.col(lon).cast("double"))
    return df.where(finite[0] & finite[1]).withColumns({"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)})


def _cube(width: float, *steps: Column) -> Column:
    moved = steps or (F.lit(0),) * 3
    return F.struct(*[(F.floor(F.col(c) / width) + step).alias(c) for c, step in zip(POINT, moved)])


def nearest(places: DataFrame, stations: DataFrame) -> DataFrame:
    """For each place (location_id, x, y, z) the nearest station and its distance
    in km; of equally near ones that with the lowest id."""
    found = None
    for width in WIDTHS:
        step = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        around = places.withColumn("i", F.explode(step)).withColumn("j", F.explode(step)).withColumn("k", F.explode(step))
        around = around.select("location_id", *[F.col(c).alias(f"_{c}") for c in POINT], _cube(width, F.col("i"), F.col("j"), F.col("k")).alias("cube"))
        chord = F.sqrt(sum(((F.col(c) - F.col(f"_{c}")) ** 2 for c in POINT), F.lit(0.0)))
        pairs = around.join(stations.withColumn("cube", _cube(width)), "cube").withColumn("chord", chord)
        best = pairs.groupBy("location_id").agg(F.min(F.struct("chord", *TAKEN)).alias("best"))
        last = width == WIDTHS[-1]
        best = write_once(best.where(F.lit(last) | (F.col("best.chord") <= width)), "nearest")
        found = best if found is None else found.unionByName(best)
        places = write_once(places.join(best, "location_id", "left_anti"), "farther") if not last else places
    distance = 2 * EARTH_KM * F.asin(F.least(F.col("best.chord") / 2, F.lit(1.0)))
    return found.select("location_id", distance.alias("distance_km"), *[f"best.{c}" for c in TAKEN])


def current_weather_everywhere(locations: DataFrame, log: DataFrame, now: datetime = DEFAULT_NOW, max_hours: int = DEFAULT_HOURS) -> DataFrame:
    """One row for each location: its own station's newest reading up to ``now``,
    or the nearest station's if that is missing, has no temperature or is older
    than ``max_hours``; all null where there is none."""
    at = F.lit(f"{now:%Y-%m-%d %H:%M:%S}").cast("timestamp")
    rows = timed_rows(log, ["id", "temp_celsius", "weather_main", "coord_lat", "coord_lon"]).where(F.col("event_time") <= at)
    shown = F.struct("event_time", round2("temp_celsius").alias("temp_celsius"), "weather_main", "coord_lat", "coord_lon")
    newest = rows.groupBy(F.col("id").alias("station_id")).agg(F.max_by(shown, newest_first()).alias("r")).select("station_id", "r.*")
    fresh = (F.col("event_time") >= at - F.expr(f"INTERVAL {max_hours} HOURS")) & F.col("temp_celsius").isNotNull()
    usable = write_once(newest.where(fresh & F.col("station_id").isNotNull()), "usable")

    own = locations.join(usable, F.col("location_id") == F.col("station_id")).select("location_id", F.lit(0.0).alias("distance_km"), *TAKEN)
    others = locations.join(usable, F.col("location_id") == F.col("station_id"), "left_anti")
    places = _with_point(others, "lat", "lon").select("location_id", *POINT)
    taken = own.unionByName(nearest(write_once(places, "places"), _with_point(usable, "coord_lat", "coord_lon")))
    return locations.select("location_id").join(taken, "location_id", "left").select("location_id", "station_id", "distance_km", *TAKEN[1:])


def current_weather_everywhere_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location's current weather, its own or the nearest."""
    prepare(spark)
    return current_weather_everywhere(read_table(spark, tables_dir, LOCATIONS), read_table(spark, tables_dir, READINGS))
