"""Observation schemas: the nested payload, the flat row, and the stored order.

A payload on the topic is the weather service's reply for one station, with a
``weather`` array of conditions.  Ingest flattens it into one row per
condition with 30 scalar columns; the stored table adds the arrival number
``seq`` and the condition index ``pos``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fixed nested schema every payload is read with.  Fields are nullable:
# a missing or wrongly typed value becomes null and the rest of the row stays.
CONDITION = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]
)

OBSERVATION = T.StructType(
    [
        T.StructField(
            "coord",
            T.StructType([T.StructField("lon", T.FloatType()), T.StructField("lat", T.FloatType())]),
        ),
        T.StructField("weather", T.ArrayType(CONDITION)),
        T.StructField("base", T.StringType()),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.FloatType()),
                    T.StructField("feels_like", T.FloatType()),
                    T.StructField("temp_min", T.FloatType()),
                    T.StructField("temp_max", T.FloatType()),
                    T.StructField("pressure", T.IntegerType()),
                    T.StructField("humidity", T.IntegerType()),
                    T.StructField("sea_level", T.IntegerType()),
                    T.StructField("grnd_level", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("visibility", T.IntegerType()),
        T.StructField(
            "wind",
            T.StructType([T.StructField("speed", T.FloatType()), T.StructField("deg", T.IntegerType())]),
        ),
        T.StructField("clouds", T.StructType([T.StructField("all", T.IntegerType())])),
        T.StructField("dt", T.StringType()),
        T.StructField(
            "sys",
            T.StructType(
                [
                    T.StructField("type", T.IntegerType()),
                    T.StructField("id", T.IntegerType()),
                    T.StructField("country", T.StringType()),
                    T.StructField("sunrise", T.IntegerType()),
                    T.StructField("sunset", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("timezone", T.IntegerType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("cod", T.IntegerType()),
        T.StructField("temp_celsius", T.FloatType()),
    ]
)

# Payload path -> flat column name, in the order the flattened message lists
# them.  ``weather`` stays an array until the conditions are exploded.
MESSAGE_FIELDS: list[tuple[str, str]] = [
    ("coord.lon", "coord_lon"),
    ("coord.lat", "coord_lat"),
    ("weather", "weather"),
    ("base", "base"),
    ("main.temp", "temp"),
    ("main.feels_like", "feels_like"),
    ("main.temp_min", "temp_min"),
    ("main.temp_max", "temp_max"),
    ("main.pressure", "pressure"),
    ("main.humidity", "humidity"),
    ("main.sea_level", "sea_level"),
    ("main.grnd_level", "grnd_level"),
    ("visibility", "visibility"),
    ("wind.speed", "wind_speed"),
    ("wind.deg", "wind_deg"),
    ("clouds.all", "clouds_all"),
    ("dt", "dt"),
    ("sys.type", "sys_type"),
    ("sys.id", "sys_id"),
    ("sys.country", "sys_country"),
    ("sys.sunrise", "sys_sunrise"),
    ("sys.sunset", "sys_sunset"),
    ("timezone", "timezone"),
    ("id", "id"),
    ("name", "name"),
    ("cod", "cod"),
    ("temp_celsius", "temp_celsius"),
]

# Condition field -> flat column name.
CONDITION_FIELDS: list[tuple[str, str]] = [
    ("id", "weather_id"),
    ("main", "weather_main"),
    ("description", "weather_description"),
    ("icon", "weather_icon"),
]

# The 30 flat observation columns in the order the store declares them.
FLAT_COLUMNS: list[str] = [
    "coord_lon",
    "coord_lat",
    "weather_id",
    "weather_main",
    "weather_description",
    "weather_icon",
    "base",
    "temp",
    "feels_like",
    "temp_min",
    "temp_max",
    "pressure",
    "humidity",
    "sea_level",
    "grnd_level",
    "visibility",
    "wind_speed",
    "wind_deg",
    "clouds_all",
    "dt",
    "sys_type",
    "sys_id",
    "sys_country",
    "sys_sunrise",
    "sys_sunset",
    "timezone",
    "id",
    "name",
    "cod",
    "temp_celsius",
]

# Flat rows as ingest emits them: the 30 columns, then arrival number and
# condition index.
FLAT_WITH_ORDER: list[str] = FLAT_COLUMNS + ["seq", "pos"]

# The stored log's column order: seq, pos, the station id, then the flat
# columns without id.
STORED_COLUMNS: list[str] = ["seq", "pos", "id"] + [c for c in FLAT_COLUMNS if c != "id"]

# Keyed table rows: flat rows with their parsed time and UTC day.
KEYED_COLUMNS: list[str] = FLAT_WITH_ORDER + ["event_time", "obs_date"]



def _flat_types() -> dict[str, T.DataType]:
    """The type of each flat column, as the payload's schema has it."""
    types = {name: CONDITION[field].dataType for field, name in CONDITION_FIELDS}
    for path, name in MESSAGE_FIELDS:
        found: T.DataType = OBSERVATION
        for part in path.split("."):
            found = found[part].dataType
        types[name] = found
    return types


# Keyed rows are read back with this schema: without rows, or with rows of no
# valid day alone, the files do not tell it.
KEYED_SCHEMA = T.StructType(
    [T.StructField(c, _flat_types()[c]) for c in FLAT_COLUMNS]
    + [
        T.StructField("seq", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("obs_date", T.DateType()),
    ]
)


def keyed_schema(seq: T.DataType) -> T.StructType:
    """The keyed rows' schema where the order of arrival is of another type."""
    return T.StructType([T.StructField("seq", seq) if f.name == "seq" else f for f in KEYED_SCHEMA])


# Default row identity and grouping.  ``("dt",)`` keys on the second alone,
# as a store with dt as its whole key does.
DEFAULT_KEYS: tuple[str, ...] = ("id", "dt")
STATION: tuple[str, ...] = ("id",)

# The fields the producer reads from a reply before it publishes it, in the
# order they are checked.  A reply lacking any of them is not published.
REQUIRED_PATHS: list[str] = [
    "weather[0].icon",
    "main.temp",
    "main.humidity",
    "main.pressure",
    "wind.speed",
    "wind.deg",
    "clouds.all",
    "visibility",
]
