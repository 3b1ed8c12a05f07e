"""Plain-Python versions of the ingest rules, used as independent checks.

They read payloads with the ``json`` module and apply the typing rules of a
permissive parse by hand, row by row, so they share no code with the Spark
jobs under test.
"""

from __future__ import annotations

import json
import math
import re
import struct
from datetime import datetime, timezone

import numpy as np

DT_RE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


class _Num(str):
    """A JSON number kept as its source text."""


class _Int(_Num):
    pass


class _Float(_Num):
    pass


def load_object(text):
    """The payload as a dict when it is one JSON object, else None."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_int=_Int, parse_float=_Float, parse_constant=_Float)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def as_float32(v):
    if isinstance(v, _Num):
        return float(np.float32(float(v)))
    return None


def as_int32(v):
    if isinstance(v, _Int):
        n = int(v)
        return n if -(2**31) <= n < 2**31 else None
    return None


def as_string(v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _get(d, *path):
    cur = d
    for p in path:
        if not isinstance(cur, dict):
            return None
        cur = cur.get(p)
    return cur


FIELDS = [
    (("coord", "lon"), "coord_lon", as_float32),
    (("coord", "lat"), "coord_lat", as_float32),
    (("base",), "base", as_string),
    (("main", "temp"), "temp", as_float32),
    (("main", "feels_like"), "feels_like", as_float32),
    (("main", "temp_min"), "temp_min", as_float32),
    (("main", "temp_max"), "temp_max", as_float32),
    (("main", "pressure"), "pressure", as_int32),
    (("main", "humidity"), "humidity", as_int32),
    (("main", "sea_level"), "sea_level", as_int32),
    (("main", "grnd_level"), "grnd_level", as_int32),
    (("visibility",), "visibility", as_int32),
    (("wind", "speed"), "wind_speed", as_float32),
    (("wind", "deg"), "wind_deg", as_int32),
    (("clouds", "all"), "clouds_all", as_int32),
    (("dt",), "dt", as_string),
    (("sys", "type"), "sys_type", as_int32),
    (("sys", "id"), "sys_id", as_int32),
    (("sys", "country"), "sys_country", as_string),
    (("sys", "sunrise"), "sys_sunrise", as_int32),
    (("sys", "sunset"), "sys_sunset", as_int32),
    (("timezone",), "timezone", as_int32),
    (("id",), "id", as_int32),
    (("name",), "name", as_string),
    (("cod",), "cod", as_int32),
]


def flat_rows(seq, value):
    """Flat rows of one topic record: dicts with the flat columns, seq, pos
    and Celsius narrowed to float32 (the payload's own Celsius replaced)."""
    text = None if value is None else bytes(value).decode("utf-8", errors="replace")
    obj = load_object(text)
    if obj is None:
        return []
    weather = obj.get("weather")
    if not isinstance(weather, list) or not weather:
        return []
    base = {name: conv(_get(obj, *path)) for path, name, conv in FIELDS}
    temp = base["temp"]
    base["temp_celsius"] = None if temp is None else float(np.float32(temp - 273.15))
    out = []
    for pos, cond in enumerate(weather):
        row = dict(base)
        c = cond if isinstance(cond, dict) else {}
        row["weather_id"] = as_int32(c.get("id"))
        row["weather_main"] = as_string(c.get("main"))
        row["weather_description"] = as_string(c.get("description"))
        row["weather_icon"] = as_string(c.get("icon"))
        row["seq"] = seq
        row["pos"] = pos
        out.append(row)
    return out


def reject_reason(value):
    if value is None:
        return "null_value"
    text = bytes(value).decode("utf-8", errors="replace")
    obj = load_object(text)
    if obj is None:
        return "not_an_object"
    weather = obj.get("weather")
    if not isinstance(weather, list) or not weather:
        return "no_conditions"
    return None


def event_time(dt):
    if dt is None or not DT_RE.fullmatch(dt):
        return None
    try:
        return datetime.strptime(dt, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def cents(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return int(np.rint(float(x) * 100.0))


def float32(x):
    return None if x is None else struct.unpack("f", struct.pack("f", x))[0]
