"""Dashboard reports over the stored observation log.

The log is resolved on read: last write wins per (station, dt), rows whose
dt is not a valid time are left out, and Celsius values are rounded to whole
hundredths as the page shows them.  From those report rows come the station
summary (latest temperature, mean, count, time range), the latest highlight
values, the chart series with its mean and range, daily averages and a
date-range summary.

Each report is one lazy query: a filter on dt is pushed below the key
resolution and into the Parquet scan, only the needed columns are carried
through the shuffle, and per-station values are grouped aggregations with
map-side partial aggregation, so a busy station never lands in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbusline.functions.convert import DT_PATTERN, event_time, hour_minute, hundredths, mean_of_hundredths, round2
from nimbusline.functions.display import (
    UNIT_DEGREE,
    UNIT_DISTANCE,
    UNIT_PERCENT,
    UNIT_PRESSURE,
    average_label,
    integer_label,
    short_decimal_from_cents,
    temperature_label,
    wind_label,
    with_unit,
)
from nimbusline.operators.keyed import first_seen_wins, last_write_wins
from nimbusline.operators.ordering import bucketed_rank, even_bucket_size, join_on_keys, previous_row, prior_max
from nimbusline.schema import DEFAULT_KEYS, STATION, STORED_COLUMNS
from nimbusline.session import prepare
from nimbusline.sources.tables import READINGS, read_table

# Default station of the single-city chart, and the default reporting range.
DEFAULT_STATION_ID = 3000000
DEFAULT_RANGE_START = "2026-04-01"
DEFAULT_RANGE_END = "2026-05-01"

# Spans into which a chart's time is cut; a chart is not much wider in pixels.
CHART_SLOTS = 200

LATEST_FIELDS = [
    "weather_icon",
    "temp_celsius",
    "sys_sunset",
    "sys_sunrise",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_deg",
    "clouds_all",
    "visibility",
]


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, READINGS)


# ---------------------------------------------------------------- report rows


def keyed_rows(
    log: DataFrame,
    cols: Sequence[str] | None = None,
    keys: Sequence[str] = DEFAULT_KEYS,
    valid_time_only: bool = True,
    dt_range: tuple[str, str] | None = None,
) -> DataFrame:
    """The log resolved by last write wins, with ``event_time``.

    With ``valid_time_only`` rows whose dt is not a valid time are dropped.
    dt is part of every key, so filters on dt commute with the key
    resolution; they are applied first and reach the Parquet scan.  A
    ``dt_range`` of two ``yyyy-MM-dd`` days keeps dt text in [start, end),
    which for the fixed-width form is the same as the time range.
    """
    cols = list(cols or log.columns)
    src = log
    if "dt" in keys:
        if dt_range is not None:
            src = src.where((F.col("dt") >= F.lit(dt_range[0])) & (F.col("dt") < F.lit(dt_range[1])))
        if valid_time_only:
            src = src.where(F.col("dt").rlike(DT_PATTERN))
    kept = last_write_wins(src, keys=keys, cols=cols).withColumn("event_time", event_time("dt"))
    if valid_time_only:
        kept = kept.where(F.col("event_time").isNotNull())
    return kept


def timed_rows(log: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every log row with a valid time, repeated writes included.

    Enough for a report on a station's newest row or its time range: of the
    rows with the greatest time, the latest write is also the one that the key
    resolution keeps, so the log need not be resolved first.
    """
    rows = log.where(F.col("dt").rlike(DT_PATTERN)).select(*dict.fromkeys(["dt", "seq", "pos", *cols]))
    return rows.withColumn("event_time", event_time("dt")).where(F.col("event_time").isNotNull())


def newest_first() -> Column:
    """Greater for a newer row: by time, then arrival, then the first condition."""
    return F.struct(F.col("event_time"), F.col("seq"), -F.col("pos"))


def untimed_bucket(dt: Column) -> Column:
    """Splits dt texts that are no time, in text order: ISO text by the hour,
    other text, such as epoch seconds, by its first six characters.

    The fifth character tells the two apart and lies within both prefixes, so
    the order between buckets is the order of their texts.
    """
    return F.when(F.substring(dt, 5, 1) == "-", F.substring(dt, 1, 13)).otherwise(F.substring(dt, 1, 6))


def station_summary(rows: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    """Per group: count, mean of rounded Celsius, latest rounded Celsius (by
    time, then arrival), first and last time."""
    cents = hundredths("temp_celsius")
    latest = F.max_by(cents, F.struct(F.col("event_time"), F.col("seq")))
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_obs"),
        mean_of_hundredths(cents).alias("avg_temp_celsius"),
        (latest / F.lit(100.0)).alias("latest_temp_celsius"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def latest_values(rows: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    """Per group, the highlight values of the newest row (see
    ``newest_first``), all from that one row; a null there stays null."""
    row = F.struct(F.col("event_time"), *[F.col(c) for c in LATEST_FIELDS])
    newest = F.max_by(row, newest_first()).alias("_latest")
    out = rows.groupBy(*by).agg(newest)
    cols = [F.col(f"_latest.{c}").alias(c) for c in ["event_time", *LATEST_FIELDS]]
    return out.select(*by, *cols).withColumn("temp_celsius", round2("temp_celsius"))


# --------------------------------------------------------------- per-row views


def parse_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row's dt parsed as a UTC time; other forms give null."""
    return _readings(spark, tables_dir).select("seq", "pos", "dt", event_time("dt").alias("event_time"))


def round_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row's Celsius and wind speed rounded to two decimals."""
    return _readings(spark, tables_dir).select(
        "seq", "pos", round2("temp_celsius").alias("temp_celsius"), round2("wind_speed").alias("wind_speed")
    )


def sun_times(log: DataFrame, tz: str = "UTC") -> DataFrame:
    return log.select(
        "seq", "pos", hour_minute("sys_sunrise", tz).alias("sunrise"), hour_minute("sys_sunset", tz).alias("sunset")
    )


def sun_times_job(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Sunrise and sunset of every stored row as HH:mm in zone ``tz``."""
    return sun_times(_readings(spark, tables_dir), tz)


def unit_labels(log: DataFrame) -> DataFrame:
    return log.select(
        "seq",
        "pos",
        temperature_label("temp_celsius").alias("temp_label"),
        integer_label("humidity", UNIT_PERCENT).alias("humidity_label"),
        integer_label("pressure", UNIT_PRESSURE).alias("pressure_label"),
        wind_label("wind_speed").alias("wind_label"),
        integer_label("wind_deg", UNIT_DEGREE).alias("wind_deg_label"),
        integer_label("clouds_all", UNIT_PERCENT).alias("clouds_label"),
        integer_label("visibility", UNIT_DISTANCE).alias("visibility_label"),
    )


def unit_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels with units for every stored row."""
    return unit_labels(_readings(spark, tables_dir))


def empty_input(log: DataFrame) -> DataFrame:
    """One row: the number of rows, and whether there are none."""
    return log.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", (F.col("n_rows") == 0).alias("is_empty"))


def empty_input_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the stored log and whether it is empty."""
    return empty_input(_readings(spark, tables_dir))


# ------------------------------------------------------------------ key views


def last_write_wins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log with one row per (id, dt), the latest write kept."""
    return last_write_wins(_readings(spark, tables_dir).select(*STORED_COLUMNS))


def first_seen_wins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log with one row per (id, dt), the first write kept."""
    return first_seen_wins(_readings(spark, tables_dir).select(*STORED_COLUMNS))


def ordered_history(log: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    """Each group's keyed history with its 1-based time rank (null times
    last, then dt text, then seq).

    Hour buckets of the time, and prefixes of dt text that is no time, split a
    busy station; the rank is the bucket's offset plus the position inside the
    bucket.
    """
    rows = keyed_rows(log, cols=[*by, "dt", "seq", "pos"], valid_time_only=False).drop("pos")
    t = F.col("event_time")
    buckets = [
        t.isNull().cast("string"),
        F.when(t.isNotNull(), F.date_format(t, "yyyy-MM-dd HH")).otherwise(untimed_bucket(F.col("dt"))),
    ]
    order = [t.asc_nulls_last(), F.col("dt").asc(), F.col("seq").asc()]
    return bucketed_rank(rows, by, buckets, order).select(*by, "dt", "seq", "event_time", "rank")


def ordered_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station time rank of the keyed history."""
    return ordered_history(_readings(spark, tables_dir))


def newest_row(log: DataFrame) -> DataFrame:
    """The single newest row across all stations (see ``newest_first``), found
    with a distributed top-1."""
    return timed_rows(log, STORED_COLUMNS).select(*STORED_COLUMNS, "event_time").orderBy(newest_first().desc()).limit(1)


def newest_row_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest keyed reading of the whole log."""
    return newest_row(_readings(spark, tables_dir))


# -------------------------------------------------------------- station views


def temperature_series(log: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    rows = keyed_rows(log, cols=[*by, "dt", "seq", "pos", "temp_celsius"])
    return rows.select(*by, "event_time", round2("temp_celsius").alias("temp_celsius"))


def temperature_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time and rounded Celsius points of every station."""
    return temperature_series(_readings(spark, tables_dir))


def chart_points(log: DataFrame, slots: int = CHART_SLOTS) -> DataFrame:
    """A few points of each station's series that draw the same chart: of each of
    ``slots`` equal spans of its time the first, the last, the lowest and the
    highest point, of equal ones the earliest.

    A point between two spans belongs to the later one.  A station has four times
    ``slots`` points at most, however many readings it has.
    """
    points = temperature_series(log).where(F.col("temp_celsius").isNotNull())
    ends = points.groupBy("id").agg(F.min("event_time").alias("_from"), F.max("event_time").alias("_to"))
    since, whole = F.unix_seconds("event_time") - F.unix_seconds("_from"), F.unix_seconds("_to") - F.unix_seconds("_from")
    slot = F.least(F.floor(since * slots / F.greatest(whole, F.lit(1))), F.lit(slots - 1)).cast("int")
    t, c = F.col("event_time"), F.col("temp_celsius")
    point = F.struct(t, c)
    kept = F.array(F.min(point), F.max(point), F.min_by(point, F.struct(c, t)), F.min_by(point, F.struct(-c, t)))
    by_slot = join_on_keys(points, ends, ["id"]).groupBy("id", slot.alias("slot")).agg(F.array_distinct(kept).alias("kept"))
    return by_slot.select("id", F.inline("kept"), "slot").select("id", "event_time", "temp_celsius", "slot")


def chart_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points that draw every station's temperature chart."""
    return chart_points(_readings(spark, tables_dir))


def temperature_trend(log: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    """Every point of the series with its group's mean and time range.

    The group values are a grouped aggregate joined back to the points; no
    window holds a whole station.
    """
    rows = keyed_rows(log, cols=[*by, "dt", "seq", "pos", "temp_celsius"])
    cents = hundredths("temp_celsius")
    stats = rows.groupBy(*by).agg(
        mean_of_hundredths(cents).alias("avg_temp_celsius"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    points = rows.select(*by, "event_time", round2("temp_celsius").alias("temp_celsius"))
    if not by:
        return points.crossJoin(F.broadcast(stats))
    return join_on_keys(points, stats, list(by))


def temperature_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series points with each station's mean and time range."""
    return temperature_trend(_readings(spark, tables_dir))


def station_trend_for_city(log: DataFrame, station_id: int = DEFAULT_STATION_ID) -> DataFrame:
    """The single-city chart: one station's points with its mean and range.

    The station filter is pushed into the scan before anything else."""
    one = log.where(F.col("id") == F.lit(station_id))
    return temperature_trend(one).select(
        "id", "event_time", "temp_celsius", "avg_temp_celsius", "first_time", "last_time"
    )


def station_trend_for_city_job(spark: SparkSession, tables_dir: str, station_id: int = DEFAULT_STATION_ID) -> DataFrame:
    """Chart points of one station with its mean and time range."""
    return station_trend_for_city(_readings(spark, tables_dir), station_id)


def average_temperature(log: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    rows = keyed_rows(log, cols=[*by, "dt", "seq", "pos", "temp_celsius"])
    cents = hundredths("temp_celsius")
    return rows.groupBy(*by).agg(F.count(cents).alias("n_temps"), mean_of_hundredths(cents).alias("avg_temp_celsius"))


def average_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rounded Celsius of each station over its keyed history."""
    return average_temperature(_readings(spark, tables_dir))


def average_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart's 'Avg Temp' label of each station."""
    avg = average_temperature(_readings(spark, tables_dir))
    return avg.select("id", average_label("avg_temp_celsius").alias("label"))


def time_extent(log: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    rows = timed_rows(log, by)
    return rows.groupBy(*by).agg(F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))


def time_extent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest reading time of each station."""
    return time_extent(_readings(spark, tables_dir))


def latest_observation(log: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    return latest_values(timed_rows(log, [*by, *LATEST_FIELDS]), by)


def latest_observation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest highlight values of each station."""
    return latest_observation(_readings(spark, tables_dir))


def current_conditions(latest: DataFrame) -> DataFrame:
    """Display text of the latest values: headline temperature and eight
    highlights with their units."""
    return latest.select(
        "id",
        with_unit(short_decimal_from_cents(hundredths("temp_celsius")), "°C").alias("temp_label"),
        F.col("weather_icon").alias("icon_url"),
        hour_minute("sys_sunrise").alias("sunrise"),
        hour_minute("sys_sunset").alias("sunset"),
        integer_label("humidity", UNIT_PERCENT).alias("humidity"),
        integer_label("pressure", UNIT_PRESSURE).alias("pressure"),
        wind_label("wind_speed").alias("wind_speed"),
        integer_label("wind_deg", UNIT_DEGREE).alias("wind_deg"),
        integer_label("clouds_all", UNIT_PERCENT).alias("clouds"),
        integer_label("visibility", UNIT_DISTANCE).alias("visibility"),
    )


def current_conditions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-conditions panel text of each station."""
    return current_conditions(latest_observation(_readings(spark, tables_dir)))


def serve_station_summary(log: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    rows = keyed_rows(log, cols=[*by, "dt", "seq", "pos", "temp_celsius"])
    return station_summary(rows, by)


def serve_station_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: latest temperature, mean, number of readings, time range."""
    return serve_station_summary(_readings(spark, tables_dir))


def station_dashboard(table: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    """All that the page shows of each station, from a table that holds one row
    per key: the summary, and the newest row's other values."""
    shown = [c for c in LATEST_FIELDS if c != "temp_celsius"]
    cents = hundredths("temp_celsius")
    newest = F.max_by(F.struct(cents.alias("cents"), *shown), newest_first())
    stations = table.where(F.col("event_time").isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_obs"),
        mean_of_hundredths(cents).alias("avg_temp_celsius"),
        newest.alias("_newest"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    latest = (F.col("_newest.cents") / F.lit(100.0)).alias("latest_temp_celsius")
    return stations.select(*by, "n_obs", "avg_temp_celsius", latest, "first_time", "last_time", *[f"_newest.{c}" for c in shown])


def single_series_summary(log: DataFrame) -> DataFrame:
    """One series across all stations, keyed by dt alone.

    One global aggregate; each task reduces its rows before the final merge.
    """
    rows = keyed_rows(log, cols=["id", "dt", "seq", "pos", "temp_celsius"], keys=("dt",))
    cents = hundredths("temp_celsius")
    newest = F.max_by(F.struct(F.col("id"), cents.alias("cents")), F.struct(F.col("event_time"), F.col("seq")))
    out = rows.agg(
        F.count(F.lit(1)).alias("n_obs"),
        mean_of_hundredths(cents).alias("avg_temp_celsius"),
        newest.alias("_latest"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return out.where(F.col("n_obs") > 0).select(
        "n_obs",
        "avg_temp_celsius",
        F.col("_latest.id").alias("latest_id"),
        (F.col("_latest.cents") / F.lit(100.0)).alias("latest_temp_celsius"),
        "first_time",
        "last_time",
    )


def single_series_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One series over all readings keyed by dt alone, with latest value, mean
    and time range."""
    return single_series_summary(_readings(spark, tables_dir))


def daily_station_averages(log: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    rows = keyed_rows(log, cols=[*by, "dt", "seq", "pos", "temp_celsius"])
    cents = hundredths("temp_celsius")
    return (
        rows.withColumn("obs_date", F.to_date("event_time"))
        .groupBy(*by, "obs_date")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.count(cents).alias("n_temps"),
            mean_of_hundredths(cents).alias("avg_temp_celsius"),
            (F.min(cents) / F.lit(100.0)).alias("min_temp_celsius"),
            (F.max(cents) / F.lit(100.0)).alias("max_temp_celsius"),
        )
    )


def daily_station_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day: count, mean, minimum and maximum Celsius."""
    return daily_station_averages(_readings(spark, tables_dir))


def summary_for_date_range(
    log: DataFrame, start: str = DEFAULT_RANGE_START, end: str = DEFAULT_RANGE_END, by: Sequence[str] = STATION
) -> DataFrame:
    """The station summary over readings in [start, end) (UTC days).

    Days may be written in any ISO form.  The range becomes a dt text range,
    which prunes Parquet row groups, and on a log with the column ``obs_date``
    also a range of days, which prunes whole day folders.
    """
    start, end = (_dt.date.fromisoformat(day).isoformat() for day in (start, end))
    if "obs_date" in log.columns:
        log = log.where((F.col("obs_date") >= F.lit(start).cast("date")) & (F.col("obs_date") < F.lit(end).cast("date")))
    rows = keyed_rows(log, cols=[*by, "dt", "seq", "pos", "temp_celsius"], dt_range=(start, end))
    return station_summary(rows, by)


def summary_for_date_range_job(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE_START, end: str = DEFAULT_RANGE_END
) -> DataFrame:
    """Station summary of readings inside a date range."""
    return summary_for_date_range(_readings(spark, tables_dir), start, end)


def hourly_station_averages(log: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    """Per station and UTC hour: readings, readings with a temperature, and
    mean, minimum and maximum rounded Celsius (null without temperatures)."""
    rows = keyed_rows(log, cols=[*by, "dt", "seq", "pos", "temp_celsius"])
    cents = hundredths("temp_celsius")
    return (
        rows.withColumn("obs_hour", F.date_trunc("hour", F.col("event_time")))
        .groupBy(*by, "obs_hour")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.count(cents).alias("n_temps"),
            mean_of_hundredths(cents).alias("avg_temp_celsius"),
            (F.min(cents) / F.lit(100.0)).alias("min_temp_celsius"),
            (F.max(cents) / F.lit(100.0)).alias("max_temp_celsius"),
        )
    )


def hourly_station_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC hour: count, mean, minimum and maximum Celsius."""
    return hourly_station_averages(_readings(spark, tables_dir))


def station_freshness(log: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    """Per station: its newest reading time, the newest reading time of any
    station, and how many seconds it lags behind.  A station that stopped
    reporting shows a growing lag.

    The overall newest time is a one-row aggregate, broadcast to every
    station row.
    """
    extent = time_extent(log, by).select(*by, "last_time")
    newest = extent.agg(F.max("last_time").alias("overall_last_time"))
    lag = F.unix_seconds(F.col("overall_last_time")) - F.unix_seconds(F.col("last_time"))
    return extent.crossJoin(F.broadcast(newest)).select(*by, "last_time", "overall_last_time", lag.alias("lag_seconds"))


def station_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each station's newest reading lags behind the newest overall."""
    return station_freshness(_readings(spark, tables_dir))


# ---------------------------------------------------------------------- audits


def corrections_audit(log: DataFrame) -> DataFrame:
    """Keys written more than once (distinct arrivals), with the first and last
    temperature and whether it changed."""
    first = F.min_by(F.col("temp_celsius"), F.col("seq"))
    last = F.max_by(F.col("temp_celsius"), F.col("seq"))
    writes = log.where(F.col("pos") == 0).groupBy("id", "dt").agg(
        F.count_distinct("seq").alias("n_writes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        first.alias("first_temp_celsius"),
        last.alias("last_temp_celsius"),
    )
    return writes.where(F.col("n_writes") >= 2).withColumn(
        "changed", ~F.col("first_temp_celsius").eqNullSafe(F.col("last_temp_celsius"))
    )


def corrections_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys written more than once, with first and last temperature."""
    return corrections_audit(_readings(spark, tables_dir))


def late_readings(log: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    """Keyed readings that arrived after a newer reading of their station,
    with how many seconds behind the newest earlier arrival they were."""
    rows = keyed_rows(log, cols=[*by, "dt", "seq", "pos"]).drop("pos")
    rows = prior_max(rows, by, "seq", "event_time", even_bucket_size(log, "seq"), "_newest_before")
    behind = F.unix_seconds(F.col("_newest_before")) - F.unix_seconds(F.col("event_time"))
    return rows.select(*by, "dt", "seq", "event_time", behind.alias("behind_seconds")).where(
        F.col("behind_seconds") > 0
    )


def late_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived behind a newer one of the same station."""
    return late_readings(_readings(spark, tables_dir))


def station_gaps(log: DataFrame, by: Sequence[str] = STATION, bucket_seconds: int = 3600) -> DataFrame:
    """Per station, the longest silence between consecutive readings (the
    latest one among equally long silences): its length in seconds and the
    readings before and after it, plus the number of gaps.  Stations with a
    single reading are absent.

    Each reading's predecessor is the greatest earlier time of its station,
    found hour bucket by hour bucket, so no task holds a whole station.
    """
    rows = keyed_rows(log, cols=[*by, "dt", "seq", "pos"]).select(
        *by, "event_time", F.unix_seconds("event_time").alias("_t")
    )
    rows = prior_max(rows, by, "_t", "event_time", bucket_seconds, "_previous").where(
        F.col("_previous").isNotNull()
    )
    gap = F.unix_seconds("event_time") - F.unix_seconds("_previous")
    widest = F.max_by(
        F.struct(gap.alias("s"), F.col("_previous").alias("a"), F.col("event_time").alias("b")),
        F.struct(gap, F.col("event_time")),
    )
    return (
        rows.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n_gaps"), widest.alias("_w"))
        .select(
            *by,
            "n_gaps",
            F.col("_w.s").alias("longest_gap_seconds"),
            F.col("_w.a").alias("gap_start"),
            F.col("_w.b").alias("gap_end"),
        )
    )


def station_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest silence between consecutive readings of each station."""
    return station_gaps(_readings(spark, tables_dir))


def daily_condition_mix(log: DataFrame, by: Sequence[str] = STATION) -> DataFrame:
    """Per station, UTC day and primary weather condition: the readings under
    that condition and their share of the station's readings that day.

    The condition is that of each kept reading (its first condition).  The
    day totals come from a window over the per-condition counts, a handful
    of rows per station and day.
    """
    rows = keyed_rows(log, cols=[*by, "dt", "seq", "pos", "weather_main"])
    counts = (
        rows.withColumn("obs_date", F.to_date("event_time"))
        .groupBy(*by, "obs_date", "weather_main")
        .agg(F.count(F.lit(1)).alias("n_obs"))
    )
    day = Window.partitionBy(*by, "obs_date")
    return counts.withColumn("share", (F.col("n_obs") / F.sum("n_obs").over(day)).cast("double"))


def daily_condition_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each station's daily readings under each weather condition."""
    return daily_condition_mix(_readings(spark, tables_dir))


def condition_changes(log: DataFrame, by: Sequence[str] = STATION, bucket_seconds: int = 3600) -> DataFrame:
    """Per station, every reading whose primary condition differs from the
    reading just before it: the time, the condition before and after, and
    the time of the reading before.  A station's first reading is not a
    change; a null condition counts as a value of its own.

    The previous reading is found hour bucket by hour bucket, so no task
    holds a whole station.
    """
    rows = keyed_rows(log, cols=[*by, "dt", "seq", "pos", "weather_main"]).select(
        *by, "event_time", "weather_main", F.unix_seconds("event_time").alias("_t")
    )
    rows = previous_row(rows, by, "_t", ["event_time", "weather_main"], bucket_seconds, "_prev")
    return rows.where(
        F.col("_prev").isNotNull() & ~F.col("_prev.weather_main").eqNullSafe(F.col("weather_main"))
    ).select(
        *by,
        "event_time",
        F.col("_prev.weather_main").alias("from_condition"),
        F.col("weather_main").alias("to_condition"),
        F.col("_prev.event_time").alias("previous_time"),
    )


def condition_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments each station's primary weather condition changed."""
    return condition_changes(_readings(spark, tables_dir))


def rain_spells(log: DataFrame, by: Sequence[str] = STATION, condition: str = "Rain") -> DataFrame:
    """Per station, every unbroken run of readings with the given primary
    condition: first and last time, readings, and length in seconds.

    Within a run a reading's place among all readings of its station and its
    place among the rainy ones rise together, so their difference names the
    run.  Both places are found hour by hour, so no task holds a whole station.
    """
    rows = keyed_rows(log, cols=[*by, "dt", "seq", "pos", "weather_main"]).select(*by, "event_time", "weather_main")
    hour, order = [F.date_trunc("hour", "event_time")], [F.col("event_time")]
    rainy = bucketed_rank(rows, by, hour, order, "_place").where(F.col("weather_main") == condition)
    rainy = bucketed_rank(rainy, by, hour, order, "_rainy_place").withColumn("_run", F.col("_place") - F.col("_rainy_place"))
    spells = rainy.groupBy(*by, "_run").agg(
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"), F.count(F.lit(1)).alias("n_readings")
    )
    length = F.unix_seconds("end_time") - F.unix_seconds("start_time")
    return spells.select(*by, "start_time", "end_time", "n_readings", length.alias("length_seconds"))


def rain_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of consecutive rainy readings of every station."""
    return rain_spells(_readings(spark, tables_dir))


def dt_key_collisions(log: DataFrame) -> DataFrame:
    """dt texts held by two or more stations, which a store keyed by dt alone
    would collapse.  Pairs are deduplicated before grouping by dt."""
    pairs = log.where((F.col("pos") == 0) & F.col("id").isNotNull()).select("dt", "id").distinct()
    return (
        pairs.groupBy("dt")
        .agg(F.count(F.lit(1)).alias("n_stations"), F.array_sort(F.collect_list("id")).alias("stations"))
        .where(F.col("n_stations") >= 2)
    )


def dt_key_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-level times shared by several stations."""
    return dt_key_collisions(_readings(spark, tables_dir))


# ----------------------------------------------- the same reports in DuckDB

# Report rows in DuckDB: last write wins per (id, dt), dt parsed when it has
# exactly the stored form, rounded Celsius in whole hundredths.
_KEPT_SQL = r"""
kept AS (
  SELECT * FROM weather_readings
  QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY seq DESC, pos ASC) = 1
),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S') END AS event_time,
    CASE WHEN isnan(CAST(temp_celsius AS DOUBLE)) THEN NULL
         ELSE CAST(round_even(CAST(temp_celsius AS DOUBLE) * 100, 0) AS BIGINT) END AS cents
  FROM kept
),
rep AS (SELECT * FROM timed WHERE event_time IS NOT NULL)
"""

STATION_SUMMARY_SQL = (
    "WITH "
    + _KEPT_SQL
    + r"""
SELECT id, count(*) AS n_obs,
  sum(cents) / (count(cents) * 100.0) AS avg_temp_celsius,
  arg_max_null(cents, (event_time, seq)) / 100.0 AS latest_temp_celsius,
  min(event_time) AS first_time, max(event_time) AS last_time
FROM rep GROUP BY id
"""
)

AVERAGE_TEMPERATURE_SQL = (
    "WITH "
    + _KEPT_SQL
    + r"""
SELECT id, count(cents) AS n_temps, sum(cents) / (count(cents) * 100.0) AS avg_temp_celsius
FROM rep GROUP BY id
"""
)

TIME_EXTENT_SQL = (
    "WITH " + _KEPT_SQL + "SELECT id, min(event_time) AS first_time, max(event_time) AS last_time FROM rep GROUP BY id"
)

TEMPERATURE_SERIES_SQL = "WITH " + _KEPT_SQL + "SELECT id, event_time, cents / 100.0 AS temp_celsius FROM rep"

TEMPERATURE_TREND_SQL = (
    "WITH "
    + _KEPT_SQL
    + r""",
stats AS (
  SELECT id, sum(cents) / (count(cents) * 100.0) AS avg_temp_celsius,
         min(event_time) AS first_time, max(event_time) AS last_time
  FROM rep GROUP BY id
)
SELECT r.id, r.event_time, r.cents / 100.0 AS temp_celsius, s.avg_temp_celsius, s.first_time, s.last_time
FROM rep r JOIN stats s ON r.id IS NOT DISTINCT FROM s.id
"""
)

STATION_TREND_FOR_CITY_SQL = (
    "SELECT * FROM (" + TEMPERATURE_TREND_SQL + f") WHERE id = {DEFAULT_STATION_ID}"
)

LATEST_OBSERVATION_SQL = (
    "WITH "
    + _KEPT_SQL
    + r""",
newest AS (
  SELECT id, arg_max_null({'event_time': event_time, 'weather_icon': weather_icon, 'cents': cents,
      'sys_sunset': sys_sunset, 'sys_sunrise': sys_sunrise, 'humidity': humidity, 'pressure': pressure,
      'wind_speed': wind_speed, 'wind_deg': wind_deg, 'clouds_all': clouds_all, 'visibility': visibility},
      (event_time, seq)) AS r
  FROM rep GROUP BY id
)
SELECT id, r.event_time AS event_time, r.weather_icon AS weather_icon, r.cents / 100.0 AS temp_celsius,
  r.sys_sunset AS sys_sunset, r.sys_sunrise AS sys_sunrise, r.humidity AS humidity, r.pressure AS pressure,
  r.wind_speed AS wind_speed, r.wind_deg AS wind_deg, r.clouds_all AS clouds_all, r.visibility AS visibility
FROM newest
"""
)

DAILY_STATION_AVERAGES_SQL = (
    "WITH "
    + _KEPT_SQL
    + r"""
SELECT id, CAST(event_time AS DATE) AS obs_date, count(*) AS n_obs, count(cents) AS n_temps,
  sum(cents) / (count(cents) * 100.0) AS avg_temp_celsius,
  min(cents) / 100.0 AS min_temp_celsius, max(cents) / 100.0 AS max_temp_celsius
FROM rep GROUP BY id, CAST(event_time AS DATE)
"""
)

SUMMARY_FOR_DATE_RANGE_SQL = (
    "WITH "
    + _KEPT_SQL
    + rf"""
SELECT id, count(*) AS n_obs,
  sum(cents) / (count(cents) * 100.0) AS avg_temp_celsius,
  arg_max_null(cents, (event_time, seq)) / 100.0 AS latest_temp_celsius,
  min(event_time) AS first_time, max(event_time) AS last_time
FROM rep
WHERE event_time >= TIMESTAMP '{DEFAULT_RANGE_START} 00:00:00' AND event_time < TIMESTAMP '{DEFAULT_RANGE_END} 00:00:00'
GROUP BY id
"""
)

SINGLE_SERIES_SQL = r"""
WITH kept AS (
  SELECT * FROM weather_readings
  QUALIFY row_number() OVER (PARTITION BY dt ORDER BY seq DESC, pos ASC) = 1
),
rep AS (
  SELECT *,
    CASE WHEN isnan(CAST(temp_celsius AS DOUBLE)) THEN NULL
         ELSE CAST(round_even(CAST(temp_celsius AS DOUBLE) * 100, 0) AS BIGINT) END AS cents
  FROM (SELECT *, CASE WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S') END AS event_time FROM kept)
  WHERE event_time IS NOT NULL
)
SELECT count(*) AS n_obs, sum(cents) / (count(cents) * 100.0) AS avg_temp_celsius,
  arg_max_null(id, (event_time, seq)) AS latest_id,
  arg_max_null(cents, (event_time, seq)) / 100.0 AS latest_temp_celsius,
  min(event_time) AS first_time, max(event_time) AS last_time
FROM rep HAVING count(*) > 0
"""

LAST_WRITE_WINS_SQL = (
    "SELECT " + ", ".join(STORED_COLUMNS) + " FROM weather_readings "
    "QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY seq DESC, pos ASC) = 1"
)

FIRST_SEEN_WINS_SQL = (
    "SELECT " + ", ".join(STORED_COLUMNS) + " FROM weather_readings "
    "QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY seq ASC, pos ASC) = 1"
)

ORDERED_HISTORY_SQL = (
    "WITH "
    + _KEPT_SQL
    + r"""
SELECT id, dt, seq, event_time,
  CAST(row_number() OVER (PARTITION BY id ORDER BY event_time ASC NULLS LAST, dt ASC, seq ASC) AS INTEGER) AS rank
FROM timed
"""
)

NEWEST_ROW_SQL = (
    "WITH "
    + _KEPT_SQL
    + "SELECT "
    + ", ".join(STORED_COLUMNS)
    + ", event_time FROM rep ORDER BY event_time DESC, seq DESC LIMIT 1"
)

PARSE_EVENT_TIME_SQL = r"""
SELECT seq, pos, dt,
  CASE WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S') END AS event_time
FROM weather_readings
"""

ROUND_READINGS_SQL = r"""
SELECT seq, pos,
  CASE WHEN isnan(CAST(temp_celsius AS DOUBLE)) THEN NULL
       ELSE CAST(round_even(CAST(temp_celsius AS DOUBLE) * 100, 0) AS BIGINT) / 100.0 END AS temp_celsius,
  CASE WHEN isnan(CAST(wind_speed AS DOUBLE)) THEN NULL
       ELSE CAST(round_even(CAST(wind_speed AS DOUBLE) * 100, 0) AS BIGINT) / 100.0 END AS wind_speed
FROM weather_readings
"""

EMPTY_INPUT_SQL = "SELECT count(*) AS n_rows, count(*) = 0 AS is_empty FROM weather_readings"

TABLE_SCAN_SQL = "SELECT " + ", ".join(STORED_COLUMNS) + " FROM weather_readings"

SUN_TIMES_SQL = r"""
SELECT seq, pos, strftime(make_timestamp(CAST(sys_sunrise AS BIGINT) * 1000000), '%H:%M') AS sunrise,
  strftime(make_timestamp(CAST(sys_sunset AS BIGINT) * 1000000), '%H:%M') AS sunset
FROM weather_readings
"""

CORRECTIONS_AUDIT_SQL = r"""
WITH w AS (SELECT DISTINCT id, dt, seq, temp_celsius FROM weather_readings WHERE pos = 0)
SELECT id, dt, count(*) AS n_writes, min(seq) AS first_seq, max(seq) AS last_seq,
  arg_min_null(temp_celsius, seq) AS first_temp_celsius, arg_max_null(temp_celsius, seq) AS last_temp_celsius,
  arg_min_null(temp_celsius, seq) IS DISTINCT FROM arg_max_null(temp_celsius, seq) AS changed
FROM w GROUP BY id, dt HAVING count(*) >= 2
"""

LATE_READINGS_SQL = (
    "WITH "
    + _KEPT_SQL
    + r""",
prior AS (
  SELECT id, dt, seq, event_time,
    max(event_time) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM rep
)
SELECT id, dt, seq, event_time, CAST(epoch(newest_before) - epoch(event_time) AS BIGINT) AS behind_seconds
FROM prior WHERE newest_before > event_time
"""
)

DT_KEY_COLLISIONS_SQL = r"""
WITH pairs AS (SELECT DISTINCT dt, id FROM weather_readings WHERE pos = 0 AND id IS NOT NULL)
SELECT dt, count(*) AS n_stations, list_sort(list(id)) AS stations
FROM pairs GROUP BY dt HAVING count(*) >= 2
"""

AVERAGE_LABEL_SQL = (
    "WITH "
    + _KEPT_SQL
    + r""",
avg AS (SELECT id, sum(cents) / (count(cents) * 100.0) AS m FROM rep GROUP BY id),
c AS (SELECT id, CAST(round_even(m * 100, 0) AS BIGINT) AS k FROM avg)
SELECT id, CASE WHEN k IS NULL THEN NULL ELSE
  'Avg Temp: ' || CASE WHEN k < 0 THEN '-' ELSE '' END || CAST(abs(k) // 100 AS VARCHAR) || '.'
  || lpad(CAST(abs(k) % 100 AS VARCHAR), 2, '0') || '°C' END AS label
FROM c
"""
)

HOURLY_STATION_AVERAGES_SQL = (
    "WITH "
    + _KEPT_SQL
    + r"""
SELECT id, date_trunc('hour', event_time) AS obs_hour, count(*) AS n_obs, count(cents) AS n_temps,
  sum(cents) / (count(cents) * 100.0) AS avg_temp_celsius,
  min(cents) / 100.0 AS min_temp_celsius, max(cents) / 100.0 AS max_temp_celsius
FROM rep GROUP BY id, date_trunc('hour', event_time)
"""
)

STATION_FRESHNESS_SQL = (
    "WITH "
    + _KEPT_SQL
    + r""",
ext AS (SELECT id, max(event_time) AS last_time FROM rep GROUP BY id)
SELECT id, last_time, (SELECT max(last_time) FROM ext) AS overall_last_time,
  CAST(epoch((SELECT max(last_time) FROM ext)) - epoch(last_time) AS BIGINT) AS lag_seconds
FROM ext
"""
)

STATION_GAPS_SQL = (
    "WITH "
    + _KEPT_SQL
    + r""",
g AS (
  SELECT id, event_time, lag(event_time) OVER (PARTITION BY id ORDER BY event_time) AS prev FROM rep
),
w AS (
  SELECT id, CAST(epoch(event_time) - epoch(prev) AS BIGINT) AS s, prev, event_time FROM g WHERE prev IS NOT NULL
)
SELECT id, count(*) AS n_gaps, max(s) AS longest_gap_seconds, arg_max(prev, (s, event_time)) AS gap_start,
  arg_max(event_time, (s, event_time)) AS gap_end
FROM w GROUP BY id
"""
)

DAILY_CONDITION_MIX_SQL = (
    "WITH "
    + _KEPT_SQL
    + r""",
c AS (SELECT id, CAST(event_time AS DATE) AS obs_date, weather_main, count(*) AS n_obs FROM rep GROUP BY ALL)
SELECT id, obs_date, weather_main, n_obs,
  n_obs / sum(n_obs) OVER (PARTITION BY id, obs_date) AS share
FROM c
"""
)

CONDITION_CHANGES_SQL = (
    "WITH "
    + _KEPT_SQL
    + r""",
p AS (
  SELECT id, event_time, weather_main,
    lag(weather_main) OVER (PARTITION BY id ORDER BY event_time) AS from_condition,
    lag(event_time) OVER (PARTITION BY id ORDER BY event_time) AS previous_time
  FROM rep
)
SELECT id, event_time, from_condition, weather_main AS to_condition, previous_time
FROM p WHERE previous_time IS NOT NULL AND from_condition IS DISTINCT FROM weather_main
"""
)
