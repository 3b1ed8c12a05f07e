"""From topic records to flat observation rows.

decode -> parse -> flatten -> explode -> flatten conditions.  Each step is a
function from DataFrame to DataFrame and works the same on a batch or a
streaming frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbusline.functions.convert import event_time, kelvin_to_celsius, narrow_to_float, utc_date
from nimbusline.schema import CONDITION, CONDITION_FIELDS, FLAT_COLUMNS, FLAT_WITH_ORDER, MESSAGE_FIELDS, OBSERVATION

# Why a topic record gave no flat row, in the order they are tested.
NULL_VALUE = "null_value"
NOT_AN_OBJECT = "not_an_object"
NO_CONDITIONS = "no_conditions"
REJECT_REASONS = (NULL_VALUE, NOT_AN_OBJECT, NO_CONDITIONS)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Payload bytes as UTF-8 text; transport metadata is dropped.

    The bytes are reinterpreted, not re-encoded: a null stays null and an
    empty payload gives the empty string.
    """
    return messages.select(*keep, F.col("value").cast("string").alias("value"))


# Field in which the parser keeps the text of a record it could not read
# cleanly.
_FLAGGED = "_unclean"
_OBSERVATION_FLAGGED = T.StructType([*OBSERVATION.fields, T.StructField(_FLAGGED, T.StringType())])

# The parser's own leniencies are off: single quotes and NaN are no JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_RAW_CONDITIONS = T.StructType([T.StructField("weather", T.ArrayType(T.StringType()))])


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object, else false.

    The text is read as the first element of an array that ends in a mark of
    our own, since a parser stops after the first value and would not see what
    follows it.  Of a repeated key the last value counts.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    whole = F.try_variant_get(marked, "$[1]", "int").eqNullSafe(F.lit(0)) & F.try_variant_get(marked, "$[2]", "string").isNull()
    return whole & F.try_variant_get(marked, "$[0]", "map<string,variant>").isNotNull()


def raw_conditions(text: Column) -> Column:
    """The elements of ``weather`` as JSON text each, so that one odd element
    does not void the others."""
    return F.from_json(text, _RAW_CONDITIONS, _STRICT).getField("weather")


def _parsed(text: Column) -> Column:
    return F.from_json(text, _OBSERVATION_FLAGGED, {"columnNameOfCorruptRecord": _FLAGGED, **_STRICT})


def _keep_whole_objects(text: Column, parsed: Column) -> Column:
    """The parse, or null unless the text is one complete JSON object.

    The parser does not see what follows the first value; a count of values,
    which builds none of them, does.  It flags any record that it did not read
    cleanly, also for a wrongly typed field inside an object.  Only flagged
    records get the slower object check, and their conditions are read one by
    one: an element that is no object becomes null, and the others stay.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    data = parsed.dropFields(_FLAGGED)
    conditions = F.transform(
        raw_conditions(text), lambda c: F.when(F.json_object_keys(c).isNotNull(), F.from_json(c, CONDITION, _STRICT))
    )
    repaired = data.withField("weather", F.coalesce(data.getField("weather"), conditions))
    return F.when(alone & parsed.getField(_FLAGGED).isNull(), data).when(alone & is_json_object(text), repaired)


def parse_payload(text: Column) -> Column:
    """Parse payload text against the fixed nested schema.

    Null unless the text is one complete JSON object: a parser would otherwise
    return the fields read before a cut-off, so a truncated payload could still
    yield conditions.  Within an object, a wrongly typed field becomes null and
    the rest of the record survives; unknown keys are ignored.
    """
    return _keep_whole_objects(text, _parsed(text))


def parse_observations(decoded: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Payload text parsed into the nested ``data`` struct (see ``parse_payload``)."""
    staged = decoded.select(*keep, "value", _parsed(F.col("value")).alias("_p"))
    return staged.select(*keep, _keep_whole_objects(F.col("value"), F.col("_p")).alias("data"))


def _path(data: Column, path: str) -> Column:
    out = data
    for part in path.split("."):
        out = out.getField(part)
    return out


def flatten_payload(parsed: DataFrame, data: str = "data", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Lift the nested fields into 27 columns named as the store names them;
    ``weather`` stays an array."""
    d = F.col(data)
    cols = [_path(d, path).alias(name) for path, name in MESSAGE_FIELDS]
    return parsed.select(*keep, *cols)


def flatten_observation(decoded: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Parse and flatten: the payload is parsed once into a struct column
    and the fields are selected from it.

    A payload that is not a JSON object gives a row of nulls.
    """
    staged = decoded.select(*keep, "value", _parsed(F.col("value")).alias("_p"))
    parsed = staged.select(*keep, _keep_whole_objects(F.col("value"), F.col("_p")).alias("_data"))
    return flatten_payload(parsed, "_data", keep)


def explode_conditions(flat: DataFrame) -> DataFrame:
    """One row per element of ``weather``, with its index ``pos``.

    A null, non-array or empty ``weather`` gives no row; a null element gives a
    row whose condition is null.  ``posexplode_outer`` followed by a filter on
    ``pos`` keeps the parse to one call per payload: an inner explode makes the
    optimizer copy the parse into an inferred not-empty filter.
    """
    others = [c for c in flat.columns if c != "weather"]
    exploded = flat.select(*others, F.posexplode_outer("weather").alias("pos", "condition"))
    return exploded.where(F.col("pos").isNotNull()).select(
        "seq", F.col("pos").cast("int").alias("pos"), "condition", *[c for c in others if c != "seq"]
    )


def flatten_conditions(exploded: DataFrame) -> DataFrame:
    """Split the condition into four weather columns and order the 30 flat
    columns as the store declares them, then ``seq`` and ``pos``."""
    cond = F.col("condition")
    weather_cols = {name: cond.getField(field).alias(name) for field, name in CONDITION_FIELDS}
    cols = [weather_cols.get(c, F.col(c)) for c in FLAT_COLUMNS]
    return exploded.select(*cols, "seq", "pos")


def flat_rows(messages: DataFrame) -> DataFrame:
    """Topic records -> flat rows (30 columns, seq, pos); the payload's own
    ``temp_celsius`` is still in place."""
    return flatten_conditions(explode_conditions(flatten_observation(decode_messages(messages))))


def with_celsius(flat: DataFrame, narrow: bool = True) -> DataFrame:
    """Replace ``temp_celsius`` with Celsius computed from Kelvin ``temp``.

    With ``narrow`` the double is narrowed to the stored FLOAT type, as the
    store does on write.
    """
    c = kelvin_to_celsius("temp")
    return flat.withColumn("temp_celsius", narrow_to_float(c) if narrow else c)


def with_event_time(flat: DataFrame) -> DataFrame:
    """Add ``event_time`` parsed from dt and its UTC day ``obs_date``."""
    return flat.withColumn("event_time", event_time("dt")).withColumn("obs_date", utc_date("event_time"))


def celsius_rows(messages: DataFrame) -> DataFrame:
    """Flat rows with stored-type Celsius, event time and day: what the
    ingest writes for each topic record and condition."""
    return with_event_time(with_celsius(flat_rows(messages))).select(*FLAT_WITH_ORDER, "event_time", "obs_date")


def reject_reason(value: Column, data: Column) -> Column:
    """Why a record gives no flat row, or null when it gives at least one.

    ``value`` is the payload and ``data`` what ingest parsed from it, so a
    record is rejected exactly when the explode gives it no row.
    """
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(data.isNull(), F.lit(NOT_AN_OBJECT))
        .when(F.coalesce(F.size(data.getField("weather")), F.lit(-1)) <= 0, F.lit(NO_CONDITIONS))
    )


def rows_with(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is not null, filtered above the expression that
    computes it.

    A plain filter would be pushed below the projection and copy an
    expensive parse into the predicate; an outer explode of a zero- or
    one-element array keeps the filter on the generator's output, which is
    not pushed further down.
    """
    present = F.filter(F.array(F.col(column)), lambda v: v.isNotNull())
    others = [c for c in df.columns if c != column]
    kept = df.select(*others, F.explode_outer(present).alias(column)).where(F.col(column).isNotNull())
    return kept.select(*df.columns)


def with_data(messages: DataFrame) -> DataFrame:
    """Topic records with the observation parsed from their payload, ``data``."""
    text = F.col("value").cast("string")
    return messages.withColumn("_p", _parsed(text)).withColumn("data", _keep_whole_objects(text, F.col("_p"))).drop("_p")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every topic record with ``reason``, null for records that yield rows.

    The payload is parsed once into a column, then the reason is read from
    that column.
    """
    return with_data(messages).withColumn("reason", reject_reason(F.col("value"), F.col("data"))).drop("data")


def with_reason(parsed: DataFrame) -> DataFrame:
    """Records that ``with_data`` has parsed, with their ``reason``; only rejected
    ones keep their payload, as nothing reads the others' any more."""
    reasoned = parsed.withColumn("reason", reject_reason(F.col("value"), F.col("data")))
    return reasoned.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def split_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``celsius_rows`` and ``quarantine`` give, both from records that
    ``with_data`` and ``with_reason`` have been through already."""
    flat = flatten_conditions(explode_conditions(flatten_payload(parsed)))
    rows = with_event_time(with_celsius(flat)).select(*FLAT_WITH_ORDER, "event_time", "obs_date")
    rejected = parsed.select("seq", "msg_partition", "msg_offset", "value", "reason").where(F.col("reason").isNotNull())
    return rows, rejected


def quarantine(messages: DataFrame) -> DataFrame:
    """Topic records that give no flat row, with the first reason that applies."""
    classified = classify_messages(messages).select("seq", "msg_partition", "msg_offset", "value", "reason")
    return rows_with(classified, "reason")
