"""Show what ingest loses of the payloads because its schema is fixed.

A member that the schema doesn't have is dropped, and a value that its type can't
hold becomes null.  Both are listed by their path, so that the schema can follow
the service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbusline.operators.messages import is_json_object, rows_with
from nimbusline.schema import OBSERVATION
from nimbusline.session import prepare
from nimbusline.sources.tables import MESSAGES, read_table

UNKNOWN_FIELD, UNFIT_VALUE = "unknown_field", "unfit_value"
FOUND = "array<struct<path: string, problem: string>>"


def _problem(path: str | Column, problem: str) -> Column:
    return F.struct((F.lit(path) if isinstance(path, str) else path).alias("path"), F.lit(problem).alias("problem"))


def _of_value(value: Column, kind: T.DataType, path: str) -> Column:
    """The problems of one known value and of what lies below it."""
    none, unfit = F.array().cast(FOUND), F.array(_problem(path, UNFIT_VALUE)).cast(FOUND)
    below = none
    if isinstance(kind, T.StructType):
        fits, below = F.schema_of_variant(value).startswith("OBJECT"), _of_object(value, kind, f"{path}.")
    elif isinstance(kind, T.ArrayType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        fits, below = elements.isNotNull(), F.flatten(F.transform(elements, lambda e: _of_value(e, kind.elementType, f"{path}[]")))
    elif isinstance(kind, T.IntegerType):
        # numbers written with a fraction or an exponent are of another kind
        fits = (F.schema_of_variant(value) == "BIGINT") & F.try_variant_get(value, "$", "int").isNotNull()
    elif isinstance(kind, T.FloatType):
        fits = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    else:
        return none
    return F.when(value.isNull() | F.is_variant_null(value), none).when(fits, below).otherwise(unfit)


def _of_object(value: Column, schema: T.StructType, prefix: str) -> Column:
    names = F.map_keys(F.try_variant_get(value, "$", "map<string,variant>"))
    unknown = F.transform(F.filter(names, lambda name: ~name.isin(schema.names)), lambda name: _problem(F.concat(F.lit(prefix), name), UNKNOWN_FIELD))
    known = [_of_member(value, f, prefix + f.name) for f in schema if not isinstance(f.dataType, T.StringType)]
    return F.flatten(F.concat(F.array(unknown.cast(FOUND)), *known))


def _of_member(value: Column, field: T.StructField, path: str) -> Column:
    """The problems of one known member, in an array.  The lambda reads the member
    once, however often its value is looked at."""
    return F.transform(F.array(F.try_variant_get(value, f"$.{field.name}", "variant")), lambda v: _of_value(v, field.dataType, path))


def schema_drift(messages: DataFrame, schema: T.StructType = OBSERVATION) -> DataFrame:
    """One row for each path and problem: the number of records that have it, and
    the first and last time of these.

    Records that are no complete JSON object are left out; copies of a record count
    once.  Nothing below an unknown member or an unfit value is listed.
    """
    text = F.col("value").cast("string")
    parsed = messages.select("seq", "msg_time", F.when(is_json_object(text), F.try_parse_json(text)).alias("payload"))
    # parsed once, whatever is read from it
    parsed = rows_with(parsed, "payload")
    problems = parsed.select("seq", "msg_time", F.explode(F.array_distinct(_of_object(F.col("payload"), schema, ""))).alias("found"))
    once = problems.groupBy("found", "seq").agg(F.min("msg_time").alias("first"), F.max("msg_time").alias("last"))
    counted = once.groupBy("found").agg(F.count("*").alias("n_messages"), F.min("first").alias("first_time"), F.max("last").alias("last_time"))
    return counted.select("found.*", "n_messages", "first_time", "last_time")


def schema_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and values of the topic's payloads that ingest loses."""
    prepare(spark)
    return schema_drift(read_table(spark, tables_dir, MESSAGES))
