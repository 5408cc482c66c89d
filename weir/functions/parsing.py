"""Strict parsing of delimited text lines into typed columns.

Spark's casts are lenient (``cast(' 1 ' as int)`` is 1), while a line parser in the
style of ``Long.valueOf`` accepts only an optional sign followed by ASCII digits.  These
expressions keep the strict rule and stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optional '+' or '-' followed by ASCII digits, covering the whole field.  \A and \z
# anchor at the very ends: '$' would also match before a trailing carriage return.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split on every ``sep`` with no trimming, keeping empty fields at both ends."""
    return F.split(line, re.escape(sep), -1)


def strict_integer(field: Column, dtype: T.DataType = T.LongType()) -> Column:
    """``field`` as an integer of ``dtype`` if it is sign-and-digits and in range, else null."""
    return F.when(F.regexp_like(field, F.lit(INTEGER_TEXT)), field.try_cast(dtype))


def parse_fields(df: DataFrame, line: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Parse ``line`` against a caller-supplied schema; the schema is never inferred.

    Adds one column per schema field plus ``_reason``: null when the line is valid,
    otherwise the first failure: ``too_few_fields`` when the line has fewer fields than
    the schema, else ``bad_<field>`` for the first integral field that is not a strict
    integer in range.  String fields are taken as they are; extra fields are ignored.
    """
    for f in schema.fields:
        if not isinstance(f.dataType, (T.StringType, *_INTEGRAL)):
            raise TypeError(f"field {f.name}: only string and integer fields are supported")
    parts = F.col("__fields")
    x = df.withColumn("__fields", split_fields(F.col(line), sep))
    reason = F.when(F.coalesce(F.size(parts), F.lit(0)) < len(schema.fields), F.lit("too_few_fields"))
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        if isinstance(f.dataType, T.StringType):
            x = x.withColumn(f.name, raw)
        else:
            x = x.withColumn(f.name, strict_integer(raw, f.dataType))
            reason = reason.when(F.col(f.name).isNull(), F.lit(f"bad_{f.name}"))
    return x.withColumn("_reason", reason).drop("__fields")


def line_pattern(schema: T.StructType, sep: str = ",") -> str:
    """A whole-line regex accepting exactly the lines :func:`parse_fields` finds valid
    (apart from range): the schema's fields in order, integral ones as sign and ASCII
    digits, string ones as anything but the separator, then optionally more fields."""
    field = {True: "[+-]?[0-9]+", False: f"[^{re.escape(sep)}]*"}
    parts = [field[isinstance(f.dataType, _INTEGRAL)] for f in schema.fields]
    return "(?s)\\A" + re.escape(sep).join(parts) + f"(?:{re.escape(sep)}.*)?\\z"


def parse_valid(df: DataFrame, line: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Only the valid lines of :func:`parse_fields`, typed, without a reason column.

    One regex over the whole line gates the row, the line is split once, and integral
    fields are cast; a cast that overflows drops the row.  Cheaper than computing a
    reason for every line when the rejects are not needed.
    """
    for f in schema.fields:
        if not isinstance(f.dataType, (T.StringType, *_INTEGRAL)):
            raise TypeError(f"field {f.name}: only string and integer fields are supported")
    gated = df.where(F.regexp_like(F.col(line), F.lit(line_pattern(schema, sep))))
    x = gated.withColumn("__fields", split_fields(F.col(line), sep))
    checks = []
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("__fields"), i)
        if isinstance(f.dataType, T.StringType):
            x = x.withColumn(f.name, raw)
        else:
            x = x.withColumn(f.name, raw.try_cast(f.dataType))
            checks.append(F.col(f.name).isNotNull())
    x = x.drop("__fields")
    for c in checks:
        x = x.where(c)
    return x


SENSOR_LINE_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
    ]
)
