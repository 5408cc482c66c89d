"""Word splitting and the text forms of records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column) -> Column:
    """Words of a line, split on each single U+0020 space.

    A line made only of spaces gives no words.  Otherwise trailing spaces are dropped and
    leading and inner empty words are kept, so ``'a  b'`` gives ``['a', '', 'b']`` and an
    empty line gives ``['']``.  Tabs, carriage returns and other white space stay inside
    words; nothing is case-folded or normalised.
    """
    only_spaces = F.regexp_like(line, F.lit(r"\A +\z"))
    trimmed = F.regexp_replace(line, r" +\z", "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def _text_or_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def sensor_record_text(sensor_id: Column, ts: Column, vc: Column) -> Column:
    """``WaterSensor{id='s1', ts=1, vc=1}``; a null id or number prints as ``null``."""
    ident = F.when(sensor_id.isNull(), F.lit("null")).otherwise(F.concat(F.lit("'"), sensor_id, F.lit("'")))
    return F.concat(
        F.lit("WaterSensor{id="), ident, F.lit(", ts="), _text_or_null(ts), F.lit(", vc="), _text_or_null(vc), F.lit("}")
    )


def labelled(label: str, text: Column) -> Column:
    """The console form ``label> text`` used for labelled outputs."""
    return F.concat(F.lit(f"{label}> "), text)


def pair_text(word: Column, count: Column) -> Column:
    """A two-field tuple printed as ``(word,count)``."""
    return F.concat(F.lit("("), word, F.lit(","), count.cast("string"), F.lit(")"))


# Largest whole number of seconds a Spark timestamp (microseconds in a long) can hold.
MAX_EPOCH_SECONDS = 9_223_372_036_854


def epoch_seconds_to_timestamp(seconds: Column | str) -> Column:
    """The instant ``seconds`` after 1970-01-01 00:00:00 UTC; null beyond the timestamp
    range instead of failing the job on one bad clock value."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when((c <= MAX_EPOCH_SECONDS) & (c >= -MAX_EPOCH_SECONDS), F.timestamp_seconds(c))


def millis_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` in the session time zone (UTC here)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")
