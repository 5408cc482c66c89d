"""Words of whole texts and hashes of word windows, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def words_of(text: Column) -> Column:
    """Runs of other characters than BLANKS; none if the text is missing."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def with_window_hashes(df: DataFrame, hashes: str, size: int, name: str) -> DataFrame:
    """Adds an array with one hash for each window of ``size`` neighbours in ``hashes``.

    Window hashes are built from those of half the size, so a word is hashed once and not
    ``size`` times. Each step is a column of its own so that it is computed once.
    """
    length, have = 1, hashes
    pieces = {1: hashes}
    while length * 2 <= size:
        df = _joined(df, have, have, length, f"{name}_{length * 2}")
        length, have = length * 2, f"{name}_{length * 2}"
        pieces[length] = have
    for part in sorted(pieces, reverse=True)[1:]:
        if (size - length) & part:
            df = _joined(df, have, pieces[part], length, f"{name}_{length + part}", part)
            length, have = length + part, f"{name}_{length + part}"
            pieces = pieces | {length: have}
    built = [c for c in pieces.values() if c not in (hashes, have)]
    return df.withColumnRenamed(have, name).drop(*built)


def _joined(df: DataFrame, left: str, right: str, shift: int, name: str, width: int | None = None) -> DataFrame:
    """Hashes of ``left`` at i with ``right`` at i + shift."""
    count = F.greatest(F.size(right) - F.lit(shift), F.lit(0))
    pair = F.zip_with(F.slice(left, F.lit(1), count), F.slice(right, F.lit(shift + 1), count), lambda a, b: F.xxhash64(a, b))
    return df.withColumn(name, pair)
