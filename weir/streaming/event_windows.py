"""Event-time windows on streams with Spark's own watermark.

The table forms in :mod:`weir.operators.lateness` apply the per-row arrival-order rule
exactly.  On a stream, Spark's watermark advances once per micro-batch (the largest
event time seen so far minus the delay), so a row can still be accepted in the batch
in which the watermark passes it; results equal the table forms whenever rows arrive
in event-time order, and may keep a few more late rows otherwise.

Several feeds are merged *before* the watermark is taken, so a silent feed neither
stalls windows nor is waited for.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from weir.functions.text import epoch_seconds_to_timestamp
from weir.operators.transforms import union_all
from weir.session import ship_package


def with_event_watermark(stream: DataFrame, ts_seconds: str, delay_seconds: int, out: str = "event_time") -> DataFrame:
    """Event time from an epoch-seconds column and a watermark ``delay_seconds`` behind it."""
    return stream.withColumn(out, epoch_seconds_to_timestamp(F.col(ts_seconds))).withWatermark(out, f"{delay_seconds} seconds")


def merge_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """One stream from several feeds, before any watermark, so progress follows the
    largest event time of any feed and an idle feed does not hold windows open."""
    return union_all(list(feeds))


def event_windows(
    stream: DataFrame,
    keys: Sequence[str],
    ts_seconds: str,
    size_seconds: int,
    delay_seconds: int,
    aggs: Sequence[Column],
    allowed_lateness_seconds: int = 0,
) -> DataFrame:
    """Tumbling event-time windows per ``keys`` with a watermark.

    Write with ``outputMode("append")`` for one final result per window once the
    watermark passes its end, or ``outputMode("update")`` to emit a revised result for
    late rows until ``delay + allowed lateness`` has passed.  Spark judges late rows
    against the watermark of the previous micro-batch, so a row can still revise a window
    in the batch in which the watermark passes it.
    """
    wm = with_event_watermark(stream, ts_seconds, delay_seconds + allowed_lateness_seconds)
    g = wm.groupBy(*keys, F.window("event_time", f"{size_seconds} seconds").alias("w")).agg(*aggs)
    return g.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *[c for c in g.columns if c not in (*keys, "w")])


def tag_lateness(
    stream: DataFrame,
    key: str,
    ts_seconds: str,
    size_seconds: int,
    delay_seconds: int,
    lateness_seconds: int = 0,
) -> DataFrame:
    """Tag every row of a stream ``on_time``, ``revision`` or ``too_late`` against the
    watermark in force for its micro-batch, before any window can drop it.

    Spark's windowed aggregations drop rows behind the watermark without a trace.  Here
    rows pass through keyed state with no timeout, which receives late rows too, and
    each is compared with the current watermark ``W`` (largest event time of earlier
    micro-batches minus the delay): ``on_time`` while ``W`` is before the end of its
    window, ``revision`` within the allowed lateness after it, else ``too_late``.  Write
    the too-late rows to their own output and window the others in a second query whose
    delay is at least ``delay + lateness``.  Adds ``event_time``, ``window_start`` and
    ``class``.
    """
    wm = with_event_watermark(stream, ts_seconds, delay_seconds)
    out_schema = T.StructType(
        [*wm.schema.fields, T.StructField("window_start", T.TimestampType()), T.StructField("class", T.StringType())]
    )
    late_ms = lateness_seconds * 1000

    def tag(_key, chunks, state):
        w_ms = state.getCurrentWatermarkMs()
        for pdf in chunks:
            start_s = (pdf[ts_seconds] // size_seconds) * size_seconds
            end_ms = (start_s + size_seconds).to_numpy(dtype="int64") * 1000
            if w_ms <= 0:
                cls = np.full(len(pdf), "on_time", dtype=object)
            else:
                cls = np.where(w_ms < end_ms, "on_time", np.where(w_ms < end_ms + late_ms, "revision", "too_late"))
            yield pdf.assign(window_start=pd.to_datetime(start_s, unit="s", utc=True), **{"class": cls})

    ship_package(stream.sparkSession)
    return wm.groupBy(key).applyInPandasWithState(
        tag, out_schema, T.StructType([T.StructField("unused", T.IntegerType())]), "append", GroupStateTimeout.NoTimeout
    )
