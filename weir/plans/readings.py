"""Jobs over ``sensor_readings``: typed water-level readings with arrival times.

Readings are keyed by ``sensor_id`` and ordered, where order matters, by
``(arrival, reading_id)``.  Rows equal in ``reading_id`` are exact redelivered copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.functions.text import epoch_seconds_to_timestamp, labelled, millis_text, sensor_record_text
from weir.operators import lateness as late
from weir.operators import partitioning as part
from weir.operators.running import running_count, running_first_and_max, running_fold, running_max_by
from weir.operators.scan import aggregate_blocks, in_small_tasks, segmented_scan, with_blocks
from weir.operators.transforms import filter_by_key, filter_odd, flat_map_cases, with_event_time
from weir.operators.windows import (
    bound_texts,
    count_window_sliding,
    count_window_tumbling,
    first_in_order,
    global_window,
    ordered_ids,
    sessions,
    sum_or_null,
    time_window,
    window_bounds,
)
from weir.sinks.console import print_rows
from weir.sources.tables import read_table

WINDOW_SECONDS = 10
DELAY_SECONDS = 3
LATENESS_SECONDS = 2


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def keyed_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings with a sensor id (rows without one cannot be keyed)."""
    return readings(spark, base).where(F.col("sensor_id").isNotNull())


def _order():
    """Arrival order, ties broken by delivery id."""
    return [F.col("arrival"), F.col("reading_id")]


def _numeric_order():
    return [F.unix_micros(F.col("arrival")), F.col("reading_id")]


def _blocked(df: DataFrame, key: str = "sensor_id"):
    """Rows and scan blocks: arrival-time blocks only for keys too large for one task."""
    return with_blocks(df, [key], F.unix_micros("arrival"))


# ------------------------------------------------------------------ record level

def sensor_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Event time of every reading, from its epoch-seconds field."""
    return with_event_time(readings(spark, base).select("reading_id", "sensor_id", "ts"))


SENSOR_EVENT_TIME_SQL = """
SELECT reading_id, sensor_id, ts, to_timestamp(ts) AS event_time FROM sensor_readings
"""


def sensor_filter_by_id(spark: SparkSession, base: str, sensor: str = "s1") -> DataFrame:
    """The readings of one sensor, matched exactly."""
    return filter_by_key(readings(spark, base), "sensor_id", sensor)


SENSOR_FILTER_BY_ID_SQL = """
SELECT * FROM sensor_readings WHERE sensor_id = 's1'
"""


def sensor_odd_level_ids(spark: SparkSession, base: str) -> DataFrame:
    """Sensor ids of readings with an odd level."""
    return filter_odd(readings(spark, base), "vc").select("reading_id", "sensor_id")


SENSOR_ODD_LEVEL_IDS_SQL = """
SELECT reading_id, sensor_id FROM sensor_readings WHERE vc % 2 <> 0
"""


def sensor_flat_map(spark: SparkSession, base: str) -> DataFrame:
    """``s1`` emits its level; ``s2`` emits its time then its level; others emit nothing."""
    sid = F.col("sensor_id")
    return flat_map_cases(
        readings(spark, base),
        [(sid == "s1", [F.col("vc")]), (sid == "s2", [F.col("ts"), F.col("vc")])],
        keep=["reading_id"],
    ).withColumn("pos", F.col("pos").cast("int"))


SENSOR_FLAT_MAP_SQL = """
SELECT reading_id, CAST(0 AS INTEGER) AS pos, CAST(vc AS VARCHAR) AS value FROM sensor_readings WHERE sensor_id = 's1'
UNION ALL
SELECT reading_id, CAST(0 AS INTEGER), CAST(ts AS VARCHAR) FROM sensor_readings WHERE sensor_id = 's2'
UNION ALL
SELECT reading_id, CAST(1 AS INTEGER), CAST(vc AS VARCHAR) FROM sensor_readings WHERE sensor_id = 's2'
"""


def sensor_console_print(spark: SparkSession, base: str, label: str = "main") -> DataFrame:
    """Print every reading's labelled text form to standard output; the rows are the printed lines."""
    r = readings(spark, base)
    lines = r.select("reading_id", labelled(label, sensor_record_text(F.col("sensor_id"), F.col("ts"), F.col("vc"))).alias("out"))
    return print_rows(lines, "out")


SENSOR_CONSOLE_PRINT_SQL = """
SELECT reading_id,
       'main> WaterSensor{id=' || coalesce('''' || sensor_id || '''', 'null')
       || ', ts=' || coalesce(CAST(ts AS VARCHAR), 'null')
       || ', vc=' || coalesce(CAST(vc AS VARCHAR), 'null') || '}' AS out
FROM sensor_readings
"""


def sensor_readings_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per delivery id; replays under a new id are kept."""
    return readings(spark, base).dropDuplicates(["reading_id"])


SENSOR_READINGS_DEDUP_SQL = """
SELECT DISTINCT * FROM sensor_readings
"""


# ------------------------------------------------------------------ distribution

def sensor_key_partition(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    return part.partition_by_key(readings(spark, base), n, "sensor_id")


def sensor_random_shard(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    return part.partition_random(readings(spark, base), n)


def sensor_rebalance(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    return part.partition_rebalance(readings(spark, base), n)


def sensor_rescale(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    return part.partition_rescale(readings(spark, base), n)


def sensor_broadcast_copies(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    return part.partition_broadcast(readings(spark, base), n)


SENSOR_BROADCAST_COPIES_SQL = """
SELECT r.*, CAST(s.range AS INTEGER) AS shard FROM sensor_readings r CROSS JOIN range(2) s
"""


def sensor_global_partition(spark: SparkSession, base: str) -> DataFrame:
    return part.partition_global(readings(spark, base))


SENSOR_GLOBAL_PARTITION_SQL = """
SELECT *, CAST(0 AS INTEGER) AS shard FROM sensor_readings
"""


def sensor_custom_partition(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Shard = event time modulo ``n`` (the value itself is the partition id)."""
    r = readings(spark, base).select("reading_id", "ts")
    return part.partition_custom(r, n, F.col("ts") % n)


SENSOR_CUSTOM_PARTITION_SQL = """
SELECT reading_id, ts, CAST(ts % 2 AS INTEGER) AS shard FROM sensor_readings
"""


# ------------------------------------------------------------------ running aggregates

def sensor_running_max(spark: SparkSession, base: str) -> DataFrame:
    """After every reading, the sensor's highest level so far; other fields from its first reading."""
    r, blocks = _blocked(keyed_readings(spark, base))
    out = running_first_and_max(r, "sensor_id", _order(), blocks, "vc", ["reading_id", "ts"])
    return out.select(
        "reading_id", "sensor_id", F.col("first_reading_id"), F.col("first_ts").alias("ts"), F.col("max_vc").alias("vc")
    )


SENSOR_RUNNING_MAX_SQL = """
SELECT reading_id, sensor_id,
       first_value(reading_id) OVER w AS first_reading_id,
       first_value(ts) OVER w AS ts,
       max(vc) OVER w AS vc
FROM sensor_readings WHERE sensor_id IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def sensor_running_max_by(spark: SparkSession, base: str) -> DataFrame:
    """After every reading, the whole reading holding the sensor's highest level so far."""
    r, blocks = _blocked(keyed_readings(spark, base))
    out = running_max_by(r, "sensor_id", _numeric_order(), blocks, "vc", ["reading_id", "ts", "vc"])
    return out.select(
        "reading_id", "sensor_id", F.col("best_reading_id").alias("best_id"), F.col("best_ts").alias("ts"), F.col("best_vc").alias("vc")
    )


SENSOR_RUNNING_MAX_BY_SQL = """
WITH b AS (
  SELECT reading_id, sensor_id,
         max({'has': vc IS NOT NULL, 'v': coalesce(vc, -2147483648), 'a': -epoch_us(arrival), 'r': -reading_id,
              'id': reading_id, 'ts': ts, 'vc': vc}) OVER (
           PARTITION BY sensor_id ORDER BY arrival, reading_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM sensor_readings WHERE sensor_id IS NOT NULL)
SELECT reading_id, sensor_id, best.id AS best_id, best.ts AS ts, best.vc AS vc FROM b
"""


def sensor_running_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Fold a sensor's readings in arrival order: first reading's time, summed level."""
    r, blocks = _blocked(keyed_readings(spark, base))
    out = running_fold(r, "sensor_id", _order(), blocks, "vc", ["ts"])
    return out.select("reading_id", "sensor_id", F.col("first_ts").alias("ts"), F.col("sum_vc").alias("vc_sum"))


SENSOR_RUNNING_REDUCE_SQL = """
SELECT reading_id, sensor_id, first_value(ts) OVER w AS ts, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum
FROM sensor_readings WHERE sensor_id IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# ------------------------------------------------------------------ event-time summaries

def sensor_hourly_levels(spark: SparkSession, base: str) -> DataFrame:
    """Hourly readings, level sum, minimum and maximum per sensor; copies counted once.

    Copies share sensor, hour and id, so they are merged by a first aggregation on
    ``(sensor, hour, reading_id)`` whose map-side combine shrinks a hot group of copies
    before any shuffle; the second aggregation gives the hourly figures.
    """
    r = keyed_readings(spark, base).withColumn("__h", F.col("ts") - F.pmod(F.col("ts"), F.lit(3600)))
    once = r.groupBy("sensor_id", "__h", "reading_id").agg(F.max("vc").alias("vc"))
    return once.groupBy("sensor_id", "__h").agg(
        F.count(F.lit(1)).alias("row_count"),
        sum_or_null(F.col("vc")).alias("vc_sum"),
        F.min("vc").alias("vc_min"),
        F.max("vc").alias("vc_max"),
    ).select(
        "sensor_id",
        epoch_seconds_to_timestamp("__h").alias("window_start"),
        epoch_seconds_to_timestamp(F.col("__h") + 3600).alias("window_end"),
        "row_count", "vc_sum", "vc_min", "vc_max",
    )


SENSOR_HOURLY_LEVELS_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL),
h AS (SELECT *, CAST(floor(ts / 3600.0) * 3600 AS BIGINT) AS s FROM d)
SELECT sensor_id, to_timestamp(s) AS window_start, to_timestamp(s + 3600) AS window_end,
       count(*) AS row_count, CAST(sum(vc) AS BIGINT) AS vc_sum, min(vc) AS vc_min, max(vc) AS vc_max
FROM h GROUP BY sensor_id, s
"""


# ------------------------------------------------------------------ processing-time windows

def _arrival_windows(spark: SparkSession, base: str) -> DataFrame:
    return keyed_readings(spark, base).withColumn("w", time_window("arrival", f"{WINDOW_SECONDS} seconds"))


def _window_texts():
    """Bounds of window struct ``w`` as ``yyyy-MM-dd HH:mm:ss.SSS`` text."""
    return [millis_text(F.col("w.start")).alias("start_text"), millis_text(F.col("w.end")).alias("end_text")]


def sensor_process_time_window(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s of arrival: count, formatted bounds and the reading ids in order."""
    g = _arrival_windows(spark, base).groupBy("sensor_id", "w").agg(
        F.count(F.lit(1)).alias("row_count"), ordered_ids(_order(), F.col("reading_id")).alias("reading_ids")
    )
    return g.select("sensor_id", *window_bounds(), "row_count", *_window_texts(), "reading_ids")


_ARRIVAL_BUCKET = "to_timestamp((epoch_us(arrival) // 10000000) * 10)"
_TEXT = "strftime({c}, '%Y-%m-%d %H:%M:%S.%g')"

SENSOR_PROCESS_TIME_WINDOW_SQL = f"""
WITH w AS (SELECT *, {_ARRIVAL_BUCKET} AS s FROM sensor_readings WHERE sensor_id IS NOT NULL)
SELECT sensor_id, s AS window_start, s + INTERVAL 10 SECOND AS window_end, count(*) AS row_count,
       {_TEXT.format(c="s")} AS start_text, {_TEXT.format(c="s + INTERVAL 10 SECOND")} AS end_text,
       list(reading_id ORDER BY arrival, reading_id) AS reading_ids
FROM w GROUP BY sensor_id, s
"""


def sensor_process_time_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s of arrival: the first reading's id and time, and the level sum."""
    g = _arrival_windows(spark, base).groupBy("sensor_id", "w").agg(
        first_in_order(_order(), {"id": F.col("reading_id"), "ts": F.col("ts")}).alias("first"),
        sum_or_null(F.col("vc")).alias("vc_sum"),
    )
    return g.select("sensor_id", *window_bounds(), F.col("first.id").alias("first_id"), F.col("first.ts").alias("ts"), "vc_sum")


SENSOR_PROCESS_TIME_REDUCE_SQL = f"""
WITH w AS (SELECT *, {_ARRIVAL_BUCKET} AS s FROM sensor_readings WHERE sensor_id IS NOT NULL)
SELECT sensor_id, s AS window_start, s + INTERVAL 10 SECOND AS window_end,
       first(reading_id ORDER BY arrival, reading_id) AS first_id, first(ts ORDER BY arrival, reading_id) AS ts,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM w GROUP BY sensor_id, s
"""


def sensor_process_time_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s of arrival: the level sum as text, starting from 0."""
    g = _arrival_windows(spark, base).groupBy("sensor_id", "w").agg(
        F.coalesce(F.sum(F.col("vc").cast("bigint")), F.lit(0)).cast("string").alias("result")
    )
    return g.select("sensor_id", *window_bounds(), "result")


SENSOR_PROCESS_TIME_AGGREGATE_SQL = f"""
WITH w AS (SELECT *, {_ARRIVAL_BUCKET} AS s FROM sensor_readings WHERE sensor_id IS NOT NULL)
SELECT sensor_id, s AS window_start, s + INTERVAL 10 SECOND AS window_end,
       CAST(coalesce(sum(vc), 0) AS VARCHAR) AS result
FROM w GROUP BY sensor_id, s
"""


def sensor_window_aggregate_process(spark: SparkSession, base: str) -> DataFrame:
    """Incremental sum per sensor window, reported with the key, bounds and real row count."""
    g = _arrival_windows(spark, base).groupBy("sensor_id", "w").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(F.col("vc").cast("bigint")), F.lit(0)).cast("string").alias("result"),
    )
    return g.select("sensor_id", *window_bounds(), *_window_texts(), "row_count", "result")


SENSOR_WINDOW_AGGREGATE_PROCESS_SQL = f"""
WITH w AS (SELECT *, {_ARRIVAL_BUCKET} AS s FROM sensor_readings WHERE sensor_id IS NOT NULL)
SELECT sensor_id, s AS window_start, s + INTERVAL 10 SECOND AS window_end,
       {_TEXT.format(c="s")} AS start_text, {_TEXT.format(c="s + INTERVAL 10 SECOND")} AS end_text,
       count(*) AS row_count, CAST(coalesce(sum(vc), 0) AS VARCHAR) AS result
FROM w GROUP BY sensor_id, s
"""


def sensor_sliding_window(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, 10 s arrival windows starting every 5 s: count and level sum."""
    r = keyed_readings(spark, base).select("sensor_id", "vc", time_window("arrival", "10 seconds", "5 seconds").alias("w"))
    # Few readings share a window, so a task would hold nearly all it reads if it summed up before the shuffle.
    r = in_small_tasks(r, 2 * readings(spark, base).count(), "sensor_id", "w")
    g = r.groupBy("sensor_id", "w").agg(F.count(F.lit(1)).alias("row_count"), sum_or_null(F.col("vc")).alias("vc_sum"))
    return g.select("sensor_id", *window_bounds(), "row_count", "vc_sum")


SENSOR_SLIDING_WINDOW_SQL = """
WITH b AS (SELECT *, (epoch_us(arrival) // 5000000) * 5 AS b FROM sensor_readings WHERE sensor_id IS NOT NULL),
w AS (SELECT *, unnest([b, b - 5]) AS s FROM b)
SELECT sensor_id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end,
       count(*) AS row_count, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM w GROUP BY sensor_id, s
"""


def all_sensors_window(spark: SparkSession, base: str) -> DataFrame:
    """10 s arrival windows over all readings, without a key."""
    r = readings(spark, base).withColumn("w", time_window("arrival", "10 seconds"))
    g = r.groupBy("w").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("sensor_id").alias("sensors"),
        sum_or_null(F.col("vc")).alias("vc_sum"),
    )
    return g.select(*window_bounds(), "row_count", "sensors", "vc_sum")


ALL_SENSORS_WINDOW_SQL = f"""
WITH w AS (SELECT *, {_ARRIVAL_BUCKET} AS s FROM sensor_readings)
SELECT s AS window_start, s + INTERVAL 10 SECOND AS window_end, count(*) AS row_count,
       count(DISTINCT sensor_id) AS sensors, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM w GROUP BY s
"""


# ------------------------------------------------------------------ sessions

def _session_summary(tagged: DataFrame, rows: int, blocks) -> DataFrame:
    specs = {"__end": ("max", F.col("row_end_us")), "row_count": ("count", F.lit(1)), "vc_sum": ("sum", F.col("vc").cast("bigint"))}
    g = aggregate_blocks(tagged, rows, ["sensor_id", "session_start_us"], blocks, specs)
    return g.select(
        "sensor_id",
        F.timestamp_micros("session_start_us").alias("session_start"),
        F.timestamp_micros("__end").alias("session_end"),
        "row_count", "vc_sum",
    )


def sensor_session_window(spark: SparkSession, base: str, gap_seconds: int = 10) -> DataFrame:
    """Per sensor, arrival-time sessions that close after ``gap_seconds`` without a reading."""
    r = keyed_readings(spark, base)
    r, blocks = _blocked(r)
    tagged = sessions(r, "sensor_id", F.unix_micros("arrival"), F.lit(gap_seconds * 1_000_000), F.col("reading_id"), blocks)
    return _session_summary(tagged, readings(spark, base).count(), blocks)


SENSOR_SESSION_WINDOW_SQL = """
WITH x0 AS (SELECT *, epoch_us(arrival) AS t, epoch_us(arrival) + 10000000 AS e FROM sensor_readings WHERE sensor_id IS NOT NULL),
x AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY t, reading_id) AS rn FROM x0),
y AS (SELECT *, max(e) OVER (PARTITION BY sensor_id ORDER BY rn
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM x),
z AS (SELECT *, sum(CASE WHEN pe IS NULL OR t > pe THEN 1 ELSE 0 END) OVER (
         PARTITION BY sensor_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM y)
SELECT sensor_id, make_timestamp(min(t))::TIMESTAMPTZ AS session_start, make_timestamp(max(e))::TIMESTAMPTZ AS session_end,
       count(*) AS row_count, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM z GROUP BY sensor_id, sid
"""


def sensor_dynamic_session_window(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, arrival-time sessions in which each reading's level sets its own gap in seconds."""
    r = keyed_readings(spark, base).where(F.col("vc") > 0)
    gap = F.col("vc").cast("bigint") * 1_000_000
    r, blocks = _blocked(r)
    tagged = sessions(r, "sensor_id", F.unix_micros("arrival"), gap, F.col("reading_id"), blocks)
    return _session_summary(tagged, readings(spark, base).count(), blocks)


SENSOR_DYNAMIC_SESSION_WINDOW_SQL = SENSOR_SESSION_WINDOW_SQL.replace(
    "epoch_us(arrival) + 10000000 AS e FROM sensor_readings WHERE sensor_id IS NOT NULL",
    "epoch_us(arrival) + CAST(vc AS BIGINT) * 1000000 AS e FROM sensor_readings WHERE sensor_id IS NOT NULL AND vc > 0",
)


# ------------------------------------------------------------------ count and global windows

def _numbered(spark: SparkSession, base: str) -> DataFrame:
    r, blocks = _blocked(keyed_readings(spark, base))
    return running_count(r, ["sensor_id"], _order(), blocks, out="rn")


def sensor_count_window(spark: SparkSession, base: str, size: int = 5) -> DataFrame:
    """Per sensor, one result per full group of ``size`` readings in arrival order."""
    out = count_window_tumbling(
        _numbered(spark, base), "sensor_id", "rn", size,
        [F.min_by("reading_id", "rn").alias("first_id"), F.max_by("reading_id", "rn").alias("last_id"),
         sum_or_null(F.col("vc")).alias("vc_sum")],
    )
    return out.select("sensor_id", "window_no", "first_id", "last_id", "row_count", "vc_sum")


SENSOR_COUNT_WINDOW_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival, reading_id) AS rn
           FROM sensor_readings WHERE sensor_id IS NOT NULL)
SELECT sensor_id, CAST((rn - 1) // 5 + 1 AS BIGINT) AS window_no, arg_min(reading_id, rn) AS first_id,
       arg_max(reading_id, rn) AS last_id, count(*) AS row_count, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM n GROUP BY sensor_id, (rn - 1) // 5 HAVING count(*) = 5
"""


def sensor_count_window_sliding(spark: SparkSession, base: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Per sensor, after every ``slide`` readings, a result over the last ``size``."""
    out = count_window_sliding(
        _numbered(spark, base), "sensor_id", "rn", size, slide,
        [F.min_by("reading_id", "rn").alias("first_id"), F.max_by("reading_id", "rn").alias("last_id"),
         sum_or_null(F.col("vc")).alias("vc_sum")],
    )
    return out.select("sensor_id", "end_row", "row_count", "first_id", "last_id", "vc_sum")


SENSOR_COUNT_WINDOW_SLIDING_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival, reading_id) AS rn
           FROM sensor_readings WHERE sensor_id IS NOT NULL),
f AS (SELECT sensor_id, rn AS end_row FROM n WHERE rn % 2 = 0)
SELECT f.sensor_id, f.end_row, count(*) AS row_count, arg_min(n.reading_id, n.rn) AS first_id,
       arg_max(n.reading_id, n.rn) AS last_id, CAST(sum(n.vc) AS BIGINT) AS vc_sum
FROM f JOIN n ON n.sensor_id = f.sensor_id AND n.rn BETWEEN f.end_row - 4 AND f.end_row
GROUP BY f.sensor_id, f.end_row
"""


def sensor_global_window(spark: SparkSession, base: str, spike: int = 5000) -> DataFrame:
    """One endless window per sensor, fired by a custom trigger: a reading above ``spike``.

    Each firing reports the window's contents so far (count, level sum and maximum) at
    the reading that fired it; without a firing the window stays silent.
    """
    r, blocks = _blocked(keyed_readings(spark, base))
    out = global_window(
        r, ["sensor_id"], _order(), blocks,
        {"row_count": ("sum", F.lit(1).cast("bigint")), "vc_sum": ("sum", F.col("vc").cast("bigint")),
         "vc_max": ("max", F.col("vc"))},
        fire_when=F.col("vc") > spike,
    )
    return out.select(
        "sensor_id", F.col("reading_id").alias("fired_by"), "arrival", "row_count", "vc_sum", "vc_max"
    )


SENSOR_GLOBAL_WINDOW_SQL = """
WITH s AS (
  SELECT *, count(*) OVER w AS row_count, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum, max(vc) OVER w AS vc_max
  FROM sensor_readings WHERE sensor_id IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT sensor_id, reading_id AS fired_by, arrival, row_count, vc_sum, vc_max FROM s WHERE vc > 5000
"""


# ------------------------------------------------------------------ watermarks and lateness

def _classified(spark: SparkSession, base: str, delay: int, lateness: int, keyed: bool = True) -> DataFrame:
    r = keyed_readings(spark, base) if keyed else readings(spark, base)
    collapsed = late.collapse_copies(r, ["reading_id", "sensor_id", "ts", "vc", "arrival", "feed"])
    return late.classify(collapsed, "ts", "arrival", [F.col("reading_id")], WINDOW_SECONDS, delay, lateness,
                         width_us=late.arrival_block_width(r))


def _kept_windows(classified: DataFrame) -> DataFrame:
    g = classified.where(F.col("class") == late.ON_TIME).groupBy("sensor_id", "start_s", "end_s").agg(
        F.sum("copies").alias("row_count"),
        ordered_ids(_order(), F.col("reading_id"), F.col("copies")).alias("reading_ids"),
    )
    return g.select(
        "sensor_id",
        epoch_seconds_to_timestamp("start_s").alias("window_start"),
        epoch_seconds_to_timestamp("end_s").alias("window_end"),
        "row_count",
        *bound_texts(),
        "reading_ids",
    )


def sensor_monotonic_window(spark: SparkSession, base: str) -> DataFrame:
    """10 s event-time windows per sensor assuming ascending times: rows behind the latest time seen are dropped."""
    return _kept_windows(_classified(spark, base, 0, 0))


_CLASSIFIED_SQL = """
WITH r AS (SELECT * FROM sensor_readings WHERE sensor_id IS NOT NULL),
c AS (SELECT *, CAST(floor(ts / 10.0) * 10 AS BIGINT) AS s,
             max(ts) OVER (ORDER BY arrival, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM r),
k AS (SELECT *, CASE WHEN m IS NULL OR m < s + 10 + {delay} THEN 'on_time'
                     WHEN m < s + 10 + {delay} + {lateness} THEN 'revision' ELSE 'too_late' END AS class FROM c)
"""

_KEPT_WINDOWS_SQL = """
SELECT sensor_id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, count(*) AS row_count,
       strftime(to_timestamp(s), '%Y-%m-%d %H:%M:%S.%g') AS start_text,
       strftime(to_timestamp(s + 10), '%Y-%m-%d %H:%M:%S.%g') AS end_text,
       list(reading_id ORDER BY arrival, reading_id) AS reading_ids
FROM k WHERE class = 'on_time' GROUP BY sensor_id, s
"""

SENSOR_MONOTONIC_WINDOW_SQL = _CLASSIFIED_SQL.format(delay=0, lateness=0) + _KEPT_WINDOWS_SQL


def sensor_bounded_disorder_window(spark: SparkSession, base: str) -> DataFrame:
    """10 s event-time windows per sensor that wait 3 s for stragglers and drop later rows."""
    return _kept_windows(_classified(spark, base, DELAY_SECONDS, 0))


SENSOR_BOUNDED_DISORDER_WINDOW_SQL = _CLASSIFIED_SQL.format(delay=3, lateness=0) + _KEPT_WINDOWS_SQL


def allowed_lateness_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Window firings per sensor with a 3 s delay and 2 s of allowed lateness: one row per firing."""
    c = _classified(spark, base, DELAY_SECONDS, LATENESS_SECONDS)
    f = late.firings(c, ["sensor_id"], _order(), value="vc", rows=readings(spark, base).count())
    return f.select(
        "sensor_id",
        epoch_seconds_to_timestamp("start_s").alias("window_start"),
        epoch_seconds_to_timestamp("end_s").alias("window_end"),
        "revision", "row_count", "vc_sum",
    )


ALLOWED_LATENESS_REVISIONS_SQL = _CLASSIFIED_SQL.format(delay=3, lateness=2) + """,
base AS (SELECT sensor_id, s, count(*) AS n0, sum(vc) AS v0 FROM k WHERE class = 'on_time' GROUP BY sensor_id, s),
rev AS (SELECT sensor_id, s,
               row_number() OVER (PARTITION BY sensor_id, s ORDER BY arrival, reading_id) AS kth,
               sum(vc) OVER (PARTITION BY sensor_id, s ORDER BY arrival, reading_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rs
        FROM k WHERE class = 'revision')
SELECT sensor_id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, CAST(0 AS INTEGER) AS revision,
       n0 AS row_count, CAST(v0 AS BIGINT) AS vc_sum FROM base
UNION ALL
SELECT rev.sensor_id, to_timestamp(rev.s), to_timestamp(rev.s + 10), CAST(kth AS INTEGER), coalesce(n0, 0) + kth,
       CAST(CASE WHEN v0 IS NULL AND rs IS NULL THEN NULL ELSE coalesce(v0, 0) + coalesce(rs, 0) END AS BIGINT)
FROM rev LEFT JOIN base ON rev.sensor_id = base.sensor_id AND rev.s = base.s
"""


def late_rows_side_output(spark: SparkSession, base: str) -> DataFrame:
    """The too-late readings (3 s delay, 2 s allowed lateness), separate from the window results."""
    c = _classified(spark, base, DELAY_SECONDS, LATENESS_SECONDS).where(F.col("class") == late.TOO_LATE)
    return late.expand_copies(c).select(
        "reading_id", "sensor_id", "ts", "vc", "arrival", epoch_seconds_to_timestamp("start_s").alias("window_start")
    )


LATE_ROWS_SIDE_OUTPUT_SQL = _CLASSIFIED_SQL.format(delay=3, lateness=2) + """
SELECT reading_id, sensor_id, ts, vc, arrival, to_timestamp(s) AS window_start FROM k WHERE class = 'too_late'
"""


def lateness_by_feed(spark: SparkSession, base: str) -> DataFrame:
    """Per feed, how many readings were on time, caused a revision, or came too late."""
    c = _classified(spark, base, DELAY_SECONDS, LATENESS_SECONDS)
    return c.groupBy("feed", "class").agg(F.sum("copies").alias("rows"))


LATENESS_BY_FEED_SQL = _CLASSIFIED_SQL.format(delay=3, lateness=2) + """
SELECT feed, class, count(*) AS rows FROM k GROUP BY feed, class
"""


def watermark_audit(spark: SparkSession, base: str) -> DataFrame:
    """For every reading, the watermark in force on its arrival (3 s delay) and how far behind it it is."""
    r = readings(spark, base)
    collapsed = late.collapse_copies(r, ["reading_id", "ts", "arrival"])
    m = late.with_prior_max(collapsed, F.col("ts"), "arrival", [F.col("reading_id")], width_us=late.arrival_block_width(r))
    return late.expand_copies(m).select(
        "reading_id", "ts", *late.watermark_columns(F.col("prior_max"), F.col("ts"), DELAY_SECONDS)
    )


WATERMARK_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT reading_id, ts, arrival FROM sensor_readings),
m AS (SELECT reading_id, arrival,
             max(ts) OVER (ORDER BY arrival, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM d)
SELECT r.reading_id, r.ts,
       make_timestamp((m.m * 1000 - 3001) * 1000)::TIMESTAMPTZ AS watermark,
       m.m * 1000 - 3001 - r.ts * 1000 AS behind_ms,
       coalesce(m.m * 1000 - 3001 - r.ts * 1000 >= 0, false) AS late
FROM sensor_readings r JOIN m ON r.reading_id = m.reading_id AND r.arrival = m.arrival
"""


def idle_feed_spans(spark: SparkSession, base: str, timeout_seconds: int = 5) -> DataFrame:
    """Spans in which a feed delivered nothing for longer than the idleness timeout."""
    r = readings(spark, base).select("feed", "arrival", "reading_id").withColumn("__t", F.unix_micros("arrival"))
    r, blocks = _blocked(r, "feed")
    prev = segmented_scan(
        r, ["feed"], [F.col("__t"), F.col("reading_id")], blocks,
        {"__prev": ("max", F.col("__t"))}, inclusive=False,
    )
    gaps = prev.where(F.col("__t") - F.col("__prev") > timeout_seconds * 1_000_000)
    return gaps.select(
        "feed",
        F.timestamp_micros("__prev").alias("idle_start"),
        F.col("arrival").alias("idle_end"),
        (F.col("__t") - F.col("__prev")).alias("idle_us"),
    )


IDLE_FEED_SPANS_SQL = """
WITH p AS (SELECT feed, arrival, lag(arrival) OVER (PARTITION BY feed ORDER BY arrival, reading_id) AS prev
           FROM sensor_readings)
SELECT feed, prev AS idle_start, arrival AS idle_end, epoch_us(arrival) - epoch_us(prev) AS idle_us
FROM p WHERE epoch_us(arrival) - epoch_us(prev) > 5000000
"""


def idle_tolerant_window(spark: SparkSession, base: str) -> DataFrame:
    """10 s event-time windows over all feeds whose progress does not stall on a silent feed.

    The feeds are merged before one watermark is taken (largest event time seen on any
    feed, 3 s delay), so a feed that falls silent neither holds windows open nor is
    waited for.  Per window: kept rows, the feeds that contributed, the level sum, and
    the rows dropped as too late.
    """
    c = _classified(spark, base, DELAY_SECONDS, 0, keyed=False)
    g = c.groupBy("start_s", "end_s").agg(
        F.sum(F.when(F.col("class") == late.ON_TIME, F.col("copies"))).alias("row_count"),
        F.count_distinct(F.when(F.col("class") == late.ON_TIME, F.col("feed"))).alias("feeds"),
        F.sum(F.when(F.col("class") == late.ON_TIME, F.col("vc").cast("bigint") * F.col("copies"))).alias("vc_sum"),
        F.coalesce(F.sum(F.when(F.col("class") != late.ON_TIME, F.col("copies"))), F.lit(0)).alias("dropped"),
    )
    return g.select(
        epoch_seconds_to_timestamp("start_s").alias("window_start"),
        epoch_seconds_to_timestamp("end_s").alias("window_end"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"), "feeds", "vc_sum", "dropped",
    )


IDLE_TOLERANT_WINDOW_SQL = """
WITH c AS (SELECT *, CAST(floor(ts / 10.0) * 10 AS BIGINT) AS s,
                  max(ts) OVER (ORDER BY arrival, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM sensor_readings),
k AS (SELECT *, m IS NULL OR m < s + 13 AS kept FROM c)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end,
       count(*) FILTER (WHERE kept) AS row_count,
       count(DISTINCT feed) FILTER (WHERE kept) AS feeds,
       CAST(sum(vc) FILTER (WHERE kept) AS BIGINT) AS vc_sum,
       count(*) FILTER (WHERE NOT kept) AS dropped
FROM k GROUP BY s
"""
