"""Jobs on live streams whose results don't depend on how the input is cut into batches.

Each job reads its tables as streams, runs to the end of the available input, is stopped and restarted from its
checkpoint, and returns what it has written. A table may be one file or many; files have to hold
rows in order of arrival, as a feed delivers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.functions.parsing import SENSOR_LINE_SCHEMA, parse_fields, parse_valid
from weir.functions.text import epoch_seconds_to_timestamp
from weir.plans import lines, marks
from weir.session import new_run_dir
from weir.sources.tables import read_table_stream
from weir.streaming.carried import Batch, CarriedTables, carry
from weir.streaming.joins import interval_join_stream, window_join_stream
from weir.streaming.live_windows import best_row_step, change_step, last_rows_step, lateness_step, session_step, unfired
from weir.streaming.runner import stream_to_parquet

SIZE, DELAY, LATENESS = 10, 3, 2


def live_sessions(stream: DataFrame, folder: str) -> DataFrame:
    """Sessions of a stream of readings, each reading setting how many seconds its sensor may stay silent."""
    start = F.unix_micros("arrival")
    counted = F.col("sensor_id").isNotNull() & (F.col("vc") > 0)
    ranges = stream.select(
        F.col("sensor_id").alias("key"),
        start.alias("start_us"),
        F.when(counted, start + F.col("vc").cast("long") * 1_000_000).alias("end_us"),
        F.lit(1).cast("long").alias("row_count"),
        F.col("vc").cast("long").alias("total"),
    )
    tables = carry(ranges, folder, session_step)
    found = tables.read("closed").unionByName(tables.latest("open"))
    return found.select(
        F.col("key").alias("sensor_id"),
        F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"),
        "row_count",
        F.col("total").alias("vc_sum"),
    )


def sensor_session_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's sessions, reported when they close, also if the sensor sends nothing more."""
    return live_sessions(read_table_stream(spark, base, "sensor_readings"), new_run_dir(spark, "live-sessions"))


SENSOR_SESSION_STREAM_SQL = """
WITH r AS (SELECT sensor_id, epoch_us(arrival) AS t, epoch_us(arrival) + CAST(vc AS BIGINT) * 1000000 AS e, vc
           FROM sensor_readings WHERE sensor_id IS NOT NULL AND vc > 0),
p AS (SELECT *, max(e) OVER (PARTITION BY sensor_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM r),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR t > before THEN 1 ELSE 0 END)
                OVER (PARTITION BY sensor_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS k FROM p)
SELECT sensor_id, make_timestamptz(min(t)) AS session_start, make_timestamptz(max(e)) AS session_end, count(*) AS row_count,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM s GROUP BY sensor_id, k
"""


def live_lateness(stream: DataFrame, folder: str) -> CarriedTables:
    """The lateness job on a stream of lines: 10 s windows per sensor that wait 3 s and fire again for 2 s more."""
    rows = parse_valid(stream, "line", SENSOR_LINE_SCHEMA)
    rows = rows.select(F.col("sensor_id").alias("key"), F.col("seq").alias("id"), "arrival", "ts", "vc")
    return carry(rows, folder, lateness_step(SIZE, DELAY, LATENESS))


def late_rows(tables: CarriedTables) -> DataFrame:
    """The late output of :func:`live_lateness`."""
    found = tables.read("late")
    return found.select(F.col("id").alias("seq"), "arrival", F.col("key").alias("sensor_id"), "ts", "vc", "max_ts")


def window_results(tables: CarriedTables) -> DataFrame:
    """The main output of :func:`live_lateness`: a row each time a window fires, and one for windows left open at the end."""
    found = tables.read("firings").unionByName(unfired(tables.latest("pending"), tables.latest("clock"), DELAY))
    return found.select(
        F.col("key").alias("sensor_id"),
        epoch_seconds_to_timestamp("start_s").alias("window_start"),
        epoch_seconds_to_timestamp("end_s").alias("window_end"),
        "revision",
        "row_count",
        F.col("ids").alias("seqs"),
    )


def sensor_late_lines(spark: SparkSession, base: str) -> DataFrame:
    """Readings that arrive after their window has closed for good, each with the latest event time that came before it."""
    return late_rows(live_lateness(read_table_stream(spark, base, "sensor_lines"), new_run_dir(spark, "late-lines")))


def sensor_late_window_from_lines(spark: SparkSession, base: str) -> DataFrame:
    """All results of the lateness job's windows: the first one and one for each late row that was still accepted."""
    return window_results(live_lateness(read_table_stream(spark, base, "sensor_lines"), new_run_dir(spark, "late-windows")))


SENSOR_LATE_LINES_SQL = lines.SENSOR_LATE_LINES_SQL
SENSOR_LATE_WINDOW_FROM_LINES_SQL = lines.SENSOR_LATE_WINDOW_FROM_LINES_SQL


def live_count_windows(stream: DataFrame, folder: str, size: int = 5, slide: int = 2) -> DataFrame:
    """After every second reading of a sensor, a summary of its last five."""
    rows = stream.where("sensor_id is not null")
    rows = rows.select(F.col("sensor_id").alias("key"), "arrival", F.col("reading_id").alias("id"), F.col("vc").alias("value"))
    windows = carry(rows, folder, last_rows_step(size, slide)).read("windows")
    return windows.select(F.col("key").alias("sensor_id"), "end_row", "row_count", "first_id", "last_id", F.col("total").alias("vc_sum"))


def sensor_count_window_stream(spark: SparkSession, base: str) -> DataFrame:
    """Count windows of five readings that slide by two, on the live stream."""
    return live_count_windows(read_table_stream(spark, base, "sensor_readings"), new_run_dir(spark, "live-count-windows"))


SENSOR_COUNT_WINDOW_STREAM_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival, reading_id) AS n
           FROM sensor_readings WHERE sensor_id IS NOT NULL)
SELECT sensor_id, n AS end_row, least(n, 5) AS row_count, first_value(reading_id) OVER w AS first_id, reading_id AS last_id,
       CAST(sum(vc) OVER w AS BIGINT) AS vc_sum
FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) QUALIFY n % 2 = 0
"""


def marks_interval_join_stream(spark: SparkSession, base: str) -> DataFrame:
    """Left and right marks of a key within two seconds of each other, on two live streams."""
    left, right = (read_table_stream(spark, base, f"{side}_marks") for side in ("left", "right"))
    folder = new_run_dir(spark, "live-interval-join")
    stream_to_parquet(interval_join_stream(left, right, 2, 3), f"{folder}/out", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/out")


MARKS_INTERVAL_JOIN_STREAM_SQL = marks.MARKS_INTERVAL_JOIN_SQL


def marks_window_join_stream(spark: SparkSession, base: str) -> DataFrame:
    """Left and right marks of a key in the same five-second window, on two live streams."""
    left, right = (read_table_stream(spark, base, f"{side}_marks") for side in ("left", "right"))
    folder = new_run_dir(spark, "live-window-join")
    stream_to_parquet(window_join_stream(left, right, 5), f"{folder}/out", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/out")


MARKS_WINDOW_JOIN_STREAM_SQL = marks.MARKS_WINDOW_JOIN_SQL


def live_bests(stream: DataFrame, folder: str) -> DataFrame:
    """After every reading, its sensor's highest reading so far, first time and total."""
    rows = stream.where("sensor_id is not null")
    rows = rows.select(F.col("sensor_id").alias("key"), "arrival", F.col("reading_id").alias("id"), "ts", F.col("vc").alias("value"))
    found = carry(rows, folder, best_row_step).read("bests")
    return found.select(
        F.col("id").alias("reading_id"),
        F.col("key").alias("sensor_id"),
        (-F.col("best.number")).alias("best_id"),
        F.col("best.ts").alias("best_ts"),
        F.col("best.value").alias("best_vc"),
        "first_ts",
        F.col("total").alias("vc_sum"),
    )


def sensor_running_best_stream(spark: SparkSession, base: str) -> DataFrame:
    """Record levels of each sensor, kept up to date with every reading of the live stream."""
    return live_bests(read_table_stream(spark, base, "sensor_readings"), new_run_dir(spark, "live-bests"))


SENSOR_RUNNING_BEST_STREAM_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival, reading_id) AS n
           FROM sensor_readings WHERE sensor_id IS NOT NULL),
b AS (SELECT *, max(vc) OVER w AS best_vc, first_value(ts) OVER w AS first_ts, first_value(reading_id) OVER w AS first_id,
             CAST(sum(vc) OVER w AS BIGINT) AS vc_sum
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT sensor_id, vc, min(n) AS n FROM r WHERE vc IS NOT NULL GROUP BY sensor_id, vc)
SELECT b.reading_id, b.sensor_id, coalesce(x.reading_id, b.first_id) AS best_id, coalesce(x.ts, b.first_ts) AS best_ts, b.best_vc,
       b.first_ts, b.vc_sum
FROM b LEFT JOIN k ON b.sensor_id = k.sensor_id AND b.best_vc = k.vc LEFT JOIN r x ON x.sensor_id = k.sensor_id AND x.n = k.n
"""


def live_changes(stream: DataFrame, folder: str, threshold: int = 10) -> DataFrame:
    """Readings whose level is ``threshold`` or more away from their sensor's last one passed on."""
    rows = stream.where("sensor_id is not null and vc is not null")
    rows = rows.select(F.col("sensor_id").alias("key"), "arrival", F.col("reading_id").alias("id"), "ts", F.col("vc").alias("value"))
    found = carry(rows, folder, change_step(threshold)).read("changes").where("not is_state")
    return found.select(
        F.col("id").alias("reading_id"),
        F.col("key").alias("sensor_id"),
        "ts",
        F.col("value").alias("vc"),
        F.col("previous").alias("previous_vc"),
        "held_back",
    )


def sensor_change_reports(spark: SparkSession, base: str) -> DataFrame:
    """The live stream thinned out to readings with a level that changed by 10 or more."""
    return live_changes(read_table_stream(spark, base, "sensor_readings"), new_run_dir(spark, "live-changes"))


SENSOR_CHANGE_REPORTS_SQL = """
WITH RECURSIVE r AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival, reading_id) AS n
    FROM sensor_readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL),
p AS (
    SELECT reading_id, sensor_id, ts, vc, CAST(NULL AS INTEGER) AS previous_vc, CAST(0 AS BIGINT) AS held_back, n FROM r WHERE n = 1
    UNION ALL
    SELECT arg_min(r.reading_id, r.n), p.sensor_id, arg_min(r.ts, r.n), arg_min(r.vc, r.n), p.vc, min(r.n) - p.n - 1, min(r.n)
    FROM p JOIN r ON r.sensor_id = p.sensor_id AND r.n > p.n AND abs(CAST(r.vc AS BIGINT) - p.vc) >= 10
    GROUP BY p.sensor_id, p.vc, p.n)
SELECT reading_id, sensor_id, ts, vc, previous_vc, held_back FROM p
"""


def live_ingest(stream: DataFrame, folder: str) -> DataFrame:
    """Loads lines into two tables, typed readings and a quarantine with reasons; returns both, told apart by ``output``."""

    def load(rows: DataFrame, batch: Batch) -> None:
        parsed = parse_fields(rows, "line", SENSOR_LINE_SCHEMA)
        batch.write("readings", parsed.where("_reason is null").select("seq", "arrival", "feed", "sensor_id", "ts", "vc"))
        bad = parsed.where("_reason is not null")
        batch.write("quarantine", bad.select("seq", "arrival", "feed", "line", F.col("_reason").alias("reason")))

    tables = carry(stream, folder, load)
    good, bad = (tables.read(name).withColumn("output", F.lit(name)) for name in ("readings", "quarantine"))
    both = good.unionByName(bad, allowMissingColumns=True)
    return both.select("output", "seq", "arrival", "feed", "sensor_id", "ts", "vc", "line", "reason")


def ingest_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line as a typed reading or in quarantine, read back after a restart."""
    return live_ingest(read_table_stream(spark, base, "sensor_lines"), new_run_dir(spark, "ingest"))


INGEST_LINES_SQL = f"""
SELECT 'readings' AS output, p.seq, p.arrival, feed, sensor_id, ts, vc, NULL AS line, NULL AS reason
FROM ({lines.SENSOR_LINE_PARSE_SQL.replace("SELECT seq, arrival,", "SELECT seq, arrival, feed,")}) p
UNION ALL
SELECT 'quarantine', q.seq, q.arrival, feed, NULL, NULL, NULL, line, reason
FROM ({lines.SENSOR_LINE_REJECTS_SQL.replace("SELECT seq, arrival, line,", "SELECT seq, arrival, feed, line,")}) q
"""
