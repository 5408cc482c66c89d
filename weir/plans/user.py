"""Jobs that run user code: scalar functions, rich maps, accumulators, process functions,
keyed co-processing, window functions, and literal elements.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weir.functions.text import epoch_seconds_to_timestamp
from weir.functions.udf import Accumulator, TaskInfo, aggregate_with, co_process, key_by, process_rows, rich_map, scalar_filter, scalar_map
from weir.operators.windows import tumbling_seconds, window_apply
from weir.sources.tables import read_table
from weir.sources.text import from_elements

# ------------------------------------------------------------------ scalar functions

_LENIENT = re.compile(r"^\s*([A-Za-z][A-Za-z0-9_]*)\s*,\s*([+-]?\d+)\s*,\s*([+-]?\d+)\s*(?:,.*)?$")


def lenient_fields(lines: pd.Series) -> pd.DataFrame:
    """User map: read ``id,ts,vc`` while forgiving spaces around fields and a trailing
    carriage return; other lines give nulls.  Numbers out of range give nulls."""
    parts = lines.str.extract(_LENIENT)

    def whole(texts: pd.Series, bits: int) -> pd.Series:
        """Exact integers of so many bits; a detour through floats would round large ones."""
        numbers = [int(x) if isinstance(x, str) else None for x in texts]
        limit = 1 << (bits - 1)
        return pd.Series([x if x is not None and -limit <= x < limit else None for x in numbers], dtype=f"Int{bits}")

    return pd.DataFrame({"id": parts[0].to_numpy(), "ts": whole(parts[1], 64), "vc": whole(parts[2], 32)})


def has_reading(lines: pd.Series) -> pd.Series:
    """User predicate: the line carries a reading under the lenient rule."""
    return lines.str.match(_LENIENT).fillna(False).astype(bool)


def sensor_key(ids: pd.Series) -> pd.Series:
    """User key function: sensor ids compared without case (``S1`` and ``s1`` are one key)."""
    return ids.str.lower()


def user_scalar_function(spark: SparkSession, base: str) -> DataFrame:
    """User map, predicate and key function over raw lines: lenient reading of lines that
    strict parsing rejects, keyed case-insensitively by sensor."""
    lines = read_table(spark, base, "sensor_lines").select("seq", "line")
    kept = scalar_filter(lines, has_reading, "line")
    parsed = kept.withColumn(
        "r", scalar_map(lenient_fields, "id string, ts bigint, vc int", "line")
    ).select("seq", "r.id", "r.ts", "r.vc")
    return key_by(parsed, sensor_key, "sensor_key", "id").select("seq", "sensor_key", "id", "ts", "vc")


# ------------------------------------------------------------------ rich map

def sensor_level_increment(spark: SparkSession, base: str) -> DataFrame:
    """Each reading's level plus one, with per-task setup and teardown around the rows."""
    r = read_table(spark, base, "sensor_readings").select("reading_id", "vc")

    def setup(task: TaskInfo) -> dict:
        return {"task": task.partition, "rows": 0}

    def step(batch: pd.DataFrame, state: dict, task: TaskInfo) -> pd.DataFrame:
        state["rows"] += len(batch)
        return pd.DataFrame(
            {"reading_id": batch["reading_id"], "value": (batch["vc"].astype("Int64") + 1).astype("Int32"),
             "task": np.full(len(batch), task.partition, dtype="int32")}
        )

    def teardown(state: dict, task: TaskInfo) -> None:
        state.clear()

    return rich_map(r, step, "reading_id bigint, value int, task int", setup, teardown)


# ------------------------------------------------------------------ accumulator

class LevelSumText(Accumulator):
    """Sum of non-null levels, starting at 0, reported as plain decimal text."""

    state_type = "bigint"

    def create(self) -> int:
        return 0

    def add(self, acc: int, rows: pd.DataFrame) -> int:
        return acc + int(rows["vc"].dropna().astype("int64").sum())

    def merge(self, a: int, b: int) -> int:
        return a + b

    def result(self, acc: int) -> str:
        return str(acc)

    def add_groups(self, grouped) -> dict:
        return {k: int(v) for k, v in grouped["vc"].sum(min_count=0).items()}

    def merge_groups(self, grouped) -> pd.Series:
        return grouped.sum()

    def results(self, merged: pd.Series) -> pd.Series:
        return merged.astype("int64").astype(str)


def user_accumulator(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s of arrival, the level sum from a user accumulator, as text."""
    r = read_table(spark, base, "sensor_readings").where(F.col("sensor_id").isNotNull())
    w = r.withColumn("w", F.window("arrival", "10 seconds")).select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vc"
    )
    return aggregate_with(w, ["sensor_id", "window_start", "window_end"], LevelSumText(), T.StringType())


USER_ACCUMULATOR_SQL = """
WITH w AS (SELECT *, to_timestamp((epoch_us(arrival) // 10000000) * 10) AS s FROM sensor_readings WHERE sensor_id IS NOT NULL)
SELECT sensor_id, s AS window_start, s + INTERVAL 10 SECOND AS window_end, CAST(coalesce(sum(vc), 0) AS VARCHAR) AS result
FROM w GROUP BY sensor_id, s
"""


# ------------------------------------------------------------------ process function

SPIKE_LEVEL = 5000

_READING = T.StructType(
    [T.StructField("reading_id", T.LongType()), T.StructField("sensor_id", T.StringType()),
     T.StructField("ts", T.LongType()), T.StructField("vc", T.IntegerType())]
)


def triage(row: dict):
    """User process function: readings without a level go to ``missing``; the others to the
    main output, and spikes additionally to ``spike``."""
    rec = {k: row[k] for k in ("reading_id", "sensor_id", "ts", "vc")}
    if rec["vc"] is None:
        yield "missing", rec
        return
    yield None, rec
    if rec["vc"] > SPIKE_LEVEL:
        yield "spike", rec


def user_process_function(spark: SparkSession, base: str) -> DataFrame:
    """Per-row user code emitting tagged rows: main, spike and missing outputs."""
    r = read_table(spark, base, "sensor_readings").select("reading_id", "sensor_id", "ts", "vc")
    return process_rows(r, triage, _READING)


USER_PROCESS_FUNCTION_SQL = f"""
SELECT 'missing' AS route, reading_id, sensor_id, ts, vc FROM sensor_readings WHERE vc IS NULL
UNION ALL SELECT 'main', reading_id, sensor_id, ts, vc FROM sensor_readings WHERE vc IS NOT NULL
UNION ALL SELECT 'spike', reading_id, sensor_id, ts, vc FROM sensor_readings WHERE vc > {SPIKE_LEVEL}
"""


# ------------------------------------------------------------------ keyed co-processing

CO_SCHEMA = "key string, side string, mark_id bigint, arrival timestamp, other_seen bigint, last_other_ts bigint"


def seen_from_other_side(key, rows: pd.DataFrame, state: dict | None = None):
    """User keyed state over both sides: for each mark, in arrival order, how many marks of
    the other side this key has seen so far and the latest of their times.

    Returns the output rows and the state to carry into later rows of the key.
    """
    state = state or {"seen": {"left": 0, "right": 0}, "last": {"left": None, "right": None}}
    seen, last = state["seen"], state["last"]
    out = []
    for side, mark_id, arrival, ts in rows[["side", "mark_id", "arrival", "ts"]].itertuples(index=False):
        other = "right" if side == "left" else "left"
        out.append((key, side, mark_id, arrival, seen[other], last[other]))
        seen[side] += 1
        last[side] = ts if last[side] is None else max(last[side], ts)
    frame = pd.DataFrame(out, columns=["key", "side", "mark_id", "arrival", "other_seen", "last_other_ts"])
    frame["last_other_ts"] = frame["last_other_ts"].astype("Int64")
    return frame, state


def keyed_co_process(spark: SparkSession, base: str) -> DataFrame:
    """Keyed user code over the left and right marks, processed in arrival order per key."""
    l = read_table(spark, base, "left_marks").where(F.col("key").isNotNull()).select("key", "mark_id", "ts", "arrival")
    r = read_table(spark, base, "right_marks").where(F.col("key").isNotNull()).select("key", "mark_id", "ts", "arrival")
    return co_process(l, r, "key", ["arrival", "side", "mark_id"], lambda k, rows: seen_from_other_side(k, rows)[0], CO_SCHEMA)


KEYED_CO_PROCESS_SQL = """
WITH u AS (SELECT key, 'left' AS side, mark_id, ts, arrival FROM left_marks WHERE key IS NOT NULL
           UNION ALL SELECT key, 'right', mark_id, ts, arrival FROM right_marks WHERE key IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY arrival, side, mark_id) AS rn FROM u)
SELECT a.key, a.side, a.mark_id, a.arrival,
       count(b.mark_id) AS other_seen, max(b.ts) AS last_other_ts
FROM o a LEFT JOIN o b ON a.key = b.key AND b.side <> a.side AND b.rn < a.rn
GROUP BY a.key, a.side, a.mark_id, a.arrival, a.rn
"""


# ------------------------------------------------------------------ window function

WINDOW_STATS = "sensor_id string, window_start timestamp, window_end timestamp, rows bigint, median_vc double, vc_range int"


def level_stats(windows: pd.DataFrame) -> pd.DataFrame:
    """User window function: row count, median level and level range of each window.

    Receives several whole windows at once and summarises them with pandas grouping.
    """
    keys = ["sensor_id", "window_start", "window_end"]
    g = windows.groupby(keys, sort=False)["vc"]
    out = g.agg(rows="size", median_vc="median", lo="min", hi="max").reset_index()
    out["vc_range"] = (out["hi"] - out["lo"]).astype("Int32")
    out["median_vc"] = out["median_vc"].astype("float64")
    return out[[*keys, "rows", "median_vc", "vc_range"]]


def sensor_window_apply(spark: SparkSession, base: str) -> DataFrame:
    """A user function over all readings of each sensor's 10 s event-time window."""
    r = read_table(spark, base, "sensor_readings").where(F.col("sensor_id").isNotNull())
    start, end = tumbling_seconds(F.col("ts"), 10)
    w = r.select("sensor_id", epoch_seconds_to_timestamp(start).alias("window_start"), epoch_seconds_to_timestamp(end).alias("window_end"), "vc")
    return window_apply(w, ["sensor_id", "window_start", "window_end"], level_stats, WINDOW_STATS, whole_groups=True)


SENSOR_WINDOW_APPLY_SQL = """
WITH w AS (SELECT *, CAST(floor(ts / 10.0) * 10 AS BIGINT) AS s FROM sensor_readings WHERE sensor_id IS NOT NULL)
SELECT sensor_id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, count(*) AS rows,
       CAST(median(vc) AS DOUBLE) AS median_vc, max(vc) - min(vc) AS vc_range
FROM w GROUP BY sensor_id, s
"""


# ------------------------------------------------------------------ literal elements

# The watch list written into the job: sensor ids to report on (exact, case-sensitive).
WATCHED_SENSORS = ["s1", "s2", "s3", "S1", " s1", "s999999999"]


def literal_elements_source(spark: SparkSession, base: str) -> DataFrame:
    """A small table made from literal ids in the job, reporting readings and level sum for each.

    The literal side has a known, tiny size, so it is broadcast to the readings.
    """
    watch = from_elements(spark, [(s,) for s in WATCHED_SENSORS], "sensor_id string")
    r = read_table(spark, base, "sensor_readings").select("sensor_id", "vc")
    hits = r.join(F.broadcast(watch), "sensor_id", "inner").groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")
    )
    return watch.join(hits, "sensor_id", "left").select(
        "sensor_id", F.coalesce("readings", F.lit(0)).alias("readings"), "vc_sum"
    )


LITERAL_ELEMENTS_SOURCE_SQL = """
WITH watch(sensor_id) AS (VALUES ('s1'), ('s2'), ('s3'), ('S1'), (' s1'), ('s999999999'))
SELECT w.sensor_id, count(r.sensor_id) AS readings, CAST(sum(r.vc) AS BIGINT) AS vc_sum
FROM watch w LEFT JOIN sensor_readings r ON r.sensor_id = w.sensor_id GROUP BY w.sensor_id
"""
