"""Jobs on the course of water levels over time: regular series, alarms per river, outliers and early warnings.

Rows without a sensor or level are left out. Medians and quartiles are exact and come from counts of each level, so a
sensor with very many readings is never sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from weir.functions.text import epoch_seconds_to_timestamp
from weir.operators.scan import segmented_scan, with_blocks
from weir.operators.windows import tumbling_seconds
from weir.plans.levels import HOUR, registered
from weir.sources.tables import read_table


def _measured(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings").where("sensor_id is not null and vc is not null")


def _one_for_each_time(spark: SparkSession, base: str) -> DataFrame:
    """sensor_id, ts and vc; of a sensor's readings at one time the one with the largest reading_id counts."""
    return _measured(spark, base).groupBy("sensor_id", "ts").agg(F.max_by("vc", "reading_id").alias("vc"))


def _with_previous(rows: DataFrame, key: str, time: str, **previous: Column) -> DataFrame:
    """Adds the struct ``before`` of the key's row before each one, null for the first; times are unique for each key."""
    rows, blocks = with_blocks(rows, [key], F.col(time))
    last = F.struct(F.col(time).alias("ts"), *[c.alias(name) for name, c in previous.items()])
    return segmented_scan(rows, [key], [F.col(time)], blocks, {"before": ("max", last)}, inclusive=False)


def river_alarm_timeline(spark: SparkSession, base: str) -> DataFrame:
    """For each river the spans of time with an unchanged number of sensors, at least one, at or above their alarm level.

    Each reading takes its sensor out of the alarm of the reading before and puts it into its own. The sums of these steps are the numbers of
    sensors; steps at one time are added up first, and those that cancel out start no span.
    """
    rows = registered(spark, _one_for_each_time(spark, base), base, "river", "alarm_level")
    rows = rows.select("sensor_id", "ts", F.when(F.col("vc") >= F.col("alarm_level"), F.col("river")).alias("river"))
    rows = _with_previous(rows, "sensor_id", "ts", river=F.col("river"))
    steps = F.array(
        F.struct(F.col("before.river").alias("river"), F.lit(-1).alias("step")),
        F.struct(F.col("river").alias("river"), F.lit(1).alias("step")),
    )
    steps = rows.where("not (river <=> before.river)").select("ts", F.inline(steps)).where("river is not null")
    changes = steps.groupBy("river", "ts").agg(F.sum("step").alias("step")).where("step != 0").checkpoint(eager=True)
    forward, blocks = with_blocks(changes, ["river"], F.col("ts"))
    levels = segmented_scan(forward, ["river"], [F.col("ts")], blocks, {"sensors": ("sum", F.col("step"))})
    # Read backwards in time, the change before a change is the one that ends its span.
    levels = levels.select("river", "ts", "sensors", F.bitwise_not("ts").alias("back")).checkpoint(eager=True)
    backward, blocks = with_blocks(levels, ["river"], F.col("back"))
    spans = segmented_scan(backward, ["river"], [F.col("back")], blocks, {"to_ts": ("min", F.col("ts"))}, inclusive=False)
    return spans.where("sensors > 0").select("river", F.col("ts").alias("from_ts"), "to_ts", "sensors")


_LATEST = """
WITH l AS (SELECT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY reading_id DESC) = 1)
"""

RIVER_ALARM_TIMELINE_SQL = _LATEST + """,
v AS (SELECT *, lead(valid_from) OVER (PARTITION BY sensor_id ORDER BY valid_from) AS until
      FROM (SELECT * FROM sensors QUALIFY row_number() OVER (PARTITION BY sensor_id, valid_from ORDER BY registration_id DESC) = 1)),
r AS (SELECT l.sensor_id, ts, river, vc >= alarm_level AS high, lead(ts) OVER (PARTITION BY l.sensor_id ORDER BY ts) AS next_ts
      FROM l LEFT JOIN v ON l.sensor_id = v.sensor_id AND ts >= valid_from AND (until IS NULL OR ts < until)),
e AS (SELECT river, ts, 1 AS d FROM r WHERE high AND river IS NOT NULL
      UNION ALL SELECT river, next_ts, -1 FROM r WHERE high AND river IS NOT NULL AND next_ts IS NOT NULL),
c AS (SELECT river, ts, sum(d) AS d FROM e GROUP BY ALL HAVING sum(d) != 0),
n AS (SELECT river, ts AS from_ts, lead(ts) OVER w AS to_ts, CAST(sum(d) OVER w AS BIGINT) AS sensors
      FROM c WINDOW w AS (PARTITION BY river ORDER BY ts))
SELECT * FROM n WHERE sensors > 0
"""


def level_series(readings: DataFrame, step: int = 600, longest_gap: int = HOUR) -> DataFrame:
    """Levels of readings (sensor_id, ts, vc) every ``step`` seconds, on straight lines between neighbouring readings.

    Gaps longer than ``longest_gap`` seconds stay empty. Times of readings are unique for each sensor.
    """
    rows = _with_previous(readings, "sensor_id", "ts", vc=F.col("vc"))
    t1, v1, t2, v2 = F.col("before.ts"), F.col("before.vc"), F.col("ts"), F.col("vc")
    close = F.try_subtract(t2, t1) <= longest_gap
    # Grid times after the reading before and up to this one; the one at a reading has its level.
    first = F.when(close, tumbling_seconds(t1, step)[1]).otherwise(t2)
    last = F.when(close, tumbling_seconds(t2, step)[0]).otherwise(t2)
    times = F.when(first <= last, F.sequence(first, last, F.lit(step).cast("long")))
    on_grid = rows.select("sensor_id", "before", "ts", "vc", F.explode(times).alias("t")).where(F.pmod("t", F.lit(step)) == 0)
    t, exact = F.col("t"), F.col("t") == t2
    line = (v1.cast("long") * (t2 - t) + v2.cast("long") * (t - t1)) / (t2 - t1)
    return on_grid.select(
        "sensor_id",
        t.alias("grid_ts"),
        F.when(exact, v2.cast("double")).otherwise(line).alias("level"),
        F.when(exact, t2).otherwise(t1).alias("before_ts"),
        t2.alias("after_ts"),
    )


def sensor_level_series(spark: SparkSession, base: str) -> DataFrame:
    """A level every ten minutes for each sensor, with outages of more than an hour left empty."""
    return level_series(_one_for_each_time(spark, base))


SENSOR_LEVEL_SERIES_SQL = _LATEST + """,
p AS (SELECT sensor_id, ts AS t1, vc AS v1, lead(ts) OVER w AS t2, lead(vc) OVER w AS v2 FROM l WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)),
g AS (SELECT *, unnest(range((t1 // 600 + 1) * 600, t2, 600)) AS t FROM p WHERE t2 - t1 <= 3600)
SELECT sensor_id, t AS grid_ts, (CAST(v1 AS BIGINT) * (t2 - t) + CAST(v2 AS BIGINT) * (t - t1)) / (t2 - t1) AS level, t1 AS before_ts, t2 AS after_ts FROM g
UNION ALL
SELECT sensor_id, ts, CAST(vc AS DOUBLE), ts, ts FROM l WHERE ts % 600 = 0
"""


def _ranked_levels(readings: DataFrame, *keys: str) -> DataFrame:
    """For each level of a key: ``upto``, how many readings are at or below it, and ``n``, how many the key has."""
    counts = readings.groupBy(*keys, "vc").agg(F.count("*").alias("n"))
    key = W.partitionBy(*keys)
    upto = F.sum("n").over(key.orderBy("vc").rowsBetween(W.unboundedPreceding, 0))
    return counts.select(*keys, "vc", upto.alias("upto"), F.sum("n").over(key).alias("n"))


def _quantile(part: int, of: int) -> Column:
    """The level at position ceil(n * part / of) of the sorted readings."""
    return F.min(F.when(F.col("upto") * of >= F.col("n") * part, F.col("vc")))


def level_outliers(readings: DataFrame, reach: int = 3) -> DataFrame:
    """Readings more than ``reach`` times the distance between the quartiles below the first or above the third one."""
    levels = _ranked_levels(readings, "sensor_id").groupBy("sensor_id")
    # Kept as a table, so that the join can split a sensor with very many readings among tasks.
    usual = levels.agg(_quantile(1, 4).alias("q1"), _quantile(3, 4).alias("q3")).checkpoint(eager=True)
    q1, q3, vc = (F.col(c).cast("long") for c in ("q1", "q3", "vc"))
    far = (vc < q1 - reach * (q3 - q1)) | (vc > q3 + reach * (q3 - q1))
    return readings.join(usual, "sensor_id").where(far).select("reading_id", "sensor_id", "ts", "vc", "q1", "q3")


def sensor_level_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Readings that stray far from their sensor's usual levels."""
    return level_outliers(_measured(spark, base).dropDuplicates(["reading_id"]))


SENSOR_LEVEL_OUTLIERS_SQL = """
WITH d AS (SELECT DISTINCT ON (reading_id) * FROM sensor_readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL),
q AS (SELECT sensor_id, list_sort(list(vc)) AS v FROM d GROUP BY sensor_id),
u AS (SELECT sensor_id, v[(len(v) + 3) // 4] AS q1, v[(3 * len(v) + 3) // 4] AS q3 FROM q)
SELECT reading_id, sensor_id, ts, vc, q1, q3 FROM d JOIN u USING (sensor_id)
WHERE vc < q1 - 3 * (CAST(q3 AS BIGINT) - q1) OR vc > q3 + 3 * (CAST(q3 AS BIGINT) - q1)
"""


def rising_sensors(readings: DataFrame, places: int = 10) -> DataFrame:
    """For every hour, the sensors whose median level rose most since the hour before."""
    rows = readings.withColumn("hour", tumbling_seconds(F.col("ts"), HOUR)[0])
    hours = _ranked_levels(rows, "sensor_id", "hour").groupBy("sensor_id", "hour")
    hours = hours.agg(_quantile(1, 2).alias("level"), F.max("n").alias("readings"))
    before = F.lag(F.struct("hour", "level")).over(W.partitionBy("sensor_id").orderBy("hour"))
    hours = hours.withColumn("before", before).where(F.try_subtract("hour", "before.hour") == HOUR)
    rise = F.col("level").cast("long") - F.col("before.level")
    risen = hours.withColumn("rise", rise).where("rise > 0")
    rank = F.row_number().over(W.partitionBy("hour").orderBy(F.desc("rise"), "sensor_id"))
    start = epoch_seconds_to_timestamp("hour").alias("window_start")
    return risen.withColumn("rank", rank).where(F.col("rank") <= places).select(start, "rank", "sensor_id", "level", "rise", "readings")


def hourly_rising_sensors(spark: SparkSession, base: str) -> DataFrame:
    """The ten sensors with the largest rise of each hour."""
    return rising_sensors(_measured(spark, base).dropDuplicates(["reading_id"]))


HOURLY_RISING_SENSORS_SQL = """
WITH d AS (SELECT DISTINCT ON (reading_id) * FROM sensor_readings WHERE sensor_id IS NOT NULL AND vc IS NOT NULL),
h AS (SELECT sensor_id, CAST(floor(ts / 3600.0) * 3600 AS BIGINT) AS hour, list_sort(list(vc)) AS v FROM d GROUP BY ALL),
m AS (SELECT sensor_id, hour, v[(len(v) + 1) // 2] AS level, CAST(len(v) AS BIGINT) AS readings FROM h),
r AS (SELECT a.*, CAST(a.level AS BIGINT) - b.level AS rise FROM m a JOIN m b ON a.sensor_id = b.sensor_id AND a.hour = b.hour + 3600)
SELECT to_timestamp(hour) AS window_start, CAST(row_number() OVER (PARTITION BY hour ORDER BY rise DESC, sensor_id) AS INTEGER) AS rank,
       sensor_id, level, rise, readings
FROM r WHERE rise > 0 QUALIFY rank <= 10
"""
