"""Jobs on water levels that match readings with the sensor registry or keep summaries up to date.

A reading delivered more than once counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from weir.functions.text import epoch_seconds_to_timestamp
from weir.operators.joins import as_of_join
from weir.operators.scan import aggregate_blocks, in_small_tasks, segmented_scan, with_blocks
from weir.operators.windows import tumbling_seconds
from weir.session import new_run_dir
from weir.sources.tables import read_table
from weir.streaming.carried import Batch, CarriedTables

HOUR = 3600


def _readings(spark: SparkSession, base: str) -> DataFrame:
    rows = read_table(spark, base, "sensor_readings")
    # Few readings have copies, so a task would hold all it reads if it looked for them before the shuffle.
    return in_small_tasks(rows, rows.count(), "reading_id").dropDuplicates(["reading_id"])


def registered(spark: SparkSession, readings: DataFrame, base: str, *columns: str) -> DataFrame:
    """Readings with ``columns`` of the registration in force at their time."""
    sensors = read_table(spark, base, "sensors").select("sensor_id", "valid_from", "registration_id", *columns)
    return as_of_join(readings, sensors, "sensor_id", "ts", "valid_from", "registration_id")


def site_hourly_levels(spark: SparkSession, base: str) -> DataFrame:
    """Levels, warnings and alarms per river, site and hour, by the registration in force at each reading.

    Sensors are summed up first, so that a busy site or sensor is no burden for one task.
    """
    rows = registered(spark, _readings(spark, base), base, "river", "site", "warn_level", "alarm_level")
    rows = rows.withColumn("hour", tumbling_seconds(F.col("ts"), HOUR)[0])
    vc = F.col("vc")
    by_sensor = rows.groupBy("river", "site", "hour", "sensor_id").agg(
        F.count("*").alias("readings"),
        F.sum(vc.cast("long")).alias("vc_sum"),
        F.min("vc").alias("vc_min"),
        F.max("vc").alias("vc_max"),
        F.count_if(vc >= F.col("warn_level")).alias("warnings"),
        F.count_if(vc >= F.col("alarm_level")).alias("alarms"),
    )
    found = by_sensor.groupBy("river", "site", "hour").agg(
        F.count("sensor_id").alias("sensors"),
        F.sum("readings").alias("readings"),
        F.sum("vc_sum").alias("vc_sum"),
        F.min("vc_min").alias("vc_min"),
        F.max("vc_max").alias("vc_max"),
        F.sum("warnings").alias("warnings"),
        F.sum("alarms").alias("alarms"),
    )
    hour = epoch_seconds_to_timestamp("hour").alias("window_start")
    return found.select("river", "site", hour, "sensors", "readings", "vc_sum", "vc_min", "vc_max", "warnings", "alarms")


_REGISTERED = """
WITH d AS (SELECT DISTINCT * FROM sensor_readings),
v AS (SELECT *, lead(valid_from) OVER (PARTITION BY sensor_id ORDER BY valid_from) AS until
      FROM (SELECT * FROM sensors QUALIFY row_number() OVER (PARTITION BY sensor_id, valid_from ORDER BY registration_id DESC) = 1)),
r AS (SELECT d.*, river, site, warn_level, alarm_level
      FROM d LEFT JOIN v ON d.sensor_id = v.sensor_id AND ts >= valid_from AND (until IS NULL OR ts < until))
"""

SITE_HOURLY_LEVELS_SQL = _REGISTERED + """
SELECT river, site, to_timestamp(CAST(floor(ts / 3600.0) * 3600 AS BIGINT)) AS window_start, count(DISTINCT sensor_id) AS sensors,
       count(*) AS readings, CAST(sum(vc) AS BIGINT) AS vc_sum, min(vc) AS vc_min, max(vc) AS vc_max,
       count(*) FILTER (vc >= warn_level) AS warnings, count(*) FILTER (vc >= alarm_level) AS alarms
FROM r GROUP BY ALL
"""


def sensor_alarm_spells(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, each unbroken run of readings at or above its alarm level, with its peak and the time it ended.

    The number of lower readings so far is the same for all readings of a run, and one more for the reading that ends it. That
    number comes from a scan that cuts the readings of a busy sensor into blocks.
    """
    rows = _readings(spark, base).where("sensor_id is not null and vc is not null").select("reading_id", "sensor_id", "ts", "vc")
    rows = registered(spark, rows, base, "alarm_level")
    rows = rows.withColumn("high", F.coalesce(F.col("vc") >= F.col("alarm_level"), F.lit(False)))
    rows, blocks = with_blocks(rows, ["sensor_id"], F.col("ts"))
    low = F.when(F.col("high"), 0).otherwise(1)
    rows = segmented_scan(rows, ["sensor_id"], [F.col("ts"), F.col("reading_id")], blocks, {"lower": ("sum", low)})
    spell = F.when(F.col("high"), F.col("lower")).otherwise(F.col("lower") - 1)

    def of_high(column: str):
        return F.when(F.col("high"), F.col(column))

    specs = {
        "first": ("min", F.when(F.col("high"), F.struct("ts", "reading_id"))),
        "last_ts": ("max", of_high("ts")),
        "readings": ("count", of_high("ts")),
        "peak_vc": ("max", of_high("vc")),
        "cleared_ts": ("min", F.when(~F.col("high"), F.col("ts"))),
    }
    count = read_table(spark, base, "sensor_readings").count()
    found = aggregate_blocks(rows.withColumn("spell", spell), count, ["sensor_id", "spell"], blocks, specs)
    first = [F.col("first.reading_id").alias("first_id"), F.col("first.ts").alias("start_ts")]
    return found.where("readings > 0").select("sensor_id", *first, "last_ts", "readings", "peak_vc", "cleared_ts")


SENSOR_ALARM_SPELLS_SQL = _REGISTERED + """,
h AS (SELECT *, coalesce(vc >= alarm_level, false) AS high, lead(ts) OVER w AS next_ts,
             row_number() OVER w - row_number() OVER (PARTITION BY sensor_id, coalesce(vc >= alarm_level, false) ORDER BY ts, reading_id) AS k
      FROM r WHERE sensor_id IS NOT NULL AND vc IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id))
SELECT sensor_id, arg_min(reading_id, (ts, reading_id)) AS first_id, min(ts) AS start_ts, max(ts) AS last_ts, count(*) AS readings,
       max(vc) AS peak_vc, CAST(list(next_ts ORDER BY ts, reading_id)[-1] AS BIGINT) AS cleared_ts
FROM h WHERE high GROUP BY sensor_id, k
"""


def load_hours(readings: DataFrame, tables: CarriedTables) -> bool:
    """Adds all whole hours of arrivals that weren't loaded yet to the hourly summary; returns whether there were any.

    Writes ``current``, the summary of each sensor and hour of event time, and ``corrections``, what each hour of arrivals added to or
    changed in it. Hours up to the last one loaded are skipped, so loading them again changes nothing.
    """
    arrived = F.floor(F.unix_seconds("arrival") / HOUR)
    rows = readings.where("sensor_id is not null").withColumn("batch", arrived)
    done = tables.committed()
    if done:
        rows = rows.where(F.col("batch") > max(done))
    newest = rows.agg(F.max("batch").alias("n")).first()["n"]
    if newest is None:
        return False
    place = ["sensor_id", "hour"]

    def work(batch: Batch) -> None:
        added = rows.dropDuplicates(["reading_id"]).withColumn("hour", tumbling_seconds(F.col("ts"), HOUR)[0])
        added = added.groupBy(*place, "batch").agg(
            F.lit(1).cast("long").alias("batches"),
            F.count("*").alias("row_count"),
            F.sum(F.col("vc").cast("long")).alias("vc_sum"),
            F.max("vc").alias("vc_max"),
        )
        before = batch.before("current")
        added = added.withColumn("new", F.lit(True))
        if before is not None:
            # Only hours that this load touches; what they held comes before all new batches.
            touched = before.join(added.select(*place).distinct(), place, "left_semi")
            added = added.unionByName(touched.withColumn("new", F.lit(False)))
        upto = W.partitionBy(*place).orderBy("batch").rowsBetween(W.unboundedPreceding, 0)
        log = added.select(
            "batch",
            *place,
            (F.sum("batches").over(upto) - 1).cast("int").alias("revision"),
            F.col("row_count").alias("added"),
            *[f(c).over(upto).alias(c) for f, c in ((F.sum, "row_count"), (F.sum, "vc_sum"), (F.max, "vc_max"))],
            "new",
        )
        log = batch.write("corrections", log.where("new").drop("new"))
        last = log.groupBy(*place).agg(F.max(F.struct("batch", "revision", "row_count", "vc_sum", "vc_max")).alias("x"))
        current = last.select(*place, "x.batch", (F.col("x.revision") + 1).cast("long").alias("batches"), "x.row_count", "x.vc_sum", "x.vc_max")
        if before is not None:
            current = current.unionByName(before.join(current.select(*place), place, "left_anti"))
        batch.write("current", current)

    return tables.run(newest, work)


def corrections(tables: CarriedTables) -> DataFrame:
    """The log of :func:`load_hours`."""
    start = epoch_seconds_to_timestamp(F.col("batch") * HOUR).alias("batch_start")
    hour = epoch_seconds_to_timestamp("hour").alias("window_start")
    return tables.read("corrections").select(start, "sensor_id", hour, "revision", "added", "row_count", "vc_sum", "vc_max")


def sensor_hourly_corrections(spark: SparkSession, base: str) -> DataFrame:
    """How each hour of arrivals added to or corrected the hourly levels of the sensors."""
    tables = CarriedTables(spark, new_run_dir(spark, "hourly-corrections"))
    load_hours(read_table(spark, base, "sensor_readings"), tables)
    return corrections(tables)


SENSOR_HOURLY_CORRECTIONS_SQL = """
WITH b AS (SELECT date_trunc('hour', arrival) AS batch_start, sensor_id,
                  to_timestamp(CAST(floor(ts / 3600.0) * 3600 AS BIGINT)) AS window_start, count(*) AS added, sum(vc) AS s, max(vc) AS m
           FROM (SELECT DISTINCT * FROM sensor_readings) WHERE sensor_id IS NOT NULL GROUP BY ALL)
SELECT batch_start, sensor_id, window_start, CAST(row_number() OVER w - 1 AS INTEGER) AS revision, added,
       CAST(sum(added) OVER w AS BIGINT) AS row_count, CAST(sum(s) OVER w AS BIGINT) AS vc_sum, max(m) OVER w AS vc_max
FROM b WINDOW w AS (PARTITION BY sensor_id, window_start ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
