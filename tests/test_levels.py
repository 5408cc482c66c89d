"""Registry matches, alarm spells over blocks and the upkeep of hourly levels."""

from __future__ import annotations

import tempfile
from functools import partial

from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, duck_rows, spark_rows
from weir.operators import scan
from weir.operators.joins import as_of_join, interval_join
from weir.operators.scan import with_blocks
from weir.plans import levels
from weir.sources.tables import read_table
from weir.streaming.carried import CarriedTables


def test_copies_are_looked_for_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_BLOCK", 20)
    base = tempfile.mkdtemp(prefix="weir-levels-")
    # made-up readings, a third of them delivered twice
    rows = spark.range(300).selectExpr("id % 225 as reading_id", "'s' as sensor_id", "id % 225 as ts", "1 as vc", "timestamp_seconds(0) as arrival", "'f' as feed")
    rows.coalesce(1).write.parquet(f"{base}/sensor_readings.parquet")
    found = levels._readings(spark, base)
    assert found.rdd.getNumPartitions() == 15
    assert found.count() == 225


def test_version_in_force(spark):
    versions = [("a", 10, 1, "old"), ("a", 20, 2, "wrong"), ("a", 20, 3, "right"), (None, 0, 4, "none"), ("b", 5, 5, "b")]
    rows = [("a", 9), ("a", 10), ("a", 19), ("a", 20), ("a", 20), ("a", 99), ("A", 50), (None, 50), ("b", -(1 << 63))]
    found = as_of_join(
        spark.createDataFrame(rows, "k string, t long"), spark.createDataFrame(versions, "k string, since long, id int, name string"),
        "k", "t", "since", "id",
    )
    want = [None, "old", "old", "right", "right", "right", None, None, None]
    assert sorted(map(str, found.select("k", "t", "name").collect())) == sorted(str(r) for r in spark.createDataFrame(
        [(*r, w) for r, w in zip(rows, want, strict=True)], "k string, t long, name string").collect())


def test_interval_join_at_the_ends_of_the_range(spark):
    least, most = -(1 << 63), (1 << 63) - 1
    left = spark.createDataFrame([("a", least), ("a", most), ("a", None)], "key string, l long")
    right = spark.createDataFrame([("a", least + 1), ("a", most - 2), ("a", most - 3), ("a", None)], "key string, r long")
    pairs = {(x.l, x.r) for x in interval_join(left, right, "key", "l", "r", -2, 2).collect()}
    assert pairs == {(least, least + 1), (most, most - 2)}


def test_spells_go_on_over_blocks(spark, data_dir, monkeypatch):
    monkeypatch.setattr(levels, "with_blocks", partial(with_blocks, rows_per_block=40))
    base = f"{data_dir}/sf0.01"
    assert assert_same(levels.sensor_alarm_spells(spark, base), duck(base), levels.SENSOR_ALARM_SPELLS_SQL) > 0


def test_hours_loaded_in_steps_and_twice(spark, data_dir):
    base = f"{data_dir}/odd"
    readings = read_table(spark, base, "sensor_readings")
    tables = CarriedTables(spark, tempfile.mkdtemp(prefix="weir-hours-"))
    for until in ("2024-03-10 03:00:00", "2024-03-10 04:00:00", "2024-03-11 12:00:00"):
        part = readings.where(F.col("arrival") < F.lit(until))
        assert levels.load_hours(part, tables)
        assert not levels.load_hours(part, tables)
    levels.load_hours(readings, tables)
    found = levels.corrections(tables)
    assert spark_rows(found) == duck_rows(duck(base), levels.SENSOR_HOURLY_CORRECTIONS_SQL, found.columns)
    whole = duck_rows(duck(base), """
        SELECT sensor_id, CAST(floor(ts / 3600.0) * 3600 AS BIGINT) AS hour, count(*) AS row_count, CAST(sum(vc) AS BIGINT) AS vc_sum, max(vc) AS vc_max
        FROM (SELECT DISTINCT * FROM sensor_readings) WHERE sensor_id IS NOT NULL GROUP BY ALL""", ["sensor_id", "hour", "row_count", "vc_sum", "vc_max"])
    assert spark_rows(tables.latest("current").select("sensor_id", "hour", "row_count", "vc_sum", "vc_max")) == whole
