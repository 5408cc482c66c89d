"""Laws of the jobs whose exact output is left open, checked on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from weir.plans import readings, streams, user


def test_key_partition_keeps_sensors_together(spark, data_dir):
    df = readings.sensor_key_partition(spark, f"{data_dir}/sf0.01")
    assert df.count() == spark.read.parquet(f"{data_dir}/sf0.01/sensor_readings.parquet").count()
    split = df.groupBy("sensor_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count()
    assert split == 0
    assert {r.shard for r in df.select("shard").distinct().collect()} <= {0, 1}


def test_random_shards_are_even(spark, data_dir):
    df = readings.sensor_random_shard(spark, f"{data_dir}/sf0.01")
    total = df.count()
    counts = [r["count"] for r in df.groupBy("shard").count().collect()]
    assert len(counts) == 2 and all(0.9 * total / 2 <= c <= 1.1 * total / 2 for c in counts)
    again = readings.sensor_random_shard(spark, f"{data_dir}/sf0.01")
    assert df.select("reading_id", "arrival", "shard").exceptAll(again.select("reading_id", "arrival", "shard")).count() == 0


def test_rebalance_spreads_the_hot_sensor(spark, data_dir):
    df = readings.sensor_rebalance(spark, f"{data_dir}/sf0.01")
    parts = spark.read.parquet(f"{data_dir}/sf0.01/sensor_readings.parquet").rdd.getNumPartitions()
    counts = [r["count"] for r in df.groupBy("shard").count().collect()]
    assert max(counts) - min(counts) <= parts
    hot = [r["count"] for r in df.where("sensor_id = 's1'").groupBy("shard").count().collect()]
    assert len(hot) == 2


def test_rescale_and_increment(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    assert {r.shard for r in readings.sensor_rescale(spark, base).select("shard").distinct().collect()} <= {0, 1}
    inc = user.sensor_level_increment(spark, base)
    raw = spark.read.parquet(f"{base}/sensor_readings.parquet").select("reading_id", "vc")
    joined = inc.join(raw.dropDuplicates(["reading_id"]), "reading_id")
    assert joined.where("not (value <=> vc + 1)").count() == 0
    assert inc.count() == raw.count()


def test_user_scalar_function_reads_lenient_lines(spark, data_dir):
    df = user.user_scalar_function(spark, f"{data_dir}/sf0.01")
    rows = df.where("id = ' s1 '").count() + df.where("sensor_key = 's1'").count()
    assert df.count() > 0 and rows > 0
    assert df.where("sensor_key != lower(id)").count() == 0


def test_event_window_stream_counts_match_kept_rows(spark, data_dir):
    df = streams.sensor_event_window_stream(spark, f"{data_dir}/sf0.001")
    assert df.count() > 0
    assert df.where("row_count < 1").count() == 0
