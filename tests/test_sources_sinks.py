"""Sources and sinks on rows built here: literal rows, generated rows, text files, Kafka
records, console output, routing and user functions."""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weir.functions.udf import Accumulator, aggregate_with, grouped_map, process_rows, rich_map
from weir.operators import partitioning as part
from weir.operators.transforms import connect_map, route, split_routes, union_all
from weir.sinks.console import print_rows
from weir.sinks.kafka import kafka_records, with_record_id
from weir.sources.socket import generated_numbers_batch
from weir.sources.text import from_elements, read_text


def test_literal_rows_union_and_co_map(spark):
    a = from_elements(spark, [(1,), (2,), (3,)], "value int")
    b = from_elements(spark, [(4,), (5,), (6,)], "value int")
    c = from_elements(spark, [("7",), ("8",), ("9",)], "value string").select(F.col("value").cast("int").alias("value"))
    assert sorted(r.value for r in union_all([a, b, c]).collect()) == list(range(1, 10))
    letters = from_elements(spark, [("a",), ("b",), ("c",)], "s string")
    merged = connect_map(a, letters, F.col("value").cast("string"), F.col("s"))
    assert sorted(r.value for r in merged.collect()) == ["1", "2", "3", "a", "b", "c"]


def test_generated_rows_and_text_source(spark):
    rows = generated_numbers_batch(spark, 50).collect()
    assert len(rows) == 50 and all(r.value.startswith("Number-") for r in rows)
    d = tempfile.mkdtemp(prefix="weir-text-")
    with open(f"{d}/words.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("张三 李四\n张三 王五\r\n张三 赵三")
    assert [r.value for r in read_text(spark, d).collect()] == ["张三 李四", "张三 王五\r", "张三 赵三"]


def test_kafka_records(spark):
    df = spark.createDataFrame([("s1,1,2",), ("",), ("nocomma",)], "line string")
    recs = kafka_records(df, "line", "t", key=F.substring_index(F.col("line"), ",", 1)).collect()
    assert [(r.topic, bytes(r.key), bytes(r.value)) for r in recs] == [
        ("t", b"s1", b"s1,1,2"), ("t", b"", b""), ("t", b"nocomma", b"nocomma")]
    keyless = kafka_records(df, "line", "t").collect()
    assert all(r.key is None for r in keyless)
    headed = with_record_id(kafka_records(df, "line", "t"), F.lit(7)).first()
    assert headed.headers[0].key == "record-id" and bytes(headed.headers[0].value) == b"7"


def test_console_rows_pass_through(spark):
    df = spark.createDataFrame([(1, "main> a"), (2, "main> b")], "id bigint, out string")
    assert [r.out for r in print_rows(df, "out", to_stderr=True).orderBy("id").collect()] == ["main> a", "main> b"]


def test_routes_cover_every_row_once(spark):
    df = spark.createDataFrame([("s1",), ("s2",), ("S1",), (" s1",), ("s3",)], "sensor_id string")
    tagged = route(df, [("s1", F.col("sensor_id") == "s1"), ("s2", F.col("sensor_id") == "s2")])
    parts = split_routes(tagged, ["s1", "s2", "main"])
    assert {k: sorted(r.sensor_id for r in v.collect()) for k, v in parts.items()} == {
        "s1": ["s1"], "s2": ["s2"], "main": [" s1", "S1", "s3"]}


def test_partitioning_shards(spark):
    df = spark.range(0, 4000).withColumn("k", (F.col("id") % 7).cast("string"))
    by_key = part.partition_by_key(df, 3, "k")
    assert by_key.groupBy("k").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    counts = [r["count"] for r in part.partition_random(df, 2).groupBy("shard").count().collect()]
    assert len(counts) == 2 and all(1800 <= c <= 2200 for c in counts)
    rr = [r["count"] for r in part.partition_rebalance(df, 2).groupBy("shard").count().collect()]
    assert max(rr) - min(rr) <= df.rdd.getNumPartitions()
    assert part.partition_broadcast(df, 3).count() == 12000
    custom = part.partition_custom(df, 2, F.col("id") % 2)
    assert custom.where(F.col("shard") != F.col("id") % 2).count() == 0
    moved = part.partition_custom(df, 2, F.col("id") % 2, move=True)
    assert moved.where(F.spark_partition_id() != F.col("shard")).count() == 0
    hashed = part.partition_by_key(df, 3, "k").select("id", "shard")
    placed = part.partition_by_key(df, 3, "k", move=True).select("id", F.col("shard").alias("placed"))
    assert hashed.join(placed, "id").where("shard != placed").count() == 0
    shrink = part.partition_rescale(df.repartition(8), 2)
    assert shrink.groupBy(F.spark_partition_id().alias("p")).agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


class _Mean(Accumulator):
    def create(self):
        return (0, 0)

    def add(self, acc, rows):
        return acc[0] + int(rows["v"].sum()), acc[1] + len(rows)

    def merge(self, a, b):
        return a[0] + b[0], a[1] + b[1]

    def result(self, acc):
        return acc[0] / acc[1]


def test_user_functions(spark):
    df = spark.createDataFrame([("a", i) for i in range(100)] + [("b", 5)], "k string, v int").repartition(4)
    means = {r.k: r.result for r in aggregate_with(df, ["k"], _Mean(), T.DoubleType()).collect()}
    assert means == {"a": 49.5, "b": 5.0}

    def sizes(g: pd.DataFrame) -> dict:
        return {"k": g["k"].iat[0], "n": len(g), "first": int(g["v"].iat[0])}

    got = {r.k: (r.n, r.first) for r in grouped_map(df, ["k"], sizes, "k string, n long, first int", order=["v"]).collect()}
    assert got == {"a": (100, 0), "b": (1, 5)}

    def twice(row):
        yield None, row
        if row["v"] % 50 == 0:
            yield "side", row

    tagged = process_rows(df, twice, T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())]))
    assert tagged.where("route = 'side'").count() == 2 and tagged.count() == 103

    def plus_one(batch, res, task):
        return pd.DataFrame({"v": batch["v"] + res, "task": task.partition})

    out = rich_map(df, plus_one, "v long, task int", setup=lambda task: 1)
    assert sorted(r.v for r in out.collect())[:3] == [1, 2, 3]


def test_routes_written_as_separate_outputs(spark):
    from weir.sinks.files import read_route, write_routes

    d = tempfile.mkdtemp(prefix="weir-routes-")
    df = spark.createDataFrame([("s1", 1), ("s2", 2), ("s3", 3), ("S1", 4)], "sensor_id string, seq bigint")
    tagged = route(df, [("s1", F.col("sensor_id") == "s1"), ("s2", F.col("sensor_id") == "s2")])
    write_routes(tagged, f"{d}/out")
    got = {name: sorted(r.seq for r in read_route(spark, f"{d}/out", name).collect()) for name in ("s1", "s2", "main")}
    assert got == {"s1": [1], "s2": [2], "main": [3, 4]}
    plan = read_route(spark, f"{d}/out", "s1")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(route" in plan


def test_word_count_from_text_files(spark):
    from weir.plans.text import word_count_files

    d = tempfile.mkdtemp(prefix="weir-words-")
    with open(f"{d}/names.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("张三 李四\n张三 王五\n张三 赵三")
    got = {r.word: r.cnt for r in word_count_files(spark, d).collect()}
    assert got == {"张三": 3, "李四": 1, "王五": 1, "赵三": 1}


def test_command_line_runs_a_job(spark, data_dir):
    from weir.__main__ import main

    out = tempfile.mkdtemp(prefix="weir-cli-") + "/hourly"
    main(["readings.sensor_hourly_levels", f"{data_dir}/sf0.001", out])
    assert spark.read.parquet(out).count() > 0


def test_print_stream_takes_every_row(spark, tmp_path):
    from weir.sinks.console import print_stream

    spark.range(50).selectExpr("concat('row', id) as value").write.text(f"{tmp_path}/in")
    query = print_stream(spark.readStream.text(f"{tmp_path}/in")).option("checkpointLocation", f"{tmp_path}/cp").trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.exception() is None and query.lastProgress["numInputRows"] == 50


def test_reading_folders_without_files_gives_no_lines(spark, tmp_path):
    from weir.sinks.files import read_hourly_buckets, read_lines

    assert read_lines(spark, f"{tmp_path}/none").count() == 0
    assert read_hourly_buckets(spark, f"{tmp_path}/none").columns == ["bucket", "line"]


def test_size_capped_files_are_cut_from_short_runs_of_lines(spark, tmp_path, monkeypatch):
    from weir.sinks import files

    monkeypatch.setattr(files, "LINES_AT_ONCE", 16)
    lines = spark.range(0, 100, 1, 2).select(F.col("id").cast("string").alias("line"))
    files.write_size_capped(lines, "line", f"{tmp_path}/out", 0, 1 << 20)
    assert len(list((tmp_path / "out").glob("batch-*/part-*"))) == 8
    assert sorted(int(r["line"]) for r in files.read_lines(spark, f"{tmp_path}/out").collect()) == list(range(100))
