"""Operators on small rows built here, including ties, duplicates, nulls and boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weir.functions.parsing import SENSOR_LINE_SCHEMA, parse_fields
from weir.functions.text import sensor_record_text, split_words
from weir.operators import lateness as late
from weir.operators.joins import interval_join, window_join
from weir.operators.running import running_fold, running_max_by
from weir.operators.scan import segmented_scan, seconds_block
from weir.operators.windows import count_window_sliding, count_window_tumbling, sessions

UTC = dt.timezone.utc


def _ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC)


def test_strict_line_parsing(spark):
    # made-up lines covering each rule of the strict parser
    rows = [("s1,1,2,extra",), ("s1,1",), ("s1, 1,2",), ("s1,x,2",), ("s1,+5,-3",), ("s1,1,2\r",),
            ("",), ("s1,1,99999999999",), (" s1 ,1,2",), ("s1,１,2",)]
    df = spark.createDataFrame(rows, "line string")
    out = {r["line"]: (r["sensor_id"], r["ts"], r["vc"], r["_reason"]) for r in parse_fields(df, "line", SENSOR_LINE_SCHEMA).collect()}
    assert out["s1,1,2,extra"] == ("s1", 1, 2, None)
    assert out["s1,1"][3] == "too_few_fields"
    assert out[""][3] == "too_few_fields"
    assert out["s1, 1,2"][3] == "bad_ts"
    assert out["s1,x,2"][3] == "bad_ts"
    assert out["s1,+5,-3"] == ("s1", 5, -3, None)
    assert out["s1,1,2\r"][3] == "bad_vc"
    assert out["s1,1,99999999999"][3] == "bad_vc"
    assert out[" s1 ,1,2"] == (" s1 ", 1, 2, None)
    assert out["s1,１,2"][3] == "bad_ts"


def test_word_split_rules(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("  ",), ("x\ty　z\r",)], "line string")
    got = {r["line"]: r["w"] for r in df.select("line", split_words(F.col("line")).alias("w")).collect()}
    assert got["a  b  "] == ["a", "", "b"]
    assert got[" a"] == ["", "a"]
    assert got[""] == [""]
    assert got["  "] == []
    assert got["x\ty　z\r"] == ["x\ty　z\r"]


def test_record_text(spark):
    df = spark.createDataFrame([("s1", 1, 2), (None, 3, None)], "id string, ts bigint, vc int")
    got = [r[0] for r in df.select(sensor_record_text(F.col("id"), F.col("ts"), F.col("vc"))).collect()]
    assert got == ["WaterSensor{id='s1', ts=1, vc=2}", "WaterSensor{id=null, ts=3, vc=null}"]


def test_segmented_scan_equals_one_window(spark):
    rows = [(k, i, (i * 7919) % 13 - 3 if i % 5 else None) for k in ("a", "b") for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t bigint, v int")
    scanned = segmented_scan(
        df, ["k"], [F.col("t")], [("blk", seconds_block(F.col("t"), 17))],
        {"s": ("sum", F.col("v").cast("bigint")), "m": ("max", F.col("v")), "p": ("max", F.col("v"))},
    )
    prior = segmented_scan(df, ["k"], [F.col("t")], [("blk", seconds_block(F.col("t"), 17))],
                           {"p": ("max", F.col("v"))}, inclusive=False)
    w = W.partitionBy("k").orderBy("t")
    ref = df.select(
        "k", "t", F.sum(F.col("v").cast("bigint")).over(w.rowsBetween(W.unboundedPreceding, 0)).alias("s"),
        F.max("v").over(w.rowsBetween(W.unboundedPreceding, 0)).alias("m"),
        F.max("v").over(w.rowsBetween(W.unboundedPreceding, -1)).alias("p"),
    )
    a = {(r.k, r.t): (r.s, r.m) for r in scanned.collect()}
    b = {(r.k, r.t): (r.s, r.m) for r in ref.collect()}
    assert a == b
    assert {(r.k, r.t): r.p for r in prior.collect()} == {(r.k, r.t): r.p for r in ref.collect()}


def test_running_fold_and_max_by(spark):
    rows = [("s1", 1, 1, 1), ("s1", 2, 11, 11), ("s1", 3, 21, 21), ("s2", 4, 2, 2), ("s3", 5, 3, 3)]
    df = spark.createDataFrame(rows, "id string, seq bigint, ts bigint, vc int")
    blocks = [("b", seconds_block(F.col("seq"), 2))]
    out = running_fold(df, "id", [F.col("seq")], blocks, "vc", ["ts"]).orderBy("seq").collect()
    assert [(r.id, r.first_ts, r.sum_vc) for r in out] == [("s1", 1, 1), ("s1", 1, 12), ("s1", 1, 33), ("s2", 2, 2), ("s3", 3, 3)]
    tie = spark.createDataFrame([("k", 1, 1, 5), ("k", 2, 2, 5), ("k", 3, 3, 4), ("k", 4, 4, 6)], "id string, seq bigint, ts bigint, vc int")
    best = running_max_by(tie, "id", [F.col("seq")], blocks, "vc", ["ts"]).orderBy("seq").collect()
    assert [r.best_ts for r in best] == [1, 1, 1, 4]


def test_sessions_fixed_and_dynamic(spark):
    df = spark.createDataFrame([("k", t, i) for i, t in enumerate([0, 10, 21, 22, 40])], "k string, t bigint, i bigint")
    tagged = sessions(df, "k", F.col("t") * 1_000_000, F.lit(10_000_000), F.col("i"), [("b", F.floor(F.col("t") / 15))])
    g = {r.session_start_us // 1_000_000: r.n for r in tagged.groupBy("session_start_us").agg(F.count("*").alias("n")).collect()}
    assert g == {0: 2, 21: 2, 40: 1}
    dyn = spark.createDataFrame([("k", t, gap, i) for i, (t, gap) in enumerate([(0, 10), (10, 10), (21, 30), (22, 1), (40, 1)])],
                                "k string, t bigint, gap bigint, i bigint")
    tagged = sessions(dyn, "k", F.col("t") * 1_000_000, F.col("gap") * 1_000_000, F.col("i"), [("b", F.floor(F.col("t") / 15))])
    g = {r.session_start_us // 1_000_000: (r.n, r.end // 1_000_000)
         for r in tagged.groupBy("session_start_us").agg(F.count("*").alias("n"), F.max("row_end_us").alias("end")).collect()}
    assert g == {0: (2, 20), 21: (3, 51)}


def test_count_windows(spark):
    df = spark.createDataFrame([("k", n, n) for n in range(1, 8)], "k string, n bigint, vc int")
    tumbling = count_window_tumbling(df, "k", "n", 5, [F.sum("vc").alias("s")]).collect()
    assert [(r.window_no, r.s) for r in tumbling] == [(1, 15)]
    sliding = count_window_sliding(df, "k", "n", 5, 2, [F.sum("vc").alias("s")]).orderBy("end_row").collect()
    assert [r.s for r in sliding] == [3, 10, 20]


def _arrivals(spark, times):
    rows = [(i, "s1", t, 1, _ts(1_700_000_000 + i)) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "reading_id bigint, sensor_id string, ts bigint, vc int, arrival timestamp")


def test_lateness_classes(spark):
    times = [1, 12, 5, 13, 6, 7, 15, 8, 9, 30]
    df = late.collapse_copies(_arrivals(spark, times), ["reading_id", "sensor_id", "ts", "vc", "arrival"])
    for delay, lateness, kept in [(0, 0, [1]), (3, 0, [1, 5])]:
        c = late.classify(df, "ts", "arrival", [F.col("reading_id")], 10, delay, lateness, 60)
        got = sorted(r.ts for r in c.where((F.col("class") == late.ON_TIME) & (F.col("start_s") == 0)).collect())
        assert got == kept
    c = late.classify(df, "ts", "arrival", [F.col("reading_id")], 10, 3, 2, 60)
    w0 = {r.ts: r["class"] for r in c.where(F.col("start_s") == 0).collect()}
    assert w0 == {1: "on_time", 5: "on_time", 6: "revision", 7: "revision", 8: "too_late", 9: "too_late"}
    fires = late.firings(c, ["sensor_id"], [F.col("arrival"), F.col("reading_id")], ids="ts")
    got = sorted((r.revision, r.ids) for r in fires.where(F.col("start_s") == 0).collect())
    assert got == [(0, [1, 5]), (1, [1, 5, 6]), (2, [1, 5, 6, 7])]


def test_copies_are_not_earlier_than_each_other(spark):
    rows = [(1, "s1", 100, 1, _ts(10)), (2, "s1", 50, 1, _ts(20)), (2, "s1", 50, 1, _ts(20)), (3, "s1", 40, 1, _ts(30))]
    df = spark.createDataFrame(rows, "reading_id bigint, sensor_id string, ts bigint, vc int, arrival timestamp")
    c = late.collapse_copies(df, df.columns)
    m = late.with_prior_max(c, F.col("ts"), "arrival", [F.col("reading_id")], 5)
    got = {r.reading_id: (r.prior_max, r.copies) for r in m.collect()}
    assert got == {1: (None, 1), 2: (100, 2), 3: (100, 1)}


def test_window_and_interval_joins(spark):
    left = spark.createDataFrame([("k", 1, 4), ("k", 2, 10)], "key string, left_id bigint, left_ts bigint")
    right = spark.createDataFrame([("k", 1, 0), ("k", 2, 4), ("k", 3, 5), ("k", 4, 7), ("k", 5, 8), ("k", 6, 12), ("k", 7, 13),
                                   (None, 8, 4)], "key string, right_id bigint, right_ts bigint")
    wj = window_join(left.where("left_id = 1"), right, "key", "left_ts", "right_ts", 5).collect()
    assert sorted(r.right_ts for r in wj) == [0, 4]
    ij = interval_join(left.where("left_id = 2"), right, "key", "left_ts", "right_ts", -2, 2).collect()
    assert sorted(r.right_ts for r in ij) == [8, 12]


def test_interval_join_matches_nested_loop(spark):
    import random

    rnd = random.Random(7)
    lrows = [(rnd.choice("abc"), i, rnd.randint(0, 60)) for i in range(150)]
    rrows = [(rnd.choice("abcd"), i, rnd.randint(0, 60)) for i in range(150)]
    l = spark.createDataFrame(lrows, "key string, left_id bigint, left_ts bigint")
    r = spark.createDataFrame(rrows, "key string, right_id bigint, right_ts bigint")
    for lo, hi in [(-2, 2), (0, 5), (-7, -1)]:
        got = sorted((x.left_id, x.right_id) for x in interval_join(l, r, "key", "left_ts", "right_ts", lo, hi).collect())
        want = sorted((a[1], b[1]) for a in lrows for b in rrows if a[0] == b[0] and a[2] + lo <= b[2] <= a[2] + hi)
        assert got == want


def test_typed_schema_is_declared(spark):
    assert [f.name for f in SENSOR_LINE_SCHEMA.fields] == ["sensor_id", "ts", "vc"]
    assert isinstance(SENSOR_LINE_SCHEMA["vc"].dataType, T.IntegerType)


def test_hot_keys_get_blocks_and_results_do_not_change(spark):
    from weir.operators.scan import with_blocks

    # made-up rows: one hot key with many rows, a warm one, and single-row keys
    rows = [("hot", i, i % 17) for i in range(400)] + [("warm", i * 3, i) for i in range(40)] + \
           [(f"k{i}", i, i) for i in range(30)]
    df = spark.createDataFrame(rows, "k string, t bigint, v int")
    blocked, blocks = with_blocks(df, ["k"], F.col("t") * 1_000_000, rows_per_block=25)
    assert blocks
    per_key = {r.k: r.n for r in blocked.groupBy("k").agg(F.countDistinct("__blk").alias("n")).collect()}
    assert per_key["hot"] > 10 and per_key["k0"] == 1
    out = segmented_scan(blocked, ["k"], [F.col("t")], blocks,
                         {"s": ("sum", F.col("v").cast("bigint")), "p": ("max", F.col("v"))}, inclusive=False)
    w = W.partitionBy("k").orderBy("t").rowsBetween(W.unboundedPreceding, -1)
    ref = df.select("k", "t", F.sum(F.col("v").cast("bigint")).over(w).alias("s"), F.max("v").over(w).alias("p"))
    assert {(r.k, r.t): (r.s, r.p) for r in out.collect()} == {(r.k, r.t): (r.s, r.p) for r in ref.collect()}
    glob, _ = with_blocks(df.select("t", "v"), [], F.col("t") * 1_000_000, rows_per_block=50)
    assert glob.select("__blk").distinct().count() > 5
    same, none = with_blocks(df, ["k"], F.col("t") * 1_000_000)
    assert none == [] and same.columns == df.columns


def test_sessions_with_hot_keys_match_plain_sessions(spark):
    from weir.operators.scan import with_blocks

    # made-up arrivals: one busy key with bursts and gaps, one quiet key
    times = [t for burst in range(12) for t in range(burst * 100, burst * 100 + 30, 3)] + [5000, 5011, 5030]
    rows = [("busy", t, i) for i, t in enumerate(times)] + [("quiet", t, 1000 + i) for i, t in enumerate([0, 50, 55])]
    df = spark.createDataFrame(rows, "k string, t bigint, i bigint")
    us = F.col("t") * 1_000_000

    def summary(blocked, blocks):
        tagged = sessions(blocked, "k", us, F.lit(10_000_000), F.col("i"), blocks)
        return sorted((r.k, r.s, r.n) for r in tagged.groupBy("k", F.col("session_start_us").alias("s")).agg(F.count("*").alias("n")).collect())

    split, blocks = with_blocks(df, ["k"], us, rows_per_block=20)
    assert blocks
    assert summary(split, blocks) == summary(df, [])


def _busy_sessions(spark, monkeypatch):
    """A made-up key with 400 rows in 20 bursts, in tasks of about 20 rows, with its sessions and blocks."""
    from weir.operators import scan

    monkeypatch.setattr(scan, "ROWS_PER_BLOCK", 20)
    df = spark.createDataFrame([("busy", i // 20 * 100 + i % 20, i) for i in range(400)], "k string, t bigint, i bigint")
    us = F.col("t") * 1_000_000
    split, blocks = scan.with_blocks(df, ["k"], us, rows_per_block=15)
    return sessions(split, "k", us, F.lit(10_000_000), F.col("i"), blocks), blocks


def test_groups_over_many_blocks_are_summed_up_in_small_tasks(spark, monkeypatch):
    from weir.operators.scan import aggregate_blocks

    tagged, blocks = _busy_sessions(spark, monkeypatch)
    specs = {"n": ("count", F.lit(1)), "total": ("sum", F.col("i")), "last": ("max", F.col("t"))}
    found = aggregate_blocks(tagged, 400, ["k", "session_start_us"], blocks, specs)
    assert found.rdd.getNumPartitions() >= 20
    expected = [("busy", b * 100_000_000, 20, sum(range(b * 20, b * 20 + 20)), b * 100 + 19) for b in range(20)]
    assert sorted(map(tuple, found.collect())) == expected


def test_word_blocks_only_for_frequent_words(spark):
    from weir.operators.scan import with_key_blocks

    rows = [("the", f"f{i % 3}", i, 0) for i in range(60)] + [("rare", "f0", 1, 1)]
    df = spark.createDataFrame(rows, "word string, file string, line_no int, pos int")
    x, blocks = with_key_blocks(df, ["word"], [("__file", F.col("file"))], rows_per_block=10)
    got = {r.word: r.n for r in x.groupBy("word").agg(F.countDistinct("__file").alias("n")).collect()}
    assert got == {"the": 3, "rare": 1}
    out = segmented_scan(x, ["word"], [F.col("file"), F.col("line_no"), F.col("pos")], blocks, {"cnt": ("sum", F.lit(1))})
    w = W.partitionBy("word").orderBy("file", "line_no", "pos").rowsBetween(W.unboundedPreceding, 0)
    ref = df.select("word", "file", "line_no", F.count(F.lit(1)).over(w).alias("cnt"))
    assert sorted((r.word, r.file, r.line_no, r.cnt) for r in out.collect()) == \
        sorted((r.word, r.file, r.line_no, r.cnt) for r in ref.collect())


def test_gated_parser_keeps_exactly_the_valid_lines(spark, data_dir):
    from weir.functions.parsing import parse_valid

    # made-up lines plus the odd table's lines, which hold every malformed kind
    extra = [("s1,1,2,",), ("s1,+1,-2,x,y",), (",1,2",), ("s1,1,2\n",), ("s1,9223372036854775807,2147483647",),
             ("s1,9223372036854775808,1",), ("s1,1,2147483648",), ("a,b",), (",",)]
    odd = spark.read.parquet(f"{data_dir}/odd/sensor_lines.parquet").select("line")
    df = odd.unionByName(spark.createDataFrame(extra, "line string"))
    for schema in (SENSOR_LINE_SCHEMA, T.StructType([T.StructField("key", T.StringType()), T.StructField("ts", T.IntegerType())])):
        names = schema.fieldNames()
        slow = parse_fields(df, "line", schema).where(F.col("_reason").isNull()).select("line", *names)
        fast = parse_valid(df, "line", schema).select("line", *names)
        assert sorted(map(tuple, fast.collect()), key=repr) == sorted(map(tuple, slow.collect()), key=repr)


def test_bad_clock_values_give_nulls_not_failures(spark):
    from weir.functions.text import epoch_seconds_to_timestamp

    # made-up clock values far outside the timestamp range
    df = spark.createDataFrame([(1, 10), (2, 9_000_000_000_000_000), (3, -9_000_000_000_000_000)], "id bigint, ts bigint")
    got = {r.id: r.t for r in df.select("id", epoch_seconds_to_timestamp(F.col("ts")).alias("t")).collect()}
    assert got[1] is not None and got[2] is None and got[3] is None
    wm = df.select("id", *late.watermark_columns(F.col("ts"), F.col("ts"), 3)).collect()
    assert {r.id: r.late for r in wm} == {1: False, 2: False, 3: False}


def test_a_stray_time_does_not_widen_the_blocks(spark):
    from weir.operators.scan import with_blocks

    # made-up times: a thousand regular ones and one from an unset clock
    df = spark.createDataFrame([("k", t) for t in range(1_000_000, 1_001_000)] + [("k", 5)], "k string, t bigint")
    for keys in ([], ["k"]):
        blocked, _ = with_blocks(df, keys, F.col("t") * 1_000_000, rows_per_block=100)
        assert blocked.groupBy("__blk").count().agg(F.max("count")).first()[0] <= 110


def test_growing_uses_every_shard(spark):
    from weir.operators.partitioning import partition_rescale

    rows = spark.range(0, 400, numPartitions=4)
    for n in (6, 7):
        assert {r.shard for r in partition_rescale(rows, n).select("shard").distinct().collect()} == set(range(n))


def test_large_integers_stay_exact_next_to_nulls(spark):
    import pandas as pd

    from weir.functions.udf import process_rows
    from weir.plans.user import lenient_fields

    big = 9007199254740993
    rows = spark.createDataFrame([(big,), (None,)], "n bigint").coalesce(1)
    out = process_rows(rows, lambda r: [(None, r)], rows.schema)
    assert {r.n for r in out.collect()} == {big, None}
    assert lenient_fields(pd.Series([f"s1,{big},5", "bad"])).ts.tolist() == [big, pd.NA]


def test_windows_take_the_smallest_and_largest_times(spark):
    ends = [-(2**63), 2**63 - 1, 15]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(ends)], "ts bigint, i int").selectExpr("*", "timestamp_seconds(i) as arrival")
    found = late.classify(late.collapse_copies(rows, rows.columns), "ts", "arrival", [F.col("i")], 10, 3, 2)
    assert {r.ts: r["class"] for r in found.collect()} == {ends[0]: "on_time", ends[1]: "on_time", 15: "too_late"}


@pytest.mark.parametrize("hot", [0, 900])
def test_tasks_of_a_scan_get_few_rows_however_many_there_are(spark, monkeypatch, hot):
    from weir.operators import scan

    monkeypatch.setattr(scan, "ROWS_PER_BLOCK", 50)
    df = spark.range(2000).select(F.when(F.col("id") < hot, -1).otherwise(F.col("id") % 100).alias("k"), F.col("id").alias("t"))
    rows, blocks = scan.with_blocks(df, ["k"], F.col("t"), rows_per_block=50)
    assert bool(blocks) == bool(hot)
    assert rows.rdd.getNumPartitions() == 40
    assert max(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()) < 400
    assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["sensor_sliding_window", "allowed_lateness_revisions", "sensor_running_max"])
def test_jobs_use_more_tasks_for_more_rows(spark, data_dir, monkeypatch, job):
    from weir.operators import scan
    from weir.plans import readings

    monkeypatch.setattr(scan, "ROWS_PER_BLOCK", 300)
    assert getattr(readings, job)(spark, f"{data_dir}/sf0.001").rdd.getNumPartitions() > 8


def test_accumulators_hold_few_keys_at_once(spark, monkeypatch):
    from weir.functions import udf

    class Total(udf.Accumulator):
        def create(self):
            return 0

        def add(self, acc, rows):
            return acc + int(rows["v"].sum())

        def merge(self, a, b):
            return a + b

        def result(self, acc):
            return acc

        def merge_groups(self, grouped):
            assert grouped.ngroups <= 21
            return super().merge_groups(grouped)

    monkeypatch.setattr(udf, "KEYS_AT_ONCE", 7)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 20)
    try:
        df = spark.range(3000).select(F.when(F.col("id") % 300 > 0, F.col("id") % 300).alias("k"), F.col("id").alias("v"))
        got = udf.aggregate_with(df, ["k"], Total(), T.LongType()).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted((r["k"] or 0, r["result"]) for r in got) == [(k, 13500 + 10 * k) for k in range(300)]


def test_scan_of_a_small_file_with_many_rows_is_not_broadcast(spark, tmp_path):
    spark.range(2000).selectExpr("id", "id % 2 as k").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    out = segmented_scan(rows, ["k"], [F.col("id")], [("blk", F.floor(F.col("id") / 100))], {"n": ("sum", F.lit(1))}, merge=True)
    assert "BroadcastHashJoin" not in out._jdf.queryExecution().executedPlan().toString()
    assert {(r.id, r.n) for r in out.collect()} == {(i, i // 2 + 1) for i in range(2000)}


def test_running_word_count_deals_lines_before_it_splits_them(spark, tmp_path, monkeypatch):
    from weir.operators import scan
    from weir.plans.text import word_count_running

    monkeypatch.setattr(scan, "ROWS_PER_BLOCK", 100)
    lines = spark.range(50).selectExpr("id as line_id", "'f' as file", "cast(id as int) as line_no", "repeat('a b ', 10) as line")
    lines.write.parquet(f"{tmp_path}/text_lines.parquet")
    out = word_count_running(spark, str(tmp_path))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [file" in plan[plan.index("Generate") :]
    assert sorted(r.cnt for r in out.where("word = 'a'").collect()) == list(range(1, 501))
