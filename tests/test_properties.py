"""Properties on random rows: segmented scans equal one window, lateness classes cover
every row once, and results do not depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from weir.operators import lateness as late
from weir.operators.scan import segmented_scan, seconds_block

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 200), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1, max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, width=st.integers(1, 40), parts=st.integers(1, 5))
def test_scan_equals_window_for_any_blocks_and_partitions(spark, data, width, parts):
    df = spark.createDataFrame([(k, t, i, v) for i, (k, t, v) in enumerate(data)], "k string, t bigint, i bigint, v int")
    df = df.repartition(parts)
    order = [F.col("t"), F.col("i")]
    out = segmented_scan(df, ["k"], order, [("blk", seconds_block(F.col("t"), width))],
                         {"s": ("sum", F.col("v").cast("bigint")), "m": ("max", F.col("v")), "n": ("sum", F.lit(1))})
    w = W.partitionBy("k").orderBy("t", "i").rowsBetween(W.unboundedPreceding, 0)
    ref = df.select("i", F.sum(F.col("v").cast("bigint")).over(w).alias("s"), F.max("v").over(w).alias("m"),
                    F.count(F.lit(1)).over(w).alias("n"))
    assert {r.i: (r.s, r.m, r.n) for r in out.collect()} == {r.i: (r.s, r.m, r.n) for r in ref.collect()}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=st.lists(st.integers(0, 120), min_size=1, max_size=50), parts=st.integers(1, 4))
def test_lateness_classes_cover_each_row_once(spark, times, parts):
    import datetime as dt

    rows = [(i, "s", t, 1, dt.datetime.fromtimestamp(1_700_000_000 + i, dt.timezone.utc)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "reading_id bigint, sensor_id string, ts bigint, vc int, arrival timestamp").repartition(parts)
    c = late.classify(late.collapse_copies(df, df.columns), "ts", "arrival", [F.col("reading_id")], 10, 3, 2,
                      width_us=7_000_000)
    got = {r.reading_id: r["class"] for r in c.collect()}
    want, seen = {}, None
    for i, t in enumerate(times):
        end = (t // 10 + 1) * 10
        want[i] = "on_time" if seen is None or seen < end + 3 else ("revision" if seen < end + 5 else "too_late")
        seen = t if seen is None else max(seen, t)
    assert got == want
