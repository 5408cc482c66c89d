"""Streams on made-up multi-file input: stop and restart from the checkpoint, and a crash
inside a micro-batch, must neither lose nor repeat output."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from weir.plans.streams import exactly_once_lines, hourly_bucket_lines, rolling_lines
from weir.sinks.files import read_hourly_buckets, read_lines, write_text_parts
from weir.sources.tables import SENSOR_LINES, SENSOR_READINGS
from weir.plans.text import read_text_folder_stream
from weir.streaming.runner import run_available
from weir.streaming.totals import latest_totals, start_keyed_totals

UTC = dt.timezone.utc


def _scratch():
    return tempfile.mkdtemp(prefix="weir-stream-test-")


def _write_readings(spark, folder, part, rows):
    spark.createDataFrame(rows, SENSOR_READINGS).coalesce(1).write.mode("append").parquet(f"{folder}/p{part}")


def _readings(n, offset=0):
    # made-up readings: three sensors, one of them hot, some null levels, one null id
    out = []
    for i in range(offset, offset + n):
        sid = None if i % 97 == 0 else ("s1" if i % 3 else f"s{i % 5}")
        vc = None if i % 11 == 0 else i % 50
        out.append((i, sid, 1_700_000_000 + i, vc, dt.datetime.fromtimestamp(1_700_000_000 + i, UTC), "f0"))
    return out


def test_keyed_totals_survive_restart(spark):
    d = _scratch()
    src = f"{d}/in"
    _write_readings(spark, src, 0, _readings(300))
    stream = spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    keyed = stream.where(F.col("sensor_id").isNotNull())
    aggs = [F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")]
    start_keyed_totals(keyed, ["sensor_id"], aggs, f"{d}/out", f"{d}/ck", legs=1)
    _write_readings(spark, src, 1, _readings(200, 300))
    _write_readings(spark, src, 2, _readings(200, 500))
    start_keyed_totals(keyed, ["sensor_id"], aggs, f"{d}/out", f"{d}/ck", legs=2)
    got = {r.sensor_id: (r.readings, r.vc_sum) for r in latest_totals(spark, f"{d}/out", ["sensor_id"], ["readings", "vc_sum"]).collect()}
    want_rows = [r for r in _readings(700) if r[1] is not None]
    want = {}
    for r in want_rows:
        n, s = want.get(r[1], (0, None))
        want[r[1]] = (n + 1, s if r[3] is None else (s or 0) + r[3])
    assert got == want


def _lines_frame(spark, folder, part, lines):
    rows = [(i, dt.datetime(2024, 3, 10, i % 3, 0, i % 60, tzinfo=UTC), "f0", line) for i, line in enumerate(lines, start=part * 1000)]
    spark.createDataFrame(rows, SENSOR_LINES).coalesce(1).write.mode("append").parquet(f"{folder}/p{part}")


# made-up raw lines, including a carriage return, an empty line and a duplicate
LINES = ["s1,1,2", "s1,1,2", "", "S1, 3,4\r", "junk" * 30, "s2,5,6,extra"]


def test_exactly_once_lines_after_crash(spark):
    d = _scratch()
    _lines_frame(spark, f"{d}/in", 0, LINES)
    _lines_frame(spark, f"{d}/in", 1, LINES[:3])
    stream = spark.readStream.schema(SENSOR_LINES).option("maxFilesPerTrigger", 1).parquet(f"{d}/in/*").select("line")
    state = {"crashed": False}

    def crash_after_commit(batch, batch_id):
        write_text_parts(batch, "line", f"{d}/out", batch_id, prefix="sink", suffix=".log")
        if batch_id == 1 and not state["crashed"]:
            state["crashed"] = True
            raise RuntimeError("made-up crash after the files were committed")

    with pytest.raises(Exception):
        run_available(stream.writeStream.foreachBatch(crash_after_commit), f"{d}/ck")
    run_available(exactly_once_lines(stream, f"{d}/out"), f"{d}/ck")
    got = Counter(r.line for r in read_lines(spark, f"{d}/out").collect())
    assert got == Counter(LINES + LINES[:3])
    names = [n for _, _, files in os.walk(f"{d}/out") for n in files if not n.startswith((".", "_"))]
    assert names and all(n.startswith("sink-") and n.endswith(".log") for n in names)


def test_hourly_buckets_and_rolling_files(spark):
    d = _scratch()
    _lines_frame(spark, f"{d}/in", 0, LINES * 20)
    stream = spark.readStream.schema(SENSOR_LINES).parquet(f"{d}/in/*")
    run_available(hourly_bucket_lines(stream.select("line", "arrival"), f"{d}/hours"), f"{d}/ck1")
    back = read_hourly_buckets(spark, f"{d}/hours").collect()
    assert Counter(r.line for r in back) == Counter(LINES * 20)
    assert {r.bucket for r in back} == {"2024-03-10 00", "2024-03-10 01", "2024-03-10 02"}
    run_available(rolling_lines(stream.select("line"), f"{d}/roll", max_bytes=500), f"{d}/ck2")
    assert Counter(r.line for r in read_lines(spark, f"{d}/roll").collect()) == Counter(LINES * 20)
    sizes = [os.path.getsize(os.path.join(root, n)) for root, _, files in os.walk(f"{d}/roll")
             for n in files if not n.startswith((".", "_"))]
    longest = max(len(line.encode()) + 1 for line in LINES)
    assert sizes and max(sizes) <= 500 + longest
    assert len(sizes) <= sum(len(line.encode()) + 1 for line in LINES * 20) // 500 + 16


def test_text_folder_stream_keeps_lines_exact(spark):
    d = _scratch()
    # made-up text files: a carriage return, blank lines and a trailing empty line
    files = {"a/x.txt": ["one two", "", "  ", "three\r", ""], "b.txt": ["solo"]}
    for name, body in files.items():
        sub = f"{d}/files/file={name.replace('/', '%2F')}"
        os.makedirs(sub)
        with open(f"{sub}/part-0.txt", "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(body) + "\n")
    got = sorted((r.file, r.line_no, r.line) for r in read_text_folder_stream(spark, f"{d}/files", f"{d}/work").collect())
    want = sorted((f, i + 1, line) for f, body in files.items() for i, line in enumerate(body))
    assert got == want


def test_event_windows_stream_equals_table_on_ordered_input(spark):
    from weir.streaming.event_windows import event_windows
    from weir.streaming.runner import run_available

    d = _scratch()
    rows = _readings(600)
    ordered = [r for r in rows if r[1] is not None]
    for part in range(3):
        _write_readings(spark, f"{d}/in", part, ordered[part * 200:(part + 1) * 200])
    stream = spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1).parquet(f"{d}/in/*")
    aggs = [F.count(F.lit(1)).alias("row_count"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")]
    out = event_windows(stream, ["sensor_id"], "ts", 10, 3, aggs)

    def writer():
        return out.writeStream.format("parquet").option("path", f"{d}/out").outputMode("append")

    run_available(writer(), f"{d}/ck")
    # a far-future reading closes every open window; then restart from the checkpoint
    far = [(10**6, "s1", 1_800_000_000, 1, dt.datetime.fromtimestamp(1_800_000_000, UTC), "f0")]
    _write_readings(spark, f"{d}/in", 9, far)
    run_available(writer(), f"{d}/ck")
    got = {(r.sensor_id, int(r.window_start.timestamp())): (r.row_count, r.vc_sum)
           for r in spark.read.parquet(f"{d}/out").collect()}
    want = {}
    for _, sid, ts, vc, _, _ in ordered:
        k = (sid, ts - ts % 10)
        n, s = want.get(k, (0, None))
        want[k] = (n + 1, s if vc is None else (s or 0) + vc)
    assert got == want


def test_running_stream_equals_table_scan(spark):
    from pyspark.sql import Window as W

    from weir.streaming.running import running_stream

    d = _scratch()
    ordered = [r for r in _readings(450) if r[1] is not None]
    for part in range(3):
        _write_readings(spark, f"{d}/in", part, ordered[part * 150:(part + 1) * 150])
    stream = spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1).parquet(f"{d}/in/*")
    out = running_stream(stream, "sensor_id", ["arrival", "reading_id"], "vc")
    run_available(out.writeStream.format("parquet").option("path", f"{d}/out").outputMode("append"), f"{d}/ck")
    got = {r.reading_id: (r.run_count, r.run_sum, r.run_max) for r in spark.read.parquet(f"{d}/out").collect()}
    table = spark.createDataFrame(ordered, SENSOR_READINGS)
    w = W.partitionBy("sensor_id").orderBy("arrival", "reading_id").rowsBetween(W.unboundedPreceding, 0)
    ref = table.select("reading_id", F.count(F.lit(1)).over(w).alias("c"), F.sum(F.col("vc").cast("bigint")).over(w).alias("s"),
                       F.max(F.col("vc").cast("bigint")).over(w).alias("m"))
    assert got == {r.reading_id: (r.c, r.s, r.m) for r in ref.collect()}


def test_keyed_co_process_stream_keeps_state_across_batches(spark):
    from weir.plans.user import CO_SCHEMA, seen_from_other_side
    from weir.sources.tables import LEFT_MARKS, RIGHT_MARKS
    from weir.streaming.running import co_process_stream

    d = _scratch()
    base = dt.datetime(2024, 3, 10, tzinfo=UTC)
    # made-up marks: keys 'a' and 'b' interleaved over three delivery files
    left = [(i, "a" if i % 3 else "b", 100 + i, base + dt.timedelta(seconds=2 * i)) for i in range(30)]
    right = [(i, "a" if i % 2 else "b", 100 + i, i, base + dt.timedelta(seconds=2 * i + 1)) for i in range(30)]
    for part in range(3):
        spark.createDataFrame(left[part * 10:(part + 1) * 10], LEFT_MARKS).coalesce(1).write.parquet(f"{d}/l/p{part}")
        spark.createDataFrame(right[part * 10:(part + 1) * 10], RIGHT_MARKS).coalesce(1).write.parquet(f"{d}/r/p{part}")
    ls = spark.readStream.schema(LEFT_MARKS).option("maxFilesPerTrigger", 1).parquet(f"{d}/l/*").select("key", "mark_id", "ts", "arrival")
    rs = spark.readStream.schema(RIGHT_MARKS).option("maxFilesPerTrigger", 1).parquet(f"{d}/r/*").select("key", "mark_id", "ts", "arrival")
    schema = spark.createDataFrame([], CO_SCHEMA).schema
    out = co_process_stream(ls, rs, "key", ["arrival", "side", "mark_id"], seen_from_other_side, schema)
    run_available(out.writeStream.format("parquet").option("path", f"{d}/out").outputMode("append"), f"{d}/ck")
    got = sorted((r.side, r.mark_id, r.other_seen, r.last_other_ts) for r in spark.read.parquet(f"{d}/out").collect())
    rows = sorted([(a, "left", m, ts, k) for m, k, ts, a in left] + [(a, "right", m, ts, k) for m, k, ts, _, a in right])
    seen, last, want = {}, {}, []
    for _, side, m, ts, k in rows:
        other = "right" if side == "left" else "left"
        want.append((side, m, seen.get((k, other), 0), last.get((k, other))))
        seen[(k, side)] = seen.get((k, side), 0) + 1
        last[(k, side)] = max(last.get((k, side), ts), ts)
    assert got == sorted(want)


def test_stream_lateness_tags_follow_the_batch_watermark(spark):
    from weir.streaming.event_windows import tag_lateness

    d = _scratch()
    # made-up deliveries of one sensor: event times per file, arriving out of order
    files = [[1, 12, 5], [13, 6, 7, 24], [8, 9, 14, 40], [24, 31, 2]]
    rid = 0
    for part, times in enumerate(files):
        rows = []
        for t in times:
            rows.append((rid, "s1", t, 1, dt.datetime.fromtimestamp(1_700_000_000 + rid, UTC), "f0"))
            rid += 1
        _write_readings(spark, f"{d}/in", part, rows)
    stream = spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1).parquet(f"{d}/in/*")
    tagged = tag_lateness(stream, "sensor_id", "ts", 10, 3, 2)
    run_available(tagged.writeStream.format("parquet").option("path", f"{d}/out").outputMode("append"), f"{d}/ck")
    got = {r.reading_id: r["class"] for r in spark.read.parquet(f"{d}/out").collect()}
    want, seen_max, rid = {}, None, 0
    for times in files:
        wm = None if seen_max is None else (seen_max - 3) * 1000
        for t in times:
            end = (t // 10 + 1) * 10 * 1000
            want[rid] = "on_time" if wm is None or wm < end else ("revision" if wm < end + 2000 else "too_late")
            rid += 1
        seen_max = max([*times, seen_max or 0])
    assert got == want
    assert {"on_time", "revision", "too_late"} <= set(got.values())


def test_generator_stream_and_full_history_stream_join(spark):
    from weir.operators.joins import full_history_join
    from weir.sources.socket import generated_numbers_in_batches
    from weir.sources.tables import LEFT_MARKS, RIGHT_MARKS

    d = _scratch()
    gen = generated_numbers_in_batches(spark, 25)
    q = gen.writeStream.format("parquet").option("path", f"{d}/gen").option("checkpointLocation", f"{d}/ck0") \
        .trigger(availableNow=True).start()
    q.awaitTermination(120)
    got = spark.read.parquet(f"{d}/gen").collect()
    assert got and all(r.value.startswith("Number-") for r in got)

    base = dt.datetime(2024, 3, 10, tzinfo=UTC)
    # made-up marks over two delivery files per side; keys meet across files
    left = [(i, "ab"[i % 2], i, base + dt.timedelta(seconds=i)) for i in range(20)]
    right = [(i, "abc"[i % 3], i, i, base + dt.timedelta(seconds=i)) for i in range(18)]
    for part in range(2):
        spark.createDataFrame(left[part * 10:(part + 1) * 10], LEFT_MARKS).coalesce(1).write.parquet(f"{d}/l/p{part}")
        spark.createDataFrame(right[part * 9:(part + 1) * 9], RIGHT_MARKS).coalesce(1).write.parquet(f"{d}/r/p{part}")
    ls = spark.readStream.schema(LEFT_MARKS).option("maxFilesPerTrigger", 1).parquet(f"{d}/l/*") \
        .select("key", F.col("mark_id").alias("left_id"))
    rs = spark.readStream.schema(RIGHT_MARKS).option("maxFilesPerTrigger", 1).parquet(f"{d}/r/*") \
        .select("key", F.col("mark_id").alias("right_id"))
    j = full_history_join(ls, rs, "key")
    run_available(j.writeStream.format("parquet").option("path", f"{d}/j").outputMode("append"), f"{d}/ck1")
    got = sorted((r.key, r.left_id, r.right_id) for r in spark.read.parquet(f"{d}/j").collect())
    want = sorted((a[1], a[0], b[0]) for a in left for b in right if a[1] == b[1])
    assert got == want


def test_allowed_lateness_revises_windows_in_update_mode(spark):
    from weir.streaming.event_windows import event_windows

    d = _scratch()
    # made-up deliveries of one sensor: window [0,10) gets a row inside the allowed
    # lateness (revised) and, once the watermark has passed it, one that is ignored
    files = [[1, 5], [14], [6], [17], [30], [7]]
    rid = 0
    for part, times in enumerate(files):
        rows = []
        for t in times:
            rows.append((rid, "s1", t, 1, dt.datetime.fromtimestamp(1_700_000_000 + rid, UTC), "f0"))
            rid += 1
        _write_readings(spark, f"{d}/in", part, rows)
    stream = spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1).parquet(f"{d}/in/*")
    out = event_windows(stream, ["sensor_id"], "ts", 10, 3, [F.count(F.lit(1)).alias("n")], allowed_lateness_seconds=2)

    def keep(batch, batch_id):
        batch.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(f"{d}/out")

    run_available(out.writeStream.outputMode("update").foreachBatch(keep), f"{d}/ck")
    first = sorted((r.batch, r.n) for r in spark.read.parquet(f"{d}/out").collect() if r.window_start.timestamp() % 100 == 0
                   and int(r.window_start.timestamp()) == 0)
    counts = [n for _, n in first]
    # [0,10): 2 rows, revised to 3 by the row at 6 (watermark 14 - 5 = 9 < 10); the row at 7
    # comes after the watermark 17 - 5 = 12 took effect, so the window never reaches 4
    assert counts[0] == 2 and 3 in counts and 4 not in counts


def test_jdbc_insert_retries_then_fails(spark):
    from weir.sinks.jdbc import insert_batch

    df = spark.createDataFrame([("s1", 1, 2)], "id string, ts bigint, vc int")
    calls = {"n": 0}
    original = type(df.write).jdbc

    def counting(self, *args, **kwargs):
        calls["n"] += 1
        return original(self, *args, **kwargs)

    type(df.write).jdbc = counting
    try:
        with pytest.raises(Exception):
            # made-up URL of a driver that does not exist: every attempt fails at once
            insert_batch(df, "jdbc:nosuchdriver://nowhere/db", "ws", "user", "secret", retries=3, backoff_s=0)
    finally:
        type(df.write).jdbc = original
    assert calls["n"] == 4


def test_stream_ingest_splits_lines_into_readings_and_quarantine(spark):
    from weir.plans.lines import ingest_lines_stream

    d = _scratch()
    _lines_frame(spark, f"{d}/in", 0, LINES)
    _lines_frame(spark, f"{d}/in", 1, ["s9,7,8", "bad"])
    stream = spark.readStream.schema(SENSOR_LINES).option("maxFilesPerTrigger", 1).parquet(f"{d}/in/*")
    run_available(ingest_lines_stream(stream, f"{d}/good", f"{d}/bad"), f"{d}/ck")
    run_available(ingest_lines_stream(stream, f"{d}/good", f"{d}/bad"), f"{d}/ck")
    good = spark.read.parquet(f"{d}/good").collect()
    bad = spark.read.parquet(f"{d}/bad").collect()
    assert sorted((r.sensor_id, r.ts, r.vc) for r in good) == [("s1", 1, 2), ("s1", 1, 2), ("s2", 5, 6), ("s9", 7, 8)]
    assert len(good) + len(bad) == len(LINES) + 2
    assert {r.reason for r in bad} == {"too_few_fields", "bad_ts"}


def test_rolling_files_on_a_processing_time_trigger(spark):
    from weir.plans.streams import start_rolling_files

    d = _scratch()
    _lines_frame(spark, f"{d}/in", 0, LINES * 30)
    stream = spark.readStream.schema(SENSOR_LINES).parquet(f"{d}/in/*").select("line")
    q = start_rolling_files(stream, f"{d}/out", f"{d}/ck", max_bytes=400, interval_seconds=1)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert Counter(r.line for r in read_lines(spark, f"{d}/out").collect()) == Counter(LINES * 30)
    longest = max(len(line.encode()) + 1 for line in LINES)
    sizes = [os.path.getsize(os.path.join(root, n)) for root, _, files in os.walk(f"{d}/out")
             for n in files if not n.startswith((".", "_")) and "_staging" not in root]
    assert sizes and max(sizes) <= 400 + longest


def test_exactly_once_lines_on_a_one_second_trigger(spark):
    from weir.plans.streams import start_exactly_once_lines

    d = _scratch()
    _lines_frame(spark, f"{d}/in", 0, LINES)
    stream = spark.readStream.schema(SENSOR_LINES).parquet(f"{d}/in/*").select("line")
    for _ in range(2):  # start, stop, and start again from the checkpoint
        q = start_exactly_once_lines(stream, f"{d}/out", f"{d}/ck")
        try:
            q.processAllAvailable()
        finally:
            q.stop()
    assert Counter(r.line for r in read_lines(spark, f"{d}/out").collect()) == Counter(LINES)


def test_exactly_once_lines_after_crash_before_commit(spark, monkeypatch):
    import weir.sinks.files as files

    d = _scratch()
    _lines_frame(spark, f"{d}/in", 0, LINES)
    stream = spark.readStream.schema(SENSOR_LINES).parquet(f"{d}/in/*").select("line")
    real_commit = files._commit

    def failing_commit(*args, **kwargs):
        raise RuntimeError("made-up crash after staging, before the commit rename")

    monkeypatch.setattr(files, "_commit", failing_commit)
    with pytest.raises(Exception):
        run_available(exactly_once_lines(stream, f"{d}/out"), f"{d}/ck")
    monkeypatch.setattr(files, "_commit", real_commit)
    run_available(exactly_once_lines(stream, f"{d}/out"), f"{d}/ck")
    assert Counter(r.line for r in read_lines(spark, f"{d}/out").collect()) == Counter(LINES)


def test_running_values_of_a_large_key_are_made_in_slices(spark, monkeypatch):
    import numpy as np
    import pandas as pd
    from pyspark.sql import GroupedData

    from weir.streaming.running import running_stream

    class State:
        exists, get = True, (5, 7, True, 3, True)

        def update(self, value):
            self.get = value

    folds = []
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", lambda self, fold, *rest: folds.append(fold))
    running_stream(spark.createDataFrame([], "k string, a long, b long, v long"), "k", ["a", "b"], "v")
    n, state = 250_000, State()
    at = np.random.default_rng(1).permutation(n)
    rows = pd.DataFrame({"k": "x", "a": at // 10, "b": at % 10, "v": at})
    parts = list(folds[0](("x",), iter([rows[:99_000], rows[99_000:]]), state))
    assert max(map(len, parts)) <= 100_000
    out = pd.concat(parts, ignore_index=True)
    assert list(out.columns) == ["k", "a", "b", "run_count", "run_sum", "run_max"] and set(out["k"]) == {"x"}
    assert (out["a"] * 10 + out["b"] == np.arange(n)).all() and (out["run_count"] == np.arange(6, n + 6)).all()
    assert (out["run_sum"] == 7 + np.cumsum(np.arange(n))).all() and (out["run_max"] == np.maximum(3, np.arange(n))).all()
    assert state.get == (n + 5, 7 + n * (n - 1) // 2, True, n - 1, True)
