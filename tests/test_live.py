"""Live jobs give the same result however their input is cut into batches, and after stops between them."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck, duck_rows, spark_rows
from weir.operators import scan
from weir.plans import live
from weir.sources.tables import SCHEMAS, read_table
from weir.streaming import live_windows
from weir.streaming.carried import CarriedTables
from weir.streaming.joins import interval_join_stream, window_join_stream
from weir.streaming.runner import run_available


class Feed:
    """A table delivered in pieces, in order of arrival; rows with equal arrivals come together."""

    def __init__(self, spark, base, name, cuts):
        self.spark, self.name, self.folder = spark, name, tempfile.mkdtemp(prefix="weir-feed-")
        rows = read_table(spark, base, name)
        limits = [None, *cuts, None]
        self.pieces = [
            rows.where((F.lit(a).isNull() | (F.col("arrival") >= F.lit(a))) & (F.lit(b).isNull() | (F.col("arrival") < F.lit(b))))
            for a, b in zip(limits[:-1], limits[1:], strict=True)
        ]

    def deliver(self, i):
        self.pieces[i].coalesce(1).write.parquet(f"{self.folder}/{i}")

    def stream(self):
        return self.spark.readStream.schema(SCHEMAS[self.name]).option("maxFilesPerTrigger", 1).parquet(f"{self.folder}/*")


CUTS = ["2024-03-10 02:00:00", "2024-03-10 02:00:07", "2024-03-10 11:30:00", "2024-03-10 17:00:00"]


@pytest.mark.parametrize("name,table,job,sql", [
    ("sessions", "sensor_readings", live.live_sessions, live.SENSOR_SESSION_STREAM_SQL),
    ("count", "sensor_readings", live.live_count_windows, live.SENSOR_COUNT_WINDOW_STREAM_SQL),
    ("bests", "sensor_readings", live.live_bests, live.SENSOR_RUNNING_BEST_STREAM_SQL),
    ("changes", "sensor_readings", live.live_changes, live.SENSOR_CHANGE_REPORTS_SQL),
    ("ingest", "sensor_lines", live.live_ingest, live.INGEST_LINES_SQL),
    ("late", "sensor_lines", lambda s, d: live.late_rows(live.live_lateness(s, d)), live.SENSOR_LATE_LINES_SQL),
    ("firings", "sensor_lines", lambda s, d: live.window_results(live.live_lateness(s, d)), live.SENSOR_LATE_WINDOW_FROM_LINES_SQL),
])
def test_batches_and_restarts_do_not_change_results(spark, data_dir, name, table, job, sql):
    base = f"{data_dir}/odd"
    feed, folder = Feed(spark, base, table, CUTS), tempfile.mkdtemp(prefix="weir-live-")
    for i in range(3):
        feed.deliver(i)
    job(feed.stream(), folder)
    for i in range(3, len(feed.pieces)):
        feed.deliver(i)
    found = job(feed.stream(), folder)
    assert len(CarriedTables(spark, f"{folder}/tables").committed()) >= len(feed.pieces)
    assert spark_rows(found) == duck_rows(duck(base), sql, found.columns)


def test_a_silent_sensor_closes_and_open_sessions_stay_small(spark, data_dir):
    feed, folder = Feed(spark, f"{data_dir}/odd", "sensor_readings", CUTS), tempfile.mkdtemp(prefix="weir-live-")
    for i in range(4):
        feed.deliver(i)
    live.live_sessions(feed.stream(), folder)
    tables = CarriedTables(spark, f"{folder}/tables")
    now = tables.latest("clock").first()["now"]
    assert tables.latest("open").where(F.col("end_us") < now).isEmpty()
    assert tables.read("closed").count() > tables.latest("open").count() > 0


def _made_up_readings(spark, monkeypatch):
    """A stream of 300 made-up readings of 30 sensors, to be worked through in tasks of about 20 rows."""
    monkeypatch.setattr(scan, "ROWS_PER_BLOCK", 20)
    folder = tempfile.mkdtemp(prefix="weir-live-")
    rows = spark.range(300).selectExpr(
        "id as reading_id", "concat('s', id % 30) as sensor_id", "id as ts", "1 as vc", "timestamp_seconds(id) as arrival", "'f' as feed"
    )
    rows.coalesce(1).write.parquet(f"{folder}/in")
    return spark.readStream.schema(SCHEMAS["sensor_readings"]).parquet(f"{folder}/in"), folder


def test_live_sessions_merge_equal_starts_in_small_tasks(spark, monkeypatch):
    stream, folder = _made_up_readings(spark, monkeypatch)
    tasks = []

    def blocks(ranges, *args):
        tasks.append(ranges.rdd.getNumPartitions())
        return scan.with_blocks(ranges, *args)

    monkeypatch.setattr(live_windows, "with_blocks", blocks)
    assert live.live_sessions(stream, folder).count() == 300
    assert tasks == [15]


def test_live_count_windows_are_summed_up_in_small_tasks(spark, monkeypatch):
    stream, folder = _made_up_readings(spark, monkeypatch)
    windows = live.live_count_windows(stream, folder)
    assert windows.count() == 150
    assert len(windows.inputFiles()) > 20


def test_a_batch_is_worked_through_once(spark):
    """A replayed batch writes nothing, and one that failed halfway is not read."""
    tables = CarriedTables(spark, tempfile.mkdtemp(prefix="weir-live-"))

    def fails(batch):
        batch.write("x", spark.range(3))
        raise RuntimeError("made up for the test")

    with pytest.raises(RuntimeError):
        tables.run(0, fails)
    assert tables.run(0, lambda batch: batch.write("x", spark.range(5)))
    assert not tables.run(0, lambda batch: batch.write("x", spark.range(7)))
    assert tables.run(1, lambda batch: batch.write("x", batch.before("x").where("id > 1")))
    assert [tables.read("x").count(), tables.latest("x").count()] == [8, 3]


@pytest.mark.parametrize("join,sql,late", [
    (lambda a, b: interval_join_stream(a, b, 2, 3), live.MARKS_INTERVAL_JOIN_STREAM_SQL, "ts < l - 3 AND ts < r - 3"),
    (lambda a, b: window_join_stream(a, b, 5), live.MARKS_WINDOW_JOIN_STREAM_SQL, "floor(ts / 5.0) * 5 + 5 <= least(l, r)"),
])
def test_stream_joins_lose_and_repeat_no_pair(spark, data_dir, join, sql, late):
    """Over several batches and a restart, every pair of rows that are in time is found once, and nothing else but pairs with late rows."""
    base = f"{data_dir}/odd"
    feeds, folder = [Feed(spark, base, f"{side}_marks", CUTS) for side in ("left", "right")], tempfile.mkdtemp(prefix="weir-live-")
    for part in (range(2), range(2, 5)):
        for i in part:
            for feed in feeds:
                feed.deliver(i)
        pairs = join(*[feed.stream() for feed in feeds])
        run_available(pairs.writeStream.format("parquet").option("path", f"{folder}/out"), f"{folder}/checkpoint")
    got = spark.read.parquet(f"{folder}/out")
    con = duck(base)
    every = duck_rows(con, sql, got.columns)
    ids = con.sql(f"""
        WITH b AS (SELECT 0 AS side, mark_id, ts, arrival FROM left_marks UNION ALL SELECT 1, mark_id, ts, arrival FROM right_marks),
        m AS (SELECT *, max(CASE WHEN side = 0 THEN ts END) OVER w AS l, max(CASE WHEN side = 1 THEN ts END) OVER w AS r
              FROM b WINDOW w AS (ORDER BY arrival, side, mark_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
        SELECT side, mark_id FROM m WHERE {late}""").fetchall()
    late_ids = set(ids)
    found = spark_rows(got)
    left, right = got.columns.index("left_id"), got.columns.index("right_id")
    in_time = {p: n for p, n in every.items() if (0, p[left]) not in late_ids and (1, p[right]) not in late_ids}
    assert in_time and late_ids
    assert all(found[p] == n for p, n in in_time.items())
    assert all(n <= every[p] for p, n in found.items())
