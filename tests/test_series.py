"""Level series, alarm timelines and outliers over blocks, the search index, and words of a generated stream."""

from __future__ import annotations

import math
import os
import re
import tempfile
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.oracle import assert_same, duck
from weir.operators.scan import with_blocks
from weir.plans import series, streams, text
from weir.sources.tables import read_table


@pytest.mark.parametrize("job,sql", [
    (series.river_alarm_timeline, series.RIVER_ALARM_TIMELINE_SQL),
    (series.sensor_level_series, series.SENSOR_LEVEL_SERIES_SQL),
])
def test_busy_sensors_and_rivers_are_cut_into_blocks(spark, data_dir, monkeypatch, job, sql):
    monkeypatch.setattr(series, "with_blocks", partial(with_blocks, rows_per_block=40))
    base = f"{data_dir}/odd"
    assert assert_same(job(spark, base), duck(base), sql) > 0


def test_series_at_the_ends_of_the_range(spark):
    least, most = -(1 << 63), (1 << 63) - 1
    rows = [("a", least, 1), ("a", least + 900, 2), ("a", 0, 5), ("a", 900, 14), ("a", 4501, 3), ("a", most - 900, 1), ("a", most, 2)]
    found = series.level_series(spark.createDataFrame(rows, "sensor_id string, ts long, vc int")).collect()
    assert {(r.grid_ts, r.level, r.before_ts, r.after_ts) for r in found if abs(r.grid_ts) < 10_000} == {(0, 5.0, 0, 0), (600, 11.0, 0, 900)}
    assert all(r.before_ts <= r.grid_ts <= r.after_ts for r in found)


def test_outliers_of_a_steady_sensor(spark):
    steady = [(i, "a", i, 7) for i in range(9)] + [(9, "a", 9, 8), (10, "b", 0, 1)]
    edge = [(20, "c", 0, -(1 << 31)), (21, "c", 1, (1 << 31) - 1), (22, "c", 2, 0)]
    found = series.level_outliers(spark.createDataFrame(steady + edge, "reading_id long, sensor_id string, ts long, vc int"))
    assert [tuple(r) for r in found.collect()] == [(9, "a", 9, 8, 7, 7)]


def test_search_index(spark, data_dir):
    base, folder = f"{data_dir}/odd", tempfile.mkdtemp(prefix="weir-index-")
    found = {(r.word, r.file): tuple(r)[2:] for r in text.text_search_index(spark, base, folder).collect()}
    want = {tuple(r[:2]): r[2:] for r in duck(base).sql(text.SEARCH_INDEX_STATEMENT).fetchall()}
    assert found.keys() == want.keys()
    assert all(found[k][:3] == want[k][:3] and math.isclose(found[k][3], want[k][3], rel_tol=1e-12) for k in want)
    word = next(iter(want))[0]
    plan = spark.read.parquet(f"{folder}/words").where(f"word = '{word}'")._jdf.queryExecution().toString()
    assert f"EqualTo(word,{word})" in plan


def test_generated_words_go_on_after_a_crash(spark, data_dir, monkeypatch):
    folder, real, calls = tempfile.mkdtemp(prefix="weir-words-"), streams.write_size_capped, []

    def crashes(rows, *args, **names):
        written = real(rows, *args, **names)
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("made up for the test: a batch is written but not committed")
        return written

    monkeypatch.setattr(streams, "write_size_capped", crashes)
    with pytest.raises(StreamingQueryException):
        streams.count_generated_words(spark, 6000, folder, 500, 1)
    found = streams.count_generated_words(spark, 6000, folder, 500, 1).collect()
    assert len(found) == len({r.word for r in found}) == 6000 and {r.cnt for r in found} == {1}
    form = re.compile("Number-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
    assert all(form.fullmatch(r.word) for r in found)


def test_generated_words_for_a_table(spark, data_dir):
    base = f"{data_dir}/odd"
    assert streams.word_count_generator_stream(spark, base).count() == read_table(spark, base, "text_lines").count()


def test_a_generated_stream_keeps_its_state_in_few_partitions(spark):
    folder, name = tempfile.mkdtemp(prefix="weir-words-"), "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "40")
    try:
        assert streams.count_generated_words(spark, 500, folder, 500, 1).count() == 500
        assert spark.conf.get(name) == "40"
    finally:
        spark.conf.set(name, before)
    assert len([p for p in os.listdir(f"{folder}/checkpoint/state/0") if p.isdigit()]) == 16
