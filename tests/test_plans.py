"""Physical plan checks: no cartesian or nested-loop joins, Python only where user code
runs, and filters and column pruning pushed into the Parquet scan."""

from __future__ import annotations

import importlib

import pytest

from weir.plans import levels, lines, marks, readings, text

USER_CODE = {"sensor_console_print"}
BATCH_MODULES = [readings, lines, marks, text, levels]
SKIP = {"word_count_to_files", "word_count_stream", "readings", "keyed_readings", "lines", "parsed_lines", "text_lines",
        "tokens", "word_counts", "ingest_lines", "ingest_lines_stream", "read_text_folder_stream",
        "marks_interval_join_late_outputs", "word_count_files", "registered", "load_hours", "corrections",
        "search_index", "write_search_index"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    for mod in BATCH_MODULES:
        for name in sorted(dir(mod)):
            fn = getattr(mod, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__ \
                    and name not in SKIP and name.islower():
                yield pytest.param(mod.__name__, name, id=name)


@pytest.mark.parametrize("mod_name,job", list(_jobs()))
def test_plan_shape(spark, data_dir, mod_name, job):
    fn = getattr(importlib.import_module(mod_name), job)
    plan = _plan(fn(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if job not in USER_CODE:
        assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filter_and_projection_reach_the_scan(spark, data_dir):
    plan = _plan(readings.sensor_filter_by_id(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(sensor_id), EqualTo(sensor_id,s1)]" in plan
    plan = _plan(readings.sensor_odd_level_ids(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<reading_id:bigint,sensor_id:string,vc:int>" in plan


@pytest.mark.parametrize("job,limit", [
    ("sensor_late_window_from_lines", 3),
    ("allowed_lateness_revisions", 3),
    ("sensor_monotonic_window", 3),
    ("late_rows_side_output", 2),
])
def test_lateness_jobs_shuffle_rows_a_bounded_number_of_times(spark, data_dir, job, limit):
    mod = lines if job.endswith("from_lines") else readings
    df = getattr(mod, job)(spark, f"{data_dir}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    # row shuffles: copies collapsed, arrival blocks, then per window; the carry of the
    # block maxima is a small single-partition table and not counted
    assert plan.count("Exchange hashpartitioning") <= limit + 1
