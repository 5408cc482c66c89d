"""Windows over a live stream that close by the stream's own progress, whichever sensor reports.

Each function is a step for :func:`weir.streaming.carried.carry`: it takes a micro-batch and the tables of the batch
before, and writes what closed or changed and what stays open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from weir.operators import lateness as late
from weir.operators.scan import aggregate_blocks, in_small_tasks, segmented_scan, with_blocks
from weir.operators.windows import sessions
from weir.session import ship_package
from weir.streaming.carried import Batch


def _with(rows: DataFrame, before: DataFrame | None) -> DataFrame:
    return rows if before is None else rows.unionByName(before)


def session_step(rows: DataFrame, batch: Batch) -> None:
    """Sessions of rows (key, start_us, end_us, row_count, total) whose ranges overlap or touch.

    Writes ``closed``, the sessions that ended before the latest start seen in any key, and ``open``, the others. A row with an end
    that is missing only moves time on.
    """
    clock = _with(rows.agg(F.max("start_us").alias("now")), batch.before("clock"))
    now = batch.write("clock", clock.agg(F.max("now").alias("now"))).first()["now"]
    # Rows with equal starts are one range, so that a start occurs once for each key.
    both = _with(rows.where("end_us is not null"), batch.before("open"))
    count = both.count()
    # Few rows share a start, so a task would hold nearly all it reads if it summed up before the shuffle.
    ranges = in_small_tasks(both, count, "key", "start_us").groupBy("key", "start_us").agg(
        F.max("end_us").alias("end_us"), F.sum("row_count").alias("row_count"), F.sum("total").alias("total")
    )
    ranges, blocks = with_blocks(ranges, ["key"], F.col("start_us"))
    length = F.col("end_us") - F.col("start_us")
    tagged = sessions(ranges, "key", F.col("start_us"), length, F.col("end_us"), blocks)
    specs = {"end_us": ("max", F.col("row_end_us")), "row_count": ("sum", F.col("row_count")), "total": ("sum", F.col("total"))}
    merged = aggregate_blocks(tagged.drop("end_us"), count, ["key", "session_start_us"], blocks, specs)
    merged = batch.write("sessions", merged.withColumnRenamed("session_start_us", "start_us"))
    # A row that starts right at the end of a session still belongs to it.
    over = F.col("end_us") < F.lit(now)
    batch.write("closed", merged.where(over))
    batch.write("open", merged.where(~over))


def lateness_step(size: int, delay: int, lateness: int):
    """A step for windows of ``size`` seconds per key that fire again for late rows.

    Takes rows (key, id, arrival, ts, and any others). A row's class depends on the latest ``ts`` of all rows that arrived before it,
    see :mod:`weir.operators.lateness`. Writes ``late``, the rows that came too late with that time as ``max_ts``, ``firings``, and
    ``pending``, the rows of windows that can still fire.
    """
    order = [F.col("arrival"), F.col("id")]

    def step(rows: DataFrame, batch: Batch) -> None:
        clock = batch.before("clock")
        earlier = clock.first()["top"] if clock else None
        known = F.lit(earlier).cast("long")
        collapsed = late.collapse_copies(rows, rows.columns)
        found = late.classify(collapsed, "ts", "arrival", [F.col("id")], size, delay, lateness, width_us=late.arrival_block_width(rows))
        found = found.withColumn("max_ts", F.greatest("prior_max", known))
        found = found.withColumn("class", late.lateness_class(F.col("max_ts"), F.col("end_s"), delay, lateness))
        found = batch.write("rows", found.drop("prior_max"))
        top = found.agg(F.greatest(F.max("ts"), known).alias("top"))
        now = batch.write("clock", top).first()["top"]

        batch.write("late", late.expand_copies(found.where(F.col("class") == late.TOO_LATE)))
        new = found.where(F.col("class") != late.TOO_LATE).select(*PENDING, F.lit(True).alias("new"))
        pending = batch.before("pending")
        new = new if pending is None else new.unionByName(pending.withColumn("new", F.lit(False)))
        end = F.col("end_s")
        fires = _passed(end, delay, F.lit(now)) & ~_passed(end, delay, known)
        batch.write("firings", firings(new, fires, order))
        batch.write("pending", new.where(~_passed(end, delay + lateness, F.lit(now))).drop("new"))

    return step


PENDING = ["key", "start_s", "end_s", "id", "arrival", "class", "copies"]


def _passed(end: Column, seconds: int, now: Column) -> Column:
    """Whether time ``now`` has reached ``end`` plus ``seconds``; never if that is beyond the range of bigint."""
    return F.coalesce(now >= F.try_add(end, F.lit(seconds)), F.lit(False))


def _repeated(value: Column, times: Column) -> Column:
    return F.array_repeat(value, times.cast("int"))


def firings(rows: DataFrame, fires: Column, order: list[Column]) -> DataFrame:
    """Results (key, start_s, end_s, revision, row_count, ids) of windows.

    Revision 0 holds the window's rows that were in time and is returned where ``fires`` holds. Each new late row makes the next
    revision, with all rows up to it. Rows in time are aggregated once for each window and only joined to its few late rows.
    """
    window = ["key", "start_s", "end_s"]
    # A window whose end is out of range has no end; it is the only one of its start.
    by = ["key", "start_s"]
    in_time = rows.where(F.col("class") == late.ON_TIME).groupBy(*window).agg(
        F.sum("copies").alias("n"), F.flatten(F.collect_list(_repeated(F.col("id"), F.col("copies")))).alias("in_time")
    )
    first = in_time.where(fires).select(*window, F.lit(0).alias("revision"), F.col("n").alias("row_count"), F.array_sort("in_time").alias("ids"))

    revised = late.expand_copies(rows.where(F.col("class") == late.REVISION))
    running = W.partitionBy(*by).orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    revised = revised.withColumns({"revision": F.count("*").over(running), "more": F.collect_list("id").over(running)}).where("new")
    again = revised.join(in_time.drop("end_s"), by, "left").select(
        *window,
        F.col("revision").cast("int"),
        (F.coalesce("n", F.lit(0)) + F.col("revision")).alias("row_count"),
        F.array_sort(F.concat(F.coalesce("in_time", F.array().cast("array<bigint>")), "more")).alias("ids"),
    )
    return first.unionByName(again)


def unfired(pending: DataFrame, clock: DataFrame, delay: int) -> DataFrame:
    """What windows hold that had not fired yet when the input ended."""
    now = F.lit(clock.first()["top"]).cast("long")
    rows = pending.where(F.col("class") == late.ON_TIME).withColumn("new", F.lit(False))
    return firings(rows, ~_passed(F.col("end_s"), delay, now), [F.col("arrival"), F.col("id")])


def last_rows_step(size: int, slide: int):
    """A step that reports, after every ``slide`` rows of a key, its last ``size`` rows.

    Takes rows (key, arrival, id, value). Writes ``windows`` (key, end_row, row_count, first_id, last_id, total) and ``recent``, the last
    rows of each key with their numbers.
    """

    def step(rows: DataFrame, batch: Batch) -> None:
        recent = batch.before("recent")
        new, blocks = with_blocks(rows, ["key"], F.unix_micros("arrival"))
        # Copies are rows of their own; which of them comes first makes no difference.
        new = segmented_scan(new, ["key"], [F.col("arrival"), F.col("id")], blocks, {"n": ("count", F.lit(1))}).drop(*[b for b, _ in blocks])
        if recent is not None:
            counts = recent.groupBy("key").agg(F.max("n").alias("earlier"))
            new = new.join(counts, "key", "left").withColumn("n", F.col("n") + F.coalesce("earlier", F.lit(0))).drop("earlier")
        new = batch.write("rows", new)
        both = _with(new.withColumn("new", F.lit(True)), None if recent is None else recent.withColumn("new", F.lit(False)))
        ends = F.filter(F.sequence(F.col("n"), F.col("n") + size - 1), lambda m: F.pmod(m, F.lit(slide)) == 0)
        held = both.withColumn("end_row", F.explode(ends))
        # A window holds few rows, so summing up before the shuffle would only fill the tasks' memory.
        held = in_small_tasks(held, both.count() * -(-size // slide), "key", "end_row")
        windows = held.groupBy("key", "end_row").agg(
            F.count("*").alias("row_count"),
            F.min_by("id", "n").alias("first_id"),
            F.max_by("id", "n").alias("last_id"),
            F.sum(F.col("value").cast("long")).alias("total"),
            F.max_by("new", "n").alias("new"),
            F.max("n").alias("last"),
        )
        batch.write("windows", windows.where("new and last = end_row").drop("new", "last"))
        last = both.groupBy("key").agg(F.max("n").alias("last"))
        batch.write("recent", both.join(last, "key").where(F.col("n") > F.col("last") - (size - 1)).drop("new", "last"))

    return step


def _rank(value: Column, time_us: Column, number: Column, ts: Column) -> Column:
    """Larger for a larger value, then for an earlier row; rows without a value come last."""
    return F.struct(
        value.isNotNull().alias("known"), value.alias("value"), (-time_us).alias("time"), (-number).alias("number"), ts.alias("ts")
    )


def best_row_step(rows: DataFrame, batch: Batch) -> None:
    """After every row of a key, the row with its largest value so far, its first row's ts and its total.

    Takes rows (key, arrival, id, ts, value). Writes ``bests`` (key, id, best, first_ts, total), where best.number is the row's id
    with its sign changed, and ``state``, the same for each key.
    """
    now = rows.withColumn("rank", _rank(F.col("value"), F.unix_micros("arrival"), F.col("id"), F.col("ts")))
    now, blocks = with_blocks(now, ["key"], F.unix_micros("arrival"))
    first = F.struct("arrival", "id", "ts")
    specs = {"best": ("max", F.col("rank")), "first": ("min", first), "total": ("sum", F.col("value").cast("long"))}
    now = segmented_scan(now, ["key"], [F.col("arrival"), F.col("id")], blocks, specs)
    now = now.select("key", "id", "best", F.col("first.ts").alias("first_ts"), "total")
    state = batch.before("state")
    if state is not None:
        old = state.select("key", *[F.col(c).alias(f"old_{c}") for c in ("best", "first_ts", "total")], F.lit(True).alias("old"))
        total = F.coalesce(F.col("total") + F.col("old_total"), "total", "old_total")
        first_ts = F.when(F.col("old"), F.col("old_first_ts")).otherwise(F.col("first_ts"))
        joined = now.join(old, "key", "left").withColumns({"best": F.greatest("best", "old_best"), "first_ts": first_ts, "total": total})
        now = joined.select(*now.columns)
    batch.write("bests", now)
    batch.write("state", _so_far(rows, state))


def _so_far(rows: DataFrame, state: DataFrame | None) -> DataFrame:
    """What each key's rows come to, those of earlier batches included."""
    rank = _rank(F.col("value"), F.unix_micros("arrival"), F.col("id"), F.col("ts"))
    first = F.struct(F.unix_micros("arrival").alias("time"), "id", "ts")
    own = rows.groupBy("key").agg(F.max(rank).alias("best"), F.min(first).alias("first"), F.sum(F.col("value").cast("long")).alias("total"))
    both = _with(own, None if state is None else state.drop("first_ts"))
    both = both.groupBy("key").agg(F.max("best").alias("best"), F.min("first").alias("first"), F.sum("total").alias("total"))
    return both.withColumn("first_ts", F.col("first.ts"))


def change_step(threshold: int) -> Callable[[DataFrame, Batch], None]:
    """Passes on rows (key, arrival, id, ts, value) whose value is ``threshold`` or more away from the last one passed on.

    Writes ``changes``: rows passed on, with the value ``previous`` passed on and the number of rows held back in between, and
    for each key one row with ``is_state``, its last value passed on and the rows held back since. What a row is compared with
    depends on all rows before it, so a key's rows of a batch go through one task, in order and a few at a time.
    """
    columns = "key string, id long, ts long, value int, previous int, held_back long, is_state boolean"
    names = ["key", "id", "ts", "value", "held_back", "is_state"]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_()]
        schema = pa.schema(list(zip(["key", "id", "ts", "value", "previous", "held_back", "is_state"], types, strict=True)))

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], schema=schema)

        key, last, held = None, None, 0
        for batch in batches:
            out = []
            for k, number, ts, value, before, is_state in zip(*(batch[c].to_pylist() for c in names), strict=True):
                if k != key:
                    if key is not None:
                        out.append((key, None, None, last, None, held, True))
                    key, last, held = k, None, 0
                if is_state:
                    last, held = value, before
                elif last is None or abs(value - last) >= threshold:
                    out.append((k, number, ts, value, last, held, False))
                    last, held = value, 0
                else:
                    held += 1
            if out:
                yield table(out)
        if key is not None:
            yield table([(key, None, None, last, None, held, True)])

    def step(rows: DataFrame, batch: Batch) -> None:
        ship_package(rows.sparkSession)
        rows = rows.withColumns({"held_back": F.lit(0).cast("long"), "is_state": F.lit(False)})
        before = batch.before("changes")
        if before is not None:
            rows = rows.unionByName(before.where("is_state").drop("previous"), allowMissingColumns=True)
        ordered = rows.repartition("key").sortWithinPartitions("key", F.desc("is_state"), "arrival", "id")
        batch.write("changes", ordered.select(*names).mapInArrow(follow, columns))

    return step
