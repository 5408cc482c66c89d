"""User-defined functions: the slow path for logic that column expressions cannot state.

All of them move data through Arrow in batches (pandas), never one row per call:

* :func:`scalar_map`, :func:`scalar_filter`, :func:`key_by` wrap a vectorised user function
  as a ``pandas_udf``;
* :func:`rich_map` runs a user map per task with setup before the first row and
  teardown after the last, also on failure, and knows the task's index;
* :func:`aggregate_with` runs a user accumulator (create, add, merge, result) as a
  two-phase aggregation: partial accumulators per input partition and key, then one
  merge per key over at most one partial per partition;
* :func:`process_rows` runs user code per row that emits any number of tagged rows;
* :func:`co_process` runs keyed user code over two inputs in arrival order.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from weir.session import ship_package


# ------------------------------------------------------------------ scalar functions

def scalar_map(fn: Callable[..., pd.Series], return_type: T.DataType | str, *cols: str | Column) -> Column:
    """A column computed by a vectorised user function of ``cols`` (pandas Series in, Series out)."""
    ship_package(_active())
    return F.pandas_udf(fn, return_type)(*cols)


def scalar_filter(df: DataFrame, predicate: Callable[..., pd.Series], *cols: str | Column) -> DataFrame:
    """Rows for which a vectorised user predicate returns true."""
    ship_package(df.sparkSession)
    return df.where(F.pandas_udf(predicate, T.BooleanType())(*cols))


def key_by(df: DataFrame, key_fn: Callable[..., pd.Series], out: str, *cols: str | Column) -> DataFrame:
    """Add a grouping key computed by a vectorised user key function."""
    ship_package(df.sparkSession)
    return df.withColumn(out, F.pandas_udf(key_fn, T.StringType())(*cols))


# ------------------------------------------------------------------ rich map

@dataclass
class TaskInfo:
    """What a rich function knows about the task running it."""

    partition: int
    attempt: int
    stage: int


def rich_map(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, Any, TaskInfo], pd.DataFrame],
    schema: T.StructType | str,
    setup: Callable[[TaskInfo], Any] | None = None,
    teardown: Callable[[Any, TaskInfo], None] | None = None,
) -> DataFrame:
    """Map batches with per-task ``setup`` (before the first row) and ``teardown`` (after the
    last row, also when the task fails).  ``fn(batch, resource, task)`` returns the output batch.

    On a stream, setup and teardown run once per task of every micro-batch.
    """

    def _run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        task = TaskInfo(ctx.partitionId(), ctx.attemptNumber(), ctx.stageId()) if ctx else TaskInfo(0, 0, 0)
        resource = setup(task) if setup else None
        try:
            for batch in batches:
                yield fn(batch, resource, task)
        finally:
            if teardown:
                teardown(resource, task)

    ship_package(df.sparkSession)
    return df.mapInPandas(_run, schema)


# ------------------------------------------------------------------ accumulators

#: Keys whose accumulators a task holds before it passes them on.
KEYS_AT_ONCE = 100_000


class Accumulator:
    """A user aggregate: ``create`` an empty accumulator, ``add`` a batch of a key's rows,
    ``merge`` two accumulators, and read the ``result``.  ``merge`` must be associative.

    Optional vectorised forms speed up simple accumulators: ``add_groups`` folds every
    key of a pandas ``groupby`` at once, ``merge_groups`` merges grouped partials, and
    ``results`` maps merged states to results.  Setting ``state_type`` (a Spark type in
    DDL form, e.g. ``"bigint"``) ships partial states as plain columns instead of pickles.
    """

    state_type: str | None = None

    def create(self) -> Any:
        raise NotImplementedError

    def add(self, acc: Any, rows: pd.DataFrame) -> Any:
        raise NotImplementedError

    def merge(self, a: Any, b: Any) -> Any:
        raise NotImplementedError

    def result(self, acc: Any) -> Any:
        raise NotImplementedError

    def add_groups(self, grouped) -> dict:
        """``{key: accumulator}`` for every key of a pandas ``groupby`` of rows."""
        return {k: self.add(self.create(), rows) for k, rows in grouped}

    def merge_groups(self, grouped) -> pd.Series:
        """One merged accumulator per key of a pandas ``SeriesGroupBy`` of partials."""
        return grouped.agg(lambda part: _fold(self, part))

    def results(self, merged: pd.Series) -> pd.Series:
        return merged.map(self.result)


def _fold(acc: Accumulator, partials: pd.Series) -> Any:
    total = acc.create()
    for p in partials:
        total = acc.merge(total, p)
    return total


def aggregate_with(
    df: DataFrame, keys: Sequence[str], acc: Accumulator, result_type: T.DataType, out: str = "result"
) -> DataFrame:
    """One row per key with the user accumulator's result.

    Phase 1 folds each input partition's rows per key into a partial accumulator
    (``mapInPandas``), and passes them on whenever it holds ``KEYS_AT_ONCE`` of them; phase 2
    shuffles only those partials, sorted by key, and merges them batch by batch.  A hot key
    therefore costs a few partials per input partition in the merge, never all its rows in
    one task, and neither phase holds all keys of a partition.
    """
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    plain = acc.state_type is not None
    state_field = (
        T.StructField("__acc", T.DataType.fromDDL(acc.state_type)) if plain else T.StructField("__acc", T.BinaryType())
    )
    partial_schema = T.StructType([*key_fields, state_field])

    def _table(accs: dict[tuple, Any]) -> pd.DataFrame:
        return pd.DataFrame([(*k, a if plain else pickle.dumps(a)) for k, a in accs.items()], columns=[*keys, "__acc"])

    def _partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        for batch in batches:
            if not len(batch):
                continue
            for k, a in acc.add_groups(batch.groupby(keys, dropna=False, sort=False)).items():
                k = k if isinstance(k, tuple) else (k,)
                k = tuple(None if _is_missing(x) else x for x in k)
                accs[k] = acc.merge(accs[k], a) if k in accs else a
            if len(accs) >= KEYS_AT_ONCE:
                yield _table(accs)
                accs = {}
        if accs:
            yield _table(accs)

    out_schema = T.StructType([*key_fields, T.StructField(out, result_type)])

    def _results(merged: pd.Series) -> pd.DataFrame:
        return acc.results(merged).rename(out).reset_index()[[*keys, out]]

    def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for partials in batches:
            if not len(partials):
                continue
            if not plain:
                partials["__acc"] = partials["__acc"].map(pickle.loads)
            if last is not None:
                partials = pd.concat([last.reset_index(name="__acc"), partials], ignore_index=True)
            merged = acc.merge_groups(partials.groupby(keys, dropna=False, sort=False)["__acc"])
            # The next batch may go on with the last key.
            done, last = merged.iloc[:-1], merged.iloc[-1:]
            if len(done):
                yield _results(done)
        if last is not None:
            yield _results(last)

    ship_package(df.sparkSession)
    partials = df.mapInPandas(_partials, partial_schema)
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_merge, out_schema)


def grouped_map(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
    order: Sequence[str] = (),
    whole_groups: bool = False,
) -> DataFrame:
    """Apply ``fn`` to all rows of each group (sorted by ``order``), many groups per Arrow batch.

    ``fn`` returns the group's output rows as a DataFrame, or a single row as a dict.
    With ``whole_groups=True`` it is called once per chunk of complete groups instead
    (a DataFrame holding several whole groups), which lets it use vectorised pandas
    grouping.

    Rows are hash-partitioned by ``keys`` and sorted within partitions, so a group's rows
    are contiguous; groups are cut out of each batch with pandas, and a group that spans
    batches is carried over to the next.  This avoids the fixed cost per group of
    ``applyInPandas`` when groups are many and small.
    """
    keys = list(keys)

    def _run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for batch in batches:
            if pending is not None and len(pending):
                batch = pd.concat([pending, batch], ignore_index=True)
            if not len(batch):
                continue
            gid = batch.groupby(keys, dropna=False, sort=False).ngroup()
            last = gid.iloc[-1]
            done, pending = batch[gid != last], batch[gid == last]
            if len(done):
                yield fn(done) if whole_groups else _apply_groups(done, keys, fn)
        if pending is not None and len(pending):
            yield fn(pending) if whole_groups else _apply_groups(pending, keys, fn)

    ship_package(df.sparkSession)
    arranged = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return arranged.mapInPandas(_run, schema)


def _apply_groups(rows: pd.DataFrame, keys: list[str], fn) -> pd.DataFrame:
    """Run ``fn`` per group; it may return a DataFrame or one row as a dict."""
    frames, records = [], []
    for _, g in rows.groupby(keys, dropna=False, sort=False):
        res = fn(g.reset_index(drop=True))
        (records if isinstance(res, dict) else frames).append(res)
    if records:
        frames.append(pd.DataFrame.from_records(records))
    return pd.concat(frames, ignore_index=True) if frames else rows.iloc[0:0]


def _is_missing(x: Any) -> bool:
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


# ------------------------------------------------------------------ process functions

def process_rows(
    df: DataFrame,
    fn: Callable[[dict], Iterable[tuple[str | None, dict]]],
    schema: T.StructType,
    tag: str = "route",
    default_tag: str = "main",
) -> DataFrame:
    """Run ``fn`` on every row (as a dict); it yields ``(tag, row)`` pairs, any number of them.

    A ``None`` tag means the main output.  ``schema`` describes the emitted rows without
    the tag column, which is added first.
    """
    out_schema = T.StructType([T.StructField(tag, T.StringType()), *schema.fields])
    names = schema.fieldNames()

    arrow = to_arrow_schema(out_schema)

    def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow values keep integers exact next to nulls.
        for batch in batches:
            out = [{tag: t or default_tag, **{n: row.get(n) for n in names}} for rec in batch.to_pylist() for t, row in fn(rec)]
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    ship_package(df.sparkSession)
    return df.mapInArrow(_run, out_schema)


# ------------------------------------------------------------------ keyed co-processing

def co_process(
    left: DataFrame,
    right: DataFrame,
    key: str,
    order: Sequence[str],
    fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Keyed user code over two inputs that share ``key``.

    Both inputs are tagged with ``side`` (``"left"``/``"right"``), merged, and handed to
    ``fn(key, rows)`` per key, with the rows sorted by ``order``; ``fn`` keeps whatever
    state it needs while walking them and returns its output rows.  A key's rows are
    processed in order in one task, as keyed state is.
    """
    l = left.withColumn("side", F.lit("left"))
    r = right.withColumn("side", F.lit("right"))
    both = l.unionByName(r, allowMissingColumns=True)

    def _run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf[key].iloc[0], pdf)

    return grouped_map(both, [key], _run, schema, order)


def _active():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()
