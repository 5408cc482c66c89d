"""Keyed state on streams: running aggregates (one output row per input row) and keyed
user code over two streams.

Streams reject window functions over unbounded frames, and update mode gives one row
per key per micro-batch.  Here each key's new rows of a micro-batch are sorted by the
caller's order and folded into checkpointed per-key state (count, sum and maximum of
the value), emitting the running values after every row.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from weir.session import ship_package

_STATE = T.StructType(
    [
        T.StructField("count", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("has_total", T.BooleanType()),
        T.StructField("maximum", T.LongType()),
        T.StructField("has_maximum", T.BooleanType()),
    ]
)


#: Rows of a key for which running values are made at once.
ROWS_AT_ONCE = 100_000


def _places(rows: pd.DataFrame, order: Sequence[str]) -> np.ndarray:
    """Where the rows stand if sorted by ``order``; one column at a time takes far less memory than all together."""
    places = np.arange(len(rows))
    for name in reversed(order):
        column = rows[name].take(places).reset_index(drop=True)
        places = places[column.sort_values(kind="stable").index.to_numpy()]
    return places


def _run_on(rows: pd.DataFrame, value: str, so_far: tuple) -> tuple[pd.DataFrame, tuple]:
    """Sorted ``rows`` with the running values after each, and the state after the last."""
    count, total, has_total, maximum, has_max = so_far
    there = rows[value].notna().to_numpy()
    values = rows[value].fillna(0).to_numpy("int64")
    lowest = np.iinfo("int64").min
    sums = total + np.cumsum(values)
    maxes = np.maximum.accumulate(np.where(there, values, lowest))
    maxes = np.maximum(maxes, maximum if has_max else lowest)
    missing = ~(has_total | np.logical_or.accumulate(there))
    known = bool(not missing[-1])
    out = rows.drop(columns=value)
    out["run_count"] = count + np.arange(1, len(rows) + 1)
    out["run_sum"] = pd.arrays.IntegerArray(sums, missing)
    out["run_max"] = pd.arrays.IntegerArray(maxes, missing.copy())
    return out, (count + len(rows), int(sums[-1]), known, int(maxes[-1]) if known else 0, known)


def running_stream(stream: DataFrame, key: str, order: Sequence[str], value: str, keep: Sequence[str] = ()) -> DataFrame:
    """Per ``key``, after every row in ``order``: ``run_count``, ``run_sum`` and ``run_max``
    of the non-null ``value`` so far (sum and max null while there is none).

    Rows of one key that arrive in the same micro-batch are processed in ``order``; rows
    of later micro-batches come after them, as on any stream.  Output columns: ``key``,
    ``order``, ``keep``, then the three running values.  Runs in append mode.
    """
    cols = [key, *order, *[k for k in keep if k not in order], value]
    fields = [stream.schema[c] for c in cols if c != value]
    out_schema = T.StructType(
        [*fields, T.StructField("run_count", T.LongType()), T.StructField("run_sum", T.LongType()),
         T.StructField("run_max", T.LongType())]
    )
    names = [f.name for f in fields]

    def fold(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # A key may have very many rows: its own column is the same in all, and results are made for a slice at a time.
        rows = pd.concat([c.drop(columns=key) for c in chunks], ignore_index=True, copy=False)
        places = _places(rows, order)
        so_far = state.get if state.exists else (0, 0, False, 0, False)
        for start in range(0, len(rows), ROWS_AT_ONCE):
            part = rows.take(places[start : start + ROWS_AT_ONCE]).reset_index(drop=True)
            out, so_far = _run_on(part, value, so_far)
            out[key] = k[0]
            yield out[[*names, "run_count", "run_sum", "run_max"]]
        state.update(so_far)

    ship_package(stream.sparkSession)
    return stream.select(*cols).groupBy(key).applyInPandasWithState(
        fold, out_schema, _STATE, "append", GroupStateTimeout.NoTimeout
    )


_PICKLED_STATE = T.StructType([T.StructField("blob", T.BinaryType())])


def co_process_stream(
    left: DataFrame,
    right: DataFrame,
    key: str,
    order: Sequence[str],
    fn: Callable,
    schema: T.StructType,
) -> DataFrame:
    """Keyed user code with state over two streams that share ``key``.

    Both streams are tagged with ``side`` and merged.  For every key with new rows in a
    micro-batch, ``fn(key, rows, state)`` gets those rows sorted by ``order`` and the
    key's state from earlier batches (``None`` at first), and returns
    ``(output_rows, new_state)``.  The state is any picklable Python value, kept in
    Spark's checkpointed keyed state, so it survives restarts.  Runs in append mode.
    """
    l = left.withColumn("side", F.lit("left"))
    r = right.withColumn("side", F.lit("right"))
    both = l.unionByName(r, allowMissingColumns=True)

    def step(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(list(order), kind="stable")
        before = pickle.loads(state.get[0]) if state.exists else None
        out, after = fn(k[0], rows, before)
        state.update((pickle.dumps(after),))
        yield out

    ship_package(both.sparkSession)
    return both.groupBy(key).applyInPandasWithState(step, schema, _PICKLED_STATE, "append", GroupStateTimeout.NoTimeout)
