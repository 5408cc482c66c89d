"""The trie of conversation openings: which conversations share their first turns, and how much that saves.

Conversations are sorted by their turns, so that all that begin alike stand next to each other. The
number of turns that neighbours share (LCP) then gives the trie: the members of a prefix of d turns
are the rows around any of them whose LCPs are at least d. Both ends of that interval are found by
binary search over minima of runs of LCPs, for all prefixes at once. The sorted rows are worked
through in blocks; only prefixes that reach over the edge of a block are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weir.llm.storage import prepare_workers, saved

#: Bytes of a turn's digest.
TURN = 16
#: Sorted conversations in a block, as a power of two.
BLOCK_POWER = 14

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, ends string, place long, key binary, parent_key binary"
)


class RunMinima:
    """A sparse table: the minimum of each run of 1, 2, 4, ... neighbours."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        out = np.empty(len(first), dtype=self.levels[0].dtype)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.levels[k][first[own]], self.levels[k][last[own] - (1 << k) + 1])
        return out

    def extents(self, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last row that are joined to ``row`` by values of ``depth`` or more; value i joins rows i - 1 and i."""
        left, right = row.copy(), row.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            values, step = self.levels[k], 1 << k
            at = right + 1
            fits = at < len(values)
            right += step * (fits & (values[np.where(fits, at, 0)] >= depth))
            at = left - step + 1
            fits = at >= 1
            left -= step * (fits & (values[np.where(fits, at, 0)] >= depth))
        return left, right


def conversation_paths(messages: DataFrame) -> DataFrame:
    """(conv_id, path, sizes) for ``messages`` (conv_id, turn, role, text): a digest and the code points of each turn's text.

    Turns are ordered by ``turn``, missing ones first, then by role and text. Missing roles and texts
    count as empty. Messages without a conv_id are left out. A conversation's texts have to fit in a task's memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = messages.where("conv_id is not null").select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("x"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("x")).alias("turns"))
    digest = F.transform("turns", lambda x: F.md5(F.concat(F.length(x["role"]).cast("string"), F.lit(":"), x["role"], x["text"]).cast("binary")))
    return turns.select(
        F.col("conv_id").cast("long"),
        F.unhex(F.array_join(digest, "")).alias("path"),
        F.transform("turns", lambda x: F.length(x["text"])).alias("sizes"),
    )


def shared_turns(path: bytes, other: bytes) -> int:
    """Number of turns with which both begin."""
    n = min(len(path), len(other)) // TURN
    a, b = (np.frombuffer(x, dtype=f"V{TURN}", count=n) for x in (path, other))
    differ = np.flatnonzero(a != b)
    return int(differ[0]) if len(differ) else n


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of each prefix of 0 to ``depth`` turns."""
    key = hashlib.md5()
    keys = [key.digest()]
    for d in range(depth):
        key.update(path[d * TURN : (d + 1) * TURN])
        keys.append(key.digest())
    return keys


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts)))


def block_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """All prefixes of a block of sorted conversations.

    Rows that are not ``own`` are the neighbours before and after the block. Prefixes that those
    share get a key; their numbers hold for this block only.
    """
    rows = rows.sort_values("place", ignore_index=True)
    own = rows[rows["own"]].reset_index(drop=True)
    paths, n = own["path"].tolist(), len(own)
    before = shared_turns(rows["path"][0], paths[0]) if not rows["own"].iloc[0] else -1
    after = shared_turns(paths[-1], rows["path"].iloc[-1]) if not rows["own"].iloc[-1] else -1

    lengths = np.array([len(p) // TURN for p in paths], dtype=np.int64)
    lcp = np.array([before, *[shared_turns(a, b) for a, b in zip(paths[:-1], paths[1:], strict=True)]], dtype=np.int64)
    minima = RunMinima(np.concatenate(([-1], lcp[1:])))
    first_turn = _starts(lengths)
    upto = _starts(np.concatenate(own["sizes"].tolist()).astype(np.int64))  # code points before each turn

    # A prefix is taken from its first row here: the depths that the row before doesn't share.
    known = np.concatenate(([-1], lcp[1:]))
    fresh = lengths - known
    at = _starts(fresh)
    row = np.repeat(np.arange(n), fresh)
    depth = np.arange(len(row)) - at[row] + known[row] + 1
    left, right = minima.extents(row, depth)
    convs = own["conv_id"].to_numpy(dtype=np.int64)
    members = right - left + 1

    # The parent is one turn shorter; its first row is found in the same way.
    top = depth == 0
    parent_left, _ = minima.extents(row, np.maximum(depth - 1, 0))
    parent = at[parent_left] + depth - 1 - known[parent_left] - 1
    children = np.zeros(len(row), dtype=np.int64)
    begins_here = (row > 0) | (depth > before)
    np.add.at(children, parent[~top & begins_here], 1)

    leaf = np.concatenate((lcp[1:], [after])) < lengths
    leaves = _starts(leaf)

    # Code points of all members' turns from this depth on, less those of the different turns among them.
    whole = upto[first_turn[1:]] - upto[first_turn[:-1]]
    earlier = upto[first_turn[row] + np.maximum(depth - 1, 0)] - upto[first_turn[row]]
    new = whole - (upto[first_turn[:-1] + np.maximum(lcp, 0)] - upto[first_turn[:-1]])
    totals, news = _starts(whole), _starts(new)
    different = news[right + 1] - news[left + 1] + np.where(begins_here, whole[row] - earlier, new[row])
    saved_tokens = totals[right + 1] - totals[left] - members * earlier - different

    # Conversations that end here come first in the interval, in order of their ids.
    ends_here = depth == lengths[row]
    copies = np.flatnonzero(np.concatenate((lcp[1:] < np.maximum(lengths[1:], lengths[:-1]), [True])))
    last_copy = copies[np.searchsorted(copies, row)]
    names = convs.astype(str)
    ends = [",".join(names[i : j + 1]) if e else "" for i, j, e in zip(row.tolist(), last_copy.tolist(), ends_here.tolist(), strict=True)]

    over_left, over_right = (left == 0) & (depth <= before), (right == n - 1) & (depth <= after)
    open_ = over_left | over_right
    first_keys, last_keys = _prefix_keys(paths[0], max(before, 0)), _prefix_keys(paths[-1], max(after, 0))
    keys = [
        (first_keys if b else last_keys)[d] if o else None
        for b, o, d in zip(over_left.tolist(), open_.tolist(), depth.tolist(), strict=True)
    ]
    least = RunMinima(convs).least(left, right)
    parents = np.where(top, 0, parent)
    out = pd.DataFrame({"conv_id": least, "depth": depth})
    out["parent_conv_id"] = pd.array(least[parents], dtype="Int64")
    out.loc[top | open_[parents], "parent_conv_id"] = pd.NA
    out["n_convs"], out["n_children"] = members, children
    out["n_leaves"], out["saved_tokens"] = leaves[right + 1] - leaves[left], saved_tokens
    out["ends_sha256"] = [None if o else hashlib.sha256(e.encode()).hexdigest() for o, e in zip(open_.tolist(), ends, strict=True)]
    out["ends"] = [e if o else None for o, e in zip(open_.tolist(), ends, strict=True)]
    out["place"] = own["place"].to_numpy()[row]
    out["key"] = keys
    out["parent_key"] = [None if t else keys[p] for t, p in zip(top.tolist(), parents.tolist(), strict=True)]
    return out


def _merged(parts: DataFrame) -> DataFrame:
    """Adds up the parts that blocks have found of the same prefix, and hashes its ends in order."""
    columns = ["key", "parent_key", "conv_id", "depth", *SUMS, "ends_sha256"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, any_end = None, None, False
        for batch in batches:
            done = []
            for x in batch.to_pylist():
                if now is None or x["key"] != now["key"]:
                    if now:
                        done.append(now | {"ends_sha256": digest.hexdigest()})
                    now, digest, any_end = x, hashlib.sha256(), False
                else:
                    now = now | {k: now[k] + x[k] for k in SUMS} | {"conv_id": min(now["conv_id"], x["conv_id"])}
                if x["ends"]:
                    digest.update((("," if any_end else "") + x["ends"]).encode())
                    any_end = True
            if done:
                yield pa.RecordBatch.from_pylist([{c: r[c] for c in columns} for r in done], schema)
        if now:
            row = now | {"ends_sha256": digest.hexdigest()}
            yield pa.RecordBatch.from_pylist([{c: row[c] for c in columns}], schema)

    whole = ["conv_id", "depth", *SUMS]
    schema = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), *[(c, pa.int64()) for c in whole], ("ends_sha256", pa.string())])
    spec = "key binary, parent_key binary, " + ", ".join(f"{c} long" for c in whole) + ", ends_sha256 string"
    return parts.repartition("key").sortWithinPartitions("key", "place").mapInArrow(merge, spec)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations ``paths`` (conv_id, path, sizes).

    conv_id is the smallest member, parent_conv_id that of the opening with one turn less (missing for the empty
    one), n_convs the members, n_children the openings with one turn more, n_leaves those below (or itself) that nothing
    follows, saved_tokens the code points that needn't be repeated if all openings from this one on are
    stored once, and ends_sha256 a hash of the ids of conversations that end here, in order and joined by commas.
    Each conv_id stands once in ``paths``. No conversations give no rows.
    """
    spark = paths.sparkSession
    prepare_workers(spark)
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    ordered = saved(ordered.withColumn("place", F.monotonically_increasing_id()), "sorted-conversations")
    ordered = ordered.withColumn("block", F.shiftright("place", BLOCK_POWER))
    edges = ordered.groupBy("block").agg(
        F.min(F.struct("place", "path")).alias("first"), F.max(F.struct("place", "path")).alias("last")
    )
    # One row for each block, so a window over all of them is small.
    order = Window.partitionBy(F.lit(0)).orderBy("block")
    edges = edges.select("block", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("near"))
    edges = edges.select("block", F.explode("near").alias("x")).where("x is not null").select(
        F.lit(0).cast("long").alias("conv_id"), "block", "x.place", "x.path", F.lit(False).alias("own")
    )
    rows = ordered.withColumn("own", F.lit(True)).unionByName(edges, allowMissingColumns=True)
    nodes = saved(rows.groupBy("block").applyInPandas(block_nodes, NODES), "trie-nodes")

    merged = saved(_merged(nodes.where("key is not null")), "merged-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    parts = [*columns, "parent_key"]
    whole = nodes.where("key is null").select(parts)
    orphans = whole.where("parent_key is not null").unionByName(merged.select(*[c for c in parts if c in merged.columns]), allowMissingColumns=True)
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    found = orphans.drop("parent_conv_id").join(above, "parent_key", "left").withColumnRenamed("above", "parent_conv_id")
    return whole.where("parent_key is null").select(columns).unionByName(found.select(columns))
