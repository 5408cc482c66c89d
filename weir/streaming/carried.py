"""Streams worked through batch by batch, with tables carried from each batch to the next.

Spark's keyed state belongs to one key. Some jobs also need what all keys share, such as the latest time
seen, or must act on keys that send nothing more. Here the open part of the work (sessions that may still
grow, windows that may still change) is a small table that each micro-batch reads, merges with its rows
and writes again, with ordinary joins, windows and aggregates.

Every batch writes its tables into a folder of its own and then one marker file. Only marked folders are read, and a
batch that has a marker is not worked through again, so a stop, a crash or a replay changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weir.session import hadoop_fs, list_files
from weir.streaming.runner import run_with_restart


class Batch:
    """The tables of one batch: ``before`` reads one of the last batch, ``write`` adds one to this batch."""

    def __init__(self, store: CarriedTables, number: int):
        self.store, self.number = store, number
        self.last = max((n for n in store.committed() if n < number), default=None)
        self.folder = f"{number:012d}-{uuid.uuid4().hex[:12]}"

    def before(self, name: str) -> DataFrame | None:
        """A table as the last batch left it; None in the first batch."""
        return None if self.last is None else self.store.read(name, self.last)

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Writes ``table`` and returns it read back, so that what follows doesn't compute it again."""
        path = f"{self.store.folder}/{self.folder}/{name}"
        table.write.parquet(path)
        return table.sparkSession.read.schema(table.schema).parquet(path)


class CarriedTables:
    """Tables below ``folder``, written by numbered batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def committed(self) -> dict[int, str]:
        """The folder of each batch that was finished."""
        names = sorted(p.rsplit("/", 1)[-1] for p in list_files(self.spark, f"{self.folder}/_done"))
        return {int(n.split("-")[0]): n for n in reversed(names)}

    def run(self, number: int, work: Callable[[Batch], None]) -> bool:
        """Lets ``work`` write the tables of batch ``number``; does nothing if that was done before."""
        if number in self.committed():
            return False
        batch = Batch(self, number)
        work(batch)
        fs, marker = hadoop_fs(self.spark, f"{self.folder}/_done/{batch.folder}")
        fs.create(marker).close()
        return True

    def read(self, name: str, *numbers: int) -> DataFrame:
        """A table as written by the given batches, or by all."""
        done = self.committed()
        paths = [f"{self.folder}/{done[n]}/{name}" for n in (numbers or sorted(done))]
        # The first file may be one without rows; it has the columns all the same.
        schema = self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(schema).parquet(*paths)

    def latest(self, name: str) -> DataFrame:
        """A table as the last batch left it."""
        return self.read(name, max(self.committed()))


def carry(stream: DataFrame, folder: str, step: Callable[[DataFrame, Batch], None], legs: int = 2) -> CarriedTables:
    """Runs ``step(rows, batch)`` on each micro-batch of ``stream`` until no more input is there.

    The stream is stopped and restarted ``legs - 1`` times. Batches have to follow each other in time: no row may belong before
    one of an earlier batch.
    """
    tables = CarriedTables(stream.sparkSession, f"{folder}/tables")

    def work(rows: DataFrame, number: int) -> None:
        tables.run(number, lambda batch: step(rows, batch))

    run_with_restart(lambda: stream.writeStream.foreachBatch(work), f"{folder}/checkpoint", legs)
    if not tables.committed():
        # A stream without any input has no batch; an empty one gives the tables their columns.
        empty = stream.sparkSession.createDataFrame([], stream.schema)
        tables.run(0, lambda batch: step(empty, batch))
    return tables
