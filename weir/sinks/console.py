"""Console output: print rows as they pass, on the executors that hold them."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from weir.session import ship_package


def print_rows(df: DataFrame, column: str, to_stderr: bool = False) -> DataFrame:
    """Print ``column`` of every row, one line each, and pass the rows through unchanged.

    Printing happens in the tasks, batch by batch (Arrow), whenever the result is
    computed; use ``to_stderr`` for late or error outputs.  Returns a DataFrame with the
    same rows and schema, so the printed lines can also be kept or written.
    """

    def _tee(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = sys.stderr if to_stderr else sys.stdout
        for pdf in batches:
            if len(pdf):
                out.write("\n".join(pdf[column].astype(str).tolist()) + "\n")
                out.flush()
            yield pdf

    ship_package(df.sparkSession)
    return df.mapInPandas(_tee, df.schema)


def print_stream(df: DataFrame, label: str | None = None, to_stderr: bool = False):
    """Start a streaming query that prints each micro-batch's ``value`` lines.

    ``label`` is prefixed as ``label> ``.  Every row is printed, by the task that holds it.
    """
    from pyspark.sql import functions as F

    text = df.select(F.concat(F.lit(f"{label}> " if label else ""), F.col("value").cast("string")).alias("value"))

    def _batch(batch: DataFrame, _batch_id: int) -> None:
        print_rows(batch, "value", to_stderr=to_stderr).write.format("noop").mode("overwrite").save()

    return text.writeStream.foreachBatch(_batch)
