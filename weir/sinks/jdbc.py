"""JDBC output: micro-batches inserted in small batches with bounded retries."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame


def insert_batch(
    batch: DataFrame,
    url: str,
    table: str,
    user: str,
    password: str,
    batch_rows: int = 10,
    retries: int = 3,
    backoff_s: float = 1.0,
    driver: str | None = None,
    columns: Sequence[str] | None = None,
) -> None:
    """Append ``batch`` to ``table``, flushing every ``batch_rows`` rows, retrying up to ``retries`` times.

    ``columns`` names the table's columns for those of ``batch``, by position; without it they
    must have equal names.  Like plain inserts, a
    retried batch can repeat rows that reached the database before the failure.
    """
    props = {"user": user, "password": password, "batchsize": str(batch_rows)}
    if driver:
        props["driver"] = driver
    if columns:
        batch = batch.toDF(*columns)
    attempt = 0
    while True:
        try:
            batch.write.mode("append").jdbc(url, table, properties=props)
            return
        except Exception:
            attempt += 1
            if attempt > retries:
                raise
            time.sleep(backoff_s * attempt)


def start_jdbc_sink(
    stream: DataFrame,
    url: str,
    table: str,
    user: str,
    password: str,
    checkpoint: str,
    batch_rows: int = 10,
    flush_seconds: int = 3,
    retries: int = 3,
    driver: str | None = None,
    columns: Sequence[str] | None = None,
):
    """Start a stream that inserts its rows into ``table``.

    Rows are flushed every ``batch_rows`` rows within a micro-batch and at least every
    ``flush_seconds`` by the trigger, whichever comes first.  Connection settings are
    parameters, never built in.
    """

    def _write(batch: DataFrame, _batch_id: int) -> None:
        insert_batch(batch, url, table, user, password, batch_rows, retries, driver=driver, columns=columns)

    return (
        stream.writeStream.foreachBatch(_write)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{flush_seconds} seconds")
        .start()
    )
