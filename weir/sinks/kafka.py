"""Kafka output: record projection and a restartable publishing stream.

Spark's Kafka sink delivers at least once.  Every record therefore carries a stable
``record-id`` header built from the source position, so consumers can drop a record
repeated after a restart.  The connector package must be on the classpath to publish.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def kafka_records(df: DataFrame, text: str, topic: str, key: Column | None = None) -> DataFrame:
    """``topic``, ``key`` and ``value`` (UTF-8 bytes) for each row of ``df``.

    ``key=None`` publishes without a key; otherwise the key column's text is encoded.
    """
    key_col = F.lit(None).cast("binary") if key is None else F.encode(key, "UTF-8")
    return df.select(
        F.lit(topic).alias("topic"), key_col.alias("key"), F.encode(F.col(text), "UTF-8").alias("value")
    )


def with_record_id(records: DataFrame, record_id: Column) -> DataFrame:
    """Attach a ``record-id`` header so consumers can de-duplicate after a restart."""
    header = F.array(F.struct(F.lit("record-id").alias("key"), F.encode(record_id.cast("string"), "UTF-8").alias("value")))
    return records.withColumn("headers", header)


def publish(
    records: DataFrame,
    brokers: str,
    checkpoint: str,
    transaction_timeout_ms: int = 10_000,
    trigger_seconds: int = 1,
    extra_options: dict[str, str] | None = None,
):
    """Start a stream that publishes ``records`` (topic, key, value[, headers]).

    Progress is checkpointed every ``trigger_seconds`` so a restart resumes after the
    last committed micro-batch.  Brokers and the producer's transaction timeout are
    parameters, never built in.
    """
    writer = (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("kafka.transaction.timeout.ms", str(transaction_timeout_ms))
        .option("includeHeaders", "true" if "headers" in records.columns else "false")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
    )
    for k, v in (extra_options or {}).items():
        writer = writer.option(k, v)
    return writer.start()
