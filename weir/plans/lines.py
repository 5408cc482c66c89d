"""Jobs over ``sensor_lines``: raw ``id,ts,vc`` text lines as a socket or topic delivers them.

Lines are split on every comma with no trimming.  A line is a valid reading when it has
at least three fields, the second is a strict bigint and the third a strict int (an
optional sign then ASCII digits, in range); extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weir.functions.text import epoch_seconds_to_timestamp
from weir.functions.parsing import SENSOR_LINE_SCHEMA, parse_fields, parse_valid
from weir.operators import lateness as late
from weir.operators.transforms import route
from weir.sinks.kafka import kafka_records
from weir.sources.tables import read_table

def lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_lines")


def parsed_lines(df: DataFrame) -> DataFrame:
    """Every line with ``sensor_id``, ``ts``, ``vc`` and ``_reason`` (null when valid)."""
    return parse_fields(df, "line", SENSOR_LINE_SCHEMA)


def sensor_line_parse(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings from the well-formed lines; the rest go to :func:`sensor_line_rejects`."""
    return parse_valid(lines(spark, base), "line", SENSOR_LINE_SCHEMA).select("seq", "arrival", "sensor_id", "ts", "vc")


def sensor_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine: every line that does not parse, with the first reason it fails."""
    p = parsed_lines(lines(spark, base))
    return p.where(F.col("_reason").isNotNull()).select("seq", "arrival", "line", F.col("_reason").alias("reason"))


def ingest_lines(df: DataFrame, good_path: str, reject_path: str, mode: str = "append") -> None:
    """Validate every line once and write typed readings and quarantined lines as two tables."""
    p = parsed_lines(df).persist()
    try:
        p.where(F.col("_reason").isNull()).select("seq", "arrival", "sensor_id", "ts", "vc").write.mode(mode).parquet(good_path)
        p.where(F.col("_reason").isNotNull()).select(
            "seq", "arrival", "line", F.col("_reason").alias("reason")
        ).write.mode(mode).parquet(reject_path)
    finally:
        p.unpersist()


def ingest_lines_stream(stream: DataFrame, good_path: str, reject_path: str):
    """A stream writer that validates each micro-batch's lines once and writes typed
    readings and quarantined lines under ``batch_id=<id>``, replacing its own folder on a
    replay so a restart neither loses nor repeats rows.  Read either table back with
    ``spark.read.parquet``."""

    def _write(batch: DataFrame, batch_id: int) -> None:
        ingest_lines(batch, f"{good_path}/batch_id={batch_id}", f"{reject_path}/batch_id={batch_id}", mode="overwrite")

    return stream.writeStream.foreachBatch(_write)


_FIELDS = "string_split(line, ',')"
_OK = "(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS {t}) IS NOT NULL)"
_VALID = (
    f"len({_FIELDS}) >= 3 AND "
    + _OK.format(f=f"{_FIELDS}[2]", t="BIGINT")
    + " AND "
    + _OK.format(f=f"{_FIELDS}[3]", t="INTEGER")
)

SENSOR_LINE_PARSE_SQL = f"""
SELECT seq, arrival, {_FIELDS}[1] AS sensor_id, CAST({_FIELDS}[2] AS BIGINT) AS ts, CAST({_FIELDS}[3] AS INTEGER) AS vc
FROM sensor_lines WHERE {_VALID}
"""

SENSOR_LINE_REJECTS_SQL = f"""
SELECT seq, arrival, line,
       CASE WHEN len({_FIELDS}) < 3 THEN 'too_few_fields'
            WHEN NOT {_OK.format(f=f"{_FIELDS}[2]", t="BIGINT")} THEN 'bad_ts'
            ELSE 'bad_vc' END AS reason
FROM sensor_lines WHERE NOT ({_VALID})
"""


KEY_TS_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("ts", T.IntegerType())])


def delimited_line_parse(spark: SparkSession, base: str, schema: T.StructType = KEY_TS_SCHEMA) -> DataFrame:
    """Parse lines against a caller-given schema, here ``key string, ts int``."""
    return parse_valid(lines(spark, base), "line", schema).select("seq", *schema.fieldNames())


DELIMITED_LINE_PARSE_SQL = f"""
SELECT seq, {_FIELDS}[1] AS key, CAST({_FIELDS}[2] AS INTEGER) AS ts
FROM sensor_lines WHERE len({_FIELDS}) >= 2 AND {_OK.format(f=f"{_FIELDS}[2]", t="INTEGER")}
"""


def sensor_side_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings tagged with their output: ``s1``, ``s2`` or ``main``.

    One pass tags every row; :func:`weir.sinks.files.write_routes` writes the three outputs
    at once as separate folders, or :func:`weir.operators.transforms.split_routes` takes
    them apart as frames.
    """
    typed = sensor_line_parse(spark, base)
    tagged = route(typed, [("s1", F.col("sensor_id") == "s1"), ("s2", F.col("sensor_id") == "s2")])
    return tagged.select("route", "seq", "sensor_id", "ts", "vc")


SENSOR_SIDE_OUTPUTS_SQL = f"""
WITH t AS ({SENSOR_LINE_PARSE_SQL})
SELECT CASE WHEN sensor_id = 's1' THEN 's1' WHEN sensor_id = 's2' THEN 's2' ELSE 'main' END AS route,
       seq, sensor_id, ts, vc FROM t
"""


def _late_classified(spark: SparkSession, base: str) -> DataFrame:
    typed = sensor_line_parse(spark, base)
    collapsed = late.collapse_copies(typed, ["seq", "arrival", "sensor_id", "ts", "vc"])
    return late.classify(collapsed, "ts", "arrival", [F.col("seq")], 10, 3, 2, width_us=late.arrival_block_width(typed))


def sensor_late_window_from_lines(spark: SparkSession, base: str) -> DataFrame:
    """The whole lateness job from raw lines: parse, window per sensor by event time (10 s,
    3 s delay), fire again for rows within 2 s of allowed lateness; one row per firing."""
    c = _late_classified(spark, base)
    f = late.firings(c, ["sensor_id"], [F.col("arrival"), F.col("seq")], ids="seq")
    return f.select(
        "sensor_id",
        epoch_seconds_to_timestamp("start_s").alias("window_start"),
        epoch_seconds_to_timestamp("end_s").alias("window_end"),
        "revision", "row_count", F.col("ids").alias("seqs"),
    )


def sensor_late_lines(spark: SparkSession, base: str) -> DataFrame:
    """The late output of :func:`sensor_late_window_from_lines`: its too-late rows, each with the largest
    event time that arrived before it."""
    c = _late_classified(spark, base).where(F.col("class") == late.TOO_LATE)
    return late.expand_copies(c).select("seq", "arrival", "sensor_id", "ts", "vc", F.col("prior_max").alias("max_ts"))


SENSOR_LATE_WINDOW_FROM_LINES_SQL = f"""
WITH r AS ({SENSOR_LINE_PARSE_SQL}),
c AS (SELECT *, CAST(floor(ts / 10.0) * 10 AS BIGINT) AS s,
             max(ts) OVER (ORDER BY arrival, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM r),
k AS (SELECT *, CASE WHEN m IS NULL OR m < s + 13 THEN 'on_time' WHEN m < s + 15 THEN 'revision'
                     ELSE 'too_late' END AS class FROM c),
base AS (SELECT sensor_id, s, count(*) AS n0, list(seq) AS ids0 FROM k WHERE class = 'on_time' GROUP BY sensor_id, s),
rev AS (SELECT sensor_id, s, row_number() OVER (PARTITION BY sensor_id, s ORDER BY arrival, seq) AS kth,
               list(seq) OVER (PARTITION BY sensor_id, s ORDER BY arrival, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ids
        FROM k WHERE class = 'revision')
SELECT sensor_id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, CAST(0 AS INTEGER) AS revision,
       n0 AS row_count, list_sort(ids0) AS seqs FROM base
UNION ALL
SELECT rev.sensor_id, to_timestamp(rev.s), to_timestamp(rev.s + 10), CAST(kth AS INTEGER), coalesce(n0, 0) + kth,
       list_sort(list_concat(coalesce(ids0, []), ids))
FROM rev LEFT JOIN base ON rev.sensor_id = base.sensor_id AND rev.s = base.s
"""

SENSOR_LATE_LINES_SQL = f"""
WITH d AS (SELECT *, count(*) AS n FROM ({SENSOR_LINE_PARSE_SQL}) GROUP BY ALL),
c AS (SELECT *, max(ts) OVER (ORDER BY arrival, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_ts FROM d)
SELECT seq, arrival, sensor_id, ts, vc, max_ts FROM (SELECT *, unnest(range(n)) FROM c)
WHERE max_ts >= floor(ts / 10.0) * 10 + 15
"""


# ------------------------------------------------------------------ sink records

def sensor_jdbc_load(spark: SparkSession, base: str) -> DataFrame:
    """The rows a load of valid lines inserts into table ``ws``: id, ts, vc by position."""
    return sensor_line_parse(spark, base).select(F.col("sensor_id").alias("id"), "ts", "vc")


SENSOR_JDBC_LOAD_SQL = f"""
SELECT {_FIELDS}[1] AS id, CAST({_FIELDS}[2] AS BIGINT) AS ts, CAST({_FIELDS}[3] AS INTEGER) AS vc
FROM sensor_lines WHERE {_VALID}
"""

SENSOR_TOPIC = "sensor-lines"


def sensor_kafka_values(spark: SparkSession, base: str, topic: str = SENSOR_TOPIC) -> DataFrame:
    """Topic records for every raw line: no key, the line's UTF-8 bytes as value."""
    return kafka_records(lines(spark, base), "line", topic, key=None)


SENSOR_KAFKA_VALUES_SQL = f"""
SELECT '{SENSOR_TOPIC}' AS topic, CAST(NULL AS BLOB) AS key, encode(line) AS value FROM sensor_lines
"""


def sensor_kafka_keyed(spark: SparkSession, base: str, topic: str = SENSOR_TOPIC) -> DataFrame:
    """Topic records for every raw line, keyed by the text before its first comma."""
    return kafka_records(lines(spark, base), "line", topic, key=F.substring_index(F.col("line"), ",", 1))


SENSOR_KAFKA_KEYED_SQL = f"""
SELECT '{SENSOR_TOPIC}' AS topic, encode(split_part(line, ',', 1)) AS key, encode(line) AS value FROM sensor_lines
"""
