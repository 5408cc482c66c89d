"""Jobs over ``left_marks`` and ``right_marks``: two keyed streams of timed marks.

Keys are case-sensitive and null keys never join.  Left rows equal in ``mark_id`` are
exact redelivered copies; each copy pairs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.operators import lateness as late
from weir.operators.joins import full_history_join, interval_join, window_join
from weir.operators.scan import segmented_scan, with_blocks
from weir.operators.transforms import connect_map, union_all
from weir.session import checkpoint_root
from weir.sources.tables import read_table

JOIN_DELAY_SECONDS = 3


def _left(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "left_marks")


def _right(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "right_marks")


def _left_side(df: DataFrame) -> DataFrame:
    return df.select("key", F.col("mark_id").alias("left_id"), F.col("ts").alias("left_ts"))


def _right_side(df: DataFrame) -> DataFrame:
    return df.select("key", F.col("mark_id").alias("right_id"), F.col("ts").alias("right_ts"), "v")


def marks_window_join(spark: SparkSession, base: str, size: int = 5) -> DataFrame:
    """Left and right marks of the same key in the same 5 s tumbling event-time window."""
    j = window_join(_left_side(_left(spark, base)), _right_side(_right(spark, base)), "key", "left_ts", "right_ts", size)
    return j.select("key", "left_id", "right_id", "left_ts", "right_ts", "window_start")


MARKS_WINDOW_JOIN_SQL = """
SELECT l.key, l.mark_id AS left_id, r.mark_id AS right_id, l.ts AS left_ts, r.ts AS right_ts,
       to_timestamp(CAST(floor(l.ts / 5.0) * 5 AS BIGINT)) AS window_start
FROM left_marks l JOIN right_marks r ON l.key = r.key AND floor(l.ts / 5.0) = floor(r.ts / 5.0)
"""


def marks_interval_join(spark: SparkSession, base: str, lower: int = -2, upper: int = 2) -> DataFrame:
    """Each left mark with every right mark of its key within ``[lower, upper]`` seconds."""
    j = interval_join(_left_side(_left(spark, base)), _right_side(_right(spark, base)), "key", "left_ts", "right_ts", lower, upper)
    return j.select("key", "left_id", "right_id", "left_ts", "right_ts", "v")


MARKS_INTERVAL_JOIN_SQL = """
SELECT l.key, l.mark_id AS left_id, r.mark_id AS right_id, l.ts AS left_ts, r.ts AS right_ts, r.v
FROM left_marks l JOIN right_marks r ON l.key = r.key AND r.ts BETWEEN l.ts - 2 AND l.ts + 2
"""


def marks_connect_join(spark: SparkSession, base: str) -> DataFrame:
    """Every left and right pair with the same key over all history, each once."""
    j = full_history_join(_left_side(_left(spark, base)), _right_side(_right(spark, base)), "key")
    return j.select("key", "left_id", "right_id", "left_ts", "right_ts", "v")


MARKS_CONNECT_JOIN_SQL = """
SELECT l.key, l.mark_id AS left_id, r.mark_id AS right_id, l.ts AS left_ts, r.ts AS right_ts, r.v
FROM left_marks l JOIN right_marks r ON l.key = r.key
"""


def marks_union_all(spark: SparkSession, base: str) -> DataFrame:
    """Both mark streams as one stream of key and time, duplicates kept."""
    return union_all([_left(spark, base).select("key", "ts"), _right(spark, base).select("key", "ts")])


MARKS_UNION_ALL_SQL = """
SELECT key, ts FROM left_marks UNION ALL SELECT key, ts FROM right_marks
"""


def marks_connect_co_map(spark: SparkSession, base: str) -> DataFrame:
    """Left marks mapped to their time as text, right marks to their key, merged."""
    return connect_map(_left(spark, base), _right(spark, base), F.col("ts").cast("string"), F.col("key"))


MARKS_CONNECT_CO_MAP_SQL = """
SELECT CAST(ts AS VARCHAR) AS value FROM left_marks UNION ALL SELECT key FROM right_marks
"""


def _two_sided_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Both sides in one arrival order (left before right on ties), with each side's watermark."""
    l = _left(spark, base).where(F.col("key").isNotNull()).select(
        F.lit(0).alias("side"), "mark_id", "key", "ts", "arrival", F.lit(None).cast("int").alias("v")
    )
    r = _right(spark, base).where(F.col("key").isNotNull()).select(F.lit(1).alias("side"), "mark_id", "key", "ts", "arrival", "v")
    both = l.unionByName(r)
    u = late.collapse_copies(both, ["side", "mark_id", "key", "ts", "arrival", "v"])
    u, blocks = with_blocks(u, [], F.unix_micros("arrival"), width_us=late.arrival_block_width(both))
    m = segmented_scan(
        u, [], [F.col("arrival"), F.col("side"), F.col("mark_id")],
        blocks,
        {"m_left": ("max", F.when(F.col("side") == 0, F.col("ts"))), "m_right": ("max", F.when(F.col("side") == 1, F.col("ts")))},
        inclusive=False,
    )
    d = JOIN_DELAY_SECONDS
    is_late = (
        F.col("m_left").isNotNull() & F.col("m_right").isNotNull()
        & (F.col("ts") < F.col("m_left") - d) & (F.col("ts") < F.col("m_right") - d)
    )
    return m.withColumn("late", is_late)


def marks_interval_join_late(spark: SparkSession, base: str, lower: int = -2, upper: int = 2) -> DataFrame:
    """Interval join with a 3 s out-of-order delay on both sides.

    A row is late when its own time is behind both sides' watermarks; late rows go to
    ``left_late`` / ``right_late`` unjoined, the others are paired into ``matched``.
    """
    # The tagged rows feed three branches (late rows, and both sides of the join), so
    # they are computed once and checkpointed to the shared checkpoint folder.
    checkpoint_root(spark)
    t = _two_sided_lateness(spark, base).checkpoint(eager=True)
    null_id = F.lit(None).cast("bigint")
    left = F.col("side") == 0
    late_rows = late.expand_copies(t.where(F.col("late"))).select(
        F.when(left, F.lit("left_late")).otherwise(F.lit("right_late")).alias("output"), "key",
        F.when(left, F.col("mark_id")).otherwise(null_id).alias("left_id"),
        F.when(left, null_id).otherwise(F.col("mark_id")).alias("right_id"),
        F.when(left, F.col("ts")).otherwise(null_id).alias("left_ts"),
        F.when(left, null_id).otherwise(F.col("ts")).alias("right_ts"),
    )
    ok = t.where(~F.col("late"))
    lk = ok.where(left).select("key", F.col("mark_id").alias("left_id"), F.col("ts").alias("left_ts"), "copies")
    rk = ok.where(~left).select("key", F.col("mark_id").alias("right_id"), F.col("ts").alias("right_ts"),
                                F.col("copies").alias("__rc"))
    pairs = interval_join(lk, rk, "key", "left_ts", "right_ts", lower, upper)
    pairs = pairs.withColumn("copies", F.col("copies") * F.col("__rc"))
    matched = late.expand_copies(pairs).select(
        F.lit("matched").alias("output"), "key", "left_id", "right_id", "left_ts", "right_ts"
    )
    return late_rows.unionByName(matched)


def marks_interval_join_late_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The three outputs of :func:`marks_interval_join_late` as separate frames."""
    tagged = marks_interval_join_late(spark, base)
    return {name: tagged.where(F.col("output") == name) for name in ("matched", "left_late", "right_late")}


MARKS_INTERVAL_JOIN_LATE_SQL = """
WITH u AS (SELECT 0 AS side, mark_id, key, ts, arrival FROM left_marks WHERE key IS NOT NULL
           UNION ALL SELECT 1, mark_id, key, ts, arrival FROM right_marks WHERE key IS NOT NULL),
d AS (SELECT DISTINCT side, mark_id, key, ts, arrival FROM u),
m AS (SELECT side, mark_id, arrival,
             max(CASE WHEN side = 0 THEN ts END) OVER w AS ml, max(CASE WHEN side = 1 THEN ts END) OVER w AS mr
      FROM d WINDOW w AS (ORDER BY arrival, side, mark_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
k AS (SELECT u.*, coalesce(ml IS NOT NULL AND mr IS NOT NULL AND u.ts < ml - 3 AND u.ts < mr - 3, false) AS late
      FROM u JOIN m ON u.side = m.side AND u.mark_id = m.mark_id AND u.arrival = m.arrival)
SELECT 'left_late' AS output, key, mark_id AS left_id, CAST(NULL AS BIGINT) AS right_id, ts AS left_ts,
       CAST(NULL AS BIGINT) AS right_ts FROM k WHERE side = 0 AND late
UNION ALL
SELECT 'right_late', key, NULL, mark_id, NULL, ts FROM k WHERE side = 1 AND late
UNION ALL
SELECT 'matched', l.key, l.mark_id, r.mark_id, l.ts, r.ts
FROM k l JOIN k r ON l.side = 0 AND r.side = 1 AND NOT l.late AND NOT r.late AND l.key = r.key
                  AND r.ts BETWEEN l.ts - 2 AND l.ts + 2
"""


def marks_reconciliation(spark: SparkSession, base: str, seconds: int = 2) -> DataFrame:
    """For every mark of either side, how many marks of the other side lie within two seconds, and the nearest one.

    Each pair is found once and counts for both its marks; marks without a partner or a key are kept.
    """
    left, right = _left(spark, base).dropDuplicates(["mark_id"]), _right(spark, base)
    nobody = F.lit(None).cast("struct<away: bigint, id: bigint, ts: bigint>")
    marks = [
        side.select(F.lit(name).alias("side"), "mark_id", "key", "ts", nobody.alias("partner"))
        for name, side in (("left", left), ("right", right))
    ]
    pairs = interval_join(_left_side(left), _right_side(right), "key", "left_ts", "right_ts", -seconds, seconds)
    away = F.abs(F.col("left_ts") - F.col("right_ts")).alias("away")

    def seen_from(name: str, other: str) -> Column:
        partner = F.struct(away, F.col(f"{other}_id").alias("id"), F.col(f"{other}_ts").alias("ts"))
        return F.struct(F.lit(name).alias("side"), F.col(f"{name}_id").alias("mark_id"), "key", F.col(f"{name}_ts").alias("ts"), partner.alias("partner"))

    both = pairs.select(F.explode(F.array(seen_from("left", "right"), seen_from("right", "left"))).alias("x")).select("x.*")
    found = marks[0].unionByName(marks[1]).unionByName(both).groupBy("side", "mark_id", "key", "ts")
    found = found.agg(F.count("partner").alias("partners"), F.min("partner").alias("nearest"))
    return found.select("side", "mark_id", "key", "ts", "partners", F.col("nearest.id").alias("nearest_id"), F.col("nearest.ts").alias("nearest_ts"))


MARKS_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT mark_id, key, ts FROM left_marks),
m AS (SELECT 'left' AS side, mark_id, key, ts FROM l UNION ALL SELECT 'right', mark_id, key, ts FROM right_marks)
SELECT a.side, a.mark_id, any_value(a.key) AS key, any_value(a.ts) AS ts, count(b.mark_id) AS partners,
       arg_min(b.mark_id, (abs(b.ts - a.ts), b.mark_id)) FILTER (b.mark_id IS NOT NULL) AS nearest_id,
       arg_min(b.ts, (abs(b.ts - a.ts), b.mark_id)) FILTER (b.mark_id IS NOT NULL) AS nearest_ts
FROM m a LEFT JOIN m b ON a.side <> b.side AND a.key = b.key AND abs(a.ts - b.ts) <= 2
GROUP BY a.side, a.mark_id
"""
