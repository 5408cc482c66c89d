"""Jobs over ``text_lines``: lines of text files, the input of word counting.

Words are split on each single U+0020 space (see :func:`weir.functions.text.split_words`):
case, Unicode form, punctuation and other white space are part of a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.functions.text import pair_text, split_words
from weir.operators.scan import in_small_tasks, segmented_scan, with_key_blocks
from weir.session import new_run_dir
from weir.sinks.files import read_lines, write_text_parts
from weir.sources.tables import read_table, read_table_stream
from weir.streaming.totals import latest_totals, start_keyed_totals

# Lines per block of a file in the running word count: a word with more occurrences than
# one task should sort is scanned in blocks of (file, line range).
LINES_PER_BLOCK = 4096


def text_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def tokens(df: DataFrame) -> DataFrame:
    """One row per word: ``file``, ``line_no``, ``pos`` (0-based) and ``word``."""
    return df.select("file", "line_no", F.posexplode(split_words(F.col("line"))).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def text_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every word of every line with its position."""
    return tokens(text_lines(spark, base))


_WORDS = "CASE WHEN regexp_full_match(line, ' +') THEN [] ELSE string_split(rtrim(line, ' '), ' ') END"

TEXT_TOKENS_SQL = f"""
WITH w AS (SELECT file, line_no, {_WORDS} AS words FROM text_lines)
SELECT file, line_no, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos, unnest(words) AS word FROM w
"""


def word_counts(df: DataFrame) -> DataFrame:
    """Occurrences per word; map-side partial counts keep hot words cheap."""
    return tokens(df).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_batch(spark: SparkSession, base: str) -> DataFrame:
    """How often each word occurs over all lines, one final row per word."""
    return word_counts(text_lines(spark, base))


WORD_COUNT_BATCH_SQL = f"""
WITH t AS ({TEXT_TOKENS_SQL}) SELECT word, count(*) AS cnt FROM t GROUP BY word
"""


def word_count_running(spark: SparkSession, base: str) -> DataFrame:
    """After every word, in (file, line, position) order, that word's count so far."""
    lines = text_lines(spark, base).select("file", "line_no", "line")
    words = lines.agg(F.sum(F.size(split_words(F.col("line"))))).first()[0] or 0
    # A line takes far less memory than its words, so lines are dealt to small tasks before they are split.
    t = tokens(in_small_tasks(lines, words, "file", "line_no"))
    order = [F.col("file"), F.col("line_no"), F.col("pos")]
    t, blocks = with_key_blocks(
        t, ["word"], [("__file", F.col("file")), ("__lines", F.floor(F.col("line_no") / LINES_PER_BLOCK).cast("bigint"))]
    )
    out = segmented_scan(t, ["word"], order, blocks, {"cnt": ("sum", F.lit(1).cast("bigint"))}, merge=True)
    return out.select("file", "line_no", "pos", "word", "cnt")


WORD_COUNT_RUNNING_SQL = f"""
WITH t AS ({TEXT_TOKENS_SQL})
SELECT file, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY file, line_no, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM t
"""


def word_count_to_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the final counts as ``(word,cnt)`` UTF-8 lines to ``sink-*.log`` files; return them read back."""
    folder = folder or new_run_dir(spark, "word-counts")
    counts = word_counts(text_lines(spark, base))
    write_text_parts(counts.select(pair_text(F.col("word"), F.col("cnt")).alias("line")), "line", folder,
                     prefix="sink", suffix=".log")
    return read_lines(spark, folder)


WORD_COUNT_TO_FILES_SQL = f"""
WITH c AS ({WORD_COUNT_BATCH_SQL}) SELECT '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS line FROM c
"""


def word_count_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Streaming word count with per-word totals in checkpointed state, stopped and restarted once."""
    folder = folder or new_run_dir(spark, "word-count-stream")
    stream = tokens(read_table_stream(spark, base, "text_lines"))
    start_keyed_totals(stream, ["word"], [F.count(F.lit(1)).alias("cnt")], f"{folder}/updates", f"{folder}/checkpoint")
    return latest_totals(spark, f"{folder}/updates", ["word"], ["cnt"])


WORD_COUNT_STREAM_SQL = WORD_COUNT_BATCH_SQL


def search_index(lines: DataFrame) -> DataFrame:
    """For every word and file that holds it: occurrences, lines with it, the first of them, and how strongly it marks the file."""
    words = F.array_sort(F.filter(split_words(F.col("line")), lambda w: w != ""))
    rows = lines.select("file", "line_no", words.alias("words"))
    # Equal words of a line stand side by side, so the first of each counts the line.
    marked = F.transform("words", lambda w, i: F.struct(w.alias("word"), ((i == 0) | (w != F.get("words", i - 1))).alias("first")))
    rows = rows.select("file", "line_no", F.inline(marked))
    found = rows.groupBy("word", "file").agg(
        F.count("*").alias("cnt"), F.count_if("first").alias("lines"), F.min("line_no").alias("first_line")
    )
    files = lines.select("file").distinct().count()
    spread = found.groupBy("word").agg(F.count("*").alias("holders"))
    weight = F.col("cnt") * F.log(F.lit(float(files)) / F.col("holders"))
    return found.join(spread, "word").select("word", "file", "cnt", "lines", "first_line", weight.alias("weight"))


def write_search_index(lines: DataFrame, folder: str) -> None:
    """Writes :func:`search_index` sorted by word, so that a search for one word reads only the files and row groups around it."""
    search_index(lines).repartitionByRange("word", "file").sortWithinPartitions("word", "file").write.parquet(folder)


def text_search_index(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The search index over all text files, read back from its table."""
    folder = f"{folder or new_run_dir(spark, 'search-index')}/words"
    write_search_index(text_lines(spark, base), folder)
    return spark.read.parquet(folder)


#: The same index; natural logarithms may differ in their last digit.
SEARCH_INDEX_STATEMENT = f"""
WITH t AS (SELECT file, line_no, line_id, unnest({_WORDS}) AS word FROM text_lines),
i AS (SELECT word, file, count(*) AS cnt, count(DISTINCT line_id) AS lines, min(line_no) AS first_line FROM t WHERE word != '' GROUP BY ALL)
SELECT word, file, cnt, lines, first_line,
       cnt * ln(CAST((SELECT count(DISTINCT file) FROM text_lines) AS DOUBLE) / count(*) OVER (PARTITION BY word)) AS weight
FROM i
"""


def read_text_folder_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Read a folder of text files as a bounded stream (every file once, then stop; no
    watermark) and return the lines received: ``file``, ``line_no``, ``line``."""
    from weir.sources.text import read_text_files_stream
    from weir.streaming.runner import stream_to_parquet

    work = work or new_run_dir(spark, "text-stream")
    stream_to_parquet(read_text_files_stream(spark, folder), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("file", "line_no", "line")


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Word counts straight from text files (one row per ``\\n``-separated line), with the
    same word rule as the table jobs; one final row per word."""
    from weir.sources.text import read_text

    lines = read_text(spark, path).select(F.lit("").alias("file"), F.lit(0).alias("line_no"), F.col("value").alias("line"))
    return word_counts(lines)
