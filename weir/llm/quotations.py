"""Links quoted passages to the messages they come from, and orders conversations by reply.

A line that begins with one or more ``>`` is quoted, once for each mark. Quoted passages are found
among the own text of earlier messages of the conversation: by hashes of whole lines, and where these
don't explain the whole passage, as after a mail client wrapped it anew, by hashes of word windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weir.llm.storage import saved
from weir.llm.words import with_window_hashes

MARKS = r"^(?:\s*+>)++"
#: Turns of a conversation are searched in blocks of so many, so a long one is shared among tasks.
BLOCK_TURNS = 1000
BROADCAST_ROWS = 1_000_000
PASSAGE = ["conv_id", "turn", "passage", "level"]


def _normal(line: Column) -> Column:
    """Lower-case words with single spaces between them."""
    return F.btrim(F.regexp_replace(F.lower(line), r"\s+", " "))


def _passages(messages: DataFrame, *columns: str) -> DataFrame:
    """The ``passages`` of each message: its runs of lines of one level, each with ``level`` and ``lines``."""
    rows = messages.select("conv_id", "turn", *columns, F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    level = F.transform("lines", lambda x: F.length(F.regexp_replace(F.regexp_extract(x, MARKS, 0), r"[^>]", "")))
    rows = rows.withColumn("levels", level)
    begins = F.transform("levels", lambda x, i: F.when((i == 0) | (x != F.get("levels", i - 1)), i))
    rows = rows.withColumn("begins", F.filter(begins, lambda i: i.isNotNull()))

    def passage(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("begins", k + 1), F.size("lines"))
        return F.struct(F.get("levels", start).alias("level"), F.slice("lines", start + 1, end - start).alias("lines"))

    return rows.select("conv_id", "turn", *columns, F.transform("begins", passage).alias("passages"))


def _each_passage(messages: DataFrame) -> DataFrame:
    """conv_id, turn, passage (its place among the message's passages), level and lines without marks."""
    rows = _passages(messages.where("conv_id is not null and turn is not null"))
    rows = rows.select("conv_id", "turn", F.posexplode_outer("passages").alias("passage", "x"))
    return rows.select(*PASSAGE[:3], "x.level", F.transform("x.lines", lambda x: F.regexp_replace(x, MARKS, "")).alias("lines"))


def lines_of(messages: DataFrame) -> DataFrame:
    """The hash of each line that has words, with its conv_id, turn, passage and level (0 if not quoted)."""
    out = _each_passage(messages).select(*PASSAGE, F.explode_outer(F.transform("lines", _normal)).alias("line"))
    return out.where("line != ''").withColumn("hash", F.xxhash64("line")).drop("line")


def windows_of(messages: DataFrame, wanted: DataFrame) -> DataFrame:
    """Hashes of three neighbouring words of the wanted quoted passages and of all own text, whatever their lines.

    A shorter quoted passage has one hash for all its words, so own text also has those of one and two words.
    """
    rows = _each_passage(messages).select(*PASSAGE, F.array_join("lines", " ").alias("text"))
    rows = rows.where("level = 0").unionByName(rows.where("level > 0").join(wanted, PASSAGE, "left_semi"))
    words = F.filter(F.split(_normal(F.col("text")), " "), lambda w: w != "")
    rows = rows.select(*PASSAGE, F.transform(words, lambda w: F.xxhash64(w)).alias("one"))
    rows = with_window_hashes(with_window_hashes(rows, "one", 2, "two"), "one", 3, "three")
    longest = F.when(F.size("one") > 2, F.col("three")).when(F.size("one") == 2, F.col("two")).otherwise(F.col("one"))
    hashes = F.when(F.col("level") == 0, F.concat("one", "two", "three")).otherwise(longest)
    return rows.select(*PASSAGE, F.explode_outer(hashes).alias("hash")).where("hash is not null")


def _origins(pieces: DataFrame) -> DataFrame:
    """For each quoted passage: how many pieces (lines or windows) it has, how many are known, and the best original.

    The latest earlier message with a piece counts for that piece; the message with most pieces of
    a passage, the latest if several, counts for the passage.
    """
    pieces = pieces.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    key = ["conv_id", "hash"]
    own = pieces.where("level = 0").groupBy(*key, "block", "turn").agg(F.lit(True).alias("own"))
    ends = own.groupBy(*key, "block").agg(F.max("turn").alias("last"))
    asked = pieces.where("level > 0").select(*key, "block", "turn").distinct()
    # The latest message in an earlier block, and the latest in the same one.
    both = ends.unionByName(asked.select(*key, "block").distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy(*key).orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    blocks = both.withColumn("far", F.max("last").over(earlier)).groupBy(*key, "block").agg(F.max("far").alias("far"))
    turns = own.unionByName(asked, allowMissingColumns=True)
    before = Window.partitionBy(*key, "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    near = turns.withColumn("near", F.max(F.when(F.col("own"), F.col("turn"))).over(before)).where("own is null")
    found = near.join(blocks, [*key, "block"]).select(*key, "turn", F.coalesce("near", "far").alias("original"))
    linked = pieces.where("level > 0").join(found, [*key, "turn"], "left")
    votes = linked.groupBy(*PASSAGE, "original").agg(F.count("*").alias("n"))
    known = F.col("original").isNotNull()
    best = F.max(F.when(known, F.struct("n", "original")))
    return votes.groupBy(*PASSAGE).agg(
        F.sum("n").alias("size"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("known"),
        best["n"].alias("n"), best["original"].alias("original"),
    )


def quoted_originals(messages: DataFrame) -> DataFrame:
    """For each quoted passage whose text is known: conv_id, turn, passage, level, and ``original``, the turn it comes from.

    ``whole`` tells whether every line or every word window of the passage stands in an earlier message. The original is the message that has all its lines, or else the one with most of its word windows if at
    least half of them are known, or else the one with most of its lines.
    """
    by_line = saved(_origins(saved(lines_of(messages), "message-lines")), "line-origins")
    unclear = by_line.where("n is null or n < size").select(*PASSAGE)
    talks = saved(unclear.select("conv_id").distinct(), "unclear-conversations")
    n = talks.count()
    if n == 0:
        return by_line.select(*PASSAGE, "original", F.lit(True).alias("whole"))
    talks = F.broadcast(talks) if n <= BROADCAST_ROWS else talks
    windows = saved(windows_of(messages.join(talks, "conv_id", "left_semi"), unclear), "message-windows")
    all_known = F.col("known") == F.col("size")
    by_window = _origins(windows).where("2 * known >= size")
    by_window = by_window.select(*PASSAGE, F.col("original").alias("by_window"), all_known.alias("all_windows"))
    whole = all_known | F.coalesce("all_windows", F.lit(False))
    both = by_line.join(by_window, PASSAGE, "left")
    both = both.select(*PASSAGE, F.coalesce("by_window", "original").alias("original"), whole.alias("whole"))
    return both.where("original is not null")


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Messages (conv_id, turn, role, text) without quotes, in reply order.

    ``reply_to`` is the turn that the last passage quoted once comes from, ``quoted`` lists all
    linked passages with their levels. Only passages that stand in an earlier message as a whole are taken out of
    the text; other lines that begin with ``>``, such as program output or quotes of unknown origin, stay as they are.

    Within a conversation, messages follow the order of the
    turn they reply to, or their own if to none, and then their own; so an original always
    precedes its replies. Missing texts are empty, repeated turns stay rows of their own, and messages
    without a conv_id or turn are linked with nothing. Other columns are not read.
    """
    links = quoted_originals(messages).groupBy("conv_id", "turn").agg(
        F.max(F.when(F.col("level") == 1, F.struct("passage", "original")))["original"].alias("reply_to"),
        F.array_sort(F.collect_list(F.struct("passage", "level", "original"))).alias("quoted"),
        F.collect_list(F.when(F.col("whole"), F.col("passage"))).alias("repeated"),
    )
    rows = messages.select("conv_id", "turn", "role", "text").join(links, ["conv_id", "turn"], "left")
    rows = _passages(rows, "role", "reply_to", "quoted", "repeated")
    repeated = F.coalesce("repeated", F.array().cast("array<int>"))
    own = F.array_except(F.sequence(F.lit(0), F.size("passages") - 1), repeated)
    text = F.array_join(F.transform(own, lambda i: F.array_join(F.get("passages", i)["lines"], "\n")), "\n")
    rows = rows.select("conv_id", "turn", "role", F.btrim(text, F.lit("\n")).alias("text"), "reply_to", "quoted")
    return rows.withColumn("follows", F.coalesce("reply_to", "turn")).orderBy("conv_id", "follows", "turn")
