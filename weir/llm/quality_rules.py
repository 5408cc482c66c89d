"""Quality rules as a ledger: each rule is evaluated once, policies are read off its bits.

The ledger holds the measurements of every document and a number with one bit for each rule
that the document fails. A policy is a set of rules, so a new version of it, or the effect of
leaving out one rule, needs bit operations on the ledger and never the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm.words import with_window_hashes, words_of

WINDOW = 8

#: A rule's place is its bit; append new rules, never reorder them.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

BASE = ("few_words", "repeated_windows")
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE,
    "v1": (*BASE, "symbols", "repeated_lines"),
    "v2": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def measured(docs: DataFrame) -> DataFrame:
    """Measurements of each document (doc_id, text); a missing text has no words or lines.

    Repeated rows are measured each for itself and other columns are not read. Everything is
    computed within the row, so a long text needs memory for its own words only.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    rows = docs.select("doc_id", text.alias("text")).withColumns({"words": words_of(F.col("text")), "lines": lines})
    rows = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    rows = with_window_hashes(rows, "hashes", WINDOW, "windows").drop("hashes")
    # Only texts in which some window occurs twice need the places of their windows.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(repeats, placed)).drop("windows")

    def twice(x: Column, i: Column) -> Column:
        before, after = F.get("placed", i - 1)["h"], F.get("placed", i + 1)["h"]
        return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(after == x["h"], F.lit(False))

    starts = F.sort_array(F.transform(F.filter("placed", twice), lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct(
            (i + WINDOW).alias("end"), (s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n")
        ),
        lambda s: s["n"].cast("long"),
    )
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("placed")


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements and ``failed``, a bit for each rule that the document fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measured(docs).withColumn("failed", reduce(Column.bitwiseOR, bits).cast("long"))


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and documents kept if it alone were left out.

    Ledger rows are first counted by their bits, of which there are few combinations.
    """
    own = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    counts = rows.groupBy(own.alias("bits")).agg(F.count("*").alias("docs"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[policy]])
    fails = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        counts.select("bits", "docs", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(fails, F.col("docs"))), F.lit(0)).alias("failing"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("docs"))), F.lit(0)).alias("only_this_rule"),
        )
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of all documents under the newest policy."""
    rows = ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.withColumns({"base_failed": ~passes("base"), "kept": passes("v2")})
