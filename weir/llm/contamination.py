"""Finds benchmark questions in documents, also with other numbers, names and units.

Both sides become templates: numbers, units after a number, and names are replaced with typed
slots. Windows of template words are matched by hash. Where a question has slots, the values that
a document puts there must be consistent: one value of the question stands for one value throughout.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm.storage import saved
from weir.llm.words import with_window_hashes

WINDOW = 5
#: Questions of fewer words than a window are searched for as a whole, but not below this number.
SHORTEST = 3
PERCENT = 80
BROADCAST_ROWS = 1_000_000

#: A number, a word or a unit sign.
BARE_TOKEN = r"(?:[0-9]++(?:[.,:/][0-9]++)*+|\p{L}++|[%€$£°])"
#: The same with the end of the sentence or line before it, if any.
TOKEN = r"(?:[.!?:\n]\s*+)?" + BARE_TOKEN
BREAK = " \t\n\x0b\x0c\r"
SENTENCE_END = ".!?:" + BREAK
#: One line feed may only wrap a sentence; an empty line ends it.
AFTER_SENTENCE = r"^(?:[.!?:]|\n\s*\n)"
UNITS = (
    "mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "ms", "hz", "w", "kw", "v", "a", "j", "pa",
    "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "ounce", "ounces", "pound", "pounds", "lb",
    "meter", "meters", "metre", "metres", "liter", "liters", "litre", "litres", "gram", "grams", "ton", "tons",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months",
    "year", "years", "dollar", "dollars", "euro", "euros", "cent", "cents", "percent", "degrees", "%", "€", "$", "£", "°",
)
NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
#: What a token can be besides a number or unit.
WORD, WORD_OR_NAME, ONLY_NAME = 0, 1, 2


def _is_number(word: Column) -> Column:
    return (word >= "0") & (word < ":")


def _value(token: Column) -> Column:
    return F.lower(F.ltrim(token, F.lit(SENTENCE_END)))


def _template(tokens: str) -> Column:
    """One word or slot for each token. Names stay words."""

    def typed(word: Column, i: Column) -> Column:
        lower, bare = F.lower(F.ltrim(word, F.lit(BREAK))), F.ltrim(word, F.lit(SENTENCE_END))
        before = F.coalesce(F.get(tokens, i - 1), F.lit(""))
        after_number = _is_number(F.substring(before, -1, 1))
        return (
            F.when(_is_number(word), F.lit(NUMBER))
            .when(lower.isin(*UNITS) & after_number, F.lit(UNIT))
            .when(word < "A", F.when(_is_number(bare), F.lit(NUMBER)).otherwise(F.lower(bare)))
            .otherwise(lower)
        )

    return F.transform(tokens, typed)


def _is_capitalised(token: Column) -> Column:
    bare = F.ltrim(token, F.lit(SENTENCE_END))
    rest = F.substring(bare, 2, 1_000_000)
    return (bare != F.lower(bare)) & (rest != "") & (rest == F.lower(rest))


def names_in_document(tokens: str) -> Column:
    """A capitalised word is a name; one that begins a sentence or line may also be a word."""

    def kind(token: Column, i: Column) -> Column:
        return F.when(~_is_capitalised(token), WORD).when((i == 0) | (token < "A"), WORD_OR_NAME).otherwise(ONLY_NAME)

    return F.transform(tokens, kind)


def names_in_question(tokens: str) -> Column:
    """A word capitalised in mid-sentence is a name throughout; others that begin a sentence may be names or words.

    Where all words are capitalised, none is a name.
    """
    inside = F.filter(tokens, lambda token, i: _is_capitalised(token) & (i > 0) & ~token.rlike(AFTER_SENTENCE))
    telling = F.exists(tokens, lambda token: ~_is_capitalised(token) & (_value(token) >= "a"))
    names = F.transform(inside, _value)

    def kind(token: Column) -> Column:
        return F.when(~_is_capitalised(token) | ~telling, WORD).when(F.array_contains(names, _value(token)), ONLY_NAME).otherwise(WORD_OR_NAME)

    return F.transform(tokens, kind)


def _pairs(left: Column, right: Column) -> Column:
    """A hash for each element of ``left`` with each of ``right``."""
    return F.flatten(F.transform(left, lambda a: F.transform(right, lambda b: F.xxhash64(a, b))))


def _with_names(window: Column, i: Column) -> Column:
    """The hash of the window at ``i``, and one for each way to read its capitalised words as names."""

    def readings(at: Column) -> Column:
        word, kind, name = F.get("hashes", at), F.get("kinds", at), F.xxhash64(F.lit(NAME))
        return F.when(kind == WORD, F.array(word)).when(kind == ONLY_NAME, F.array(name)).otherwise(F.array(word, name))

    found = reduce(_pairs, [readings(i + k) for k in range(WINDOW)])
    has_names = F.exists(F.slice("kinds", i + 1, F.lit(WINDOW)), lambda kind: kind != WORD)
    return F.when(has_names, F.concat(F.array(window), found)).otherwise(F.array(window))


def templates(rows: DataFrame, names: Callable[[str], Column], *keys: str) -> DataFrame:
    """Adds tokens and windows (a hash for each WINDOW template words, with names as words) to the keys of rows with a text.

    ``_with_names`` gives the other hashes of a window that has names.
    Unfold them with an outer explode: the filter that Spark derives from an inner one would
    compute them again, for every token.
    """
    out = rows.select(*keys, F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(TOKEN), F.lit(0)).alias("tokens"))
    out = out.withColumns({"hashes": F.transform(_template("tokens"), lambda w: F.xxhash64(w)), "kinds": names("tokens")})
    unit = F.xxhash64(F.lit(UNIT))
    out = out.withColumn("kinds", F.zip_with("kinds", "hashes", lambda kind, word: F.when(word == unit, WORD).otherwise(kind)))
    return with_window_hashes(out, "hashes", WINDOW, "windows")


def _outline(value: Column) -> Column:
    """The hash of a lower-cased token, the same for all numbers and for all words that can be units."""
    number, unit = F.xxhash64(F.lit(NUMBER)), F.xxhash64(F.lit(UNIT))
    return F.when(_is_number(value), number).when(value.isin(*UNITS), unit).otherwise(F.xxhash64(value))


def _question_outlines(items: DataFrame) -> DataFrame:
    """Outlines of the questions' windows, with any of their tokens read as names."""
    words = items.select(F.transform("tokens", lambda t: F.array(_outline(_value(t)), F.xxhash64(F.lit(NAME)))).alias("words"))

    def window(i: Column) -> Column:
        a, b, c, d, e = (F.get("words", i + k) for k in range(WINDOW))
        return _pairs(_pairs(_pairs(a, b), _pairs(c, d)), e)  # in the order of with_window_hashes

    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW))
    return words.select(F.explode(F.flatten(F.transform(starts, window))).alias("outline")).distinct()


def _places_of(keyed: DataFrame, outlines: DataFrame) -> DataFrame:
    """Where texts have one of the outlines, with capitalised words as names: text_key, places.

    No other window can match a question. This takes one short look at each token, so that not all
    readings of all windows have to be tried.
    """

    def outline(token: Column) -> Column:
        lower = F.lower(token)
        named = F.when(_is_capitalised(token), F.xxhash64(F.lit(NAME))).otherwise(_outline(lower))
        return F.when(token == lower, _outline(token)).otherwise(named)

    tokens = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(BARE_TOKEN), F.lit(0))
    rows = with_window_hashes(keyed.select("text_key", F.transform(tokens, outline).alias("words")), "words", WINDOW, "windows")
    rows = rows.select("text_key", F.posexplode_outer("windows").alias("p", "outline"))
    return rows.join(F.broadcast(outlines), "outline", "left_semi").groupBy("text_key").agg(F.collect_set("p").alias("places"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id) where a document has at least PERCENT % of a question's windows.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are not read.
    A window is found if it matches with its names as slots or, in any case of letters, as words.
    ``share`` is the percentage found, ``text_key`` a hash of the text, ``reworded`` tells that some slot has another value than the question.
    A question of SHORTEST to WINDOW - 1 words is found if it stands in the document as it is, but for case. Missing texts,
    shorter questions and windows of slots alone match nothing.
    Repeated rows give one pair for each text; a document or question without an id is reported with a missing one.
    Questions that share an item_id are searched for one by one, and each one found gives a row.
    """
    slots = [F.xxhash64(F.lit(s)) for s in (NUMBER, UNIT)]
    asked = benchmark.select("item_id", "text", F.xxhash64("text").alias("question"))
    ids = saved(asked.select("item_id", "question").distinct(), "question-ids")
    items = templates(asked.dropDuplicates(["question"]), names_in_question, "question")
    items = items.withColumn("is_slot", F.zip_with("hashes", "kinds", lambda h, kind: h.isin(*slots) | (kind != WORD)))
    questions = items.select("question", F.posexplode_outer(F.transform("windows", _with_names)).alias("q", "forms"), "is_slot")
    questions = questions.select("question", "q", F.explode_outer("forms").alias("window"), "is_slot")
    worded = F.exists(F.slice("is_slot", F.col("q") + 1, F.lit(WINDOW)), lambda s: ~s)
    questions = saved(questions.where(worded).select("question", "q", "window"), "question-windows")
    sizes = questions.groupBy("question").agg(F.countDistinct("q").alias("size"))
    small = questions.count() <= BROADCAST_ROWS
    lookup = F.broadcast(questions) if small else questions

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    outlines = saved(_question_outlines(items), "question-outlines")
    if outlines.count() <= BROADCAST_ROWS:
        places = saved(_places_of(keyed, outlines), "outline-places")
        near = keyed.join(F.broadcast(places) if places.count() <= BROADCAST_ROWS else places, "text_key")
        windows = templates(near, names_in_document, "doc_id", "text_key", "places")
    else:
        windows = templates(keyed, names_in_document, "doc_id", "text_key").withColumn("places", F.transform("windows", lambda _, p: p))
    forms = F.transform("places", lambda p: F.struct(p.alias("p"), _with_names(F.get("windows", p), p).alias("forms")))
    windows = windows.select("doc_id", "text_key", F.explode_outer(forms).alias("x"))
    windows = windows.select("doc_id", "text_key", "x.p", F.explode_outer("x.forms").alias("window"))
    hits = windows.join(lookup, "window").select("doc_id", "text_key", "question", "p", "q", (F.col("p") - F.col("q")).alias("shift"))
    hits = saved(hits.distinct(), "window-hits")
    pair = ["text_key", "question"]

    def covering(found: DataFrame) -> DataFrame:
        share = found.groupBy("doc_id", *pair).agg(F.countDistinct("q").alias("n")).join(F.broadcast(sizes) if small else sizes, "question")
        return share.withColumn("share", 100 * F.col("n") / F.col("size")).where(F.col("share") >= PERCENT)

    likely = covering(hits).select(*pair).distinct()
    hits = saved(hits.join(likely, pair, "left_semi"), "likely-hits")
    values = _slot_values(keyed, items, hits)
    judged = values.groupBy(*pair, "shift", "asked").agg(F.countDistinct("given").alias("n"), F.max(F.col("given") != F.col("asked")).alias("other"))
    judged = judged.groupBy(*pair, "shift").agg(F.max("n").alias("n"), F.max("other").alias("other"))
    checked = hits.join(judged, [*pair, "shift"], "left").where(F.coalesce("n", F.lit(1)) == 1)
    other = checked.groupBy(*pair).agg(F.coalesce(F.max("other"), F.lit(False)).alias("reworded"))
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
    leaks = covering(checked).join(other, pair)
    short = _short_questions(keyed, items)
    leaks = leaks if short is None else leaks.unionByName(short, allowMissingColumns=True)
    return leaks.join(ids, "question").select("doc_id", "item_id", "share", "reworded", "text_key")


def _short_questions(keyed: DataFrame, items: DataFrame) -> DataFrame | None:
    """Documents with a whole question that is shorter than a window; None, without a look at them, if there is no such question."""
    short = items.select("question", F.transform("tokens", _value).alias("words")).where(F.size("words").between(SHORTEST, WINDOW - 1))
    short = saved(short.select("question", F.size("words").alias("size"), F.xxhash64("words").alias("window")), "short-questions")
    sizes = [r["size"] for r in short.select("size").distinct().collect()]
    if not sizes:
        return None
    words = F.transform(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0)), _value)
    rows = keyed.where("text is not null").select("doc_id", "text_key", words.alias("words"))

    def windows(size: int) -> Column:
        starts = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.size("words") - size + 1))
        found = F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, F.lit(size))))
        return F.coalesce(found, F.array().cast("array<bigint>"))

    rows = rows.select("doc_id", "text_key", F.explode_outer(F.array_distinct(F.concat(*map(windows, sizes)))).alias("window"))
    small = short.count() <= BROADCAST_ROWS
    found = rows.join(F.broadcast(short) if small else short, "window").select("doc_id", "text_key", "question").distinct()
    return found.withColumns({"share": F.lit(100.0), "reworded": F.lit(False)})


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text isn't among the leaks."""
    texts = saved(leaks.select(F.col("text_key").alias("leaked_text")).distinct(), "leaked-texts")
    texts = F.broadcast(texts) if texts.count() <= BROADCAST_ROWS else texts
    return docs.join(texts, F.xxhash64("text") == F.col("leaked_text"), "left_anti")


def _slot_values(keyed: DataFrame, items: DataFrame, hits: DataFrame) -> DataFrame:
    """What questions and documents have in the same slot: text_key, question, shift, asked, given."""
    places = F.explode(F.sequence(F.lit(0), F.lit(WINDOW - 1)))
    places = hits.select("text_key", "question", "shift", "q", places.alias("i")).withColumn("q", F.col("q") + F.col("i"))
    slots = items.select("question", F.posexplode_outer(F.arrays_zip("tokens", "is_slot")).alias("q", "x")).where("x.is_slot")
    slots = slots.select("question", "q", _value(F.col("x.tokens")).alias("asked"))
    asked = places.drop("i").distinct().join(slots, ["question", "q"]).withColumn("p", F.col("q") + F.col("shift"))
    asked = saved(asked, "question-slots")
    needed = asked.select("text_key").distinct()
    needed = F.broadcast(needed) if needed.count() <= BROADCAST_ROWS else needed
    texts = keyed.join(needed, "text_key", "left_semi").dropDuplicates(["text_key"])
    tokens = F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))
    given = texts.select("text_key", F.posexplode_outer(tokens).alias("p", "token")).withColumn("given", _value(F.col("token")))
    return asked.join(given, ["text_key", "p"]).select("text_key", "question", "shift", "asked", "given")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain questions of the benchmark."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
