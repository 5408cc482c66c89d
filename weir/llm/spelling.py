"""Groups spelling variants: words that differ in one letter from a much more frequent word.

Two words that differ in one inserted, deleted or replaced letter agree in their first or in their second half,
so words are brought together by halves. Within such a block an index holds, for each position and letter, the
set of words that have the letter there, one bit for each word. Following a word letter by letter through these sets,
with positions shifted by an insertion or a deletion, finds all words with exactly one difference at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weir.llm.storage import prepare_workers, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What is no letter: all but A to Z, a to z and U+00C0 to U+00FF.
GAPS = "[^A-Za-zÀ-ÿ]+"
#: Words that are compared at once.
BLOCK = 2048
#: A word is taken for a variant of one that is at least so many times as frequent.
TIMES = 2


class LetterIndex:
    """Bit sets over ``words``, one for each (position, letter)."""

    def __init__(self, words: list[str]):
        self.size = len(words)
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        owner = np.repeat(np.arange(self.size), self.lengths)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.keys, row = np.unique(self._key(place, self._letters(words)), return_inverse=True)
        self.width = -(-self.size // 64)
        bits = np.zeros((len(self.keys) + 1, self.width), dtype=np.uint64)  # the last row stays empty
        np.bitwise_or.at(bits, (row, owner // 64), np.uint64(1) << (owner % 64).astype(np.uint64))
        self.bits = bits

    @staticmethod
    def _letters(words: list[str]) -> np.ndarray:
        return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)

    @staticmethod
    def _key(place: np.ndarray | int, letters: np.ndarray) -> np.ndarray:
        return (place << 21) + letters

    def _having(self, place: int, letters: np.ndarray) -> np.ndarray:
        """For each letter, the words that have it at ``place``."""
        keys = self._key(place, letters)
        row = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.bits[np.where((self.keys[row] == keys) & (place >= 0), row, len(self.keys))]

    def _of_length(self, n: int) -> np.ndarray:
        flags = np.zeros(self.width * 64, dtype=np.uint8)
        flags[: self.size] = self.lengths == n
        return np.packbits(flags, bitorder="little").view(np.uint64)

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(i, j) for each of ``words`` i and indexed word j that differ in exactly one letter. ``words`` have one length."""
        n = len(words[0])
        letters = self._letters(words).reshape(len(words), n)
        same = np.full((len(words), self.width), ~np.uint64(0))  # no difference so far
        replaced, longer, shorter = np.zeros_like(same), same, np.zeros_like(same)
        for i in range(n):
            here = self._having(i, letters[:, i])
            shorter = (shorter & self._having(i - 1, letters[:, i])) | same
            replaced = (replaced & here) | (same & ~here)
            same = same & here
            longer = (longer & self._having(i + 1, letters[:, i])) | same
        found = (replaced & self._of_length(n)) | (longer & self._of_length(n + 1)) | (shorter & self._of_length(n - 1))
        i, part = np.nonzero(found)
        hit, bit = np.nonzero(np.unpackbits(found[i, part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        return i[hit], part[hit] * 64 + bit


def lower_letters(word: Column) -> Column:
    """A to Z in lower case, other letters as they are."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for each run of letters in the texts, in lower case. Missing texts have none."""
    runs = docs.select("doc_id", F.explode(F.split("text", GAPS)).alias("word")).where("word != ''")
    return runs.select("doc_id", lower_letters(F.col("word")).alias("word"))


def vocabulary(words: DataFrame, least_letters: int = 5, least_uses: int = 3) -> DataFrame:
    """(word, n) for the words of a table with a row for each use, without short and rare ones."""
    long = words.where(F.length("word") >= least_letters)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_uses)


def _halves(word: Column) -> Column:
    """Keys of which two words share one if they differ in one letter.

    If the shorter of the two has m letters, they agree in the first m // 2 letters or in the last m - m // 2.
    """
    keys = []
    for m in (F.length(word), F.length(word) - 1):
        half = F.floor(m / 2).cast("int")
        keys.append(F.xxhash64(m, F.lit("first"), F.substring(word, F.lit(1), half)))
        keys.append(F.xxhash64(m, F.lit("last"), F.substring(word, F.length(word) - (m - half) + 1, m - half)))
    return F.array(*keys)


def _blocks(words: DataFrame) -> DataFrame:
    """(block, word, n, asks, listed): in each block, some words ask an index of those listed.

    Small groups of words with a common half are put together in one block. A group of more than BLOCK
    words is cut into parts, and each part asks each other one in a block of its own.
    """
    keyed = words.select("word", "n", F.explode(_halves(F.col("word"))).alias("key"))
    sizes = saved(keyed.groupBy("key").count().where("count > 1"), "half-word-groups")
    n_blocks = (sizes.agg(F.sum("count")).first()[0] or 0) // BLOCK + 1
    parts = F.ceil(F.col("count") / BLOCK).cast("int")
    rows = keyed.join(sizes, "key").withColumns({"parts": parts, "part": F.pmod(F.xxhash64("word"), parts).cast("int")})
    yes, no = F.lit(True), F.lit(False)

    def block(asking: Column, listing: Column) -> Column:
        return F.xxhash64("key", asking, listing)

    together = F.array(F.struct(F.pmod("key", F.lit(n_blocks)).alias("block"), yes.alias("asks"), yes.alias("listed")))
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    asking = F.transform(others, lambda i: F.struct(block(F.col("part"), i).alias("block"), yes.alias("asks"), no.alias("listed")))
    listing = F.transform(others, lambda i: F.struct(block(i, F.col("part")).alias("block"), no.alias("asks"), yes.alias("listed")))
    places = F.when(F.col("parts") == 1, together).otherwise(F.concat(asking, listing))
    return rows.select("word", "n", F.explode(places).alias("x")).select("x.*", "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n; each once) that differ in exactly one letter."""
    prepare_workers(words.sparkSession)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        listed = rows[rows["listed"]].drop_duplicates("word")
        asking = rows.loc[rows["asks"], "word"].drop_duplicates()
        found = []
        if len(listed):
            index = LetterIndex(listed["word"].tolist())
            for _, same_length in asking.groupby(asking.str.len()):
                i, j = index.near(same_length.tolist())
                near = listed.iloc[j]
                found.append(pd.DataFrame({"word": same_length.to_numpy()[i], "near": near["word"].to_numpy(), "near_n": near["n"].to_numpy()}))
        return pd.concat(found) if found else pd.DataFrame({"word": [], "near": [], "near_n": []})

    return _blocks(words).groupBy("block").applyInPandas(compare, "word string, near string, near_n long").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following forms ends. Each round doubles the steps taken."""
    now = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = saved(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        now = after.select("word", "root")
        if after.where("next is not null").isEmpty():
            return now


def spelling_variants(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n; each word once): form, root, n, n_near and form_n.

    Words are near if they differ in exactly one letter. The form is the most frequent near word, the first in
    code-point order on a tie, if it is at least twice as frequent as the word; else it is missing. root is
    the last word that forms lead to, or the word itself. An empty table gives no rows; rows without a word are left out.
    """
    words = saved(words.where("word is not null").select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.order") >= TIMES * F.col("n")
    rows = words.join(near, "word", "left").select(
        "word",
        F.when(enough, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("best.order")).alias("form_n"),
    )
    rows = saved(rows, "forms")
    last = roots(rows.where("form is not null"))
    return rows.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
