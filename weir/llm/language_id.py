"""Language of a text from unigram piece probabilities, summed over all ways to cut its words.

The pieces are a public tokenizer's vocabulary. Each language has its own piece probabilities,
learned by expectation maximisation; the probability of a word is the sum over every
segmentation of it into pieces, found with the forward algorithm.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm.samples import is_held_out, sample_by_value
from weir.llm.storage import prepare_workers

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 200
SAMPLE_TEXT_BYTES = 256 << 10
#: Longer words are scored in runs of so many letters, which keeps probabilities within floating point.
RUN = 32
LETTERS = re.compile(r"[^\W\d_]+")


def vocabulary(folder: str | None = None) -> dict[str, int]:
    """Lower-case pieces of letters, numbered from 1; 0 stands for any letter that is no piece."""
    import sentencepiece

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_byte(i)}
    kept = sorted(p for p in pieces if LETTERS.fullmatch(p.removeprefix(WORD_START) or "a"))
    return {p: i for i, p in enumerate(kept, 1)}


def words_of_letters(text: str) -> Iterator[str]:
    """Runs of letters. Signs such as ½ and ² are no letters, though a regular expression takes them for some."""
    for word in LETTERS.findall(text):
        if word.isalpha():
            yield word
        else:
            yield from "".join(c if c.isalpha() else " " for c in word).split()


def runs_of(text: str) -> Iterator[str]:
    """Lower-case words of letters, as the pieces see them."""
    for word in words_of_letters(text.lower()):
        yield WORD_START + word[:RUN]
        for i in range(RUN, len(word), RUN):
            yield word[i : i + RUN]


FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _letters(words: list[str], width: int) -> np.ndarray:
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)


class PieceTable:
    """Numbers of pieces by a hash of their letters, which grows by one letter at a time."""

    def __init__(self, pieces: dict[str, int]):
        names = list(pieces)
        sizes = np.array([len(n) for n in names], dtype=np.int64)
        self.longest, self.none = int(sizes.max(initial=1)), len(pieces) + 1
        hashes = np.zeros(len(names), np.uint64)
        for i, column in enumerate(_letters(names, self.longest).T):
            hashes = np.where(i < sizes, (hashes + column) * FACTOR, hashes)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(0))
        self.numbers = np.append(np.array(list(pieces.values()), np.int64)[order], 0)
        self.begins = np.zeros(1 << 20, dtype=bool)  # the first 20 bits of all hashes, to pass over most letter runs quickly
        self.begins[hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray, missing: int) -> np.ndarray:
        out = np.full(hashes.shape, missing)
        maybe = np.nonzero(self.begins[hashes >> np.uint64(44)])
        some = hashes[maybe]
        at = np.searchsorted(self.hashes[:-1], some)
        out[maybe] = np.where(self.hashes[at] == some, self.numbers[at], missing)
        return out


class Lattice:
    """The piece, if any, at each place and of each length in many words."""

    def __init__(self, words: list[str], table: PieceTable):
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        width = int(self.lengths.max(initial=1))
        letters = _letters(words, width)
        self.by_length: list[np.ndarray] = []  # pieces that begin at each place, by length from 1
        run = np.zeros_like(letters)
        for size in range(1, min(width, table.longest) + 1):
            run = (run[:, : width - size + 1] + letters[:, size - 1 :]) * FACTOR
            found = table.find(run, 0 if size == 1 else table.none)
            self.by_length.append(np.where(letters[:, size - 1 :] > 0, found, table.none))

    def _edges(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Start, end and pieces, by ascending end."""
        width = self.by_length[0].shape[1]
        for end in range(1, width + 1):
            for size in range(1, min(end, len(self.by_length)) + 1):
                yield end - size, end, self.by_length[size - 1][:, end - size]

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Summed probability of each prefix: (places, words, languages)."""
        chances = np.vstack([chances, np.zeros(chances.shape[1])])
        out = np.zeros((self.by_length[0].shape[1] + 1, len(self.lengths), chances.shape[1]))
        out[0] = 1
        for start, end, pieces in self._edges():
            own = np.flatnonzero(pieces < len(chances) - 1)
            out[end, own] += out[start, own] * chances[pieces[own]]
        return out

    def totals(self, forward: np.ndarray) -> np.ndarray:
        return forward[self.lengths, np.arange(len(self.lengths))]

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected uses of each piece by language, where ``weights`` has the words' counts."""
        forward = self.forward(chances)
        chances = np.vstack([chances, np.zeros(chances.shape[1])])
        backward, uses = np.zeros_like(forward), np.zeros_like(chances)
        backward[self.lengths, np.arange(len(self.lengths))] = weights / np.maximum(self.totals(forward), 1e-300)
        for start, end, pieces in reversed(list(self._edges())):
            flow = chances[pieces] * backward[end]
            np.add.at(uses, pieces, forward[start] * flow)
            backward[start] += flow
        return uses[:-1]


def log_chances(words: list[str], table: PieceTable, chances: np.ndarray, at_once: int = 2048) -> np.ndarray:
    """Log probability of each word in each language; words of like length go together."""
    order = np.argsort([len(w) for w in words], kind="stable")
    out = np.zeros((len(words), chances.shape[1]))
    for i in range(0, len(order), at_once):
        part = order[i : i + at_once]
        lattice = Lattice([words[k] for k in part], table)
        out[part] = np.log(np.maximum(lattice.totals(lattice.forward(chances)), 1e-300))
    return out


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    pieces: dict[str, int]
    chances: np.ndarray

    def column(self, spark: SparkSession, text: Column) -> Column:
        """A struct of lang_pred and score for each text."""
        prepare_workers(spark)
        model = spark.sparkContext.broadcast(self)

        def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            scorer = worker_scorer(model.value)
            for texts in batches:
                found = [x for i in range(0, len(texts), 256) for x in scorer.identify(texts[i : i + 256])]
                yield pd.DataFrame(found, columns=["lang_pred", "score"])

        return F.pandas_udf(identify, "lang_pred string, score double")(text)


class Scorer:
    """Scores texts and remembers their words, about ``max_words`` at most."""

    def __init__(self, model: LanguageModel, max_words: int = 200_000):
        self.model, self.max_words, self.table = model, max_words, PieceTable(model.pieces)
        self.rows = np.zeros((1024, len(model.languages) + 1))  # log probabilities, and the number of letter runs
        self.known: dict[str, int] = {}

    def identify(self, texts: Iterable[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability; UNKNOWN and 0 without letters."""
        split = [LETTERS.findall((t or "").lower()) for t in texts]
        if len(self.known) > self.max_words:
            self.known.clear()
        if new := list({w for words in split for w in words if w not in self.known}):
            self.learn(new)
        return [self._best(words) for words in split]

    def _best(self, words: list[str]) -> tuple[str, float]:
        sums = self.rows[[self.known[w] for w in words]].sum(0) if words else self.rows[0] * 0
        if not sums[-1] or not self.model.languages:
            return UNKNOWN, 0.0
        chances = np.exp(sums[:-1] - sums[:-1].max())
        best = int(chances.argmax())
        return self.model.languages[best], float(chances[best] / chances.sum())

    def learn(self, words: list[str]) -> None:
        """Adds the log probabilities of new words, which are mostly one letter run each."""
        own = [[WORD_START + w] if len(w) <= RUN and w.isalpha() else list(runs_of(w)) for w in words]
        runs = [r for rs in own for r in rs]
        logs = np.c_[log_chances(runs, self.table, self.model.chances), np.ones(len(runs))]
        first, last = len(self.known), len(self.known) + len(words)
        while last > len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[first:last] = 0
        np.add.at(self.rows, np.repeat(np.arange(first, last), [len(rs) for rs in own]), logs)
        self.known.update(zip(words, range(first, last), strict=True))


_scorers: list[Scorer] = []


def worker_scorer(model: LanguageModel) -> Scorer:
    """The worker's scorer for ``model``; it is kept from task to task with the words it has met."""
    if not _scorers or _scorers[0].model is not model:
        _scorers[:] = [Scorer(model)]
    return _scorers[0]


def fit(texts: list[str], languages: list[str], pieces: dict[str, int], rounds: int = 4) -> LanguageModel:
    """Piece probabilities of each language by expectation maximisation over the words' counts."""
    names = sorted(set(languages))
    counts = {name: Counter() for name in names}
    for text, language in zip(texts, languages, strict=True):
        counts[language].update(runs_of(text))
    words = sorted(set().union(*counts.values()), key=lambda w: (len(w), w))
    weights = np.array([[counts[name][w] for name in names] for w in words], float).reshape(len(words), len(names))
    chances = np.full((len(pieces) + 1, len(names)), 1 / (len(pieces) + 1))
    starts = range(0, len(words), 4096)
    table = PieceTable(pieces)
    lattices = [Lattice(words[i : i + 4096], table) for i in starts]
    for _ in range(rounds if words else 0):
        uses = np.full_like(chances, 0.02)
        for i, lattice in zip(starts, lattices, strict=True):
            uses += lattice.expected(chances, weights[i : i + 4096])
        chances = uses / uses.sum(0)
    return LanguageModel(names, pieces, chances)


def fit_on_documents(docs: DataFrame, pieces: dict[str, int], per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fits on about ``per_language`` texts of each language, none of them held out or above SAMPLE_TEXT_BYTES.

    Rows without a text or language are left out; repeated rows count each time.
    """
    known = docs.select("doc_id", "text", "lang").where(~is_held_out() & (F.octet_length("text") <= SAMPLE_TEXT_BYTES))
    rows = sorted(sample_by_value(known, "lang", per_language)[0].select("lang", "text").collect())
    return fit([r.text for r in rows], [r.lang for r in rows], pieces)


def identify_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, held_out, lang_pred and score of each document; only its text is looked at.

    Missing texts and texts without letters are UNKNOWN. Of equally likely languages the first by name is taken. Repeated
    rows, and rows without a doc_id, give a row each.
    """
    found = docs.select("doc_id", is_held_out().alias("held_out"), model.column(docs.sparkSession, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The language of all documents, learned from those that name theirs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify_documents(docs, fit_on_documents(docs, vocabulary(tokenizer_folder)))
