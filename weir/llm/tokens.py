"""Token ids of whole texts, word by word with a bounded memory of words seen before."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

WORD_TOKENIZER = "word_bpe_49k.json"

#: How the vocabulary splits a lower-cased text; white space is dropped.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: The settings of a tokenizer file that mean this split, the same for every text in PLAIN.
NORMAL_STEPS = ["NFC", "Replace", "Lowercase"]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Texts of these characters alone are split here; for others libraries may differ in case and composition.
PLAIN = re.compile(r"[\t-\r\x20-\x7e\xa0-\u012f\u2010-\u2027\u20ac]*+")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's JSON text, read by the driver; about 2 MB, whatever the size of the data."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as f:
        return f.read()


def splits_into_words(tokenizer_json: str) -> bool:
    """Whether a tokenizer lower-cases texts and splits them as PIECES does."""
    settings = json.loads(tokenizer_json)
    normal, split = ((settings.get(k) or {}) for k in ("normalizer", "pre_tokenizer"))
    steps, splits = normal.get("normalizers", []), split.get("pretokenizers", [])
    if [s["type"] for s in steps] != NORMAL_STEPS or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
        return False
    blanks = (steps[1]["pattern"], steps[1]["content"]) == ({"Regex": r"\s+"}, " ")
    words = (splits[0]["pattern"], splits[0]["behavior"], splits[0]["invert"]) == ({"Regex": SPLIT}, "Removed", True)
    whole = not splits[1]["add_prefix_space"] and not splits[1]["use_regex"]
    return blanks and words and whole and not settings.get("truncation") and not settings.get("padding")


class WordEncoder:
    """Same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, as 32-bit little-endian bytes.

    A tokenizer with the split above never merges across words, so a word is encoded once and
    remembered. The memory holds about ``max_words`` words and starts anew when it is full. Any
    other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.by_word = splits_into_words(tokenizer_json)
        self.max_words = max_words
        self.words: dict[str, bytes] = {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        self.byte_chars = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    def encode(self, text: str) -> bytes:
        return b"".join(self._ids_of(text.split())) if self._is_plain(text) else self._whole(text)

    def encode_all(self, texts: pa.Array, slice_bytes: int = 1 << 23) -> Iterator[bytes]:
        """``encode`` for each text, missing ones as empty.

        It takes slices of about ``slice_bytes`` and looks up each distinct word of a slice once.
        """
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // slice_bytes)) + 1).tolist(), len(texts)]
        for first, last in zip(cuts, cuts[1:], strict=False):
            part = [t or "" for t in texts.slice(first, last - first).to_pylist()]
            plain = [self._is_plain(t) for t in part]
            by_word = self._by_word([t for t, p in zip(part, plain, strict=True) if p])
            for text, is_plain in zip(part, plain, strict=True):
                yield next(by_word) if is_plain else self._whole(text)

    def _by_word(self, texts: list[str]) -> Iterator[bytes]:
        split = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        ids = pa.array(self._ids_of(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        ends = np.cumsum(pc.binary_length(ids).to_numpy(), dtype=np.int64)
        places = np.concatenate(([0], ends))[np.cumsum([0, *pc.list_value_length(split).to_pylist()])].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        for start, end in zip(places, places[1:], strict=False):
            yield data[start:end].tobytes()

    def _is_plain(self, text: str) -> bool:
        return self.by_word and PLAIN.fullmatch(text) is not None and not any(s in text for s in self.special)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _ids_of(self, words: list[str]) -> list[bytes]:
        known = self.words
        if len(known) > self.max_words:
            known.clear()
        return [known.get(w) or self._learn(w) for w in words]

    def _learn(self, word: str) -> bytes:
        """Ids of a run without white space: a plain word, a word with its full stop or comma, or any mix."""
        lower = word.lower()
        core = lower.rstrip(".,")
        if core.isalpha():
            ids = self.words.get(core) or self._piece(core)
            if len(core) < len(lower):
                tail = lower[len(core) :]
                ids += self.words.get(tail) or self._piece(tail)
        else:
            ids = b"".join([self._piece(p) for p in PIECES.findall(lower)])
        self.words[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.byte_chars)
        ids = self.words[piece] = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        return ids


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return WordEncoder(tokenizer_json)
