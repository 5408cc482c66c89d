"""Sets of word shingles of whole texts as 64-bit hashes, and their minima under many hash functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLANK_BYTES = b" \t\n\x0b\x0c\r"
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

_rng = np.random.default_rng(20240310)
#: A random number for each byte; A to Z count as a to z and blanks as nothing.
LETTER = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
LETTER[ord("A") : ord("Z") + 1] = LETTER[ord("a") : ord("z") + 1]
LETTER[list(BLANK_BYTES)] = 0
IS_WORD = LETTER > 0
PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Shingler:
    """Distinct shingles of ``width`` words; a shorter text is one shingle, one without words has none."""

    def __init__(self, width: int, block_bytes: int = 1 << 20):
        self.width, self.block_bytes = width, block_bytes
        self._grow(block_bytes)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(FACTOR, n), _powers(INVERSE, n)

    def sets(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """A sorted array of hashes for each text, made for about ``block_bytes`` of text at a time."""
        block, size = [], 0
        for text in texts:
            block.append((text or "").encode())
            size += len(block[-1]) + 1
            if size >= self.block_bytes:
                yield from self._block(block)
                block, size = [], 0
        yield from self._block(block)

    def _block(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b"\n".join([b"", *texts, b""]), dtype=np.uint8)
        if len(data) > len(self.up):
            self._grow(len(data))
        inside = IS_WORD[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1  # starts and ends take turns
        starts, ends = edges[::2], edges[1::2]
        sums = np.cumsum(LETTER[data] * self.up[: len(data)])  # whole numbers modulo 2**64
        words = mixed((sums[ends - 1] - sums[starts - 1]) * self.down[starts])
        limits = np.searchsorted(starts, np.cumsum([1, *[len(t) + 1 for t in texts]]))
        for first, last in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
            own, n = words[first:last], min(self.width, last - first)
            if n == 0:
                yield own
                continue
            total = np.full(len(own) - n + 1, n, dtype=np.uint64)
            for i in range(n):
                total += own[i : len(own) - n + 1 + i] * PLACE[i]
            yield np.unique(mixed(total))


class MinHasher:
    """Smallest value of each of ``bands * rows`` hash functions over a set."""

    def __init__(self, bands: int, rows: int):
        rng = np.random.default_rng(7)
        self.bands, self.rows = bands, rows
        self.factor = rng.integers(0, 1 << 32, (bands * rows, 1), dtype=np.uint32) | np.uint32(1)
        self.shift = rng.integers(0, 1 << 32, (bands * rows, 1), dtype=np.uint32)
        self.mix = rng.integers(0, 1 << 63, (1, rows), dtype=np.uint64) | np.uint64(1)

    def minima(self, hashes: np.ndarray, at_once: int = 4096) -> np.ndarray:
        """For a set with at least one element."""
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        parts = [(short[i : i + at_once] * self.factor + self.shift).min(1) for i in range(0, len(short), at_once)]
        return np.minimum.reduce(parts)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One 64-bit key for each band; the band's number is part of it."""
        bands = (minima.reshape(self.bands, self.rows).astype(np.uint64) * self.mix).sum(1, dtype=np.uint64)
        return mixed(bands + np.arange(1, self.bands + 1, dtype=np.uint64) * np.uint64(FACTOR)).view(np.int64)

    @staticmethod
    def low_bits(minima: np.ndarray, bits: int) -> np.ndarray:
        """``bits`` bits of each minimum, after mixing, packed into 64-bit numbers."""
        short = (minima * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
        per = 64 // bits
        padded = np.zeros(-(-len(short) // per) * per, dtype=np.uint64)
        padded[: len(short)] = short
        return (padded.reshape(-1, per) << (np.arange(per, dtype=np.uint64) * np.uint64(bits))).sum(1, dtype=np.uint64).view(np.int64)
