"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a maximal run of bytes other than the six ASCII white-space
characters. Texts are laid out in one byte array, every byte is mapped to a
random 64-bit number, and a word's hash is the sum of these numbers, each times
a power of an odd constant that depends on its place in the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

U64 = np.uint64
SPACES = b" \t\n\v\f\r"
_random = np.random.default_rng(20240229)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=U64)
_BYTE_VALUE[list(SPACES)] = 0
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = U64(0x9E3779B97F4A7C15)
#: One odd factor for each word of a sequence; sequences may be this long.
_PLACE = _random.integers(0, 2**63, 64, dtype=U64) * U64(2) + U64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def word_hashes(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash of the word that begins at each position in `start`; only white space stands between the words."""
    body = data[start[0] :]
    lengths = np.diff(np.append(start, len(data)))
    place = np.arange(len(body)) - np.repeat(start - start[0], lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=U64))
    return mix(np.add.reduceat(_BYTE_VALUE[body] * powers[place], start - start[0]))


class Words:
    """The words of a list of texts; null texts have none.

    hashes: one for each word, in order; first, count: where the words of a
    text begin and how many it has; start, end: byte range in `data`.
    """

    def __init__(self, texts: list[str | None], fold_case: bool = False):
        encoded = [(t or "").encode("utf-8") for t in texts]
        self.data = np.frombuffer(b" " + b" ".join(encoded) + b" ", dtype=np.uint8)
        if fold_case:
            self.data = _LOWER[self.data]
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        #: Byte position of each text.
        self.text_start = 1 + np.cumsum(sizes + 1) - (sizes + 1)
        space = _IS_SPACE[self.data]
        self.start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        self.end = np.flatnonzero(~space[:-1] & space[1:]) + 1
        self.first = np.searchsorted(self.start, self.text_start)
        self.count = np.diff(np.append(self.first, len(self.start)))
        if not len(self.start):
            self.hashes = np.empty(0, dtype=U64)
            return
        self.hashes = word_hashes(self.data, self.start)

    def sequences(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on; those that run past the end of their text mean nothing."""
        total = np.zeros(len(self.hashes), dtype=U64)
        for i in range(min(n, len(total))):
            total[: len(total) - i] += self.hashes[i:] * _PLACE[i]
        return mix(total + U64(n))


def text_blocks(texts: list, size: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of a list of texts that hold about `size` characters each."""
    start = held = 0
    for i, t in enumerate(texts):
        held += len(t or "") + 1
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
