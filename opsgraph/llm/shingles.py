"""Sets of five-word shingles as 64-bit hashes, with numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = 5
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(_BASE)
_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[[32, 9, 10, 11, 12, 13]] = True
_BLOCK = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of `x` over all bits; different values stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, modulo 2 ** 64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            run = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(2 * n, base, np.uint64)])
            self.up, self.down = run(_STEP), run(np.uint64(pow(_BASE, -1, 1 << 64)))
        return self.up[:n], self.down


_POWERS = _Powers()


def _blocks(raw: bytes) -> Iterator[bytes]:
    """`raw` in pieces of about 1 MB that end at white space, so memory stays bounded."""
    at = 0
    while at < len(raw):
        end = at + _BLOCK
        while end < len(raw) and not _IS_WHITE[raw[end]]:
            end += 1
        yield raw[at:end]
        at = end


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of the text, A-Z lower-cased, in order."""
    found = [np.zeros(0, np.uint64)]
    for block in _blocks((text or "").encode("utf-8", "surrogatepass").lower()):
        letters = np.frombuffer(block, np.uint8)
        white = np.r_[True, _IS_WHITE[letters], True]
        edges = np.flatnonzero(white[1:] != white[:-1])
        starts, ends = edges[::2], edges[1::2]
        up, down = _POWERS.upto(len(letters))
        sums = np.r_[np.uint64(0), np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * up)]
        found.append(_mixed((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(found)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of the text's shingles.

    A text of fewer than five words has one shingle, all of them; one without words none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(WIDTH, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        rolled = _mixed(rolled * _STEP + words[k:len(words) - width + 1 + k])
    return np.unique(rolled)
