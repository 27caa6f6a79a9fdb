"""Shingle sets of texts and their SetSketch registers, in NumPy.

Words are the runs between white space, with A-Z in lower case.  A text's set holds every
run of ``size`` words; a text of fewer words has its whole sequence as its only shingle,
and a text without words has none.  Shingles are 64-bit hashes of their words.

A SetSketch register holds the smallest of the exponentially distributed hash values that
the elements of a set draw, on a scale of exponentially spaced steps, cut off at both
ends.  Registers of a union are the larger ones of its parts, and two sets have the same
register about as often as their overlap is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Ratio between neighbouring steps of the register scale, and its last step.
BASE, LAST = 1.001, 65534

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C13)
#: Texts are hashed in blocks of about so many bytes, which bounds memory.
BLOCK = 1 << 19


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)[_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


_FACTOR = 0x2545F4914F6CDD1B
_UP, _DOWN = _powers(_FACTOR, 2 * BLOCK), _powers(pow(_FACTOR, -1, 1 << 64), 2 * BLOCK)


def word_hashes(text: bytes) -> np.ndarray:
    """The hash of each word of a text, in order."""
    found, at = [], 0
    while at < len(text):
        end = min(len(text), at + BLOCK)
        while end < len(text) and not _SPACE[text[end - 1]]:  # blocks end between words
            end += 1
        data = np.frombuffer(text, np.uint8, end - at, at)
        up, down = _UP, _DOWN
        if len(data) >= len(up):
            up, down = _powers(_FACTOR, len(data)), _powers(pow(_FACTOR, -1, 1 << 64), len(data))
        edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[data], True]))
        sums = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * up[:len(data)], dtype=np.uint64)]
        begin, stop = edges[::2], edges[1::2]
        found.append(mixed((sums[stop] - sums[begin]) * down[begin] + (stop - begin).astype(np.uint64)))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    runs = np.full(len(words) - size + 1, _ODD)
    for k in range(size):
        runs = mixed(runs * np.uint64(3) + words[k:len(words) - size + 1 + k])
    return np.unique(runs)


def registers(sets: list[np.ndarray], count: int) -> np.ndarray:
    """A row of ``count`` registers for each set; none of the sets may be empty."""
    out = np.empty((len(sets), count), np.uint16)
    factors = mixed(np.arange(1, count + 1, dtype=np.uint64) * _ODD) | np.uint64(1)
    for first, last in _batches(sets):
        values = np.concatenate(sets[first:last])
        starts = np.cumsum([0, *map(len, sets[first:last - 1])])
        for k, factor in enumerate(factors):
            drawn = values * factor
            least = np.minimum.reduceat(drawn ^ (drawn >> np.uint64(32)), starts)
            drawn = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64)
            # Sets of one element lie near the low end of the scale, larger ones above.
            step = np.floor(20_000 - np.log(drawn) / np.log(BASE))
            out[first:last, k] = np.clip(step, 0, LAST)
    return out


def _batches(sets: list[np.ndarray], most: int = 1 << 17) -> Iterator[tuple[int, int]]:
    first, total = 0, 0
    for k, one in enumerate(sets):
        if total and total + len(one) > most:
            yield first, k
            first, total = k, 0
        total += len(one)
    if first < len(sets):
        yield first, len(sets)


def surely_apart(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, overlap: float,
                 doubt: float = 20.0) -> np.ndarray:
    """Which pairs of sets overlap by less than ``overlap``, judged by their registers.

    ``second`` holds a row of registers for each pair, ``first`` too or one row for all,
    ``sizes`` the two set sizes.  A pair with far too few equal registers is apart at once.
    For the others, how often one register is above, below or equal to the other has a
    likelihood for each overlap; a pair is apart when some smaller overlap is more than
    e^``doubt`` times as likely as any that suffices.
    """
    count = second.shape[1]
    same = np.clip((first == second).sum(1) / count, 1e-9, 1 - 1e-9)
    wanted = min(overlap, 1 - 1e-9)
    rare = count * (same * np.log(same / wanted) + (1 - same) * np.log((1 - same) / (1 - wanted)))
    apart = (sizes.min(1) < overlap * sizes.max(1)) | ((same < wanted) & (rare > 2 * doubt))
    close = np.flatnonzero(~apart)
    if len(close):
        one = first[close] if first.ndim > 1 else first
        apart[close] = _less_likely(one, second[close], sizes[close], overlap, doubt)
    return apart


def _less_likely(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, overlap: float,
                 doubt: float) -> np.ndarray:
    above, under = (first > second).sum(1), (first < second).sum(1)
    equal = second.shape[1] - above - under
    share = sizes / sizes.sum(1, keepdims=True)
    most = np.minimum(share[:, 0] / share[:, 1], share[:, 1] / share[:, 0])

    def likelihood(j: np.ndarray) -> np.ndarray:
        def differs(x: np.ndarray) -> np.ndarray:
            return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
        up, down = differs(share[:, 0] - share[:, 1] * j), differs(share[:, 1] - share[:, 0] * j)
        chances = (np.clip(p, 1e-9, 1) for p in (up, down, 1 - up - down))
        return sum(n * np.log(p) for n, p in zip((above, under, equal), chances))

    steps = np.linspace(0, 1, 26)
    below = np.max([likelihood(np.minimum(most, overlap) * k) for k in steps], axis=0)
    enough = np.max([likelihood(overlap + np.maximum(most - overlap, 0) * k) for k in steps], axis=0)
    return below - enough > doubt
