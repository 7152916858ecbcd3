"""Words of many texts at once, as numpy arrays.

Python loops over words would dominate every text job, so a chunk of texts
becomes one array of code points.  Words are runs of letters and digits, and
all hashes are 64-bit polynomials taken from prefix sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

CHUNK_CHARS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a chunk of texts.

    ``codes`` are the code points with a blank after each text, ``lower`` the
    same in lower case and ``inside`` whether each belongs to a word.  Text t
    ends before ``text_stop[t]`` and owns words ``offset[t]`` to
    ``offset[t + 1]``; word i is ``lower[start[i]:stop[i]]``.
    """

    codes: np.ndarray
    lower: np.ndarray
    inside: np.ndarray
    text_stop: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    offset: np.ndarray
    hash: np.ndarray
    rolling: tuple[np.ndarray, np.ndarray]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def rolling_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``span_hashes`` needs to hash any span of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(values))[:-1], out=sums[1:])
    return sums, _powers(_BASE_INVERSE, len(values))


def span_hashes(rolling: tuple[np.ndarray, np.ndarray], start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Karp-Rabin hashes of the spans ``start`` to ``stop``: equal spans, equal hashes."""
    sums, inverse = rolling
    return mix((sums[stop] - sums[start]) * inverse[start])


def words_of(texts: list[str], in_word: Callable[[str], bool] = str.isalnum) -> Words:
    """The words of ``texts``; characters for which ``in_word`` is true form words."""
    codes = np.frombuffer((" ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    text_stop = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    used = np.flatnonzero(np.bincount(codes))
    lower_of, is_word = np.zeros(used[-1] + 1, np.uint32), np.zeros(used[-1] + 1, np.int8)
    for code in used.tolist():
        lower_of[code], is_word[code] = ord(chr(code).lower()[0]), in_word(chr(code))
    lower, inside = lower_of[codes], is_word[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=np.int8(0)))
    start, stop = edges[::2], edges[1::2]
    offset = np.concatenate([[0], np.searchsorted(start, text_stop)])
    rolling = rolling_sums(lower)
    return Words(codes, lower, inside.view(bool), text_stop, start, stop, offset, span_hashes(rolling, start, stop), rolling)


def totals(values: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring offsets."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return np.diff(sums[offset])


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of ``texts`` of about ``CHUNK_CHARS`` characters with their first
    position; null texts count as empty.  A text is never cut."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_CHARS or i + 1 == len(texts):
            yield first, [t or "" for t in texts[first : i + 1]]
            first, size = i + 1, 0


def word_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within each text, and each run's text.

    A text of fewer than ``n`` words has one run, of all its words.
    """
    count = np.diff(words.offset)
    runs = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), runs)
    first = np.arange(len(text)) + np.repeat(words.offset[:-1] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs)
    padded = np.concatenate([words.hash, np.zeros(n, np.uint64)])
    out = np.zeros(len(text), np.uint64)
    short = np.repeat(count < n, runs)
    for k, power in enumerate(_powers(_BASE, n).tolist()[1:]):
        part = padded[first + k] * np.uint64(power)
        if short.any():
            part[short & (k >= count[text])] = 0
        out += part
    return mix(out), text
