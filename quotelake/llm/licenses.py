"""Find license notices in documents.

Winnowed fingerprints of the known wordings form an inverted index.  A text
that holds enough fingerprints of a wording, at about their distances, is
aligned with it word by word within a band, which tells how much of the
wording is there and where.
"""

from __future__ import annotations

import bisect
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.license_texts import common_notices
from quotelake.llm.phrases import PhraseIndex
from quotelake.llm.text import chunks, words_of

COVERAGE = 0.8
FINGERPRINT_WORDS = 2
KIND = "array<struct<license: string, coverage: double, start: int, stop: int>>"


class Notice(NamedTuple):
    """A wording as word hashes.

    ``places`` lists where each word stands, last place first, and ``needed``
    the places of words that must be there.  Up to ``changes`` words may
    differ; at least ``least`` fingerprints are then left.
    """

    license: str
    length: int
    places: dict[int, list[int]]
    needed: frozenset[int]
    changes: int
    least: int


class Notices(NamedTuple):
    notices: list[Notice]
    index: PhraseIndex


def index_notices(notices: list[tuple[str, str]], coverage: float = COVERAGE) -> Notices:
    """Fingerprints dense enough that a text with ``coverage`` of a wording has one.

    That many unchanged words, cut by the changed ones, leave a run of at least
    ``run`` words; winnowing keeps a fingerprint of every run of that length.
    """
    words = [words_of([wording]) for _, wording in notices]
    changes = [len(w.hash) - math.ceil(coverage * len(w.hash)) for w in words]
    runs = [-(-(len(w.hash) - c) // (c + 1)) for w, c in zip(words, changes)]
    if min(runs, default=FINGERPRINT_WORDS) < FINGERPRINT_WORDS:
        raise ValueError("a notice is too short, or the coverage too low, to be found by its fingerprints")
    index = PhraseIndex([wording for _, wording in notices], FINGERPRINT_WORDS, [run - FINGERPRINT_WORDS + 1 for run in runs])
    out = []
    for i, ((license, wording), w) in enumerate(zip(notices, words)):
        places = defaultdict(list)
        for place in range(len(w.hash) - 1, -1, -1):
            places[int(w.hash[place])].append(place)
        marked = [m.span() for m in re.finditer(r"\[[^]]*\]", wording)]
        needed = frozenset(k for k, at in enumerate(w.start.tolist()) if any(a < at < b for a, b in marked))
        kept = index.places[index.owners == i]
        lost = np.bincount((kept[:, None] + np.arange(FINGERPRINT_WORDS)).ravel(), minlength=len(w.hash))
        least = max(1, len(kept) - int(np.sort(lost)[::-1][: changes[i]].sum()))
        out.append(Notice(license, len(w.hash), dict(places), needed, changes[i], least))
    return Notices(out, index)


def align(document: list[int], notice: Notice, low: int, high: int) -> tuple[int, int, int] | None:
    """Most words of ``notice`` that ``document`` holds in the same order.

    Word j of the notice may stand at document words ``j + low`` to ``j +
    high``.  Returns the number of words and the first and last of them in the
    document, or None where a needed word is missing.
    """
    ends: list[int] = []  # last place in the notice of the best chain of each length
    firsts: list[int] = []
    best, seen = (0, 0, 0), set()
    for at, word in enumerate(document):
        for place in notice.places.get(word, ()):
            if not low <= at - place <= high:
                continue
            seen.add(place)
            k = bisect.bisect_left(ends, place)
            first = firsts[k - 1] if k else at
            if k == len(ends):
                ends.append(place)
                firsts.append(first)
            else:
                ends[k], firsts[k] = place, first
            best = max(best, (k + 1, first - at, at))
    matched, width, last = best
    return (matched, last + width, last) if notice.needed <= seen else None


def candidates(text: np.ndarray, word: np.ndarray, notice: np.ndarray, place: np.ndarray, notices: list[Notice]) -> Iterator[tuple[int, int, int]]:
    """``(text, notice, shift)`` where enough fingerprints stand at about their distances.

    The notice's words then lie at least ``shift - changes`` and at most
    ``shift + 2 * changes`` words behind their places.
    """
    shift = word - place
    order = np.lexsort((shift, notice, text))
    text, notice, shift = text[order], notice[order], shift[order]
    span = int(np.ptp(shift)) + max((n.changes for n in notices), default=0) + 1 if len(shift) else 1
    key = (text * len(notices) + notice) * span + shift - (shift.min() if len(shift) else 0)
    changes, least = (np.array([n[k] for n in notices], np.int64)[notice] for k in (4, 5))
    enough = np.searchsorted(key, key + changes, "right") - np.arange(len(key)) >= least
    last = (-1, -1, 0)
    for t, i, s, reach in zip(*(x[enough].tolist() for x in (text, notice, shift, changes))):
        if (t, i) != last[:2] or s > last[2] + reach:
            last = (t, i, s)
            yield last


def find_notices(texts: list[str | None], known: Notices, coverage: float = COVERAGE) -> Iterator[list[dict]]:
    """For each text its notices in order, with character spans.

    Of overlapping notices the one with most words stays.
    """
    for _, part in chunks(texts):
        w = words_of(part)
        text, word, notice, place = known.index.find(w)
        spans: list[list[tuple]] = [[] for _ in part]
        for t, i, shift in candidates(text, word, notice, place, known.notices):
            wanted = known.notices[i]
            low = max(int(w.offset[t]), shift - wanted.changes)
            high = min(int(w.offset[t + 1]), shift + wanted.length + 2 * wanted.changes)
            found = align(w.hash[low:high].tolist(), wanted, shift - wanted.changes - low, shift + 2 * wanted.changes - low)
            if found and found[0] >= coverage * wanted.length:
                matched, a, b = found
                spans[t].append((-matched, b - a, -matched / wanted.length, low + a, low + b, wanted.license))
        for t, found in enumerate(spans):
            origin, taken, out = int(w.text_stop[t]) - len(part[t]) - 1, [], []
            for _, _, share, a, b, license in sorted(set(found)):
                near = bisect.bisect(taken, (a, b))
                if (near and taken[near - 1][1] >= a) or (near < len(taken) and taken[near][0] <= b):
                    continue
                taken.insert(near, (a, b))
                out.append({"license": license, "coverage": -share, "start": int(w.start[a]) - origin, "stop": int(w.stop[b]) - origin})
            yield sorted(out, key=lambda m: m["start"])


def _notices(text: Column, known: Notices, coverage: float) -> Column:
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("stop", pa.int32())]))

    @F.arrow_udf(KIND)
    def found(text: pa.Array) -> pa.Array:
        return pa.array(list(find_notices(text.to_pylist(), known, coverage)), kind)

    return found(text)


def scan_licenses(documents: DataFrame, notices: list[tuple[str, str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """``(row, notices)``: every document row with the license notices in it.

    ``notices`` are pairs of license and wording, ``common_notices`` by default.
    A notice is found where at most ``1 - coverage`` of its words were changed,
    dropped or added and no word in square brackets is missing.  Null and
    empty texts have none; very long texts are searched to their end, repeated
    notices and repeated rows are all reported, and other columns, whatever
    their names, stay inside ``row``.
    """
    known = index_notices(common_notices() if notices is None else notices, coverage)
    return documents.select(F.struct("*").alias("row"), _notices(documents["text"], known, coverage).alias("notices"))
