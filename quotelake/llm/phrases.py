"""An inverted index of the phrases of a set of texts."""

from __future__ import annotations

import numpy as np

from quotelake.llm.text import Words, chunks, word_ngrams, words_of

FILTER_BITS = 20


class PhraseIndex:
    """Runs of ``n`` words of each text, or, where ``windows`` gives a text more
    than 1, only the winnowed ones: the least hash of every so many neighbours.

    A text of fewer than ``n`` words is one phrase, which only a text of just
    these words shares.  ``words[i]`` holds the
    word hashes of text i.
    """

    def __init__(self, texts: list[str | None], n: int, windows: list[int] | None = None):
        self.n, self.words = n, []
        hashes, owners, places = [], [], []
        for first, part in chunks(texts):
            w = words_of(part)
            grams, owner = word_ngrams(w, n)
            self.words += [w.hash[a:b] for a, b in zip(w.offset, w.offset[1:])]
            for t in np.flatnonzero(np.diff(w.offset)).tolist():
                own = grams[owner == t]
                views = np.lib.stride_tricks.sliding_window_view(own, min(windows[first + t] if windows else 1, len(own)))
                kept = np.unique(views.argmin(1) + np.arange(len(views)))
                hashes.append(own[kept])
                owners.append(np.full(len(kept), first + t))
                places.append(kept)
        found = [np.concatenate(x) if x else np.zeros(0, kind) for x, kind in ((hashes, np.uint64), (owners, np.int64), (places, np.int64))]
        order = np.argsort(found[0], kind="stable")
        self.hashes, self.owners, self.places = (x[order] for x in found)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All phrases of the index in a chunk: text, word of the chunk,
        indexed text and word of that text."""
        grams, owner = word_ngrams(w, self.n)
        hit = np.flatnonzero(self.filter[grams >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.hashes, grams[hit], side) for side in ("left", "right"))
        times = high - low
        row = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        runs = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(w.offset) - 1))])
        word = w.offset[owner[hit]] + hit - runs[owner[hit]]
        return np.repeat(owner[hit], times), np.repeat(word, times), self.owners[row], self.places[row]
