"""Pack tokenized documents into training sequences of near-equal cost.

A piece of n tokens costs n for the layers that see one token at a time, and
n squared over a constant for attention within the piece.  The costliest
pieces are placed first, each into the cheapest sequence that has room.

Every partition packs its own documents, so no token is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SEQUENCE_TOKENS = 4096
END_ID = 2
ATTENTION_SPAN = 24_576  # tokens at which attention costs as much as the rest: six times a model width of 4,096
BLOCK_SEQUENCES = 512  # filled together
CHUNK_BYTES = 1 << 25  # of text, tokenized together


class Piece(NamedTuple):
    """``ids`` are ``doc_tokens`` long in the whole document, from ``start`` on here."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int


def _word_ids(tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all distinct ``words``, and where each word's ids start
    and how many they are.

    A word of letters alone gives one token with the tokenizer's word-end
    suffix, so a thousand such words are encoded as one text and told apart
    afterwards.  Others are encoded one by one.
    """
    suffix = tokenizer.model.end_of_word_suffix
    ending = np.zeros(tokenizer.get_vocab_size(), bool)
    ending[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
    letters = pc.match_substring_regex(words, r"^\p{L}+$").to_numpy(zero_copy_only=False)
    runs, sizes = [], []
    for kind in (letters, ~letters):
        some = words.filter(pa.array(kind))
        for first in range(0, len(some), 1024):
            part = some.slice(first, 1024).to_pylist()
            if kind is letters:
                ids = np.array(tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, np.uint32)
                size = np.diff(np.flatnonzero(ending[ids]), prepend=-1)
            if kind is not letters or len(size) != len(part):
                found = [e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
                ids, size = np.fromiter(chain(*found), np.uint32), np.fromiter(map(len, found), np.int64)
            runs.append(ids)
            sizes.append(size)
    order = np.concatenate([np.flatnonzero(letters), np.flatnonzero(~letters)])
    start, size = np.zeros((2, len(words)), np.int64)
    if len(words):
        size[order] = np.concatenate(sizes)
        start[order] = np.cumsum(size[order]) - size[order]
    return np.concatenate([*runs, np.zeros(0, np.uint32)]), start, size


def token_ids(tokenizer, texts: pa.Array) -> list[np.ndarray]:
    """Token ids of each text, for a tokenizer that splits at white space,
    drops it and marks word ends.

    Words are then encoded alike wherever they stand, so each distinct word of
    ``texts`` is encoded once.  A word also ends between a Latin letter and any ASCII
    punctuation but ``'`` and ``|``, which can join it.
    """
    spaced = pc.replace_substring_regex(texts, r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{}~])", r"\1 \2")
    words = pc.ascii_split_whitespace(spaced)
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))]).astype(np.int64)
    coded = words.flatten().dictionary_encode()
    ids, start, size = _word_ids(tokenizer, coded.dictionary)
    at = coded.indices.to_numpy(zero_copy_only=False)
    size = size[at]
    ends = np.concatenate([[0], np.cumsum(size)])
    where = np.repeat(start[at] - ends[:-1], size) + np.arange(ends[-1])
    return np.split(ids[where], ends[offsets[1:-1]]) if len(texts) else []


def arrange(lengths: list[int], room: list[int], attention_span: int = ATTENTION_SPAN) -> Iterator[tuple[int, int, int, int]]:
    """Place pieces of ``lengths`` into sequences with ``room``.

    Yields ``(piece, start, length, sequence)``.  Pieces go in descending order
    to the sequence of the lowest cost that holds them whole.  Where none does,
    the sequence with the most room takes a part and the rest queues again.
    Parts beyond the total room come back with sequence -1.
    """
    room, cost = np.array(room, np.int64), np.zeros(len(room))
    queue = [(-n, piece, 0) for piece, n in enumerate(lengths)]
    heapify(queue)
    free = int(room.sum())
    while queue:
        n, piece, start = heappop(queue)
        n = -n
        if not free:
            yield piece, start, n, -1
            continue
        open_to = np.where(room >= n, cost, np.inf)
        best = int(open_to.argmin())
        if open_to[best] == np.inf:
            best = int(room.argmax())
        taken = min(n, int(room[best]))
        yield piece, start, taken, best
        room[best] -= taken
        free -= taken
        cost[best] += taken + taken * taken / attention_span
        if taken < n:
            heappush(queue, (taken - n, piece, start + taken))


def _fill(pieces: list[Piece], capacities: list[int], attention_span: int) -> tuple[list[list[Piece]], list[Piece]]:
    """The sequences' pieces, and what found no room."""
    filled, left = [[] for _ in capacities], []
    for i, start, n, sequence in arrange([len(p.ids) for p in pieces], capacities, attention_span):
        whole = pieces[i]
        part = whole._replace(start=whole.start + start, ids=whole.ids[start : start + n])
        (left if sequence < 0 else filled[sequence]).append(part)
    return filled, left


def sequences(pieces: Iterable[Piece], length: int, attention_span: int = ATTENTION_SPAN) -> Iterator[list[list[Piece]]]:
    """Blocks of full sequences; the last few have powers of two as lengths
    and are full as well, so that nothing is padded."""
    pool, waiting = [], 0
    for piece in pieces:
        whole = len(piece.ids) // length * length
        if whole:
            yield [[piece._replace(start=at, ids=piece.ids[at : at + length])] for at in range(0, whole, length)]
        if whole < len(piece.ids):
            pool.append(piece._replace(start=whole, ids=piece.ids[whole:]))
            waiting += len(piece.ids) - whole
        if waiting >= BLOCK_SEQUENCES * length:
            filled, pool = _fill(pool, [length] * (waiting // length), attention_span)
            waiting %= length
            yield filled
    rest = waiting % length
    yield _fill(pool, [length] * (waiting // length) + [1 << k for k in range(rest.bit_length()) if rest >> k & 1], attention_span)[0]


def _pieces(tokenizer, batches: Iterable[pa.RecordBatch], end_id: int) -> Iterator[Piece]:
    """Each document as one piece, with ``end_id`` after its text."""
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("")
        chunk = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // CHUNK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(ids)]
        for a, b in zip(edges, edges[1:]):
            for doc_id, found in zip(ids[a:b], token_ids(tokenizer, texts.slice(a, b - a))):
                tokens = np.append(found, np.uint32(end_id))
                yield Piece(doc_id, 0, tokens, len(tokens))


def _pack(batches: Iterator[pa.RecordBatch], schema: pa.Schema, tokenizer_json: str, length: int, end_id: int, attention_span: int) -> Iterator[pa.RecordBatch]:
    from tokenizers import Tokenizer

    sequence = TaskContext.get().partitionId() << 33
    for block in sequences(_pieces(Tokenizer.from_str(tokenizer_json), batches, end_id), length, attention_span):
        rows = []
        for placed in block:
            offset = 0
            for p in placed:
                rows.append((p.doc_id, p.start, len(p.ids), p.doc_tokens, sequence, offset, p.ids.astype("<u4").tobytes()))
                offset += len(p.ids)
            sequence += 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def pack_documents(documents: DataFrame, tokenizer_json: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID, attention_span: int = ATTENTION_SPAN) -> DataFrame:
    """``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)`` per piece.

    ``tokenizer_json`` is the content of a tokenizer file (see ``token_ids`` for
    the kind).  Each document is its tokens and ``end_id``; null and empty texts
    are ``end_id`` alone, and repeated rows are packed once each.  A piece holds
    the document's tokens from ``start`` on and lies at ``offset`` in its
    sequence.  ``ids`` are little-endian unsigned 32-bit numbers.

    All sequences are full.  In each partition, the last ones are shorter, with
    powers of two as lengths.  Partitions should hold many times ``length``
    tokens, as those of a file scan do.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    long = T.LongType()
    kinds = {"doc_id": documents.schema["doc_id"].dataType, "start": long, "length": long, "doc_tokens": long, "sequence_id": long, "offset": long, "ids": T.BinaryType()}
    schema = T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])
    work = partial(_pack, schema=to_arrow_schema(schema), tokenizer_json=tokenizer_json, length=length, end_id=end_id, attention_span=attention_span)
    return documents.select("doc_id", "text").mapInArrow(work, schema)
