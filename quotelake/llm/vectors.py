"""Links between embeddings of high cosine, found through a navigable
small-world graph.

A hierarchical graph links pivots, which are vectors of a bounded sample that
lie well apart.  Every vector walks that graph to its nearest pivots and joins
their cells; vectors that share a cell are compared.  Cells are compared in
blocks of bounded size, so no task holds more than two blocks, however many
vectors there are or lie close together.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.components import components
from quotelake.llm.staging import bounded_sample, staged

COSINE = 0.95
LINKS = 16  # neighbours kept per pivot and layer
ENTRIES = 16  # pivots from which a lookup steps to their neighbours
ENTRY_ROWS = 1024  # pivots compared to find them, or 1/LINKS of all if that is more
CELL_ROWS = 2_500  # vectors per pivot
LEAST_PIVOTS = 64
PIVOT_NUMBERS = 1 << 22  # bound on the components of all pivots together
SPREAD = 0.8  # cosine from which one of two pivots is left out
CELLS = (3, 4, 6, 8)  # cells a vector joins: the first number that reaches RECALL
RECALL = 0.98  # of an audited vector's links, on average
AUDITED = 1024
BLOCK_NUMBERS = 1 << 21  # components in a block; larger cells are compared block by block
PAIRS = 1 << 20  # compared at once


class Pivots(NamedTuple):
    """Pivots in random order and the neighbours of each; -1 fills unused links."""

    vectors: np.ndarray  # unit vectors in single precision
    links: np.ndarray


def unit_rows(values: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in values])
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def beams(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest vectors that each query reaches from its entry.

    Each step visits the neighbours of the best unvisited vectors in every
    beam, until all vectors in view have been visited.
    """
    n, row = len(queries), np.arange(len(queries))[:, None]
    step = min(max(4, width // 16), width)
    seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for -1
    seen[:, -1] = True
    ids = entry.reshape(n, 1)
    seen[row, ids] = True
    near = np.einsum("qd,qkd->qk", queries, vectors[ids])
    fresh = np.ones_like(ids, bool)
    while True:
        score = np.where(fresh, near, -np.inf)
        best = np.argpartition(-score, step - 1, 1)[:, :step] if score.shape[1] > step else np.broadcast_to(np.arange(score.shape[1]), score.shape)
        chosen = np.isfinite(score[row, best])
        if not chosen.any():
            return ids, near
        fresh[row, best] = False
        found = np.sort(np.where(chosen[:, :, None], links[ids[row, best]], -1).reshape(n, -1), 1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[row, found]] = -1
        seen[row, found] = True
        close = np.where(found >= 0, np.einsum("qd,qkd->qk", queries, vectors[found]), -np.inf)
        ids, near, fresh = np.hstack([ids, found]), np.hstack([near, close]), np.hstack([fresh, found >= 0])
        if ids.shape[1] > width:
            keep = np.argpartition(-near, width - 1, 1)[:, :width]
            ids, near, fresh = ids[row, keep], near[row, keep], fresh[row, keep]


def _choose(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """``LINKS`` of the candidates of each row: half nearer to the vector than
    to one another, so that links lead out of a dense group, then the nearest."""
    row = np.arange(len(ids))[:, None]
    order = np.argsort(-near, 1, kind="stable")[:, : 2 * LINKS]
    ids, near = ids[row, order], near[row, order]
    picked = vectors[ids]
    mutual = picked @ picked.transpose(0, 2, 1)
    apart, nearest = np.zeros(ids.shape, bool), np.full(ids.shape, -np.inf)
    for k in range(ids.shape[1]):
        apart[:, k] = (near[:, k] > nearest[:, k]) & (apart.sum(1) < LINKS // 2) & np.isfinite(near[:, k])
        nearest = np.where(apart[:, k, None], np.maximum(nearest, mutual[:, :, k]), nearest)
    keep = np.argsort(-(near + 4 * apart), 1, kind="stable")[:, :LINKS]
    out = np.where(np.isfinite(near[row, keep]), ids[row, keep], -1)
    return np.pad(out, ((0, 0), (0, LINKS - out.shape[1])), constant_values=-1)


def _enter(vectors: np.ndarray, upper: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The nearest vector found in the layers above, from the top down."""
    entry = np.zeros(len(queries), np.int64)
    for links in upper[::-1]:
        ids, near = beams(vectors, links, queries, entry, 4)
        entry = ids[np.arange(len(ids)), near.argmax(1)]
    return entry


def _layer(vectors: np.ndarray, size: int, upper: list[np.ndarray]) -> np.ndarray:
    """Link the first ``size`` vectors, in batches that at most double them."""
    links = np.full((size, LINKS), -1, np.int64)
    done = 0
    while done < size:
        new = np.arange(done, min(size, done + min(max(done, 256), 1024)))
        queries = vectors[new]
        near = queries @ queries.T
        np.fill_diagonal(near, -np.inf)
        top = np.argsort(-near, 1, kind="stable")[:, : 2 * LINKS]
        ids, near = new[top], np.take_along_axis(near, top, 1)
        if done:
            found, close = beams(vectors, links[:done], queries, _enter(vectors, upper, queries) % done, 2 * LINKS)
            ids, near = np.hstack([ids, found]), np.hstack([near, np.where(found >= 0, close, -np.inf)])
        links[new] = _choose(vectors, ids, near)
        # links back: each neighbour chooses among its old links and its new admirers
        source, target = np.repeat(new, LINKS), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("kd,kd->k", vectors[source], vectors[target]), target))
        source, target = source[order], target[order]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        offered = np.full((len(touched), 2 * LINKS), -1, np.int64)
        offered[np.repeat(np.arange(len(touched)), count)[place < 2 * LINKS], place[place < 2 * LINKS]] = source[place < 2 * LINKS]
        ids = np.sort(np.hstack([links[touched], offered]), 1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        near = np.where(ids >= 0, np.einsum("qd,qkd->qk", vectors[touched], vectors[ids]), -np.inf)
        links[touched] = _choose(vectors, ids, near)
        done = new[-1] + 1
    return links


def _apart(vectors: np.ndarray) -> np.ndarray:
    """The vectors without those too close to an earlier one that stays: a
    dense group keeps few pivots, so its members meet in the same cells."""
    kept = vectors[:0]
    for part in np.split(vectors, range(256, len(vectors), 256)):
        part = part[~(part @ kept.T >= SPREAD).any(1)]
        close, stays = part @ part.T >= SPREAD, np.ones(len(part), bool)
        for i in range(1, len(part)):
            stays[i] = not close[i, :i][stays[:i]].any()
        kept = np.concatenate([kept, part[stays]])
    return kept


def build_graph(vectors: np.ndarray) -> Pivots:
    """The graph is built from the top: each layer links the first 1/``LINKS``
    of the pivots below, and leads the next one's pivots to their neighbours."""
    order = np.random.default_rng(3).permutation(np.lexsort(vectors.T))
    vectors = _apart(vectors[order].astype(np.float32))
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    layers: list[np.ndarray] = []
    for size in sizes[::-1]:
        layers.insert(0, _layer(vectors, size, layers))
    return Pivots(vectors, layers[0])


def nearest_cells(pivots: Pivots | None, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """The cells of each vector, nearest pivot first; -1 fills the rows.

    A cell is left out where all vectors linked to this one must lie nearer to
    its first pivot: those that share the cell share the first one too.
    Without pivots, all vectors lie in cell 0.
    """
    if pivots is None:
        return np.zeros((len(vectors), 1), np.int64)
    pivot, links = pivots
    cells, reach = np.full((len(vectors), CELLS[-1]), -1, np.int64), np.sqrt(2 - 2 * cosine)
    upper = pivot[: max(ENTRY_ROWS, len(pivot) // LINKS)]
    for k in range(0, len(vectors), 256):
        some = vectors[k : k + 256].astype(np.float32)
        entries = np.argpartition(-(some @ upper.T), min(ENTRIES, len(upper)) - 1, 1)[:, :ENTRIES]
        ids = np.sort(np.hstack([entries, links[entries].reshape(len(some), -1)]), 1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        near = np.where(ids >= 0, (pivot[ids] @ some[:, :, None])[:, :, 0], -np.inf)
        order = np.argsort(-near, 1, kind="stable")[:, : CELLS[-1]]
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        between = np.einsum("qd,qkd->qk", pivot[ids[:, 0]], pivot[ids])
        needed = near[:, :1] - near <= reach * np.sqrt(np.maximum(2 - 2 * between, 0)) + 1e-5
        cells[k : k + 256, : ids.shape[1]] = np.where(needed & np.isfinite(near), ids, -1)
    return np.take_along_axis(cells, np.argsort(cells < 0, 1, kind="stable"), 1)


def _by_length(values: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and unit vectors of the vectors of each length."""
    lengths = values.map(len).to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield int(length), at, unit_rows(values.iloc[at])


def _padded(cells: pd.Series) -> np.ndarray:
    """Lists of cells as the rows of a matrix; -1 fills them."""
    out = np.full((len(cells), CELLS[-1]), -1, np.int64)
    out[np.arange(CELLS[-1]) < cells.map(len).to_numpy()[:, None]] = np.concatenate(cells.to_list())
    return out


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair in ``root``, which names every row's root."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        split = low != high
        if not split.any():
            return
        a, b = a[split], b[split]
        np.minimum.at(root, high[split], low[split])
        while (root[root] != root).any():
            root[:] = root[root]


def _meet_first(earlier: np.ndarray, kind: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the rows of each pair share no earlier cell, where the pair
    would count already.  ``earlier`` lists those cells per kind of row."""
    def none_shared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return ~((x[..., :, None] == y[..., None, :]) & (x[..., :, None] >= 0)).any((-1, -2))

    if len(earlier) ** 2 < len(a):
        return none_shared(earlier[:, None], earlier[None])[kind[a], kind[b]]
    return none_shared(earlier[kind[a]], earlier[kind[b]])


def find_links(block: pd.DataFrame, cosine: float = COSINE) -> pd.DataFrame:
    """Links within one block of a cell, or between two: per linked vector
    their number, and edges (id, root) that connect all linked vectors.

    Single precision decides all pairs but those near the bound, which are
    compared in double precision.  Pairs are counted as they are found.
    """
    block = block.sort_values("part", kind="stable")
    ids, copies, part = (block[c].to_numpy() for c in ("vec_id", "copies", "part"))
    exact, cell = unit_rows(block["embedding"]), block["cell"].iloc[0]
    about, doubt = exact.astype(np.float32), 1e-5 + exact.shape[1] * 2.0**-23
    cells = _padded(block["cells"])
    earlier, kind = np.unique(np.sort(np.where(cells < cell, cells, -1), 1), axis=0, return_inverse=True)
    kind = kind.reshape(-1)
    within = block["first"].iloc[0] == block["second"].iloc[0]
    border = len(ids) if within else int((part == part[0]).sum()) if part[0] != part[-1] else 0
    root, links, start = np.arange(len(ids)), np.zeros(len(ids), np.int64), 0
    while start < border:
        other = start if within else border
        stop = min(border, start + max(1, PAIRS // (len(ids) - other)))
        near = (about[start:stop] @ about[other:].T).ravel()
        hit = np.flatnonzero(near >= cosine - doubt)
        a, b = np.divmod(hit, len(ids) - other)
        a, b, near = a + start, b + other, near[hit]
        real = ids[a] != ids[b]
        if within:
            real &= a < b
        a, b, near = a[real], b[real], near[real]
        if len(a):
            unsure = np.flatnonzero(near < cosine + doubt)
            real = _meet_first(earlier, kind, a, b)
            for some in np.split(unsure, range(65536, len(unsure), 65536)):
                real[some] &= np.einsum("kd,kd->k", exact[a[some]], exact[b[some]]) >= cosine
            a, b = a[real], b[real]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            _merge(root, a, b)
        start = stop
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "root": ids[root[linked]], "links": links[linked]})


def _fit_pivots(vectors: DataFrame) -> dict[int, Pivots]:
    """A graph of pivots for each length of vectors in a bounded sample."""
    total, numbers = vectors.agg(F.count("*"), F.avg(F.size("embedding"))).first()
    if not total:
        return {}
    rows = max(LEAST_PIVOTS, min(total // CELL_ROWS, int(PIVOT_NUMBERS / numbers)))
    sample = bounded_sample(vectors, F.col("embedding"), rows).select("embedding", F.size("embedding").alias("length")).distinct()

    def build(some: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"length": some["length"].iloc[:1], "graph": [pickle.dumps(tuple(build_graph(unit_rows(some["embedding"]))))]})

    return {r["length"]: Pivots(*pickle.loads(r["graph"])) for r in sample.groupBy("length").applyInPandas(build, "length int, graph binary").collect()}


def _cells_needed(routed: DataFrame, cosine: float) -> int:
    """How many cells a vector must join.  A bounded sample of vectors is
    compared with all others, and each link found is looked up in the cells."""
    audited = bounded_sample(routed, F.col("vec_id"), AUDITED).select("vec_id", "embedding", "cells").toPandas()
    if not len(audited):
        return CELLS[0]
    known = {length: (at, vectors) for length, at, vectors in _by_length(audited["embedding"])}
    own, cells = audited["vec_id"].to_numpy(), _padded(audited["cells"])

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            for length, at, vectors in _by_length(batch["embedding"]):
                if length not in known:
                    continue
                places, queries = known[length]
                row, query = np.nonzero(vectors.astype(np.float32) @ queries.astype(np.float32).T >= cosine)
                row, query = at[row], places[query]
                row, query = row[ids[row] != own[query]], query[ids[row] != own[query]]
                if len(row):
                    theirs = _padded(batch["cells"].iloc[row])
                    met = {f"met_{n}": ((theirs[:, :n, None] == cells[query][:, None, :n]) & (theirs[:, :n, None] >= 0)).any((1, 2)) for n in CELLS}
                    yield pd.DataFrame({"query": query, "links": 1, **met}).groupby("query", as_index=False).sum()

    names = ["links", *(f"met_{n}" for n in CELLS)]
    counts = routed.select("vec_id", "embedding", "cells").mapInPandas(audit, ", ".join(f"{c} long" for c in ["query", *names]))
    shares = counts.groupBy("query").agg(*(F.sum(c).alias(c) for c in names)).agg(*(F.avg(F.col(c) / F.col("links")) for c in names[1:])).first()
    return next((n for n, share in zip(CELLS, shares) if share is None or share >= RECALL), CELLS[-1])


def deal_blocks(routed: DataFrame) -> DataFrame:
    """A row for each vector and comparison it takes part in.

    A comparison is named by ``length, cell, first, second``: it is within one
    block of a cell, or between two.  ``part`` is the vector's own block.
    """
    members = routed.withColumn("length", F.size("embedding")).withColumn("cell", F.explode("cells"))
    blocks = F.ceil(F.col("count") * F.col("length") / BLOCK_NUMBERS).alias("blocks")
    # only cells of more than one block are listed, so the list stays short
    large = members.groupBy("length", "cell").count().select("length", "cell", blocks).where("blocks > 1")
    dealt = members.join(F.broadcast(large), ["length", "cell"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("vec_id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return dealt.select("vec_id", "copies", "embedding", "cells", "length", "cell", "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))


def near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row of ``embeddings``.

    ``n_links`` counts the other vectors found with a cosine of at least
    ``cosine``; ``component_id`` is the smallest id reachable over such links,
    and only that vector is ``kept``.  Vectors that are null, empty or zero, or
    hold null or non-finite components link with nothing, nor do vectors of
    different lengths.  Equal vectors are looked up once.  ``vec_id`` must not
    be null.
    """
    usable = F.expr("coalesce(forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0), false)")
    rows = embeddings.select("vec_id", "embedding", usable.alias("usable"))
    vectors = rows.where("usable")
    pivots = embeddings.sparkSession.sparkContext.broadcast(_fit_pivots(vectors))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = np.full((len(batch), CELLS[-1]), -1, np.int64)
            for length, at, units in _by_length(batch["embedding"]):
                found = nearest_cells(pivots.value.get(length), units, cosine)
                cells[at, : found.shape[1]] = found
            yield batch.assign(cells=[c[c >= 0] for c in cells])

    groups = vectors.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    schema = groups.schema.simpleString()[len("struct<") : -1]
    each = staged(groups.mapInPandas(route, f"{schema},cells:array<int>"), "routed-vectors")
    dealt = deal_blocks(each.withColumn("cells", F.slice("cells", 1, _cells_needed(each, cosine))))
    found = staged(
        dealt.groupBy("length", "cell", "first", "second").applyInPandas(lambda block: find_links(block, cosine), "id long, root long, links long"),
        "vector-links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    # 128 bits stand for a vector, so that the vectors themselves are not shuffled again
    marks = F.xxhash64("embedding").alias("mark"), F.xxhash64(F.lit("second"), "embedding").alias("mark2")
    resolved = each.select(*marks, F.col("vec_id").alias("id"), "copies").join(links.join(reached, "id"), "id", "left")
    marked = rows.select("vec_id", *(F.when(F.col("usable"), m).alias(n) for m, n in zip(marks, ("mark", "mark2"))))
    output = marked.join(resolved, ["mark", "mark2"], "left")
    component = F.coalesce("component", "id", "vec_id")
    return output.select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
