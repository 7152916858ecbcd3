"""Mix sources to target weights by balanced sampling.

A source whose target is 2.3 times its size is taken twice in full, and 0.3
of its documents once more.  Which ones is decided by the cube method:
inclusion probabilities move, within the null space of the constraints,
until they reach 0 or 1, which keeps each source's word and document totals
at their expected values.  Blocks of a source run apart; the few documents
that a block leaves undecided meet in the next round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.staging import staged

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK = 4096  # documents decided together
LANDING = 10  # documents left for the last choice, beside up to two undecided ones
CLOSE = 1e-9


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source of ``sizes(source, source_size)``.

    Sources in code point order, null last, have ``weights`` in turn and share
    the total of all sizes.  A target stops at ``most`` times its source's
    size; the rest is shared again by weight.  With sources ordered by the
    level at which they are full, one running sum finds the level at which
    the targets add up.  Only this table of one row per source is ordered.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1).cast("int"))
    by_level = Window.orderBy("full_at", F.asc_nulls_last("source"))
    ranked = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * float(most)).withColumn("full_at", F.col("cap") / F.col("weight"))
    full = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(Window.partitionBy()) - full) / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", level)
    found = F.min_by(F.when(F.col("full_at") >= F.col("level"), F.col("level")), F.when(F.col("full_at") >= F.col("level"), F.col("full_at"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.least("cap", F.coalesce(found, F.col("full_at")) * F.col("weight")).alias("target"))


def fly(size: list[float], chance: list[float], draws: list[float]) -> list[float]:
    """Move ``chance`` to 0 or 1 while the expected words and documents stay.

    Three undecided documents always allow a move that changes neither total;
    each move decides at least one.  At most two stay undecided.
    """
    chance = list(chance)
    moving: list[int] = []
    waiting = iter(i for i, p in enumerate(chance) if CLOSE < p < 1 - CLOSE)
    for draw in draws * 2:
        while len(moving) < 3 and (i := next(waiting, None)) is not None:
            moving.append(i)
        if len(moving) < 2:
            break
        a, b, *c = (size[i] for i in moving)
        if len(moving) == 2 and a != b:
            break
        move = [b - c[0], c[0] - a, a - b] if c and not a == b == c[0] else [1.0, -1.0]
        up = min((1 - chance[i] if u > 0 else -chance[i]) / u for i, u in zip(moving, move) if u)
        down = min((chance[i] if u > 0 else chance[i] - 1) / u for i, u in zip(moving, move) if u)
        by = up if draw * (up + down) < down else -down
        for i, u in zip(moving, move):
            chance[i] = min(1.0, max(0.0, chance[i] + by * u))
        moving = [i for i in moving if CLOSE < chance[i] < 1 - CLOSE]
    return [float(round(p)) if min(p, 1 - p) <= CLOSE else p for p in chance]


def land(size: list[float], chance: list[float]) -> list[float]:
    """Settle the last few undecided documents: of all ways to round them, the
    one nearest to the expected words, then to the expected documents."""
    rest = [i for i, p in enumerate(chance) if 0 < p < 1]
    ways = np.arange(1 << len(rest))[:, None] >> np.arange(len(rest)) & 1
    off = ways - np.array([chance[i] for i in rest])
    miss = np.abs(off @ np.array([size[i] for i in rest])) + np.abs(off.sum(1)) / 1000
    out = list(chance)
    for i, taken in zip(rest, ways[miss.argmin()].tolist()):
        out[i] = float(taken)
    return out


def _decide(block: pd.DataFrame) -> pd.DataFrame:
    """Fly large documents first.  Where no other block follows, ``LANDING``
    documents of all but the largest sizes wait for the landing, which needs
    large and small ones to even out what is left."""
    block = block.sort_values(["size", "draw"], ascending=[False, True], kind="stable", ignore_index=True)
    size, chance, draws = block["size"].astype(float).to_numpy(), block["chance"].to_numpy(copy=True), (block["draw"] / 2.0**30).to_numpy()
    last, n = block["blocks"].iloc[0] == 1, len(block)
    flying = np.ones(n, bool)
    if last:
        flying[np.linspace(n // 4, n - 1, LANDING).astype(int)] = False
    chance[flying] = fly(size[flying].tolist(), chance[flying].tolist(), draws[flying].tolist())
    block["chance"] = land(size.tolist(), chance.tolist()) if last else chance
    return block


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` per document.

    ``copies`` (0 to ``most``) says how often the mix takes the document.
    Rows that share ``doc_id`` and ``source`` are taken alike.  Empty and null
    texts have size 0 and change no total.  Reruns agree: all draws are hashes
    of the ids.
    """
    rows = staged(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    units = rows.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
    targets = staged(source_targets(sources.drop("blocks"), weights, most).join(sources.select(F.col("source").alias("s"), "blocks"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
                     .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "mix-targets")
    plan = targets.select(F.col("source").alias("s"), "source_size", "target", "blocks", "rate")
    by_source = F.col("source").eqNullSafe(F.col("s"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30))
    moving = units.join(plan, by_source).select("doc_id", "source", "size", (F.col("rate") - F.floor("rate")).alias("chance"), draw.alias("draw"), F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block"), "blocks")
    decided = None
    while True:
        flown = staged(moving.groupBy("source", "block").applyInPandas(_decide, moving.schema), "mix-round")
        settled = flown.where("chance IN (0, 1)").select("doc_id", "source", F.col("chance").cast("int").alias("extra"))
        decided = settled if decided is None else decided.union(settled)
        moving = flown.where("chance NOT IN (0, 1)").withColumns({"block": F.floor(F.col("block") / 1024), "blocks": F.ceil(F.col("blocks") / 1024)})
        if moving.isEmpty():
            break
    chosen = decided.select(F.col("doc_id").alias("d"), F.col("source").alias("c"), "extra")
    taken = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("d")) & F.col("source").eqNullSafe(F.col("c")))
    return taken.join(plan, by_source).select("doc_id", "source", "size", "source_size", "target", (F.floor("rate").cast("int") + F.col("extra")).alias("copies"))
