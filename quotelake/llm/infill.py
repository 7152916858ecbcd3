"""Fill-in-the-middle examples from whole documents.

A text is cut at two of its line ends into prefix, middle and suffix, which
are written in another order between markers.  The cuts are drawn as line
ranks.  An indexable skip list turns a rank into a character position: each
link carries how many lines and how many characters it passes over, so a
descent through the express lanes adds up both without visiting every line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FANOUT = 16  # links of one lane under each link of the lane above


class LineIndex:
    """Skip list over the lines of ``text``; a line includes its line feed."""

    def __init__(self, text: str):
        pieces = text.split("\n")
        widths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        widths[:-1] += 1
        chars = widths if widths[-1] else widths[:-1]
        units = np.ones(len(chars), np.int64)
        self.lines = len(chars)
        self.lanes = [(units, chars)]
        while len(units) > FANOUT:
            heads = np.arange(0, len(units), FANOUT)
            units, chars = np.add.reduceat(units, heads), np.add.reduceat(chars, heads)
            self.lanes.append((units, chars))

    def reach(self, rank: int) -> int:
        """Characters before line ``rank`` (0 to ``lines``)."""
        link = passed = 0
        for units, chars in reversed(self.lanes):
            link *= FANOUT
            while link < len(units) and units[link] <= rank:
                rank -= int(units[link])
                passed += int(chars[link])
                link += 1
        return passed


CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("lines", "first", "second")])


@F.arrow_udf(CUTS)
def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Lines of each text, and characters before its two cuts.  The cut ranks
    are the draws modulo the number of possible cuts."""
    found = []
    for t, a, b in zip(text, one.to_pylist(), other.to_pylist()):
        index = LineIndex(t.as_py())
        low, high = sorted((a % (index.lines + 1), b % (index.lines + 1)))
        found.append((index.lines, index.reach(low), index.reach(high)))
    columns = zip(*found) if found else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], CUTS.names)


def id_draw(doc_id: Column, seed: int, group: int) -> Column:
    """The ``group``-th (from 1) 32-bit number of the SHA-256 of ``seed:doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * group - 7, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, seed: int = 7, infill_percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``(row, lines, form, prefix_chars, middle_chars, output)`` per document.

    ``row`` is the input row.  The form ``psm`` is prefix, suffix, middle;
    ``spm`` is suffix, prefix, middle.  Texts that are empty, hold a marker or
    are not drawn stay ``plain``, without cut positions.  A null text counts as
    empty.  Draws depend on ``seed`` and ``doc_id`` alone, so repeated rows are
    cut alike and a null id draws like an empty one.
    """
    doc_id = F.col("doc_id")
    text = F.coalesce("text", F.lit(""))
    cut = documents.select(F.struct("*").alias("row"), text.alias("whole"), _cuts(text, id_draw(doc_id, seed, 1), id_draw(doc_id, seed, 2)).alias("cut"))
    doc_id, text = F.col("row.doc_id"), F.col("whole")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (id_draw(doc_id, seed, 3) % 100 >= infill_percent), "plain")
        .when(id_draw(doc_id, seed, 4) % 100 < suffix_first_percent, "spm").otherwise("psm")
    )
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle, suffix = F.substr(text, F.lit(1), first), F.substr(text, first + 1, second - first), F.substr(text, second + 1)
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text)
    )
    infilled = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "row", F.col("cut.lines").alias("lines"), "form",
        F.when(infilled, F.col("cut.first")).alias("prefix_chars"),
        F.when(infilled, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        output.alias("output"),
    )


def original_text(output: Column, form: Column) -> Column:
    """The document's text, rebuilt from an example and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    second, third, last = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return F.when(form == "psm", F.concat(second, last, third)).when(form == "spm", F.concat(third, last, second)).otherwise(output)
