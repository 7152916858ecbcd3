"""Report text: ranking lines, prompts, text tables and model summaries.

Reports are rows keyed by ``report_id`` (a period, a market, a list...), so
one job builds every report at once.  A report's lines are gathered with an
ordered ``collect_list`` inside its own group; groups are top-N rankings or
watchlists, whose size is bounded by the ranking or the list, never by the
quote table.

The model is a caller-supplied Python function ``prompt -> str | dict``.  It
runs in ``mapInPandas`` on executors; a missing model or a failed call keeps
the prompt, fills ``error`` and never fails the job.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions import columns as C

Summarizer = Callable[[str], object]

# The model call runs on Python workers; ship this module's functions by value
# so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prompt headers; %s placeholders are filled by Spark's format_string.
HEADER_PLAIN = "Below are the %s tickers with the highest price return. Give three short insights about them."
HEADER_SCREENED = (
    "Below are the %s tickers with the highest price return among those traded on at least %s days "
    "with a total volume of at least %s. Give three short insights about them."
)
HEADER_INVESTIGATIVE = (
    "Below are the %s liquid tickers with the highest raw price return (no adjustment for splits, "
    "dividends or quote factors). For the first five, suggest likely causes, the metrics to check "
    "and one next step."
)
HEADER_COMPARISON = (
    "Below are the %s tickers whose return changed most between %s and %s. For each one, suggest "
    "likely causes, the metrics to check and one next step."
)
HEADER_RESTATED = (
    "Later corrections changed this ranking. Below are the %s tickers with the highest price return in %s as they "
    "stand now. Say in three short points what readers of the first report should know."
)
HEADER_TABLE = "Below is a table of %s. Give three short insights about it."
HEADER_WATCHLIST = "Below are the %s tickers of watchlist %s ranked by price return. Give three short insights."


def ranking_lines(ranking: DataFrame, ticker: str = "ticker", measure: str = "return_pct") -> DataFrame:
    """``TICKER: R%`` per ranked row, R rounded half away from zero to 2 places;
    a ticker without a return (zero first price) reads ``TICKER: n/a``."""
    keys = [c for c in ranking.columns if c not in (ticker, measure)]
    value = F.coalesce(C.pct_text(measure), F.lit("n/a"))
    return ranking.select(*keys, F.concat(F.col(ticker), F.lit(": "), value).alias("line"))


def comparison_lines(movers: DataFrame, label_a, label_b) -> DataFrame:
    """``T: A% -> B% (delta D%), volA=VA, volB=VB`` per top mover; a missing
    value reads ``n/a`` so no line is lost."""

    def pct(c: str) -> Column:
        return F.coalesce(C.pct_text(c), F.lit("n/a"))

    def vol(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("n/a"))

    line = F.concat(
        F.col("ticker"), F.lit(": "),
        pct(f"return_pct_{label_a}"), F.lit(" -> "),
        pct(f"return_pct_{label_b}"), F.lit(" (delta "),
        pct("delta_return"), F.lit("), volA="),
        vol(f"total_volume_{label_a}"), F.lit(", volB="),
        vol(f"total_volume_{label_b}"),
    )
    return movers.select("rank", line.alias("line"))


def join_lines(rank: str = "rank", line: str = "line") -> Column:
    """Aggregate: a group's lines joined by LF in rank order."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(line).alias("l"))))
    return F.array_join(F.transform(ordered, lambda x: x["l"]), "\n")


def build_prompts(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One prompt per report in ``headers`` (``report_id, header``).

    ``lines`` holds ``report_id, rank, line``.  ``header`` may contain
    ``{n}``, replaced by the number of lines.  The prompt is the header, a
    blank line, then the lines joined by LF with nothing after the last.  A
    report without lines still gets a row with ``n_lines`` 0.
    """
    grouped = lines.groupBy("report_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"), join_lines().alias("body")
    )
    joined = headers.join(grouped, "report_id", "left")
    n = F.coalesce(F.col("n_lines"), F.lit(0).cast("bigint"))
    header = F.replace(F.col("header"), F.lit("{n}"), n.cast("string"))
    return joined.select(
        "report_id",
        n.alias("n_lines"),
        F.concat(header, F.lit("\n\n"), F.coalesce(F.col("body"), F.lit(""))).alias("prompt"),
    )


def header_text(template: str, *args) -> str:
    """Fill a header template; ``{n}`` stays for ``build_prompts``."""
    return template % (("{n}",) + tuple(args))


def _cell(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        text = C.fmt2(c)
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("null"))


def table_lines(table: DataFrame, columns: list[str] | None = None, rank: str = "rank") -> DataFrame:
    """One text line per row: the values joined by ' | '."""
    columns = columns or table.columns
    return table.select(
        F.col(rank).alias("_order"), F.concat_ws(" | ", *[_cell(table, c) for c in columns]).alias("line")
    )


def table_text(table: DataFrame, columns: list[str] | None = None, rank: str = "rank") -> DataFrame:
    """A whole table as one text: a header line of column names, then one
    line per row in ``rank`` order, joined by LF.  Every row is rendered."""
    columns = columns or table.columns
    lines = table_lines(table, columns, rank)
    header = " | ".join(columns)
    body = lines.agg(join_lines("_order", "line").alias("body"), F.count(F.lit(1)).alias("n"))
    return body.select(
        F.when(F.col("n") > 0, F.concat(F.lit(header + "\n"), F.col("body"))).otherwise(F.lit(header)).alias("text")
    )


def _call(summarizer: Summarizer, prompt: str) -> tuple[str | None, str | None, str | None]:
    try:
        result = summarizer(prompt)
    except Exception as exc:  # a failed call keeps the prompt
        return None, None, f"{type(exc).__name__}: {exc}"
    if isinstance(result, dict):
        summary = result.get("summary") or result.get("text")
        return (None if summary is None else str(summary)), json.dumps(result, default=str), None
    if result is None:
        return None, None, "empty response"
    return str(result), json.dumps({"text": str(result)}), None


def summarize_reports(
    reports: DataFrame,
    summarizer: Summarizer | None = None,
    text_col: str = "prompt",
) -> DataFrame:
    """Send each report's text to ``summarizer``; keep ``summary``, the raw
    response as JSON and the ``error`` per report.

    Calls run on executors, as many at a time as the reports have partitions.
    Retried tasks repeat calls; ``summarize_once`` keeps finished ones.
    Without a model no call is made.
    """
    if summarizer is None:
        none = F.lit(None).cast("string")
        return reports.select("*", none.alias("summary"), none.alias("raw"), F.lit("no model supplied").alias("error"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [_call(summarizer, p) for p in pdf[text_col]]
            pdf = pdf.copy()
            pdf["summary"] = [o[0] for o in out]
            pdf["raw"] = [o[1] for o in out]
            pdf["error"] = [o[2] for o in out]
            yield pdf

    schema = T.StructType(
        list(reports.schema.fields)
        + [T.StructField(n, T.StringType()) for n in ("summary", "raw", "error")]
    )
    return reports.mapInPandas(run, schema)


def summarize_once(reports: DataFrame, summarizer: Summarizer | None, store: str, calls_per_write: int = 256) -> DataFrame:
    """``summarize_reports`` with the responses kept in the table ``store``.

    Responses are stored by the SHA-256 of their prompt.  Equal prompts are sent
    once, and a prompt that has an answer is never sent again, by this or a
    later run.  Each task makes about one call, and every ``calls_per_write``
    calls are written before the next begin, so a lost task or a stopped run
    repeats only calls that were under way.  Failed calls are tried again by
    the next run.
    """
    if summarizer is None:
        return summarize_reports(reports, None)
    spark = reports.sparkSession
    answer = "prompt_hash string, summary string, raw string, error string"
    spark.createDataFrame([], answer).write.mode("append").parquet(store)  # so that it can be read
    prompts = reports.select(F.sha2("prompt", 256).alias("prompt_hash"), "prompt").where("prompt IS NOT NULL").dropDuplicates(["prompt_hash"])
    turn = F.pmod(F.xxhash64("prompt_hash"), F.lit(max(1, -(-prompts.count() // calls_per_write))))
    waiting = prompts.join(spark.read.schema(answer).parquet(store).where("error IS NULL"), "prompt_hash", "left_anti").withColumn("turn", turn)
    waiting = waiting.persist()
    for r in waiting.groupBy("turn").count().orderBy("turn").toLocalIterator():
        part = waiting.where(F.col("turn") == r["turn"]).drop("turn").repartition(r["count"])
        summarize_reports(part, summarizer).drop("prompt").write.mode("append").parquet(store)
    waiting.unpersist()
    answers = spark.read.schema(answer).parquet(store).groupBy("prompt_hash").agg(
        F.min_by(F.struct("summary", "raw", "error"), F.col("error").isNotNull()).alias("answer")
    )
    return reports.withColumn("prompt_hash", F.sha2("prompt", 256)).join(answers, "prompt_hash", "left").select(*reports.columns, "answer.*")
