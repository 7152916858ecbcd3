"""End-to-end ranking and comparison reports.

Each job is a pure function from input DataFrames to its result plus a
``run_*`` twin that writes the outputs: the ranking CSV, the prompt text
and, when a model is supplied, its summary.  The result is persisted once so
the CSV, the prompt and the model call share one computation.  An ``out_dir``
of None builds the outputs without writing them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake import sinks
from quotelake.operators import reports as R
from quotelake.operators.compare import compare_periods, join_stats, top_movers
from quotelake.operators.parse import complete_quotes, record_type_counts, traded_in
from quotelake.operators.ranking import measure_order, rank_all, top_n, top_n_per_group
from quotelake.operators.resolve import auto_top_returns
from quotelake.operators.screens import comparable_condition, finite_only, liquid_condition, traded_condition
from quotelake.operators.stats import STATS_COLUMNS, ticker_stats

RANKING_COLUMNS = ("rank", "ticker") + STATS_COLUMNS


@dataclass
class ReportOutput:
    result: DataFrame
    reports: DataFrame


def liquid_top_report(lines: DataFrame, min_first_price: float = 1.0, min_days: int = 10,
                      min_volume: int = 100, n: int = 10) -> DataFrame:
    """The ``n`` best-returning liquid tickers from raw quote lines.

    Rows are parsed with the slim layout (tickers stripped at the ends
    only), screened for liquidity and ranked by return, then ticker.
    """
    stats = ticker_stats(complete_quotes(lines, slim=True, flag=True))
    screened = finite_only(stats.where(liquid_condition(min_first_price, min_days, min_volume)))
    return top_n(screened, measure_order(), n).select(*RANKING_COLUMNS)


def traded_top_report(lines: DataFrame, min_days: int = 10, min_total_volume: int = 1, n: int = 10) -> DataFrame:
    """The ``n`` best returns among tickers that actually traded (full parse)."""
    stats = ticker_stats(complete_quotes(lines, flag=True))
    screened = finite_only(stats.where(traded_condition(min_days, min_total_volume)))
    return top_n(screened, measure_order(), n).select(*RANKING_COLUMNS)


def rank_returns(lines: DataFrame) -> DataFrame:
    """Every ticker ranked by return, best first, null returns last."""
    returns = ticker_stats(complete_quotes(lines, flag=True)).select("ticker", "return_pct")
    return rank_all(returns, measure_order()).select("rank", "ticker", "return_pct")


def compare_years(lines: DataFrame, label_a: int = 2023, label_b: int = 2024, screened: bool = True,
                  min_first_price: float = 1.0, min_days: int = 10, min_volume: int = 100) -> DataFrame:
    """Per-ticker comparison of two calendar years, each side screened alone.

    The years are sought in the raw lines, so the scan skips other ones.
    """
    screen = (lambda sfx: comparable_condition(min_first_price, min_days, min_volume, sfx)) if screened else None
    dated = traded_in(lines, label_a, label_b)
    return compare_periods(complete_quotes(dated, flag=True), F.year("trade_date"), label_a, label_b, screen)


def period_top_reports(lines: DataFrame, period, n: int = 10, min_first_price: float = 1.0,
                       min_days: int = 10, min_volume: int = 100) -> DataFrame:
    """One liquid top-``n`` ranking per report_id, all reports in one job.

    ``period`` is a column expression over complete quote rows (a month, a
    market type, ...).  The per-report limit is applied before the shuffle.
    """
    complete = complete_quotes(lines, flag=True).withColumn("report_id", period)
    stats = ticker_stats(complete, keys=("report_id", "ticker"))
    screened = finite_only(stats.where(liquid_condition(min_first_price, min_days, min_volume)))
    return top_n_per_group(screened, ["report_id"], measure_order(), n).select(
        "report_id", *RANKING_COLUMNS
    )


def one_prompt(lines: DataFrame, report_id: str, template: str, *args) -> DataFrame:
    """The prompt of a single report from its ``rank, line`` rows, even if there are none."""
    header = lines.sparkSession.range(1).select(
        F.lit(report_id).alias("report_id"), F.lit(R.header_text(template, *args)).alias("header")
    )
    return R.build_prompts(lines.withColumn("report_id", F.lit(report_id)), header)


def ranking_prompt(ranking: DataFrame, report_id: str, template: str, *args) -> DataFrame:
    """The prompt of one ranking."""
    return one_prompt(R.ranking_lines(ranking.select("rank", "ticker", "return_pct")), report_id, template, *args)


def comparison_prompt(movers: DataFrame, label_a, label_b) -> DataFrame:
    """The prompt of the movers between two labelled inputs."""
    return one_prompt(R.comparison_lines(movers, label_a, label_b), "compare", R.HEADER_COMPARISON, label_a, label_b)


def grouped_prompts(ranking: DataFrame, header: Column) -> DataFrame:
    """A prompt per report_id of a table of rankings."""
    lines = R.ranking_lines(ranking.select("report_id", "rank", "ticker", "return_pct"))
    return R.build_prompts(lines, ranking.select("report_id").distinct().withColumn("header", header))


def _summarized(prompts: DataFrame, out_dir: str | None, summarizer) -> DataFrame:
    """The prompts with their summaries.  With ``out_dir`` they are written, and
    so are the model's responses, which a later run into the folder reuses."""
    if out_dir:
        reports = R.summarize_once(prompts, summarizer, f"{out_dir}/responses").persist()
        sinks.write_text_reports(reports, f"{out_dir}/report")
        return reports
    return R.summarize_reports(prompts, summarizer).persist()


def run_liquid_top_report(lines: DataFrame, out_dir: str | None = None, summarizer=None, **params) -> ReportOutput:
    """Ranking CSV, prompt and optional model summary for the liquid top-N."""
    ranking = liquid_top_report(lines, **params).persist()
    if out_dir:
        sinks.write_csv_report(ranking, f"{out_dir}/ranking")
    return ReportOutput(ranking, _summarized(ranking_prompt(ranking, "liquid_top", R.HEADER_INVESTIGATIVE), out_dir, summarizer))


def run_traded_top_report(lines: DataFrame, out_dir: str | None = None, summarizer=None,
                          min_days: int = 10, min_total_volume: int = 1, n: int = 10) -> ReportOutput:
    """Ranking CSV, prompt and optional model summary for the traded top-N."""
    ranking = traded_top_report(lines, min_days, min_total_volume, n).persist()
    if out_dir:
        sinks.write_csv_report(ranking, f"{out_dir}/ranking")
    prompt = ranking_prompt(ranking, "traded_top", R.HEADER_SCREENED, min_days, min_total_volume)
    return ReportOutput(ranking, _summarized(prompt, out_dir, summarizer))


def _run_comparison(comparison: DataFrame, label_a, label_b, n: int, out_dir: str | None, summarizer) -> ReportOutput:
    comparison = comparison.persist()
    movers = top_movers(comparison, label_a, label_b, n).persist()
    if out_dir:
        sinks.write_csv_report(comparison, f"{out_dir}/compare", "ticker", single_file=False)
        sinks.write_csv_report(movers, f"{out_dir}/top_movers")
    return ReportOutput(comparison, _summarized(comparison_prompt(movers, label_a, label_b), out_dir, summarizer))


def run_compare_periods(lines: DataFrame, out_dir: str | None = None, summarizer=None,
                        label_a: int = 2023, label_b: int = 2024, n: int = 20, **screen) -> ReportOutput:
    """Comparison CSV, top movers CSV, prompt and optional summary."""
    return _run_comparison(compare_years(lines, label_a, label_b, True, **screen), label_a, label_b, n, out_dir, summarizer)


def compare_sources(lines_a: DataFrame, lines_b: DataFrame, label_a: str, label_b: str, min_first_price: float = 1.0,
                    min_days: int = 10, min_volume: int = 100) -> DataFrame:
    """Per-ticker comparison of two separate inputs of quote lines, each
    screened alone.  Every date counts, whichever years the inputs cover."""
    a, b = (ticker_stats(complete_quotes(lines, flag=True)) for lines in (lines_a, lines_b))
    return join_stats(a, b, label_a, label_b, lambda sfx: comparable_condition(min_first_price, min_days, min_volume, sfx))


def run_compare_sources(lines_a: DataFrame, lines_b: DataFrame, label_a: str, label_b: str, out_dir: str | None = None,
                        summarizer=None, n: int = 20, **screen) -> ReportOutput:
    """Comparison CSV, top movers CSV, prompt and optional summary of two inputs."""
    comparison = compare_sources(lines_a, lines_b, label_a, label_b, **screen)
    return _run_comparison(comparison, label_a, label_b, n, out_dir, summarizer)


def run_parse_and_rank(lines: DataFrame, out_dir: str | None = None, show: int = 20) -> tuple[DataFrame, DataFrame]:
    """Record-type counts and the full ranking; every ticker is written."""
    counts = record_type_counts(lines)
    ranking = rank_returns(lines).persist()
    if out_dir:
        sinks.write_csv_report(counts, f"{out_dir}/record_types", "record_type")
        sinks.write_csv_report(ranking, f"{out_dir}/ranking", single_file=False)
    if show:
        ranking.orderBy("rank").show(show, truncate=False)
    return counts, ranking


def run_auto_top_report(prices: DataFrame, out_dir: str | None = None, summarizer=None, n: int = 10, **names) -> ReportOutput:
    """Top-N returns of any price table, found by column aliases."""
    ranking = auto_top_returns(prices, n, **names).persist()
    if out_dir:
        sinks.write_csv_report(ranking, f"{out_dir}/ranking")
    return ReportOutput(ranking, _summarized(ranking_prompt(ranking, "auto_top", R.HEADER_PLAIN), out_dir, summarizer))


def watchlist_reports(lists: DataFrame, lines: DataFrame) -> DataFrame:
    """Each stored list's quoted tickers ranked by return, one report per list."""
    from quotelake.operators.watchlist import watchlist_load

    entries = watchlist_load(lists).select("list_id", "ticker").distinct()
    stats = ticker_stats(complete_quotes(lines, flag=True))
    joined = entries.join(stats, "ticker")
    return top_n_per_group(joined, ["list_id"], measure_order(), None).select(
        "list_id", *RANKING_COLUMNS
    )


def run_period_top_reports(lines: DataFrame, period, out_dir: str | None = None, summarizer=None,
                           n: int = 10, **screen) -> ReportOutput:
    """Per-report rankings (one report per period value) with one prompt each."""
    ranking = period_top_reports(lines, period, n, **screen).persist()
    if out_dir:
        sinks.write_csv_report(ranking, f"{out_dir}/ranking", "report_id", "rank", single_file=False)
    prompts = grouped_prompts(ranking, F.lit(R.header_text(R.HEADER_INVESTIGATIVE)))
    return ReportOutput(ranking, _summarized(prompts, out_dir, summarizer))


def run_watchlist_reports(lists: DataFrame, lines: DataFrame, out_dir: str | None = None,
                          summarizer=None) -> ReportOutput:
    """Each list's ranking and one prompt per list."""
    ranking = watchlist_reports(lists, lines).persist()
    if out_dir:
        sinks.write_csv_report(ranking, f"{out_dir}/ranking", "list_id", "rank", single_file=False)
    named = ranking.withColumn("report_id", F.col("list_id").cast("string"))
    prompts = grouped_prompts(named, F.format_string(R.HEADER_WATCHLIST, F.lit("{n}"), F.col("report_id")))
    return ReportOutput(ranking, _summarized(prompts, out_dir, summarizer))


def bar_table_reports(tables: dict[str, DataFrame], summarizer=None) -> DataFrame:
    """Each table rendered as text; the text is the body of a prompt whose
    summary is requested from ``summarizer`` (null when none or on failure)."""
    texts = None
    for report_id, table in tables.items():
        t = R.table_text(table).select(F.lit(report_id).alias("report_id"), "text")
        texts = t if texts is None else texts.unionByName(t)
    prompt = F.concat(F.format_string(R.HEADER_TABLE, F.col("report_id")), F.lit("\n\n"), F.col("text"))
    summarized = R.summarize_reports(texts.withColumn("prompt", prompt), summarizer)
    return summarized.select("report_id", "text", "summary")
