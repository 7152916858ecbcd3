"""Every named query as a function of ``(spark, tables_dir)``.

``tables_dir`` holds the landed tables as ``<name>.parquet``: quote_lines,
bar_csv_rows, price_snapshots, watchlists, watchlist_requests and
zip_archives.  Each function reads whole tables and returns a lazy
DataFrame (jobs with side effects write first, then return their result).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import columns as C
from quotelake.operators import bars as B
from quotelake.operators import parse as P
from quotelake.operators import quality as Q
from quotelake.operators import reports as R
from quotelake.operators import resolve as V
from quotelake.operators import risk
from quotelake.operators import stats as S
from quotelake.operators import watchlist as W
from quotelake.operators.compare import top_movers as _top_movers
from quotelake.operators.screens import (
    comparable_condition,
    screen_liquid as _screen_liquid,
    screen_traded as _screen_traded,
)
from quotelake.plans import archives as Z
from quotelake.plans import incremental as I
from quotelake.plans import publishing
from quotelake.plans import rankings_review
from quotelake.plans import reports as J
from quotelake.session import ensure_checkpoint_dir
from quotelake.session import work_dir as _work_dir
from quotelake.sinks import write_parquet
from quotelake.sources import archives as A
from quotelake.sources import lines as L
from quotelake.sources.tables import read_table, read_watchlist_documents, table_path
from quotelake.streaming import streams as ST

YEAR_A, YEAR_B = 2023, 2024


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, under the session's shared checkpoint root."""
    ensure_checkpoint_dir(spark)
    return _work_dir(spark, name)


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "quote_lines")


def _complete(spark: SparkSession, d: str) -> DataFrame:
    return P.complete_quotes(_lines(spark, d))


def _flagged(spark: SparkSession, d: str) -> DataFrame:
    """Quote rows with the completeness flag the statistics fold in."""
    return P.complete_quotes(_lines(spark, d), flag=True)


def _bars(spark: SparkSession, d: str) -> DataFrame:
    return P.normalize_csv_bars(read_table(spark, d, "bar_csv_rows"))


# ------------------------------------------------------------------- parsing

def parse_quotes(spark: SparkSession, d: str) -> DataFrame:
    """Quote records (type 01) as the 26 typed fields, bad values null."""
    return P.parse_quotes(_lines(spark, d))


def parse_quotes_slim(spark: SparkSession, d: str) -> DataFrame:
    """Type, date, ticker (inner blanks kept), close, trades and quantity."""
    return P.parse_quotes_slim(_lines(spark, d))


def drop_incomplete(spark: SparkSession, d: str) -> DataFrame:
    """Parsed quote rows that have a ticker, a valid trade date and a close."""
    return _complete(spark, d)


def record_type_counts(spark: SparkSession, d: str) -> DataFrame:
    """Stored lines per record type, before any filtering."""
    return P.record_type_counts(_lines(spark, d))


# ---------------------------------------------------------------- statistics

def first_last_price(spark: SparkSession, d: str) -> DataFrame:
    """Each ticker's first and last close in (date, load, file, line) order."""
    return S.first_last_price(_flagged(spark, d))


def trading_days(spark: SparkSession, d: str) -> DataFrame:
    """Exact count of distinct trade dates per ticker."""
    return S.trading_days(_flagged(spark, d))


def approx_trading_days(spark: SparkSession, d: str) -> DataFrame:
    """HyperLogLog estimate of distinct trade dates per ticker."""
    return S.approx_trading_days(_flagged(spark, d))


def liquidity_totals(spark: SparkSession, d: str) -> DataFrame:
    """Trades and traded quantity summed per ticker."""
    return S.liquidity_totals(_flagged(spark, d))


def ticker_stats(spark: SparkSession, d: str) -> DataFrame:
    """Per-ticker first and last close, days, totals and percentage return."""
    return S.ticker_stats(_flagged(spark, d))


def ticker_returns(spark: SparkSession, d: str) -> DataFrame:
    """Unscreened return of every ticker."""
    return S.ticker_returns(_flagged(spark, d))


def rank_returns(spark: SparkSession, d: str) -> DataFrame:
    """Every ticker ranked by return, best first, null returns last."""
    return J.rank_returns(_lines(spark, d))


def yearly_ticker_stats(spark: SparkSession, d: str) -> DataFrame:
    """Ticker statistics per calendar year and ticker."""
    return S.yearly_ticker_stats(_flagged(spark, d))


def screen_traded(spark: SparkSession, d: str) -> DataFrame:
    """Tickers that actually traded: positive prices, ten days, trades and volume."""
    return _screen_traded(S.ticker_stats(_flagged(spark, d)))


def screen_liquid(spark: SparkSession, d: str) -> DataFrame:
    """Liquid tickers: first price at least 1.00, positive last price, ten days, volume 100."""
    return _screen_liquid(S.ticker_stats(_flagged(spark, d)))


def screen_comparable(spark: SparkSession, d: str) -> DataFrame:
    """Each year's statistics screened on their own before a comparison."""
    yearly = S.yearly_ticker_stats(_flagged(spark, d))
    return yearly.where(F.col("year").isin(YEAR_A, YEAR_B) & comparable_condition())


# ------------------------------------------------------------------ reports

def liquid_top_report(spark: SparkSession, d: str) -> DataFrame:
    """Flagship: the ten best-returning liquid tickers from raw quote lines."""
    return J.run_liquid_top_report(_lines(spark, d), work_dir(spark, "liquid_top_report")).result


def traded_top_report(spark: SparkSession, d: str) -> DataFrame:
    """The ten best returns among tickers that actually traded."""
    return J.run_traded_top_report(_lines(spark, d), work_dir(spark, "traded_top_report")).result


def parse_and_rank(spark: SparkSession, d: str) -> DataFrame:
    """The full ranking of every ticker by return, written as CSV with the
    record type counts; the first rows are shown."""
    _, ranking = J.run_parse_and_rank(_lines(spark, d), work_dir(spark, "parse_and_rank"))
    return ranking


def compare_stats(spark: SparkSession, d: str) -> DataFrame:
    """2023 against 2024 per ticker, unscreened, with presence flags and deltas."""
    return J.compare_years(_lines(spark, d), YEAR_A, YEAR_B, screened=False)


def compare_periods(spark: SparkSession, d: str) -> DataFrame:
    """2023 against 2024 per ticker, each year screened alone, with flags and deltas."""
    return J.run_compare_periods(_lines(spark, d), work_dir(spark, "compare_periods"), label_a=YEAR_A, label_b=YEAR_B).result


def compare_sources(spark: SparkSession, d: str) -> DataFrame:
    """Stored quote lines against those in landed archives, with flags and deltas."""
    return J.run_compare_sources(
        _lines(spark, d), L.archived_lines(_archives(spark, d)), "stored", "landed",
        work_dir(spark, "compare_sources"), min_days=1,  # an archive holds few days
    ).result


def top_movers(spark: SparkSession, d: str) -> DataFrame:
    """The twenty screened tickers whose return changed most between the years."""
    return _top_movers(J.compare_years(_lines(spark, d), YEAR_A, YEAR_B), YEAR_A, YEAR_B, 20)


def period_top_reports(spark: SparkSession, d: str) -> DataFrame:
    """One liquid top-ten ranking per calendar month."""
    month = F.date_format("trade_date", "yyyy-MM")
    return J.run_period_top_reports(_lines(spark, d), month, work_dir(spark, "period_top_reports")).result


def market_top_reports(spark: SparkSession, d: str) -> DataFrame:
    """One liquid top-ten ranking per market type."""
    return J.run_period_top_reports(_lines(spark, d), F.col("market_type"), work_dir(spark, "market_top_reports")).result


def ranking_lines(spark: SparkSession, d: str) -> DataFrame:
    """'TICKER: R%' report lines of the flagship ranking."""
    return R.ranking_lines(J.liquid_top_report(_lines(spark, d)).select("rank", "ticker", "return_pct"))


def comparison_lines(spark: SparkSession, d: str) -> DataFrame:
    """Report lines of the top movers with both returns, the change and volumes."""
    return R.comparison_lines(top_movers(spark, d), YEAR_A, YEAR_B)


def build_prompts(spark: SparkSession, d: str) -> DataFrame:
    """Prompt text of the flagship and comparison reports."""
    liquid = J.ranking_prompt(J.liquid_top_report(_lines(spark, d)), "liquid_top", R.HEADER_INVESTIGATIVE)
    compare = J.comparison_prompt(top_movers(spark, d), YEAR_A, YEAR_B)
    return liquid.unionByName(compare)


def summarize_reports(spark: SparkSession, d: str) -> DataFrame:
    """Prompts of the standard reports sent to no model: summaries stay null
    and each row records why."""
    return R.summarize_reports(build_prompts(spark, d), None)


def watchlist_reports(spark: SparkSession, d: str) -> DataFrame:
    """Each stored watchlist's quoted tickers ranked by return."""
    lists = read_table(spark, d, "watchlists")
    return J.run_watchlist_reports(lists, _lines(spark, d), work_dir(spark, "watchlist_reports")).result


# --------------------------------------------------------------------- bars

def normalize_csv_bars(spark: SparkSession, d: str) -> DataFrame:
    """Text bar rows from delimited files as typed daily bars."""
    return _bars(spark, d)


def parse_daily_bars(spark: SparkSession, d: str) -> DataFrame:
    """Daily bars cut from quote lines with the standard offsets; lines with
    an impossible date are written apart."""
    bars, errors = P.parse_daily_bars(_lines(spark, d))
    write_parquet(errors, f"{work_dir(spark, 'parse_daily_bars')}/errors")
    return bars


def parse_daily_bars_as_coded(spark: SparkSession, d: str) -> DataFrame:
    """Daily bars cut with the legacy, shifted bdi and ticker offsets; lines
    with an impossible date are written apart."""
    bars, errors = P.parse_daily_bars(_lines(spark, d), as_coded=True)
    write_parquet(errors, f"{work_dir(spark, 'parse_daily_bars_as_coded')}/errors")
    return bars


def rounded_returns(spark: SparkSession, d: str) -> DataFrame:
    """Per-ticker start and end close over bars, return rounded to 2 places."""
    return B.rounded_returns(_bars(spark, d))


def top_returns(spark: SparkSession, d: str) -> DataFrame:
    """The ten best rounded bar returns."""
    return B.top_returns(_bars(spark, d))


def bottom_returns(spark: SparkSession, d: str) -> DataFrame:
    """The ten worst rounded bar returns."""
    return B.bottom_returns(_bars(spark, d))


def as_coded_top_returns(spark: SparkSession, d: str) -> DataFrame:
    """The ten best rounded returns over legacy-offset bars."""
    bars, _ = P.parse_daily_bars(_lines(spark, d), as_coded=True)
    return B.top_returns(bars)


def period_maxima(spark: SparkSession, d: str) -> DataFrame:
    """Per ticker, the latest 2023 date and highest 2023 close, independently."""
    return B.period_maxima(_bars(spark, d), YEAR_A)


def period_minima(spark: SparkSession, d: str) -> DataFrame:
    """Per ticker, the earliest 2024 date and lowest 2024 close, independently."""
    return B.period_minima(_bars(spark, d), YEAR_B)


def cross_period_return(spark: SparkSession, d: str) -> DataFrame:
    """Return from each ticker's last 2023 close to its first 2024 close."""
    return B.cross_period_return(_bars(spark, d), YEAR_A, YEAR_B)


def cross_period_return_as_coded(spark: SparkSession, d: str) -> DataFrame:
    """Legacy cross-year return: highest 2023 close to lowest 2024 close."""
    return B.cross_period_return(_bars(spark, d), YEAR_A, YEAR_B, as_coded=True)


def rank_cross_period(spark: SparkSession, d: str) -> DataFrame:
    """The ten best cross-year returns."""
    return B.rank_cross_period(cross_period_return(spark, d))


def table_text(spark: SparkSession, d: str) -> DataFrame:
    """The top bar returns rendered as a text table."""
    return R.table_text(top_returns(spark, d))


def bar_table_reports(spark: SparkSession, d: str) -> DataFrame:
    """Best, worst and cross-year bar tables as text, with model summaries
    (null here: no model is supplied)."""
    return J.bar_table_reports({
        "top": top_returns(spark, d),
        "bottom": bottom_returns(spark, d),
        "cross": rank_cross_period(spark, d),
    })


# ------------------------------------------------------------- price tables

def standardize_columns(spark: SparkSession, d: str) -> DataFrame:
    """A price table's ticker, close and date columns found by name aliases."""
    return V.standardize_columns(read_table(spark, d, "price_snapshots"))


def generic_returns(spark: SparkSession, d: str) -> DataFrame:
    """Every ticker of a price table with its own column names, ranked by return."""
    return V.generic_returns(read_table(spark, d, "price_snapshots"))


def auto_top_report(spark: SparkSession, d: str) -> DataFrame:
    """The ten best returns of a price table found by column aliases."""
    return J.run_auto_top_report(read_table(spark, d, "price_snapshots"), work_dir(spark, "auto_top_report")).result


# --------------------------------------------------------------- watchlists

def watchlist_load(spark: SparkSession, d: str) -> DataFrame:
    """One row per watchlist entry, in insertion order."""
    return W.watchlist_load(read_table(spark, d, "watchlists"))


def watchlist_add(spark: SparkSession, d: str) -> DataFrame:
    """Status of every valid add request: added or already there."""
    return W.watchlist_add(read_table(spark, d, "watchlists"), read_table(spark, d, "watchlist_requests"))


def watchlist_remove(spark: SparkSession, d: str) -> DataFrame:
    """Status of every valid remove request: removed or not found."""
    return W.watchlist_remove(read_table(spark, d, "watchlists"), read_table(spark, d, "watchlist_requests"))


def watchlist_bulk_update(spark: SparkSession, d: str) -> DataFrame:
    """The watchlists after applying every request in time order, written with
    the status of each request."""
    lists, requests = read_table(spark, d, "watchlists"), read_table(spark, d, "watchlist_requests")
    return W.run_watchlist_update(lists, requests, work_dir(spark, "watchlist_bulk_update"))


def watchlist_save(spark: SparkSession, d: str) -> DataFrame:
    """Updated watchlists with their JSON documents."""
    return W.watchlist_documents(watchlist_bulk_update(spark, d))


# ------------------------------------------------------------------ quality

def quote_quality_report(spark: SparkSession, d: str) -> DataFrame:
    """Per landed file, line counts by defect."""
    return Q.quote_quality_report(_lines(spark, d))


def file_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Per landed file, trailer record count against the records stored."""
    return Q.file_reconciliation(_lines(spark, d))


def dedupe_quote_records(spark: SparkSession, d: str) -> DataFrame:
    """Distinct quote record texts with their first delivery and copy count."""
    return Q.dedupe_quote_records(_lines(spark, d))




# ------------------------------------------------------------------ archives

def _archives(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "zip_archives")


def scan_zip_lines(spark: SparkSession, d: str) -> DataFrame:
    """Lines of each archive's first text member; the written table also names
    archives and members that cannot be read."""
    store = f"{work_dir(spark, 'scan_zip_lines')}/lines"
    write_parquet(A.zip_text_lines(_archives(spark, d)), store)
    return spark.read.parquet(store).where("error IS NULL").drop("error")


def expand_archives(spark: SparkSession, d: str) -> DataFrame:
    """Every member of every readable archive, with its bytes; what cannot be
    read is written apart."""
    return Z.run_expand_archives(_archives(spark, d), work_dir(spark, "expand_archives"))


def list_data_members(spark: SparkSession, d: str) -> DataFrame:
    """Delimited-data members of each archive (all members where none qualifies)."""
    return A.list_data_members(_archives(spark, d))


def profile_encoding(spark: SparkSession, d: str) -> DataFrame:
    """Each data member's text encoding guessed from its first bytes."""
    return A.profile_encoding(_archives(spark, d))


def profile_delimiter(spark: SparkSession, d: str) -> DataFrame:
    """Each data member's field delimiter guessed from a text sample."""
    return A.profile_delimiter(_archives(spark, d))


def scan_delimited(spark: SparkSession, d: str) -> DataFrame:
    """Inferred schema (one row per member column) of every delimited member."""
    return Z.delimited_schemas(_archives(spark, d), work_dir(spark, "scan_delimited"))


def scan_lines(spark: SparkSession, d: str) -> DataFrame:
    """Raw quote lines from the stored table and from archives, as one table."""
    return L.scan_lines(_lines(spark, d), _archives(spark, d))


def convert_archives(spark: SparkSession, d: str) -> DataFrame:
    """Every delimited member written as its own Parquet table; one status row per member."""
    return Z.convert_archives(_archives(spark, d), work_dir(spark, "convert_archives"))


def ingest_daily_bars(spark: SparkSession, d: str) -> DataFrame:
    """Bars from archived quote text written as Parquet with text dates."""
    return Z.run_ingest_daily_bars(_archives(spark, d), work_dir(spark, "ingest_daily_bars"))


def ingest_daily_bars_as_coded(spark: SparkSession, d: str) -> DataFrame:
    """The same bar ingest with the legacy offsets."""
    return Z.run_ingest_daily_bars(_archives(spark, d), work_dir(spark, "ingest_daily_bars_as_coded"), as_coded=True)


def ingest_csv_bars(spark: SparkSession, d: str) -> DataFrame:
    """Delimited bar files of all archives as one typed table of daily bars."""
    return Z.run_ingest_csv_bars(_archives(spark, d), work_dir(spark, "ingest_csv_bars"))


# --------------------------------------------------- ingest and maintenance

def ingest_quote_lines(spark: SparkSession, d: str) -> DataFrame:
    """Valid quote lines as a year-partitioned typed table; the rest quarantined."""
    return I.run_ingest_quote_lines(_lines(spark, d), work_dir(spark, "ingest_quote_lines"))


def merge_quote_corrections(spark: SparkSession, d: str) -> DataFrame:
    """Curated table after upserting every landed file."""
    return I.run_merge_quote_corrections(spark, _lines(spark, d), work_dir(spark, "merge_quote_corrections"))


def incremental_ticker_stats(spark: SparkSession, d: str) -> DataFrame:
    """Statistics maintained as quote files land."""
    return I.run_incremental_ticker_stats(spark, _lines(spark, d), work_dir(spark, "incremental_ticker_stats"))


def stream_quote_ingest(spark: SparkSession, d: str) -> DataFrame:
    """The typed quote table kept current from a stream of landed lines."""
    return ST.stream_quote_ingest(spark, ST.file_glob(table_path(d, "quote_lines")), work_dir(spark, "stream_quote_ingest"))


def stream_ticker_stats(spark: SparkSession, d: str) -> DataFrame:
    """Ticker statistics kept current from a stream of landed lines."""
    return ST.stream_ticker_stats(spark, ST.file_glob(table_path(d, "quote_lines")), work_dir(spark, "stream_ticker_stats"))


def stream_file_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """File reconciliation kept current from a stream of landed lines."""
    return ST.stream_file_reconciliation(
        spark, ST.file_glob(table_path(d, "quote_lines")), work_dir(spark, "stream_file_reconciliation")
    )


def stream_watchlist_updates(spark: SparkSession, d: str) -> DataFrame:
    """Watchlists kept current from a stream of requests."""
    return ST.stream_watchlist_updates(
        spark, read_table(spark, d, "watchlists"), ST.file_glob(table_path(d, "watchlist_requests")),
        work_dir(spark, "stream_watchlist_updates"),
    )


def monthly_ticker_stats(spark: SparkSession, d: str) -> DataFrame:
    """Ticker statistics per calendar month and ticker."""
    return S.monthly_ticker_stats(_flagged(spark, d))


def yearly_market_stats(spark: SparkSession, d: str) -> DataFrame:
    """Ticker statistics per calendar year, market type and ticker."""
    return S.yearly_market_stats(_flagged(spark, d))


def split_adjusted_returns(spark: SparkSession, d: str) -> DataFrame:
    """Raw and split-adjusted return of every ticker and market type."""
    return risk.split_adjusted_returns(I.merge_quote_corrections(_lines(spark, d)))


def risk_stats(spark: SparkSession, d: str) -> DataFrame:
    """Volatility and deepest fall of every ticker and market type."""
    return risk.risk_stats(I.merge_quote_corrections(_lines(spark, d)))


def rebuild_watchlists(spark: SparkSession, d: str) -> DataFrame:
    """All watchlists from the request log, stored as documents and read back."""
    store = f"{work_dir(spark, 'rebuild_watchlists')}/documents"
    W.rebuild_watchlists(read_table(spark, d, "watchlist_requests")).write.json(store)
    return read_watchlist_documents(spark, store)


def quote_history(spark: SparkSession, d: str) -> DataFrame:
    """Every version of each daily quote with the time it was valid."""
    return I.quote_history(_lines(spark, d))


def watchlist_value_history(spark: SparkSession, d: str) -> DataFrame:
    """Value of every stored watchlist per trading day, 100 at its start."""
    ensure_checkpoint_dir(spark)
    return W.watchlist_value_history(read_table(spark, d, "watchlists"), I.merge_quote_corrections(_lines(spark, d)))


def yearly_quote_files(spark: SparkSession, d: str) -> DataFrame:
    """One corrected quote file per year, written as text and Parquet."""
    return publishing.run_yearly_quote_files(_lines(spark, d), work_dir(spark, "yearly_quote_files"))


def reconcile_closes(spark: SparkSession, d: str) -> DataFrame:
    """Closes of quote lines, bar files, price tables and archives, day by day."""
    out = work_dir(spark, "reconcile_closes")
    archives, close = _archives(spark, d), F.col("preco_fechamento").cast("double")
    landed = Z.run_ingest_daily_bars(archives, f"{out}/archived_lines").select("ticker", C.parse_date("data"), close).union(
        Z.run_ingest_csv_bars(archives, f"{out}/archived_bars").select("ticker", "data", close))
    sources = {
        "quotes": I.merge_quote_corrections(_lines(spark, d)).select("ticker", "trade_date", F.col("close_price").cast("double")),
        "bars": _bars(spark, d).select("ticker", "data", close),
        "snapshots": V.standardize_columns(read_table(spark, d, "price_snapshots")).select("ticker", "date", C.plain_number("close")),
        "archives": landed,
    }
    closes = [rows.toDF("ticker", "trade_date", "close").withColumn("source", F.lit(name)) for name, rows in sources.items()]
    return publishing.run_reconcile_closes(reduce(DataFrame.union, closes), out)


def restated_rankings(spark: SparkSession, d: str) -> DataFrame:
    """Monthly top tens by the first delivered quotes and by the corrected ones."""
    return rankings_review.run_restated_rankings(quote_history(spark, d), work_dir(spark, "restated_rankings"))


def ranking_backtest(spark: SparkSession, d: str) -> DataFrame:
    """Next month's return of each month's ten best liquid shares."""
    return rankings_review.ranking_backtest(I.merge_quote_corrections(_lines(spark, d)))
