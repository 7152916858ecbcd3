"""Reference SQL for DuckDB, stating what the queries return.

Each constant is a standalone DuckDB query over the landed tables registered
as views under their own names (``quote_lines``, ``bar_csv_rows``,
``price_snapshots``, ``watchlists``).  They are independent restatements
used by the tests to check the Spark jobs row for row; shared fragments are
plain CTE text.
"""

from __future__ import annotations

# Latin-1 whitespace: TAB, LF, VT, FF, CR, 0x1C-0x1F, SPACE, NEL, NBSP.
_WS = "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '||chr(133)||chr(160)"
_WS_CLASS = r"'[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}]'"


def _field(start: int, width: int) -> str:
    return f"trim(substr(line, {start}, {width}), {_WS})"


def _date(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN CAST(try_strptime({expr}, '%Y%m%d') AS DATE) END"


def _digits(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '[^0-9]', '', 'g'), '')"


def _cents(start: int, width: int, precision: int = 13) -> str:
    return f"CAST(CAST({_digits(_field(start, width))} AS DECIMAL(38,0)) * 0.01 AS DECIMAL({precision},2))"


def _count(start: int, width: int) -> str:
    return f"CAST({_digits(_field(start, width))} AS BIGINT)"


def _parsed(source: str) -> str:
    return f"""
SELECT
  {_field(1, 2)} AS record_type,
  {_date(_field(3, 8))} AS trade_date,
  {_field(11, 2)} AS bdi_code,
  regexp_replace(substr(line, 13, 12), {_WS_CLASS}, '', 'g') AS ticker,
  {_field(25, 3)} AS market_type,
  {_field(28, 12)} AS issuer_name,
  {_field(40, 10)} AS security_spec,
  {_field(50, 3)} AS forward_term,
  {_field(53, 4)} AS currency,
  {_cents(57, 13)} AS open_price,
  {_cents(70, 13)} AS high_price,
  {_cents(83, 13)} AS low_price,
  {_cents(96, 13)} AS avg_price,
  {_cents(109, 13)} AS close_price,
  {_cents(122, 13)} AS best_bid,
  {_cents(135, 13)} AS best_ask,
  {_count(148, 5)} AS trades,
  {_count(153, 18)} AS quantity,
  {_cents(171, 18, 18)} AS turnover,
  {_cents(189, 13)} AS strike_price,
  {_field(202, 1)} AS option_indicator,
  {_field(203, 8)} AS expiry,
  {_count(211, 7)} AS quote_factor,
  {_cents(218, 13)} AS strike_points,
  {_field(231, 12)} AS isin,
  {_count(243, 3)} AS distribution_no,
  file_name, line_no, loaded_at
FROM ({source}) src
WHERE starts_with(line, '01')
"""


PARSED_QUOTES_SQL = _parsed("SELECT * FROM quote_lines")

PARSED_QUOTES_SLIM_SQL = f"""
SELECT
  {_field(1, 2)} AS record_type,
  {_date(_field(3, 8))} AS trade_date,
  {_field(13, 12)} AS ticker,
  {_cents(109, 13)} AS close_price,
  {_count(148, 5)} AS trades,
  {_count(153, 18)} AS quantity,
  file_name, line_no, loaded_at
FROM quote_lines
WHERE starts_with(line, '01')
"""

COMPLETE_QUOTES_SQL = f"""
SELECT ticker, trade_date, close_price, trades, quantity, market_type, file_name, line_no, loaded_at
FROM ({PARSED_QUOTES_SQL}) p
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND close_price IS NOT NULL
"""

_ORDER = "trade_date, loaded_at, file_name, line_no, close_price"


def _stats_select(keys: str) -> str:
    return f"""
SELECT {keys},
  first(close_price ORDER BY {_ORDER}) AS first_price,
  last(close_price ORDER BY {_ORDER}) AS last_price,
  CAST(count(DISTINCT trade_date) AS BIGINT) AS days_count,
  CAST(coalesce(sum(trades), 0) AS BIGINT) AS total_trades,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_volume
"""


def _with_return(inner: str) -> str:
    return f"""
SELECT *, CASE WHEN CAST(first_price AS DOUBLE) <> 0
  THEN (CAST(last_price AS DOUBLE) - CAST(first_price AS DOUBLE)) / CAST(first_price AS DOUBLE) * 100 END AS return_pct
FROM ({inner}) s
"""


TICKER_STATS_SQL = _with_return(
    _stats_select("ticker") + f" FROM ({COMPLETE_QUOTES_SQL}) c GROUP BY ticker"
)

SLIM_TICKER_STATS_SQL = _with_return(
    _stats_select("ticker")
    + f""" FROM ({PARSED_QUOTES_SLIM_SQL}) c
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND close_price IS NOT NULL GROUP BY ticker"""
)

FIRST_LAST_PRICE_SQL = f"SELECT ticker, first_price, last_price FROM ({TICKER_STATS_SQL}) s"
TRADING_DAYS_SQL = f"SELECT ticker, days_count FROM ({TICKER_STATS_SQL}) s"
LIQUIDITY_TOTALS_SQL = f"SELECT ticker, total_trades, total_volume FROM ({TICKER_STATS_SQL}) s"
TICKER_RETURNS_SQL = f"SELECT ticker, return_pct FROM ({TICKER_STATS_SQL}) s"

RANK_RETURNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY return_pct DESC NULLS LAST, ticker) AS BIGINT) AS rank, ticker, return_pct
FROM ({TICKER_STATS_SQL}) s
"""

RECORD_TYPE_COUNTS_SQL = f"""
SELECT {_field(1, 2)} AS record_type, CAST(count(*) AS BIGINT) AS n_lines
FROM quote_lines GROUP BY 1
"""

_STATS_COLS = "ticker, first_price, last_price, days_count, total_trades, total_volume, return_pct"

SCREEN_TRADED_SQL = f"""
SELECT {_STATS_COLS} FROM ({TICKER_STATS_SQL}) s
WHERE first_price > 0 AND last_price > 0 AND days_count >= 10 AND total_trades > 0 AND total_volume >= 1
"""

SCREEN_LIQUID_SQL = f"""
SELECT {_STATS_COLS} FROM ({TICKER_STATS_SQL}) s
WHERE first_price >= 1.00 AND last_price > 0 AND days_count >= 10 AND total_volume >= 100
"""

YEARLY_TICKER_STATS_SQL = _with_return(
    _stats_select("CAST(year(trade_date) AS INTEGER) AS year, ticker")
    + f" FROM ({COMPLETE_QUOTES_SQL}) c GROUP BY 1, 2"
)

SCREEN_COMPARABLE_SQL = f"""
SELECT year, {_STATS_COLS} FROM ({YEARLY_TICKER_STATS_SQL}) y
WHERE year IN (2023, 2024) AND first_price >= 1.00 AND days_count >= 10 AND total_volume >= 100
"""

_RANK_COLS = "rank, ticker, first_price, last_price, days_count, total_trades, total_volume, return_pct"


def _top(source: str, where: str, n: int = 10) -> str:
    return f"""
SELECT {_RANK_COLS} FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY return_pct DESC, ticker) AS BIGINT) AS rank
  FROM ({source}) s WHERE {where} AND return_pct IS NOT NULL AND isfinite(return_pct)
) r WHERE rank <= {n}
"""


LIQUID_TOP_REPORT_SQL = _top(
    SLIM_TICKER_STATS_SQL, "first_price >= 1.00 AND last_price > 0 AND days_count >= 10 AND total_volume >= 100"
)

TRADED_TOP_REPORT_SQL = _top(
    TICKER_STATS_SQL, "first_price > 0 AND last_price > 0 AND days_count >= 10 AND total_trades > 0 AND total_volume >= 1"
)


def _compare(screen: str) -> str:
    def side(y: int) -> str:
        return f"""
SELECT ticker, first_price AS first_price_{y}, last_price AS last_price_{y}, days_count AS days_count_{y},
  total_trades AS total_trades_{y}, total_volume AS total_volume_{y}, return_pct AS return_pct_{y}
FROM ({YEARLY_TICKER_STATS_SQL}) y WHERE year = {y} AND {screen}
"""

    return f"""
SELECT coalesce(a.ticker, b.ticker) AS ticker,
  first_price_2023, last_price_2023, days_count_2023, total_trades_2023, total_volume_2023, return_pct_2023,
  first_price_2024, last_price_2024, days_count_2024, total_trades_2024, total_volume_2024, return_pct_2024,
  first_price_2023 IS NOT NULL AS present_in_2023,
  first_price_2024 IS NOT NULL AS present_in_2024,
  return_pct_2024 - return_pct_2023 AS delta_return,
  CAST(coalesce(total_volume_2024, 0) - coalesce(total_volume_2023, 0) AS BIGINT) AS delta_volume,
  CAST(coalesce(days_count_2024, 0) - coalesce(days_count_2023, 0) AS BIGINT) AS delta_days
FROM ({side(2023)}) a FULL OUTER JOIN ({side(2024)}) b ON a.ticker = b.ticker
"""


COMPARE_STATS_SQL = _compare("TRUE")
COMPARE_PERIODS_SQL = _compare("first_price >= 1.00 AND days_count >= 10 AND total_volume >= 100")

TOP_MOVERS_SQL = f"""
SELECT rank, ticker, return_pct_2023, return_pct_2024, delta_return, abs_delta, total_volume_2023, total_volume_2024
FROM (
  SELECT *, abs(delta_return) AS abs_delta,
    CAST(row_number() OVER (ORDER BY abs(delta_return) DESC, ticker) AS BIGINT) AS rank
  FROM ({COMPARE_PERIODS_SQL}) c
  WHERE present_in_2023 AND present_in_2024 AND delta_return IS NOT NULL
) m WHERE rank <= 20
"""


def _group_top(group_expr: str) -> str:
    stats = _with_return(
        _stats_select(f"{group_expr} AS report_id, ticker") + f" FROM ({COMPLETE_QUOTES_SQL}) c GROUP BY 1, 2"
    )
    return f"""
SELECT report_id, {_RANK_COLS} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY report_id ORDER BY return_pct DESC, ticker) AS BIGINT) AS rank
  FROM ({stats}) s
  WHERE first_price >= 1.00 AND last_price > 0 AND days_count >= 10 AND total_volume >= 100
    AND return_pct IS NOT NULL AND isfinite(return_pct)
) r WHERE rank <= 10
"""


PERIOD_TOP_REPORTS_SQL = _group_top("strftime(trade_date, '%Y-%m')")
MARKET_TOP_REPORTS_SQL = _group_top("market_type")


def _pct(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,8)), 2) AS VARCHAR) || '%'"


RANKING_LINES_SQL = f"""
SELECT rank, ticker || ': ' || {_pct('return_pct')} AS line FROM ({LIQUID_TOP_REPORT_SQL}) t
"""

COMPARISON_LINES_SQL = f"""
SELECT rank, ticker || ': ' || {_pct('return_pct_2023')} || ' -> ' || {_pct('return_pct_2024')}
  || ' (delta ' || {_pct('delta_return')} || '), volA=' || CAST(total_volume_2023 AS VARCHAR)
  || ', volB=' || CAST(total_volume_2024 AS VARCHAR) AS line
FROM ({TOP_MOVERS_SQL}) m
"""

# ------------------------------------------------------------------ quality

_BODY = "regexp_replace(line, '\\r$', '')"

QUOTE_QUALITY_REPORT_SQL = f"""
SELECT file_name, loaded_at,
  CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE starts_with(line, '01')) AS BIGINT) AS n_quotes,
  CAST(count(*) FILTER (WHERE line IS NULL OR {_BODY} = '') AS BIGINT) AS n_null_or_empty,
  CAST(count(*) FILTER (WHERE starts_with(line, '01') AND length({_BODY}) < 245) AS BIGINT) AS n_truncated,
  CAST(count(*) FILTER (WHERE starts_with(line, '01')
       AND {_date(f"trim(substr({_BODY}, 3, 8), {_WS})")} IS NULL) AS BIGINT) AS n_bad_date,
  CAST(count(*) FILTER (WHERE starts_with(line, '01')
       AND NOT regexp_full_match(substr({_BODY}, 109, 13), '[0-9]+')) AS BIGINT) AS n_bad_close,
  CAST(count(*) FILTER (WHERE starts_with(line, '01')
       AND trim(substr({_BODY}, 13, 12), {_WS}) = '') AS BIGINT) AS n_blank_ticker
FROM quote_lines GROUP BY file_name, loaded_at
"""

FILE_RECONCILIATION_SQL = f"""
WITH t AS (
  SELECT file_name, loaded_at,
    max(CASE WHEN starts_with(line, '99') AND regexp_full_match({_field(32, 11)}, '[0-9]+')
        THEN CAST({_field(32, 11)} AS BIGINT) END) AS trailer_count,
    CAST(count(DISTINCT CASE WHEN line IS NOT NULL AND {_BODY} <> '' THEN line_no END) AS BIGINT) AS n_records
  FROM quote_lines GROUP BY file_name, loaded_at
)
SELECT file_name, loaded_at, trailer_count, n_records, coalesce(trailer_count = n_records, FALSE) AS matches FROM t
"""

DEDUPE_QUOTE_RECORDS_SQL = f"""
SELECT {_BODY} AS line,
  first(file_name ORDER BY loaded_at, file_name, line_no) AS first_file_name,
  first(line_no ORDER BY loaded_at, file_name, line_no) AS first_line_no,
  first(loaded_at ORDER BY loaded_at, file_name, line_no) AS first_loaded_at,
  CAST(count(*) AS BIGINT) AS copies
FROM quote_lines WHERE starts_with(line, '01') GROUP BY 1
"""

# --------------------------------------------------------------------- bars

_PLAIN = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _plain(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_PLAIN}) THEN TRY_CAST({c} AS DOUBLE) END"


NORMALIZE_CSV_BARS_SQL = f"""
SELECT {_date('data')} AS data, bdi, ticker,
  {_plain('abertura')} / 100.0 AS abertura,
  {_plain('maxima')} / 100.0 AS maxima,
  {_plain('minima')} / 100.0 AS minima,
  {_plain('preco_fechamento')} / 100.0 AS preco_fechamento,
  {_plain('volume')} AS volume
FROM bar_csv_rows
"""


def _signed(start: int, width: int) -> str:
    f = _field(start, width)
    return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN CAST({f} AS DOUBLE) / 100.0 END"


def _quote_bars(bdi: tuple[int, int], ticker: tuple[int, int]) -> str:
    vol = _field(153, 18)
    return f"""
SELECT {_date(_field(3, 8))} AS data, {_field(*bdi)} AS bdi, {_field(*ticker)} AS ticker,
  {_signed(57, 13)} AS abertura, {_signed(70, 13)} AS maxima, {_signed(83, 13)} AS minima,
  {_signed(109, 13)} AS preco_fechamento,
  CASE WHEN regexp_full_match({vol}, '[0-9]+') THEN CAST({vol} AS DOUBLE) END AS volume
FROM quote_lines
WHERE starts_with(line, '01') AND {_date(_field(3, 8))} IS NOT NULL
"""


PARSE_DAILY_BARS_SQL = _quote_bars((11, 2), (13, 12))
PARSE_DAILY_BARS_AS_CODED_SQL = _quote_bars((13, 12), (25, 12))


def _rounded(bars: str) -> str:
    return f"""
SELECT ticker, preco_inicio, preco_fim,
  CAST(round(CAST(CASE WHEN preco_inicio <> 0 THEN (preco_fim - preco_inicio) / preco_inicio * 100 END
    AS DECIMAL(38,8)), 2) AS DOUBLE) AS rendimento_percent
FROM (
  SELECT ticker,
    first(preco_fechamento ORDER BY data, preco_fechamento) AS preco_inicio,
    last(preco_fechamento ORDER BY data, preco_fechamento) AS preco_fim
  FROM ({bars}) b
  WHERE ticker IS NOT NULL AND data IS NOT NULL AND preco_fechamento IS NOT NULL
  GROUP BY ticker
) s
"""


ROUNDED_RETURNS_SQL = _rounded(NORMALIZE_CSV_BARS_SQL)


def _bar_top(source: str, direction: str) -> str:
    return f"""
SELECT rank, ticker, preco_inicio, preco_fim, rendimento_percent FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY rendimento_percent {direction} NULLS LAST, ticker) AS BIGINT) AS rank
  FROM ({source}) r
) t WHERE rank <= 10
"""


TOP_RETURNS_SQL = _bar_top(ROUNDED_RETURNS_SQL, "DESC")
BOTTOM_RETURNS_SQL = _bar_top(ROUNDED_RETURNS_SQL, "ASC")
AS_CODED_TOP_RETURNS_SQL = _bar_top(_rounded(PARSE_DAILY_BARS_AS_CODED_SQL), "DESC")

PERIOD_MAXIMA_SQL = f"""
SELECT ticker, max(data) AS data_2023, max(preco_fechamento) AS preco_2023
FROM ({NORMALIZE_CSV_BARS_SQL}) b WHERE ticker IS NOT NULL AND year(data) = 2023 GROUP BY ticker
"""

PERIOD_MINIMA_SQL = f"""
SELECT ticker, min(data) AS data_2024, min(preco_fechamento) AS preco_2024
FROM ({NORMALIZE_CSV_BARS_SQL}) b WHERE ticker IS NOT NULL AND year(data) = 2024 GROUP BY ticker
"""

_CROSS_RETURN = "CASE WHEN preco_2023 <> 0 THEN (preco_2024 - preco_2023) / preco_2023 * 100 END"

CROSS_PERIOD_RETURN_SQL = f"""
WITH b AS (
  SELECT * FROM ({NORMALIZE_CSV_BARS_SQL}) n
  WHERE ticker IS NOT NULL AND data IS NOT NULL AND preco_fechamento IS NOT NULL
), a AS (
  SELECT ticker, max(data) AS data_2023, last(preco_fechamento ORDER BY data, preco_fechamento) AS preco_2023
  FROM b WHERE year(data) = 2023 GROUP BY ticker
), z AS (
  SELECT ticker, min(data) AS data_2024, first(preco_fechamento ORDER BY data, preco_fechamento) AS preco_2024
  FROM b WHERE year(data) = 2024 GROUP BY ticker
)
SELECT a.ticker, data_2023, preco_2023, data_2024, preco_2024, {_CROSS_RETURN} AS rendimento_percent
FROM a JOIN z ON a.ticker = z.ticker
"""

CROSS_PERIOD_RETURN_AS_CODED_SQL = f"""
SELECT a.ticker, data_2023, preco_2023, data_2024, preco_2024, {_CROSS_RETURN} AS rendimento_percent
FROM ({PERIOD_MAXIMA_SQL}) a JOIN ({PERIOD_MINIMA_SQL}) z ON a.ticker = z.ticker
"""

RANK_CROSS_PERIOD_SQL = f"""
SELECT rank, ticker, data_2023, preco_2023, data_2024, preco_2024, rendimento_percent FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY rendimento_percent DESC NULLS LAST, ticker) AS BIGINT) AS rank
  FROM ({CROSS_PERIOD_RETURN_SQL}) c
) t WHERE rank <= 10
"""

# ------------------------------------------------------------- price tables

STANDARDIZE_COLUMNS_SQL = """
SELECT CAST(Papel AS VARCHAR) AS ticker, CAST(Vl_Fechamento AS VARCHAR) AS close, CAST(Dt_Pregao AS DATE) AS date
FROM price_snapshots
"""

_GENERIC_STATS = f"""
SELECT ticker,
  CASE WHEN first_close <> 0 THEN (last_close - first_close) / first_close * 100 END AS return_pct
FROM (
  SELECT ticker,
    first(p ORDER BY date NULLS LAST, p) FILTER (WHERE p IS NOT NULL) AS first_close,
    last(p ORDER BY date NULLS LAST, p) FILTER (WHERE p IS NOT NULL) AS last_close
  FROM (SELECT ticker, date, {_plain('close')} AS p FROM ({STANDARDIZE_COLUMNS_SQL}) s WHERE ticker IS NOT NULL) x
  GROUP BY ticker
) g
"""

GENERIC_RETURNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY return_pct DESC NULLS LAST, ticker) AS BIGINT) AS rank, ticker, return_pct
FROM ({_GENERIC_STATS}) g
"""

AUTO_TOP_REPORT_SQL = f"SELECT * FROM ({GENERIC_RETURNS_SQL}) r WHERE rank <= 10"

# --------------------------------------------------------------- watchlists

WATCHLIST_LOAD_SQL = """
SELECT list_id, CAST(generate_subscripts(tickers, 1) AS BIGINT) AS position, unnest(tickers) AS ticker
FROM watchlists
"""

# ------------------------------------------------------ ingest and upserts

_VALID_LINES = f"""
SELECT * FROM quote_lines
WHERE starts_with(line, '01')
  AND length(regexp_replace(line, '\\r$', '')) >= 245
  AND {_date(_field(3, 8))} IS NOT NULL
  AND regexp_replace(substr(line, 13, 12), {_WS_CLASS}, '', 'g') <> ''
  AND regexp_full_match(substr(line, 109, 13), '[0-9]+')
"""

INGEST_QUOTE_LINES_SQL = f"""
SELECT ticker, trade_date, CAST(year(trade_date) AS INTEGER) AS trade_year, market_type, bdi_code, issuer_name,
  open_price, high_price, low_price, avg_price, close_price, trades, quantity, turnover, isin,
  file_name, line_no, loaded_at
FROM ({_parsed(_VALID_LINES)}) p
"""

STREAM_QUOTE_INGEST_SQL = f"""
SELECT ticker, trade_date, trade_year, market_type, close_price, trades, quantity, file_name, line_no, loaded_at
FROM ({INGEST_QUOTE_LINES_SQL}) i
"""

MERGE_QUOTE_CORRECTIONS_SQL = f"""
SELECT ticker, market_type, trade_date, bdi_code, open_price, high_price, low_price, close_price,
  trades, quantity, turnover, file_name, line_no, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, market_type, trade_date
                               ORDER BY loaded_at DESC, file_name DESC, line_no DESC) AS rn
  FROM ({_parsed(_VALID_LINES)}) p
) k WHERE rn = 1
"""

INCREMENTAL_TICKER_STATS_SQL = TICKER_STATS_SQL
STREAM_TICKER_STATS_SQL = TICKER_STATS_SQL
STREAM_FILE_RECONCILIATION_SQL = FILE_RECONCILIATION_SQL

# ---------------------------------------------------------- watchlist requests


def _requests(actions: str) -> str:
    return f"""
WITH r AS (
  SELECT request_id, list_id, lower(trim(action, {_WS})) AS action, trim(ticker, {_WS}) AS ticker, requested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM watchlist_requests) d WHERE rn = 1
), v AS (
  SELECT * FROM r WHERE action IN ({actions}) AND ticker IS NOT NULL AND ticker <> ''
), st AS (
  SELECT list_id, ticker, min(pos) AS pos
  FROM (SELECT list_id, unnest(tickers) AS ticker, generate_subscripts(tickers, 1) AS pos FROM watchlists) e
  GROUP BY list_id, ticker
), stepped AS (
  SELECT v.*, st.pos,
    coalesce(lag(v.action = 'add') OVER (PARTITION BY v.list_id, v.ticker ORDER BY requested_at, request_id),
             st.pos IS NOT NULL) AS before
  FROM v LEFT JOIN st ON v.list_id = st.list_id AND v.ticker = st.ticker
), statuses AS (
  SELECT request_id, list_id, ticker, action,
    CASE WHEN action = 'add' THEN CASE WHEN before THEN 'already_there' ELSE 'added' END
         ELSE CASE WHEN before THEN 'removed' ELSE 'not_found' END END AS status,
    requested_at, pos
  FROM stepped
)
"""


WATCHLIST_ADD_SQL = _requests("'add'") + "SELECT request_id, list_id, ticker, status FROM statuses"
WATCHLIST_REMOVE_SQL = _requests("'remove'") + "SELECT request_id, list_id, ticker, status FROM statuses"

WATCHLIST_BULK_UPDATE_SQL = _requests("'add', 'remove'") + """
, last AS (
  SELECT list_id, ticker,
    last(action = 'add' ORDER BY requested_at, request_id) AS member_after,
    max(CASE WHEN status = 'added' THEN requested_at END) AS add_time,
    last(CASE WHEN status = 'added' THEN request_id END ORDER BY requested_at, request_id)
      FILTER (WHERE status = 'added') AS add_id,
    bool_or(status = 'removed') AS ever_removed
  FROM statuses GROUP BY list_id, ticker
), final AS (
  SELECT coalesce(st.list_id, last.list_id) AS list_id, coalesce(st.ticker, last.ticker) AS ticker,
    st.pos IS NOT NULL AND NOT coalesce(last.ever_removed, FALSE) AS keep_place, st.pos, add_time, add_id
  FROM st FULL OUTER JOIN last ON st.list_id = last.list_id AND st.ticker = last.ticker
  WHERE coalesce(last.member_after, st.pos IS NOT NULL)
), ids AS (
  SELECT list_id FROM watchlists UNION SELECT list_id FROM r
)
SELECT ids.list_id, coalesce(t.tickers, []::VARCHAR[]) AS tickers
FROM ids LEFT JOIN (
  SELECT list_id, list(ticker ORDER BY NOT keep_place, CASE WHEN keep_place THEN pos END,
                       CASE WHEN NOT keep_place THEN add_time END, CASE WHEN NOT keep_place THEN add_id END, ticker) AS tickers
  FROM final GROUP BY list_id
) t ON ids.list_id = t.list_id
"""

STREAM_WATCHLIST_UPDATES_SQL = WATCHLIST_BULK_UPDATE_SQL

MONTHLY_TICKER_STATS_SQL = _with_return(
    _stats_select("strftime(trade_date, '%Y-%m') AS month, ticker")
    + f" FROM ({COMPLETE_QUOTES_SQL}) c GROUP BY 1, 2"
)

YEARLY_MARKET_STATS_SQL = _with_return(
    _stats_select("CAST(year(trade_date) AS INTEGER) AS year, market_type, ticker")
    + f" FROM ({COMPLETE_QUOTES_SQL}) c GROUP BY 1, 2, 3"
)

PARSE_QUOTES_SQL = PARSED_QUOTES_SQL
PARSE_QUOTES_SLIM_SQL = PARSED_QUOTES_SLIM_SQL
DROP_INCOMPLETE_SQL = COMPLETE_QUOTES_SQL

_CLOSES = f"""
SELECT ticker, market_type, trade_date, close_price, CAST(close_price * 100 AS BIGINT) AS c,
  lag(CAST(close_price * 100 AS BIGINT)) OVER w AS p, lag(CAST(close_price * 100 AS BIGINT), 2) OVER w AS b,
  lead(CAST(close_price * 100 AS BIGINT)) OVER w AS a,
  max(CAST(close_price * 100 AS BIGINT)) OVER w AS peak
FROM ({MERGE_QUOTE_CORRECTIONS_SQL}) m WHERE close_price > 0
WINDOW w AS (PARTITION BY ticker, market_type ORDER BY trade_date)
"""

SPLIT_ADJUSTED_RETURNS_SQL = f"""
WITH k AS (
  SELECT *, (2 * greatest(p, c) + least(p, c)) // (2 * least(p, c)) AS k FROM ({_CLOSES}) x
), s AS (
  SELECT *, market_type NOT IN ('070', '080') AND k >= 2
    AND 10 * abs(greatest(p, c) - k * least(p, c)) <= k * least(p, c)
    AND coalesce(abs(b - p) < abs(b - c), TRUE) AND coalesce(abs(a - c) < abs(a - p), TRUE) AS split
  FROM k
), g AS (
  SELECT ticker, market_type, min_by(close_price, trade_date) AS first_price, max_by(close_price, trade_date) AS last_price,
    count(*) FILTER (WHERE split) AS n_splits,
    coalesce(product(CASE WHEN c < p THEN 1.0 / k ELSE k END) FILTER (WHERE split), 1.0) AS split_factor
  FROM s GROUP BY 1, 2
)
SELECT *, CAST(last_price - first_price AS DOUBLE) / first_price * 100 AS raw_return_pct,
  (last_price - first_price * split_factor) / (first_price * split_factor) * 100 AS adjusted_return_pct FROM g
"""

RISK_STATS_SQL = f"""
WITH d AS (
  SELECT *, (c - p) * 100.0 / p AS change, (peak - c)::DOUBLE / peak AS depth FROM ({_CLOSES}) x
), g AS (
  SELECT ticker, market_type, count(*) AS n_days, stddev_samp(change) AS volatility_pct, max(depth) AS worst FROM d GROUP BY 1, 2
), t AS (
  SELECT g.*, (SELECT min(trade_date) FROM d WHERE d.ticker = g.ticker AND d.market_type = g.market_type AND depth = worst) AS trough FROM g
), u AS (
  SELECT t.*, d.peak FROM t JOIN d ON d.ticker = t.ticker AND d.market_type = t.market_type AND d.trade_date = trough
)
SELECT ticker, market_type, n_days, volatility_pct, worst * 100 AS max_drawdown_pct,
  CASE WHEN worst > 0 THEN (SELECT min(trade_date) FROM d WHERE d.ticker = u.ticker AND d.market_type = u.market_type AND c = u.peak) END AS peak_date,
  CASE WHEN worst > 0 THEN trough END AS trough_date
FROM u
"""

_QUOTED = "open_price, high_price, low_price, close_price, trades, quantity, turnover"

QUOTE_HISTORY_SQL = f"""
WITH loads AS (
  SELECT ticker, market_type, trade_date, loaded_at, {_QUOTED}, CAST(row({_QUOTED}) AS VARCHAR) AS quoted
  FROM ({_parsed(_VALID_LINES)}) p
  QUALIFY row_number() OVER (PARTITION BY ticker, market_type, trade_date, loaded_at ORDER BY file_name DESC, line_no DESC) = 1
), opened AS (
  SELECT * FROM loads
  QUALIFY lag(quoted) OVER (PARTITION BY ticker, market_type, trade_date ORDER BY loaded_at) IS DISTINCT FROM quoted
)
SELECT ticker, market_type, trade_date, row_number() OVER w AS version, {_QUOTED},
  loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM opened WINDOW w AS (PARTITION BY ticker, market_type, trade_date ORDER BY loaded_at)
"""

WATCHLIST_VALUE_HISTORY_SQL = f"""
WITH closes AS (
  SELECT ticker, trade_date, CAST(arg_min(close_price, market_type) AS DOUBLE) AS price
  FROM ({MERGE_QUOTE_CORRECTIONS_SQL}) m WHERE close_price > 0 GROUP BY ALL
), starts AS (
  SELECT ticker, min(trade_date) AS start, arg_min(price, trade_date) AS start_price FROM closes GROUP BY ALL
), days AS (
  SELECT s.*, c.trade_date FROM starts s JOIN (SELECT DISTINCT trade_date FROM closes) c ON c.trade_date >= s.start
), held AS (
  SELECT d.ticker, d.trade_date, c.trade_date = d.trade_date AS traded, c.price / d.start_price AS growth
  FROM days d ASOF JOIN closes c ON c.ticker = d.ticker AND c.trade_date <= d.trade_date
)
SELECT list_id, trade_date, count(*) AS n_tickers, count(*) FILTER (WHERE traded) AS n_traded, 100 * avg(growth) AS value
FROM (SELECT DISTINCT list_id, ticker FROM ({WATCHLIST_LOAD_SQL}) w) e JOIN held USING (ticker)
GROUP BY ALL
"""

YEARLY_QUOTE_FILES_SQL = f"""
WITH r AS (
  SELECT year(m.trade_date) AS year, m.loaded_at, substr(any_value(q.line), 1, 245) AS line,
    1 + row_number() OVER (PARTITION BY year(m.trade_date) ORDER BY m.trade_date, m.ticker, m.market_type) AS line_no
  FROM ({MERGE_QUOTE_CORRECTIONS_SQL}) m JOIN quote_lines q USING (file_name, line_no, loaded_at)
  GROUP BY m.trade_date, m.ticker, m.market_type, m.loaded_at
), y AS (
  SELECT year, count(*) + 2 AS n, rpad('A' || year, 13, ' ') || 'XCHGQUOT' || strftime(max(loaded_at), '%Y%m%d') AS tag FROM r GROUP BY year
)
SELECT CAST(year AS INTEGER) AS year, line_no, line FROM r
UNION ALL SELECT CAST(year AS INTEGER), 1, rpad('00' || tag, 245, ' ') FROM y
UNION ALL SELECT CAST(year AS INTEGER), n, rpad('99' || tag || lpad(CAST(n AS VARCHAR), 11, '0'), 245, ' ') FROM y
"""


def _plain_stats(keys: str, source: str) -> str:
    """Ticker statistics over one quote per ticker and day."""
    return _with_return(f"""
SELECT {keys}, arg_min(close_price, trade_date) AS first_price, arg_max(close_price, trade_date) AS last_price,
  count(*) AS days_count, coalesce(sum(quantity), 0) AS total_volume
FROM ({source}) q GROUP BY ALL""")


_LIQUID = "first_price >= 1.00 AND last_price > 0 AND days_count >= 10 AND total_volume >= 100 AND return_pct IS NOT NULL"


def _version_tops(version: str) -> str:
    stats = _plain_stats("strftime(trade_date, '%Y-%m') AS month, market_type, ticker", f"SELECT * FROM ({QUOTE_HISTORY_SQL}) h WHERE {version}")
    return f"""
SELECT month, market_type, ticker, return_pct, row_number() OVER (PARTITION BY month, market_type ORDER BY return_pct DESC, ticker) AS rank
FROM ({stats}) s WHERE {_LIQUID} QUALIFY rank <= 10
"""


RESTATED_RANKINGS_SQL = f"""
WITH o AS ({_version_tops("version = 1")}), c AS ({_version_tops("valid_to IS NULL")})
SELECT month, market_type, ticker, o.rank AS original_rank, o.return_pct AS original_return_pct,
  c.rank AS current_rank, c.return_pct AS current_return_pct
FROM o FULL JOIN c USING (month, market_type, ticker)
"""

RANKING_BACKTEST_SQL = f"""
WITH s AS ({_plain_stats("date_trunc('month', trade_date) AS start, ticker", f"SELECT * FROM ({MERGE_QUOTE_CORRECTIONS_SQL}) m WHERE market_type = '010' AND close_price > 0")}
), r AS (
  SELECT *, row_number() OVER (PARTITION BY start ORDER BY return_pct DESC, ticker) AS rank FROM s WHERE {_LIQUID}
), h AS (
  SELECT r.start, r.rank, coalesce((n.last_price::DOUBLE - r.last_price::DOUBLE) / r.last_price::DOUBLE * 100, 0) AS held
  FROM r LEFT JOIN s n ON n.ticker = r.ticker AND n.start = r.start + INTERVAL 1 MONTH
), m AS (
  SELECT start, count(*) FILTER (WHERE rank <= 10) AS n_picks, count(*) AS n_liquid, avg(held) FILTER (WHERE rank <= 10) AS pick_return_pct, avg(held) AS liquid_return_pct
  FROM h WHERE start < (SELECT max(start) FROM s) GROUP BY start
)
SELECT strftime(start, '%Y-%m') AS month, n_picks, n_liquid, pick_return_pct, liquid_return_pct,
  100 * product(1 + pick_return_pct / 100) OVER (ORDER BY start) AS pick_value
FROM m
"""
