"""Fixed-width quote lines to typed rows.

Every parser is a single ``select`` of column expressions over the raw lines,
so the record-type filter reaches the Parquet scan as ``StringStartsWith`` and
only the line column (plus provenance) is read.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import columns as C
from quotelake.functions.layout import (
    BAR_FIELDS,
    BAR_FIELDS_AS_CODED,
    BAR_PRICE_COLUMNS,
    QUOTE_FIELD,
    QUOTE_FIELDS,
    QUOTE_RECORD,
    RECORD_WIDTH,
    Field,
)

PROVENANCE = ("file_name", "line_no", "loaded_at")


def _convert(line: Column, f: Field) -> Column:
    raw = F.substring(line, f.start, f.width)
    if f.kind == "ticker":
        return C.remove_whitespace(raw)
    text = C.strip(raw)
    if f.kind == "date":
        return C.parse_date(text)
    if f.kind == "price":
        return C.implied_decimal(text, 13, 2)
    if f.kind == "money":
        return C.implied_decimal(text, 18, 2)
    if f.kind == "count":
        return C.digits_to_long(text)
    return text


def _provenance(df: DataFrame) -> list[str]:
    return [c for c in PROVENANCE if c in df.columns]


def quote_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep non-null lines of record type 01 (pushed down to the scan)."""
    return lines.where(F.col(line_col).startswith(QUOTE_RECORD))


def traded_in(lines: DataFrame, *years: int, line_col: str = "line") -> DataFrame:
    """Quote records whose trade date begins with one of ``years``.

    The years are ranges of the line itself, which the Parquet scan compares
    with its row groups' bounds.
    """
    line, wanted = F.col(line_col), F.lit(False)
    for year in years:
        wanted = wanted | ((line >= f"{QUOTE_RECORD}{year:04}") & (line < f"{QUOTE_RECORD}{year + 1:04}"))
    return lines.where(wanted)


def parse_quotes(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Raw lines to the 26 typed quote fields, bad values becoming null.

    Only quote records are kept; repeats stay.  Provenance columns
    (``file_name``, ``line_no``, ``loaded_at``) are carried when present.
    """
    line = F.col(line_col)
    fields = [_convert(line, f).alias(f.name) for f in QUOTE_FIELDS]
    return quote_records(lines, line_col).select(*fields, *_provenance(lines))


def parse_quotes_slim(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Type, date, ticker, close, trades and quantity only.

    Unlike ``parse_quotes`` the ticker is only stripped at its ends, so a
    ticker with an inner blank, tab or no-break space keeps it.
    """
    line = F.col(line_col)
    t = QUOTE_FIELD["ticker"]
    fields = [
        _convert(line, QUOTE_FIELD["record_type"]).alias("record_type"),
        _convert(line, QUOTE_FIELD["trade_date"]).alias("trade_date"),
        C.fixed_field(line, t.start, t.end).alias("ticker"),
        _convert(line, QUOTE_FIELD["close_price"]).alias("close_price"),
        _convert(line, QUOTE_FIELD["trades"]).alias("trades"),
        _convert(line, QUOTE_FIELD["quantity"]).alias("quantity"),
    ]
    return quote_records(lines, line_col).select(*fields, *_provenance(lines))


COMPLETE_COLUMNS = (
    "ticker",
    "trade_date",
    "close_price",
    "trades",
    "quantity",
    "market_type",
)


def drop_incomplete(quotes: DataFrame) -> DataFrame:
    """Rows with a ticker, a valid trade date and a close price.

    An empty ticker is present (not null) and stays; repeats stay.
    """
    return quotes.where(
        F.col("ticker").isNotNull()
        & F.col("trade_date").isNotNull()
        & F.col("close_price").isNotNull()
    )


COMPLETE_FLAG = "is_complete"


def complete_quotes(lines: DataFrame, slim: bool = False, flag: bool = False) -> DataFrame:
    """Parsed, complete quote rows with the columns statistics need.

    With ``flag`` every quote row is kept and ``is_complete`` marks the
    complete ones.  The statistics fold that flag into their aggregates, so
    each field is parsed once per row: a filter on parsed columns would be
    pushed below the projection and parse ticker, date and close twice.
    """
    parsed = parse_quotes_slim(lines) if slim else parse_quotes(lines)
    keep = [c for c in COMPLETE_COLUMNS if c in parsed.columns]
    if flag:
        ok = F.col("ticker").isNotNull() & F.col("trade_date").isNotNull() & F.col("close_price").isNotNull()
        return parsed.select(*keep, *_provenance(parsed), ok.alias(COMPLETE_FLAG))
    return drop_incomplete(parsed).select(*keep, *_provenance(parsed))


def record_type_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows per record type over every stored row, before any filtering.

    A null line forms its own (null) group; an empty line is type ''.
    """
    rt = C.strip(F.substring(F.col(line_col), 1, 2))
    return lines.groupBy(rt.alias("record_type")).agg(F.count(F.lit(1)).alias("n_lines"))


# ----------------------------------------------------------------- validation

def without_trailing_cr(line: Column | str) -> Column:
    """Drop one trailing carriage return left by CRLF files."""
    c = C.col(line)
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def body_length(line: Column | str) -> Column:
    """Length of a line without one trailing carriage return (no regex)."""
    c = C.col(line)
    return F.length(c) - F.when(c.endswith("\r"), F.lit(1)).otherwise(F.lit(0))


def quote_line_checks(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``_empty`` and the defect flags, with cheap checks where they are
    exact: lengths instead of a CR-stripping regex, a character map for
    all-digit fields, a trim for blank ones.  Fields at positions up to 245
    are unaffected by a trailing CR at 246."""
    line = F.col(line_col)
    length = body_length(line)
    is_quote = line.startswith(QUOTE_RECORD)
    date_txt = C.strip(F.substring(line, 3, 8))
    # a line short enough for its CR to fall inside the close field is cut first
    close_raw = F.when(F.length(line) > 121, F.substring(line, 109, 13)).otherwise(
        F.substring(without_trailing_cr(line), 109, 13)
    )
    ticker_raw = F.substring(line, 13, 12)
    all_digits = (close_raw != "") & (F.translate(close_raw, "0123456789", "") == "")
    return lines.select(
        "*",
        (length == 0).alias("_empty"),
        is_quote.alias("_is_quote"),
        (length < RECORD_WIDTH).alias("_truncated"),
        C.parse_date(date_txt).isNull().alias("_bad_date"),
        (~all_digits).alias("_bad_close"),
        (C.strip(ticker_raw) == "").alias("_blank_ticker"),
    )


# Quarantine reasons, in the order they are tested.
REJECT_REASONS = {
    "null_line": "line is null",
    "empty_line": "line is empty",
    "unknown_record_type": "record type is not 00, 01 or 99",
    "truncated": "shorter than 245 characters",
    "bad_date": "trade date is not a valid yyyyMMdd date",
    "blank_ticker": "ticker is blank",
    "bad_close": "close price is not all digits",
}


def _with_reason(lines: DataFrame, line_col: str) -> DataFrame:
    """``lines`` with ``_reason`` why a line is no valid quote, and ``_is_quote``."""
    line = F.col(line_col)
    checked = quote_line_checks(lines, line_col)
    reason = (
        F.when(line.isNull(), "null_line")
        .when(F.col("_empty"), "empty_line")
        .when(F.substring(line, 1, 2).isin("00", "99"), F.lit(None))
        .when(~F.col("_is_quote"), "unknown_record_type")
        .when(F.col("_truncated"), "truncated")
        .when(F.col("_bad_date"), "bad_date")
        .when(F.col("_blank_ticker"), "blank_ticker")
        .when(F.col("_bad_close"), "bad_close")
    )
    return checked.select(*lines.columns, "_is_quote", reason.alias("_reason"))


def valid_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The raw lines that ``split_valid_quotes`` takes as valid quotes."""
    return _with_reason(lines, line_col).where(F.col("_is_quote") & F.col("_reason").isNull()).drop("_is_quote", "_reason")


def split_valid_quotes(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Valid quote lines, typed, and the quarantine of every other row.

    A valid line is non-null, of type 01, at least 245 characters after
    dropping one trailing CR, with a valid trade date, a non-empty ticker and
    a close field of digits only.  Header (00) and trailer (99) lines are
    neither kept nor quarantined.  Returns ``(typed, quarantine)``; the
    quarantine keeps the raw line, its provenance and a ``reason``.
    """
    typed = parse_quotes(valid_lines(lines, line_col), line_col)
    typed = typed.withColumn("trade_year", F.year("trade_date"))
    quarantine = _with_reason(lines, line_col).where(F.col("_reason").isNotNull()).select(
        F.col(line_col).alias("line"), *_provenance(lines), F.col("_reason").alias("reason")
    )
    return typed, quarantine


INGEST_COLUMNS = (
    "ticker", "trade_date", "trade_year", "market_type", "bdi_code", "issuer_name",
    "open_price", "high_price", "low_price", "avg_price", "close_price", "trades",
    "quantity", "turnover", "isin", "file_name", "line_no", "loaded_at",
)


# ----------------------------------------------------------------- daily bars

def _bar_select(line: Column, layout, date_as_text: bool) -> list[Column]:
    out = []
    for name, start, end in layout:
        text = C.fixed_field(line, start, end)
        if name == "data":
            out.append(text.alias("data") if date_as_text else C.parse_date(text).alias("data"))
        elif name in BAR_PRICE_COLUMNS:
            out.append(C.signed_cents(text).alias(name))
        elif name == "volume":
            out.append(text.alias("volume"))
        else:
            out.append(text.alias(name))
    return out


def parse_daily_bars(
    lines: DataFrame,
    line_col: str = "line",
    as_coded: bool = False,
    date_as_text: bool = False,
    signed_volume: bool = False,
    carry: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Quote lines to daily bars: ``(bars, errors)``.

    Bars come from non-null lines starting ``01`` whose characters 3-10 are a
    valid ``yyyyMMdd`` date; lines with an invalid date go to ``errors``.
    Prices are an optional sign and digits divided by 100; volume is the
    digits as double.  ``as_coded`` keeps the legacy, shifted offsets.
    """
    layout = BAR_FIELDS_AS_CODED if as_coded else BAR_FIELDS
    line = F.col(line_col)
    quotes = quote_records(lines, line_col)
    date_txt = C.fixed_field(line, 3, 10)
    ok = C.parse_date(date_txt).isNotNull()
    vol_rule = C.SIGNED_DIGITS if signed_volume else C.DIGITS
    bars = quotes.where(ok).select(*carry, *_bar_select(line, layout, date_as_text))
    bars = bars.withColumn(
        "volume", F.when(F.col("volume").rlike(vol_rule), F.col("volume").try_cast("double"))
    )
    errors = quotes.where(~ok).select(
        *carry, line.alias("line"), *_provenance(lines),
        F.lit("bad_date").alias("reason"),
    )
    return bars, errors


def normalize_csv_bars(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Text bar rows from delimited files to typed bars.

    ``data`` as a ``yyyyMMdd`` date; prices as plain decimal numbers divided
    by 100; volume as a plain decimal number (double).  ``bdi`` and
    ``ticker`` are copied unchanged, as are the columns to ``carry``.  Repeats stay.
    """
    return rows.select(
        *carry,
        C.parse_date(F.col("data")).alias("data"),
        F.col("bdi"),
        F.col("ticker"),
        *[(C.plain_number(F.col(c)) / F.lit(100.0)).alias(c) for c in BAR_PRICE_COLUMNS],
        C.plain_number(F.col("volume")).alias("volume"),
    )
