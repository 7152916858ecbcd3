"""Price tables with their own column names.

Column resolution looks only at ``df.columns`` (driver-side metadata, no
data), then the work is ordinary column expressions and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import columns as C
from quotelake.operators.ranking import measure_order, rank_all, top_n

# Name aliases, in order of preference, for the columns a price table needs.
TICKER_ALIASES = ("ticker", "codneg", "papel", "codigo", "ativo")
CLOSE_ALIASES = ("close", "fechamento", "preco_fechamento", "preco", "last", "vl_fechamento", "fech")
DATE_ALIASES = ("date", "data", "dt", "timestamp")


def find_column(columns: list[str], aliases: tuple[str, ...]) -> str | None:
    """The best-ranked column, case ignored, or None.

    Names equal to an alias rank first, by the alias's place in its list; then
    names that contain an alias, by their place in the table.
    """
    ranks = []
    for place, name in enumerate(map(str.lower, columns)):
        if name in aliases:
            ranks.append((0, aliases.index(name), place))
        elif any(map(name.__contains__, aliases)):
            ranks.append((1, place, place))
    return columns[min(ranks)[-1]] if ranks else None


def resolve_columns(df: DataFrame, ticker: str | None = None, close: str | None = None, date: str | None = None) -> dict:
    cols = df.columns
    found = {
        "ticker": ticker or find_column(cols, TICKER_ALIASES),
        "close": close or find_column(cols, CLOSE_ALIASES),
        "date": date or find_column(cols, DATE_ALIASES),
    }
    missing = [k for k in ("ticker", "close") if found[k] is None]
    if missing:
        raise ValueError(f"no {' or '.join(missing)} column among {cols}")
    return found


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def standardize_columns(df: DataFrame, ticker: str | None = None, close: str | None = None, date: str | None = None) -> DataFrame:
    """``(ticker, close, date)`` under standard names, values unchanged; date
    is a null column when the table has none."""
    found = resolve_columns(df, ticker, close, date)
    date_col = F.col(_q(found["date"])).try_cast("date") if found["date"] else F.lit(None).cast("date")
    return df.select(
        F.col(_q(found["ticker"])).cast("string").alias("ticker"),
        F.col(_q(found["close"])).cast("string").alias("close"),
        date_col.alias("date"),
    )


def generic_return_stats(df: DataFrame, **names) -> DataFrame:
    """Per ticker return on any price table.

    Close text must be a plain dotted number; rows with a null ticker are
    dropped.  Over rows with a close, ordered by (date nulls last, close),
    first and last close give the return.
    """
    std = standardize_columns(df, **names).where(F.col("ticker").isNotNull())
    price = C.plain_number("close")
    key = F.when(price.isNotNull(), F.struct(F.col("date").isNull().alias("n"), F.col("date"), price.alias("p")))
    stats = std.groupBy("ticker").agg(
        F.min_by(price, key).alias("first_close"), F.max_by(price, key).alias("last_close")
    )
    return stats.withColumn("return_pct", C.return_pct("first_close", "last_close"))


def generic_returns(df: DataFrame, **names) -> DataFrame:
    """Every ticker ranked by return, best first, nulls last."""
    stats = generic_return_stats(df, **names).select("ticker", "return_pct")
    return rank_all(stats, measure_order("return_pct", True)).select("rank", "ticker", "return_pct")


def auto_top_returns(df: DataFrame, n: int = 10, **names) -> DataFrame:
    stats = generic_return_stats(df, **names).select("ticker", "return_pct")
    return top_n(stats, measure_order("return_pct", True), n)
