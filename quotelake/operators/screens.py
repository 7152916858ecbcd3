"""Screens over ticker statistics.

One parameterised screen with three presets.  A null value fails every test
(SQL three-valued logic does that for free inside ``where``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def screen_condition(
    min_first_price: Decimal | float | None = None,
    first_price_positive: bool = False,
    last_price_positive: bool = False,
    min_days: int | None = None,
    min_total_volume: int | None = None,
    min_total_trades_exclusive: int | None = None,
    require_return: bool = False,
    suffix: str = "",
) -> Column:
    """Conjunction of the chosen tests, on columns optionally suffixed."""

    def c(name: str) -> Column:
        return F.col(name + suffix)

    cond = F.lit(True)
    if min_first_price is not None:
        cond = cond & (c("first_price") >= F.lit(Decimal(str(min_first_price))))
    if first_price_positive:
        cond = cond & (c("first_price") > 0)
    if last_price_positive:
        cond = cond & (c("last_price") > 0)
    if min_days is not None:
        cond = cond & (c("days_count") >= min_days)
    if min_total_trades_exclusive is not None:
        cond = cond & (c("total_trades") > min_total_trades_exclusive)
    if min_total_volume is not None:
        cond = cond & (c("total_volume") >= min_total_volume)
    if require_return:
        cond = cond & c("return_pct").isNotNull() & ~F.isnan(c("return_pct"))
    return cond


def traded_condition(min_days: int = 10, min_total_volume: int = 1, suffix: str = "") -> Column:
    """Actually traded: positive prices, enough days, some trades and volume."""
    return screen_condition(
        first_price_positive=True, last_price_positive=True, min_days=min_days,
        min_total_trades_exclusive=0, min_total_volume=min_total_volume, suffix=suffix,
    )


def liquid_condition(
    min_first_price: float = 1.0, min_days: int = 10, min_volume: int = 100, suffix: str = ""
) -> Column:
    """Liquid: first price at least ``min_first_price``, positive last price."""
    return screen_condition(
        min_first_price=min_first_price, last_price_positive=True,
        min_days=min_days, min_total_volume=min_volume, suffix=suffix,
    )


def comparable_condition(
    min_first_price: float = 1.0, min_days: int = 10, min_volume: int = 100, suffix: str = ""
) -> Column:
    """Screen applied to each period before a comparison; a last price of 0 passes."""
    return screen_condition(
        min_first_price=min_first_price, min_days=min_days,
        min_total_volume=min_volume, suffix=suffix,
    )


def screen_traded(stats: DataFrame, min_days: int = 10, min_total_volume: int = 1) -> DataFrame:
    return stats.where(traded_condition(min_days, min_total_volume))


def screen_liquid(
    stats: DataFrame, min_first_price: float = 1.0, min_days: int = 10, min_volume: int = 100
) -> DataFrame:
    return stats.where(liquid_condition(min_first_price, min_days, min_volume))


def screen_comparable(
    stats: DataFrame, min_first_price: float = 1.0, min_days: int = 10, min_volume: int = 100
) -> DataFrame:
    return stats.where(comparable_condition(min_first_price, min_days, min_volume))


def finite_only(df: DataFrame, column: str = "return_pct") -> DataFrame:
    """Drop rows whose value is null, NaN or infinite."""
    c = F.col(column)
    return df.where(
        c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    )
