"""Renders quote records as 245-character lines, for tests that build their
own rows."""

from __future__ import annotations

from quotelake.functions.layout import QUOTE_FIELDS


def render(**values) -> str:
    """One quote line: text padded right with spaces, numbers left with
    zeros, prices given in cents.  Missing fields are blank."""
    out = []
    for f in QUOTE_FIELDS:
        v = values.get(f.name, "01" if f.name == "record_type" else None)
        if v is None:
            out.append(" " * f.width)
        elif isinstance(v, int):
            out.append(str(v).rjust(f.width, "0")[-f.width:])
        else:
            out.append(str(v).ljust(f.width)[: f.width])
    return "".join(out)


def quote(ticker: str, date: str, close_cents, trades=1, quantity=100, **extra) -> str:
    return render(ticker=ticker, trade_date=date, close_price=close_cents, trades=trades,
                  quantity=quantity, market_type="010", **extra)
