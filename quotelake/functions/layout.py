"""Fixed-width layouts of the quote files.

Positions are 1-based and inclusive, as in Spark's ``substring``.  A field's
``kind`` says how its text is converted:

* ``text``   - stripped of surrounding whitespace
* ``ticker`` - every whitespace character removed
* ``date``   - ``yyyyMMdd``; anything else is null
* ``price``  - digits only, implied two decimals, ``decimal(13,2)``
* ``money``  - digits only, implied two decimals, ``decimal(18,2)``
* ``count``  - digits only, ``bigint``
"""

from __future__ import annotations

from typing import NamedTuple


class Field(NamedTuple):
    name: str
    start: int
    end: int
    kind: str

    @property
    def width(self) -> int:
        return self.end - self.start + 1


# The 26 fields of a quote record (record type 01) and their positions in the
# 245-character line, in record order.
QUOTE_FIELDS: tuple[Field, ...] = (
    Field("record_type", 1, 2, "text"),
    Field("trade_date", 3, 10, "date"),
    Field("bdi_code", 11, 12, "text"),
    Field("ticker", 13, 24, "ticker"),
    Field("market_type", 25, 27, "text"),
    Field("issuer_name", 28, 39, "text"),
    Field("security_spec", 40, 49, "text"),
    Field("forward_term", 50, 52, "text"),
    Field("currency", 53, 56, "text"),
    Field("open_price", 57, 69, "price"),
    Field("high_price", 70, 82, "price"),
    Field("low_price", 83, 95, "price"),
    Field("avg_price", 96, 108, "price"),
    Field("close_price", 109, 121, "price"),
    Field("best_bid", 122, 134, "price"),
    Field("best_ask", 135, 147, "price"),
    Field("trades", 148, 152, "count"),
    Field("quantity", 153, 170, "count"),
    Field("turnover", 171, 188, "money"),
    Field("strike_price", 189, 201, "price"),
    Field("option_indicator", 202, 202, "text"),
    Field("expiry", 203, 210, "text"),
    Field("quote_factor", 211, 217, "count"),
    Field("strike_points", 218, 230, "price"),
    Field("isin", 231, 242, "text"),
    Field("distribution_no", 243, 245, "count"),
)

QUOTE_FIELD = {f.name: f for f in QUOTE_FIELDS}

# Length of a complete quote record, without its line terminator.
RECORD_WIDTH = 245

# Record types, by the first two characters of a line.
HEADER_RECORD = "00"
QUOTE_RECORD = "01"
TRAILER_RECORD = "99"

# Trailer record: the file's record count, header and trailer included.
TRAILER_COUNT = Field("trailer_count", 32, 42, "count")

# Daily-bar fields cut from a quote line: (bar column, start, end).
BAR_FIELDS: tuple[tuple[str, int, int], ...] = (
    ("data", 3, 10),
    ("bdi", 11, 12),
    ("ticker", 13, 24),
    ("abertura", 57, 69),
    ("maxima", 70, 82),
    ("minima", 83, 95),
    ("preco_fechamento", 109, 121),
    ("volume", 153, 170),
)

# Legacy bar layout, kept for reports built on it: bdi and ticker cut 12
# characters too far right, so bdi holds the real ticker and ticker holds
# market type plus the first nine characters of the issuer name.
BAR_FIELDS_AS_CODED: tuple[tuple[str, int, int], ...] = (
    ("data", 3, 10),
    ("bdi", 13, 24),
    ("ticker", 25, 36),
    ("abertura", 57, 69),
    ("maxima", 70, 82),
    ("minima", 83, 95),
    ("preco_fechamento", 109, 121),
    ("volume", 153, 170),
)

BAR_COLUMNS = tuple(name for name, _, _ in BAR_FIELDS)
BAR_PRICE_COLUMNS = ("abertura", "maxima", "minima", "preco_fechamento")
