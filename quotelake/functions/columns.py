"""Column expressions shared by every parser and report.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and never leave the JVM.  They are written for ANSI mode: anything
that could fail on dirty input goes through a ``try_`` form or a guard.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace inside Latin-1 text: the ASCII controls
# TAB, LF, VT, FF, CR, the separators 0x1C-0x1F, SPACE, NEL (0x85) and the
# no-break space (0xA0).  Spark's ``trim`` removes only spaces.
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"
WHITESPACE_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}]"

DATE_PATTERN = "yyyyMMdd"
CENT = Decimal("0.01")

# A plain decimal number: optional sign, digits with an optional dot, and an
# optional exponent.  Decimal commas, thousands separators, NaN and infinity
# do not match.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SIGNED_DIGITS = r"^[+-]?[0-9]+$"
DIGITS = r"^[0-9]+$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding whitespace (the full Latin-1 set, not just spaces)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def fixed_field(line: Column | str, start: int, end: int) -> Column:
    """1-based inclusive slice of a line, stripped; past the end gives ''."""
    return strip(F.substring(col(line), start, end - start + 1))


def remove_whitespace(c: Column | str) -> Column:
    """Delete every whitespace character, inner ones included."""
    return F.regexp_replace(col(c), WHITESPACE_CLASS, "")


def digits_only(c: Column | str) -> Column:
    """Delete every non-digit (signs and letters too); no digits gives null.

    Fields that are already all digits (the common case) skip the regex:
    ``translate`` is a plain character map.
    """
    s = col(c)
    d = F.when(F.translate(s, "0123456789", "") == "", s).otherwise(F.regexp_replace(s, "[^0-9]", ""))
    return F.when(d != "", d)


def digits_to_long(c: Column | str) -> Column:
    return digits_only(c).try_cast("bigint")


def implied_decimal(c: Column | str, precision: int = 13, scale: int = 2) -> Column:
    """Digits read as an integer number of cents, exact, as ``decimal(p, 2)``."""
    whole = digits_only(c).try_cast("decimal(38,0)")
    return (whole * F.lit(CENT)).try_cast(f"decimal({precision},{scale})")


def parse_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; impossible or malformed dates give null."""
    s = col(c)
    return F.when(s.rlike("^[0-9]{8}$"), F.try_to_date(s, DATE_PATTERN))


def format_date(c: Column | str) -> Column:
    return F.date_format(col(c), DATE_PATTERN)


def plain_number(c: Column | str) -> Column:
    """Text as a plain decimal number (``PLAIN_NUMBER``) to double, else null;
    a number too large for a double (infinity) is null too."""
    s = col(c)
    d = F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))
    return F.when(F.abs(d) != F.lit(float("inf")), d)


def signed_cents(c: Column | str) -> Column:
    """Optional sign and digits, divided by 100, as double; other text null."""
    s = col(c)
    return F.when(s.rlike(SIGNED_DIGITS), s.try_cast("double") / F.lit(100.0))


def return_pct(first: Column | str, last: Column | str) -> Column:
    """``(last - first) / first * 100`` in doubles; null when first is 0 or null."""
    f = col(first).cast("double")
    l_ = col(last).cast("double")
    return F.when(f != 0, (l_ - f) / f * F.lit(100.0))


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Take a double to 8 decimal places, then round half away from zero."""
    return F.round(col(c).try_cast("decimal(38,8)"), places)


def round_return(c: Column | str) -> Column:
    return round_half_up(c, 2).cast("double")


def fmt2(c: Column | str) -> Column:
    """Exactly two decimals after ``round_half_up``, no thousands separator."""
    return round_half_up(c, 2).cast("string")


def total(c: Column | str) -> Column:
    """Aggregate: sum skipping nulls, 0 when every value is null, and null
    instead of failing the job (ANSI mode) if it overflows bigint."""
    v = col(c)
    return F.when(F.count(v) == 0, F.lit(0).cast("bigint")).otherwise(F.try_sum(v)).cast("bigint")


def whole_total(summed: Column) -> Column:
    """A sum of decimals as bigint: 0 where there was no value, null if too large."""
    return F.when(summed.isNull(), F.lit(0).cast("bigint")).otherwise(summed.try_cast("bigint"))


def order_number(date: Column | str, price: Column | str) -> Column:
    """One number that orders rows by date, then by price.

    Prices count to 8 decimal places; beyond 10**20 either way they tie.
    Unlike a struct of both, it has a fixed width, so ``min_by`` and
    ``max_by`` over it run as hash aggregation.
    """
    bound = F.lit(1e20)
    cut = F.greatest(F.least(col(price), bound), -bound).cast("decimal(29,8)")
    return (F.unix_date(col(date)).cast("decimal(9,0)") * F.lit(Decimal(10**21)) + cut).cast("decimal(38,8)")


def pct_text(c: Column | str) -> Column:
    return F.concat(fmt2(c), F.lit("%"))


def parse_date_strict(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; in ANSI mode an invalid date fails the job."""
    return F.to_date(col(c), DATE_PATTERN)


def to_number_lenient(c: Column | str) -> Column:
    """Any value as a double; text that is not a number, NaN and infinities
    give null."""
    d = col(c).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
