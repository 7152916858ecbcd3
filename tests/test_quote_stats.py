"""Statistics, screens and comparisons on hand-made quote rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotes import quote, render
from quotelake.operators import parse as P
from quotelake.operators import stats as S
from quotelake.operators.compare import compare_periods, join_stats
from quotelake.operators.screens import comparable_condition, liquid_condition, traded_condition
from quotelake.plans import reports as J

# Made-up quote rows for the test, in file order; a blank field is None.
PERIOD_A = [
    ("AAAA3", "20240102", 1000, 5, 100),
    ("AAAA3", "20240104", 1250, 7, 300),
    ("AAAA3", "20240103", 1500, 1, 200),
    ("TIED4", "20240102", 500, 1, 50),
    ("TIED4", "20240102", 400, 1, 50),
    ("TIED4", "20240103", 300, 1, 50),
    ("TIED4", "20240103", 200, 1, 50),
    ("ZERO3", "20240102", 0, 1, 100),
    ("ZERO3", "20240103", 100, 1, 100),
    ("DEAD3", "20240102", 200, 1, 100),
    ("DEAD3", "20240103", 0, 1, 100),
    ("PENY3", "20240102", 50, 1, 100),
    ("PENY3", "20240103", 100, 1, 100),
    ("NOTR3", "20240102", 800, None, 100),
    ("NOTR3", "20240103", 1000, None, 100),
    ("BADD3", "20240231", 900, 1, 100),
    ("BADD3", "20240103", None, 1, 100),
]
PERIOD_B = [
    ("AAAA3", "20250102", 1400, 1, 100),
    ("AAAA3", "20250103", 700, 1, 100),
    ("NEWW3", "20250102", 200, 1, 100),
    ("NEWW3", "20250103", 300, 1, 100),
]


def lines_df(spark, rows, file_name="F1.TXT", extra_lines=()):
    data = [(quote(t, d, c, tr, q), file_name, i + 1, dt.datetime(2024, 6, 1)) for i, (t, d, c, tr, q) in enumerate(rows)]
    data += [(ln, file_name, len(data) + i + 1, dt.datetime(2024, 6, 1)) for i, ln in enumerate(extra_lines)]
    return spark.createDataFrame(data, "line string, file_name string, line_no bigint, loaded_at timestamp")


def test_ticker_stats_hand_made(spark):
    stats = S.ticker_stats(P.complete_quotes(lines_df(spark, PERIOD_A)))
    got = {r.ticker: r for r in stats.collect()}
    assert "BADD3" not in got
    a = got["AAAA3"]
    assert (a.first_price, a.last_price, a.days_count, a.total_trades, a.total_volume) == (
        Decimal("10.00"), Decimal("12.50"), 3, 13, 600)
    assert a.return_pct == pytest.approx(25.0)
    t = got["TIED4"]
    assert (t.first_price, t.last_price) == (Decimal("5.00"), Decimal("2.00"))
    assert got["ZERO3"].return_pct is None
    assert got["NOTR3"].total_trades == 0
    assert got["DEAD3"].return_pct == pytest.approx(-100.0)


def test_screens_hand_made(spark):
    stats = S.ticker_stats(P.complete_quotes(lines_df(spark, PERIOD_A)))

    def passing(cond):
        return {r.ticker for r in stats.where(cond).collect()}

    assert passing(traded_condition(min_days=2)) == {"PENY3", "AAAA3", "TIED4"}
    assert passing(liquid_condition(min_days=2)) == {"AAAA3", "NOTR3", "TIED4"}
    assert passing(comparable_condition(min_days=2)) == {"AAAA3", "NOTR3", "TIED4", "DEAD3"}


def test_compare_one_pass_equals_join(spark):
    a = lines_df(spark, PERIOD_A)
    b = lines_df(spark, PERIOD_B, "F2.TXT")
    both = P.complete_quotes(a.unionByName(b))

    def screen(sfx):
        return comparable_condition(min_days=2, suffix=sfx)

    one_pass = compare_periods(both, F.year("trade_date"), 2024, 2025, screen)
    sa = S.ticker_stats(P.complete_quotes(a))
    sb = S.ticker_stats(P.complete_quotes(b))
    joined = join_stats(sa, sb, "2024", "2025", screen)
    assert sorted(map(tuple, one_pass.collect())) == sorted(map(tuple, joined.collect()))
    got = {r.ticker: (r.delta_return, r.delta_volume, r.delta_days) for r in one_pass.collect()}
    assert got["AAAA3"][0] == pytest.approx(-75.0) and got["AAAA3"][1:] == (-400, -1)
    assert got["NEWW3"] == (None, 200, 2)
    for t in ("NOTR3", "TIED4", "DEAD3"):
        assert got[t] == (None, -200, -2)


def test_swapping_periods_negates_deltas(spark):
    both = P.complete_quotes(lines_df(spark, PERIOD_A + PERIOD_B))
    ab = {r.ticker: r for r in compare_periods(both, F.year("trade_date"), 2024, 2025).collect()}
    ba = {r.ticker: r for r in compare_periods(both, F.year("trade_date"), 2025, 2024).collect()}
    assert ab.keys() == ba.keys()
    for t in ab:
        assert ab[t].delta_volume == -ba[t].delta_volume
        assert ab[t].delta_days == -ba[t].delta_days
        if ab[t].delta_return is not None:
            assert ab[t].delta_return == pytest.approx(-ba[t].delta_return)


def test_equal_labels_rejected(spark):
    both = P.complete_quotes(lines_df(spark, PERIOD_A))
    with pytest.raises(ValueError):
        compare_periods(both, F.lit("a"), "A", "a")


def test_parse_odd_lines(spark):
    # made-up records for the test: Latin-1 issuer, inner blank and no-break
    # space in tickers, a signed close, a lettered close, truncated and empty
    odd = [
        render(ticker="AB CD", trade_date="20240102", close_price=123, issuer_name="AÇÃO SA", trades=1),
        render(ticker="X\xa0Y", trade_date="20240102", close_price="-000000000123", trades=1),
        render(ticker="ZZ\tZ", trade_date="20240102", close_price="0000000012A3", trades=1),
        render(ticker="     ", trade_date="2024 102", close_price=100),
        "01202401",
        "",
        "99TRAILER",
    ]
    df = spark.createDataFrame([(x, "F", i, dt.datetime(2024, 1, 1)) for i, x in enumerate(odd)] + [(None, "F", 99, dt.datetime(2024, 1, 1))],
                               "line string, file_name string, line_no bigint, loaded_at timestamp")
    parsed = P.parse_quotes(df).orderBy("line_no").collect()
    assert [r.ticker for r in parsed] == ["ABCD", "XY", "ZZZ", "", ""]
    assert parsed[0].issuer_name == "AÇÃO SA"
    assert parsed[1].close_price == Decimal("1.23")
    assert parsed[2].close_price == Decimal("1.23")
    assert parsed[3].trade_date is None
    assert parsed[4].close_price is None and parsed[4].trade_date is None
    slim = P.parse_quotes_slim(df).orderBy("line_no").collect()
    assert [r.ticker for r in slim][:3] == ["AB CD", "X\xa0Y", "ZZ\tZ"]
    counts = {r.record_type: r.n_lines for r in P.record_type_counts(df).collect()}
    assert counts == {"01": 5, "": 1, "99": 1, None: 1}


def test_liquid_top_report_ranks_ties_by_ticker(spark):
    rows = []
    for t in ("BBBB3", "AAAA3"):
        for day in range(1, 11):
            rows.append((t, f"202401{day:02d}", 1000 + (100 if day == 10 else 0), 1, 100))
    top = J.liquid_top_report(lines_df(spark, rows)).collect()
    assert [(r.rank, r.ticker) for r in top] == [(1, "AAAA3"), (2, "BBBB3")]


def test_split_valid_quotes_reasons(spark):
    good = quote("GOOD3", "20240102", 1000)
    lines = [good, good + "\r", quote("BAD3", "20240231", 1000), quote("", "20240102", 1000),
             quote("ODD3", "20240102", None), good[:200], "", "00HEADER", "99TRAILER", "07OTHER"]
    df = spark.createDataFrame([(x, "F", i, dt.datetime(2024, 1, 1)) for i, x in enumerate(lines)]
                               + [(None, "F", 99, dt.datetime(2024, 1, 1))],
                               "line string, file_name string, line_no bigint, loaded_at timestamp")
    typed, quarantine = P.split_valid_quotes(df)
    assert typed.count() == 2
    reasons = sorted(r.reason for r in quarantine.collect())
    assert reasons == sorted(["bad_date", "blank_ticker", "bad_close", "truncated", "empty_line",
                              "unknown_record_type", "null_line"])


def test_volume_overflow_gives_null_not_a_failure(spark):
    # made-up rows for the test: quantities whose sum passes the bigint range
    rows = [("HUGE3", "20240102", 100, 1, 10**18 - 1), ("HUGE3", "20240103", 100, 1, 10**18 - 1)] * 5
    got = S.ticker_stats(P.complete_quotes(lines_df(spark, rows), flag=True)).collect()[0]
    assert got.total_volume is None and got.total_trades == 10
