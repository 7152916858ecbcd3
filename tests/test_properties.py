"""Properties: rendering then parsing is the identity, and the statistics do
not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import data_root
from quotelake.operators import parse as P
from quotelake.operators import stats as S
from quotelake.sources.tables import read_table
from quotes import render

TICKER = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", min_size=1, max_size=12)
RECORD = st.fixed_dictionaries({
    "ticker": TICKER,
    "trade_date": st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)),
    "close_price": st.integers(min_value=0, max_value=10**13 - 1),
    "open_price": st.integers(min_value=0, max_value=10**13 - 1),
    "trades": st.integers(min_value=0, max_value=99999),
    "quantity": st.integers(min_value=0, max_value=10**18 - 1),
    "turnover": st.integers(min_value=0, max_value=10**18 - 1),
    "issuer_name": st.text(alphabet="ABCÇÃÉÍÓÚÂÊÔ -", min_size=1, max_size=12).map(str.strip).filter(bool),
    "market_type": st.sampled_from(["010", "020", "030", "070", "080"]),
})


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RECORD, min_size=1, max_size=40))
def test_render_then_parse_is_identity(spark, records):
    lines = [render(**{**r, "trade_date": r["trade_date"].strftime("%Y%m%d")}) for r in records]
    df = spark.createDataFrame([(x, "F", i, dt.datetime(2024, 1, 1)) for i, x in enumerate(lines)],
                               "line string, file_name string, line_no bigint, loaded_at timestamp")
    got = P.parse_quotes(df).orderBy("line_no").collect()
    assert len(got) == len(records)
    for r, g in zip(records, got):
        assert g.ticker == r["ticker"] and g.trade_date == r["trade_date"]
        assert g.close_price == Decimal(r["close_price"]) / 100
        assert g.open_price == Decimal(r["open_price"]) / 100
        assert g.turnover == Decimal(r["turnover"]) / 100
        assert (g.trades, g.quantity) == (r["trades"], r["quantity"])
        assert g.issuer_name == r["issuer_name"] and g.market_type == r["market_type"]


def test_statistics_do_not_depend_on_partitioning(spark):
    lines = read_table(spark, str(data_root() / "odd"), "quote_lines")
    base = sorted(map(tuple, S.ticker_stats(P.complete_quotes(lines, flag=True)).collect()))
    for n in (1, 3, 17):
        shuffled = lines.repartition(n)
        got = sorted(map(tuple, S.ticker_stats(P.complete_quotes(shuffled, flag=True)).collect()))
        assert got == base


REQUEST = st.tuples(
    st.integers(min_value=1, max_value=3),                        # list_id
    st.sampled_from(["add", "remove", " ADD ", "clear", None]),   # action
    st.sampled_from(["AAA", "BBB", "CCC", " aaa", "", None]),     # ticker
    st.integers(min_value=0, max_value=20),                       # minute (ties likely)
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(REQUEST, min_size=1, max_size=60),
       st.dictionaries(st.integers(min_value=1, max_value=3), st.lists(st.sampled_from(["AAA", "BBB", "DDD"]), unique=True)))
def test_watchlist_requests_match_sequential_replay(spark, requests, stored):
    from test_jobs import replay
    from quotelake.operators.watchlist import apply_requests

    t0 = dt.datetime(2024, 1, 1)
    # made-up requests for the test; every third one is re-sent with the same id
    rows = [(i, lid, act, tic, t0 + dt.timedelta(minutes=m)) for i, (lid, act, tic, m) in enumerate(requests)]
    rows += [r for r in rows[::3]]
    lists = [{"list_id": k, "tickers": v} for k, v in stored.items()]
    req_df = spark.createDataFrame(rows, "request_id bigint, list_id bigint, action string, ticker string, requested_at timestamp")
    list_df = spark.createDataFrame([(d["list_id"], d["tickers"]) for d in lists], "list_id bigint, tickers array<string>")
    expected_lists, expected_status = replay(lists, [dict(zip(("request_id", "list_id", "action", "ticker", "requested_at"), r)) for r in rows])
    new_lists, statuses = apply_requests(list_df, req_df)
    assert {r.list_id: list(r.tickers) for r in new_lists.collect()} == expected_lists
    assert {r.request_id: r.status for r in statuses.collect()} == expected_status
