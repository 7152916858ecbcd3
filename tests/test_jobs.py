"""Watchlists, archives, rankings, reports and the incremental and streaming
jobs, each checked against a brute-force version or a batch recomputation."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from quotelake.operators import reports as R
from quotelake.operators import stats as S
from quotelake.operators.parse import complete_quotes
from quotelake.operators.ranking import measure_order, rank_all, top_n
from quotelake.operators.watchlist import apply_requests
from quotelake.plans import catalog
from quotelake.plans import incremental as I
from quotelake.plans.archives import convert_archives
from quotelake.sources import archives as A
from quotelake.sources.tables import read_table, table_path
from quotelake.streaming import streams as ST


def tables(name="sf0.01"):
    return str(data_root() / name)


# ----------------------------------------------------------------- watchlists

def replay(lists, requests):
    """Sequential replay: apply each list's requests one by one."""
    state = {r["list_id"]: list(r["tickers"] or []) for r in lists}
    seen, status = set(), {}
    valid = []
    for r in requests:
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        action = (r["action"] or "").strip().lower()
        ticker = (r["ticker"] or "").strip(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0")
        if action not in ("add", "remove") or not ticker:
            status[r["request_id"]] = "invalid"
            state.setdefault(r["list_id"], [])
            continue
        valid.append((r["requested_at"], r["request_id"], r["list_id"], action, ticker))
    for _, rid, lid, action, ticker in sorted(valid):
        cur = state.setdefault(lid, [])
        if action == "add":
            status[rid] = "already_there" if ticker in cur else "added"
            if ticker not in cur:
                cur.append(ticker)
        else:
            status[rid] = "removed" if ticker in cur else "not_found"
            if ticker in cur:
                cur.remove(ticker)
    return state, status


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_watchlist_bulk_update_matches_replay(spark, folder):
    lists_df = read_table(spark, tables(folder), "watchlists")
    req_df = read_table(spark, tables(folder), "watchlist_requests")
    lists = [r.asDict() for r in lists_df.collect()]
    reqs = [r.asDict() for r in req_df.collect()]
    expected_lists, expected_status = replay(lists, reqs)
    new_lists, statuses = apply_requests(lists_df, req_df)
    got = {r.list_id: list(r.tickers) for r in new_lists.collect()}
    assert got == expected_lists
    assert {r.request_id: r.status for r in statuses.collect()} == expected_status


def test_adding_twice_equals_adding_once(spark):
    lists = spark.createDataFrame([(1, ["A"])], "list_id bigint, tickers array<string>")
    t0 = dt.datetime(2024, 1, 1)
    once = spark.createDataFrame([(1, 1, "add", "B", t0)], "request_id bigint, list_id bigint, action string, ticker string, requested_at timestamp")
    twice = spark.createDataFrame([(1, 1, "add", "B", t0), (2, 1, "add", "B", t0 + dt.timedelta(1))], once.schema)
    a = apply_requests(lists, once)[0].collect()
    b = apply_requests(lists, twice)[0].collect()
    assert a == b and list(a[0].tickers) == ["A", "B"]


# ------------------------------------------------------------------ archives

def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


@pytest.fixture
def archives(spark):
    # made-up archives for the test: nested and upper-case names, a CR/NEL text
    # member, equal stems, a Latin-1 member, no data member, a truncated archive
    latin = "data;nome\n20240102;AÇÃO\n".encode("latin-1")
    rows = [
        ("a.zip", make_zip({"docs/readme.md": b"hello", "x/Q.TXT": b"01ab\r\n01cd\r\x85x\n\n", "b.txt": b"zz"})),
        ("b.ZIP", make_zip({"one/p.csv": b"a,b\n1,\"x,y\"\n", "two/p.csv": b"a|b\n1|2\n", "l.csv": latin})),
        ("c.zip", make_zip({"notes.md": b"nothing"})),
        ("d.zip", make_zip({"p.csv": b"a,b\n1,2\n"})[:30]),
    ]
    return spark.createDataFrame([(p, dt.datetime(2024, 1, 1), len(c), c) for p, c in rows],
                                 "path string, modificationTime timestamp, length bigint, content binary")


def test_zip_lines_split_on_cr_lf_only(spark, archives):
    got = [(r.archive, r.member, r.line_no, r.line) for r in A.scan_zip_lines(archives).orderBy("archive", "line_no").collect()]
    assert got == [("a.zip", "x/Q.TXT", 1, "01ab"), ("a.zip", "x/Q.TXT", 2, "01cd"),
                   ("a.zip", "x/Q.TXT", 3, "\x85x"), ("a.zip", "x/Q.TXT", 4, "")]
    errors = {r.archive: r.error for r in A.zip_line_errors(archives).collect()}
    assert set(errors) == {"b.ZIP", "c.zip", "d.zip"}


def test_members_profiles_and_conversion(spark, archives, scratch_dir):
    listed = {(r.archive, r.member): r.is_data for r in A.list_data_members(archives).collect()}
    assert listed == {("a.zip", "x/Q.TXT"): True, ("a.zip", "b.txt"): True, ("b.ZIP", "one/p.csv"): True,
                      ("b.ZIP", "two/p.csv"): True, ("b.ZIP", "l.csv"): True, ("c.zip", "notes.md"): False}
    enc = {r.member: r.encoding for r in A.profile_encoding(archives).collect()}
    assert enc["l.csv"] == "ISO-8859-1" and enc["one/p.csv"] == "UTF-8"
    delim = {r.member: r.delimiter for r in A.profile_delimiter(archives).collect()}
    assert delim["two/p.csv"] == "|" and delim["l.csv"] == ";" and delim["one/p.csv"] == ","
    status = {(r.archive, r.member): (r.status, r.n_rows) for r in convert_archives(archives, scratch_dir).collect()}
    assert status[("b.ZIP", "one/p.csv")] == ("collision", 1)
    assert status[("b.ZIP", "l.csv")] == ("ok", 1)
    assert status[("c.zip", "notes.md")] == ("no_data", None)
    assert status[("d.zip", None)] == ("unreadable", None)


# ------------------------------------------------------------------ rankings

def test_rank_all_equals_single_window(spark):
    rows = [(f"T{i:04d}", None if i % 7 == 0 else float((i * 37) % 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "ticker string, return_pct double").repartition(5)
    got = [(r.rank, r.ticker) for r in rank_all(df, measure_order(), partitions=4).orderBy("rank").collect()]
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == [(i + 1, t) for i, (t, _) in enumerate(expected)]


def test_top_n_plans_take_ordered(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("ticker"), F.col("id").cast("double").alias("return_pct"))
    plan = top_n(df, measure_order(), 5)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_parser_and_stats_stay_in_the_jvm(spark):
    stats = S.ticker_stats(complete_quotes(read_table(spark, tables(), "quote_lines")))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    reading = plan.split("Exchange")[-1]  # the stage that parses the lines: no sort, and no fallback to one
    assert "HashAggregate" in reading and "Sort" not in reading and "ObjectHashAggregate" not in reading
    assert "rangepartitioning" not in plan
    pushed = complete_quotes(read_table(spark, tables(), "quote_lines"))._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(line,01)" in pushed


# ------------------------------------------------------------------- reports

def test_number_format_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, "A", 2.675), (2, "B", -7.345), (3, "C", 25.0)], "rank int, ticker string, return_pct double")
    assert [r.line for r in R.ranking_lines(df).orderBy("rank").collect()] == ["A: 2.68%", "B: -7.35%", "C: 25.00%"]


def test_summaries_keep_prompts_on_failure(spark):
    reports = spark.createDataFrame([("r1", "hello"), ("r2", "boom")], "report_id string, prompt string")

    def model(prompt):
        if prompt == "boom":
            raise RuntimeError("service down")
        return {"summary": prompt.upper()}

    got = {r.report_id: r for r in R.summarize_reports(reports, model).collect()}
    assert got["r1"].summary == "HELLO" and got["r1"].error is None
    assert got["r2"].summary is None and "service down" in got["r2"].error and got["r2"].prompt == "boom"
    none = R.summarize_reports(reports, None).collect()
    assert all(r.summary is None and r.error for r in none)


def test_table_text_renders_every_row(spark):
    text = catalog.table_text(spark, tables()).collect()[0].text
    lines = text.split("\n")
    assert lines[0] == "rank | ticker | preco_inicio | preco_fim | rendimento_percent"
    assert len(lines) == 1 + catalog.top_returns(spark, tables()).count()


# ------------------------------------------------- incremental and streaming

def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_stats_match_full_recompute_and_survive_restart(spark, scratch_dir):
    lines = read_table(spark, tables(), "quote_lines")
    full = S.ticker_stats(complete_quotes(lines))
    root = f"{scratch_dir}/inc"
    # first run stops after two small batches
    first_files = lines.select("file_name", "loaded_at").distinct().orderBy("loaded_at").limit(3)
    partial_lines = lines.join(first_files, ["file_name", "loaded_at"], "left_semi")
    I.run_incremental_ticker_stats(spark, partial_lines, root, max_files_per_batch=2)
    # a stop while the second batch was written: part of its rows, no completion marker
    stopped = Path(root) / "ticker_state" / "batch=1"
    for unfinished in [stopped / "_SUCCESS", next(stopped.glob("part-*"))]:
        unfinished.unlink()
    assert I.finished_batches(spark, f"{root}/ticker_state") == 1
    final = I.run_incremental_ticker_stats(spark, lines, root, max_files_per_batch=5)
    assert as_set(final) == as_set(full)


def test_merge_corrections_equal_the_batch_rule(spark, scratch_dir):
    lines = read_table(spark, tables("odd"), "quote_lines")
    got = I.run_merge_quote_corrections(spark, lines, f"{scratch_dir}/merge", max_files_per_batch=4)
    assert as_set(got) == as_set(I.merge_quote_corrections(lines))
    again = I.run_merge_quote_corrections(spark, lines, f"{scratch_dir}/merge", max_files_per_batch=4)
    assert as_set(again) == as_set(got)


def test_streams_equal_batch_results(spark, scratch_dir):
    d = tables("odd")
    landing = ST.file_glob(table_path(d, "quote_lines"))
    lines = read_table(spark, d, "quote_lines")
    stats = ST.stream_ticker_stats(spark, landing, f"{scratch_dir}/s1")
    assert as_set(stats) == as_set(S.ticker_stats(complete_quotes(lines)))
    rec = ST.stream_file_reconciliation(spark, landing, f"{scratch_dir}/s2")
    assert as_set(rec) == as_set(catalog.file_reconciliation(spark, d))
    ingest = ST.stream_quote_ingest(spark, landing, f"{scratch_dir}/s3")
    assert ingest.count() == catalog.ingest_quote_lines(spark, d).count()
    # a restart with nothing new changes nothing
    again = ST.stream_ticker_stats(spark, landing, f"{scratch_dir}/s1")
    assert as_set(again) == as_set(stats)


def test_stream_watchlists_in_many_batches(spark, scratch_dir):
    d = tables("odd")
    reqs = read_table(spark, d, "watchlist_requests")
    landing = f"{scratch_dir}/landing"
    reqs.repartition(6).write.parquet(landing)
    lists = read_table(spark, d, "watchlists")
    got = ST.stream_watchlist_updates(spark, lists, landing, f"{scratch_dir}/w", max_files_per_trigger=1)
    expected, _ = apply_requests(lists, reqs)
    assert as_set(got) == as_set(expected)


def test_approx_days_within_stated_error(spark):
    complete = complete_quotes(read_table(spark, tables(), "quote_lines"))
    exact = {r.ticker: r.days_count for r in S.trading_days(complete).collect()}
    approx = {r.ticker: r.approx_days for r in S.approx_trading_days(complete).collect()}
    assert exact.keys() == approx.keys()
    for t, n in exact.items():
        assert abs(approx[t] - n) <= max(0.15 * n, 1)


# ------------------------------------------------------------ job side effects

def test_report_jobs_write_outputs(spark, scratch_dir):
    from quotelake.operators.watchlist import run_watchlist_update
    from quotelake.plans import reports as J

    lines = read_table(spark, tables(), "quote_lines")

    def model(prompt):
        return "three insights"

    out = J.run_liquid_top_report(lines, f"{scratch_dir}/liquid", model)
    csv = spark.read.option("header", True).csv(f"{scratch_dir}/liquid/ranking").collect()
    assert [int(r["rank"]) for r in csv] == list(range(1, len(csv) + 1))
    prompt = spark.read.text(f"{scratch_dir}/liquid/report/prompt", wholetext=True).collect()[0].value
    assert prompt.splitlines()[2].endswith("%")
    assert out.reports.collect()[0].summary == "three insights"

    def broken(prompt):
        raise TimeoutError("model did not answer")

    failed = J.run_traded_top_report(lines, f"{scratch_dir}/traded", broken).reports.collect()[0]
    assert failed.summary is None and "did not answer" in failed.error and failed.prompt

    comp = J.run_compare_periods(lines, f"{scratch_dir}/compare")
    movers = spark.read.option("header", True).csv(f"{scratch_dir}/compare/top_movers").count()
    assert movers == min(20, comp.result.where("present_in_2023 and present_in_2024 and delta_return is not null").count())
    assert "2023" in comp.reports.collect()[0].prompt and "2024" in comp.reports.collect()[0].prompt
    with pytest.raises(ValueError):
        J.run_compare_periods(lines, None, label_a=2024, label_b=2024)

    months = J.run_period_top_reports(lines, F.date_format("trade_date", "yyyy-MM"))
    assert months.reports.count() == months.result.select("report_id").distinct().count()

    lists = read_table(spark, tables(), "watchlists")
    reqs = read_table(spark, tables(), "watchlist_requests")
    first = as_set(run_watchlist_update(lists, reqs, f"{scratch_dir}/wl1"))
    second = as_set(run_watchlist_update(lists, reqs, f"{scratch_dir}/wl2"))
    assert first == second

    _, ranking = J.run_parse_and_rank(lines, f"{scratch_dir}/parse", show=0)
    written = spark.read.option("header", True).csv(f"{scratch_dir}/parse/ranking").count()
    assert written == ranking.count()


def test_stream_restart_with_new_files(spark, scratch_dir):
    """Files landing after a stop are picked up; none is counted twice."""
    d = tables("odd")
    lines = read_table(spark, d, "quote_lines")
    loads = sorted({r.loaded_at for r in lines.select("loaded_at").distinct().collect()})
    cut = loads[len(loads) // 2]
    landing = f"{scratch_dir}/landing"
    lines.where(F.col("loaded_at") < cut).write.mode("append").parquet(landing)
    first = ST.stream_ticker_stats(spark, landing, f"{scratch_dir}/st", max_files_per_trigger=2)
    assert as_set(first) == as_set(S.ticker_stats(complete_quotes(lines.where(F.col("loaded_at") < cut))))
    lines.where(F.col("loaded_at") >= cut).write.mode("append").parquet(landing)
    final = ST.stream_ticker_stats(spark, landing, f"{scratch_dir}/st", max_files_per_trigger=2)
    assert as_set(final) == as_set(S.ticker_stats(complete_quotes(lines)))


def test_previous_value_splits_hot_groups(spark):
    from quotelake.operators.ranking import previous_value

    # one hot group with most rows, plus small groups
    rows = [("hot", i, i % 3 == 0) for i in range(400)] + [(f"g{k}", i, i % 2 == 0) for k in range(20) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, t int, v boolean")
    got = {(r.g, r.t): r.prev for r in previous_value(df, ["g"], ["t"], "v", "prev", partitions=6).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
        for i, r in enumerate(seq):
            expected[(g, r[1])] = seq[i - 1][2] if i else None
    assert got == expected


def test_members_inflate_by_method_and_report_corruption(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(zipfile.ZipInfo("stored.csv"), b"a,b\n1,2\n", compress_type=zipfile.ZIP_STORED)
        zf.writestr(zipfile.ZipInfo("packed.csv"), b"x;y\n" * 500, compress_type=zipfile.ZIP_BZIP2)
        zf.writestr(zipfile.ZipInfo("deflated.txt"), b"0123456789\n" * 300, compress_type=zipfile.ZIP_DEFLATED)
    good = buf.getvalue()
    # made-up corruption for the test: flip one byte inside the deflated data
    info = zipfile.ZipFile(io.BytesIO(good)).getinfo("deflated.txt")
    at = info.header_offset + 30 + len("deflated.txt") + 5
    bad = good[:at] + bytes([good[at] ^ 0xFF]) + good[at + 1:]
    df = spark.createDataFrame([("good.zip", good), ("bad.zip", bad)], "path string, content binary")
    got = {(r.archive, r.member): bytes(r.content) for r in A.expand_archives(df).collect()}
    zf = zipfile.ZipFile(io.BytesIO(good))
    for name in ("stored.csv", "packed.csv", "deflated.txt"):
        assert got[("good.zip", name)] == zf.read(name)
    assert ("bad.zip", "stored.csv") in got and ("bad.zip", "deflated.txt") not in got
    errors = [(r.archive, r.member) for r in A.archive_errors(df).collect()]
    assert errors == [("bad.zip", "deflated.txt")]


def test_streams_over_an_empty_landing(spark, scratch_dir):
    landing = f"{scratch_dir}/empty"
    spark.createDataFrame([], ST.QUOTE_LINE_SCHEMA).write.parquet(landing)
    assert ST.stream_ticker_stats(spark, landing, f"{scratch_dir}/a").count() == 0
    assert ST.stream_file_reconciliation(spark, landing, f"{scratch_dir}/b").count() == 0
    assert ST.stream_quote_ingest(spark, landing, f"{scratch_dir}/c").count() == 0


def test_ingest_rerun_replaces_output(spark, scratch_dir):
    lines = read_table(spark, tables("odd"), "quote_lines")
    first = I.run_ingest_quote_lines(lines, f"{scratch_dir}/ingest").count()
    second = I.run_ingest_quote_lines(lines, f"{scratch_dir}/ingest").count()
    quarantine = spark.read.parquet(f"{scratch_dir}/ingest/quarantine")
    assert first == second == I.ingest_quote_lines(lines)[0].count()
    assert quarantine.count() == I.ingest_quote_lines(lines)[1].count()
    years = {r.trade_year for r in spark.read.parquet(f"{scratch_dir}/ingest/quotes").select("trade_year").distinct().collect()}
    assert years <= {2023, 2024}


def test_delimiter_sample_cut_inside_a_character(spark):
    # made-up member for the test: multi-byte characters across the sample cut
    text = ("a;b\n" + "xx;" + "é" * 5000 + "\n").encode("utf-8")
    df = spark.createDataFrame([(text, len(text))], "content binary, size bigint")
    row = df.select(A.encoding_of("content", "size").alias("e")).select(
        "e", A.delimiter_of(F.lit(text), F.col("e")).alias("d")).collect()[0]
    assert row.e == "UTF-8" and row.d == ";"


def test_aliases_on_a_text_price_table(spark):
    from quotelake.operators.resolve import generic_returns, standardize_columns

    # made-up price table for the test: text dates (one invalid), a decimal comma, 'n/d'
    df = spark.createDataFrame(
        [("AAA", "2024-01-02", "10.0"), ("AAA", "2024-01-03", "12.5"), ("AAA", "not a date", "9,5"),
         ("BBB", "2024-01-02", "n/d"), (None, "2024-01-02", "1.0")],
        "CODNEG string, dt_pregao string, Preco string",
    )
    std = standardize_columns(df).collect()
    assert [r.date for r in std][2] is None
    got = {r.ticker: r.return_pct for r in generic_returns(df).collect()}
    assert got == {"AAA": pytest.approx(25.0), "BBB": None}


def test_watchlist_report_prompts(spark):
    from quotelake.plans import reports as J

    lists = read_table(spark, tables(), "watchlists")
    lines = read_table(spark, tables(), "quote_lines")
    out = J.run_watchlist_reports(lists, lines)
    ranked = {}
    for r in out.result.collect():
        ranked.setdefault(str(r.list_id), []).append((r.rank, r.ticker))
    prompts = {r.report_id: r for r in out.reports.collect()}
    assert set(prompts) == set(ranked)
    for list_id, rows in ranked.items():
        header, body = prompts[list_id].prompt.split("\n\n", 1)
        assert f"watchlist {list_id}" in header and f" {len(rows)} " in header
        assert [ln.split(":")[0] for ln in body.split("\n")] == [t for _, t in sorted(rows)]


def test_saved_watchlists_read_back(spark, scratch_dir):
    from quotelake.operators.watchlist import run_watchlist_update
    from quotelake.sources.tables import read_watchlist_documents

    lists = read_table(spark, tables(), "watchlists")
    reqs = read_table(spark, tables(), "watchlist_requests")
    saved = as_set(run_watchlist_update(lists, reqs, f"{scratch_dir}/wl"))
    loaded = as_set(read_watchlist_documents(spark, f"{scratch_dir}/wl/documents"))
    assert [(lid, list(t)) for lid, t in loaded] == [(lid, list(t)) for lid, t in saved]


def test_bar_files_of_any_delimiter_and_column_order(spark, scratch_dir):
    from quotelake.plans.archives import run_ingest_csv_bars

    names = "data,bdi,ticker,abertura,maxima,minima,preco_fechamento,volume"
    members = {
        "in/a.csv": f"{names}\r\n20240102,02,\"AB,\"\"C\",100,200,50,150,7\r\n\r\n20240230,,X\n".encode(),
        "b.CSV": b"VOLUME;note;ticker;data;bdi;abertura;maxima;minima;preco_fechamento\n7;\xe9\n".replace(b"\xe9", b"\xe9;\"c\nd\";20240102;02;1;2;3;4"),
        "empty.csv": b"", "other.txt": b"00HEADER\n", "skip.md": names.encode(),
    }
    content = make_zip(members)
    rows = [("a.zip", dt.datetime(2024, 1, 1), len(content), content), ("cut.zip", dt.datetime(2024, 1, 1), 20, content[:20])]
    archives = spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")
    day = dt.date(2024, 1, 2)
    got = {r.ticker: tuple(r)[1:] for r in run_ingest_csv_bars(archives, f"{scratch_dir}/bars").collect()}
    assert got == {
        'AB,"C': ("in/a.csv", day, "02", 'AB,"C', 1.0, 2.0, 0.5, 1.5, 7.0),
        "X": ("in/a.csv", None, None, "X", None, None, None, None, None),
        "c\nd": ("b.CSV", day, "02", "c\nd", 0.01, 0.02, 0.03, 0.04, 7.0),
    }
    skipped = {(r.archive, r.member) for r in spark.read.parquet(f"{scratch_dir}/bars/skipped").collect()}
    assert skipped == {("a.zip", "empty.csv"), ("a.zip", "other.txt"), ("cut.zip", None)}


def test_comparing_sources_either_way_round(spark):
    from quotelake.plans.reports import compare_sources
    from quotelake.sources.lines import archived_lines

    stored = read_table(spark, tables(), "quote_lines")
    landed = archived_lines(read_table(spark, tables(), "zip_archives"))
    deltas = ("delta_return", "delta_volume", "delta_days")
    there = {r.ticker: [r[c] for c in deltas] for r in compare_sources(stored, landed, "a", "b", min_days=1).collect()}
    back = {r.ticker: [r[c] for c in deltas] for r in compare_sources(landed, stored, "b", "a", min_days=1).collect()}
    assert there and back == {t: [None if x is None else -x for x in row] for t, row in there.items()}
    with pytest.raises(ValueError):
        compare_sources(stored, landed, "Old", "old")
