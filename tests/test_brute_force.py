"""Queries without reference SQL, checked against plain-Python versions
computed independently on the given tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
import zipfile

import pyarrow.parquet as pq
import pytest

from conftest import data_root
from quotelake.plans import catalog

FOLDERS = ["sf0.1", "odd"]
WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"


def archives(folder):
    return pq.read_table(str(data_root() / folder / "zip_archives.parquet")).to_pylist()


def readable(content):
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except Exception:
        return None


def split_lines(text):
    parts = re.split(r"\r\n|\r|\n", text)
    if parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("folder", FOLDERS)
def test_expand_archives(spark, folder):
    expected = set()
    for a in archives(folder):
        zf = readable(a["content"])
        if zf:
            for i in zf.infolist():
                expected.add((a["path"], i.filename, i.file_size, zf.read(i)))
    got = {(r.archive, r.member, r.size, bytes(r.content)) for r in catalog.expand_archives(spark, str(data_root() / folder)).collect()}
    assert got == expected


def first_text_lines(folder):
    out = {}
    for a in archives(folder):
        zf = readable(a["content"])
        member = next((i for i in zf.infolist() if i.filename.lower().endswith(".txt")), None) if zf else None
        if member is not None:
            out[a["path"]] = (member.filename, split_lines(zf.read(member).decode("iso-8859-1")), a["modificationTime"])
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_zip_lines_and_scan_lines(spark, folder):
    d = str(data_root() / folder)
    expected = {(p, m, i + 1, line) for p, (m, lines, _) in first_text_lines(folder).items() for i, line in enumerate(lines)}
    got = {(r.archive, r.member, r.line_no, r.line) for r in catalog.scan_zip_lines(spark, d).collect()}
    assert got == expected
    stored = pq.read_table(f"{d}/quote_lines.parquet").num_rows
    all_lines = catalog.scan_lines(spark, d)
    assert all_lines.count() == stored + len(expected)
    zipped = all_lines.where("source like '%!%'").collect()
    assert {(r.source, r.position, r.line) for r in zipped} == {(f"{p}!{m}", n, line) for p, m, n, line in expected}


def bar_fields(line, as_coded):
    def f(a, b):
        return line[a - 1:b].strip(WS)

    def cents(t):
        return float(t) / 100 if re.fullmatch(r"[+-]?[0-9]+", t) else None

    def valid(t):
        if not re.fullmatch(r"[0-9]{8}", t):
            return False
        try:
            dt.datetime.strptime(t, "%Y%m%d")
            return True
        except ValueError:
            return False

    data = f(3, 10)
    if not line.startswith("01") or not valid(data):
        return None
    bdi, ticker = (f(13, 24), f(25, 36)) if as_coded else (f(11, 12), f(13, 24))
    vol = f(153, 170)
    return (data, bdi, ticker, cents(f(57, 69)), cents(f(70, 82)), cents(f(83, 95)), cents(f(109, 121)),
            float(vol) if re.fullmatch(r"[+-]?[0-9]+", vol) else None)


@pytest.mark.parametrize("as_coded", [False, True])
def test_ingest_daily_bars(spark, as_coded):
    folder = "sf0.1"
    expected = sorted(
        (p,) + b for p, (_, lines, _) in first_text_lines(folder).items()
        for b in (bar_fields(x, as_coded) for x in lines) if b is not None
    )
    fn = catalog.ingest_daily_bars_as_coded if as_coded else catalog.ingest_daily_bars
    got = sorted(tuple(r) for r in fn(spark, str(data_root() / folder)).collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:4] == e[:4]
        assert all((a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)
                   for a, b in zip(g[4:], e[4:]))


def profile(content: bytes, size: int):
    sample = content[:8192]
    if size > 8192 and b"\n" in sample:
        sample = sample[: sample.rfind(b"\n") + 1]
    try:
        sample.decode("utf-8")
        enc = "UTF-8"
    except UnicodeDecodeError:
        enc = "ISO-8859-1"
    text = content.decode("utf-8" if enc == "UTF-8" else "iso-8859-1", errors="replace")
    head = text[:2000]
    if len(text) > 2000:
        cut = max(head.rfind("\n"), head.rfind("\r"))
        if cut >= 0:
            head = head[: cut + 1]
    lines = [x for x in re.split(r"\r\n|\r|\n", head) if x != ""]
    for c in (",", ";", "\t", "|"):
        counts = {x.count(c) for x in lines}
        if lines and len(counts) == 1 and counts.pop() > 0:
            return enc, c
    for c in (",", ";", "\t", "|"):
        if c in head:
            return enc, c
    return enc, ","


@pytest.mark.parametrize("folder", FOLDERS)
def test_profiles_match_plain_python(spark, folder):
    expected = {}
    for a in archives(folder):
        zf = readable(a["content"])
        if not zf:
            continue
        data = [i for i in zf.infolist() if re.search(r"\.(csv|txt)$", i.filename, re.I)]
        for i in data:
            expected[(a["path"], i.filename)] = profile(zf.read(i), i.file_size)
    d = str(data_root() / folder)
    enc = {(r.archive, r.member): r.encoding for r in catalog.profile_encoding(spark, d).collect()}
    delim = {(r.archive, r.member): r.delimiter for r in catalog.profile_delimiter(spark, d).collect()}
    assert enc == {k: v[0] for k, v in expected.items()}
    assert delim == {k: v[1] for k, v in expected.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_delimited_members_row_counts(spark, folder):
    expected = {}
    for a in archives(folder):
        zf = readable(a["content"])
        if not zf:
            continue
        for i in zf.infolist():
            if not re.search(r"\.(csv|txt)$", i.filename, re.I):
                continue
            raw = zf.read(i)
            enc, sep = profile(raw, i.file_size)
            try:
                text = raw.decode("utf-8" if enc == "UTF-8" else "iso-8859-1")
            except UnicodeDecodeError:
                continue
            rows = [r for r in csv.reader(io.StringIO(text), delimiter=sep, quotechar='"') if r]
            expected[(a["path"], i.filename)] = (len(rows[0]) if rows else 0, max(len(rows) - 1, 0))
    got = {}
    for r in catalog.scan_delimited(spark, str(data_root() / folder)).collect():
        got.setdefault((r.archive, r.member), set()).add((r.column_index, r.n_rows))
    for key, (n_cols, n_rows) in expected.items():
        assert got[key] == {(c + 1, n_rows) for c in range(n_cols)}, key


def test_watchlist_save_round_trip(spark):
    d = str(data_root() / "sf0.01")
    for r in catalog.watchlist_save(spark, d).collect():
        assert json.loads(r.document) == {"tickers": list(r.tickers)}


def test_watchlist_reports_brute_force(spark):
    d = str(data_root() / "sf0.01")
    stats = {r.ticker: r for r in catalog.ticker_stats(spark, d).collect()}
    lists = pq.read_table(f"{d}/watchlists.parquet").to_pylist()
    expected = set()
    for wl in lists:
        entries = [t for t in (wl["tickers"] or []) if t in stats]
        entries.sort(key=lambda t: (stats[t].return_pct is None, -(stats[t].return_pct or 0.0), t))
        expected |= {(wl["list_id"], i + 1, t) for i, t in enumerate(entries)}
    got = {(r.list_id, r.rank, r.ticker) for r in catalog.watchlist_reports(spark, d).collect()}
    assert got == expected


def test_build_prompts_structure(spark):
    d = str(data_root() / "sf0.01")
    prompts = {r.report_id: r for r in catalog.build_prompts(spark, d).collect()}
    ranking = [r.line for r in catalog.ranking_lines(spark, d).orderBy("rank").collect()]
    movers = [r.line for r in catalog.comparison_lines(spark, d).orderBy("rank").collect()]
    for rid, lines in (("liquid_top", ranking), ("compare", movers)):
        header, body = prompts[rid].prompt.split("\n\n", 1)
        assert prompts[rid].n_lines == len(lines) and str(len(lines)) in header
        assert body == "\n".join(lines)
    assert "2023" in prompts["compare"].prompt.split("\n\n")[0] and "2024" in prompts["compare"].prompt.split("\n\n")[0]
