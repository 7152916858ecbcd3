"""Readers and writers: Latin-1 text, raw Parquet lines, text-date Parquet
and CSV reports, each as a round trip through a scratch folder."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from quotelake import sinks
from quotelake.operators.parse import parse_quotes
from quotelake.sources.tables import scan_raw_parquet, scan_text
from quotes import quote


def test_scan_text_decodes_latin1(spark, scratch_dir):
    # made-up quote lines for the test, one with an accented issuer name
    lines = [quote("ABCD3", "20240102", 1234, issuer_name="AÇÃO SA"), quote("EFGH4", "20240103", 500)]
    path = os.path.join(scratch_dir, "q.txt")
    with open(path, "wb") as fh:
        fh.write("\r\n".join(lines).encode("iso-8859-1") + b"\r\n")
    got = parse_quotes(scan_text(spark, path)).orderBy("line_no").collect()
    assert [r.ticker for r in got] == ["ABCD3", "EFGH4"]
    assert got[0].issuer_name == "AÇÃO SA"


def test_scan_raw_parquet_takes_the_first_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw.parquet")
    lines = [quote("ABCD3", "20240102", 1234), quote("ABCD3", "20240103", 1300)]
    pq.write_table(pa.table({"raw.line": lines, "other": [1, 2]}), path)
    got = scan_raw_parquet(spark, path).orderBy("line_no").collect()
    assert [r.line for r in got] == lines and [r.line_no for r in got] == [1, 2]
    assert all(r.file_name.endswith("raw.parquet") and r.loaded_at is not None for r in got)


def test_text_dates_and_csv_reports(spark, scratch_dir):
    df = spark.createDataFrame(
        [(1, "A, B", dt.date(2024, 1, 2), ' say "hi" '), (2, "C", None, None)],
        "rank int, ticker string, day date, note string",
    )
    sinks.write_parquet_text_dates(df, f"{scratch_dir}/dates")
    back = spark.read.parquet(f"{scratch_dir}/dates").orderBy("rank").collect()
    assert back[0].day == "20240102" and back[1].day is None
    sinks.write_csv_report(df, f"{scratch_dir}/csv")
    read = spark.read.option("header", True).option("escape", '"').csv(f"{scratch_dir}/csv").collect()
    assert [(r["rank"], r.ticker, r.note) for r in read] == [("1", "A, B", ' say "hi" '), ("2", "C", None)]


def test_read_quote_files_by_suffix(spark, scratch_dir):
    import io
    import zipfile

    from quotelake.sources.lines import read_quote_files

    # made-up quote lines for the test, stored three ways
    lines = [quote("ABCD3", "20240102", 1234), quote("ABCD3", "20240103", 1300)]
    pq.write_table(pa.table({"x": lines}), os.path.join(scratch_dir, "a.PARQUET"))
    with open(os.path.join(scratch_dir, "b.txt"), "wb") as fh:
        fh.write("\n".join(lines).encode("iso-8859-1"))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("docs/notes.md", "not quotes")
        zf.writestr("Q.TXT", "\r\n".join(lines) + "\r\n")
    with open(os.path.join(scratch_dir, "c.Zip"), "wb") as fh:
        fh.write(buf.getvalue())
    paths = [os.path.join(scratch_dir, n) for n in ("a.PARQUET", "b.txt", "c.Zip")]
    got = read_quote_files(spark, paths)
    assert sorted(r.line for r in got.collect()) == sorted(lines * 3)
    assert got.where("file_name like '%c.Zip!Q.TXT'").count() == 2
