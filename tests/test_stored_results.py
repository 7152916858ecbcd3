"""What jobs leave in storage: responses, curated rows, archive errors; and how
statistics are planned."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from quotelake.operators.reports import summarize_once
from quotelake.plans import catalog
from quotelake.plans import incremental as I
from quotelake.plans.archives import run_expand_archives
from quotelake.plans.publishing import reconcile_closes
from quotelake.sources.archives import member_samples, profile_encoding
from quotelake.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))


def test_rows_are_combined_without_sorting_them(spark):
    folder = str(data_root() / "sf0.01")
    for query in (catalog.trading_days, catalog.rounded_returns, catalog.cross_period_return):
        assert "SortAggregate" not in plan_of(query(spark, folder))
    for query in (catalog.ticker_stats, catalog.first_last_price, catalog.yearly_ticker_stats):
        of_rows = plan_of(query(spark, folder)).split("Exchange")[-1]  # the stage that reads the lines
        assert "HashAggregate" in of_rows and "SortAggregate" not in of_rows and "ObjectHash" not in of_rows
    assert "GreaterThanOrEqual(line,012023)" in plan_of(catalog.compare_stats(spark, folder))


def test_finished_model_calls_are_not_repeated(spark, scratch_dir):
    calls = Path(scratch_dir) / "calls"
    calls.mkdir()

    def model(prompt: str) -> str:  # made up for the test: notes each call, and fails on one prompt until told otherwise
        (calls / f"{prompt}-{len(list(calls.glob(f'{prompt}-*')))}").touch()
        if prompt == "bad" and not (calls / "mended").exists():
            raise RuntimeError("service down")
        return prompt.upper()

    rows = [(i, p) for i, p in enumerate(["a", "b", "a", "bad", None, "c"])]
    reports = spark.createDataFrame(rows, "report_id int, prompt string")
    first = {r.report_id: (r.summary, r.error) for r in summarize_once(reports, model, f"{scratch_dir}/store", 2).collect()}
    assert [first[i][0] for i in range(6)] == ["A", "B", "A", None, None, "C"] and "service down" in first[3][1]
    (calls / "mended").touch()
    again = {r.report_id: (r.summary, r.error) for r in summarize_once(reports, model, f"{scratch_dir}/store", 2).collect()}
    assert again[3] == ("BAD", None) and again[0] == ("A", None)
    assert sorted(p.name for p in calls.iterdir()) == ["a-0", "b-0", "bad-0", "bad-1", "c-0", "mended"]


def test_curated_table_holds_one_row_per_key_after_every_batch(spark, scratch_dir):
    lines = read_table(spark, str(data_root() / "sf0.001"), "quote_lines")
    files = lines.select("file_name", "loaded_at").distinct().orderBy("loaded_at", "file_name")
    root = f"{scratch_dir}/merge"
    for n in (3, files.count()):
        landed = I.of_files(lines, files.limit(n))
        I.run_merge_quote_corrections(spark, landed, root, max_files_per_batch=max(2, n // 2))
        stored = spark.read.parquet(f"{root}/curated").select(*I.CURATED_COLUMNS)
        expected = I.merge_quote_corrections(landed)
        assert stored.count() == expected.count() and stored.exceptAll(expected).isEmpty()
    # a stop before the last batch was published: its months are replaced again
    last = max(Path(root, "published").glob("batch=*"), key=lambda p: int(p.name[6:]))
    (last / "_SUCCESS").unlink()
    assert I.run_merge_quote_corrections(spark, lines, root).exceptAll(expected).isEmpty()


@pytest.fixture
def damaged(spark):
    # made-up archives: a long member damaged near its end, a short damaged one, a truncated archive
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("long.csv", "".join(f"{i},{i * i % 977}\n" for i in range(60_000)))
        z.writestr("short.csv", "a,b\n1,2\n")
        z.writestr("good.csv", "a;b\n1;2\n")
        sizes = {i.filename: (i.header_offset, i.compress_size) for i in z.infolist()}
    content = bytearray(buffer.getvalue())
    for name in ("long.csv", "short.csv"):
        at, size = sizes[name]
        content[at + 30 + len(name) + size - 3] ^= 0xFF
    rows = [("a.zip", bytes(content)), ("b.zip", bytes(content[:50]))]
    return spark.createDataFrame(rows, "path string, content binary")


def test_archive_errors_are_written(damaged, scratch_dir):
    found = run_expand_archives(damaged, scratch_dir)
    assert [r.member for r in found.collect()] == ["good.csv"]
    errors = {(r.archive, r.member) for r in damaged.sparkSession.read.parquet(f"{scratch_dir}/errors").collect()}
    assert errors == {("a.zip", "long.csv"), ("a.zip", "short.csv"), ("b.zip", None)}


def test_profiles_read_only_the_beginning(damaged):
    assert {r.member: r.encoding for r in profile_encoding(damaged).collect()} == {"long.csv": "UTF-8", "short.csv": None, "good.csv": "UTF-8"}
    assert member_samples(damaged).agg(F.max(F.octet_length("content"))).first()[0] == 8192


def test_closes_of_all_sources_meet(spark):
    day = "2024-01-02"
    # made-up closes: repeats, ties between sources, unusable values, tickers written differently
    rows = [("quotes", "AAA3", day, 10.0), ("bars", " aa a3", day, 10.0), ("bars", "AAA3", day, 12.0), ("archives", "AAA3", day, 12.0),
            ("archives", "AAA3", day, 12.0), ("snapshots", "BBB4", day, 5.0), ("quotes", "BBB4", day, 0.0), ("quotes", " ", day, 3.0),
            ("quotes", None, day, 3.0), ("bars", "CCC3", None, 3.0), ("bars", "CCC3", day, float("inf")), ("bars", "CCC3", day, float("nan")), ("bars", "CCC3", day, None)]
    closes = spark.createDataFrame(rows, "source string, ticker string, trade_date string, close double")
    found = {r.ticker: r[2:] for r in reconcile_closes(closes).collect()}
    assert found == {"AAA3": (3, 10.0, "quotes", 12.0, "bars", 20.0), "BBB4": (1, 5.0, "snapshots", 5.0, "snapshots", 0.0)}
