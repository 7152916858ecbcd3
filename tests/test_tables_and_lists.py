"""Column resolution, rebuilt watchlists and damaged archive members."""

from __future__ import annotations

import io
import random
import zipfile
from datetime import date, datetime, timedelta

import pytest

from quotelake.operators.resolve import CLOSE_ALIASES, find_column, resolve_columns
from quotelake.operators.parse import without_trailing_cr
from quotelake.operators.watchlist import rebuild_watchlists
from quotelake.plans.archives import convert_archives, member_table
from quotelake.sources.archives import expand_archives, scan_zip_lines, zip_line_errors
from quotelake.sources.tables import read_watchlist_documents


def test_equal_names_win_in_alias_order_then_contained_ones_in_table_order(spark):
    assert find_column(["my_close", "Preco", "FECHAMENTO"], CLOSE_ALIASES) == "FECHAMENTO"
    assert find_column(["x", "last_day", "my_close"], CLOSE_ALIASES) == "last_day"
    assert find_column(["x"], CLOSE_ALIASES) is None
    with pytest.raises(ValueError, match="ticker"):
        resolve_columns(spark.createDataFrame([(1,)], "close int"))


def test_one_carriage_return_is_dropped(spark):
    rows = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",), ("\r",), (None,)], "line string")
    assert [r[0] for r in rows.select(without_trailing_cr("line")).collect()] == ["a\r", "a", "a", "", None]


def test_rebuilt_watchlists_equal_a_replay(spark):
    rng, start = random.Random(9), datetime(2024, 1, 1)
    rows = [(i, rng.randrange(12), rng.choice(["add", " ADD ", "add", "remove", "clear", None]), rng.choice(["A", " B", "C ", "b", "", None]), start + timedelta(minutes=rng.randrange(300))) for i in range(400)]
    expected: dict[int, list[str]] = {}
    for _, list_id, action, ticker, _ in sorted(rows, key=lambda r: (r[4], r[0])):
        held, action, ticker = expected.setdefault(list_id, []), (action or "").strip().lower(), (ticker or "").strip()
        if ticker and action == "add" and ticker not in held:
            held.append(ticker)
        if ticker and action == "remove" and ticker in held:
            held.remove(ticker)
    table = spark.createDataFrame(rows + rows[:50], "request_id long, list_id long, action string, ticker string, requested_at timestamp")
    assert {r["list_id"]: r["tickers"] for r in rebuild_watchlists(table).collect()} == expected


def test_no_stored_watchlists_read_as_none(spark, scratch_dir):
    assert read_watchlist_documents(spark, f"{scratch_dir}/never-written").count() == 0


def archives(spark, members: dict[str, bytes], method: int = zipfile.ZIP_STORED, damage: bytes = b""):
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", method) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    content = held.getvalue()
    if damage:  # change a byte of the stored text, which its checksum then contradicts
        at = content.index(damage)
        content = content[:at] + b"#" + content[at + 1 :]
    return spark.createDataFrame([("x.zip", datetime(2024, 1, 1), len(content), bytearray(content))], "path string, modificationTime timestamp, length long, content binary")


@pytest.mark.parametrize("lines", [20_000, 150_000])
def test_a_damaged_member_gives_no_lines(spark, lines):
    table = archives(spark, {"a.txt": b"some line\n" * lines + b"last"}, damage=b"last")
    assert scan_zip_lines(table).count() == 0
    assert zip_line_errors(table).count() == 1


def test_lzma_members_are_expanded(spark):
    assert bytes(expand_archives(archives(spark, {"a.csv": b"x,y\n1,2\n"}, zipfile.ZIP_LZMA)).first()["content"]) == b"x,y\n1,2\n"


def test_similar_member_names_keep_their_own_tables(spark, scratch_dir):
    table = archives(spark, {"a b.csv": b"x,y\n1,2\n", "a_b.csv": b"x,y\n3,4\n5,6\n"})
    found = convert_archives(table, scratch_dir).collect()
    assert {r["member"]: (r["status"], r["n_rows"]) for r in found} == {"a b.csv": ("ok", 1), "a_b.csv": ("ok", 2)}
    written = spark.read.parquet(f"{scratch_dir}/tables")
    assert sorted(r["count"] for r in written.groupBy("_table").count().collect()) == [1, 2]


def test_members_keep_their_own_columns_and_types(spark, scratch_dir):
    # made-up members: quoted delimiters and names, a repeated name, missing and surplus fields
    table = archives(spark, {
        "a.csv": b'id,"full, name",day\n1,"x ""y"", z",2024-01-02\n2,,\n',
        "b.csv": b"id;v\n1;1.5\nx;2\n",
        "c.csv": b"k|k|w\n1|2\n3|4|5|6\n",
        "d.csv": b"only\nline one\n",
    })
    assert {r["status"] for r in convert_archives(table, scratch_dir).collect()} == {"ok"}

    def read(member):
        found = member_table(spark, scratch_dir, "x.zip", member)
        return dict(found.dtypes), sorted(map(tuple, found.collect()), key=str)

    assert read("a.csv") == ({"id": "bigint", "full, name": "string", "day": "date"}, [(1, 'x "y", z', date(2024, 1, 2)), (2, None, None)])
    assert read("b.csv") == ({"id": "string", "v": "double"}, [("1", 1.5), ("x", 2.0)])
    assert read("c.csv") == ({"_c0": "bigint", "_c1": "bigint", "_c2": "bigint"}, [(1, 2, None), (3, 4, 5)])
    assert read("d.csv") == ({"record": "string"}, [("line one",)])
