"""ZIP archives landed as a table of ``(path, modificationTime, length, content)``.

Unzipping is the one step Spark has no built-in for, so it runs in
``mapInPandas`` with the standard ``zipfile`` module: one archive per Python
call, members in the archive's directory order, lines emitted in bounded
batches.  Everything after the bytes are out - encoding and delimiter
profiling, data-member selection, stems and collisions - is plain Spark
expressions.

Member names are data, never paths: they are carried as text, and anything
written to storage is keyed by a hash of ``archive!member``.
"""

from __future__ import annotations

import bz2
import csv
import io
import itertools
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The unzip functions run on Python workers; ship them by value so executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_BATCH = 8192
READ_CHUNK = 1 << 20
MEMBER_BATCH_BYTES = 64 << 20  # member bytes held before a batch is emitted
_NEWLINE = re.compile(r"\r\n|\r|\n")

ENCODING_SAMPLE_BYTES = 8192
SAMPLE_STEP = 4096  # compressed bytes inflated at a time for a sample
DELIMITER_SAMPLE_CHARS = 2000
# Delimiter candidates, in order of preference.
DELIMITERS = (",", ";", "\t", "|")
DATA_MEMBER = r"(?i)\.(csv|txt)$"
TEXT_MEMBER = r"(?i)\.txt$"

MEMBER_SCHEMA = "archive string, member string, member_index int, size bigint, content binary, error string"
LINE_SCHEMA = "archive string, member string, line_no bigint, line string, error string"


def _open(content: bytes) -> zipfile.ZipFile:
    return zipfile.ZipFile(io.BytesIO(content))


def _members(batches: Iterator[pd.DataFrame], with_content: bool) -> Iterator[pd.DataFrame]:
    """Directory of each archive; with ``with_content`` each member's still
    compressed bytes are sliced out (no inflating here)."""
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = []
            try:
                zf = _open(content)
                infos = zf.infolist()
            except Exception as exc:  # an unreadable archive is reported, not fatal
                yield pd.DataFrame([{"archive": path, "member": None, "member_index": None, "size": None,
                                     "method": None, "crc": None, "raw": None,
                                     "error": f"unreadable archive: {type(exc).__name__}: {exc}"}])
                continue
            held = 0
            for idx, info in enumerate(infos):
                row = {"archive": path, "member": info.filename, "member_index": idx, "size": info.file_size,
                       "method": info.compress_type, "crc": info.CRC, "raw": None, "error": None}
                if with_content:
                    try:
                        row["raw"] = _compressed_bytes(content, info)
                        held += info.compress_size
                    except Exception as exc:
                        row["error"] = f"unreadable member: {type(exc).__name__}: {exc}"
                rows.append(row)
                if held >= MEMBER_BATCH_BYTES:
                    yield pd.DataFrame(rows)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows)


def _compressed_bytes(content: bytes | memoryview, info: zipfile.ZipInfo) -> bytes | memoryview:
    """A member's compressed bytes, located through its local file header."""
    if info.flag_bits & 0x1:
        raise ValueError("encrypted member")
    start = info.header_offset
    header = content[start:start + 30]
    if len(header) < 30 or header[:4] != b"PK\x03\x04":
        raise ValueError("bad local file header")
    name_len = int.from_bytes(header[26:28], "little")
    extra_len = int.from_bytes(header[28:30], "little")
    data = start + 30 + name_len + extra_len
    raw = content[data:data + info.compress_size]
    if len(raw) != info.compress_size:
        raise ValueError("member data cut short")
    return raw


def _inflate(raw: bytes, method: int) -> bytes:
    if method == zipfile.ZIP_STORED:
        return raw
    if method == zipfile.ZIP_DEFLATED:
        return zlib.decompress(raw, -15)
    if method == zipfile.ZIP_BZIP2:
        return bz2.decompress(raw)
    if method == zipfile.ZIP_LZMA:
        return zipfile.LZMADecompressor().decompress(raw)
    raise ValueError(f"unsupported compression method {method}")


def _first_bytes(raw: memoryview, method: int, n: int) -> bytes:
    """The first ``n`` bytes of a member, inflating no more than they need."""
    if method == zipfile.ZIP_STORED:
        return bytes(raw[:n])
    makers = {zipfile.ZIP_DEFLATED: lambda: zlib.decompressobj(-15), zipfile.ZIP_BZIP2: bz2.BZ2Decompressor, zipfile.ZIP_LZMA: zipfile.LZMADecompressor}
    if method not in makers:
        raise ValueError(f"unsupported compression method {method}")
    stream, out = makers[method](), b""
    for at in range(0, len(raw), SAMPLE_STEP):
        out += stream.decompress(bytes(raw[at:at + SAMPLE_STEP]))
        if len(out) >= n or stream.eof:
            break
    return out[:n]


def _member_samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                infos = _open(content).infolist()
            except Exception:  # unreadable archives have no members
                continue
            rows = []
            for idx, info in enumerate(infos):
                row = {"archive": path, "member": info.filename, "member_index": idx, "size": info.file_size, "content": None, "error": None}
                try:
                    head = _first_bytes(_compressed_bytes(memoryview(content), info), info.compress_type, ENCODING_SAMPLE_BYTES)
                    if len(head) != min(info.file_size, ENCODING_SAMPLE_BYTES) or (len(head) == info.file_size and zlib.crc32(head) != info.CRC):
                        raise ValueError("size or CRC mismatch")
                    row["content"] = head
                except Exception as exc:
                    row["error"] = f"unreadable member: {type(exc).__name__}: {exc}"
                rows.append(row)
            if rows:
                yield pd.DataFrame(rows)


def member_samples(archives: DataFrame) -> DataFrame:
    """Every member of every readable archive with its first
    ``ENCODING_SAMPLE_BYTES`` bytes as ``content``.

    A long member costs no more than a short one, so damage after the sample
    goes unnoticed.
    """
    return _archive_input(archives).mapInPandas(_member_samples, MEMBER_SCHEMA)


def _inflate_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Inflate each member's bytes and check their size and CRC."""
    for pdf in batches:
        contents, errors = [], []
        for raw, method, size, crc, error in zip(pdf["raw"], pdf["method"], pdf["size"], pdf["crc"], pdf["error"]):
            if error is not None or raw is None:
                contents.append(None)
                errors.append(error)
                continue
            try:
                data = _inflate(bytes(raw), int(method))
                if len(data) != size or zlib.crc32(data) != crc:
                    raise ValueError("size or CRC mismatch")
                contents.append(data)
                errors.append(None)
            except Exception as exc:
                contents.append(None)
                errors.append(f"unreadable member: {type(exc).__name__}: {exc}")
        yield pd.DataFrame({
            "archive": pdf["archive"], "member": pdf["member"], "member_index": pdf["member_index"],
            "size": pdf["size"], "content": contents, "error": errors,
        })


def _archive_input(archives: DataFrame) -> DataFrame:
    return archives.select("path", "content")


SLICE_SCHEMA = ("archive string, member string, member_index int, size bigint, method int, crc bigint, "
                "raw binary, error string")


def archive_members(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """Every member of every archive, plus one error row per unreadable archive.

    Member rows have ``error`` null (or set when only that member is
    corrupt); an unreadable archive has a single row with ``member`` null.
    With ``with_content`` members are inflated in a second step, after the
    compressed members are spread over tasks by (archive, member): an archive
    with many members is not inflated by a single task.
    """
    slices = _archive_input(archives).mapInPandas(lambda it: _members(it, with_content), SLICE_SCHEMA)
    if not with_content:
        return slices.select("archive", "member", "member_index", "size",
                             F.lit(None).cast("binary").alias("content"), "error")
    n = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return slices.repartition(n, "archive", "member").mapInPandas(_inflate_rows, MEMBER_SCHEMA)


def expand_archives(archives: DataFrame) -> DataFrame:
    """One row per member of each readable archive: name, size and bytes."""
    return archive_members(archives).where(F.col("member").isNotNull() & F.col("error").isNull()).select(
        "archive", "member", "size", "content"
    )


def archive_errors(archives: DataFrame) -> DataFrame:
    """Unreadable archives, and members whose bytes fail to inflate or to
    match their CRC, with the reason."""
    return archive_members(archives).where(F.col("error").isNotNull()).select(
        "archive", "member", "error"
    )


def list_data_members(archives: DataFrame) -> DataFrame:
    """Delimited-data members (``.csv``/``.txt`` at any depth, any case).

    An archive with no data member lists all of its members, ``is_data``
    false.  Directory order is kept in ``member_index``.
    """
    members = archive_members(archives, with_content=False).where(F.col("member").isNotNull())
    return data_members(members).select("archive", "member", "size", "is_data")


def data_members(members: DataFrame) -> DataFrame:
    is_data = F.col("member").rlike(DATA_MEMBER)
    has_data = F.max(is_data.cast("int")).over(Window.partitionBy("archive")) == 1
    flagged = members.withColumn("is_data", is_data).withColumn("_has_data", has_data)
    return flagged.where(F.col("is_data") | ~F.col("_has_data")).drop("_has_data")


# ------------------------------------------------------------------ text lines

def iter_lines(stream, chunk: int = READ_CHUNK) -> Iterator[str]:
    """Latin-1 lines split on CR LF, CR or LF only; a final terminator ends
    the last line instead of starting an empty one."""
    pending = ""
    while True:
        block = stream.read(chunk)
        if not block:
            break
        text = pending + block.decode("iso-8859-1")
        hold = ""
        if text.endswith("\r"):
            text, hold = text[:-1], "\r"
        parts = _NEWLINE.split(text)
        pending = parts.pop() + hold
        yield from parts
    if pending:
        parts = _NEWLINE.split(pending)
        if parts[-1] == "":
            parts.pop()
        yield from parts


def _first_text_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pattern = re.compile(TEXT_MEMBER)
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                zf = _open(content)
                member = next((i for i in zf.infolist() if pattern.search(i.filename)), None)
            except Exception as exc:
                yield pd.DataFrame([{"archive": path, "member": None, "line_no": None, "line": None,
                                     "error": f"unreadable archive: {type(exc).__name__}: {exc}"}])
                continue
            if member is None:
                yield pd.DataFrame([{"archive": path, "member": None, "line_no": None, "line": None,
                                     "error": "no text member"}])
                continue
            buf: list[str] = []
            start = 1
            try:
                with zf.open(member) as stream:
                    while stream.read(READ_CHUNK):  # the checksum is known at the end: no line leaves a damaged member
                        pass
                with zf.open(member) as stream:
                    for line in iter_lines(stream):
                        buf.append(line)
                        if len(buf) >= LINE_BATCH:
                            yield _line_frame(path, member.filename, start, buf)
                            start += len(buf)
                            buf = []
            except Exception as exc:
                yield pd.DataFrame([{"archive": path, "member": member.filename, "line_no": None,
                                     "line": None, "error": f"unreadable member: {type(exc).__name__}: {exc}"}])
                continue
            if buf:
                yield _line_frame(path, member.filename, start, buf)


def _line_frame(archive: str, member: str, start: int, lines: list[str]) -> pd.DataFrame:
    n = len(lines)
    return pd.DataFrame({
        "archive": [archive] * n,
        "member": [member] * n,
        "line_no": range(start, start + n),
        "line": lines,
        "error": [None] * n,
    })


def zip_text_lines(archives: DataFrame) -> DataFrame:
    """Lines of each archive's first ``.txt`` member, plus error rows."""
    return _archive_input(archives).mapInPandas(_first_text_lines, LINE_SCHEMA)


def scan_zip_lines(archives: DataFrame) -> DataFrame:
    """``(archive, member, line_no, line)`` of every readable archive's first
    text member, decoded as ISO-8859-1."""
    return zip_text_lines(archives).where(F.col("error").isNull()).drop("error")


def zip_line_errors(archives: DataFrame) -> DataFrame:
    """Archives that are unreadable or have no text member."""
    return zip_text_lines(archives).where(F.col("error").isNotNull()).select("archive", "member", "error")


# ------------------------------------------------------------------ bar files

BAR_COLUMNS = ("data", "bdi", "ticker", "abertura", "maxima", "minima", "preco_fechamento", "volume")
BAR_ROW_SCHEMA = "archive string, member string, error string, " + ", ".join(f"{c} string" for c in BAR_COLUMNS)
_LONE_CR = re.compile("\r(?!\n)")
_CR_MARK = "\ue000"  # private-use character: a lone CR is text here, but ends a row for the csv module


def _records(text: str, delimiter: str) -> Iterator[list[str]]:
    rows = csv.reader(io.StringIO(_LONE_CR.sub(_CR_MARK, text), newline="\n"), delimiter=delimiter)
    return ([field.replace(_CR_MARK, "\r") for field in row] for row in rows if row)


def _bar_places(text: str) -> tuple[str, list[int]] | None:
    """The delimiter under which the header names every bar column, and where."""
    header = text.split("\n", 1)[0].removesuffix("\r")
    for delimiter in DELIMITERS:
        names = [name.lower() for name in next(_records(header, delimiter), [])]
        if set(BAR_COLUMNS) <= set(names):
            return delimiter, [names.index(c) for c in BAR_COLUMNS]
    return None


def _bar_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(1 << 30)  # fields may be as long as a member
    columns = ["archive", "member", "error", *BAR_COLUMNS]
    for pdf in batches:
        for archive, member, content, error in zip(pdf["archive"], pdf["member"], pdf["content"], pdf["error"]):
            if content is None:
                yield pd.DataFrame([[archive, member, error] + [None] * len(BAR_COLUMNS)], columns=columns)
                continue
            try:
                text = bytes(content).decode("utf-8")
            except UnicodeDecodeError:
                text = bytes(content).decode("iso-8859-1")
            found = _bar_places(text)
            if found is None:
                yield pd.DataFrame([[archive, member, "no bar file"] + [None] * len(BAR_COLUMNS)], columns=columns)
                continue
            delimiter, places = found
            records = itertools.islice(_records(text, delimiter), 1, None)
            while chunk := list(itertools.islice(records, LINE_BATCH)):
                yield pd.DataFrame(
                    [[archive, member, None] + [r[i] or None if i < len(r) else None for i in places] for r in chunk], columns=columns
                )


def bar_file_rows(archives: DataFrame) -> DataFrame:
    """Text rows of every delimited bar file in the archives, whatever its
    delimiter and column order.  Members and archives that are unreadable or
    no bar files have one row with an ``error``."""
    members = archive_members(archives).where(F.col("member").isNull() | F.col("member").rlike(DATA_MEMBER))
    return members.mapInPandas(_bar_rows, BAR_ROW_SCHEMA)


# ------------------------------------------------------------------ profiling

def encoding_of(content: Column | str, size: Column | str) -> Column:
    """'UTF-8' when the first 8,192 bytes (cut after their last LF when the
    member is longer) are valid UTF-8, else 'ISO-8859-1'."""
    content, size = F.col(content) if isinstance(content, str) else content, F.col(size) if isinstance(size, str) else size
    n = ENCODING_SAMPLE_BYTES
    sample = F.substring(content, 1, n)
    as_text = F.decode(sample, "ISO-8859-1")
    lf_from_end = F.instr(F.reverse(as_text), "\n")
    longer = size > n
    cut = F.when(longer & (lf_from_end > 0), F.substring(sample, 1, F.length(as_text) - lf_from_end + 1)).otherwise(sample)
    # with no LF in a long sample, allow a multi-byte character cut at the end
    ragged = longer & (lf_from_end == 0) & (
        F.is_valid_utf8(F.substring(sample, 1, n - 1))
        | F.is_valid_utf8(F.substring(sample, 1, n - 2))
        | F.is_valid_utf8(F.substring(sample, 1, n - 3))
    )
    return F.when(F.is_valid_utf8(cut) | ragged, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1"))


def _occurrences(text: Column, needle: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))


def _same_count(cand: str, expected: Column):
    def check(x: Column) -> Column:
        return _occurrences(x, cand) == expected

    return check


def delimiter_of(content: Column | str, encoding: Column | str) -> Column:
    """First candidate found the same non-zero number of times on every
    non-empty line of a 2,000-character sample; else the first candidate
    present anywhere in it; else ','."""
    content = F.col(content) if isinstance(content, str) else content
    encoding = F.col(encoding) if isinstance(encoding, str) else encoding
    # the byte cut may split a character; make_valid_utf8 keeps decode from failing
    utf8_head = F.make_valid_utf8(F.substring(content, 1, 4 * DELIMITER_SAMPLE_CHARS + 4))
    head = F.when(encoding == "UTF-8", F.decode(utf8_head, "UTF-8")).otherwise(
        F.decode(F.substring(content, 1, DELIMITER_SAMPLE_CHARS + 1), "ISO-8859-1")
    )
    longer = F.length(head) > DELIMITER_SAMPLE_CHARS
    sample = F.substring(head, 1, DELIMITER_SAMPLE_CHARS)
    through_break = F.regexp_extract(sample, r"^([\s\S]*[\r\n])", 1)
    sample = F.when(longer & (through_break != ""), through_break).otherwise(sample)
    lines = F.filter(F.split(sample, r"\r\n|\r|\n"), lambda x: x != "")
    choice = None
    for cand in DELIMITERS:
        first = _occurrences(F.element_at(lines, 1), cand)
        consistent = (F.size(lines) > 0) & (first > 0) & F.forall(lines, _same_count(cand, first))
        choice = F.when(consistent, F.lit(cand)) if choice is None else choice.when(consistent, F.lit(cand))
    for cand in DELIMITERS:
        choice = choice.when(F.instr(sample, cand) > 0, F.lit(cand))
    return choice.otherwise(F.lit(","))


def profile_members(archives: DataFrame) -> DataFrame:
    """Data members with their encoding and delimiter; both are null for a
    member whose beginning cannot be read."""
    data = data_members(member_samples(archives)).where(F.col("is_data"))
    readable = F.col("content").isNotNull()
    enc = data.withColumn("encoding", F.when(readable, encoding_of("content", "size")))
    return enc.withColumn("delimiter", F.when(readable, delimiter_of("content", "encoding")))


def profile_encoding(archives: DataFrame) -> DataFrame:
    return profile_members(archives).select("archive", "member", "encoding")


def profile_delimiter(archives: DataFrame) -> DataFrame:
    return profile_members(archives).select("archive", "member", "delimiter")
