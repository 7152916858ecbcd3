"""Jobs over landed ZIP archives: bar ingest and per-member conversion.

``convert_archives`` turns every delimited member into its own Parquet table.
One pass unzips all archives and stages the text of each member under a hash
of its name.  Members are read together by delimiter, whatever their columns,
and a record becomes one Variant value.  So the number of Spark jobs does not
follow the number of files or file formats.  Column types are inferred for
each member on its own; ``member_table`` presents a member's typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake import sinks
from quotelake.functions import columns as C
from quotelake.operators.parse import normalize_csv_bars, parse_daily_bars
from quotelake.sources import archives as A

BAR_OUTPUT = ("archive", "data", "bdi", "ticker", "abertura", "maxima", "minima", "preco_fechamento", "volume")


def run_expand_archives(archives: DataFrame, out_dir: str) -> DataFrame:
    """Unpack once to ``members``; archives and members that cannot be read are
    listed with the reason in ``errors``."""
    spark = archives.sparkSession
    sinks.write_parquet(A.archive_members(archives), f"{out_dir}/members")
    members = spark.read.parquet(f"{out_dir}/members")
    sinks.write_parquet(members.where("error IS NOT NULL").select("archive", "member", "error"), f"{out_dir}/errors")
    return members.where("error IS NULL").select("archive", "member", "size", "content")


def ingest_daily_bars(lines: DataFrame, as_coded: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Daily bars from the archived text lines of ``zip_text_lines``.

    Returns ``(bars, quarantine, archive_errors)``: bars keep the date as
    ``yyyyMMdd`` text; lines with an invalid date are quarantined; archives
    without a text member or unreadable are reported.
    """
    good = lines.where(F.col("error").isNull())
    bars, bad = parse_daily_bars(good, as_coded=as_coded, date_as_text=True, signed_volume=True,
                                 carry=("archive",))
    errors = lines.where(F.col("error").isNotNull()).select("archive", "member", "error")
    return bars.select(*BAR_OUTPUT), bad, errors


def run_ingest_daily_bars(archives: DataFrame, out_dir: str, as_coded: bool = False) -> DataFrame:
    """Unzip once, then write bars (replacing the target), the quarantine and the errors."""
    sinks.write_parquet(A.zip_text_lines(archives), f"{out_dir}/lines")
    bars, bad, errors = ingest_daily_bars(archives.sparkSession.read.parquet(f"{out_dir}/lines"), as_coded)
    sinks.write_parquet(bars, f"{out_dir}/bars")
    sinks.write_parquet(bad, f"{out_dir}/quarantine")
    sinks.write_parquet(errors, f"{out_dir}/archive_errors")
    return bars.sparkSession.read.parquet(f"{out_dir}/bars")


def run_ingest_csv_bars(archives: DataFrame, out_dir: str) -> DataFrame:
    """The bar files of all archives as one typed table ``bars``; data members
    that are no bar files or unreadable, and unreadable archives, in ``skipped``."""
    spark = archives.sparkSession
    sinks.write_parquet(A.bar_file_rows(archives), f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    sinks.write_parquet(normalize_csv_bars(rows.where("error IS NULL"), carry=("archive", "member")), f"{out_dir}/bars")
    sinks.write_parquet(rows.where("error IS NOT NULL").select("archive", "member", "error"), f"{out_dir}/skipped")
    return spark.read.parquet(f"{out_dir}/bars")


def member_manifest(archives: DataFrame) -> DataFrame:
    """Status-ready rows: data members with stem, encoding, delimiter and
    collision flag; members of archives without data; unreadable archives."""
    members = A.archive_members(archives)
    readable = members.where(F.col("member").isNotNull())
    listed = A.data_members(readable)
    name = F.regexp_extract(F.col("member"), r"([^/\\]*)$", 1)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    profiled = (
        listed.withColumn("stem", stem)
        .withColumn("encoding", F.when(F.col("is_data") & F.col("content").isNotNull(),
                                       A.encoding_of("content", "size")))
    )
    profiled = profiled.withColumn(
        "delimiter", F.when(F.col("encoding").isNotNull(), A.delimiter_of("content", "encoding"))
    )
    same_stem = F.count(F.lit(1)).over(Window.partitionBy("archive", "stem"))
    status = (
        F.when(~F.col("is_data"), "no_data")
        .when(F.col("error").isNotNull(), "failed")
        .when((F.col("encoding") == "UTF-8") & ~F.is_valid_utf8("content"), "failed")
        .when(same_stem > 1, "collision")
        .otherwise("ok")
    )
    rows = profiled.select(
        "archive", "member", "member_index", "stem", "encoding", "delimiter", "content", status.alias("status")
    )
    unreadable = members.where(F.col("member").isNull()).select(
        "archive", F.lit(None).cast("string").alias("member"), F.lit(None).cast("int").alias("member_index"),
        F.lit(None).cast("string").alias("stem"), F.lit(None).cast("string").alias("encoding"),
        F.lit(None).cast("string").alias("delimiter"), F.lit(None).cast("binary").alias("content"),
        F.lit("unreadable").alias("status"),
    )
    return rows.unionByName(unreadable)


MEMBER_KEY = "_member_key"


def _folder_name(name: str, text: str) -> Column:
    """A storage-safe name for ``text``; different texts never share one."""
    c = F.col(text)
    return F.concat(F.regexp_replace(c, "[^A-Za-z0-9_-]", "_"), F.lit("-"), F.sha1(c).substr(1, 10)).alias(name)


DELIMITER_FOLDER = {",": "comma", ";": "semicolon", "\t": "tab", "|": "pipe"}
CSV = {"quote": '"', "escape": '"'}


def stage_members(archives: DataFrame, work: str) -> DataFrame:
    """The manifest with each readable data member's column names; the members'
    text lies under ``<work>/text``, one folder per delimiter and member.

    A header without the delimiter names no columns: such a member has plain
    records.  Unnamed columns are ``_c0``, ``_c1`` and so on, and so are all
    columns of a header that repeats a name.
    """
    spark = archives.sparkSession
    text = F.when(F.col("encoding") == "UTF-8", F.decode("content", "UTF-8")).otherwise(F.decode("content", "ISO-8859-1"))
    header = F.rtrim(F.substring_index("text", "\n", 1), F.lit("\r"))
    unquoted = F.regexp_replace(header, '"[^"]*"', "")
    members = (
        member_manifest(archives)
        .withColumn("text", F.when(F.col("status").isin("ok", "collision"), text)).drop("content")
        .withColumn("header", header)
        .withColumn("width", F.length(unquoted) - F.length(F.replace(unquoted, F.col("delimiter"), F.lit(""))) + 1)
        .withColumn(MEMBER_KEY, F.concat(F.lit("m"), F.sha1(F.concat("archive", F.lit("!"), "member"))))
    )
    sinks.write_parquet(members, f"{work}/members")
    staged = spark.read.parquet(f"{work}/members")
    folder = F.create_map(*[F.lit(x) for pair in DELIMITER_FOLDER.items() for x in pair])[F.col("delimiter")]
    texts = staged.where("text IS NOT NULL").select(folder.alias("delimited"), MEMBER_KEY, F.col("text").alias("value"))
    texts.write.mode("overwrite").partitionBy("delimited", MEMBER_KEY).text(f"{work}/text")
    cells = _cell_names(staged)
    named = F.lit(None).cast("array<string>")
    for delimiter in DELIMITER_FOLDER:
        parsed = F.from_csv("header", F.lit(", ".join(f"{c} string" for c in cells)), {**CSV, "sep": delimiter})
        named = F.when(F.col("delimiter") == delimiter, F.array(*[parsed[c] for c in cells])).otherwise(named)
    position = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.concat(F.lit("_c"), i.cast("string")))
    names = F.zip_with(F.slice(named, 1, F.col("width")), position, lambda name, place: F.coalesce(name, place))
    names = F.when(F.size(F.array_distinct(names)) == F.size(names), names).otherwise(position)
    columns = F.when(F.col("width") == 1, F.array(F.lit("record"))).otherwise(names)
    return staged.withColumn("columns", F.when(F.col("text").isNotNull(), columns)).drop("text", "header")


def _cell_names(members: DataFrame) -> list[str]:
    """Names for as many columns as the widest member has."""
    return [f"c{i}" for i in range(members.agg(F.max("width")).first()[0] or 1)]


def member_records(members: DataFrame, work: str) -> DataFrame:
    """``(_member_key, cells)``: each record of all staged members, as text."""
    spark, names = members.sparkSession, _cell_names(members)
    schema = ", ".join(f"{c} string" for c in [*names, MEMBER_KEY])
    records = spark.createDataFrame([], f"{MEMBER_KEY} string, cells array<string>")
    for (delimiter,) in members.where("columns IS NOT NULL").select("delimiter").distinct().collect():
        reader = spark.read.schema(schema).options(**CSV, sep=delimiter, header=True, multiLine=True)
        table = reader.csv(f"{work}/text/delimited={DELIMITER_FOLDER[delimiter]}")
        records = records.union(table.select(MEMBER_KEY, F.array(*names)))
    return records


COLUMN_TYPES = {"bigint": C.SIGNED_DIGITS, "double": C.PLAIN_NUMBER, "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}


def member_columns(members: DataFrame, records: DataFrame) -> DataFrame:
    """``(_member_key, column_index, column_name, data_type, n_rows)`` for every
    column, typed by its own member's values: the first of ``COLUMN_TYPES`` that
    fits all of them, else text."""
    cells = records.select(MEMBER_KEY, F.posexplode("cells").alias("place", "cell"))
    cell = F.col("cell")
    fits = [F.bool_and(F.when(cell.isNotNull(), cell.rlike(pattern) & cell.try_cast(kind).isNotNull())).alias(kind) for kind, pattern in COLUMN_TYPES.items()]
    seen = cells.groupBy(MEMBER_KEY, "place").agg(F.count("*").alias("n"), *fits)
    kind = F.coalesce(*[F.when(F.col(k), k) for k in COLUMN_TYPES], F.lit("string"))
    named = members.where("columns IS NOT NULL").select(MEMBER_KEY, F.posexplode("columns").alias("place", "column_name"))
    return named.join(seen, [MEMBER_KEY, "place"], "left").select(
        MEMBER_KEY, (F.col("place") + 1).alias("column_index"), "column_name", kind.alias("data_type"), F.coalesce("n", F.lit(0).cast("bigint")).alias("n_rows")
    )


def convert_archives(archives: DataFrame, out_dir: str) -> DataFrame:
    """Convert every delimited member to its own table
    ``<out_dir>/tables/_archive=<name>/_table=<stem>``, all in one write.

    Returns one status row per member: ``ok``, ``collision`` (members of one
    archive sharing a stem are all left unwritten), ``failed``, ``no_data``
    (archives without data members) or ``unreadable``.  ``<out_dir>/columns``
    holds the inferred types.
    """
    spark = archives.sparkSession
    members = stage_members(archives, out_dir)
    records = member_records(members, out_dir)
    sinks.write_parquet(member_columns(members, records), f"{out_dir}/columns")
    targets = members.where("status = 'ok'").select(MEMBER_KEY, "columns", _folder_name("_archive", "archive"), _folder_name("_table", "stem"))
    values = F.map_from_arrays("columns", F.slice("cells", 1, F.size("columns")))
    placed = records.join(targets, MEMBER_KEY).select(F.to_variant_object(values).alias("record"), "_archive", "_table")
    sinks.write_parquet(placed, f"{out_dir}/tables", ["_archive", "_table"])
    counts = spark.read.parquet(f"{out_dir}/columns").where("column_index = 1").select(MEMBER_KEY, "n_rows")
    status = members.join(counts, MEMBER_KEY, "left").select("archive", "member", "stem", "encoding", "delimiter", "n_rows", "status")
    sinks.write_parquet(status, f"{out_dir}/status")
    return spark.read.parquet(f"{out_dir}/status")


def member_table(spark: SparkSession, out_dir: str, archive: str, member: str) -> DataFrame:
    """One converted member with its columns and their inferred types."""
    own = spark.read.parquet(f"{out_dir}/members").where((F.col("archive") == archive) & (F.col("member") == member))
    place = own.select(MEMBER_KEY, _folder_name("a", "archive"), _folder_name("t", "stem")).first()
    columns = spark.read.parquet(f"{out_dir}/columns").where(F.col(MEMBER_KEY) == place[MEMBER_KEY]).orderBy("column_index").collect()
    rows = spark.read.parquet(f"{out_dir}/tables").where((F.col("_archive") == place.a) & (F.col("_table") == place.t))
    return rows.select(*[F.variant_get("record", f"$['{c.column_name}']", c.data_type).alias(c.column_name) for c in columns])


def delimited_schemas(archives: DataFrame, work: str) -> DataFrame:
    """Each delimited member read with its profiled delimiter and encoding:
    one row per member column, with the type inferred from the member's values.
    A member that cannot be read has one row with an ``error``."""
    members = stage_members(archives, work)
    columns = member_columns(members, member_records(members, work))
    listed = members.where("status IN ('ok', 'collision', 'failed')").join(columns, MEMBER_KEY, "left")
    return listed.select(
        "archive", "member", "encoding", "delimiter", "column_index", "column_name", "data_type", "n_rows",
        F.when(F.col("columns").isNull(), F.lit("unreadable member")).alias("error"),
    )
