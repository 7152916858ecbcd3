"""Watchlists: many stored ticker lists updated in bulk by add/remove requests.

A list is ``(list_id, tickers array<string>)``.  Requests are applied per
list in ``(requested_at, request_id)`` order, but the effect of a request
depends only on earlier requests for the *same* (list, ticker) pair: an add
appends when the ticker is absent, a remove deletes when present.  So the
whole batch is one window over ``(list_id, ticker)``: membership before a
request is the outcome of the previous request for that pair (or the stored
membership for the first one).  The previous request is found with a
range-partitioned sort, so even one (list, ticker) pair holding a large share
of all requests is split across tasks.  The final order of a list is the
stored position for tickers never re-added, then the time of the last
effective add.  No list is replayed in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import columns as C
from quotelake.operators.ranking import previous_value

STATUS_ADDED = "added"
STATUS_ALREADY_THERE = "already_there"
STATUS_REMOVED = "removed"
STATUS_NOT_FOUND = "not_found"
STATUS_INVALID = "invalid"


def watchlist_load(lists: DataFrame) -> DataFrame:
    """One row per list entry: ``(list_id, position, ticker)``, 1-based."""
    return lists.select(
        "list_id", F.posexplode("tickers").alias("pos", "ticker")
    ).select("list_id", (F.col("pos") + 1).cast("bigint").alias("position"), "ticker")


def clean_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id, with action trimmed and lower-cased and the
    ticker stripped of surrounding whitespace (case kept)."""
    distinct = requests.dropDuplicates(["request_id"])
    return distinct.select(
        "request_id",
        "list_id",
        F.lower(C.strip("action")).alias("action"),
        C.strip("ticker").alias("ticker"),
        "requested_at",
    ).withColumn(
        "valid",
        F.coalesce(F.col("action").isin("add", "remove"), F.lit(False))
        & F.coalesce(F.col("ticker") != "", F.lit(False)),
    )


def apply_requests(lists: DataFrame, requests: DataFrame, actions: tuple[str, ...] = ("add", "remove")) -> tuple[DataFrame, DataFrame]:
    """Apply requests to stored lists: ``(new_lists, statuses)``.

    ``new_lists`` has one row per list stored or requested, tickers in final
    order (possibly empty).  ``statuses`` has one row per distinct request:
    added, already_there, removed, not_found or invalid.  Only ``actions``
    take effect; other valid requests are left out of the statuses.
    """
    reqs = clean_requests(requests)
    entries = watchlist_load(lists).select(
        "list_id", "ticker", F.col("position").alias("stored_position")
    )
    # stored lists repeat no ticker; keep the first position defensively
    stored = entries.groupBy("list_id", "ticker").agg(F.min("stored_position").alias("stored_position"))

    active = reqs.where(F.col("valid") & F.col("action").isin(*actions))
    with_start = active.join(stored, ["list_id", "ticker"], "left").withColumn(
        "initially", F.col("stored_position").isNotNull()
    ).withColumn("is_add", F.col("action") == "add")
    # membership before a request is the outcome of the pair's previous request
    ordered = previous_value(with_start, ["list_id", "ticker"], ["requested_at", "request_id"], "is_add", "prev_add")
    stepped = ordered.withColumn(
        "before", F.coalesce(F.col("prev_add"), F.col("initially"))
    ).withColumn(
        "status",
        F.when(F.col("action") == "add", F.when(F.col("before"), STATUS_ALREADY_THERE).otherwise(STATUS_ADDED))
        .otherwise(F.when(F.col("before"), STATUS_REMOVED).otherwise(STATUS_NOT_FOUND)),
    )

    statuses = stepped.select("request_id", "list_id", "ticker", "action", "status").unionByName(
        reqs.where(~F.col("valid")).select(
            "request_id", "list_id", "ticker", "action", F.lit(STATUS_INVALID).alias("status")
        )
    )

    # final membership and order per (list, ticker)
    last = stepped.groupBy("list_id", "ticker").agg(
        F.max_by(F.col("action") == "add", F.struct("requested_at", "request_id")).alias("member_after"),
        F.max_by(
            F.struct("requested_at", "request_id"),
            F.when(F.col("status") == STATUS_ADDED, F.struct("requested_at", "request_id")),
        ).alias("last_add"),
        F.max(F.col("status") == STATUS_REMOVED).alias("ever_removed"),
    )
    final = stored.join(last, ["list_id", "ticker"], "full").where(
        F.coalesce(F.col("member_after"), F.col("stored_position").isNotNull())
    )
    # a stored ticker keeps its place unless it was removed and added back
    keep_place = F.col("stored_position").isNotNull() & ~F.coalesce(F.col("ever_removed"), F.lit(False))
    order = F.struct(
        F.when(keep_place, F.lit(0)).otherwise(F.lit(1)).alias("k"),
        F.when(keep_place, F.col("stored_position")).alias("p"),
        F.when(~keep_place, F.col("last_add")).alias("t"),
        F.col("ticker").alias("ticker"),
    )
    ordered = final.groupBy("list_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"), F.col("ticker")))), lambda x: x["ticker"]).alias("tickers")
    )
    all_ids = lists.select("list_id").unionByName(reqs.select("list_id")).distinct()
    new_lists = all_ids.join(ordered, "list_id", "left").select(
        "list_id", F.coalesce(F.col("tickers"), F.array().cast("array<string>")).alias("tickers")
    )
    return new_lists, statuses


def watchlist_add(lists: DataFrame, requests: DataFrame) -> DataFrame:
    """Add requests only: ``added`` or ``already_there`` per request."""
    _, statuses = apply_requests(lists, requests, actions=("add",))
    kept = statuses.where((F.col("action") == "add") & (F.col("status") != STATUS_INVALID))
    return kept.select("request_id", "list_id", "ticker", "status")


def watchlist_remove(lists: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove requests only: ``removed`` or ``not_found`` per request."""
    _, statuses = apply_requests(lists, requests, actions=("remove",))
    kept = statuses.where((F.col("action") == "remove") & (F.col("status") != STATUS_INVALID))
    return kept.select("request_id", "list_id", "ticker", "status")


def watchlist_documents(lists: DataFrame) -> DataFrame:
    """Each list as a JSON document ``{"tickers": [...]}``."""
    return lists.select(
        "list_id", "tickers", F.to_json(F.struct(F.col("tickers").alias("tickers"))).alias("document")
    )


def run_watchlist_update(lists: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """Apply a request batch and write the new lists, their JSON documents and
    the request statuses under ``out_dir``, a new location that never
    overlaps the stored input.  A rerun on the same requests writes the same
    lists."""
    new_lists, statuses = apply_requests(lists, requests)
    docs = watchlist_documents(new_lists).persist()
    docs.select("list_id", "tickers").write.mode("overwrite").parquet(f"{out_dir}/lists")
    # one JSON object per list: {"list_id": .., "tickers": [...]}
    docs.select("list_id", "tickers").write.mode("overwrite").json(f"{out_dir}/documents")
    statuses.write.mode("overwrite").parquet(f"{out_dir}/statuses")
    docs.unpersist()
    return lists.sparkSession.read.parquet(f"{out_dir}/lists")


def rebuild_watchlists(requests: DataFrame) -> DataFrame:
    """All lists from the request log alone: ``(list_id, tickers)``.

    A ticker is on its list if an add follows its last removal, and stands
    where the first such add put it.  So two aggregations per (list, ticker)
    replace a replay of each list.  Lists without valid requests are empty.
    """
    once = requests.dropDuplicates(["request_id"]).select(
        "list_id", C.strip(F.lower("action")).alias("action"), C.strip("ticker").alias("ticker"), F.struct("requested_at", "request_id").alias("at"),
    )
    valid = once.where("action IN ('add', 'remove') AND ticker != ''")
    removed = valid.where("action = 'remove'").groupBy("list_id", "ticker").agg(F.max("at").alias("removed"))
    held = (
        valid.where("action = 'add'").join(removed, ["list_id", "ticker"], "left").where("removed IS NULL OR at > removed")
        .groupBy("list_id", "ticker").agg(F.min("at").alias("at"))
    )
    ordered = held.groupBy("list_id").agg(F.sort_array(F.collect_list(F.struct("at", "ticker"))).alias("entries"))
    lists = requests.select("list_id").distinct().join(ordered, "list_id", "left")
    return lists.select("list_id", F.coalesce(F.col("entries.ticker"), F.array().cast("array<string>")).alias("tickers"))


def watchlist_value_history(lists: DataFrame, curated: DataFrame, spread: int = 16) -> DataFrame:
    """Each list's value per trading day, as if the same sum had been put into
    each of its tickers at that ticker's first close (value 100).

    A day without trades keeps a ticker's last close.  Lists are dealt into
    ``spread`` parts, so that a ticker held by very many lists is joined by
    several tasks.
    """
    closes = curated.where("close_price > 0").groupBy("ticker", "trade_date").agg(
        F.min_by("close_price", "market_type").cast("double").alias("close")
    ).checkpoint()
    calendar = closes.select("trade_date").distinct()
    last_day = F.lit(closes.agg(F.max("trade_date")).first()[0]).cast("date")
    days = Window.partitionBy("ticker").orderBy("trade_date")
    until = F.coalesce(F.date_sub(F.lead("trade_date").over(days), 1), last_day)
    held = closes.select(
        "ticker", (F.col("close") / F.first("close").over(days)).alias("growth"), F.col("trade_date").alias("traded_on"), until.alias("until")
    )
    daily = held.select(
        "ticker", "growth", "traded_on", F.explode(F.sequence("traded_on", "until")).alias("trade_date")
    ).join(calendar, "trade_date", "left_semi")
    parts = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    entries = watchlist_load(lists).select("list_id", "ticker").distinct()
    dealt = entries.withColumn("part", F.pmod(F.xxhash64("list_id"), F.lit(spread)).cast("int"))
    return dealt.join(daily.withColumn("part", parts), ["ticker", "part"]).groupBy("list_id", "trade_date").agg(
        F.count("*").alias("n_tickers"),
        F.count_if(F.col("traded_on") == F.col("trade_date")).alias("n_traded"),
        (F.avg("growth") * 100).alias("value"),
    )
