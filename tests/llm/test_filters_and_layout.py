"""URL verdicts, source mixing and sharding."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quotelake.llm.mixing import fly, land, mix_sources, source_targets
from quotelake.llm.sharding import assign_shards, first_map, rebalance
from quotelake.llm.urls import Rule, host_of, judge_urls, path_of, rule_for

RULES = [Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/")]


def test_longest_rule_wins(spark):
    urls = {
        "http://A.example.COM/en/1?x=1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "https://com/": ("com", "/", "com/", "allow"),
        "https://example.com": ("example.com", "", None, None),
        "https://example.org/en/#a?b": ("example.org", "/en/", None, None),
        "example.com/en/": ("", "", None, None),
        "x://É.com/a?u=http://b.net/c": ("É.com", "/a", "com/", "allow"),
        "://#": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    table = spark.createDataFrame([(u, "x") for u in urls], "url string, verdict string")
    for r in judge_urls(table, RULES).select("row.url", "host", "path", "rule", F.col("verdict").alias("v")).collect():
        host, path, rule, verdict = urls[r["url"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["v"] == verdict if verdict else r["v"] in ("allow", "block")
    assert judge_urls(table.where("false"), RULES).count() == 0


def test_trees_follow_the_rules_examples(spark):
    """Made-up hosts: long numbered paths are blocked, short ones allowed."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        bad = i % 2
        path = "/".join(str(rng.randrange(10**9)) for _ in range(5)) if bad else rng.choice(["about", "news", "home"])
        rows.append((f"http://{'bad' if bad else 'good'}.site/{path}" if i % 3 else f"http://other{i}.place/{path}", bad))
    table = spark.createDataFrame(rows, "url string, bad int")
    judged = judge_urls(table, [Rule("block", "bad.site/"), Rule("allow", "good.site/")]).where("rule IS NULL").select("row.bad", "verdict").collect()
    assert sum((r["verdict"] == "block") == bool(r["bad"]) for r in judged) >= 0.9 * len(judged)


def test_endings_with_one_verdict_do_not_decide(spark):
    """Made-up hosts: URLs with long numbers are blocked under ``.mixed``; of
    ``.bad`` only blocked URLs are known, and ``.new`` is in no rule."""
    rng = random.Random(4)
    rows = []
    for i in range(1800):
        long = i % 2
        path = "/".join(str(rng.randrange(10**9)) for _ in range(4)) if long else rng.choice(["about", "news", "home"])
        place = ("mixed", "bad", "new")[i % 3]
        rows.append((f"http://h{i % 40}.{place}/{'no' if long else 'ok'}/{path}", place, long))
    rows += [("http://x.new/no/" + "1/2" * 20_000, "new", 1)] * 2
    table = spark.createDataFrame(rows, "url string, place string, long int")
    rules = [Rule("block", "mixed/no/"), Rule("allow", "mixed/ok/"), Rule("block", "bad/no/")]
    judged = judge_urls(table, rules).where("rule IS NULL").select("row.place", "row.long", "verdict").collect()
    for place in ("bad", "new"):
        own = [r for r in judged if r["place"] == place]
        assert sum((r["verdict"] == "block") == bool(r["long"]) for r in own) >= 0.95 * len(own)


def longest_rule(host: str, path: str, rules: list[Rule]) -> str | None:
    fitting = []
    for rule in rules:
        domain, _, folder = rule.place.partition("/")
        if host.split(".")[-len(domain.split(".")):] == domain.split(".") and path.startswith("/" + folder):
            fitting.append(rule.place)
    return max(fitting, key=len, default=None)


def test_rules_equal_a_plain_search(spark):
    rng = random.Random(9)
    labels, folders = ["a", "b", "ab", "com", "net"], ["", "en", "en/x", "e", "fr"]
    rules = [Rule(rng.choice(["allow", "block"]), place) for place in {".".join(rng.choices(labels, k=rng.randint(1, 3))) + "/" + rng.choice(["", "en/", "en/x/", "fr/"]) for _ in range(25)}]
    urls = [f"http://{'.'.join(rng.choices(labels, k=rng.randint(1, 4)))}/{rng.choice(folders)}/p" for _ in range(400)]
    parts = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    for r in parts.select("*", rule_for(F.col("host"), F.col("path"), rules).place.alias("rule")).collect():
        host, _, path = r["url"].removeprefix("http://").partition("/")
        expected = longest_rule(host, "/" + path, rules)
        assert len(r["rule"] or "") == len(expected or ""), r


def test_targets_share_what_full_sources_cannot_take(spark):
    sizes = {"a": 100, "b": 1000, "c": 10, "d": 0, None: 500}
    found = {r["source"]: r["target"] for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights, target, open_sources = dict(zip(("a", "b", "c", "d", None), (5, 2, 1, 5, 2))), dict.fromkeys(sizes, 0.0), set(sizes)
    left = float(sum(sizes.values()))
    while left > 1e-6:
        share = left / sum(weights[s] for s in open_sources)
        for s in list(open_sources):
            target[s] += share * weights[s]
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in open_sources)
        for s in list(open_sources):
            if target[s] >= 3 * sizes[s]:
                target[s] = 3.0 * sizes[s]
                open_sources.remove(s)
    assert found == pytest.approx(target)


def test_flight_keeps_words_and_documents():
    rng = random.Random(5)
    size = sorted((float(rng.randrange(1, 5000)) for _ in range(400)), reverse=True)
    chance = fly(size, [0.3] * 400, [rng.random() for _ in size])
    assert sum(0 < p < 1 for p in chance) <= 2
    assert sum(chance) == pytest.approx(120, abs=1e-6)
    assert sum(p * s for p, s in zip(chance, size)) == pytest.approx(0.3 * sum(size), rel=1e-6)
    assert set(land(size, chance)) == {0.0, 1.0}
    assert sorted(fly([7.0] * 9, [0.5] * 9, [0.5] * 9))[:4] == [0.0] * 4


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.choice([1, 5, 50, 400]), rng.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(9000)]
    rows += [(9001, None, "a", "x"), (9002, "", None, "x"), (9003, "w", "e", "x"), (9003, "w", "e", "x"), (None, "w\u00a0w w", "a", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    found = mix_sources(table).collect()
    assert len(found) == len(rows) and all(0 <= r["copies"] <= 3 for r in found)
    taken, target = defaultdict(int), {}
    for r in found:
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= max(3, 0.002 * target[s]) for s in target)
    assert sorted(found, key=str) == sorted(mix_sources(table.repartition(5)).collect(), key=str)
    assert next(r["size"] for r in found if r["doc_id"] is None) == 2
    assert mix_sources(table.where("false")).count() == 0


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(8)
    rows = [(i, "é" * rng.choice([0, 10, 100, 3000]), 1) for i in range(3000)] + [(5000, None, 1), (5001, "same", 1), (5001, "same", 1), (None, "x", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = assign_shards(table, 7).collect()
    assert len(found) == len(rows)
    slots, loads = defaultdict(list), defaultdict(int)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 7
    assert max(loads.values()) - min(loads.values()) <= 0.01 * max(loads.values())
    assert {r["size"] for r in found if r["doc_id"] == 5000} == {8}
    assert assign_shards(table.where("false"), 7).count() == 0


def test_rebalancing_moves_few_slots(spark):
    loads = spark.range(8192).select(F.col("id").cast("int").alias("vslot"), (F.lit(1000) + F.col("id") % 7).alias("bytes"))
    first = rebalance(first_map(spark, 10), loads, 10)
    grown = rebalance(first, loads, 11)
    assert grown.select("version").distinct().first()[0] == 3
    both = first.alias("f").join(grown.alias("g"), "vslot")
    moved = both.where("f.shard != g.shard")
    assert moved.where("g.shard != 10").count() <= 0.01 * 8192
    assert moved.count() <= 1.1 * 8192 / 11
