import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from starmart.llm import urls

START = datetime(2024, 1, 1)


def test_every_capture_is_judged_as_of_its_fetch_time(spark):
    # Made-up hosts, lists and times.
    rng = random.Random(2)
    hosts = ["a.org", "b.a.org", "c.b.a.org", "x.net", "org"]
    entries = [(rng.choice("LM"), rng.choice(hosts), START + timedelta(days=rng.randint(0, 30)), rng.random() < 0.6) for _ in range(60)]
    captures = [(i, f"https://u:p@{rng.choice(hosts).upper()}:80/p?q=http://x.net", START + timedelta(days=rng.randint(-1, 32)), "c") for i in range(300)]
    captures += [(900, None, START, "c"), (901, "no url", START, "c"), (902, "http://a.org", None, "c"), (903, "http:///x", START, "c")]
    table = spark.createDataFrame(captures, "page_id int, url string, fetched timestamp, host string")
    out = urls.judge(table, spark.createDataFrame(entries, "list string, host string, at timestamp, listed boolean"))
    assert out.columns == [*table.columns, "lists"]
    got = {r.page_id: r.lists for r in out.collect()}
    for page_id, url, fetched, _ in captures:
        want = set()
        host = url.split("@")[1].split(":")[0].lower() if url and "@" in url else None
        for name in "LM":
            for rule in hosts:
                seen = [(at, listed) for l, h, at, listed in entries if host and (l, h) == (name, rule) and at <= fetched]
                if seen and (host == rule or host.endswith("." + rule)) and min(x for at, x in seen if at == max(seen)[0]):
                    want.add(name)
        assert got[page_id] == sorted(want), (page_id, url, fetched)


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://a.org", START)], "page_id int, url string, fetched timestamp")
    entries = spark.createDataFrame([], "list string, host string, at timestamp, listed boolean")
    assert [r.lists for r in urls.judge(captures, entries).collect()] == [[]]
    assert urls.judge(captures.limit(0), entries).count() == 0


def test_hosts(spark):
    cases = {"http://A.b/": "a.b", "http://a.b.?x": "a.b", "ftp://a.b:21": "a.b", "/rel": "", "mailto:x@y.z": "", "http://a.b#f": "a.b"}
    rows = spark.createDataFrame([(u,) for u in cases], "u string").select("u", urls.host_of(F.col("u")).alias("h")).collect()
    assert {r.u: r.h for r in rows} == cases
