import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm.url_rules import judge_urls, open_rules

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("a.com", "/fr/x", "block")]


def judged(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h, p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if not fits:
        return host, path, None, "allow"
    _, h, p, verdict = max(fits)
    return host, path, h + p, verdict


def check(spark, urls, rules=RULES):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, table).collect()}
    assert got == {i: judged(u, rules) for i, u in enumerate(urls)}


def test_hand_made_urls(spark):
    check(spark, [
        None, "", "no scheme", "http://", "https://EXAMPLE.org/es/a", "http://x.example.org/en/12?q#f", "http://x.example.org/en/2",
        "http://notexample.org/es/", "http://a.com/fr/xyz", "http://b.a.com/fr/x", "http://com/de/", "http://com/de", "http://b.net/fr/",
        "http://org", "http://.org/", "a://b://c.org/", "http://ÉX.org/é", "http://a.com/fr/" + "y" * 5000,
    ] + ["http://hot.com/de/1"] * 200)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.builds("http://{}/{}".format, st.lists(st.sampled_from(["a", "b", "org", "com", "example"]), min_size=1, max_size=4).map(".".join), st.text("fr/des", max_size=5)), min_size=1, max_size=40))
def test_any_urls(spark, urls):
    check(spark, urls)


def test_many_rules_are_shared_among_tasks(spark):
    nested = [("com", "/" + "a" * n, "block" if n % 2 else "allow") for n in range(12)]
    rules = nested + [(f"h{n}.com", "/", "block") for n in range(300)] + [("com", f"/a/{n}", "allow") for n in range(100)]
    check(spark, [f"http://{h}/{p}" for h in ("com", "x.com", "h7.com", "h299.com", "org") for p in ("", "a", "aaaab", "a" * 20, "a/7", "a/99x", "b")], rules)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        flat = spark.createDataFrame([(f"h{n}.com", "/", "block") for n in range(1000)], "host string, path string, verdict string")
        shares = [r["count"] for r in open_rules(flat).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(shares) == 2000 and max(shares) < 1000


def test_hosts_and_paths_far_longer_than_any_rule(spark):
    check(spark, [f"http://{'a.' * 40_000}example.org/es/{'b/' * 40_000}", f"http://{'a.' * 40_000}com/fr/"])


def test_no_pages_or_no_rules(spark):
    check(spark, [])
    check(spark, ["http://a.org/"], [])
