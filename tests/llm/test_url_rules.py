import random
import re

from ledgerlake.llm.url_rules import judge_urls


def brute_force(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1], found[2]) if found else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h) + len(p), len(h), v == "block", h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[4] if best else "allow"


def test_rules_match_brute_force(spark):
    rng = random.Random(5)
    hosts = ["com", "a.com", "b.a.com", "xa.com", "org", "a.org", "c.b.a.com", "a-b.com"]
    paths = ["", "/", "/x", "/x/y", "/xy", "/é"]
    rules = sorted({(rng.choice(hosts), rng.choice(paths), rng.choice(["block", "allow"])) for _ in range(14)})
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts).upper()}{rng.choice(paths)}{rng.choice(['', '?q=/x', '#/x', '/z'])}" for _ in range(400)]
    urls += [None, "", "no scheme.com/x", "://", "http://", "http://?x://a.com/", urls[0], urls[0]]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(rows) == len(urls)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == brute_force(row.url, rules), row.url


def test_empty_tables(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert judge_urls(spark.createDataFrame([], "url string"), none).count() == 0
    row, = judge_urls(spark.createDataFrame([("http://a.com/",)], "url string"), none).collect()
    assert (row.rule, row.verdict) == (None, "allow")
