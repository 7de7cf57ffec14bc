import random
import re

from trellis.config import table_path
from trellis.llm.queries import url_verdicts
from trellis.llm.url_filter import judge_urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
BLOCKED = ["bad.example.com", "bad.example.org"]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    inside = lambda h: host == h or host.endswith("." + h)
    fits = [(len(r), v, r) for v, r in RULES if inside(r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    _, verdict, rule = max(fits, default=(0, "block" if any(map(inside, BLOCKED)) else "allow", None))
    return host, path, rule, verdict


def test_equals_a_plain_search(spark):
    rng = random.Random(9)
    hosts = ["example.org", "www.Example.ORG", "notexample.org", "a.b.example.com", "bad.example.com", "x.bad.example.org", "com", "", "..", "org", "é.com"]
    urls = ["http://" + rng.choice(hosts) + rng.choice(["", "/", "/es/", "/en/12", "/en/2", "/de/x", "/fr/", "?q=/de/", "#a", "/de"]) for _ in range(400)]
    urls += [None, "", "no scheme/x", "://org/", "a\nb://org/es/\n?x", "http://a://b/", "x" * 100_000 + "://" + "a." * 20_000 + "com/de/" + "y" * 100_000]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES, BLOCKED).collect()}
    assert got == {i: plain(u) for i, u in enumerate([*urls, urls[0]])}
    assert judge_urls(pages.limit(0), RULES, BLOCKED).count() == 0


def test_the_caller_names_the_blocked_hosts(spark, scratch):
    urls = ["https://www.prizes.example/a", "https://news.example/a"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(table_path(scratch, "pages"))
    assert {r.page_id: r.verdict for r in url_verdicts(spark, scratch, ["prizes.example"]).collect()} == {0: "block", 1: "allow"}
