import random
import re

from tests.llm.rows import by_key
from washlane.llm.url_rules import judge_urls

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def by_comparison(url, rules):
    """Try every rule: most host labels first, then the longest path."""
    after = (url or "").partition("://")
    rest = after[2] if after[1] else ""
    host = "".join(c.lower() if c.isascii() else c for c in re.match(r"[^/?#]*", rest).group())
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    fits = [(len(h.split(".")), len(p), h + p, action) for action, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return {"host": host, "path": path, "rule": best[2], "verdict": best[3]}


def test_longest_rule_decides(spark):
    urls = ["https://a.example.com/en/x", "https://www.example.com/en/", "http://Example.COM/en", "http://x.net/es/1?q=/fr/",
            "http://x.net/ES/", "http://net/fr/#a", "ftp://notexample.com/en/", None, "", "no scheme/en/", "http://", "x://a://b/c",
            "http://example.org/en/", "http://example.com/en/\nnext", "http://münchen.net/es/ü"]
    got = by_key(judge_urls(pages(spark, urls), RULES).drop("url"), "page_id")
    assert got == {k: by_comparison(u, RULES) for k, u in enumerate(urls)}


def test_random_rules_and_urls(spark):
    rng = random.Random(3)
    labels, segments = ["a", "b", "com", "net"], ["x", "xy", "y", ""]
    def host():
        return ".".join(rng.choices(labels, k=rng.randint(1, 4)))

    def path():
        return "/" + "/".join(rng.choices(segments, k=rng.randint(0, 3)))
    rules = list({(h, p): (rng.choice(["allow", "block"]), h, p) for h, p in ((host(), path()) for _ in range(60))}.values())
    urls = [f"http://{host()}{path()}" for _ in range(500)]
    got = by_key(judge_urls(pages(spark, urls), rules).drop("url"), "page_id")
    assert got == {k: by_comparison(u, rules) for k, u in enumerate(urls)}


def test_clashing_columns_are_replaced_and_empty_tables_stay_empty(spark):
    df = spark.createDataFrame([(1, "http://x.net/es/", "old", 5)], "page_id long, url string, host string, verdict long")
    assert judge_urls(df, RULES).select("host", "verdict").first() == ("x.net", "block")
    assert judge_urls(df.where("false"), RULES).count() == 0
