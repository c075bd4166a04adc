import re

import pytest

from paystream.llm.urls import RULES, judge_urls

PAGES = "page_id long, url string, host int"


def plain_rule(url):
    """Host, path and the longest fitting rule, read off the URL step by step."""
    found = re.search(r"://", url or "")
    if not found:
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url[found.end() :], re.S).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return host, path, max((r.name for r in fits), key=len, default=None)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_every_url_gets_its_longest_rule(spark, data_root, size):
    pages = spark.read.parquet(f"{data_root}/{size}/pages.parquet")
    rows = judge_urls(pages).join(pages.select("page_id", "url").distinct(), "page_id").toPandas()
    assert len(rows) >= pages.count()
    verdicts = {rule.name: rule.verdict for rule in RULES}
    for row in rows.drop_duplicates("page_id", keep=False).itertuples():
        host, path, rule = plain_rule(row.url)
        assert (row.host, row.path, row.rule if isinstance(row.rule, str) else None) == (host, path, rule)
        assert row.verdict == verdicts.get(rule, row.verdict)
    assert set(rows.verdict) <= {"allow", "block"}


def test_models_tell_unruled_urls_apart(spark):
    good = [f"https://library{i}.org/books/{i}" for i in range(60)]
    bad = [f"https://casino{i}.com/de/win/{i}" for i in range(60)]
    unruled = ["https://library7.net/books/3", "https://casino7.net/win/3"]
    odd = [None, "", "no scheme", "HTTPS://Example.ORG", "http://é.net/" + "a" * 5000, "x://?q"]
    pages = spark.createDataFrame([(i, u, i) for i, u in enumerate(good + bad + unruled + odd)], PAGES)
    rows = judge_urls(pages).toPandas().set_index("page_id")
    assert rows.verdict[120] == "allow" and rows.verdict[121] == "block"
    assert rows.host[125] == "example.org" and len(rows) == len(good + bad + unruled + odd)


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], PAGES)).count() == 0
