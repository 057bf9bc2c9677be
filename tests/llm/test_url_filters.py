"""URL rules against plain string handling, and verdicts learned for paths that no rule names."""

import re
from urllib.parse import urlsplit

import pytest

from candela.llm import jobs, url_filters
from tests.conftest import data_dir


def _plain(url, rules):
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_pages_follow_the_rules(spark, scale):
    got = jobs.page_url_verdicts(spark, data_dir(scale)).collect()
    pages = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{data_dir(scale)}/pages.parquet").select("page_id", "url").collect()}
    assert {r["page_id"] for r in got} == set(pages)
    for r in got:
        host, path, rule = _plain(pages[r["page_id"]], jobs.URL_RULES)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == jobs.URL_RULES[rule] if rule else r["verdict"] in {"allow", "block"}
        assert urlsplit(pages[r["page_id"]] or "").path.startswith(path)


def test_rules_of_odd_urls(spark):
    urls = ["http://NET/x", "http://internet/x", "https://a.Example.NET/en/1?u=://b", "http://example.net", "http://example.net?x=/en/",
            "http://É.net/É", "mailto:net/", "", None, "http://x.org/fr", "a://b\n.org/fr/\nc#d", "http://example.com/de/http://net/"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "id int, url string, host string")
    got = {r["id"]: (r["host"], r["path"], r["rule"]) for r in url_filters.judge(df, jobs.URL_RULES).collect()}
    assert got == {i: _plain(u, jobs.URL_RULES) for i, u in enumerate(urls)}
    assert url_filters.judge(df.limit(0), jobs.URL_RULES).count() == 0


def test_templates_learn_from_labelled_pages(spark):
    urls = ([f"http://a.com/shop/item{i}/buy" for i in range(40)] + [f"http://a.com/news/item{i}/read" for i in range(40)]
            + [f"http://b.com/tag/{i}" for i in range(3)])
    # Rules name most items of the shop as bad and some news as good, page by page.
    rules = {f"a.com/shop/item{i}/": "block" for i in range(30)} | {f"a.com/news/item{i}/": "allow" for i in range(10)}
    got = {r["url"]: r for r in url_filters.judge(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    shop, news = got["http://a.com/shop/item39/buy"], got["http://a.com/news/item39/read"]
    assert (shop["template"], shop["verdict"], shop["rule"]) == ("/shop/*/buy", "block", None)
    assert (news["template"], news["verdict"]) == ("/news/*/read", "allow")
    assert got["http://b.com/tag/1"]["verdict"] == "allow" and got["http://b.com/tag/1"]["template"] == "/*/*"


def test_branches_that_labels_do_not_tell_apart_share_their_evidence(spark):
    rows = [("h", "/a/*", i < 5) for i in range(6)] + [("h", "/b/*", i < 40) for i in range(50)] + [("h", "/c/*", False)] * 50 + [("h", "/d/*", None)] * 9
    df = spark.createDataFrame(rows, "host string, template string, bad boolean")
    got = {r["template"]: round(r["badness"], 3) for r in url_filters.template_badness(df).collect()}
    pooled = (45 / (106 + 0.9 + 2))
    assert got["/c/*"] == 0 and got["/d/*"] == 0 and got["/b/*"] == round(40 / 52, 3)
    assert got["/a/*"] in {round(5 / 8, 3), round(pooled, 3)}


def test_plan_has_no_python(spark):
    df = jobs.page_url_verdicts(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
