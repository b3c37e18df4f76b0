"""URL rules against a plain reading, and templates on a small made-up site."""

from __future__ import annotations

from contrail.llm import urls

URLS = [None, "", "no scheme/x", "http://Example.ORG/es/1", "https://a.example.org/en/12?x=://b.com/de/", "http://example.org", "x://com/fr/#y",
        "http://notexample.org/es/1", "http://a.com/de/1/", "http://a.com/de", "http://É.com/fr/é?q", "http://a.net?x/y", "http://a.b/c://d/e", "http://x.com\n/fr/"]


def plain(url):
    if not url or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:]
    path = path[:min([path.index(c) for c in "?#" if c in path] or [len(path)])]
    fits = [r for r in urls.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, "taken") for i, u in enumerate(URLS)], "page_id bigint, url string, template string")
    for row in urls.filter_urls(pages).collect():
        host, path, rule, verdict = plain(URLS[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or verdict is None and row.verdict in ("allow", "block")
    assert urls.filter_urls(pages.limit(0)).count() == 0


def test_templates_learn_from_labels(spark):
    rows = [(i, f"http://shop.test/{'deals' if i % 2 else 'news'}/{chr(97 + i % 26)}{i}x/item") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "page_id bigint, blocked int")
    got = urls.filter_urls(pages, [], labels).collect()
    assert {r.template for r in got} == {"/deals/*/item", "/news/*/item"}
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in got)


def test_users_with_few_pages_share_a_template(spark):
    def word(i):
        return "".join(chr(97 + i // 26 ** k % 26) for k in range(3))

    paths = [f"/u/{word(u)}/posts/{word(7 * u + p)}" for u in range(60) for p in range(5)] + ["/about/team", "/about/press", ""]
    pages = spark.createDataFrame([("site.test", p) for p in paths] + [("small.test", "/a/b"), (None, None)], "host string, path string")
    got = urls.path_templates(pages)
    assert got.count() == len(pages.collect())
    assert {(r.host, r.template) for r in got.collect()} == {
        ("site.test", "/u/*/posts/*"), ("site.test", "/about/team"), ("site.test", "/about/press"), ("site.test", ""),
        ("small.test", "/a/b"), (None, None)}


def test_single_labels_do_not_make_a_verdict(spark):
    rows = [("a.test", f"/x/{i}", i % 2) for i in range(200)]
    rows += [("a.test", "/bad/one", int(i > 0)) for i in range(60)] + [("a.test", "/bad/two", int(i > 1)) for i in range(60)]
    got = {r.template: r for r in urls.template_verdicts(spark.createDataFrame(rows, "host string, template string, blocked int")).collect()}
    assert all(0.4 < got[f"/x/{i}"].share < 0.65 for i in range(200))
    assert got["/bad/one"].verdict == got["/bad/two"].verdict == "block" and got["/bad/one"].share == got["/bad/two"].share > 0.9


def test_shares_equal_plain_counting(spark):
    rows = [(h, f"/{t}/{k}", (i * 7 + k) % 3 == 0) for h in "ab" for t in "pq" for k in range(3) for i in range(k + 2)]
    labelled = spark.createDataFrame([(h, t, int(b)) for h, t, b in rows], "host string, template string, blocked int")
    prior, n, bad = urls.PRIOR_PAGES, len(rows), sum(b for *_, b in rows)
    for r in urls.template_verdicts(labelled).collect():
        top = [b for _, t, b in rows if t.split("/")[1] == r.template.split("/")[1]]
        own = [b for h, t, b in rows if (h, t) == (r.host, r.template)]
        wider = (sum(top) + prior * (bad + 1) / (n + 2)) / (len(top) + prior)
        assert abs(r.share - (sum(own) + prior * wider) / (len(own) + prior)) < 1e-9
