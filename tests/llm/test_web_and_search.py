import re

import numpy as np
from pyspark.sql import functions as F

from tallyroll.llm import nearest, site_lines, url_filter


def judged(url, rules):
    found = re.search("://", url or "")
    host = path = ""
    if found:
        host = re.match("[^/?#]*", url[found.end():])[0]
        path = re.match("[^?#]*", url[found.end() + len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = [
        None, "", "no scheme", "http://", "http://COM", "http://com/", "https://Example.com/en/x?y#z", "https://a.www.example.com/en/", "http://www.example.com/en",
        "http://notexample.com/en/", "ftp://x.net/es/a", "ftp://x.net/esp/a", "http://x.net:80/fr/", "http://a.net?u=http://b.com/en/", "http://x.org/\n/en/", "http://x.net/fr/" * 2,
    ]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls + urls)], "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame(url_filter.CRAWL_RULES, "host string, path string, verdict string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == judged((urls + urls)[r.page_id], url_filter.CRAWL_RULES)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_lines_are_judged_within_their_site(spark):
    rows = [(i, "a.org", ["Home", f"story {i}", f"story {i}"]) for i in range(10)] + [(10, "b.org", ["Home", "own"]), (11, None, None), (12, "a.org", ["Home", "story 1"])]
    found = {r.page_id: r for r in site_lines.drop_site_lines(spark.createDataFrame(rows, "page_id long, host string, lines array<string>")).collect()}
    assert found[3].text == "story 3\nstory 3" and found[3].n_dropped == 1
    assert found[10].text == "Home\nown" and found[11].text == "" and found[12].text == "story 1"
    html = spark.range(1).select(site_lines.page_lines(F.lit("<title>T</title><script>x</script><p>one <b>two</b><br>three\n<!-- c --></p>")).alias("lines"))
    assert html.first().lines == ["T", "one <b>two</b>", "three"]


def test_rotating_menus_and_notices_are_dropped(spark):
    # A made-up site: 20 menus and 30 notices in turn, and a story that a second page quotes.
    rows = [(i, "a.org", [f"menu {i % 20}", f"story {i}", f"notice {i % 30}"]) for i in range(300)]
    rows += [(300, "a.org", ["menu 1", "story 7"]), (301, "b.org", ["menu 1", "own"])]
    found = {r.page_id: r for r in site_lines.drop_site_lines(spark.createDataFrame(rows, "page_id long, host string, lines array<string>")).collect()}
    assert len(found) == 302 and all(found[i].text == f"story {i}" and found[i].n_dropped == 2 for i in range(300))
    assert found[300].text == "story 7" and found[301].text == "menu 1\nown"


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 60)
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(200, 6))] + [[0.5] * 6] * 60 + [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    found = nearest.largest_products(
        nearest.whole_steps(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")), F.col("vec_id") % 20 == 0, 5
    ).collect()
    points = np.floor(256 * np.array(vectors[:260])).astype(np.int64)
    expected = []
    for q in range(0, 260, 20):
        scores = points @ points[q]
        order = [i for i in np.lexsort((np.arange(260), -scores)) if i != q][:5]
        expected += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == expected
