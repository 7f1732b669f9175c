from urllib.parse import quote

import pytest

from lakeshore.llm import url_filter

COLUMNS = "page_id long, url string, html string, host string, rule string"


def judged(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "x", "y") for i, u, h in rows], COLUMNS)
    rules = spark.createDataFrame(url_filter.RULES)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages, rules).collect()}


def test_rules(spark):
    urls = {
        "http://a.example.net/fr/1?x#y": ("a.example.net", "/fr/1", "net/", "block"),
        "https://Example.NET/en/": ("example.net", "/en/", "example.net/en/", "allow"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://magnet/en/": ("magnet", "/en/", None, "allow"),
        "http://b.org/fr/?q=://c.net/": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://c.org?/fr/": ("c.org", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judged(spark, [(i, u, None) for i, u in enumerate(urls)]) == dict(enumerate(urls.values()))


def test_distrust_reaches_those_who_link_to_blocked_hosts(spark):
    farm = "".join(f'<a href="http://bad{i}.net/x">' for i in range(30))
    rows = [(i, f"http://bad{i}.net/x", '<a href="/home">') for i in range(30)]
    rows += [(100, "http://friend.com/", farm), (101, "http://stranger.com/", '<a HREF=/a><a href="//other.com/y">'), (102, "http://target.com/", "")]
    rows += [(103, "http://bad1.net/y", '<a href="http://target.com/">')]
    got = judged(spark, rows)
    assert got[100] == ("friend.com", "/", None, "block")
    assert got[101][3] == got[102][3] == "allow"


def test_distrust_reaches_each_of_many_who_link_to_one_blocked_host(spark):
    bad, fine = '<a href="http://bad.net/x">', "".join(f'<a href="http://fine{i}.com/">' for i in range(9))
    rows = [(0, "http://bad.net/x", "")] + [(i, f"http://fan{i}.com/", '<a href="/home">' * 20 + bad) for i in range(1, 201)]
    rows += [(300, "http://fan-of-fan.com/", '<a href="http://fan7.com/">'), (301, "http://guide.com/", fine + bad)]
    got = {i: verdict for i, (*_, verdict) in judged(spark, rows).items()}
    assert {got[i] for i in range(1, 201)} == {"block"}
    assert (got[300], got[301]) == ("block", "allow")


def test_trusted_links_tip_the_balance_but_never_cancel_distrust(spark):
    bad, fine = '<a href="http://bad.net/x">', '<a href="http://fine.com/">'
    rows, asked = [(0, "http://bad.net/x", "")], {}
    for trusted in (0, 1, 2, 5, 100):
        for kind, links in (("all", bad), ("most", bad * 3 + fine)):
            host = f"{kind}{trusted}.com"
            asked[len(rows)] = (kind, trusted)
            rows.append((len(rows), f"http://{host}/", links))
            rows += [(len(rows) + i, f"http://{kind}{trusted}-{i}.org/fr/", f'<a href="http://{host}/">') for i in range(trusted)]
    got = judged(spark, rows)
    verdicts = {asked[i]: got[i][3] for i in asked}
    assert {verdicts["all", n] for n in (0, 1, 2, 5, 100)} == {"block"}
    assert (verdicts["most", 0], verdicts["most", 5], verdicts["most", 100]) == ("block", "allow", "allow")


def test_scores_match_plain_iteration(spark):
    links = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("c", "c", 3), ("d", "a", 1), ("d", "d", 1)]
    seeds = {"a": (1.0, 0.0), "c": (0.0, 0.5)}
    scores = {h: seeds.get(h, (0.0, 0.0)) for h in "abcd"}
    for _ in range(300):
        scores = {h: (0.15 * seeds.get(h, (0, 0))[0] + 0.85 * sum(scores[f][0] * n / sum(m for g, _, m in links if g == f) for f, t, n in links if t == h),
                      0.15 * seeds.get(h, (0, 0))[1] + 0.85 * sum(scores[t][1] * n / sum(m for _, g, m in links if g == t) for f, t, n in links if f == h))
                  for h in scores}
    frame = spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double")
    got = {r[0]: (r[1], r[2]) for r in url_filter.spread(frame, spark.createDataFrame(links, "from string, to string, n long")).collect()}
    assert got.keys() == scores.keys()
    assert all(got[h] == pytest.approx(scores[h], abs=2e-3) for h in got)


def test_slow_scores_settle(spark):
    seeds = spark.createDataFrame([("a", 1.0, 0.0)], "host string, trust double, distrust double")
    links = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "from string, to string, n long")
    got = {r.host: r.trust for r in url_filter.spread(seeds, links).collect()}
    assert got == {"a": pytest.approx(1 / 1.85, abs=1e-4), "b": pytest.approx(0.85 / 1.85, abs=1e-4)}


def test_long_urls_and_empty_table(spark):
    url = "http://" + "a." * 300 + "net/" + quote("é" * 50_000)
    assert judged(spark, [(1, url, "x" * 100_000), (1, url, None)])[1][2:] == ("net/", "block")
    assert judged(spark, []) == {}
