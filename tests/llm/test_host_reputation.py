"""URL verdicts. All URLs are made up for the tests."""

from flowlane.llm.host_reputation import Rule, judge_pages

RULES = (Rule("allow", "org", "/"), Rule("block", "a.org", "/es/"), Rule("block", "b.com", ""))
URLS = [
    "https://A.org/es/1?q=/x", "http://www.a.org/en#t", "http://notb.com/x", "x://m.B.COM", "no scheme", None, "http://", "http://h.net?/es/", "a://b.com\n/c",
]


def verdicts(spark, urls, outcomes):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = spark.createDataFrame(outcomes, "url string, bad long")
    got = judge_pages(pages, judged, RULES, ("co.net",), max_bad_rate=0.5).collect()
    assert len(got) == len(urls)
    return {r.page_id: r for r in got}


def test_hosts_paths_and_rules(spark):
    got = verdicts(spark, URLS, [])
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(len(URLS))] == [
        ("a.org", "/es/1", "a.org/es/", "block"), ("www.a.org", "/en", "org/", "allow"), ("notb.com", "/x", None, "allow"), ("m.b.com", "", "b.com", "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("h.net", "", None, "allow"), ("b.com\n", "/c", None, "allow"),
    ]


def test_sparse_hosts_follow_their_domain_and_rich_ones_their_own_pages(spark):
    outcomes = [(f"http://{h}.bad.net/{i}", int(i % 5 > 0)) for h in "abcdef" for i in range(40)]
    outcomes += [(f"http://{h}.good.net/{i}", int(i % 10 == 0)) for h in "abcdef" for i in range(40)]
    outcomes += [("http://new.bad.net/1", 0), ("http://odd.good.net/1", 1), ("http://odd.good.net/2", None)]
    got = verdicts(spark, ["http://a.bad.net/", "http://new.bad.net/", "http://unseen.bad.net/", "http://a.good.net", "http://odd.good.net", "http://other.co.net"], outcomes)
    rate = [got[i].bad_rate for i in range(6)]
    assert rate[0] > rate[2] > 0.6 > rate[5] > 0.3 and rate[3] < rate[4] < 0.5 < rate[1]
    assert got[0].verdict == "block" and got[3].verdict == got[4].verdict == got[5].verdict == "allow"


def test_only_many_bad_pages_block_unseen_hosts(spark):
    few = [(f"http://h{i % 7}.site.net/{i}", int(i < 13)) for i in range(34)]
    many = [(f"http://h{i % 70}.site{i % 9}.net/{i}", int(i % 34 < 13)) for i in range(3400)]
    for outcomes, verdict in ((few, "allow"), (many, "block")):
        judged = spark.createDataFrame(outcomes, "url string, bad long")
        pages = spark.createDataFrame([(1, "http://unseen.site.net/"), (1, "http://unseen.site.net/")], "page_id long, url string")
        got = judge_pages(pages, judged, (), (), max_bad_rate=0.3).collect()
        assert [r.verdict for r in got] == [verdict] * 2, got
        assert 0.3 < got[0].bad_rate < 0.5 and (got[0].bad_rate_sd > 0.07) == (verdict == "allow")


def test_empty_tables(spark):
    assert verdicts(spark, [], []) == {}
