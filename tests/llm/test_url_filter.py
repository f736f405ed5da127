"""URL rules and the n-gram model, on invented URLs."""

from __future__ import annotations

from quarry.llm.url_filter import UrlRule, fit_url_model, judge_urls

RULES = (UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"), UrlRule("block", "net", "/es/"))
SCHEMA = "page_id long, url string, score string, host int, _features int"


def labelled(spark):
    good, bad = ("garden", "music", "river", "school", "history", "paper"), ("casino", "poker", "pills", "jackpot", "bets", "slots")
    rows = [(f"http://{a}-{b}.example.org/{i}", kind) for kind, words in ((0, good), (1, bad)) for i, a in enumerate(words) for b in words if a != b]
    return spark.createDataFrame([*rows, (None, 1), ("http://unlabelled.example.org", None)], "url string, blocked int")


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "s", 1, 2) for i, u in enumerate(urls)], SCHEMA)


def test_longest_rule_decides(spark):
    cases = {
        "https://WWW.Example.com/en/a?x=/de/": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com#/en/": ("example.com", "", None, "allow"),
        "x://a.net/es/b://c.com/": ("a.net", "/es/b://c.com/", "net/es/", "block"),
        "a.com/": ("", "", None, "allow"),
        "line\nbreak://a.com/\nb": ("a.com", "/\nb", "com/", "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    found = judge_urls(pages(spark, cases), None, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(cases.values())


def test_model_judges_hosts_it_has_not_seen(spark):
    model = fit_url_model(labelled(spark))
    urls = ["http://pokercasino.example.net/a", "http://best-pills.example.com/b", "http://schoolmusic.example.net/", "http://river.example.com/c",
            "http://zz.example.org/" + "long/" * 50_000, None, "http://casino.com/"]
    found = judge_urls(pages(spark, urls), model, RULES[:1]).orderBy("page_id").collect()
    long = found.pop(4)  # nothing is known about this host; it must only be judged
    assert long.score is not None
    assert [r.verdict for r in found] == ["block", "allow", "allow", "allow", "allow", "allow"]
    assert found[1].score > 0.5 and found[1].rule == "com/"  # a rule outweighs the model
    assert found[4].score is None


def test_model_works_in_a_session_that_observes_other_tables(spark):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    assert judge_urls(pages(spark, ["http://poker-casino.example.net/"]), fit_url_model(labelled(spark))).first().verdict == "block"


def test_nothing_to_learn_and_nothing_to_judge(spark):
    assert fit_url_model(labelled(spark).where("blocked = 0")) is None
    assert judge_urls(pages(spark, ["x"]).limit(0), fit_url_model(labelled(spark))).count() == 0
