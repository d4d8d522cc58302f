"""Address rules against a plain reading of them, and learned verdicts on addresses held out from learning."""

import random

from pyspark.sql import functions as F

from emporium.llm.url_filter import fit_urls, judge_urls, split_url

RULES = [
    ("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow"), ("net", "/es/", "block"),
    ("a.net", "/es", "allow"), ("b.net", "/", "block"), ("net", "/es/", "allow"),
]


def plain_verdict(url):
    """Host, path and longest fitting rule, as one would read them."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [
        (len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=(None,) * 5)
    return host, path, best[3], best[4]


def test_the_longest_rule_that_fits_decides(spark):
    urls = [
        None, "", "shop.com/en/", "http://", "https://shop.com", "https://SHOP.com/en/x?a=/b#c", "http://www.shop.com/en/",
        "http://m.www.shop.com/en/1", "http://myshop.com/en/1", "http://x.net/es/", "http://x.net/es", "http://a.net/es/1",
        "http://b.net/es/1", "http://ÄB.com/ä", "ftp://u:p@c.com:8080/x", "http://x.net?u=http://shop.com/en/", "a://b://c.com/",
        "http://x.org\n/y/../en/", "http://.com/", "http://com./en/", "http://x.com/" + "long/" * 20_000,
    ]
    rows = [(i, u, "x", "y") for i, u in enumerate(urls)] + [(None, urls[5], None, None), (3, urls[3], "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string")
    rules = spark.createDataFrame([*RULES, (None, "/", "block")], "host string, path string, verdict string")
    got = judge_urls(pages, rules).collect()
    assert sorted((r.page_id if r.page_id is not None else -1, r.host, r.path, str(r.rule)) for r in got) == sorted(
        (r[0] if r[0] is not None else -1, *plain_verdict(r[1])[:2], str(plain_verdict(r[1])[2])) for r in rows
    )
    for r in got:
        if r.page_id is not None and r.rule:
            assert r.verdict == plain_verdict(urls[r.page_id])[3]
        assert r.verdict in ("allow", "block")


def test_without_two_kinds_of_labels_the_rest_is_alike(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (2, "http://b.org/")], "page_id long, url string")
    rule = lambda verdict: spark.createDataFrame([("com", "/", verdict)], "host string, path string, verdict string")
    for verdict in ("allow", "block"):
        assert {r.verdict for r in judge_urls(pages, rule(verdict)).collect()} == {verdict}
    none = rule("block").where("false")
    assert {(r.rule, r.verdict) for r in judge_urls(pages, none).collect()} == {(None, "allow")}
    assert judge_urls(pages.where("false"), rule("block")).collect() == []


def test_learned_verdicts_hold_on_unseen_addresses(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(4, 9)))

    def address(bad):
        if bad:
            host = f"{word()}-{word()}-{rng.randint(10, 9999)}.{rng.choice(['top', 'com'])}"
            return f"http://{host}/{word()}.php?id={rng.randint(1, 10**9)}&ref={word()}&s={rng.randint(1, 10**6)}"
        return f"https://www.{word()}.{rng.choice(['org', 'com'])}/{word()}/{word()}{rng.choice(['', '.html'])}"

    rows = [(address(i % 3 == 0), int(i % 3 == 0), i) for i in range(1500)]
    host, path = split_url("url")
    urls = spark.createDataFrame(rows, "url string, label int, i int").withColumns({"host": host, "path": path})
    scored = fit_urls(urls.where("i < 1000"), max_urls=800).score(urls.where("i >= 1000").select("url", "host", "path", "label"))
    right = scored.agg(F.avg(((F.col("chance_blocked") >= 0.5) == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right > 0.97
