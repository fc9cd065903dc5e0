import re

from adpulse.llm.url_filter import filter_urls, url_grams

RULES = {"com/": "allow", "shop.com/ads/": "block", "net/": "block"}


def _plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_rules_follow_hosts_subdomains_and_paths(spark):
    urls = [
        "https://Shop.COM/ads/1", "https://a.shop.com/ads/1?x=/b", "https://shop.com/adsense", "http://shop.com", "http://x.net/#y",
        "no scheme.com/", None, "", "http://notcom/", "a://b://c.com/", "https://shop.com/ads", "https://\u00c9.com/\u00e9\n/z", "http://net/",
    ]
    rows = [(k, url, "kept out") for k, url in enumerate([*urls, *urls])]
    found = filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.host, r.path, r.rule) == _plain(rows[r.page_id][1])
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_other_urls_are_judged_by_their_characters(spark):
    good = [f"https://a{k}.com/guides/garden/{k}" for k in range(200)]
    bad = [f"https://a{k}.net/xxx/casino/{k}" for k in range(200)]
    new = ["https://b.org/guides/garden/7", "https://c.org/guides/gardens", "https://b.org/xxx/casino/7", "https://c.org/casino/xxx"]
    rows = list(enumerate([*good, *bad, *new]))
    found = {r.page_id: r.verdict for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    assert [found[k] for k in range(400, 404)] == ["allow", "allow", "block", "block"]


def test_empty_table_and_long_url(spark):
    schema = "page_id long, url string"
    assert filter_urls(spark.createDataFrame([], schema), RULES).count() == 0
    long = spark.createDataFrame([(1, "https://a.org/" + "ab/" * 20_000), (2, None)], schema)
    assert {r.verdict for r in filter_urls(long, RULES).collect()} <= {"allow", "block"}


def test_grams_cover_every_character_and_the_end(spark):
    (row,) = spark.createDataFrame([("http://a1.b",)], "url string").select(url_grams("url").alias("g")).collect()
    assert row.g == ["^^^a", "^^a0", "^a0.", "a0.b", "0.b$"]
