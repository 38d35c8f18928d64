"""Addresses are split, matched against rules and searched for whole words."""

from skein.llm.queries import URL_RULES
from skein.llm.url_filter import judge_urls


def judged(spark, urls, **options):
    rows = spark.createDataFrame([(i, u, "other") for i, u in enumerate(urls)], "page_id int, url string, host string")
    return [r.asDict() for r in judge_urls(rows, rules=URL_RULES, **options).orderBy("page_id").collect()]


def plain(url):
    """Host, path and rule of an address, by string methods."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for verdict, rule in URL_RULES:
        domain, _, start = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_parts_match_string_methods(spark, medium, odd):
    urls = [None, "", "no address", "http://", "HTTPS://WWW.Example.ORG/es/9?x=/en/1#a", "http://example.org",
            "http://example.org/en/1", "http://example.org/en/2", "http://notexample.org/es/1", "x://y.com/de/?q",
            "http://y.com?/de/", "http://y.com#/de/", "http://É.com/fr/\nnext", "a://b://c.com/de/1", "http://com/fr/1"]
    for root in (medium, odd):
        urls += [r.url for r in spark.read.parquet(f"{root}/pages.parquet").select("url").collect()]
    for url, got in zip(urls, judged(spark, urls)):
        host, path, rule, verdict = plain(url)
        assert (got["host"], got["path"], got["rule"]) == (host, path, rule), url
        assert verdict in (None, got["verdict"])


def test_one_strict_word_or_two_soft_words_reject(spark):
    urls = ["http://porn.net/", "http://a-porn-b.net/", "http://pornic.net/", "http://free.net/",
            "http://free.net/free", "http://free-bets.net/", "http://downloads-winter.net/", "http://x.net/BETS?w=free",
            "http://éads-win.net/"]
    assert [r["verdict"] for r in judged(spark, urls)] == [
        "block", "block", "allow", "allow", "allow", "block", "allow", "block", "allow"]
    assert judged(spark, ["http://free-bets.net/"], soft_limit=3)[0]["verdict"] == "allow"
    assert judged(spark, ["http://free-porn.net/"], strict=(), soft=())[0]["verdict"] == "allow"


def test_long_addresses_and_empty_tables(spark):
    long = "http://x.net/" + "a" * 1_000_000 + "/casino"
    assert judged(spark, [long])[0]["hits"] == ["casino"]
    assert judged(spark, []) == []
