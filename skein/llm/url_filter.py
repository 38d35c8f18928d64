"""Judging web pages by their addresses.

Rules for hosts and paths come first; the longest rule that fits decides.  All other addresses
are searched for the words of a vocabulary in one pass of an Aho-Corasick automaton.  A word
counts only as a whole: "ads" is in "my-ads.net" but not in "downloads.net".  One strict word
rejects an address, and so do several different soft words.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that hardly any other site has in its address.
STRICT_WORDS = ("camgirls", "casino", "casinos", "cialis", "hentai", "jackpots", "keygen", "malware",
                "milf", "payday-loans", "phishing", "porn", "porno", "sexcams", "sportsbook", "viagra",
                "warez", "xxx")
# Words of advertising and spam that other sites use too.
SOFT_WORDS = ("ads", "adult", "affiliate", "banner", "bet", "bets", "betting", "bonus", "cheap", "clicks",
              "crack", "dating", "deals", "discount", "escort", "farm", "free", "gambling", "loans",
              "lottery", "pharmacy", "pills", "poker", "popup", "promo", "replica", "sex", "slots", "spam",
              "track", "tracker", "win")
# Different soft words that reject an address.
SOFT_LIMIT = 2


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower-cased) and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1)).otherwise(None)
    rest = F.coalesce(F.substring(url, F.length(rest) + 4, F.length(url)), F.lit(""))
    return (lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` that fits and its verdict, or nulls.

    A rule is (verdict, "host/path").  It fits its host and all subdomains where the path
    starts with the rule's.  Every rule is one branch of an expression, so this is for lists
    written by hand.
    """
    rule = verdict = F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, _, rest = text.partition("/")
        fits = (((host == domain) | F.endswith(host, F.lit("." + domain)))
                & F.startswith(path, F.lit("/" + rest)))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def word_hits(url: Column, words: Iterable[str]) -> Column:
    """The different ``words`` that stand in ``url`` as whole words, in order of the alphabet."""
    words = sorted({w.lower() for w in words})

    def find(urls: pd.Series) -> pd.Series:
        automaton = ahocorasick.Automaton()
        for word in words:
            automaton.add_word(word, word)
        automaton.make_automaton()

        def hits(text: str) -> list[str]:
            found = set()
            for end, word in automaton.iter(text):
                before, after = text[end - len(word):end - len(word) + 1], text[end + 1:end + 2]
                if not ((end >= len(word) and before.isalnum()) or after.isalnum()):
                    found.add(word)
            return sorted(found)

        return urls.map(hits)

    if not words:
        return F.array().cast("array<string>")
    return F.pandas_udf(find, "array<string>")(lower_ascii(F.coalesce(url, F.lit(""))))


def judge_urls(df: DataFrame, url_col: str = "url", rules: Sequence[tuple[str, str]] = (),
               strict: Iterable[str] = STRICT_WORDS, soft: Iterable[str] = SOFT_WORDS,
               soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """``df`` with the host, path, rule, hits and verdict ("allow" or "block") of each address.

    A null address, or one without ``://``, has an empty host and path and fits no rule; its
    words still count.  Rows are judged one by one, so repeated rows all stay.  Columns of
    ``df`` named like one of the new ones are replaced.
    """
    strict, soft = set(strict), set(soft)
    url = F.col(f"`{url_col}`")
    host, path = host_and_path(url)
    new = df.withColumns({"host": host, "path": path, "hits": word_hits(url, strict | soft)})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    strict_hit = F.arrays_overlap("hits", F.array(*map(F.lit, sorted(strict))).cast("array<string>"))
    soft_hits = F.size(F.array_intersect("hits", F.array(*map(F.lit, sorted(soft))).cast("array<string>")))
    rejected = strict_hit | (soft_hits >= soft_limit)
    return new.withColumns({"rule": rule, "verdict": F.coalesce(
        verdict, F.when(rejected, "block").otherwise("allow"))})
