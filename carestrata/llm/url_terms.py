"""URL filter by a weighted vocabulary and by host and path rules.

One Aho-Corasick automaton finds all terms of the vocabulary in a URL's host and path in a single
pass. A hit counts only if it is a whole word, that is, no letter stands directly before or after
it. One strict term, or several distinct soft terms, reject the URL. Explicit rules come first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from carestrata.llm.tables import read_table

# Terms that alone mark a site as unwanted.
STRICT_TERMS = (
    "porn", "porno", "xxx", "sex", "escort", "escorts", "hentai", "camgirls", "milf", "adult",
    "casino", "casinos", "poker", "jackpot", "spam", "malware", "phishing", "viagra", "cialis",
    "warez", "torrent", "torrents",
)
# Terms that also occur in harmless addresses; several different ones together are a sign.
SOFT_TERMS = (
    "free", "cheap", "win", "bet", "bets", "betting", "slots", "bonus", "pills", "pharmacy", "loan",
    "loans", "payday", "deal", "deals", "discount", "ads", "adserver", "track", "tracker", "click",
    "clicks", "popup", "banner", "affiliate", "farm", "replica", "crack", "keygen", "serial", "hot",
    "girls", "dating", "nude", "naked", "cams",
)
# (host, start of the path) -> verdict
RULES = {
    ("org", "/"): "allow",
    ("example.org", "/es/"): "block",
    ("example.org", "/en/1"): "block",
    ("com", "/fr/"): "allow",
    ("com", "/de/"): "block",
}

_UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}
_PATH = re.compile(r"/[^?#]*")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = _PATH.match(rest, len(host))
    return host.translate(_UPPER_TO_LOWER), path.group() if path else ""


def fitting_rule(host: str, path: str, rules: Mapping[tuple[str, str], str]) -> tuple[str, str] | None:
    """The longest rule whose host is the URL's or a parent domain and whose path starts the URL's."""
    labels = host.split(".")
    parents = {".".join(labels[i:]) for i in range(len(labels))}
    fits = [r for r in rules if r[0] in parents and path.startswith(r[1])]
    return max(fits, key=lambda r: (len(r[0]) + len(r[1]), r), default=None)


def term_automaton(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            found.add_word(term, (term, is_strict))
    found.make_automaton()
    return found


def term_hits(text: str, automaton: ahocorasick.Automaton) -> tuple[set[str], set[str]]:
    """Distinct strict and soft terms that occur in ``text`` as whole words."""
    strict, soft = set(), set()
    for end, (term, is_strict) in automaton.iter(text):
        start = end - len(term)
        if (start < 0 or not text[start].isalpha()) and (end + 1 == len(text) or not text[end + 1].isalpha()):
            (strict if is_strict else soft).add(term)
    return strict, soft


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
               min_soft: int = 2, rules: Mapping[tuple[str, str], str] = RULES) -> DataFrame:
    """Judge every URL: the longest fitting rule decides, else the vocabulary does.

    Returns id, host, path, rule (host and path of the deciding rule, or null), verdict (``allow``
    or ``block``), strict_terms and soft_terms (distinct hits, sorted). A null URL or one without
    ``://`` has an empty host and path and is allowed. Repeated rows are judged alike and all kept;
    other columns of ``pages`` are not carried.
    """
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = term_automaton(strict, soft)
        for batch in batches:
            out = []
            for url in batch["url"]:
                host, path = split_url(url)
                hard, mild = term_hits((host + path).lower(), automaton)
                rule = fitting_rule(host, path, rules)
                judged = "block" if hard or len(mild) >= min_soft else "allow"
                out.append((host, path, rule and "".join(rule), rules[rule] if rule else judged,
                            sorted(hard), sorted(mild)))
            names = ["host", "path", "rule", "verdict", "strict_terms", "soft_terms"]
            yield pd.concat([batch[["id"]].reset_index(drop=True),
                             pd.DataFrame(out, columns=names, dtype=object)], axis=1)

    kind = pages.schema[id_col].dataType.simpleString()
    judged = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url")).mapInPandas(
        judge, f"id {kind}, host string, path string, rule string, verdict string, "
               "strict_terms array<string>, soft_terms array<string>")
    return judged.withColumnRenamed("id", id_col)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page of the ``pages`` table."""
    return judge_urls(read_table(spark, data_dir, "pages"))
