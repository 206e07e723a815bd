"""URL filter: rules are looked up by their rarest literal token, and only rules found that way are matched.

Two forms of rule exist. A site rule names a host and the start of a path
(``example.org/es/``) and holds for the host and its subdomains; the longest
one that fits decides. A pattern rule (``/cgi-bin/*.exe``, ``*`` standing for
anything) blocks addresses that no site rule decides.

Every rule is compiled to one regular expression over host and path. It is
filed under the token of its text that occurs least often in the addresses to
be judged, so common tokens such as ``com`` fetch few rules.

Addresses that are null or lack ``://`` have an empty host and path and are
allowed, as no rule fits them. Repeated rows get the same verdict.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = "[A-Za-z0-9]+"
_ADDRESS = re.compile("://([^/?#]*)([^?#]*)")


@dataclass(frozen=True)
class UrlRule:
    """``text`` names the rule, ``regex`` matches host and path, ``tokens`` occur whole in every match."""

    text: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    site: bool


def site_rule(verdict: str, text: str) -> UrlRule:
    """A rule on a host with its subdomains and the start of a path."""
    # The last token may go on in the address unless something ends it here.
    return UrlRule(text, verdict, rf"(?:[^/]*\.)?{re.escape(text)}", tuple(re.findall(f"{TOKEN}(?=[^A-Za-z0-9])", text)),
                   site=True)


def pattern_rule(text: str) -> UrlRule:
    """A blocking rule on any part of host and path."""
    inner = re.findall(f"(?<=[^A-Za-z0-9*]){TOKEN}(?=[^A-Za-z0-9*])", text)
    # (?s): addresses may hold line breaks, which "*" stands for as well.
    return UrlRule(text, "block", "(?s).*" + ".*".join(map(re.escape, text.split("*"))), tuple(inner), site=False)


DEFAULT_RULES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
    pattern_rule(".spam-farm."),
    pattern_rule("/cgi-bin/"),
    pattern_rule("/wp-login."),
    pattern_rule(".doubleclick."),
    pattern_rule("/affiliate/*/click/"),
)


def parts(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address."""
    match = _ADDRESS.search(url or "")
    return (match[1].encode().lower().decode(), match[2]) if match else ("", "")


def index_rules(rules: Iterable[UrlRule], frequency: dict[str, int]) -> dict[str | None, list[UrlRule]]:
    """Rules by their rarest token; under None those without one, which every address must try."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (frequency.get(t, 0), -len(t), t), default=None)].append(rule)
    return dict(index)


def token_frequency(urls: DataFrame, url: str, rules: Iterable[UrlRule]) -> dict[str, int]:
    """In how many places of the addresses each token of the rules occurs."""
    wanted = sorted({token for rule in rules for token in rule.tokens})
    found = (urls.select(F.explode(F.regexp_extract_all(F.col(url), F.lit(f"({TOKEN})"))).alias("token"))
             .where(F.col("token").isin(wanted)).groupBy("token").count())
    # One row for each token of the rules at most.
    return {row["token"]: row["count"] for row in found.collect()}


def judge(url: Column, index: dict[str | None, list[UrlRule]]) -> Column:
    """A struct of host, path, the deciding site rule, the matching pattern rule and the verdict."""
    compiled = {token: [(rule, re.compile(rule.regex)) for rule in rules] for token, rules in index.items()}

    @F.arrow_udf("host string, path string, rule string, pattern string, verdict string")
    def verdicts(urls: pa.Array) -> pa.Array:
        rows = []
        for value in urls:
            host, path = parts(value.as_py())
            address = host + path
            candidates = [pair for token in {None, *re.findall(TOKEN, address)} for pair in compiled.get(token, ())]
            fits = [rule for rule, regex in candidates if regex.match(address)]
            site = max((r for r in fits if r.site), key=lambda r: (len(r.text), r.verdict, r.text), default=None)
            pattern = min((r.text for r in fits if not r.site), default=None)
            rows.append({"host": host, "path": path, "rule": site and site.text, "pattern": pattern,
                         "verdict": site.verdict if site else "block" if pattern else "allow"})
        return pa.array(rows, pa.struct([(name, pa.string()) for name in ("host", "path", "rule", "pattern", "verdict")]))

    return verdicts(url)


def page_verdicts(spark: SparkSession, root: str, rules: Iterable[UrlRule] = DEFAULT_RULES) -> DataFrame:
    """Per page: host, path, the site rule that decides, and whether the page may be used."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    index = index_rules(rules, token_frequency(pages, "url", rules))
    judged = pages.select("page_id", judge(F.col("url"), index).alias("judged"))
    return judged.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict", "judged.pattern")
