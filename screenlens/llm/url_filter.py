"""Judge URLs by host rules and by a weighted vocabulary of unwanted terms.

An Aho-Corasick automaton finds every term of the vocabulary in one pass over a URL. A hit counts
when no letter touches it on either side. One strict term rejects the URL, and so do
``min_soft`` different soft terms. A rule for the host or one of its parent domains overrides the
vocabulary; the longest fitting rule decides.

The vocabulary and the rules are small declared lists that travel with the task; URLs are judged in
Arrow batches where they are read, without a shuffle.

Defined cases: a null URL, or one without ``://``, has an empty host and path, fits no rule, and is
judged by its text (null: allow); repeated rows are judged alike; other columns aren't read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms that alone mark adult, gambling or pirated content.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "escorts", "casino", "viagra", "cialis", "warez", "camgirls")
# Terms that are common on such sites but also elsewhere.
SOFT_TERMS = (
    "adult", "sex", "nude", "dating", "poker", "betting", "slots", "jackpot", "torrent", "crack",
    "keygen", "pills", "loans", "payday", "replica",
)

VERDICT = ("host", "path", "rule", "verdict", "term_weight")


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A to Z lower-cased, and path without query or fragment."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


class UrlJudge:
    """The compiled vocabulary and rules."""

    def __init__(self, rules: Sequence[UrlRule], strict: Sequence[str], soft: Sequence[str], min_soft: int):
        self.min_soft = min_soft
        self.terms = ahocorasick.Automaton()
        for term in {*strict, *soft}:
            # a strict term weighs as much as it takes to reject
            self.terms.add_word(term.lower(), (term.lower(), min_soft if term in strict else 1))
        self.terms.make_automaton()
        self.by_host: dict[str, list[UrlRule]] = {}
        for rule in rules:
            self.by_host.setdefault(rule.host, []).append(rule)

    def rule_for(self, host: str, path: str) -> UrlRule | None:
        best, name = None, host
        while name:
            for rule in self.by_host.get(name, ()):
                if path.startswith(rule.path) and (best is None or len(rule.text) > len(best.text)):
                    best = rule
            name = name.partition(".")[2]
        return best

    def weight(self, url: str) -> int:
        """Summed weights of the different terms that stand alone in the URL."""
        text, seen = url.lower(), {}
        for end, (term, weight) in self.terms.iter(text) if len(self.terms) else ():
            start = end - len(term) + 1
            if not (text[start - 1 : start].isalpha() or text[end + 1 : end + 2].isalpha()):
                seen[term] = weight
        return sum(seen.values())

    def verdict(self, url: str | None) -> tuple[str, str, str | None, str, int]:
        host, path = split_url(url)
        rule, weight = self.rule_for(host, path), self.weight(url or "")
        own = "block" if weight >= self.min_soft else "allow"
        return host, path, rule and rule.text, rule.verdict if rule else own, weight


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    min_soft: int = 2,
) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, the deciding ``rule`` or null, ``verdict``, ``term_weight``."""
    rules, strict, soft = tuple(rules), tuple(strict), tuple(soft)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge_one = UrlJudge(rules, strict, soft, min_soft).verdict
        for batch in batches:
            if batch.num_rows:
                found = zip(*map(judge_one, batch.column("url").to_pylist()), strict=True)
                kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64())
                columns = [pa.array(c, k) for c, k in zip(found, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), *columns], ["page_id", *VERDICT])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url").mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string, term_weight long"
    )
