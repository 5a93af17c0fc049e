"""Judge web addresses by rules for hosts and by a weighted vocabulary of words within them.

A rule allows or blocks a host with its subdomains, or part of it by the start of the path. Where
no rule fits, an Aho-Corasick automaton finds all vocabulary words of an address in one pass. A
hit counts only between boundaries: no letter may stand before or after it. One strict word, or
several different soft ones, block the address.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: (verdict, host, start of the path)
RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
#: Words that block an address alone: adult content, and sites that exist for links or fraud.
STRICT = ("adult", "porn", "porno", "xxx", "hentai", "camgirl", "escort", "escorts", "spam",
          "phishing", "malware", "warez", "linkfarm", "casino", "viagra")
#: Words that are harmless alone.
SOFT = ("sex", "nude", "hot", "girls", "dating", "cam", "bet", "betting", "poker", "slots", "bonus",
        "free", "cheap", "pills", "loan", "loans", "crack", "keygen", "torrent", "farm", "win", "prize")
LEAST_SOFT = 2
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without `://` or for null."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), CAPITALS, SMALL), part(2)


def longest_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits the columns host and path, else null."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, kind).otherwise(verdict)
    return name, verdict


def vocabulary_hits(urls: DataFrame, strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT) -> DataFrame:
    """Replace `url` by strict_hits and soft_hits, how many different words of each kind it has."""
    kept = [c for c in urls.columns if c != "url"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        words = ahocorasick.Automaton()
        for kind, terms in (("soft", soft), ("strict", strict)):
            for term in terms:
                words.add_word(term, (kind, term))
        words.make_automaton()

        def hits(url: str) -> tuple[int, int]:
            url = url.lower()
            found = {word for end, word in words.iter(url)
                     if not url[end + 1:end + 2].isalpha()
                     and not (end >= len(word[1]) and url[end - len(word[1])].isalpha())}
            strict_hits = sum(kind == "strict" for kind, _ in found)
            return strict_hits, len(found) - strict_hits

        for batch in batches:
            counts = [hits(url or "") for url in batch.column("url").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1)],
                [*kept, "strict_hits", "soft_hits"])

    schema = urls.select(*kept).withColumns({"strict_hits": F.lit(0).cast("long"), "soft_hits": F.lit(0).cast("long")}).schema
    return urls.mapInArrow(run, schema)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Allow or block every page by its address.

    pages: page_id and url; other columns are ignored. Returns page_id, host, path, rule (null if
    none fits), verdict, strict_hits and soft_hits for every row. A null address, or one without
    `://`, has an empty host and path, fits no rule and is judged by its words, if any.
    """
    host, path = url_parts("url")
    rule, verdict = longest_rule(rules)
    by_words = F.when((F.col("strict_hits") > 0) | (F.col("soft_hits") >= LEAST_SOFT), BLOCK).otherwise(ALLOW)
    judged = vocabulary_hits(pages.select("page_id", host.alias("host"), path.alias("path"), "url"))
    return judged.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, by_words).alias("verdict"), "strict_hits", "soft_hits")
