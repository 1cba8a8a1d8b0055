"""Allow and block rules for URLs, found by longest match in a trie.

The trie follows the host's labels from the right (``org``, ``example``, ...)
and then the path's segments.  A rule covers its host with all subdomains, and
every path that starts with the rule's path, also in the middle of a segment.

Rules travel in blocks of at most ``block_rules``, each broadcast and walked in
one pass over the URLs, so a rule list of any length keeps a task's memory
bounded; the longest rule of all passes wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_RULES = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleTrie:
    """Rules by reversed host labels, then by path segments.

    A node maps the next whole label or segment to a node.  ``tails`` holds the
    rules that end at the node, keyed by how the next segment must begin; a rule
    that ends in ``/`` has an empty tail.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for host, path, verdict in rules:
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(label, {})
            segments = path.split("/")
            node = node.setdefault("/", {})
            for segment in segments[:-1]:
                node = node.setdefault((segment,), {})
            tails = node.setdefault("tails", {})
            earlier = tails.get(segments[-1])
            if earlier is None or verdict == "block":  # the same rule twice: block is the safer one
                tails[segments[-1]] = (host.lower(), path, verdict)

    def longest(self, host: str, path: str) -> Rule | None:
        """The rule with the longest host, and among those the longest path, that covers the URL."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                best = self._in_path(node["/"], path) or best
        return best

    @staticmethod
    def _in_path(node: dict, path: str) -> Rule | None:
        best = None
        for segment in path.split("/"):
            tails = node.get("tails")
            if tails:
                ends = (segment[:n] for n in range(len(segment), -1, -1))
                best = next((tails[end] for end in ends if end in tails), best)
            node = node.get((segment,))
            if node is None:
                break
        return best


def _walk(trie: Broadcast) -> Callable[..., Column]:
    @F.pandas_udf("host string, path string, verdict string")
    def walk(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        best = [trie.value.longest(*pair) or (None, None, None) for pair in zip(hosts, paths)]
        return pd.DataFrame(best, columns=["host", "path", "verdict"], dtype=object)

    return walk


def judge_urls(urls: DataFrame, rules: DataFrame | list[Rule], url_col: str = "url", default: str = "allow", block_rules: int = BLOCK_RULES) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    ``rules`` has (host, path, verdict) rows; a null host or path reads as empty,
    and a rule with an empty host covers nothing but hostless URLs.  URLs that no
    rule covers get a null rule and the ``default`` verdict.  Of a rule listed as
    both allow and block, block counts.
    """
    spark = urls.sparkSession
    if isinstance(rules, DataFrame):
        total = rules.count()
        blocks = max(1, -(-total // block_rules))
        part = F.pmod(F.xxhash64(rules.columns[0], rules.columns[1]), F.lit(blocks))
        cuts = ([(r[0] or "", r[1] or "", r[2]) for r in rules.where(part == number).collect()] for number in range(blocks))
    else:
        cuts = (rules[at : at + block_rules] for at in range(0, max(1, len(rules)), block_rules))
    judged = urls.drop("host", "path", "rule", "verdict") if url_col not in ("host", "path", "rule", "verdict") else urls
    judged = judged.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    found = []
    for number, cut in enumerate(cuts):
        judged = judged.withColumn(f"__rule_{number}", _walk(spark.sparkContext.broadcast(RuleTrie(cut)))("host", "path"))
        found.append(f"__rule_{number}")
    rank = lambda c: F.struct(F.length(f"{c}.host").alias("h"), F.length(f"{c}.path").alias("p"), F.when(F.col(f"{c}.verdict") == "block", 1).otherwise(0).alias("b"), F.col(c).alias("r"))
    candidates = [F.when(F.col(f"{c}.verdict").isNotNull(), rank(c)) for c in found]
    best = (F.greatest(*candidates) if len(found) > 1 else candidates[0])["r"]
    judged = judged.withColumn("__best", best)
    judged = judged.withColumns(
        {"rule": F.concat("__best.host", "__best.path"), "verdict": F.coalesce("__best.verdict", F.lit(default))}
    )
    return judged.drop("__best", *found)
