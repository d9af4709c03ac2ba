"""Allow and block URLs by host and path rules held in a trie.

A rule is a host with an optional path, such as ``example.com/en/``. It fits
its host and every subdomain of it when the URL's path starts with the rule's
path. Among the rules that fit, the one with the longest host wins, then the
one with the longest path, whatever its action.

The trie's upper levels are host labels from the right (``com``, ``example``),
its lower levels complete path segments; what a rule has after its last slash
is matched as the start of the next segment. The trie is broadcast while the
rules are small. A larger rule list is joined instead, on every host suffix and
folder of the distinct URLs.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rule lists above this many characters are joined, not broadcast as a trie, of which
#: every Python worker holds a copy of about 35 bytes a character.
MAX_TRIE_CHARS = 3_000_000

ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
VERDICT_TYPE = "rule string, verdict string"


@dataclass
class Node:
    """Children by next label or segment, and the rules that end here by the
    start they ask of the next segment (``None``: any path, even an empty one)."""

    hosts: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    rules: dict[str | None, tuple[str, str]] = field(default_factory=dict)


def split_rule(rule: str) -> tuple[str, str]:
    """The lower-cased host and the path (with its leading slash) of a rule."""
    host, slash, path = rule.partition("/")
    return host.translate(ASCII_LOWER), slash + path


class UrlTrie:
    """Longest-match lookup of ``(rule, action)`` pairs."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root = Node()
        for rule, action in rules:
            host, path = split_rule(rule)
            node = self.root
            for label in reversed(host.split(".")):
                node = node.hosts.setdefault(label, Node())
            start = None
            if path:
                *folders, start = path[1:].split("/")
                for segment in folders:
                    node = node.segments.setdefault(segment, Node())
            node.rules[start] = (rule, action)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning ``(rule, action)`` for a URL, or None."""
        segments = path[1:].split("/") if path.startswith("/") else []
        node, found = self.root, None
        for label in reversed(host.split(".")):
            node = node.hosts.get(label)
            if node is None:
                break
            found = self._find_path(node, segments) or found
        return found

    @staticmethod
    def _find_path(node: Node, segments: list[str]) -> tuple[str, str] | None:
        found = node.rules.get(None)
        for segment in segments:
            starts = [s for s in node.rules if s is not None and segment.startswith(s)]
            if starts:
                found = node.rules[max(starts, key=len)]
            node = node.segments.get(segment)
            if node is None:
                break
        return found


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
    max_trie_chars: int = MAX_TRIE_CHARS,
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the winning ``rule`` and the ``verdict``.

    ``rules`` has the string columns ``rule`` and ``action``; null rules are
    ignored, and of a rule listed with both actions ``block`` counts, even if the
    hosts differ in case. URLs that
    no rule fits (null and malformed ones among them) get a null rule and the
    ``default`` verdict. Every row of ``pages`` is judged on its own, so
    repeated rows stay repeated; other columns are not read.
    """
    urls = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    host = F.translate(F.substring_index("rule", "/", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    same = [host, F.substring("rule", F.length(host) + 1, F.length("rule"))]
    best = F.max(F.struct("action", "rule")).alias("best")
    rules = rules.where("rule is not null").groupBy(*same).agg(best).select("best.rule", "best.action")
    size = rules.agg(F.coalesce(F.sum(F.length("rule")), F.lit(0))).first()[0]
    if size > max_trie_chars:
        return _judge_by_join(urls, rules, default, id_col)
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie((r.rule, r.action) for r in rules.collect()))

    @F.pandas_udf(VERDICT_TYPE)
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        find = trie.value.find
        found = [find(h, p) or (None, default) for h, p in zip(host, path, strict=True)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    return urls.withColumn("judged", judge("host", "path")).select(id_col, "host", "path", "judged.*")


def _judge_by_join(urls: DataFrame, rules: DataFrame, default: str, id_col: str) -> DataFrame:
    """The same verdicts by an equality join on host suffix and folder."""
    split = F.regexp_extract("rule", r"(?s)^([^/]*)(.*)$", 1)
    rules = rules.select(
        "rule", "action", F.translate(split, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("suffix"),
        F.regexp_extract("rule", r"(?s)^([^/]*)(.*)$", 2).alias("start"),
    ).withColumn("folder", F.regexp_extract("start", r"(?s)^(.*/)?[^/]*$", 1))
    labels, parts = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda i: F.when(i == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))),
    )
    best = (
        urls.select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes)).withColumn("folder", F.explode(folders))
        .join(rules, ["suffix", "folder"]).where(F.col("path").startswith(F.col("start")))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("suffix"), F.length("start"), "rule", "action")).alias("best"))
        .select("host", "path", "best.rule", "best.action")
    )
    return urls.join(best, ["host", "path"], "left").select(
        id_col, "host", "path", "rule", F.coalesce("action", F.lit(default)).alias("verdict")
    )
