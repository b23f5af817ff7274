"""Allow and block rules for URLs, matched in a trie over reversed host labels and path segments.

A rule is (action, host, path). It fits its host and every subdomain when the
URL's path starts with the rule's path. The walk goes down the host labels from
the right, then down the path segments; the last rule met is the longest, so an
``allow`` below a ``block`` wins and the other way round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RULE_BYTES = 512_000_000  # host and path text of the rules that one broadcast may hold
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _node() -> dict:
    return {"hosts": {}, "segments": {}, "tails": {}}


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Nested nodes; ``tails`` holds the rules that end in a node, by what follows the last ``/`` of their path."""
    root, size = _node(), 0
    for action, host, path in rules:
        size += len(host) + len(path)
        if size > MAX_RULE_BYTES:
            raise ValueError("too many rules for one broadcast: split them by top-level domain and judge in turn")
        node = root
        for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")):
            node = node["hosts"].setdefault(label, _node())
        *segments, tail = path.split("/")
        for segment in segments:
            node = node["segments"].setdefault(segment, _node())
        node["tails"][tail] = (host + path, action)
    return root


def _on_path(node: dict, path: str) -> tuple[str, str] | None:
    """The longest rule of one host whose path ``path`` starts with."""
    found = None
    parts = path.split("/")
    for k, part in enumerate(parts):
        fitting = [tail for tail in node["tails"] if part.startswith(tail)]
        if fitting:
            found = node["tails"][max(fitting, key=len)]
        node = node["segments"].get(part) if k + 1 < len(parts) else None
        if node is None:
            break
    return found


def longest_rule(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """(rule, action) of the most specific rule that fits: most host labels first, then the longest path."""
    found, node = None, trie
    for label in reversed(host.split(".")):
        node = node["hosts"].get(label)
        if node is None:
            break
        found = _on_path(node, path) or found
    return found


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` plus host, path, rule and verdict; existing columns of these names are replaced.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with
    A-Z lower-cased; the path follows it up to ``?`` or ``#``. A NULL URL or one
    without ``://`` has an empty host and path, fits no rule and gets ``default``.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [longest_rule(trie.value, h, p) or (None, default) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    text = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    found = judged(host, path)
    return (pages.withColumns({"host": host, "path": path, "_judged": found})
            .withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged"))
