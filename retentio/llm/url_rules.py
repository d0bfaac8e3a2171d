"""Allow and block rules for web addresses.

A rule is a host with a path prefix. Rules stand in a trie over host labels from the
right (``net``, ``example``, ...) and, below each host, over path segments, so that an
address meets all rules that fit it in one walk. The longest one decides. Long lists of rules
are applied in blocks, each a trie of its own.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.columns import add_columns
from retentio.llm.storage import written

#: Rules that are broadcast at once in a trie: some hundred bytes each.
BLOCK = 1_000_000

_LOWER = {c: c + 32 for c in range(65, 91)}
_PARTS = re.compile(r"([^/?#]*)([^?#]*)", re.DOTALL)


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str  # the host itself and all its subdomains
    path: str = "/"  # what the address's path starts with

    @property
    def text(self) -> str:
        return self.host + self.path


class _Node:
    __slots__ = ("below", "paths", "tails")

    def __init__(self):
        self.below, self.paths, self.tails = {}, None, {}


class RuleTrie:
    def __init__(self, rules: list[Rule]):
        self.root = _Node()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.translate(_LOWER).split(".")):
                node = node.below.setdefault(label, _Node())
            node.paths = node = node.paths or _Node()
            *segments, tail = rule.path.split("/")
            for segment in segments:
                node = node.below.setdefault(segment, _Node())
            known = node.tails.get(tail)
            if known is None or rule.verdict == "block":
                node.tails[tail] = rule

    def longest(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits; of two equally long ones that of the longer host."""
        best, node, segments = None, self.root, path.split("/")
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            step = node.paths
            for segment in segments:
                if step is None:
                    break
                for tail, rule in step.tails.items():
                    if segment.startswith(tail) and (best is None or len(rule.text) >= len(best.text)):
                        best = rule
                step = step.below.get(segment)
        return best


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A to Z lower-cased) and path of an address; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    host, path = _PARTS.match(rest).groups() if mark else ("", "")
    return host.translate(_LOWER), path


def _rank(rule: str, verdict: str) -> Column:
    """Of two fitting rules the higher decides: the longer one, then the one with the longer host, then block."""
    return F.struct(F.coalesce(F.length(rule), F.lit(-1)), F.length(F.substring_index(rule, "/", 1)), F.col(verdict) == "block")


def judge(pages: DataFrame, rules: list[Rule], url_col: str = "url", default: str = "allow", block: int = BLOCK) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host and path of the deciding rule, or null) and ``verdict`` to ``pages``.

    Addresses that no rule fits, null and malformed ones among them, get ``default``. Of
    two rules for the same host and path, block counts. More than ``block`` rules take a
    pass over the addresses for each further block, with the pages written in between.
    """
    def apply(df: DataFrame, some: list[Rule]) -> DataFrame:
        trie = df.sparkSession.sparkContext.broadcast(RuleTrie(some))

        def compute(urls: pa.Array) -> list[pa.Array]:
            parts = [split_url(u) for u in urls.to_pylist()]
            found = [trie.value.longest(*p) for p in parts]
            return [
                pa.array([p[0] for p in parts], pa.string()), pa.array([p[1] for p in parts], pa.string()),
                pa.array([r and r.text for r in found], pa.string()), pa.array([r.verdict if r else default for r in found], pa.string()),
            ]

        return add_columns(df, url_col, "host string, path string, rule string, verdict string", compute)

    judged = apply(pages, rules[:block])
    for start in range(block, len(rules), block):
        before = written(judged, "judged-addresses").withColumnsRenamed({"rule": "_rule", "verdict": "_verdict"})
        higher = _rank("rule", "verdict") > _rank("_rule", "_verdict")
        after = apply(before, rules[start : start + block])
        judged = after.withColumns({c: F.when(higher, F.col(c)).otherwise(F.col(f"_{c}")) for c in ("rule", "verdict")}).drop("_rule", "_verdict")
    return judged
