"""Allow and block rules for urls, matched through a broadcast trie.

The trie descends over host labels from the right, then over path segments. A
rule fits its host and all subdomains if the url's path starts with the rule's
path; its last segment may therefore be only the beginning of the url's. Of the
rules that fit, the longest wins: first the one with most host labels, then the
one with the longest path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Rules are broadcast; more than this many are refused.
MAX_RULES = 5_000_000
_PATHS = ""  # key of a host node's path trie; no label is empty below it
_ENDS = None  # key of a path node's rules: beginnings of the next segment


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Trie of (verdict, "host/path") rules; of repeated rules the last counts."""
    root: dict = {}
    for count, (verdict, rule) in enumerate(rules):
        if count >= MAX_RULES or verdict not in ("allow", "block") or "/" not in rule:
            raise ValueError(f"rule {count} is malformed or one too many: {rule!r}")
        host, _, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(("host", label), {})
        node = node.setdefault(_PATHS, {})
        *segments, start = path.split("/")
        for segment in segments:
            node = node.setdefault(("path", segment), {})
        node.setdefault(_ENDS, {})[start] = (rule, verdict)
    return root


def match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """The longest rule that fits, and its verdict."""
    node, hosts = trie, []
    for label in reversed(host.split(".")):
        node = node.get(("host", label))
        if node is None:
            break
        if _PATHS in node:
            hosts.append(node[_PATHS])
    if path.startswith("/"):
        segments = path[1:].split("/")
        for node in reversed(hosts):
            best = None
            for segment in segments:
                fits = [s for s in node.get(_ENDS, ()) if segment.startswith(s)]
                if fits:
                    best = node[_ENDS][max(fits, key=len)]
                node = node.get(("path", segment))
                if node is None:
                    break
            if best:
                return best
    return None, None


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each url.

    The host is what stands between the first ``://`` and the next ``/``, ``?``
    or ``#``, with A-Z lower-cased; the path goes on to ``?`` or ``#``. Both are
    empty for a NULL url or one without ``://``. ``rule`` is NULL where none fits,
    and the verdict is then ``default``. Input columns with these four names are
    replaced; repeated rows stay.
    """
    shared = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    new = ("host", "path", "rule", "verdict")
    kept = [f for f in pages.schema.fields if f.name not in new]
    rest = F.when(F.col(f"`{url}`").contains("://"), F.regexp_extract(f"`{url}`", r"(?s)^.*?://(.*)$", 1)) \
        .otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = pages.select(
        *[F.col(f"`{f.name}`") for f in kept],
        F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, upper.lower()).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        for batch in stream:
            found = [match(trie, h, p) for h, p in zip(batch.column(len(kept)).to_pylist(),
                                                       batch.column(len(kept) + 1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r for r, _ in found], pa.string()),
                 pa.array([v or default for _, v in found], pa.string())],
                names=[*[f.name for f in kept], *new])

    return parts.mapInArrow(batches, StructType([*kept, *[StructField(c, StringType()) for c in new]]))
