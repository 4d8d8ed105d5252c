"""Allow and block rules for URLs, the longest fitting rule deciding.

A rule is a host and the beginning of a path, such as "example.org/news/": it
fits that host, all its subdomains, and every path that starts so.  The rules
form a trie, first over the labels of the host from the last to the first,
then over the segments of the path, and every task gets the trie by broadcast.
A URL walks down it once, whatever the number of rules.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: (verdict, rule) for web pages: which hosts and languages of them to take.
PAGE_RULES = [
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
]
#: Rules a trie may hold; it takes about 1 kB a rule in every task.
MOST_RULES = 1_000_000


class Node:
    """A place in the trie: what follows it, and the rules that end in it.

    ends holds the last, perhaps unfinished, path segment of each such rule;
    paths is where the path of a host begins.
    """

    __slots__ = ("below", "ends", "paths", "longest")

    def __init__(self):
        self.below: dict[str, Node] = {}
        self.ends: dict[str, tuple[str, str]] = {}
        self.paths: Node | None = None
        self.longest = 0


def build_trie(rules: Iterable[tuple[str, str]]) -> Node:
    """The trie of (verdict, rule) pairs; of two verdicts on one rule, block counts."""
    root = Node()
    for n, (verdict, rule) in enumerate(rules):
        if n >= MOST_RULES:
            raise ValueError(f"more than {MOST_RULES} rules")
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"the verdict on {rule} is neither {ALLOW} nor {BLOCK}")
        host, slash, path = rule.partition("/")
        if not host:
            raise ValueError(f"the rule {rule!r} has no host")
        host = host.lower()
        node = root
        for label in reversed(host.split(".")):
            node = node.below.setdefault(label, Node())
        node.paths = node.paths or Node()
        node = node.paths
        *whole, last = (slash + path).split("/")
        for segment in whole:
            node = node.below.setdefault(segment, Node())
        if node.ends.get(last, ("", ""))[1] != BLOCK:
            node.ends[last] = (host + slash + path, verdict)
        node.longest = max(node.longest, len(last))
    return root


def _in_path(node: Node, path: str) -> tuple[str, str] | None:
    """The rule below node that covers most of path."""
    found = None
    for segment in path.split("/"):
        for size in range(min(node.longest, len(segment)), -1, -1):
            if segment[:size] in node.ends:
                found = node.ends[segment[:size]]
                break
        node = node.below.get(segment)
        if node is None:
            break
    return found


def longest_rule(trie: Node, host: str, path: str) -> tuple[str, str] | None:
    """(rule, verdict) of the rule with the most host labels, then the longest path; None if none fits."""
    found, node = None, trie
    for label in reversed(host.split(".")):
        node = node.below.get(label)
        if node is None:
            break
        if node.paths is not None:
            found = _in_path(node.paths, path) or found
    return found


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], key: str = "page_id", otherwise: str = ALLOW) -> DataFrame:
    """Rows (key, host, path, rule, verdict), one for every row of pages.

    host is what follows the first "://", its A to Z in lower case, with port
    and user name if stated; path follows up to "?" or "#".  Both are empty
    for a null url and one without "://".  Where no rule fits, rule is null
    and the verdict is otherwise.  Only the columns key and url are read, so
    others may have any name; repeated rows stay repeated.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            found = [longest_rule(trie.value, host, path) or (None, otherwise) for host, path in pairs]
            columns = [pa.array([f[k] for f in found], pa.string()) for k in range(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "rule", "verdict"])

    def part(group: int):
        return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    urls = pages.select(key, F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase).alias("host"), part(2).alias("path"))
    kind = pages.schema[key].dataType.simpleString()
    return urls.mapInArrow(judge, f"`{key}` {kind}, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages with the verdict of PAGE_RULES on their URL."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), PAGE_RULES)
