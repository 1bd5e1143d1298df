"""Allowing and blocking of URLs by pattern rules, looked up by their rarest token."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL; both are empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(LOWER), re.match(r"[^?#]*", rest[len(host) :])[0]


def url_tokens(host: str, path: str) -> set[str]:
    """The labels of a host, and the whole segments of a path, each with the slash before it."""
    return {*host.split("."), *[f"/{s}" for s in path.split("/")[1:]]}


def _rule_tokens(pattern: str) -> set[str]:
    """Tokens that every URL has which the rule fits."""
    host, _, path = pattern.partition("/")
    segments = path.split("/")[:-1]  # the last may go on in the URL
    return {t for t in (*host.split("."), *[f"/{s}" for s in segments]) if "*" not in t}


def _expression(pattern: str) -> re.Pattern:
    """What ``host + path`` begins with if the rule fits: the host or a subdomain, then the path."""
    host, _, path = pattern.partition("/")
    literal = [r"[^/]*".join(map(re.escape, host.split("*"))), r".*".join(map(re.escape, path.split("*")))]
    return re.compile(r"(?:[^/]*\.)?" + "/".join(literal), re.DOTALL)


def _token_counts(urls: DataFrame, wanted: set[str]) -> Counter:
    """In how many URLs each of the rules' tokens occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for url in batch.column(0).to_pylist():
                counts.update(url_tokens(*split_url(url)) & wanted)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["token", "n"])

    counted = urls.mapInArrow(run, "token string, n long").groupBy("token").sum("n")
    return Counter(dict(map(tuple, counted.collect())))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    A rule is a pattern like ``example.com/en/`` and a verdict.  It fits the
    host and all its subdomains where the path starts with the rule's; ``*``
    stands for any characters.  The longest rule that fits decides, of equally
    long ones the first; without one ``rule`` is NULL and the verdict is
    ``default``.  A URL that is NULL or has no ``://`` has an empty host and
    path.  Columns of the names that are added are replaced.

    Each rule is filed under that of its tokens which the fewest URLs have, so
    a URL meets few rules whose regular expressions must run.  Rules without a
    whole token are tried on every URL.
    """
    tokens = [_rule_tokens(pattern) for pattern, _ in rules]
    counts = _token_counts(pages.select(url_col), set().union(*tokens))
    index = defaultdict(list)
    for number, ((pattern, verdict), own) in enumerate(zip(rules, tokens)):
        index[min(own, key=lambda t: (counts[t], t), default=None)].append((-len(pattern), number, pattern, verdict))
    shared = pages.sparkSession.sparkContext.broadcast(dict(index))
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules_of, expressions = shared.value, {}

        def decide(url: str | None) -> tuple:
            host, path = split_url(url)
            candidates = [r for token in (None, *url_tokens(host, path)) for r in rules_of.get(token, ())]
            for _, _, pattern, verdict in sorted(candidates):
                if pattern not in expressions:
                    expressions[pattern] = _expression(pattern)
                if expressions[pattern].match(host + path):
                    return host, path, pattern, verdict
            return host, path, None, default

        for batch in batches:
            found = [decide(url) for url in batch.column(url_col).to_pylist()]
            added = [pa.array([f[i] for f in found], pa.string()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], *added], [*names, "host", "path", "rule", "verdict"])

    schema = pages.select(*names).schema
    for name in ("host", "path", "rule", "verdict"):
        schema = schema.add(name, "string")
    return pages.mapInArrow(run, schema)
