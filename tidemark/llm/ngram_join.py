"""Near-duplicate documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.hashing import MIX, mixed
from tidemark.llm.layout import stored

# Candidates share one of BANDS signatures of ROWS minimum hashes each.  Two sets of
# similarity 0.8 share none with a chance below 1e-8, and more similar ones still less.
BANDS, ROWS = 48, 5
# Shingles that are compared in one task, about; larger clusters are compared block by block.
BLOCK_SHINGLES = 600_000
LEAF = 32
REMEMBERED_WORDS = 500_000


class _WordHashes(dict):
    """64-bit hashes of words, computed once per worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        found = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return found


def shingles(text: bytes | None, length: int, hashes: _WordHashes) -> np.ndarray:
    """The set of word shingles of a text in UTF-8, as sorted 64-bit hashes.

    A-Z count as lower case and ASCII white space separates words.  A text of
    fewer words is one shingle as a whole; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.array([hashes[w] for w in words], np.uint64)
    size = min(length, len(codes))
    joined = np.full(len(codes) - size + 1, size, np.uint64)
    for i in range(size):
        joined = mixed(joined + codes[i : len(codes) - size + 1 + i])
    return np.unique(joined)


def _signatures(found: np.ndarray) -> np.ndarray:
    """One number for each band, equal for two sets whose minimum hashes in it agree."""
    factors = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * MIX) | np.uint64(1)
    step = max(1, 2_000_000 // len(found))  # so many hash functions at a time
    least = np.concatenate([(found * factors[i : i + step, None]).min(axis=1) for i in range(0, len(factors), step)])
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(ROWS, BANDS):
        bands = mixed(bands + row)
    return bands.view(np.int64)


def _fingerprints(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """``id``, ``size`` of the shingle set, ``same`` (a digest of the whole set) and ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), length, hashes)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                bands.append(_signatures(found) if len(found) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "same", "bands"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("binary").alias("text"))
    return texts.mapInArrow(run, f"id {kind}, size long, same binary, bands array<long>")


class _SignatureTree:
    """Sets in a hierarchy whose nodes know the tokens and the sizes below them.

    ``bits`` has a row of packed bits for each set and ``sizes`` its full size.
    Level 0 joins LEAF neighbours each; every further level joins two nodes.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray) -> None:
        self.bits, self.sizes = bits, sizes
        starts = np.arange(0, len(sizes), LEAF)
        self.levels = [(np.bitwise_or.reduceat(bits, starts), np.minimum.reduceat(sizes, starts), np.maximum.reduceat(sizes, starts))]
        while len(self.levels[-1][1]) > 1:
            tokens, low, high = self.levels[-1]
            starts = np.arange(0, len(low), 2)
            self.levels.append((np.bitwise_or.reduceat(tokens, starts), np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def members(self, level: int, node: int) -> slice:
        width = LEAF << level
        return slice(node * width, min((node + 1) * width, len(self.sizes)))

    def children(self, level: int, node: int) -> list[int]:
        return [n for n in (2 * node, 2 * node + 1) if n < len(self.levels[level - 1][1])]


def _linked(common: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (left + right - common)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the position of the first one it is connected to by links.

    Both sides of a dual traversal start at the root of one signature tree.  A
    pair of nodes is left out if even all their common tokens, or the closest
    of their sizes, could not make two sets similar enough, or if everything
    below them is connected already.  Common bits are counted exactly.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort(([int(s[0]) for s in sets], sizes))
    tokens, at, times = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[at]  # a token of one set is in no intersection
    row = np.repeat(np.arange(len(sets)), sizes[order])[column >= 0]
    column = column[column >= 0]
    bits = np.zeros((len(sets), max(1, -(-int((times > 1).sum()) // 64)) * 8), np.uint8)
    np.bitwise_or.at(bits, (row, column >> 3), np.left_shift(1, column & 7).astype(np.uint8))
    tree = _SignatureTree(bits.view(np.uint64), sizes[order])
    group = np.arange(len(sets))

    top = len(tree.levels) - 1
    todo = [(top, 0, 0)]
    while todo:
        level, a, b = todo.pop()
        in_a, in_b = tree.members(level, a), tree.members(level, b)
        if group[in_a.start] == group[in_b.start] and (group[in_a] == group[in_a.start]).all() and (group[in_b] == group[in_a.start]).all():
            continue
        bits_of, low, high = tree.levels[level]
        if a != b:
            common = min(int(np.bitwise_count(bits_of[a] & bits_of[b]).sum()), high[a], high[b])
            if not _linked(common, max(low[a], common), max(low[b], common), percent):
                continue
            if 100 * high[a] < percent * low[b] or 100 * high[b] < percent * low[a]:
                continue
        if level:
            below = [(x, y) for x in tree.children(level, a) for y in tree.children(level, b) if a != b or x <= y]
            todo += [(level - 1, x, y) for x, y in sorted(below, key=lambda p: p[0] != p[1])]
            continue
        for i in range(in_a.start, in_a.stop):
            common = np.bitwise_count(tree.bits[i] & tree.bits[in_b]).sum(axis=1, dtype=np.int64)
            near = group[in_b][_linked(common, tree.sizes[i], tree.sizes[in_b], percent)]
            if len(near) and (near != group[i]).any():
                joined = np.append(near, group[i])
                group[np.isin(group, joined)] = joined.min()
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, group, order)
    found = np.empty(len(sets), int)
    found[order] = first[group]
    return found


def _links(members: DataFrame, length: int, percent: int) -> DataFrame:
    """Edges that connect the sets of each ``block`` as their links do."""
    kind = members.schema["id"].dataType.simpleString()

    def run(table: pa.Table) -> pa.Table:
        hashes, ids = _WordHashes(), table.column("id")
        sets = [shingles(t.as_py(), length, hashes) for t in table.column("text")]
        first = link_sets(sets, percent)
        other = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": ids.take(pa.array(other)), "b": ids.take(pa.array(first[other]))})

    return members.groupBy("block").applyInArrow(run, f"a {kind}, b {kind}")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """For every row: id, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``length``-word shingles have a
    Jaccard similarity of at least ``percent``; a component is what links
    connect, named by its smallest id.  Equal sets are compared once.
    Documents that share a signature form clusters, and signature trees find
    the links within them; a cluster too large for one task is compared as
    pairs of blocks, so that no link is lost.

    Documents without words (or text) and rows without an id are linked with
    nothing.  Rows that repeat an id count as one document in links.
    """
    prints = stored(_fingerprints(docs, id_col, text_col, length), "shingle-prints")
    whole = prints.filter("same IS NOT NULL AND id IS NOT NULL")
    sets = stored(whole.groupBy("same").agg(F.min("id").alias("id"), F.min("size").alias("size"), F.min("bands").alias("bands")), "shingle-sets")
    banded = sets.select("id", F.explode("bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most").drop("most")
    clusters = stored(connected_components(banded.join(least, "band").filter("id > least").select("id", "least").distinct()), "shingle-clusters")

    weights = clusters.join(sets.select("id", "size"), "id").groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = clusters.join(weights, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = placed.select("id", "component", "own", others.alias("other")).select(
        "id", F.struct("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("block")
    )
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("binary").alias("text"))
    links = _links(pairs.join(texts, "id"), length, percent)
    linked = stored(connected_components(links), "shingle-components")

    named = sets.select("same", "id").join(linked, "id", "left").select("same", F.coalesce("component", "id").alias("component"))
    result = prints.join(named, "same", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return result.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each group of near duplicates: that of the smallest id.

    Rows without an id all stay.
    """
    found = similar_documents(docs, id_col, text_col, length, percent)
    dropped = found.filter(found[id_col] != found["component_id"]).select(found[id_col].alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
