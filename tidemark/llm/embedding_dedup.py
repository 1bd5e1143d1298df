"""Near-duplicate vectors by quantised random projections and exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.hashing import mixed
from tidemark.llm.layout import stored

# Vectors of length 1 meet in a table if all its PROJECTIONS fall into the same steps of WIDTH.
# With a cosine of 0.95 they miss each other in every table with a chance of 4 in 10,000,
# with 0.97 of 1 in 1,000,000; unrelated ones meet in a table with one of 1 in 100,000.
TABLES, PROJECTIONS, WIDTH = 64, 16, 2.0
# Vectors of a bucket that are compared in one task; larger buckets are compared block by block.
BLOCK = 20_000


class _Projections(dict):
    """Random directions and offsets for vectors of each length, the same in every task."""

    def __missing__(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        draw = np.random.default_rng(length)
        count = TABLES * PROJECTIONS
        found = self[length] = draw.standard_normal((length, count)), draw.uniform(0, WIDTH, count)
        return found


def bucket_keys(units: np.ndarray, projections: _Projections) -> np.ndarray:
    """The bucket of each vector (of length 1) in every table."""
    directions, offsets = projections[units.shape[1]]
    steps = np.floor((units @ directions + offsets) / WIDTH).astype(np.int64).view(np.uint64)
    keys = np.full((len(units), TABLES), units.shape[1], np.uint64) + np.arange(TABLES, dtype=np.uint64) * np.uint64(1 << 32)
    for part in steps.reshape(len(units), TABLES, PROJECTIONS).transpose(2, 0, 1):
        keys = mixed(keys + part)
    return keys.view(np.int64)


def _unit_rows(vectors: list[bytes], kind: str) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    rows = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _packed_vectors(vectors: DataFrame, id_col: str, vector_col: str, kind: str) -> DataFrame:
    """``id`` and ``vector``: its numbers as bytes, or NULL if it has no direction."""

    def pack(values: list | None) -> bytes | None:
        if not values or None in values:
            return None
        vector = np.array(values, kind)
        return vector.tobytes() if np.isfinite(vector).all() and vector.any() else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(pack, batch.column(1).to_pylist()), pa.binary())], ["id", "vector"])

    names = vectors.select(vectors[id_col].alias("id"), vectors[vector_col])
    return names.mapInArrow(run, f"id {vectors.schema[id_col].dataType.simpleString()}, vector binary")


def _buckets(distinct: DataFrame, kind: str) -> DataFrame:
    """``id`` and ``keys``: the bucket of every distinct vector in each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projections = _Projections()
        for batch in batches:
            vectors = batch.column(1).to_pylist()
            keys = [None] * len(vectors)
            for length in set(map(len, vectors)):
                rows = [i for i, v in enumerate(vectors) if len(v) == length]
                for start in range(0, len(rows), 1000):
                    some = rows[start : start + 1000]
                    for i, found in zip(some, bucket_keys(_unit_rows([vectors[i] for i in some], kind), projections)):
                        keys[i] = found
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["id", "keys"])

    return distinct.select("id", "vector").mapInArrow(run, f"id {distinct.schema['id'].dataType.simpleString()}, keys array<long>")


def _joined(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Group numbers after linking ``left[i]`` with ``right[i]`` for all i."""
    while True:
        a, b = group[left], group[right]
        if (a == b).all():
            return group
        target = np.arange(len(group))
        np.minimum.at(target, np.maximum(a, b), np.minimum(a, b))
        while (target != target[target]).any():
            target = target[target]
        group = target[group]


def link_vectors(units: np.ndarray, keys: np.ndarray, part: np.ndarray, own: np.ndarray, copies: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Exact links among vectors sorted by ``keys`` and ``part``: how many each has, and its group.

    Rows are compared with the 1st, 2nd, ... row after them, as long as those
    lie in the same part of the same bucket.  A pair counts only in the first
    table where it meets.  Rows with equal ``own`` of 0 or more are compared
    elsewhere.
    """
    count, projections = len(units), _Projections()
    links, group = np.zeros(count, np.int64), np.arange(count)
    tables, known = np.zeros((count, TABLES), np.int64), np.zeros(count, bool)
    rows = np.arange(count)
    for shift in range(1, count):
        rows = rows[rows + shift < count]
        rows = rows[(keys[rows] == keys[rows + shift]) & (part[rows] == part[rows + shift])]
        if not len(rows):
            break
        left = rows[(own[rows] < 0) | (own[rows] != own[rows + shift])]
        left = left[np.einsum("ij,ij->i", units[left], units[left + shift]) >= least_cosine]
        if not len(left):
            continue
        new = np.unique(np.concatenate([left, left + shift]))
        new = new[~known[new]]
        if len(new):
            tables[new], known[new] = bucket_keys(units[new], projections), True
        group = _joined(group, left, left + shift)
        first = np.argmax(tables[left] == tables[left + shift], axis=1)
        left = left[first == np.argmax(tables[left] == keys[left, None], axis=1)]
        links[left] += copies[left + shift]
        links[left + shift] += copies[left]
    return links, group


def _compared(members: DataFrame, kind: str, least_cosine: float) -> DataFrame:
    """Links of each vector within its buckets: ``id``, ``links`` and ``near`` (an id of its group)."""

    def run(table: pa.Table) -> pa.Table:
        found = []
        lengths = np.array([len(v) for v in table["vector"].to_pylist()])
        for length in np.unique(lengths):
            some = table.filter(pa.array(lengths == length)).sort_by([("key", "ascending"), ("part", "ascending")])
            numbers = [some[c].to_numpy() for c in ("key", "part", "own", "copies")]
            links, group = link_vectors(_unit_rows(some["vector"].to_pylist(), kind), *numbers, least_cosine)
            linked = np.flatnonzero((links > 0) | (group != np.arange(len(group))))
            ids = some["id"]
            found.append(pa.table({"id": ids.take(pa.array(linked)), "links": links[linked], "near": ids.take(pa.array(group[linked]))}))
        return pa.concat_tables(found)

    id_kind = members.schema["id"].dataType.simpleString()
    return members.groupBy("bin").applyInArrow(run, f"id {id_kind}, links long, near {id_kind}")


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.95) -> DataFrame:
    """For every row: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their cosine in double precision is at least
    ``least_cosine``; a component is what links connect, named by its smallest
    id, and that row is kept.  Equal vectors are compared once and count as
    often as they occur.  Others are compared exactly where they share a
    bucket of quantised random projections.

    A vector that is NULL, empty or zero, or holds NULL or a value that is not
    finite, is linked with nothing; so are rows without an id, and vectors of
    different lengths with each other.  Rows that repeat an id count as rows.
    """
    kind = "<f4" if vectors.schema[vector_col].dataType.elementType.simpleString() == "float" else "<f8"
    packed = stored(_packed_vectors(vectors, id_col, vector_col, kind), "vectors")
    valid = packed.filter("vector IS NOT NULL AND id IS NOT NULL")
    distinct = stored(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors-distinct")
    keyed = stored(_buckets(distinct, kind).select("id", F.explode("keys").alias("key")), "vector-buckets")

    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = shared.select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    placed = keyed.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    own = F.when(F.col("block") == F.col("other"), F.lit(-1)).otherwise(F.col("block"))
    bins = max(1, keyed.count() // BLOCK)
    members = placed.select("id", "key", part.cast("long").alias("part"), own.cast("long").alias("own"))
    members = members.withColumn("bin", F.pmod(F.xxhash64("key", "part"), F.lit(bins))).join(distinct, "id")
    found = stored(_compared(members, kind, least_cosine), "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "near"))
    named = distinct.join(links, "id", "left").join(components, "id", "left")
    named = named.select("vector", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = packed.filter("vector IS NULL OR id IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    result = valid.join(named, "vector").select("id", "n_links", "component").unionByName(alone)
    return result.select(F.col("id").alias(id_col), "n_links", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))
