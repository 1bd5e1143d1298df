"""Removal of long passages that occur more than once, by the order of suffixes."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import MIX, mixed
from tidemark.llm.layout import stored

# Different surroundings of anchors that are compared in one task, about.
ANCHORS_PER_TASK = 20_000


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """64-bit hashes of all runs of ``gram`` bytes, by doubling: long runs are made of two shorter ones."""
    hashes, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < gram:
        step = min(width, gram - width)
        hashes = mixed(hashes[:-step] * MIX + hashes[step:])
        width += step
    return hashes


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Share the strings of ``length`` bytes among anchors that only their own bytes decide.

    A string's anchor is the least hash among its runs of half its length, so
    equal strings have their anchor at the same place.  Returns for every
    anchor its hash, its position, and the first and last string it has.
    """
    gram = length - length // 2
    width = length - gram + 1
    hashes = _gram_hashes(data, gram)
    strings = len(data) - length + 1
    ranked = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(behind[:strings], ahead[width - 1 :][:strings]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    last = np.append(first[1:], strings) - 1
    return hashes[at[first]].view(np.int64), at[first], first, last


def _sorted_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of byte rows, and how many first bytes each has in common with the one before it."""
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")
    shared = np.zeros(len(rows), np.int64)
    for start in range(1, len(rows), 4096):
        here, before = rows[order[start : start + 4096]], rows[order[start - 1 : start + 4095]]
        differ = here != before[: len(here)]
        shared[start : start + 4096] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return order, shared


def _classes(order: np.ndarray, shared: np.ndarray, least: int) -> np.ndarray:
    """Equal numbers for rows whose first ``least`` bytes agree."""
    found = np.empty(len(order), np.int64)
    found[order] = np.cumsum(shared < least)
    return found


def repeated_strings(around: list[bytes], back: np.ndarray, ahead: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """Which strings around anchors occur again, as a row of flags for each anchor.

    ``around[i]`` holds the bytes of an anchor's strings, given in the order of
    the corpus; they begin ``back[i]`` to ``ahead[i]`` bytes before the anchor,
    and flag ``o`` stands for the one that begins ``o`` bytes before it.  The
    suffixes from the anchors, and the reversed bytes before them, are sorted
    once; strings are equal if both their parts are neighbours with enough
    bytes in common.  With ``keep_first`` a string counts only if an earlier
    one equals it: the previous smaller position in its run of suffixes.
    """
    right = np.zeros((len(around), length), np.uint8)
    left = np.zeros((len(around), int(back.max()) + 1), np.uint8)
    for row, text in enumerate(around):
        data = np.frombuffer(text, np.uint8)
        right[row, : len(data) - back[row]] = data[back[row] :][:length]
        left[row, : back[row]] = data[: back[row]][::-1]
    after, before = _sorted_rows(right), _sorted_rows(left)
    flags = np.zeros((len(around), left.shape[1]), bool)
    for offset in range(left.shape[1]):
        live = np.flatnonzero((ahead <= offset) & (offset <= back))
        if len(live):
            same = _classes(*after, length - offset)[live] * (len(around) + 1) + _classes(*before, offset)[live]
            _, earliest, run, count = np.unique(same, return_index=True, return_inverse=True, return_counts=True)
            flags[live, offset] = earliest[run] != np.arange(len(live)) if keep_first else count[run] > 1
    return flags


def _anchor_table(texts: DataFrame, length: int) -> DataFrame:
    """Every anchor with its strings, and ``around``: a hash of their bytes and of its place among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py() or b""
                if len(text) >= length:
                    gram, at, first, last = anchors(np.frombuffer(text, np.uint8), length)
                    digests = b"".join([blake2b(text[a : b + length], digest_size=8).digest() for a, b in zip(first.tolist(), last.tolist())])
                    around = mixed(np.frombuffer(digests, np.uint64) + (at - first).astype(np.uint64)).view(np.int64)
                    columns = [np.full(len(at), key), gram, around, at, first, last]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "gram", "around", "at", "first", "last"])

    return texts.mapInArrow(run, "key long, gram long, around long, at long, first long, last long")


def _with_places(texts: DataFrame, surroundings: DataFrame) -> DataFrame:
    places = surroundings.select("place.key", F.struct("gram", "place.at", "place.first", "place.last").alias("anchor"))
    return texts.join(places.groupBy("key").agg(F.collect_list("anchor").alias("anchors")), "key")


def _compared_ranges(texts: DataFrame, surroundings: DataFrame, bins: int, length: int, keep_first: bool) -> DataFrame:
    """Bytes covered by strings that the surroundings of an anchor share, found by sorting them."""

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, places in zip(*[c.to_pylist() for c in batch.columns]):
                rows = [(p["gram"], key, p["at"], p["at"] - p["first"], p["at"] - p["last"], text[p["first"] : p["last"] + length]) for p in places]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i == 5 else pa.int64()) for i, c in enumerate(zip(*rows))], ["gram", "key", "at", "back", "ahead", "around"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("at", "ascending")])
        new = np.append(True, (np.diff(table["key"]) != 0) | (np.diff(table["at"]) != 0))  # rows can repeat an id and text
        table = table.filter(pa.array(new))
        key, at, back, ahead = [table[c].to_numpy() for c in ("key", "at", "back", "ahead")]
        flags = repeated_strings(table["around"].to_pylist(), back, ahead, length, keep_first)
        edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, nearest = np.nonzero(edges == 1)
        farthest = np.nonzero(edges == -1)[1] - 1
        return pa.table({"key": key[row], "start": at[row] - farthest, "stop": at[row] - nearest + length})

    around = _with_places(texts, surroundings).mapInArrow(cut_out, "gram long, key long, at long, back long, ahead long, around binary")
    return around.groupBy(F.pmod(F.xxhash64("gram"), F.lit(bins))).applyInArrow(compare, "key long, start long, stop long")


def _counted_ranges(texts: DataFrame, surroundings: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for anchors with too many surroundings for one task: each string is counted by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, places in zip(*[c.to_pylist() for c in batch.columns]):
                for p in places:
                    strings = _gram_hashes(np.frombuffer(text[p["first"] : p["last"] + length], np.uint8), length).view(np.int64)
                    columns = [strings, np.full(len(strings), key), np.arange(p["first"], p["last"] + 1)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["string", "key", "start"])

    strings = stored(_with_places(texts, surroundings).mapInArrow(run, "string long, key long, start long").distinct(), "frequent-strings")
    counts = strings.groupBy("string").agg(F.count("*").alias("n"), F.min(F.struct("key", "start")).alias("earliest")).filter("n > 1")
    again = strings.join(counts, "string")
    if keep_first:
        again = again.filter(F.struct("key", "start") != F.col("earliest"))
    return again.select("key", "start", (F.col("start") + length).alias("stop"))


def document_key(docs: DataFrame, id_col: str, text_col: str):
    """A number for each id and text."""
    return F.xxhash64(docs[id_col], docs[text_col])


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, keep_first: bool = True) -> DataFrame:
    """The documents that hold repeated passages: ``key``, ``spans`` and ``kept``.

    Every byte is cut that lies in a string of ``length`` bytes (in UTF-8)
    which occurs earlier, in the same or another document; without
    ``keep_first`` also the first occurrence goes.  Overlaps count, strings
    never cross documents, and all are judged before anything is cut.
    Documents come in the order of their ``key`` (see ``document_key``).
    ``spans`` are the runs of bytes cut, ``kept`` is what remains, as bytes.

    Documents with nothing to cut are not in the result: NULL, short and empty
    texts are among them.  Rows that repeat an id and text repeat each other
    and have one result; with ``keep_first`` all of them can be the first.

    A common passage is no burden for one task: surroundings that equal each
    other are combined first, and where one anchor still has too many, its
    strings are counted over the whole cluster instead of sorted in one place.
    """
    texts = docs.select(document_key(docs, id_col, text_col).alias("key"), docs[text_col].cast("binary").alias("text"))
    table = stored(_anchor_table(texts, length), "anchors")
    # Stored, so that the join can split the places of a frequent anchor over many tasks.
    repeated = stored(table.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram"), "anchor-grams")
    table = stored(table.join(repeated, "gram"), "anchors-repeated")
    texts = stored(texts.join(table.select("key").distinct(), "key", "left_semi"), "texts-with-repeats")

    # Equal surroundings are copies of each other as a whole; only the first of them is compared with others.
    place = F.min(F.struct("key", "at", "first", "last")).alias("place")
    distinct = stored(table.groupBy("gram", "around").agg(F.count("*").alias("copies"), place), "surroundings")
    copied = table.join(distinct.filter("copies > 1").select("gram", "around", "place"), ["gram", "around"])
    if keep_first:
        copied = copied.filter((F.col("key") != F.col("place.key")) | (F.col("at") != F.col("place.at")))
    ranges = copied.select("key", F.col("first").alias("start"), (F.col("last") + length).alias("stop"))

    kinds = distinct.groupBy("gram").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    several = stored(distinct.join(kinds, "gram"), "surroundings-compared")
    few = several.filter(F.col("kinds") <= ANCHORS_PER_TASK)
    ranges = ranges.unionByName(_compared_ranges(texts, few, few.count() // ANCHORS_PER_TASK + 1, length, keep_first))
    many = several.filter(F.col("kinds") > ANCHORS_PER_TASK)
    if not many.isEmpty():
        ranges = ranges.unionByName(_counted_ranges(texts, many, length, keep_first))
    listed = ranges.distinct().groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                merged: list[dict] = []
                for r in ranges:
                    if merged and r["start"] <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(merged[-1]["stop"], r["stop"])
                    else:
                        merged.append(r)
                ends = [0, *[m["stop"] for m in merged]]
                kept.append(b"".join(text[a:b] for a, b in zip(ends, [*[m["start"] for m in merged], len(text)])))
                spans.append(merged)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind), pa.array(kept, pa.binary())], ["key", "spans", "kept"])

    return texts.join(listed, "key").mapInArrow(cut, "key long, spans array<struct<start: long, stop: long>>, kept binary")
