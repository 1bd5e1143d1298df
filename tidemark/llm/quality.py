"""Document quality from a text classifier and from what is known of the document's site."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.layout import stored

# Labelled documents to learn from, about.
LABELLED = 10_000
SLOTS = 1 << 16
REMEMBERED_WORDS = 400_000
RUNS = ((re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d+"), "0"), (re.compile(r"(\W)\1+"), r"\1\1"))
# Chances are kept this far from 0 and 1.
EDGE = 1e-4


def _features(word: str) -> tuple[int, int]:
    """Slots of a word in lower case and of its shape: runs of letters and digits, its case, its marks."""
    shape = word
    for run, sign in RUNS:
        shape = run.sub(sign, shape)
    case = "U" if word.isupper() else "l"
    return zlib.crc32(word.lower().encode("utf-8", "replace")) % SLOTS, zlib.crc32(f"{case} {shape}".encode("utf-8", "replace")) % SLOTS


class _Evidence(dict):
    """What each word says for good quality, as log-odds, computed once per worker."""

    def __init__(self, odds: np.ndarray) -> None:
        self.odds = odds

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        found = self[word] = float(self.odds[list(_features(word))].sum())
        return found

    def mean(self, text: str | None) -> float:
        words = (text or "").split()
        return sum([self[w] for w in words]) / max(1, len(words))


def _feature_odds(labelled: DataFrame) -> np.ndarray:
    """Log-odds of every slot from the documents of either label that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text, good in zip(*[c.to_pylist() for c in batch.columns]):
                counts.update((slot, good) for slot in {s for w in set((text or "").split()) for s in _features(w)} | {-1})
        columns = [pa.array([k[i] for k in counts], pa.int32()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], ["slot", "good", "n"])

    counted = np.zeros((2, SLOTS + 1))
    for slot, good, n in labelled.mapInArrow(run, "slot int, good int, n long").groupBy("slot", "good").sum("n").collect():
        counted[good, slot] = n
    chance = (counted[:, :-1] + 0.5) / (counted[:, -1:] + 1)
    return np.log(chance[1] / chance[0])


def _calibration(evidence: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Offset and slope of the logistic curve from evidence to the chance of good quality."""
    inputs, weights = np.column_stack([np.ones(len(evidence)), evidence]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + np.eye(2) * 0.1
        weights = weights + np.linalg.solve(slope, inputs.T @ (good - chance) - 0.1 * weights)
    return float(weights[0]), float(weights[1])


def _scored(docs: DataFrame, odds: np.ndarray, text_col: str, names: list[str]) -> DataFrame:
    """The named columns and ``evidence``: the mean of what a text's words say."""
    shared = docs.sparkSession.sparkContext.broadcast(odds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Evidence(shared.value)
        for batch in batches:
            found = pa.array([words.mean(t.as_py()) for t in batch.column(text_col)], pa.float64())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], found], [*names, "evidence"])

    return docs.mapInArrow(run, docs.select(*names).schema.add("evidence", "double"))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", labelled: int = LABELLED) -> dict:
    """A text classifier from labels of 0 and 1, for ``judge``.

    About ``labelled`` rows are read, chosen by a hash of their id: one half
    gives each feature its weight, the other turns weights into chances.
    Without labels of both kinds every text is as likely good as not.
    """
    known = labels.filter(labels[label_col].isin(0, 1) & labels[id_col].isNotNull()).select(labels[id_col].alias("_id"), labels[label_col].cast("int").alias("_good"))
    chance = F.pmod(F.xxhash64("_id", F.lit("label")), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.filter(chance < labelled / max(1, known.count())).withColumn("_half", F.pmod(F.xxhash64("_id"), F.lit(2)))
    read = docs.join(F.broadcast(chosen), docs[id_col] == F.col("_id"))  # at most about ``labelled`` short rows
    sample = stored(read.select(docs[text_col].alias("text"), "_good", "_half"), "quality-labels")
    odds = _feature_odds(sample.filter("_half = 0").select("text", "_good"))
    held = _scored(sample.filter("_half = 1"), odds, "text", ["_good"]).collect()
    good = np.array([r["_good"] for r in held], float)
    if not len(good) or good.min() == good.max():
        return {"odds": np.zeros(SLOTS), "offset": 0.0, "slope": 0.0}
    offset, slope = _calibration(np.array([r["evidence"] for r in held]), good)
    return {"odds": odds, "offset": offset, "slope": slope}


def _logit(chance: Column) -> Column:
    inside = F.least(F.greatest(chance, F.lit(EDGE)), F.lit(1 - EDGE))
    return F.log(inside / (1 - inside))


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents the prior of a level counts for: few if its groups truly differ."""
    spread = groups.agg(F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2), F.count("*"), F.sum("n")).first()
    within = mean * (1 - mean)
    between = ((spread[0] or 0.0) - spread[1] * within) / max(1, spread[2] or 0)
    return float(np.clip(within / max(between, 1e-9) - 1, 1.0, 1e6))


def judge(docs: DataFrame, model: dict, host_col: str, path_col: str, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """For every row: id, ``text_quality``, ``host_quality``, ``path_quality``, ``quality`` and ``kept``.

    All are chances of good quality.  That of a host starts from the mean of
    the corpus and moves to the mean of its own documents the more it has;
    that of a path within the host starts from the host's.  How fast they move
    is estimated from how much groups differ.  The last step adds what the
    path says, compared with the corpus, to what the text says.

    NULL is a host and a path like others; an empty or NULL text has no
    evidence of its own.  Rows of at least ``least`` are kept.
    """
    named = docs.select(docs[id_col].alias("id"), docs[host_col].alias("host"), docs[path_col].alias("path"), docs[text_col].alias("text"))
    chance = 1 / (1 + F.exp(-(F.col("evidence") * model["slope"] + model["offset"])))
    scored = stored(_scored(named, model["odds"], "text", ["id", "host", "path"]).withColumn("text_quality", chance), "text-quality")
    paths = stored(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_quality").alias("good")), "path-quality")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("good"), F.sum("n")).first()
    mean = total[0] / total[1] if total[1] else 0.5
    for_host, for_path = _strength(hosts, mean), _strength(paths, mean)
    hosts = hosts.select(F.col("host").alias("_host"), ((for_host * mean + F.col("good")) / (for_host + F.col("n"))).alias("host_quality"))
    levels = paths.join(hosts, paths["host"].eqNullSafe(hosts["_host"])).select(
        "_host", F.col("path").alias("_path"), "host_quality", ((for_path * F.col("host_quality") + F.col("good")) / (for_path + F.col("n"))).alias("path_quality")
    )
    joined = scored.join(levels, scored["host"].eqNullSafe(levels["_host"]) & scored["path"].eqNullSafe(levels["_path"]))
    odds = _logit(F.col("text_quality")) + _logit(F.col("path_quality")) - _logit(F.lit(mean))
    quality = 1 / (1 + F.exp(-odds))
    return joined.select(F.col("id").alias(id_col), "text_quality", "host_quality", "path_quality", quality.alias("quality"), (quality >= least).alias("kept"))
