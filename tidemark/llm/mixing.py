"""Mixing sources to target amounts of words by entropy balancing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.layout import WORD, in_order, packed, running_total, small_table, stored, unpacked

MAX_STEPS = 100
TOLERANCE = 1e-9
# Exponents are kept in this range; exp() of its ends is 0 or beyond any cap.
MAX_EXPONENT = 500.0


def word_count(text: Column) -> Column:
    """Number of words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_sizes(sized: DataFrame, source_col: str, size_col: str) -> dict:
    """Total size of each source, NULL included."""
    return {r[0]: r[1] for r in sized.groupBy(source_col).agg(F.sum(size_col)).collect()}


def capped_targets(sizes: Mapping, weights: Sequence[float], cap: float) -> dict:
    """Share the total size among the sources by weight, none above ``cap`` times its size.

    Sources are taken in code point order, NULL last, and get the weights in
    turn.  What a source cannot take is shared again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, open_sources = {}, float(sum(sizes.values())), set(order)
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if unit * weight[s] >= cap * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        targets |= {s: float(cap * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def _rate(dual: Column, tilt: Column, cap: float) -> Column:
    return F.least(F.exp(dual * tilt), F.lit(float(cap)))


def balance(sized: DataFrame, source_col: str, size_col: str, tilt_col: str, targets: Mapping, cap: float) -> dict:
    """The dual variable of each source's constraint, found by Newton's method.

    Among all document rates up to ``cap`` that give every source its target,
    entropy balancing takes those closest to 1 in relative entropy.  They are
    ``exp(dual * tilt)``, cut at the cap, and the duals maximise a concave
    function whose gradient and curvature are sums over all documents.
    Documents of equal source and tilt are summed once; every step then sums
    these cells on the cluster.  The driver holds one number per source.
    """
    cells = stored(sized.groupBy(source_col, tilt_col).agg(F.sum(size_col).cast("double").alias("_size")), "mix-cells")
    duals = {s: 0.0 if t > 0 else -MAX_EXPONENT for s, t in targets.items()}
    moving = {s for s, t in targets.items() if t > 0}
    kind = sized.schema[source_col].dataType.simpleString()
    for _ in range(MAX_STEPS):
        if not moving:
            break
        at = small_table(sized.sparkSession, [(s, duals[s]) for s in moving], f"_of {kind}, _dual double")
        joined = cells.join(at, cells[source_col].eqNullSafe(at["_of"]))
        rate = _rate(F.col("_dual"), F.col(tilt_col), cap)
        slope = F.when(rate < cap, F.col("_size") * rate * F.col(tilt_col)).otherwise(0.0)
        for source, amount, curve in joined.groupBy("_of").agg(F.sum(F.col("_size") * rate), F.sum(slope)).collect():
            miss = targets[source] - amount
            if abs(miss) <= TOLERANCE * targets[source]:
                moving.discard(source)
            elif curve > 0:
                duals[source] = min(MAX_EXPONENT, duals[source] + max(-5.0, min(5.0, miss / curve)))
            else:  # every document is at the cap, which is too much: go back towards a rate of 1
                duals[source] /= 2
    return duals


def mix(
    docs: DataFrame,
    targets: Mapping,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: Column | None = None,
    tilt: Column | None = None,
    cap: int = 3,
) -> DataFrame:
    """Add ``size`` and ``copies``: how many times the mix takes each document.

    ``targets`` gives the size wanted of each source (NULL is a source); a
    source without one is left out.  Rates come from ``balance``.  ``tilt``
    (positive, 1 by default) lets documents of higher value move further from
    a rate of 1; with equal tilts a source keeps its own composition.  Rates
    become whole copies by a hash of the id, and then small documents gain or
    lose one copy until the source's total is within about one small document
    of its target.  No document gets more than ``cap`` copies.

    Reruns give the same copies.  Rows that repeat an id and text get the same
    number of copies; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    size = word_count(docs["text"]) if size is None else size
    tilt = F.lit(1.0) if tilt is None else tilt
    full = docs.select(
        packed(docs),
        docs[source_col].alias("_source"),
        size.alias("_size"),
        tilt.cast("double").alias("_tilt"),
        F.xxhash64(docs[id_col]).alias("_tie"),
    )
    sized = stored(full.drop("_row"), "mix-sizes")
    duals = balance(sized, "_source", "_size", "_tilt", targets, cap)
    kind = docs.schema[source_col].dataType.simpleString()
    rates = small_table(spark, [(s, duals[s], float(targets[s])) for s in duals], f"_from {kind}, _dual double, _target double")

    def rounded(df: DataFrame) -> DataFrame:
        rate = _rate(F.col("_dual"), F.col("_tilt"), cap) + 1e-9
        chance = F.pmod(F.xxhash64("_tie", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
        whole = F.floor(rate)
        return df.withColumn("copies", F.least(whole + (chance < rate - whole).cast("long"), F.lit(cap)))

    first = rounded(sized.join(rates, sized["_source"].eqNullSafe(rates["_from"])))
    misses = first.groupBy("_source").agg((F.first("_target") - F.sum(F.col("_size") * F.col("copies"))).alias("miss"))
    steps = small_table(
        spark,
        [(r["_source"], float(r["miss"]), 1 if r["miss"] > 0 else -1) for r in misses.collect()],
        f"_of {kind}, _miss double, _step int",
    )
    # Smallest documents first, as far as the missing (or surplus) amount goes.
    open_docs = first.join(steps, first["_source"].eqNullSafe(steps["_of"])).filter(
        (F.col("_size") > 0) & F.when(F.col("_step") > 0, F.col("copies") < cap).otherwise(F.col("copies") > 0)
    )
    by = ["_size", "_tie"]
    ordered = in_order(open_docs.select("_source", "_miss", "_step", *by), ["_source", *by], "mix-order")
    summed = running_total(ordered, "_source", by, "_size", "_sum")
    within = summed.filter(F.col("_sum") - F.col("_size") / 2 <= F.abs("_miss"))
    last = within.groupBy("_source", "_step").agg(F.max(F.struct(*by)).alias("last")).collect()
    moved = small_table(
        spark,
        [(r["_source"], r["_step"], r["last"]["_size"], r["last"]["_tie"]) for r in last],
        f"_for {kind}, _step int, _last_size long, _last_tie long",
    )
    taken = rounded(full.join(rates, full["_source"].eqNullSafe(rates["_from"]), "left"))
    taken = taken.join(moved, taken["_source"].eqNullSafe(moved["_for"]), "left")
    up_to = F.struct("_size", "_tie") <= F.struct("_last_size", "_last_tie")
    can = F.when(F.col("_step") > 0, F.col("copies") < cap).otherwise(F.col("copies") > 0)
    step = F.when((F.col("_size") > 0) & up_to & can, F.col("_step")).otherwise(0)
    copies = F.coalesce(F.col("copies") + step, F.lit(0)).cast("int")
    return unpacked(taken, size=F.col("_size"), copies=copies)


def repeat(mixed: DataFrame) -> DataFrame:
    """Each document as many times as ``copies`` says, without ``copies`` and ``size``."""
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mixed.filter("copies > 0").withColumn("copies", times).drop("copies", "size")
