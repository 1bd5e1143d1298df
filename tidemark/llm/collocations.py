"""Phrases whose words stand together more often than apart, from suffix trees of a corpus.

The tree of all suffixes, cut to a few words, is too large for one task.  So
it is divided by prefixes: those with too many suffixes for the memory budget
are extended by a word until they fit, and the rest are dealt out to groups
that fill it.  Each group builds its own subtree.  A phrase is a node, and the
leaves below it tell how often the phrase occurs.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.layout import stored

# What ends a stretch of words that phrases don't cross, and what parts words.
STOP = r"[.,;:!?\x0A-\x0D]"
GAP = r"[\x20\x09]+"
UNKNOWN = "und"
# The memory budget: suffixes in a subtree, about 150 bytes each.
SUBTREE_SUFFIXES = 750_000
# Text that a task turns into suffixes at once.
BLOCK_BYTES = 4 << 20

# By language, the prefixes with more suffixes than fit the budget, and how many they have.
Frequent = dict[str, dict[str, int]]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """Language and texts, about BLOCK_BYTES at a time; longer texts are cut where a stretch of words ends."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            block, size = [], 0
            for text in batch.column("text").filter(pc.equal(batch.column("lang"), lang)):
                text = text.as_py()
                while text:
                    cut = re.compile(STOP).search(text, BLOCK_BYTES) if len(text) > BLOCK_BYTES else None
                    end = cut.end() if cut else len(text)
                    block.append(text[:end])
                    size, text = size + end, text[end:]
                    if size >= BLOCK_BYTES:
                        yield lang, pa.array(block, pa.string())
                        block, size = [], 0
                        pa.default_memory_pool().release_unused()
            if block:
                yield lang, pa.array(block, pa.string())
                # A worker lives on after its task, and would keep what its largest block took.
                pa.default_memory_pool().release_unused()


def suffixes(texts: pa.Array, most_words: int) -> pa.Array:
    """For every word, it and those after it in its stretch, ``most_words`` at most, parted by spaces."""
    stretches = pc.split_pattern_regex(pc.ascii_lower(texts), STOP).flatten()
    split = pc.split_pattern_regex(stretches, GAP)
    there = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(there)
    stretch = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    stretch = stretch[there.to_numpy(zero_copy_only=False)]
    columns = [words]
    for ahead in range(1, min(most_words, len(words))):
        beyond = np.append(stretch[ahead:] != stretch[:-ahead], np.ones(ahead, bool))
        moved = pa.concat_arrays([words[ahead:], pa.nulls(ahead, words.type)])
        columns.append(pc.if_else(pa.array(beyond), pa.scalar(None, words.type), moved))
    return pc.binary_join_element_wise(*columns, " ", null_handling="skip")


def _word_columns(found: pa.Array, most_words: int) -> list[pa.Array]:
    """The first words of suffixes, the second ones and so on; NULL where there are fewer."""
    split = pc.split_pattern(found, " ")
    words, starts = split.values, split.offsets.to_numpy()
    lengths = np.diff(starts)
    return [words.take(pa.array(starts[:-1] + i, mask=lengths <= i)) for i in range(most_words)]


def _prefix_counts(texts: DataFrame, depth: int, frequent: Frequent) -> DataFrame:
    """How many suffixes begin with each prefix of ``depth`` words that extends a frequent one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches):
            found = suffixes(block, depth)
            if depth > 1:
                shorter = suffixes(block, depth - 1)
                longer = pc.not_equal(found, shorter)
                found = found.filter(pc.and_(longer, pc.is_in(shorter, pa.array(frequent.get(lang, {}), pa.string()))))
            counts = pc.value_counts(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), *counts.flatten()], ["lang", "phrase", "count"])

    counts = texts.mapInArrow(run, "lang string, phrase string, count long")
    return counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _groups(found: pa.Array, most_words: int, frequent: dict[str, int], groups: int) -> np.ndarray:
    """The group of each suffix: by its shortest prefix that is not frequent."""
    words = _word_columns(found, most_words)
    prefix, known = words[0], pa.array(frequent, pa.string())
    for depth in range(2, most_words + 1 if frequent else 2):
        extended = pc.binary_join_element_wise(*words[:depth], " ", null_handling="skip")
        prefix = pc.if_else(pc.is_in(prefix, known), extended, prefix)
    coded = prefix.dictionary_encode()
    numbers = np.array([zlib.crc32(p.encode()) % groups for p in coded.dictionary.to_pylist()], np.int64)
    return numbers[coded.indices.to_numpy()]


def _dealt_suffixes(texts: DataFrame, most_words: int, frequent: Frequent, groups: int) -> DataFrame:
    """Suffixes by language and group: a text of lines, which compresses well, and how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches):
            counted = pc.value_counts(suffixes(block, most_words))
            if not len(counted):
                continue
            counted = counted.take(pc.sort_indices(counted.field(0)))
            number = _groups(counted.field(0), most_words, frequent.get(lang, {}), groups)
            order = np.argsort(number, kind="stable")
            counted, number = counted.take(pa.array(order)), number[order]
            starts = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
            ends = np.append(starts[1:], len(number))
            lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(number)), pa.int32()), counted.field(0)), "\n")
            times = counted.field(1).to_numpy()
            columns = [pa.array([lang] * len(starts)), pa.array(number[starts]), lines, pa.array([times[a:b].tobytes() for a, b in zip(starts, ends)])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "subtree", "lines", "times"])

    return texts.mapInArrow(run, "lang string, subtree long, lines string, times binary")


def _subtree_phrases(most_words: int, least: int, frequent: Frequent):
    """A function from the suffixes of a subtree to its nodes with at least ``least`` leaves."""

    def run(subtree: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # what the subtree before took
        lang = subtree["lang"][0].as_py()
        found = pc.split_pattern(subtree["lines"].combine_chunks(), "\n").flatten()
        times = np.frombuffer(b"".join(subtree["times"].to_pylist()), np.int64)
        words = _word_columns(found, most_words)
        codes = pa.concat_arrays(words).dictionary_encode().indices.fill_null(-1).to_numpy().reshape(most_words, -1)
        order = np.lexsort(codes[::-1])
        codes, times = codes[:, order], times[order]
        begins = np.zeros(len(order), bool)
        begins[0] = True
        phrases, counts = [], []
        for depth in range(1, most_words + 1):
            begins[1:] |= codes[depth - 1, 1:] != codes[depth - 1, :-1]
            nodes = np.flatnonzero(begins)
            leaves = np.add.reduceat(times, nodes)
            kept = (leaves >= least) & (codes[depth - 1, nodes] >= 0)
            at = pa.array(order[nodes[kept]])
            phrases.append(pc.binary_join_element_wise(*[column.take(at) for column in words[:depth]], " "))
            counts.append(leaves[kept])
        table = pa.table({"phrase": pa.concat_arrays(phrases), "count": np.concatenate(counts)})
        # Frequent prefixes have leaves in several subtrees; they are counted already.
        table = table.filter(pc.invert(pc.is_in(table["phrase"], pa.array(frequent.get(lang, {}), pa.string()))))
        return table.add_column(0, "lang", pa.array([lang] * len(table), pa.string()))

    return run


def count_phrases(
    df: DataFrame, most_words: int = 4, least: int = 30, lang_col: str = "lang", text_col: str = "text", budget: int = SUBTREE_SUFFIXES
) -> tuple[DataFrame, DataFrame]:
    """Phrases that occur ``least`` times or more in a language, and the number of words of each language.

    The first table has ``lang``, ``phrase`` (words parted by a space, A-Z in
    lower case) and ``count``, the second ``lang`` and ``n``.  Phrases are
    counted wherever they begin, within stretches of words that no punctuation
    or line break divides.  A NULL language is 'und'; NULL and empty texts have no
    words.  Repeated rows count as often as they stand there.
    """
    spark = df.sparkSession
    texts = df.select(F.coalesce(df[lang_col], F.lit(UNKNOWN)).alias("lang"), df[text_col].alias("text")).filter("text IS NOT NULL")
    words = stored(_prefix_counts(texts, 1, {}), "word-counts")
    total = words.agg(F.sum("count")).first()[0] or 0
    frequent: Frequent = {}
    counts = words
    for depth in range(2, most_words + 1):
        # At most the number of all words divided by the budget.
        above = counts.filter(F.col("count") > budget).collect()
        for row in above:
            frequent.setdefault(row["lang"], {})[row["phrase"]] = row["count"]
        if not above or depth == most_words:
            break
        counts = _prefix_counts(texts, depth, frequent)
    subtrees = total // budget + 1
    dealt = _dealt_suffixes(texts, most_words, frequent, subtrees).repartition(subtrees, "lang", "subtree")
    phrases = dealt.groupBy("lang", "subtree").applyInArrow(_subtree_phrases(most_words, least, frequent), "lang string, phrase string, count long")
    known = [(lang, phrase, count) for lang, found in frequent.items() for phrase, count in found.items() if count >= least]
    phrases = phrases.unionByName(spark.createDataFrame(known, phrases.schema))
    return stored(phrases, "phrases"), words.groupBy("lang").agg(F.sum("count").alias("n"))


def _parts(phrase: str, most_words: int) -> F.Column:
    """All phrases of two or more words within a longer one."""
    words = F.split(phrase, " ")
    places = [(start, length) for length in range(2, most_words) for start in range(1, most_words - length + 2)]
    inner = [F.when((F.size(words) > n) & (F.size(words) >= i + n - 1), F.array_join(F.slice(words, i, n), " ")) for i, n in places]
    return F.array_distinct(F.array_compact(F.array(*inner)))


def collocations(df: DataFrame, most_words: int = 4, least: int = 30, covered_percent: int = 80, top: int = 2000, **counting) -> DataFrame:
    """The ``top`` phrases of each language whose parts seldom stand without each other.

    A phrase is cut in two where its parts are least bound, and scored by
    twice the share of the parts' occurrences that it makes up, in millionths.
    It is left out if ``covered_percent`` of its occurrences or more lie in
    one longer phrase.  Returns ``lang``, ``rank``, ``phrase``, its count ``a``,
    those of both parts (``l``, ``r``), the language's words ``n`` and
    ``score``; see ``count_phrases`` for what counts as a phrase.
    """
    phrases, totals = count_phrases(df, most_words, least, **counting)
    longer = phrases.filter(F.size(F.split("phrase", " ")) > 2)
    covers = longer.select("lang", F.explode(_parts("phrase", most_words)).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("covered"))
    several = phrases.filter(F.col("phrase").contains(" ")).withColumnRenamed("count", "a").join(covers, ["lang", "phrase"], "left")
    several = several.filter(100 * F.coalesce("covered", F.lit(0)) < covered_percent * F.col("a"))
    cut = several.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(F.split("phrase", " ")) - 1)).alias("k"))
    cut = cut.withColumn("first", F.array_join(F.slice(F.split("phrase", " "), 1, F.col("k")), " ")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    for part, count in (("first", "l"), ("rest", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(part), F.col("count").alias(count)), ["lang", part])
    # As decimals, since the product may pass 64 bits.
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    weakest = cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
