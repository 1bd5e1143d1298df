"""From raw documents to training data: five stages, each over all that the one before kept.

``STAGES`` lists their names and functions.  Each takes (spark, docs, sf_dir),
where ``sf_dir`` is the folder of the input tables, and returns a DataFrame;
all but the last return documents with the columns they came with, whatever
their names.  Documents need ``doc_id``, ``text``, ``lang`` and ``source``;
NULLs, repeated rows and an empty table are handled as the operators say.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.io import read_table
from tidemark.llm import exact_dedup, language_id, mixing, ngram_join, pieces
from tidemark.llm.layout import stored
from tidemark.llm.queries import MAX_COPIES, SOURCE_WEIGHTS


def set_apart(docs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with private names for all columns but those that stages use, and a function that gives the names back."""
    names = {c: c if c in ("doc_id", "text", "lang", "source") else f"_column{i}" for i, c in enumerate(docs.columns)}
    apart = docs.select(*[docs[c].alias(name) for c, name in names.items()])
    return apart, lambda df: df.select(*[df[name].alias(c) for c, name in names.items()])


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language, which is filled in where ``lang`` is NULL; those without any letters go."""
    docs, named = set_apart(docs)
    found = language_id.identify(docs, language_id.learn(docs))
    kept = found.filter(found["lang_pred"].isNull() | (found["lang_pred"] != language_id.UNDETERMINED))
    return named(kept.withColumn("lang", F.coalesce("lang", "lang_pred")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    docs, named = set_apart(docs)
    sizes = mixing.source_sizes(docs.withColumn("size", mixing.word_count(docs["text"])), "source", "size")
    return named(mixing.repeat(mixing.mix(docs, mixing.capped_targets(sizes, SOURCE_WEIGHTS, MAX_COPIES), cap=MAX_COPIES)))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids in place of texts."""
    return pieces.encode(docs, keep_text=False)


STAGES = [
    ("language", keep_languages),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
