"""Exact deduplication of texts in three combining steps that no hot text can overload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.layout import SPACE, packed, stored, unpacked

# Groups into which the copies of one text are spread before they meet.
SALTS = 64


def without_space(text: Column) -> Column:
    """The text without any white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE}+", "")


def sha256(content: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(content.cast("binary"), 256)


def _keyed(docs: DataFrame, id_col: str, text_col: str, digest) -> DataFrame:
    """Every row as ``_row``, with its content, digest and rank: the longest original first, then the smallest id."""
    content = without_space(docs[text_col])
    rank = F.struct((-F.length(F.coalesce(docs[text_col], F.lit("")))).alias("length"), docs[id_col].alias("id"))
    keyed = docs.select(packed(docs), rank.alias("_rank"), content.alias("_content"))
    return keyed.withColumn("_digest", digest(F.col("_content")))


def text_groups(keyed: DataFrame) -> DataFrame:
    """One row per distinct content: ``_digest``, ``_best`` (the rank that stays), ``_copies``.

    Copies are combined within their task, then within salted groups of their
    digest, then over all salts.  Every step groups by the whole content, so
    a shared digest alone never merges two texts; ``_clash`` holds the content
    where a digest has more than one, else NULL.
    """
    salt = (F.spark_partition_id() % SALTS).alias("_salt")
    salted = keyed.groupBy("_digest", "_content", salt).agg(F.min("_rank").alias("_best"), F.count("*").alias("_copies"))
    whole = (
        salted.repartition("_digest")
        .groupBy("_digest", "_content")
        .agg(F.min("_best").alias("_best"), F.sum("_copies").alias("_copies"))
    )
    contents = F.count("*").over(Window.partitionBy("_digest"))
    return whole.withColumn("_clash", F.when(contents > 1, F.col("_content"))).drop("_content")


def _with_group(docs: DataFrame, id_col: str, text_col: str, digest) -> DataFrame:
    keyed = _keyed(docs, id_col, text_col, digest)
    groups = stored(text_groups(keyed), "text-groups")
    joined = keyed.join(groups.filter("_clash IS NULL"), "_digest")
    if groups.filter("_clash IS NOT NULL").isEmpty():
        return joined
    clashes = groups.filter("_clash IS NOT NULL").withColumn("_content", F.col("_clash"))
    return joined.unionByName(keyed.join(clashes, ["_digest", "_content"]))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256) -> DataFrame:
    """For every row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without white space; NULL is an
    empty text.  Of equal texts the one with the most characters stays, then
    the smallest id (NULL first).  Rows that repeat an id and text share one
    decision; an empty table gives an empty result.
    """
    grouped = _with_group(docs, id_col, text_col, digest)
    row_id = F.col("_row")[id_col]
    return grouped.select(
        row_id.alias(id_col),
        F.col("_best.id").alias("keep_id"),
        F.col("_copies").alias("group_size"),
        row_id.eqNullSafe(F.col("_best.id")).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without copies: one row of each group of equal texts, unchanged.

    It stays by the rule of ``mark_copies``; of rows that repeat an id and
    text, one stays.
    """
    grouped = _with_group(docs, id_col, text_col, sha256).filter(F.col("_rank") == F.col("_best"))
    return unpacked(grouped.dropDuplicates(["_digest", "_rank"]))
