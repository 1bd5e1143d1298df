"""Jobs over the tables ``documents``, ``embeddings`` and ``pages``: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.io import fresh_dir, read_table
from tidemark.llm import collocations, embedding_dedup, exact_dedup, language_id, mixing, ngram_join, pieces, quality, repeats, sharding, url_rules, warc

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, similar documents together."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce(docs["text"], F.lit("")).cast("binary")
    points = docs.select("doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    sharded = sharding.shard_by_metadata(points, "size", ["source", "lang", "size"], shards=SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = mixing.source_sizes(docs.withColumn("size", mixing.word_count(docs["text"])), "source", "size")
    targets = mixing.capped_targets(sizes, SOURCE_WEIGHTS, MAX_COPIES)
    mixed = mixing.mix(docs, targets, cap=MAX_COPIES)
    kind = docs.schema["source"].dataType.simpleString()
    goals = mixing.small_table(spark, [(s, sizes[s], targets[s]) for s in sizes], f"_name {kind}, source_size long, target double")
    return mixed.join(goals, mixed["source"].eqNullSafe(goals["_name"]), "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to."""
    encoded = pieces.encode_and_decode(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 3 == 1
    model = language_id.learn(docs.filter(~held_out))
    found = language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_documents(read_table(spark, tables_dir, "documents"), length=3, percent=90)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.95, whatever their labels."""
    return embedding_dedup.similar_vectors(read_table(spark, tables_dir, "embeddings"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page, and which of them decides."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document also stands elsewhere, in strings of 400 bytes or more."""
    docs = read_table(spark, tables_dir, "documents")
    cuts = repeats.cut_repeats(docs, keep_first=False).dropDuplicates(["key"])
    text = F.coalesce(docs["text"], F.lit("")).cast("binary")
    whole = docs.select("doc_id", repeats.document_key(docs, "doc_id", "text").alias("key"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    cuts = cuts.select("key", F.octet_length("kept").alias("left"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("rest"))
    return whole.join(cuts, "key", "left").select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.coalesce("left", "n_bytes")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("rest", "whole").alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is of good quality, given its text, source and language."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.learn(docs, read_table(spark, tables_dir, "labels"))
    return quality.judge(docs, model, host_col="source", path_col="lang")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages as records of web archives, each payload stored once, as they are read back."""
    pages = read_table(spark, tables_dir, "pages")
    records = pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload"))
    folder = fresh_dir(spark, "llm", "archives")
    warc.write_warc(warc.first_of_payload(records, "record_id", "payload"), folder)
    return warc.read_warc(spark, folder).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
