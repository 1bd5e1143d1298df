"""Sharding, mixing, languages, pieces, URLs, quality and the pipeline, on rows made up for the tests."""

import math
import os
import random

import pyarrow as pa
import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from tests.helpers import scale_dir
from tidemark.llm import language_id, mixing, pieces, quality
from tidemark.llm.sharding import shard_by_metadata
from tidemark.llm.url_rules import judge_urls, split_url


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_have_equal_bytes_and_gapless_slots(spark, shards):
    rng = random.Random(shards)
    rows = [(i % 290, rng.randrange(1, 50), rng.choice(["en", "de", None]), rng.random()) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, lang string, slot double")
    found = shard_by_metadata(docs, "size", ["lang", "slot"], shards=shards).toPandas()
    assert len(found) == 300 and sorted(found["shard"].unique()) == list(range(shards))
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in found.groupby("shard"))
    sums = found.groupby("shard")["size"].sum()
    assert sums.max() - sums.min() <= 100


def test_sources_with_a_long_common_prefix_are_kept_apart(spark):
    docs = spark.range(80).selectExpr("id AS doc_id", "10L AS size", "concat('common_crawl_', substr('dbca', int(id % 4) + 1, 1)) AS source")
    found = shard_by_metadata(docs, "size", ["source"], shards=4)
    assert sorted(found.select("source", "shard").distinct().collect()) == [(f"common_crawl_{c}", i) for i, c in enumerate("abcd")]


def test_target_bytes_set_the_number_of_shards(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "10L AS size")
    assert shard_by_metadata(docs, "size", ["size"], target_bytes=250).select("shard").distinct().count() == 4
    assert shard_by_metadata(docs.limit(0), "size", ["size"], target_bytes=250).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randrange(80)), rng.choice(["a", "b", "c", None])) for i in range(600)]
    rows += [(900, None, "a"), (901, "", "b"), (902, "tiny", "d"), (902, "tiny", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = mixing.source_sizes(docs.withColumn("size", mixing.word_count(docs["text"])), "source", "size")
    targets = mixing.capped_targets(sizes, (5, 2, 1), 3)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    mixed = mixing.mix(docs, targets, cap=3)
    again = mixing.mix(docs.repartition(7), targets, cap=3)
    assert sorted(mixed.select("doc_id", "copies").collect()) == sorted(again.select("doc_id", "copies").collect())
    frame = mixed.toPandas()
    assert frame["copies"].between(0, 3).all() and len(frame) == len(rows)
    frame["taken"] = frame["size"] * frame["copies"]
    for source, taken in frame.fillna({"source": "?"}).groupby("source")["taken"].sum().items():
        assert abs(taken - targets[None if source == "?" else source]) <= 10
    assert mixing.repeat(mixed).count() == frame["copies"].sum()
    assert mixing.mix(docs.limit(0), {}).count() == 0


def test_tilted_documents_move_further(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'w w w' AS text", "'s' AS source", "IF(id < 1000, 2.0D, 1.0D) AS value")
    mixed = mixing.mix(docs, {"s": 9000.0}, tilt=docs["value"]).toPandas()
    high, low = [mixed[mixed["value"] == v]["copies"].mean() for v in (2.0, 1.0)]
    assert high + low == pytest.approx(3.0, abs=0.01) and high == pytest.approx(low**2, abs=0.15)


def test_pieces_equal_the_library_and_decode(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    rng = random.Random(2)
    signs = "  \n\tabcdehinorst.,!0123\u00c0\u00e9\u00df\u0416\u6f22\u5b57\u00b2\U0001f600"
    texts = ["".join(rng.choices(signs, k=rng.randrange(80))) for _ in range(3000)]
    texts += ["", " ", "    four", "internationalization", "a" * 3000, " " * 70, "x\0y", "e\u0301"]
    rows = [(i, t, "old") for i, t in enumerate([*texts, None])]
    encoded = pieces.encode(spark.createDataFrame(rows, "doc_id long, text string, piece_ids string"))
    found = {r["doc_id"]: (r["piece_ids"], r["decoded"]) for r in pieces.decode(encoded).collect()}
    assert found.pop(len(texts)) == (None, None)
    assert found == {i: (model.encode(t), t) for i, t in enumerate(texts)}


def test_unknown_ids_spell_nothing():
    assert pieces.decode_ids(pa.array([[-5, 1, None, 10**6]], pa.list_(pa.int32())), pieces.load_vocabulary()).to_pylist() == [""]


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{scale_dir('sf0.01')}/documents.parquet")
    model = language_id.learn(docs.filter("doc_id % 3 > 0"), docs_per_language=60)
    found = language_id.identify(docs.filter("doc_id % 3 = 0"), model).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97 and found["score"].between(0, 1).all()


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "der und die", "de"), (2, "the and of", "en"), (3, None, "en"), (4, "12 !? \u00b2", None), (5, "th" * 4000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, language_id.learn(docs)).collect()}
    assert found == {1: "de", 2: "en", 3: "und", 4: "und", 5: "en"}
    nothing = language_id.learn(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify(docs, nothing).collect()} == {None, "und"}


def test_segmentation_sums_equal_enumeration():
    ids, chances = {"▁": 1, "a": 2, "b": 3, "ab": 4, "▁a": 5}, [0.01, 0.1, 0.2, 0.3, 0.15, 0.25]
    model = {"ids": ids, "starts": {"a", "▁"}, "languages": ["x"], "chances": np.array([[c] for c in chances])}
    total = 0.1 * 0.2 * 0.3 + 0.1 * 0.15 + 0.25 * 0.3
    assert language_id._word_scores(["ab"], model)[0, 0] == pytest.approx(math.log(total))


def test_pieces_of_many_words_are_those_of_each_word():
    rng = random.Random(3)
    ids = {p: i for i, p in enumerate(["▁", "▁a", "a", "ab", "abba", "ba", "bbab", "é", "日本語"], 1)}
    words = ["▁" + "".join(rng.choices("abcé日本語", k=rng.randrange(12))) for _ in range(300)] + ["▁日本", "▁日本語", "▁abb", "▁"]
    expected = [
        (start, n, end, ids.get(word[start:end], 0))
        for start in range(13)
        for n, word in enumerate(words)
        for end in range(start + 1, len(word) + 1)
        if end == start + 1 or word[start:end] in ids
    ]
    word, start, end, piece = language_id._edges(words, {"ids": ids})
    assert sorted(zip(start, word, end, piece)) == expected and sorted(start) == list(start)


def test_expected_counts_equal_enumeration():
    ids, chances = {"▁": 1, "a": 2, "b": 3, "ab": 4, "▁a": 5}, np.array([[0.01, 0.1, 0.2, 0.3, 0.15, 0.25], [0.1, 0.3, 0.1, 0.2, 0.1, 0.2]]).T
    ways = {"ab": [(1, 2, 3), (1, 4), (5, 3)], "c": [(1, 0)]}
    expected = np.zeros((6, 2))
    for word, language, times in (("ab", 0, 3), ("ab", 1, 5), ("c", 1, 2)):
        weights = [chances[list(way), language].prod() for way in ways[word]]
        for way, weight in zip(ways[word], weights):
            expected[list(way), language] += times * weight / sum(weights)
    found = language_id._expected_counts(["ab", "ab", "c"], np.array([0, 1, 1]), np.array([3, 5, 2]), {"ids": ids, "chances": chances})
    assert found == pytest.approx(expected)


def test_long_runs_of_unknown_letters_do_not_stop_the_learning(spark):
    docs = spark.createDataFrame([(1, "der und die", "de"), (2, "the and of", "en"), (3, "\ua680" * 250, "en")], "doc_id long, text string, lang string")
    model = language_id.learn(docs)
    assert np.isfinite(model["chances"]).all() and (model["chances"] > 0).all()
    assert [r["lang_pred"] for r in language_id.identify(docs.filter("doc_id < 3"), model).orderBy("doc_id").collect()] == ["de", "en"]


def test_the_longest_url_rule_decides(spark):
    rules = [("com/", "allow"), ("a.com/x/", "block"), ("b.*.org/", "block"), ("net/ads*id", "block"), ("*/track", "block")]
    urls = {
        "http://A.com/y": "com/",
        "https://w.a.com/x/1?q": "a.com/x/",
        "https://xa.com/x/1": "com/",
        "http://a.com": None,
        "http://b.c.org/": "b.*.org/",
        "http://n.net/ads/7/id9": "net/ads*id",
        "http://n.net/tracker": "*/track",
        "no scheme": None,
        None: None,
    }
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    assert {r["url"]: r["rule"] for r in judge_urls(pages, rules).collect()} == urls
    assert split_url("x://H.De:80?q://") == ("h.de:80", "") and split_url("a/b") == ("", "")


def test_quality_of_labelled_documents(spark):
    docs = spark.read.parquet(f"{scale_dir('odd')}/documents.parquet")
    labels = spark.read.parquet(f"{scale_dir('odd')}/labels.parquet")
    model = quality.learn(docs, labels.filter("doc_id % 2 = 0"))
    judged = quality.judge(docs, model, "source", "lang").cache()
    assert judged.count() == docs.count() and judged.filter("quality IS NULL").isEmpty()
    held = judged.join(labels.filter("doc_id % 2 = 1 AND quality IS NOT NULL").withColumnRenamed("quality", "label"), "doc_id").toPandas()
    assert (held["kept"] == (held["label"] == 1)).mean() > 0.93
    assert quality.judge(docs.limit(0), quality.learn(docs, labels.limit(0)), "source", "lang").count() == 0


def test_pipeline_stages_keep_the_columns_of_documents(spark):
    rows = [(1, "the same text here", "en", "a", 18), (2, "the same  text here", "en", "b", 19), (3, "123", "en", "a", 3), (4, None, None, None, None)]
    docs = first = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == first.columns
        if name == "exact_copies":
            assert [r["doc_id"] for r in docs.collect()] == [2]
    assert "piece_ids" in corpus_pipeline.STAGES[-1][1](spark, docs, "").columns


def test_pipeline_fills_in_missing_languages(spark):
    rows = [(1, "der und die", "de"), (2, "the and of", "en"), (3, "und die der", None), (4, "of the", None), (5, "the of", "de"), (6, "12", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_languages(spark, docs, "")
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == {1: "de", 2: "en", 3: "de", 4: "en", 5: "de"}


def test_letters_beside_other_signs_are_words():
    assert language_id._letters("12 m² Ab½c _x_ ²") == ["m", "ab", "c", "x"]
    assert language_id._letters("² 3 !") == []
