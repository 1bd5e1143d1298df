"""Exact and near duplicates against brute force, on rows made up for the tests."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.embedding_dedup import similar_vectors
from tidemark.llm.exact_dedup import drop_copies, mark_copies
from tidemark.llm.ngram_join import drop_similar, link_sets, similar_documents
from tidemark.llm.repeats import cut_repeats

DOCS = "doc_id long, text string"


def joined(ids, links):
    """The smallest id that each id is connected to."""
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_equal_texts_keep_the_longest_original(spark):
    rows = [(1, "a b"), (2, "ab"), (3, " a\tb "), (4, None), (5, ""), (6, " \n"), (7, "A b"), (8, "a\u00a0b"), (9, " a b\n"), (9, " a b\n")]
    found = {r["doc_id"]: tuple(r)[1:4] for r in mark_copies(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1] == (3, 5, False) and found[3] == (3, 5, True) and found[9] == (3, 5, False)
    assert found[4] == (6, 3, False) and found[6] == (6, 3, True)
    assert found[7] == (7, 1, True) and found[8] == (8, 1, True)


def test_texts_that_only_share_a_digest_stay_apart(spark):
    rows = [(1, "abc"), (2, "a bc"), (3, "xyz"), (4, "xy")]
    found = mark_copies(spark.createDataFrame(rows, DOCS), digest=F.length).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in found} == {(1, 2, 2), (2, 2, 2), (3, 3, 1), (4, 4, 1)}


def test_dropping_copies_keeps_rows_and_columns(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a ", None), (None, "b", "y"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _digest string")
    assert sorted(map(str, drop_copies(docs).collect())) == sorted(map(str, [docs.collect()[i] for i in (2, 3, 4)]))
    assert drop_copies(docs.limit(0)).columns == docs.columns


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 5)]
    links += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    real = [(a, b) for a, b in links if a is not None and a != b]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    ids = {i for pair in real for i in pair}
    assert found == {i: c for i, c in joined(ids, real).items()}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def shingle_sets(rows, length):
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()
    return sets


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices("abcdefghij", k=rng.choice([2, 5, 40, 90])))) for i in range(40)]
    for i in range(40, 120):
        words = rows[rng.randrange(i)][1].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice("xyz")
        rows.append((i, " ".join(words).upper() if i % 7 == 0 else "  ".join(words)))
    rows += [(200, None), (201, ""), (202, " \t"), (203, "one"), (204, "ONE")]
    for length, percent in ((3, 90), (5, 80), (1, 80)):
        sets = shingle_sets(rows, length)
        links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        want = {i: (len(sets[i]), c) for i, c in joined(sets, links).items()}
        got = similar_documents(spark.createDataFrame(rows, DOCS), length=length, percent=percent).collect()
        assert {r[0]: (r[1], r[2]) for r in got} == want


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.ngram_join.BLOCK_SHINGLES", 300)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base[:i], "new", *base[i + 1 :]])) for i in range(30)]
    found = similar_documents(spark.createDataFrame(rows, DOCS), length=1, percent=90).collect()
    assert {r["component_id"] for r in found} == {0}
    kept = drop_similar(spark.createDataFrame([*rows, (None, rows[0][1])], DOCS), length=1, percent=90)
    assert {r["doc_id"] for r in kept.collect()} == {0, None}


def test_signature_tree_finds_all_links():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50))).astype(np.uint64) for _ in range(150)]
    links = [(a, b) for a, b in combinations(range(150), 2) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 60 * len(np.union1d(sets[a], sets[b]))]
    want = joined(range(150), links)
    found = link_sets(sets, 60)
    assert all((want[a] == want[b]) == (found[a] == found[b]) for a, b in combinations(range(150), 2))


def test_similar_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.embedding_dedup.BLOCK", 7)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((12, 16))
    near = [base[i % 12] * rng.uniform(0.5, 2) + rng.standard_normal(16) * 0.05 for i in range(60)]
    vectors = [list(map(float, v)) for v in [*base, *near, base[0], base[0]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = list(enumerate(vectors + odd))
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = units @ units.T >= 0.95
    links = [(a, b) for a, b in combinations(range(len(vectors)), 2) if close[a, b]]
    least = joined(range(len(rows)), links)
    found = {r[0]: tuple(r)[1:] for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found == {i: (int(close[i].sum()) - 1 if i < len(vectors) else 0, least[i], least[i] == i) for i, _ in rows}
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def covered(texts, length, keep_first):
    """Bytes to cut from each text, by looking at every string."""
    places, cut = {}, [set() for _ in texts]
    for t, text in enumerate(texts):
        for i in range(len(text) - length + 1):
            places.setdefault(text[i : i + length], []).append((t, i))
    for where in places.values():
        for t, i in where[1:] if keep_first else where if len(where) > 1 else []:
            cut[t].update(range(i, i + length))
    return cut


@pytest.mark.parametrize("per_task", [20_000, 3])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, per_task):
    monkeypatch.setattr("tidemark.llm.repeats.ANCHORS_PER_TASK", per_task)
    rng = random.Random(4)
    passages = ["".join(rng.choices("abc é", k=rng.randrange(10, 60))) for _ in range(8)]
    texts = ["".join(rng.choice(passages)[rng.randrange(5) :] + rng.choice("xyz") for _ in range(rng.randrange(6))) for _ in range(40)]
    texts += [None, "", "a" * 100, "a" * 100, "short", "ab" * 40 + "\0" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    keys = dict(docs.select("doc_id", F.xxhash64("doc_id", "text")).collect())
    order = sorted(range(len(texts)), key=lambda i: keys[i])
    data = [(texts[i] or "").encode() for i in order]
    for keep_first in (False, True):
        found = {r["key"]: bytes(r["kept"]) for r in cut_repeats(docs, length=20, keep_first=keep_first).collect()}
        cuts = covered(data, 20, keep_first)
        want = {keys[i]: bytes(b for at, b in enumerate(text) if at not in cut) for i, text, cut in zip(order, data, cuts) if cut}
        assert found == want


def test_rows_that_repeat_an_id_and_text_share_one_result(spark):
    rows = [(1, "0123456789" * 3), (1, "0123456789" * 3), (2, "abcdefghijklmnopqrstuvwxyz")]
    docs = spark.createDataFrame(rows, DOCS)
    every = cut_repeats(docs, length=25, keep_first=False).collect()
    assert {bytes(r["kept"]) for r in every} == {b""} and len({r["key"] for r in every}) == 1
    assert cut_repeats(docs, length=25, keep_first=True).count() == 0
    assert cut_repeats(docs.limit(0)).count() == 0
