"""Collocations against a plain count of all phrases."""

import re
from collections import Counter

import duckdb
import pytest

from tests.helpers import assert_same_rows, scale_dir
from tidemark.llm import queries
from tidemark.llm.collocations import collocations


def brute_collocations(rows, most=4, least=30, top=2000):
    counts, totals, out = {}, Counter(), []
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + most, len(words)) + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        covered[p[i:j]] = max(covered[p[i:j]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * covered[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_phrase_collocations(spark, tables):
    rows = duckdb.sql(f"SELECT lang, text FROM '{scale_dir(tables)}/documents.parquet'").fetchall()
    assert_same_rows(queries.phrase_collocations(spark, scale_dir(tables)).collect(), brute_collocations(rows))


def test_small_budgets_and_odd_texts(spark):
    # Texts made up for the test: control characters in words, repeated words, other scripts, a long text.
    texts = ["a b\x01 a b c. A B", "a\x01 b a", "", None, "so so so so so so", "été Été ÉTÉ\tb", "a b c d e! " * 50, " \t ", "ß a b"]
    rows = [(lang, text, 1) for lang in ("x", None, "y") for text in texts for _ in range(3)]
    df = spark.createDataFrame(rows, "lang string, text string, count int").repartition(3)
    want = brute_collocations([r[:2] for r in rows], least=3, top=9)
    for budget in (2, 40, 10_000):
        assert_same_rows(collocations(df, least=3, top=9, budget=budget).collect(), want)
    assert collocations(df.limit(0)).count() == 0
