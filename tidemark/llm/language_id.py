"""Language identification by unigrams of pieces, summed over every segmentation of a word."""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.layout import stored
from tidemark.llm.pieces import SPACE_MARK, load_vocabulary, text_blocks

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
# Labelled documents of each language to learn from, about.
DOCS_PER_LANGUAGE = 1000
ROUNDS = 3
# Probability of a piece that a language never used, as part of an average piece's.
UNSEEN = 0.01
# Words that a Python worker remembers the scores of (about 100 MB); then it starts anew.
REMEMBERED_WORDS = 400_000
# Words beyond any real one are learnt from in parts of so many letters.
LONGEST = 100
# Characters of words that are scored together.
TOGETHER = 100_000
# Numbers that a character can have.
LETTERS = sys.maxunicode + 1


def _letters(text: str) -> list[str]:
    """The words of a text: runs of letters in lower case."""
    words = WORD.findall(text.lower())
    if "".join(words).isalpha():
        return words
    # Signs such as the superscript 2 count as part of a word for the pattern, but are no letters.
    return [part for w in words for part in "".join([c if c.isalpha() else " " for c in w]).split()]


def _tree(ids: dict) -> tuple[np.ndarray, np.ndarray]:
    """The beginnings of all pieces as a tree: the step that leads to each, in rising order, and its number as a piece (0 if it is none).

    A step is the place of the beginning without its last letter, and that letter.
    """
    beginnings = ["", *sorted({p[:i] for p in ids for i in range(1, len(p) + 1)}, key=lambda b: (len(b), b))]
    places = {b: i for i, b in enumerate(beginnings)}
    steps = [-1] + [places[b[:-1]] * LETTERS + ord(b[-1]) for b in beginnings[1:]]
    return np.array(steps), np.array([ids.get(b, 0) for b in beginnings])


def _edges(words: list[str], model: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every piece inside marked words: the word's place in the list, where the piece starts and ends in it, and its number.

    They are in order of their starts.  A character that is no piece has the
    number 0, so each word has a segmentation.  The pieces from all places of
    all words are followed through the tree together, one letter at a time.
    """
    steps, numbers = model.get("tree") or _tree(model["ids"])
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.fromiter(map(ord, chain.from_iterable(words)), np.int64, lengths.sum())
    word, stops = np.repeat(np.arange(len(words)), lengths), np.repeat(lengths.cumsum(), lengths)
    at, place, found, length = np.arange(len(letters)), np.zeros(len(letters), np.int64), [], 0
    while len(at):
        step = place * LETTERS + letters[at + length]
        place = np.minimum(np.searchsorted(steps, step), len(steps) - 1)
        place[steps[place] != step] = 0
        length += 1
        pieces = np.flatnonzero(numbers[place]) if length > 1 else slice(None)
        found.append((at[pieces], at[pieces] + length, numbers[place[pieces]]))
        longer = (place > 0) & (at + length < stops[at])
        at, place = at[longer], place[longer]
    start, end, piece = map(np.concatenate, zip(*found))
    word, begins = word[start], (lengths.cumsum() - lengths)[word[start]]
    order = np.argsort(start - begins, kind="stable")
    return word[order], (start - begins)[order], (end - begins)[order], piece[order]


def _by_start(start: np.ndarray) -> list[tuple[int, slice]]:
    """Each start of the pieces from ``_edges``, and where its pieces are."""
    bounds = np.searchsorted(start, np.arange(start[-1] + 2))
    return [(position, slice(*span)) for position, span in enumerate(zip(bounds, bounds[1:]))]


def _expected_counts(words: list[str], languages: np.ndarray, times: np.ndarray, model: dict) -> np.ndarray:
    """How often each piece occurs in each language, averaged over the segmentations of its words."""
    word, start, end, piece = _edges([SPACE_MARK + w for w in words], model)
    ends, spans = np.array([len(w) + 1 for w in words]), _by_start(start)
    chances = model["chances"][piece, languages[word]]
    before, after = np.zeros((2, len(words), ends.max() + 1))
    before[:, 0] = after[np.arange(len(words)), ends] = 1.0
    for position, at in spans:
        before[word[at], end[at]] += before[word[at], position] * chances[at]
    for position, at in reversed(spans):
        after[:, position] += np.bincount(word[at], after[word[at], end[at]] * chances[at], len(words))
    whole = np.maximum(before[np.arange(len(words)), ends], 5e-324)  # a word too unlikely for a number counts nothing
    shares = before[word, start] * chances * after[word, end] / whole[word]
    size = model["chances"].shape
    return np.bincount(piece * size[1] + languages[word], times[word] * shares, size[0] * size[1]).reshape(size)


def _word_scores(words: list[str], model: dict) -> np.ndarray:
    """Log-probability of each word in every language, by the forward algorithm over all segmentations.

    The sums of all words move on together, one character at a time.
    """
    word, start, end, piece = _edges([SPACE_MARK + w for w in words], model)
    ends, chances = [len(w) + 1 for w in words], model["chances"][piece]
    forward, scaled = np.zeros((len(words), max(ends) + 1, chances.shape[1])), np.zeros(len(words))
    forward[:, 0] = 1.0
    for position, at in _by_start(start):
        highest = forward[:, position].max(axis=1)
        low = np.flatnonzero((highest > 0) & (highest < 1e-100))  # keep the sums of long words from vanishing
        if len(low):
            forward[low, position:] /= highest[low, None, None]
            scaled[low] += np.log(highest[low])
        forward[word[at], end[at]] += forward[word[at], position] * chances[at]
    return scaled[:, None] + np.log(np.maximum(forward[np.arange(len(words)), ends], 1e-300))


def _word_table(labelled: DataFrame) -> DataFrame:
    """How often each word occurs in each language: ``lang``, ``word``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter()
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words.update((lang, w) for w in _letters(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in words], pa.string()), pa.array([k[1] for k in words], pa.string()), pa.array(words.values(), pa.int64())],
                ["lang", "word", "n"],
            )

    return labelled.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def learn(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", docs_per_language: int = DOCS_PER_LANGUAGE, vocab: dict | None = None
) -> dict:
    """Piece probabilities of every language in ``lang_col``, for ``identify``.

    The vocabulary is that of a public tokenizer and stays as it is; only the
    probabilities are learnt, by expectation maximisation over all
    segmentations of the words.  About ``docs_per_language`` documents of each
    language are read, chosen by a hash of their id.  Rows without text or
    language teach nothing.  The driver holds one number per piece and language.
    """
    pieces = (vocab or load_vocabulary())["ids"]
    words = {p.lower() for p in pieces if p.removeprefix(SPACE_MARK).isalpha() or p == SPACE_MARK}
    ids = {p: i for i, p in enumerate(sorted(words), 1)}
    known = docs.filter(docs[lang_col].isNotNull() & docs[text_col].isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    model = {"ids": ids, "tree": _tree(ids), "languages": sorted(counts)}
    size = (len(ids) + 1, len(counts))
    model["chances"] = np.full(size, 1.0 / size[0])
    if not counts:
        return model
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, docs_per_language / n)]), known[lang_col])
    chosen = F.pmod(F.xxhash64(known[id_col], F.lit("learn")), F.lit(1 << 30)) / float(1 << 30) < share
    words = stored(_word_table(known.filter(chosen).select(lang_col, text_col)), "language-words")

    for _ in range(ROUNDS):

        def expect(batches: Iterator[pa.RecordBatch], model: dict = model) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size)
            for batch in batches:
                table = [
                    (word[start : start + LONGEST], model["languages"].index(lang), n)
                    for lang, word, n in zip(*[c.to_pylist() for c in batch.columns])
                    for start in range(0, len(word), LONGEST)
                ]
                for first in range(0, len(table), TOGETHER // LONGEST):
                    some, languages, times = zip(*table[first : first + TOGETHER // LONGEST])
                    sums += _expected_counts(some, np.array(languages), np.array(times), model)
            piece, lang = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.int32()), pa.array(piece, pa.int32()), pa.array(sums[piece, lang])], ["lang", "piece", "n"])

        counted = words.mapInArrow(expect, "lang int, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
        amounts = np.zeros(size)
        for lang, piece, n in counted.collect():
            amounts[piece, lang] = n
        amounts += UNSEEN * np.maximum(amounts.sum(axis=0), 1.0) / size[0]
        model = model | {"chances": amounts / amounts.sum(axis=0)}
    return model


class _Scores(dict):
    """Rows of ``table`` that hold the scores of words, filled as words turn up."""

    def __init__(self, model: dict) -> None:
        self.model, self.table = model, np.zeros((REMEMBERED_WORDS, len(model["languages"])))

    def add(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = list(words)
        new.sort(key=len)
        while new:  # words of about one length at a time, the longest first
            some = new[-max(1, TOGETHER // (len(new[-1]) + 2)) :]
            del new[-len(some) :]
            rows = range(len(self), len(self) + len(some))
            self.table[rows.start : rows.stop] = _word_scores(some, self.model)
            self.update(zip(some, rows))

    def totals(self, texts: list[list[str]]) -> np.ndarray:
        """The summed scores of the words of each text."""
        words, owners = [w for text in texts for w in text], np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        total = np.zeros((len(texts), self.table.shape[1]))
        for start in range(0, len(words), REMEMBERED_WORDS // 4):
            some = words[start : start + REMEMBERED_WORDS // 4]
            self.add(set(some))
            scores = self.table[np.fromiter(map(self.__getitem__, some), np.int64, len(some))]
            for language, summed in enumerate(total.T):
                summed += np.bincount(owners[start : start + len(some)], scores[:, language], len(texts))
        return total


def _predict(texts: list[str | None], scores: _Scores) -> list[tuple[str | None, float]]:
    words, languages = [_letters(t or "") for t in texts], scores.model["languages"]
    if not languages:
        return [(None if each else UNDETERMINED, 0.0) for each in words]
    totals = scores.totals(words)
    chances = np.exp(totals - totals.max(axis=1, keepdims=True))
    best, score = chances.argmax(axis=1), chances.max(axis=1) / chances.sum(axis=1)
    return [(languages[b], float(s)) if each else (UNDETERMINED, 0.0) for each, b, s in zip(words, best, score)]


def identify(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the probability of that language, 0 to 1) to every row.

    Only the text counts.  A text without any letter, or none at all, is
    ``und`` with score 0.  Languages are equally likely beforehand.  If the
    model knows no language, other texts get NULL.  Columns of the names that
    are added are replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(dict(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = shared.value.get("scores")  # a worker's next task goes on with what it knows
        if scores is None:
            scores = shared.value["scores"] = _Scores(shared.value)
        for batch in batches:
            found = [f for texts in text_blocks(batch.column(text_col)) for f in _predict(texts, scores)]
            added = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], *added], [*names, "lang_pred", "score"])

    schema = docs.select(*names).schema.add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(run, schema)
