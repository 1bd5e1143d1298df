"""SentencePiece encoding and decoding, many words at a time along shared prefixes."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

SPACE_MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# A part that pieces do not cross: the marks of the spaces before it, then letters or other characters.
# The superscript 2 counts as no letter, as a piece joins it with a full stop.
MARKED_WORD = re.compile(r"▁*(?:[^\W\d_²]+|(?:[^\w▁]|[\d_²])+)|▁+")
# Encoded words that a Python worker remembers (about 80 MB); then it starts anew.
REMEMBERED_WORDS = 300_000
# Characters of text whose words are looked up together.
BLOCK_CHARS = 1_000_000
# Texts that a worker turns into one batch of results.
SLICE_BYTES = 4 << 20


def load_vocabulary(model_file: str | None = None) -> dict:
    """The pieces of a SentencePiece BPE model with byte fallback, as plain dictionaries.

    ``model_file`` defaults to the 32k model in the folder TOKENIZER_DIR.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    count = model.get_piece_size()
    special = {i for i in range(count) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    byte_ids = [i for i in range(count) if model.is_byte(i)]
    pieces = {model.id_to_piece(i): i for i in range(count) if i not in special and not model.is_byte(i)}
    if len(byte_ids) != 256 or any(len(MARKED_WORD.findall(p)) > 1 for p in pieces):
        raise ValueError("the model needs byte fallback, and pieces that stay within a part of a word")
    spelled = {i: p.replace(SPACE_MARK, " ").encode() for p, i in pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
    return {
        "ids": pieces,
        "scores": {p: model.get_score(i) for p, i in pieces.items()},
        "bytes": byte_ids,
        "spelled": [spelled.get(i, b"") for i in range(count)],
        "pairs": {},
        "words": {},
    }


def _merged(text: str, scores: dict) -> list[str]:
    """The pieces that remain after joining the best neighbours first, leftmost among equals."""
    parts = list(text)
    while True:
        best = max(((scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores), default=None)
        if best is None:
            return parts
        at = -best[1]
        parts[at : at + 2] = ["".join(parts[at : at + 2])]


def _fits(before: str, piece: str, vocab: dict) -> bool:
    """Whether merging leaves ``before`` and ``piece`` as they are, side by side."""
    if len(vocab["pairs"]) > REMEMBERED_WORDS:
        vocab["pairs"].clear()
    found = _merged(before + piece, vocab["scores"]) == [p for p in (before, piece) if p]
    vocab["pairs"][before, piece] = found
    return found


def encode_words(words: set[str], vocab: dict) -> None:
    """Add the piece ids of marked words to ``vocab["words"]``, as the bytes of an int32 array.

    The sorted words are the leaves of a trie in depth-first order.  The state
    of a prefix is the last piece of its best segmentation, which the words
    that share the prefix reuse.  A merging vocabulary ranks segmentations by
    its merges rather than by a sum, so the best one is that whose neighbours
    all survive merging; every prefix has exactly one.
    """
    ids, pairs, known = vocab["ids"], vocab["pairs"], vocab["words"]
    last, starts, previous = [""], [0], ""
    for word in sorted(words):
        shared = len(commonprefix((previous, word)))
        del last[shared + 1 :], starts[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            for start in range(end - 1, -1, -1):
                piece = word[start:end]
                if piece in ids or start == end - 1:
                    fits = pairs.get((last[start], piece))
                    if fits or fits is None and _fits(last[start], piece, vocab):
                        break
            last.append(piece)
            starts.append(start)
        out, end = [], len(word)
        while end:
            piece = last[end]
            out.append([ids[piece]] if piece in ids else [vocab["bytes"][b] for b in piece.encode("utf-8", "replace")])
            end = starts[end]
        known[word] = np.array([i for part in reversed(out) for i in part], "<i4").tobytes()
        previous = word


def text_blocks(texts: pa.Array) -> Iterator[list[str | None]]:
    """Texts in order, about BLOCK_CHARS characters at a time."""
    block, chars = [], 0
    for text in texts:
        block.append(text.as_py())
        chars += len(block[-1] or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def encode_texts(texts: pa.Array, vocab: dict) -> pa.Array:
    """Piece ids of each text; NULL stays NULL."""
    known, encoded = vocab["words"], []
    for block in text_blocks(texts):
        words = [MARKED_WORD.findall(SPACE_MARK + t.replace(" ", SPACE_MARK)) if t else [] for t in block]
        new = {w for each in words for w in each if w not in known}
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = {w for each in words for w in each}
        encode_words(new, vocab)
        encoded += [None if t is None else b"".join([known[w] for w in each]) for t, each in zip(block, words)]
    lengths = [0 if e is None else len(e) // 4 for e in encoded]
    values = b"".join(e for e in encoded if e)
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    ids = pa.Array.from_buffers(pa.int32(), len(values) // 4, [None, pa.py_buffer(values)])
    return pa.ListArray.from_arrays(offsets, ids, mask=pa.array([e is None for e in encoded], pa.bool_()))


def decode_ids(ids: pa.Array, vocab: dict) -> pa.Array:
    """The text that piece ids spell; NULL stays NULL and unknown ids spell nothing."""
    spelled, count = vocab["spelled"], len(vocab["spelled"])
    codes = ids.values.fill_null(-1).to_numpy(zero_copy_only=False)
    codes = np.where((codes >= 0) & (codes < count), codes, count)
    spelled, ends, decoded = [*spelled, b""], ids.offsets.to_pylist(), []
    for start, end, known in zip(ends, ends[1:], ids.is_valid().to_pylist()):
        joined = b"".join([spelled[i] for i in codes[start:end].tolist()])
        decoded.append(joined.removeprefix(b" ").decode("utf-8", "replace") if known else None)
    return pa.array(decoded, pa.string())


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """A batch's rows in order, about SLICE_BYTES of ``column`` at a time."""
    values = batch.column(column)
    sizes = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
    ends = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES)))
        yield batch.slice(start, end - start)
        start = end


def _with_columns(df: DataFrame, source: str, steps: dict, vocab: dict, left_out: str | None = None) -> DataFrame:
    """Add a column for each of ``steps``, made from the one before it, first from ``source``.

    ``steps`` maps its name to its type and the function that makes it.
    Columns of these names are replaced, and ``left_out`` goes to the workers
    but does not come back.
    """
    names = [c for c in df.columns if c not in steps and c != left_out]
    schema = StructType([df.schema[c] for c in names])
    for name, (kind, _) in steps.items():
        schema = schema.add(name, kind)
    convert = {name: function for name, (_, function) in steps.items()}
    shared = df.sparkSession.sparkContext.broadcast(vocab)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, source):
                made = [part.column(source)]
                for function in convert.values():
                    made.append(function(made[-1], shared.value))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in names], *made[1:]], [*names, *convert])

    return df.mapInArrow(run, schema)


def encode(
    df: DataFrame, text_col: str = "text", ids_col: str = "piece_ids", vocab: dict | None = None, keep_text: bool = True
) -> DataFrame:
    """Add the SentencePiece ids of every text, or put them in its place.

    They equal those of the SentencePiece library for the same model.  NULL
    gives NULL, an empty text an empty list.  Texts of any length are read
    whole, one block of texts in memory at a time.
    """
    steps = {ids_col: (ArrayType(IntegerType()), encode_texts)}
    return _with_columns(df, text_col, steps, vocab or load_vocabulary(), None if keep_text else text_col)


def decode(df: DataFrame, ids_col: str = "piece_ids", text_col: str = "decoded", vocab: dict | None = None) -> DataFrame:
    """Add the text that the ids of every row spell.

    It equals the encoded text, except that the mark U+2581 itself reads as a
    space, as the format has it.
    """
    return _with_columns(df, ids_col, {text_col: (StringType(), decode_ids)}, vocab or load_vocabulary())


def encode_and_decode(
    df: DataFrame, text_col: str = "text", ids_col: str = "piece_ids", decoded_col: str = "decoded", vocab: dict | None = None
) -> DataFrame:
    """The ids of every text and the text that they spell, in place of the text; see ``encode`` and ``decode``.

    Both are made in one pass, with one vocabulary in a worker.
    """
    steps = {ids_col: (ArrayType(IntegerType()), encode_texts), decoded_col: (StringType(), decode_ids)}
    return _with_columns(df, text_col, steps, vocab or load_vocabulary(), text_col)
