"""Token ids of whole texts, with each distinct word run through the tokenizer once."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from huddle.llm.words import TextSlice, hash_spans, text_slices

# Distinct words whose ids a task keeps; when it holds more it starts afresh.
CACHED_WORDS = 1_000_000
# New words given to the tokenizer at a time: what it returns takes far more memory than the ids.
ENCODED_WORDS = 4096

SPACE, LETTER, DIGIT, SYMBOL, APOSTROPHE, OTHER = range(6)
_KIND = np.full(256, OTHER, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = SPACE
_KIND[0x21:0x7F] = SYMBOL
_KIND[0x30:0x3A] = DIGIT
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = LETTER
_KIND[0x27] = APOSTROPHE
# Neighbouring kinds between which the tokenizer always splits, whatever surrounds them.
_SPLITS = np.zeros((6, 6), bool)
_SPLITS[SPACE, :] = _SPLITS[:, SPACE] = True
_SPLITS[LETTER, [DIGIT, SYMBOL]] = _SPLITS[SYMBOL, [DIGIT, LETTER]] = _SPLITS[DIGIT, [LETTER, DIGIT, SYMBOL]] = True


def check_word_tokenizer(definition: str) -> None:
    """Raise unless the tokenizer drops white space, ignores case and splits letters, digits and symbols."""
    parts = json.loads(definition)
    kinds = json.dumps([parts["normalizer"], parts["pre_tokenizer"]])
    if not all(part in kinds for part in ('"Lowercase"', '[\\\\p{L}]+|[\\\\p{N}]|[^\\\\s\\\\p{L}\\\\p{N}]+', '"Removed"')):
        raise ValueError("only tokenizers that lower-case texts and encode words apart from each other are supported")


class WordTokenizer:
    """Encodes slices of texts; the ids of words seen before come from a table."""

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.end_id = end_id
        # Latin letters as the model sees them, once normalised.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: spell(chr(c))[0][0] for c in range(0x180) if chr(c).isalpha()}
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.array([self.end_id], np.uint32)
        self.begin, self.count = np.zeros(1, np.int64), np.ones(1, np.int64)

    def units(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, start, end and key of the stretches that the tokenizer encodes independently."""
        kind = _KIND[piece.data]
        cut = np.ones(len(kind) + 1, bool)
        cut[1:-1] = _SPLITS[kind[:-1], kind[1:]]
        # Special tokens written out in a text span several words: such texts are encoded whole.
        special = np.flatnonzero((piece.data[:-1] == ord("<")) & (piece.data[1:] == ord("|")))
        whole = np.unique(np.searchsorted(piece.offsets, special, "right") - 1)
        inside = kind != SPACE
        for row in whole:
            cut[piece.offsets[row] : piece.offsets[row + 1]] = False
            inside[piece.offsets[row] : piece.offsets[row + 1]] = True
        cut[piece.offsets] = True
        start, end = np.flatnonzero(cut[:-1] & inside), np.flatnonzero(cut[1:] & inside) + 1
        row, key = np.searchsorted(piece.offsets, start, "right") - 1, hash_spans(piece.data, start, end)
        exact = np.isin(row, whole)
        key[exact] = ~hash_spans(piece.data, start[exact], end[exact], lower=False)
        return row, start, end, key

    def new_words(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text. Words of Latin letters alone go straight to the model, which gives the same ids sooner."""
        ids: list[list[int]] = [[]] * len(texts)
        other = []
        for i, text in enumerate(texts):
            word = text.lower()
            if word.isalpha() and max(word) < "\u0180":
                ids[i] = [token.id for token in self.model.tokenize(word if word.isascii() else word.translate(self.letters))]
            else:
                other.append(i)
        for k in range(0, len(other), ENCODED_WORDS):
            part = other[k : k + ENCODED_WORDS]
            for i, found in zip(part, self.tokenizer.encode_batch_fast([texts[i] for i in part], add_special_tokens=False), strict=True):
                ids[i] = found.ids
        return ids

    def encode(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, the end id after each, and the bounds of each text."""
        row, start, end, key = self.units(piece)
        distinct, first, back = np.unique(key, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > CACHED_WORDS:
            self.clear()
        entry = np.fromiter(map(self.known.get, distinct.tolist(), repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(entry < 0)
        if len(new):
            data = piece.data.tobytes()
            texts = [data[start[i] : end[i]].decode() for i in first[new]]
            found = self.new_words(texts)
            entry[new] = np.arange(len(new)) + len(self.begin)
            self.known.update(zip(distinct[new].tolist(), entry[new].tolist(), strict=True))
            count = np.fromiter(map(len, found), np.int64, len(found))
            self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(count) - count])
            self.count = np.concatenate([self.count, count])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(count.sum()))])
        # Entry 0 holds the end id, which follows the words of every text.
        rows = np.concatenate([row, np.arange(piece.rows)])
        order = np.argsort(rows, kind="stable")
        entries = np.concatenate([entry[back], np.zeros(piece.rows, np.int64)])[order]
        count = self.count[entries]
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(self.begin[entries] - ends + count, count) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends[np.flatnonzero(entries == 0)]])


_tokenizers: dict[int, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, piece_tokens: int, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Token ids of every text followed by ``end_id``, in pieces of at most ``piece_tokens``.

    Only longer texts are cut; their last piece may be shorter. Returns per
    piece ``doc_id, piece, start, length, ids_crc32`` (of the ids as
    little-endian 32-bit numbers) and, with ``keep_ids``, the ``ids``. Null
    counts as empty, which gives one piece holding the end id. Repeated rows
    each give their pieces; other columns are ignored.

    The tokenizer's file is read on the driver and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    check_word_tokenizer(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash((shared.value, end_id))
        if key not in _tokenizers:
            _tokenizers.clear()
            _tokenizers[key] = WordTokenizer(shared.value, end_id)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                ids, bounds = _tokenizers[key].encode(part)
                length = np.diff(bounds)
                count = -(-length // piece_tokens)
                row = np.repeat(np.arange(part.rows), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * piece_tokens
                size = np.minimum(length[row] - start, piece_tokens)
                begin = bounds[row] + start
                data = memoryview(ids.astype("<u4", copy=False)).cast("B")
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + size).tolist(), strict=True)]
                columns = {
                    "doc_id": batch.column("doc_id").take(pa.array(row + part.first)),
                    "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(start),
                    "length": pa.array(size),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
                if keep_ids:
                    offsets = np.concatenate([begin, bounds[-1:]]).astype(np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(pieces, schema)
