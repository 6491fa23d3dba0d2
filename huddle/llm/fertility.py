"""Quality rules from tokeniser fertility: how a public vocabulary breaks up a text.

Ordinary writing in a language gives a steady number of letters and digits per token, few
characters that the vocabulary can only spell in bytes, and a wide choice of tokens.
Text that lies far outside what is usual for its language or script is rejected.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from huddle.llm.tables import documents
from huddle.llm.tokenized import WordTokenizer
from huddle.llm.words import WHITESPACE, TextSlice, combine, hash_spans, mix, spans, text_slices
from huddle.operators.joins import bounded_broadcast

# Texts with fewer words, or with a larger share of words in repeated three-word windows, fail outright.
LEAST_WORDS, REPEATED_PERCENT = 50, 50

SYMBOLS = "#*$%&|<>"

# How far a measure may lie beyond the middle half of its language's texts: so many times that half's
# width, and at least so much (the first two as shares of the median, the last as it is).
REACH = 2.0
LEAST_ROOM = {"chars_per_token": 0.15, "token_entropy": 0.15, "fallback_share": 0.05}

# Scripts by the first byte of a letter's UTF-8 form, each up to the next one's start.
SCRIPTS = {
    0x00: "latin", 0xCD: "greek", 0xD0: "cyrillic", 0xD4: "armenian", 0xD6: "hebrew", 0xD8: "arabic",
    0xE0: "indic", 0xE1: "other", 0xE3: "han", 0xEA: "hangul", 0xEE: "other",
}

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_SCRIPT = np.searchsorted(list(SCRIPTS), np.arange(256), "right") - 1
_LETTER = np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = _LETTER[0xC3:] = True
# Punctuation and signs of all scripts.
_LETTER[0xE2] = False
_WRITTEN = _LETTER.copy()
_WRITTEN[0x30:0x3A] = True


class PieceTokenizer(WordTokenizer):
    """Encodes each word by itself with a vocabulary that spells unknown characters in bytes."""

    def __init__(self, model: bytes):
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.size = self.pieces.get_piece_size()
        self.in_bytes = np.array([self.pieces.is_byte(i) for i in range(self.size)] + [False])
        self.end_id = self.size
        self.clear()

    def units(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        row, start, end = spans(piece)
        return row, start, end, hash_spans(piece.data, start, end, lower=False)

    def new_words(self, texts: list[str]) -> list[list[int]]:
        return self.pieces.encode(texts, num_threads=1) if texts else []


def _per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs more than once, and whether an equal one stands before it."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    often[order[1:][same]] = often[order[:-1][same]] = True
    return often, later


def repeated_words(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Words of each text that lie in a three-word window which the text holds twice or more."""
    windows = combine(hashes, [0, 1, 2])
    places = np.flatnonzero(row[: len(windows)] == row[len(row) - len(windows) :])
    often, _ = _repeats(mix(windows[places] + row[places].astype(np.uint64)))
    covered = np.zeros(len(row), bool)
    for k in range(3):
        covered[places[often] + k] = True
    return np.bincount(row[covered], minlength=rows)


def repeated_lines(piece: TextSlice) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    row, start, end = spans(piece, np.arange(256) == 0x0A)
    words = np.concatenate([[0], np.cumsum(~WHITESPACE[piece.data])])
    filled = words[end] > words[start]
    row, start, end = row[filled], start[filled], end[filled]
    _, later = _repeats(mix(hash_spans(piece.data, start, end, lower=False) + row.astype(np.uint64)))
    return np.bincount(row[later], minlength=piece.rows)


def token_measures(ids: np.ndarray, bounds: np.ndarray, in_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of each text, those that spell a byte, and the entropy in bits of its choice of tokens.

    ``bounds`` are the texts' places in ``ids``; the last id of each is its end mark and doesn't count.
    """
    count = np.diff(bounds) - 1
    real = np.ones(len(ids), bool)
    real[bounds[1:] - 1] = False
    ids, row = ids[real], np.repeat(np.arange(len(count)), count)
    pairs, times = np.unique(row * len(in_bytes) + ids, return_counts=True)
    owner = pairs // len(in_bytes)
    share = times / count[owner]
    return count, np.bincount(row[in_bytes[ids]], minlength=len(count)), np.bincount(owner, -share * np.log2(share), len(count))


def measure_slice(piece: TextSlice, tokenizer: PieceTokenizer) -> dict[str, pa.Array]:
    """All measures of the texts of one slice."""
    row, start, end = spans(piece)
    letters = (piece.data & 0xC0) != 0x80
    tokens, in_bytes, entropy = token_measures(*tokenizer.encode(piece), tokenizer.in_bytes)
    chars = _per_row(letters & ~WHITESPACE[piece.data], piece.offsets)
    place = np.flatnonzero(_LETTER[piece.data])
    owner = np.searchsorted(piece.offsets, place, "right") - 1
    scripts = np.bincount(owner * len(SCRIPTS) + _SCRIPT[piece.data[place]], minlength=piece.rows * len(SCRIPTS))
    scripts = scripts.reshape(piece.rows, len(SCRIPTS))
    names = np.where(scripts.any(1), np.array(list(SCRIPTS.values()))[scripts.argmax(1)], "none")
    some = np.maximum(tokens, 1)
    # Signs take tokens but aren't counted as characters, so that words mixed with them stand out.
    written = _per_row(_WRITTEN[piece.data], piece.offsets)
    return {
        "n_words": pa.array(np.bincount(row, minlength=piece.rows)),
        "word_chars": pa.array(chars),
        "n_symbols": pa.array(_per_row(_SYMBOL[piece.data], piece.offsets)),
        "n_dup_lines": pa.array(repeated_lines(piece)),
        "n_repeat_words": pa.array(repeated_words(row, hash_spans(piece.data, start, end, lower=False), piece.rows)),
        "script": pa.array(names.tolist(), pa.string()),
        "n_tokens": pa.array(tokens),
        "chars_per_token": pa.array(written / some),
        "fallback_share": pa.array(in_bytes / some),
        "token_entropy": pa.array(np.abs(entropy), pa.float64()),
    }


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    "n_tokens long, chars_per_token double, fallback_share double, token_entropy double"
)

_tokenizers: dict[int, PieceTokenizer] = {}


def measure_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``lang`` (null where ``docs`` has none) and the measures of every whole text.

    ``tokenizer_file`` is a sentencepiece model; the driver reads it and sends it to the tasks. Null
    counts as empty; a text without words has zeros and the script ``none``. Other columns are ignored.
    """
    with open(tokenizer_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _tokenizers:
            _tokenizers.clear()
            _tokenizers[key] = PieceTokenizer(shared.value)
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                own = batch.slice(piece.first, piece.rows)
                columns = {"doc_id": own.column("doc_id"), "lang": own.column("lang")} | measure_slice(piece, _tokenizers[key])
                yield pa.RecordBatch.from_pydict(columns)

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.select("doc_id", "text", lang.alias("lang")).mapInArrow(measure, f"doc_id {kind}, lang string, {MEASURES}")


def base_failed():
    """Whether a text is too short or repeats itself too much, whatever its tokens."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))


def fit_bands(measured: DataFrame, reach: float = REACH) -> DataFrame:
    """Per ``band`` (a language or script) the lowest and highest accepted value of each measure.

    The middle half of a band's texts sets its width, so neither a minority of bad texts nor a text
    with very many copies moves the limits by much.
    """
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name) for name in LEAST_ROOM]
    found = measured.groupBy("band").agg(*quartiles)
    limits = []
    for name, least in LEAST_ROOM.items():
        low, median, high = (F.col(name)[k] for k in range(3))
        room = F.greatest(reach * (high - low), F.lit(least) if name == "fallback_share" else least * median)
        limits += [(low - room).alias(f"{name}_low"), (high + room).alias(f"{name}_high")]
    return found.select("band", *limits)


def apply_rules(docs: DataFrame, tokenizer_file: str, reach: float = REACH) -> DataFrame:
    """Measure every text and say whether it is ``kept``.

    A text fails if it has fewer than ``LEAST_WORDS`` words or more than ``REPEATED_PERCENT`` percent of
    them in repeated windows (``base_failed``), or if a token measure lies outside the bands of its
    language, or of its script where ``lang`` is null. Bands are fitted on all texts that pass the
    first two rules. Repeated rows are judged alike; null and empty texts fail.
    """
    measured = measure_texts(docs, tokenizer_file).withColumns({"base_failed": base_failed(), "band": F.coalesce("lang", "script")})
    measured = measured.checkpoint()
    bands = bounded_broadcast(fit_bands(measured.where("not base_failed"), reach))
    inside = ~F.col("base_failed")
    for name in LEAST_ROOM:
        inside &= F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    return measured.join(bands, "band", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(inside, F.lit(False)).alias("kept"), "band", "n_tokens", *LEAST_ROOM,
    )


def default_vocabulary() -> str:
    """The vocabulary with byte fallback in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def corpus_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rules to all documents of a data folder."""
    return apply_rules(documents(spark, data_dir), default_vocabulary())
