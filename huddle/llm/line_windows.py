"""Repeated passages: windows of three consecutive lines that occur more than once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from huddle.llm.tables import documents, plain_ids, separate_texts
from huddle.llm.words import TextSlice, combine, hash_spans, mix, spans, text_slices
from huddle.operators.joins import DEFAULT_BROADCAST_ROWS

WINDOW = 3

# Every stretch of more than this many words that stands earlier in the corpus is found, wherever it starts.
UNSEEN_WORDS = 50

# No line is longer than this many words. A stretch then holds a line end in its first and its last so many
# words, and at least WINDOW whole lines between these two.
LINE_WORDS = UNSEEN_WORDS // (WINDOW + 1)

# So many words of a stretch lie between these two line ends at least.
PASSAGE_WORDS = UNSEEN_WORDS + 1 - 2 * LINE_WORDS

_LINE_BREAK = np.isin(np.arange(256), [0x0A, 0x0D])
_SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?"])


@dataclass
class Lines:
    """Lines of a slice in order: row, byte span, number of words, and whether a sentence or written line ends there."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: np.ndarray
    closed: np.ndarray


def lines(piece: TextSlice) -> Lines:
    """Every line that isn't blank.

    A line ends at a line break, or at the end of a sentence: much text has
    whole paragraphs in one line. Within longer sentences it also ends after
    the word with the least hash of every ``LINE_WORDS`` consecutive words, so
    that equal stretches are cut alike whatever stands around them.
    """
    data = piece.data
    row, start, end = spans(piece)
    if not len(row):
        return Lines(row, start, end, row, row.astype(bool))
    closed = np.append(row[1:] != row[:-1], True) | _SENTENCE_END[data[end - 1]]
    # A break before the first word gives -1, the last word, which closes a line anyway.
    closed[np.searchsorted(end, np.flatnonzero(_LINE_BREAK[data]), "right") - 1] = True
    # The upper half orders words by hash, the lower half puts the later of equal words first. Ends of sentences come before all.
    order = np.where(closed, np.uint64(0), hash_spans(data, start, end) >> np.uint64(32) << np.uint64(32))
    order |= np.arange(len(order), dtype=np.uint64)[::-1]
    places = max(0, len(order) - LINE_WORDS + 1)
    least = order[:places].copy()
    for k in range(1, LINE_WORDS):
        np.minimum(least, order[k : k + places], out=least)
    ends = closed.copy()
    ends[len(order) - 1 - (least & np.uint64(0xFFFFFFFF)).astype(np.int64)] = True
    last = np.flatnonzero(ends)
    first = np.append(0, last[:-1] + 1)
    return Lines(row[last], start[first], end[last], last - first + 1, closed[last])


def passages(runs: list[dict], words: np.ndarray, closed: np.ndarray, least_lines: int = WINDOW, least_words: int = PASSAGE_WORDS) -> np.ndarray:
    """Which lines of a text lie in a repeated passage, from the runs of its repeated windows.

    A run counts if it holds ``least_lines`` whole sentences or written lines, or
    ``least_words`` words: a few short pieces of a sentence may well be equal by chance.
    """
    covered = np.zeros(len(words), bool)
    for run in runs:
        first, last = run["low"], run["high"] + WINDOW
        whole = closed[first:last].sum() - (not closed[max(first - 1, 0) : first].all())
        if whole >= least_lines or words[first:last].sum() >= least_words:
            covered[first:last] = True
    return covered


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch.column("text")):
            found = lines(piece)
            row, hashes = found.row, hash_spans(piece.data, found.start, found.end)
            keys = [combine(values, list(range(WINDOW))) for values in (hashes, mix(hashes + np.uint64(1)))]
            place = np.flatnonzero(row[: len(keys[0])] == row[len(row) - len(keys[0]) :])
            number = place - np.searchsorted(row, row[place])
            ids = batch.column("doc_id").take(pa.array(row[place] + piece.first))
            columns = [ids, pa.array(number), *(pa.array(key[place].view(np.int64)) for key in keys)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "key_a", "key_b"])


def _remove(least_lines: int, least_words: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, removed = [], [], []
            windows = batch.column("windows")
            for piece in text_slices(batch.column("text")):
                found = lines(piece)
                bounds = np.searchsorted(found.row, np.arange(piece.rows + 1))
                for i in range(piece.rows):
                    first, last = piece.offsets[i], piece.offsets[i + 1]
                    own = slice(bounds[i], bounds[i + 1])
                    data, ends = piece.data[first:last], found.end[own] - first
                    covered = passages(windows[piece.first + i].as_py() or [], found.words[own], found.closed[own], least_lines, least_words)
                    if covered.any():
                        # White space goes with the line after it, so that the lines that stay remain apart.
                        edges = np.concatenate([[0], ends[:-1], [len(data)]])
                        data = data[np.repeat(~covered, np.diff(edges))]
                    texts.append(data.tobytes().decode())
                    total.append(len(ends))
                    removed.append(int(covered.sum()))
            columns = [pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "text", "n_lines", "n_removed"])

    return remove


def remove_repeated_lines(docs: DataFrame, least_lines: int = WINDOW, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """Texts without the lines of three-line windows that stood earlier in the corpus.

    The corpus is ordered by ``doc_id`` and line. Of equal windows the first
    stays; the lines that later ones cover, taken together, are removed if they
    hold ``least_lines`` whole sentences or written lines, or ``least_words`` words; with
    ``least_words=0`` every repeated window goes. With the defaults,
    of every stretch of more than ``UNSEEN_WORDS`` words that stood earlier, at
    most ``LINE_WORDS`` words stay at either end. A line is only removed where
    an equal one stands earlier, so every distinct line of the corpus stays at
    least once. Returns ``doc_id, text, n_lines, n_removed`` for every input
    row; long sentences count as several lines. Case and white space around a
    line don't count.

    Texts of fewer than three lines stay as they are; null becomes empty. Rows
    that repeat both an id and a text count as one document and keep their
    lines; rows without an id are left alone. Other columns are ignored.
    """
    docs = separate_texts(docs.select("doc_id", "text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    windows = docs.where("doc_id is not null").mapInArrow(_windows, f"doc_id {kind}, line long, key_a long, key_b long")
    place = F.struct("doc_id", "line")
    repeated = windows.groupBy("key_a", "key_b").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    later = windows.join(repeated, ["key_a", "key_b"]).where(place != F.col("first")).select("doc_id", "line").distinct()
    # Windows that follow each other are one run, so that a document that is all copied takes one row.
    run = F.col("line") - F.row_number().over(W.partitionBy("doc_id").orderBy("line"))
    runs = later.withColumn("run", run).groupBy("doc_id", "run").agg(F.min("line").alias("low"), F.max("line").alias("high")).checkpoint()
    covered = runs.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("windows"))
    covered = F.broadcast(covered) if runs.count() <= DEFAULT_BROADCAST_ROWS else covered
    found = docs.join(covered, "doc_id", "left").mapInArrow(_remove(least_lines, least_words), f"doc_id {kind}, text string, n_lines long, n_removed long")
    return plain_ids(found, "doc_id")


def corpus_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder without repeated passages."""
    return remove_repeated_lines(documents(spark, data_dir))
