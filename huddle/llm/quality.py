"""Text quality by naive Bayes support vectors (NBSVM).

Documents become indicators of their n-grams, each scaled by the log ratio of
how often good and bad training documents hold it. A linear model with hinge
loss is fitted to these by dual coordinate descent, and its margin is turned
into a probability on training documents that the fit didn't see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.calibration import fit_logistic, probability
from huddle.llm.tables import documents, held_out, labelled, without
from huddle.llm.words import TextSlice, combine, hashed_words, text_slices

# Number of hashed n-grams that a model tells apart.
FEATURES = 1 << 20
# Labelled documents a model is fitted on; of more, a random share of about this size is taken.
TRAINING_DOCUMENTS = 8000
FOLD, FOLDS = 1, 3


@dataclass
class QualityModel:
    """Per n-gram the naive Bayes log ratio and the linear weight; then slope and intercept of the probability."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: np.ndarray


def word_shapes(piece: TextSlice, words) -> np.ndarray:
    """A number for how each word looks: case, length, closing symbols, and whether it repeats the word before."""
    first, last = piece.data[words.start], piece.data[words.end - 1]
    before_last = piece.data[np.maximum(words.end - 2, words.start)]
    upper = ((piece.data >= 0x41) & (piece.data <= 0x5A)).astype(np.int64)
    uppers = np.concatenate([[0], np.cumsum(upper)])
    capitals = uppers[words.end] - uppers[words.start]
    length = np.searchsorted([2, 4, 7, 13, 25], words.end - words.start)
    again = np.zeros(len(words.hash), np.int64)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    symbol = np.where(last < 0x80, last, 0x80) * ~((last >= 0x61) & (last <= 0x7A))
    doubled = (last == before_last) & (words.end - words.start > 1) & (symbol > 0)
    opening = np.searchsorted([0x30, 0x3A, 0x41, 0x5B, 0x61, 0x7B, 0x80], first)
    return ((((again * 2 + doubled) * 3 + np.minimum(capitals, 2)) * 8 + opening) * 8 + length) * 256 + symbol


def grams(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, n-gram) pairs: one and two words, and one to three word shapes."""
    words = hashed_words(piece)
    shapes = word_shapes(piece, words).astype(np.uint64) + np.uint64(1 << 40)
    keys = []
    for values, size in ((words.hash, 1), (words.hash, 2), (shapes, 1), (shapes, 2), (shapes, 3)):
        found = combine(values, list(range(size))) if size > 1 or values is shapes else values
        row = words.row[: len(found)]
        inside = row == words.row[size - 1 :]
        keys.append((row[inside].astype(np.int64) << 20) | (found[inside] >> np.uint64(44)).astype(np.int64))
    pairs = np.concatenate(keys)
    pairs.sort()
    pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])] if len(pairs) else pairs
    return pairs >> 20, pairs & (FEATURES - 1)


def _training_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch.column("text")):
            row, gram = grams(piece)
            bounds = np.searchsorted(row, np.arange(piece.rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(bounds, gram.astype(np.int32))
            labels = batch.column("label").slice(piece.first, piece.rows)
            yield pa.RecordBatch.from_arrays([labels, lists], ["label", "grams"])


@dataclass
class GramLists:
    """The n-grams of many documents in one array: those of document ``i`` lie between ``bounds[i]`` and ``bounds[i + 1]``."""

    grams: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, i: int) -> np.ndarray:
        return self.grams[self.bounds[i] : self.bounds[i + 1]]


def unit_row(rows: GramLists, i: int, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of a document and their scaled values, of length 1 together."""
    values = scale[rows[i]]
    return rows[i], values / max(float(np.linalg.norm(values)), 1e-9)


def descend(rows: GramLists, chosen: np.ndarray, scale: np.ndarray, signs: np.ndarray, cost: np.ndarray, epochs: int = 12, seed: int = 7):
    """Hinge-loss weights and bias by dual coordinate descent over the ``chosen`` documents.

    One dual variable per document is moved to its best value in turn, kept
    between 0 and the document's ``cost``.
    """
    weights, bias = np.zeros(len(scale)), 0.0
    duals = np.zeros(len(chosen))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for k in order.permutation(len(chosen)):
            row, values = unit_row(rows, chosen[k], scale)
            slope = signs[k] * (weights[row] @ values + bias) - 1
            dual = min(max(duals[k] - slope / 2, 0.0), cost[k])
            if dual != duals[k]:
                step = (dual - duals[k]) * signs[k]
                weights[row] += step * values
                bias += step
                moved = max(moved, abs(step))
                duals[k] = dual
        if moved < 1e-3:
            break
    return weights, bias


def fit_quality(examples: DataFrame, documents_used: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit a model to ``examples`` of ``text`` and ``label`` (1 is good, 0 is bad).

    At most about ``documents_used`` examples are drawn at random, so the fit
    takes the same memory at any corpus size. Without examples of both labels
    every text scores the share of good examples (one half without any).
    """
    total = examples.select("label").count()
    share = min(1.0, documents_used / max(total, 1))
    drawn = examples.where((F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)) | F.lit(share == 1.0))
    table = drawn.select("text", "label").mapInArrow(_training_grams, "label int, grams array<int>").toArrow()
    labels = table["label"].to_numpy().astype(np.int64)
    lists = table["grams"].combine_chunks()
    del table
    rows = GramLists(lists.values.to_numpy(), lists.offsets.to_numpy())
    if len(np.unique(labels)) < 2:
        level = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, np.array([0.0, np.log(level / (1 - level))]))
    order = np.random.default_rng(11).permutation(len(labels))
    fitted, checked = order[len(order) // 5 :], order[: len(order) // 5]
    if len(np.unique(labels[fitted])) < 2 or len(np.unique(labels[checked])) < 2:
        fitted = checked = order
    counts = [np.ones(FEATURES), np.ones(FEATURES)]
    for i in fitted:
        counts[labels[i]][rows[i]] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    share_good = labels[fitted].mean()
    cost = np.where(labels[fitted] == 1, 0.5 / share_good, 0.5 / (1 - share_good))
    weights, bias = descend(rows, fitted, ratios, 2.0 * labels[fitted] - 1, cost)
    margins = np.array([weights[row] @ values + bias for row, values in (unit_row(rows, i, ratios) for i in checked)])
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias, fit_logistic(margins[:, None], labels[checked]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score``: the probability that each whole text is good.

    Null counts as empty; an empty text has no n-grams and scores by the
    model's bias alone. Repeated rows are scored alike, other columns ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        product, squares = model.ratios * model.weights, model.ratios**2
        for batch in batches:
            scores = []
            for piece in text_slices(batch.column("text")):
                row, gram = grams(piece)
                length = np.sqrt(np.bincount(row, squares[gram], piece.rows))
                margin = np.bincount(row, product[gram], piece.rows) / np.maximum(length, 1e-9) + model.bias
                scores.append(probability(margin * model.calibration[0] + model.calibration[1]))
            found = pa.array(np.concatenate(scores) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labelled ones outside the held-out fold."""
    model = fit_quality(labelled(spark, data_dir, "quality", FOLD, FOLDS))
    return score_quality(documents(spark, data_dir), model).select(
        "doc_id", held_out(F.col("doc_id"), FOLD, FOLDS).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_low_quality(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """``docs`` less those that score below ``least``."""
    return without(docs, score_quality(docs, model).where(F.col("score") < least))
