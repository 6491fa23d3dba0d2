"""Language of texts by cross-parsing against sample texts of each language.

A text is cut into phrases, each the longest that occurs anywhere in a
language's sample. Text in that language needs few, long phrases. A suffix
automaton of the sample finds every longest match in one step per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from huddle.llm.tables import documents, held_out
from huddle.llm.words import LOWER, TextSlice, text_slices
from huddle.operators.joins import bounded_broadcast

# Text that a language's automaton is built from, in bytes, and documents that it is chosen from.
SAMPLE_BYTES, SAMPLE_DOCUMENTS = 36_000, 400
# The automata of all languages together; with many languages each gets a shorter sample.
TABLE_BYTES = 128_000_000
FOLD, FOLDS = 2, 4
UNKNOWN = "und"
# Texts are parsed in stretches of so many bytes, all stretches side by side.
STRETCH = 256

_LETTER = np.zeros(256, bool)
_LETTER[0x61:0x7B] = _LETTER[0x41:0x5B] = _LETTER[0x80:] = True


@dataclass
class LanguageModel:
    """Automata of all languages in one table of ``next state`` by state and byte code; state 0 means no match."""

    names: list[str]
    codes: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    phrase_cost: np.ndarray


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``, from state 0."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for code in text:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
        last = state
    return moves


def squeezed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes with each run of non-letters as a single space, and the new offsets of the texts."""
    letters = np.where(_LETTER[data], LOWER[data], 0x20)
    keep = letters != 0x20
    keep[1:] |= letters[:-1] != 0x20
    kept = np.concatenate([[0], np.cumsum(keep)])
    return letters[keep], kept[offsets]


def choose_texts(texts: list[np.ndarray], room: int) -> np.ndarray:
    """Whole texts in the given order, each as long as the rest of ``room`` allows; the shortest if none fits."""
    chosen, left = [], room
    for text in texts:
        if len(text) <= left:
            chosen.append(text)
            left -= len(text)
    return np.concatenate(chosen or [min(texts, key=len)])


def fit_languages(examples: DataFrame, sample_bytes: int = SAMPLE_BYTES, sample_documents: int = SAMPLE_DOCUMENTS, table_bytes: int = TABLE_BYTES) -> LanguageModel:
    """Fit automata to ``examples`` of ``doc_id``, ``text`` and a non-null ``lang``.

    Per language at most ``sample_documents`` random documents are looked at, of those that are no
    longer than a tenth of ``sample_bytes`` if there are enough. Whole texts are taken until they
    fill ``sample_bytes``. All automata together take about ``table_bytes`` at most, whatever the
    corpus and however many languages it has. Without examples no language is known.
    """
    short = F.octet_length("text") * 10 <= sample_bytes
    counts = examples.groupBy("lang").agg(F.count_if(short).alias("short"), F.count("*").alias("total"))
    # Few short texts: long ones are looked at too.
    enough = F.col("short") >= F.least(F.lit(sample_documents), F.ceil(F.col("total") / 10))
    lot = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
    pool = F.when(enough, F.col("short")).otherwise(F.col("total"))
    sample = (
        examples.join(bounded_broadcast(counts), "lang")
        .where(short | ~enough)
        .where(lot * pool <= 2_000_000 * sample_documents)
        .select("lang", lot.alias("lot"), "text")
        .withColumn("place", F.row_number().over(W.partitionBy("lang").orderBy("lot", F.octet_length("text"), "text")))
        .where(F.col("place") <= sample_documents)
        # Shortened by the driver's budget for texts before they are sent.
        .withColumn("filled", F.sum(F.octet_length("text")).over(W.partitionBy("lang").orderBy("place")))
        .where((F.col("filled") <= 2 * sample_bytes) | (F.col("place") == 1))
        .select("lang", "place", "text")
        .toPandas()
        .sort_values(["lang", "place"])
    )
    found = {}
    for name, rows in sample.groupby("lang"):
        pieces = [np.frombuffer(f" {text} ".encode(), np.uint8) for text in rows["text"]]
        found[name] = [squeezed(data, np.array([0, len(data)]))[0] for data in pieces]
    used = np.unique(np.concatenate([np.zeros(0, np.uint8), *(text for texts in found.values() for text in texts)]))
    codes = np.zeros(256, np.int32)
    codes[used] = np.arange(1, len(used) + 1)
    # An automaton has at most two states a byte, and a state one number for each byte value in use.
    room = min(sample_bytes, table_bytes // (8 * (len(used) + 1) * max(len(found), 1)))
    texts = {name: choose_texts(pieces, room) for name, pieces in found.items()}
    automata = [suffix_automaton(codes[text].tolist()) for text in texts.values()]
    roots = np.cumsum([1, *map(len, automata)])
    table = np.zeros((roots[-1], len(used) + 1), np.int32)
    for root, moves in zip(roots, automata, strict=False):
        for state, move in enumerate(moves):
            table[root + state, list(move)] = np.fromiter(move.values(), np.int32, len(move)) + root
    cost = np.array([np.log(len(text)) for text in texts.values()])
    return LanguageModel(list(texts), codes, table, roots[:-1].astype(np.int32), cost)


def phrases(piece: TextSlice, model: LanguageModel) -> np.ndarray:
    """Number of phrases that each text needs in each language."""
    data, offsets = squeezed(piece.data, piece.offsets)
    codes = model.codes[data]
    count = -(-np.diff(offsets) // STRETCH)
    row = np.repeat(np.arange(piece.rows), count)
    start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * STRETCH
    length = np.minimum(offsets[row + 1] - start, STRETCH)
    order = np.argsort(-length, kind="stable")
    row, start, length = row[order], start[order], length[order]
    active = np.searchsorted(-length, -np.arange(STRETCH), "left")
    width, flat = model.table.shape[1], model.table.ravel()
    root = model.roots[:, None]
    state = np.repeat(root, len(row), 1)
    needed = np.ones((len(model.names), len(row)), np.int32)
    for step in range(STRETCH):
        live = active[step]
        if not live:
            break
        code = codes[start[:live] + step]
        following = flat[state[:, :live] * width + code]
        ended = following == 0
        needed[:, :live] += ended
        again = flat[root * width + code]
        state[:, :live] = np.where(ended, np.where(again == 0, root, again), following)
    return np.stack([np.bincount(row, part, piece.rows) for part in needed], 1)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text.

    The language with the lowest cost wins, which is the number of phrases
    times the logarithm of the sample's length; of equal ones the first by
    name. ``score`` is its share among all languages when costs are taken as
    code lengths. A null text or one without letters is ``und`` with score 0,
    as is every text of a model without languages. Repeated rows are judged
    alike, other columns ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.names, UNKNOWN], object)
        for batch in batches:
            found, scores = [], []
            for piece in text_slices(batch.column("text")):
                lettered = np.array([has_letter(piece.data[a:b]) for a, b in zip(piece.offsets[:-1], piece.offsets[1:], strict=True)])
                if not model.names:
                    lettered[:] = False
                best, score = np.full(piece.rows, -1), np.zeros(piece.rows)
                if lettered.any():
                    cost = phrases(piece, model) * model.phrase_cost
                    best = np.where(lettered, cost.argmin(1), -1)
                    score = np.where(lettered, 1 / np.exp(np.maximum(cost.min(1, keepdims=True) - cost, -700)).sum(1), 0)
                found.append(names[best])
                scores.append(score)
            columns = [pa.array(np.concatenate(found or [[]]), pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def has_letter(data: np.ndarray) -> bool:
    """Whether UTF-8 bytes hold a letter of any script."""
    if (_LETTER[data] & (data < 0x80)).any():
        return True
    return bool((data >= 0x80).any()) and any(map(str.isalpha, data.tobytes().decode()))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, learnt from those outside the held-out fold."""
    docs = documents(spark, data_dir)
    hidden = held_out(F.col("doc_id"), FOLD, FOLDS)
    model = fit_languages(docs.where(~hidden & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    return predict_languages(docs, model).select("doc_id", hidden.alias("held_out"), "lang_pred", "score")
