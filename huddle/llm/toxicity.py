"""Toxic passages as maximum-scoring segments of token log-odds.

Every word, or else its stem, has a log-odds weight for standing in toxic
rather than clean texts. A linear scan finds the stretches whose weights add up
most. How surprising the best sums are in a clean text of that length follows
an extreme-value distribution, which makes long and short texts comparable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.calibration import fit_logistic, probability
from huddle.llm.tables import documents, held_out, labelled
from huddle.llm.words import NOT_ALPHANUMERIC, TextSlice, hash_spans, hashed_words, text_slices

# Labelled documents a model is fitted on; of more, a random share of about this size is taken.
TRAINING_DOCUMENTS = 20_000
FOLD, FOLDS = 0, 5
# Hashed words, and as many stems of each length.
SLOTS = 1 << 20
# Bytes of the stems that stand in for words too rare to have a weight.
STEMS = (6, 4)
# Strength of the Dirichlet prior in texts, and standard errors from which a weight counts.
PRIOR_TEXTS, LEAST_DEVIATION = 2.0, 2.5
# What a word without a weight takes off a passage.
DRIFT = 0.25


@dataclass
class ToxicityModel:
    """Word and stem weights, the extreme-value parameters of clean texts, and the calibration."""

    weights: np.ndarray
    decay: float
    scale: float
    calibration: np.ndarray


def slots(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Row of each word, and its slot in the word table and in each stem table."""
    words = hashed_words(piece, NOT_ALPHANUMERIC)
    stems = [hash_spans(piece.data, words.start, np.minimum(words.end, words.start + size)) for size in STEMS]
    return words.row, np.stack([h >> np.uint64(44) for h in (words.hash, *stems)]).astype(np.int64)


def log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-odds that a toxic rather than a clean text holds each word, 0 where the counts don't settle the sign.

    ``toxic`` and ``clean`` count the texts that hold it. Both get a Dirichlet
    prior with the share of all texts that do, so rare words need more proof.
    """
    share = (toxic + clean) / max(n_toxic + n_clean, 1)
    with_word, without_word = PRIOR_TEXTS * share + 0.5, PRIOR_TEXTS * (1 - share) + 0.5
    a, b = toxic + with_word, clean + with_word
    odds = np.log(a / (n_toxic - toxic + without_word)) - np.log(b / (n_clean - clean + without_word))
    return np.where(np.abs(odds) >= LEAST_DEVIATION * np.sqrt(1 / a + 1 / b), odds, 0.0)


def word_scores(weights: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """Weight of each word, or of its longest stem that has one, less the drift."""
    score = weights[0][slot[0]]
    for table, place in zip(weights[1:], slot[1:], strict=True):
        score = np.where(score == 0, table[place], score)
    return score - DRIFT


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, sum)``, disjoint and in order, in linear time.

    A segment is maximal when no longer one around it scores more and no part
    of it scores as much.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    # Per segment: start, end, sum before it, sum after it, and the nearest earlier segment that begins at a lower sum.
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, low, high = at, float(total[at]), float(total[at + 1])
        while True:
            before = len(found) - 1
            while before >= 0 and found[before][2] >= low:
                before = found[before][4]
            if before < 0 or found[before][3] >= high:
                break
            start, low = found[before][0], found[before][2]
            del found[before:]
        found.append((start, at + 1, low, high, before))
    return [(start, end, high - low) for start, end, low, high, _ in found]


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch.column("text")):
            row, slot = slots(piece)
            for table in range(len(slot)):
                pairs = np.unique(row * SLOTS + slot[table])
                bounds = np.searchsorted(pairs, np.arange(piece.rows + 1) * SLOTS).astype(np.int32)
                lists = pa.ListArray.from_arrays(bounds, (pairs % SLOTS).astype(np.int32))
                labels = batch.column("label").slice(piece.first, piece.rows)
                yield pa.RecordBatch.from_arrays([labels, pa.array([table] * piece.rows, pa.int32()), lists], ["label", "level", "slots"])


def _evidence(shared):
    """Per document the surprise of its best passage, that of all significant ones together, and their place."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            best, total, spans = [], [], []
            for piece in text_slices(batch.column("text")):
                row, slot = slots(piece)
                scores = word_scores(model.weights, slot)
                bounds = np.searchsorted(row, np.arange(piece.rows + 1))
                for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    level = np.log(model.scale * max(last - first, 1))
                    passages = [(model.decay * s - level, a, b) for a, b, s in maximal_segments(scores[first:last])]
                    passages = [p for p in passages if p[0] > 0]
                    best.append(max((p[0] for p in passages), default=0.0))
                    total.append(sum(p[0] for p in passages))
                    spans.append([{"first_word": a, "end_word": b, "surprise": s} for s, a, b in passages])
            kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("surprise", pa.float64())]))
            columns = [pa.array(best, pa.float64()), pa.array(total, pa.float64()), pa.array(spans, kind)]
            rest = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), *columns], [*rest, "best", "total", "passages"])

    return measure


EVIDENCE = "best double, total double, passages array<struct<first_word: bigint, end_word: bigint, surprise: double>>"


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The rate at which clean texts reach higher sums ever more rarely: where the mean of exp(rate * score) is 1."""
    low, high = 1e-3, 4.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(middle * scores) < 1 else (low, middle)
    return low


def fit_toxicity(examples: DataFrame, documents_used: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model to ``examples`` of ``doc_id``, ``text`` and ``label`` (1 is toxic).

    At most about ``documents_used`` examples are drawn at random. Two thirds
    give the weights; the others give the extreme-value scale and the
    probability. Without examples of both labels no word has a weight.
    """
    total = examples.select("label").count()
    share = min(1.0, documents_used / max(total, 1))
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(3_000_000))
    weighing = examples.where(lot < int(share * 2_000_000)).select("text", "label")
    checking = examples.where((lot >= 2_000_000) & (lot < int(2_000_000 + share * 1_000_000))).select("text", "label")
    table = weighing.mapInArrow(_samples, "label int, level int, slots array<int>").toArrow()
    labels, levels = table["label"].to_numpy(), table["level"].to_numpy()
    counts = np.zeros((2, 1 + len(STEMS), SLOTS))
    for label, level, row in zip(labels, levels, table["slots"].combine_chunks() if len(table) else [], strict=True):
        counts[int(label > 0), level][np.asarray(row.values)] += 1
    known = len(np.unique(labels)) == 2
    texts = [int(((labels > 0) == toxic)[levels == 0].sum()) for toxic in (True, False)]
    weights = np.stack([log_odds(counts[1, k], counts[0, k], *texts) if known else np.zeros(SLOTS) for k in range(1 + len(STEMS))])
    clean = counts[0, 0] / max(counts[0, 0].sum(), 1)
    model = ToxicityModel(weights.astype(np.float32), _decay(weights[0] - DRIFT, clean), 1e-9, np.zeros(3))
    context = examples.sparkSession.sparkContext
    measured = checking.withColumn("n", F.greatest(F.size(F.split("text", r"\W+")), F.lit(1)))
    seen = measured.mapInArrow(_evidence(context.broadcast(model)), f"label int, n int, {EVIDENCE}").select("label", "n", "best").toPandas()
    # With the scale near 0 the surprise is the plain sum plus a constant; its mean over clean texts fits the scale.
    sums = seen["best"] + np.log(1e-9 * seen["n"])
    usual = (sums - np.log(seen["n"]))[(seen["label"] == 0) & (seen["best"] > 0)]
    scale = float(np.exp(usual.mean() - np.euler_gamma)) if len(usual) else 1.0
    model = replace(model, scale=max(scale, 1e-6))
    seen = checking.mapInArrow(_evidence(context.broadcast(model)), f"label int, {EVIDENCE}").select("label", "best", "total").toPandas()
    if seen["label"].nunique() < 2:
        level = ((labels > 0).sum() + 1) / (len(labels) + 2)
        return replace(model, calibration=np.array([1.0, 0.0, np.log(level / (1 - level))]))
    return replace(model, calibration=fit_logistic(np.log1p(seen[["best", "total"]].to_numpy()), seen["label"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, passages``: the probability that each whole text is toxic, and its significant passages.

    Passages are given by word, from 0, with their surprise in a clean text of
    that length. Null counts as empty; a text without words has no passage and
    scores lowest. Repeated rows are scored alike, other columns ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(_evidence(docs.sparkSession.sparkContext.broadcast(model)), f"doc_id {kind}, {EVIDENCE}")
    best, total, level = (F.lit(float(value)) for value in model.calibration)
    logit = F.log1p("best") * best + F.log1p("total") * total + level
    return found.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"), "passages")


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones outside the held-out fold."""
    model = fit_toxicity(labelled(spark, data_dir, "toxic", FOLD, FOLDS))
    return score_toxicity(documents(spark, data_dir), model).select(
        "doc_id", held_out(F.col("doc_id"), FOLD, FOLDS).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )
