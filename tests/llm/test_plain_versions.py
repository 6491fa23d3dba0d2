"""Corpus jobs against plain Python versions, down to their digests, folds and reported columns."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from huddle.llm import exact_copies, language, licenses, packing, quality, toxicity
from huddle.llm.tables import documents
from tests.compare import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def corpus(request, spark):
    folder = data_dir(request.param)
    return folder, {row["doc_id"]: row["text"] or "" for row in documents(spark, folder).select("doc_id", "text").collect()}


def test_exact_copies(spark, corpus):
    folder, texts = corpus
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text) for i, text in texts.items()}
    groups: dict[str, list[int]] = {}
    for i, text in plain.items():
        groups.setdefault(text, []).append(i)
    found = {tuple(row) for row in exact_copies.corpus_copies(spark, folder).collect()}
    own = {text: (min(ids), len(ids)) for text, ids in groups.items()}
    assert found == {(i, *own[text], i == own[text][0], hashlib.sha256(text.encode()).hexdigest()) for i, text in plain.items()}


def test_licence_names(spark, corpus):
    folder, texts = corpus
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for row in licenses.corpus_licenses(spark, folder).collect():
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), texts[row["doc_id"]])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        finds = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if tuple(words[at : at + len(phrase)]) == phrase]
        places, labels = [at for at, _ in finds], {label for _, label in finds}
        expected = (len(words), len(finds), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))
        assert tuple(row)[1:6] == expected
        assert labels <= set(row["labels"].split(",")) | {""} and 0 <= row["score"] <= 1


def test_packed_pieces(spark, corpus):
    folder, texts = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = set()
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected.add((i, piece, start, len(part), zlib.crc32(part.tobytes())))
    packed = packing.packed_corpus(spark, folder).toPandas()
    assert {tuple(row) for row in packed[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False)} == expected
    assert packed.groupby("sequence_id")["length"].sum().max() <= 4096


@pytest.mark.parametrize("job,fold,folds", [(toxicity.corpus_toxicity, 0, 5), (language.corpus_languages, 2, 4), (quality.corpus_quality, 1, 3)])
def test_held_out_folds(spark, job, fold, folds):
    found = job(spark, data_dir("sf0.001")).select("doc_id", "held_out", "score").collect()
    assert all(row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % folds == fold) and 0 <= row["score"] <= 1 for row in found)


def plain_best_fit(lengths, capacity, weights=(1.0, 0.1, 0.1)):
    """Bins tried one at a time: of those with room, the one left with the smallest weighted norm."""
    limits = capacity.limits()
    bins, chosen = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        size = np.array([lengths[i], 1, lengths[i] ** 2]) / limits
        costs = [(round(float((room - size) ** 2 @ np.array(weights)), 12), k) for k, room in enumerate(bins) if (room - size >= -1e-12).all()]
        k = min(costs)[1] if costs else len(bins)
        if not costs:
            bins.append(np.ones(3))
        bins[k] = bins[k] - size
        chosen[i] = k
    return [chosen[i] for i in range(len(lengths))]


def test_best_fit_takes_the_same_bins():
    rng = random.Random(3)
    for limits in ((100, None, None), (100, 4, None), (100, 4, 5000)):
        capacity = packing.Capacity(*limits)
        for _ in range(20):
            lengths = np.array([rng.randint(1, capacity.longest_piece()) for _ in range(rng.randint(0, 50))], np.int64)
            assert packing.best_fit(lengths, capacity)[0].tolist() == plain_best_fit(lengths.tolist(), capacity)


def test_coordinate_descent_reaches_the_least_loss():
    """No small step in any direction lowers the hinge loss plus half the squared weights by more than a little."""
    rng = np.random.default_rng(4)
    lists = [np.unique(rng.integers(0, 12, 5)) for _ in range(80)]
    rows = quality.GramLists(np.concatenate(lists), np.concatenate([[0], np.cumsum([len(part) for part in lists])]))
    signs, scale, cost = np.where([0 in part or 3 in part for part in lists], 1.0, -1.0), rng.normal(1, 0.3, 12), np.full(80, 0.7)
    weights, bias = quality.descend(rows, np.arange(80), scale, signs, cost, epochs=3000)

    def loss(weights, bias):
        margins = np.array([weights[row] @ values + bias for row, values in (quality.unit_row(rows, i, scale) for i in range(80))])
        return 0.5 * (weights @ weights + bias**2) + cost @ np.maximum(0, 1 - signs * margins)

    least = loss(weights, bias)
    for _ in range(300):
        step = rng.normal(0, rng.choice([0.01, 0.1, 1]), 13)
        assert loss(weights + step[:12], bias + step[12]) >= least - 0.02
