"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from huddle.llm import ranked_search
from huddle.llm.ranked_search import Block, common_pairs, search, search_block
from tests.llm.corpora import ODD, sentence, texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))


def scan(docs: list[tuple], queries: list[tuple], best: int) -> set[tuple]:
    """The same ranking from whole numbers, one document at a time."""
    held = [(i, terms(text)) for i, text in docs if i is not None]
    filled, words = sum(bool(found) for _, found in held), sum(found.total() for _, found in held)
    df = Counter(term for _, found in held for term in found)
    rows = set()
    for key, query in queries:
        scored = []
        for i, found in held:
            m = 50 + 50 * found.total() * filled // max(words, 1)
            score = 0
            for term in terms(query).keys() & found.keys():
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * df[term] + 1)))
                score += weight * (1_000_000_000 * found[term] // (1000 * found[term] + 20 * m))
            if score > 0:
                scored.append((-score, i))
        rows |= {(key, k + 1, i, -score) for k, (score, i) in enumerate(sorted(scored)[:best])}
    return rows


def found_rows(spark, docs, queries, best):
    items = spark.createDataFrame(queries, "item_id long, text string")
    return {tuple(row) for row in search(texts(spark, docs), items, best=best).collect()}


@pytest.mark.parametrize("block_bytes", [500, 1 << 22])
def test_ranking_equals_a_full_scan(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    docs = [(i, sentence(rng, rng.randint(0, 60))) for i in range(300)] + ODD
    docs += [(1000 + i, docs[3][1]) for i in range(20)]  # copies, which tie
    queries = [(i, sentence(rng, rng.randint(1, 12))) for i in range(15)] + [(90, None), (91, ""), (92, "unheard-of"), (93, "名前 É é ONE")]
    assert found_rows(spark, docs, queries, 7) == scan(docs, queries, 7)


def test_queries_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_CHARACTERS", 40)
    rng = random.Random(6)
    docs, queries = [(i, sentence(rng, 20)) for i in range(40)], [(i, sentence(rng, 4)) for i in range(8)]
    assert found_rows(spark, docs, queries, 3) == scan(docs, queries, 3)


def test_without_documents_or_queries(spark):
    assert found_rows(spark, [], [(1, "one two")], 5) == set()
    assert found_rows(spark, ODD, [], 5) == set()


def test_pairs_that_never_peak_together_skip_lists():
    """Two common terms that no document holds both of bound each other, so neither list brings candidates."""
    half = np.arange(50)
    lists = {0: (half, np.full(50, 10)), 1: (half + 50, np.full(50, 10)), 2: (np.array([3]), np.array([15]))}
    block = Block(np.arange(100), lists, {0: 10, 1: 10, 2: 15})
    common_pairs(block, [np.array([0, 1, 2])])
    assert block.pairs == {(0, 1): 10}
    assert ranked_search.bounds(block, [0, 1, 2]) == [(10, (0, 1)), (15, (2,))]
    places, scores = search_block(block, [0, 1, 2], 12)
    assert (places.tolist(), scores.tolist()) == ([3], [25])


def test_any_threshold_keeps_what_reaches_it():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lists = {}
        for term in range(8):
            places = np.flatnonzero(rng.random(60) < rng.choice([0.05, 0.3, 0.8]))
            if len(places):
                lists[term] = places, rng.integers(1, 50, len(places))
        block = Block(np.arange(60), lists, {term: int(found.max()) for term, (_, found) in lists.items()})
        common_pairs(block, [np.arange(8)])
        total = np.zeros(60, int)
        for places, found in lists.values():
            total[places] += found
        least = int(rng.integers(1, 200))
        places, scores = search_block(block, sorted(lists), least)
        assert dict(zip(places, scores, strict=True)) == {i: v for i, v in enumerate(total) if v >= least}
