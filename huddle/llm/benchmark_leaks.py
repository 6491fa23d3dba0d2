"""Benchmark passages inside training documents, found by spaced seeds.

A seed mask names word positions that must agree and skips the others, so a
passage is still found where single words were replaced. Documents are scanned
where they lie; only the benchmark's seeds travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.tables import documents, without
from huddle.llm.words import NOT_ALPHANUMERIC, TextSlice, Words, combine, hash_spans, spans, text_slices

# Every way to replace 3 of 15 words leaves a hit of one of these masks.
MASKS = ([0, 1, 2, 5, 6], [0, 2, 3, 4, 5], [0, 1, 2, 7, 8], [0, 1, 4, 6, 8])
# Words that must agree within one passage, and the share of its words that must.
LEAST_WORDS, LEAST_SHARE = 12, 0.75
# Benchmark text indexed and sent to the tasks at a time; more text means more scans.
BLOCK_CHARACTERS = 32_000_000

_FILTER_BITS = 22


# Fewer words than this can't be told from chance.
LEAST_ITEM_WORDS = 4
# Hits that are spread out at a time.
_HITS = 1_000_000


@dataclass
class Seeds:
    """Seeds of one mask, each once per item that holds it, with its ``places`` in that item from ``begin`` to ``end``."""

    hash: np.ndarray
    item: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    places: np.ndarray


@dataclass
class SeedIndex:
    """Benchmark words in a row, with the seeds of each mask, and whole items of few words by length."""

    items: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    seeds: list[Seeds]
    present: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def leak_words(piece: TextSlice) -> Words:
    """Words of a slice. Scripts that are written without spaces give one word per character.

    Those are Chinese, Japanese, Thai, Lao, Burmese and Khmer; their own punctuation stands between words.
    """
    data = piece.data
    second, third = (np.append(data[k:], np.zeros(k, np.uint8))[: len(data)] for k in (1, 2))
    marks = (data == 0xE3) & (second == 0x80) | (data == 0xEF) & (second == 0xBC) & (third < 0x90)
    letters = (data >= 0xE3) & (data <= 0xE9) | (data == 0xF0) & (second >= 0xA0)
    letters |= (data == 0xE0) & (second >= 0xB8) & (second < 0xBC)
    letters |= (data == 0xE1) & ((second >= 0x80) & (second < 0x83) | (second >= 0x9E) & (second < 0xA0))
    marks, letters = np.flatnonzero(marks), np.flatnonzero(letters & ~marks)
    if len(marks):
        data = data.copy()
        for k in range(3):
            data[marks + k] = 0x20
    ends = letters + 3 + (data[letters] == 0xF0)
    row, start, end = spans(TextSlice(piece.first, data, piece.offsets), NOT_ALPHANUMERIC, np.concatenate([letters, ends]))
    return Words(row, start, end, hash_spans(data, start, end))


def index_items(items: pa.Array, texts: pa.Array) -> SeedIndex:
    """Index the words of benchmark items."""
    hashes, rows, first = [], [], 0
    for piece in text_slices(texts):
        words = leak_words(piece)
        hashes.append(words.hash)
        rows.append(words.row + first)
        first += piece.rows
    words = np.concatenate([np.zeros(0, np.uint64), *hashes])
    row = np.concatenate([np.zeros(0, np.int64), *rows])
    bounds = np.searchsorted(row, np.arange(len(items) + 1))
    length = np.diff(bounds)
    present = np.zeros(1 << _FILTER_BITS, bool)
    seeds = []
    for mask in MASKS:
        found = combine(words, mask)
        inside = (row[: len(found)] == row[len(row) - len(found) :]) & (length[row[: len(found)]] >= LEAST_WORDS) if len(found) else np.zeros(0, bool)
        place = np.flatnonzero(inside)
        place = place[np.argsort(found[place], kind="stable")]
        begin = np.flatnonzero(np.append(True, (np.diff(found[place]) != 0) | (np.diff(row[place]) != 0))) if len(place) else place
        seeds.append(Seeds(found[place[begin]], row[place[begin]], begin, np.append(begin[1:], len(place)).astype(np.int64), place))
        present[found[place] >> np.uint64(64 - _FILTER_BITS)] = True
    short = {}
    for size in range(LEAST_ITEM_WORDS, LEAST_WORDS):
        own = np.flatnonzero(length == size)
        if len(own):
            whole = combine(words, list(range(size)))[bounds[own]]
            order = np.argsort(whole, kind="stable")
            short[size] = whole[order], own[order]
    return SeedIndex(items, words, bounds, seeds, present, short)


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range from ``low`` up to ``high``, and the range that each belongs to."""
    count = high - low
    owner = np.repeat(np.arange(len(low)), count)
    return owner, low[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)


def alignments(words: Words, index: SeedIndex, repeats: bool = False, found: np.ndarray | None = None) -> np.ndarray:
    """Distinct (first word in the slice, item) of diagonals that a seed hits.

    Each seed counts at its first place in an item; with ``repeats``, at its later places, which only
    repetitive items have. Hits of the (row, item) pairs in ``found``, as ``row * items + item``, are left out.
    """
    diagonals = [np.zeros(0, np.int64)]
    items, shift = len(index.items), len(index.words)
    for mask, seeds in zip(MASKS, index.seeds, strict=True):
        hashes = combine(words.hash, mask)
        at = np.flatnonzero(index.present[hashes >> np.uint64(64 - _FILTER_BITS)])
        hit, seed = _spread(np.searchsorted(seeds.hash, hashes[at], "left"), np.searchsorted(seeds.hash, hashes[at], "right"))
        at = at[hit]
        begin, end = seeds.begin[seed], seeds.begin[seed] + 1
        if repeats:
            begin, end = end, seeds.end[seed]
            open_pairs = (end > begin) & ~np.isin(words.row[at] * items + seeds.item[seed], found)
            at, begin, end, seed = at[open_pairs], begin[open_pairs], end[open_pairs], seed[open_pairs]
        part = np.cumsum(end - begin) // _HITS
        for k in np.unique(part):
            own = part == k
            hit, entry = _spread(begin[own], end[own])
            item = seeds.item[seed[own]][hit]
            # Where the item's first word would stand in the slice: equal for all hits of one diagonal.
            first = at[own][hit] - (seeds.places[entry] - index.bounds[item])
            diagonals.append(np.unique((first + shift) * items + item))
    diagonals = np.unique(np.concatenate(diagonals))
    return np.column_stack([diagonals // max(items, 1) - shift, diagonals % max(items, 1)])


def best_overlap(same: np.ndarray) -> tuple[int, int, int]:
    """Start, length and number of equal words of the best stretch.

    That is all from the first to the last equal word if enough of it agrees,
    else the stretch that scores most when a replaced word costs two equal ones.
    """
    places = np.flatnonzero(same)
    start, end = int(places[0]), int(places[-1]) + 1
    if len(places) >= LEAST_SHARE * (end - start):
        return start, end - start, len(places)
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -2))])
    lowest = np.minimum.accumulate(total)
    end = int(np.argmax(total - lowest))
    start = int(np.flatnonzero(total[: end + 1] == lowest[end])[-1])
    return start, end - start, int(same[start:end].sum())


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Benchmark items whose words stand in a document, at most some of them replaced.

    ``benchmark`` has ``item_id`` and ``text``. Returns one row per document and
    item: ``doc_id, item_id, first_word, n_words, n_equal``, the longest overlap
    by equal words. At least ``LEAST_WORDS`` words agree, and ``LEAST_SHARE`` of the
    overlap. Of an item with fewer words all must stand in a row; one with fewer than
    ``LEAST_ITEM_WORDS`` can't be told from chance and is never reported. Case and
    punctuation don't count, and scripts written without spaces count by character. Null and empty texts have no words and no leaks;
    repeated rows are reported each; other columns are ignored.

    A benchmark longer than ``block_characters`` is taken in blocks, each with a
    scan of all documents.
    """
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    size = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_characters))
    types = (docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString())
    schema = "doc_id {}, item_id {}, first_word long, n_words long, n_equal long".format(*types)
    found = None
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        index = index_items(part["item_id"].combine_chunks(), part["text"].combine_chunks())
        leaks = docs.select("doc_id", "text").mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(index)), schema)
        found = leaks if found is None else found.unionAll(leaks)
    return found


def _scan(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows, items, spans = [], [], []
            for piece in text_slices(batch.column("text")):
                for (row, item), span in leaks_of(leak_words(piece), index).items():
                    rows.append(piece.first + row)
                    items.append(item)
                    spans.append(span)
            spans = np.array(spans, np.int64).reshape(-1, 3)
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), index.items.take(pa.array(items, pa.int64()))]
            names = ["doc_id", "item_id", "first_word", "n_words", "n_equal"]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(spans[:, k]) for k in range(3))], names)

    return scan


def leaks_of(words: Words, index: SeedIndex) -> dict[tuple[int, int], tuple[int, int, int]]:
    """Per (row, item) of a slice the best overlap that passes: first word in its text, words, equal words."""
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    begin = np.searchsorted(words.row, np.arange(words.row[-1] + 2)) if len(words.row) else np.zeros(1, np.int64)
    for size, (wholes, items) in index.short.items():
        hashes = combine(words.hash, list(range(size)))
        at = np.flatnonzero(np.isin(hashes, wholes))
        at = at[words.row[at] == words.row[at + size - 1]]
        hit, entry = _spread(np.searchsorted(wholes, hashes[at], "left"), np.searchsorted(wholes, hashes[at], "right"))
        for place, item in zip(at[hit].tolist(), items[entry].tolist(), strict=True):
            row = int(words.row[place])
            best.setdefault((row, item), (place - int(begin[row]), size, size))
    # Pairs of which every word was found: no other diagonal can be better.
    full: set[int] = set()
    for repeats in (False, True):
        for first, item in alignments(words, index, repeats, np.array(sorted(full), np.int64)).tolist():
            item_words = index.words[index.bounds[item] : index.bounds[item + 1]]
            low, high = max(0, -first), min(len(item_words), len(words.hash) - first)
            # The diagonal may run into neighbouring texts; each text is judged for itself.
            for row in range(words.row[first + low], words.row[first + high - 1] + 1):
                pair = row * len(index.items) + item
                if pair in full:
                    continue
                start, end = max(first + low, int(begin[row])), min(first + high, int(begin[row + 1]))
                same = words.hash[start:end] == item_words[start - first : end - first]
                if not same.any():
                    continue
                at, length, equal = best_overlap(same)
                if equal < LEAST_WORDS or equal < LEAST_SHARE * length:
                    continue
                if equal > best.get((row, item), (0, 0, 0))[2]:
                    best[row, item] = start - int(begin[row]) + at, length, equal
                if equal == min(len(item_words), int(begin[row + 1] - begin[row])):
                    full.add(pair)
    return best


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` less those that hold a benchmark passage."""
    return without(docs, find_leaks(docs, benchmark))


def corpus_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaks of the benchmark into all documents of a data folder."""
    return find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
