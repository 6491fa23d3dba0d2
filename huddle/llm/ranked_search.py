"""Ranked lexical search: the best documents for each query, found by pair-bound MaxScore.

Documents lie in blocks with an inverted list per query term. A block knows the highest
impact of each term, and of each pair of common terms that a query holds together: two
terms seldom peak in the same document, so a pair's joint maximum is lower than the sum
of its two. Combining these bounds tells which lists can't bring a new document among
the best; they are only probed for documents that the other lists have found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from huddle.llm.tables import documents
from huddle.llm.words import NOT_ALPHANUMERIC, hashed_words, text_slices

BEST = 50
# Text of the documents that share a block, unless one text is longer.
BLOCK_BYTES = 1 << 22
# Query text that is searched at a time; more queries mean more searches.
QUERY_CHARACTERS = 8_000_000
# Pairs are made of terms that at least one in so many documents of a block holds.
COMMON = 16
# Groups in which the best of all tasks are compared before the last comparison.
MERGE_GROUPS = 64

POSTINGS = "ids array<long>, lengths array<long>, terms array<int>, held_by array<int>, places array<int>, times array<int>"


@dataclass
class Queries:
    """Query ids, their distinct terms as places in the sorted ``vocabulary`` of term hashes."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: np.ndarray


@dataclass
class Statistics:
    """Documents with a term, all their terms, and the weight of each query term."""

    documents: int
    words: int
    weights: np.ndarray


@dataclass
class Block:
    """Inverted lists of a block: per term the places of documents that hold it and its impact there."""

    ids: np.ndarray
    lists: dict[int, tuple[np.ndarray, np.ndarray]]
    highest: dict[int, int]
    pairs: dict[tuple[int, int], int] = field(default_factory=dict)


def read_queries(queries: DataFrame, key: str) -> Queries:
    """Distinct terms of each query; a null text has none."""
    table = queries.select(key, "text").toArrow().combine_chunks()
    texts = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    row, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for piece in text_slices(texts):
        words = hashed_words(piece, NOT_ALPHANUMERIC)
        row.append(words.row + piece.first)
        found.append(words.hash)
    row, found = np.concatenate(row), np.concatenate(found)
    vocabulary, term = np.unique(found, return_inverse=True)
    return Queries(table[key].to_pylist(), [np.unique(term[row == i]) for i in range(table.num_rows)], vocabulary)


def inverted_lists(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Blocks of documents with their lengths in terms and the inverted lists of the ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            for piece in text_slices(batch.column("text"), BLOCK_BYTES):
                words = hashed_words(piece, NOT_ALPHANUMERIC)
                term = np.searchsorted(vocabulary, words.hash)
                term[term == len(vocabulary)] = 0
                known = vocabulary[term] == words.hash if len(vocabulary) else np.zeros(len(term), bool)
                pairs, times = np.unique(term[known] * piece.rows + words.row[known], return_counts=True)
                terms, held_by = np.unique(pairs // piece.rows, return_counts=True)
                columns = {
                    "ids": batch.column("doc_id")[piece.first : piece.first + piece.rows].to_numpy(),
                    "lengths": np.bincount(words.row, minlength=piece.rows),
                    "terms": terms.astype(np.int32),
                    "held_by": held_by.astype(np.int32),
                    "places": (pairs % piece.rows).astype(np.int32),
                    "times": times.astype(np.int32),
                }
                lists = {name: pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), values) for name, values in columns.items()}
                yield pa.RecordBatch.from_pydict(lists)

    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(invert, POSTINGS)


def corpus_statistics(blocks: DataFrame, terms: int) -> Statistics:
    """Counts over all documents; of terms only those of the queries reach the driver."""
    filled = F.filter("lengths", lambda n: n > 0)
    total = blocks.select(F.size(filled).alias("documents"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("words"))
    total = total.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    held = blocks.select(F.inline(F.arrays_zip("terms", "held_by"))).groupBy("terms").agg(F.sum("held_by")).collect()
    weights = np.zeros(terms, np.int64)
    for term, count in held:
        weights[term] = math.floor(1000 * math.log((2 * total[0] + 2) / (2 * count + 1)))
    return Statistics(*total, weights)


def weigh(row: dict[str, np.ndarray], known: Statistics) -> Block:
    """A block's lists with the impact of every term on every document that holds it."""
    damping = 20 * (50 + 50 * row["lengths"] * known.documents // max(known.words, 1))
    times = row["times"].astype(np.int64)
    impact = np.repeat(known.weights[row["terms"]], row["held_by"]) * (1_000_000_000 * times // (1000 * times + damping[row["places"]]))
    ends = np.cumsum(row["held_by"])
    lists = {}
    for term, first, last in zip(row["terms"].tolist(), (ends - row["held_by"]).tolist(), ends.tolist(), strict=True):
        if known.weights[term] > 0:
            lists[term] = row["places"][first:last], impact[first:last]
    return Block(row["ids"], lists, {term: int(impacts.max()) for term, (_, impacts) in lists.items()})


def common_pairs(block: Block, queries: list[np.ndarray]) -> None:
    """Intersect the lists of common terms that some query holds together, and keep the joint maxima."""
    common = {term for term, (places, _) in block.lists.items() if len(places) * COMMON >= len(block.ids)}
    wanted: dict[int, set[int]] = {}
    for terms in queries:
        held = [term for term in terms.tolist() if term in common]
        for k, term in enumerate(held):
            wanted.setdefault(term, set()).update(held[k + 1 :])
    dense = np.zeros(len(block.ids), np.int64)
    for first, others in wanted.items():
        places, impacts = block.lists[first]
        dense[places] = impacts
        for second in others:
            held_by, added = block.lists[second]
            joint = int((dense[held_by] + added).max())
            block.pairs[first, second] = max(joint, block.highest[first])
        dense[places] = 0


def bounds(block: Block, terms: list[int]) -> list[tuple[int, tuple[int, ...]]]:
    """Terms alone or in pairs, each with the most that it can add to a document, by rising bound.

    The pairs that save most against their terms' own maxima are taken first.
    """
    saved = []
    for k, first in enumerate(terms):
        for second in terms[k + 1 :]:
            joint = block.pairs.get((first, second))
            if joint is not None:
                saved.append((block.highest[first] + block.highest[second] - joint, first, second))
    free, found = set(terms), []
    for _, first, second in sorted(saved, reverse=True):
        if first in free and second in free:
            free -= {first, second}
            found.append((block.pairs[first, second], (first, second)))
    return sorted(found + [(block.highest[term], (term,)) for term in free])


def search_block(block: Block, terms: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and whole scores of all documents that score at least ``least``, and more than 0."""
    parts = bounds(block, terms)
    rest = optional = 0
    while optional < len(parts) and rest + parts[optional][0] < least:
        rest += parts[optional][0]
        optional += 1
    score = np.zeros(len(block.ids), np.int64)
    for _, together in parts[optional:]:
        for term in together:
            places, impacts = block.lists[term]
            score[places] += impacts
    found = np.flatnonzero((score > 0) & (score + rest >= least))
    total = score[found]
    # No document that holds optional terms alone can reach the least score.
    for bound, together in reversed(parts[:optional]):
        if not len(found):
            break
        for term in together:
            places, impacts = block.lists[term]
            at = np.minimum(np.searchsorted(places, found), len(places) - 1)
            total = total + np.where(places[at] == found, impacts[at], 0)
        rest -= bound
        stays = total + rest >= least
        found, total = found[stays], total[stays]
    return found, total


def search_blocks(blocks: DataFrame, queries: Queries, known: Statistics, best: int) -> DataFrame:
    """The ``best`` documents of every task for each query, as ``query`` (its number), ``doc_id`` and ``score``."""
    shared = blocks.sparkSession.sparkContext.broadcast((queries.terms, known))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, known = shared.value
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in terms]
        for batch in batches:
            for i in range(batch.num_rows):
                block = weigh({name: batch.column(name)[i].values.to_numpy() for name in batch.schema.names}, known)
                common_pairs(block, terms)
                for number, wanted in enumerate(terms):
                    ids, scores = top[number]
                    present = [term for term in wanted.tolist() if term in block.lists]
                    places, found = search_block(block, present, int(scores[-1]) if len(scores) == best else 1)
                    if len(places):
                        ids, scores = np.concatenate([ids, block.ids[places]]), np.concatenate([scores, found])
                        order = np.lexsort([ids, -scores])[:best]
                        top[number] = ids[order], scores[order]
        number = np.repeat(np.arange(len(top)), [len(ids) for ids, _ in top])
        columns = [np.concatenate([np.zeros(0, np.int64), *(part[k] for part in top)]) for k in range(2)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (number, *columns)], ["query", "doc_id", "score"])

    return blocks.mapInArrow(search, "query long, doc_id long, score long")


def ranked(found: DataFrame, best: int, *by: str) -> DataFrame:
    """The ``best`` rows by score of each group, with their ``rank``; of equal scores the smallest ids."""
    order = W.partitionBy(*by).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(docs: DataFrame, queries: DataFrame, key: str = "item_id", best: int = BEST) -> DataFrame:
    """The ``best`` documents for the text of each query: ``key, rank, doc_id, score``.

    A term is a run of letters and digits, with A-Z as a-z. Rare terms weigh more, repeats in a
    document count less and less, and long documents are held back; scores are whole numbers that
    don't depend on how Spark deals the documents. Only scores above 0 are returned, so a query
    without terms, or whose terms no document holds, has no rows.

    Null and empty texts have no terms. Documents need whole-number ids; those without one are left
    out, and repeated rows are ranked each. Queries that repeat an id are searched each, which repeats
    their ranks. Other columns are ignored. More than ``QUERY_CHARACTERS`` of query text is searched
    in blocks.
    """
    size = queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // QUERY_CHARACTERS))
    found = None
    for part in range(parts):
        own = read_queries(queries.where(F.pmod(F.xxhash64(key, "text"), F.lit(parts)) == part), key)
        blocks = inverted_lists(docs, own.vocabulary).checkpoint()
        candidates = search_blocks(blocks, own, corpus_statistics(blocks, len(own.vocabulary)), best)
        # Every task has its best: they are compared in groups first, so that no task sees all of them.
        candidates = candidates.withColumn("part", F.spark_partition_id() % MERGE_GROUPS)
        rows = ranked(ranked(candidates, best, "query", "part").drop("rank"), best, "query")
        names = docs.sparkSession.createDataFrame(list(enumerate(own.ids)), f"query long, `{key}` {queries.schema[key].dataType.simpleString()}")
        rows = rows.join(F.broadcast(names), "query").select(key, "rank", "doc_id", "score")
        found = rows if found is None else found.unionAll(rows)
    return found


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a data folder that match each of its benchmark items best."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
