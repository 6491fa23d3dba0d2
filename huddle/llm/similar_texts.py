"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of five-word shingles overlap enough. The
join narrows the corpus in steps that lose no link, then runs a T-occurrence
search with inverted lists on what may still link:

1. Documents with equal sets are one class; its smallest id stands for it.
2. In any fixed order of the shingles, two linked sets share a known number of
   shingles within a known prefix of each. With hashes as the order, documents
   whose prefix has too few shingles in common with others are out.
3. Among the rest, rare shingles come first in the order. Documents that share
   a shingle of the prefix then form small groups that no link leaves.
4. Each group is searched by DivideSkip: short inverted lists are merged, and
   long ones only probed for documents that can still reach the overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from huddle.llm.components import components
from huddle.llm.tables import documents, plain_ids, separate_texts, without
from huddle.llm.words import TextSlice, hashed_words, mix, shingles, text_slices
from huddle.operators.joins import bounded_broadcast

# Least share of the shingles of two documents, in percent, that both must hold.
SIMILARITY = 75
# Shingles that one task searches at a time.
SEARCHED_SHINGLES = 4_000_000


def least_overlap(sizes, percent: int = SIMILARITY):
    """Fewest shingles that a set of this size shares with any set it links to."""
    return -(-sizes * percent // 100)


def shared_in_prefix(sizes):
    """How many common shingles the longer prefix of step 2 covers for a set of this size."""
    return 1 + sizes // 10


def shingle_sets(piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a slice by row and hash, and the bounds of each row."""
    row, shingle = shingles(hashed_words(piece))
    order = np.argsort(shingle)
    rows = row[order].astype(np.uint16 if piece.rows < 1 << 16 else np.int64)
    order = order[np.argsort(rows, kind="stable")]
    row, shingle = row[order], shingle[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    row, shingle = row[new], shingle[new]
    return row, shingle, np.searchsorted(row, np.arange(piece.rows + 1))


def _set_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = []
        for piece in text_slices(batch.column("text")):
            _, shingle, bounds = shingle_sets(piece)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingle ^ np.uint64(salt)))]) for salt in (1, 2)]
            keys.append([np.diff(bounds), *((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)])
        columns = [pa.array(np.concatenate(part)) for part in zip(*keys, strict=True)] or [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "key_a", "key_b"])


def _shingle_rows(percent: int, prefix_only: bool):
    """One row per document and shingle, of the hash-ordered prefix or of the whole set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                row, shingle, bounds = shingle_sets(piece)
                size = np.diff(bounds)
                if prefix_only:
                    prefix = size - least_overlap(size, percent) + shared_in_prefix(size)
                    inside = np.arange(len(row)) - bounds[row] < prefix[row]
                    row, shingle = row[inside], shingle[inside]
                ids = batch.column("doc_id").take(pa.array(row + piece.first))
                columns = [ids, pa.array(size[row]), pa.array(shingle.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "shingle"])

    return rows


def divide_skip(bounds: np.ndarray, shingle: np.ndarray, percent: int = SIMILARITY) -> Iterator[tuple[int, int]]:
    """Links that join all linked sets of ``shingle[bounds[i]:bounds[i + 1]]``, which are sorted by size.

    Sets are searched in turn against the smaller ones before them. A pair that
    earlier links already join is not looked at, so groups in which everything
    resembles everything cost little more than one link per set.
    """
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    _, token = np.unique(shingle, return_inverse=True)
    order = np.argsort(token, kind="stable")
    lists = owner[order]
    begin = np.searchsorted(token[order], np.arange(token.max() + 1 if len(token) else 0))
    # How many earlier sets hold the same shingle: the part of its list that a search reads.
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    before = place - begin[token]
    root = np.arange(len(size))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in range(len(size)):
        span = slice(bounds[i], bounds[i + 1])
        length, start = before[span], begin[token[span]]
        least = int(least_overlap(size[i], percent))
        if (length > 0).sum() < least:
            continue
        by_length = np.argsort(length, kind="stable")
        # Longer lists are worth skipping; so many can be left out before any count is lost.
        skipped = min(least - 1, int(least / (0.01 * np.log2(length.max() + 1) + 1)))
        short, long = by_length[: len(by_length) - skipped], by_length[len(by_length) - skipped :]
        merged = np.repeat(start[short] - np.cumsum(length[short]) + length[short], length[short]) + np.arange(length[short].sum())
        found, count = np.unique(lists[merged], return_counts=True)
        able = (count >= least - skipped) & (size[found] * 100 >= size[i] * percent)
        for j, shared in zip(found[able].tolist(), count[able].tolist(), strict=True):
            if find(i) == find(j):
                continue
            needed = -(-percent * int(size[i] + size[j]) // (100 + percent))
            other = token[bounds[j] : bounds[j + 1]]
            probed = token[span][long]
            at = np.minimum(np.searchsorted(other, probed), len(other) - 1)
            if shared + int((other[at] == probed).sum()) >= needed:
                root[find(i)] = find(j)
                yield i, j


def _search(percent: int):
    def search(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].combine_chunks()
        rows, sets = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for piece in text_slices(table["text"].combine_chunks()):
            row, shingle, _ = shingle_sets(piece)
            rows.append(row + piece.first)
            sets.append(shingle)
        row, shingle = np.concatenate(rows), np.concatenate(sets)
        size = np.bincount(row, minlength=len(ids))
        by_size = np.argsort(size, kind="stable")
        rank = np.empty(len(ids), np.int64)
        rank[by_size] = np.arange(len(ids))
        order = np.argsort(rank[row], kind="stable")
        bounds = np.concatenate([[0], np.cumsum(size[by_size])])
        links = np.array(list(divide_skip(bounds, shingle[order], percent)), np.int64).reshape(-1, 2)
        return pa.table({side: ids.take(pa.array(by_size[links[:, k]])) for k, side in enumerate("ab")})

    return search


def candidate_groups(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """Documents that may link, as ``doc_id, size, component``; linked documents share a component."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, size long, shingle long"
    prefixes = docs.mapInArrow(_shingle_rows(percent, prefix_only=True), schema)
    repeated = prefixes.groupBy("shingle").count().where("count > 1").select("shingle")
    least = F.ceil(F.col("size") * percent / 100)
    able = (
        prefixes.join(repeated, "shingle", "left_semi")
        .groupBy("doc_id", "size")
        .count()
        .where(F.col("count") >= 1 + F.floor(least / 10))
        .select("doc_id")
        .distinct()
    )
    rest = docs.join(bounded_broadcast(able, materialize=True), "doc_id", "left_semi")
    sets = rest.mapInArrow(_shingle_rows(percent, prefix_only=False), schema)
    common = sets.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    document = W.partitionBy("doc_id")
    # Shingles of a single document come first in the order and take up their part of the prefix.
    postings = (
        sets.join(common, "shingle")
        .withColumn("rank", F.row_number().over(document.orderBy("holders", "shingle")))
        .withColumn("common", F.count("*").over(document))
        .where(F.col("rank") <= F.col("common") - least + 1)
        .select("doc_id", "size", "shingle")
        .checkpoint()
    )
    first = postings.groupBy("shingle").agg(F.min("doc_id").alias("first"))
    groups = components(postings.join(first, "shingle").select("doc_id", "first").distinct())
    return postings.select("doc_id", "size").distinct().join(groups, F.col("doc_id") == F.col("node")).drop("node")


def link_texts(docs: DataFrame, percent: int = SIMILARITY, searched: int = SEARCHED_SHINGLES) -> DataFrame:
    """Links ``a, b`` that join all documents whose shingle sets are similar, directly or over others.

    ``docs`` has ``doc_id`` and ``text`` with no two sets alike. Small groups
    share a task. A group of more than ``searched`` shingles is dealt into
    blocks, and every two blocks meet in a task of their own.
    """
    groups = candidate_groups(docs, percent).checkpoint()
    sizes = groups.groupBy("component").agg(F.sum("size").alias("total"))
    total = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    tasks = max(1, -(-total // searched), min(total // 100_000, 64))
    blocks = F.ceil(F.col("total") * 2 / searched)
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block"))
    meetings = F.transform(others, lambda o: F.concat_ws("-", F.col("component").cast("string"), F.least(o, F.col("block")), F.greatest(o, F.col("block"))))
    dealt = (
        groups.join(sizes, "component")
        .withColumn("blocks", F.when(F.col("total") <= searched, 1).otherwise(blocks).cast("long"))
        .withColumn("block", block)
        .withColumn("alone", F.array(F.pmod(F.xxhash64("component"), F.lit(tasks)).cast("string")))
        .select("doc_id", F.explode(F.when(F.col("blocks") == 1, F.col("alone")).otherwise(meetings)).alias("task"))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.join(bounded_broadcast(dealt, materialize=True), "doc_id")
    return texts.groupBy("task").applyInArrow(_search(percent), f"a {kind}, b {kind}")


def similar_texts(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of anything but ASCII white space, with A-Z taken as a-z. A
    text of fewer than five words is one shingle. Returns one row per input
    row: ``doc_id, n_shingles, component_id``, the smallest id that links lead
    to. A null, empty or blank text links with nothing. Rows that repeat an id
    and its text are one document, and those of an id with other texts further ones; a row without an id never gives its group a name. Other
    columns are ignored.
    """
    return plain_ids(_grouped(separate_texts(docs.select("doc_id", "text")), percent), "doc_id", "component_id")


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    keys = docs.mapInArrow(_set_keys, f"doc_id {kind}, n_shingles long, key_a long, key_b long").checkpoint()
    alike = ["n_shingles", "key_a", "key_b"]
    classes = keys.where("n_shingles > 0").groupBy(alike).agg(F.min("doc_id").alias("first"))
    classed = keys.join(classes, alike, "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")).checkpoint()
    single = without(docs, classed.where("doc_id != first or n_shingles = 0"))
    groups = components(link_texts(single, percent))
    return classed.join(groups, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )


def drop_similar(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of similar texts, the one with the smallest id."""
    docs = separate_texts(docs)
    return plain_ids(without(docs, _grouped(docs.select("doc_id", "text"), percent).where("doc_id != component_id")), "doc_id")


def corpus_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar texts among all documents of a data folder."""
    return similar_texts(documents(spark, data_dir))
