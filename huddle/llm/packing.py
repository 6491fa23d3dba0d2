"""Packing token pieces into training sequences by vector best fit."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.tables import documents
from huddle.llm.tokenized import token_pieces

SEQUENCE_TOKENS = 4096
# Full sequences' worth of tokens that one task packs together.
GROUP_SEQUENCES = 2048


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold: tokens, documents, and attention cost (the sum of squared piece lengths)."""

    tokens: int = SEQUENCE_TOKENS
    documents: int | None = None
    attention: int | None = None

    def limits(self) -> np.ndarray:
        """All three limits; one that isn't set is as large as the tokens allow."""
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.float64)

    def longest_piece(self) -> int:
        """The longest piece that fits into an empty sequence."""
        return int(min(self.tokens, np.sqrt(self.limits()[2])))


def best_fit(lengths: np.ndarray, capacity: Capacity, weights=(1.0, 0.1, 0.1), rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, the longest pieces placed first.

    Of the open sequences with room under every capacity, ``norm`` takes the one
    that would be left with the smallest weighted norm of what remains, ``dot``
    the one whose remaining room points most in the piece's direction. Ties go
    to the oldest sequence. A new one is opened only if no open one has room.
    """
    limits, weights = capacity.limits(), np.asarray(weights)
    size = np.column_stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2]) / limits
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, number = np.zeros((len(lengths), 3)), np.zeros(len(lengths), np.int64)
    filled = np.zeros(len(lengths), np.int64)
    opened = live = 0
    least = size.min(0) if len(lengths) else None
    for i in np.argsort(-lengths, kind="stable"):
        left = room[:live] - size[i]
        fits = np.flatnonzero((left >= -1e-12).all(1))
        if len(fits):
            cost = left[fits] ** 2 @ weights if rule == "norm" else -(room[fits] * size[i]) @ weights
            at = fits[np.argmin(cost)]
        else:
            at, live = live, live + 1
            room[at], number[at] = 1.0, opened
            opened += 1
        sequence[i], offset[i] = number[at], filled[number[at]]
        filled[number[at]] += lengths[i]
        room[at] -= size[i]
        if (room[at] < least - 1e-12).any():
            # Nothing fits here any more: close the gap, keeping the order of age.
            room[at : live - 1], number[at : live - 1] = room[at + 1 : live].copy(), number[at + 1 : live].copy()
            live -= 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group_sequences: int = GROUP_SEQUENCES, rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` of at least 1.

    Every piece is placed, without gaps, and no sequence exceeds a capacity.
    Pieces are dealt at random into groups of about ``group_sequences``
    sequences; each group is packed by itself, so a task's memory doesn't grow
    with the corpus and at most a few sequences per group stay part empty.
    ``pieces`` must be stored or checkpointed, so that a task that runs again
    sees the same groups. A piece longer than a capacity allows is an error.
    """
    longest = capacity.longest_piece()
    tokens, most = pieces.agg(F.sum("length"), F.max("length")).first()
    if (most or 0) > longest:
        raise ValueError(f"a piece of {most} tokens exceeds the longest that fits, {longest}")
    groups = max(1, -(-(tokens or 0) // (group_sequences * capacity.tokens)))

    def pack_group(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table["length"].to_numpy(), capacity, rule=rule)
        first = table["packing_group"][0].as_py() << 32
        table = table.drop_columns(["packing_group"])
        return table.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    dealt = pieces.drop("sequence_id", "offset").withColumn("packing_group", F.floor(F.rand(17) * groups))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema if f.name != "packing_group")
    return dealt.groupBy("packing_group").applyInArrow(pack_group, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenize whole texts and pack them into as few sequences as best fit finds.

    Returns the pieces of :func:`token_pieces` with their ``sequence_id`` and
    ``offset``. Null and empty texts are packed as their end token.
    """
    return pack(token_pieces(docs, tokenizer_file, capacity.longest_piece()).checkpoint(), capacity)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder in sequences of at most 4096 tokens."""
    return pack_documents(documents(spark, data_dir), default_tokenizer())
