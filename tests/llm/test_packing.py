import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from huddle.llm import packing
from huddle.llm.tokenized import token_pieces
from tests.llm.corpora import texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up: contractions, digits, marks, control strings and letters of several scripts.
TEXTS = [
    "It's don't WE'VE 'll 12.5!! '90s x9y", "<|endoftext|> ok <|ENDOFTEXT|> <|", "É é ́ ß İ ΑΣ. K ŉ ª 名前です。", "a,'s ”, ..'ve ##x#",
    "word " * 700, "x" * 900, None, "", "\x00\x7f a\x7fb   \x1c",
]


def test_token_ids_are_those_of_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(FILE)
    docs = texts(spark, list(enumerate(TEXTS)))
    pieces = token_pieces(docs, FILE, 512, keep_ids=True).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((row for row in pieces if row["doc_id"] == i), key=lambda row: row["piece"])
        assert [k for row in own for k in row["ids"]] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [row["start"] for row in own] == [512 * k for k in range(len(own))]
        assert all(row["length"] == 512 for row in own[:-1])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=60), st.sampled_from([None, 3]), st.sampled_from([None, 10_000]), st.sampled_from(["norm", "dot"]))
def test_no_capacity_is_exceeded(lengths, documents, attention, rule):
    lengths = np.array(lengths, np.int64)
    capacity = packing.Capacity(100, documents, attention)
    sequence, offset = packing.best_fit(lengths, capacity, rule=rule)
    for number in set(sequence.tolist()):
        inside = np.flatnonzero(sequence == number)
        inside = inside[np.argsort(offset[inside])]
        assert offset[inside].tolist() == [0, *np.cumsum(lengths[inside])[:-1].tolist()]
        assert lengths[inside].sum() <= 100 and len(inside) <= (documents or 100) and (lengths[inside] ** 2).sum() <= (attention or 10_000)


def test_groups_stay_full(spark):
    lengths = np.random.default_rng(5).integers(1, 100, 4000).tolist()
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    packed = packing.pack(pieces, packing.Capacity(100), group_sequences=1000).toPandas()
    filled = packed.groupby("sequence_id")["length"].sum()
    assert len(packed) == 4000 and filled.max() <= 100
    assert len(filled) <= 1.03 * sum(lengths) / 100


def test_a_piece_that_fits_nowhere_is_an_error(spark):
    pieces = spark.createDataFrame([(1, 60)], "doc_id long, length long")
    with pytest.raises(ValueError, match="exceeds"):
        packing.pack(pieces, packing.Capacity(100, attention=2500))
