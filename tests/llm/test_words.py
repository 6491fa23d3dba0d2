import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from huddle.llm.words import hashed_words, shingles, text_slices

TEXTS = st.lists(st.one_of(st.none(), st.text("ab é\n\x0b Z", max_size=12)), max_size=8)


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_words_are_those_of_a_plain_split(texts, size):
    found: list[list[int]] = [[] for _ in texts]
    for piece in text_slices(pa.array(texts, pa.string()), size):
        words = hashed_words(piece)
        for row, value in zip(words.row.tolist(), words.hash.tolist(), strict=True):
            found[piece.first + row].append(value)
    plain = [(text or "").encode().lower().split() for text in texts]
    assert [len(words) for words in found] == [len(words) for words in plain]
    pairs = {pair for a, b in zip(plain, found, strict=True) for pair in zip(a, b, strict=True)}
    assert len(pairs) == len({word for word, _ in pairs}) == len({value for _, value in pairs})


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab ", max_size=30), max_size=6))
def test_shingles_are_five_words_or_all(texts):
    plain = []
    for i, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)] or [tuple(words)] * bool(words)
        plain += [(i, run) for run in runs]
    rows, hashes = [], []
    for piece in text_slices(pa.array(texts, pa.string())):
        row, found = shingles(hashed_words(piece))
        order = np.argsort(row, kind="stable")
        rows += row[order].tolist()
        hashes += found[order].tolist()
    assert rows == [row for row, _ in plain]
    assert len(set(zip([run for _, run in plain], hashes, strict=True))) == len({run for _, run in plain}) == len(set(hashes))
