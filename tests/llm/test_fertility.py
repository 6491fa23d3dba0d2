"""Token fertility rules against plain Python, and on texts that should go or stay."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from huddle.llm import fertility
from tests.llm.corpora import ODD, sentence, texts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def counted(text: str | None) -> dict:
    """The text's measures, one word and token at a time."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    model = SentencePieceProcessor(model_file=VOCABULARY)
    ids = [i for word in words for i in model.encode(word)]
    share = np.array(list(Counter(ids).values())) / max(len(ids), 1)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_tokens": len(ids),
        "fallback_share": sum(map(model.is_byte, ids)) / max(len(ids), 1),
        "token_entropy": float(-(share * np.log2(share)).sum()),
    }


TEXTS = [
    "a a a a a",
    "one two three one two\nthree four\n\n \nthree four\r\nthree four",
    "One one ONE one One one ONE",
    "x\ny\nx\n  x\nx ",
    "## $5 | <b>100%</b> && **",
    "𒀀𒀁 𓀀 名前は 名前は",
    "no break and wide\x0bspace",
]


def test_measures_equal_plain_python(spark):
    rows = [*ODD, *((10 + i, text) for i, text in enumerate(TEXTS))]
    for row in fertility.measure_texts(texts(spark, rows), VOCABULARY).collect():
        expected = [counted(text) for i, text in rows if i == row["doc_id"]][0]
        assert {name: row[name] for name in expected} == pytest.approx(expected), row


def test_scripts(spark):
    rows = [(1, "plain words"), (2, "простые слова"), (3, "απλές λέξεις"), (4, "言葉です"), (5, "단어"), (6, "كلمات"), (7, "12 % …"), (8, None)]
    found = {r["doc_id"]: r["script"] for r in fertility.measure_texts(texts(spark, rows), VOCABULARY).collect()}
    assert list(map(found.get, range(1, 9))) == ["latin", "cyrillic", "greek", "han", "hangul", "arabic", "none", "none"]


def test_unusual_texts_go_and_ordinary_ones_stay(spark):
    rng = random.Random(8)
    plain = [(i, sentence(rng, rng.randint(60, 300))) for i in range(200)]
    # Made up: words drowned in signs, bytes that no word spells, and a short text.
    signs = [(500 + i, sentence(rng, 100).replace(" ", "#%$&*| ")) for i in range(5)]
    strange = [(600 + i, "".join(rng.choice("𒀀𒀁𒀂𒀃 ") for _ in range(150)) + sentence(rng, 100)) for i in range(5)]
    docs = texts(spark, [*plain, *signs, *strange, (700, sentence(rng, 49)), (701, sentence(rng, 10) * 9), (702, None)])
    found = {r["doc_id"]: r for r in fertility.apply_rules(docs, VOCABULARY).collect()}
    assert {i for i, r in found.items() if r["kept"]} == {i for i, _ in plain}
    assert {i for i, r in found.items() if r["base_failed"]} == {700, 701, 702}


def test_languages_have_bands_of_their_own(spark):
    """A text that is usual among those of its script may be unusual for its language."""
    rng = random.Random(9)
    rows = [(i, sentence(rng, 80), "en") for i in range(50)]
    rows += [(100 + i, re.sub(r"\w+", lambda w: w[0].upper()[::-1], sentence(rng, 80)), "xx") for i in range(50)]
    rows += [(200, rows[60][1], "en"), (201, rows[60][1], "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in fertility.apply_rules(docs, VOCABULARY).where("kept").collect()}
    assert 201 in kept and 200 not in kept and kept >= set(range(50))
