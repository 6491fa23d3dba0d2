import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from huddle.llm import language, quality, toxicity
from huddle.llm.words import text_slices
from tests.llm.corpora import WORDS, sentence

BAD_WORDS = ["grumpf", "blarg", "snork"]


def judged(frame, examples, column):
    """Predicted and true values of held-out rows."""
    rows = frame.join(examples.select("doc_id", F.col(column).alias("truth")), "doc_id").collect()
    return [row for row in rows if row["doc_id"] % 4 == 0]


def test_junk_scores_below_prose(spark):
    rng = random.Random(3)
    junk = [lambda: " ".join(w + "###" for w in sentence(rng, 40).split()), lambda: (rng.choice(WORDS) + " ") * 50, lambda: sentence(rng, 30).upper() + "!!"]
    rows = [(i, sentence(rng, rng.randint(20, 80)).capitalize() + ".", 1) if i % 3 else (i, rng.choice(junk)(), 0) for i in range(400)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality(examples.where("doc_id % 4 != 0"))
    found = judged(quality.score_quality(examples, model), examples, "label")
    assert np.mean([(row["score"] >= 0.5) == row["truth"] for row in found]) > 0.97


def test_texts_with_toxic_passages_stand_out(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = sentence(rng, rng.randint(20, 300)).split()
        for _ in range(rng.randint(2, 5) * (i % 5 == 0)):
            words.insert(min(len(words), 10 + rng.randint(0, 6)), rng.choice(BAD_WORDS))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    examples = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(examples.where("doc_id % 4 != 0"))
    found = judged(toxicity.score_toxicity(examples, model), examples, "label")
    assert np.mean([(row["score"] >= 0.5) == row["truth"] for row in found]) > 0.97
    said = {i: text.split() for i, text, _ in rows}
    for row in found:
        if row["truth"]:
            worst = max(row["passages"], key=lambda passage: passage["surprise"])
            words = said[row["doc_id"]][worst["first_word"] : worst["end_word"]]
            assert len(words) < 20 and set(words) & set(BAD_WORDS)


def every_maximal_segment(scores):
    """Recursive definition: the best segment, then the same to its left and right."""
    best = max(((sum(scores[a:b]), -(b - a), -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    start, end = -best[2], -best[2] - best[1]
    left, right = every_maximal_segment(scores[:start]), every_maximal_segment(scores[end:])
    return [*left, (start, end, best[0]), *((a + end, b + end, s) for a, b, s in right)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(-2000, 2000).filter(bool), max_size=14))
def test_segments_are_the_maximal_ones(scores):
    # Distinct fractions rule out ties between segments.
    scores = [s + 2.0 ** -(k + 2) for k, s in enumerate(scores)]
    assert toxicity.maximal_segments(np.array(scores)) == every_maximal_segment(scores)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=25), st.lists(st.integers(1, 3), max_size=6))
def test_automaton_accepts_substrings_only(text, query):
    moves, state = language.suffix_automaton(text), 0
    for code in query:
        state = moves[state].get(code) if state is not None else None
    assert (state is not None) == any(text[k : k + len(query)] == query for k in range(len(text) - len(query) + 1))


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(8)
    syllables = {"aa": ["ka", "ti", "mo", "ru"], "bb": ["sch", "ung", "ein", "er"], "cc": ["é", "eau", "ou", "ç"]}
    rows = []
    for i in range(240):
        name = list(syllables)[i % 3]
        vocabulary = ["".join(rng.choices(syllables[name], k=rng.randint(1, 4))) for _ in range(20)]
        rows.append((i, sentence(rng, rng.randint(3, 60), vocabulary), name))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_are_told_apart(languages):
    model = language.fit_languages(languages.where("doc_id % 4 != 0"))
    found = judged(language.predict_languages(languages, model), languages, "lang")
    assert np.mean([row["lang_pred"] == row["truth"] for row in found]) > 0.97


def longest_phrases(text: str, sample: str) -> int:
    """Phrases that ``text`` needs when each is the longest that stands in ``sample``."""
    needed, start = 1, 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in sample:
            # A letter that the sample lacks is a phrase by itself.
            needed, start = needed + 1, end - 1 if text[end - 1] in sample else end
    return needed


def test_phrases_are_greedy_longest_matches_in_the_sample(spark):
    samples = {"aa": "kati moru tika ruka mo", "bb": "schein ungein erein sch"}
    examples = spark.createDataFrame([(i, text, name) for i, (name, text) in enumerate(samples.items())], "doc_id long, text string, lang string")
    model = language.fit_languages(examples)
    assert model.names == list(samples)
    texts = ["kati moru scheiner eau zz ka", "mo", "", "q", "tikamoruka schungein kati tika", "ruka mo ruka mo"]
    (piece,) = text_slices(pa.array(texts))
    for text, counts in zip(texts, language.phrases(piece, model), strict=True):
        expected = [longest_phrases(text, f"{sample} ") if text else 0 for sample in samples.values()]
        assert counts.tolist() == expected, text


def test_automata_stay_within_their_bounds(spark):
    rng = random.Random(12)
    rows = [(i, sentence(rng, rng.randint(5, 60), [str(i % 50) + word for word in WORDS]), f"l{i % 50}") for i in range(1000)]
    rows += [(2000 + i, "long " * 5000, "l0") for i in range(3)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(examples, table_bytes=2_000_000)
    assert len(model.names) == 50 and model.table.nbytes <= 2_000_000
    # Texts longer than the budget are only used where there is nothing else.
    assert len(language.fit_languages(examples.where("doc_id >= 2000"), sample_bytes=1000).names) == 1
    assert language.choose_texts([np.arange(5), np.arange(3), np.arange(4)], 8).tolist() == [0, 1, 2, 3, 4, 0, 1, 2]



def test_texts_without_letters_have_no_language(spark, languages):
    docs = spark.createDataFrame([(1, None), (2, "12 ... 5"), (3, "“”—"), (4, "ка")], "doc_id long, text string")
    found = {row["doc_id"]: row["lang_pred"] for row in language.predict_languages(docs, language.fit_languages(languages)).collect()}
    assert [found[i] for i in (1, 2, 3)] == ["und"] * 3 and found[4] != "und"
