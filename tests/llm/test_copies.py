import random

from pyspark.sql import functions as F

from huddle.llm import exact_copies, line_windows, similar_texts
from huddle.llm.components import components
from tests.llm.corpora import WORDS, sentence, texts

ROWS = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (4, "A b"), (7, None), (8, ""), (2, "a c"), (6, "a b"), (11, " a b")]


def decisions(frame):
    return {row["doc_id"]: (row["keep_id"], row["group_size"], row["kept"]) for row in frame.collect()}


def test_smallest_id_of_equal_texts_stays(spark):
    found = decisions(exact_copies.exact_copies(texts(spark, ROWS)))
    assert found[3] == (3, 3, True) and found[5] == found[9] == (3, 3, False)
    assert found[7] == (7, 2, True) and found[8] == (7, 2, False)
    assert all(found[i] == (i, 1, True) for i in (2, 4, 6, 11))


def test_texts_that_share_a_hash_stay_apart(spark):
    docs = texts(spark, ROWS)
    colliding = exact_copies.exact_copies(docs, content_hash=lambda text: F.length(text).cast("string"))
    assert decisions(colliding) == decisions(exact_copies.exact_copies(docs))


def test_drop_exact_copies_keeps_other_columns(spark):
    docs = texts(spark, ROWS)
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [2, 3, 4, 6, 7, 11]


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def edited_corpus(seed):
    """Groups of texts of which each copy had a few words replaced, with shared passages between groups."""
    rng = random.Random(seed)
    vocabulary = [a + b for a in WORDS for b in WORDS]
    passage = sentence(rng, 40, vocabulary).split()
    rows = [(0, None), (1, "two words"), (2, "TWO words"), (3, " ")]
    for _ in range(25):
        base = sentence(rng, rng.randint(8, 150), vocabulary).split() + passage * (rng.random() < 0.4)
        for _ in range(rng.choice([1, 1, 2, 12])):
            words = list(base)
            for _ in range(rng.randint(0, 1 + len(words) // 25)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(words)))
    return rows


def brute_force(rows):
    root = {i: i for i, _ in rows}

    def find(i):
        return i if root[i] == i else find(root[i])

    sets = {i: shingle_set(text) for i, text in rows}
    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_similar_texts_match_brute_force(spark):
    rows = edited_corpus(1)
    found = similar_texts.similar_texts(texts(spark, rows)).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == brute_force(rows)


def test_large_groups_are_searched_in_blocks(spark):
    rows = [row for row in edited_corpus(2) if len(shingle_set(row[1])) > 4]
    rows = list({frozenset(shingle_set(text)): (i, text) for i, text in reversed(rows)}.values())
    links = similar_texts.link_texts(texts(spark, rows).select("doc_id", "text"), searched=400)
    joined = {row["node"]: row["component"] for row in components(links).collect()}
    expected = {i: root for i, (_, root) in brute_force([(k, dict(rows).get(k)) for k in range(max(dict(rows)) + 1)]).items()}
    assert all(joined.get(i, i) == expected[i] for i, _ in rows)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    links = [*chain, (1, 1), (None, 3), (50, 45), (45, 47), (47, 50), *((60, i) for i in range(61, 90)), (60, 61)]
    found = {row["node"]: row["component"] for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {45: 45, 47: 45, 50: 45} | {i: 60 for i in range(60, 90)}
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_an_id_with_two_texts_loses_neither(spark):
    """Each text of the id is compared by itself: the copied one goes, the other stays."""
    rng = random.Random(21)
    vocabulary = [a + b for a in WORDS for b in WORDS]
    unique, copied, near = (" ".join(sentence(rng, 12, vocabulary) + "." for _ in range(6)) for _ in range(3))
    altered = near.replace(near.split()[40], "other")
    rows = [(1, copied), (2, near), (5, unique), (5, copied), (5, unique), (6, unique + " " + unique), (7, altered), (7, sentence(rng, 60, vocabulary))]
    docs = texts(spark, rows)
    left = sorted((row["doc_id"], row["text"]) for row in exact_copies.drop_exact_copies(docs).collect())
    assert left == sorted(row for row in rows if row != (5, copied))
    groups = {(row["doc_id"], row["n_shingles"], row["component_id"]) for row in similar_texts.similar_texts(docs).collect()}
    assert {(i, component) for i, _, component in groups} == {(1, 1), (2, 2), (5, 1), (5, 5), (6, 5), (7, 2), (7, 7)}
    kept = similar_texts.drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted((row["doc_id"], row["text"]) for row in kept.collect()) == sorted([rows[0], rows[1], rows[2], rows[4], rows[7]])
    found = sorted((row["doc_id"], row["text"]) for row in line_windows.remove_repeated_lines(docs).collect())
    assert [text for i, text in found if i == 5] == ["", unique, unique]
