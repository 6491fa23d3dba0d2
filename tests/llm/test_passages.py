import random
import re
import time

import numpy as np
import pyarrow as pa

from huddle.llm import benchmark_leaks, line_windows
from huddle.llm.words import text_slices
from tests.llm.corpora import WORDS, sentence, texts


def split_lines(text):
    return [line.strip().lower() for line in re.split(r"(?<=\n)|(?<=[.!?])(?=\s)", text or "") if line.strip()]


def test_later_windows_lose_their_lines(spark):
    rng = random.Random(4)
    pool = [sentence(rng, rng.randint(1, 6)).capitalize() + rng.choice([".", "?", ""]) for _ in range(40)]
    rows = [(i, "".join(rng.choice(pool) + rng.choice(["\n", "\n\n", " \n "]) for _ in range(rng.randint(0, 12)))) for i in range(60)]
    rows += [(100, "  "), (101, None), (102, rows[5][1] + rows[7][1])]
    found = {row["doc_id"]: row for row in line_windows.remove_repeated_lines(texts(spark, rows)).collect()}
    seen, stays = set(), set()
    for i, text in rows:
        own = split_lines(text)
        covered = set()
        for k in range(len(own) - 2):
            if tuple(own[k : k + 3]) in seen:
                covered |= {k, k + 1, k + 2}
            seen.add(tuple(own[k : k + 3]))
        left = [line for k, line in enumerate(own) if k not in covered]
        assert split_lines(found[i]["text"]) == left
        assert (found[i]["n_lines"], found[i]["n_removed"]) == (len(own), len(covered))
        stays |= set(left)
    assert stays == {line for _, text in rows for line in split_lines(text)}


def test_stretches_of_over_fifty_words_are_found_wherever_they_start(spark):
    rng = random.Random(7)
    vocabulary = [a + b for a in WORDS for b in WORDS]
    rows, parts = [], {}
    for i in range(150):
        passage = sentence(rng, 51 + i % 20, vocabulary).split()
        for place in rng.sample(range(50), i % 3):
            passage[place] += "."
        rows.append((i, " ".join([sentence(rng, rng.randint(0, 30), vocabulary), *passage, sentence(rng, 20, vocabulary)])))
        before, after = sentence(rng, rng.randint(1, 30), vocabulary), sentence(rng, rng.randint(1, 30), vocabulary)
        parts[1000 + i] = before, passage, after
        rows.append((1000 + i, " ".join([before, *passage]) + rng.choice([" ", "\n"]) + after))
    found = {row["doc_id"]: row["text"] for row in line_windows.remove_repeated_lines(texts(spark, rows)).collect()}
    assert all(found[i] == text for i, text in rows if i < 1000)
    for i, (before, passage, after) in parts.items():
        words, before, after = found[i].split(), before.split(), after.split()
        assert words[: len(before)] == before and words[-len(after) :] == after
        left = words[len(before) : -len(after)]
        assert any(left == passage[:head] + passage[len(passage) - len(left) + head :] for head in range(len(left) + 1))
        assert len(left) <= 24


def test_short_equal_pieces_of_sentences_stay(spark):
    rng = random.Random(8)
    vocabulary = [a + b for a in WORDS for b in WORDS]
    phrases = [sentence(rng, 20, vocabulary) for _ in range(20)]
    rows = [(i, f"{sentence(rng, 15, vocabulary)} {phrases[i % 20]} {sentence(rng, 15, vocabulary)}") for i in range(100)]
    found = line_windows.remove_repeated_lines(texts(spark, rows)).collect()
    assert sorted((row["doc_id"], row["text"]) for row in found) == rows


def test_texts_without_repeats_stay_byte_for_byte(spark):
    rows = [(1, " A b.  C\r\n\n d!\te. F? g "), (2, "x. y. z")]
    assert [(r["doc_id"], r["text"]) for r in line_windows.remove_repeated_lines(texts(spark, rows)).collect()] == rows


def test_passages_with_replaced_words_are_found(spark):
    rng = random.Random(9)
    vocabulary = [a + b for a in WORDS for b in WORDS]
    items = [(i, sentence(rng, 15 + 3 * i, vocabulary)) for i in range(12)]
    rows, expected = [], set()
    for i, item in items:
        words = item.split()
        for k in range(4):
            changed = list(words)
            for place in rng.sample(range(len(words)), min(k, 3)):
                changed[place] = "other"
            before = rng.randint(0, 30)
            text = f"{sentence(rng, before, vocabulary)} {', '.join(changed).upper()}! {sentence(rng, 20, vocabulary)}"
            expected.add((len(rows), i))
            rows.append((len(rows), text))
        rows.append((len(rows), " ".join([*words[:8], sentence(rng, 30, vocabulary), *words[8:14]])))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (10**6, 300):
        found = benchmark_leaks.find_leaks(texts(spark, rows), benchmark, block_characters=block).collect()
        assert {(row["doc_id"], row["item_id"]) for row in found} == expected
        assert len(found) == len(expected) and all(row["n_equal"] >= 12 for row in found)
    kept = benchmark_leaks.drop_leaks(texts(spark, rows), benchmark)
    assert {row["doc_id"] for row in kept.collect()} == {i for i, _ in rows} - {i for i, _ in expected}


def scan(docs, items):
    """Every diagonal of every text and item, judged by the same rule."""
    found = {}
    for i, text in docs:
        words = re.findall(r"[a-z0-9]+", text.lower())
        for k, item in items:
            item = re.findall(r"[a-z0-9]+", item.lower())
            if len(item) < 12:
                if len(item) >= 4 and any(words[at : at + len(item)] == item for at in range(len(words))):
                    found[i, k] = len(item)
                continue
            for first in range(1 - len(item), len(words)):
                low, high = max(0, -first), min(len(item), len(words) - first)
                same = np.array([words[first + at] == item[at] for at in range(low, high)])
                if same.any():
                    _, length, equal = benchmark_leaks.best_overlap(same)
                    if equal >= 12 and equal >= 0.75 * length:
                        found[i, k] = max(equal, found.get((i, k), 0))
    return found


def test_leaks_equal_a_scan_of_all_diagonals(spark):
    """Short and repetitive items too; planted passages have at most one replaced word in five."""
    rng = random.Random(11)
    vocabulary = [a + b for a in WORDS for b in WORDS]
    items = [(k, sentence(rng, 4 + k, vocabulary)) for k in range(20)]
    items += [(30, "again " * 30), (31, "up and down " * 9), (32, "one two three"), (33, sentence(rng, 9, vocabulary) + " now and then" * 8)]
    rows = []
    for i in range(90):
        words = rng.choice(items)[1].split()
        start = rng.randint(0, len(words) // 3)
        words = [("other" if i % 3 == 0 and k % 5 == 4 else word) for k, word in enumerate(words[start:])]
        rows.append((i, f"{sentence(rng, rng.randint(0, 20), vocabulary)} {' '.join(words)}. {sentence(rng, rng.randint(0, 9), vocabulary)}"))
    rows += [(100, "again and " * 20), (101, "again " * 17), (102, "down up and " * 30)]
    found = benchmark_leaks.find_leaks(texts(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(row["doc_id"], row["item_id"]): row["n_equal"] for row in found} == scan(rows, items)


def test_items_without_spaces_are_found(spark):
    items = [(1, "日本で一番高い山の名前は何ですか。"), (2, "ประเทศไทยมีกี่จังหวัด"), (3, "Which is it")]
    rows = [(1, "問題:「日本で一番高い山の名前は何ですか」と聞いた。"), (2, "ถามว่า ประเทศไทยมีกี่จังหวัด ครับ"), (3, "日本で二番目に長い川を知っていますか。"), (4, "which is it")]
    found = benchmark_leaks.find_leaks(texts(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(row["doc_id"], row["item_id"]) for row in found} == {(1, 1), (2, 2)}


def test_repetitive_text_takes_little_time():
    index = benchmark_leaks.index_items(pa.array([1]), pa.array(["word " * 100]))
    (piece,) = text_slices(pa.array(["word " * 20_000]))
    started = time.process_time()
    assert benchmark_leaks.leaks_of(benchmark_leaks.leak_words(piece), index)[0, 0][1:] == (100, 100)
    assert time.process_time() - started < 1
