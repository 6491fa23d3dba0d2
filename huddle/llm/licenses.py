"""Licence notices and licence expressions in texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.tables import documents
from huddle.llm.words import LOWER, NOT_ALPHANUMERIC, spans, text_slices

# Phrases that name a licence outright, and the label of each.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Other wordings that tell a licence: usual names, and sentences of the licence texts themselves.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "eclipse public license": "epl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "all rights reserved": "reserved",
}

# The words of the tag that a licence expression follows.
TAG = "spdx license identifier"

# How far each licence restricts reuse, from 0 (free) to 1 (none allowed).
RESTRICTION = {
    "public-domain": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "mit": 0.1,
    "isc": 0.1,
    "bsd": 0.1,
    "apache": 0.1,
    "cc-by": 0.1,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.5,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.9,
    "reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.5

_BINDING = {"OR": 1, "AND": 2, "WITH": 3}

# What may stand around an expression: markup, character references and punctuation.
_AROUND = re.compile(r"(?:</?[a-z][^<>]*>|&#?\w+;|[^\w(])*")
_TOKEN = re.compile(r"\s*([()]|\w(?:[\w.+:-]*[\w+])?)")


def license_label(identifier: str) -> str:
    """Label of a licence identifier such as ``Apache-2.0``: its family, or the identifier itself in lower case."""
    identifier = identifier.lower()
    families = [name for name in RESTRICTION if re.match(rf"{name}(?![a-z])", identifier)]
    return max(families, key=len, default=identifier)


def postfix(expression: str) -> list[str]:
    """A licence expression in postfix order, by the shunting-yard method.

    ``WITH`` binds tighter than ``AND``, and ``AND`` tighter than ``OR``.
    Operators are read in any case. Raises ValueError if it isn't well formed.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand = True
    for token in re.findall(r"[()]|[^\s()]+", expression):
        operator = token.upper() if token.upper() in _BINDING else None
        if (operator is not None or token == ")") == operand or (token == "(" and not operand):
            raise ValueError(f"unexpected {token!r} in {expression!r}")
        if operator:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[operator]:
                output.append(waiting.pop())
            waiting.append(operator)
            operand = True
        elif token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                raise ValueError(f"unexpected ')' in {expression!r}")
            waiting.pop()
        else:
            output.append(token)
            operand = False
    if operand or "(" in waiting:
        raise ValueError(f"{expression!r} ends too early")
    return output + waiting[::-1]


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels of a licence expression, and how far it restricts reuse.

    All parts of an ``AND`` bind, so the strictest counts; of an ``OR`` the
    reader may choose the mildest; an exception after ``WITH`` halves what its
    licence restricts and adds no label.
    """
    stack: list[tuple[set[str], float]] = []
    for token in postfix(expression):
        if token not in _BINDING:
            label = license_label(token)
            stack.append(({label}, RESTRICTION.get(label, UNKNOWN_RESTRICTION)))
            continue
        (right, right_level), (left, left_level) = stack.pop(), stack.pop()
        if token == "WITH":
            stack.append((left, left_level / 2))
        else:
            stack.append((left | right, (max if token == "AND" else min)(left_level, right_level)))
    return stack[0]


def _read(line: str, start: int, prose: bool) -> tuple[int, int]:
    """Where the expression at ``start`` is last complete, and where it can't be read on.

    In prose, a lower-case word that names no known licence isn't part of it.
    """
    complete = at = start
    depth, operand = 0, True
    while found := _TOKEN.match(line, at):
        token = found[1]
        operator = token.upper() in _BINDING
        if (operator or token == ")") == operand or (token == "(" and not operand) or (token == ")" and not depth):
            break
        if prose and not operator and token.isalpha() and token.islower() and license_label(token) not in RESTRICTION:
            break
        depth += (token == "(") - (token == ")")
        operand = operator or token == "("
        at = found.end()
        if not operand and not depth:
            complete = at
    return complete, at


def leading_expression(line: str) -> str:
    """The longest well-formed licence expression at the start of what follows a licence tag in its line.

    Quotes and markup around it don't count, and text after it is ignored if
    the tag has its colon (or an equals sign): without one, a sentence may just
    speak of the tag. Empty if there is no expression, or if the line ends
    before the expression does.
    """
    start = _AROUND.match(line).end()
    complete, at = _read(line, start, prose=False)
    if _AROUND.match(line, at).end() == len(line):
        return line[start:complete] if complete == at else ""
    if not re.search("[:=]", line[:start]):
        return ""
    return line[start : _read(line, start, prose=True)[0]]


def phrase_automaton(names: dict[str, str], notices: dict[str, str]) -> ahocorasick.Automaton:
    """Aho-Corasick automaton of all phrases, each between spaces, with its length, kind and label."""
    automaton = ahocorasick.Automaton()
    for kind, phrases in (("tag", {TAG: ""}), ("notice", notices), ("name", names)):
        for phrase, label in phrases.items():
            automaton.add_word(f" {phrase} ", (len(phrase) + 2, kind, label))
    automaton.make_automaton()
    return automaton


def scan_licenses(docs: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Every place of a whole text where a licence is named.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    taken as a-z; phrases match whole words. Returns ``doc_id, n_words,
    found``: the finds by word, from 0, each with its ``kind`` (``name``,
    ``notice``, of which the longest at a word counts, or ``expression`` after a licence tag), its sorted ``labels``
    and its ``restriction``. After a tag the longest well-formed expression
    counts, whatever follows it in its line; a tag without one gives none. Null counts as empty; texts without a licence have an empty
    list; repeated rows are scanned alike; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = phrase_automaton(names, notices)
        for batch in batches:
            counts, found = [], []
            for piece in text_slices(batch.column("text")):
                row, _, end = spans(piece, NOT_ALPHANUMERIC)
                bounds = np.searchsorted(row, np.arange(piece.rows + 1))
                counts.append(np.diff(bounds))
                line_ends = np.union1d(np.flatnonzero(piece.data == 0x0A), piece.offsets[1:])
                letters = np.where(NOT_ALPHANUMERIC[piece.data], 0x20, LOWER[piece.data]).astype(np.uint8)
                keep = letters != 0x20
                keep[1:] |= letters[:-1] != 0x20
                offsets = np.concatenate([[0], np.cumsum(keep)])[piece.offsets].tolist()
                text = letters[keep].tobytes().decode("latin-1")
                for i, (first, last) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    finds, word, read, noticed = [], 0, 0, -1
                    words = f" {text[first:last].strip(' ')} "
                    for at, (length, kind, label) in sorted(automaton.iter(words), key=lambda find: (find[0] - find[1][0], -find[0])):
                        start = at - length + 1
                        if kind == "notice" and start == noticed:
                            continue
                        noticed = start if kind == "notice" else noticed
                        word, read = word + words.count(" ", read, start), start
                        labels, level = {label}, RESTRICTION.get(label, UNKNOWN_RESTRICTION)
                        if kind == "tag":
                            begin = end[bounds[i] + word + 2]
                            line = piece.data[begin : line_ends[np.searchsorted(line_ends, begin)]].tobytes().decode()
                            expression = leading_expression(line)
                            if not expression:
                                continue
                            labels, level = evaluate(expression)
                            kind = "expression"
                        finds.append({"word": word, "kind": kind, "labels": sorted(labels), "restriction": level})
                    found.append(finds)
            columns = [batch.column("doc_id"), pa.array(np.concatenate(counts or [[]]), pa.int64()), pa.array(found, finds_type)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "found"])

    find = [("word", pa.int64()), ("kind", pa.string()), ("labels", pa.list_(pa.string())), ("restriction", pa.float64())]
    finds_type = pa.list_(pa.struct(find))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, found array<struct<word: long, kind: string, labels: array<string>, restriction: double>>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def corpus_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all documents: where they are named, all labels, and the strictest restriction as ``score``."""
    named = F.filter("found", lambda find: find["kind"] == "name")
    words = F.transform(named, lambda find: find["word"])

    def joined(finds):
        return F.array_join(F.array_sort(F.array_distinct(F.flatten(F.transform(finds, lambda find: find["labels"])))), ",")

    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda find: find["restriction"])), F.lit(0.0)).alias("score"),
    )
