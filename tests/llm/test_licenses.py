import pytest

from huddle.llm.licenses import evaluate, leading_expression, license_label, postfix, scan_licenses
from tests.llm.corpora import texts


def test_expressions_follow_their_binding():
    assert postfix("a OR b AND c WITH d") == ["a", "b", "c", "d", "WITH", "AND", "OR"]
    assert postfix("(a or b) and c") == ["a", "b", "OR", "c", "AND"]
    assert evaluate("MIT OR GPL-3.0-only") == ({"mit", "gpl"}, 0.1)
    assert evaluate("(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0") == ({"mit", "apache", "gpl"}, 0.35)


@pytest.mark.parametrize("wrong", ["", "MIT OR", "AND MIT", "MIT GPL", "(MIT", "MIT)", "()", "MIT (GPL)"])
def test_malformed_expressions_are_errors(wrong):
    with pytest.raises(ValueError):
        evaluate(wrong)


@pytest.mark.parametrize(
    ("line", "expression"),
    [
        (": MIT -->", "MIT"),
        (': "Apache-2.0 OR MIT",', "Apache-2.0 OR MIT"),
        ('": "MIT", "private": true}', "MIT"),
        (":</b> <code>GPL-2.0+</code><br>", "GPL-2.0+"),
        (": (MIT OR Apache-2.0) AND ISC. See the file LICENSE.", "(MIT OR Apache-2.0) AND ISC"),
        (": MIT and some more words", "MIT"),
        (": MIT (see below)", "MIT"),
        (": MIT)", "MIT"),
        (" zlib or mit", "zlib or mit"),
        (": MIT OR", ""),
        (": (MIT OR ISC -->", ""),
        (": see the file", ""),
        (". Each file has one", ""),
        ("s are short", ""),
        ("", ""),
    ],
)
def test_expressions_end_where_other_text_begins(line, expression):
    assert leading_expression(line) == expression


def test_labels_are_families():
    assert [license_label(i) for i in ("Apache-2.0", "CC-BY-NC-4.0", "LGPL-2.1+", "Zlib")] == ["apache", "cc-by-nc", "lgpl", "zlib"]


def test_finds_by_word(spark):
    # Made-up notices.
    rows = [
        (1, "x MIT\nlicense; the mit licenses. Apache License"),
        (2, "// SPDX-License-Identifier: MIT OR GPL-2.0 */\nmore"),
        (3, "SPDX-License-Identifier: MIT OR\nGPL"),
        (4, "Creative Commons Attribution-NonCommercial"),
        (5, "GNU Lesser General Public License"),
        (6, "<!-- SPDX-License-Identifier: MIT -->"),
        (7, "license = 'SPDX-License-Identifier: GPL-2.0-only' # as agreed"),
        (8, "SPDX-License-Identifier: ISC This file is part of a library."),
    ]
    found = {
        row["doc_id"]: (row["n_words"], [(f["word"], f["kind"], f["labels"]) for f in row["found"]])
        for row in scan_licenses(texts(spark, rows)).collect()
    }
    assert found[1] == (8, [(1, "name", ["mit"]), (6, "name", ["apache"])])
    assert found[2] == (9, [(0, "expression", ["gpl", "mit"])])
    assert found[3][1] == []
    assert found[4][1] == [(0, "notice", ["cc-by-nc"])]
    assert found[5][1] == [(1, "notice", ["lgpl"]), (2, "name", ["gpl"])]
    assert found[6][1] == [(0, "expression", ["mit"])]
    assert found[7][1] == [(1, "expression", ["gpl"])]
    assert found[8][1] == [(0, "expression", ["isc"])]
