"""Chat formatting; all turns are made up for the test."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from huddle.llm.chat import ChatTemplate, escape, format_conversations, read_back, unescape

TEMPLATE = ChatTemplate()
PARTS = ["\\", "\n", "<|im_start|>", "<|im_end|>", "<", "|im_end|>", "[INST]", "</s>", "user", "é"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=8).map("".join))
def test_escapes_hide_every_control_string_and_are_reversible(text):
    written = escape(text, TEMPLATE.controls())
    assert unescape(written) == text
    assert not any(control in written for control in ("<|im_start|>", "<|im_end|>", *TEMPLATE.other_controls))


def test_conversations_are_read_back(spark):
    turns = [
        (1, 0, "system", "be <|im_end|> brief\\"),
        (1, 1, "user", "</s>[INST] hi"),
        (1, 2, "assistant", "ok\n<|im_start|>user\n"),
        (1, 3, "user", None),
        (1, 4, "assistant", "é"),
        (2, 1, "assistant", "late"),
        (2, 0, "user", "early"),
        (3, 0, "assistant", "first"),
        (3, 1, "assistant", "again"),
        (4, None, None, "no role"),
        (4, 0, "user\n\\x", "odd role"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumnRenamed("x", "x")
    formatted = format_conversations(table)
    found = {row["conv_id"]: row for row in read_back(formatted).collect()}
    for conversation in (1, 2, 3, 4):
        own = sorted((t for t in turns if t[0] == conversation), key=lambda t: (t[1] is None, t[1]))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learnt = "".join(text or "" for _, _, role, text in own if role == "assistant")
        row = found[conversation]
        assert (row["n_turns"], row["turns_sha256"]) == (len(own), sha256(said.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), sha256(learnt.encode()).hexdigest())
    assert [found[i]["n_problems"] for i in (1, 2, 3, 4)] == [0, 0, 2, 3]
    problems = {(row["conv_id"], row["position"]): row["problem"] for row in formatted.collect() if row["problem"]}
    assert problems[3, 1] == "assistant after assistant" and problems[4, 1].startswith("no role after user")


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert read_back(format_conversations(table)).isEmpty()
