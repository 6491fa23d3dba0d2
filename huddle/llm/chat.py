"""Conversations as training text: a template, its turn order, and which text the loss covers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, declared as data.

    Every turn is ``before``, the role, a line break, the text and ``after``.
    ``order`` names the roles that may follow each role; ``start`` and ``end``
    stand for the ends of a conversation. Texts of the roles in ``learnt`` are
    under the loss mask, markers never are. Control strings inside a text are
    escaped: the template's own and those of ``other_controls``, which the
    tokenizer of another template might obey.
    """

    before: str = "<|im_start|>"
    after: str = "<|im_end|>\n"
    learnt: frozenset[str] = frozenset({"assistant"})
    order: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "start": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user", "end"}),
        }
    )
    other_controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")

    def controls(self) -> re.Pattern[str]:
        """The first character of every control string in a text."""
        strings = {self.before, self.after.strip(), *self.other_controls}
        return re.compile("(?=" + "|".join(map(re.escape, sorted(strings))) + ")(.)", re.DOTALL)

    def turns(self) -> re.Pattern[str]:
        """A written turn: its role and its text, both still escaped."""
        # A line break within a role carries an escape, so an odd number of backslashes follows it.
        role_end = r"\n(?!(?:\\\\)*\\(?!\\))"
        return re.compile(f"{re.escape(self.before)}(.*?){role_end}(.*?){re.escape(self.after)}", re.DOTALL)


def escape(text: str, controls: re.Pattern[str]) -> str:
    """Double every backslash, and put one behind the first character of each control string."""
    return controls.sub(lambda found: found[1] + ESCAPE, text.replace(ESCAPE, ESCAPE * 2))


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


def _by_conversation(conversations: DataFrame) -> DataFrame:
    order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]
    return conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(*order)


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Write every turn as text segments with loss flags.

    ``conversations`` has one row per turn: ``conv_id, turn, role, text``.
    Returns ``conv_id, position, segments, problem``: the turns of a
    conversation by ``turn`` (nulls last, ties by role and text), each with its
    ``segments`` of ``text`` and ``loss``. ``problem`` names a role that the
    turn order doesn't allow at this place, else it is null; such turns are
    written all the same. Null roles and texts count as empty, repeated rows
    are turns of their own, and other columns are ignored.

    Rows stream through sorted partitions, so a conversation of any length
    takes the memory of one batch. The result keeps conversations together
    and in order.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        controls = template.controls()
        current, state, position = object(), "start", 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["conv_id"] != current:
                    current, state, position = row["conv_id"], "start", 0
                role, text = row["role"] or "", row["text"] or ""
                allowed = role in template.order.get(state, ())
                written = escape(role, controls).replace("\n", "\n" + ESCAPE)
                segments = [
                    {"text": f"{template.before}{written}\n", "loss": False},
                    {"text": escape(text, controls), "loss": role in template.learnt},
                    {"text": template.after, "loss": False},
                ]
                problem = None if allowed else f"{role or 'no role'} after {state}"
                rows.append({"conv_id": current, "position": position, "segments": segments, "problem": problem})
                # After an unexpected role the order goes on from that role.
                state, position = role, position + 1
            yield pa.RecordBatch.from_pylist(rows, schema)

    segment = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    kind = conversations.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", kinds[kind]), ("position", pa.int64()), ("segments", pa.list_(segment)), ("problem", pa.string())])
    columns = f"conv_id {kind}, position long, segments array<struct<text: string, loss: boolean>>, problem string"
    return _by_conversation(conversations).mapInArrow(write, columns)


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of what the written text says, to compare with the conversations it was made from.

    ``formatted`` comes straight from :func:`format_conversations`. Roles and
    texts are parsed from the written text alone. Returns per conversation
    ``n_turns``, ``turns_sha256`` (role, line break, text, line break per
    turn), ``loss_chars`` and ``loss_sha256`` (the unescaped text under the
    loss mask), ``formatted_chars`` and ``n_problems``, which counts turns out
    of order and an end that the order doesn't allow.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = template.turns()
        current: dict | None = None

        def finished() -> pa.RecordBatch:
            ended = "end" in template.order.get(current["role"], ())
            values = {
                "conv_id": current["conv_id"],
                "n_turns": current["n_turns"],
                "turns_sha256": current["turns"].hexdigest(),
                "loss_chars": current["loss_chars"],
                "loss_sha256": current["loss"].hexdigest(),
                "formatted_chars": current["chars"],
                "n_problems": current["problems"] + (not ended),
            }
            return pa.RecordBatch.from_pydict({name: pa.array([value], None if name != "conv_id" else key_type) for name, value in values.items()})

        for batch in batches:
            key_type = batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                if row["position"] == 0:
                    if current:
                        yield finished()
                    current = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "chars": 0, "problems": 0, "role": ""}
                    current |= {"turns": sha256(), "loss": sha256()}
                written = "".join(segment["text"] for segment in row["segments"])
                for role, text in turns.findall(written):
                    current["role"] = unescape(role)
                    current["turns"].update(f"{current['role']}\n{unescape(text)}\n".encode())
                    current["n_turns"] += 1
                learnt = unescape("".join(segment["text"] for segment in row["segments"] if segment["loss"]))
                current["loss"].update(learnt.encode())
                current["loss_chars"] += len(learnt)
                current["chars"] += len(written)
                current["problems"] += row["problem"] is not None
        if current:
            yield finished()

    kind = formatted.schema["conv_id"].dataType.simpleString()
    counts = "loss_chars long, loss_sha256 string, formatted_chars long, n_problems long"
    return formatted.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, {counts}")
