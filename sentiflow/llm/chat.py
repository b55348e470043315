"""Chat formatting with any template: where each turn and its text land in the output, and what to train on.

A template is a function from a list of messages to text.  It is treated as a black box: successive
prefixes of a conversation are rendered and compared, so what a turn adds is its span.  A template
whose output for a longer prefix doesn't start with that of the shorter one rewrites history.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.frames import quoted

Message = dict[str, str]
Template = Callable[[list[Message]], str]
FORMATTED = (
    "conv_id long, place long, role string, formatted string, start long, text_start long, text_end long, "
    "in_loss boolean, rewrites_history boolean"
)


def escape(text: str) -> str:
    """Text in which no control string can occur: every ``<|`` gets a backslash inside."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def marked_turns(messages: list[Message]) -> str:
    """The template used here: each turn between control strings, with control strings in its text escaped."""
    role = lambda m: escape(m["role"]).replace("\n", "<|nl|>")
    return "".join(f"<|im_start|>{role(m)}\n{escape(m['text'])}<|im_end|>\n" for m in messages)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one turn that ``marked_turns`` wrote."""
    role, _, text = formatted.removeprefix("<|im_start|>").removesuffix("<|im_end|>\n").partition("\n")
    return unescape(role.replace("<|nl|>", "\n")), unescape(text)


def added(old: str, new: str) -> str:
    """What a longer prefix adds to the output of a shorter one; all of it if it rewrites what was there."""
    return new[len(old) :] if new.startswith(old) else new


def text_bounds(template: Template, before: list[Message], old: str, message: Message, span: str) -> tuple[int, int]:
    """Where the message's text stands in its span, found by rendering two one-letter texts in its place."""
    one, two = (added(old, template([*before, message | {"text": letter}])) for letter in "ab")
    head = next((i for i, (x, y) in enumerate(zip(one, two)) if x != y), len(one))
    return head, max(head, len(span) - (len(one) - head - 1))


def format_turns(
    turns: DataFrame, template: Template = marked_turns, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text", loss_role: str = "assistant",
) -> DataFrame:
    """Format every conversation, one row per turn in the order of the output.

    ``formatted`` is the turn's span and ``start`` its offset in the conversation's output; the text stands
    from ``text_start`` to ``text_end`` of the span; ``in_loss`` marks turns of ``loss_role``, whose texts are
    trained on.  ``rewrites_history`` marks turns that change the output of turns before them.  The template renders
    every prefix of a conversation, so cost grows with the square of its length.  Turns go by number, null first; equal numbers by role and text, and
    repeated rows are repeated turns.  Null roles and texts are empty; rows without a conversation form one.
    """
    rows = turns.select(
        quoted(conv_id).cast("long").alias("conv_id"), quoted(turn).alias("turn"),
        F.coalesce(quoted(role), F.lit("")).alias("role"), F.coalesce(quoted(text), F.lit("")).alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, before, old, place, start = (), [], "", 0, 0
        for batch in batches:
            out = []
            for conversation, name, said in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if current != (conversation,):
                    current, before, old, place, start = (conversation,), [], template([]), 0, 0
                message = {"role": name, "text": said}
                new = template([*before, message])
                span = added(old, new)
                a, b = text_bounds(template, before, old, message, span)
                out.append((conversation, place, name, span, start, a, b, name == loss_role, not new.startswith(old)))
                before.append(message)
                old = new
                place, start = place + 1, start + len(span)
            if out:
                i, s, t = pa.int64(), pa.string(), pa.bool_()
                kinds = (i, i, s, s, i, i, i, t, t)
                names = ["conv_id", "place", "role", "formatted", "start", "text_start", "text_end", "in_loss", "rewrites_history"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, FORMATTED)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the trained-on texts, read back from the output.

    Returns conv_id, n_turns, turns_sha256 (role, line end, text, line end for each turn), loss_chars, loss_sha256,
    formatted_chars and rewritten_turns, the number of turns that changed the output of earlier ones.  Texts are hashed as they pass, so a conversation needn't fit in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, loss, counts = (), hashlib.sha256(), hashlib.sha256(), [0, 0, 0, 0]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "rewritten_turns"]

        def row() -> tuple:
            return *current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), *counts[2:]

        def packed(out: list[tuple]) -> pa.RecordBatch:
            i, s = pa.int64(), pa.string()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (i, i, s, i, s, i, i))], names=names)

        for batch in batches:
            out = []
            columns = ("conv_id", "formatted", "text_start", "text_end", "in_loss", "rewrites_history")
            for conversation, span, a, b, in_loss, rewrites in zip(*(batch.column(c).to_pylist() for c in columns)):
                if current != (conversation,):
                    if current:
                        out.append(row())
                    current, turns, loss, counts = (conversation,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0, 0]
                turns.update("{}\n{}\n".format(*read_turn(span)).encode())
                trained = unescape(span[a:b]) if in_loss else ""
                loss.update(trained.encode())
                counts = [counts[0] + 1, counts[1] + len(trained), counts[2] + len(span), counts[3] + rewrites]
            if out:
                yield packed(out)
        if current:
            yield packed([row()])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, rewritten_turns long"
    narrow = formatted.select("conv_id", "place", "formatted", "text_start", "text_end", "in_loss", "rewrites_history")
    return narrow.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, schema)
