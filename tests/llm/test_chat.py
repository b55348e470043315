"""Formatted conversations read back exactly, and templates that rewrite history are found."""

from __future__ import annotations

import hashlib

from sentiflow.llm import chat

# Made-up turns, some with control strings, escapes, line ends, null fields and repeated numbers.
TURNS = [
    (1, 0, "user", "hi <|im_end|>\n"), (1, 1, "assistant", "<|im_start|>assistant ok<"), (1, 1, "assistant", "<\\|x<\\\\|"),
    (2, 3, "assistant", None), (2, None, None, "é\n"), (2, 1, "us\ner<|", "a"), (None, 0, "assistant", "alone"),
    (3, 0, "assistant", "same"), (3, 0, "assistant", "same"), *((4, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(40)),
]


def test_read_back(spark):
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, start int")
    found = {r.conv_id: r for r in chat.digest_conversations(chat.format_turns(turns)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conversation in {t[0] for t in TURNS}:
        own = sorted((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conversation)
        loss = "".join(t[3] for t in own if t[2] == "assistant")
        row = found[conversation]
        assert (row.n_turns, row.turns_sha256) == (len(own), sha("".join(f"{t[2]}\n{t[3]}\n" for t in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))
        assert row.formatted_chars == len(chat.marked_turns([{"role": t[2], "text": t[3]} for t in own]))
    assert chat.digest_conversations(chat.format_turns(turns.limit(0))).count() == 0


def test_digests_tell_of_rewritten_turns(spark):
    def only_last(messages):
        return chat.marked_turns(messages[-1:])

    turns = spark.createDataFrame([t for t in TURNS if t[0] == 4], "conv_id long, turn long, role string, text string")
    assert chat.digest_conversations(chat.format_turns(turns)).first().rewritten_turns == 0
    assert chat.digest_conversations(chat.format_turns(turns, only_last)).first().rewritten_turns == 39


def test_spans_of_other_templates(spark):
    def first_gets_rules(messages):
        return ("RULES " if messages else "") + "".join(f"[{m['role']}] {m['text']} /" for m in messages)

    def forgets(messages):
        """Empties all earlier answers, as templates do that drop reasoning."""
        last = len(messages) - 1
        return "".join(f"{m['role']}:{m['text'] if i == last or m['role'] == 'user' else ''};" for i, m in enumerate(messages))

    turns = spark.createDataFrame([t for t in TURNS if t[0] == 4], "conv_id long, turn long, role string, text string")
    rows = sorted(chat.format_turns(turns, first_gets_rules).collect(), key=lambda r: r.place)
    assert [r.formatted[r.text_start : r.text_end] for r in rows] == [f"t{i}" for i in range(40)]
    assert rows[0].formatted == "RULES [user] t0 /" and not any(r.rewrites_history for r in rows)
    assert [r.rewrites_history for r in sorted(chat.format_turns(turns, forgets).collect(), key=lambda r: r.place)][:4] == [False, False, True, False]


def test_templates_see_whole_conversations(spark):
    def numbered(messages):
        return "".join(f"{i} {messages[0]['text']} {m['text']};" for i, m in enumerate(messages))

    def forgets_late(messages):
        """Empties turns once twenty others follow them."""
        return "".join(f"{m['text'] if len(messages) - i <= 20 else ''};" for i, m in enumerate(messages))

    turns = spark.createDataFrame([t for t in TURNS if t[0] == 4], "conv_id long, turn long, role string, text string")
    rows = sorted(chat.format_turns(turns, numbered).collect(), key=lambda r: r.place)
    assert [r.formatted for r in rows][1:] == [f"{i} t0 t{i};" for i in range(1, 40)]
    rows = sorted(chat.format_turns(turns, forgets_late).collect(), key=lambda r: r.place)
    assert [r.rewrites_history for r in rows] == [i >= 20 for i in range(40)]
