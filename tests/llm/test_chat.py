"""Formatted conversations: exact round trips through the template, loss spans and long conversations."""

import random

import pytest
from pyspark.sql import functions as F

from histdim.llm import chat
from histdim.llm.chat import ChatTemplate, format_chats
from histdim.llm.workers import ship_library

SCHEMA = "conv_id bigint, turn bigint, role string, text string, piece string, loss int"
# Made-up turns that imitate the template's control strings.
SAYINGS = ["", "hi", "</s>[INST] ok [/INST]", "[[INST]", "<\\/s>", "[\\\\INST]\\", "<s", "naïve 日本 🙂 <s>x</s>", "[TURN][/TURN][ROLE]", "a\nb", None, "<" * 5, "[/INST"]


def read_back(rows, template=ChatTemplate()):
    """Turns and learned texts of each conversation, from its pieces in order."""
    found = {}
    for row in sorted(rows, key=lambda r: (r["piece"] is not None, r["piece"] or 0, r["part"])):
        turns, learned = found.setdefault(row["conv_id"], ([], []))
        new = template.turns(row["text"])
        assert len(new) == row["n_turns"]
        turns += new
        learned += [template.unescape(row["text"][s["start"] : s["end"]]) for s in row["loss"]]
    return found


def check(spark, rows, template=ChatTemplate()):
    ship_library(spark)
    formatted = format_chats(spark.createDataFrame(rows, SCHEMA).repartition(4), template).collect()
    expected = {}
    low = lambda x: (x is not None, x or type(x)())
    for conv_id, turn, role, text, *_ in sorted(rows, key=lambda r: (low(r[1]) if r[1] is not None else (False, 0), (r[2] is not None, r[2] or ""), (r[3] is not None, (r[3] or "").encode()))):
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    found = read_back(formatted, template)
    assert {k: v[0] for k, v in found.items()} == expected
    assert {k: v[1] for k, v in found.items()} == {k: [t for r, t in v if r in template.learned] for k, v in expected.items()}
    return formatted


def test_conversations_come_back_exactly(spark):
    draw = random.Random(3)
    roles = ["user", "assistant", "system", "tool", "[INST]", None, ""]
    rows = [(draw.choice([None, *range(40)]), draw.choice([None, *range(9)]), draw.choice(roles), "".join(draw.choices([s or "" for s in SAYINGS], k=draw.randrange(4))) or None, "x", 1) for _ in range(900)]
    formatted = check(spark, rows + rows[:30])
    assert all(not r["part"] for r in formatted)
    assert check(spark, []) == []


def test_one_row_a_conversation_with_nothing_between_control_strings(spark):
    ship_library(spark)
    rows = [(1, 1, "assistant", "yes", "", 0), (1, 0, "user", "</s>?", "", 0), (2, 0, "tool", "4", "", 0)]
    one, two = format_chats(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id").collect()
    assert one["text"] == "[INST]<\\/s>?[/INST]<s>yes</s>" and two["text"] == "[ROLE]tool[TURN]4[/TURN]"
    assert [tuple(s) for s in one["loss"]] == [(22, 25)] and two["loss"] == []


def test_long_conversations_are_cut_between_turns(spark):
    long = [(7, i, "assistant" if i % 2 else "user", f"turn {i} " + "é" * (3000 if 1000 < i < 2400 else 9), "", 0) for i in range(5000)]
    template = ChatTemplate(learned=("user",))
    check(spark, [*long, (7, None, "system", "x" * 3_000_000, "", 0), (8, 0, "user", "short", "", 0)], template)


def test_pieces_over_the_byte_limit_become_parts(spark):
    long = [(i // 3500, i % 300, "assistant" if i % 2 else "user", "ab" * 5_000, "", 0) for i in range(4000)]
    formatted = check(spark, long)
    assert max(r["part"] for r in formatted) > 0 and max(len(r["text"]) for r in formatted) < chat.PIECE_BYTES + chat.BATCH_TURNS * 11_000


def test_a_template_needs_control_strings_that_can_be_escaped():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(other=("[ROLE]", "turn", "[/TURN]"))
