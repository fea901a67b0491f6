"""Formatted conversations are read back as they went in."""

from __future__ import annotations

import hashlib
import random

import pytest

from rosterscope.llm import chat, queries

# Made-up texts with control strings, escaped ones and halves of them.
TRICKY = ["", "plain", "<|end|>\n", "<\\|end|>", "<", "|turn|>", "<\\", "\\|", "<|image|>", "é 🙂\n", "<|turn|>user<|text|>x"]


def test_texts_are_escaped_reversibly():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("<|\\>a", k=rng.randint(0, 9)))
        assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text


def part(kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None):
    return (kind, text, ref, width, height, seconds, pages)


def test_attachments_become_counted_placeholders_in_order(spark):
    content = [part("text", "see <"), part("text", "|x"), part("image", ref="a.png", width=57, height=28), None,
               part("text", "and"), part("audio", ref="b.wav", seconds=2.01), part("document", ref="c.pdf", pages=3),
               part("video", ref="d.mp4"), part(None, "end")]
    rows = [(1, 2, "user", content, 5), (1, 3, "assistant", content[:1], 5), (1, 1, "system", None, 5)]
    df = spark.createDataFrame(rows, f"conv_id long, turn int, role string, content array<{chat.PART}>, text int")
    out, = chat.format_conversations(df).collect()
    assert (out.conv_id, out.block, out.piece, out.n_turns) == (1, 0, 0, 3)
    assert chat.read_turns(out.text) == [("system", ""), ("user", "see <|xandend"), ("assistant", "see <")]
    assert [(a.kind, a.ref, a.tokens) for a in out.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 51), ("document", "c.pdf", 3072), ("document", "d.mp4", 1024)]
    for a in out.attachments:
        assert out.text[a.offset:].startswith(f"<|{a.kind}|>")
    assert [out.text[s.start:s.end] for s in out.loss] == ["see <"]
    assert chat.format_conversations(df.limit(0)).count() == 0


@pytest.mark.parametrize("turns_per_row,chars_per_row", [(1024, 1 << 24), (2, 40)])
def test_digests_hold_every_turn_once(spark, monkeypatch, turns_per_row, chars_per_row):
    monkeypatch.setattr(chat, "TURNS_PER_ROW", turns_per_row)
    monkeypatch.setattr(chat, "CHARS_PER_ROW", chars_per_row)
    rng = random.Random(8)
    rows = [(conv, turn, rng.choice(["user", "assistant", None, "<|text|>"]), "".join(rng.choices(TRICKY, k=3)))
            for conv in range(12) for turn in range(rng.randint(1, 9))]
    rows += [(50, 0, "assistant", None), (51, None, "user", "first"), (51, 4, "user", "then"), (None, 0, "user", "x"),
             (52, 1, "assistant", "long " * 50_000), (53, 1, "user", "twice"), (53, 1, "user", "twice")]
    want = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        said = want.setdefault(conv, [0, "", ""])
        said[0] += 1
        said[1] += f"{role or ''}\n{text or ''}\n"
        said[2] += (text or "") if role == "assistant" else ""
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = queries.digest_chats(df).collect()
    assert len(out) == len(want)
    for r in out:
        turns, said, loss = want[r.conv_id]
        assert (r.n_turns, r.turns_sha256) == (turns, hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert r.formatted_chars >= len(said)
