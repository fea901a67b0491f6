r"""Formats conversations of typed content as training texts.

A turn is ``<|turn|>role<|text|>content<|end|>`` and a line break.  Its content is a list of
parts; a visitor writes texts as they are and a placeholder for every image, recording or
document, in order, and notes what each placeholder stands for and how many tokens that
takes.  All control strings begin with ``<|``.  Where texts hold those characters, a backslash
goes in between, and one more where backslashes already are, so texts are read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
ATTACHMENTS = re.compile(r"<\|(image|audio|document)\|>")

PART = "struct<kind string, text string, ref string, width int, height int, seconds double, pages int>"
FORMATTED = ("conv_id long, block long, piece int, n_turns long, text string, "
             "loss array<struct<start: long, end: long>>, "
             "attachments array<struct<offset: long, kind: string, ref: string, tokens: long>>")
# A conversation of up to this many turns and characters is one row.
TURNS_PER_ROW = 1024
CHARS_PER_ROW = 1 << 24


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass(frozen=True)
class TokenCosts:
    """Tokens that an attachment takes; one of unknown size counts as the smallest."""

    image_patch: int = 28
    audio_per_second: float = 25.0
    document_per_page: int = 1024


@dataclass
class Flattener:
    """Visits the parts of a turn's content and writes them one after the other."""

    costs: TokenCosts
    written: list[str] = field(default_factory=list)
    length: int = 0
    texts: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict | None) -> None:
        kind = (part or {}).get("kind") or "text"
        getattr(self, f"visit_{kind}", self.visit_document)(part or {})

    def visit_text(self, part: dict) -> None:
        self.texts.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        across, down = (ceil(max(part[side] or 1, 1) / self.costs.image_patch) for side in ("width", "height"))
        self.attach("image", part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach("audio", part, max(1, ceil((part["seconds"] or 0) * self.costs.audio_per_second)))

    def visit_document(self, part: dict) -> None:
        self.attach("document", part, max(part["pages"] or 1, 1) * self.costs.document_per_page)

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def end_text(self) -> None:
        # Texts side by side are escaped together, as a control string may span them.
        if text := escape("".join(self.texts)):
            self.spans.append((self.length, self.length + len(text)))
            self.write(text)
        self.texts = []

    def attach(self, kind: str, part: dict, tokens: int) -> None:
        self.end_text()
        self.attachments.append({"offset": self.length, "kind": kind, "ref": part["ref"], "tokens": tokens})
        self.write(f"<|{kind}|>")


def text_part(text: Column) -> Column:
    """Content that is a single text, null being an empty one."""
    fields = [F.lit(None).cast(kind).alias(name) for name, kind in (
        ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *fields))


def format_conversations(turns: DataFrame, content: str = "content", key: str = "conv_id",
                         turn: str = "turn", role: str = "role", trained: tuple[str, ...] = ("assistant",),
                         costs: TokenCosts = TokenCosts()) -> DataFrame:
    """Training text of each conversation, with its loss mask and attachments.

    ``turns`` has a row per turn; ``content`` is an array of ``PART``.  Columns: ``conv_id,
    block, piece, n_turns, text``, ``loss`` (spans of ``text`` that hold what the ``trained``
    roles say, in characters) and ``attachments`` (where each placeholder is, its kind and
    reference, and the tokens it takes).  A conversation of more than ``TURNS_PER_ROW`` turn
    numbers or ``CHARS_PER_ROW`` characters comes in several rows, in order of ``block`` and
    ``piece``, which different tasks may write.

    Turns follow each other by number, null first; repeated ones all stay, ordered by role and
    content.  Null roles, contents, parts and texts are empty, a null key is a conversation of
    its own, and a part of another kind counts as a document.  Other columns are ignored; an
    empty table stays empty.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, row, texts, length = None, None, [], 0

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{**row, "text": "".join(texts)}], schema=schema)

        for batch in batches:
            for said in batch.to_pylist():
                here = said["conv_id"], said["block"]
                if row is None or here != at or length >= CHARS_PER_ROW:
                    if row is not None:
                        yield finished()
                    piece = row["piece"] + 1 if row is not None and here == at else 0
                    at, texts, length = here, [], 0
                    row = {"conv_id": here[0], "block": here[1], "piece": piece, "n_turns": 0,
                           "loss": [], "attachments": []}
                flat = Flattener(costs, length=length)
                flat.write(f"{TURN}{escape(said['role'] or '')}{TEXT}")
                for part in said["content"] or []:
                    flat.visit(part)
                flat.end_text()
                flat.write(END)
                if said["role"] in trained:
                    row["loss"] += [{"start": start, "end": end} for start, end in flat.spans]
                row["attachments"] += flat.attachments
                row["n_turns"] += 1
                texts += flat.written
                length = flat.length
        if row is not None:
            yield finished()

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    attachment = pa.struct([("offset", pa.int64()), ("kind", pa.string()), ("ref", pa.string()),
                            ("tokens", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("piece", pa.int32()),
                        ("n_turns", pa.int64()), ("text", pa.string()), ("loss", pa.list_(span)),
                        ("attachments", pa.list_(attachment))])
    order = ["conv_id", "block", "turn", "role", "_hash"]
    return (turns.select(F.col(key).cast("long").alias("conv_id"),
                         F.floor(F.col(turn) / TURNS_PER_ROW).cast("long").alias("block"),
                         F.col(turn).alias("turn"), F.col(role).alias("role"),
                         F.col(content).alias("content"), F.xxhash64(content).alias("_hash"))
            .repartition("conv_id", "block").sortWithinPartitions(*order)
            .select("conv_id", "block", "role", "content").mapInArrow(write, FORMATTED))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation, without its attachments."""
    return [(unescape(role), "".join(map(unescape, ATTACHMENTS.split(content)[::2])))
            for role, content in TURNS.findall(text)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per formatted conversation, with digests of what is read back from it.

    ``turns_sha256`` is that of each turn's role and text, a line break after either;
    ``loss_chars`` and ``loss_sha256`` are those of the texts under the loss mask.  A digest
    needs a conversation in order, so one task passes through all of its rows, one at a time.
    """
    columns = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, seen = None, None

        def finished() -> pa.RecordBatch:
            turns, said, chars, loss, length = seen
            row = (at[0], turns, said.hexdigest(), chars, loss.hexdigest(), length)
            return pa.RecordBatch.from_pylist([dict(zip(columns, row))], schema=schema)

        for batch in batches:
            for row in batch.to_pylist():
                if at != (row["conv_id"],):
                    if at is not None:
                        yield finished()
                    at, seen = (row["conv_id"],), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["text"]):
                    seen[0] += 1
                    seen[1].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    text = unescape(row["text"][span["start"]:span["end"]])
                    seen[2] += len(text)
                    seen[3].update(text.encode())
                seen[4] += len(row["text"])
        if at is not None:
            yield finished()

    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    schema = pa.schema(list(zip(columns, kinds)))
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "block", "piece")
            .select("conv_id", "text", "loss").mapInArrow(
                digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                        "loss_sha256 string, formatted_chars long"))
