"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ID_TYPE = "<u4"
ID_BYTES = 4
# Words, and pieces of words, whose ids a worker remembers before it forgets those not in use
# (about 50 MB each).
REMEMBERED = 1 << 18
# Characters encoded at once.
BLOCK_CHARS = 1 << 20
# Where byte-level BPE tokenizers cut a text before they look for tokens.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in such a tokenizer's vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word only once.

    A space that follows a non-space always starts a new token in such a tokenizer, so a
    text's ids are those of its space-led words, one after the other, and a word's those of
    its letters and its punctuation.  Texts in which white space precedes a space, or that
    hold one of the tokenizer's special strings, are encoded whole; so are all texts of
    tokenizers of another kind.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        cut = repr(self.tokenizer.pre_tokenizer)
        by_words = (self.tokenizer.normalizer is None and "use_regex=True" in cut
                    and cut.startswith("ByteLevel(add_prefix_space=False"))
        # An empty string is in every text.
        self.whole = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()
                      ] if by_words else [""]

    def ids(self, text: str) -> bytes:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, dtype=ID_TYPE).tobytes()

    def piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
            found = self.pieces[piece] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return found

    def learn(self, words: list[str], needed: list[str]) -> None:
        """Remember the ids of space-led words; where room is short, forget all but ``needed``."""
        if len(self.words) + len(words) > REMEMBERED:
            self.words = {w: self.words[w] for w in needed if w in self.words}
        if len(self.pieces) > REMEMBERED:
            self.pieces = {}
        ids: list[bytes] = []
        for piece in PIECES.findall(" " + " ".join(words)):
            if piece[0] == " ":
                ids.append(self.piece(piece))
            else:
                ids[-1] += self.piece(piece)
        self.words.update(zip(words, ids, strict=True))

    def encode_block(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of texts without special strings: each distinct word is looked up once."""
        heads, rests = zip(*[(head, rest if space else None)
                             for head, space, rest in (t.partition(" ") for t in texts)])
        split = pc.split_pattern(pa.array(rests, pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # White space before a space: such a word does not end where its tokens do.
        open_end = np.array([not w or w[-1].isspace() for w in distinct], dtype=bool)
        missing = [w for w, skip in zip(distinct, open_end) if not skip and w not in self.words]
        if missing:
            self.learn(missing, distinct)
        ids = [self.words.get(w, b"") for w in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // ID_BYTES
        # Where each word's ids lie among those of the distinct words, id by id.
        word = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        place = np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], lengths)
        place += np.arange(ends[-1])
        tokens = np.frombuffer(b"".join(ids), dtype=ID_TYPE)[place]
        last = np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy())
        first = np.concatenate([[0], last[:-1]])
        skipped = np.concatenate([[0], np.cumsum(open_end[word])])
        whole = skipped[last] > skipped[first]
        for i, (a, b) in enumerate(zip(ends[first].tolist(), ends[last].tolist())):
            if whole[i] or heads[i][-1:].isspace():
                yield self.ids(texts[i])
            else:
                yield b"".join([*map(self.piece, PIECES.findall(heads[i])), tokens[a:b].tobytes()])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        block, chars = [], 0
        for text in texts:
            whole = any(special in text for special in self.whole)
            if block and (whole or chars + len(text) > BLOCK_CHARS):
                yield from self.encode_block(block)
                block, chars = [], 0
            if whole:
                yield self.ids(text)
            else:
                block.append(text)
                chars += len(text)
        if block:
            yield from self.encode_block(block)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker process's encoder for ``path``."""
    return TextEncoder(path)


def release_encoders() -> None:
    """Free what tokenizing left in a reused worker process, before other work on texts."""
    encoder.cache_clear()


# Rows that Spark hands to a Python worker at once, where they hold whole texts.
TEXTS_PER_BATCH = 1000


def small_text_batches(spark: SparkSession) -> None:
    """Bound what workers hold of long texts; the session's default batch has 10,000 rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def text_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The batches, each one's memory given back to the system once it is worked through.

    Allocators otherwise keep what the longest texts needed for as long as the worker lives.
    """
    for texts in batches:
        yield texts
        del texts
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def token_ids(text: Column, tokenizer: str, end_id: int | None = None) -> Column:
    """Binary column of a text's ids, followed by ``end_id``; a null text is empty."""
    tail = b"" if end_id is None else np.array([end_id], dtype=ID_TYPE).tobytes()

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in text_batches(batches):
            yield pd.Series([ids + tail for ids in encoder(tokenizer).encode(texts.fillna(""))],
                            dtype=object)

    return encode(text)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text; a null text has none."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in text_batches(batches):
            yield pd.Series([len(ids) // ID_BYTES
                             for ids in encoder(tokenizer).encode(texts.fillna(""))], dtype="int64")

    return count(text)
