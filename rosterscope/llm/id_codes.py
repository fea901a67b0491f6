"""Directly addressable codes: variable-length numbers with access to any one of them.

An id is split into 8-bit chunks, lowest first.  Level 0 holds the lowest chunk of every
id; a bitmap marks the ids that go on, and only those have a chunk on the next level.  A
directory of how many marks precede each 512-bit block tells where an id continues, so
any token is found in a few steps and nothing around it is decoded.

Layout, little-endian: ``DAC1``, number of levels, length of each level (all unsigned
64-bit but the first four bytes); then per level its chunks, bitmap and directory.
"""

from __future__ import annotations

import numpy as np

MAGIC = b"DAC1"
BLOCK_BYTES = 64
ONES = np.bitwise_count(np.arange(256, dtype=np.uint8)).astype(np.int64)


def encode_ids(ids: np.ndarray) -> bytes:
    """Code of an array of unsigned 32-bit ids."""
    rest, levels = np.asarray(ids, dtype=np.uint32), []
    while True:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % BLOCK_BYTES))
        marks = ONES[bitmap].reshape(-1, BLOCK_BYTES).sum(axis=1)
        directory = np.concatenate([[0], np.cumsum(marks)]).astype("<u8")
        levels.append((len(rest), (rest & 255).astype(np.uint8), bitmap, directory))
        if not more.any():
            break
        rest = rest[more] >> 8
    head = np.array([len(levels), *[n for n, *_ in levels]], dtype="<u8").tobytes()
    return b"".join([MAGIC, head, *[part.tobytes() for _, *parts in levels for part in parts]])


class IdCode:
    """Reads ids from a code, by position."""

    def __init__(self, code: bytes):
        if bytes(code[:4]) != MAGIC:
            raise ValueError("not a token id code")
        count = int(np.frombuffer(code, "<u8", 1, 4)[0])
        lengths = np.frombuffer(code, "<u8", count, 12).tolist()
        at, self.levels, self.length = 12 + 8 * count, [], lengths[0]
        for n in lengths:
            blocks = -(-n // (8 * BLOCK_BYTES))
            parts = []
            for kind, size in (("u1", n), ("u1", blocks * BLOCK_BYTES), ("<u8", blocks + 1)):
                parts.append(np.frombuffer(code, kind, size, at))
                at += parts[-1].nbytes
            self.levels.append(tuple(parts))

    def marks_before(self, level: int, i: int) -> int:
        """How many of the first ``i`` ids of a level go on to the next."""
        _, bitmap, directory = self.levels[level]
        block, byte = i // (8 * BLOCK_BYTES), i // 8
        marks = int(directory[block]) + int(ONES[bitmap[block * BLOCK_BYTES:byte]].sum())
        return marks + (int(bitmap[byte] & ((1 << i % 8) - 1)).bit_count() if i % 8 else 0)

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.length:
            raise IndexError(i)
        value = 0
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * level)
            if not bitmap[i // 8] >> (i % 8) & 1:
                break
            i = self.marks_before(level, i)
        return value

    def slice(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``; only these are decoded."""
        out = np.zeros(end - start, dtype="<u4")
        places = np.arange(end - start)
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            if start == end:
                break
            out[places] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            first = start // 8
            bits = np.unpackbits(bitmap[first:-(-end // 8)], bitorder="little")
            places = places[bits[start - 8 * first:end - 8 * first].astype(bool)]
            start = self.marks_before(level, start)
            end = start + len(places)
        return out
