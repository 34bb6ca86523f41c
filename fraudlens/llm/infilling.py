"""Fill-in-the-middle training texts: cut a document twice and move its middle to the end.

Cuts fall between units, which are runs of ASCII letters or single other
characters.  To find the cut before unit k, a text is split into blocks of fixed
size, whose counts of units and code points stand in a Fenwick tree.  A descent
by halving steps leads to the block that holds the cut, and only that block is
searched.  So a text needs no list of its units, however long it is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.llm.columns import per_value, utf8

BLOCK_BYTES = 4_096
#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: In percent: documents that are cut, and those of them whose suffix comes first.
CUT_SHARE = 90
SUFFIX_FIRST_SHARE = 20

RESULT = "struct<n:long,form:string,prefix_chars:long,middle_chars:long,output:string>"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: Bytes with which a code point starts.
_START = (np.arange(256) & 0xC0) != 0x80


class CutTree:
    """Unit and code-point counts of a UTF-8 text's blocks, summed in a Fenwick tree."""

    def __init__(self, text: bytes, block: int = BLOCK_BYTES):
        self.text, self.block = np.frombuffer(text, np.uint8), block
        self.blocks = -(-len(text) // block)
        counts = np.zeros((self.blocks + 1, 2), np.int64)
        for at in range(self.blocks):
            counts[at + 1] = np.count_nonzero(self._unit_starts(at)), np.count_nonzero(_START[self._bytes(at)])
        sums = counts.cumsum(axis=0)
        at = np.arange(self.blocks + 1)
        # Node i holds the blocks after i without its lowest bit, up to i.
        self.tree = (sums - sums[at & (at - 1)]).tolist() if self.blocks else [[0, 0]]
        self.units, self.points = sums[-1].tolist()

    def _bytes(self, at: int) -> np.ndarray:
        return self.text[at * self.block : (at + 1) * self.block]

    def _unit_starts(self, at: int) -> np.ndarray:
        """Which bytes of a block start a unit: code points, but for letters after a letter."""
        data = self._bytes(at)
        letters = _LETTER[data]
        starts = _START[data]
        starts[1:] &= ~(letters[1:] & letters[:-1])
        if at and letters[0] and _LETTER[self.text[at * self.block - 1]]:
            starts[0] = False
        return starts

    def cut(self, unit: int) -> tuple[int, int]:
        """Bytes and code points before a unit, given by its number from 0; the end for ``units``."""
        if unit >= self.units:
            return len(self.text), self.points
        at, points, step = 0, 0, 1 << self.blocks.bit_length()
        while step := step >> 1:
            if at + step <= self.blocks and self.tree[at + step][0] <= unit:
                at += step
                unit -= self.tree[at][0]
                points += self.tree[at][1]
        inside = int(np.flatnonzero(self._unit_starts(at))[unit])
        return at * self.block + inside, points + np.count_nonzero(_START[self._bytes(at)[:inside]])


def rearrange(text: bytes, draws: list[int]) -> dict:
    """Cut a text by four numbers: two choose the cuts, the others its form.

    A text that is empty or holds one of the marks stays plain.
    """
    tree = CutTree(text)
    marks = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]
    if not text or draws[2] % 100 >= CUT_SHARE or any(x in text for x in marks):
        return {"n": tree.units, "form": "plain", "output": text}
    first, last = sorted(draw % (tree.units + 1) for draw in draws[:2])
    (a, before), (b, up_to) = tree.cut(first), tree.cut(last)
    parts = [marks[0] + text[:a], marks[1] + text[b:]]
    suffix_first = draws[3] % 100 < SUFFIX_FIRST_SHARE
    return {
        "n": tree.units,
        "form": "spm" if suffix_first else "psm",
        "prefix_chars": before,
        "middle_chars": up_to - before,
        "output": b"".join([*(reversed(parts) if suffix_first else parts), marks[2], text[a:b]]),
    }


def fill_in_middle(column: str = "text", key: str = "doc_id", seed: int = 1) -> Column:
    """Units, form, lengths and output of each whole text.

    ``psm`` outputs hold prefix, suffix and middle in this order, ``spm`` outputs
    the suffix first.  All draws come from the SHA-256 of seed and key, so that a
    document gives the same output in every run; a missing key counts as empty.
    A NULL text counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)))
    cut = per_value(lambda row: rearrange(row["text"], row["draws"]), RESULT)
    return cut(F.struct(utf8(column).alias("text"), draws.alias("draws")))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made of; marks stand in it once, so they show its parts."""
    text = F.col(output)

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(text, start, -1), end, 1)

    middle = F.substring_index(text, MIDDLE, -1)
    return (
        F.when(F.col(form) == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(F.col(form) == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(text)
    )
