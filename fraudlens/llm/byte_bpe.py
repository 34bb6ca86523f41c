"""Byte-level BPE encoding and decoding by longest matches and backtracking.

Merging byte pairs by rank has one outcome for a piece of text: the only row of
tokens in which each token and each pair of neighbours, merged alone, comes out
as itself.  So the encoder takes the longest token at each place, found by an
Aho-Corasick automaton over the vocabulary with bytes as Latin-1 characters.
Where a token doesn't go with the one before it, it tries shorter ones, then
steps back.  Places from which no row of tokens went on are remembered, so the
time is linear in the text.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import ahocorasick
import regex
from pyspark.sql import Column, SparkSession

from fraudlens.llm.columns import per_value, whole
from fraudlens.llm.tokenizing import BYTE_LEVEL_PATTERN, SharedFile, TextEncoder, pack_ids

#: Neighbour checks a worker remembers, about 150 bytes each.
REMEMBERED_PAIRS = 500_000


def read_ranks(content: bytes) -> dict[str, int]:
    """Ranks by token from lines of base64 text and rank, bytes as Latin-1 characters."""
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines}


class BacktrackingEncoder:
    """Encodes single pieces of text, given as Latin-1 characters."""

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        self.reach = max(map(len, ranks))
        self.stretch = 4 * self.reach  # searched for longest matches at a time
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.shorter: dict[str, str] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, piece: str) -> list[str]:
        """Plain merging, lowest rank first and leftmost among equals."""
        parts, ranks = list(piece), self.ranks
        while len(parts) > 1:
            found = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
            lowest = min(found)
            if lowest == len(ranks):
                break
            at = found.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stable(self, before: str, token: str) -> bool:
        """Whether merging leaves the two as they are; ``before`` may be empty."""
        pair = (before, token)
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            known = self.merge(before + token) == [x for x in pair if x]
            self.pairs[pair] = known
        return known

    def prefix(self, token: str) -> str:
        """The longest shorter token that the token starts with, or an empty text."""
        if token not in self.shorter:
            cuts = (token[:n] for n in range(len(token) - 1, 0, -1))
            self.shorter[token] = next((x for x in cuts if x in self.ranks), "")
        return self.shorter[token]

    def encode(self, piece: str) -> list[int]:
        ranks, pairs = self.ranks, self.pairs
        if piece in ranks:
            return [ranks[piece]]
        tokens: list[str] = []
        dead: set[int] = set()
        at, size, before, token = 0, len(piece), "", ""
        # The longest matches one after another, for starts below ``sure``.
        matches, sure = iter(()), 0
        while at < size:
            if not token:
                if at >= sure:
                    end = at + self.stretch
                    matches = self.automaton.iter_long(piece[at:end])
                    sure = size if end >= size else end - self.reach
                token = next(matches)[1]
            longest = token
            while token:
                if not dead or at + len(token) not in dead:
                    fits = pairs.get((before, token))
                    if fits or fits is None and self.stable(before, token):
                        break
                token = self.prefix(token)
            if token is not longest:
                sure = 0
            if token:
                tokens.append(token)
                at += len(token)
                before, token = token, ""
            else:
                dead.add(at)
                token = tokens.pop()
                at -= len(token)
                before = tokens[-1] if tokens else ""
        return [ranks[x] for x in tokens]


@lru_cache(maxsize=2)
def _encoder(ranks: SharedFile) -> TextEncoder:
    encoder = BacktrackingEncoder(read_ranks(ranks()))

    def encode_piece(piece: str) -> bytes:
        return pack_ids(encoder.encode(piece.encode().decode("latin-1")))

    find = regex.compile(BYTE_LEVEL_PATTERN).findall

    def split(part: str) -> list[str]:
        one_word = part[:1] == " " and part.isascii() and part[1:].isalpha()
        return [part] if one_word else find(part)

    return TextEncoder(split, encode_piece)


@lru_cache(maxsize=2)
def _tokens(ranks: SharedFile) -> dict[int, bytes]:
    return {rank: token.encode("latin-1") for token, rank in read_ranks(ranks()).items()}


def encode_bpe(spark: SparkSession, path: str, column: str = "text") -> Column:
    """Packed ids (little-endian, 32 bits each) of the whole text; NULL counts as empty."""
    ranks = SharedFile(spark, path)
    return per_value(lambda text: _encoder(ranks).encode(text), "binary")(whole(column))


def decode_bpe(spark: SparkSession, path: str, column: str = "ids") -> Column:
    """The bytes that packed ids stand for."""
    ranks = SharedFile(spark, path)

    def decode(ids: bytes) -> bytes:
        return b"".join(map(_tokens(ranks).__getitem__, array("I", ids or b"")))

    return per_value(decode, "binary")(column)
