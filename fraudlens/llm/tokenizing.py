"""Token ids of whole texts by a stored vocabulary, with repeated words encoded once.

Neither kind of vocabulary here merges across the start of a run of white
space, so a text can be cut there and each part encoded on its own.  A worker
remembers the ids of parts it has seen, which saves most of the work in
natural text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from fraudlens.llm.columns import per_value, whole

#: How byte-level vocabularies split a text before merging bytes.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Parts a worker remembers, about 200 bytes each, and the longest of them.
REMEMBERED_PARTS = 200_000
LONGEST_REMEMBERED = 64

_BLANK_BEFORE_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")
# Characters on which every Unicode version agrees about letters, digits and case.
_PLAIN = re.compile(r"[\n\x20-\x7eÀ-ÿ]*")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class TextEncoder(dict):
    """Packed ids by part of a text, each part given without its leading space.

    ``split`` cuts a part into the pieces that a vocabulary encodes separately,
    and ``encode_piece`` encodes one.  ``lead`` is how pieces show that a space
    came before them.  For parts that ``split`` returns None for,
    ``encode_whole`` is asked instead.
    """

    def __init__(
        self,
        split: Callable[[str], list[str] | None],
        encode_piece: Callable[[str], bytes],
        lead: str = " ",
        encode_whole: Callable[[str], bytes] | None = None,
    ):
        self.split, self.encode_piece, self.encode_whole = split, encode_piece, encode_whole
        self.lead = lead
        self.inner: dict[str, bytes] = {}  # pieces without a space before them

    def __missing__(self, part: str) -> bytes:
        pieces = self.split(" " + part)
        if pieces is not None and len(pieces) == 1:
            ids = self.encode_piece(pieces[0])
        else:
            ids = self._join(" " + part, pieces)
        if len(part) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PARTS:
                self.clear()
            self[part] = ids
        return ids

    def _join(self, part: str, pieces: list[str] | None) -> bytes:
        if pieces is None:
            return self.encode_whole(part)
        found, lead = [], self.lead
        for piece in pieces:
            if len(piece) > len(lead) and piece.startswith(lead):
                found.append(self[piece[len(lead) :]])
                continue
            ids = self.inner.get(piece)
            if ids is None:
                ids = self.encode_piece(piece)
                if len(piece) <= LONGEST_REMEMBERED:
                    if len(self.inner) >= REMEMBERED_PARTS // 8:
                        self.inner.clear()
                    self.inner[piece] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        parts = _CUT.split(text) if _BLANK_BEFORE_SPACE.search(text) else text.split(" ")
        first = self._join(parts[0], self.split(parts[0]))
        return first + b"".join(map(self.__getitem__, parts[1:]))


def _byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class SharedFile:
    """A vocabulary file's content, sent to each executor once.

    Such files are a few megabytes, whatever the data's size.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            content = file.read()
        self.digest = hashlib.sha256(content).hexdigest()
        self.broadcast = spark.sparkContext.broadcast(content)

    def __call__(self) -> bytes:
        return self.broadcast.value

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, SharedFile) and other.digest == self.digest


@lru_cache(maxsize=1)
def text_encoder(vocabulary: SharedFile) -> TextEncoder:
    """This worker's encoder for a ``tokenizers`` file, made once and kept.

    The library's splitting step is slow, so plain parts are split here.
    """
    content = vocabulary().decode()
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    steps = json.loads(content)
    words_only = steps["pre_tokenizer"]["type"] == "Sequence"  # lower case, no white space
    if words_only:
        pattern = steps["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    else:
        pattern = BYTE_LEVEL_PATTERN
    find, tokenize = regex.compile(pattern).findall, tokenizer.model.tokenize
    shown = dict(enumerate(_byte_characters()))

    def split(part: str) -> list[str] | None:
        word = part[1:]
        if word.isalpha() and word.isascii() and part[0] == " ":
            return [word.lower()] if words_only else [part]
        if not _PLAIN.fullmatch(part):
            return None
        return find(part.lower() if words_only else part)

    def encode_piece(piece: str) -> bytes:
        if piece.isascii():
            piece = piece.replace(" ", shown[32]).replace("\n", shown[10])
        else:
            piece = piece.encode().decode("latin-1").translate(shown)
        return pack_ids([token.id for token in tokenize(piece)])

    def encode_whole(part: str) -> bytes:
        return pack_ids(tokenizer.encode(part, add_special_tokens=False).ids)

    return TextEncoder(split, encode_piece, "" if words_only else " ", encode_whole)


def token_ids(spark: SparkSession, path: str, column: str = "text") -> Column:
    """Packed ids of the whole text (NULL: empty) by a ``tokenizers`` JSON file.

    No special tokens are added, and their strings in a text are plain text.
    """
    vocabulary = SharedFile(spark, path)
    return per_value(lambda text: text_encoder(vocabulary).encode(text), "binary")(whole(column))


def token_count(spark: SparkSession, path: str, column: str = "text") -> Column:
    """How many ids :func:`token_ids` gives; only the number leaves the Python worker."""
    vocabulary = SharedFile(spark, path)
    return per_value(lambda text: len(text_encoder(vocabulary).encode(text)) // 4, "long")(whole(column))
