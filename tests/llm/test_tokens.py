"""Encoders, token files and packing against the plain libraries."""

from __future__ import annotations

import base64
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudlens.llm import byte_bpe, packing, token_files, tokenizing
from fraudlens.llm.token_counts import TokenCounts
from fraudlens.sources.store import TableStore

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
LETTERS = "ab \n\t'sétRE 1९漢字 ́ !?-_\x1c\x85İſK"


def texts() -> list[str | None]:
    """Texts made up for the test: odd white space, marks, letters and lengths."""
    draw = random.Random(5)
    made = ["".join(draw.choices(LETTERS, k=draw.randint(0, 40))) for _ in range(400)]
    long = ["a" * 3000, " " * 2000 + "x", "é" * 1500, "the thing, " * 900]
    return [None, "", " ", "\n ", "it's <|endoftext|>", "Hello  there\n world ", *long, *made]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, text, "a", "x") for n, text in enumerate(texts())]
    # An extra column with a name that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length string").cache()


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def plain(name, text):
    tokenizer = Tokenizer.from_file(f"{TOKENIZER_DIR}/{name}")
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(x or "", add_special_tokens=False).ids for x in text]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_the_library(spark, documents, name):
    path = tokenizing.vocabulary_file(name)
    ids, n = tokenizing.token_ids(spark, path), tokenizing.token_count(spark, path)
    rows = documents.select("doc_id", ids.alias("found"), n.alias("n")).orderBy("doc_id").collect()
    expected = plain(name, texts())
    assert [bytes(row.found) for row in rows] == [packed(x) for x in expected]
    assert [row.n for row in rows] == [len(x) for x in expected]


def test_byte_bpe_equals_plain_merging_and_decodes(spark, documents):
    path = tokenizing.vocabulary_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding(
        "test", pat_str=tokenizing.BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = (
        documents.select("doc_id", byte_bpe.encode_bpe(spark, path).alias("ids"))
        .select("doc_id", "ids", byte_bpe.decode_bpe(spark, path).alias("decoded"))
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(rows, texts()):
        assert bytes(row.ids) == packed(library.encode_ordinary(text or ""))
        assert bytes(row.decoded) == (text or "").encode()


def test_backtracking_equals_merging_for_any_letters():
    # A small vocabulary made up for the test, in which longest matches often fail.
    words = ["a", "b", "c", "ab", "bc", "abc", "ca", "cab", "bb", "abb", "bca"]
    encoder = byte_bpe.BacktrackingEncoder({word: n for n, word in enumerate(words)})
    draw = random.Random(2)
    for _ in range(2000):
        piece = "".join(draw.choices("abc", k=draw.randint(0, 14)))
        merged = encoder.merge(piece)
        if all(encoder.stable("", token) for token in merged) and piece not in words:
            assert [words[n] for n in encoder.encode(piece)] == merged


def test_elias_fano_finds_every_entry():
    draw = np.random.default_rng(1)
    for size, most in ((0, 1), (1, 0), (1, 9), (64, 5), (65, 1 << 40), (1000, 3), (5000, 1 << 20)):
        values = np.sort(draw.integers(0, most + 1, size))
        coded = token_files.EliasFano(token_files.EliasFano.encode(values))
        assert coded.select(0, size).tolist() == values.tolist()
        for at in range(0, size, 37):
            assert coded.select(at, at + 3).tolist() == values[at : at + 3].tolist()
    assert len(token_files.EliasFano.encode(np.arange(0, 1 << 20, 100))) < 10_486 * 1.3 + 50


def test_token_files_round_trip(spark, documents, tmp_path):
    rows = documents.union(spark.createDataFrame([(None, "no id", "", "")], documents.schema))
    ids = tokenizing.token_ids(spark, tokenizing.vocabulary_file("word_bpe_49k.json"))
    files = token_files.write_token_files(rows, ids, 1, str(tmp_path / "tokens"))
    found = token_files.read_token_files(files, str(tmp_path / "tokens")).orderBy("start").collect()
    expected, start = [], 0
    named = [(None, "no id"), *enumerate(texts())]
    for (n, _), tokens in zip(named, plain("word_bpe_49k.json", [x for _, x in named])):
        expected.append((n, start, packed([*tokens, 1])))
        start += len(tokens) + 1
    assert [(x.doc_id, x.start, bytes(x.ids)) for x in found] == expected


def test_token_files_of_an_empty_table(spark, documents, tmp_path):
    files = token_files.write_token_files(documents.limit(0), F.lit(b""), 1, str(tmp_path))
    assert token_files.read_token_files(files, str(tmp_path)).count() == 0


def test_plan_places_everything_once_and_leaves_little_room():
    draw = random.Random(3)
    for trial in range(200):
        capacity = draw.choice([10, 30, 100, 1024])
        most = draw.choice([capacity, capacity // 2, max(1, capacity // 4)])
        counts = Counter(draw.randint(1, most) for _ in range(draw.choice([1, 5, 50, 3000])))
        sequences, numbers = defaultdict(list), defaultdict(set)
        for size, first, n, sequence, offset in packing.plan(dict(counts), capacity):
            for k in range(n):
                sequences[sequence + k].append((offset, size))
                assert first + k not in numbers[size]
                numbers[size].add(first + k)
        assert {x: len(y) for x, y in numbers.items()} == dict(counts)
        for items in sequences.values():
            end = 0
            for offset, size in sorted(items):
                assert offset == end
                end += size
            assert end <= capacity
        # Every sequence holds a large item, or all but a few are almost full.
        large = sum(n for size, n in counts.items() if 2 * size > capacity)
        total = sum(size * n for size, n in counts.items())
        assert len(sequences) <= max(large, 1.25 * total / capacity) + 2, (trial, counts)


def test_packed_pieces_cover_each_document(spark, documents):
    ids = tokenizing.token_ids(spark, tokenizing.vocabulary_file("byte_bpe_50k.json"))
    pieces = packing.pieces(documents.select("doc_id", ids.alias("ids")), end_id=2, capacity=64)
    items = pieces.withColumn("segment", F.col("doc_id") % 5).cache()
    rows = packing.pack(items, capacity=64).collect()
    documents_found, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        documents_found[row.doc_id].append((row.piece, row.start, bytes(row.ids)))
        sequences[row.sequence_id].append((row.offset, row.length))
    for n, tokens in enumerate(plain("byte_bpe_50k.json", texts())):
        found = sorted(documents_found[n])
        assert b"".join(x for _, _, x in found) == packed([*tokens, 2])
        assert all(len(x) == 4 * 64 for _, _, x in found[1:])
        assert [start for _, start, _ in found] == [
            sum(len(x) // 4 for _, _, x in found[:k]) for k in range(len(found))
        ]
    for items in sequences.values():
        ends = [0]
        for offset, length in sorted(items):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64


def test_lengths_beyond_the_capacity_are_refused(spark):
    items = spark.createDataFrame([(1, 0, 9, 0)], "doc_id long, start long, length long, segment int")
    with pytest.raises(ValueError):
        packing.pack(items, capacity=8)


def test_token_totals_follow_inserts_revisions_and_deletes(spark, tmp_path):
    counts = TokenCounts(TableStore(spark, "counts", str(tmp_path)))
    schema = "doc_id long, source string, lang string, n long, deleted boolean"

    def commit(batch, *rows):
        return counts.commit(batch, spark.createDataFrame(rows, schema), F.col("n"), "v1")

    def totals():
        return {(x.source, x.lang): (x.n_documents, x.n_tokens) for x in counts.totals().collect()}

    assert commit(1, (1, "a", "en", 5, None), (2, "a", "en", 7, False), (3, None, "de", 0, False))
    assert totals() == {("a", "en"): (2, 12), (None, "de"): (1, 0)}
    change = [(1, "a", "en", 6, False), (2, None, None, None, True), (3, "b", "de", 4, False)]
    assert commit(2, *change, (None, "z", "z", 9, False), (8, "a", "en", None, True))
    assert totals() == {("a", "en"): (1, 6), ("b", "de"): (1, 4)}
    assert not commit(2, *change)
    assert totals() == {("a", "en"): (1, 6), ("b", "de"): (1, 4)}
    with pytest.raises(ValueError):
        commit(4, *change)


def test_token_totals_equal_a_direct_count_after_any_changes(spark, tmp_path):
    # Changes made up for the test: repeated deletions, moves between groups, null counts.
    counts = TokenCounts(TableStore(spark, "counts", str(tmp_path)))
    assert counts.totals().count() == 0
    schema = "doc_id long, source string, lang string, n long, deleted boolean"
    draw, present = random.Random(4), {}
    for batch in range(1, 7):
        ids = draw.sample(range(40), draw.choice([0, 3, 25]))
        rows = [
            (n, draw.choice(["a", "b", None]), draw.choice(["en", None]), draw.choice([None, 0, 5, 70]), draw.random() < 0.3)
            for n in ids
        ]
        tokenizer = draw.choice(["v1", "v2"])
        assert counts.commit(batch, spark.createDataFrame(rows, schema), F.col("n"), tokenizer)
        for n, source, lang, size, deleted in rows:
            present.pop((n, tokenizer), None)
            if not deleted:
                present[n, tokenizer] = (source, lang, tokenizer), size or 0
        expected = defaultdict(lambda: (0, 0))
        for group, size in present.values():
            expected[group] = expected[group][0] + 1, expected[group][1] + size
        assert {tuple(x)[:3]: tuple(x)[3:] for x in counts.totals().collect()} == expected


def test_a_batch_that_fails_half_way_can_be_committed_again(spark, tmp_path, monkeypatch):
    counts = TokenCounts(TableStore(spark, "counts", str(tmp_path)))
    schema = "doc_id long, source string, lang string, n long, deleted boolean"
    rows = spark.createDataFrame([(1, "a", "en", 5, False)], schema)

    def fail(*_):
        raise OSError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(counts.store, "save_json", fail)
        with pytest.raises(OSError):
            counts.commit(1, rows, F.col("n"), "v1")
    assert counts.totals().count() == 0
    assert counts.commit(1, rows, F.col("n"), "v1")
    assert [tuple(x) for x in counts.totals().collect()] == [("a", "en", "v1", 1, 5)]


def test_checksum_is_the_common_one(spark):
    value = spark.range(1).select(F.crc32(F.lit(packed([1, 2])))).first()[0]
    assert value == zlib.crc32(packed([1, 2]))
