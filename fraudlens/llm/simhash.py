"""SimHash near-duplicates: fingerprints of word shingles, linked through pivot distances.

Two fingerprints that differ in few bits are almost as far from any third one.
So each fingerprint gets a row of distances to fixed reference fingerprints,
the pivots, and a pair whose rows differ by more than the accepted number of
bits at any pivot is discarded before its own distance is computed.

Pairs come from blocks: cut into two more parts than the accepted number of
bits, two linked fingerprints agree in at least two whole parts.  Equal
fingerprints count once, so neither copies nor their number make work.  Within
a block, linked fingerprints are gathered outwards from one of them, which
reports one link for each instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.columns import per_value, utf8
from fraudlens.llm.components import connected_components, saved

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, np.uint64, endpoint=False)
#: Shingles whose bits are counted at once.
COUNTED_SHINGLES = 1 << 18
#: Fingerprints of a block that are compared at once; larger blocks are divided.
GATHERED = 2_048


def fingerprint(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer.

    A to Z become lower case and ASCII white space parts words.  A bit is set if
    more than half of the shingles' hashes have it, repeated shingles included.
    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = data.lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(text[a:b], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_SHINGLES):
        part = hashes[at : at + COUNTED_SHINGLES].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash(column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """The whole text's fingerprint as a long; NULL counts as empty."""
    return per_value(lambda data: fingerprint(data, shingle_words), "long")(utf8(column))


def pivot_distances(column: str = "fingerprint") -> Column:
    """The differing bits between a fingerprint and each pivot, one byte each."""

    def distances(values: pa.Array) -> pa.Array:
        prints = values.to_numpy(zero_copy_only=False).view(np.uint64)
        rows = np.bitwise_count(prints[:, None] ^ PIVOTS)
        return pa.array([row.tobytes() for row in rows], pa.binary())

    return F.arrow_udf(distances, "binary")(column)


def gather(fingerprints: np.ndarray, distances: np.ndarray, most_bits: int) -> np.ndarray:
    """For each fingerprint, the first one from which a chain of links leads to it."""
    first = np.arange(len(fingerprints))
    left = first.copy()
    while len(left) > 1:
        start, left = left[0], left[1:]
        waiting = [start]
        while waiting and len(left):
            at = waiting.pop()
            apart = np.abs(distances[left] - distances[at]).max(axis=1)
            near = np.flatnonzero(apart <= most_bits)
            same = np.bitwise_count(fingerprints[left[near]] ^ fingerprints[at]) <= most_bits
            found = near[same]
            first[left[found]] = start
            waiting += left[found].tolist()
            left = np.delete(left, found)
    return first


def divided(fingerprints: np.ndarray, most_bits: int) -> Iterator[np.ndarray]:
    """Places of fingerprints in groups of up to ``GATHERED``; linked ones share at least one.

    If the bits in which a group differs are dealt to one more part than linked
    fingerprints may differ in, these agree in a whole part.
    """
    waiting = [np.arange(len(fingerprints))]
    while waiting:
        at = waiting.pop()
        if len(at) <= GATHERED:
            yield at
            continue
        differ = int(np.bitwise_or.reduce(fingerprints[at] ^ fingerprints[at[0]]))
        bits = [1 << bit for bit in range(64) if differ >> bit & 1]
        if len(bits) <= most_bits:
            yield at
            continue
        for part in range(most_bits + 1):
            keys = fingerprints[at] & np.uint64(sum(bits[part :: most_bits + 1]))
            order = np.argsort(keys, kind="stable")
            cuts = np.flatnonzero(np.diff(keys[order])) + 1
            waiting += [x for x in np.split(at[order], cuts) if len(x) > 1]


def _blocks(most_bits: int) -> Column:
    """For every choice of two parts of the fingerprint, its number and their bits."""
    cuts = np.linspace(0, 64, most_bits + 3).astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(parts, 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    bits = [F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed]
    return F.array(*(F.struct(F.lit(n).alias("choice"), x.alias("bits")) for n, x in enumerate(bits)))


def _block_links(rows: pa.Table, most_bits: int) -> pa.RecordBatch:
    """The links within each block of rows that are sorted by block."""
    choice, bits, first = (rows[x].to_numpy() for x in ("choice", "bits", "first"))
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    distances = np.frombuffer(b"".join(rows["distances"].to_pylist()), np.int8)
    distances = distances.reshape(len(rows), len(PIVOTS))
    starts = np.flatnonzero((choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])) + 1
    starts = np.concatenate(([0], starts, [len(rows)]))
    a, b = [first[:0]], [first[:0]]
    for n in np.flatnonzero(np.diff(starts) > 1):
        for block in divided(prints[starts[n] : starts[n + 1]], most_bits):
            block = block + starts[n]
            to = gather(prints[block], distances[block], most_bits)
            linked = np.flatnonzero(to != np.arange(len(to)))
            a.append(first[block[linked]])
            b.append(first[block[to[linked]]])
    return pa.RecordBatch.from_arrays([np.concatenate(a), np.concatenate(b)], ["a", "b"])


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``-``b`` between distinct fingerprints, named by their ``first`` ids.

    What is connected within a block stays connected, but not every linked pair
    has a row.  A task holds one block at a time, about 60 bytes for each
    distinct fingerprint in it.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # of the last block, which may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            choice, bits = rows["choice"].to_numpy(), rows["bits"].to_numpy()
            others = np.flatnonzero((choice != choice[-1]) | (bits != bits[-1]))
            cut = int(others[-1]) + 1 if len(others) else 0
            rest = rows.slice(cut)
            if cut:
                yield _block_links(rows.slice(0, cut), most_bits)
        if rest is not None:
            yield _block_links(rest, most_bits)

    return (
        prints.select(F.explode(_blocks(most_bits)).alias("block"), "fingerprint", "first", "distances")
        .select("block.*", "fingerprint", "first", "distances")
        .repartition("choice", "bits")
        .sortWithinPartitions("choice", "bits")
        .mapInArrow(link, "a long, b long")
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents link if their fingerprints differ in at most ``most_bits`` bits;
    ``component_id`` is the smallest id that links lead to.  Rows that share an
    id share its component if their texts link.  A row without an id gets no
    component and joins nothing.
    """
    rows = saved(documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint")))
    prints = saved(
        rows.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    found = connected_components(
        fingerprint_links(prints.withColumn("distances", pivot_distances()), most_bits)
    )
    groups = saved(
        prints.join(found, prints["first"] == found["node"], "left").select(
            "fingerprint", F.coalesce("component", "first").alias("component_id")
        )
    )
    return rows.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )
