"""Packing documents into sequences of fixed length with little room left over.

Only the number of items of each length matters for where they can go, so the
plan is made from a table with one row per length, and its size doesn't depend
on the data.  Items above a third of the capacity are matched in pairs, each
with the largest that still fits.  The smaller ones then go, largest first,
where they leave the smallest gap.  The items of a length take their places in
the plan by number.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.columns import per_value
from fraudlens.llm.components import saved

CAPACITY = 1024


def cut(ids: bytes, end_id: int, capacity: int = CAPACITY, id_bytes: int = 4) -> list[dict]:
    """A document's pieces: packed ids with the end id, the odd remainder first."""
    ids += end_id.to_bytes(4, "little")
    size = len(ids) // 4
    if id_bytes != 4:
        wide = np.frombuffer(ids, "<u4")
        if int(wide.max()) >= 1 << 8 * id_bytes:
            raise ValueError(f"an id needs more than {id_bytes} bytes")
        ids = wide.astype(f"<u{id_bytes}").tobytes()
    ends = range(size % capacity or capacity, size + 1, capacity)
    starts = [0, *ends[:-1]]
    return [
        {"piece": n, "start": a, "length": b - a, "ids": ids[id_bytes * a : id_bytes * b]}
        for n, (a, b) in enumerate(zip(starts, ends))
    ]


def pieces(
    documents: DataFrame, end_id: int, capacity: int = CAPACITY, ids: str | Column = "ids", id_bytes: int = 4
) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of each document's packed ``ids``.

    The given ids have 32 bits each, those of the pieces ``id_bytes`` bytes.
    Given as a tokenizing expression, the ids are made and cut by the same
    Python worker, instead of by two that each hold a batch.
    """
    kind = "array<struct<piece:int,start:long,length:long,ids:binary>>"
    cutter = per_value(lambda ids: cut(ids or b"", end_id, capacity, id_bytes), kind)
    return documents.select("doc_id", F.inline(cutter(ids)))


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where the items of each length go: length, first item, items, sequence, offset.

    A row says that so many items, counted from the first, go to the same offset
    of as many sequences in a row.  Sequences are numbered from 0.
    """
    left = {size: n for size, n in counts.items() if n}
    taken: dict[int, int] = defaultdict(int)
    places: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # first sequence, sequences
    opened = 0

    def put(size: int, sequence: int, offset: int, n: int) -> None:
        places.append((size, taken[size], n, sequence, offset))
        taken[size] += n
        left[size] -= n

    large = sorted(size for size in left if 3 * size > capacity)
    for size in reversed(large):
        while left[size]:
            fits = [x for x in large[: bisect_right(large, capacity - size)] if left[x] > (x == size)]
            mate = fits[-1] if fits else 0
            n = left[size] // 2 if mate == size else min(left[size], left.get(mate, left[size]))
            put(size, opened, 0, n)
            if mate:
                put(mate, opened, size, n)
            gaps[capacity - size - mate].append((opened, n))
            opened += n

    sizes = sorted(gaps)
    for size in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[size]:
            at = bisect_right(sizes, size - 1)
            if at == len(sizes):
                # Only as many new sequences as this length fills.
                n = -(-left[size] // (capacity // size))
                gaps[capacity].append((opened, n))
                insort(sizes, capacity)
                opened += n
            gap = sizes[at]
            sequence, n = gaps[gap].pop()
            if not gaps[gap]:
                sizes.remove(gap)
            each = min(gap // size, left[size])
            full = min(n, left[size] // each)
            for k in range(each):
                put(size, sequence, capacity - gap + k * size, full)
            for rest, first, many in (
                (gap - each * size, sequence, full),
                (gap, sequence + full, n - full),
            ):
                if many and rest:
                    if not gaps[rest]:
                        insort(sizes, rest)
                    gaps[rest].append((first, many))
    return places


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The items with ``sequence_id`` and ``offset`` for their ``length``.

    ``items`` must be stored, as it is read more than once.  Its column
    ``segment`` numbers the partition that wrote a row; items are numbered
    within a length and segment first, so a frequent length isn't sorted by one
    task.  A NULL length, or one outside 1 to the capacity, isn't accepted.
    """
    counts = saved(items.groupBy("length", "segment").agg(F.count("*").alias("n")))
    sizes = {row[0]: row[1] for row in counts.groupBy("length").agg(F.sum("n")).collect()}
    if any(not size or not 0 < size <= capacity for size in sizes):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    places = sorted(plan(sizes, capacity))
    keys = np.array([size << 48 | first for size, first, *_ in places], np.int64)
    to = np.array([(first, sequence, offset) for _, first, _, sequence, offset in places], np.int64)

    def find(size: pa.Array, number: pa.Array) -> pa.Array:
        size, number = size.to_numpy(), number.to_numpy()
        row = to[np.searchsorted(keys, size << 48 | number, "right") - 1]
        parts = [pa.array(row[:, 1] + number - row[:, 0]), pa.array(row[:, 2])]
        return pa.StructArray.from_arrays(parts, ["sequence_id", "offset"])

    place = F.arrow_udf(find, "struct<sequence_id:long,offset:long>")
    before = Window.partitionBy("length").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "length", "segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    own = Window.partitionBy("length", "segment").orderBy("doc_id", "start")
    numbered = items.withColumn("number", F.row_number().over(own) - 1)
    return (
        numbered.join(starts, ["length", "segment"])
        .withColumn("place", place(F.col("length"), F.col("number") + F.col("before")))
        .select("*", "place.*")
        .drop("place", "number", "before", "segment")
    )
