"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Every position of a part has a codebook of its own, refined by ball k-means.  The
parts of an entry form a ball around it.  After the entries have moved, only
entries within twice a ball's radius can take parts from it.  Of these, a part
compares only those within twice its own distance from its entry: parts in the
core of a ball have none, those in the rings around it one more in each ring.
This gives the same entries as comparing all of them.  Components are whole
numbers, so every result is exact and doesn't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.components import saved

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Whole numbers that a component of 1 becomes.
SCALE = 256
#: Scaled components up to this size keep all sums of squares exact.
LARGEST = 1 << 20

FIRST = "struct<values:binary,entries:binary>"
CODED = "struct<code:binary,error:long>"
TOTALS = "part int, entry int, size long, sums array<long>, far long"


def _squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", x, x)


@dataclass(frozen=True)
class Balls:
    """Entries by part and number, and for each the others by distance.

    ``reach`` is the number of these neighbours that can take parts of the entry.
    """

    entries: np.ndarray
    near: np.ndarray
    gaps: np.ndarray
    reach: np.ndarray

    @classmethod
    def around(cls, entries: np.ndarray, start: np.ndarray, far: np.ndarray) -> Balls:
        """Balls of parts that lay up to ``far`` (squared) from their entry in ``start``."""
        gaps = _squares(entries[:, :, None] - entries[:, None])
        own = np.arange(entries.shape[1])
        gaps[:, own, own] = -1  # sorts first, then dropped
        near = np.argsort(gaps, axis=2, kind="stable")[:, :, 1:]
        gaps = np.take_along_axis(gaps, near, axis=2)
        # A unit more than the sum of both roots covers what rounding takes away.
        radius = np.sqrt(far) + np.sqrt(_squares(entries - start)) + 1
        return cls(entries, near, gaps, (gaps <= 4 * radius[:, :, None] ** 2).sum(axis=2))

    def settle(self, points: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance, from an earlier entry on."""
        nearest, distances = start.copy(), np.empty(start.shape)
        for part, (entries, near, gaps, reach) in enumerate(
            zip(self.entries, self.near, self.gaps, self.reach)
        ):
            x, own = points[:, part], start[:, part]
            core = _squares(x - entries[own])
            at, best = own.copy(), core.copy()
            rows = np.arange(len(x))
            for ring in range(near.shape[1]):
                mine = own[rows]
                rows = rows[(ring < reach[mine]) & (gaps[mine, ring] <= 4 * core[rows])]
                if not rows.size:
                    break
                other = near[own[rows], ring]
                distance = _squares(x[rows] - entries[other])
                closer = (distance < best[rows]) | ((distance == best[rows]) & (other < at[rows]))
                at[rows[closer]], best[rows[closer]] = other[closer], distance[closer]
            nearest[:, part], distances[:, part] = at, best
        return nearest, distances


def _nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest of all entries for each part; the first of equally near ones."""
    found = np.empty(points.shape[:2], np.uint8)
    for part, choice in enumerate(entries):
        found[:, part] = np.argmin(_squares(choice) - 2 * points[:, part] @ choice.T, axis=1)
    return found


def _first_entries(entries: np.ndarray):
    """Scaled components and first entries of vectors; NULL if a vector can't be coded."""
    parts, _, part_size = entries.shape
    size = parts * part_size

    def assign(vectors: pa.Array) -> pa.Array:
        fits = np.flatnonzero(pc.list_value_length(vectors).fill_null(-1).to_numpy(False) == size)
        values = vectors.take(pa.array(fits)).flatten().to_numpy(False).reshape(-1, size)
        values = np.floor(values.astype(float) * SCALE)
        small = np.abs(values).max(axis=1, initial=0) <= LARGEST
        fits, values = fits[small], values[small]
        found = _nearest(values.reshape(-1, parts, part_size), entries)
        rows: list[dict | None] = [None] * len(vectors)
        for row, x, y in zip(fits.tolist(), values.astype("<i4"), found):
            rows[row] = {"values": x.tobytes(), "entries": y.tobytes()}
        return pa.array(rows, pa.struct([("values", pa.binary()), ("entries", pa.binary())]))

    return F.arrow_udf(assign, FIRST).asNondeterministic()


def _points(state: pa.StructArray, parts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in parts of ``size`` components, and the first entry of each part."""
    values, entries = (b"".join(state.field(x).to_pylist()) for x in ("values", "entries"))
    points = np.frombuffer(values, "<i4").astype(float)
    return points.reshape(-1, parts, size), np.frombuffer(entries, np.uint8).reshape(-1, parts)


def _totals(state: DataFrame, start: np.ndarray, balls: Balls | None = None) -> list:
    """Per part and entry: parts, component sums and the largest squared distance.

    Each task adds up all its rows first.  Without ``balls`` the first entries
    count, which are those of ``start``.
    """
    parts, entries, size = start.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, far = np.zeros(parts * entries, np.int64), np.zeros(parts * entries)
        sums = np.zeros((parts * entries, size), np.int64)
        for batch in batches:
            points, found = _points(pa.StructArray.from_arrays(batch.columns, batch.schema.names), parts, size)
            if balls is None:
                apart = _squares(points - start[np.arange(parts), found])
            else:
                found, apart = balls.settle(points, found)
            place = (found + np.arange(parts) * entries).ravel()
            counts += np.bincount(place, minlength=len(counts))
            np.maximum.at(far, place, apart.ravel())
            for at in range(size):
                sums[:, at] += np.bincount(place, points[:, :, at].ravel(), len(counts)).astype(np.int64)
        used = np.flatnonzero(counts)
        columns = [used // entries, used % entries, counts[used], sums[used].tolist(), far[used]]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x).cast(kind) if len(used) else pa.array([], kind) for x, kind in zip(columns, kinds)],
            ["part", "entry", "size", "sums", "far"],
        )

    rows = state.where(F.col("state").isNotNull()).select("state.*").mapInArrow(add_up, TOTALS)
    return (
        rows.groupBy("part", "entry")
        .agg(
            F.sum("size").alias("size"),
            F.array(*(F.sum(F.get("sums", F.lit(at))) for at in range(size))).alias("sums"),
            F.max("far").alias("far"),
        )
        .collect()  # one row for each codebook entry
    )


def _moved(entries: np.ndarray, totals: list) -> np.ndarray:
    """Entries in the middle of their parts, rounded down; unused ones stay."""
    moved = entries.copy()
    for part, entry, size, sums, _ in totals:
        moved[part, entry] = [x // size for x in sums]
    return moved


def finite(column: str = "embedding", largest: float = float("inf")) -> Column:
    """Whether a vector is present and holds finite numbers only, up to ``largest``."""
    x = F.col(column)
    within = (lambda v: F.abs(v) < largest) if largest == float("inf") else (lambda v: F.abs(v) <= largest)
    return x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & within(v))


def part_codes(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` and ``error`` in place of ``embedding``, and the codebooks.

    Rows whose vector is NULL or holds NULL or non-finite components go.  The
    codebooks start from the vectors with the smallest ``vec_id`` and have
    ``entries`` entries, or as many as there are vectors if these are fewer; 256
    at most.  ``code`` holds one byte for each part, ``error`` the squared distance
    to its entries, both NULL for vectors of another length than that of the
    smallest id or with components above 4,096.  Input columns of these names are
    replaced, all others stay.  An empty table gives an empty result and codebooks.
    """
    kept = vectors.where(finite())
    others = F.struct(*(F.col(f"`{x}`") for x in vectors.columns if x not in ("embedding", "code", "error")))
    seeds = kept.where(finite(largest=LARGEST / SCALE)).orderBy("vec_id", "embedding")
    seeds = [x[0] for x in seeds.select("embedding").limit(entries).collect()]
    if not seeds:
        nothing = [F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")]
        return kept.select(others.alias("row")).select("row.*", *nothing), np.zeros((parts, 0, 0), np.int64)
    size, rest = divmod(len(seeds[0]), parts)
    if rest or not size:
        raise ValueError(f"vectors of {len(seeds[0])} components can't be cut into {parts} equal parts")
    seeds = np.floor(np.array([x for x in seeds if len(x) == len(seeds[0])], float) * SCALE)
    start = seeds.reshape(-1, parts, size).transpose(1, 0, 2).copy()

    state = saved(kept.select(others.alias("row"), _first_entries(start)("embedding").alias("state")))
    totals = _totals(state, start)
    far = np.zeros(start.shape[:2])
    for part, entry, _, _, most in totals:
        far[part, entry] = most
    books = _moved(start, totals)
    for _ in range(rounds - 1):
        books = _moved(books, _totals(state, start, Balls.around(books, start, far)))
    balls = Balls.around(books, start, far)

    def code(state: pa.Array) -> pa.Array:
        there = np.flatnonzero(state.is_valid().to_numpy(False))
        found, apart = balls.settle(*_points(state.take(pa.array(there)), parts, size))
        rows: list[dict | None] = [None] * len(state)
        for row, x, error in zip(there.tolist(), found, apart.sum(axis=1).tolist()):
            rows[row] = {"code": x.tobytes(), "error": int(error)}
        return pa.array(rows, pa.struct([("code", pa.binary()), ("error", pa.int64())]))

    coded = F.arrow_udf(code, CODED).asNondeterministic()("state").alias("coded")
    return state.select("row", coded).select("row.*", "coded.*"), books.astype(np.int64)
