"""Near-duplicate vectors, compared where they share one of their nearest centres.

K-means centres divide the directions.  Each vector goes to its few nearest centres,
and vectors that meet at one are all compared with each other.  Two near vectors
miss each other only if none of these centres is the same.  How many centres it takes
until near neighbours meet is measured by comparing some vectors with all others.
Only cosines computed in double precision decide about a link.

Vectors travel as they are stored, once to each of their centres; everything else
that is shuffled is a few numbers for each vector.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from fraudlens.llm.components import connected_components, saved
from fraudlens.llm.sampling import sampled_keys

LEAST_COSINE = 0.9
TARGET_RECALL = 0.99
#: Vectors that centres are fitted on, and vectors whose neighbours are all looked up.
FITTED_VECTORS = 20_000
MEASURED_VECTORS = 1_000
#: Vectors for each centre, and the most centres.
VECTORS_PER_CENTRE = 512
MOST_CENTRES = 2_048
#: Vectors of a centre that are compared in one task; those of larger ones are split.
CENTRE_PART = 16_384
#: Cosines that are held at once.
BLOCK = 1 << 22


def packed(column: str, kind: str) -> Column:
    """The vector's components as packed numbers of the NumPy type ``kind``.

    NULL for vectors that are NULL, empty or zero, or hold NULL, NaN or infinity.
    """

    def pack(values: pa.Array) -> pa.Array:
        flat = values.flatten().to_numpy(zero_copy_only=False)  # NULL components become NaN
        flat = flat.astype(kind) + np.zeros(1, kind)  # no negative zeros
        ends = np.cumsum(pc.fill_null(pc.list_value_length(values), 0).to_numpy())
        rows = np.split(flat, ends[:-1])
        return pa.array([x.tobytes() if x.any() and np.isfinite(x).all() else None for x in rows], pa.binary())

    return F.arrow_udf(pack, "binary").asNondeterministic()(column)


@dataclass(frozen=True)
class Shape:
    """How vectors are packed: the type of their components and how many there are."""

    kind: str
    width: int

    def units(self, vectors: list[bytes]) -> np.ndarray:
        """The vectors scaled to length one, in double precision."""
        rows = np.frombuffer(b"".join(vectors), self.kind).reshape(-1, self.width).astype(np.float64)
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def fit_centres(rows: np.ndarray, count: int, least: float, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``rows`` by k-means from evenly drawn starts.

    Of centres as near to each other as linked vectors, one stays, so that a dense
    group isn't divided among many.
    """
    centres = rows[np.random.default_rng(7).permutation(len(rows))[:count]].copy()
    for _ in range(rounds):
        parts = np.array_split(rows, -(-len(rows) * len(centres) // BLOCK))
        nearest = np.concatenate([np.argmax(x @ centres.T, axis=1) for x in parts])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        lengths = np.linalg.norm(sums, axis=1)
        centres[lengths > 0] = sums[lengths > 0] / lengths[lengths > 0, None]
    near = centres @ centres.T >= least
    kept: list[int] = []
    for n in range(len(centres)):
        if not near[n, kept].any():
            kept.append(n)
    return centres[kept]


def nearest_centres(rows: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The numbers of each row's ``count`` nearest centres, ascending."""
    if count >= len(centres):
        return np.tile(np.arange(len(centres)), (len(rows), 1))
    return np.sort(np.argpartition(-(rows @ centres.T), count - 1, axis=1)[:, :count], axis=1)


def _ranks(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The place of each centre, from 1, among those nearest to each row."""
    order = np.argsort(-(rows @ centres.T), axis=1, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(1, len(centres) + 1)[None], axis=1)
    return ranks


def centres_for_recall(
    vectors: DataFrame, centres: np.ndarray, shape: Shape, least: float, recall: float
) -> int:
    """Centres that vectors have to go to so that they meet the asked share of their neighbours.

    It has to hold for the neighbours that some vectors have, where each vector
    counts the same however many it has, and for partners made at the least
    cosine, so that links are found as surely where they are rare.
    """
    chosen = sampled_keys(vectors, "vector", MEASURED_VECTORS, draw=1).collect()
    sample = shape.units([bytes(x.vector) for x in chosen])
    places = _ranks(sample, centres)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = shape.units(batch["vector"].to_pylist())
            near = rows @ sample.T >= least
            for n in np.flatnonzero(near.any(axis=0)):
                others = rows[near[:, n] & (rows != sample[n]).any(axis=1)]
                if len(others):
                    meet = np.maximum(_ranks(others, centres), places[n]).min(axis=1)
                    ranks, times = np.unique(meet, return_counts=True)
                    found = [np.full(len(ranks), n), ranks, times]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["sampled", "rank", "times"])

    ranks = vectors.select("vector").mapInArrow(compare, "sampled long, rank long, times long")
    ranks = ranks.groupBy("sampled", "rank").agg(F.sum("times").alias("times"))
    share = F.col("times") / F.sum("times").over(Window.partitionBy("sampled"))
    # One row for each rank, of which there are no more than centres.
    rows = sorted(ranks.select("rank", share.alias("share")).groupBy("rank").agg(F.sum("share")).collect())
    shares = np.cumsum([x for _, x in rows])
    real = rows[np.searchsorted(shares, recall * shares[-1])][0] if rows else 1
    made = np.maximum(places, _ranks(_partners(sample, least), centres)).min(axis=1)
    return int(max(real, np.quantile(made, recall, method="inverted_cdf")))


def _partners(sample: np.ndarray, cosine: float) -> np.ndarray:
    """For each vector another one, made at ``cosine`` to it."""
    aside = np.random.default_rng(5).normal(size=sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.linalg.norm(aside, axis=1, keepdims=True).clip(1e-9)
    return cosine * sample + math.sqrt(1 - cosine**2) * aside


def _sent(
    vectors: DataFrame, centres: np.ndarray, shape: Shape, count: int, sizes: dict[int, int]
) -> DataFrame:
    """A row for each vector at each centre that it goes to.

    The vectors of a centre with more than ``CENTRE_PART`` are dealt into parts, and
    each pair of parts meets in a task of its own.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1_024):
                yield from deal(batch.slice(at, 1_024))

    def deal(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors = batch["vector"].to_pylist()
        goes = nearest_centres(shape.units(vectors), centres, count).astype("<i2")
        out: list[tuple[int, int, int, int]] = []
        for row, seen in enumerate(goes.tolist()):
            for centre in seen:
                parts = -(-sizes[centre] // CENTRE_PART)
                mine = zlib.crc32(vectors[row]) % parts
                out += [(row, centre, min(mine, x) * parts + max(mine, x), int(mine > x)) for x in range(parts)]
        row, centre, pair, side = (np.array(x) for x in zip(*out))
        goes = pa.array([x.tobytes() for x in goes], pa.binary())
        columns = [pa.array(x, pa.int32()) for x in (centre, pair, side)]
        columns += [x.take(pa.array(row)) for x in (goes, batch["first"], batch["copies"], batch["vector"])]
        yield pa.RecordBatch.from_arrays(columns, ["centre", "pair", "side", "goes", "first", "copies", "vector"])

    return vectors.mapInArrow(
        send, "centre int, pair int, side int, goes binary, first long, copies long, vector binary"
    )


def _meet(rows: pa.Table, shape: Shape, least: float) -> Iterator[pa.RecordBatch]:
    """Links among the vectors that meet in one place, as ids, their links and ids to tie them to."""
    ids, copies, side = (rows[x].to_numpy() for x in ("first", "copies", "side"))
    units = shape.units(rows["vector"].to_pylist())
    goes = np.frombuffer(b"".join(rows["goes"].to_pylist()), "<i2").reshape(len(rows), -1)
    centre, links, tied = rows["centre"][0].as_py(), np.zeros(len(rows), np.int64), ids.copy()
    # Two parts are compared with each other only; a single one with itself.
    split = int(np.searchsorted(side, 1))
    two = split < len(rows)
    step = max(1, BLOCK // len(rows))
    for at in range(0, split, step):
        mine, others = slice(at, min(at + step, split)), slice(split if two else at, None)
        near = units[mine] @ units[others].T >= least
        if not two:
            near = np.triu(near, 1)
        near &= ids[mine, None] != ids[others]
        a, b = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(a):
            continue
        near, a, b = near[np.ix_(a, b)], a + mine.start, b + others.start
        # Vectors that also share an earlier centre are linked there.
        for earlier in np.intersect1d(goes[a], goes[b]):
            if earlier < centre:
                near &= ~np.logical_and.outer((goes[a] == earlier).any(axis=1), (goes[b] == earlier).any(axis=1))
        links[a] += near @ copies[b]
        links[b] += copies[a] @ near
        # The smallest id that links lead to from here.
        to_a, to_b, before = tied[a], tied[b], None
        while before is None or (before[0] != to_a).any() or (before[1] != to_b).any():
            before = to_a, to_b
            to_b = np.minimum(to_b, np.where(near, to_a[:, None], to_b).min(axis=0))
            to_a = np.minimum(to_a, np.where(near, to_b, to_a[:, None]).min(axis=1))
        nodes, ties = np.concatenate([a, b]), np.concatenate([to_a, to_b])
        new = ties < tied[nodes]
        if new.any():
            yield _links(ids[nodes[new]], np.zeros(new.sum(), np.int64), ties[new])
        np.minimum.at(tied, nodes, ties)
    some = links > 0
    if some.any():
        yield _links(ids[some], links[some], tied[some])


def _links(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["first", "links", "near"])


def _compare(batches: Iterator[pa.RecordBatch], shape: Shape, least: float) -> Iterator[pa.RecordBatch]:
    """Links from rows sorted by the place where they meet; it can go on in the next batch."""
    place, held = None, []
    for batch in batches:
        keys = np.stack([batch[x].to_numpy() for x in ("centre", "pair")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            if start < stop and place != tuple(keys[:, start]):
                if held:
                    yield from _meet(pa.Table.from_batches(held), shape, least)
                place, held = tuple(keys[:, start]), []
            held.append(batch.slice(start, stop - start))
    if held:
        yield from _meet(pa.Table.from_batches(held), shape, least)


def near_duplicate_vectors(
    vectors: DataFrame, least: float = LEAST_COSINE, recall: float = TARGET_RECALL
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors link if they have the same number of components and a cosine of
    ``least`` or more.  Equal ones are searched for once.  Vectors without a
    direction (see ``packed``) link with nothing; nor do rows without an id.  Rows
    that share an id count as one place: what one of them links to belongs to all.
    """
    stored = vectors.schema["embedding"].dataType
    single = isinstance(stored, ArrayType) and isinstance(stored.elementType, FloatType)
    kind = "<f4" if single else "<f8"
    components = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", components.alias("embedding"))
    rows = rows.select("vec_id", packed("embedding", kind).alias("vector"))
    # A digest stands for the vector wherever its components aren't needed.
    digest = F.unhex(F.md5("vector")).alias("digest")
    known = rows.where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
    distinct = known.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = saved(distinct.select("*", digest))
    # One row for each number of components, most often a single one.
    widths = distinct.groupBy(F.octet_length("vector")).count().collect()
    result = [
        _groups(distinct.where(F.octet_length("vector") == size), count, Shape(kind, size // int(kind[2])), least, recall)
        for size, count in sorted(widths)
    ]
    nothing = distinct.limit(0).select(
        "digest", F.lit(0).cast("long").alias("n_links"), F.col("first").alias("component_id")
    )
    found = saved(rows.select("vec_id", F.when(F.col("vec_id").isNotNull(), digest).alias("digest")))
    found = found.join(reduce(DataFrame.unionAll, result, nothing), "digest", "left")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _groups(distinct: DataFrame, count: int, shape: Shape, least: float, recall: float) -> DataFrame:
    """``digest``, ``n_links`` and ``component_id`` of different vectors of one width."""
    sample = sampled_keys(distinct, "vector", FITTED_VECTORS).collect()
    wanted = min(MOST_CENTRES, max(1, count // VECTORS_PER_CENTRE))
    centres = fit_centres(shape.units([bytes(x.vector) for x in sample]), wanted, least)
    goes = min(len(centres), centres_for_recall(distinct, centres, shape, least, recall))

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = nearest_centres(shape.units(batch["vector"].to_pylist()), centres, goes)
            yield pa.RecordBatch.from_arrays([pa.array(found.ravel())], ["centre"])

    # No more rows than MOST_CENTRES.
    sizes = distinct.select("vector").mapInArrow(gathered, "centre long").groupBy("centre").count()
    found = saved(
        _sent(distinct, centres, shape, goes, dict(map(tuple, sizes.collect())))
        .repartition("centre", "pair")
        .sortWithinPartitions("centre", "pair", "side")
        .mapInArrow(lambda x: _compare(x, shape, least), "first long, links long, near long")
    )
    groups = connected_components(found.select(F.col("first").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    return saved(
        distinct.select("digest", "first", "copies")
        .join(links, "first", "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
