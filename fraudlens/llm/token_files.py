"""Binary files of token ids with Elias-Fano coded document boundaries.

A file holds the ids of many documents one after the other, with as few bytes an
id as the vocabulary needs.  Where each document ends, and which document it is,
are rising rows of integers.  Elias-Fano coding keeps their low bits as they are
and their high bits in unary, about two bits plus the low ones for each
document, and a short list of sampled places finds any entry without decoding
the rest.

    ids | document ends | document ids | footer
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.components import saved

#: Magic text, bytes an id, documents, documents without an id, smallest id,
#: bytes of ids, bytes of the ends.
FOOTER = struct.Struct("<8sBQQqQQ")
MAGIC = b"TOKENS01"
#: Entries between two sampled places of the unary part.
SAMPLED = 64
#: Bytes of ids read at once.
READ_BYTES = 4 << 20


class EliasFano:
    """A row of non-decreasing, non-negative integers in near-minimal space."""

    HEADER = struct.Struct("<QBQ")

    def __init__(self, data: bytes):
        self.size, self.low_bits, high = self.HEADER.unpack_from(data)
        at = self.HEADER.size
        samples = 4 * -(-self.size // SAMPLED)
        self.samples = np.frombuffer(data, "<u4", samples // 4, at)
        self.high = np.frombuffer(data, np.uint8, high, at + samples)
        self.low = np.frombuffer(data, np.uint8, offset=at + samples + high)

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        size = len(values)
        if not size:
            return cls.HEADER.pack(0, 0, 0)
        low_bits = max(0, (int(values[-1]) // size).bit_length() - 1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
        low = np.packbits(bits[:, :low_bits], bitorder="little")
        high = np.packbits(high, bitorder="little")
        header = cls.HEADER.pack(size, low_bits, len(high))
        return header + ones[::SAMPLED].astype("<u4").tobytes() + high.tobytes() + low.tobytes()

    def select(self, start: int, stop: int) -> np.ndarray:
        """The entries from ``start`` up to ``stop``, found from the sample before them."""
        stop = min(stop, self.size)
        if start >= stop:
            return np.empty(0, np.int64)
        first, last = start // SAMPLED, -(-stop // SAMPLED)
        begin = int(self.samples[first]) // 8
        end = int(self.samples[last]) // 8 + 1 if last < len(self.samples) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[begin:end], bitorder="little")) + 8 * begin
        ones = ones[np.searchsorted(ones, self.samples[first]) :]
        ones = ones[start - first * SAMPLED : stop - first * SAMPLED]
        numbers, width = np.arange(start, stop), self.low_bits
        if not width:
            return ones - numbers
        begin = start * width // 8
        bits = np.unpackbits(self.low[begin : -(-stop * width // 8)], bitorder="little")
        bits = bits[start * width - 8 * begin :][: len(numbers) * width].reshape(-1, width)
        wide = np.zeros((len(numbers), 64), np.uint8)
        wide[:, :width] = bits
        low = np.packbits(wide, axis=1, bitorder="little").view("<i8")[:, 0]
        return (ones - numbers) << width | low


def _address(spark: SparkSession, folder: str) -> str:
    """The folder with its file system named, which Spark's settings decide if the path doesn't."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()


def write_token_files(
    documents: DataFrame, ids: Column, end_id: int, folder: str, id_bytes: int = 2
) -> DataFrame:
    """Write documents by ascending ``doc_id`` and list the files.

    ``ids`` gives a row's packed 32-bit ids, to which ``end_id`` is added; every
    id must fit into ``id_bytes``.  Rows without a ``doc_id`` come first.  The
    list has ``file``, ``part``, ``n_docs``, ``n_tokens`` and ``start``, the ids
    in all files before.  A file counts only if it is listed, so those of tasks
    that were lost or repeated do no harm.
    """
    folder = _address(documents.sparkSession, folder)
    files = saved(
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select("doc_id", ids.alias("ids"))
        .mapInArrow(
            lambda batches: _write(batches, folder, end_id, id_bytes),
            "file string, part long, n_docs long, n_tokens long",
        )
    )
    # One row for each file, so a single task numbers them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, end_id: int, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write one partition's rows, sorted by ``doc_id``, to a file and describe it."""
    kind, end = f"<u{id_bytes}", end_id.to_bytes(4, "little")
    store, path = fs.FileSystem.from_uri(folder)
    part = TaskContext.get().partitionId()
    name = f"part-{part:06}-{uuid.uuid4().hex}.tokens"
    sizes, names, file = [], [], None
    for batch in batches:
        if file is None:
            store.create_dir(path)
            file = store.open_output_stream(f"{path}/{name}")
        names += batch["doc_id"].to_pylist()
        packed = batch["ids"].to_pylist()
        ids = np.frombuffer(b"".join(part for x in packed for part in (x, end)), "<u4")
        if int(ids.max(initial=0)) >= 1 << 8 * id_bytes:
            raise ValueError(f"an id needs more than {id_bytes} bytes")
        file.write(ids.astype(kind).tobytes())
        sizes += [len(x) // 4 + 1 for x in packed]
    if file is None:
        return
    known = np.array([x for x in names if x is not None], np.int64)
    least = int(known[0]) if len(known) else 0
    ends = EliasFano.encode(np.cumsum(sizes))
    file.write(ends + EliasFano.encode(known.view(np.uint64) - np.int64(least).view(np.uint64)))
    total = sum(sizes)
    footer = (id_bytes, len(sizes), len(sizes) - len(known), least, total * id_bytes, len(ends))
    file.write(FOOTER.pack(MAGIC, *footer))
    file.close()
    yield pa.RecordBatch.from_pydict(
        {"file": [name], "part": [part], "n_docs": [len(sizes)], "n_tokens": [total]}
    )


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and packed 32-bit ``ids`` of each document in listed files."""
    folder = _address(files.sparkSession, folder)
    files = saved(files)
    return files.repartition(max(1, files.count())).mapInArrow(
        lambda batches: _read(batches, folder), "doc_id long, start long, ids binary"
    )


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(folder)
    for row in (row for batch in batches for row in batch.to_pylist()):
        with store.open_input_file(f"{path}/{row['file']}") as file:
            yield from _documents(file, row["start"])


def _documents(file: pa.NativeFile, start: int) -> Iterator[pa.RecordBatch]:
    size = file.size()
    magic, width, n, unnamed, least, id_size, ends_size = FOOTER.unpack(
        file.read_at(FOOTER.size, size - FOOTER.size)
    )
    if magic != MAGIC:
        raise ValueError("not a token file")
    ends = EliasFano(file.read_at(ends_size, id_size))
    at = id_size + ends_size
    known = EliasFano(file.read_at(size - FOOTER.size - at, at))
    row, begin = 0, 0
    step = max(1, READ_BYTES * n // max(id_size, 1))
    while row < n:
        stop = min(n, row + step)
        to = ends.select(row, stop)
        data = file.read_at((int(to[-1]) - begin) * width, begin * width)
        data = np.frombuffer(data, f"<u{width}").astype("<u4").tobytes()
        cuts = [begin, *to.tolist()]
        names = [None] * (min(unnamed, stop) - min(unnamed, row))
        names += (known.select(max(row - unnamed, 0), max(stop - unnamed, 0)) + least).tolist()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(names, pa.int64()),
                pa.array([start + x for x in cuts[:-1]], pa.int64()),
                pa.array(
                    [data[4 * (a - begin) : 4 * (b - begin)] for a, b in zip(cuts, cuts[1:])],
                    pa.binary(),
                ),
            ],
            ["doc_id", "start", "ids"],
        )
        row, begin = stop, int(to[-1])
