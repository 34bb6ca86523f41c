"""A folder of named Parquet tables and saved models with atomic replacement.

Each table lives under ``<root>/<namespace>/<name>/`` as numbered versions
``v000000000001/``, ``v000000000002/``...  Spark writes a version's files and
marks it with ``_SUCCESS`` only when the write job commits, and readers take
the highest committed version.  So replacing a table never appends to it, and
a write that fails part-way leaves the previous version visible and no partial
table.  Older versions stay for readers that still use them, until
:meth:`TableStore.expire` removes those that the same store object wrote; what
earlier runs left is for the operator's retention policy.

Only file listing goes through Hadoop's FileSystem API (the same one Spark
uses), so the store works on any file system the cluster mounts.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from fraudlens.session import storage_root

_VERSION = re.compile(r"^v(\d{12})(?:-[0-9a-f]+)?$")


def namespace_for_source(source_dir: str, prefix: str = "retail_data") -> str:
    """A namespace name tied to one source folder.

    Jobs that read the feed from a folder keep their tables apart from jobs
    reading another folder: the last path part plus a short hash of the path.
    """
    clean = source_dir.rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9]+", "_", clean.rsplit("/", 1)[-1]).strip("_") or "root"
    digest = hashlib.sha1(clean.encode()).hexdigest()[:8]
    return f"{prefix}_{tail}_{digest}"


class TableStore:
    """Versioned Parquet tables and JSON models under one namespace."""

    def __init__(self, spark: SparkSession, namespace: str = "retail_data", root: str | None = None):
        self.spark = spark
        self.root = (root or storage_root(spark)).rstrip("/")
        self.namespace = namespace
        self._written: dict[str, dict[str, float]] = {}  # by table: path and time of each version
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- paths -----------------------------------------------------------
    @property
    def location(self) -> str:
        return f"{self.root}/{self.namespace}"

    def table_dir(self, name: str) -> str:
        return f"{self.location}/{name}"

    def create_namespace(self) -> None:
        """Create the namespace folder if it is missing."""
        path = self._Path(self.location)
        if not self._fs.exists(path):
            self._fs.mkdirs(path)

    def _versions(self, name: str) -> list[tuple[int, str, bool]]:
        base = self._Path(self.table_dir(name))
        if not self._fs.exists(base):
            return []
        out = []
        for status in self._fs.listStatus(base):
            leaf = status.getPath().getName()
            m = _VERSION.match(leaf)
            if m and status.isDirectory():
                committed = self._fs.exists(self._Path(status.getPath(), "_SUCCESS"))
                out.append((int(m.group(1)), status.getPath().toString(), committed))
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        """Path of the newest committed version of ``name``, or None."""
        committed = [p for _, p, ok in self._versions(name) if ok]
        return committed[-1] if committed else None

    # -- tables ----------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.location}")
        return self.spark.read.parquet(path)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new version of ``name``; visible only once committed."""
        versions = self._versions(name)
        seq = (versions[-1][0] + 1) if versions else 1
        path = f"{self.table_dir(name)}/v{seq:012d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._written.setdefault(name, {})[path] = time.monotonic()
        return path

    def expire(self, name: str, unused_for: float) -> int:
        """Remove versions of ``name`` replaced at least ``unused_for`` seconds ago; how many.

        Queries that started on a version before it was replaced have that long to
        finish.  Only versions written by this object count; the current one stays.
        """
        written = list(self._written.get(name, {}).items())
        removed = 0
        for (path, _), (_, replaced_at) in zip(written, written[1:]):
            if time.monotonic() - replaced_at >= unused_for:
                self._fs.delete(self._Path(path), True)
                del self._written[name][path]
                removed += 1
        return removed

    # -- provenance --------------------------------------------------------
    def fingerprint(self, path: str) -> str:
        """A digest of the files under ``path``: names, sizes and modification times.

        Used to tell whether a stored table was built from the same input.
        """
        p = self._Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return "missing"
        items = []
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            items.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        return hashlib.sha1("\n".join(sorted(items)).encode()).hexdigest()

    def mark(self, name: str, key: dict) -> None:
        """Record what the current version of ``name`` was built from."""
        self.save_json(f"_built_{name}", {"key": key, "path": self.current_path(name)})

    def built_from(self, name: str, key: dict) -> bool:
        """True when the current version of ``name`` was built from ``key``."""
        if not self.exists(f"_built_{name}") or not self.exists(name):
            return False
        meta = self.load_json(f"_built_{name}")
        return meta.get("key") == key and meta.get("path") == self.current_path(name)

    # -- models ----------------------------------------------------------
    def save_json(self, name: str, payload: dict) -> str:
        """Save a small parameter object (a fitted model) as a one-row table."""
        df = self.spark.createDataFrame([(json.dumps(payload, sort_keys=True),)], "payload string")
        return self.replace(name, df.coalesce(1))

    def load_json(self, name: str) -> dict:
        rows = self.read(name).take(2)
        if len(rows) != 1:
            raise ValueError(f"model {name!r} should be one row, found {len(rows)}")
        return json.loads(rows[0]["payload"])
