"""K-means anomaly detector.

A row's vector is its numeric inputs (NULL replaced by the training mean,
centred, divided by the training sample deviation; a constant column gives 0)
followed by one unscaled 0/1 indicator per level of an optional categorical
column.  The anomaly score is the Euclidean (not squared) distance to the
nearest centre.

Fitting uses MLlib's ``KMeans`` (k-means|| initialisation) and then a few
Lloyd steps as plain aggregations until the assignment is stable, so that the
stored model satisfies its laws exactly: every row's nearest centre (ties to
the lower id) is its cluster, every centre is the mean of its rows, and
centroid ids follow the sorted centres rather than the fit's internal order.

Scoring is a column expression of the stored constants: per centre, a sum of
squared numeric differences plus a single CASE for the categorical block
(``sum_l c_l^2 + 1 - 2 c_level``), so it costs O(k * d) arithmetic per row
inside generated code and needs no vector column.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import is_return
from fraudlens.models.encoding import column_stats, impute, level_index, level_match, level_value

TRANSACTION_NUMERIC = [
    "transaction_amount",
    "product_id",
    "is_return",
    "txn_30d",
    "returns_30d",
    "avg_price_30d",
]
TRANSACTION_CATEGORICAL = "store_location"

#: Rows that one task of a fit reads. Their vectors take several times the size of the stored columns.
TASK_ROWS = 250_000

# Inputs computed from other columns: name -> (expression, source columns).
DERIVED_INPUTS = {"is_return": (lambda: is_return("return_reason"), ["return_reason"])}


def model_input(name: str) -> Column:
    """The column expression of a numeric model input."""
    derived = DERIVED_INPUTS.get(name)
    return derived[0]() if derived else F.col(name)


def input_sources(names: list[str]) -> list[str]:
    """Source columns a model needs to compute its inputs."""
    out: list[str] = []
    for n in names:
        for c in DERIVED_INPUTS[n][1] if n in DERIVED_INPUTS else [n]:
            if c not in out:
                out.append(c)
    return out


@dataclass
class ClusterModel:
    numeric: list[str]
    means: dict[str, float | None]
    sds: dict[str, float]
    categorical: str | None
    levels: list
    centers: list[list[float]]
    sizes: list[int] = field(default_factory=list)
    radii: list[float] = field(default_factory=list)
    training_rows: int = 0
    info: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.centers)

    # -- vector pieces ---------------------------------------------------
    def standardized(self) -> list[Column]:
        out = []
        for name in self.numeric:
            sd = self.sds[name]
            if not sd:
                out.append(F.lit(0.0))
            else:
                m = self.means[name] or 0.0
                out.append((impute(model_input(name), self.means[name]) - F.lit(float(m))) / F.lit(float(sd)))
        return out

    def indicators(self) -> list[Column]:
        if self.categorical is None:
            return []
        c = F.col(self.categorical)
        return [level_match(c, lvl).cast("double") for lvl in self.levels]

    def vector(self) -> list[Column]:
        """The row's vector as a list of double columns, in stored order."""
        return self.standardized() + self.indicators()

    def _squared_distance(self, j: int, z: list[Column], level: Column | None) -> Column:
        center = self.centers[j]
        d = len(self.numeric)
        total = F.lit(0.0)
        for i in range(d):
            total = total + (z[i] - F.lit(float(center[i]))) ** 2
        if level is not None:
            # The indicator block: sum_l c_l^2, plus 1 - 2 c_l for the row's own level.
            cat = center[d:]
            base = sum(c * c for c in cat)
            total = total + F.lit(float(base)) + level_value(level, [1.0 - 2.0 * c for c in cat])
        return F.greatest(total, F.lit(0.0))

    def level(self) -> Column | None:
        """The row's categorical level index (-1 unseen), or None without a categorical."""
        if self.categorical is None or not self.levels:
            return None
        return level_index(F.col(self.categorical), self.levels)

    def prepare(self, df: DataFrame) -> DataFrame:
        """``df`` with the row's standardised inputs and level index as columns.

        :meth:`distances` and everything built on it read these columns, so
        each input is computed once per row however many centres and
        consumers use it, and the distance expressions stay small enough for
        generated code even when a filter is pushed below them.
        """
        cols = {f"_kz{i}": z for i, z in enumerate(self.standardized())}
        level = self.level()
        if level is not None:
            cols["_klvl"] = level
        return df.withColumns(cols)

    def prepared_columns(self) -> list[str]:
        return [f"_kz{i}" for i in range(len(self.numeric))] + (["_klvl"] if self.level() is not None else [])

    def distances(self) -> list[Column]:
        """Euclidean distance to each centre, in centroid-id order (needs :meth:`prepare`)."""
        z = [F.col(f"_kz{i}") for i in range(len(self.numeric))]
        level = F.col("_klvl") if self.level() is not None else None
        return [F.sqrt(self._squared_distance(j, z, level)) for j in range(self.k)]

    def nearest_distance(self) -> Column:
        """Distance to the nearest centre."""
        distances = self.distances()
        return F.least(*distances) if len(distances) > 1 else distances[0]

    def nearest_distances(self) -> Column:
        """``array<struct<centroid_id, distance>>`` ascending by distance, ties by id."""
        pairs = F.array(
            *[
                F.struct(d.alias("distance"), F.lit(j + 1).alias("centroid_id"))
                for j, d in enumerate(self.distances())
            ]
        )
        return F.transform(
            F.array_sort(pairs),
            lambda s: F.struct(s["centroid_id"].alias("centroid_id"), s["distance"].alias("distance")),
        )

    def normalized_distance(self) -> Column:
        """Minimum over clusters of distance / RMS radius, radius-0 clusters skipped."""
        parts = [d / F.lit(float(r)) for d, r in zip(self.distances(), self.radii) if r and r > 0]
        if not parts:
            return F.lit(None).cast("double")
        return parts[0] if len(parts) == 1 else F.least(*parts)

    # -- persistence -----------------------------------------------------
    def to_dict(self) -> dict:
        return {"kind": "cluster_model", **asdict(self)}

    @classmethod
    def from_dict(cls, d: dict) -> "ClusterModel":
        return cls(**{k: v for k, v in d.items() if k != "kind"})


def _assign(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Rows with ``_cid`` (nearest centre, ties to the lower id), ``_dist``, inputs and level."""
    prepared = model.prepare(df)
    keep = model.prepared_columns()
    with_d = prepared.select(*keep, *[d.alias(f"_d{j}") for j, d in enumerate(model.distances())])
    dmin = F.least(*[F.col(f"_d{j}") for j in range(model.k)]) if model.k > 1 else F.col("_d0")
    cid = None
    for j in range(model.k):
        cond = F.col(f"_d{j}") == F.col("_dist")
        cid = F.when(cond, F.lit(j + 1)) if cid is None else cid.when(cond, F.lit(j + 1))
    return with_d.withColumn("_dist", dmin).select(cid.alias("_cid"), "_dist", *keep)


def _cluster_means(df: DataFrame, model: ClusterModel) -> dict[int, tuple[int, list[float], float]]:
    """Per cluster: size, mean vector and sum of squared distances, in one pass.

    Grouped by cluster and categorical level, so the aggregate carries only
    the numeric sums; the indicator means are the level counts over the
    cluster size.  At most k times the number of levels rows come back.
    """
    d = len(model.numeric)
    has_level = "_klvl" in model.prepared_columns()
    keys = ["_cid"] + (["_klvl"] if has_level else [])
    rows = (
        _assign(df, model)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("_dist") ** 2).alias("ss"),
            *[F.sum(f"_kz{i}").alias(f"s{i}") for i in range(d)],
        )
        .collect()
    )
    out: dict[int, list] = {}
    for r in rows:
        acc = out.setdefault(r["_cid"], [0, [0.0] * d, 0.0, [0] * len(model.levels)])
        acc[0] += r["n"]
        acc[2] += r["ss"]
        for i in range(d):
            acc[1][i] += r[f"s{i}"]
        if has_level and r["_klvl"] is not None and r["_klvl"] >= 0:
            acc[3][r["_klvl"]] += r["n"]
    return {
        cid: (n, [s / n for s in sums] + [c / n for c in counts], ss)
        for cid, (n, sums, ss, counts) in out.items()
    }


def fit_cluster_model(
    df: DataFrame,
    numeric: list[str],
    categorical: str | None = None,
    k: int = 5,
    seed: int = 42,
    max_iter: int = 100,
) -> ClusterModel:
    """Fit k-means on the standardised vectors of ``df``.

    MLlib's fit takes at most ``max_iter`` steps; further steps then follow
    until the centres are stable, so the model returned has always converged.
    """
    needed = input_sources(list(numeric) + ([categorical] if categorical else []))
    base = in_small_parts(df.select(*needed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(base, numeric, categorical, k, seed, max_iter)
    finally:
        base.unpersist()


def in_small_parts(rows: DataFrame) -> DataFrame:
    """``rows``, dealt out if there are many, so that no task's share grows with the table."""
    parts = -(-rows.count() // TASK_ROWS)
    return rows.repartition(parts) if parts > 1 else rows


def _close(a: list[list[float]], b: list[list[float]]) -> bool:
    return all(abs(x - y) <= 1e-10 * (1.0 + abs(x)) for ca, cb in zip(a, b) for x, y in zip(ca, cb))


def without_centers(base: DataFrame, numeric: list[str], categorical: str | None) -> ClusterModel:
    """A model that can build the vectors of ``base``, but has no centres yet."""
    stats = column_stats(
        base,
        {c: model_input(c) for c in numeric},
        {categorical: F.col(categorical)} if categorical else {},
    )
    return ClusterModel(
        numeric=list(numeric),
        means=stats["mean"],
        sds=stats["sd"],
        categorical=categorical,
        levels=stats["levels"].get(categorical, []) if categorical else [],
        centers=[],
        training_rows=int(stats["rows"]),
    )


def assembled_vectors(base: DataFrame, model: ClusterModel) -> DataFrame:
    """The vectors of ``base``, as :meth:`ClusterModel.vector` describes them, in a column ``_features``.

    The indicators come from the number of the row's level, so a row costs the same
    however many levels there are.
    """
    numbers = [z.alias(f"_v{i}") for i, z in enumerate(model.standardized())]
    inputs = [f"_v{i}" for i in range(len(numbers))]
    level = model.level()
    if level is None:
        rows = base.select(*numbers)
    else:
        # The encoder takes the number of levels from what is noted in the column.
        noted = {"ml_attr": {"type": "nominal", "num_vals": len(model.levels)}}
        rows = base.select(*numbers, level.cast("double").alias("_level", metadata=noted))
        one_hot = OneHotEncoder(inputCol="_level", outputCol="_levels", dropLast=False)
        rows = one_hot.fit(rows).transform(rows)
        inputs.append("_levels")
    return VectorAssembler(inputCols=inputs, outputCol="_features").transform(rows).select("_features")


def _fit(base, numeric, categorical, k, seed, max_iter) -> ClusterModel:
    model = without_centers(base, numeric, categorical)
    assembled = assembled_vectors(base, model)
    km = KMeans(featuresCol="_features", k=k, seed=seed, maxIter=max_iter, tol=1e-9, initMode="k-means||")
    fitted = km.fit(assembled)
    model.centers = sorted([list(map(float, c)) for c in fitted.clusterCenters()])
    # Lloyd steps as aggregations until the centres no longer move.
    steps = 0
    while True:
        final = _cluster_means(base, model)
        centers = [list(final[j + 1][1]) if (j + 1) in final else model.centers[j] for j in range(model.k)]
        if _close(centers, model.centers):
            break
        model.centers = centers
        steps += 1
    model.sizes = [int(final[j + 1][0]) if (j + 1) in final else 0 for j in range(model.k)]
    model.radii = [
        float((final[j + 1][2] / final[j + 1][0]) ** 0.5) if (j + 1) in final and final[j + 1][0] else 0.0
        for j in range(model.k)
    ]
    model.info = {"mllib_iterations": int(fitted.summary.numIter), "refine_steps": steps}
    return model


def fit_transaction_clusters(features: DataFrame, k: int = 5, seed: int = 42) -> ClusterModel:
    """The anomaly model of the sales feed: six numbers and the store one-hot."""
    return fit_cluster_model(features, TRANSACTION_NUMERIC, TRANSACTION_CATEGORICAL, k=k, seed=seed)


def cluster_summary(model: ClusterModel, spark) -> DataFrame:
    """One row per centroid: id, size, centre vector, RMS radius."""
    rows = [
        (j + 1, int(model.sizes[j]) if model.sizes else 0, [float(x) for x in model.centers[j]],
         float(model.radii[j]) if model.radii else 0.0)
        for j in range(model.k)
    ]
    return spark.createDataFrame(rows, "centroid_id int, size bigint, center array<double>, radius double")
