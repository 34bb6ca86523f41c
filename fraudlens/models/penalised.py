"""Penalised classifiers, one for each of a series of growing training tables.

The inputs are those of :mod:`fraudlens.models.classifier`.  Each fit minimises the
mean log loss plus ``PENALTY`` times the sum of squared weights, intercept excluded,
so it has exactly one optimum, also where a level has one label only.

All models take their Newton steps together: one pass over the rows adds up the
slopes and curvatures of every model, and about eight passes fit them all.  (MLlib's
``LogisticRegression`` rescales rare levels, which slows it down to hundreds of
passes for each model with such a penalty.)  Only pairs of levels that occur
together have a curvature, so thousands of stores are no trouble.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.models.classifier import CATEGORICAL_INPUTS, NUMERIC_INPUTS, FraudClassifier
from fraudlens.models.encoding import sort_levels

#: Times the sum of squared weights, added to the mean log loss.
PENALTY = 0.001
#: A fit is done when a step would lower its loss by less than this.
TOLERANCE = 1e-12
MOST_STEPS = 60


def fit_penalised(features: DataFrame, label: str = "fraud_flag", penalty: float = PENALTY) -> FraudClassifier:
    """The classifier fitted on every row with a non-NULL label, which must hold both classes."""
    models = fit_growing(features, [None], label, penalty)
    if not models:
        raise ValueError("cannot fit a classifier: labels hold a single class")
    return models[None]


def fit_growing(
    features: DataFrame, cuts: list[datetime | None], label: str = "fraud_flag", penalty: float = PENALTY
) -> dict[datetime | None, FraudClassifier]:
    """For each cut, the classifier fitted on the labelled rows with a ``timestamp`` before it.

    ``cuts`` are in ascending order; None takes all rows, those without a time too.
    Cuts before which the labels lack a class get no model.
    """
    # A row belongs to the first cut after it, and with it to all later ones.
    slot = F.lit(len(cuts) - 1 if cuts[-1] is None else None)
    for at, cut in reversed([x for x in enumerate(cuts) if x[1] is not None]):
        slot = F.when(F.col("timestamp") < F.lit(cut), F.lit(at)).otherwise(slot)
    rows = features.where(F.col(label).isNotNull()).select(
        slot.cast("int").alias("slot"),
        F.col(label).cast("double").alias("label"),
        *(F.col(x).cast("double").alias(x) for x in NUMERIC_INPUTS),
        *CATEGORICAL_INPUTS,
    ).where("slot IS NOT NULL")
    levels, numbers = _inputs(rows, len(cuts))
    usable = [at for at, x in enumerate(numbers) if 0 < x["ones"] < x["rows"]]
    if not usable:
        return {}
    first, numbers = usable[0], numbers[usable[0] :]  # what grows keeps both classes

    places, at = {}, 1 + len(NUMERIC_INPUTS)
    for name, known in levels.items():
        places[name] = _place(known, at)(name).alias(name)
        at += len(known)
    rows = rows.select(
        F.greatest(F.col("slot") - first, F.lit(0)).alias("slot"), "label", *NUMERIC_INPUTS, *places.values()
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights = _newton(rows, numbers, at, penalty)
    finally:
        rows.unpersist()
    return {cut: _model(w, x, levels, label, penalty) for cut, w, x in zip(cuts[first:], weights, numbers)}


def _inputs(rows: DataFrame, slots: int) -> tuple[dict, list[dict]]:
    """The levels of all rows, and for each slot the counts, means and deviations up to it."""
    sums = [F.count("*").alias("rows"), F.sum("label").alias("ones")]
    for x in NUMERIC_INPUTS:
        sums += [F.count(x).alias(f"n_{x}"), F.avg(x).alias(f"mean_{x}"), F.var_pop(x).alias(f"var_{x}")]
    # The vocabulary of each category is part of the model, so it comes to the driver.
    sums += [F.collect_set(x).alias(f"levels_{x}") for x in CATEGORICAL_INPUTS]
    sums += [F.count_if(F.col(x).isNull()).alias(f"nulls_{x}") for x in CATEGORICAL_INPUTS]
    found = {x["slot"]: x for x in rows.groupBy("slot").agg(*sums).collect()}  # one row for each cut
    levels = {
        x: sort_levels(
            set().union(*(y[f"levels_{x}"] for y in found.values())), any(y[f"nulls_{x}"] for y in found.values())
        )
        for x in CATEGORICAL_INPUTS
    }
    upto, states = {"rows": 0, "ones": 0.0} | {x: (0, 0.0, 0.0) for x in NUMERIC_INPUTS}, []
    for slot in range(slots):
        if new := found.get(slot):
            upto = {"rows": upto["rows"] + new["rows"], "ones": upto["ones"] + new["ones"]} | {
                x: _joined(upto[x], (new[f"n_{x}"], new[f"mean_{x}"], new[f"var_{x}"])) for x in NUMERIC_INPUTS
            }
        states.append(upto)
    return levels, states


def _joined(a: tuple, b: tuple) -> tuple[int, float, float]:
    """Count, mean and sum of squared deviations of two tables; ``b`` comes with its variance."""
    n = a[0] + b[0]
    if not b[0]:
        return a
    apart = b[1] - a[1]
    return n, a[1] + apart * b[0] / n, a[2] + b[2] * b[0] + apart**2 * a[0] * b[0] / n


def _place(levels: list, first: int):
    """The place of a text's weight; the weights of ``levels`` start at ``first``."""

    def find(texts: pa.Array) -> pa.Array:
        return pc.add(pc.index_in(texts, pa.array(levels, pa.string())), first).cast(pa.int32())

    return F.arrow_udf(find, "int")


def _scales(numbers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Means and factors that standardise the numbers for each model; a constant becomes 0."""
    means = np.array([[x[name][1] for name in NUMERIC_INPUTS] for x in numbers])
    # NULLs take the mean, so they count as rows without a deviation.
    sds = np.array([[(x[name][2] / max(1, x["rows"] - 1)) ** 0.5 for name in NUMERIC_INPUTS] for x in numbers])
    return means, np.divide(1.0, sds, out=np.zeros_like(sds), where=sds > 0)


def _newton(rows: DataFrame, numbers: list[dict], size: int, penalty: float) -> np.ndarray:
    """The weights of all models: intercept, standardised numbers, levels."""
    counts = np.array([x["rows"] for x in numbers], float)
    shares = np.array([x["ones"] for x in numbers]) / counts
    at = np.zeros((len(numbers), size))
    at[:, 0] = np.log(shares / (1 - shares))
    held = np.full(size, 2 * penalty)
    held[0] = 0.0
    scales = _scales(numbers)
    step, least = np.zeros_like(at), np.full(len(numbers), np.inf)
    for _ in range(MOST_STEPS):
        first, second, sums = _sums(rows, at, scales)
        sums = sums / counts
        loss = sums[(first == 0) & (second == size)][0] + (held / 2 * at**2).sum(axis=1)
        slopes = held * at
        ends = second == size + 1
        slopes[:, first[ends]] += sums[ends].T
        inner = second < size
        gain = np.zeros(len(numbers))
        for model, slope in enumerate(slopes):
            if loss[model] > least[model] + TOLERANCE:  # too far: go back half the way
                step[model] /= 2
                at[model] += step[model]
                gain[model] = 1.0
                continue
            least[model] = loss[model]
            step[model] = _solved(first[inner], second[inner], sums[inner, model], held, slope)
            gain[model] = step[model] @ slope
            at[model] -= step[model]
        if gain.max() < TOLERANCE:
            return at
    raise RuntimeError(f"the fit did not converge in {MOST_STEPS} steps")


def _solved(first: np.ndarray, second: np.ndarray, curves: np.ndarray, held: np.ndarray, slope: np.ndarray):
    """The step whose curvature gives ``slope``, by conjugate gradients.

    ``curves`` holds the upper half of a symmetric matrix at ``first``, ``second``.
    """
    apart = first != second
    diagonal = held + np.bincount(first[~apart], curves[~apart], len(held))
    diagonal[diagonal <= 0] = 1.0
    a, b, curves = first[apart], second[apart], curves[apart]
    x, left = np.zeros_like(slope), slope.copy()
    near = left / diagonal
    along, size = near, left @ near
    for _ in range(20 * len(slope)):
        if size <= 1e-24 or np.abs(left).max() <= 1e-15:
            break
        bent = diagonal * along + np.bincount(a, curves * along[b], len(x)) + np.bincount(b, curves * along[a], len(x))
        far = size / (along @ bent)
        x, left = x + far * along, left - far * bent
        near = left / diagonal
        along, size = near + (left @ near) / size * along, left @ near
    return x


def _sums(rows: DataFrame, weights: np.ndarray, scales: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and sums over all rows, one column for each model.

    A pair of places holds a curvature.  Beyond the last place stand the loss (at
    place 0) and the slopes.
    """
    models, size = weights.shape
    means, factors = scales
    dense = 1 + means.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = np.zeros((dense, size + 2, models))  # numbers and intercept by anything
        slopes = np.zeros((size, models))
        pairs, found = np.zeros(0, np.int64), np.zeros((0, models))
        for batch in batches:
            slot, label, *columns = (x.to_numpy(zero_copy_only=False) for x in batch.columns)
            order = np.argsort(slot, kind="stable")
            label, ends = label[order], np.searchsorted(slot[order], np.arange(models), side="right")
            raw = np.stack(columns[: dense - 1], axis=1)[order]
            level = np.stack(columns[dense - 1 :], axis=1).astype(np.int64)[order]
            kinds = level.shape[1]
            both = [level[:, i] * size + level[:, j] for i in range(kinds) for j in range(i + 1, kinds)]
            keys, which = np.unique(np.concatenate(both), return_inverse=True)
            which = which.reshape(len(both), -1)
            new = np.zeros((len(keys), models))
            for model, end in enumerate(ends.tolist()):
                x = np.nan_to_num((raw[:end] - means[model]) * factors[model])
                x = np.concatenate([np.ones((end, 1)), x], axis=1)
                mine, y = level[:end], label[:end]
                odds = x @ weights[model, :dense] + weights[model][mine].sum(axis=1)
                p = 1 / (1 + np.exp(-odds))
                wide[0, size, model] += (np.logaddexp(0, odds) - y * odds).sum()
                slopes[:dense, model] += x.T @ (p - y)
                slopes[:, model] += np.bincount(mine.ravel(), np.repeat(p - y, kinds), size)
                curved = x * (p * (1 - p))[:, None]
                wide[:, :dense, model] += curved.T @ x
                for at in range(dense):
                    wide[at, :size, model] += np.bincount(mine.ravel(), np.repeat(curved[:, at], kinds), size)
                for each in which[:, :end]:
                    new[:, model] += np.bincount(each, curved[:, 0], len(keys))
            merged, back = np.unique(np.concatenate([pairs, keys]), return_inverse=True)
            sums = np.zeros((len(merged), models))
            sums[back[: len(pairs)]] += found
            sums[back[len(pairs) :]] += new
            pairs, found = merged, sums
        own = np.arange(dense, size)  # a level's curvature with itself is that with the intercept
        top, side = np.nonzero(np.triu(np.ones((dense, size + 1), bool)))
        first = np.concatenate([top, own, np.arange(size), pairs // size])
        second = np.concatenate([side, own, np.full(size, size + 1), pairs % size])
        sums = np.concatenate([wide[top, side], wide[0, own], slopes, found])
        used = sums.any(axis=1)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(first[used], pa.int32()),
                pa.array(second[used], pa.int32()),
                pa.array(list(sums[used]), pa.list_(pa.float64())),
            ],
            ["first", "second", "sums"],
        )

    added = rows.mapInArrow(add_up, "first int, second int, sums array<double>")
    totals = added.groupBy("first", "second").agg(
        F.array(*(F.sum(F.get("sums", F.lit(m))) for m in range(models))).alias("sums")
    )
    table = totals.toArrow()  # as large as the vocabulary and the pairs in it
    sums = np.array(table["sums"].combine_chunks().flatten().to_numpy()).reshape(-1, models)
    return table["first"].to_numpy(), table["second"].to_numpy(), sums


def _model(weights: np.ndarray, numbers: dict, levels: dict, label: str, penalty: float) -> FraudClassifier:
    """Weights of standardised inputs as a classifier of the inputs themselves."""
    means, factors = (x[0] for x in _scales([numbers]))
    own = weights[1 : 1 + len(means)] * factors
    rest = iter(weights[1 + len(means) :].tolist())
    return FraudClassifier(
        numeric=list(NUMERIC_INPUTS),
        means=dict(zip(NUMERIC_INPUTS, means.tolist())),
        categorical=levels,
        intercept=float(weights[0] - own @ means),
        numeric_weights=dict(zip(NUMERIC_INPUTS, own.tolist())),
        level_weights={c: [w for _, w in zip(known, rest)] for c, known in levels.items()},
        label=label,
        training_rows=numbers["rows"],
        info={"penalty": penalty},
    )
