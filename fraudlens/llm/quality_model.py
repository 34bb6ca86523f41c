"""Quality scores from gradient-boosted trees over document statistics.

Each text becomes a row of statistics: shares of byte classes, of capitals, marks
and repeats, lengths of words and lines.  Trees of fixed depth are grown on
histograms of binned statistics, each one correcting the log-odds that those
before it left.  A finished model is three arrays without pointers, in which the
children of node n are 2n + 1 and 2n + 2.  All documents of a batch walk down all
trees at once, one array step for each level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.columns import per_value, utf8
from fraudlens.llm.sampling import sampled_keys

#: Labelled documents that a model learns from, at most.
LEARNED_DOCUMENTS = 20_000
TREES = 80
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.15
#: Held back in each leaf, and the least curvature (about four rows of even odds) that one needs.
PENALTY = 1.0
LEAST_CURVE = 1.0
#: Scores from here on count as good.
THRESHOLD = 0.3

#: Bytes of each class; a document's first statistics are their shares.
_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "small letters": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "blanks": b" \t\r\n\x0b\x0c",
    "stops": b".,;:?'\"-()",
    "exclamations": b"!",
    "bars": b"|",
    "symbols": b"#*$%&<>@=+/\\_^~`[]{}",
    "beyond ASCII": bytes(range(128, 256)),
}
_CLASS_OF = np.full(256, len(_CLASSES))
for _number, _bytes in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_bytes)] = _number


def statistics(text: bytes) -> list[float]:
    """Measures of a whole text; all are defined, if only as 0, for an empty one."""
    bytes_found = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    classes = np.bincount(_CLASS_OF, bytes_found, len(_CLASSES) + 1)
    size = max(1, len(text))
    shares = bytes_found[bytes_found > 0] / size
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    count, letters = max(1, len(words)), max(1.0, classes[0] + classes[1])
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return [
        *(classes / size).tolist(),
        float(classes[0] / letters),
        float(-(shares * np.log2(shares)).sum()),
        float(np.log1p(len(words))),
        float(lengths.mean()) if words else 0.0,
        float(lengths.std()) if words else 0.0,
        float(lengths.max(initial=0)),
        len(set(words)) / count,
        repeats / count,
        len(words) / max(1, len(lines)),
        1 - len(set(lines)) / max(1, len(lines)),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Trees as arrays of shape (trees, nodes) and (trees, leaves), and the log-odds they start from."""

    start: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of a good document, for one row of statistics each."""
        trees, inner = self.features.shape
        tree, document = np.arange(trees), np.arange(len(rows))[:, None]
        at = np.zeros((len(rows), trees), np.int64)
        for _ in range(int(inner + 1).bit_length() - 1):
            at = 2 * at + 1 + (rows[document, self.features[tree, at]] > self.cuts[tree, at])
        odds = self.start + self.leaves[tree, at - inner].sum(axis=1)
        return 1 / (1 + np.exp(-odds))


def boost(
    rows: np.ndarray, good: np.ndarray, trees: int = TREES, depth: int = DEPTH, bins: int = BINS
) -> QualityModel:
    """Fit trees on statistics and 0/1 labels; labels of one kind give a constant score."""
    share = (good.sum() + 0.5) / (len(good) + 1)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    features = np.zeros((trees, inner), np.int64)
    cuts = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    model = QualityModel(start, features, cuts, leaves)
    if np.unique(good).size < 2:
        return model
    edges = [np.unique(np.quantile(x, np.arange(1, bins) / bins, method="lower")) for x in rows.T]
    # A row is in bin b if b edges lie below its value.
    binned = np.stack([np.searchsorted(x, y, side="left") for x, y in zip(edges, rows.T)])
    odds = np.full(len(rows), start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, curve = good - p, p * (1 - p)
        at = np.zeros(len(rows), np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            sums = np.empty((2, len(edges), nodes, bins))
            for feature, bin_of in enumerate(binned):
                place = (at - first) * bins + bin_of
                for kind, weights in enumerate((slope, curve)):
                    sums[kind, feature] = np.bincount(place, weights, nodes * bins).reshape(nodes, bins)
            left = sums.cumsum(axis=3)
            whole = left[..., -1:]
            gain = _gain(left) + _gain(whole - left) - _gain(whole)
            small = np.minimum(left[1], whole[1] - left[1]) < LEAST_CURVE
            gain = np.where(small, 0.0, gain[0]).transpose(1, 0, 2).reshape(nodes, -1)
            for node, best in enumerate(gain.argmax(axis=1).tolist()):
                feature, cut = divmod(best, bins)
                if gain[node, best] > 0 and cut < len(edges[feature]):
                    features[tree, first + node], cuts[tree, first + node] = feature, edges[feature][cut]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), features[tree, at]] > cuts[tree, at])
        leaf = at - inner
        totals = [np.bincount(leaf, x, inner + 1) for x in (slope, curve)]
        leaves[tree] = LEARNING_RATE * totals[0] / (totals[1] + PENALTY)
        odds += leaves[tree, leaf]
    return model


def _gain(sums: np.ndarray) -> np.ndarray:
    """What a leaf with these sums of slopes and curvatures adds to the likelihood, doubled."""
    return (sums[:1] ** 2) / (sums[1:] + PENALTY)


def learn(documents: DataFrame, labels: DataFrame, most: int = LEARNED_DOCUMENTS) -> QualityModel:
    """Fit a model on documents with a ``quality`` label of 0 or 1 in ``labels``.

    Takes up to ``most`` labelled documents, chosen by a hash of their ids.  Only
    their statistics leave the executors.  Of documents and labels that share an
    id, one counts.  Without labels every score is a half.
    """
    labels = labels.where(F.col("quality").isin(0, 1))
    chosen = sampled_keys(labels, "doc_id", most)
    # At most ``most`` ids and labels are sent to the executors.
    marked = labels.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    measured = per_value(statistics, "array<double>")(utf8()).alias("found")
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(marked), "doc_id")
        .select("doc_id", "quality", measured)
        .groupBy("doc_id", "quality")
        .agg(F.min("found"))
        .orderBy("doc_id")
        .collect()  # bounded by the sample
    )
    found = np.array([x[2] for x in rows], float)
    return boost(found, np.array([x[1] for x in rows], float))


def quality_score(model: QualityModel, column: str = "text") -> Column:
    """The probability that a whole text is a good document; NULL counts as an empty text."""

    def judge(texts: pa.Array) -> pa.Array:
        rows = [statistics(x.as_py()) for x in texts]
        return pa.array(model.scores(np.array(rows)) if rows else [], pa.float64())

    return F.arrow_udf(judge, "double").asNondeterministic()(utf8(column))
