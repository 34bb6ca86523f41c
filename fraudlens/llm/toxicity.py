"""Toxic passages: segments of words whose log-odds add up to more than chance explains.

Words, and the stems that endings follow, get log-odds between toxic and other
labelled documents, with a Dirichlet prior from both, and count only as far as
the odds are certain.  Every word also
costs a little, so a sum grows only where toxic words stand close together.  One
pass over a document finds all its maximal segments.  The best sum that clean
documents reach by chance follows an extreme-value distribution in their length;
a segment above it is significant.  The surplus of the significant segments
gives the document's score through a logistic curve.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.columns import per_value, whole
from fraudlens.llm.components import saved
from fraudlens.llm.sampling import sampled_keys

#: Labelled documents of each class that a model learns from, at most.
LEARNED_DOCUMENTS = 6_000
#: Pseudo-counts that the prior deals to the words by frequency, and to each word.
PRIOR_WEIGHT = 500.0
PRIOR_LEAST = 0.5
#: Standard errors by which log-odds are lowered.
CERTAINTY = 3.0
#: Different surroundings in toxic documents that a word needs to count.
FEWEST_PLACES = 4
#: Letters of a stem, which stands for words too rare to have odds of their own.
STEM_LETTERS = 5
#: What each word costs a segment, and the least log-odds that count.
WORD_COST = 0.25
LEAST_ODDS = 1.0
#: A segment is significant if clean documents reach its sum this rarely.
CHANCE = 0.01
#: Scores from here on count as toxic.
THRESHOLD = 0.3

RESULT = "struct<score:double,passages:array<struct<first:int,last:int,surplus:double>>>"

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of words and stems, the extreme-value fit of clean documents and the logistic curve."""

    odds: dict[str, float]
    stems: dict[str, float]
    decay: float = 1.0
    rate: float = 1.0
    intercept: float = -20.0
    slope: float = 0.0

    def passages(self, text: str) -> list[tuple[int, int, float]]:
        """First and last word of each significant segment, and its surplus over chance."""
        words = _WORD.findall(text.lower())
        chance = math.log(max(self.rate * len(words), 1e-9) / CHANCE)
        found = [(a, b, self.decay * x - chance) for a, b, x in segments(self.hits(words))]
        return [x for x in found if x[2] > 0]

    def hits(self, words: list[str]) -> list[tuple[int, float]]:
        """The places and log-odds of the words that have some."""
        stems = self.stems
        found = [(at, word) for at, word in enumerate(words) if word[:STEM_LETTERS] in stems]
        found = [(at, self.odds.get(word, stems[word[:STEM_LETTERS]])) for at, word in found]
        return [(at, weight) for at, weight in found if weight]

    def score(self, surplus: float) -> float:
        return 1 / (1 + math.exp(-self.intercept - self.slope * math.log1p(surplus)))


def segments(hits: list[tuple[int, float]], cost: float = WORD_COST) -> list[tuple[int, int, float]]:
    """All maximal segments as first word, last word and sum, in linear time.

    ``hits`` holds the places and log-odds of the words that have them, in
    order; all other words only cost.  No part of a maximal segment and nothing
    that extends it has a larger sum.
    """
    # First and last word, total before and after, and the nearest earlier
    # segment that starts from a lower total.
    found: list[tuple[int, int, float, float, int]] = []
    total, after = 0.0, 0
    for at, weight in hits:
        low = total - cost * (at - after)
        total, after = low + weight - cost, at + 1
        first, k = at, len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, low = found[k][0], found[k][2]
            del found[k:]
            k = len(found) - 1
        found.append((first, at, low, total, k))
    return [(first, last, high - low) for first, last, low, high, _ in found]


def word_odds(counts: list[tuple[str, int, int]], toxic: int, other: int) -> dict[str, float]:
    """Lowered log-odds of words from their counts in toxic and in other documents."""
    odds, size = {}, toxic + other
    for word, a, b in counts:
        prior = PRIOR_LEAST + PRIOR_WEIGHT * (a + b) / size
        a, b = a + prior, b + prior
        apart = math.log(a / (toxic + PRIOR_WEIGHT)) - math.log(b / (other + PRIOR_WEIGHT))
        certain = apart - CERTAINTY * math.sqrt(1 / a + 1 / b)
        if certain >= LEAST_ODDS:
            odds[word] = certain
    return odds


def _decay(weights: list[tuple[float, float]]) -> float:
    """The rate at which sums become rarer, for gains and their shares of clean words.

    It is the positive x at which the mean of exp(x * step) over all words is 1.
    """
    rest = 1 - sum(share for _, share in weights)
    low, high = 1e-3, 50.0
    for _ in range(60):
        x = (low + high) / 2
        mean = rest * math.exp(-x * WORD_COST)
        mean += sum(share * math.exp(min(x * gain, 600)) for gain, share in weights)
        low, high = (x, high) if mean < 1 else (low, x)
    return low


def _logistic(x: np.ndarray, y: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the likeliest logistic curve, slightly held back.

    Each row counts as often as ``times`` says.
    """
    rows, at = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ at))
        slope = rows.T @ (times * (y - p)) - 0.1 * at
        curve = (rows * (times * p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2)
        at = at + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(at[0]), float(at[1])


def learn(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on documents with a ``toxic`` label of 0 or 1 in ``labels``.

    Takes up to ``LEARNED_DOCUMENTS`` of each class, chosen by a hash of their
    ids.  A word counts once for each pair of neighbours it has, so that copied
    passages don't weigh more.  The scores follow the shares that the classes
    have in all labels.  Without toxic labels every score is near 0.
    """
    chosen = [
        sampled_keys(labels.where(F.col("toxic") == toxic), "doc_id", LEARNED_DOCUMENTS).withColumn(
            "toxic", F.lit(toxic)
        )
        for toxic in (0, 1)
    ]
    words = per_value(lambda text: _WORD.findall(text.lower()), "array<string>")
    # At most twice LEARNED_DOCUMENTS ids and labels are sent to the executors.
    sample = saved(
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .select("toxic", words(whole()).alias("words"))
    )
    around = F.transform(
        "words",
        lambda word, at: F.struct(
            word.alias("word"),
            F.xxhash64(F.get("words", at - 1), F.get("words", at + 1)).alias("around"),
        ),
    )
    places = sample.select("toxic", F.explode(around).alias("place"))
    counts = saved(
        places.distinct()
        .groupBy("place.word")
        .agg(
            F.count_if(F.col("toxic") == 1).alias("toxic"),
            F.count_if(F.col("toxic") == 0).alias("other"),
        )
    )
    sizes = counts.agg(F.sum("toxic"), F.sum("other")).first()
    if not sizes[0] or not sizes[1]:
        return ToxicityModel({}, {})

    def odds(counts: DataFrame) -> tuple[dict[str, float], dict[str, int]]:
        often = counts.where(F.col("toxic") >= FEWEST_PLACES).collect()  # bounded by the sample
        return word_odds(often, *sizes), {word: other for word, _, other in often}

    words_odds, _ = odds(counts)
    stem = F.substring("word", 1, STEM_LETTERS).alias("word")
    stems, others = odds(
        counts.groupBy(stem).agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )
    # A word with odds is found by its stem, which may have none of its own.
    stems = {word[:STEM_LETTERS]: 0.0 for word in words_odds} | stems
    model = ToxicityModel(words_odds, stems)
    decay = _decay(
        [(x - WORD_COST, (others[stem] + PRIOR_LEAST) / sizes[1]) for stem, x in stems.items() if x]
    )
    sums = per_value(
        lambda words: [x for _, _, x in segments(model.hits(words))], "array<double>"
    )
    rows = sample.select("toxic", F.size("words"), sums("words")).collect()  # bounded as above
    clean = [(size, max(found, default=0.0)) for toxic, size, found in rows if not toxic]
    rate = len(clean) / max(1e-9, sum(size * math.exp(-decay * most) for size, most in clean))
    surplus = [
        sum(max(0.0, decay * x - math.log(max(rate * size, 1e-9) / CHANCE)) for x in found)
        for _, size, found in rows
    ]
    y = np.array([float(toxic) for toxic, _, _ in rows])
    labelled = dict(labels.groupBy(F.col("toxic").cast("int")).count().collect())
    times = [max(1.0, labelled[toxic] / LEARNED_DOCUMENTS) for toxic in (0, 1)]
    curve = _logistic(np.log1p(np.array(surplus)), y, np.where(y == 1, times[1], times[0]))
    return ToxicityModel(words_odds, stems, decay, rate, *curve)


def toxicity(model: ToxicityModel, column: str = "text") -> Column:
    """Score from 0 to 1 and the significant passages of each whole text, by word number.

    An empty or NULL text has no passage and the lowest score.
    """

    def judge(text: str) -> dict:
        found = model.passages(text)
        names = ("first", "last", "surplus")
        return {
            "score": model.score(sum(x for _, _, x in found)),
            "passages": [dict(zip(names, x)) for x in found],
        }

    return per_value(judge, RESULT)(whole(column))
