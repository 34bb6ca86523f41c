"""Logistic-regression fraud classifier.

Inputs: the trailing features and the amount as numbers (NULL replaced by the
training mean) and category, store and return reason as categories, one indicator
for each text that occurs, NULL included.  MLlib's ``LogisticRegression`` fits them
as sparse vectors, so the number of stores or spellings isn't limited.

The fitted probabilities are those of maximum likelihood, without a penalty.  A
level whose rows all have one label has no finite weight then: its rows get
probability 0 or 1, and the others are fitted without them.  For fits with a
penalty see :mod:`fraudlens.models.penalised`.

Only the coefficients come back to the driver.  Scoring is a plain
column expression built from those coefficients, so it runs inside
whole-stage code generation, needs no vector columns, and gives the same
result whether the model was just fitted or loaded from the store.

Note: the classifier sees the row's own ``return_reason``, so it scores a sale
after its return is known, not at the time of purchase.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import probs_array
from fraudlens.models.clusters import in_small_parts
from fraudlens.models.encoding import column_stats, impute, level_index, level_match, level_value

NUMERIC_INPUTS = ["txn_30d", "returns_30d", "avg_price_30d", "transaction_amount"]
CATEGORICAL_INPUTS = ["product_category", "store_location", "return_reason"]

# Log odds that stand for probability 0 or 1, far beyond any that a fit reaches.
CERTAIN = 1e5


@dataclass
class FraudClassifier:
    """Fitted parameters; everything needed to score, nothing else."""

    numeric: list[str]
    means: dict[str, float | None]
    categorical: dict[str, list]
    intercept: float
    numeric_weights: dict[str, float]
    level_weights: dict[str, list[float]]
    label: str = "fraud_flag"
    training_rows: int = 0
    threshold: float = 0.5
    info: dict = field(default_factory=dict)

    # -- scoring ---------------------------------------------------------
    def logit(self) -> Column:
        z = F.lit(float(self.intercept))
        for name in self.numeric:
            z = z + F.lit(float(self.numeric_weights[name])) * impute(F.col(name), self.means[name])
        for name, levels in self.categorical.items():
            z = z + level_value(level_index(F.col(name), levels), self.level_weights[name])
        return z

    def probability(self) -> Column:
        """P(label = 1); never NULL (NULL numbers take the mean, unseen levels add 0)."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit()))

    def predicted_flag(self, p: Column) -> Column:
        return (p > F.lit(self.threshold)).cast("int")

    # -- persistence -----------------------------------------------------
    def to_dict(self) -> dict:
        return {"kind": "fraud_classifier", **asdict(self)}

    @classmethod
    def from_dict(cls, d: dict) -> "FraudClassifier":
        d = {k: v for k, v in d.items() if k != "kind"}
        return cls(**d)


def fit_fraud_classifier(
    features: DataFrame,
    label: str = "fraud_flag",
    numeric: list[str] | None = None,
    categorical: list[str] | None = None,
    max_iter: int = 1000,
    tol: float = 1e-10,
) -> FraudClassifier:
    """Fit the classifier on every row with a non-NULL label.

    Raises ``ValueError`` when the labels hold a single class.
    """
    numeric = list(NUMERIC_INPUTS if numeric is None else numeric)
    categorical = list(CATEGORICAL_INPUTS if categorical is None else categorical)
    train = features.filter(F.col(label).isNotNull())
    stats = column_stats(
        train,
        {c: F.col(c) for c in numeric},
        {c: F.col(c) for c in categorical},
        extra=[F.min(label).alias("label_min"), F.max(label).alias("label_max")],
    )
    lo, hi = stats["extra"]["label_min"], stats["extra"]["label_max"]
    if lo is None or lo == hi:
        raise ValueError(f"cannot fit a classifier: labels hold a single class ({lo})")
    if lo != 0 or hi != 1:
        raise ValueError(f"labels must be 0 or 1, found range {lo}..{hi}")

    levels, means = stats["levels"], stats["mean"]
    certain, only = _one_sided_levels(train, label, categorical)
    for c, known in certain.items():
        train = train.where(~_among(F.col(c), known))
    sds = {c: stats["sd"][c] or 0.0 for c in numeric}
    if only is None:
        weights, intercept, steps = _fit(train, label, means, sds, levels, max_iter, tol)
    else:  # nothing is left to fit but rows of one class
        weights, intercept, steps = [0.0] * (len(numeric) + sum(map(len, levels.values()))), only, 0

    # Weights of standardised numbers, turned into weights of the numbers themselves.
    numeric_weights = {c: w / sds[c] if sds[c] else 0.0 for c, w in zip(numeric, weights)}
    intercept -= sum(w * (means[c] or 0.0) for c, w in numeric_weights.items())
    rest = iter(weights[len(numeric) :])
    return FraudClassifier(
        numeric=numeric,
        means=means,
        categorical=levels,
        intercept=intercept,
        numeric_weights=numeric_weights,
        level_weights={c: [certain[c].get(x, w) for x, w in zip(levels[c], rest)] for c in categorical},
        label=label,
        training_rows=int(stats["rows"]),
        info={"iterations": steps},
    )


def _among(column: Column, values) -> Column:
    """Whether a column's text is one of ``values``, of which None stands for NULL."""
    named = column.isin([x for x in values if x is not None])
    return F.when(column.isNull(), F.lit(None in values)).otherwise(named)


def _one_sided_levels(
    train: DataFrame, label: str, categorical: list[str]
) -> tuple[dict[str, dict], float | None]:
    """Log odds of the levels whose rows have one label only, and of all other rows if these have.

    Without the rows of these levels, others can become one-sided.  Each such step
    counts for less than those before it, so that the first one decides about a row.
    """
    found: dict[str, dict] = {c: {} for c in categorical}
    if not categorical:
        return found, None
    cells = train.groupBy(*categorical).agg(F.count("*").alias("_rows"), F.sum(label).alias("_ones"))
    cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
    steps: list[list] = []
    try:
        while True:
            rest = cells
            for c in categorical:
                rest = rest.where(~_among(F.col(c), found[c]))
            total, ones = rest.agg(F.sum("_rows"), F.sum("_ones")).first()
            if not total or ones in (0, total):
                only = (CERTAIN if ones else -CERTAIN) if total else 0.0
                break
            inputs = F.array(*(F.struct(F.lit(c).alias("input"), F.col(c).alias("level")) for c in categorical))
            one_sided = (
                rest.select(F.inline(inputs), "_rows", "_ones")
                .groupBy("input", "level")
                .agg(F.sum("_rows").alias("_rows"), F.sum("_ones").alias("_ones"))
                .where("_ones IN (0, _rows)")
                .select("input", "level", F.when(F.col("_ones") > 0, 1).otherwise(-1))
                .collect()  # part of the vocabulary that the model stores
            )
            if not one_sided:
                only = None
                break
            steps.append(one_sided)
            for name, level, sign in one_sided:
                found[name][level] = sign
    finally:
        cells.unpersist()
    for later, one_sided in enumerate(reversed(steps), 1):
        for name, level, sign in one_sided:
            found[name][level] = sign * CERTAIN * 4.0**later
    return found, only


def _fit(
    train: DataFrame, label: str, means: dict, sds: dict, levels: dict, max_iter: int, tol: float
) -> tuple[list[float], float, int]:
    """Weights of standardised numbers and of all levels, the intercept, and the steps taken."""
    numbers = [
        ((impute(F.col(c), means[c]) - F.lit(means[c] or 0.0)) / F.lit(sds[c]) if sds[c] else F.lit(0.0)).alias(f"_x{i}")
        for i, c in enumerate(means)
    ]
    places = [level_index(F.col(c), known).alias(f"_l{i}") for i, (c, known) in enumerate(levels.items())]
    # Kept, as each pass of the fit would otherwise read the table and deal it out again.
    dealt = in_small_parts(train.select(F.col(label).cast("double").alias("_label"), *numbers, *places))
    dealt = dealt.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_dealt(dealt, len(numbers), levels, max_iter, tol)
    finally:
        dealt.unpersist()


def _fit_dealt(
    rows: DataFrame, numbers: int, levels: dict, max_iter: int, tol: float
) -> tuple[list[float], float, int]:
    inputs = [f"_x{i}" for i in range(numbers)]
    if levels:
        places, shares = ([f"{x}{i}" for i in range(len(levels))] for x in ("_l", "_v"))
        # The encoder takes the number of levels from what is noted in the column.
        noted = [{"ml_attr": {"type": "nominal", "num_vals": len(known)}} for known in levels.values()]
        numbered = (F.col(x).cast("double").alias(x, metadata=y) for x, y in zip(places, noted))
        rows = rows.select("_label", *inputs, *numbered)
        one_hot = OneHotEncoder(inputCols=places, outputCols=shares, dropLast=False)
        rows = one_hot.fit(rows).transform(rows)
        inputs += shares
    rows = VectorAssembler(inputCols=inputs, outputCol="_inputs").transform(rows).select("_label", "_inputs")
    model = LogisticRegression(
        featuresCol="_inputs",
        labelCol="_label",
        regParam=0.0,
        maxIter=max_iter,
        tol=tol,
    ).fit(rows)
    steps = int(model.summary.totalIterations)
    if steps >= max_iter:
        raise RuntimeError(f"the classifier's fit did not converge in {max_iter} steps; raise max_iter")
    return model.coefficients.toArray().tolist(), float(model.intercept), steps


def predict_fraud(features: DataFrame, model: FraudClassifier) -> DataFrame:
    """``features`` plus ``predicted_fraud_flag`` and ``predicted_fraud_flag_probs``.

    A projection: one row per input row, each input column once.
    """
    p = model.probability()
    return features.withColumn("_p", p).select(
        *[c for c in features.columns if c not in ("predicted_fraud_flag", "predicted_fraud_flag_probs")],
        model.predicted_flag(F.col("_p")).alias("predicted_fraud_flag"),
        probs_array(F.col("_p")).alias("predicted_fraud_flag_probs"),
    )


def fraud_probabilities(features: DataFrame, model: FraudClassifier) -> DataFrame:
    """``transaction_id`` and ``fraud_prob`` for every feature row, NULL labels included."""
    return features.select("transaction_id", model.probability().alias("fraud_prob"))
