"""Probabilistic binary classification on categorical features."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.functions import evaluate_once
from atalaya.operators.frequency import count_by
from atalaya.operators.joins import lookup_join
from atalaya.sources.scratch import materialize

# Feature hashing keeps the model size fixed regardless of cardinality and needs no vocabulary.
HASH_BUCKETS = 2**15

# L2 regularization strength, measured in rows. Shrinks rare categories towards the average.
_PRIOR_ROWS = 4.0


@dataclass(frozen=True)
class Classifier:
    """A logistic regression model with one weight per feature hash bucket and an optional table
    of per-entity log-odds ``offsets``."""

    features: Mapping[str, Column]
    intercept: float
    weights: Sequence[float]
    offsets: DataFrame | None = None

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add the predicted probability as column ``name``. Unseen feature values are neutral.

        Weights are looked up with a plain column expression, which avoids ML vectors and stays in
        compiled code. ``hash`` maps a bigint to the same bucket as ``HashingTF`` did in training.
        """
        num_buckets = F.lit(len(self.weights))
        scoring_df = df
        buckets = (
            F.pmod(F.hash(token), num_buckets)
            for token in _tokens(self.features).values()
        )
        log_odds = sum(
            (F.col("_weights")[bucket] for bucket in buckets), self.intercept
        )
        if self.offsets is not None:
            scoring_df = lookup_join(
                df, self.offsets, self.offsets.columns[:-1], "left"
            )
            log_odds += F.zeroifnull("_offset")
        weights_df = df.sparkSession.createDataFrame(
            pa.table({"weights": [self.weights]})
        )
        with_weights = scoring_df.withColumn("_weights", weights_df.scalar())
        return with_weights.select(
            *df.columns, (1 / (1 + F.exp(-log_odds))).alias(name)
        )

    def with_offsets(
        self, df: DataFrame, entity_keys: Sequence[str], label: Column
    ) -> Self:
        """Return a copy with per-entity log-odds offsets, fitted by one regularized Newton step.

        Use this for keys whose cardinality grows with the data, where feature hashing would cause
        too many collisions.
        """
        scored = replace(self, offsets=None).score(df.filter(label.isNotNull()), "_p")
        residual = label.cast("double") - F.col("_p")
        variance = F.expr("_p * (1 - _p)")
        offset = F.sum(residual) / (F.sum(variance) + _PRIOR_ROWS)
        return replace(
            self, offsets=scored.groupBy(*entity_keys).agg(offset.alias("_offset"))
        )


def fit_classifier(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    buckets: int = HASH_BUCKETS,
) -> Classifier:
    """Fit a classifier for the boolean ``label``, ignoring rows where it is null.

    Rows are pre-aggregated by features and label, so the optimizer iterates over the distinct
    combinations rather than the full table. Returns a constant model unless both classes are
    present.
    """
    tokens = _tokens(features)
    labelled = df.withColumns(tokens).withColumn(
        "label", evaluate_once(label.cast("double"))
    )
    examples = materialize(
        count_by(labelled.filter("label IS NOT NULL"), [*tokens, "label"])
    )
    num_rows, num_positives = examples.selectExpr(
        "zeroifnull(sum(total))", "zeroifnull(sum(total * label))"
    ).first()
    if not 0 < num_positives < num_rows:
        return Classifier(
            features,
            math.log((num_positives + 1) / (num_rows - num_positives + 1)),
            [0.0],
        )
    hashing_tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=buckets)
    regression = LogisticRegression(
        weightCol="total",
        regParam=_PRIOR_ROWS / num_rows,
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(
        hashing_tf.transform(examples.withColumn("tokens", F.array(*tokens)))
    )
    return Classifier(features, model.intercept, model.coefficients.toArray().tolist())


def _tokens(features: Mapping[str, Column]) -> dict[str, Column]:
    """Hash each feature's name and value into a token, treating null as its own category."""
    return {
        f"_{name}": F.xxhash64(F.lit(name), value.cast("string"))
        for name, value in features.items()
    }
