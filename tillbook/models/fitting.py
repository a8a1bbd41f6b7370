"""Reproducible training with MLlib, and logistic regression models stored in and scored from weight tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit
from pyspark.sql.types import BooleanType, DoubleType

from tillbook.schemas import TEXT, make_schema
from tillbook.session import create_local_dataframe, materialize
from tillbook.sources.versioned import VersionedTable

WEIGHTS_SCHEMA = make_schema(term=TEXT, weight=DoubleType(), converged=BooleanType())
INTERCEPT = "intercept"

MAX_ITERATIONS = 50

_CARDS_PER_TASK = 250_000
_SIGNIFICANT_DECIMALS = 6

# L2 regularization strength. Shrinkage is noticeable for a thousand cards and negligible for a million.
_PRIOR_STRENGTH = 3.0


def settled(number: float) -> float:
    """Round a fitted value to remove floating-point noise that depends on task completion order."""
    return round(float(number), _SIGNIFICANT_DECIMALS)


def build_training_vectors(
    cards: DataFrame, card_count: int, features: Iterable[Column], *extra_cols: Column
) -> DataFrame:
    """Assemble feature vectors, partitioned and sorted by card number so the layout is the same on any cluster."""
    num_partitions = math.ceil(card_count / _CARDS_PER_TASK) + 3
    sorted_cards = cards.repartition(
        num_partitions, "card_number"
    ).sortWithinPartitions("card_number")
    return sorted_cards.select(
        array_to_vector(array(*features)).alias("features"), *extra_cols
    )


class LogisticModel:
    """A logistic regression model over named card features, with its weights stored at ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, features: Mapping[str, Column]
    ) -> None:
        self.weights = VersionedTable(spark, path, WEIGHTS_SCHEMA)
        self._features = features

    def fit(self, cards: DataFrame, label: Column) -> None:
        """Fit the model and store its weights, along with whether it ``converged`` before the iteration limit.

        If all cards have the same label, only an intercept is stored, based on the smoothed positive rate.
        """
        feature_cols = [feature.alias(name) for name, feature in self._features.items()]
        examples = materialize(
            cards.select(
                "card_number", label.cast("double").alias("label"), *feature_cols
            ),
            "examples",
        )
        count, positives = examples.agg(
            F.count("*"), count_if(col("label") == 1)
        ).first()
        weights, converged = {
            INTERCEPT: math.log((positives + 1) / (count - positives + 1))
        }, True
        if 0 < positives < count:
            vectors = build_training_vectors(
                examples, count, map(col, self._features), col("label")
            )
            model = LogisticRegression(
                regParam=_PRIOR_STRENGTH / count, maxIter=MAX_ITERATIONS, tol=1e-5
            ).fit(vectors)
            weights = {
                INTERCEPT: model.intercept,
                **dict(zip(self._features, model.coefficients)),
            }
            converged = model.summary.totalIterations < MAX_ITERATIONS
        rows = [(term, settled(weight), converged) for term, weight in weights.items()]
        self.weights.overwrite(
            create_local_dataframe(self.weights.spark, rows, WEIGHTS_SCHEMA)
        )

    def chance(self) -> Column:
        """Return the predicted probability as a column expression built from the stored weights."""
        terms = {INTERCEPT: lit(1.0), **self._features}
        log_odds = sum(
            terms[term] * weight
            for term, weight, _ in sorted(self.weights.read().collect())
        )
        return 1 / (1 + exp(-log_odds))
